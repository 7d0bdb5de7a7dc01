"""Toxicity model tests. The toxic words are invented and injected into synthetic texts."""

import random
from itertools import accumulate

import pytest
from hypothesis import given, strategies

from linkfield.frames import create_small_dataframe
from linkfield.llm.toxicity import fit_toxicity, find_maximal_segments
from tests.llm.corpus import (
    documents,
    make_edge_case_texts,
    prose,
    collect_retained_texts,
    with_conflicting_columns,
)

TOXIC_WORDS = ["blarg", "grunk", "snörf"]
LABELS = "doc_id bigint, toxic int"


def insulting(seed: int, words: int) -> str:
    rng = random.Random(seed)
    tokens = prose(seed, words).split()
    for position in rng.sample(range(words), 2 + words // 50):
        tokens[position] = rng.choice(TOXIC_WORDS)
    return " ".join(tokens)


def best_first(scores, offset=0):
    """Find maximal segments by brute force: take the shortest top-scoring segment, then recurse on both sides."""
    spans = [
        (-sum(scores[a:b]), b - a, a)
        for a in range(len(scores))
        for b in range(a + 1, len(scores) + 1)
    ]
    negated_score, length, start = min(spans, default=(0, 0, 0))
    if negated_score >= 0:
        return []
    stop = start + length
    best_segment = (offset + start, offset + stop - 1, -negated_score)
    return [
        *best_first(scores[:start], offset),
        best_segment,
        *best_first(scores[stop:], offset + stop),
    ]


@given(strategies.lists(strategies.integers(-5, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    prefix_sums = [0, *accumulate(scores)]
    positive_indices = [i for i, score in enumerate(scores) if score > 0]
    segments = find_maximal_segments(
        [prefix_sums[i] for i in positive_indices],
        [prefix_sums[i + 1] for i in positive_indices],
    )
    assert [
        (
            positive_indices[segment.first],
            positive_indices[segment.last],
            segment.after - segment.before,
        )
        for segment in segments
    ] == best_first(scores)


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (i, (prose if i % 6 else insulting)(i, 20 + i % 200)) for i in range(100, 700)
    ]
    duplicates = [
        (6 * i, "harmless but copied " + insulting(0, 60)) for i in range(200, 260)
    ]
    labels = [(i, int(i % 6 == 0)) for i, _ in texts + duplicates] + [
        (1, 0),
        (2, 1),
        (2, 0),
        (3, None),
        (None, 1),
        (8, 1),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts + duplicates + make_edge_case_texts())
    )
    return fit_toxicity(docs, create_small_dataframe(spark, labels, LABELS))


def test_duplicates_do_not_add_benign_words_to_lexicon(model):
    words = {word.decode() for word in model.lexicon.words.to_pylist()}
    assert set(TOXIC_WORDS) <= words and "harmless" not in words


def test_classifies_unseen_documents_accurately(spark, model):
    texts = [
        (i, (prose if i % 2 else insulting)(i, 10 + i % 400)) for i in range(2000, 2400)
    ]
    scores = model.score(documents(spark, texts)).collect()
    assert sum((row.score >= 0.5) == (row.doc_id % 2 == 0) for row in scores) >= 392


def test_detects_both_toxic_passages_in_long_document(spark, model):
    text = f"{'calm ' * 5000}BLARG, you SNÖRF grunk! {'calm ' * 5000}grunk blarg blarg"
    (row,) = model.score(documents(spark, [(1, text)])).collect()
    assert [passage[:2] for passage in row.passages] == [(5000, 5003), (10004, 10006)]
    assert row.score > 0.5


def test_edge_case_rows_are_scored_and_retained(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [*make_edge_case_texts(), (50, "grunk blarg")])
    )
    scores = model.score(docs).collect()
    assert len(scores) == len(make_edge_case_texts()) + 1 and all(
        0 <= row.score <= 1 for row in scores
    )
    assert {row.score for row in scores if row.doc_id in (1, 2, 3)} == {
        min(row.score for row in scores)
    }
    assert sorted(
        collect_retained_texts(model.without_toxic(docs), docs).elements(), key=str
    ) == sorted(make_edge_case_texts(), key=str)


def test_model_trained_on_single_class_flags_no_documents(spark):
    docs = documents(spark, [(i, insulting(i, 30)) for i in range(20)])
    model = fit_toxicity(
        docs,
        create_small_dataframe(spark, [(i, 1) for i in range(20)], LABELS),
        max_examples=10,
    )
    assert model.without_toxic(docs).count() == 20


def test_flags_unseen_toxic_word_variants_but_not_known_benign_variants(spark):
    toxic = [
        (i, f"{prose(i, 30)} grunkel{i}a {prose(i + 1000, 3)} grunkel{i}b")
        for i in range(40)
    ]
    clean = [
        (i, prose(i, 30) + " grunkelberry" * (i % 50 == 0)) for i in range(40, 400)
    ]
    labels = create_small_dataframe(
        spark, [(i, int(i < 40)) for i in range(400)], LABELS
    )
    model = fit_toxicity(documents(spark, toxic + clean), labels)
    unseen_docs = documents(
        spark,
        [
            (1, "you grunkelish grunkels"),
            (2, "grunkelberry, grunkelberry"),
            (3, "grun grun"),
        ],
    )
    assert {row.doc_id for row in model.without_toxic(unseen_docs).collect()} == {2, 3}


@pytest.mark.parametrize("copies", [0, 200])
def test_learns_fixed_phrase_and_counts_near_duplicates_once_in_both_classes(
    spark, copies
):
    phrase = "blarg grunk snörf off"
    toxic = [f"{prose(i, 20)} {phrase} now {prose(i + 1000, 20)}" for i in range(40)]
    toxic += [f"harmless a{i} {prose(-2000, 60)} {phrase} now" for i in range(copies)]
    clean = [f"{prose(i, 40)} off now" for i in range(40, 400)]
    clean += [f"b{i} {prose(-3000, 60)} never say {phrase}" for i in range(copies)]
    labels = create_small_dataframe(
        spark, [(i, int(i < len(toxic))) for i in range(len(toxic + clean))], LABELS
    )
    model = fit_toxicity(documents(spark, enumerate(toxic + clean)), labels)
    unseen_docs = documents(
        spark,
        [
            (1, f"{prose(5000, 30)} {phrase}"),
            (2, f"{prose(5001, 30)} harmless off now"),
        ],
    )
    assert [row.doc_id for row in model.without_toxic(unseen_docs).collect()] == [2]
    assert b"harmless" not in model.lexicon.words.to_pylist()
