import random
import re
from collections import Counter
from itertools import accumulate, pairwise

import pytest
import xxhash

from linkfield.llm.substring_dedup import SpanRule, remove_repeated_spans
from tests.llm.corpus import (
    documents,
    make_edge_case_texts,
    prose,
    with_conflicting_columns,
)

SENTENCE_PATTERN = re.compile(
    r"(?=\S).+?(?:(?<=[.!?])\s+|(?<=[。！？])\s*|\n\s*|\Z)", re.ASCII | re.DOTALL
)
MULTILINE_SENTENCE_PATTERN = re.compile(
    r"(?=\S).+?(?:(?<=[.!?])\s+|(?<=[。！？])\s*|\Z)", re.ASCII | re.DOTALL
)


def split_into_clauses(sentence, rule, max_words):
    words = re.findall(r"\S+\s*", sentence, re.ASCII)
    if len(words) <= max_words:
        return [sentence]
    hashes = [xxhash.xxh64_intdigest(word.encode().strip(), 42) for word in words]
    windows = [
        range(i, i + rule.clause_words)
        for i in range(len(words) - rule.clause_words + 1)
    ]
    starts = {
        i
        for window in windows
        for i in window
        if hashes[i] == min(hashes[j] for j in window)
    }
    return [
        "".join(words[start:stop])
        for start, stop in pairwise(sorted({0, *starts, len(words)}))
    ]


def find_minimal_spans(segments, meets_threshold):
    """Yield (start, end, non-whitespace bytes) for the shortest qualifying spans starting or ending at each segment."""
    offsets = [0, *accumulate(map(len, segments))]
    segment_words = [segment.encode().split() for segment in segments]
    for i in range(len(segments)):
        forward = ((i, stop) for stop in range(i + 1, len(segments) + 1))
        backward = ((start, i + 1) for start in range(i, -1, -1))
        for candidates in forward, backward:
            for start, stop in candidates:
                words = [
                    word for segment in segment_words[start:stop] for word in segment
                ]
                if meets_threshold(stop - start, len(words), sum(map(len, words))):
                    yield offsets[start], offsets[stop], b"".join(words)
                    break


def deduplicate_sequentially(texts, rule):
    def meets_sentence_threshold(num_sentences, _, num_bytes):
        return num_bytes >= rule.sure_bytes or (
            num_sentences >= rule.sentences and num_bytes >= rule.min_bytes
        )

    def meets_clause_threshold(_, num_words, num_bytes):
        return num_bytes >= rule.sure_bytes or num_words >= rule.sure_words

    first_doc_by_span, results = {}, []
    for doc_id, text in sorted(texts, key=lambda row: (row[0] is None, row[0] or 0)):
        sentences, all_clauses = (
            [
                clause
                for sentence in pattern.findall(text or "")
                for clause in split_into_clauses(sentence, rule, max_words)
            ]
            for pattern, max_words in (
                (SENTENCE_PATTERN, rule.run_on_words),
                (MULTILINE_SENTENCE_PATTERN, rule.clause_words),
            )
        )
        body, seen_spans, removed_positions = "".join(sentences), set(), set()
        spans = {
            *find_minimal_spans(sentences, meets_sentence_threshold),
            *find_minimal_spans(all_clauses, meets_clause_threshold),
        }
        for start, end, span in sorted(spans):
            if (
                first_doc_by_span.setdefault(span, doc_id) != doc_id
                or span in seen_spans
            ):
                removed_positions.update(range(start, end))
            seen_spans.add(span)
        retained_body = "".join(
            character for i, character in enumerate(body) if i not in removed_positions
        )
        deduplicated_text = text and re.match(r"\s*", text, re.ASCII)[0] + retained_body
        removed_bytes = sum(len(body[i].encode()) for i in removed_positions)
        sentence_bounds = pairwise([0, *accumulate(map(len, sentences))])
        removed_sentences = tuple(
            i
            for i, bounds in enumerate(sentence_bounds)
            if not removed_positions.isdisjoint(range(*bounds))
        )
        results.append(
            (
                doc_id,
                deduplicated_text,
                len(sentences),
                len(removed_sentences),
                removed_bytes,
                removed_sentences,
            )
        )
    return Counter(results)


@pytest.mark.parametrize(
    "rule", [SpanRule(), SpanRule(3, 8, 14), SpanRule(3, 8, 14, 3, 2)]
)
def test_edge_cases_match_sequential_deduplication(spark, rule):
    rng = random.Random(1)
    fragments = [
        "a. ",
        "b!\n",
        "c.d ",
        "e?  ",
        "\n\n",
        " ",
        "好。",
        "ff\n",
        "gggggggggggggg. ",
    ]
    texts = make_edge_case_texts() + [
        (100 + i, "".join(rng.choices(fragments, k=rng.randrange(25))))
        for i in range(150)
    ]
    texts += [
        (300, "spam " * 90),
        (301, prose(5, 90).replace(".", "")),
        (302, prose(5, 99).replace(".", "")[30:]),
    ]
    rows = remove_repeated_spans(
        with_conflicting_columns(documents(spark, texts)), rule
    ).collect()
    assert Counter(
        (
            *row[:5],
            tuple(i for first, last in row.removed for i in range(first, last + 1)),
        )
        for row in rows
    ) == deduplicate_sequentially(texts, rule)


def test_shared_passage_is_kept_only_in_first_document(spark, as_if_large):
    passage = prose(0, 56)
    texts = [
        (i, f"{prose(i, 16)} {passage} {prose(-i - 1000, 16)}") for i in range(1, 300)
    ]
    deduplicated = dict(
        remove_repeated_spans(documents(spark, texts))
        .select("doc_id", "text")
        .collect()
    )
    assert deduplicated == {
        i: text if i == 1 else text.replace(passage + " ", "") for i, text in texts
    }


@pytest.mark.parametrize("sizes", [(55, 172, 57), (200, 10), (40, 40, 40, 5, 5, 5)])
def test_removes_duplicate_passage_including_last_sentence(spark, sizes):
    passage = " ".join(f"{str(n) * (size - 1)}." for n, size in enumerate(sizes))
    texts = [(1, passage), (2, passage), (3, f"An opening. {passage} An ending.")]
    deduplicated = dict(
        remove_repeated_spans(documents(spark, texts))
        .select("doc_id", "text")
        .collect()
    )
    assert deduplicated == {1: passage, 2: "", 3: "An opening. An ending."}


def test_detects_duplicate_passage_without_punctuation(spark):
    passage = prose(0, 51).replace(".", "")
    contexts = {
        i: [" ".join(f"{i}{side}{n}" for n in range(5 + i % 60)) for side in "ab"]
        for i in range(1, 300)
    }
    texts = {
        i: f"{prefix} {passage if i % 2 else ''} {suffix}"
        for i, (prefix, suffix) in contexts.items()
    }
    deduplicated = dict(
        remove_repeated_spans(documents(spark, texts.items()))
        .select("doc_id", "text")
        .collect()
    )
    assert {i for i in texts if deduplicated[i] != texts[i]} == set(range(3, 300, 2))
    assert all(
        deduplicated[i].startswith(prefix) and deduplicated[i].endswith(suffix)
        for i, (prefix, suffix) in contexts.items()
    )


@pytest.mark.parametrize(
    "letters, stops, line",
    [(6, [28, 33, 50], 51), (6, [24], 51), (1, [24], 51), (6, [24], 7)],
)
def test_detects_punctuated_duplicate_passage_mid_sentence(spark, letters, stops, line):
    rng, texts, contexts = random.Random(2), {}, {}
    for i in range(100):
        words = [
            "".join(rng.choices("abcdefghijklmnop", k=letters)) + "." * (n in stops)
            for n in range(51)
        ]
        wrapped_passage = "\n".join(
            " ".join(words[n : n + line]) for n in range(0, 51, line)
        )
        prefix, suffix = contexts[100 + i] = [
            " ".join(f"{i}{side}{n}" for n in range(1 + i % 30)) for side in "ab"
        ]
        texts |= {i: " ".join(words), 100 + i: f"{prefix} {wrapped_passage} {suffix}"}
    deduplicated = dict(
        remove_repeated_spans(documents(spark, texts.items()))
        .select("doc_id", "text")
        .collect()
    )
    assert {i for i in texts if deduplicated[i] != texts[i]} == set(contexts)
    assert all(
        deduplicated[i].startswith(prefix) and deduplicated[i].endswith(suffix)
        for i, (prefix, suffix) in contexts.items()
    )


@pytest.mark.parametrize(
    "limits",
    [
        {"sentences": 0},
        {"sure_bytes": 0},
        {"sure_words": 0},
        {"clause_words": 0},
        {"run_on_words": 7},
    ],
)
def test_span_rule_rejects_invalid_limits(limits):
    with pytest.raises(ValueError):
        SpanRule(**limits)
