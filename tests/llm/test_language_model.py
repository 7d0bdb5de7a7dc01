import math
import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pytest import approx

from linkfield.llm import seating
from linkfield.llm.language_model import PitmanYorPrior, fit_language_model
from linkfield.llm.tiles import LazyArrays, build_message
from tests.llm.corpus import (
    documents,
    make_edge_case_texts,
    tokenize_whitespace,
    with_conflicting_columns,
)
from tests.tables import collect_sorted_rows


def enumerate_seatings(num_customers: int) -> list[list[int]]:
    """Return the table sizes of every Chinese restaurant process seating of `num_customers` customers."""
    if not num_customers:
        return [[]]
    seatings = [[*sizes, 0] for sizes in enumerate_seatings(num_customers - 1)]
    return [
        [size + (i == j) for j, size in enumerate(sizes) if size or i == j]
        for sizes in seatings
        for i in range(len(sizes))
    ]


def seating_weight(num_customers: int, num_tables: int, discount: float) -> float:
    seatings = [
        sizes for sizes in enumerate_seatings(num_customers) if len(sizes) == num_tables
    ]
    weight_factors = (
        [i - discount for size in sizes for i in range(1, size)] for sizes in seatings
    )
    return sum(map(math.prod, weight_factors))


@pytest.mark.parametrize("values", [[], [5], [-(2**63), 0, 2**63 - 1], [3, -1, 3]])
def test_array_serialization_round_trip(values):
    (message,) = build_message(
        0, None, {"values": np.array(values, np.int64)}
    ).to_pylist()
    assert LazyArrays(message["arrays"])["values"].tolist() == values


def test_sampled_table_counts_match_exact_distribution():
    samples = seating.sample_table_counts(
        np.full(40_000, 6),
        0.6,
        lambda _, num_tables: 1 + num_tables / 2,
        np.random.default_rng(1),
    )
    weights = np.array(
        [
            seating_weight(6, t, 0.6) * math.prod(1 + i / 2 for i in range(1, t))
            for t in range(7)
        ]
    )
    assert np.bincount(samples) / len(samples) == approx(
        weights / weights.sum(), abs=0.01
    )


@pytest.mark.parametrize("weight", [5.0, 300.0, 20_000.0])
def test_large_count_sampler_approximates_tabulated_sampler(monkeypatch, weight):
    def sample_counts():
        rng = np.random.default_rng(2)
        return seating.sample_table_counts(
            np.full(2000, 1000),
            0.8,
            lambda _, num_tables: weight + num_tables / 100,
            rng,
        )

    exact_samples = sample_counts()
    monkeypatch.setattr(seating, "TABULATED_CUSTOMERS", 64)
    assert sample_counts().mean() == approx(
        exact_samples.mean(), abs=0.25 * exact_samples.std()
    )
    assert sample_counts().std() == approx(exact_samples.std(), rel=0.2)


def test_edge_case_token_counts_are_exact_and_word_order_is_learned(spark):
    rng = random.Random(3)
    lines = [
        " ".join(rng.choices(["a B", "b c", "c a b", "A"], k=rng.randrange(30)))
        for _ in range(200)
    ]
    training_rows = [*enumerate(lines, 100), (1, None), (1, None), (None, "a")]
    counts = Counter(
        token
        for _, text in training_rows
        for token in (*tokenize_whitespace(text), b"")
    )
    model = fit_language_model(
        with_conflicting_columns(documents(spark, training_rows)),
        burn_in=1,
        samples=2,
        tile_tokens=700,
    )
    texts = [*make_edge_case_texts(), (600, "a b c a b " * 9), (601, "b a c b a " * 9)]
    rows = model.score(with_conflicting_columns(documents(spark, texts))).collect()

    expected = []
    for doc_id, text in texts:
        frequencies = [counts[token] for token in (*tokenize_whitespace(text), b"")]
        base_score = sum(
            math.log10((count + 0.5) / (counts.total() + 0.5 * (len(counts) + 1)))
            for count in frequencies
        )
        expected.append(
            (
                doc_id,
                len(frequencies),
                np.count_nonzero(frequencies),
                round(base_score, 3),
            )
        )
    assert Counter((*row[:3], round(row.base_score, 3)) for row in rows) == Counter(
        expected
    )

    rows_by_id = {row.doc_id: row for row in rows}
    assert rows_by_id[600].score > rows_by_id[600].base_score > rows_by_id[601].score


def test_scores_match_closed_form_when_training_bigrams_are_unique(spark):
    """With unique bigrams, every customer count and therefore every table count is 1, including at the root."""
    context_prior = PitmanYorPrior(0.7, 2.0)
    root_prior = PitmanYorPrior(0.5, 3.0)
    words = [f"w{i}" for i in range(30)]
    model = fit_language_model(
        documents(spark, [(1, " ".join(words))]),
        context_prior,
        root_prior,
        0,
        1,
        tile_tokens=4,
    )
    training_bigrams = set(pairwise(["", *words, ""]))

    def bigram_probability(prev_word: str, word: str) -> float:
        root_probability = (
            (word != "new") * (1 - root_prior.discount) + root_prior.opening(31) / 32
        ) / (root_prior.strength + 31)
        if prev_word == "new":
            return root_probability
        discounted_count = ((prev_word, word) in training_bigrams) * (
            1 - context_prior.discount
        )
        return (discounted_count + context_prior.opening(1) * root_probability) / (
            context_prior.strength + 1
        )

    assert sum(
        bigram_probability("w3", word) for word in ["", "new", *words]
    ) == approx(1)
    texts = [
        list(text)
        for size in range(4)
        for text in product(["w0", "w1", "w29", "new"], repeat=size)
    ]
    scores = collect_sorted_rows(
        model.score(documents(spark, enumerate(map(" ".join, texts)))).select(
            "doc_id", "score"
        )
    )
    expected = [
        sum(
            math.log10(bigram_probability(*bigram))
            for bigram in pairwise(["", *text, ""])
        )
        for text in texts
    ]
    assert [score for _, score in scores] == approx(expected)


def test_sampler_state_is_consistent_and_independent_of_partitioning(spark):
    rng = random.Random(4)
    docs = documents(
        spark, [(i, " ".join(rng.choices("aaaabbcdefg", k=60))) for i in range(200)]
    )
    states = []
    for df in (docs, docs.repartition(3)):
        model = fit_language_model(df, burn_in=0, samples=1, tile_tokens=3000)
        tiles = [
            LazyArrays(row.arrays.items()) for row in sorted(model.pairs.collect())
        ]
        customer_counts, table_counts = (
            np.concatenate([tile[name] for tile in tiles])
            for name in ("customers", "tables")
        )
        assert (
            customer_counts.sum() == 200 * 61
            and ((1 <= table_counts) & (table_counts <= customer_counts)).all()
        )
        assert len(table_counts) < table_counts.sum() == model.roots[0].customers
        states.append(table_counts.tolist())
    assert states[0] == states[1]
