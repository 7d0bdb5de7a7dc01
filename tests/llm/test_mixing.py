import random
from collections import Counter

import numpy as np
import pytest
from pytest import approx

from linkfield.frames import create_small_dataframe
from linkfield.llm.mixing import cube_draw, flight, mix, plan_mix
from tests.llm.corpus import (
    documents,
    make_edge_case_texts,
    tokenize_whitespace,
    collect_retained_texts,
    with_conflicting_columns,
)
from tests.tables import collect_sorted_rows

WEIGHTS_SCHEMA = "source string, weight double"


@pytest.mark.parametrize(
    "sizes",
    [np.arange(500) ** 2, np.full(70, 9), np.zeros(9), np.array([10**6, *[3] * 20])],
)
def test_flight_phase_preserves_totals_and_leaves_at_most_two_fractional_probabilities(
    sizes,
):
    balancing_matrix = np.array([sizes, np.ones(len(sizes))], float)
    inclusion_probs = np.full(len(sizes), 0.37)
    updated_probs = flight(inclusion_probs, balancing_matrix, np.random.default_rng(1))
    assert balancing_matrix @ updated_probs == approx(
        balancing_matrix @ inclusion_probs
    )
    assert (
        updated_probs % 1 > 0
    ).sum() <= 2 and 0 <= updated_probs.min() <= updated_probs.max() <= 1


def test_cube_sampling_preserves_inclusion_probabilities_and_reduces_variance():
    sizes = np.geomspace(3000, 10, 16).round()
    inclusion_probs = np.linspace(0.2, 0.8, 16)
    balancing_matrix = np.array([sizes, np.ones(16)])
    rng = np.random.default_rng(2)
    flight_results = np.array(
        [flight(inclusion_probs, balancing_matrix, rng) for _ in range(400)]
    )
    assert flight_results.mean(axis=0) == approx(inclusion_probs, abs=0.08)
    size_errors = [
        (cube_draw(inclusion_probs, balancing_matrix, rng) - inclusion_probs) @ sizes
        for _ in range(400)
    ]
    assert (
        np.std(size_errors)
        < np.sqrt(inclusion_probs * (1 - inclusion_probs) @ sizes**2) / 4
    )


def test_targets_are_capped_redistributed_and_met_with_multilevel_blocks(
    spark, as_if_large
):
    rng = random.Random(3)
    texts = [
        (i, "w " * rng.randrange(40), None, rng.choice([*"aaaaaabbc", None]))
        for i in range(3000)
    ]
    weights = create_small_dataframe(
        spark,
        [("a", 1), ("a", 2), ("b", 1), (None, 9), ("c", None), ("absent", 5)],
        WEIGHTS_SCHEMA,
    )
    docs = documents(spark, texts)
    plans = [
        plan_mix(df, weights, 0.9, block_documents=50)
        for df in (docs, docs.repartition(3))
    ]
    plan = plans[0].toPandas().fillna({"source": "none"})
    sources = plan.groupby("source").agg(
        {"size": "sum", "target": "first", "taken": "sum", "copies": "mean"}
    )
    remaining_budget = 0.9 * plan["size"].sum() - 2 * sources["size"]["none"]
    assert list(sources.target) == approx(
        [remaining_budget * 3 / 4, remaining_budget / 4, 0, 2 * sources["size"]["none"]]
    )
    assert list(sources.taken) == approx(list(sources.target), abs=20)
    assert list(sources.copies) == approx(
        list(sources.target / sources["size"]), abs=0.005
    )
    assert plan.copies.between(0, 2).all()
    assert collect_sorted_rows(plans[0]) == collect_sorted_rows(plans[1])


def test_mix_matches_plan_on_edge_cases(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_texts()))
    weights = create_small_dataframe(spark, [(None, 1)], WEIGHTS_SCHEMA)
    plan = plan_mix(docs, weights, 1.5).collect()
    expected_sizes = [
        (doc_id, len(tokenize_whitespace(text)))
        for doc_id, text in make_edge_case_texts()
    ]
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(expected_sizes)
    mixed_rows = collect_retained_texts(mix(docs, weights, 1.5), docs)
    assert set(mixed_rows) == set(make_edge_case_texts())
    assert Counter(
        (doc_id, len(tokenize_whitespace(text)))
        for doc_id, text in mixed_rows.elements()
    ) == Counter((row.doc_id, row.size) for row in plan for _ in range(row.copies))
