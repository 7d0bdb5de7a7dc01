"""Tests for physical plan properties that cannot be verified from query results alone."""

import pytest

from linkfield.operators.triangle_updates import BucketedGraph
from linkfield.operators.two_steps import TwoHopIndex, suggestions
from linkfield.plans import discover_queries
from linkfield.plans.inputs import edge_rows
from linkfield.session import HOT_KEY_THRESHOLD, configured
from linkfield.sources.edges import read_edges, filter_by_max_id
from linkfield.storage.folders import Folder
from tests.tables import (
    create_edges_df,
    generate_random_edges,
    collect_sorted_rows,
    write_text,
)

QUERIES = discover_queries()


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(df) -> int:
    return get_executed_plan(df).count("- Exchange ")


def assert_bucketed_join_has_no_shuffle(df) -> None:
    """Assert that there is no shuffle between each bucketed scan and the join above it."""
    fragments_before_scans = get_executed_plan(df).split("Bucketed: true")[:-1]
    assert fragments_before_scans and "Bucketed: false" not in get_executed_plan(df)
    assert not any(
        "Exchange" in fragment.rsplit("Join", 1)[1]
        for fragment in fragments_before_scans
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("nearest_center", 0),
        ("numeric_vector_parse", 0),
        ("account_degrees", 1),
        ("mutual_follows", 1),
        ("follower_pages", 1),
        ("edge_file_validation", 1),
        ("approx_heavy_followees", 1),
    ],
)
def test_plan_has_expected_shuffle_count_and_no_python_udfs_or_joins(
    spark, sample_dir, name, shuffles
):
    result_df = QUERIES[name](spark, sample_dir)
    assert count_shuffles(result_df) == shuffles
    assert not any(
        operator in get_executed_plan(result_df)
        for operator in ("Python", "Arrow", "Join")
    )


def test_max_id_filter_is_pushed_down_to_scan(spark, sample_dir):
    assert "LessThanOrEqual(src,1000)" in get_executed_plan(
        filter_by_max_id(edge_rows(spark, sample_dir), 1000)
    )


def test_line_numbering_is_skipped_when_line_ids_are_unused(spark, tmp_path):
    assert "Join" not in get_executed_plan(
        read_edges(spark, write_text(tmp_path, a="1,2\n"))
    )


def test_paths_are_exploded_and_counted_in_same_stage(spark, sample_dir, either_scale):
    after_last_shuffle = get_executed_plan(
        TwoHopIndex(edge_rows(spark, sample_dir)).pairs()
    ).split("Exchange")[0]
    assert "Generate explode(ids" in after_last_shuffle


def test_partial_top_n_is_applied_before_shuffle(spark, sample_dir, as_if_large):
    lazy_suggestions_df = suggestions.__wrapped__(edge_rows(spark, sample_dir), 5)
    for result_df in (
        lazy_suggestions_df,
        QUERIES["cluster_outliers"](spark, sample_dir),
    ):
        assert any(
            "WindowGroupLimit" in line and "Partial" in line
            for line in get_executed_plan(result_df).splitlines()
        )


def test_reading_merged_edges_shuffles_only_changes(spark, sample_dir, as_if_large):
    assert_bucketed_join_has_no_shuffle(
        QUERIES["follow_edges_merge"](spark, sample_dir)
    )


@pytest.mark.parametrize("hot_key_rows", [8, 50_000])
def test_batch_neighborhood_lookup_does_not_shuffle_graph(
    spark, as_if_large, tmp_path, hot_key_rows
):
    edges = generate_random_edges(1, 60, 400)
    with configured(spark, {HOT_KEY_THRESHOLD.key: hot_key_rows}):
        graph = BucketedGraph(
            Folder(spark, tmp_path / "it's known"), create_edges_df(spark, edges)
        )
    neighborhood_df = graph.around(create_edges_df(spark, [(0, 7)]))
    assert_bucketed_join_has_no_shuffle(neighborhood_df)
    assert set(collect_sorted_rows(neighborhood_df)) == {
        (src, dst) for src, dst in edges if src != dst and (src in (0, 7) or dst == 0)
    }


@pytest.mark.parametrize("name", ["triangle_rule_comparison", "pagerank_contributions"])
def test_no_broadcast_or_cartesian_join_above_broadcast_threshold(
    spark, sample_dir, as_if_large, name
):
    plan = get_executed_plan(QUERIES[name](spark, sample_dir))
    assert "Broadcast" not in plan and "Cartesian" not in plan
