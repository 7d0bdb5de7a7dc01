"""Tests for operator shuffle volume and per-task load."""

import uuid
from collections import Counter
from contextlib import contextmanager

import pytest
from pytest import approx

from linkfield.operators.communities import communities
from linkfield.operators.degrees import group_by_pair
from linkfield.operators.link_prediction import score_candidates
from linkfield.operators.neighbours import paginate_followers
from linkfield.operators.pagerank import pagerank, pagerank_run
from linkfield.operators.skew import HotKeys, LookupTable
from linkfield.operators.triangle_updates import (
    BucketedGraph,
    find_changed_cycles,
    closures,
    with_presence_flag,
)
from linkfield.operators.two_steps import TwoHopIndex
from linkfield.plans import discover_queries
from linkfield.session import (
    MAX_BROADCAST_ROWS,
    HOT_KEY_THRESHOLD,
    MAX_PARTITION_ROWS,
    configured,
)
from linkfield.storage.folders import Folder
from linkfield.storage.store import Store, TableSpec, make_sum_merge
from tests import brute_force
from tests.sql_support import assert_same_table, run_sql, get_sql_by_query_name
from tests.tables import (
    create_edges_df,
    generate_edge_case_tables,
    generate_random_edges,
    collect_sorted_rows,
    write_tables,
)

NO_BROADCAST_CONF = {
    MAX_BROADCAST_ROWS.key: 100,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}
SMALL_PARTITIONS_CONF = {
    MAX_PARTITION_ROWS.key: 10_000,
    "spark.sql.shuffle.partitions": 2,
}


@contextmanager
def shuffles(spark):
    """Yield shuffle metrics for the Spark jobs run in the ``with`` block, populated on exit.

    ``records`` and ``bytes`` are shuffle write totals. ``per_task`` is the mean number of shuffle
    records read per task, for the stage where that mean is highest.
    """
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    metrics = Counter()
    sc.addJobTag(job_tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(job_tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids = sc._jsc.sc().statusTracker().getJobIdsForTag(job_tag)
    for stage_id in {
        sid
        for job_id in job_ids
        for sid in sc.statusTracker().getJobInfo(job_id).stageIds
    }:
        if sc.statusTracker().getStageInfo(stage_id):
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            metrics.update(
                records=stage.shuffleWriteRecords(), bytes=stage.shuffleWriteBytes()
            )
            metrics["per_task"] = max(
                metrics["per_task"],
                stage.shuffleReadRecords() / max(stage.numTasks(), 1),
            )
    assert metrics["records"]


def create_random_edges_df(spark, num_accounts: int, num_edges: int):
    endpoint_exprs = (
        f"pmod(xxhash64(id, '{column}'), {num_accounts}) AS {column}"
        for column in ("src", "dst")
    )
    return spark.range(num_edges, numPartitions=2).selectExpr(*endpoint_exprs)


def test_pagerank_iteration_shuffles_arrays_instead_of_per_account_rows(spark):
    with pagerank_run(create_random_edges_df(spark, 20_000, 120_000)) as run:
        run.advance()
        with shuffles(spark) as metrics:
            run.advance()
    assert metrics["records"] < 100


@pytest.mark.parametrize("hot_key_rows", [8, 50_000])
def test_pagerank_matches_brute_force_across_blocks_with_hot_keys_and_duplicates(
    spark, monkeypatch, hot_key_rows
):
    monkeypatch.setattr("linkfield.operators.routes.MIN_PARTITION_ROWS", 10)
    edges = (
        generate_random_edges(5, 200, 600)
        + [(7, i) for i in range(-90, 190)]
        + [(i, 9) for i in range(300)]
    )
    edges += [(11, 12)] * 200 + [(2**63 - 1, -(2**63)), (-(2**63), 2**63 - 2), (7, 7)]
    with configured(spark, {HOT_KEY_THRESHOLD.key: hot_key_rows}):
        ranks_df = pagerank(create_edges_df(spark, edges), rounds=3).select(
            "account_id", "pagerank"
        )
    assert dict(collect_sorted_rows(ranks_df)) == approx(
        brute_force.pagerank(edges, rounds=3), rel=1e-12
    )


def test_pagerank_iteration_does_not_shuffle_account_ids(spark):
    """Each account needs at most four doubles: a partial sum from each of three blocks, plus its own rank."""
    with pagerank_run(create_random_edges_df(spark, 20_000, 120_000)) as run:
        for _ in range(3):
            run.advance()
        with shuffles(spark) as metrics:
            run.advance()
    assert metrics["bytes"] < 20_000 * (3 + 1) * 8


def test_large_change_set_does_not_shuffle_graph_for_prefiltering(spark):
    edges_df = create_random_edges_df(spark, 2000, 10_000)
    changes_df = (
        create_random_edges_df(spark, 1999, 1000)
        .distinct()
        .selectExpr("*", "true AS is_following")
    )
    with configured(spark, NO_BROADCAST_CONF), shuffles(spark) as metrics:
        actual = collect_sorted_rows(find_changed_cycles(edges_df, changes_df))
    assert actual and actual == collect_sorted_rows(
        find_changed_cycles(edges_df, changes_df)
    )
    assert metrics["records"] < 6 * 10_000


def test_feature_lookup_does_not_shuffle_candidates(spark):
    with configured(spark, NO_BROADCAST_CONF), shuffles(spark) as metrics:
        scored_df = score_candidates(
            create_random_edges_df(spark, 2000, 40_000),
            create_edges_df(spark, [(1, 2)]),
        )
    assert metrics["records"] < scored_df.count() / 2


def test_pairs_with_two_hop_paths_include_endpoint_flags(spark, either_scale):
    edges = generate_random_edges(2, 40, 150) + [(3, i) for i in range(40)]
    accounts_df = spark.range(40).selectExpr(
        "id AS account_id", "int(id * 256) AS as_src", "int(id * 2) AS as_dst"
    )
    index = TwoHopIndex(create_edges_df(spark, edges))
    pairs = collect_sorted_rows(index.pairs())
    expected = [
        (src, dst, paths, flags | (src * 256 + dst * 2 if paths else 0))
        for src, dst, paths, flags in pairs
    ]
    assert (
        collect_sorted_rows(
            index.pairs(accounts=LookupTable(accounts_df, "account_id"))
        )
        == expected
    )


def assert_task_rows_within_limit(spark, query_name: str, data_dir: str) -> None:
    with configured(spark, SMALL_PARTITIONS_CONF), shuffles(spark) as metrics:
        result = discover_queries()[query_name](spark, data_dir).toArrow()
    assert_same_table(result, run_sql(data_dir, get_sql_by_query_name()[query_name]))
    assert metrics["per_task"] <= SMALL_PARTITIONS_CONF[MAX_PARTITION_ROWS.key]


def test_task_count_scales_with_chain_count(spark, tmp_path):
    data_dir = write_tables(tmp_path, chain_heads=[(100 * i,) for i in range(300)])
    assert_task_rows_within_limit(spark, "pagerank_chain_job", data_dir)


@pytest.fixture(scope="module")
def graph_dir(tmp_path_factory) -> str:
    edges = [(i % 300, (i % 300 + i // 300 - 50) % 300) for i in range(30_000)]
    tables = {
        "follow_edges": edges + edges[:500],
        "follow_changes": generate_edge_case_tables()["follow_changes"],
    }
    return write_tables(tmp_path_factory.mktemp("graph"), **tables)


@pytest.mark.parametrize(
    "name",
    [
        "followee_pages",
        "follower_pages",
        "follow_edges_merge",
        "follower_count_upsert",
        "follower_count",
        "mutual_follows",
    ],
)
def test_task_count_scales_with_edge_count(spark, graph_dir, name):
    assert_task_rows_within_limit(spark, name, graph_dir)


def test_closures_skip_redundant_prefiltering_for_large_batch(spark):
    existing_edges_df = create_random_edges_df(spark, 2000, 10_000)
    batch_df = (
        create_random_edges_df(spark, 1999, 1000)
        .distinct()
        .selectExpr("*", "src + dst AS change_id")
    )
    with configured(spark, NO_BROADCAST_CONF), shuffles(spark) as metrics:
        actual = collect_sorted_rows(
            closures(existing_edges_df, batch_df, around=batch_df)
        )
    assert actual and actual == collect_sorted_rows(
        closures(existing_edges_df, batch_df, around=batch_df)
    )
    assert metrics["records"] < 4 * 10_000


def test_hot_edge_duplicates_are_aggregated_before_shuffle(spark):
    edges_df = spark.range(30_000).selectExpr("if(id < 100, id, 7) AS src", "0L AS dst")
    with configured(spark, {HOT_KEY_THRESHOLD.key: 1000}), shuffles(spark) as metrics:
        actual = collect_sorted_rows(
            group_by_pair(edges_df, src="src", dst="dst").sum("copies")
        )
    assert actual == [(i, 0, 29_901 if i == 7 else 1) for i in range(100)]
    assert metrics["records"] < 1000


def test_renumbering_round_trip_shuffles_edges_once_per_endpoint(spark, graph_dir):
    with configured(spark, NO_BROADCAST_CONF), shuffles(spark) as metrics:
        result = discover_queries()["account_renumbering_job"](
            spark, graph_dir
        ).toArrow()
    assert_same_table(
        result, run_sql(graph_dir, get_sql_by_query_name()["account_renumbering_job"])
    )
    assert metrics["records"] < 5 * len(result)


def test_community_detection_iterations_do_not_shuffle_per_edge_rows(spark):
    with shuffles(spark) as metrics:
        communities(create_random_edges_df(spark, 500, 10_000), min_gain=0.05)
    assert metrics["records"] < 2 * 10_000


def test_communities_match_single_block_result_with_hot_keys_and_duplicates(
    spark, monkeypatch
):
    edges = (
        generate_random_edges(5, 200, 300)
        + [(7, i) for i in range(-90, 190)]
        + [(i, 9) for i in range(300)]
    )
    edges += [(11, 12)] * 200 + [
        (2**63 - 1, -(2**63)),
        (-(2**63), 2**63 - 2),
        (7, 7),
        (999, 999),
    ]
    single_block_result = collect_sorted_rows(
        communities(create_edges_df(spark, edges), min_gain=0.02)
    )
    monkeypatch.setattr(
        "linkfield.operators.link_blocks.partitions_for", lambda spark, rows: 5
    )
    with configured(spark, {HOT_KEY_THRESHOLD.key: 8}):
        assert (
            collect_sorted_rows(
                communities(create_edges_df(spark, edges), min_gain=0.02)
            )
            == single_block_result
        )


def test_accounts_with_only_self_loops_form_singleton_communities(spark):
    assert collect_sorted_rows(
        communities(create_edges_df(spark, [(1, 1), (2, 2), (2, 2)]))
    ) == [(1, 1, 1), (2, 2, 1)]


def test_hot_key_detection_does_not_shuffle_per_account_rows(spark):
    edges_df = spark.range(300_000).selectExpr("if(id % 3 = 0, 7, id) AS dst")
    with shuffles(spark) as metrics:
        hot_keys = HotKeys.counted(edges_df, "dst")
    assert collect_sorted_rows(hot_keys.table.select("key")) == [(7,)]
    assert metrics["records"] < 1000


def test_task_count_scales_with_hot_key_follower_count(spark):
    edges_df = spark.range(31_000).selectExpr("id % 30000 AS src", "7L AS dst")
    with configured(
        spark, SMALL_PARTITIONS_CONF | {HOT_KEY_THRESHOLD.key: 1000}
    ), shuffles(spark) as metrics:
        pages = sorted(map(tuple, paginate_followers(edges_df, 500).collect()))
    assert pages == [
        (7, page + 1, list(range(500 * page, 500 * page + 500))) for page in range(60)
    ]
    assert metrics["per_task"] <= SMALL_PARTITIONS_CONF[MAX_PARTITION_ROWS.key]


def test_bucketed_graph_write_shuffles_once_with_bounded_bucket_size(spark, tmp_path):
    edges_df = spark.range(20_000).selectExpr(
        "id % 19000 AS src", "id % 19000 div 2 AS dst"
    )
    with configured(spark, SMALL_PARTITIONS_CONF), shuffles(spark) as metrics:
        graph = BucketedGraph(Folder(spark, tmp_path / "known"), edges_df)
    assert collect_sorted_rows(graph.around(create_edges_df(spark, [(5, 0)]))) == [
        (5, 2),
        (10, 5),
        (11, 5),
    ]
    assert metrics["records"] < 2.5 * 20_000
    assert metrics["per_task"] <= SMALL_PARTITIONS_CONF[MAX_PARTITION_ROWS.key]


def test_large_pair_lookup_shuffles_edges_once(spark):
    edges_df = spark.range(10_000).selectExpr("id AS src", "id + 1 AS dst")
    pairs_df = spark.range(200).selectExpr("id AS src", "id + id % 2 AS dst")
    with configured(spark, NO_BROADCAST_CONF), shuffles(spark) as metrics:
        actual = collect_sorted_rows(with_presence_flag(pairs_df, edges_df))
    assert actual == [(i, i + i % 2, i % 2 == 1) for i in range(200)]
    assert metrics["records"] < 1.5 * 10_000


def test_task_count_scales_with_followee_count(spark, tmp_path):
    edges = [(i % 7, i) for i in range(30_000)]
    data_dir = write_tables(
        tmp_path,
        follow_edges=edges,
        follow_changes=generate_edge_case_tables()["follow_changes"],
    )
    assert_task_rows_within_limit(spark, "follower_count_upsert", data_dir)


def test_bucketed_load_merges_with_existing_unbucketed_table(spark, tmp_path):
    for bucket_cols in ((), ("src",)):
        table_spec = TableSpec(
            "src bigint, dst bigint", make_sum_merge("src"), bucket_cols
        )
        store = Store(Folder(spark, tmp_path / "table"), {"sums": table_spec})
        with store.loading() as load:
            load.write("sums", create_edges_df(spark, [(1, 2)]))
    assert collect_sorted_rows(store.read("sums")) == [(1, 4)]


def test_pagerank_iteration_does_not_shuffle_intra_block_partial_sums(spark):
    """Edges connect nearby IDs and rarely cross blocks, so little is shuffled beyond the ranks themselves."""
    edges_df = create_random_edges_df(spark, 20_000, 120_000).selectExpr(
        "src", "src + dst % 50 AS dst"
    )
    with pagerank_run(edges_df) as run:
        for _ in range(3):
            run.advance()
        with shuffles(spark) as metrics:
            run.advance()
    assert metrics["bytes"] < 20_000 * 1.25 * 8


def test_pagerank_run_keeps_only_ranks_when_explanations_are_disabled(spark):
    edges = generate_random_edges(5, 50, 200)
    with pagerank_run(create_edges_df(spark, edges), explained=False) as run:
        run.advance()
        run.advance()
    ranks = dict(collect_sorted_rows(run.ranks.drop("in_degree", "out_degree")))
    assert ranks == approx(brute_force.pagerank(edges, rounds=2), rel=1e-12)
