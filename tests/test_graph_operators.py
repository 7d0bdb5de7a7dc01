"""Test graph operators against known results and against brute-force implementations on random graphs."""

import random
from collections import Counter
from itertools import pairwise, permutations

import pytest
from pyspark.sql import functions as F
from pytest import approx

from linkfield.frames import create_small_dataframe
from linkfield.operators import (
    components,
    degrees,
    neighbours,
    paths,
    triangle_rules,
    triangles,
)
from linkfield.operators.communities import communities
from linkfield.operators.link_prediction import score_candidates
from linkfield.operators.numbering import with_row_number
from linkfield.operators.pagerank import pagerank, pagerank_run
from linkfield.operators.routes import PartitionedLinks
from linkfield.operators.skew import HotKeys, LookupTable
from linkfield.operators.traversal import hop_distances
from linkfield.operators.two_steps import TwoHopIndex, audiences, suggestions
from linkfield.plans.paths_sql import FOLLOW_SUGGESTIONS, TWO_HOP_AUDIENCE
from linkfield.session import HOT_KEY_THRESHOLD, configured
from linkfield.storage import scratch
from tests import brute_force
from tests.sql_support import assert_same_table, run_sql
from tests.tables import create_edges_df, generate_random_edges, collect_sorted_rows

ONE_TRIANGLE = [(1, 2), (2, 3), (3, 1), (3, 4), (4, 1), (2, 5)]


def create_path_graph(spark, num_edges: int):
    return spark.range(num_edges).selectExpr("id AS src", "id + 1 AS dst")


def get_max_partition_fraction(df) -> float:
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_hot_key_is_spread_across_partitions(spark, as_if_large):
    skewed_df = spark.range(3000).selectExpr(
        "id", "CASE WHEN id < 2000 THEN 0 WHEN id < 2990 THEN id END AS key"
    )
    lookup = LookupTable(
        spark.range(2500).selectExpr("id AS key", "2 * id AS double"), "key"
    )
    joined_df = lookup.attach(skewed_df, "key", "left", double="double")
    assert collect_sorted_rows(
        HotKeys.counted(skewed_df, "key").table.select("key")
    ) == [(0,)]
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup.table, "key", "left")
    )
    assert get_max_partition_fraction(joined_df) < 0.3


def test_thousands_of_hot_keys_are_all_salted(spark, either_scale):
    df = spark.range(75_000).selectExpr("id", "id % 2500 AS key")
    with configured(spark, {HOT_KEY_THRESHOLD.key: 8}):
        salted_df = HotKeys.counted(df, "key").sliced(df, "key", "id")
    key_stats_df = salted_df.groupBy("key").agg(
        F.count("*"), F.count_distinct("_slice") > 1
    )
    assert collect_sorted_rows(key_stats_df) == [(key, 30, True) for key in range(2500)]


def test_duplicate_edges_are_preserved_by_each_join_strategy(spark, either_scale):
    lookup = LookupTable(spark.range(3).selectExpr("id", "2 * id AS double"), "id")
    assert (
        collect_sorted_rows(
            lookup.attach_to_ends(create_edges_df(spark, [(1, 1)] * 20), "double")
        )
        == [(1, 1, 2, 2)] * 20
    )


@pytest.mark.parametrize("hub_edge", ["id, 0L", "0L, id", "5L, 0L"])
def test_hub_paths_are_spread_across_partitions(spark, as_if_large, hub_edge):
    hub_edges_df = spark.range(10, 9010).selectExpr(*hub_edge.split(", "))
    paths_df = paths.two_hop_paths(
        create_edges_df(spark, [(1, 0), (0, 2)]).union(hub_edges_df)
    )
    assert paths_df.count() == 9001
    assert get_max_partition_fraction(paths_df) < 0.35


def test_rows_are_numbered_across_partitions(spark, as_if_large):
    df = spark.range(1000).selectExpr("id", "int(id >= 900) AS part")
    numbered_rows = collect_sorted_rows(
        with_row_number(df, "n", [F.desc("id")], within=["part"], groups=2)
    )
    assert numbered_rows == [
        (i, 0, 900 - i) if i < 900 else (i, 1, 1000 - i) for i in range(1000)
    ]


def test_follower_counts_are_ranked_numerically_and_lexicographically(spark):
    counts_df = create_small_dataframe(
        spark,
        [(3, 100), (2, 80), (1, 9), (0, 80)],
        "account_id bigint, followers bigint",
    )
    ranking = collect_sorted_rows(degrees.follower_ranking(counts_df))
    assert ranking == [(0, 80, 2, 2), (1, 9, 4, 1), (2, 80, 3, 3), (3, 100, 1, 4)]


def test_pages_are_full_except_the_last(spark, either_scale):
    edges = generate_random_edges(1, 40, 300)
    follower_lists = {
        account: sorted(ids)
        for account, ids in brute_force.build_adjacency_lists(
            e[::-1] for e in edges
        ).items()
    }
    expected = [
        (a, i // 4 + 1, ids[i : i + 4])
        for a, ids in follower_lists.items()
        for i in range(0, len(ids), 4)
    ]
    assert collect_sorted_rows(
        neighbours.paginate_followers(create_edges_df(spark, edges), 4)
    ) == sorted(expected)


def test_two_hop_paths_optionally_include_closed_walks(spark):
    edges_df = create_edges_df(spark, [(1, 2), (2, 1), (1, 1)])
    assert collect_sorted_rows(paths.two_hop_paths(edges_df)) == [(1, 1, 2), (2, 1, 1)]
    assert paths.two_hop_paths(edges_df, returning=True).count() == 5


@pytest.mark.parametrize(
    ("edges", "hits"),
    [
        (ONE_TRIANGLE + [(1, 1)], (3, 4, 4, 3)),
        (ONE_TRIANGLE + [(1, 2)], (3, 6, 5, 0)),
        ([(1, 2)] * 3 + [(2, 3)], (0, 0, 0, 3)),
        ([(1, 2), (2, 1), (1, 1)], (0, 4, 4, 0)),
    ],
)
def test_triangle_rule_counts_with_duplicates_and_self_loops(spark, edges, hits):
    actual_df = triangle_rules.compare_rules(create_edges_df(spark, edges)).select(
        "rule", "hits"
    )
    assert dict(collect_sorted_rows(actual_df)) == dict(
        zip(triangle_rules.RULES, hits, strict=True)
    )


def test_triangle_rules_match_brute_force_on_random_graphs(spark):
    graphs = [
        generate_random_edges(seed, 2 + seed // 20, 4 + seed // 4) for seed in range(80)
    ]
    edges = [
        (10 * i + src, 10 * i + dst)
        for i, graph in enumerate(graphs)
        for src, dst in graph
    ]
    actual_df = triangle_rules.compare_rules(create_edges_df(spark, edges)).select(
        "rule", "hits"
    )
    assert dict(collect_sorted_rows(actual_df)) == brute_force.count_rule_hits(edges)


def test_triangle_counting_does_not_enumerate_hub_paths(spark):
    """The hub has ten billion two-hop paths through it, too many to enumerate."""
    hub_degree = 100_000
    edges_df = spark.range(1, hub_degree + 1).selectExpr(
        "stack(3, id, 0L, 0L, -id, -id, id) AS (src, dst)"
    )
    totals = triangle_rules.compute_totals_by_max_id(edges_df).first()
    assert totals["simple_hits"] == 3 * hub_degree
    assert totals["paths"] == hub_degree**2 + 2 * hub_degree
    assert (
        triangle_rules.count_closed_walks_by_join(edges_df, replicate=False).first()[
            "walks_hits"
        ]
        == 3 * hub_degree
    )


def test_audiences_and_suggestions_do_not_enumerate_hub_paths(spark):
    """Hubs 0 and -1 each have 3.6 billion two-hop paths through them, too many to enumerate."""
    num_followers = 60_000
    edges_df = spark.range(1, num_followers + 1).selectExpr(
        "stack(4, id, 0L, 0L, id, id, -1L, -1L, id) AS (src, dst)"
    )
    assert collect_sorted_rows(audiences(edges_df).select("audience").distinct()) == [
        (num_followers + 1,)
    ]
    suggestions_df = suggestions(edges_df, 3).filter("account_id IN (0, 2)")
    assert collect_sorted_rows(suggestions_df) == [
        (0, -1, num_followers, 1),
        (2, 1, 2, 1),
        (2, 3, 2, 2),
        (2, 4, 2, 3),
    ]


def test_audiences_and_suggestions_match_sql_with_overlapping_hubs(
    spark, as_if_large, tmp_path
):
    rng = random.Random(5)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(500)] + [
        (7, i) for i in range(60)
    ]
    for hub in (10, 150, 299):
        edges += [(follower, hub) for follower in rng.sample(range(300), 120)]
        edges += [(hub, followee) for followee in rng.sample(range(300), 120)]
    edges_df = create_edges_df(spark, [*edges, (7, 10)])
    assert TwoHopIndex(edges_df).bridges.rows == 3
    results = {
        TWO_HOP_AUDIENCE: audiences(edges_df),
        FOLLOW_SUGGESTIONS: suggestions(edges_df, 5),
    }
    for sql, actual_df in results.items():
        assert_same_table(
            actual_df.toArrow(), run_sql(tmp_path, sql, follow_edges=edges_df.toArrow())
        )


def test_paths_through_many_overlapping_hubs_are_not_materialized(
    spark, tmp_path, monkeypatch
):
    rng, hubs = random.Random(6), range(-70, 0)
    edges = [
        (follower, hub) for hub in hubs for follower in rng.sample(range(700), 200)
    ]
    edges += [
        (hub, followee)
        for hub in hubs
        for followee in rng.sample(range(600, 1300), 200)
    ]
    edges_df = create_edges_df(spark, edges + generate_random_edges(7, 1300, 300))
    measurements = []
    original_measured = scratch.measured

    def measured_spy(df, **metrics):
        measurements.append(original_measured(df, **metrics))
        return measurements[-1]

    monkeypatch.setattr(scratch, "measured", measured_spy)
    with configured(spark, {HOT_KEY_THRESHOLD.key: 300}):
        assert TwoHopIndex(edges_df).bridges.rows == 70
        results = {
            TWO_HOP_AUDIENCE: audiences(edges_df),
            FOLLOW_SUGGESTIONS: suggestions(edges_df, 5),
        }
    for sql, actual_df in results.items():
        assert_same_table(
            actual_df.toArrow(), run_sql(tmp_path, sql, follow_edges=edges_df.toArrow())
        )
    assert (
        max(observation.get["rows"] for _, observation in measurements) < 700 * 700 / 2
    )


def test_triangle_core_matches_brute_force(spark, either_scale):
    triangle_edges = (
        [(900, i) for i in range(1000, 1020)]
        + [(i, 901) for i in range(1000, 1020)]
        + [(901, 900)]
    )
    edges = (
        generate_random_edges(8, 60, 560)
        + triangle_edges
        + [(900, 1), (1, 2), (2, 900), (900, 3), (3, 2)]
    )
    expected = brute_force.core(edges, 3)
    assert (
        expected
        and dict(collect_sorted_rows(triangles.core(create_edges_df(spark, edges), 3)))
        == expected
    )


def test_long_triangle_strip_is_pruned_within_partitions(spark, monkeypatch):
    calls, original_less = [], triangles._less
    monkeypatch.setattr(
        triangles, "_less", lambda *args: calls.append(1) or original_less(*args)
    )
    strip_edges = [
        edge for i in range(500) for j in (1, 2) for edge in ((i, i + j), (i + j, i))
    ]
    assert (
        collect_sorted_rows(triangles.core(create_edges_df(spark, strip_edges), 3))
        == []
    )
    assert len(calls) == 2


def test_three_vote_rule_labels_matches_misses_and_false_positives(spark):
    edges = [(1, 2)] * 3 + [
        (2, 3),
        (5, 4),
        (4, 6),
        (6, 5),
        (7, 8),
        (7, 8),
        (8, 9),
        (9, 7),
    ]
    votes_df = triangles.count_votes(paths.two_hop_paths(create_edges_df(spark, edges)))
    assert collect_sorted_rows(votes_df) == [
        (1, 2, 3, 3, "invented"),
        (4, 6, 5, 3, "found"),
        (7, 8, 9, 5, "lost"),
    ]


def test_pagerank_of_a_small_graph(spark):
    ranks_df = pagerank(create_edges_df(spark, ONE_TRIANGLE), rounds=2).select(
        "account_id", "pagerank"
    )
    assert dict(collect_sorted_rows(ranks_df)) == approx(
        {1: 0.245305, 2: 0.32648, 3: 0.15478, 4: 0.118655, 5: 0.15478}
    )


def test_pagerank_converges_with_rank_sinks_of_varying_period(spark):
    sink_edges = [
        (100 * n + i, 100 * n + (i + 1) % n) for n in (1, 2, 4, 5, 7) for i in range(n)
    ]
    edges = (
        generate_random_edges(3, 30, 90)
        + sink_edges
        + [(0, 100 * n) for n in (1, 2, 4, 5, 7)]
    )
    with pagerank_run(create_edges_df(spark, edges), damping=0.7) as run:
        run.settle(relative_error=0.001)
    expected = brute_force.pagerank(edges, rounds=200, damping=0.7)
    assert dict(
        collect_sorted_rows(run.ranks.select("account_id", "pagerank"))
    ) == approx(expected, rel=0.001)


def test_pagerank_is_correct_after_cache_is_cleared(spark):
    with pagerank_run(create_edges_df(spark, ONE_TRIANGLE)) as run:
        for _ in range(3):
            run.advance()
            spark.catalog.clearCache()
    ranks = dict(collect_sorted_rows(run.ranks.select("account_id", "pagerank")))
    assert ranks == approx(brute_force.pagerank(ONE_TRIANGLE, rounds=3))


def test_pagerank_does_not_modify_caller_session_config(spark):
    original_conf = spark.conf.getAll
    with pagerank_run(create_edges_df(spark, ONE_TRIANGLE)) as run:
        run.advance()
        assert spark.conf.getAll == original_conf
    assert run.ranks.sparkSession is spark


def test_personalized_pagerank_is_empty_when_no_source_is_in_graph(spark):
    unknown_accounts_df = create_small_dataframe(
        spark, [[99], [None]], "account_id bigint"
    )
    assert (
        pagerank(
            create_edges_df(spark, ONE_TRIANGLE), 3, favourites=unknown_accounts_df
        ).count()
        == 0
    )


def test_long_path_is_one_weak_component(spark):
    components_df = components.weak_components(
        create_path_graph(spark, 30_000).repartition(7, "src")
    )
    assert collect_sorted_rows(components_df) == [
        (account, 0, 30_001) for account in range(30_001)
    ]


def test_long_cycle_converges_to_one_strong_component_in_few_supersteps(
    spark, monkeypatch
):
    calls, original_send = [], PartitionedLinks.send
    monkeypatch.setattr(
        PartitionedLinks, "send", lambda *args: calls.append(1) or original_send(*args)
    )
    edges_df = create_path_graph(spark, 2000).union(create_edges_df(spark, [(2000, 3)]))
    expected = [(a, a, 1, False) if a < 3 else (a, 3, 1998, True) for a in range(2001)]
    with configured(spark, {HOT_KEY_THRESHOLD.key: 1000}):
        assert collect_sorted_rows(components.strong_components(edges_df)) == expected
    assert 0 < len(calls) < 60


@pytest.mark.parametrize("piece_edges", [8, 50_000])
def test_strong_components_match_brute_force(spark, monkeypatch, piece_edges):
    monkeypatch.setattr(components, "LEADERS", 2)
    chained_cycles = [
        e for i in range(200, 212, 2) for e in ((i, i + 1), (i + 1, i), (i + 1, i + 2))
    ]
    edges = generate_random_edges(4, 120, 170) + chained_cycles
    with configured(spark, {HOT_KEY_THRESHOLD.key: piece_edges}):
        actual_df = components.strong_components(create_edges_df(spark, edges))
    assert collect_sorted_rows(actual_df) == brute_force.strong_components(edges)


def test_hop_distances_use_nearest_source_and_break_ties_by_lowest_id(spark):
    edges_df = create_edges_df(
        spark, [*pairwise([9, 10, 11, 12]), (1, 2), (2, 11), (2, 10), (20, 1)]
    )
    distances_df = hop_distances(
        edges_df, create_small_dataframe(spark, [[9], [1], [77]], "account_id bigint")
    )
    assert collect_sorted_rows(distances_df) == [
        (1, 0, 1),
        (2, 1, 1),
        (9, 0, 9),
        (10, 1, 9),
        (11, 2, 1),
        (12, 3, 1),
    ]


def test_later_hops_do_not_rewrite_previously_visited_accounts(spark, monkeypatch):
    checkpoint_row_counts = []
    original_succeeded_by = scratch.Checkpoint.succeeded_by

    def succeeded_by_spy(checkpoint, df, **metrics):
        checkpoint_row_counts.append(checkpoint.rows)
        return original_succeeded_by(checkpoint, df, **metrics)

    monkeypatch.setattr(scratch.Checkpoint, "succeeded_by", succeeded_by_spy)
    edges_df = (
        create_path_graph(spark, 8)
        .union(spark.range(100, 3100).selectExpr("0L", "id"))
        .union(create_edges_df(spark, [(8, 100)]))
    )
    with configured(spark, {HOT_KEY_THRESHOLD.key: 1000}):
        distances_df = hop_distances(edges_df, spark.range(1).toDF("account_id"))
    assert collect_sorted_rows(distances_df) == [(i, i, 0) for i in range(9)] + [
        (i, 1, 0) for i in range(100, 3100)
    ]
    assert sum(checkpoint_row_counts) < 3100


def test_long_path_modularity_is_comparable_to_sequential_louvain(spark):
    edges = list(pairwise(range(5001)))
    labels = dict(
        collect_sorted_rows(
            communities(create_path_graph(spark, 5000)).drop("community_size")
        )
    )
    assert brute_force.modularity(edges, labels) > 0.98 * brute_force.modularity(
        edges, brute_force.louvain(edges)
    )


def test_cliques_sharing_a_hub_remain_separate_communities(spark):
    cliques = [range(start, start + 8) for start in range(10, 70, 10)]
    edges = [edge for clique in cliques for edge in permutations(clique, 2)]
    edges += [(member, 999) for clique in cliques for member in clique]
    labels = dict(
        collect_sorted_rows(
            communities(create_edges_df(spark, edges)).drop("community_size")
        )
    )
    assert [{labels[member] for member in clique} for clique in cliques] == [
        {c[0]} for c in cliques
    ]


def test_link_prediction_learns_reciprocity_when_path_counts_are_equal(spark):
    """Every candidate pair has one two-hop path, so only the reverse edge predicts a follow."""
    triples = [(3 * i, 3 * i + 1, 3 * i + 2) for i in range(400)]
    edges = [edge for triple in triples for edge in pairwise(triple)] + [
        (z, x) for x, _, z in triples[:200]
    ]
    observed_df = create_edges_df(spark, [(x, z) for x, _, z in triples[:100]])
    scores = {
        row[:2]: row[3]
        for row in score_candidates(
            create_edges_df(spark, edges), observed_df
        ).collect()
    }
    held_out_scores, negative_scores = (
        [scores[x, z] for x, _, z in subset]
        for subset in (triples[100:200], triples[200:])
    )
    assert brute_force.area_under_roc(held_out_scores, negative_scores) == 1
