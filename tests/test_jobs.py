"""Tests for batch job outputs and restart behavior. Malformed input lines are synthetic."""

import json
import shutil
from contextlib import contextmanager
from datetime import datetime
from itertools import islice

import pytest
from pytest import approx

from linkfield.frames import create_small_dataframe
from linkfield.jobs import (
    clustering,
    edge_tables,
    followers,
    incidents,
    pagerank,
    triangles,
)
from linkfield.operators.pagerank import PageRank
from linkfield.session import MAX_COLLECTED_VALUES, configured
from linkfield.sources.positions import read_centers
from linkfield.sources.tables import SCHEMAS
from linkfield.storage.folders import Folder
from tests import brute_force
from tests.tables import (
    INCIDENT_CSV_HEADER,
    create_edges_df,
    read_output_lines,
    generate_random_edges,
    collect_sorted_rows,
    write_parquet,
    write_text,
)

TWO_CLUSTERS = [(0, 0), (0, 2), (2, 0), (10, 10), (10, 12), (12, 10)]


class SimulatedFailure(Exception):
    pass


def stop(*_):
    raise SimulatedFailure


@contextmanager
def stopping_while_moving(monkeypatch, name: str):
    """Simulate a failed object store rename of folder ``name``, with everything but the data files copied."""
    original_move_to = Folder._move_to

    def fail_after_partial_copy(staging: Folder, target: Folder) -> None:
        if not target.path.endswith(f"/{name}"):
            return original_move_to(staging, target)
        shutil.copytree(
            staging.path, target.path, ignore=shutil.ignore_patterns("part-*")
        )
        stop()

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(Folder, "_move_to", fail_after_partial_copy)
        yield


def make_change_row(change_id, src, dst, kind, day):
    return change_id, src, dst, kind, datetime(2024, 3, day), datetime(2024, 3, 30)


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def text(tmp_path):
    return lambda **files: write_text(tmp_path / "in", **files)


@pytest.fixture
def points_and_centers(tmp_path):
    points = [
        (i, None, None, *position)
        for i, position in enumerate([*TWO_CLUSTERS, (None, 1)])
    ]
    centers = [(2, 7, 10, 10), (1, 0, 0, 0), (2, 3, 0, 0)]
    return (
        write_parquet(tmp_path / "points.parquet", "incident_points", points),
        write_parquet(tmp_path / "centers.parquet", "start_centers", centers),
    )


def test_filter_edges_is_idempotent(spark, text, tmp_path):
    source = text(a="1,2 1,2\n01,1000\n1001,1\n", b="x\n-5,0,\n")
    filtered_df = followers.filter_edges(spark, source, tmp_path / "once")
    assert sorted(read_output_lines(tmp_path / "once")) == [
        "-5,0",
        "1,1000",
        "1,2",
        "1,2",
    ]
    assert collect_sorted_rows(
        followers.filter_edges(spark, tmp_path / "once", tmp_path / "twice")
    ) == collect_sorted_rows(filtered_df)


def test_rankings_are_sorted_across_files_and_reuse_counts(
    spark, as_if_large, text, out, monkeypatch
):
    source = text(a="0,1\n" * 9 + "0,2\n" * 80, b="0,3\n" * 100 + "0,4\n" * 9)
    followers.rank_followers(spark, source, out)
    monkeypatch.setattr(followers, "read_edges", stop)
    followers.rank_followers(spark, source, out, textual=True)
    assert sorted(read_output_lines(out / "counts")) == ["1,9", "2,80", "3,100", "4,9"]
    assert len(list((out / "ranking").glob("part-*"))) > 1
    assert read_output_lines(out / "ranking") == ["3 100", "2 80", "1 9", "4 9"]
    assert read_output_lines(out / "text_ranking") == ["1 9", "4 9", "2 80", "3 100"]


def test_malformed_lines_are_written_as_none(spark, text, out):
    followers.count_by_line(spark, text(a="1,2\n3,2\nx\n4,5,6\n1,02\n"), out)
    assert sorted(read_output_lines(out)) == ["(02,1)", "(2,2)", "(None,2)"]


def test_short_tokens_fail_in_strict_mode_and_are_quarantined_otherwise(
    spark, text, out
):
    source = text(a="1,2 4,5,6\n3,2 x\n")
    with pytest.raises(Exception, match="record too short: x"):
        followers.count_by_token(spark, source, out, strict=True)
    assert [path.name for path in out.parent.iterdir()] == ["in"]
    assert collect_sorted_rows(followers.count_by_token(spark, source, out)) == [
        ("2", 2),
        ("5", 1),
    ]
    assert collect_sorted_rows(spark.read.parquet(str(out / "short_tokens"))) == [
        (2, "a.txt", "x")
    ]


def test_staged_count_resumes_after_last_completed_stage(spark, text, out, monkeypatch):
    source = text(a="1,2 1,2 2,3 3,1 3,2000 2000,2\n")
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(triangles, "closed_paths", stop)
        triangles.count_in_stages(spark, source, out, max_id=1000)
    monkeypatch.setattr(triangles, "read_edges", stop)
    monkeypatch.setattr(triangles, "distinct_two_paths", stop)
    assert collect_sorted_rows(
        triangles.count_in_stages(spark, source, out, max_id=1000)
    ) == [(3, 3, 3, 1)]
    assert sorted(read_output_lines(out / "edges")) == ["1,2", "2,3", "3,1"]
    for stage in ("paths", "closed_paths"):
        assert sorted(read_output_lines(out / stage)) == ["1,2,3", "2,3,1", "3,1,2"]


def test_vote_job_reruns_partially_written_stage(spark, text, out, monkeypatch):
    source = text(a="1,2 1,2 1,2 2,3 2,1 3,2000\n")
    with stopping_while_moving(monkeypatch, "paths"):
        triangles.list_by_votes(spark, source, out, max_id=1000)
    with pytest.raises(ValueError, match="is incomplete"):
        followers.filter_edges(spark, out / "paths", out.parent / "filtered")
    monkeypatch.setattr(triangles, "read_edges", stop)
    verdicts_df = triangles.list_by_votes(
        spark, source, out, max_id=1000, returning=True
    )
    assert collect_sorted_rows(verdicts_df) == [(1, 2, 3, 3, "invented")]
    assert (read_output_lines(out / "paths"), read_output_lines(out / "triples")) == (
        ["1,2,3"] * 3,
        ["1,2,3"],
    )
    assert (
        sorted(read_output_lines(out / "returning_paths"))
        == ["1,2,1"] * 3 + ["2,1,2"] * 3
    )


def test_pagerank_does_not_resume_from_partial_checkpoint(
    spark, text, tmp_path, monkeypatch
):
    edges = [(1, 2), (2, 3), (3, 1), (3, 4)]
    settings = {"tolerance": 0.05, "save_every": 1}
    source = text(a=" ".join(f"{src},{dst}" for src, dst in edges))
    with stopping_while_moving(monkeypatch, "round-0002"):
        pagerank.rank_until_converged(spark, source, tmp_path / "out", **settings)
    ranks = collect_sorted_rows(
        pagerank.rank_until_converged(spark, source, tmp_path / "out", **settings)
    )
    assert {account: rank for account, rank, _ in ranks} == approx(
        brute_force.pagerank(edges, ranks[0][2])
    )


def test_partially_written_load_is_retried(spark, text, out, monkeypatch):
    edge_tables.load_edge_files(spark, text(a="1,2\n"), out)
    with stopping_while_moving(monkeypatch, "load-00000001"):
        edge_tables.load_edge_files(spark, text(b="3,4\n"), out)
    assert collect_sorted_rows(
        edge_tables.load_edge_files(spark, text(), out).select("src", "dst")
    ) == [(1, 2), (3, 4)]


@pytest.mark.parametrize("method", ["intersect", "shuffle", "replicate"])
def test_count_walks_respects_max_id_for_each_method(spark, text, out, method):
    source = text(a="1,2\n1,2,x\n2,3\n3,1\n3,2000\n2000,2\n1, 2\n\n")
    assert collect_sorted_rows(
        triangles.count_walks(spark, source, out, max_id=1000, method=method)
    ) == [(4, 6, 2, 2)]


def test_count_walks_fails_on_malformed_line_in_strict_mode(spark, text, out):
    with pytest.raises(Exception, match="malformed edge line: 5000,x"):
        triangles.count_walks(
            spark, text(a="1,2\n5000,x\n"), out, max_id=10, strict=True
        )
    assert not out.exists()


def test_duplicate_closing_edges_do_not_inflate_probe_count(spark, text, out):
    assert collect_sorted_rows(
        triangles.count_by_probe(spark, text(a="1,2 1,2 2,3 3,1"), out)
    ) == [(4, 5, 1)]


def test_rank_chains_checkpoints_and_reuses_iterations(spark, out):
    pagerank.rank_chains(spark, out, length=2, rounds=1)
    assert sorted(read_output_lines(out / "heads")) == ["1", "3"]
    initial_state = sorted(read_output_lines(out / "round-0000"))
    assert initial_state == [
        "1-V:2,R:0.25",
        "2-V:0,R:0.25",
        "3-V:4,R:0.25",
        "4-V:0,R:0.25",
    ]
    original_files = sorted((out / "round-0001").iterdir())
    ranks = [
        rank
        for _, _, rank in collect_sorted_rows(
            pagerank.rank_chains(spark, out, length=2, rounds=2)
        )
    ]
    assert ranks == approx([0.18890625, 0.31109375] * 2)
    assert sorted((out / "round-0001").iterdir()) == original_files


def test_small_ranks_are_preserved_between_iterations(spark, text, out):
    ranks = collect_sorted_rows(
        pagerank.rank_chains(spark, out, length=600, heads=text(heads="1\n601\n"))
    )
    assert len(ranks) == 1200
    assert sum(rank for _, _, rank in ranks) == approx(1)


def test_square_chains_are_written_as_tuples(spark, out):
    pagerank.rank_square(spark, out, k=2)
    written_ranks = dict(
        map(float, line.strip("()").split(",")) for line in read_output_lines(out)
    )
    assert written_ranks == approx({1: 0.14375, 2: 0.35625, 3: 0.14375, 4: 0.35625})


def test_resume_accepts_its_own_output(spark, text, tmp_path):
    source = text(a="1-V:9,R:0.9\n2-V:0,R:2.5E-4\ntorn\n", b="1-V:2,R:0.5\n")
    expected = collect_sorted_rows(
        pagerank.resume(spark, source, tmp_path / "both", rounds=2)
    )
    resumed = collect_sorted_rows(
        pagerank.resume(
            spark, tmp_path / "both" / "round-0001", tmp_path / "second", rounds=1
        )
    )
    assert resumed == expected
    assert [row[:2] for row in expected] == [(1, 2), (2, 0)]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "both" / "rejected"))
    ) == [(3, "a.txt", "torn")]


def test_rank_until_converged_resumes_from_last_checkpoint(
    spark, text, tmp_path, monkeypatch
):
    source = text(a="1,2 2,3 3,1 3,4 4,1 2,5")
    settings = {"tolerance": 0.01, "save_every": 2}
    expected = collect_sorted_rows(
        pagerank.rank_until_converged(spark, source, tmp_path / "whole", **settings)
    )
    calls, original_advance = [], PageRank.advance

    def fail_on_fourth_iteration(run):
        calls.append(run)
        return stop() if len(calls) == 4 else original_advance(run)

    monkeypatch.setattr(PageRank, "advance", fail_on_fourth_iteration)
    with pytest.raises(SimulatedFailure):
        pagerank.rank_until_converged(spark, source, tmp_path / "stopped", **settings)
    for _ in range(2):
        resumed = collect_sorted_rows(
            pagerank.rank_until_converged(
                spark, source, tmp_path / "stopped", **settings
            )
        )
        assert resumed == [approx(row) for row in expected]
    assert len(calls) == 4 + expected[0][2] - 2


def test_refresh_adds_and_removes_accounts_and_starts_from_stored_ranks(
    spark, out, monkeypatch
):
    table = pagerank.RankTable(spark, out)
    edges = [(1, 2), (2, 1), (1, 4), (4, 5)]
    table.replace(
        create_small_dataframe(
            spark, [(1, 0.3), (2, 0.2), (3, 0.5)], pagerank.RANK_SCHEMA
        )
    )
    table.refresh(create_edges_df(spark, edges))
    assert dict(collect_sorted_rows(table.ranks())) == approx(
        brute_force.pagerank(edges, 200), rel=0.01
    )
    calls, original_advance = [], PageRank.advance
    monkeypatch.setattr(
        PageRank, "advance", lambda run: calls.append(run) or original_advance(run)
    )
    table.refresh(create_edges_df(spark, edges))
    assert len(calls) == 1


def test_warm_start_needs_fewer_iterations_than_cold_start(
    spark, tmp_path, monkeypatch
):
    common_edges = generate_random_edges(1, 40, 120) + [(0, 50), (50, 51), (51, 50)]
    old_edges = [*common_edges, (60, 1)]
    new_edges = [*common_edges, (61, 1)]
    old_path = write_parquet(tmp_path / "before.parquet", "follow_edges", old_edges)
    new_path = write_parquet(tmp_path / "after.parquet", "follow_edges", new_edges)
    pagerank.rank_until_converged(spark, old_path, tmp_path / "warm", tolerance=0.001)
    calls = []
    original_advance = PageRank.advance
    iterations = {}
    monkeypatch.setattr(
        PageRank, "advance", lambda run: calls.append(run) or original_advance(run)
    )
    for mode in ("warm", "cold"):
        ranks = dict(
            collect_sorted_rows(
                pagerank.refresh_ranks(
                    spark, new_path, tmp_path / mode, relative_error=0.1
                )
            )
        )
        assert ranks == approx(brute_force.pagerank(new_edges, 200), rel=0.1)
        iterations[mode] = calls.count(calls[-1])
    assert iterations["warm"] < iterations["cold"]


def test_rank_table_accepts_only_compatible_schemas(spark, text, tmp_path):
    ranks_df = create_small_dataframe(
        spark, [(1, 0.5, "x")], "account_id int, pagerank float, note string"
    )
    ranks_df.write.parquet(f"{tmp_path}/ranks")
    assert collect_sorted_rows(
        pagerank.RankTable(spark, tmp_path / "ranks").ranks()
    ) == [(1, 0.5)]
    write_parquet(tmp_path / "edges" / "a.parquet", "follow_edges", [])
    for invalid_path in (tmp_path / "edges", text(a="1,0.5")):
        with pytest.raises(
            ValueError, match="holds no table of account_id and pagerank"
        ):
            pagerank.refresh_ranks(spark, text(), invalid_path)


def test_clean_locations_writes_single_file(spark, text, out):
    source = text(
        a=f'{INCIDENT_CSV_HEADER}\n1,"(34.05, -118.24)"\n', b='2,"(, x)"\n3,\n'
    )
    incidents.clean_locations(spark, source, out, single_file=True)
    assert len(list(out.glob("part-*"))) == 1
    assert sorted(read_output_lines(out)) == [",x", "34.05,-118.24"]


def test_fit_hotspots_reuses_completed_cleaning_stage(
    spark, text, points_and_centers, out, monkeypatch
):
    source = text(
        a="\n".join(
            [INCIDENT_CSV_HEADER, *(f'1,"{position}"' for position in TWO_CLUSTERS)]
        )
    )
    args = spark, source, points_and_centers[1], out, 2
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(incidents, "fit_from", stop)
        incidents.fit_hotspots(*args)
    monkeypatch.setattr(incidents, "read_lines", stop)
    for _ in range(2):
        assert collect_sorted_rows(
            incidents.fit_hotspots(*args).select("cluster_no", "points")
        ) == [(3, 3), (7, 3)]
    assert "12.0,10.0" in read_output_lines(out / "cleaned" / "positions")
    skipped_df = spark.read.parquet(str(out / "cleaned" / "skipped"))
    assert collect_sorted_rows(skipped_df) == [
        (1, "a.txt", INCIDENT_CSV_HEADER, "no_location")
    ]


def test_resumed_sweep_fits_only_remaining_k_values(spark, text, tmp_path, monkeypatch):
    source = text(a="\n".join(f"{lat},{lon}" for lat, lon in TWO_CLUSTERS))
    settings = {"max_k": 7, "export_k": 2}
    expected = collect_sorted_rows(
        clustering.sweep(spark, source, tmp_path / "whole", **settings)
    )
    assert [row[0] for row in expected] == [1, 2, 3, 4, 5, 6]
    assert sorted(read_output_lines(tmp_path / "whole" / "composition")) == [
        "(0,3)",
        "(1,3)",
    ]
    assert [
        len(read_output_lines(tmp_path / "whole" / "members" / f"cluster_no={i}"))
        for i in (0, 1)
    ] == [3, 3]
    model_counts = []
    original_lloyd = clustering.lloyd

    def fail_once_after_two_models(points, starts, until):
        model_counts.append(len(starts))
        finished = (step for step in original_lloyd(points, starts, until) if step[2])
        yield from islice(finished, 2)
        yield from stop() if len(model_counts) == 1 else finished

    monkeypatch.setattr(clustering, "lloyd", fail_once_after_two_models)
    with pytest.raises(SimulatedFailure):
        clustering.sweep(spark, source, tmp_path / "stopped", **settings)
    assert (
        collect_sorted_rows(
            clustering.sweep(spark, source, tmp_path / "stopped", **settings)
        )
        == expected
    )
    assert model_counts == [6, 4]


def test_extending_k_list_writes_only_new_partitions(spark, text, tmp_path, out):
    source = text(a=" ".join(f"{lat},{lon}" for lat, lon in TWO_CLUSTERS))
    clustering.cluster_for_listed_ks(
        spark, source, write_text(tmp_path / "ks", a="1\n7\nx\n"), out
    )
    original_files = sorted((out / "points" / "k=1").iterdir())
    clusters_df = clustering.cluster_for_listed_ks(
        spark, source, write_text(tmp_path / "ks", b="02\n"), out
    )
    assert collect_sorted_rows(clusters_df.select("k", "points")) == [
        (1, 6),
        (2, 3),
        (2, 3),
    ]
    assert sorted(path.name for path in (out / "points").iterdir()) == ["k=1", "k=2"]
    assert sorted((out / "points" / "k=1").iterdir()) == original_files
    assert sorted(read_output_lines(out / "points" / "k=1")) == sorted(
        f"0,{lat}.0,{lon}.0" for lat, lon in TWO_CLUSTERS
    )
    assert json.loads((out / "models" / "k-1.json").read_text())["sse"] == approx(
        310.666667
    )


def test_export_composition_preserves_stored_cluster_numbers(
    spark, points_and_centers, out
):
    clustering.export_composition(spark, *points_and_centers, out, k=2)
    assert read_output_lines(out / "composition") == ["(3,3)", "(7,3)"]
    assert sorted(read_output_lines(out / "members" / "cluster_no=3")) == [
        "0,0.0,0.0",
        "1,0.0,2.0",
        "2,2.0,0.0",
    ]
    assert read_centers(spark, out / "centers", 2).positions[:, 0] == approx(
        [2 / 3, 32 / 3]
    )


def test_elbow_table_is_written_sorted_by_k(spark, points_and_centers, out):
    report_df = clustering.export_elbow_table(spark, *points_and_centers, out)
    assert [line[:6] for line in read_output_lines(out)] == ["1,310.", "2,10.6"]
    assert collect_sorted_rows(
        clustering.read_sse_curve(spark, out)
    ) == collect_sorted_rows(report_df.select("k", "sse"))


def test_finds_elbow_of_external_sse_curve(spark, text):
    report_df = clustering.elbow_of_curve(spark, text(a="3.0,8\n1,100.0\n2.0,1e1\n"))
    assert collect_sorted_rows(report_df) == [
        (1, 100, None, False),
        (2, 10, 0.1, True),
        (3, 8, 0.8, False),
    ]


def test_k_list_exceeding_collect_limit_is_fitted_in_batches(
    spark, text, tmp_path, out
):
    source = text(a=" ".join(f"{lat},{lon}" for lat, lon in TWO_CLUSTERS))
    k_list_path = write_text(tmp_path / "ks", a="1\n2\n3\n")
    with configured(spark, {MAX_COLLECTED_VALUES.key: 20}):
        clusters_df = clustering.cluster_for_listed_ks(spark, source, k_list_path, out)
    assert collect_sorted_rows(clusters_df.groupBy("k").sum("points")) == [
        (1, 6),
        (2, 6),
        (3, 6),
    ]


def test_fit_at_elbow_selects_true_cluster_count(spark, tmp_path, out):
    corners = [(0, 0), (0, 50), (50, 0), (50, 50)]
    positions = [
        (lat + dlat / 10, lon + dlon / 10)
        for lat, lon in corners
        for dlat, dlon in TWO_CLUSTERS
    ]
    rows = [(i, None, None, *position) for i, position in enumerate(positions)]
    source = write_parquet(tmp_path / "in.parquet", "incident_points", rows)
    clusters_df = clustering.fit_at_elbow(spark, source, out)
    assert collect_sorted_rows(clusters_df.select("k", "points")) == [(4, 6)] * 4
    assert len(read_output_lines(out / "curve")) == 10


def test_each_edge_file_is_loaded_exactly_once(spark, text, out):
    edge_tables.load_edge_files(spark, text(a="x 1,2\n"), out)
    for _ in range(2):
        loaded_df = edge_tables.load_edge_files(spark, text(b="1,2 3,y\n"), out)
        uri_a, uri_b = (f"file:{text()}/{name}.txt" for name in "ab")
        assert collect_sorted_rows(loaded_df) == [
            (1, 2, uri_a, 1, 2),
            (2, 1, uri_b, 1, 2),
        ]
    rejected_df = spark.read.parquet(str(out / "load-*" / "rejected"))
    assert collect_sorted_rows(rejected_df) == [
        (1, 1, uri_a, "x", "wrong_arity"),
        (2, 2, uri_b, "3,y", "bad_ids"),
    ]


def test_edge_files_with_same_name_are_loaded_with_unique_line_ids(
    spark, tmp_path, out
):
    for day, files in enumerate(
        [{"edges": "1,2\n3,4\n"}, {"edges": "5,6\n"}, {"a": "7,8\n", "b": "9,9"}]
    ):
        loaded_df = edge_tables.load_edge_files(
            spark, write_text(tmp_path / f"day{day}", **files), out
        )
    assert collect_sorted_rows(loaded_df.select("line_id", "src")) == [
        (1, 1),
        (2, 3),
        (3, 5),
        (4, 7),
        (5, 9),
    ]
    assert collect_sorted_rows(
        edge_tables.load_edge_files(spark, tmp_path / "day1" / "edges.txt", out)
    ) == collect_sorted_rows(loaded_df)
    with pytest.raises(ValueError, match="line 3 of"):
        edge_tables.load_edge_files(
            spark,
            write_parquet(tmp_path / "c.parquet", "edge_lines", [(3, "c", "1,1")]),
            out,
        )


def test_upsert_is_consistent_for_individual_files_and_whole_folder(spark, text, out):
    folder = text(
        a=f"{INCIDENT_CSV_HEADER}\ntorn\n7,2024-05-02,,,from a,,,\n",
        b="7,2024-05-02,,,from b,,,\n",
    )
    table = incidents.IncidentTable(spark, out)
    states = []
    for source in (f"{folder}/b.txt", f"{folder}/a.txt", folder):
        incidents.upsert_reports(spark, source, out)
        states.append(
            (
                collect_sorted_rows(table.reports().select("line_id", "offence")),
                table.rejected().count(),
            )
        )
    assert states == [([(1, "from b")], 0), ([(1, "from b")], 1), ([(1, "from b")], 1)]


def test_interrupted_renumbering_preserves_published_snapshot(
    spark, tmp_path, out, monkeypatch
):
    published_df = edge_tables.renumber_accounts(
        spark, write_text(tmp_path / "old", a="70,-5 70,-5 9,9 0,70"), out
    )
    assert collect_sorted_rows(published_df) == [
        (1, 2, 70, -5),
        (1, 2, 70, -5),
        (3, 3, 9, 9),
        (4, 1, 0, 70),
    ]
    assert sorted(read_output_lines(out / "snapshot-00000000" / "edges")) == [
        "1,2",
        "1,2",
        "3,3",
        "4,1",
    ]
    source = write_text(tmp_path / "new", a="8,6")
    with stopping_while_moving(monkeypatch, "snapshot-00000001"):
        edge_tables.renumber_accounts(spark, source, out)
    assert collect_sorted_rows(
        edge_tables.read_renumbered(spark, out)
    ) == collect_sorted_rows(published_df)
    assert collect_sorted_rows(edge_tables.renumber_accounts(spark, source, out)) == [
        (2, 1, 8, 6)
    ]


def test_compaction_reports_dropped_row_counts(spark, tmp_path, out):
    rows = [(1, 2)] * 3 + [(2, 1), (4, 4), (None, 1), (None, None), (None, None)]
    source = write_parquet(tmp_path / "in.parquet", "follow_edges", rows)
    compacted_df = edge_tables.compact_edges(spark, source, out)
    assert collect_sorted_rows(compacted_df) == [(1, 2, 3), (2, 1, 1)]
    assert json.loads((out / "_report.json").read_text()) == {
        "null_rows": 3,
        "self_follows": 1,
        "repeats": 2,
    }


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 1, 0)])
def test_merge_is_idempotent_and_order_independent(spark, out, order):
    batches = [
        [
            make_change_row(1, 1, 9, "unfollow", 5),
            make_change_row(2, 3, 9, "follow", 5),
            make_change_row(3, 4, 8, "follow", 1),
        ],
        [
            make_change_row(4, 1, 9, "follow", 2),
            make_change_row(5, 4, 8, "unfollow", 1),
            make_change_row(6, 2, 9, "mute", 9),
        ],
    ]
    table = edge_tables.FollowTable(spark, out)
    table.create(create_edges_df(spark, [(1, 9), (1, 9), (2, 9)]), keep_counts=True)
    for batch_index in order:
        table.merge(
            create_small_dataframe(
                spark, batches[batch_index], SCHEMAS["follow_changes"]
            )
        )
    assert collect_sorted_rows(table.edges()) == [(2, 9, None), (3, 9, 2)]
    assert collect_sorted_rows(table.counts()) == [(9, 2, 1, 1, 2)]
    assert collect_sorted_rows(table.rejected().select("change_id", "problem")) == [
        (6, "unknown_kind")
    ]


def test_late_arriving_report_does_not_overwrite_newer_version(spark, out):
    newer = [
        (1, "a", INCIDENT_CSV_HEADER),
        (2, "a", "7,2024-05-02,,,newer,,,"),
        (3, "a", "torn"),
    ]
    older = [(4, "b", "07,2024-05-01,,,older,,,"), (5, "b", "8,,,,other,,,")]
    table = incidents.IncidentTable(spark, out)
    for lines in (newer, older, newer):
        table.upsert(create_small_dataframe(spark, lines, SCHEMAS["incident_lines"]))
        assert table.reports().filter("report_no = 7").first()["offence"] == "newer"
    assert collect_sorted_rows(table.reports().select("report_no", "line_id")) == [
        (7, 2),
        (8, 5),
    ]
    assert collect_sorted_rows(table.rejected()) == [
        (3, "a", "torn", "not_eight_fields")
    ]
