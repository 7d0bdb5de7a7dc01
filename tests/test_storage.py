from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from linkfield.frames import collect_small, run_concurrently, create_small_dataframe
from linkfield.session import MAX_COLLECTED_VALUES, configured
from linkfield.storage import scratch, sinks, store
from linkfield.storage.folders import Folder, init_job_folder
from linkfield.storage.store import Store, TableSpec, make_sum_merge, split_into_loads
from tests.tables import read_output_lines, collect_sorted_rows

COUNTS_SCHEMA = "key string, n bigint"


def get_input_files(df) -> list[Path]:
    return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]


@pytest.fixture
def counts(spark, tmp_path):
    table_specs = {
        "counts": TableSpec(COUNTS_SCHEMA, make_sum_merge("key")),
        "log": TableSpec(COUNTS_SCHEMA),
    }
    return Store(Folder(spark, tmp_path / "store"), table_specs)


def add(table_store: Store, *rows: tuple) -> None:
    df = create_small_dataframe(table_store.folder.spark, rows, COUNTS_SCHEMA)
    with table_store.loading() as load:
        load.write_all(counts=df, log=df)


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    failing_df = spark.range(4).select(
        F.raise_error("made-up failure").cast("string").alias("a")
    )
    with pytest.raises(Exception, match="made-up failure"):
        sinks.write_table(failing_df, Folder(spark, tmp_path / "out"))
    assert list(tmp_path.iterdir()) == []


def test_write_does_not_overwrite_existing_folder(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("kept")
    with pytest.raises(FileExistsError):
        sinks.write_table(spark.range(1), Folder(spark, tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["keep.txt"]


def test_job_folder_rejects_mismatched_settings(spark, tmp_path):
    init_job_folder(spark, tmp_path, source=Path("a"), k=3)
    init_job_folder(spark, tmp_path, source="a", k=3)
    with pytest.raises(FileExistsError, match="holds a run"):
        init_job_folder(spark, tmp_path, source="a", k=4)


def test_delimited_round_trip_preserves_numeric_precision(spark, tmp_path):
    rows = [(-(2**63), 0.1 + 0.2), (2**63 - 1, 5e-324)]
    schema = "id bigint, value double"
    sinks.write_delimited(
        create_small_dataframe(spark, rows, schema),
        Folder(spark, tmp_path / "out"),
        " ",
    )
    assert (
        collect_sorted_rows(
            sinks.read_delimited(Folder(spark, tmp_path / "out"), schema, " ")
        )
        == rows
    )


def test_write_tuples_formats_null_as_none(spark, tmp_path):
    sinks.write_tuples(
        create_small_dataframe(spark, [(None, 2), (" 7", 1)], COUNTS_SCHEMA),
        Folder(spark, tmp_path / "out"),
    )
    assert sorted(read_output_lines(tmp_path / "out")) == ["( 7,1)", "(None,2)"]


def test_scratch_tables_are_written_to_shared_folder(spark, tmp_path):
    with configured(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}):
        with configured(spark, {scratch.SHARED_FOLDER_SETTING: str(tmp_path)}):
            saved = scratch.save(spark.range(5), top=F.max("id"))
    files = get_input_files(saved.table)
    assert (saved.rows, saved.totals["top"]) == (5, 4)
    assert files and all(file.is_relative_to(tmp_path) for file in files)
    saved.discard()
    assert tmp_path.exists() and not any(file.exists() for file in files)


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_location(SimpleNamespace(sparkContext=context, conf={}))


def test_temporary_tables_are_deleted_on_context_exit(spark):
    unscoped = scratch.save(spark.range(2))
    with scratch.temporary_tables():
        (scoped,) = run_concurrently(spark, lambda: scratch.save(spark.range(3)))
        files = get_input_files(scoped.table)
    assert not any(file.exists() for file in files)
    assert unscoped.table.count() == 2


def test_iterative_self_join_keeps_size_estimate_bounded(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINTS_IN_A_ROW", 3)
    state = scratch.checkpoint(spark.range(3))
    for _ in range(6):
        state = state.succeeded_by(state.table.join(state.table, "id"))
    assert collect_sorted_rows(state.table) == [(0,), (1,), (2,)]
    assert (
        "E+"
        not in state.table._jdf.queryExecution().optimizedPlan().stats().simpleString()
    )


def test_settings_are_restored_after_failure(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(KeyError), configured(
        spark, {"spark.sql.shuffle.partitions": 3, "spark.made.up": 1}
    ):
        raise KeyError
    assert spark.conf.getAll == original_conf


def test_collect_small_raises_above_limit(spark):
    with configured(spark, {MAX_COLLECTED_VALUES.key: 10}):
        assert len(collect_small(spark.range(10))) == 10
        with pytest.raises(ValueError, match="more than 10 rows"):
            collect_small(spark.range(11))


def test_loads_are_merged_or_appended(counts):
    assert collect_sorted_rows(counts.read("counts")) == []
    add(counts, ("a", 1), (None, 2))
    first_load_df = counts.read("counts")
    add(counts, ("a", 4))
    assert collect_sorted_rows(counts.read("counts")) == [(None, 2), ("a", 5)]
    assert collect_sorted_rows(counts.read("log")) == [(None, 2), ("a", 1), ("a", 4)]
    assert collect_sorted_rows(first_load_df) == [(None, 2), ("a", 1)]


def test_interrupted_load_leaves_tables_unchanged(spark, counts):
    add(counts, ("a", 1))
    with pytest.raises(KeyboardInterrupt), counts.loading() as load:
        load.write("counts", create_small_dataframe(spark, [("a", 9)], COUNTS_SCHEMA))
        assert collect_sorted_rows(counts.read("counts")) == [("a", 1)]
        raise KeyboardInterrupt
    assert counts.last_load() == 0
    assert collect_sorted_rows(counts.read("counts")) == [("a", 1)]


def test_compaction_retains_superseded_loads(counts, monkeypatch):
    monkeypatch.setattr(store, "LOADS_BEFORE_COMPACTION", 2)
    for _ in range(4):
        add(counts, ("a", 1))
    folders = {
        file.parent.parent.name for file in get_input_files(counts.read("counts"))
    }
    assert folders == {"snapshot-00000002", "load-00000003"}
    assert collect_sorted_rows(counts.read("counts")) == [("a", 4)]
    assert counts.read("log").count() == 4
    superseded_paths = [
        f"{counts.folder.path}/load-{i:08d}/{name}"
        for i in range(3)
        for name in ("counts", "log")
    ]
    assert counts.superseded() == superseded_paths
    assert all(Path(path).exists() for path in superseded_paths)


def test_compaction_skips_tables_without_new_loads(spark, counts, monkeypatch):
    monkeypatch.setattr(store, "LOADS_BEFORE_COMPACTION", 1)
    add(counts, ("a", 1))
    with counts.loading() as load:
        load.write("counts", create_small_dataframe(spark, [("a", 2)], COUNTS_SCHEMA))
    assert {
        file.parent.parent.name for file in get_input_files(counts.read("log"))
    } == {"load-00000000"}
    assert {
        file.parent.parent.name for file in get_input_files(counts.read("counts"))
    } == {"snapshot-00000001"}
    assert collect_sorted_rows(counts.read("counts")) == [("a", 3)]


@pytest.mark.parametrize("ids", [[], [7], [-(2**63), 0, 0, 5, 2**63 - 1]])
def test_split_into_loads_preserves_all_rows(spark, ids):
    loads = list(
        split_into_loads(
            create_small_dataframe(spark, [[i] for i in ids], "id bigint"), "id", 3
        )
    )
    assert len(loads) <= 3
    assert [row[0] for load in loads for row in collect_sorted_rows(load)] == ids
