from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from linkfield.llm.sharding import HashRing, assign_shards, write_shards
from linkfield.session import MAX_PARTITION_ROWS, configured
from linkfield.storage.folders import Folder
from tests.llm.corpus import (
    documents,
    make_edge_case_texts,
    collect_retained_texts,
    with_conflicting_columns,
)
from tests.tables import collect_sorted_rows


def assert_balanced_and_contiguous(sharded_df, num_shards):
    assignments = collect_sorted_rows(sharded_df.select("slot", "shard"))
    assert assignments == [divmod(i, num_shards) for i in range(len(assignments))]


def test_clockwise_overflow_skips_only_full_shards():
    ring = HashRing(10, 8)
    capacities = np.full(10, 700)
    rows_per_arc = np.random.default_rng(1).integers(100, size=80) + 2000 * (
        np.arange(80) == 79
    )
    routes = ring.overflow(rows_per_arc, capacities)
    loads = np.bincount(routes.shard, routes.rows)
    assert np.array_equal(np.bincount(routes.arc, routes.rows, 80), rows_per_arc)
    assert (loads <= capacities).all() and (loads < capacities).any()
    for arc, shard in zip(routes.arc, routes.shard, strict=True):
        probe_order = np.roll(ring.owners, -arc).tolist()
        assert (loads[probe_order[: probe_order.index(shard)]] == 700).all()


def test_assigns_shard_and_slot_to_every_edge_case_row(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_texts()))
    sharded_df = assign_shards(docs.withColumn("slot", F.lit("old")), 4)
    assert_balanced_and_contiguous(sharded_df, 4)
    assert collect_retained_texts(sharded_df.drop("shard", "slot"), docs) == Counter(
        make_edge_case_texts()
    )


def test_duplicate_documents_get_widely_spaced_slots(spark):
    slots = np.array(
        collect_sorted_rows(
            assign_shards(spark.range(1000).selectExpr("id div 2 AS doc_id"), 1)
        )
    )[:, 2]
    assert (slots[1::2] - slots[::2]).min() > 300


def test_adding_shard_reassigns_few_rows(spark):
    docs = spark.range(20_000).toDF("doc_id")
    before, after = (
        np.array(collect_sorted_rows(assign_shards(docs, num_shards)))[:, 1]
        for num_shards in (16, 17)
    )
    assert 1 / 18 < (before != after).mean() < 2.5 / 17


def test_hot_key_overflow_and_slots_are_independent_of_partitioning(
    spark, as_if_large, tmp_path
):
    docs = spark.range(3001).selectExpr(
        "id AS doc_id", "if(id < 2000, NULL, id) AS site"
    )
    expected = collect_sorted_rows(assign_shards(docs, 7, key="site"))
    with configured(spark, {MAX_PARTITION_ROWS.key: 800}):
        sharded_df = assign_shards(docs.repartition(3), 7, key="site")
    assert collect_sorted_rows(sharded_df) == expected
    assert_balanced_and_contiguous(sharded_df, 7)
    assert (
        max(Counter(sharded_df.select(F.spark_partition_id()).collect()).values())
        < 1000
    )
    write_shards(sharded_df, Folder(spark, tmp_path / "out"))
    files = sorted((tmp_path / "out" / "shard=3").glob("part-*"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(429))
