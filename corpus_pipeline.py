"""Pipeline that turns raw documents into training shards.

Toxic, near-duplicate and benchmark-contaminated documents are removed. The rest are resampled to
the target source weights and assigned to shards. Each stage takes ``(spark, docs, sf_dir)``, where
``sf_dir`` is the input table directory, and processes the full output of the previous stage.
Handling of nulls, duplicate rows and extra columns follows each stage's underlying operator.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from linkfield.llm import queries
from linkfield.llm.batches import SMALL_BATCH_CONF
from linkfield.llm.decontamination import remove_contaminated
from linkfield.llm.mixing import mix
from linkfield.llm.sharding import assign_shards
from linkfield.llm.simhash import remove_near_duplicates
from linkfield.session import bind_to_session, clone_session
from linkfield.storage.scratch import save

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """Run a stage in a cloned session that limits the batch size sent to Python workers."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        session = clone_session(spark, SMALL_BATCH_CONF)
        return stage(session, bind_to_session(session, docs), sf_dir)

    return wrapper


@in_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labelled ones. Null and empty texts are kept."""
    return queries.train_toxicity_model(spark, docs, sf_dir).without_toxic(docs)


@in_small_batches
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest doc_id in each near-duplicate group. Texts with no words form a single group."""
    return remove_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


@in_small_batches
def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share an n-gram with a benchmark item. Null and empty texts are kept."""
    benchmark = queries.read_corpus_table(spark, sf_dir, "benchmark")
    return remove_contaminated(docs, benchmark, queries.BENCHMARK_WINDOW)


@in_small_batches
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to two times, preserving its doc_id. Null counts as a separate source."""
    return mix(
        docs, queries.source_weights(docs), queries.MIX_VOLUME, queries.MIX_MAX_COPIES
    )


@in_small_batches
def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a unique (``shard``, ``slot``) pair to every row, including duplicates."""
    return assign_shards(docs, queries.SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each result as Parquet on shared storage."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    checkpoint = None
    for _, stage in STAGES:
        previous_checkpoint = checkpoint
        checkpoint = save(stage(spark, docs, sf_dir))
        docs = checkpoint.table
        if previous_checkpoint:
            previous_checkpoint.discard()
    return bind_to_session(spark, docs)
