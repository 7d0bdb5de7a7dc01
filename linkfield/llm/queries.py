"""Queries that run the corpus operators on a data directory with production settings.

Each query takes ``(spark, data_dir)``. The directory contains the tables ``documents``,
``labels``, ``benchmark`` and ``pages`` as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkfield.frames import create_small_dataframe
from linkfield.llm.columns import text_or_empty
from linkfield.llm.decontamination import find_contamination
from linkfield.llm.exact_dedup import find_exact_duplicates
from linkfield.llm.language_id import fit_text_model, identify_languages
from linkfield.llm.language_model import fit_language_model
from linkfield.llm.mixing import plan_mix
from linkfield.llm.sharding import assign_shards
from linkfield.llm.simhash import near_duplicates
from linkfield.llm.substring_dedup import remove_repeated_spans
from linkfield.llm.toxicity import ToxicityModel, fit_toxicity
from linkfield.llm.url_filter import apply_url_rules
from linkfield.operators.numbering import with_row_number
from linkfield.sources.tables import table_path
from linkfield.storage.scratch import releasing_scratch

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

BENCHMARK_WINDOW = 10
# Assigned round-robin to sources sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_VOLUME, MIX_MAX_COPIES = 1.5, 2
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
SHARDS = 16
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
# Documents are assigned to folds by hashing their id. Each model holds out one fold for evaluation.
FOLDS = 5
TOXICITY_FOLD = 0
LANGUAGE_MODEL_FOLD = 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, casting numeric types and filling missing columns with null."""
    return spark.read.parquet(table_path(data_dir, name)).to(
        StructType.fromDDL(SCHEMAS[name])
    )


def in_fold(fold: int) -> Column:
    """Return whether a row's doc_id belongs to ``fold``. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(fold)


def source_weights(docs: DataFrame) -> DataFrame:
    """Assign a ``weight`` to each distinct ``source``, round-robin in name order with nulls last."""
    sources_df = with_row_number(
        docs.select("source").distinct(), "place", [F.asc_nulls_last("source")]
    )
    weight_index = ((F.col("place") - 1) % len(SOURCE_WEIGHTS)).cast("int")
    return sources_df.select(
        "source", F.lit(list(SOURCE_WEIGHTS))[weight_index].alias("weight")
    )


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a toxicity model on the labelled documents outside the held-out fold."""
    return fit_toxicity(
        docs,
        read_corpus_table(spark, data_dir, "labels").filter(~in_fold(TOXICITY_FOLD)),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and summarise the matching items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    return find_contamination(docs, benchmark, BENCHMARK_WINDOW).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix 1.5 times the corpus size."""
    docs = read_corpus_table(spark, data_dir, "documents")
    plan_df = plan_mix(docs, source_weights(docs), MIX_VOLUME, MIX_MAX_COPIES)
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each page's language, using a text model trained on the language-labelled documents."""
    model = fit_text_model(read_corpus_table(spark, data_dir, "documents"))
    return identify_languages(read_corpus_table(spark, data_dir, "pages"), model)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the passages that contribute to it."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    scores_df = train_toxicity_model(spark, docs, data_dir).score(docs)
    return scores_df.select(
        "doc_id",
        in_fold(TOXICITY_FOLD).alias("held_out"),
        "score",
        predicted,
        "passages",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove sentence spans that appear earlier in the corpus from each document."""
    return remove_repeated_spans(read_corpus_table(spark, data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot across 16 shards, with its size and checksum.

    The ``law`` column names the layout's invariant: shard row counts differ by at most one. A
    document's shard therefore depends on the other rows, so ``grown_shard`` is left null.
    """
    manifest_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("bigint") + 1).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return assign_shards(manifest_df, SHARDS).withColumn(
        "grown_shard", F.lit(None).cast("int")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and matching rule. Pages that match no rule are allowed."""
    rules_df = create_small_dataframe(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return apply_url_rules(read_corpus_table(spark, data_dir, "pages"), rules_df)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the lowest doc_id in its connected component of near-duplicates."""
    groups_df = near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups_df.selectExpr(
        "doc_id",
        "printf('%016x', fingerprint) AS fingerprint",
        "keep_id AS component_id",
        "group_size",
        "kept",
    )


@releasing_scratch
def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability and perplexity under a model trained on four of the five folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(~in_fold(LANGUAGE_MODEL_FOLD)))
    return model.score(docs).select(
        "doc_id",
        in_fold(LANGUAGE_MODEL_FOLD).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.sampler.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )
