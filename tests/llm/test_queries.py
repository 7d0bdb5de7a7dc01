"""Tests for the corpus queries and pipeline using sample tables, injected cases and empty tables."""

import zlib
from collections import Counter

import pytest
from pytest import approx

import corpus_pipeline
from linkfield.frames import create_small_dataframe
from linkfield.llm import queries, queries_sql
from tests import brute_force
from tests.llm.corpus import (
    documents,
    make_edge_case_texts,
    prose,
    collect_retained_texts,
    with_conflicting_columns,
)
from tests.llm.test_simhash import (
    find_pairs_within_distance,
    find_connected_components,
    fingerprint,
)
from tests.llm.test_toxicity import insulting
from tests.sql_support import assert_same_table, run_sql
from tests.test_plan_shapes import get_executed_plan


def write_corpus(spark, data_dir, **tables) -> str:
    for name, schema in queries.SCHEMAS.items():
        create_small_dataframe(spark, tables.get(name, []), schema).coalesce(
            1
        ).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def table(spark, data_dir, name):
    return queries.read_corpus_table(spark, data_dir, name).toArrow()


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("empty_corpus"))


@pytest.mark.parametrize(
    "query", [queries.benchmark_overlap, queries.exact_copies, queries.url_verdicts]
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    tables = {name: table(spark, sample_dir, name) for name in queries.SCHEMAS}
    expected = run_sql(
        sample_dir, getattr(queries_sql, query.__name__.upper()), **tables
    )
    assert_same_table(query(spark, sample_dir).toArrow(), expected)


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_overlap,
        queries.page_languages,
        queries.repeated_passages,
        queries.exact_copies,
        queries.url_verdicts,
        queries.language_model_scores,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_query_prunes_unused_columns(spark, sample_dir):
    assert "ReadSchema: struct<page_id:bigint,url:string>" in get_executed_plan(
        queries.url_verdicts(spark, sample_dir)
    )


def test_source_mix_meets_targets_within_tolerance(spark, medium_dir):
    plan = queries.source_mix(spark, medium_dir).toPandas()
    sources = plan.groupby("source").agg(
        {"source_size": "first", "target": "first", "taken": "sum"}
    )
    target_per_weight = (sources.target / ([5, 2, 1] * len(sources))[: len(sources)])[
        sources.target < 2 * sources.source_size
    ]
    assert list(target_per_weight) == approx(
        [target_per_weight.max()] * len(target_per_weight)
    )
    assert sources.target.sum() == approx(1.5 * plan["size"].sum())
    assert list(sources.taken) == approx(list(sources.target), rel=0.05)


def test_near_duplicates_match_all_pairs_comparison(spark, sample_dir):
    fingerprints = {
        row["doc_id"]: fingerprint(row["text"])
        for row in table(spark, sample_dir, "documents").to_pylist()
    }
    components = find_connected_components(
        fingerprints.values(), find_pairs_within_distance(fingerprints.values(), 4)
    )
    assert sorted(
        row[:3] for row in queries.near_copies(spark, sample_dir).collect()
    ) == [
        (
            doc_id,
            f"{simhash % 2**64:016x}",
            min(
                other_id
                for other_id in fingerprints
                if fingerprints[other_id] in components[simhash]
            ),
        )
        for doc_id, simhash in sorted(fingerprints.items())
    ]


def test_shard_layout_has_size_checksum_and_slot_for_every_document(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in table(spark, sample_dir, "documents").to_pylist()
    }
    layout = queries.shard_layout(spark, sample_dir).collect()
    assert {row[:3] for row in layout} == {
        (i, len(text) + 1, zlib.crc32(text)) for i, text in texts.items()
    }
    assert sorted((row.slot, row.shard) for row in layout) == [
        divmod(i, 16) for i in range(len(texts))
    ]


def test_held_out_toxic_documents_score_higher(spark, medium_dir):
    scores = queries.toxicity_scores(spark, medium_dir).drop("passages").toPandas()
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores.doc_id
    ]
    held_out = scores[scores.held_out].merge(
        table(spark, medium_dir, "labels").to_pandas()
    )
    assert (
        brute_force.area_under_roc(
            held_out.score[held_out.toxic == 1], held_out.score[held_out.toxic == 0]
        )
        > 0.8
    )
    assert (held_out.predicted == held_out.toxic).mean() > 0.9


def test_detected_languages_mostly_match_declared_languages(spark, medium_dir):
    pages = queries.page_languages(spark, medium_dir).toPandas()
    assert (
        (pages.lang == pages.declared_lang).mean()
        >= (pages.text_lang == pages.declared_lang).mean()
        > 0.9
    )


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample_dir
):
    held_out = (
        queries.language_model_scores(spark, sample_dir).where("held_out").toPandas()
    )
    assert (held_out.score > held_out.base_score).mean() > 0.8


def test_each_pipeline_stage_removes_only_expected_rows(spark, tmp_path):
    clean = [(i, prose(i, 80), "en", f"source {i % 3}") for i in range(100, 300)]
    toxic = [(i, insulting(i, 80)) for i in range(300, 340)]
    injected = [
        (400, prose(100, 80).replace("a", "A")),
        (401, f"{prose(401, 30)} {prose(999, 12)}"),
    ]
    labels = [(row[0], None, int(row[0] >= 300)) for row in clean + toxic[:30]]
    data_dir = write_corpus(
        spark, tmp_path, labels=labels, benchmark=[(1, prose(999, 20))]
    )
    input_docs = docs = with_conflicting_columns(
        documents(spark, clean + toxic + injected + make_edge_case_texts())
    )
    id_counts = [
        Counter(row[0] for row in clean + toxic + injected + make_edge_case_texts())
    ]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        id_counts.append(
            Counter(
                doc_id
                for doc_id, _ in collect_retained_texts(
                    docs.drop("shard", "slot"), input_docs
                ).elements()
            )
        )
    assert id_counts[0] - id_counts[1] == Counter(range(300, 340))
    assert id_counts[1] - id_counts[2] == Counter([400, 2, 3, None, 6, 7, None])
    assert id_counts[2] - id_counts[3] == Counter([401])
    assert {id_counts[4][row[0]] for row in clean} == {2}
    assert (
        id_counts[5] == id_counts[4]
        and docs.select("shard", "slot").distinct().count() == id_counts[5].total()
    )
