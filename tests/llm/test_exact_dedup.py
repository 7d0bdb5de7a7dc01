import hashlib
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from linkfield.llm.exact_dedup import (
    content_defined_chunks,
    find_exact_duplicates,
    build_chunk_manifests,
)
from tests.llm.corpus import (
    documents,
    lowest_id,
    make_edge_case_texts,
    prose,
    with_conflicting_columns,
)


@pytest.mark.parametrize("digest_bits", [64, 2])
def test_edge_cases_match_brute_force_despite_hash_collisions(
    spark, request, digest_bits
):
    if digest_bits == 2:
        request.getfixturevalue("as_if_large")
    texts = [
        *make_edge_case_texts(),
        (30, " "),
        (31, "One "),
        (32, "one"),
        (33, "a.b."),
        (34, "b.a."),
        (35, "a.b.a.b."),
    ]
    normalized_texts = [
        re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for _, text in texts
    ]
    ids_by_text = {
        text: [row[0] for row, other in zip(texts, normalized_texts) if other == text]
        for text in normalized_texts
    }
    docs = with_conflicting_columns(documents(spark, texts))
    rows = find_exact_duplicates(
        docs, chunk_bytes=64, digest_bits=digest_bits
    ).collect()
    assert Counter((*row[:3], row.text_sha256) for row in rows) == Counter(
        (
            doc_id,
            lowest_id(ids_by_text[text]),
            len(ids_by_text[text]),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for (doc_id, _), text in zip(texts, normalized_texts)
    )
    assert Counter(row.doc_id for row in rows if row.kept) == Counter(
        map(lowest_id, ids_by_text.values())
    )


def test_chunking_is_lossless_and_stable_under_insertion(spark):
    texts = [prose(1, 4000), "inserted " + prose(1, 4000), "😀" * 700, ""]
    rows = (
        documents(spark, enumerate(texts))
        .select(content_defined_chunks(F.col("text"), 300))
        .collect()
    )
    original, edited, *_ = chunks = [row[0] for row in rows]
    assert ["".join(doc_chunks) for doc_chunks in chunks] == texts
    assert len(original) > 50 and len(set(original) - set(edited)) <= 2


def test_chunk_manifest_plan_has_no_python_udfs(spark):
    plan = (
        build_chunk_manifests(documents(spark, [(1, "a")]))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not any(operator in plan for operator in ("Python", "Arrow", "Pandas"))
