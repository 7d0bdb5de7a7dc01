import random
from collections import Counter

import numpy as np
import pytest

from linkfield.frames import create_small_dataframe
from linkfield.llm.decontamination import (
    WuManber,
    find_contamination,
    remove_contaminated,
)
from linkfield.llm.queries import SCHEMAS
from tests.llm.corpus import (
    tokenize_alphanumeric,
    documents,
    make_edge_case_texts,
    prose,
    collect_retained_texts,
    with_conflicting_columns,
)

BENCHMARK_ITEMS = [
    *(
        (1, prose(1, 25).upper()),
        (1, prose(9, 12)),
        (10, prose(1, 12)),
        (2, "ONE!"),
        (3, "la, la - la"),
    ),
    *(
        (None, prose(3, 10)),
        (4, None),
        (5, "?!"),
        (6, prose(2, 9) + " other"),
        (7, "😀 d。e"),
        (8, "end start"),
    ),
]
TEXTS = [*make_edge_case_texts(), (20, "the end"), (21, "start over")]


def expected_overlap(text):
    tokens = tokenize_alphanumeric(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        item = tokenize_alphanumeric(item)
        ngram_size = min(len(item), 10)
        ngrams = {
            tuple(item[i : i + ngram_size])
            for i in range(len(item) - ngram_size + 1)
            if ngram_size
        }
        for start in range(len(tokens)):
            if tuple(tokens[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_item_ids.add(item_id)
    return (
        len(tokens),
        len(matched_positions),
        tuple(sorted(matched_item_ids - {None})),
        tuple(sorted(matched_positions)),
    )


@pytest.mark.parametrize("length", [1, 2, 3, 5, 10])
def test_wu_manber_matches_brute_force_search(length):
    rng = random.Random(length)
    tokens = [rng.choice([-1, 0, 0, 0, 1, 1, 2]) for _ in range(5000)]
    patterns = sorted({tuple(rng.choices([0, 0, 1], k=length)) for _ in range(60)})
    starts, pattern_ids = WuManber(np.array(patterns)).search(np.array(tokens))
    windows = [
        (start, tuple(tokens[start : start + length])) for start in range(len(tokens))
    ]
    expected = [
        (start, patterns.index(window))
        for start, window in windows
        if window in patterns
    ]
    assert expected and sorted(zip(starts, pattern_ids, strict=True)) == expected


def test_wu_manber_skips_most_positions_in_clean_text(monkeypatch):
    matcher = WuManber(np.arange(1000).reshape(-1, 10))
    probed_positions = []
    original_hash = matcher._hash
    monkeypatch.setattr(
        matcher,
        "_hash",
        lambda *args: probed_positions.extend(args[1]) or original_hash(*args),
    )
    matcher.search(np.random.default_rng(1).integers(1000, size=100_000))
    assert len(probed_positions) < 15_000


@pytest.mark.parametrize("part_bytes", [1 << 20, 350])
def test_edge_cases_match_brute_force(spark, part_bytes):
    docs = with_conflicting_columns(documents(spark, TEXTS).coalesce(2))
    contamination_df = find_contamination(
        docs,
        create_small_dataframe(spark, BENCHMARK_ITEMS, SCHEMAS["benchmark"]),
        part_bytes=part_bytes,
    )
    assert Counter(
        (
            *row[:3],
            tuple(row["items"]),
            tuple(pos for first, last in row.spans for pos in range(first, last + 1)),
        )
        for row in contamination_df.collect()
    ) == Counter((doc_id, *expected_overlap(text)) for doc_id, text in TEXTS)


def test_remove_contaminated_keeps_only_clean_rows(spark):
    docs = with_conflicting_columns(documents(spark, TEXTS))
    benchmark = create_small_dataframe(spark, BENCHMARK_ITEMS, SCHEMAS["benchmark"])
    clean_rows = Counter(row for row in TEXTS if not expected_overlap(row[1])[1])
    assert (
        collect_retained_texts(remove_contaminated(docs, benchmark), docs) == clean_rows
    )
    assert remove_contaminated(docs, benchmark.limit(0)).count() == len(TEXTS)
