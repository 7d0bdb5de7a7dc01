import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from linkfield.frames import create_small_dataframe
from linkfield.llm.simhash import (
    choose_probe_radius,
    build_fingerprint_edges,
    near_duplicates,
    remove_near_duplicates,
)
from linkfield.session import configured
from tests import brute_force
from tests.llm.corpus import (
    documents,
    lowest_id,
    make_edge_case_texts,
    prose,
    tokenize_whitespace,
    collect_retained_texts,
    with_conflicting_columns,
)
from tests.test_plan_shapes import count_shuffles


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def fingerprint(text) -> int:
    words = tokenize_whitespace(text)
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return to_signed_int64(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


def find_pairs_within_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def find_connected_components(fingerprints, edges) -> dict[int, set[int]]:
    adjacency = brute_force.build_adjacency_lists(
        [*edges, *(edge[::-1] for edge in edges)]
    )
    components = {}
    for start in fingerprints:
        if start not in components:
            components |= dict.fromkeys(
                members := brute_force.find_reachable(adjacency, start), members
            )
    return components


@pytest.mark.parametrize(
    ("distance", "radius", "block"),
    [(4, 1, 16), (4, 2, 1024), (1, 1, 1024), (3, 0, 16)],
)
def test_index_components_match_all_pairs_comparison(spark, distance, radius, block):
    rng = random.Random(1)

    def flip_random_bits(bits: int, max_flips: int, positions=range(64)) -> int:
        return bits ^ sum(
            1 << bit for bit in rng.sample(positions, rng.randint(0, max_flips))
        )

    seeds = [rng.getrandbits(64) for _ in range(200)]
    dense_cluster = [flip_random_bits(seeds[0], 5, range(0, 64, 4)) for _ in range(500)]
    fingerprints = [
        to_signed_int64(bits)
        for bits in (
            *seeds,
            *(flip_random_bits(seed, 6) for seed in seeds * 2),
            *dense_cluster,
            0,
            2**63,
        )
    ]
    fingerprints_df = create_small_dataframe(
        spark, zip(fingerprints), "fingerprint bigint"
    )
    edges = [
        tuple(row)
        for row in build_fingerprint_edges(
            fingerprints_df, distance, radius, block
        ).collect()
    ]
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_pairs_within_distance(set(fingerprints), distance)
    )
    assert len(edges) < 8 * len(fingerprints)


def test_probe_radius_increases_when_collision_cost_exceeds_lookup_cost():
    assert [
        choose_probe_radius(size, 4) for size in (0, 10**6, 10**9, 10**10, 10**11)
    ] == [1, 1, 1, 2, 2]


def test_edge_cases_match_brute_force(spark):
    texts = make_edge_case_texts() + [
        (100 - i, prose(7, 2000 + 3 * i)) for i in range(12)
    ]
    fingerprints = [fingerprint(text) for _, text in texts]
    components = find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, 4)
    )
    canonical_ids = {
        simhash: lowest_id(
            row[0]
            for row, other in zip(texts, fingerprints)
            if other in components[simhash]
        )
        for simhash in fingerprints
    }
    docs = with_conflicting_columns(documents(spark, texts))
    rows = near_duplicates(docs).select("doc_id", "fingerprint", "keep_id").collect()
    assert Counter(map(tuple, rows)) == Counter(
        (row[0], simhash, canonical_ids[simhash])
        for row, simhash in zip(texts, fingerprints)
    )
    assert max(map(len, components.values())) > 2
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        deduplicated_df = remove_near_duplicates(docs)
        assert count_shuffles(deduplicated_df) == 2
        retained_rows = collect_retained_texts(deduplicated_df, docs)
    assert retained_rows.total() == len(set(map(frozenset, components.values())))
    assert all(
        doc_id == canonical_ids[fingerprint(text)] for doc_id, text in retained_rows
    )
