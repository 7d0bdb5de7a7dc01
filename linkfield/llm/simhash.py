"""Near-duplicate detection using SimHash fingerprints and multi-index hashing.

Fingerprints (Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002) are split
into segments, each with a small search radius. Two close fingerprints must be within the radius in
at least one segment, so it is enough to probe the Hamming ball around each segment and verify the
candidates (Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing", 2012).

Fingerprints are deduplicated before the search. Buckets are processed in blocks of bounded size,
and each task emits only a spanning forest of its matches rather than every matching pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkfield.functions.kernels import label_connected_components
from linkfield.llm.batches import (
    WHITESPACE_BYTE_TABLE,
    lengths_to_offsets,
    owners,
    split_words,
    make_text_udf,
    xxh64,
)
from linkfield.llm.columns import identity
from linkfield.llm.groups import aggregate_salted_groups, mark_first_in_group, with_salt
from linkfield.operators.components import component_labels
from linkfield.operators.skew import NO_HOT_KEYS, HotKeys, salted_join
from linkfield.storage.scratch import releasing_scratch, save

FINGERPRINT_BITS = 64
BLOCK_FINGERPRINTS = 1024
# Candidate probe radii, and the assumed cost of shuffling a fingerprint to a bucket, measured in comparisons.
RADII, LOOKUP_COST = (1, 2), 100


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute a text's fingerprint as a bigint. A bit is set if it is set in over half of the shingle hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Every occurrence of a shingle counts.
    A text shorter than ``shingle_words`` is one shingle. Null texts and texts without words have
    fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        words, offsets = split_words(texts, WHITESPACE_BYTE_TABLE)
        text_idx = owners(offsets)
        position = np.arange(len(words))
        starts = position[
            (position + shingle_words <= offsets[text_idx + 1])
            | (position == offsets[text_idx])
        ]
        stops = offsets[text_idx[starts] + 1]
        parts = [
            words.take(pa.array(starts + i, mask=starts + i >= stops))
            for i in range(shingle_words)
        ]
        hashes = xxh64(
            pc.binary_join_element_wise(
                *parts, pa.scalar(b" ", words.type), null_handling="skip"
            )
        )
        nonempty_idx, first_shingle, shingle_counts = np.unique(
            text_idx[starts], return_index=True, return_counts=True
        )
        byte_planes = np.ascontiguousarray(
            hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
        )
        result = np.zeros(len(texts), np.uint64)
        for bit in range(FINGERPRINT_BITS):
            bit_counts = np.add.reduceat(
                byte_planes[bit // 8] >> bit % 8 & 1, first_shingle, dtype=np.int32
            )
            result[nonempty_idx[bit_counts > shingle_counts // 2]] |= np.uint64(
                1 << bit
            )
        return pa.array(result.view(np.int64))

    return make_text_udf(compute_fingerprints, "bigint")(text)


@releasing_scratch
def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each document's ``identity``, ``fingerprint``, ``keep_id``, ``group_size`` and ``kept``.

    A group is a connected component of fingerprints linked within Hamming distance ``max_distance``,
    and its lowest doc_id is kept. Null and empty texts have fingerprint 0 and are grouped normally.
    Exactly one row per group is kept, even if that row is duplicated or all ids are null.
    """
    hashed = save(
        docs.select(
            "doc_id",
            identity(),
            simhash(F.col("text"), shingle_words).alias("fingerprint"),
        )
    )
    radius = choose_probe_radius(hashed.rows, max_distance)
    edges_df = build_fingerprint_edges(
        hashed.table.select("fingerprint"), max_distance, radius
    )
    labels_df = component_labels(save(edges_df).table).toDF("fingerprint", "label")
    df = with_salt(hashed.table, "doc_id")
    groups_df = aggregate_salted_groups(df, "fingerprint").join(
        labels_df, "fingerprint", "left"
    )
    df = df.join(groups_df, ["fingerprint", "salt"]).withColumn(
        "label", F.coalesce("label", "fingerprint")
    )
    return mark_first_in_group(save(df).table, "label", "identity").drop("label")


def remove_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate documents, keeping the one that ``near_duplicates`` selects from each group."""
    keys_df = (
        near_duplicates(docs, shingle_words, max_distance)
        .filter("kept")
        .select("identity.*")
    )
    # Flatten the key columns so the join and the deduplication share one shuffle of the texts.
    df = docs.select(identity(), F.struct("*").alias("document")).select(
        "identity.*", "document"
    )
    return (
        df.join(keys_df, keys_df.columns, "left_semi")
        .dropDuplicates(keys_df.columns)
        .select("document.*")
    )


def choose_probe_radius(num_fingerprints: int, max_distance: int) -> int:
    """Return the radius with the lowest expected cost for ``num_fingerprints``. All radii find the same groups.

    Random bucket collisions grow with the corpus. At billions of fingerprints, they cost more than
    the extra lookups that wider segments require.
    """

    def estimate_cost(radius: int) -> float:
        return sum(
            math.comb(high - low, num_flips)
            * (LOOKUP_COST + num_fingerprints / 2 ** (high - low))
            for low, high, segment_radius in _split_bit_segments(max_distance, radius)
            for num_flips in range(segment_radius + 1)
        )

    return min(RADII, key=estimate_cost)


def build_fingerprint_edges(
    fingerprints_df: DataFrame,
    max_distance: int,
    radius: int = 1,
    block_size: int = BLOCK_FINGERPRINTS,
) -> DataFrame:
    """Build ``src, dst`` edges with the same connected components as all pairs within ``max_distance``.

    A larger ``radius`` gives fewer, wider segments, with more lookups but fewer random collisions.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(
            f"the distance must lie between 0 and {FINGERPRINT_BITS - 1} bits"
        )
    buckets, flip_masks = [], []
    for segment, (low, high, segment_radius) in enumerate(
        _split_bit_segments(max_distance, radius)
    ):
        value = F.shiftrightunsigned(
            F.shiftleft("fingerprint", FINGERPRINT_BITS - high),
            FINGERPRINT_BITS - high + low,
        )
        buckets.append(F.struct(F.lit(segment).alias("segment"), value.alias("value")))
        flips = (
            bits
            for num_flips in range(segment_radius + 1)
            for bits in combinations(range(high - low), num_flips)
        )
        flip_masks.append(
            np.array([sum(1 << bit for bit in bits) for bits in flips], np.uint64).view(
                np.int64
            )
        )

    def expand_probes(df: DataFrame) -> DataFrame:
        """Explode each row to the equal or lower buckets in its Hamming ball, so each bucket pair is compared once."""
        flip_mask = F.explode(F.array(*map(F.lit, flip_masks))[F.col("bucket.segment")])
        neighbour = F.col("bucket.value").bitwiseXOR(F.col("flip"))
        expanded_df = df.withColumn("flip", flip_mask).filter(
            neighbour <= F.col("bucket.value")
        )
        return expanded_df.withColumn(
            "bucket", F.col("bucket").withField("value", neighbour)
        )

    entries_df = fingerprints_df.distinct().select(
        "fingerprint", F.explode(F.array(*buckets)).alias("bucket")
    )
    block_counts_df = entries_df.groupBy("bucket").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    hot_buckets = HotKeys.listed(block_counts_df.filter("blocks > 1"))
    blocks = hot_buckets.sliced(entries_df, "bucket", "fingerprint").groupBy(
        "bucket", "_slice"
    )
    blocks = save(blocks.agg(F.collect_list("fingerprint").alias("members"))).table
    hot_keys = NO_HOT_KEYS
    if hot_buckets:
        hot_keys = HotKeys.listed(
            expand_probes(hot_buckets.table.toDF("bucket", "blocks"))
            .groupBy("bucket")
            .max("blocks")
        )
    probes_df = expand_probes(blocks.toDF("bucket", "probe_no", "probes"))
    index_df = blocks.toDF("bucket", "block_no", "members")
    candidates_df = salted_join(
        probes_df, index_df, ["bucket"], hot_keys, right_rows=math.inf
    )
    candidates_df = candidates_df.filter(
        "flip != 0 OR probe_no < block_no OR (probe_no = block_no AND size(probes) > 1)"
    )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _build_spanning_edges(batch["probes"], batch["members"], max_distance)
            for batch in batches
        )

    return candidates_df.select("probes", "members").mapInArrow(
        verify_candidates, "src bigint, dst bigint"
    )


def _split_bit_segments(
    max_distance: int, radius: int
) -> Iterator[tuple[int, int, int]]:
    """Yield each segment's bit range and radius. The sum of (segment radius + 1) equals ``max_distance + 1``."""
    count = math.ceil((max_distance + 1) / (radius + 1))
    for segment in range(count):
        yield segment * FINGERPRINT_BITS // count, (
            segment + 1
        ) * FINGERPRINT_BITS // count, min(
            radius, max_distance - segment * (radius + 1)
        )


def _build_spanning_edges(
    probes: pa.ListArray, members: pa.ListArray, max_distance: int
) -> pa.RecordBatch:
    """Compare each row's probes with its members, and link each fingerprint to the lowest in its component."""
    left = probes.flatten().to_numpy()
    right = members.flatten().to_numpy()
    nodes, node_ids = np.unique(np.concatenate([left, right]), return_inverse=True)
    row_idx = owners(lengths_to_offsets(probes.value_lengths()))
    offsets = lengths_to_offsets(members.value_lengths())
    probe_idx = np.arange(len(left))
    member_idx = offsets[row_idx]
    stops = offsets[row_idx + 1]
    roots = np.arange(len(nodes))
    while len(probe_idx):
        is_close = (
            np.bitwise_count((left[probe_idx] ^ right[member_idx]).view(np.uint64))
            <= max_distance
        )
        src_roots = roots[node_ids[probe_idx[is_close]]]
        dst_roots = roots[node_ids[len(left) + member_idx[is_close]]]
        if (src_roots != dst_roots).any():
            roots = label_connected_components(src_roots, dst_roots, len(nodes))[roots]
        has_next = member_idx + 1 < stops
        probe_idx = probe_idx[has_next]
        member_idx = member_idx[has_next] + 1
        stops = stops[has_next]
    is_non_root = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"src": nodes[is_non_root], "dst": nodes[roots[is_non_root]]}
    )
