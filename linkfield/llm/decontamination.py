"""Benchmark decontamination: detect n-gram overlap between benchmark items and training documents.

Every word n-gram of a benchmark item is a pattern. Each task matches all patterns against its
documents in a single scan, using words as the alphabet (Wu and Manber, "A Fast Algorithm for
Multi-Pattern Searching", 1994). The corpus is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkfield.llm.batches import (
    ALPHANUMERIC_BYTE_TABLE,
    group_into_lists,
    owners,
    lookup_word_indices,
    split_words,
    make_text_udf,
)
from linkfield.llm.columns import consecutive_ranges
from linkfield.storage.scratch import save

INDEX_PART_BYTES = 16 << 20
MAX_BLOCK_WORDS = 3
# Each batch is scanned in segments of this many words, with all segment cursors advanced in one vectorised step.
SCAN_SEGMENT_WORDS = 256
# Fibonacci hashing multiplier (2^64 divided by the golden ratio), which mixes the input into the high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    part_bytes: int = INDEX_PART_BYTES,
) -> DataFrame:
    """Return each document's overlap with a benchmark of ``item_id, text`` rows.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A pattern
    is ``window`` consecutive words of an item, or the whole item if it is shorter. ``n_words`` is the
    document's word count and ``n_hit`` is the number of words covered by a match. ``spans`` holds the
    matched ranges as zero-based word positions, and ``items`` holds the matched item ids.

    Null and empty texts have no words and never match. Item ids are deduplicated; an item with a null
    id still matches but is omitted from ``items``. Duplicate rows get identical results.

    The benchmark is indexed and broadcast in parts of ``part_bytes`` of text. Each additional
    part costs one more pass over the corpus.
    """
    return _match_benchmark(
        docs.select("doc_id", "text"), benchmark, window, part_bytes
    ).select(
        "document.doc_id",
        "n_words",
        F.size("hits").cast("bigint").alias("n_hit"),
        F.sort_array("items").alias("items"),
        consecutive_ranges(F.col("hits")).alias("spans"),
    )


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    part_bytes: int = INDEX_PART_BYTES,
) -> DataFrame:
    """Return the documents with no benchmark matches, as defined by ``find_contamination``."""
    return (
        _match_benchmark(docs, benchmark, window, part_bytes)
        .filter("size(hits) = 0")
        .select("document.*")
    )


class WuManber:
    """Wu-Manber matcher for distinct, equal-length patterns, given as rows of word ids."""

    def __init__(self, patterns: np.ndarray):
        self.length = patterns.shape[1]
        self.block = min(MAX_BLOCK_WORDS, math.ceil(self.length / 2))
        self.bits = max(16, (16 * len(patterns)).bit_length())
        self.patterns = patterns
        word_ids = patterns.ravel()
        starts = np.arange(len(patterns)) * self.length
        last_offset = self.length - self.block
        self.shifts = np.full(
            1 << self.bits, last_offset + 1, np.min_scalar_type(last_offset + 1)
        )
        for offset in range(last_offset + 1):
            self.shifts[self._hash(word_ids, starts + offset, self.block)] = (
                last_offset - offset
            )
        keys = self._bucket_keys(word_ids, starts)
        self.members = keys.argsort().astype(np.int32)
        self.keys = keys[self.members]

    def search(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern id of every match in a sequence of word ids."""
        starts = self._possible_starts(word_ids)
        keys = self._bucket_keys(word_ids, starts)
        bucket_pos = self.keys.searchsorted(keys)
        bucket_end = self.keys.searchsorted(keys, "right")
        pattern_ids = np.full(len(starts), -1)
        while len(
            candidates := np.flatnonzero((bucket_pos < bucket_end) & (pattern_ids < 0))
        ):
            for offset in range(self.length):
                expected = self.patterns[self.members[bucket_pos[candidates]], offset]
                candidates = candidates[
                    word_ids[starts[candidates] + offset] == expected
                ]
            pattern_ids[candidates] = self.members[bucket_pos[candidates]]
            bucket_pos += 1
        return starts[pattern_ids >= 0], pattern_ids[pattern_ids >= 0]

    def _possible_starts(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the starts of windows whose suffix hash matches a pattern's, skipping others via the shift table."""
        limit = len(word_ids) - self.length + 1
        cursors = np.arange(0, limit, SCAN_SEGMENT_WORDS)
        segment_ends = np.minimum(cursors + SCAN_SEGMENT_WORDS, limit)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[
                self._hash(word_ids, cursors + self.length - self.block, self.block)
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < segment_ends
            cursors = cursors[is_active]
            segment_ends = segment_ends[is_active]
        return np.concatenate(candidates)

    def _bucket_keys(self, word_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Build sort keys with the suffix block hash (the bucket) in the high bits and the prefix hash below."""
        prefix_len = self.length - self.block
        return self._hash(
            word_ids, starts + prefix_len, self.block
        ) << self.bits | self._hash(word_ids, starts, prefix_len)

    def _hash(
        self, word_ids: np.ndarray, starts: np.ndarray, length: int
    ) -> np.ndarray:
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(length):
            hashes = (
                hashes + word_ids[starts + offset].astype(np.uint64)
            ) * HASH_MULTIPLIER
        return (hashes >> np.uint64(64 - self.bits)).astype(np.int64)


class BenchmarkIndex:
    """N-gram index of benchmark items, with one matcher per pattern length so short items do not limit shifts."""

    def __init__(self, items: pa.Table, window: int):
        words, offsets = split_words(
            items["text"].combine_chunks(), ALPHANUMERIC_BYTE_TABLE
        )
        encoded = words.dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.item_ids = items["item_id"].combine_chunks()
        word_ids = encoded.indices.to_numpy()
        item_idx = owners(offsets)
        lengths = np.minimum(np.diff(offsets), window)[item_idx]
        is_start = np.arange(len(words)) + lengths <= offsets[item_idx + 1]
        self.searches: list[tuple[WuManber, pa.Array]] = []
        for length in np.unique(lengths):
            starts = np.flatnonzero(is_start & (lengths == length))
            ngrams = np.lib.stride_tricks.sliding_window_view(word_ids, length)[starts]
            patterns, pattern_ids = np.unique(ngrams, axis=0, return_inverse=True)
            pattern_ids, source_items = np.divmod(
                np.unique(pattern_ids.ravel() * len(items) + item_idx[starts]),
                len(items),
            )
            self.searches.append(
                (
                    WuManber(patterns),
                    group_into_lists(source_items, pattern_ids, len(patterns)),
                )
            )

    def search(self, texts: pa.Array) -> pa.Array:
        """Return each text's ``n_words``, matched word positions (``hits``) and matched item ids (``items``)."""
        words, offsets = split_words(texts, ALPHANUMERIC_BYTE_TABLE)
        word_ids = lookup_word_indices(self.vocabulary, words)
        is_hit = np.zeros(len(words), bool)
        match_keys = np.empty(0, np.int64)
        n_items = len(self.item_ids)
        for matcher, items_by_pattern in self.searches:
            starts, pattern_ids = matcher.search(word_ids)
            text_idx = offsets.searchsorted(starts, "right") - 1
            in_bounds = starts + matcher.length <= offsets[text_idx + 1]
            for offset in range(matcher.length):
                is_hit[starts[in_bounds] + offset] = True
            n_patterns = len(items_by_pattern)
            text_idx, pattern_ids = np.divmod(
                np.unique((text_idx * n_patterns + pattern_ids)[in_bounds]), n_patterns
            )
            source_items = items_by_pattern.take(pattern_ids)
            match_keys = np.union1d(
                match_keys,
                text_idx.repeat(source_items.value_lengths()) * n_items
                + source_items.flatten(),
            )
        hits = np.flatnonzero(is_hit)
        hit_text_idx = offsets.searchsorted(hits, "right") - 1
        match_text_idx, match_item_idx = np.divmod(match_keys, n_items)
        fields = {
            "n_words": np.diff(offsets),
            "hits": group_into_lists(
                (hits - offsets[hit_text_idx]).astype(np.int32),
                hit_text_idx,
                len(texts),
            ),
            "items": group_into_lists(
                self.item_ids.take(match_item_idx), match_text_idx, len(texts)
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _match_benchmark(
    docs: DataFrame, benchmark: DataFrame, window: int, part_bytes: int
) -> DataFrame:
    """Return each row as a ``document`` struct with ``n_words``, ``hits`` and ``items`` across all benchmark parts."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    item_ids_type = f"array<{benchmark.schema['item_id'].dataType.simpleString()}>"
    result_schema = f"n_words bigint, hits array<int>, items {item_ids_type}"
    matches = docs.select(
        F.struct("*").alias("document"),
        F.array().cast("array<int>").alias("hits"),
        F.array().cast(item_ids_type).alias("items"),
    )
    checkpoint = None
    for part_idx, part in enumerate(_parts(benchmark, part_bytes)):
        if part_idx:
            # Checkpoint between parts; chained UDFs would load every part's index in the same task.
            previous_checkpoint = checkpoint
            checkpoint = save(matches)
            matches = checkpoint.table
            if previous_checkpoint:
                previous_checkpoint.discard()
        search_udf = make_text_udf(BenchmarkIndex(part, window).search, result_schema)
        matches = matches.withColumn("found", search_udf("document.text")).select(
            "document",
            "found.n_words",
            F.array_union("hits", "found.hits").alias("hits"),
            F.array_compact(F.array_union("items", "found.items")).alias("items"),
        )
    return matches


def _parts(benchmark: DataFrame, part_bytes: int) -> Iterator[pa.Table]:
    """Yield benchmark parts, bisecting by hash until each fits in ``part_bytes`` or holds a single item."""
    pending = [(benchmark.select("item_id", "text").distinct(), 0)]
    while pending:
        items, depth = pending.pop()
        n_items, size_bytes = items.selectExpr(
            "count(*)", "sum(nvl(octet_length(text), 0) + 8)"
        ).first()
        if n_items <= 1 or size_bytes <= part_bytes:
            yield items.toArrow()
        else:
            is_left = F.xxhash64(F.lit(depth), "item_id", "text") < 0
            pending += [
                (items.filter(predicate), depth + 1)
                for predicate in (is_left, ~is_left)
            ]
