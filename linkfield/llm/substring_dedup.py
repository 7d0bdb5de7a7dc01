"""Substring deduplication using sliding windows (spans) of sentences.

This follows the three-sentence rule of Raffel et al., "Exploring the Limits of Transfer Learning
with a Unified Text-to-Text Transformer", 2020. Spans are grouped by hash across the corpus. Each
hash is then joined back to the first document that contains it, and text covered by any other
occurrence is removed. Spans are aggregated map-side before the shuffle, so a passage that appears in
every document costs one row per task.

A passage may begin and end mid-sentence, and transcripts, lists and spam have no punctuation at all.
Spans therefore also slide over clauses, which have content-defined boundaries (Schleimer, Wilkerson
and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting", 2003). Except for one clause at
either end, a passage is split the same way regardless of its position or line breaks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkfield.llm.batches import (
    lengths_to_offsets,
    group_into_lists,
    owners,
    make_text_udf,
    translate_bytes,
    xxh64,
)
from linkfield.llm.columns import identity, consecutive_ranges

# A sentence ends at a newline, at an ASCII terminator followed by whitespace, or at a full-width terminator.
STOPS, FULL_WIDTH_STOPS = b".!?", "。！？"


@dataclass(frozen=True)
class SpanRule:
    """Thresholds that define the spans used for deduplication.

    A span is the shortest window starting or ending at a given sentence that has at least
    ``sentences`` sentences and ``min_bytes`` bytes. Shorter windows repeat by chance. A window of
    ``sure_bytes`` does not, so it qualifies regardless of sentence count. Whitespace is not counted.

    A sentence longer than ``run_on_words`` is split into clauses of at most ``clause_words``, each
    of which counts as a sentence.

    Separately, the whole text is split into such clauses between sentence terminators, ignoring line
    breaks. The shortest window starting or ending at each clause that reaches ``sure_bytes`` or
    ``sure_words`` is also a span. As a result, all copies of a passage of
    ``sure_words + 2 * clause_words`` words (51 by default) share a span, and any longer window is
    covered end to end by the spans it contains.
    """

    sentences: int = 3
    min_bytes: int = 100
    sure_bytes: int = 160
    run_on_words: int = 40
    clause_words: int = 8
    sure_words: int = 35

    def __post_init__(self):
        if (
            min(self.sentences, self.sure_bytes, self.sure_words) < 1
            or not 0 < self.clause_words <= self.run_on_words
        ):
            raise ValueError(
                "a span needs a sentence, a word and a byte, and a clause 1 to run_on_words words"
            )


class Spans:
    """A batch of texts, split into chunks at sentence and clause boundaries, and their ordered spans."""

    def __init__(self, texts: pa.Array, rule: SpanRule):
        content, self.bounds = translate_bytes(texts, None)
        self.data = data = np.frombuffer(content, np.uint8)
        is_space = (data == ord(" ")) | (data - ord("\t") <= ord("\r") - ord("\t"))
        # Sentences are measured and compared on non-whitespace bytes only.
        non_space_idx = np.flatnonzero(~is_space)
        stripped = data[non_space_idx].tobytes()
        text_offsets = non_space_idx.searchsorted(self.bounds)
        punct_offsets = _sorted_union(
            text_offsets,
            non_space_idx.searchsorted(_find_sentence_ends(data, is_space)),
        )
        break_offsets = _sorted_union(
            punct_offsets, non_space_idx.searchsorted(np.flatnonzero(data == ord("\n")))
        )
        words = _find_word_offsets(non_space_idx, punct_offsets)
        sentences = _split_long_sentences(
            stripped, words, break_offsets, rule.run_on_words, rule.clause_words
        )
        clauses = _split_long_sentences(
            stripped, words, punct_offsets, rule.clause_words, rule.clause_words
        )
        chunk_offsets = _sorted_union(sentences, clauses)
        self.starts = non_space_idx[chunk_offsets[:-1]]
        self.text = self.bounds.searchsorted(self.starts, "right") - 1
        self.sentence = owners(chunk_offsets.searchsorted(sentences))
        self.first_sentence = sentences.searchsorted(text_offsets)
        default_ends = np.maximum(
            np.arange(len(sentences) - 1) + rule.sentences,
            _find_end_cuts(sentences, rule.min_bytes),
        )
        encoded_spans = []
        for offsets, min_ends in (sentences, default_ends), (
            clauses,
            _find_end_cuts(words.searchsorted(clauses), rule.sure_words),
        ):
            starts, ends = _find_shortest_spans(
                offsets,
                np.minimum(min_ends, _find_end_cuts(offsets, rule.sure_bytes)),
                text_offsets,
            )
            chunk_idx = chunk_offsets.searchsorted(offsets)
            encoded_spans.append(
                chunk_idx[starts] * len(chunk_offsets) + chunk_idx[ends]
            )
        # Deduplicate spans found by both the sentence and clause passes, or they would count as repeats of themselves.
        self.first, self.stop = np.divmod(
            _sorted_union(*encoded_spans), len(chunk_offsets)
        )
        spans = map(
            stripped.__getitem__,
            map(
                slice,
                chunk_offsets[self.first].tolist(),
                chunk_offsets[self.stop].tolist(),
            ),
        )
        self.hash, self.check = (
            np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, spans)), "<i8")
            .reshape(-1, 2)
            .T
        )

    def hashes(self) -> pa.Array:
        """Return each text's 96-bit span fingerprints (``hash`` and ``check``), skipping consecutive duplicates."""
        text_idx = self.text[self.first]
        is_new = np.ones(len(self.first), bool)
        is_new[1:] = np.diff(text_idx) | np.diff(self.hash) | np.diff(self.check)
        # Shift the check into the upper 32 bits so it is adjacent to the hash and shuffled rows compress better.
        spans = pa.StructArray.from_arrays(
            [self.check[is_new] << 32, self.hash[is_new]], ["check", "hash"]
        )
        return group_into_lists(spans, text_idx[is_new], len(self.bounds) - 1)

    def without_repeats(self, originals: pa.Array) -> pa.Array:
        """Remove each text's duplicate spans: all but the first occurrence of each hash in ``originals``."""
        num_texts = len(self.bounds) - 1
        num_chunks = len(self.starts)
        keys, first_idx = np.unique(
            self.hash ^ self.text[self.first], return_index=True
        )
        original_keys = originals.flatten().to_numpy() ^ owners(
            lengths_to_offsets(originals.value_lengths().fill_null(0))
        )
        duplicates = np.delete(
            np.arange(len(self.first)),
            first_idx[np.isin(keys, original_keys, assume_unique=True)],
        )
        start_counts, end_counts = (
            np.bincount(endpoints[duplicates], minlength=num_chunks + 1)
            for endpoints in (self.first, self.stop)
        )
        removed = np.flatnonzero((start_counts - end_counts).cumsum())
        text_idx = self.text[removed]
        ends = np.minimum(
            np.append(self.starts, len(self.data))[removed + 1],
            self.bounds[text_idx + 1],
        )
        run_lengths = np.diff(
            np.column_stack([self.starts[removed], ends]).ravel(),
            prepend=0,
            append=len(self.data),
        )
        retained_bytes = self.data[
            np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        ]
        offsets = self.bounds - lengths_to_offsets(
            np.bincount(text_idx, run_lengths[1::2], num_texts)
        )
        sentences, unique_idx = np.unique(self.sentence[removed], return_index=True)
        fields = {
            "text": pa.LargeStringArray.from_buffers(
                num_texts, pa.py_buffer(offsets), pa.py_buffer(retained_bytes)
            ),
            "n_sentences": np.diff(self.first_sentence),
            "removed": group_into_lists(
                sentences - self.first_sentence[text_idx[unique_idx]],
                text_idx[unique_idx],
                num_texts,
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove sentences and clauses covered by previously seen spans from each document's ``text``.

    Occurrences are ordered by doc_id and position, so duplicates within a document are also removed.
    Comparison ignores whitespace. ``n_removed`` is how many of the document's ``n_sentences`` were
    fully or partly removed, ``removed_bytes`` is the size of the removed text, and ``removed`` lists
    the affected ranges of 0-based sentence indices.

    The remaining text is unchanged, and null text stays null. Texts too short to form a span are
    never modified. Rows with equal or null doc_ids tie and are not deduplicated against each other.
    """
    hash_spans_udf = make_text_udf(
        lambda texts: Spans(texts, rule).hashes(),
        "array<struct<check: bigint, hash: bigint>>",
    )
    dedup_udf = make_text_udf(
        lambda texts, originals: Spans(texts, rule).without_repeats(originals),
        "text string, n_sentences int, removed array<int>",
    )
    documents = docs.select("doc_id", "text", identity().number.alias("number"))
    # inline_outer stops Catalyst from hashing each text a second time to check for an empty array.
    spans = documents.select("number", F.inline_outer(hash_spans_udf("text")))
    first_occurrences = spans.groupBy("check", "hash").agg(
        F.min("number").alias("number")
    )
    originals = (
        first_occurrences.repartition("number")
        .groupBy("number")
        .agg(F.collect_list("hash").alias("originals"))
    )
    deduped = documents.join(originals, "number", "left").withColumn(
        "left", dedup_udf("text", "originals")
    )
    return deduped.select(
        "doc_id",
        F.when(F.col("text").isNotNull(), F.col("left.text")).alias("text"),
        "left.n_sentences",
        F.size("left.removed").alias("n_removed"),
        F.nvl(
            F.octet_length(documents["text"]) - F.octet_length("left.text"), F.lit(0)
        ).alias("removed_bytes"),
        consecutive_ranges(F.col("left.removed")).alias("removed"),
    )


def _sorted_union(*positions: np.ndarray) -> np.ndarray:
    """Return the sorted distinct positions. Inputs have long ascending runs, which a stable sort only has to merge."""
    merged = np.sort(np.concatenate(positions), kind="stable")
    return merged[np.diff(merged, prepend=-1) > 0]


def _find_end_cuts(totals: np.ndarray, min_size: int) -> np.ndarray:
    """For each boundary except the last, find the first one where the running total has grown by ``min_size``."""
    return totals.searchsorted(totals[:-1] + min_size)


def _find_shortest_spans(
    offsets: np.ndarray, min_ends: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return start and end indices of the shortest valid span starting or ending at each boundary, within one text."""
    indices = np.arange(len(min_ends))
    starts = np.concatenate([indices, min_ends.searchsorted(indices + 1, "right") - 1])
    ends = np.concatenate([min_ends, indices + 1])
    text_bounds = offsets.searchsorted(text_offsets)
    is_within_text = (starts >= 0) & (
        ends <= text_bounds[owners(text_bounds) + 1][starts]
    )
    return starts[is_within_text], ends[is_within_text]


def _find_word_offsets(
    non_space_idx: np.ndarray, punct_offsets: np.ndarray
) -> np.ndarray:
    """Return each word's start offset in the non-whitespace bytes, followed by the last word's end offset."""
    is_boundary = np.append(np.diff(non_space_idx, prepend=0) > 1, True)
    is_boundary[punct_offsets] = True
    return np.flatnonzero(is_boundary)


def _split_long_sentences(
    stripped: bytes,
    word_offsets: np.ndarray,
    sentence_offsets: np.ndarray,
    max_words: int,
    clause_words: int,
) -> np.ndarray:
    """Add boundaries to sentences over ``max_words`` words, at the minimum-hash word of each ``clause_words`` window."""
    first_words = word_offsets.searchsorted(sentence_offsets)
    sentence_idx = owners(first_words)
    candidate_idx = np.flatnonzero((np.diff(first_words) > max_words)[sentence_idx])
    if not len(candidate_idx):
        return sentence_offsets
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(stripped)
    )
    words = words.view(pa.large_binary()).take(candidate_idx).dictionary_encode()
    hash_windows, sentence_windows = (
        np.lib.stride_tricks.sliding_window_view(values, clause_words)
        for values in (
            xxh64(words.dictionary)[words.indices.to_numpy()],
            sentence_idx[candidate_idx],
        )
    )
    min_hashes = hash_windows.min(axis=1)
    is_within_sentence = sentence_windows[:, 0] == sentence_windows[:, -1]
    is_start = np.zeros(len(candidate_idx), bool)
    for offset in range(clause_words):
        is_start[offset : offset + len(min_hashes)] |= is_within_sentence & (
            hash_windows[:, offset] == min_hashes
        )
    return _sorted_union(sentence_offsets, word_offsets[candidate_idx[is_start]])


def _find_sentence_ends(data: np.ndarray, is_space: np.ndarray) -> np.ndarray:
    """Return the byte offset just after each sentence terminator."""
    is_terminator = np.logical_or.reduce(
        [data[:-1] == terminator for terminator in STOPS]
    )
    ends = [np.flatnonzero(is_terminator & is_space[1:]) + 1]
    for lead, second, third in map(str.encode, FULL_WIDTH_STOPS):
        lead_idx = np.flatnonzero(data[:-2] == lead)
        ends.append(
            lead_idx[(data[lead_idx + 1] == second) & (data[lead_idx + 2] == third)] + 3
        )
    return np.concatenate(ends)
