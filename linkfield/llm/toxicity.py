"""Toxicity scoring based on the maximal-scoring segments of a text.

1. Words are scored by log-odds under a Dirichlet prior (Monroe, Colaresi and Quinn, "Fightin' Words",
   2008). Rare words back off to their longest informative stem, so variants of an insult share
   evidence. Words that are not clearly toxic share a slightly negative background score.
2. A single pass finds all maximal-scoring segments (Ruzzo and Tompa, "A Linear Time Algorithm for
   Finding All Maximal Scoring Subsequences", 1999).
3. In clean text, the top segment score follows an extreme value distribution (Karlin and Altschul,
   1990). Fitted to the clean examples, it gives each segment a p-value adjusted for text length.
4. Segment surprisals are summed and calibrated to a probability with a logistic curve.

Within each class, duplicate and near-duplicate texts count once. They are detected with MinHash LSH
(Broder, "On the Resemblance and Containment of Documents", 1997).

Steps 3 and 4 use leave-one-out scores, which exclude each example's own word counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from linkfield.frames import collect_small, create_small_dataframe
from linkfield.functions.random import uniform
from linkfield.llm.batches import (
    ALPHANUMERIC_BYTE_TABLE,
    group_into_lists,
    owners,
    slice_by_bytes,
    lookup_word_indices,
    split_words,
    make_text_udf,
    xxh64,
)
from linkfield.operators.components import component_labels
from linkfield.operators.skew import NO_HOT_KEYS, skew_aware_join
from linkfield.storage.scratch import save, temporary_tables

MAX_EXAMPLES = 500_000
# Pseudocount added to each word, split between the classes in proportion to their sizes.
PRIOR_COUNT = 1.0
# A word is toxic if it still reaches these odds after subtracting this many standard errors from its log-odds.
MIN_ODDS, STANDARD_ERRORS = 3.0, 1.645
# Stems are word prefixes of these byte lengths, followed by a marker that cannot occur in a word.
STEM_BYTES, STEM_MARK = (9, 7, 5), b"*"
# LSH band count, MinHashes per band and words per shingle. Texts that match in any band are near-duplicates.
BANDS, BAND_HASHES, SHINGLE_WORDS = 16, 4, 3
# Minimum penalty per non-toxic word, so that distant passages are not merged.
MIN_WORD_COST = 1e-3
SIGNIFICANCE = 0.05
# Two synthetic examples anchor the calibration curve: a clean one with zero evidence and a toxic one with this much.
ANCHOR_EVIDENCE = 30.0
SLOPE_PENALTY = 0.1

# Row indices into Lexicon.scores: for clean training examples, toxic training examples and unseen text.
CLEAN, TOXIC, UNSEEN = range(3)
SCAN_SCHEMA = (
    "n_words bigint, segments array<struct<first: bigint, last: bigint, score: double>>"
)
SEGMENTS = pa.list_(
    pa.struct([("first", pa.int64()), ("last", pa.int64()), ("score", pa.float64())])
)


class ScoredSegment(NamedTuple):
    """A segment that starts and ends on a positive score, with the cumulative score before and after it."""

    first: int
    last: int
    before: float
    after: float
    # Index of the nearest earlier segment with a lower starting score, or -1. These back-pointers keep the scan linear.
    lower: int


def find_maximal_segments(
    before: Sequence[float], after: Sequence[float]
) -> list[ScoredSegment]:
    """Find all maximal-scoring segments, given the cumulative score before and after each positive score."""
    segments: list[ScoredSegment] = []
    for last, (start_score, end_score) in enumerate(zip(before, after, strict=True)):
        first, prev_idx = last, len(segments) - 1
        while prev_idx >= 0:
            prev = segments[prev_idx]
            if prev.before < start_score:
                if prev.after >= end_score:
                    break
                first, start_score = prev.first, prev.before
                del segments[prev_idx:]
            prev_idx = prev.lower
        segments.append(ScoredSegment(first, last, start_score, end_score, prev_idx))
    return segments


@dataclass(frozen=True)
class Lexicon:
    """Informative ``words`` and stems, their three rows of ``scores``, and the ``background`` score for other words.

    A positive score marks a toxic term, 0 marks a term that is benign despite a toxic stem, and NaN
    falls back to the next shorter stem.
    """

    words: pa.Array
    scores: np.ndarray
    background: float

    def scan(self, text: Column, score_row: Column) -> Column:
        """Return a text's ``n_words`` and maximal ``segments``, using the given row of the score matrix."""
        return make_text_udf(self._scan, SCAN_SCHEMA)(
            F.make_valid_utf8(text), score_row
        )

    def scores_of(self, words: pa.Array) -> np.ndarray:
        """Look up all three rows of scores for the given words. Non-toxic words score 0."""
        scores = np.full((len(self.scores), len(words)), np.nan)
        for forms in _iter_word_forms(words):
            entry_idx = lookup_word_indices(self.words, forms)
            matched = np.flatnonzero(entry_idx >= 0)
            current = scores[:, matched]
            scores[:, matched] = np.where(
                np.isnan(current), self.scores[:, entry_idx[matched]], current
            )
        return np.nan_to_num(scores)

    def _scan(self, texts: pa.Array, score_rows: pa.Array) -> pa.Array:
        words, offsets = _encode_words(texts)
        vocab_scores = self.scores_of(words.dictionary)
        word_ids = words.indices.to_numpy()
        hits = np.flatnonzero(vocab_scores.any(axis=0)[word_ids])
        text_idx = offsets.searchsorted(hits, "right") - 1
        scores = vocab_scores[score_rows.to_numpy()[text_idx], word_ids[hits]]
        hits = hits[scores > 0]
        scores = scores[scores > 0]
        hit_offsets = hits.searchsorted(offsets)
        segments = [[] for _ in range(len(texts))]
        for text_idx in np.flatnonzero(np.diff(hit_offsets)):
            hit_slice = slice(hit_offsets[text_idx], hit_offsets[text_idx + 1])
            positions, hit_scores = (
                hits[hit_slice] - offsets[text_idx],
                scores[hit_slice],
            )
            cumulative = hit_scores.cumsum() + self.background * (
                positions - np.arange(len(positions))
            )
            maximal_segments = find_maximal_segments(
                (cumulative - hit_scores).tolist(), cumulative.tolist()
            )
            segments[text_idx] = [
                (positions[seg.first], positions[seg.last], seg.after - seg.before)
                for seg in maximal_segments
            ]
        return pa.StructArray.from_arrays(
            [np.diff(offsets), pa.array(segments, SEGMENTS)], ["n_words", "segments"]
        )


@dataclass(frozen=True)
class ExtremeValueDistribution:
    """Null model: clean text has ``rate * exp(-decay * x)`` segments per word that exceed the minimum score by x."""

    rate: float
    decay: float

    @classmethod
    def fitted(cls, scans: DataFrame) -> ExtremeValueDistribution:
        """Fit by maximum likelihood, with add-one smoothing to handle input with no segments."""
        num_segments, total_excess, num_words = scans.selectExpr(
            "nvl(sum(size(segments)), 0) + 1",
            f"nvl(sum(aggregate(segments, 0D, (total, one) -> total + one.score - ln({MIN_ODDS}))), 0) + 1",
            "nvl(sum(n_words), 0) + 1",
        ).first()
        return cls(num_segments / num_words, num_segments / total_excess)

    def surprise(self, segment: Column) -> Column:
        """Return the negative log probability that a clean text of ``n_words`` has a segment scoring at least as high."""
        log_expected = F.log(self.rate * F.col("n_words")) - self.decay * (
            segment.score - math.log(MIN_ODDS)
        )
        return F.when(log_expected < -30, -log_expected).otherwise(
            -F.log(-F.expm1(-F.exp(log_expected)))
        )

    def evidence(self) -> Column:
        """Return the total surprisal of a text's ``segments``, on a log scale."""
        return F.log1p(
            F.aggregate(
                "segments",
                F.lit(0.0),
                lambda acc, segment: acc + self.surprise(segment),
            )
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The model returned by ``fit_toxicity``. Scoring requires no shuffle and depends only on the text."""

    lexicon: Lexicon
    law: ExtremeValueDistribution
    intercept: float
    slope: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each document's toxicity ``score`` from 0 to 1 and its statistically significant ``passages``.

        Each passage has 0-based ``first`` and ``last`` word indices and a ``p_value``. Texts with no toxic
        words, including null and empty texts, get the minimum score. Identical texts get identical scores.
        """

        def add_p_value(segment: Column) -> Column:
            return segment.withField("p_value", F.exp(-self.law.surprise(segment)))

        passages = F.filter(
            F.transform("segments", add_p_value),
            lambda segment: segment.p_value <= SIGNIFICANCE,
        )
        scored = self._scored(docs.select("doc_id", "text"))
        return scored.select("document.doc_id", "score", passages.alias("passages"))

    def without_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the documents that score below the threshold."""
        return (
            self._scored(docs).filter(F.col("score") < threshold).select("document.*")
        )

    def _scored(self, docs: DataFrame) -> DataFrame:
        scan = self.lexicon.scan(F.col("text"), F.lit(UNSEEN))
        scans = docs.select(F.struct("*").alias("document"), scan.alias("scan")).select(
            "document", "scan.*"
        )
        return scans.withColumn(
            "score", 1 / (1 + F.exp(-self.intercept - self.slope * self.law.evidence()))
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Train a toxicity model on the documents labeled 0 or 1 by ``doc_id, toxic`` rows.

    With more than ``max_examples`` labels, a hash-based sample of about that size is used. Other
    values, nulls and labels with no matching document are ignored; conflicting labels resolve to
    toxic. Unless both classes are present, no word is toxic and every text scores below 0.5.
    """
    labels = labels.filter("toxic IN (0, 1) AND doc_id IS NOT NULL")
    sampled = labels.filter(uniform(0, "doc_id") * labels.count() <= max_examples)
    with temporary_tables():
        doc_labels = save(
            sampled.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
        )
        texts = docs.select("doc_id", "text")
        examples = skew_aware_join(
            texts, doc_labels.table, ["doc_id"], doc_labels.rows, lambda: NO_HOT_KEYS
        )
        grouped = save(
            doc_labels.table.join(_find_duplicate_groups(examples), "doc_id", "left")
        ).table
        lexicon = _fit_lexicon(
            skew_aware_join(
                texts, grouped, ["doc_id"], doc_labels.rows, lambda: NO_HOT_KEYS
            )
        )
        scans = examples.select(
            "toxic", lexicon.scan(F.col("text"), F.col("toxic")).alias("scan")
        )
        scans = save(scans.select("toxic", "scan.*")).table
        distribution = ExtremeValueDistribution.fitted(scans.filter("toxic = 0"))
        histogram = collect_small(
            scans.groupBy(F.round(distribution.evidence(), 2), "toxic").count()
        )
    return ToxicityModel(
        lexicon,
        distribution,
        *_fit_calibration_curve(sorted(histogram) if len(lexicon.words) else []),
    )


def _encode_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    words, offsets = split_words(pc.utf8_lower(texts), ALPHANUMERIC_BYTE_TABLE)
    return words.dictionary_encode(), offsets


def _iter_word_forms(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their stems from longest to shortest. A stem is null if the word is too short for it."""
    yield words
    for length in STEM_BYTES:
        stems = pc.binary_replace_slice(
            words, length, np.iinfo(np.int32).max, STEM_MARK
        )
        yield pc.if_else(pc.greater_equal(pc.binary_length(words), length), stems, None)


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ hashes >> 32) * np.uint64(0x9E3779B97F4A7C15)


def _compute_band_hashes(texts: pa.Array) -> pa.Array:
    """Compute each text's LSH band hashes. A shingle starts at every word, so only texts without words have none."""
    words, offsets = _encode_words(texts)
    hashes = shingles = xxh64(words.dictionary)[words.indices.to_numpy()]
    remaining = offsets[owners(offsets) + 1] - np.arange(len(hashes))
    for shift in range(1, SHINGLE_WORDS):
        shingles = _mix_hashes(shingles) + np.roll(hashes, -shift) * (remaining > shift)
    non_empty = np.flatnonzero(np.diff(offsets))
    bands = np.zeros((len(non_empty), BANDS), np.uint64)
    for hash_idx in range(BANDS * BAND_HASHES):
        shingles = _mix_hashes(shingles)
        bands[:, hash_idx % BANDS] += np.minimum.reduceat(shingles, offsets[non_empty])
    return group_into_lists(
        bands.view(np.int64).ravel(), non_empty.repeat(BANDS), len(texts)
    )


def _find_duplicate_groups(examples: DataFrame) -> DataFrame:
    """Return ``doc_id, family`` for examples with duplicates. A family is a connected component over shared LSH bands."""
    band_hashes = make_text_udf(_compute_band_hashes, "array<bigint>")(
        F.make_valid_utf8("text")
    )
    bands = save(examples.select("doc_id", band_hashes.alias("bands"))).table.select(
        "doc_id", F.explode("bands").alias("band")
    )
    shared_bands = save(
        bands.groupBy("band")
        .agg(F.min("doc_id").alias("dst"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    edges = save(
        bands.join(shared_bands.table, "band")
        .selectExpr("doc_id AS src", "dst")
        .distinct()
    ).table
    components = component_labels(edges.filter("src != dst")).toDF("doc_id", "label")
    members = edges.selectExpr("src AS doc_id").distinct()
    return members.join(components, "doc_id", "left").selectExpr(
        "doc_id", "nvl(label, doc_id) AS family"
    )


def _count_word_forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the ``clean`` and ``toxic`` texts containing each word or stem, per ``family`` (including null)."""
    for chunk in (
        batch[rows] for batch in batches for rows in slice_by_bytes(batch["text"])
    ):
        words, offsets = _encode_words(chunk["text"])
        vocabulary = words.dictionary.cast(pa.binary())
        word_ids = words.indices.to_numpy()
        text_idx = owners(offsets)
        first_occurrences = np.sort(
            np.unique(text_idx * len(vocabulary) + word_ids, return_index=True)[1]
        )
        families = chunk["family"].dictionary_encode(null_encoding="encode")
        family_ids = families.indices.to_numpy().astype(np.int64)
        is_toxic = chunk["toxic"].to_numpy() == TOXIC
        for forms in map(pc.dictionary_encode, _iter_word_forms(vocabulary)):
            form_vocab = forms.dictionary
            form_ids = forms.indices.fill_null(-1).to_numpy()[word_ids]
            positions = first_occurrences[form_ids[first_occurrences] >= 0]
            positions = positions[
                np.unique(
                    text_idx[positions] * len(form_vocab) + form_ids[positions],
                    return_index=True,
                )[1]
            ]
            group_keys, group_idx = np.unique(
                family_ids[text_idx[positions]] * len(form_vocab) + form_ids[positions],
                return_inverse=True,
            )
            yield pa.record_batch(
                {
                    "form": form_vocab.take(group_keys % len(form_vocab)),
                    "family": families.dictionary.take(group_keys // len(form_vocab)),
                    "clean": np.bincount(
                        group_idx[~is_toxic[text_idx[positions]]],
                        minlength=len(group_keys),
                    ),
                    "toxic": np.bincount(
                        group_idx[is_toxic[text_idx[positions]]],
                        minlength=len(group_keys),
                    ),
                }
            )


def _fit_lexicon(examples: DataFrame) -> Lexicon:
    """Fit the lexicon, counting each duplicate group once per class so duplicates cannot make benign words toxic."""
    toxic = F.col("toxic")
    clean = F.col("clean")
    is_word = ~F.endswith("form", F.lit(STEM_MARK))
    texts = examples.select(
        F.make_valid_utf8("text").alias("text"), "toxic", F.col("family").cast("bigint")
    )
    family_counts = texts.mapInArrow(
        _count_word_forms, "form binary, family bigint, clean bigint, toxic bigint"
    )
    capped_sums = (
        F.expr(f"if(family IS NULL, sum({label}), least(sum({label}), 1)) AS {label}")
        for label in ("toxic", "clean")
    )
    family_counts = family_counts.groupBy("form", "family").agg(*capped_sums)
    counts = family_counts.groupBy("form").agg(
        F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean")
    )
    counts = save(
        counts, toxic=F.sum(F.when(is_word, toxic)), clean=F.sum(F.when(is_word, clean))
    )
    total_toxic = counts.totals["toxic"]
    total_clean = counts.totals["clean"]
    if not (total_toxic and total_clean):
        return Lexicon(
            pa.array([], pa.large_binary()), np.empty((3, 0)), -MIN_WORD_COST
        )

    def log_odds(toxic: Column, clean: Column) -> Column:
        occurs_in_clean = clean > 0
        toxic = F.greatest(toxic, F.lit(0)) + PRIOR_COUNT * total_toxic / (
            total_toxic + total_clean
        )
        clean = F.greatest(clean, F.lit(0)) + PRIOR_COUNT * total_clean / (
            total_toxic + total_clean
        )
        estimate = F.log(toxic / total_toxic) - F.log(clean / total_clean)
        is_toxic = estimate - STANDARD_ERRORS * F.sqrt(
            1 / toxic + 1 / clean
        ) >= math.log(MIN_ODDS)
        return F.when(is_toxic, estimate).when(
            occurs_in_clean & (estimate < math.log(MIN_ODDS)), 0.0
        )

    scores = F.array(
        log_odds(toxic, clean - 1), log_odds(toxic - 1, clean), log_odds(toxic, clean)
    )
    entries = _select_lexicon_terms(counts.table.withColumn("scores", scores))
    toxic_words = [
        entry
        for entry in entries
        if entry.scores[UNSEEN] and not entry.form.endswith(STEM_MARK)
    ]
    toxic_background_rate = 1 - sum(entry.toxic for entry in toxic_words) / (
        total_toxic + 1
    )
    clean_background_rate = 1 - sum(entry.clean for entry in toxic_words) / (
        total_clean + 1
    )
    return Lexicon(
        pa.array([entry.form for entry in entries], pa.large_binary()),
        np.array([entry.scores for entry in entries], np.float64).reshape(-1, 3).T,
        min(math.log(toxic_background_rate / clean_background_rate), -MIN_WORD_COST),
    )


def _select_lexicon_terms(scored: DataFrame) -> list[Row]:
    """Return a sorted list of the toxic words and stems, plus the benign ones that start with a toxic stem."""
    toxic_terms = collect_small(scored.filter("array_max(scores) > 0"))
    toxic_stems = [
        [entry.form.removesuffix(STEM_MARK)]
        for entry in toxic_terms
        if entry.form.endswith(STEM_MARK)
    ]
    stems = F.array_distinct(
        F.array(*(F.substring("form", 1, length) for length in STEM_BYTES))
    )
    benign = scored.filter("array_max(scores) = 0").withColumn("stem", F.explode(stems))
    overrides = benign.join(
        F.broadcast(
            create_small_dataframe(scored.sparkSession, toxic_stems, "stem binary")
        ),
        "stem",
    )
    return sorted(toxic_terms + collect_small(overrides.drop("stem").distinct()))


def _fit_calibration_curve(
    histogram: Sequence[tuple[float, int, int]],
) -> tuple[float, float]:
    """Fit a logistic regression to ``evidence, toxic, count`` rows by Newton's method and return intercept and slope."""
    evidence, labels, weights = np.array(
        [*histogram, (0.0, CLEAN, 1), (math.log1p(ANCHOR_EVIDENCE), TOXIC, 1)]
    ).T
    features = np.column_stack([np.ones(len(evidence)), evidence])
    penalty = np.diag([0.0, SLOPE_PENALTY])

    def loss(coefs: np.ndarray) -> float:
        logits = features @ coefs
        return (
            weights @ (np.logaddexp(0, logits) - labels * logits)
            + coefs @ penalty @ coefs / 2
        )

    coefs, step = np.zeros(2), np.ones(2)
    while np.abs(step).max() > 1e-7:
        probs = np.exp(-np.logaddexp(0, -features @ coefs))
        hessian = features.T * (weights * probs * (1 - probs)) @ features + penalty
        step = np.linalg.solve(
            hessian, features.T @ (weights * (labels - probs)) - penalty @ coefs
        )
        while loss(coefs + step) > loss(coefs):
            step /= 2
        coefs += step
    return float(coefs[0]), max(float(coefs[1]), 0.0)
