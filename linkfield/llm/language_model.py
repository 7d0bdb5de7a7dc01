"""Document scoring with a hierarchical Pitman-Yor bigram language model.

In the Chinese restaurant process (CRP) representation, each context word has a CRP whose customers
are the tokens that follow it. Each of its tables is a customer in a shared root CRP, whose base
distribution is uniform over the vocabulary plus one out-of-vocabulary (OOV) symbol (Teh, "A
Hierarchical Bayesian Language Model based on Pitman-Yor Processes", 2006). With customer count c,
table count t and discount d, the predictive probability is

    P(w) = (c_w - d t_w + (strength + d t) P_parent(w)) / (strength + c).

The vocabulary is hash-partitioned into stripes, and bigrams into tiles by context and word stripe.
A Gibbs sweep resamples all tiles in parallel using the previous sweep's totals (as in Newman et al.,
"Distributed Algorithms for Topic Models", 2009), then resamples the root. Scoring averages the
predictions of the sweeps after burn-in. The model holds every training bigram and stays distributed:
neither the model nor the vocabulary is collected or broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkfield.llm.batches import (
    SMALL_BATCH_CONF,
    WHITESPACE_BYTE_TABLE,
    slice_by_bytes,
    split_words,
    xxh64,
)
from linkfield.llm.columns import identity
from linkfield.llm.seating import sample_table_counts
from linkfield.llm.tiles import (
    MESSAGE_SCHEMA,
    LazyArrays,
    dispatch_messages,
    build_message,
    replicate_to_tiles,
)
from linkfield.operators.skew import HotKeys
from linkfield.session import bind_to_session, clone_session
from linkfield.storage.scratch import Checkpoint, save

TILE_TOKENS = 3_000_000
# Target tokens per batch. Larger batches repeat more words and bigrams, so they pre-aggregate better.
BATCH_TOKENS = 4_000_000
# Per-row overhead counted towards BATCH_TOKENS. It keeps the packed (context, word, document) key within 63 bits.
ROW_TOKENS = 32
MAX_COMBINER_ROWS = 1_000_000
# Every step is checkpointed, so its shuffle files can be cleaned up as soon as it finishes.
SPARK_CONF = SMALL_BATCH_CONF | {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True
}
# End-of-text token, also the context of a text's first word. Words are never empty, so it cannot clash with one.
BOUNDARY_TOKEN = b""
# Log probabilities are quantised to multiples of this step so that their sums are order-independent.
QUANTISATION_STEP = 2.0**-32
# Columns that identify a document, and the metrics summed over its tokens.
DOC_KEY_COLUMNS = ["number", "text_hash"]
SCORE_COLUMNS = ["ends", "n_tokens", "n_unknown", "base_score", "score"]


@dataclass(frozen=True)
class PitmanYorPrior:
    """The ``discount`` and ``strength`` hyperparameters for one level of the hierarchy."""

    discount: float
    strength: float

    def __post_init__(self):
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "the discount must lie between 0 and 1, and the strength above 0"
            )

    def opening(self, table_counts: np.ndarray) -> np.ndarray:
        """Return the unnormalised weight of a new CRP table, given the current table counts."""
        return self.strength + self.discount * table_counts


@dataclass(frozen=True)
class RootTotals:
    """Aggregate counts of the root CRP after a Gibbs sweep."""

    prior: PitmanYorPrior
    symbols: int
    customers: int
    tables: int

    def predict(
        self,
        customer_counts: np.ndarray,
        table_counts: np.ndarray,
        added_customers: np.ndarray | int = 0,
    ) -> np.ndarray:
        """Return word probabilities for the given counts, with the root total adjusted by ``added_customers``."""
        weight = (
            customer_counts
            - self.prior.discount * table_counts
            + self.prior.opening(self.tables) / self.symbols
        )
        return weight / (self.prior.strength + self.customers + added_customers)


@dataclass(frozen=True)
class Sampler:
    """Model parameters needed on the executors. Each method processes a single stripe or tile."""

    context_prior: PitmanYorPrior
    root_prior: PitmanYorPrior
    grid: int
    tokens: int
    distinct_tokens: int
    seed: int

    def count_pairs(
        self, tile: int, given: Mapping[str, LazyArrays], messages: Iterator[LazyArrays]
    ) -> Iterator[pa.RecordBatch]:
        """Merge a tile's partial bigram counts and initialise each bigram's table count to 1."""
        contexts = given["row_vocabulary"]["hash"]
        words = given["column_vocabulary"]["hash"]
        keys, counts, n_pending = [], [], 0
        for message in messages:
            context_idx = contexts.searchsorted(message["contexts"])[message["context"]]
            keys.append(
                context_idx * len(words)
                + words.searchsorted(message["words"])[message["word"]]
            )
            counts.append(message["count"])
            if (n_pending := n_pending + len(keys[-1])) > max(
                len(keys[0]), TILE_TOKENS // 4
            ):
                (keys, counts), n_pending = (
                    [merged] for merged in _sum_counts_by_key(keys, counts)
                ), 0
        if not keys:
            return
        keys, customer_counts = _sum_counts_by_key(keys, counts)
        context_idx, word_idx = np.divmod(keys, len(words))
        tile_state = {
            "context": context_idx,
            "word": word_idx,
            "customers": customer_counts,
            "sampled_tables": np.zeros_like(keys),
        }
        yield from self._seated(
            tile,
            tile_state,
            context_idx,
            word_idx,
            np.ones_like(keys),
            customer_counts.sum(),
        )

    def seat_root(
        self,
        sweep: int,
        n_root_tables: int,
        stripe: int,
        given: Mapping[str, LazyArrays],
        partial_sums: Iterator[LazyArrays],
    ) -> Iterator[pa.RecordBatch]:
        """Sum a stripe's table counts by context and by predicted word, then resample its root table counts."""
        totals = {
            name: np.zeros(len(given["vocabulary"]["count"]), np.int64)
            for name in ("tables", "root_customers")
        }
        for partial_sum in partial_sums:
            for name in partial_sum.packed:
                values = partial_sum[name]
                totals[name][: len(values)] += values
        old_tables = (
            given["seating"]["root_tables"] if sweep else np.ones_like(totals["tables"])
        )

        def get_new_table_weight(
            word_idx: np.ndarray, table_counts: np.ndarray
        ) -> np.ndarray:
            return self.root_prior.opening(
                n_root_tables - old_tables[word_idx] + table_counts
            ) / (self.distinct_tokens + 1)

        rng = np.random.default_rng([self.seed, sweep, stripe])
        new_tables = sample_table_counts(
            totals["root_customers"],
            self.root_prior.discount,
            get_new_table_weight,
            rng,
        )
        arrays = totals | {"root_tables": new_tables}
        yield build_message(
            stripe,
            "seating",
            arrays,
            customers=totals["root_customers"].sum(),
            tables=new_tables.sum(),
        )

    def seat_contexts(
        self,
        sweep: int,
        root: RootTotals,
        is_sample: bool,
        tile: int,
        given: Mapping[str, LazyArrays],
        _: Iterator[LazyArrays],
    ) -> Iterator[pa.RecordBatch]:
        """Resample the table count of every bigram in a tile."""
        bigrams = given["pairs"]
        root_state = given["column_seating"]
        context_idx, word_idx, customer_counts, old_tables = (
            bigrams[name] for name in ("context", "word", "customers", "tables")
        )
        context_tables = given["row_seating"]["tables"]
        root_customers = root_state["root_customers"]
        root_tables = root_state["root_tables"]

        def get_new_table_weight(
            bigram_idx: np.ndarray, table_counts: np.ndarray
        ) -> np.ndarray:
            delta = table_counts - old_tables[bigram_idx]
            root_idx = word_idx[bigram_idx]
            adjusted_customers = root_customers[root_idx] + delta
            root_prob = root.predict(
                adjusted_customers,
                np.minimum(root_tables[root_idx], adjusted_customers),
                delta,
            )
            return (
                self.context_prior.opening(
                    context_tables[context_idx[bigram_idx]] + delta
                )
                * root_prob
            )

        rng = np.random.default_rng([self.seed, sweep, self.grid + tile])
        new_tables = sample_table_counts(
            customer_counts, self.context_prior.discount, get_new_table_weight, rng
        )
        tile_state = bigrams.packed | (
            {"sampled_tables": bigrams["sampled_tables"] + new_tables}
            if is_sample
            else {}
        )
        yield from self._seated(
            tile, tile_state, context_idx, word_idx, new_tables, customer_counts.sum()
        )

    def score_pairs(
        self,
        roots: Sequence[RootTotals],
        tile: int,
        given: Mapping[str, LazyArrays],
        messages: Iterator[LazyArrays],
    ) -> Iterator[pa.RecordBatch]:
        """Score a tile's bigrams and emit per-document partial sums addressed to each message's sender."""

        def get_padded_array(kind: str, name: str) -> np.ndarray:
            """Return a stripe's per-word array with a trailing 0 for OOV words."""
            return np.append(given[kind][name], 0)

        contexts = given["row_vocabulary"]["hash"]
        words = given["column_vocabulary"]["hash"]
        context_counts = get_padded_array("row_vocabulary", "count")
        word_counts = get_padded_array("column_vocabulary", "count")
        unigram_scores = _quantise(
            np.log10(
                (word_counts + 0.5) / (self.tokens + 0.5 * (self.distinct_tokens + 1))
            )
        )
        samples = [
            (
                self.context_prior.opening(
                    get_padded_array(f"row_sample_{i}", "tables")
                ),
                root.predict(
                    *(
                        get_padded_array(f"column_sample_{i}", name)
                        for name in ("root_customers", "root_tables")
                    )
                ),
            )
            for i, root in enumerate(roots)
        ]
        bigrams = given["pairs"]
        keys = bigrams["context"] * len(word_counts) + bigrams["word"]
        discounted_counts = np.append(
            bigrams["customers"]
            - self.context_prior.discount * bigrams["sampled_tables"] / len(roots),
            0,
        )
        boundary_hash = xxh64(pa.array([BOUNDARY_TOKEN])).view(np.int64)
        for message in messages:
            word_hashes, hash_idx, counts, doc_idx = (
                message["words"],
                message["word"],
                message["count"],
                message["doc"],
            )
            context_idx, word_idx = (
                _find_sorted_indices(contexts, message["contexts"])[message["context"]],
                _find_sorted_indices(words, word_hashes)[hash_idx],
            )
            backoff = sum(
                backoff_weights[context_idx] * root_probs[word_idx]
                for backoff_weights, root_probs in samples
            ) / len(samples)
            weight = (
                discounted_counts[
                    _find_sorted_indices(
                        keys, context_idx * len(word_counts) + word_idx
                    )
                ]
                + backoff
            )
            metrics = {
                "ends": (word_hashes == boundary_hash)[hash_idx],
                "n_tokens": 1,
                "n_unknown": word_idx == len(words),
                "base_score": unigram_scores[word_idx],
                "score": _quantise(
                    np.log10(
                        weight
                        / (self.context_prior.strength + context_counts[context_idx])
                    )
                ),
            }
            sums = {
                name: np.bincount(doc_idx, counts * values)
                for name, values in metrics.items()
            }
            yield build_message(
                message["sender"][0],
                None,
                {name: message.packed[name] for name in DOC_KEY_COLUMNS} | sums,
            )

    def _seated(
        self,
        tile: int,
        tile_state: dict,
        context_idx: np.ndarray,
        word_idx: np.ndarray,
        table_counts: np.ndarray,
        n_customers: int,
    ) -> Iterator[pa.RecordBatch]:
        """Emit the updated tile state, plus partial table counts for its row and column stripes."""
        yield build_message(
            tile, "pairs", tile_state | {"tables": table_counts}, customers=n_customers
        )
        yield build_message(
            tile // self.grid, None, {"tables": np.bincount(context_idx, table_counts)}
        )
        yield build_message(
            tile % self.grid,
            None,
            {"root_customers": np.bincount(word_idx, table_counts)},
        )


@dataclass(frozen=True)
class LanguageModel:
    """Fitted model returned by ``fit_language_model``. Its DataFrames are backed by scratch storage."""

    sampler: Sampler
    documents: int
    roots: Sequence[RootTotals]
    stripes: DataFrame
    pairs: DataFrame

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``n_tokens``, ``n_known``, ``score`` (log10 probability) and ``perplexity`` per document.

        ``base_score`` is a unigram baseline with add-0.5 smoothing. Null and empty texts count as a
        single end-of-text token. Identical texts get identical scores regardless of their ids.
        """
        texts = bind_to_session(
            self.pairs.sparkSession, docs.select("doc_id", identity(), "text")
        )
        grid = self.sampler.grid
        size_ratio = texts.count() / max(self.documents, 1)
        # Split a tile across tasks when frequent words skew it or the corpus is larger than the training set.
        slices = F.floor(
            F.col("customers")
            * (size_ratio * grid**2 / max(self.sampler.tokens, 1) / 2)
        ).alias("slices")
        hot_tiles = HotKeys.listed(
            self.pairs.select("address", slices).filter("slices > 1")
        )
        bigram_counts = texts.select("identity.*", "text").mapInArrow(
            partial(_count_bigrams_by_tile, grid), MESSAGE_SCHEMA
        )
        partial_sums = dispatch_messages(
            partial(self.sampler.score_pairs, self.roots),
            math.ceil(grid**2 * max(1, size_ratio / 2)),
            hot_tiles.repeated(
                self.pairs.union(replicate_to_tiles(self.stripes, grid)), "address"
            ),
            hot_tiles.sliced(
                bigram_counts.withColumn("task", F.spark_partition_id()),
                "address",
                "task",
            ).drop("task"),
        )
        schema = ", ".join(
            [
                *(f"{name} bigint" for name in DOC_KEY_COLUMNS),
                *(f"{metric} double" for metric in SCORE_COLUMNS),
            ]
        )
        sums = dispatch_messages(
            _combine_sums,
            math.ceil(grid**2 * max(1, size_ratio)),
            partial_sums,
            returns=schema,
        )
        # Duplicate rows are summed under one key. Each has one end token, so dividing by "ends" gives per-row values.
        sums = sums.groupBy(DOC_KEY_COLUMNS).agg(
            *((F.sum(metric) / F.sum("ends")).alias(metric) for metric in SCORE_COLUMNS)
        )
        sums = sums.withColumns(
            {
                metric: F.col(metric) * QUANTISATION_STEP
                for metric in ("base_score", "score")
            }
        )
        scored = (
            texts.select("doc_id", "identity.*")
            .join(sums, DOC_KEY_COLUMNS)
            .selectExpr(
                "doc_id",
                "bigint(n_tokens)",
                "bigint(n_tokens - n_unknown) AS n_known",
                "base_score",
                "score",
                "pow(10, -score / n_tokens) AS perplexity",
            )
        )
        return bind_to_session(docs.sparkSession, save(scored).table)


def fit_language_model(
    docs: DataFrame,
    context_prior: PitmanYorPrior = PitmanYorPrior(0.85, 20.0),
    root_prior: PitmanYorPrior = PitmanYorPrior(0.6, 1.0),
    burn_in: int = 4,
    samples: int = 3,
    seed: int = 42,
    tile_tokens: int = TILE_TOKENS,
) -> LanguageModel:
    """Fit the model by Gibbs sampling, retaining ``samples`` sweeps after ``burn_in`` sweeps.

    Texts are split on ASCII whitespace, with A-Z lower-cased and an end-of-text token appended.
    Words are identified by a 64-bit hash. Null and empty texts yield only the end token, and every
    duplicate row is counted. A model fitted on no documents has an empty vocabulary and assigns every
    token probability 1. The result depends on ``seed``, but not on row order or partitioning.
    """
    if burn_in < 0 or samples < 1:
        raise ValueError("the burn-in may not be negative, and one sample is needed")
    texts = bind_to_session(
        clone_session(docs.sparkSession, SPARK_CONF), docs.select("text")
    )
    counts = texts.mapInArrow(_count_tokens, "hash bigint, count bigint").groupBy(
        "hash"
    )
    n_docs = F.sum(
        F.when(F.col("hash") == F.xxhash64(F.lit(BOUNDARY_TOKEN)), F.col("count"))
    )
    counts = save(
        counts.agg(F.sum("count").alias("count")),
        tokens=F.expr("nvl(sum(count), 0)"),
        documents=n_docs,
    )
    grid = max(
        1,
        round(math.sqrt(counts.totals["tokens"] / tile_tokens)),
        math.ceil(counts.rows / tile_tokens),
    )
    sampler = Sampler(
        context_prior, root_prior, grid, counts.totals["tokens"], counts.rows, seed
    )
    striped_counts = counts.table.withColumn("stripe", F.pmod("hash", F.lit(grid)))
    vocabulary = save(
        striped_counts.groupBy("stripe").applyInArrow(
            _build_vocabulary_stripe, MESSAGE_SCHEMA
        )
    ).table
    counts.discard()

    def resample_root(
        sweep: int, n_root_tables: int, *messages: DataFrame
    ) -> tuple[Checkpoint, RootTotals]:
        state = dispatch_messages(
            partial(sampler.seat_root, sweep, n_root_tables),
            grid,
            vocabulary,
            *messages,
        )
        state = save(
            state,
            customers=F.expr("nvl(sum(customers), 0)"),
            tables=F.expr("nvl(sum(tables), 0)"),
        )
        return state, RootTotals(
            root_prior,
            counts.rows + 1,
            state.totals["customers"],
            state.totals["tables"],
        )

    bigram_counts = texts.mapInArrow(
        partial(_count_bigrams_by_tile, grid), MESSAGE_SCHEMA
    )
    tiles = save(
        dispatch_messages(
            sampler.count_pairs,
            grid**2,
            bigram_counts,
            replicate_to_tiles(vocabulary, grid),
        )
    )
    root_state, root = resample_root(0, counts.rows, tiles.table.filter("kind IS NULL"))
    stripes, roots = [vocabulary], []
    for sweep in range(1, burn_in + samples + 1):
        resample_tile = partial(sampler.seat_contexts, sweep, root, sweep > burn_in)
        stale_checkpoints = [tiles] if roots else [tiles, root_state]
        tiles = save(
            dispatch_messages(
                resample_tile,
                grid**2,
                tiles.table.filter("kind = 'pairs'"),
                replicate_to_tiles(root_state.table, grid),
            )
        )
        root_state, root = resample_root(
            sweep, root.tables, tiles.table.filter("kind IS NULL"), root_state.table
        )
        for checkpoint in stale_checkpoints:
            checkpoint.discard()
        if sweep > burn_in:
            stripes.append(
                root_state.table.withColumn("kind", F.lit(f"sample_{len(roots)}"))
            )
            roots.append(root)
    bigrams = tiles.table.filter("kind = 'pairs'")
    return LanguageModel(
        sampler,
        counts.totals["documents"] or 0,
        roots,
        reduce(DataFrame.union, stripes),
        bigrams,
    )


class TokenBatch(NamedTuple):
    """Dictionary-encoded texts: ``tokens`` indexes into ``hashes``, and ``rows`` holds the non-text columns."""

    hashes: np.ndarray
    tokens: np.ndarray
    lengths: np.ndarray
    rows: dict[str, np.ndarray]

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> TokenBatch:
        words, offsets = split_words(batch["text"], WHITESPACE_BYTE_TABLE)
        encoded = words.dictionary_encode()
        hashes = xxh64(
            pa.concat_arrays(
                [encoded.dictionary, pa.array([BOUNDARY_TOKEN], words.type)]
            )
        )
        tokens = np.insert(encoded.indices.to_numpy(), offsets[1:], len(hashes) - 1)
        metadata = {
            name: batch[name].to_numpy().copy()
            for name in batch.schema.names
            if name != "text"
        }
        return cls(hashes.view(np.int64), tokens, np.diff(offsets) + 1, metadata)

    @classmethod
    def joined(cls, batches: Sequence[TokenBatch]) -> TokenBatch:
        hashes, token_ids = np.unique(
            np.concatenate([batch.hashes for batch in batches]), return_inverse=True
        )
        id_maps = np.split(
            token_ids.astype(np.int32),
            np.cumsum([len(batch.hashes) for batch in batches])[:-1],
        )
        tokens = np.concatenate(
            [
                id_map[batch.tokens]
                for id_map, batch in zip(id_maps, batches, strict=True)
            ]
        )
        metadata = {
            name: np.concatenate([batch.rows[name] for batch in batches])
            for name in batches[0].rows
        }
        return cls(
            hashes,
            tokens,
            np.concatenate([batch.lengths for batch in batches]),
            metadata,
        )


def _tokenise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[TokenBatch]:
    """Tokenise texts in small slices and merge the results into batches of about ``BATCH_TOKENS`` tokens."""
    buffer, buffer_size = [], 0
    for token_batch in (
        TokenBatch.of(batch[row_slice])
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"])
    ):
        batch_size = len(token_batch.tokens) + ROW_TOKENS * len(token_batch.lengths)
        if buffer and buffer_size + batch_size > BATCH_TOKENS:
            yield TokenBatch.joined(buffer)
            buffer, buffer_size = [], 0
        buffer.append(token_batch)
        buffer_size += batch_size
    if buffer:
        yield TokenBatch.joined(buffer)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch({"hash": batch.hashes, "count": np.bincount(batch.tokens)})
        for batch in _tokenise_batches(batches)
    )


def _build_vocabulary_stripe(words: pa.Table) -> pa.Table:
    sorted_words = words.sort_by("hash")
    arrays = {name: sorted_words[name].to_numpy() for name in ("hash", "count")}
    return pa.table(build_message(words["stripe"][0].as_py(), "vocabulary", arrays))


def _count_bigrams_by_tile(
    grid: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit bigram counts per token batch and tile, also grouped by document if key columns are present."""
    for hashes, tokens, lengths, doc_keys in _tokenise_batches(batches):
        stripes = (hashes % grid).astype(np.min_scalar_type(grid**2))
        n_docs = len(lengths) if doc_keys else 1
        tiles = np.roll(stripes[tokens], 1) * grid + stripes[tokens]
        tile_ids, tile_sizes = np.unique(tiles, return_counts=True)
        doc_ends = lengths.cumsum()
        positions_by_tile = np.split(
            tiles.argsort(kind="stable"), tile_sizes.cumsum()[:-1]
        )
        for tile, positions in zip(tile_ids.tolist(), positions_by_tile, strict=True):
            # Every text ends with BOUNDARY_TOKEN, so the context is always the previous token, wrapping at index 0.
            bigrams = (
                tokens[positions - 1].astype(np.int64) * len(hashes) + tokens[positions]
            )
            keys, counts = np.unique(
                bigrams * n_docs
                + (doc_ends.searchsorted(positions, "right") if doc_keys else 0),
                return_counts=True,
            )
            contexts, context_idx = np.unique(
                keys // n_docs // len(hashes), return_inverse=True
            )
            words, word_idx = np.unique(
                keys // n_docs % len(hashes), return_inverse=True
            )
            arrays = {
                "contexts": hashes[contexts],
                "words": hashes[words],
                "context": context_idx,
                "word": word_idx,
            }
            if doc_keys:
                row_idx, arrays["doc"] = np.unique(keys % n_docs, return_inverse=True)
                arrays |= {name: values[row_idx] for name, values in doc_keys.items()}
                arrays["sender"] = np.array([TaskContext.get().partitionId()])
            yield build_message(tile, None, arrays | {"count": counts})


def _combine_sums(
    sender: int, given: Mapping[str, LazyArrays], parts: Iterator[LazyArrays]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate one sender's partial sums by document, flushing the buffer to bound memory use."""

    def aggregate_buffer() -> list[pa.RecordBatch]:
        grouped = pa.Table.from_batches(buffer).group_by(
            DOC_KEY_COLUMNS, use_threads=False
        )
        return (
            grouped.aggregate([(metric, "sum") for metric in SCORE_COLUMNS])
            .rename_columns(DOC_KEY_COLUMNS + SCORE_COLUMNS)
            .to_batches()
        )

    buffer, n_rows = [], 0
    for part in parts:
        if n_rows > MAX_COMBINER_ROWS:
            yield from aggregate_buffer()
            buffer, n_rows = [], 0
        buffer.append(
            pa.record_batch(
                {name: part[name] for name in DOC_KEY_COLUMNS}
                | {metric: 1.0 * part[metric] for metric in SCORE_COLUMNS}
            )
        )
        n_rows += len(buffer[-1])
    yield from aggregate_buffer()


def _sum_counts_by_key(
    keys: list[np.ndarray], counts: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    unique_keys, key_idx = np.unique(np.concatenate(keys), return_inverse=True)
    return unique_keys, np.bincount(key_idx, np.concatenate(counts)).astype(np.int64)


def _find_sorted_indices(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_array``, or ``len(sorted_array)`` if it is missing."""
    positions = sorted_array.searchsorted(values)
    if len(sorted_array):
        positions[sorted_array.take(positions, mode="clip") != values] = len(
            sorted_array
        )
    return positions


def _quantise(values: np.ndarray) -> np.ndarray:
    return np.round(values / QUANTISATION_STEP)
