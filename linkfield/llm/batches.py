"""Arrow and NumPy helpers for processing batches of text within a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# Intermediate arrays are many times larger than the input text, so batches are sliced to this size.
MAX_SLICE_BYTES = 4 << 20
# Per-row overhead added to the text's byte length when sizing a slice.
ROW_BYTES = 128
# Spark's default Arrow batch size suits narrow rows and uses a lot of off-heap memory for text.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}

# Byte translation tables that lowercase A-Z and map word separators to whitespace.
WHITESPACE_BYTE_TABLE = bytes(range(256)).lower()
ALPHANUMERIC_BYTE_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in WHITESPACE_BYTE_TABLE
)
ALPHABETIC_BYTE_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in WHITESPACE_BYTE_TABLE
)


def slice_by_bytes(
    texts: pa.Array, max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[slice]:
    """Yield row slices with at most ``max_bytes`` of text. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    )
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(offsets.searchsorted(offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to a text column and any extra columns, slice by slice."""

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(c[row_slice] for c in columns))
                for row_slice in slice_by_bytes(columns[0])
            ]
        )

    return F.arrow_udf(apply, return_type)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive ranges, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the range containing each position."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def translate_bytes(
    texts: pa.Array, byte_table: bytes | None
) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes, translated by ``byte_table`` if given, and per-text offsets."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = texts.buffers()
    byte_offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        data_buffer[byte_offsets[0] : byte_offsets[-1]]
        .to_pybytes()
        .translate(byte_table),
        byte_offsets - byte_offsets[0],
    )


def split_words(texts: pa.Array, byte_table: bytes) -> tuple[pa.Array, np.ndarray]:
    """Tokenize the texts, returning a flat binary array of words and per-text offsets into it."""
    data, byte_offsets = translate_bytes(texts, byte_table)
    normalized = pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(byte_offsets), pa.py_buffer(data)
    )
    word_lists = pc.ascii_split_whitespace(normalized)
    words = word_lists.values.view(pa.large_binary())
    is_word = pc.binary_length(words).to_numpy() > 0
    word_offsets = word_lists.offsets.to_numpy()
    return words.filter(is_word), word_offsets - np.flatnonzero(~is_word).searchsorted(
        word_offsets
    )


def lookup_word_indices(vocabulary: pa.Array, words: pa.Array) -> np.ndarray:
    """Return each word's vocabulary index, or -1 for out-of-vocabulary words."""
    return pc.index_in(words, value_set=vocabulary).fill_null(-1).to_numpy()


def xxh64(values: pa.Array, seed: int = 42) -> np.ndarray:
    """Return the unsigned XXH64 hash of each binary value."""
    hashes = map(
        xxhash.xxh64_intdigest, values.to_numpy(zero_copy_only=False), repeat(seed)
    )
    return np.fromiter(hashes, np.uint64, len(values))


def group_into_lists(
    values: np.ndarray | pa.Array, row_indices: np.ndarray, num_rows: int
) -> pa.Array:
    """Group values into ``num_rows`` lists by ``row_indices``, which must be sorted ascending."""
    return pa.ListArray.from_arrays(
        row_indices.searchsorted(np.arange(num_rows + 1)).astype(np.int32), values
    )
