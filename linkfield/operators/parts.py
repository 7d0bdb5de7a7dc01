"""Serialisation of the arrays that account blocks store or exchange, as compressed DataFrame rows.

Each array is either one-dimensional or a stack of equal-length columns.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData

# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Arrays = dict[str, np.ndarray]
# (block ID, array name, part number, part data)
Part = tuple[int, str, int, np.ndarray]

PART_SCHEMA = (
    "block int, name string, part int, dtype string, shape array<int>, "
    "columns array<struct<rises: boolean, planes: array<binary>>>, totals map<string, double>"
)
PART_FIELDS = {
    "block": pa.int32(),
    "name": pa.string(),
    "part": pa.int32(),
    "dtype": pa.string(),
    "shape": pa.list_(pa.int32()),
    "columns": pa.list_(
        pa.struct({"rises": pa.bool_(), "planes": pa.list_(pa.binary())})
    ),
    "totals": pa.map_(pa.string(), pa.float64()),
}


def filter_by_name(parts: DataFrame, *names: str) -> DataFrame:
    return parts.filter(f"name IN ({', '.join(map(repr, names))})")


def group_by_block(parts: DataFrame, num_partitions: int) -> GroupedData:
    return parts.repartitionById(num_partitions, "block").groupBy("block")


def whole(block_id: int, arrays: Arrays) -> list[Part]:
    return [(block_id, name, 0, array) for name, array in arrays.items()]


def split_by_block(
    dst_blocks: np.ndarray, name: str, src_block: int, *columns: np.ndarray
) -> Iterator[Part]:
    """Split columns into one part per block. ``dst_blocks`` holds each row's block ID, sorted ascending."""
    offsets = np.flatnonzero(np.diff(dst_blocks, prepend=-1))
    for offset, part in zip(
        offsets, np.split(np.stack(columns), offsets, axis=1)[1:], strict=True
    ):
        yield int(dst_blocks[offset]), name, src_block, part


def packed(parts: Iterable[Part], metrics: dict[str, float] | None = None) -> pa.Table:
    """Serialise each part to one row, storing ``metrics`` in the first row's ``totals`` column."""
    rows = []
    for block_id, name, part_number, array in parts:
        columns = [_compress_column(column) for column in np.atleast_2d(array)]
        values = (
            block_id,
            name,
            part_number,
            array.dtype.str,
            array.shape,
            columns,
            None if rows else metrics,
        )
        rows.append(dict(zip(PART_FIELDS, values, strict=True)))
    return pa.Table.from_pylist(rows, pa.schema(PART_FIELDS))


def unpack_arrays(table: pa.Table) -> Arrays:
    """Deserialise one block's arrays, concatenating the parts of each in part-number order."""
    parts_by_name = defaultdict(list)
    for row in sorted(table.to_pylist(), key=lambda row: row["part"]):
        array = np.empty(row["shape"], row["dtype"])
        for target, column in zip(np.atleast_2d(array), row["columns"], strict=True):
            _decompress_into(target, **column)
        parts_by_name[row["name"]].append(array)
    return {
        name: np.concatenate(parts, axis=-1) for name, parts in parts_by_name.items()
    }


def _compress_column(column: np.ndarray) -> dict:
    """Losslessly compress each byte plane separately, since high-order bytes vary little.

    Signed integers are delta-encoded if sorted ascending, and always zigzag-encoded.
    """
    delta_encode = column.dtype.kind == "i" and bool(np.all(column[1:] >= column[:-1]))
    if column.dtype.kind == "i":
        values = np.diff(column, prepend=0) if delta_encode else column.astype(np.int64)
        values = ((values << 1) ^ (values >> 63)).view(np.uint64)
        column = values.astype(np.min_scalar_type(values.max(initial=0)))
    planes = np.ascontiguousarray(column).view(np.uint8).reshape(-1, column.itemsize).T
    return {
        "rises": delta_encode,
        "planes": [
            pa.compress(plane.tobytes(), "zstd", asbytes=True) for plane in planes
        ],
    }


def _decompress_into(target: np.ndarray, rises: bool, planes: list[bytes]) -> None:
    raw = np.column_stack(
        [
            np.frombuffer(pa.decompress(plane, len(target), "zstd"), np.uint8)
            for plane in planes
        ]
    )
    if target.dtype.kind == "i":
        values = raw.ravel().view(f"u{len(planes)}")
        values = ((values >> 1) ^ -(values & 1)).view(f"i{len(planes)}")
        target[:] = np.cumsum(values, dtype=np.int64) if rises else values
    else:
        target[:] = raw.ravel().view(target.dtype)
