"""Incrementally loaded, merge-on-read Parquet tables.

Each load writes only its delta to a numbered folder, so its cost does not grow with the table.
Reads merge the loads with an aggregation, such as last-write-wins or a sum. Each load lists the
active parts of all tables and is visible only once committed, so an interrupted load has no effect.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkfield.frames import run_concurrently, create_small_dataframe
from linkfield.storage.buckets import get_bucket_count, read_bucketed, write_bucketed
from linkfield.storage.folders import Folder

MergeFunction = Callable[[DataFrame], DataFrame]

LOADS_BEFORE_COMPACTION = 16
MOST_UNMERGED_LOADS = 256
PARTS_NOTE = "_parts.json"


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and its strategy for merging loads into one row per key.

    ``merge`` must accept its own output. Without it, loads are appended. If ``buckets`` lists the
    key columns, the base part is bucketed: reads merge only the keys found in the deltas and never
    shuffle the full base.
    """

    schema: str
    merge: MergeFunction | None = None
    buckets: Sequence[str] = ()


def make_sum_merge(*key: str) -> MergeFunction:
    """Return a merge function that groups by ``key`` and sums all other columns."""

    def merge(rows: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in rows.columns if name not in key]
        return rows.groupBy(*key).agg(*sums)

    return merge


def without_repeats(rows: DataFrame) -> DataFrame:
    return rows.distinct()


def split_into_loads(
    rows: DataFrame, id_column: str, loads: int
) -> Iterator[DataFrame]:
    """Split a backlog into consecutive ranges of a non-null id column that cover all its rows."""
    min_id, max_id = (
        rows.agg(F.min(id_column), F.max(id_column)).first()
        if loads > 1
        else (None, None)
    )
    if min_id is None:
        yield rows
        return
    range_size = (max_id - min_id) // loads + 1
    for start in range(min_id, max_id + 1, range_size):
        yield rows.filter(
            F.col(id_column).between(start, min(start + range_size - 1, max_id))
        )


@dataclass(frozen=True)
class PendingLoad:
    """A load that is being staged and has not been committed yet."""

    draft: Folder
    buckets: Mapping[str, Sequence[str]]

    def write(self, name: str, rows: DataFrame, min_buckets: int = 1) -> DataFrame:
        """Stage a table's new, pre-merged rows. The returned DataFrame is valid until the load ends."""
        if bucket_columns := self.buckets.get(name):
            write_bucketed(rows, self.draft / name, bucket_columns, min_buckets)
        else:
            rows.write.parquet((self.draft / name).path)
        return self.draft.spark.read.schema(rows.schema).parquet(
            (self.draft / name).path
        )

    def write_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Write several tables concurrently."""
        return run_concurrently(
            self.draft.spark, *(partial(self.write, *table) for table in tables.items())
        )


class Store:
    """A group of tables that are committed together. Supports one writer at a time."""

    def __init__(self, folder: Folder, tables: Mapping[str, TableSpec]):
        self.folder = folder
        self.tables = tables

    def last_load(self) -> int:
        """Return the id of the latest committed load, or -1 if there is none."""
        return self._latest()[0]

    def holds(self, name: str) -> bool:
        """Return whether any load has written to the table."""
        return bool(self.parts(name))

    def parts(self, name: str) -> list[Folder]:
        """Return a table's active folders: its latest snapshot and all subsequent loads."""
        return [self.folder / entry / name for entry in self._latest()[1].get(name, [])]

    def read(self, name: str) -> DataFrame:
        """Read the current rows of a table. Later loads do not change the returned DataFrame."""
        spark = self.folder.spark
        spec = self.tables[name]
        parts = self.parts(name)

        def read_parts(folders: list[Folder]) -> DataFrame:
            return spark.read.schema(spec.schema).parquet(
                *(folder.path for folder in folders)
            )

        if not parts:
            return create_small_dataframe(spark, [], spec.schema)
        if not (spec.buckets and get_bucket_count(parts[0])):
            return (
                spec.merge(read_parts(parts))
                if spec.merge and len(parts) > 1
                else read_parts(parts)
            )
        base_df = read_bucketed(parts[0], spec.schema)
        if len(parts) == 1:
            return base_df
        join_keys = list(spec.buckets)
        delta_df = read_parts(parts[1:])
        merged_df = spec.merge(
            base_df.join(delta_df, join_keys, "left_semi").unionByName(delta_df)
        )
        return base_df.join(delta_df, join_keys, "left_anti").unionByName(merged_df)

    @contextmanager
    def loading(self, load_id: int | None = None) -> Iterator[PendingLoad]:
        """Write a load in a ``with`` block. Uses the next id unless given one, such as a batch id."""
        load_id = self.last_load() + 1 if load_id is None else load_id
        with self._writing(load_id, "load") as load:
            yield load
        if to_compact := [
            name
            for name, entries in self._latest()[1].items()
            if self._is_due(name, entries)
        ]:
            with self.replacing(load_id) as snapshot:
                run_concurrently(
                    self.folder.spark,
                    *(partial(self._compact, name, snapshot) for name in to_compact),
                )

    def replacing(
        self, load_id: int | None = None
    ) -> AbstractContextManager[PendingLoad]:
        """Like ``loading``, but write a snapshot that replaces the contents of each table written."""
        return self._writing(
            self.last_load() + 1 if load_id is None else load_id, "snapshot"
        )

    def superseded(self) -> list[str]:
        """Return the paths of parts superseded by a snapshot. The store's owner may expire them."""
        cutoffs = [
            (name, _entry_sort_key(entries[0]))
            for name, entries in self._latest()[1].items()
        ]
        stale = [
            (entry, name)
            for entry in self._entries()
            for name, cutoff in cutoffs
            if _entry_sort_key(entry) < cutoff
        ]
        return [
            part.path
            for entry, name in stale
            if (part := self.folder / entry / name).exists()
        ]

    @contextmanager
    def _writing(self, load_id: int, kind: str) -> Iterator[PendingLoad]:
        entry = f"{kind}-{load_id:08d}"
        active_parts = self._latest()[1]
        retained_parts = active_parts if kind == "load" else {}
        with (self.folder / entry).publishing() as staging:
            yield PendingLoad(
                staging,
                {
                    name: spec.buckets
                    for name, spec in self.tables.items()
                    if name not in retained_parts
                },
            )
            updated_parts = {
                name: [*retained_parts.get(name, []), entry]
                for name in staging.names()
                if name in self.tables
            }
            staging.write_note(PARTS_NOTE, active_parts | updated_parts)

    def _compact(self, name: str, snapshot: PendingLoad) -> None:
        """Rewrite a table into the snapshot without reducing its bucket count."""
        snapshot.write(
            name,
            self.read(name),
            get_bucket_count(self.parts(name)[0]) if self.tables[name].buckets else 1,
        )

    def _is_due(self, name: str, entries: list[str]) -> bool:
        """Return whether to compact. A delta-to-base size threshold keeps total rewrite cost linear."""
        base, *deltas = (self.folder / entry / name for entry in entries)
        if not deltas or len(deltas) % LOADS_BEFORE_COMPACTION:
            return False
        return (
            len(deltas) >= MOST_UNMERGED_LOADS
            or 4 * sum(part.size() for part in deltas) >= base.size()
        )

    def _latest(self) -> tuple[int, dict[str, list[str]]]:
        """Return the latest committed entry's load id and its list of active entries per table."""
        for entry in reversed(self._entries()):
            if (self.folder / entry).is_finished():
                return _entry_sort_key(entry)[0], (self.folder / entry).read_note(
                    PARTS_NOTE
                )
        return -1, {}

    def _entries(self) -> list[str]:
        names = (
            name
            for name in self.folder.names()
            if re.fullmatch("(load|snapshot)-[0-9]+", name)
        )
        return sorted(names, key=_entry_sort_key)


def _entry_sort_key(entry: str) -> tuple[int, str]:
    """Return an entry's sort key. A snapshot sorts after the load with the same id."""
    kind, load_id = entry.split("-")
    return int(load_id), kind
