"""Materialize intermediate results on shared storage so that they survive executor loss.

Everything is written under the folder configured in ``spark.checkpoint.dir``. Only a local
session without that setting falls back to the system temporary folder.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass, replace
from functools import wraps
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linkfield.storage.folders import Folder, ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# A checkpoint inherits its plan's size estimate, and an iterative self-join squares that estimate
# on every iteration until planning stalls. Writing to Parquet resets it to the actual size.
CHECKPOINTS_IN_A_ROW = 12

_scratch_roots: dict[tuple[str, str], str] = {}
_active_scope: ContextVar[ExitStack | None] = ContextVar("open_scope", default=None)


@dataclass(frozen=True)
class Checkpoint:
    """A DataFrame with truncated lineage, and the metrics observed while it was written."""

    table: DataFrame
    totals: dict[str, Any]
    discard: Callable[[], None]
    predecessors: int = 0

    @property
    def rows(self) -> int:
        return self.totals["rows"]

    def succeeded_by(self, rows: DataFrame, **totals: Column) -> Checkpoint:
        """Checkpoint the next iteration's state and delete this checkpoint."""
        iteration = self.predecessors + 1
        next_checkpoint = (checkpoint if iteration % CHECKPOINTS_IN_A_ROW else save)(
            rows, **totals
        )
        self.discard()
        return replace(next_checkpoint, predecessors=iteration)


def get_shared_location(spark: SparkSession) -> str:
    """Return the location that all executors of the session can read and write."""
    sc = spark.sparkContext
    location = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if location:
        return location
    if sc.master.startswith("local"):
        return Path(tempfile.gettempdir()).as_uri()
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
    )


def create_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Return a new folder on shared storage that is deleted when the application exits."""
    cache_key = (
        spark.sparkContext.applicationId,
        spark.conf.get(SHARED_FOLDER_SETTING, ""),
    )
    if cache_key not in _scratch_roots:
        root = Folder(spark, get_shared_location(spark)).new_subfolder("linkfield")
        root.remove_at_exit()
        _scratch_roots[cache_key] = root.path
    return Folder(spark, _scratch_roots[cache_key]).new_subfolder(label)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete all scratch tables and checkpoints created in the ``with`` block when it exits."""
    with ExitStack() as scope:
        scope.callback(_active_scope.reset, _active_scope.set(scope))
        yield


def releasing_scratch[**P](operator: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate an operator to materialize its result and delete its intermediate scratch data."""

    @wraps(operator)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        outer_context = copy_context()
        with temporary_tables():
            return outer_context.run(save, operator(*args, **kwargs)).table

    return wrapper


def measured(rows: DataFrame, **totals: Column) -> tuple[DataFrame, Observation]:
    """Attach an observation that computes ``totals`` and a ``rows`` count during the next action."""
    observation = Observation()
    metrics = [metric.alias(name) for name, metric in totals.items()]
    return rows.observe(observation, F.expr("count(*) AS rows"), *metrics), observation


def save(rows: DataFrame, **totals: Column) -> Checkpoint:
    """Write rows to a scratch Parquet table, giving downstream plans accurate size statistics."""
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, "table")
    observed_df, observation = measured(rows, **totals)
    observed_df.write.parquet(folder.path)
    saved_df = spark.read.schema(rows.schema).parquet(folder.path)
    return _make_checkpoint(saved_df, observation, folder)


def checkpoint(rows: DataFrame, **totals: Column) -> Checkpoint:
    """Like ``save``, but use a reliable checkpoint, which preserves a non-adaptive plan's partitioning."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(
            create_scratch_folder(spark, "checkpoints").path
        )
    observed_df, observation = measured(rows, **totals)
    checkpointed_df = observed_df.checkpoint()
    folder = ManagedFolder(
        spark, checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )
    return _make_checkpoint(checkpointed_df, observation, folder)


def _make_checkpoint(
    df: DataFrame, observation: Observation, folder: ManagedFolder
) -> Checkpoint:
    if scope := _active_scope.get():
        scope.callback(folder.remove)
    return Checkpoint(df, observation.get, folder.remove)
