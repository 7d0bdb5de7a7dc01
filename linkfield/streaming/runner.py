"""Helpers for running streaming queries and writing each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from linkfield.storage.scratch import temporary_tables
from linkfield.storage.store import PendingLoad, Store

POLL_INTERVAL_SECONDS = 5


def run(*writers: DataStreamWriter, every: str | None = None) -> None:
    """Run streaming queries concurrently until all available input has been processed.

    If ``every`` is set, e.g. to ``"1 minute"``, they trigger at that interval until one is stopped or fails.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    queries = []
    try:
        for writer in writers:
            queries.append(writer.trigger(**trigger).start())
        should_stop = any if every else all
        while not should_stop(
            [query.awaitTermination(POLL_INTERVAL_SECONDS) for query in queries]
        ):
            pass
    finally:
        for query in queries:
            query.stop()


def build_store_writer(
    stream: DataFrame,
    store: Store,
    write_batch: Callable[[DataFrame, PendingLoad], None],
    then: Callable[[], object] | None = None,
) -> DataStreamWriter:
    """Build an idempotent writer that commits each micro-batch as a load keyed by its batch ID.

    A replayed batch is skipped. The ``then`` callback runs after each new load is committed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < store.last_load():
            raise RuntimeError(f"{store.folder.path} is ahead of its checkpoint")
        if batch_id == store.last_load():
            # Stateful operators commit their state only if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with temporary_tables(), store.loading(batch_id) as load:
            write_batch(batch_df, load)
        if then:
            then()

    checkpoint = store.folder / "_checkpoint"
    return stream.writeStream.option(
        "checkpointLocation", checkpoint.path
    ).foreachBatch(process_batch)
