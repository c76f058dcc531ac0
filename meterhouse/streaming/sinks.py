"""Exactly-once streaming sinks for appends and incremental aggregates."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from meterhouse.sources.dataset import Dataset
from meterhouse.sources.running import RunningTable
from meterhouse.streaming.sources import FileStream


@dataclass(frozen=True)
class StreamingJob:
    """Handle to a started streaming query, its output dataset and the ``columns`` to read."""

    query: StreamingQuery
    output: Dataset
    columns: Sequence[str]

    def read(self) -> DataFrame:
        """Read the output committed so far."""
        return self.output.read().select(*self.columns)

    def finish(self) -> DataFrame:
        """Wait for the query to terminate, then read the output."""
        try:
            self.query.awaitTermination()
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        self.query.stop()


def start(
    source: FileStream,
    process_batch: Callable[[DataFrame, int], None],
    output: Dataset,
    columns: Sequence[str] = ("*",),
) -> StreamingJob:
    """Start a query that calls ``process_batch`` with each micro-batch and its load number.

    The last batch may be replayed after a restart.
    """

    def load_batch(files_df: DataFrame, batch_id: int) -> None:
        process_batch(source.read(files_df), batch_id + 1)

    interval = source.pace.interval
    query = (
        source.files.writeStream.foreachBatch(load_batch)
        # Store the checkpoint in the output folder so that both are moved or reset together.
        .option("checkpointLocation", output.folder / "_checkpoint")
        .trigger(**{"processingTime": interval} if interval else {"availableNow": True})
        .start()
    )
    return StreamingJob(query, output, columns)


def append_once(
    dataset: Dataset, rows: DataFrame, load_no: int, partition_by: Sequence[str] = ()
) -> None:
    """Append a batch idempotently, skipping it if ``load_no`` has already been committed."""
    if load_no > dataset.notes().get("load_no", 0):
        dataset.draft(rows, partition_by).noting({"load_no": load_no}).append()


def start_incremental_aggregation(
    source: FileStream,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    table: RunningTable,
    columns: Sequence[str],
) -> StreamingJob:
    """Start a stream that merges each batch's sums into ``table`` and exposes ``columns``.

    Trips can arrive months late, so a watermark would either drop them or never evict any state.
    The table holds the state instead, and uses the load number to detect replayed batches.
    """

    def merge_batch(batch_df: DataFrame, load_no: int) -> None:
        table.add(aggregate_batch(batch_df), load_no)

    return start(source, merge_batch, table.dataset, columns)
