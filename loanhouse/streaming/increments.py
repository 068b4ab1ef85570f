"""Exactly-once writes of streaming micro-batches to warehouse tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from loanhouse.scratch import materialize, scratch_scope
from loanhouse.sources.warehouse import TableProperties, Table


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one micro-batch, materialized so that they can be read repeatedly.

    After a restart, Spark replays the last micro-batch. The write methods are therefore idempotent:
    they write only if `is_new_to` is true, and commit the batch ID (`marks`) together with the data.
    """

    rows: DataFrame
    stream: str
    number: int

    @property
    def name(self) -> str:
        return f"{self.stream}-{self.number}"

    @property
    def marks(self) -> TableProperties:
        return {self.stream: self.number}

    def is_new_to(self, table: Table) -> bool:
        return table.marks.get(self.stream, -1) < self.number

    def append(self, table: Table, rows: DataFrame, key: str | None = None) -> None:
        if self.is_new_to(table):
            table.append(rows, self.marks, key=key)

    def fold(
        self,
        table: Table,
        rows: DataFrame,
        key: str,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Merge ``rows`` with the existing rows for the same ``key`` by applying ``merge_fn`` to their union.

        ``merge_fn`` also receives rows for other keys in the same key ranges and must leave them unchanged.
        """
        if self.is_new_to(table):
            table.revise(
                rows,
                [key],
                lambda existing_df: merge_fn(existing_df.unionByName(rows)),
                self.marks,
            )

    def replace(self, table: Table, rows: DataFrame, *keys: str) -> None:
        if self.is_new_to(table):
            table.replace(rows, keys, self.marks)


def for_each_micro_batch(
    stream_df: DataFrame, process_batch: Callable[[MicroBatch], None]
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` per micro-batch. Aggregations emit only updated groups."""
    spark = stream_df.sparkSession

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID and the batch ID sequence both persist for the lifetime of the checkpoint.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope():
            # Use the parent session, because the stream's own session disables adaptive query execution.
            process_batch(
                MicroBatch(
                    materialize(batch_df, into=spark), f"stream-{query_id}", batch_id
                )
            )

    return stream_df.writeStream.outputMode("update").foreachBatch(handle_batch)


def run_available_now(writer: DataStreamWriter, checkpoint_path: str) -> None:
    """Resume from ``checkpoint_path``, process all available data, then stop."""
    query = (
        writer.option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
