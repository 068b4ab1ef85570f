"""Replay historical data through a streaming job to backfill it from an existing loan book."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from loanhouse.scratch import new_scratch_path
from loanhouse.sources.files import Location
from loanhouse.streaming.increments import run_available_now

NUM_CHUNKS = 3


class Backlog:
    """Expose ``rows`` as a file `stream` that receives one chunk at a time.

    ``chunk_id_col`` gives each row's zero-based chunk ID. By default, rows are hash-partitioned.
    """

    def __init__(self, rows: DataFrame, chunk_id_col: Column | None = None):
        spark = rows.sparkSession
        folder = Location(spark, new_scratch_path(spark, "backlog"))
        self._waiting = folder / "waiting"
        self._inbox = folder / "inbox"
        if chunk_id_col is None:
            chunk_id_col = F.pmod(F.xxhash64(*rows.columns), F.lit(NUM_CHUNKS))
        rows.withColumn("piece", chunk_id_col).write.partitionBy("piece").parquet(
            self._waiting.url
        )
        self.pieces = {
            int(name.removeprefix("piece=")) for name in self._waiting.names()
        }

        self._inbox.make_folder()
        reader = spark.readStream.schema(rows.schema).option(
            "recursiveFileLookup", True
        )
        self.stream = reader.parquet(self._inbox.url)

    def deliver(self, chunk_id: int) -> None:
        if chunk_id in self.pieces:
            (self._waiting / f"piece={chunk_id}").move_to(self._inbox / str(chunk_id))


def process_backlogs(
    writer: DataStreamWriter, checkpoint_path: str, *backlogs: Backlog
) -> None:
    """Replay the backlogs chunk by chunk, restarting the job from ``checkpoint_path`` for each chunk."""
    for chunk_id in sorted(set().union(*(backlog.pieces for backlog in backlogs))):
        for backlog in backlogs:
            backlog.deliver(chunk_id)
        run_available_now(writer, checkpoint_path)
