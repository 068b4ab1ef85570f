"""Landing files: extracts stored as JSON lines, in one directory per table and run date."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date

import numpy
import pyarrow
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanhouse.operators.joins import lookup_join
from loanhouse.scratch import materialize
from loanhouse.sources.files import Location
from loanhouse.sources.warehouse import folder_name

SHARD_BYTES = 10_000_000

# Sort key for a table's archived lines: run date, shard, line number.
LANDING_ORDER = ("fecha_ejecucion", "fragmento", "no_linea")

_RUN_PARTITION_PREFIX = "run_date="
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"
_JSON_FORMAT = {
    "timeZone": "UTC",
    "timestampFormat": _TIME_FORMAT,
    "timestampNTZFormat": _TIME_FORMAT,
}


class LandingFolder:
    """The landing files of one table. All files of one run date make up a *batch*."""

    def __init__(self, spark: SparkSession, path: str, shard_bytes: int = SHARD_BYTES):
        self.spark = spark
        self.location = Location(spark, path)
        self.shard_bytes = shard_bytes

    def run_dates(self) -> list[date]:
        names = self.location.names(f"{_RUN_PARTITION_PREFIX}*")
        return sorted(
            date.fromisoformat(name.removeprefix(_RUN_PARTITION_PREFIX))
            for name in names
        )

    def write(self, df: DataFrame, run_date: date) -> None:
        """Overwrite the batch for ``run_date`` with ``df``. An empty DataFrame produces an empty file."""
        write_json_shards(df, self._batch(run_date).url, self.shard_bytes)

    def read(
        self, schema: StructType, *run_dates: date, include_run_date: bool = False
    ) -> DataFrame:
        """Read batches with ``schema``, prepending ``fecha_ejecucion`` if ``include_run_date`` is set.

        Unknown fields are ignored and missing ones are null. A malformed line fails the read.
        """
        reader = self.spark.read.schema(schema).options(**_JSON_FORMAT, mode="FAILFAST")
        df = reader.json(self._urls(run_dates), recursiveFileLookup=True)
        return df.select(_run_date_from_path(), "*") if include_run_date else df

    def lines(self, *run_dates: date) -> DataFrame:
        """Read the raw lines of batches, including blank ones, as ``fecha_ejecucion`` and ``linea``."""
        return self._text(self._urls(run_dates)).select(
            _run_date_from_path(), F.col("value").alias("linea")
        )

    def numbered_lines(self, *run_dates: date) -> DataFrame:
        """Return the raw `lines`, preceded by the `LANDING_ORDER` columns.

        A batch's non-empty files are numbered from 0, and their lines from 1. A large file is read as
        several blocks in parallel, so each block's offset is derived from the cumulative line counts.
        """
        block_keys = ["file_path", "file_block_start"]
        lines_df = materialize(
            self._text(self._urls(run_dates)).select(
                _run_date_from_path(),
                *(f"_metadata.{name}" for name in block_keys),
                F.monotonically_increasing_id().alias("position"),
                F.col("value").alias("linea"),
            )
        )
        # Both windows process one row per block. Sort by path length first, so shard 2 precedes shard 10.
        file_window = Window.partitionBy("fecha_ejecucion").orderBy(
            F.length("file_path"), "file_path"
        )
        block_window = Window.partitionBy("fecha_ejecucion", "file_path").orderBy(
            "file_block_start"
        )
        blocks_df = materialize(
            lines_df.groupBy("fecha_ejecucion", *block_keys)
            .agg(F.count("*").alias("lines"), F.max("position").alias("last_position"))
            .select(
                *block_keys,
                (F.dense_rank().over(file_window) - 1).cast("long").alias("fragmento"),
                (F.sum("lines").over(block_window) - F.col("last_position")).alias(
                    "shift"
                ),
            )
        )
        numbered_df = lookup_join(lines_df, blocks_df, block_keys).withColumn(
            "no_linea", F.expr("position + shift")
        )
        return numbered_df.select(*LANDING_ORDER, "linea")

    def restore(self, archived_df: DataFrame) -> None:
        """Restore archived lines into a new directory, one file per run date and shard.

        A shard that is too large for one task is split across several files.
        """
        lines_df = archived_df.select(
            F.col("fecha_ejecucion").alias("run_date"),
            F.col("fragmento").alias("shard"),
            "no_linea",
            # JSON treats LF and CR alike, but only LF would split the line.
            F.translate("linea", "\n", "\r"),
        )
        rebalanced_df = lines_df.hint("rebalance", "run_date", "shard")
        sorted_df = rebalanced_df.sortWithinPartitions(
            "run_date", "shard", "no_linea"
        ).drop("no_linea")
        sorted_df.write.partitionBy("run_date", "shard").text(self.location.url)

    def _batch(self, run_date: date) -> Location:
        return self.location / f"{_RUN_PARTITION_PREFIX}{run_date}"

    def _text(self, urls: list[str]) -> DataFrame:
        return self.spark.read.text(urls, lineSep="\n", recursiveFileLookup=True)

    def _urls(self, run_dates: Sequence[date]) -> list[str]:
        batches = [self._batch(run_date) for run_date in run_dates]
        for batch in batches:
            if batch.count() == 0:
                raise FileNotFoundError(f"No landing files in {batch.url}")
            if (batch / "_temporary").exists():
                raise FileNotFoundError(f"The landing of {batch.url} did not finish")
        return [batch.url for batch in batches]


class LandingZone:
    """The root directory for landed extracts, organized by connection, schema and table."""

    def __init__(self, spark: SparkSession, root: str, shard_bytes: int = SHARD_BYTES):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.shard_bytes = shard_bytes

    def folder(self, connection: str, schema: str, table: str) -> LandingFolder:
        path = "/".join([self.root, *map(folder_name, (connection, schema, table))])
        return LandingFolder(self.spark, path, self.shard_bytes)


def write_json_shards(df: DataFrame, path: str, shard_bytes: int = SHARD_BYTES) -> None:
    """Overwrite ``path`` with ``df`` as JSON lines, in text files of at most ``shard_bytes``.

    A file exceeds the limit only if a single line does. Spark limits files by row count, not bytes, so
    each task concatenates its lines into one row per shard. Rows are read once and keep their order.
    """

    def build_shard(chunks: list[pyarrow.Array]) -> pyarrow.RecordBatch:
        lines = pyarrow.concat_arrays(chunks)
        list_array = pyarrow.ListArray.from_arrays([0, len(lines)], lines)
        separator = pyarrow.scalar("\n", lines.type)
        return pyarrow.record_batch(
            {"value": pyarrow.compute.binary_join(list_array, separator)}
        )

    def split_into_shards(
        batches: Iterator[pyarrow.RecordBatch],
    ) -> Iterator[pyarrow.RecordBatch]:
        chunks, remaining_bytes = [], shard_bytes
        for batch in batches:
            lines, start = batch["value"], 0
            offsets = numpy.cumsum(
                numpy.append(0, pyarrow.compute.binary_length(lines).to_numpy() + 1)
            )
            while start < len(lines):
                max_end = (
                    numpy.searchsorted(
                        offsets, offsets[start] + remaining_bytes, "right"
                    )
                    - 1
                )
                end = max(max_end, start if chunks else start + 1)
                chunks.append(lines[start:end])
                start, remaining_bytes = end, remaining_bytes - (
                    offsets[end] - offsets[start]
                )
                if start < len(lines):
                    yield build_shard(chunks)
                    chunks, remaining_bytes = [], shard_bytes
        if chunks:
            yield build_shard(chunks)

    options = {**_JSON_FORMAT, "ignoreNullFields": "false"}
    lines_df = df.select(F.to_json(F.struct("*"), options).alias("value"))
    lines_df.mapInArrow(split_into_shards, lines_df.schema).write.option(
        "maxRecordsPerFile", 1
    ).mode("overwrite").text(path)


def read_json_shards(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the shards that `write_json_shards` wrote to ``path``."""
    return spark.read.schema(schema).options(**_JSON_FORMAT, mode="FAILFAST").json(path)


def _run_date_from_path() -> Column:
    path_suffix = F.substring_index("_metadata.file_path", _RUN_PARTITION_PREFIX, -1)
    return F.substring_index(path_suffix, "/", 1).cast("date").alias("fecha_ejecucion")
