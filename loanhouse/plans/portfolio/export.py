"""Export reviewed loans as numbered JSON lines, for systems that read accounts in order."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanhouse.operators.running import with_line_numbers
from loanhouse.sources.book import LoanBook, is_reviewed
from loanhouse.sources.files import Location
from loanhouse.sources.landing import SHARD_BYTES, read_json_shards, write_json_shards


def export_accounts(
    book: LoanBook, path: str, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Replace the export at ``path`` and return a DataFrame read from the new files.

    Loans are sorted lexicographically by account, nulls last, then by id. Reading the files in name
    order gives ``line_no`` 1, 2, 3 and so on.

    Files are written to a staging directory next to ``path``, so a failed write leaves the previous
    export in place. On success, it is kept as ``<path>.before-<id>`` for a retention policy to clean up.
    """
    output_dir = Location(book.loans.sparkSession, path)
    if output_dir.count() != output_dir.count("part-*.json"):
        raise FileExistsError(f"{path} holds something other than an earlier export")
    loans_df = book.loans.filter(is_reviewed()).select(
        F.col("id").alias("credito_id"), "cuenta", "fecha_contrato", "monto"
    )
    numbered_df = with_line_numbers(
        loans_df, [F.asc_nulls_last("cuenta"), "credito_id"], "line_no"
    )
    run_id = uuid.uuid4().hex
    staging, backup = (
        Location(output_dir.spark, f"{output_dir.url}.{kind}-{run_id}")
        for kind in ("draft", "before")
    )
    write_json_shards(numbered_df, staging.url, shard_bytes)
    for index, name in enumerate(sorted(staging.names(), key=_part_file_sort_key)):
        (staging / name).move_to(staging / f"part-{index:012}.json")
    if output_dir.exists():
        output_dir.move_to(backup)
    staging.move_to(output_dir)
    return read_json_shards(numbered_df.sparkSession, path, numbered_df.schema)


def _part_file_sort_key(name: str) -> tuple[int, ...]:
    """Parse Spark's partition and file counters, which sort incorrectly as text beyond their zero padding."""
    return tuple(map(int, re.fullmatch(r"part-(\d+)-.*-c(\d+)\.txt", name).groups()))
