"""Snapshot query entry points that read from a directory of Parquet source tables."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from loanhouse.plans import CLOSE_DATE, OPENING_DATE
from loanhouse.plans.snapshots import freeze
from loanhouse.sources.book import LoanBook
from loanhouse.sources.warehouse import Warehouse


def freeze_daily_replay(
    spark: SparkSession, data_dir: str, as_of: date = CLOSE_DATE
) -> DataFrame:
    """Preview the freeze for each day of the previous month, plus one day before and after."""
    start_date = (as_of - timedelta(1)).replace(day=1) - timedelta(1)
    return freeze.preview_freezes(
        LoanBook.from_parquet(spark, data_dir), start_date, as_of
    )
