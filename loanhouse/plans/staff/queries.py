"""Predefined staff queries over a directory of source tables."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanhouse.codes import ADVISER_POSITIONS, COLLECTOR_POSITION
from loanhouse.functions.dates import date_range
from loanhouse.plans import CLOSE_DATE
from loanhouse.plans.staff import collectors
from loanhouse.sources.book import LoanBook
from loanhouse.sources.warehouse import Table, Warehouse


def unassigned_collectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each rating from B to F, return active collectors known to have no account with that rating."""
    book = LoanBook.from_parquet(spark, data_dir)
    return collectors.find_collectors_without_rating(book, ["B", "C", "D", "E", "F"])


def collector_worklist(
    spark: SparkSession, data_dir: str, as_of: date = CLOSE_DATE
) -> DataFrame:
    """Return each active collector's five most overdue accounts not contacted in the last week."""
    return collectors.worklists(LoanBook.from_parquet(spark, data_dir), as_of)
