"""Entry points for running the daily close on a directory of source tables."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from loanhouse.plans import CLOSE_DATE, OPENING_DATE
from loanhouse.plans.close.context import build_run_contexts
from loanhouse.plans.close.daily import DailyClose
from loanhouse.scratch import new_scratch_path
from loanhouse.sources.book import COLUMNS, LoanBook
from loanhouse.sources.landing import LandingZone
from loanhouse.sources.warehouse import Warehouse


def run_context(
    spark: SparkSession, data_dir: str, as_of: date = CLOSE_DATE
) -> DataFrame:
    """Return the run context for each day from `OPENING_DATE` through ``as_of``, for backfills."""
    return build_run_contexts(
        LoanBook.from_parquet(spark, data_dir), OPENING_DATE, as_of
    )
