"""The calendar windows and catalog lists that parameterize a daily run."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanhouse import codes
from loanhouse.functions.dates import calendar_columns
from loanhouse.sources.book import LoanBook


def build_run_contexts(book: LoanBook, start_date: date, end_date: date) -> DataFrame:
    """Return one row per run date with its week, month, branch codes and bucket codes by role.

    Code arrays are sorted and keep duplicates. A missing branch code stays null and sorts first,
    while a missing bucket code becomes the string ``None``.
    """

    def collect_codes(catalog_df: DataFrame) -> Column:
        # Wrap each code in a struct because collect_list drops nulls.
        return catalog_df.agg(
            F.sort_array(F.collect_list(F.struct("clave"))["clave"])
        ).scalar()

    branches_df = book.table("regiones")
    buckets_df = book.table("cat_buckets").fillna({"clave": "None"})
    role = F.col("responsable")
    return branches_df.sparkSession.range(
        (end_date - start_date).days + 1, numPartitions=1
    ).select(
        *calendar_columns(F.date_add(F.lit(start_date), F.col("id").cast("int"))),
        collect_codes(branches_df).alias("sucursales"),
        collect_codes(buckets_df.filter(role == codes.ADVISER_ROLE)).alias(
            "bucket_asesor"
        ),
        collect_codes(buckets_df.filter(role == codes.COLLECTOR_ROLE)).alias(
            "bucket_gestor"
        ),
    )
