"""The freeze job, which materializes the tables that the daily reports read.

In contingency mode it republishes one date's snapshots as the current tables. Otherwise it rebuilds
the two work tables for the itemised reports.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanhouse.functions.dates import month_start
from loanhouse.functions.money import MONEY_TOTAL_TYPE, zero_if_null, total
from loanhouse.plans.settings import JobSettings
from loanhouse.sources.book import LoanBook
from loanhouse.sources.warehouse import Table, Warehouse

CONTINGENCY_FLAG = "contingency"

# Output tables maintained by the job.
CURRENT_PAYMENTS_TABLE = "fl_saldos_pago_actual"
CURRENT_NOTES_TABLE = "fl_saldos_pagares_actual"
ITEMISED_TABLE = "fl_reporte_saldos_desglosado_temp"
ITEMISED_MONTHLY_TABLE = "fl_reporte_saldos_desglosado_mensual_temp"


@dataclass(frozen=True)
class WorkTables:
    """DDL schemas of the itemised and monthly work tables, and the function that populates both."""

    itemised_columns: str
    monthly_columns: str
    fill: Callable[[LoanBook, Table, Table], None]


def fill_account_totals(book: LoanBook, itemised: Table, monthly: Table) -> None:
    """Append note totals per run date and account; copy each month's last run to ``monthly``."""
    notes = book.note_snapshots.filter(F.col("fecha_ejecucion").isNotNull())
    itemised.append(
        notes.groupBy("fecha_ejecucion", "cuenta").agg(
            F.count("*").alias("pagares"), total("monto").alias("monto")
        )
    )
    account_totals = itemised.read()
    # Safe to broadcast: one row per calendar month, regardless of the size of the loan book.
    last_runs = account_totals.groupBy(month_start("fecha_ejecucion")).agg(
        F.max("fecha_ejecucion").alias("last")
    )
    monthly.append(
        account_totals.join(
            F.broadcast(last_runs), F.expr("fecha_ejecucion = last"), "left_semi"
        )
    )


_ACCOUNT_TOTALS_SCHEMA = (
    f"fecha_ejecucion date, cuenta string, pagares bigint, monto {MONEY_TOTAL_TYPE}"
)
ACCOUNT_TOTALS = WorkTables(
    _ACCOUNT_TOTALS_SCHEMA, _ACCOUNT_TOTALS_SCHEMA, fill_account_totals
)


def freeze(
    book: LoanBook,
    warehouse: Warehouse,
    settings: JobSettings,
    run_config: Mapping[str, Any] | None,
    work_tables: WorkTables = ACCOUNT_TOTALS,
) -> None:
    """Publish the snapshots if `CONTINGENCY_FLAG` is on; otherwise rebuild the work tables."""
    settings = settings.for_run(run_config)

    def get_table(name: str) -> Table:
        return settings.table(warehouse, name)

    if settings.is_on(CONTINGENCY_FLAG):
        publish_snapshots(
            book,
            get_table(CURRENT_PAYMENTS_TABLE),
            get_table(CURRENT_NOTES_TABLE),
            settings.run_date,
        )
    else:
        itemised = get_table(ITEMISED_TABLE).recreate(
            StructType.fromDDL(work_tables.itemised_columns)
        )
        monthly = get_table(ITEMISED_MONTHLY_TABLE).recreate(
            StructType.fromDDL(work_tables.monthly_columns)
        )
        work_tables.fill(book, itemised, monthly)


def publish_snapshots(
    book: LoanBook, payments_table: Table, notes_table: Table, run_date: date
) -> None:
    """Overwrite the current tables with the ``run_date`` snapshots, if that date has payments.

    The notes table is overwritten only if there was a note run on that date, and it receives the
    notes *written* on that date. If the whole run was written a day late, this empties the table;
    use `preview_freezes` to find such dates in advance.
    """
    payments_table.create(book.payment_snapshots.schema)
    notes_table.create(book.note_snapshots.schema)
    is_run_date = F.col("fecha_ejecucion") == run_date
    payments = book.payment_snapshots.filter(is_run_date)
    if payments.isEmpty():
        return
    payments_table.overwrite(payments)
    if not book.note_snapshots.filter(is_run_date).isEmpty():
        notes_table.overwrite(
            book.note_snapshots.filter(F.col("fecha_creacion_proceso") == run_date)
        )


def preview_freezes(book: LoanBook, start_date: date, end_date: date) -> DataFrame:
    """Simulate daily `publish_snapshots` runs from empty tables and summarize each day's state."""

    def tag_rows(snapshots: DataFrame, date_col: str, kind: str) -> DataFrame:
        in_range = snapshots.filter(F.col(date_col).between(start_date, end_date))
        return in_range.select(
            F.col(date_col).alias("day"), F.lit(kind).alias("kind"), "monto"
        )

    def summarize(kind: str) -> Column:
        matches_kind = F.col("kind") == kind
        amount = F.sum(F.when(matches_kind, F.col("monto")))
        return F.struct(
            "day", F.count_if(matches_kind).alias("rows"), amount.alias("monto")
        )

    spark = book.note_snapshots.sparkSession
    date_spine = spark.range(1).select(
        F.explode(F.sequence(F.lit(start_date), F.lit(end_date))).alias("day")
    )
    has_payments = F.count_if(F.col("kind") == "payment") > 0
    should_publish_notes = has_payments & (F.count_if(F.col("kind") == "note run") > 0)
    daily_summaries = (
        tag_rows(book.payment_snapshots, "fecha_ejecucion", "payment")
        .union(tag_rows(book.note_snapshots, "fecha_ejecucion", "note run"))
        .union(tag_rows(book.note_snapshots, "fecha_creacion_proceso", "note written"))
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy("day")
        .agg(
            F.when(has_payments, summarize("payment")).alias("pago"),
            F.when(should_publish_notes, summarize("note written")).alias("pagare"),
        )
    )
    # An unpartitioned window is safe here because the input has one row per day in the range.
    cumulative_window = Window.orderBy("day")
    last_published = {
        table: F.max(table).over(cumulative_window) for table in ("pago", "pagare")
    }
    return daily_summaries.select(
        F.col("day").alias("fecha_ejecucion"),
        *(
            F.col(table).isNotNull().alias(f"{table}_published")
            for table in last_published
        ),
        *(
            last_published[table]["day"].alias(f"{table}_date")
            for table in last_published
        ),
        *(
            F.coalesce(last_published[table]["rows"], F.lit(0)).alias(f"{table}_rows")
            for table in last_published
        ),
        *(
            zero_if_null(last_published[table]["monto"]).alias(f"{table}_monto")
            for table in last_published
        ),
    )
