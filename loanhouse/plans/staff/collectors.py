"""Collector worklists and availability for new assignments."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanhouse import codes
from loanhouse.functions.dates import midnight
from loanhouse.operators.joins import lookup_join, not_in
from loanhouse.plans.staff.allowance import active_employees
from loanhouse.sources.book import LoanBook


def find_collectors_without_rating(book: LoanBook, ratings: Sequence[str]) -> DataFrame:
    """For each rating, return the active collectors with no assigned account of that rating.

    Follows SQL ``NOT IN`` semantics: an account with a null collector excludes every collector for
    its rating, since it could belong to any of them.
    """
    collectors = (
        active_employees(book, [codes.COLLECTOR_POSITION])
        .select("num_empleado")
        .distinct()
    )
    candidates = collectors.select(
        F.explode(F.lit(list(ratings))).alias("calificacion"), "num_empleado"
    )
    rated_accounts = book.account_state.filter(F.col("calificacion").isin(*ratings))
    assignments = rated_accounts.select(
        "calificacion", F.col("gestor_id").alias("num_empleado")
    )
    return not_in(candidates, assignments, "num_empleado", within="calificacion")


def worklists(
    book: LoanBook, as_of: date, length: int = 5, quiet_days: int = 7
) -> DataFrame:
    """Return each active collector's most overdue accounts not contacted within ``quiet_days``."""
    overdue_accounts = (
        book.account_state.filter(
            "dias_venc > 0 AND cuenta IS NOT NULL AND gestor_id IS NOT NULL"
        )
        .groupBy("gestor_id", "cuenta")
        .agg(F.max("dias_venc").alias("dias_venc"))
    )
    latest_contacts = (
        book.log.filter(F.col("tipo_bitacora_id").isin(*codes.CONTACTS))
        .groupBy(F.col("dato").alias("cuenta"))
        .agg(F.max("fecha_creacion").alias("last_contact"))
    )
    last_contact = F.col("last_contact")
    no_recent_contact = last_contact.isNull() | (
        last_contact < midnight(as_of - timedelta(quiet_days))
    )
    active_employee_ids = book.employees.filter("fecha_baja IS NULL").selectExpr(
        "num_empleado AS gestor_id"
    )

    # Spark applies the row_number limit in each task before the shuffle, so the window receives
    # only a few rows per task even when accounts are heavily skewed towards one collector.
    priority_window = Window.partitionBy("gestor_id").orderBy(
        F.desc("dias_venc"), "cuenta"
    )
    return (
        lookup_join(overdue_accounts, latest_contacts, "cuenta", "left")
        .filter(no_recent_contact)
        .withColumn("priority", F.row_number().over(priority_window))
        .filter(F.col("priority") <= length)
        .join(active_employee_ids.distinct(), "gestor_id")
        .select("gestor_id", "priority", "cuenta", "dias_venc", "last_contact")
    )
