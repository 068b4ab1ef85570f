"""Extract account attributes that are stored only as text in the audit log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanhouse import codes
from loanhouse.functions.dates import to_utc_date
from loanhouse.functions.parsing import read_day_month_year, read_double
from loanhouse.operators.joins import KeyedFrame
from loanhouse.sources.book import LoanBook


def limit_increases(log_df: DataFrame) -> DataFrame:
    """Return limit increase entries with a non-null account, renaming ``dato`` to ``cuenta``."""
    is_increase = F.col("tipo_bitacora_id") == codes.LIMIT_INCREASE
    return log_df.filter(is_increase & F.col("dato").isNotNull()).withColumnRenamed(
        "dato", "cuenta"
    )


def increase_amount() -> Column:
    """Parse the increase amount from ``observaciones``: 0 if missing, null if not numeric."""
    return read_double(F.coalesce("observaciones", F.lit("0")))


def with_limit_increases(accounts_df: DataFrame, book: LoanBook) -> DataFrame:
    """Add the count, latest date and maximum amount of limit increases to distinct accounts.

    If any of an account's amounts fails to parse, its maximum is null and ``unreadable_amount`` is set.
    """
    has_invalid_amount = F.bool_or(F.col("amount").isNull())
    increases_df = (
        limit_increases(book.log)
        .withColumn("amount", increase_amount())
        .groupBy("cuenta")
        .agg(
            F.count("*").alias("numero_de_aumentos"),
            to_utc_date(F.max("fecha_creacion")).alias("ultimo_aumento"),
            F.when(~has_invalid_amount, F.max("amount")).alias("monto_aumentado"),
            has_invalid_amount.alias("unreadable_amount"),
        )
    )
    return accounts_df.join(increases_df, "cuenta", "left").fillna(
        {"numero_de_aumentos": 0, "unreadable_amount": False}
    )


def get_contract_date_changes(book: LoanBook) -> list[DataFrame]:
    """Return the new (``nueva``) and former (``anterior``) contract dates logged for each ``cuenta``."""
    codes_by_column = {
        "nueva": codes.NEW_CONTRACT_DATE,
        "anterior": codes.FORMER_CONTRACT_DATE,
    }
    return [
        book.log_entries(code)
        .selectExpr(
            "dato AS cuenta", f"id AS {column}_id", f"observaciones AS {column}"
        )
        .filter("cuenta IS NOT NULL")
        for column, code in codes_by_column.items()
    ]


def with_contract_date_changes(
    accounts: KeyedFrame, date_changes: Sequence[KeyedFrame]
) -> KeyedFrame:
    """Left join the entries from `get_contract_date_changes` on ``cuenta``.

    The log does not link related entries, so each row fans out to every combination of
    a new and a former date, identified by ``nueva_id`` and ``anterior_id``.
    """
    for entries in date_changes:
        accounts = accounts.fan_out(entries, "left")
    return accounts


def apply_contract_date_changes(loans_df: DataFrame) -> DataFrame:
    """Override each loan's dates with the entries added by `with_contract_date_changes`.

    A former date replaces ``fecha_contrato``; if it is not a valid day/month/year, the result is null
    and ``unreadable_date`` is set. A new date is stored as a string in ``revolvencia``.
    """
    former = F.col("anterior")
    effective = F.when(former.isNull(), F.col("fecha_contrato")).otherwise(
        read_day_month_year(former)
    )
    return (
        loans_df.withColumn("fecha_contrato", effective)
        .withColumn("revolvencia", F.coalesce("nueva", F.lit("")))
        .withColumn(
            "unreadable_date", former.isNotNull() & F.col("fecha_contrato").isNull()
        )
        .drop("nueva", "anterior")
    )
