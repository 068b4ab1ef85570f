"""Loan book integrity audits: orphan rows, duplicate keys and reconciliation mismatches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanhouse import codes
from loanhouse.functions.money import (
    MONEY_TOTAL_TYPE,
    combine_cents,
    zero_if_null,
    sum_cents_as_money,
)
from loanhouse.operators.joins import lookup_join
from loanhouse.operators.membership import bloom_filter
from loanhouse.operators.sizes import shuffles_sized_for
from loanhouse.plans.portfolio.schedule import (
    DRAWDOWN_KEY,
    get_charges_for_concepts,
    is_overdue,
    is_paid,
    is_pending,
    is_unsettled,
    join_live_drawdowns,
    owed,
    with_line_cents,
)
from loanhouse.plans.portfolio.sheet import days_overdue
from loanhouse.sources.book import LoanBook, is_live

# Child table -> (parent table, {foreign key column: referenced parent column}).
FOREIGN_KEYS = {
    "crcreditos": ("sosolicitudes", {"solicitud_id": "id"}),
    "crdisposiciones": ("crcreditos", {"credito_id": "id"}),
    "crcronograma": ("crdisposiciones", {name: name for name in DRAWDOWN_KEY}),
    "crcronograma_det": ("crcronograma", {"cronograma_id": "id"}),
    "ncbitacora": ("crcreditos", {"dato": "cuenta"}),
}


def find_orphan_rows(book: LoanBook) -> DataFrame:
    """Return rows with no parent under `FOREIGN_KEYS`, which inner joins would drop."""

    def find_table_orphans(
        child_table: str, parent_table: str, key_mapping: Mapping[str, str]
    ) -> DataFrame:
        parent_keys = book.table(parent_table).select(
            *(
                F.col(parent_col).alias(child_col)
                for child_col, parent_col in key_mapping.items()
            )
        )
        orphans = lookup_join(
            book.table(child_table).select("id", *key_mapping),
            parent_keys,
            list(key_mapping),
            "left_anti",
        )
        has_null_key = reduce(or_, (F.col(name).isNull() for name in key_mapping))
        problem = F.when(has_null_key, "null_key").otherwise("no_parent")
        return orphans.select(
            F.lit(child_table).alias("tabla"), "id", problem.alias("problem")
        )

    return reduce(
        DataFrame.union,
        (
            find_table_orphans(child_table, *foreign_key)
            for child_table, foreign_key in FOREIGN_KEYS.items()
        ),
    )


def repeated_keys(book: LoanBook) -> DataFrame:
    """Return duplicate business keys. ``versions`` is 1 for exact duplicates and higher for conflicts.

    Keys are counted on their own first, so full rows are shuffled only for candidate duplicates.
    """
    tables = [
        ("crdisposiciones", book.drawdowns, DRAWDOWN_KEY),
        ("crcronograma_det", book.charges, ["cronograma_id", "ncconceptos_id"]),
        ("crsaldo_cartera_actual", book.portfolio_state, ["cuenta", "no_disposicion"]),
        ("empleado", book.employees, ["num_empleado"]),
    ]

    def drop_null_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in key_cols))

    def hash_key(table_name: str, key_cols: Sequence[str]) -> Column:
        return F.xxhash64(F.lit(table_name), *key_cols)

    def hash_duplicate_keys(
        table_name: str, df: DataFrame, key_cols: Sequence[str]
    ) -> DataFrame:
        return (
            drop_null_keys(df, key_cols)
            .groupBy(*key_cols)
            .count()
            .filter("count > 1")
            .select(hash_key(table_name, key_cols))
        )

    duplicate_hashes = reduce(
        DataFrame.union, (hash_duplicate_keys(*table) for table in tables)
    )
    with shuffles_sized_for(duplicate_hashes):
        might_be_duplicate = bloom_filter(duplicate_hashes)

    def summarize_duplicates(
        table_name: str, df: DataFrame, key_cols: Sequence[str]
    ) -> DataFrame:
        candidates = (
            drop_null_keys(df, key_cols)
            .filter(might_be_duplicate(hash_key(table_name, key_cols)))
            .drop("id")
        )
        return (
            candidates.groupBy(candidates.columns)
            .count()
            .groupBy(*key_cols)
            .agg(F.sum("count").alias("row_count"), F.count("*").alias("versions"))
            .filter("row_count > 1")
            .select(
                F.lit(table_name).alias("tabla"),
                F.concat_ws("|", *key_cols).alias("key_text"),
                "row_count",
                "versions",
            )
        )

    return reduce(DataFrame.union, (summarize_duplicates(*table) for table in tables))


def find_days_overdue_mismatches(book: LoanBook, as_of: date) -> DataFrame:
    """Return accounts whose stored days overdue are missing or do not match their schedule."""
    oldest_due = F.min("oldest_due").alias("oldest_due")
    per_drawdown = (
        book.instalments.filter(is_overdue(as_of))
        .groupBy(DRAWDOWN_KEY)
        .agg(F.min("fecha_ven").alias("oldest_due"))
    )
    per_loan = (
        join_live_drawdowns(per_drawdown, book, [])
        .groupBy(F.col("credito_id").alias("id"))
        .agg(oldest_due)
    )
    per_account = book.loans.join(per_loan, "id").groupBy("cuenta").agg(oldest_due)
    schedule_days = F.coalesce(F.datediff(F.lit(as_of), "oldest_due"), F.lit(0)).cast(
        "long"
    )
    return (
        book.account_state.filter(F.col("cuenta").isNotNull())
        .groupBy("cuenta")
        .agg(days_overdue(F.max("dias_venc")).alias("reported_days"))
        .join(per_account, "cuenta", "left")
        .select(
            "cuenta",
            "reported_days",
            schedule_days.alias("schedule_days"),
            "oldest_due",
        )
        .filter("NOT reported_days <=> schedule_days")
    )


def find_principal_mismatches(book: LoanBook) -> DataFrame:
    """Return live drawdowns whose scheduled principal differs from the disbursed amount."""
    principal_charges = get_charges_for_concepts(book, codes.CAPITAL)
    schedule_totals = (
        with_line_cents(
            book.instalments, principal_charges, {"capital": F.col("monto")}, "left"
        )
        .groupBy(DRAWDOWN_KEY)
        .agg(
            F.count("*").alias("instalments"),
            sum_cents_as_money("capital").alias("capital"),
        )
    )
    live_drawdowns = book.drawdowns.filter(is_live()).selectExpr(
        "id AS disposicion_id", *DRAWDOWN_KEY, "monto"
    )
    return (
        lookup_join(live_drawdowns, schedule_totals, DRAWDOWN_KEY, "left")
        .select(
            *live_drawdowns.columns,
            F.coalesce("instalments", F.lit(0)).alias("instalments"),
            zero_if_null("capital").alias("scheduled_capital"),
            (zero_if_null("capital") - F.col("monto"))
            .cast(MONEY_TOTAL_TYPE)
            .alias("difference"),
        )
        .filter("NOT difference <=> 0")
    )


def find_status_mismatches(book: LoanBook) -> DataFrame:
    """Return instalments whose status contradicts their outstanding principal and interest.

    The balance sheet counts paid and overdue instalments by status but takes balances from detail
    lines, so each mismatch makes the two disagree. A status is unknown unless it matches a code exactly.
    """
    status = F.col("estatus")
    has_balance = F.col("owed") > 0
    problem = (
        F.when(is_paid(), F.when(has_balance, "paid_but_owing"))
        .when(is_pending(), F.when(~has_balance, "pending_but_settled"))
        .when(status == codes.CANCELLED, F.when(has_balance, "cancelled_but_owing"))
        .otherwise("unknown_state")
    )
    unsettled_charges = get_charges_for_concepts(
        book, codes.CAPITAL + codes.INTEREST
    ).filter(is_unsettled())
    return (
        with_line_cents(book.instalments, unsettled_charges, {"owed": owed()}, "left")
        .withColumn("owed", zero_if_null(combine_cents(F.col("owed"))))
        .select(
            F.col("id").alias("cronograma_id"),
            *DRAWDOWN_KEY,
            status,
            "owed",
            problem.alias("problem"),
        )
        .dropna(subset="problem")
    )
