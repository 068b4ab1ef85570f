"""Audits that explain balance sheet failures and excluded or duplicated loans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanhouse import codes
from loanhouse.functions.money import (
    MONEY_TOTAL_TYPE,
    cents,
    split_cents,
    sum_cents,
    total,
    sum_cents_as_money,
)
from loanhouse.functions.parsing import read_day_month_year
from loanhouse.operators.joins import fan_out_join, lookup_join
from loanhouse.plans.portfolio.audit_log import increase_amount, limit_increases
from loanhouse.plans.portfolio.schedule import (
    DRAWDOWN_KEY,
    get_charges_for_concepts,
    is_unsettled,
    count_live_drawdown_copies,
    owed,
)
from loanhouse.sources.book import LoanBook, is_reviewed


def find_balance_sheet_blockers(book: LoanBook) -> DataFrame:
    """Return attribute and log rows that make the balance sheet fail, now or once their loan is ``reviewed``."""
    loans = book.loans.select(
        F.col("id").alias("credito_id"), "cuenta", is_reviewed().alias("reviewed")
    )

    def label_invalid_rows(df: DataFrame, account_col: str, problem: str) -> DataFrame:
        return df.select(
            account_col, F.lit(problem).alias("problem"), F.col("id").alias("source_id")
        )

    attribute_key = ["credito_id", "clave"]
    attributes = book.loan_attributes(
        codes.PAYMENT_FREQUENCY, codes.FUNDING_SOURCE
    ).select(*attribute_key, "id")
    duplicate_keys = (
        attributes.groupBy(attribute_key)
        .count()
        .filter("count > 1")
        .join(loans, "credito_id")
    )
    duplicate_attributes = lookup_join(
        attributes, duplicate_keys, attribute_key
    ).selectExpr(
        "credito_id", "'repeated_attribute' AS problem", "id AS source_id", "reviewed"
    )

    date_text = F.col("observaciones")
    invalid_amounts = limit_increases(book.log).filter(increase_amount().isNull())
    invalid_dates = book.log_entries(codes.FORMER_CONTRACT_DATE).filter(
        date_text.isNotNull() & read_day_month_year(date_text).isNull()
    )
    invalid_log_entries = label_invalid_rows(
        invalid_amounts, "cuenta", "bad_amount"
    ).union(label_invalid_rows(invalid_dates, "dato", "bad_date"))
    return duplicate_attributes.union(
        fan_out_join(loans, invalid_log_entries, "cuenta").select(
            duplicate_attributes.columns
        )
    )


def find_balance_sheet_exclusions(book: LoanBook) -> DataFrame:
    """Return loans that do not have exactly one balance sheet row, with the first applicable reason.

    Rows are counted rather than generated, so this is safe even when join fan-out would explode the sheet.
    """
    return _count_balance_sheet_rows(book).dropna(subset="reason")


def build_capital_bridge(book: LoanBook) -> DataFrame:
    """Reconcile outstanding principal on detail lines to the balance sheet, to the cent.

    Each unsettled principal line is assigned to the first ``cause`` that drops or duplicates it, or
    otherwise to ``reported``. ``ledger_capital`` therefore sums to the outstanding principal of all
    lines, and ``sheet_capital`` to the balance sheet's ``saldo_capital``.
    """
    cause = F.col("cause")
    drawdown_count = F.coalesce("copies", F.lit(0))
    line_count = F.sum("lines").alias("lines")
    aggregates = [
        line_count,
        *(total(name).alias(name) for name in ("ledger_capital", "sheet_capital")),
    ]
    per_drawdown = (
        get_charges_for_concepts(book, codes.CAPITAL)
        .filter(is_unsettled())
        .groupBy("cronograma_id")
        .agg(
            F.count("*").alias("lines"),
            sum_cents(split_cents(cents(owed()))).alias("owed"),
        )
        .join(book.instalments, F.col("cronograma_id") == F.col("id"), "left")
        .groupBy(
            *DRAWDOWN_KEY, F.when(F.col("id").isNull(), "no_instalment").alias("cause")
        )
        .agg(line_count, sum_cents_as_money("owed").alias("ledger_capital"))
    )
    per_loan = (
        per_drawdown.join(count_live_drawdown_copies(book), DRAWDOWN_KEY, "left")
        .withColumn(
            "cause", F.coalesce(cause, F.when(drawdown_count == 0, "no_live_drawdown"))
        )
        .withColumn("sheet_capital", F.col("ledger_capital") * drawdown_count)
        .groupBy("credito_id", cause, (drawdown_count > 1).alias("repeated"))
        .agg(*aggregates)
    )
    loan_cause = (
        F.when(F.col("sheet_rows").isNull(), "no_loan")
        .when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.col("repeated"), "repeated_drawdown")
        .otherwise("reported")
    )
    return (
        per_loan.join(_count_balance_sheet_rows(book), "credito_id", "left")
        .withColumn("sheet_capital", F.col("sheet_capital") * F.col("sheet_rows"))
        .groupBy(F.coalesce(cause, loan_cause).alias("cause"))
        .agg(*aggregates)
        .withColumn(
            "difference",
            F.expr("sheet_capital - ledger_capital").cast(MONEY_TOTAL_TYPE),
        )
    )


def _count_balance_sheet_rows(book: LoanBook) -> DataFrame:
    """Return each loan's ``sheet_rows`` count, with a ``reason`` when it is not exactly one."""
    date_codes = (codes.NEW_CONTRACT_DATE, codes.FORMER_CONTRACT_DATE)
    new_date_fan_out, former_date_fan_out = (
        F.greatest(F.count_if(F.col("clave") == code), F.lit(1)) for code in date_codes
    )
    account_state_count = F.count_if(F.col("clave").isNull())
    rows_per_account = (
        book.log_entries(*date_codes)
        .selectExpr("dato AS cuenta", "clave")
        .unionByName(book.account_state.select("cuenta"), allowMissingColumns=True)
        .groupBy("cuenta")
        .agg(
            (account_state_count * new_date_fan_out * former_date_fan_out).alias("rows")
        )
    )
    applications = book.applications.selectExpr(
        "id AS solicitud_id", "producto_id", "true AS applied"
    )
    loans = book.loans.select(
        "id",
        "cuenta",
        "solicitud_id",
        "esquema_cobro_id",
        is_reviewed().alias("reviewed"),
    )
    loans = lookup_join(loans, applications, "solicitud_id", "left")
    loans = lookup_join(loans, rows_per_account, "cuenta", "left")
    schemes = book.labels("crcat_esquemas_cobro", "scheme_id", "scheme")
    products = book.labels("prproductos", "product_id", "product")
    reason = (
        F.when(~F.col("reviewed"), "not_reviewed")
        .when(F.col("scheme_id").isNull(), "no_scheme")
        .when(F.col("applied").isNull(), "no_application")
        .when(F.col("product_id").isNull(), "no_product")
        .when(F.coalesce("rows", F.lit(0)) == 0, "no_portfolio_row")
        .when(F.col("rows") > 1, "multiplied")
    )
    return (
        loans.join(schemes, F.col("esquema_cobro_id") == F.col("scheme_id"), "left")
        .join(products, F.col("producto_id") == F.col("product_id"), "left")
        .select(
            F.col("id").alias("credito_id"),
            "cuenta",
            reason.alias("reason"),
            F.when(reason != "multiplied", 0)
            .otherwise(F.col("rows"))
            .alias("sheet_rows"),
        )
    )
