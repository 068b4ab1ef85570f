"""Foreign key joins between the loan book tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanhouse.operators.joins import lookup_join
from loanhouse.sources.book import LoanBook


def with_application(
    loans_df: DataFrame, book: LoanBook, *columns: str, how: str = "inner"
) -> DataFrame:
    """Join the given application columns to each loan and drop the ``solicitud_id`` join key."""
    applications_df = book.applications.select(
        F.col("id").alias("solicitud_id"), *columns
    )
    return lookup_join(loans_df, applications_df, "solicitud_id", how).drop(
        "solicitud_id"
    )


def select_application_columns(
    loans_df: DataFrame, book: LoanBook, *columns: str
) -> DataFrame:
    """Return ``credito_id`` and the given application columns for each loan with an application."""
    return with_application(
        loans_df.selectExpr("id AS credito_id", "solicitud_id"), book, *columns
    )


def with_account(df: DataFrame, book: LoanBook, how: str = "inner") -> DataFrame:
    """Add the loan's account (``cuenta``) by joining on ``credito_id``."""
    return lookup_join(
        df, book.loans.selectExpr("id AS credito_id", "cuenta"), "credito_id", how
    )
