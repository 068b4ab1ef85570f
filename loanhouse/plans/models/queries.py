"""Entry points for running the models on a directory of source tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanhouse.plans import CLOSE_DATE
from loanhouse.plans.models.default_risk import score_default_risk
from loanhouse.plans.models.forecast import forecast_collections
from loanhouse.plans.models.migration import compute_default_probabilities
from loanhouse.plans.models.segments import build_borrower_features, segment
from loanhouse.sources.book import LoanBook


def default_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score loans contracted from May to August 2024 with a model trained on earlier loans."""
    book = LoanBook.from_parquet(spark, data_dir)
    return score_default_risk(
        book, train_before=date(2024, 5, 1), score_before=date(2024, 9, 1)
    )


def borrower_segments(
    spark: SparkSession, data_dir: str, as_of: date = CLOSE_DATE
) -> DataFrame:
    """Cluster borrowers into five segments by borrowing volume and late payment rate."""
    return segment(
        build_borrower_features(LoanBook.from_parquet(spark, data_dir), as_of)
    )


def collections_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual collections per branch for the four weeks from 2 December 2024."""
    return forecast_collections(
        LoanBook.from_parquet(spark, data_dir), date(2024, 12, 2)
    )
