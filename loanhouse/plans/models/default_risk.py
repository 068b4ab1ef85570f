"""Score applications by their probability of early default."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanhouse.functions.dates import to_utc_date
from loanhouse.plans.links import with_application
from loanhouse.plans.portfolio.schedule import is_late
from loanhouse.plans.reports.repayment import DELINQUENCY_THRESHOLD_DAYS
from loanhouse.scratch import materialize, scratch_scope
from loanhouse.sources.book import LoanBook

# A loan defaults early if an instalment due within this many days of its contract becomes delinquent.
EARLY_DEFAULT_DAYS = 90

# L2 penalty on each coefficient, expressed as a prior precision. It shrinks small branches and
# products towards the mean and has less effect as the training set grows.
_PRIOR_PRECISION = 15.0

_APPLICATION_COLUMNS = (
    "monto_solicitado",
    "ingreso_mensual",
    "fecha_nacimiento",
    "fecha_creacion",
    "tiene_garantia",
    "producto_id",
    "sucursal_id",
)


def score_default_risk(
    book: LoanBook, train_before: date, score_before: date
) -> DataFrame:
    """Train on loans contracted before ``train_before`` and score the rest before ``score_before``.

    The model is a logistic regression on application features only. ``defaulted`` is a scored
    loan's observed outcome, included for evaluation; it never affects the score.
    """
    features = _build_features()
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=1 << 12
    )
    contract_date = F.col("fecha_contrato")
    scoring_df = _build_labelled_loans(
        book, (contract_date >= train_before) & (contract_date < score_before)
    )

    # The features are binned, so each optimizer pass can scan weighted distinct rows, not every loan.
    history_df = _build_labelled_loans(book, contract_date < train_before).withColumns(
        features
    )
    weighted_df = history_df.groupBy(
        *features, F.col("defaulted").cast("double").alias("label")
    ).count()
    with scratch_scope():
        training_df = materialize(weighted_df)
        label_counts = dict(training_df.groupBy("label").sum("count").collect())
        if len(label_counts) < 2:
            base_rate = (label_counts.get(1.0, 0) + 1) / (
                sum(label_counts.values()) + 2
            )
            return scoring_df.select(
                "credito_id", "defaulted", F.lit(base_rate).alias("score")
            )
        model = LogisticRegression(
            weightCol="count",
            regParam=_PRIOR_PRECISION / sum(label_counts.values()),
            standardization=False,
            tol=1e-4,
        ).fit(hasher.transform(training_df))

    predictions_df = model.transform(hasher.transform(scoring_df.withColumns(features)))
    return predictions_df.select(
        "credito_id", "defaulted", vector_to_array("probability")[1].alias("score")
    )


def _build_labelled_loans(book: LoanBook, predicate: Column) -> DataFrame:
    first_delinquency_df = (
        book.instalments.filter(is_late(DELINQUENCY_THRESHOLD_DAYS))
        .groupBy("credito_id")
        .agg(F.min("fecha_ven").alias("first_bad"))
    )
    loans_df = book.loans.filter(predicate).selectExpr(
        "id AS credito_id", "solicitud_id", "fecha_contrato"
    )
    is_early_default = F.datediff("first_bad", "fecha_contrato") <= EARLY_DEFAULT_DAYS
    return (
        with_application(loans_df, book, *_APPLICATION_COLUMNS)
        .join(first_delinquency_df, "credito_id", "left")
        .withColumn("defaulted", F.coalesce(is_early_default, F.lit(False)))
    )


def _build_features() -> dict[str, Column]:
    """Build the feature columns. Missing numbers are imputed as 0 and flagged; strings are categorical."""
    log_ratio = F.log(
        F.try_divide(F.col("monto_solicitado").cast("double"), "ingreso_mensual")
    )
    log_ratio = F.when(
        F.abs(log_ratio) < float("inf"),
        F.least(F.greatest(log_ratio, F.lit(-3)), F.lit(3)),
    )
    age_decades = F.datediff(to_utc_date("fecha_creacion"), "fecha_nacimiento") / 3652.5
    decades_past_40 = F.when(age_decades.between(1.5, 10), age_decades - 4)
    categorical_columns = {
        "secured": "tiene_garantia",
        "product": "producto_id",
        "branch": "sucursal_id",
    }
    return {
        "burden": F.coalesce(F.round(log_ratio * 5) / 5, F.lit(0.0)),
        "burden_unknown": log_ratio.isNull().cast("double"),
        "age": F.coalesce(F.round(decades_past_40 * 2) / 2, F.lit(0.0)),
        "age_unknown": decades_past_40.isNull().cast("double"),
        **{
            name: F.concat_ws("", column)
            for name, column in categorical_columns.items()
        },
    }
