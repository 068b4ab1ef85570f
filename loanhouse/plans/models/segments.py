"""Segment borrowers by borrowing volume and late payment rate."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanhouse.plans.links import select_application_columns
from loanhouse.plans.portfolio.schedule import get_due_instalments, is_late
from loanhouse.scratch import materialize, scratch_scope
from loanhouse.sources.book import LoanBook


def build_borrower_features(book: LoanBook, as_of: date) -> DataFrame:
    """Aggregate instalments due before ``as_of`` by borrower: loan and instalment counts, and late share."""
    loan_borrowers_df = select_application_columns(
        book.loans, book, "persona_id"
    ).dropna()
    return (
        get_due_instalments(book, as_of)
        .groupBy("credito_id")
        .agg(F.count("*").alias("due"), F.count_if(is_late()).alias("late"))
        .join(loan_borrowers_df, "credito_id")
        .groupBy("persona_id")
        .agg(
            F.count("*").alias("loans"),
            F.sum("due").alias("instalments"),
            (F.sum("late") / F.sum("due")).alias("late_share"),
        )
    )


def segment(features_df: DataFrame, num_segments: int = 5) -> DataFrame:
    """Add a k-means ``segment`` to `build_borrower_features` output, numbered by ascending late share.

    Counts are log-transformed, and all three features are standardized to unit variance.
    """
    features_df = materialize(features_df)
    features = [F.col("late_share"), F.log1p("instalments"), F.log1p("loans")]
    stats = features_df.select(
        *(F.struct(F.avg(col), F.stddev_pop(col)) for col in features)
    ).first()
    scaled_features = [
        (feature - mean) / stddev if stddev and stddev > 1e-12 else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, stats)
    ]
    vectors_df = features_df.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )

    # Many borrowers share a feature vector, so fit on distinct vectors weighted by count.
    with scratch_scope():
        points_df = materialize(vectors_df.groupBy("features").count())
        centroids = [point.features for point in points_df.take(num_segments + 1)]
        if len(centroids) > num_segments:
            k_means = KMeans(
                k=num_segments, weightCol="count", seed=1, maxIter=40, tol=0.005
            )
            centroids = k_means.fit(points_df).clusterCenters()
    if not centroids:
        return features_df.withColumn("segment", F.lit(0))

    def build_candidate(segment_id: int, centroid: tuple) -> Column:
        distance = sum(
            (value - float(coord)) ** 2
            for value, coord in zip(scaled_features, centroid)
        )
        return F.struct(distance.alias("distance"), F.lit(segment_id).alias("segment"))

    candidates = (
        build_candidate(*pair) for pair in enumerate(sorted(map(tuple, centroids)))
    )
    return features_df.withColumn(
        "segment", F.array_min(F.array(*candidates))["segment"]
    )
