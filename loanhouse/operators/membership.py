"""Prefilter a large table by approximate key membership, without shuffling it.

Wraps the runtime Bloom filter that Spark injects before some joins, which PySpark does not expose.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanhouse.scratch import materialize

_BITS_PER_HASH = 16
# Spark's default size limit per Bloom filter: 8 MiB.
_MAX_BITS = 1 << 26


def bloom_filter(hashes_df: DataFrame) -> Callable[[Column], Column]:
    """Build a Bloom filter from a single-column DataFrame of 64-bit hashes and return its membership predicate.

    The predicate has no false negatives and few false positives. Beyond four million hashes, the
    filter size is capped and the false positive rate rises.
    """
    # Each task builds a full-size filter, so rebalance the hashes into as few files as their size requires.
    materialized_df = materialize(hashes_df.toDF("hash").hint("rebalance"))
    num_items = max(materialized_df.count(), 1)
    size_args = [
        F.lit(size).cast("long")
        for size in (num_items, min(num_items * _BITS_PER_HASH, _MAX_BITS))
    ]

    jvm_session = hashes_df.sparkSession._jsparkSession
    jvm_sql = hashes_df.sparkSession._jvm.org.apache.spark.sql
    catalyst = jvm_sql.catalyst.expressions
    to_column = jvm_sql.classic.ExpressionUtils.column

    def build_expr(expr_class, *args: Column):
        return expr_class(*(jvm_session.expression(arg._jc) for arg in args))

    aggregate = build_expr(
        catalyst.aggregate.BloomFilterAggregate, F.col("hash"), *size_args
    ).toAggregateExpression()
    filter_bits = materialized_df.agg(
        Column(to_column(aggregate)).alias("bits")
    ).scalar()
    return lambda value: Column(
        to_column(build_expr(catalyst.BloomFilterMightContain, filter_bits, value))
    )
