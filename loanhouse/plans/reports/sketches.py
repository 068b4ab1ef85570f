"""Approximate aggregations using fixed-size sketches, which need one pass and minimal shuffling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanhouse.functions.dates import month_start, to_utc_date
from loanhouse.functions.money import cents, from_cents
from loanhouse.sources.warehouse import Table

# 2^15 HLL registers give distinct counts a standard error of 0.6%, in at most 32 KB per month.
_REGISTER_BITS = 15
# Items per KLL sketch level. Keeps the quantile rank error below 0.1%.
_QUANTILE_SKETCH_SIZE = 4096
# Number of top-k counters. Keeps the frequency error below 0.1% of the row count.
_FREQUENCY_SKETCH_SIZE = 4096

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def update_account_sketches(sketch_table: Table, new_entries: DataFrame) -> None:
    """Merge log rows into the stored monthly HLL sketches. Each row must be added only once."""
    new_sketches = (
        new_entries.filter("fecha_creacion IS NOT NULL AND dato IS NOT NULL")
        .groupBy(month_start(to_utc_date("fecha_creacion")).alias("inicio_mes"))
        .agg(
            F.count("*").alias("entries"),
            # Hash the value first, since the sketch would otherwise ignore empty strings.
            F.hll_sketch_agg(F.xxhash64("dato"), _REGISTER_BITS).alias("sketch"),
        )
    )
    sketches_by_month = (
        sketch_table.create(new_sketches.schema)
        .read()
        .union(new_sketches)
        .groupBy("inicio_mes")
    )
    sketch_table.overwrite(
        sketches_by_month.agg(
            F.sum("entries").alias("entries"), F.hll_union_agg("sketch").alias("sketch")
        )
    )


def estimate_active_accounts(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct account counts from the monthly sketches."""
    # An unpartitioned window is safe here because the input has one row per month.
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("inicio_mes"))
    return monthly_sketches.select(
        "inicio_mes",
        "entries",
        F.hll_sketch_estimate("sketch").alias("accounts"),
        F.hll_sketch_estimate(cumulative_sketch).alias("accounts_to_date"),
    )


def estimate_balance_quantiles(notes: DataFrame) -> DataFrame:
    """Return exact min/max and approximate `QUANTILES` of balances per snapshot date and rating.

    The sketch stores integer cents, so every estimate is an actual note balance.
    """

    def estimate_quantile(rank: float) -> Column:
        estimate = F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank))
        return from_cents(estimate).cast(notes.schema["monto"].dataType)

    return (
        notes.filter("fecha_ejecucion IS NOT NULL AND monto IS NOT NULL")
        .groupBy("fecha_ejecucion", "calificacion")
        .agg(
            F.count("*").alias("pagares"),
            F.min("monto").alias("min_monto"),
            F.max("monto").alias("max_monto"),
            F.kll_sketch_agg_bigint(cents(F.col("monto")), _QUANTILE_SKETCH_SIZE).alias(
                "sketch"
            ),
        )
        .withColumns(
            {name: estimate_quantile(rank) for name, rank in QUANTILES.items()}
        )
        .select(
            "fecha_ejecucion",
            "calificacion",
            "pagares",
            "min_monto",
            *QUANTILES,
            "max_monto",
        )
    )


def find_frequent_accounts(log: DataFrame) -> DataFrame:
    """Find all accounts with at least 1% of a log entry type's rows, and none with under 0.5%."""
    # The threshold is midway between 0.5% and 1%. At most 133 accounts can reach it.
    min_share, top_k = 0.0075, 150
    return (
        log.filter("tipo_bitacora_id IS NOT NULL AND dato IS NOT NULL")
        .groupBy("tipo_bitacora_id")
        .agg(
            F.count("*").alias("type_entries"),
            F.expr(f"approx_top_k(dato, {top_k}, {_FREQUENCY_SKETCH_SIZE})").alias(
                "top"
            ),
        )
        .select("*", F.inline("top").alias("cuenta", "entries"))
        .filter(F.col("entries") >= min_share * F.col("type_entries"))
        .select("tipo_bitacora_id", "cuenta", "type_entries", "entries")
    )
