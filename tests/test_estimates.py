"""Test numerical solvers, sketches and ML models against brute-force results and held-out data."""

import math
from datetime import UTC, date, datetime

import numpy
import pytest
from pyspark.sql import functions as F

from loanhouse.functions.rates import daily_yield
from loanhouse.plans.models import default_risk, forecast, segments
from loanhouse.plans.portfolio.expected_sql import (
    instalments_with_totals_sql,
    utc_date_sql,
)
from loanhouse.plans.reports import credit_lines, sketches
from loanhouse.sources.book import LoanBook
from tests.compare import assert_matches_sql, run_sql, to_sorted_tuples

TRAIN_BEFORE = date(2024, 5, 1)
SCORE_BEFORE = date(2024, 9, 1)
CUT_OFF = date(2024, 12, 2)
LOANS_JOIN_SQL = "crcreditos c JOIN sosolicitudes a ON a.id = solicitud_id"


@pytest.fixture
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


def solve_rate_by_bisection(
    principal: float, cash_flows: list[tuple[int, float]]
) -> float:
    low, high = 0.0, 50.0
    for _ in range(100):
        mid = (low + high) / 2
        too_low = (
            sum(amount * math.exp(-mid * days) for days, amount in cash_flows)
            > principal
        )
        low, high = (mid, high) if too_low else (low, mid)
    return math.expm1(low)


def test_effective_rates_match_bisection(spark, awkward_dir):
    schedules = run_sql(
        awkward_dir,
        f"""
        SELECT d.id, d.monto, list([fecha_ven - {utc_date_sql("d.fecha_creacion")}, amount])
        FROM crdisposiciones d
        LEFT JOIN {instalments_with_totals_sql("sum(monto) AS amount", "ncconceptos_id IN (47, 48, 49, 230)")}
             USING (credito_id, no_disposicion)
        WHERE d.estatus <> 0 AND d.monto > 0 AND d.fecha_creacion IS NOT NULL GROUP BY ALL""",
    )
    actual = to_sorted_tuples(
        credit_lines.compute_effective_rates(LoanBook.from_parquet(spark, awkward_dir))
    )
    for row, (drawdown_id, principal, instalments) in zip(
        actual, to_sorted_tuples(schedules), strict=True
    ):
        cash_flows = [
            (int(days), amount)
            for days, amount in instalments
            if (days or 0) > 0 and (amount or 0) > 0
        ]
        scheduled_total = sum(amount for _, amount in cash_flows)
        assert row[:3] == (drawdown_id, len(cash_flows), scheduled_total)
        rate = solve_rate_by_bisection(
            float(principal), [(days, float(amount)) for days, amount in cash_flows]
        )
        assert row[3:] == (
            pytest.approx((rate, rate * 360), 1e-8)
            if scheduled_total > principal
            else (None, None)
        )


def test_daily_yield_handles_extreme_schedules(frame):
    schedules = [
        (1.0, [1, 40_000], [1e15, 1e17]),
        (1e7, [30], [1e7 + 1]),
        (100.0, [1, 3650], [99.0, 1e6]),
    ]
    df = frame("principal double, days array<int>, amounts array<double>", *schedules)
    rates_df = df.select("principal", daily_yield(*map(F.col, df.columns)))
    expected = {
        p: solve_rate_by_bisection(p, list(zip(days, amounts)))
        for p, days, amounts in schedules
    }
    assert dict(to_sorted_tuples(rates_df)) == pytest.approx(expected, rel=1e-7, abs=0)


def test_account_sketches_update_incrementally(spark, frame, warehouse):
    def make_log_entries(start: int, end: int, month: int):
        created_at = F.lit(datetime(2024, month, 1, tzinfo=UTC)).alias("fecha_creacion")
        return spark.range(start, end).select(
            F.col("id").cast("string").alias("dato"), created_at
        )

    sketch_table = warehouse.table("t")
    edge_cases_df = frame(
        "dato string, fecha_creacion timestamp",
        *(
            (account, datetime(2023, 1, 1, tzinfo=UTC))
            for account in ("", " ", "", None)
        ),
        ("undated", None),
    )
    sketches.update_account_sketches(
        sketch_table, make_log_entries(0, 150_000, 1).union(edge_cases_df)
    )
    sketches.update_account_sketches(
        sketch_table,
        make_log_entries(0, 200_000, 1).union(make_log_entries(150_000, 300_000, 2)),
    )
    actual = to_sorted_tuples(sketches.estimate_active_accounts(sketch_table.read()))
    assert [row[1] for row in actual] == [3, 350_000, 150_000]
    exact_counts = [(2, 2), (200_000, 200_002), (150_000, 300_002)]
    assert [row[2:] for row in actual] == [
        pytest.approx(counts, 0.03) for counts in exact_counts
    ]


def test_quantiles_are_input_values_within_rank_tolerance(spark):
    base, count = 10**15, 400_000
    balances_df = spark.range(count + 1).selectExpr(
        "DATE '2024-12-31' AS fecha_ejecucion",
        f"if(id = {count}, NULL, 'A1') AS calificacion",
        f"CAST({base} + (id * 7919 % {count}) * 0.07 AS decimal(18,2)) AS monto",
    )
    unrated_row, (_, _, row_count, *quantiles) = to_sorted_tuples(
        sketches.estimate_balance_quantiles(balances_df)
    )
    assert unrated_row[1:] == (None, 1, *[base] * 5) and row_count == count
    ranks = [(amount - base) * 100 / 7 for amount in quantiles]
    assert all(rank == int(rank) for rank in ranks)
    assert [float(rank) / count for rank in ranks] == pytest.approx(
        [0, 0.5, 0.9, 0.99, 1], abs=0.003
    )


def test_finds_frequent_accounts_in_high_cardinality_data(spark):
    account_expr = "CASE WHEN id % 100 = 0 THEN 'frequent' WHEN id % 201 = 1 THEN 'rare' ELSE string(id) END"
    log_df = spark.range(500_000).selectExpr(
        "3L AS tipo_bitacora_id", f"{account_expr} AS dato"
    )
    ((_, account, row_count, estimate),) = to_sorted_tuples(
        sketches.find_frequent_accounts(log_df)
    )
    assert (account, row_count) == ("frequent", 500_000) and abs(estimate - 5000) <= 500


def test_risk_scores_meet_auc_and_calibration_thresholds_on_holdout(spark, large_dir):
    book = LoanBook.from_parquet(spark, large_dir)
    scored_pdf = default_risk.score_default_risk(
        book, TRAIN_BEFORE, SCORE_BEFORE
    ).toPandas()
    positive_scores, negative_scores = (
        scored_pdf.score[scored_pdf.defaulted == label].to_numpy()
        for label in (True, False)
    )
    assert (positive_scores[:, None] > negative_scores).mean() > 0.7
    assert abs(scored_pdf.score.mean() - scored_pdf.defaulted.mean()) < 0.02


def test_edge_case_applications_are_scored_without_target_leakage(spark, awkward_dir):
    book = LoanBook.from_parquet(spark, awkward_dir)
    scored_df = default_risk.score_default_risk(book, TRAIN_BEFORE, SCORE_BEFORE)
    labels_sql = f"""
        SELECT c.id AS credito_id, EXISTS (
            FROM crcronograma WHERE credito_id = c.id AND fecha_ven <= fecha_contrato + 90
            AND (estatus = 'PEND' OR estatus = 'PAG' AND fecha_pago > fecha_ven + 30)) AS defaulted
        FROM {LOANS_JOIN_SQL} WHERE fecha_contrato >= '{TRAIN_BEFORE}' AND fecha_contrato < '{SCORE_BEFORE}'"""
    assert_matches_sql(scored_df.drop("score"), awkward_dir, labels_sql)
    scores = dict(to_sorted_tuples(scored_df.drop("defaulted")))
    assert scores and all(0 < score < 1 for score in scores.values())

    masked_book = book.replacing(
        crcronograma=book.instalments.where(~F.col("credito_id").isin(*scores))
    )
    rescored_df = default_risk.score_default_risk(
        masked_book, TRAIN_BEFORE, SCORE_BEFORE
    )
    assert dict(to_sorted_tuples(rescored_df.drop("defaulted"))) == pytest.approx(
        scores
    )


def test_risk_score_is_one_half_without_training_data(make_book):
    loan = {"id": 1, "solicitud_id": 1, "fecha_contrato": TRAIN_BEFORE}
    book = make_book(crcreditos=[loan], sosolicitudes=[{"id": 1}])
    assert to_sorted_tuples(
        default_risk.score_default_risk(book, TRAIN_BEFORE, SCORE_BEFORE)
    ) == [(1, False, 0.5)]


def test_borrower_features_match_sql(spark, awkward_dir):
    features_df = segments.build_borrower_features(
        LoanBook.from_parquet(spark, awkward_dir), date(2025, 1, 1)
    )
    expected_sql = f"""
        SELECT persona_id, count(DISTINCT c.id) AS loans, count(*) AS instalments,
               count(*) FILTER (estatus = 'PEND' OR fecha_pago > fecha_ven) / count(*) AS late_share
        FROM {LOANS_JOIN_SQL} JOIN crcronograma ON credito_id = c.id
        WHERE estatus IN ('PAG', 'PEND') AND fecha_ven < '2025-01-01' AND persona_id IS NOT NULL
        GROUP BY ALL"""
    assert_matches_sql(features_df, awkward_dir, expected_sql)


def test_segments_have_low_within_cluster_variance(spark, large_dir):
    features_df = segments.build_borrower_features(
        LoanBook.from_parquet(spark, large_dir), date(2025, 1, 1)
    )
    borrowers_pdf = segments.segment(features_df).toPandas()
    points = numpy.c_[
        numpy.log1p(borrowers_pdf.loans),
        numpy.log1p(borrowers_pdf.instalments),
        borrowers_pdf.late_share,
    ]
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = numpy.array(
        [
            points[borrowers_pdf.segment == segment_id].mean(axis=0)
            for segment_id in range(5)
        ]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == borrowers_pdf.segment).mean() > 0.98
    assert ((points - centroids[borrowers_pdf.segment]) ** 2).sum() < 0.35 * (
        points**2
    ).sum()


@pytest.mark.parametrize("people", [0, 1, 7])
def test_borrowers_with_identical_features_share_one_segment(frame, people):
    schema = "persona_id bigint, loans bigint, instalments bigint, late_share double"
    features_df = frame(
        schema, *((borrower_id, 1, 3, 0.1) for borrower_id in range(people))
    )
    assert (
        to_sorted_tuples(segments.segment(features_df).select("segment"))
        == [(0,)] * people
    )


def test_forecast_outperforms_due_date_baseline(spark, large_dir):
    weekly_pdf = forecast.forecast_collections(
        LoanBook.from_parquet(spark, large_dir), CUT_OFF
    ).toPandas()
    error = (weekly_pdf.forecast - weekly_pdf.actual).abs().sum()
    assert (
        error < 0.09 * weekly_pdf.actual.sum()
        and error < (weekly_pdf.due - weekly_pdf.actual).abs().sum()
    )


def make_book_with_payment_delay(spark, num_loans: int, delay_expr: str) -> LoanBook:
    """Build loans across eight branches with 60 weekly instalments, each paid ``delay_expr`` days late."""
    due_date_expr = (
        f"date_add(DATE '{CUT_OFF}', int(7 * (id % 60 - 55) + (id div 60) % 7))"
    )
    base_exprs = (
        "id div 60 AS credito_id",
        "1 AS no_disposicion",
        "'PAG' AS estatus",
        f"{due_date_expr} AS fecha_ven",
    )
    date_exprs = (
        f"fecha_ven + int({delay_expr}) AS fecha_pago",
        "timestamp(fecha_ven - 60) AS fecha_creacion",
    )
    tables = {
        "crcronograma": spark.range(60 * num_loans).selectExpr(
            "id", *base_exprs, *date_exprs
        ),
        "crcreditos": spark.range(num_loans).selectExpr("id", "id AS solicitud_id"),
        "sosolicitudes": spark.range(num_loans).selectExpr(
            "id", "id % 8 AS sucursal_id"
        ),
    }
    return LoanBook.from_tables(tables.get)


def test_forecast_error_is_below_six_percent_for_50k_payments(spark):
    book = make_book_with_payment_delay(
        spark, 20_000, "if(pmod(hash(id, 1), 5) = 0, 900, pmod(hash(id), 12))"
    )
    weekly_pdf = forecast.forecast_collections(book, CUT_OFF).toPandas()
    error, baseline_error = (
        (weekly_pdf[column] - weekly_pdf.actual).abs().sum()
        for column in ("forecast", "due")
    )
    assert (
        weekly_pdf.actual.sum() >= 50_000
        and error < 0.06 * weekly_pdf.actual.sum() < baseline_error
    )


def test_forecast_trains_on_year_old_payments(spark):
    books = (
        make_book_with_payment_delay(spark, 56, f"if(id % 60 < 8, {days}, 0)")
        for days in (0, 20)
    )
    on_time_rows, delayed_rows = (
        to_sorted_tuples(forecast.forecast_collections(book, CUT_OFF)) for book in books
    )
    assert [row[:-1] for row in on_time_rows] == [row[:-1] for row in delayed_rows]
    assert [row[-1] for row in on_time_rows] != pytest.approx(
        [row[-1] for row in delayed_rows]
    )


def test_forecast_ignores_payments_after_cut_off(spark, awkward_dir):
    book = LoanBook.from_parquet(spark, awkward_dir)
    weekly_df = forecast.forecast_collections(book, CUT_OFF)
    expected_sql = f"""
        SELECT sucursal_id, DATE '{CUT_OFF}' + 7 * range::INT AS inicio_semana,
               count(*) FILTER (fecha_ven - DATE '{CUT_OFF}' - 7 * range BETWEEN 0 AND 6) AS due,
               count(*) FILTER (estatus = 'PAG'
                   AND fecha_pago - DATE '{CUT_OFF}' - 7 * range BETWEEN 0 AND 6) AS actual
        FROM {LOANS_JOIN_SQL} JOIN crcronograma i ON credito_id = c.id, range(4)
        WHERE sucursal_id IS NOT NULL AND {utc_date_sql("i.fecha_creacion")} < '{CUT_OFF}'
          AND (estatus = 'PEND' OR estatus = 'PAG' AND fecha_pago >= '{CUT_OFF}')
        GROUP BY 1, 2"""
    assert_matches_sql(weekly_df.drop("forecast"), awkward_dir, expected_sql)

    is_future_payment = (F.col("estatus") == "PAG") & (F.col("fecha_pago") >= CUT_OFF)
    masked_df = book.instalments.withColumn(
        "estatus", F.when(is_future_payment, "PEND").otherwise(F.col("estatus"))
    )
    masked_weekly_df = forecast.forecast_collections(
        book.replacing(crcronograma=masked_df), CUT_OFF
    )
    forecasts = [row[-1] for row in to_sorted_tuples(weekly_df)]
    assert [row[-1] for row in to_sorted_tuples(masked_weekly_df)] == pytest.approx(
        forecasts
    )
    assert all(0 <= value < math.inf for value in forecasts)
