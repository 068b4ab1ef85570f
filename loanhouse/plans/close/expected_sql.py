"""Expected results of the daily close queries, as DuckDB SQL over views named after the source tables."""

from loanhouse.plans.portfolio.expected_sql import (
    FINAL_BALANCE_SHEET,
    balance_sheet,
    catalog,
    total,
)
from loanhouse.plans.snapshots import expected_sql as reports
from loanhouse.plans.staff.expected_sql import (
    MIRROR_EMPLOYEE_BUCKETS,
    allowances_after_runs_sql,
)


def _bucket_codes_sql(role: str) -> str:
    return f"""(SELECT list_sort(coalesce(list(coalesce(clave, 'None')), []))
                FROM {catalog("cat_buckets")} WHERE responsable = '{role}')"""


RUN_CONTEXT = f"""
SELECT strftime(day, '%Y-%m-%d') AS fecha_ejecucion,
       strftime(date_trunc('week', day), '%Y-%m-%d') AS inicio_semana,
       strftime(date_trunc('week', day) + INTERVAL 6 DAYS, '%Y-%m-%d') AS fin_semana,
       week(day)::INT AS semana, strftime(day, '%Y-%m-01') AS inicio_mes,
       strftime(last_day(day), '%Y-%m-%d') AS fin_mes, month(day)::INT AS mes, year(day)::INT AS anio,
       (SELECT coalesce(list(clave ORDER BY clave NULLS FIRST), []) FROM {catalog("regiones")})
           AS sucursales,
       {_bucket_codes_sql("ASESOR")} AS bucket_asesor, {_bucket_codes_sql("GESTOR")} AS bucket_gestor
FROM generate_series(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 DAY) days(day)"""


def _control_totals_sql(run_date: str, history: str) -> str:
    tables = {
        "ifbolsa_semanal": (
            allowances_after_runs_sql(run_date),
            total("bolsa_semanal"),
        ),
        "ifbolsa_semanal_historico": (history, total("bolsa_semanal")),
        "cat_buckets_empleados": (MIRROR_EMPLOYEE_BUCKETS, "NULL"),
        "cat_buckets_empleados_extra": (MIRROR_EMPLOYEE_BUCKETS, "NULL"),
        "plancha_saldos": (balance_sheet(run_date), total("capital_vencido")),
    }
    return " UNION ALL ".join(
        f"""
SELECT DATE '{run_date}' AS fecha_ejecucion, '{name}' AS target, count(*) AS target_rows,
       {total_expr} AS total FROM ({query})"""
        for name, (query, total_expr) in tables.items()
    )


_DECEMBER_ALLOWANCES = allowances_after_runs_sql("2024-12-31")

DAILY_CLOSE = f"""
{_control_totals_sql("2024-12-31", history=f"{_DECEMBER_ALLOWANCES} LIMIT 0")}
UNION ALL
{_control_totals_sql("2025-01-01", history=_DECEMBER_ALLOWANCES)}"""

_REPLICAS = """
    crcreditos sosolicitudes saldos crdisposiciones crcronograma crcronograma_det crdatos ncbitacora
    catalogos empleado ifhistorico_ingresos_contencion pagares_desglose pagos_desglose""".split()
_OUTPUTS = {
    "ifbolsa_semanal": (allowances_after_runs_sql("2025-01-01"), "bolsa_semanal"),
    "plancha_saldos_final": (FINAL_BALANCE_SHEET, "saldo_total"),
    "fl_reporte_saldos_desglosado": (reports.ITEMISED_BALANCE_REPORT, "saldo"),
    "fl_reporte_saldos_desglosado_mensual": (
        reports.MONTHLY_ITEMISED_BALANCE_REPORT,
        "saldo_final",
    ),
    "indicadores_cartera_mensual": (reports.MONTHLY_PORTFOLIO_INDICATORS, "cobrado"),
}

SOURCES_TO_REPORTS_RUN = "\nUNION ALL ".join(
    [
        f"SELECT '{name}' AS target, count(*) AS target_rows, NULL AS total FROM {name}"
        for name in _REPLICAS
    ]
    + [
        f"SELECT '{name}', count(*), {total(amount)} FROM ({sql})"
        for name, (sql, amount) in _OUTPUTS.items()
    ]
)
