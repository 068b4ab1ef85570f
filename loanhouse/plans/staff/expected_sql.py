"""Expected results of the staff queries, in DuckDB SQL over views named after the source tables."""

from loanhouse.plans.portfolio.expected_sql import ACCOUNT_STATE, catalog, utc_date_sql

ADVISERS = f"""(
    SELECT * FROM empleado
    WHERE fecha_baja IS NULL AND puesto_asig IN (145, 158)
      AND puesto_asig IN (SELECT id FROM {catalog("puestos")}))"""
BANDS = catalog("ifconf_bolsa_semanal")
IN_BAND = """try_cast(puesto_id AS BIGINT) = puesto_asig
    AND factor BETWEEN rango_inicio AND rango_fin AND NOT isnan(factor)"""


def _max_factor_sql(bucket: str) -> str:
    return f"max(if(bucket = '{bucket}', con_factor_traspaso, 0))"


def _factor_sql(bucket: str, run_date: str) -> str:
    return f"""coalesce((
        SELECT {_max_factor_sql(bucket)} FROM ifhistorico_ingresos_contencion
        WHERE no_empleado = num_empleado AND {utc_date_sql("fecha_creacion")} = {run_date} - 10), 0)"""


def _trim_sql(name: str) -> str:
    whitespace = r"[\s\v\x85\pZ]+"
    return f"regexp_replace({name}, '^{whitespace}|{whitespace}$', '', 'g')"


def allowances_after_runs_sql(*run_dates: str) -> str:
    """Return SQL for the contents of an initially empty allowance table after one run per date."""
    *previous_dates, last_date = run_dates
    last_run_sql = f"""
SELECT NULL::BIGINT AS id, num_empleado AS no_empleado,
       concat_ws(' ', {", ".join(map(_trim_sql, ("nombres", "apellido_pat", "apellido_mat")))})
           AS nombre_empleado,
       1250::BIGINT AS bolsa_semanal, 9::BIGINT AS usuario_creacion,
       TIMESTAMPTZ '{last_date} 09:00:00Z' AS fecha_creacion,
       NULL::BIGINT AS usuario_modificacion, NULL::TIMESTAMPTZ AS fecha_modificacion
FROM (SELECT *, {_factor_sql("B1", f"DATE '{last_date}'")} AS factor FROM {ADVISERS})
JOIN {BANDS} ON {IN_BAND}"""
    if not previous_dates:
        return last_run_sql
    previous_sql = allowances_after_runs_sql(*previous_dates)
    return f"{previous_sql} UNION ALL {last_run_sql} WHERE num_empleado NOT IN (SELECT no_empleado FROM ({previous_sql}))"


WEEKLY_ALLOWANCE = allowances_after_runs_sql("2024-12-30", "2024-12-31")

KEY_DATA_RUN = f"""
SELECT 'ifbolsa_semanal' AS target, * FROM ({allowances_after_runs_sql("2024-12-01", "2024-12-03")})
UNION ALL
SELECT 'ifbolsa_semanal_historico', * FROM ({allowances_after_runs_sql("2024-11-29", "2024-11-30")})"""

MIRROR_EMPLOYEE_BUCKETS = f"""
SELECT num_empleado AS no_empleado, puesto_asig AS puesto_id, clave AS bucket
FROM empleado JOIN {catalog("cat_buckets")} ON responsable = 'ASESOR'
WHERE fecha_baja IS NULL AND puesto_asig IN (145, 158)"""

EMPLOYEE_DAILY_FACTORS = f"""
SELECT no_empleado, fecha, fecha + 10 AS fecha_aplica, {_max_factor_sql("B1")} AS factor_b1,
       {_max_factor_sql("B2")} AS factor_b2, {_max_factor_sql("B3")} AS factor_b3
FROM (SELECT *, {utc_date_sql("fecha_creacion")} AS fecha FROM ifhistorico_ingresos_contencion)
WHERE no_empleado IS NOT NULL AND fecha IS NOT NULL
GROUP BY no_empleado, fecha"""

ADVISER_WEEKLY_RANKING = f"""
WITH days AS (
    SELECT no_empleado, {utc_date_sql("fecha_creacion")} AS fecha, max(con_factor_traspaso) AS factor
    FROM ifhistorico_ingresos_contencion
    WHERE bucket = 'B1' AND no_empleado IS NOT NULL AND fecha_creacion IS NOT NULL
      AND isfinite(con_factor_traspaso)
    GROUP BY ALL),
weeks AS (
    SELECT no_empleado, date_trunc('week', fecha)::DATE AS inicio_semana, count(*) AS days_measured,
           count(*) FILTER (factor >= 80) AS days_on_target, median(factor) AS median_factor
    FROM days GROUP BY ALL),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY inicio_semana ORDER BY days_on_target DESC) AS week_rank
    FROM weeks)
SELECT this.*, earlier.week_rank - this.week_rank AS rank_change
FROM ranked this LEFT JOIN ranked earlier
  ON earlier.no_empleado = this.no_empleado AND earlier.inicio_semana = this.inicio_semana - 7"""

ALLOWANCE_BAND_COVERAGE = f"""
SELECT num_empleado AS no_empleado, puesto_asig AS puesto_id, factor, count(id) AS bands,
       ['dropped', 'single', 'multiplied'][least(count(id), 2) + 1] AS verdict
FROM (SELECT DISTINCT num_empleado, puesto_asig, {_factor_sql("B1", "DATE '2025-01-01'")} AS factor
      FROM {ADVISERS} WHERE num_empleado IS NOT NULL)
LEFT JOIN {BANDS} ON {IN_BAND}
GROUP BY num_empleado, puesto_asig, factor"""

WEEKLY_ALLOWANCE_TWO_FACTORS = f"""
SELECT DISTINCT inicio_semana, num_empleado AS no_empleado, factor, factor2,
       if(factor >= 80 AND factor2 >= 80 AND NOT isnan(factor2), 1500, 1250)::BIGINT AS bolsa_semanal
FROM (SELECT *, {_factor_sql("B1", "inicio_semana")} AS factor, {_factor_sql("B2", "inicio_semana")} AS factor2
      FROM (SELECT *, DATE '2024-11-11' + 7 * unnest(range(8))::INT AS inicio_semana
            FROM {ADVISERS} WHERE num_empleado IS NOT NULL))
JOIN {BANDS} ON {IN_BAND}"""

UNASSIGNED_COLLECTORS = " UNION ALL ".join(
    f"""
SELECT DISTINCT '{rating}' AS calificacion, num_empleado FROM empleado
WHERE puesto_asig = 160 AND fecha_baja IS NULL
  AND num_empleado NOT IN (SELECT gestor_id FROM {ACCOUNT_STATE} s WHERE s.calificacion = '{rating}')"""
    for rating in "BCDEF"
)

COLLECTOR_WORKLIST = f"""
SELECT gestor_id,
       row_number() OVER (PARTITION BY gestor_id ORDER BY dias_venc DESC, cuenta)::INT AS priority,
       cuenta, dias_venc, last_contact
FROM (SELECT gestor_id, cuenta, max(dias_venc) AS dias_venc,
             (SELECT max(fecha_creacion) FROM ncbitacora
              WHERE dato = cuenta AND tipo_bitacora_id IN (3, 4, 5)) AS last_contact
      FROM {ACCOUNT_STATE}
      WHERE cuenta IS NOT NULL AND dias_venc > 0
        AND gestor_id IN (SELECT num_empleado FROM empleado WHERE fecha_baja IS NULL)
      GROUP BY gestor_id, cuenta)
WHERE last_contact IS NULL OR {utc_date_sql("last_contact")} < '2024-12-25'
QUALIFY priority <= 5"""
