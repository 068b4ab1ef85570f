"""Expected report results, as DuckDB SQL over views named after the source tables."""

from loanhouse.plans.portfolio.expected_sql import (
    LOAN_ATTRIBUTE_LOOKUP,
    LOAN_BALANCE_BUCKETS,
    LOAN_LINES,
    REVIEWED,
    instalments_with_totals_sql,
    total,
    utc_date_sql,
)

_REVIEWED_BALANCES = f"""(
    SELECT b.*, sucursal_id, producto_id, persona_id
    FROM crcreditos c JOIN sosolicitudes a ON a.id = solicitud_id
    JOIN ({LOAN_BALANCE_BUCKETS}) b ON b.credito_id = c.id
    WHERE {REVIEWED})"""
_AMOUNTS = "sum(monto) AS charge, sum(monto_pag) AS payment"
FALLEN_DUE = "estatus IN ('PAG', 'PEND') AND fecha_ven < '2025-01-01'"

PORTFOLIO_ROLLUP = f"""
SELECT CASE grouping(sucursal_id, producto_id) WHEN 0 THEN 'product' WHEN 1 THEN 'branch'
            ELSE 'total' END AS nivel,
       sucursal_id, producto_id, count(*) AS loans, count(DISTINCT persona_id) AS borrowers,
       sum(saldo_capital) AS saldo_capital, sum(capital_vencido) AS capital_vencido,
       {total("saldo_capital", "amort_venc > 0")} AS capital_at_risk,
       capital_at_risk::DOUBLE / nullif(sum(saldo_capital), 0) AS risk_ratio
FROM {_REVIEWED_BALANCES}
GROUP BY ROLLUP (sucursal_id, producto_id) HAVING count(*) > 0"""

MATURITY_LADDER = f"""
SELECT *, sum(capital + interes) OVER (PARTITION BY fuentes ORDER BY inicio_mes) AS cumulative
FROM (SELECT fuentes, date_trunc('month', fecha_ven)::DATE AS inicio_mes,
             {total("owed", "concept = 47")} AS capital, {total("owed", "concept <> 47")} AS interes
      FROM {LOAN_LINES} JOIN ({LOAN_ATTRIBUTE_LOOKUP}) USING (credito_id)
      WHERE concept IN (47, 48, 49) AND fecha_ven >= '2025-01-01'
      GROUP BY ALL)"""

BORROWER_CONCENTRATION = f"""
SELECT *, rank() OVER (ORDER BY exposure DESC) AS exposure_rank,
       exposure::DOUBLE / sum(exposure) OVER () AS exposure_share,
       (sum(exposure) OVER (ORDER BY exposure DESC))::DOUBLE / sum(exposure) OVER ()
           AS cumulative_share
FROM (SELECT persona_id, count(*) AS loans, sum(saldo_capital) AS exposure
      FROM {_REVIEWED_BALANCES} WHERE persona_id IS NOT NULL GROUP BY ALL HAVING exposure > 0)"""

WEEKLY_COLLECTIONS = f"""
SELECT date_trunc('week', fecha_ven)::DATE AS inicio_semana, sucursal_id,
       week(fecha_ven)::INT AS semana, count(*) AS instalments,
       count(*) FILTER (estatus = 'PAG' AND fecha_pago <= fecha_ven) AS on_time,
       {total("charge")} AS amount_due, {total("payment")} AS amount_paid,
       amount_paid::DOUBLE / nullif(amount_due, 0) AS collection_rate
FROM {instalments_with_totals_sql(_AMOUNTS, "ncconceptos_id IN (47, 48, 49)")}
LEFT JOIN crcreditos c ON c.id = credito_id
LEFT JOIN sosolicitudes a ON a.id = solicitud_id
WHERE {FALLEN_DUE}
GROUP BY 1, 2, 3"""

LOAN_STATEMENT = f"""
WITH used AS (FROM {instalments_with_totals_sql(_AMOUNTS, "true")} WHERE estatus IN ('PAG', 'PEND'))
SELECT *, sum(charged - paid) OVER (PARTITION BY credito_id ORDER BY fecha) AS balance
FROM (SELECT credito_id, fecha, {total("charge")} AS charged, {total("payment")} AS paid
      FROM (SELECT credito_id, fecha_ven AS fecha, charge FROM used
            UNION ALL BY NAME
            SELECT credito_id, fecha_pago AS fecha, payment FROM used WHERE estatus = 'PAG')
      WHERE credito_id IS NOT NULL AND fecha <= '2024-12-31'
      GROUP BY ALL)"""

LATE_PAYMENT_STREAKS = f"""
WITH placed AS (
    SELECT *, coalesce(estatus = 'PEND' OR fecha_pago > fecha_ven, false) AS late,
           row_number() OVER (PARTITION BY credito_id ORDER BY fecha_ven, id) AS place,
           count(*) OVER (PARTITION BY credito_id) AS places
    FROM crcronograma WHERE credito_id IS NOT NULL AND {FALLEN_DUE})
SELECT credito_id, arg_min(id, place) AS first_id, min(fecha_ven) AS first_due,
       max(fecha_ven) AS last_due, count(*) AS instalments,
       count(*) FILTER (estatus = 'PEND') AS unpaid, bool_or(place = places) AS ongoing
FROM (SELECT *, place - row_number() OVER (PARTITION BY credito_id ORDER BY place) AS streak
      FROM placed WHERE late)
GROUP BY credito_id, streak HAVING count(*) >= 3"""

VINTAGE_DELINQUENCY = f"""
WITH loans AS (
    SELECT date_trunc('month', fecha_contrato)::DATE AS cohort,
           (SELECT min(fecha_ven + 31) FROM crcronograma WHERE credito_id = c.id
              AND (estatus = 'PEND' OR estatus = 'PAG' AND fecha_pago >= fecha_ven + 31)) AS bad_on
    FROM crcreditos c WHERE {REVIEWED} AND year(fecha_contrato) IN (2023, 2024))
SELECT cohort, months_on_book, count(*) AS loans,
       count(*) FILTER (bad_on <= last_day(cohort + to_months(months_on_book))) AS bad_loans,
       bad_loans / count(*) AS bad_rate
FROM (SELECT *, unnest(range(date_diff('month', cohort, DATE '2025-01-01')))::INT AS months_on_book
      FROM loans)
GROUP BY cohort, months_on_book"""

DORMANT_CREDIT_LINES = f"""
WITH accounts AS (
    SELECT cuenta, coalesce(max({utc_date_sql("d.fecha_creacion")}), max(fecha_contrato)) AS last_used
    FROM crcreditos c LEFT JOIN crdisposiciones d ON d.credito_id = c.id AND d.estatus <> 0
    WHERE cuenta IS NOT NULL
    GROUP BY cuenta HAVING bool_or({REVIEWED}))
SELECT cuenta, last_used, DATE '2025-01-01' - last_used AS idle_days,
       (SELECT count(*) FROM ncbitacora WHERE tipo_bitacora_id = 16 AND dato = cuenta
          AND {utc_date_sql("fecha_creacion")} > last_used) AS increases_since
FROM accounts
ANTI JOIN (FROM crcreditos c JOIN crcronograma ON credito_id = c.id WHERE estatus = 'PEND')
     USING (cuenta)
WHERE idle_days > 90"""

DRAWDOWN_LAST_INCREASE = """
SELECT d.id AS disposicion_id, cuenta, count(l.id) AS increases_before,
       last(l.id ORDER BY l.fecha_creacion, l.id) AS increase_id,
       max(l.fecha_creacion) AS increase_at,
       last(observaciones ORDER BY l.fecha_creacion, l.id) AS increase_text
FROM crdisposiciones d
LEFT JOIN crcreditos c ON c.id = credito_id
LEFT JOIN (FROM ncbitacora WHERE tipo_bitacora_id = 16) l
     ON dato = cuenta AND l.fecha_creacion <= d.fecha_creacion
GROUP BY d.id, cuenta"""

RENEWAL_CHAINS = """
WITH RECURSIVE chains AS (
    SELECT c.id, c.id AS origin_id, c.fecha_contrato AS origin_date, 0::BIGINT AS renewals,
           coalesce(c.monto, 0)::DECIMAL(38,2) AS chain_monto
    FROM crcreditos c ANTI JOIN crcreditos renewed ON renewed.id = c.credito_anterior_id
    UNION ALL
    SELECT c.id, origin_id, origin_date, renewals + 1, chain_monto + coalesce(c.monto, 0)
    FROM chains JOIN crcreditos c ON c.credito_anterior_id = chains.id)
SELECT id AS credito_id, origin_id, origin_date, renewals, chain_monto, origin_id IS NULL AS looped
FROM crcreditos LEFT JOIN chains USING (id)"""

GUARANTOR_RISK_GROUPS = f"""
WITH RECURSIVE used AS (
    SELECT persona_id, aval_id, monto FROM crcreditos JOIN sosolicitudes a ON a.id = solicitud_id
    WHERE {REVIEWED} AND persona_id IS NOT NULL),
links(a, b) AS (SELECT persona_id, aval_id FROM used UNION SELECT aval_id, persona_id FROM used),
reached(person, origin) AS (
    SELECT a, a FROM links WHERE a IS NOT NULL
    UNION
    SELECT b, origin FROM reached JOIN links ON a = person WHERE b > origin),
people AS (SELECT person AS persona_id, min(origin) AS group_id FROM reached GROUP BY person)
SELECT * FROM people JOIN (
    SELECT group_id, count(DISTINCT persona_id) AS members, count(used.persona_id) AS group_loans,
           {total("monto")} AS group_monto
    FROM people LEFT JOIN used USING (persona_id) GROUP BY group_id
) USING (group_id)"""
