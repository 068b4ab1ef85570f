"""Expected snapshot query results, as DuckDB SQL over views named after the source tables."""

from loanhouse.plans.portfolio.expected_sql import (
    REVIEWED,
    catalog,
    subtable_sql,
    total,
)

NOTES = subtable_sql("saldos", "fl_saldos_pagare")
PAYMENTS = subtable_sql("saldos", "fl_saldos_pago")
HAS_SNAPSHOT_KEY = (
    "cuenta IS NOT NULL AND no_disposicion IS NOT NULL AND fecha_ejecucion IS NOT NULL"
)
DEDUPLICATED_NOTES = f"""(
    SELECT * FROM {NOTES} WHERE {HAS_SNAPSHOT_KEY}
    QUALIFY row_number() OVER (
        PARTITION BY cuenta, no_disposicion, fecha_ejecucion
        ORDER BY fecha_creacion_proceso DESC NULLS LAST, dias_venc DESC NULLS LAST,
                 calificacion DESC NULLS LAST, monto DESC NULLS LAST) = 1)"""

FREEZE_BALANCES = f"""
WITH paid_days AS (
    SELECT fecha_ejecucion FROM {PAYMENTS}
    WHERE fecha_ejecucion IN ('2024-12-31', '2024-12-28', '2024-12-25'))
SELECT 'fl_saldos_pago_actual' AS target, * FROM {PAYMENTS}
WHERE fecha_ejecucion = (SELECT min(fecha_ejecucion) FROM paid_days)
UNION ALL
SELECT 'fl_saldos_pagares_actual', * FROM {NOTES}
WHERE fecha_creacion_proceso = (
    SELECT min(fecha_ejecucion) FROM paid_days SEMI JOIN {NOTES} USING (fecha_ejecucion))"""

FREEZE_DAILY_REPLAY = f"""
WITH flags AS (
    SELECT day, EXISTS (FROM {PAYMENTS} WHERE fecha_ejecucion = day) AS pays,
           EXISTS (FROM {NOTES} WHERE fecha_ejecucion = day) AS has_notes
    FROM (SELECT DATE '2024-11-30' + range::INT AS day FROM range(33))),
held AS (
    SELECT *, max(day) FILTER (pays) OVER (ORDER BY day) AS pago_date,
           max(day) FILTER (pays AND has_notes) OVER (ORDER BY day) AS pagare_date
    FROM flags)
SELECT day AS fecha_ejecucion, pays AS pago_published, pays AND has_notes AS pagare_published,
       pago_date, pagare_date,
       (SELECT count(*) FROM {PAYMENTS} p WHERE p.fecha_ejecucion = pago_date) AS pago_rows,
       (SELECT count(*) FROM {NOTES} WHERE fecha_creacion_proceso = pagare_date) AS pagare_rows,
       (SELECT {total("monto")} FROM {PAYMENTS} p WHERE p.fecha_ejecucion = pago_date) AS pago_monto,
       (SELECT {total("monto")} FROM {NOTES} WHERE fecha_creacion_proceso = pagare_date)
           AS pagare_monto
FROM held"""

SNAPSHOT_CHANGES = f"""
SELECT cuenta, no_disposicion,
       CASE WHEN o.fecha_ejecucion IS NULL THEN 'opened'
            WHEN n.fecha_ejecucion IS NULL THEN 'closed' ELSE 'changed' END AS change_kind,
       o.monto AS old_monto, n.monto AS new_monto,
       o.calificacion AS old_calificacion, n.calificacion AS new_calificacion,
       coalesce(n.monto, 0)::DECIMAL(38,2) - coalesce(o.monto, 0) AS monto_change
FROM (FROM {DEDUPLICATED_NOTES} WHERE fecha_ejecucion = '2024-12-30') o
FULL JOIN (FROM {DEDUPLICATED_NOTES} WHERE fecha_ejecucion = '2024-12-31') n USING (cuenta, no_disposicion)
WHERE change_kind <> 'changed' OR o.monto IS DISTINCT FROM n.monto
   OR o.calificacion IS DISTINCT FROM n.calificacion"""

NOTE_RATING_HISTORY = f"""
WITH runs AS (
    SELECT fecha_ejecucion, lead(fecha_ejecucion) OVER (ORDER BY fecha_ejecucion) AS next_run
    FROM (SELECT DISTINCT fecha_ejecucion FROM {DEDUPLICATED_NOTES})),
marked AS (
    SELECT *, lag(next_run) OVER note IS DISTINCT FROM fecha_ejecucion
              OR lag(calificacion) OVER note IS DISTINCT FROM calificacion AS starts
    FROM {DEDUPLICATED_NOTES} JOIN runs USING (fecha_ejecucion)
    WINDOW note AS (PARTITION BY cuenta, no_disposicion ORDER BY fecha_ejecucion)),
spells AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY cuenta, no_disposicion ORDER BY fecha_ejecucion)
              AS spell
    FROM marked)
SELECT cuenta, no_disposicion, min(fecha_ejecucion) AS valid_from,
       last(next_run ORDER BY fecha_ejecucion) AS valid_to, calificacion, count(*) AS snapshots,
       max(dias_venc) AS max_dias_venc
FROM spells GROUP BY cuenta, no_disposicion, spell, calificacion"""

BUCKET_ROLL_RATES = f"""
WITH ends AS (
    SELECT cuenta, no_disposicion, monto, fecha_ejecucion AS day,
           coalesce(calificacion, 'UNRATED') AS rating
    FROM {DEDUPLICATED_NOTES} WHERE fecha_ejecucion = last_day(fecha_ejecucion))
SELECT *, pagares / sum(pagares) OVER (PARTITION BY fin_mes, from_rating) AS roll_rate
FROM (SELECT a.day AS fin_mes, a.rating AS from_rating, coalesce(b.rating, 'CLOSED') AS to_rating,
             count(*) AS pagares, {total("a.monto")} AS monto
      FROM ends a LEFT JOIN ends b
        ON b.cuenta = a.cuenta AND b.no_disposicion = a.no_disposicion AND b.day = last_day(a.day + 1)
      WHERE last_day(a.day + 1) IN (SELECT day FROM ends)
      GROUP BY ALL)"""

AGING_BY_BUCKET = f"""
SELECT aged.*, aged.monto::DOUBLE / nullif(date_total, 0) AS monto_share
FROM (SELECT fecha_ejecucion, id AS bucket_id, clave AS escala, responsable, count(*) AS pagares,
             count(DISTINCT cuenta) AS accounts, {total("monto")} AS monto
      FROM {NOTES} LEFT JOIN {catalog("cat_buckets")}
        ON if(dias_venc < 0, 0, dias_venc) BETWEEN rango_inicio AND rango_fin
      GROUP BY ALL) aged
JOIN (SELECT fecha_ejecucion, sum(monto) AS date_total FROM {NOTES} GROUP BY ALL)
     USING (fecha_ejecucion)"""

ITEMISED_BALANCE_REPORT = f"""
WITH notes AS {DEDUPLICATED_NOTES},
paid AS (
    SELECT cuenta, no_disposicion, fecha_ejecucion, count(*) AS pagos, {total("monto")} AS pagado
    FROM {PAYMENTS} WHERE {HAS_SNAPSHOT_KEY} GROUP BY ALL),
runs AS (
    SELECT day, taken
    FROM (SELECT fecha_ejecucion AS day FROM notes UNION SELECT fecha_ejecucion FROM paid)
    ASOF JOIN (SELECT DISTINCT fecha_ejecucion AS taken FROM notes) ON taken <= day),
open_notes AS (
    SELECT cuenta, no_disposicion, day AS fecha_ejecucion FROM notes JOIN runs ON fecha_ejecucion = taken),
days AS (
    SELECT fecha_ejecucion, cuenta, no_disposicion, coalesce(pagos, 0) AS pagos,
           coalesce(pagado, 0) AS pagado
    FROM paid FULL JOIN open_notes USING (cuenta, no_disposicion, fecha_ejecucion)),
known AS (
    SELECT d.*, n.fecha_ejecucion AS fecha_saldo, n.dias_venc, n.calificacion,
           coalesce(n.monto, 0) - (
               SELECT {total("p.pagado")} FROM paid p
               WHERE p.cuenta = d.cuenta AND p.no_disposicion = d.no_disposicion
                 AND p.fecha_ejecucion > n.fecha_ejecucion AND p.fecha_ejecucion <= d.fecha_ejecucion
           ) AS remaining,
           CASE WHEN n.fecha_ejecucion IS NULL THEN 'unlisted'
                WHEN n.fecha_ejecucion = d.fecha_ejecucion THEN 'snapshot'
                WHEN n.fecha_ejecucion = run THEN 'estimated' ELSE 'closed' END AS origen
    FROM days d
    ASOF LEFT JOIN notes n ON n.cuenta = d.cuenta AND n.no_disposicion = d.no_disposicion
                          AND n.fecha_ejecucion <= d.fecha_ejecucion
    ASOF LEFT JOIN (SELECT DISTINCT fecha_ejecucion AS run FROM notes) ON run <= d.fecha_ejecucion)
SELECT fecha_ejecucion, cuenta, no_disposicion, pagos, pagado,
       CASE origen WHEN 'snapshot' THEN remaining WHEN 'estimated' THEN greatest(remaining, 0)
                   WHEN 'closed' THEN 0 END AS saldo,
       origen, fecha_saldo, dias_venc, calificacion
FROM known WHERE fecha_ejecucion BETWEEN '2023-01-01' AND '2025-01-01'"""

MONTHLY_CUTOFF_DATES = f"""(
    SELECT max(fecha_ejecucion) AS fecha_corte FROM {DEDUPLICATED_NOTES} GROUP BY last_day(fecha_ejecucion))"""

MONTHLY_ITEMISED_BALANCE_REPORT = f"""
WITH cuts AS (SELECT *, lag(fecha_corte) OVER (ORDER BY fecha_corte) AS previous FROM {MONTHLY_CUTOFF_DATES}),
opening AS (FROM {DEDUPLICATED_NOTES} JOIN cuts ON fecha_ejecucion = previous),
closing AS (FROM {DEDUPLICATED_NOTES} JOIN cuts ON fecha_ejecucion = fecha_corte),
paid AS (
    SELECT fecha_corte, cuenta, no_disposicion, count(*) AS payments, {total("monto")} AS amount
    FROM {PAYMENTS} ASOF JOIN cuts ON fecha_ejecucion <= fecha_corte
    WHERE {HAS_SNAPSHOT_KEY} GROUP BY ALL)
SELECT fecha_corte, cuenta, no_disposicion,
       CASE WHEN closing.fecha_ejecucion IS NULL THEN 'closed'
            WHEN fecha_corte = (SELECT min(fecha_corte) FROM cuts) THEN 'first_seen'
            WHEN opening.fecha_ejecucion IS NULL THEN 'opened' ELSE 'carried' END AS estado,
       if(cuts.previous IS NULL, NULL, coalesce(opening.monto, 0))::DECIMAL(38,2) AS saldo_inicial,
       if(reported, coalesce(payments, 0), NULL) AS pagos, if(reported, coalesce(amount, 0), NULL) AS pagado,
       coalesce(closing.monto, 0) - saldo_inicial + pagado AS otros_movimientos,
       coalesce(closing.monto, 0)::DECIMAL(38,2) AS saldo_final,
       closing.dias_venc, closing.calificacion
FROM opening
FULL JOIN closing USING (fecha_corte, cuenta, no_disposicion)
FULL JOIN paid USING (fecha_corte, cuenta, no_disposicion)
JOIN cuts USING (fecha_corte)
LEFT JOIN (SELECT DISTINCT fecha_corte, true AS reported FROM paid) USING (fecha_corte)"""

MONTHLY_PORTFOLIO_INDICATORS = f"""
WITH loans AS (
    SELECT c.*, sucursal_id FROM crcreditos c LEFT JOIN sosolicitudes a ON a.id = solicitud_id),
owners AS (
    SELECT cuenta, first(sucursal_id ORDER BY fecha_contrato DESC NULLS LAST, id DESC) AS sucursal_id
    FROM loans GROUP BY cuenta),
facts AS (
    SELECT fecha_ejecucion AS day, sucursal_id, cuenta, monto AS owed, dias_venc
    FROM {DEDUPLICATED_NOTES} LEFT JOIN owners USING (cuenta) WHERE fecha_ejecucion IN {MONTHLY_CUTOFF_DATES}
    UNION ALL BY NAME
    SELECT fecha_ejecucion AS day, sucursal_id, monto AS paid
    FROM {PAYMENTS} LEFT JOIN owners USING (cuenta)
    UNION ALL BY NAME
    SELECT fecha_contrato AS day, sucursal_id, id AS loan, monto AS lent FROM loans WHERE {REVIEWED})
SELECT date_trunc('month', day)::DATE AS inicio_mes, sucursal_id, descripcion AS sucursal,
       count(DISTINCT cuenta) AS cuentas, count(cuenta) AS pagares, {total("owed")} AS saldo,
       {total("owed", "dias_venc > 0")} AS saldo_vencido,
       {total("owed", "dias_venc > 30")}::DOUBLE / nullif(sum(owed), 0) AS par_30,
       {total("owed", "dias_venc > 90")}::DOUBLE / nullif(sum(owed), 0) AS par_90,
       if(bool_or(last_day(day) IN (SELECT last_day(fecha_ejecucion) FROM {PAYMENTS} WHERE {HAS_SNAPSHOT_KEY})),
          {total("paid")}, NULL) AS cobrado,
       count(loan) AS creditos_otorgados, {total("lent")} AS monto_otorgado
FROM facts LEFT JOIN {catalog("regiones")} ON id = sucursal_id
WHERE last_day(day) IN (SELECT last_day(fecha_corte) FROM {MONTHLY_CUTOFF_DATES})
GROUP BY 1, 2, 3"""
