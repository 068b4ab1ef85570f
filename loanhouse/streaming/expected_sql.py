"""Expected results of the streaming jobs, in DuckDB SQL over views named after the source tables."""

from loanhouse.plans.portfolio.expected_sql import (
    INCREASE_AMOUNT,
    catalog,
    utc_date_sql,
)
from loanhouse.plans.replication.expected_sql import (
    INSTALMENT_TYPES,
    LANDED_INSTALMENTS,
)
from loanhouse.plans.snapshots.expected_sql import NOTES

_ORDER_BY_LATEST = "ORDER BY fecha_ejecucion DESC, fragmento DESC, no_linea DESC"

STREAM_LANDING_UPSERT = f"""
SELECT {", ".join(INSTALMENT_TYPES)}, fecha_ejecucion
FROM {LANDED_INSTALMENTS} WHERE fits AND id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id {_ORDER_BY_LATEST}) = 1"""

STREAM_STATUS_CHANGES = f"""
SELECT id, fecha_ejecucion, lag(fecha_ejecucion) OVER batches AS previous_date, credito_id,
       lag(estatus) OVER batches AS old_estatus, estatus AS new_estatus, fecha_pago
FROM (FROM {LANDED_INSTALMENTS} WHERE fits AND id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY id, fecha_ejecucion {_ORDER_BY_LATEST}) = 1)
WINDOW batches AS (PARTITION BY id ORDER BY fecha_ejecucion)
QUALIFY previous_date IS NOT NULL AND old_estatus IS DISTINCT FROM new_estatus"""

STREAM_LIMIT_INCREASES = f"""
SELECT dato AS cuenta, count(*) AS increases, max({utc_date_sql("fecha_creacion")}) AS ultimo_aumento,
       max({INCREASE_AMOUNT}) AS monto_aumentado, count(*) - count({INCREASE_AMOUNT}) AS unreadable
FROM (SELECT DISTINCT dato, observaciones, fecha_creacion FROM ncbitacora
      WHERE tipo_bitacora_id = 16 AND dato IS NOT NULL)
GROUP BY dato"""

STREAM_LOG_ACTIVITY = f"""
SELECT window_start, coalesce(clave, 'UNKNOWN') AS tipo, count(*) AS entries,
       count(*) FILTER (dato IS NULL OR dato = '') AS without_account, max(fecha_creacion) AS last_at
FROM (SELECT *, {utc_date_sql("fecha_creacion")} - unnest(range(7))::INT AS window_start
      FROM ncbitacora WHERE fecha_creacion IS NOT NULL)
LEFT JOIN {catalog("nctipos_bitacora")} t ON t.id = tipo_bitacora_id
GROUP BY ALL"""

STREAM_CONTACT_SESSIONS = """
WITH contacts AS (
    SELECT *, epoch_us(fecha_creacion) - epoch_us(lag(fecha_creacion) OVER account) AS pause
    FROM ncbitacora
    WHERE tipo_bitacora_id IN (3, 4, 5) AND dato IS NOT NULL AND fecha_creacion IS NOT NULL
    WINDOW account AS (PARTITION BY dato ORDER BY fecha_creacion, id))
SELECT dato AS cuenta, min(fecha_creacion) AS first_at, max(fecha_creacion) AS last_at,
       count(*) AS contacts, count(*) FILTER (tipo_bitacora_id = 5) AS promises
FROM (SELECT *, count(*) FILTER (pause >= 1800000000)
                OVER (PARTITION BY dato ORDER BY fecha_creacion, id) AS session
      FROM contacts)
GROUP BY dato, session"""

STREAM_CURRENT_NOTES = (
    f"FROM {NOTES} QUALIFY fecha_ejecucion = max(fecha_ejecucion) OVER ()"
)

STREAM_DRAWDOWN_AFTER_INCREASE = """
SELECT d.id AS disposicion_id, cuenta, d.monto, d.fecha_creacion AS drawn_at, count(*) AS increases,
       max(l.fecha_creacion) AS last_increase_at
FROM crdisposiciones d JOIN crcreditos c ON c.id = credito_id JOIN ncbitacora l ON dato = cuenta
WHERE estatus <> 0 AND tipo_bitacora_id = 16
  AND epoch_us(d.fecha_creacion) - epoch_us(l.fecha_creacion) BETWEEN 0 AND 86400000000
GROUP BY ALL"""
