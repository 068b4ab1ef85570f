"""Expected audit results, in DuckDB SQL over views named after the source tables."""

from loanhouse.plans.portfolio.expected_sql import (
    ACCOUNT_STATE,
    INCREASE_AMOUNT,
    REVIEWED,
    catalog,
    parse_dmy_date_sql,
    instalments_with_totals_sql,
    loan_attribute_sql,
    log_entries,
    subtable_sql,
    total,
    utc_date_sql,
)
from loanhouse.plans.replication.expected_sql import (
    CHANGED_YESTERDAY,
    LANDED_LINES,
    LANDED_LOANS,
    LOAN_TYPES,
)
from loanhouse.plans.snapshots.expected_sql import NOTES, PAYMENTS

LANDING_BATCH_VALIDATION = f"""
WITH keyed AS (
    SELECT *, CASE WHEN json_type(doc, 'id') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
                   THEN doc ->> 'id' END AS key
    FROM {LANDED_LINES})
SELECT tabla, fecha_ejecucion, count(DISTINCT fragmento) AS shards, count(*) AS line_count,
       count(*) - count(doc) AS broken_lines, count(doc) - count(key) AS keyless_lines,
       count(DISTINCT key) FILTER (sightings > 1) AS repeated_keys,
       broken_lines + keyless_lines + repeated_keys = 0 AS clean
FROM (SELECT *, count(*) OVER (PARTITION BY tabla, fecha_ejecucion, key) AS sightings FROM keyed)
GROUP BY tabla, fecha_ejecucion"""

LANDING_SCHEMA_DRIFT = f"""
WITH used AS (
    SELECT *, min(fecha_ejecucion) OVER (PARTITION BY tabla) AS table_first,
           max(fecha_ejecucion) OVER (PARTITION BY tabla) AS table_last
    FROM {LANDED_LINES} WHERE doc IS NOT NULL),
fields AS (
    SELECT used.*, entry.key AS field,
           CASE WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN entry.type = 'VARCHAR' THEN 'string' ELSE lower(entry.type) END AS kind
    FROM used, json_each(doc) entry)
SELECT tabla, field, kind, count(*) AS line_count,
       min(fecha_ejecucion) AS first_date, max(fecha_ejecucion) AS last_date,
       NOT bool_or(bool_or(fecha_ejecucion = table_first)) OVER any_kind AS appeared,
       NOT bool_or(bool_or(fecha_ejecucion = table_last)) OVER any_kind AS vanished
FROM fields GROUP BY tabla, field, kind
WINDOW any_kind AS (PARTITION BY tabla, field)"""

_DIFFERING_COLUMNS = ", ".join(
    f"if(s.{name} IS DISTINCT FROM r.{name}, '{name}', NULL)"
    for name in sorted(LOAN_TYPES)
)

REPLICA_DRIFT = f"""
SELECT id, CASE WHEN r.id IS NULL THEN 'missing' WHEN s.id IS NULL THEN 'deleted' ELSE 'stale' END
           AS drift,
       if(drift = 'stale', [name FOR name IN [{_DIFFERING_COLUMNS}] IF name IS NOT NULL], [])
           AS changed_columns,
       coalesce(changed, false) AS next_run_repairs
FROM (SELECT *, {CHANGED_YESTERDAY} AS changed FROM crcreditos) s
FULL JOIN (
    FROM {LANDED_LOANS} WHERE fits AND id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY fecha_ejecucion DESC, fragmento DESC, no_linea DESC) = 1
) r USING (id)
WHERE drift <> 'stale' OR len(changed_columns) > 0"""


def _duplicate_attribute_sql(code: str) -> str:
    return f"""
SELECT credito_id, 'repeated_attribute' AS problem, a.id AS source_id, {REVIEWED} AS reviewed
FROM crcreditos c JOIN {loan_attribute_sql(code)} a ON a.credito_id = c.id
QUALIFY count(*) OVER (PARTITION BY credito_id) > 1"""


BALANCE_SHEET_BLOCKERS = f"""
{_duplicate_attribute_sql("CRE_CLV_FRE_PAG")}
UNION ALL {_duplicate_attribute_sql("CRE_FTE_FDO")}
UNION ALL
SELECT c.id, 'bad_amount', l.id, {REVIEWED} FROM crcreditos c JOIN ncbitacora l ON dato = cuenta
WHERE tipo_bitacora_id = 16 AND {INCREASE_AMOUNT} IS NULL
UNION ALL
SELECT c.id, 'bad_date', l.id, {REVIEWED}
FROM crcreditos c JOIN {log_entries("CRE_FECHA_ANTERIOR")} l ON dato = cuenta
WHERE observaciones IS NOT NULL AND {parse_dmy_date_sql("observaciones")} IS NULL"""

BALANCE_SHEET_EXCLUSIONS = f"""
WITH counted AS (
    SELECT c.*, a.id AS application, a.producto_id,
           (SELECT count(*) FROM {ACCOUNT_STATE} s WHERE s.cuenta = c.cuenta)
           * (SELECT greatest(count(*), 1) FROM {log_entries("CRE_FECHA_NUEVA")} WHERE dato = cuenta)
           * (SELECT greatest(count(*), 1) FROM {log_entries("CRE_FECHA_ANTERIOR")}
              WHERE dato = cuenta) AS copies
    FROM crcreditos c LEFT JOIN sosolicitudes a ON a.id = c.solicitud_id),
judged AS (
    SELECT c.id AS credito_id, cuenta, copies,
           CASE WHEN NOT {REVIEWED} THEN 'not_reviewed' WHEN scheme.id IS NULL THEN 'no_scheme'
                WHEN application IS NULL THEN 'no_application'
                WHEN product.id IS NULL THEN 'no_product'
                WHEN copies = 0 THEN 'no_portfolio_row' WHEN copies > 1 THEN 'multiplied' END AS reason
    FROM counted c
    LEFT JOIN {catalog("crcat_esquemas_cobro")} scheme ON scheme.id = esquema_cobro_id
    LEFT JOIN {catalog("prproductos")} product ON product.id = producto_id)
SELECT credito_id, cuenta, reason, if(reason = 'multiplied', copies, 0) AS sheet_rows
FROM judged WHERE reason IS NOT NULL"""

BALANCE_SHEET_BRIDGE = f"""
WITH traced AS (
    SELECT l.monto - l.monto_pag AS owed, i.id AS instalment, c.id AS loan, e.reason,
           if(c.id IS NULL, 0, coalesce(e.sheet_rows, 1)) AS sheet_rows,
           (SELECT count(*) FROM crdisposiciones d WHERE d.estatus <> 0
            AND d.credito_id = i.credito_id AND d.no_disposicion = i.no_disposicion) AS copies
    FROM crcronograma_det l
    LEFT JOIN crcronograma i ON i.id = l.cronograma_id
    LEFT JOIN crcreditos c ON c.id = i.credito_id
    LEFT JOIN ({BALANCE_SHEET_EXCLUSIONS}) e ON e.credito_id = c.id
    WHERE l.ncconceptos_id = 47 AND l.monto <> l.monto_pag)
SELECT CASE WHEN instalment IS NULL THEN 'no_instalment' WHEN copies = 0 THEN 'no_live_drawdown'
            WHEN loan IS NULL THEN 'no_loan' WHEN reason IS NOT NULL THEN reason
            WHEN copies > 1 THEN 'repeated_drawdown' ELSE 'reported' END AS cause,
       count(*) AS lines, sum(owed) AS ledger_capital,
       sum(owed::DECIMAL(38, 2) * copies * sheet_rows) AS sheet_capital,
       sheet_capital - ledger_capital AS difference
FROM traced GROUP BY cause"""

INSTALMENT_STATE_RECONCILIATION = """
SELECT id AS cronograma_id, credito_id, no_disposicion, estatus, owed,
       CASE WHEN estatus IS NULL OR estatus NOT IN ('PAG', 'PEND', 'CAN') THEN 'unknown_state'
            WHEN estatus = 'PAG' AND owed > 0 THEN 'paid_but_owing'
            WHEN estatus = 'CAN' AND owed > 0 THEN 'cancelled_but_owing'
            WHEN estatus = 'PEND' AND owed <= 0 THEN 'pending_but_settled' END AS problem
FROM (SELECT *, (SELECT coalesce(sum(monto - monto_pag), 0) FROM crcronograma_det l
                 WHERE l.cronograma_id = i.id AND ncconceptos_id IN (47, 48, 49)) AS owed
      FROM crcronograma i)
WHERE problem IS NOT NULL"""

REFERENTIAL_ORPHANS = """
SELECT 'crcreditos' AS tabla, c.id, if(solicitud_id IS NULL, 'null_key', 'no_parent') AS problem
FROM crcreditos c ANTI JOIN sosolicitudes p ON p.id = solicitud_id
UNION ALL
SELECT 'crdisposiciones', c.id, if(credito_id IS NULL, 'null_key', 'no_parent')
FROM crdisposiciones c ANTI JOIN crcreditos p ON p.id = credito_id
UNION ALL
SELECT 'crcronograma', id, if(credito_id IS NULL OR no_disposicion IS NULL, 'null_key', 'no_parent')
FROM crcronograma ANTI JOIN crdisposiciones USING (credito_id, no_disposicion)
UNION ALL
SELECT 'crcronograma_det', c.id, if(cronograma_id IS NULL, 'null_key', 'no_parent')
FROM crcronograma_det c ANTI JOIN crcronograma p ON p.id = cronograma_id
UNION ALL
SELECT 'ncbitacora', c.id, if(dato IS NULL, 'null_key', 'no_parent')
FROM ncbitacora c ANTI JOIN crcreditos ON cuenta = dato"""


def _duplicate_keys_sql(table_name: str, source_sql: str, key_cols: str) -> str:
    return f"""
SELECT '{table_name}' AS tabla, concat_ws('|', {key_cols}) AS key_text, count(*) AS row_count,
       count(DISTINCT version) AS versions
FROM {source_sql} version WHERE COLUMNS({key_cols.split(", ")}) IS NOT NULL
GROUP BY {key_cols} HAVING count(*) > 1"""


_WITHOUT_ID = "(SELECT * EXCLUDE (id) FROM {})".format

REPEATED_KEY_AUDIT = " UNION ALL ".join(
    [
        _duplicate_keys_sql(
            "crdisposiciones",
            _WITHOUT_ID("crdisposiciones"),
            "credito_id, no_disposicion",
        ),
        _duplicate_keys_sql(
            "crcronograma_det",
            _WITHOUT_ID("crcronograma_det"),
            "cronograma_id, ncconceptos_id",
        ),
        _duplicate_keys_sql(
            "crsaldo_cartera_actual",
            subtable_sql("saldos", "crsaldo_cartera_actual"),
            "cuenta, no_disposicion",
        ),
        _duplicate_keys_sql("empleado", "empleado", "num_empleado"),
    ]
)

DAYS_OVERDUE_RECONCILIATION = f"""
SELECT cuenta, if(stored < 0, 0, stored) AS reported_days,
       coalesce(DATE '2025-01-01' - oldest_due, 0) AS schedule_days, oldest_due
FROM (SELECT cuenta, max(dias_venc) AS stored FROM {ACCOUNT_STATE} WHERE cuenta IS NOT NULL GROUP BY 1)
LEFT JOIN (
    SELECT cuenta, min(fecha_ven) AS oldest_due
    FROM crcronograma i JOIN crdisposiciones d USING (credito_id, no_disposicion)
    JOIN crcreditos c ON c.id = credito_id
    WHERE i.estatus = 'PEND' AND fecha_ven < '2025-01-01' AND d.estatus <> 0
    GROUP BY cuenta
) USING (cuenta)
WHERE reported_days IS DISTINCT FROM schedule_days"""

DRAWDOWN_PRINCIPAL_RECONCILIATION = f"""
SELECT d.id AS disposicion_id, credito_id, no_disposicion, monto, count(i.id) AS instalments,
       {total("capital")} AS scheduled_capital, scheduled_capital - monto AS difference
FROM crdisposiciones d
LEFT JOIN {instalments_with_totals_sql("sum(monto) AS capital", "ncconceptos_id = 47")} i
     USING (credito_id, no_disposicion)
WHERE d.estatus <> 0
GROUP BY d.id, credito_id, no_disposicion, monto
HAVING difference IS DISTINCT FROM 0"""

LOOK_BACK_COVERAGE = f"""
WITH needs AS (
    SELECT (max(day) OVER (ORDER BY id) - day + 1)::INT AS days
    FROM (SELECT id, {utc_date_sql("fecha_creacion")} AS day FROM ncbitacora) WHERE day IS NOT NULL)
SELECT days AS dias_delta, count(*) AS rows_needing_it,
       (SELECT count(*) FROM needs other WHERE other.days > needs.days) AS rows_missed
FROM needs GROUP BY days"""


def _counts_per_note_sql(snapshots_sql: str, instalment_filter: str) -> str:
    return f"""(
SELECT cuenta, no_disposicion, coalesce(listed, 0) AS snapshot_rows, coalesce(scheduled, 0) AS instalments
FROM (SELECT cuenta, no_disposicion, count(*) AS listed FROM {snapshots_sql} GROUP BY ALL)
FULL JOIN (
    SELECT cuenta, no_disposicion, count(*) AS scheduled
    FROM crcronograma i JOIN crcreditos c ON c.id = credito_id WHERE {instalment_filter} GROUP BY ALL
) USING (cuenta, no_disposicion)
WHERE cuenta IS NOT NULL AND no_disposicion IS NOT NULL)"""


_OPEN_AT_YEAR_END = f"""
    (estatus = 'PEND' OR estatus = 'PAG' AND fecha_pago > '2024-12-31')
    AND {utc_date_sql("i.fecha_creacion")} <= '2024-12-31'
    AND EXISTS (FROM crdisposiciones d WHERE d.estatus <> 0
                AND d.credito_id = i.credito_id AND d.no_disposicion = i.no_disposicion)"""

NOTE_SNAPSHOT_RECONCILIATION = f"""
SELECT *, if(snapshot_rows = 0, 'unlisted', 'nothing_open') AS problem
FROM {_counts_per_note_sql(f"{NOTES} WHERE fecha_ejecucion = '2024-12-31'", _OPEN_AT_YEAR_END)}
WHERE snapshot_rows * instalments = 0"""

_IN_DECEMBER = "BETWEEN '2024-12-01' AND '2024-12-31'"
_DECEMBER_PAYMENTS = _counts_per_note_sql(
    f"{PAYMENTS} WHERE fecha_ejecucion {_IN_DECEMBER}",
    f"estatus = 'PAG' AND fecha_pago {_IN_DECEMBER}",
)

PAYMENT_SNAPSHOT_RECONCILIATION = (
    f"SELECT * FROM {_DECEMBER_PAYMENTS} WHERE snapshot_rows <> instalments"
)
