"""Expected results of the replication queries, as DuckDB SQL over views named after the source tables."""

from loanhouse.plans.portfolio.expected_sql import (
    NUMBER_PATTERN,
    number,
    subtable_sql,
    utc_date_sql,
)

DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"

LOAN_TYPES = {
    "id": "integer",
    "solicitud_id": "integer",
    "esquema_cobro_id": "integer",
    "cuenta": "text",
    "fecha_contrato": "day",
    "monto": "money",
    "validado": "integer",
    "revisado": "integer",
    "credito_anterior_id": "integer",
    "fecha_creacion": "instant",
    "fecha_modificacion": "instant",
}
INSTALMENT_TYPES = {
    "id": "integer",
    "credito_id": "integer",
    "no_disposicion": "integer",
    "fecha_ven": "day",
    "fecha_pago": "day",
    "estatus": "text",
    "fecha_creacion": "instant",
    "fecha_modificacion": "instant",
}

# All landed lines; `doc` is null unless the line is a single valid JSON object.
LANDED_LINES = """(
    SELECT *, CASE WHEN json_valid(linea) THEN
              CASE WHEN json_type(linea) = 'OBJECT' THEN linea END END AS doc
    FROM landing_lines)"""


def typed_lines_sql(table: str, column_types: dict[str, str]) -> str:
    """Build SQL that parses the landed lines of ``table`` into typed columns; ``fits`` flags valid lines."""

    def parse_column_sql(name: str, data_type: str) -> str:
        text = f"(doc ->> '{name}')"
        json_type = f"json_type(doc, '{name}')"
        is_string = f"{json_type} = 'VARCHAR'"
        condition, result = {
            "text": (is_string, text),
            "integer": (
                f"{json_type} IN ('BIGINT', 'UBIGINT')",
                f"try_cast({text} AS BIGINT)",
            ),
            "money": (
                f"NOT {is_string} AND try_cast({text} AS DECIMAL(18,2)) = try_cast({text} AS DOUBLE)",
                f"try_cast({text} AS DECIMAL(38,9))",
            ),
            "day": (
                f"{is_string} AND {text} SIMILAR TO '{DATE_PATTERN}'",
                f"try_cast({text} AS DATE)",
            ),
            "instant": (
                f"{is_string} AND {text} SIMILAR TO '{DATE_PATTERN}T{TIME_PATTERN}'",
                f"try_cast({text} || 'Z' AS TIMESTAMPTZ)",
            ),
        }[data_type]
        return f"CASE WHEN {condition} THEN {result} END AS {name}"

    validity_checks = (
        f"({name} IS NOT NULL OR (doc ->> '{name}') IS NULL)" for name in column_types
    )
    return f"""(
    SELECT fecha_ejecucion, fragmento, no_linea,
           {", ".join(parse_column_sql(name, data_type) for name, data_type in column_types.items())},
           doc IS NOT NULL AND {" AND ".join(validity_checks)} AS fits
    FROM {LANDED_LINES} WHERE tabla = '{table}')"""


def changed_since_sql(date_expr: str) -> str:
    return (
        f"{utc_date_sql('greatest(fecha_creacion, fecha_modificacion)')} >= {date_expr}"
    )


LANDED_LOANS = typed_lines_sql("crcreditos", LOAN_TYPES)
LANDED_INSTALMENTS = typed_lines_sql("crcronograma", INSTALMENT_TYPES)
CHANGED_YESTERDAY = changed_since_sql("DATE '2024-12-31'")

REPLICATE_CONFIGURED_TABLES = f"""
SELECT 'crcreditos' AS tabla, 'crcreditos' AS target_name, 'loaded' AS status,
       count(*) AS target_rows FROM crcreditos
UNION ALL SELECT 'sosolicitudes', 'sosolicitudes', 'loaded', count(*) FROM sosolicitudes
UNION ALL SELECT 'crcronograma', 'crcronograma', 'loaded', count(*)
          FROM crcronograma WHERE {CHANGED_YESTERDAY}
UNION ALL SELECT '2025 aumentos-año', '_2025_aumentos_a_o', 'loaded', count(*)
          FROM ncbitacora WHERE tipo_bitacora_id = 16
UNION ALL SELECT 'vivas', 'vivas', 'loaded', count(*) FROM crdisposiciones WHERE estatus <> 0
UNION ALL SELECT 'ausente', 'ausente', 'failed', NULL
UNION ALL SELECT 'crdatos', 'crdatos', 'skipped', NULL"""

REPLICATE_FULL_OVERWRITE = """
SELECT * REPLACE (monto::DECIMAL(38,9) AS monto, monto_pag::DECIMAL(38,9) AS monto_pag)
FROM crcronograma_det"""

REPLICATE_TYPED_COLUMNS = """
SELECT * REPLACE (monto_solicitado::DECIMAL(38,9) AS monto_solicitado) FROM sosolicitudes"""

REPLICATE_QUERY_OVERWRITE = """
SELECT c.id, sucursal_id, NULL::VARCHAR AS zona, persona_id, cuenta, fecha_contrato,
       monto::DECIMAL(38,9) AS monto
FROM crcreditos c JOIN sosolicitudes a ON a.id = c.solicitud_id
WHERE validado = 3"""

REPLICATE_INCREMENTAL_UPSERT = f"""
WITH stale AS (
    SELECT {", ".join(LOAN_TYPES)} FROM {LANDED_LOANS}
    WHERE fits AND fecha_ejecucion = '2024-12-01'),
changed AS (
    SELECT * REPLACE (monto::DECIMAL(38,9) AS monto) FROM crcreditos WHERE {CHANGED_YESTERDAY})
SELECT * FROM stale ANTI JOIN changed USING (id)
UNION ALL
SELECT changed.* FROM changed LEFT JOIN stale USING (id)"""

REPLICATE_QUERY_UPSERT = """
SELECT * FROM (
    SELECT credito_id, count(*) AS pagos, max(fecha_pago) AS ultimo_pago, fecha_corte
    FROM crcronograma
    JOIN (SELECT unnest(['2024-11-01', '2024-12-01', '2025-01-01'])::DATE AS fecha_corte)
      ON fecha_pago < fecha_corte
    WHERE estatus = 'PAG'
    GROUP BY credito_id, fecha_corte)
WHERE fecha_corte - ultimo_pago <= 31
QUALIFY credito_id IS NULL OR fecha_corte = max(fecha_corte) OVER (PARTITION BY credito_id)"""

EXPORT_LANDING_BACKFILL = f"""
SELECT fecha_ejecucion, crcronograma.*
FROM (SELECT DATE '2024-12-26' + range::INT AS fecha_ejecucion, if(range = 6, 1, 3) AS look_back
      FROM range(7))
JOIN crcronograma ON {changed_since_sql("fecha_ejecucion - look_back")}"""

LOAD_LANDING_STRICT = f"""
SELECT fecha_ejecucion, {", ".join(INSTALMENT_TYPES)} FROM {LANDED_INSTALMENTS}
QUALIFY bool_and(fits) OVER (PARTITION BY fecha_ejecucion)"""

# For each key, the first applied batch containing it determines the row count, and the last one
# determines the values.
REPLAY_LANDING_UPSERTS = f"""
WITH RECURSIVE lines AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY fecha_ejecucion) AS batch
    FROM (FROM {LANDED_LOANS} QUALIFY bool_and(fits) OVER (PARTITION BY fecha_ejecucion))),
clashes AS MATERIALIZED (
    SELECT repeats.batch, list(DISTINCT lines.batch) AS holders
    FROM (SELECT batch, id FROM lines GROUP BY ALL HAVING count(*) > 1) repeats
    JOIN lines USING (id) GROUP BY repeats.batch),
replay(step, applied) AS (
    SELECT 1::BIGINT, []::BIGINT[]
    UNION ALL
    SELECT step + 1, if(list_has_any(applied, holders), applied, list_append(applied, step))
    FROM replay LEFT JOIN clashes ON batch = step
    WHERE step <= (SELECT max(batch) FROM lines)),
merged AS (
    SELECT *, min(batch) OVER by_key AS first_batch, max(batch) OVER by_key AS last_batch
    FROM lines WHERE batch IN (SELECT unnest(applied) FROM replay)
    WINDOW by_key AS (PARTITION BY id))
SELECT {", ".join(LOAN_TYPES)} FROM merged WHERE id IS NULL OR first_batch = last_batch
UNION ALL
SELECT {", ".join(LOAN_TYPES)}
FROM merged JOIN (SELECT id FROM merged WHERE batch = first_batch) USING (id)
WHERE batch = last_batch AND first_batch < last_batch"""

LOAD_DATED_EXTRACT = f"""
SELECT if(cuenta IN ('nan', 'NaN', '<NA>', 'None'), NULL, cuenta) AS cuenta, no_disposicion,
       if(calificacion IN ('nan', 'NaN', '<NA>', 'None'), NULL, calificacion) AS calificacion,
       monto::DECIMAL(38,9) AS monto, fecha_ejecucion
FROM {subtable_sql("saldos", "fl_saldos_pago")}
WHERE fecha_ejecucion BETWEEN '2024-12-27' AND '2024-12-29'
QUALIFY fecha_ejecucion = max(fecha_ejecucion) OVER ()"""


def _json_field_sql(name: str, *, empty_is_null: bool = True) -> str:
    null_tokens = "'nan', 'NaN', '<NA>', 'None'" + (", ''" if empty_is_null else "")
    return f"if((doc ->> '{name}') IN ({null_tokens}), NULL, doc ->> '{name}')"


def _parse_integer_sql(text: str) -> str:
    return f"CASE WHEN {number(text)} % 1 = 0 THEN try_cast({text} AS BIGINT) END"


def _parse_timestamp_ntz_sql(text: str) -> str:
    return f"""CASE WHEN {text} SIMILAR TO '{DATE_PATTERN}([T ]{TIME_PATTERN}(Z|[+-][0-9]{{2}}:[0-9]{{2}})?)?'
               THEN try_cast(regexp_extract({text}, '{DATE_PATTERN}([T ]{TIME_PATTERN})?') AS TIMESTAMP) END"""


CONFORM_LANDED_APPLICATIONS = f"""
WITH texts AS (
    SELECT *, {_json_field_sql("id")} AS id_text, {_json_field_sql("persona_id")} AS person,
           {_json_field_sql("monto_solicitado")} AS amount, {_json_field_sql("ingreso_mensual")} AS income,
           lower({_json_field_sql("tiene_garantia")}) AS secured, {_json_field_sql("fecha_creacion")} AS created
    FROM {LANDED_LINES} WHERE tabla = 'sosolicitudes' AND doc IS NOT NULL)
SELECT fecha_ejecucion, fragmento, no_linea,
       {_parse_integer_sql("id_text")} AS id, {_parse_integer_sql("person")} AS persona_id,
       CASE WHEN amount SIMILAR TO {NUMBER_PATTERN} THEN try_cast(amount AS DECIMAL(38,9)) END
           AS monto_solicitado,
       {number("income")} AS ingreso_mensual,
       CASE WHEN secured IN ('true', '1') THEN true WHEN secured IN ('false', '0') THEN false END
           AS tiene_garantia,
       ({_parse_timestamp_ntz_sql(_json_field_sql("fecha_nacimiento"))})::DATE AS fecha_nacimiento,
       {_json_field_sql("folio", empty_is_null=False)} AS folio,
       {_json_field_sql("hora_visita", empty_is_null=False)} AS hora_visita,
       try_cast(({_parse_timestamp_ntz_sql("created")})::VARCHAR
                || coalesce(nullif(regexp_extract(created, '[+-]..:..$'), ''), 'Z') AS TIMESTAMPTZ)
           AS fecha_creacion,
       {_parse_timestamp_ntz_sql(_json_field_sql("fecha_modificacion"))} AS fecha_modificacion,
       coalesce(id IS NULL AND id_text SIMILAR TO {NUMBER_PATTERN}
                OR persona_id IS NULL AND person SIMILAR TO {NUMBER_PATTERN}
                OR ingreso_mensual IS NULL AND income SIMILAR TO {NUMBER_PATTERN}
                OR monto_solicitado IS NULL AND amount IS NOT NULL
                OR tiene_garantia IS NULL AND secured IS NOT NULL, false) AS refused
FROM texts"""

PARAMETERIZED_EXTRACT = f"""
SELECT call_no, id, sucursal_id, producto_id, ingreso_mensual, hora_visita, fecha_creacion
FROM (VALUES (1, [1, 2, 2, 7], 3, 9000.5, '12:00:00', DATE '2025-01-01'),
             (2, [], 3, 9000.5, '12:00:00', DATE '2025-01-01'),
             (3, [1, 3, 4], 8, 0.0, '15:00'' OR ''1''=''1', DATE '2024-07-01')
     ) calls(call_no, branches, except_product, min_income, visit_from, run_date)
JOIN sosolicitudes
  ON list_contains(branches, sucursal_id) AND producto_id <> except_product
 AND ingreso_mensual >= min_income AND NOT isnan(ingreso_mensual)
 AND hora_visita >= visit_from AND {utc_date_sql("fecha_creacion")} < run_date"""

ARCHIVE_LANDED_BATCHES = """
SELECT tabla, DATE '2025-01-01' AS fecha_ejecucion, count(*) AS line_count,
       0 AS broken_lines, 0 AS keyless_lines, 0 AS repeated_keys, true AS clean
FROM (SELECT 'crcreditos' AS tabla FROM crcreditos
      UNION ALL
      SELECT 'crcronograma' FROM crcronograma
      WHERE greatest(fecha_creacion, fecha_modificacion) >= TIMESTAMPTZ '2024-12-31 00:00:00Z')
GROUP BY tabla"""

REPLICATE_TEMPLATED_QUERY = """
SELECT id, credito_id, fecha_ven, estatus, day - 30 AS desde, day + 7 AS hasta, day AS fecha_corte,
       strftime(day, '%Y%m%d') AS lote
FROM crcronograma
JOIN (VALUES (DATE '2024-03-01'), (DATE '2024-12-28'), (DATE '2025-01-01')) runs(day)
  ON fecha_ven BETWEEN day - 30 AND day + 7
QUALIFY day = max(day) OVER (PARTITION BY id)"""

PUBLISH_NAMED_TABLES = """
WITH extracts AS (
    SELECT 1 + (fecha_creacion >= TIMESTAMPTZ '2024-01-01 00:00:00+00')::INT
             + (fecha_creacion >= TIMESTAMPTZ '2024-12-01 00:00:00+00')::INT AS stage, *
    FROM ncbitacora WHERE dato IS NOT NULL AND fecha_creacion IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY stage, dato)),
merged AS (
    SELECT * EXCLUDE (stage) FROM extracts WHERE stage > 1
    QUALIFY stage = max(stage) OVER (PARTITION BY dato))
SELECT stage, 'ultima_bitacora' AS target, * EXCLUDE (stage) FROM extracts WHERE stage < 3
UNION ALL SELECT 3, 'ultima_bitacora', * FROM merged
UNION ALL SELECT 4, 'ultima_bitacora_historico', * FROM merged"""
