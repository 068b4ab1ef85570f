"""Expected results of the portfolio queries, as DuckDB SQL over views named after the source tables."""

# SQL fragments and helpers shared with the other packages.
NUMBER_PATTERN = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
REVIEWED = "coalesce(validado = 3 AND revisado = 3, false)"
LOAN_LINES = """(
    SELECT d.credito_id, i.id AS instalment, i.fecha_ven, i.estatus, l.ncconceptos_id AS concept,
           l.monto - l.monto_pag AS owed
    FROM crdisposiciones d
    JOIN crcronograma i USING (credito_id, no_disposicion)
    JOIN crcronograma_det l ON l.cronograma_id = i.id
    WHERE d.estatus <> 0)"""


def subtable_sql(table: str, name: str) -> str:
    return f"(SELECT * EXCLUDE (tabla) FROM {table} WHERE tabla = '{name}')"


def catalog(name: str) -> str:
    return subtable_sql("catalogos", name)


def utc_date_sql(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def number(text: str) -> str:
    value = f"try_cast(trim({text}, ' ') AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, {NUMBER_PATTERN}) AND isfinite({value}) THEN {value} END"


def parse_dmy_date_sql(text: str) -> str:
    return f"""CASE WHEN regexp_full_match({text}, ' *[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} *')
               THEN try_strptime(trim({text}, ' '), '%d/%m/%Y')::DATE END"""


def loan_attribute_sql(code: str) -> str:
    return f"""(SELECT * FROM {subtable_sql("crdatos", "crdatos_credito")}
        WHERE conceptos_id IN (SELECT id FROM {catalog("ncconceptos")} WHERE clave = '{code}'))"""


def log_entries(code: str) -> str:
    return f"""(SELECT * FROM ncbitacora WHERE tipo_bitacora_id IN
        (SELECT id FROM {catalog("nctipos_bitacora")} WHERE clave = '{code}'))"""


def total(amount: str, predicate: str = "true") -> str:
    return f"coalesce(sum({amount}) FILTER ({predicate}), 0)::DECIMAL(38,2)"


ACCOUNT_STATE = f"""(
    SELECT * FROM {subtable_sql("saldos", "crsaldo_cartera_actual")} WHERE no_disposicion = -1)"""

REPORTABLE_LOANS = f"""
SELECT c.id AS credito_id, c.cuenta, c.monto, a.sucursal_id, a.persona_id,
       product.descripcion AS producto, scheme.descripcion AS cve_esquema_cobro,
       if(scheme.id = 3, 'PROV', '') AS proveedor,
       s.calificacion, s.tipo_cliente_id, s.gestor_id, s.asesor_id,
       if(s.dias_venc < 0, 0, s.dias_venc) AS dias_venc, client.descripcion AS tipo_cliente
FROM crcreditos c
JOIN sosolicitudes a ON a.id = c.solicitud_id
JOIN {catalog("prproductos")} product ON product.id = a.producto_id
JOIN {catalog("crcat_esquemas_cobro")} scheme ON scheme.id = c.esquema_cobro_id
JOIN {ACCOUNT_STATE} s ON s.cuenta = c.cuenta
LEFT JOIN {catalog("nctipo_cliente")} client ON client.id = s.tipo_cliente_id
WHERE {REVIEWED}"""


def _balance_buckets_sql(as_of: str) -> str:
    current = f"fecha_ven >= '{as_of}'"
    past_due = f"fecha_ven < '{as_of}'"
    return f"""
SELECT c.id AS credito_id, min(fecha_ven) FILTER ({current}) AS venc,
       {total("owed", "concept = 47")} AS saldo_capital,
       {total("owed", "concept IN (48, 49)")} AS saldo_interes,
       {total("owed", f"concept = 47 AND {current}")} AS capital_vigente,
       {total("owed", f"concept IN (48, 49) AND {current}")} AS interes_vigente,
       {total("owed", f"concept = 47 AND {past_due}")} AS capital_vencido,
       {total("owed", f"concept IN (48, 49) AND {past_due}")} AS interes_vencido,
       {total("owed", "concept IN (141, 142)")} AS mora_info,
       {total("owed", "concept IN (50, 51)")} AS moratorios,
       {total("owed", f"concept IN (206, 207) AND {past_due}")} AS falta_pago,
       {total("owed", f"concept IN (204, 205) AND {past_due}")} AS pago_tardio,
       count(DISTINCT instalment) FILTER (estatus = 'PEND' AND {past_due}) AS amort_venc
FROM crcreditos c LEFT JOIN {LOAN_LINES} l ON l.credito_id = c.id
GROUP BY c.id"""


LOAN_BALANCE_BUCKETS = _balance_buckets_sql("2025-01-01")

LOAN_PAYMENT_SUMMARY = """
SELECT c.id AS credito_id, count(i.id) AS pagos, max(i.fecha_pago) AS ultimo_pago
FROM crcreditos c LEFT JOIN crcronograma i ON i.credito_id = c.id AND i.estatus = 'PAG'
GROUP BY c.id"""

LOAN_ATTRIBUTE_LOOKUP = f"""
WITH funding AS (
    SELECT credito_id, list(valor) AS found FROM {loan_attribute_sql("CRE_FTE_FDO")} GROUP BY ALL),
code AS (
    SELECT credito_id, list(valor) AS found FROM {loan_attribute_sql("CRE_CLV_FRE_PAG")} GROUP BY ALL),
frequency AS (
    SELECT clave, list(descripcion) AS found FROM {catalog("ncfrecuencias_pago")} GROUP BY ALL)
SELECT c.id AS credito_id,
       if(len(funding.found) = 1, funding.found[1], NULL) AS fuentes,
       if(len(code.found) = 1 AND len(frequency.found) = 1, frequency.found[1], NULL)
           AS periodo_pago,
       coalesce(len(funding.found) > 1 OR len(code.found) > 1 OR len(frequency.found) > 1, false)
           AS invalid
FROM crcreditos c
LEFT JOIN funding ON funding.credito_id = c.id
LEFT JOIN code ON code.credito_id = c.id
LEFT JOIN frequency ON frequency.clave = code.found[1]"""


def _latest_attribute_text_sql(code: str) -> str:
    return f"""(
    SELECT credito_id, trim(valor, ' ') AS text FROM {loan_attribute_sql(code)}
    QUALIFY id = max(id) OVER (PARTITION BY credito_id)
        AND trim(valor, ' ') NOT IN ('', 'nan', 'NaN', '<NA>', 'None'))"""


TYPED_LOAN_ATTRIBUTES = f"""
SELECT c.id AS credito_id, {number("rate.text")} AS tasa,
       CASE WHEN {number("kin.text")} % 1 = 0 THEN try_cast(kin.text AS BIGINT) END AS dependientes,
       CASE WHEN regexp_full_match(signed.text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN try_cast(signed.text AS DATE)
            WHEN length(signed.text) = 10 THEN {parse_dmy_date_sql("signed.text")} END AS fecha_firma,
       (rate.text IS NOT NULL AND tasa IS NULL)::INT
           + (kin.text IS NOT NULL AND dependientes IS NULL)::INT
           + (signed.text IS NOT NULL AND fecha_firma IS NULL)::INT AS unreadable
FROM crcreditos c
LEFT JOIN {_latest_attribute_text_sql("CRE_TASA")} rate ON rate.credito_id = c.id
LEFT JOIN {_latest_attribute_text_sql("CRE_DEPENDIENTES")} kin ON kin.credito_id = c.id
LEFT JOIN {_latest_attribute_text_sql("CRE_FECHA_FIRMA")} signed ON signed.credito_id = c.id"""

LOAN_CONTRACT_DATES = f"""
SELECT c.id AS credito_id, n.id AS nueva_id, f.id AS anterior_id,
       if(f.observaciones IS NULL, c.fecha_contrato, {parse_dmy_date_sql("f.observaciones")})
           AS fecha_contrato,
       coalesce(n.observaciones, '') AS revolvencia,
       f.observaciones IS NOT NULL AND {parse_dmy_date_sql("f.observaciones")} IS NULL AS invalid
FROM crcreditos c
LEFT JOIN {log_entries("CRE_FECHA_NUEVA")} n ON n.dato = c.cuenta
LEFT JOIN {log_entries("CRE_FECHA_ANTERIOR")} f ON f.dato = c.cuenta"""


def _drawdown_usage_sql(as_of: str) -> str:
    last_drawdown_at = (
        "first(d.fecha_creacion ORDER BY d.no_disposicion DESC NULLS FIRST, d.id DESC)"
    )
    return f"""
SELECT c.id AS credito_id, count(*) FILTER (d.estatus <> 0) AS num_disposiciones,
       DATE '{as_of}' - {utc_date_sql(last_drawdown_at)} AS dias_sin_uso
FROM crcreditos c LEFT JOIN crdisposiciones d ON d.credito_id = c.id
GROUP BY c.id"""


LOAN_DRAWDOWN_USAGE = _drawdown_usage_sql("2025-01-01")

INCREASE_AMOUNT = f"if(observaciones IS NULL, 0, {number('observaciones')})"

ACCOUNT_LIMIT_INCREASES = f"""
SELECT cuenta, count(id) AS numero_de_aumentos, max({utc_date_sql("fecha_creacion")}) AS ultimo_aumento,
       if(count(amount) = count(id), max(amount), NULL) AS monto_aumentado,
       count(amount) < count(id) AS invalid
FROM (SELECT DISTINCT cuenta FROM crcreditos WHERE cuenta IS NOT NULL)
LEFT JOIN (SELECT *, {INCREASE_AMOUNT} AS amount FROM ncbitacora WHERE tipo_bitacora_id = 16)
    ON dato = cuenta
GROUP BY cuenta"""

ACCOUNT_ACTIVE_LABEL = f"""
SELECT cuenta, max(valor) AS etiqueta_credito
FROM crcreditos c LEFT JOIN (
    SELECT credito_id, valor
    FROM crdisposiciones
    JOIN {subtable_sql("crdatos", "crdatos_disposiciones")} USING (credito_id, no_disposicion)
    WHERE estatus IN (SELECT id FROM {catalog("crestatus_disposiciones")} WHERE clave = 'ACT')
      AND conceptos_id IN (SELECT id FROM {catalog("ncconceptos")} WHERE clave = 'ETIQ_CRED')
) l ON l.credito_id = c.id
WHERE cuenta IS NOT NULL
GROUP BY cuenta"""


def balance_sheet(as_of: str) -> str:
    def clean_text(column: str) -> str:
        return f"if({column} IN ('nan', 'NaN', '<NA>', 'None'), NULL, {column}) AS {column}"

    def cast_amounts(*columns: str) -> str:
        return ", ".join(f"{column}::DECIMAL(38,9) AS {column}" for column in columns)

    return f"""
SELECT sucursal_id, {clean_text("periodo_pago")}, venc, fecha_contrato,
       {cast_amounts("monto", "saldo_capital", "saldo_interes", "capital_vigente", "interes_vigente")},
       {cast_amounts("capital_vencido", "interes_vencido", "mora_info")},
       amort_venc, dias_venc, {clean_text("calificacion")}, pagos, ultimo_pago, {clean_text("fuentes")},
       tipo_cliente_id, {clean_text("tipo_cliente")}, {clean_text("cuenta")}, num_disposiciones, persona_id,
       gestor_id, asesor_id, {clean_text("producto")},
       {cast_amounts("moratorios", "falta_pago", "pago_tardio")},
       {clean_text("etiqueta_credito")}, proveedor, {clean_text("revolvencia")}, ultimo_aumento,
       monto_aumentado, numero_de_aumentos, dias_sin_uso, {clean_text("cve_esquema_cobro")}
FROM ({REPORTABLE_LOANS})
JOIN ({LOAN_CONTRACT_DATES}) USING (credito_id)
JOIN ({_balance_buckets_sql(as_of)}) USING (credito_id)
JOIN ({LOAN_PAYMENT_SUMMARY}) USING (credito_id)
JOIN ({LOAN_ATTRIBUTE_LOOKUP}) USING (credito_id)
JOIN ({_drawdown_usage_sql(as_of)}) USING (credito_id)
JOIN ({ACCOUNT_LIMIT_INCREASES}) USING (cuenta)
JOIN ({ACCOUNT_ACTIVE_LABEL}) USING (cuenta)"""


PORTFOLIO_BALANCE_SHEET = balance_sheet("2025-01-01")

FINAL_BALANCE_SHEET = f"""
WITH sheet AS (
    SELECT *, (SELECT min(id) FROM {catalog("cat_buckets")}
               WHERE dias_venc BETWEEN rango_inicio AND rango_fin) AS bucket_id
    FROM ({PORTFOLIO_BALANCE_SHEET}))
SELECT DATE '2025-01-01' AS fecha_corte, sheet.* EXCLUDE (bucket_id),
       branch.clave AS clave_sucursal, branch.descripcion AS sucursal,
       bucket.clave AS escala, bucket.responsable,
       (moratorios + falta_pago + pago_tardio)::DECIMAL(38,2) AS cargos,
       (capital_vencido + interes_vencido + cargos)::DECIMAL(38,2) AS saldo_exigible,
       (saldo_capital + saldo_interes + cargos)::DECIMAL(38,2) AS saldo_total
FROM sheet
LEFT JOIN {catalog("regiones")} branch ON branch.id = sucursal_id
LEFT JOIN {catalog("cat_buckets")} bucket ON bucket.id = bucket_id"""

INCREMENTAL_BALANCE_REFRESH = f"""
SELECT credito_id, capital_vigente, capital_vencido,
       if(EXISTS (
           FROM crcronograma i
           WHERE i.credito_id = b.credito_id
             AND ({utc_date_sql("greatest(fecha_creacion, fecha_modificacion)")} >= '2024-12-25'
                  OR fecha_ven BETWEEN '2024-12-25' AND '2024-12-31')
       ), DATE '2025-01-01', DATE '2024-12-25') AS fecha_calculo
FROM ({LOAN_BALANCE_BUCKETS}) b"""


def instalments_with_totals_sql(sum_exprs: str, concept_filter: str) -> str:
    return f"""(
    SELECT * FROM crcronograma LEFT JOIN (
        SELECT cronograma_id AS id, {sum_exprs} FROM crcronograma_det WHERE {concept_filter} GROUP BY 1
    ) USING (id))"""


MONTH_END_BALANCE_BACKFILL = f"""
SELECT fin_mes, credito_id, count(*) AS open_instalments, {total("capital")} AS saldo_capital,
       {total("capital", "fecha_ven < fin_mes")} AS capital_vencido,
       coalesce(fin_mes - min(fecha_ven) FILTER (fecha_ven < fin_mes), 0) AS dias_venc
FROM {instalments_with_totals_sql("sum(monto) AS capital", "ncconceptos_id = 47")}
JOIN (SELECT last_day(DATE '2023-01-01' + to_months(range::INT)) AS fin_mes FROM range(24))
  ON {utc_date_sql("fecha_creacion")} <= fin_mes
WHERE credito_id IS NOT NULL AND (estatus = 'PEND' OR estatus = 'PAG' AND fecha_pago > fin_mes)
GROUP BY fin_mes, credito_id"""

ORDERED_ACCOUNT_EXPORT = f"""
SELECT row_number() OVER (ORDER BY cuenta NULLS LAST, id) AS line_no,
       id AS credito_id, cuenta, fecha_contrato, monto
FROM crcreditos WHERE {REVIEWED}"""
