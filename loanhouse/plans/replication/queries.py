"""Predefined replication jobs that load a directory of source tables into a new warehouse."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace
from datetime import date, timedelta
from functools import reduce
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanhouse.functions.dates import date_range, midnight
from loanhouse.operators.conform import conform_to_schema, warehouse_schema
from loanhouse.operators.merge import latest_per_key
from loanhouse.operators.records import parse_text_records, parse_typed_records
from loanhouse.plans import CLOSE_DATE
from loanhouse.plans.audits.landing import validate_batches
from loanhouse.plans.replication.batches import (
    load_batches,
    read_batches,
    replay_batches,
)
from loanhouse.scratch import materialize, new_scratch_path
from loanhouse.session import create_local_df
from loanhouse.sources.book import LoanBook, source_schema
from loanhouse.sources.landing import LANDING_ORDER, LandingFolder, LandingZone
from loanhouse.sources.sql import UnknownPlaceholderError
from loanhouse.sources.warehouse import Warehouse

CONFIGURED_TABLES = {
    "core": {
        "esquemas": {
            "credito": {
                "crcreditos": {},
                "crcronograma": {"modo": "actualizar", "pk": "id"},
                "vivas": {
                    "modo": "actualizar_query",
                    "pk": "id",
                    "query": "SELECT * FROM crdisposiciones WHERE estatus <> 0",
                },
                "ausente": {},
                "crdatos": {"subir": False},
            },
            "solicitud": {"sosolicitudes": {"modo": "copiar"}},
            "bitacora": {
                "2025 aumentos-año": {
                    "modo": "truncar_query",
                    "query": "SELECT * FROM ncbitacora WHERE tipo_bitacora_id = 16",
                }
            },
        }
    }
}

VALIDATED_LOANS = """
    SELECT c.id, c.cuenta, c.monto, c.fecha_contrato, a.persona_id, a.sucursal_id, a.producto_id
    FROM crcreditos c JOIN sosolicitudes a ON a.id = c.solicitud_id
    WHERE c.validado = 3"""

RECENT_PAYERS = """
    SELECT credito_id, count(*) AS pagos, max(fecha_pago) AS ultimo_pago,
           DATE '{run_date}' AS fecha_corte
    FROM crcronograma
    WHERE estatus = 'PAG' AND fecha_pago < DATE '{run_date}'
    GROUP BY credito_id
    HAVING max(fecha_pago) >= DATE '{run_date}' - 31"""

DUE_AROUND_RUN_DATE = """
    SELECT id, credito_id, fecha_ven, estatus, DATE '{{ macros.ds_add(ds, -30) }}' AS desde,
           DATE '{{macros.ds_add(ds, 7)}}' AS hasta, DATE '{{ ds }}' AS fecha_corte, '{{ ds_nodash }}' AS lote
    FROM crcronograma
    WHERE fecha_ven BETWEEN '{{ macros.ds_add(ds, -30) }}' AND '{{macros.ds_add(ds, 7)}}'
"""

SELECTED_APPLICATIONS = """
    SELECT id, sucursal_id, producto_id, ingreso_mensual, hora_visita, fecha_creacion
    FROM sosolicitudes
    WHERE array_contains(:branches, sucursal_id)
      AND producto_id <> :except_product
      AND ingreso_mensual >= :min_income AND NOT isnan(ingreso_mensual)
      AND hora_visita >= :visit_from
      AND fecha_creacion < :run_date"""

APPLICATION_COLUMNS = """
    id bigint, persona_id bigint, monto_solicitado decimal(38,9), ingreso_mensual double,
    tiene_garantia boolean, fecha_nacimiento date, folio string, hora_visita string,
    fecha_creacion timestamp, fecha_modificacion timestamp_ntz"""


def publish_named_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each account's latest log entry and return catalog table snapshots from four stages.

    The table is overwritten twice, upserted into, and archived to its history table after reopening the warehouse.
    """
    log = LoanBook.from_parquet(spark, data_dir).log
    root = new_scratch_path(spark, "warehouse")
    table_names = ("ultima_bitacora", "ultima_bitacora_historico")
    database = spark.catalog.currentDatabase()
    january = midnight(date(2024, 1, 1))
    december = midnight(date(2024, 12, 1))
    created_at = F.col("fecha_creacion")
    snapshots = []

    def get_latest_entries(period: Column) -> DataFrame:
        return latest_per_key(
            log.filter(period & F.col("dato").isNotNull()), ["dato"], ["id"]
        )

    def capture_snapshot() -> None:
        queries = (
            f"SELECT {len(snapshots) + 1} AS stage, '{name}' AS target, * FROM {name}"
            for name in table_names
        )
        snapshots.append(materialize(spark.sql(" UNION ALL ".join(queries))))

    warehouse = Warehouse(spark, root, database)
    current, history = (
        warehouse.table(name).create(log.schema) for name in table_names
    )
    for period in (
        created_at < january,
        (created_at >= january) & (created_at < december),
    ):
        current.overwrite(get_latest_entries(period), key="dato")
        capture_snapshot()
    current.upsert(
        materialize(get_latest_entries(created_at >= december)),
        ["dato"],
        distinct_keys=True,
    )
    capture_snapshot()
    current, history = map(
        Warehouse(spark, root, database).register().table, table_names
    )
    history.append(current.read())
    current.truncate()
    capture_snapshot()
    return reduce(DataFrame.union, snapshots)


def load_landing_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all archived instalment batches, rejecting any batch that contains an invalid line."""
    landing = _restore_landing_folder(spark, data_dir, "crcronograma")
    schema = source_schema("crcronograma")
    path = new_scratch_path(spark, "batches")
    load_batches(landing, schema, path, landing.run_dates())
    return read_batches(landing, schema, path)


def replay_landing_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the loans table by replaying archived batches, stopping mid-month and resuming."""
    landing = _restore_landing_folder(spark, data_dir, "crcreditos")
    schema = source_schema("crcreditos")
    target = Warehouse.scratch(spark).table("crcreditos")
    replay_batches(landing, schema, target, "id", through=date(2024, 12, 15))
    replay_batches(landing, schema, target, "id")
    return target.read()


def conform_landed_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast applications landed as text to the target schema, flagging rows a strict load would reject."""
    schema = StructType.fromDDL(APPLICATION_COLUMNS)
    lines = LoanBook.from_parquet(spark, data_dir).landed_lines("sosolicitudes")
    return conform_to_schema(
        parse_text_records(lines, schema.names),
        schema,
        strict=False,
        keep=LANDING_ORDER,
    )


def _restore_landing_folder(
    spark: SparkSession, data_dir: str, table: str
) -> LandingFolder:
    landing = LandingZone(spark, new_scratch_path(spark, "landing")).folder(
        "core", "credito", table
    )
    landing.restore(LoanBook.from_parquet(spark, data_dir).landed_lines(table))
    return landing
