"""Schemas and readers for the lender's source tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanhouse import codes
from loanhouse.operators.conform import align_to_schema
from loanhouse.operators.joins import broadcast_if_small, lookup_join

MAX_COLLECTED_CODES = 10_000

# By default a file stream skips files a week older than its newest, but late files must still be read.
_MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

COLUMNS = {
    "sosolicitudes": """
        id bigint, sucursal_id bigint, persona_id bigint, producto_id bigint, aval_id bigint,
        monto_solicitado decimal(18,2), ingreso_mensual double, tiene_garantia boolean,
        fecha_nacimiento date, folio string, hora_visita string, datos string, firma binary,
        fecha_creacion timestamp, fecha_modificacion timestamp""",
    "crcreditos": """
        id bigint, solicitud_id bigint, esquema_cobro_id bigint, cuenta string,
        fecha_contrato date, monto decimal(18,2), validado bigint, revisado bigint,
        credito_anterior_id bigint, fecha_creacion timestamp, fecha_modificacion timestamp""",
    "crdisposiciones": """
        id bigint, credito_id bigint, no_disposicion bigint, estatus bigint, monto decimal(18,2),
        fecha_creacion timestamp""",
    "crcronograma": """
        id bigint, credito_id bigint, no_disposicion bigint, fecha_ven date, fecha_pago date,
        estatus string, fecha_creacion timestamp, fecha_modificacion timestamp""",
    "crcronograma_det": """
        id bigint, cronograma_id bigint, credito_id bigint, ncconceptos_id bigint,
        monto decimal(18,2), monto_pag decimal(18,2)""",
    "crdatos": """
        id bigint, tabla string, credito_id bigint, no_disposicion bigint, conceptos_id bigint,
        valor string""",
    "ncbitacora": """
        id bigint, tipo_bitacora_id bigint, dato string, observaciones string,
        fecha_creacion timestamp""",
    "saldos": """
        tabla string, cuenta string, no_disposicion bigint, dias_venc bigint, calificacion string,
        tipo_cliente_id bigint, gestor_id bigint, asesor_id bigint, monto decimal(18,2),
        fecha_ejecucion date, fecha_creacion_proceso date""",
    "empleado": """
        num_empleado bigint, nombres string, apellido_pat string, apellido_mat string,
        puesto_asig bigint, fecha_baja date""",
    "ifhistorico_ingresos_contencion": """
        no_empleado bigint, bucket string, con_factor_traspaso double, fecha_creacion timestamp""",
    "landing_lines": """
        tabla string, fecha_ejecucion date, fragmento bigint, no_linea bigint, linea string""",
    "pagares_desglose": """
        id bigint, cuenta string, no_disposicion bigint, fecha_ejecucion date, capital decimal(18,2),
        interes decimal(18,2), cargos decimal(18,2), dias_venc bigint""",
    "pagos_desglose": """
        id bigint, cuenta string, no_disposicion bigint, fecha_ejecucion date, capital decimal(18,2),
        interes decimal(18,2), cargos decimal(18,2)""",
    "catalogos": """
        tabla string, id bigint, clave string, descripcion string, responsable string,
        puesto_id string, rango_inicio double, rango_fin double""",
}

# In Parquet, source tables with similar schemas share a physical table, with `tabla` as discriminator.
PHYSICAL_TABLES = {
    **dict.fromkeys(["crdatos_credito", "crdatos_disposiciones"], "crdatos"),
    **dict.fromkeys(
        ["crsaldo_cartera_actual", "fl_saldos_pagare", "fl_saldos_pago"], "saldos"
    ),
    **dict.fromkeys(
        """cat_buckets crcat_esquemas_cobro crestatus_disposiciones ifconf_bolsa_semanal ncconceptos
        ncfrecuencias_pago nctipo_cliente nctipos_bitacora prproductos puestos regiones""".split(),
        "catalogos",
    ),
}

# Column mappings for catalogs whose code or label is named differently in the source system.
_SOURCE_COLUMN_NAMES = {
    "cat_buckets": {"escala": "clave"},
    "crcat_esquemas_cobro": {"etiqueta": "descripcion"},
    "nctipo_cliente": {"tipo": "descripcion"},
}


@cache
def source_schema(table: str) -> StructType:
    if table in PHYSICAL_TABLES:
        return StructType(
            [f for f in source_schema(PHYSICAL_TABLES[table]) if f.name != "tabla"]
        )
    return StructType.fromDDL(COLUMNS[table])


def is_reviewed() -> Column:
    """Return whether a loan has passed both review stages; never null."""
    done_status = codes.REVIEW_DONE
    return F.col("validado").eqNullSafe(done_status) & F.col("revisado").eqNullSafe(
        done_status
    )


def is_live() -> Column:
    """Return whether a drawdown has a non-null status other than cancelled."""
    return F.col("estatus") != codes.DRAWDOWN_CANCELLED


class LoanBook:
    """Named accessors for the source tables. ``reader`` returns a table with its `source_schema`.

    Only a table's ``id`` is guaranteed to be non-null and unique. Any other column may be null,
    and any other key may be duplicated or orphaned. Each table's file listing is cached, so create
    a new instance for each run.
    """

    def __init__(self, reader: Callable[[str], DataFrame]):
        self.table = cache(reader)
        self._coded_entries = cache(self._read_coded_entries)

    @classmethod
    def from_parquet(
        cls, spark: SparkSession, data_dir: str, *, streaming: bool = False
    ) -> LoanBook:
        """Create a book from ``<data_dir>/<table>.parquet``, one path for each entry of `COLUMNS`.

        A table may be a single file or a directory, optionally partitioned by any of its columns.
        With ``streaming`` it must be a directory, and is read as a file stream.
        """

        def read_table(name: str) -> DataFrame:
            reader = (
                spark.readStream.options(**_MAX_FILE_AGE_OPTIONS)
                if streaming
                else spark.read
            )
            return reader.schema(COLUMNS[name]).parquet(f"{data_dir}/{name}.parquet")

        return cls.from_stacked(read_table)

    @classmethod
    def from_stacked(cls, reader: Callable[[str], DataFrame]) -> LoanBook:
        """Create a book from the physical tables in `COLUMNS`, some of which union several source tables."""

        @cache
        def read_aligned(name: str) -> DataFrame:
            if name in PHYSICAL_TABLES:
                return (
                    read_aligned(PHYSICAL_TABLES[name])
                    .filter(f"tabla = '{name}'")
                    .drop("tabla")
                )
            return align_to_schema(reader(name), source_schema(name))

        return cls(read_aligned)

    @classmethod
    def from_tables(cls, reader: Callable[[str], DataFrame]) -> LoanBook:
        """Create a book from separate tables named as in the source system, such as its replicas.

        ``LoanBook.from_tables(spark.table)`` reads from the session's catalog. Columns are cast to
        the book's types, and missing columns are filled with nulls.
        """

        def read_aligned(name: str) -> DataFrame:
            df = reader(name)
            for source_col, target_col in _SOURCE_COLUMN_NAMES.get(name, {}).items():
                if source_col in df.columns:
                    df = df.withColumn(target_col, F.col(source_col))
            return align_to_schema(df, source_schema(name))

        return cls(read_aligned)

    def replacing(self, **tables: DataFrame) -> LoanBook:
        """Return a copy of the book with the given tables overridden, for example by filtered subsets."""
        return LoanBook(
            lambda name: tables[name] if name in tables else self.table(name)
        )

    @property
    def applications(self) -> DataFrame:
        return self.table("sosolicitudes")

    @property
    def loans(self) -> DataFrame:
        return self.table("crcreditos")

    @property
    def loan_ids(self) -> DataFrame:
        """All loan ids, aliased to the foreign key name ``credito_id``."""
        return self.loans.select(F.col("id").alias("credito_id"))

    @property
    def drawdowns(self) -> DataFrame:
        return self.table("crdisposiciones")

    @property
    def instalments(self) -> DataFrame:
        return self.table("crcronograma")

    @property
    def charges(self) -> DataFrame:
        """Detail lines, one per instalment and concept. This is by far the largest table."""
        return self.table("crcronograma_det")

    @property
    def log(self) -> DataFrame:
        """The audit log. Its ``dato`` column usually identifies an account."""
        return self.table("ncbitacora")

    @property
    def employees(self) -> DataFrame:
        return self.table("empleado")

    @property
    def factors(self) -> DataFrame:
        """Advisers' daily containment factors."""
        return self.table("ifhistorico_ingresos_contencion")

    @property
    def portfolio_state(self) -> DataFrame:
        """Current rating and days overdue, per account and per open drawdown."""
        return self.table("crsaldo_cartera_actual")

    @property
    def account_state(self) -> DataFrame:
        """The account-level rows of the portfolio state."""
        return self.portfolio_state.filter(
            F.col("no_disposicion") == codes.WHOLE_ACCOUNT
        )

    @property
    def payment_snapshots(self) -> DataFrame:
        return self.table("fl_saldos_pago")

    @property
    def note_snapshots(self) -> DataFrame:
        """Open promissory notes by run date. A note is keyed by account and drawdown number."""
        return self.table("fl_saldos_pagare")

    def loan_attributes(self, *attribute_codes: str) -> DataFrame:
        """Return the given loan attributes, with the attribute code as ``clave``."""
        return self._attributes("crdatos_credito", attribute_codes)

    def drawdown_attributes(self, *attribute_codes: str) -> DataFrame:
        """Return the given drawdown attributes, with the attribute code as ``clave``."""
        return self._attributes("crdatos_disposiciones", attribute_codes)

    def log_entries(self, *type_codes: str) -> DataFrame:
        """Return the log entries of the given types, with the type's catalog code as ``clave``."""
        return self.having_code(
            self.log, "tipo_bitacora_id", "nctipos_bitacora", type_codes
        )

    def landed_lines(self, table: str) -> DataFrame:
        """Return the archived landing file lines for ``table``."""
        return self.table("landing_lines").filter(F.col("tabla") == table).drop("tabla")

    def labels(self, catalog: str, join_key: str, label_col: str) -> DataFrame:
        """Return a catalog as a lookup table on ``join_key``, with its description as ``label_col``."""
        lookup_df = self.table(catalog).selectExpr(
            f"id AS {join_key}", f"descripcion AS {label_col}"
        )
        return broadcast_if_small(lookup_df)

    def only_labels(self, catalog: str, join_key: str, label_col: str) -> DataFrame:
        """Return `labels` deduplicated by ``join_key``, flagging duplicate keys in ``ambiguous_label``."""
        grouped = self.table(catalog).groupBy(F.col("id").alias(join_key))
        is_ambiguous = (F.count("*") > 1).alias("ambiguous_label")
        return broadcast_if_small(
            grouped.agg(F.max("descripcion").alias(label_col), is_ambiguous)
        )

    def having_code(
        self, df: DataFrame, key: str, catalog: str, target_codes: Sequence[str]
    ) -> DataFrame:
        """Keep rows whose ``key`` maps to one of ``target_codes`` in ``catalog``, adding the code as ``clave``.

        For catalogs of typical size this is a filter on ids, which is pushed down to the scan.
        """
        entries = self._coded_entries(catalog)
        if len(entries) > MAX_COLLECTED_CODES:
            lookup_df = self.table(catalog).filter(F.col("clave").isin(*target_codes))
            return lookup_join(df, lookup_df.selectExpr(f"id AS {key}", "clave"), key)

        def has_code(*code_values: str) -> Column:
            return F.col(key).isin(
                [entry.id for entry in entries if entry.clave in code_values]
            )

        code_expr = F.coalesce(*(F.when(has_code(code), code) for code in target_codes))
        return df.filter(has_code(*target_codes)).withColumn("clave", code_expr)

    def _read_coded_entries(self, catalog: str) -> list[Row]:
        return self.table(catalog).select("id", "clave").take(MAX_COLLECTED_CODES + 1)

    def _attributes(self, table: str, attribute_codes: Sequence[str]) -> DataFrame:
        return self.having_code(
            self.table(table), "conceptos_id", "ncconceptos", attribute_codes
        )
