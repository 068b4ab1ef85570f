"""End-to-end CLI tests, from a settings file to warehouse tables."""

import json
import os
import re

import pyarrow.parquet
import pytest

from loanhouse.cli import main, discover_queries
from loanhouse.plans.portfolio.expected_sql import (
    FINAL_BALANCE_SHEET,
    LOAN_PAYMENT_SUMMARY,
    subtable_sql,
)
from loanhouse.sources.book import COLUMNS, PHYSICAL_TABLES, LoanBook
from loanhouse.streaming.expected_sql import STREAM_CONTACT_SESSIONS
from loanhouse.streaming.jobs import STREAMS, build_stream_job
from tests.compare import assert_matches_sql, run_sql

# Projections that restore the source system's column names for these lookup tables.
SELECT_LIST_BY_TABLE = {
    "crcat_esquemas_cobro": "id, descripcion AS etiqueta",
    "nctipo_cliente": "id::INT AS id, descripcion AS tipo",
    "ncfrecuencias_pago": "clave, descripcion",
    "cat_buckets": "* RENAME (clave AS escala)",
}


@pytest.fixture
def command(spark, tmp_path, warehouse):
    def run(settings: dict, *args: str, day: str | None = "2025-01-01") -> int:
        default_settings = {
            "warehouse": warehouse.root,
            "database": "site",
            "landing": str(tmp_path / "landing"),
        }
        settings_path = tmp_path / "settings.json"
        settings_path.write_text(json.dumps(default_settings | settings))
        return main(
            [*args, "--settings", str(settings_path), *(["--date", day] if day else [])]
        )

    return run


def test_daily_close_runs_on_replicas_of_separate_source_tables(
    command, data_root, tmp_path, warehouse
):
    data_dir = str(data_root / "sf0.001")
    sources = {name: name for name in COLUMNS.keys() - PHYSICAL_TABLES.values()}
    sources |= {
        name: subtable_sql(physical_table, name)
        for name, physical_table in PHYSICAL_TABLES.items()
    }
    for name, source_sql in sources.items():
        table = run_sql(
            data_dir, f"SELECT {SELECT_LIST_BY_TABLE.get(name, '*')} FROM {source_sql}"
        )
        pyarrow.parquet.write_table(table, tmp_path / f"{name}.parquet")
    connection_config = {
        "folder": str(tmp_path),
        "esquemas": {"loans": dict.fromkeys(sources, {})},
    }

    assert command({"connections": {"core": connection_config}}, "replicate") == 0
    assert command({"connections": {"core": connection_config}}, "daily-close") == 0
    assert_matches_sql(
        warehouse.spark.table("site.plancha_saldos_final"),
        data_dir,
        FINAL_BALANCE_SHEET,
    )


def test_stream_ingests_archived_landing_files(command, data_root, tmp_path, warehouse):
    data_dir = str(data_root / "sf0.001")
    query = "SELECT * FROM crcronograma WHERE year(fecha_ven) = year(DATE '{run_date}')"
    tables = {
        "crcronograma": {"modo": "truncar_query", "query": query},
        "crdatos": {"subir": False},
    }
    connection_config = {"folder": data_dir, "esquemas": {"loans": tables}}
    settings = {
        "book": str(tmp_path / "book"),
        "connections": {"core": connection_config},
        "replication": {"retries": 0},
    }
    for day in ("2024-12-31", "2025-01-01"):
        assert (
            command(settings, "replicate", day=day)
            == command(settings, "archive", day=day)
            == 0
        )
        assert command(settings, "stream", "instalments", day=None) == 0
    replica = (
        warehouse.table("crcronograma")
        .read()
        .drop("fecha_ejecucion", "fragmento", "no_linea")
    )
    assert_matches_sql(
        replica, data_dir, "FROM crcronograma WHERE year(fecha_ven) IN (2024, 2025)"
    )


def test_every_stream_job_builds_from_loan_book(spark, tmp_path, warehouse):
    for table in COLUMNS:
        (tmp_path / f"{table}.parquet").mkdir()
    books = [
        LoanBook.from_parquet(spark, str(tmp_path), streaming=streaming)
        for streaming in (True, False)
    ]
    assert all(
        build_stream_job(name, *books, warehouse.table).result.exists()
        for name in STREAMS
    )


def test_stream_ingests_files_regardless_of_age(
    command, data_root, tmp_path, warehouse
):
    data_dir = str(data_root / "sf0.001")
    source_dir = tmp_path / "ncbitacora.parquet"
    source_dir.mkdir()
    contact_log = run_sql(data_dir, "FROM ncbitacora")
    for mtime, rows in (
        (1_700_000_000, contact_log[::2]),
        (1_000_000_000, contact_log[1::2]),
    ):
        path = source_dir / f"{mtime}.parquet"
        pyarrow.parquet.write_table(rows, path)
        os.utime(path, (mtime, mtime))
        assert command({"book": str(tmp_path)}, "stream", "sessions", day=None) == 0
    assert_matches_sql(
        warehouse.table("sesiones").read(), data_dir, STREAM_CONTACT_SESSIONS
    )


def test_lists_queries_and_writes_query_output(spark, data_root, tmp_path, capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(discover_queries())
    data_dir = str(data_root / "sf0.001")
    output = str(tmp_path / "out")
    assert main(["query", "loan_payment_summary", data_dir, "--output", output]) == 0
    assert_matches_sql(spark.read.parquet(output), data_dir, LOAN_PAYMENT_SUMMARY)
