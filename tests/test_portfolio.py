"""Test the balance sheet and its components against hand-calculated cases."""

import json
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest

from loanhouse.plans.audits.integrity import find_status_mismatches
from loanhouse.plans.audits.sheet import (
    build_capital_bridge,
    find_balance_sheet_blockers,
    find_balance_sheet_exclusions,
)
from loanhouse.plans.portfolio import schedule, stored_balances
from loanhouse.plans.portfolio.expected_sql import PORTFOLIO_BALANCE_SHEET
from loanhouse.plans.portfolio.export import export_accounts
from loanhouse.sources.book import LoanBook
from loanhouse.sources.landing import write_json_shards
from tests.compare import run_sql, to_sorted_tuples

TODAY = date(2025, 1, 1)
YESTERDAY = TODAY - timedelta(1)


def line(instalment_id: int, concept_id: int, charged: int, paid: int | None) -> dict:
    amounts = {
        "monto": Decimal(charged),
        "monto_pag": None if paid is None else Decimal(paid),
    }
    return {"cronograma_id": instalment_id, "ncconceptos_id": concept_id, **amounts}


def entry(entry_id: int, log_type_id: int, note: str | None) -> dict:
    return {
        "id": entry_id,
        "tipo_bitacora_id": log_type_id,
        "dato": "007",
        "observaciones": note,
    }


@pytest.fixture
def tables() -> dict[str, list[dict]]:
    """Return source rows for one reviewed loan with unpaid capital of 60 due yesterday and 200 due today."""
    drawdown_key = {"credito_id": 1, "no_disposicion": 1}
    foreign_keys = {"solicitud_id": 1, "esquema_cobro_id": 3, "cuenta": "007"}
    return {
        "crcreditos": [
            {
                "id": 1,
                **foreign_keys,
                "validado": 3,
                "revisado": 3,
                "fecha_contrato": YESTERDAY,
            }
        ],
        "sosolicitudes": [{"id": 1, "producto_id": 1}],
        "crsaldo_cartera_actual": [
            {"cuenta": "007", "no_disposicion": -1, "dias_venc": -3}
        ],
        "crdisposiciones": [{"id": 1, **drawdown_key, "estatus": 1}],
        "crcronograma": [
            {"id": 1, **drawdown_key, "fecha_ven": YESTERDAY, "estatus": "PEND"},
            {"id": 2, **drawdown_key, "fecha_ven": TODAY, "estatus": "PEND"},
        ],
        "crcronograma_det": [
            line(1, 47, 100, 40),
            line(2, 47, 200, 0),
            line(1, 48, 9, None),
        ],
        "crcat_esquemas_cobro": [{"id": 3, "descripcion": "None"}],
        "prproductos": [{"id": 1, "descripcion": ""}],
        "ncconceptos": [{"id": 302, "clave": "CRE_FTE_FDO"}],
        "nctipos_bitacora": [
            {"id": 21, "clave": "CRE_FECHA_NUEVA"},
            {"id": 22, "clave": "CRE_FECHA_ANTERIOR"},
        ],
    }


@pytest.mark.parametrize(
    "states, expected",
    [
        ([1], (260, 200, 60, TODAY, 1)),
        ([1, 2], (520, 400, 120, TODAY, 1)),
        ([0, None], (0, 0, 0, None, 0)),
    ],
)
def test_each_active_duplicate_drawdown_adds_to_balances(
    make_book, tables, states, expected
):
    tables["crdisposiciones"] = [
        {**tables["crdisposiciones"][0], "estatus": status} for status in states
    ]
    book = make_book(**tables)
    balances_df = schedule.with_balances(book.loan_ids, book, TODAY)
    columns = [
        "saldo_capital",
        "capital_vigente",
        "capital_vencido",
        "venc",
        "amort_venc",
    ]
    assert to_sorted_tuples(balances_df.select(*columns, "saldo_interes")) == [
        (*expected, 0)
    ]


def test_capital_bridge_reconciles_ledger_to_balance_sheet(spark, awkward_dir):
    bridge_df = build_capital_bridge(LoanBook.from_parquet(spark, awkward_dir))
    totals_sql = f"""SELECT (SELECT sum(monto - monto_pag) FROM crcronograma_det WHERE ncconceptos_id = 47),
                      (SELECT sum(saldo_capital) FROM ({PORTFOLIO_BALANCE_SHEET}))"""
    totals_df = bridge_df.groupBy().sum("ledger_capital", "sheet_capital")
    assert to_sorted_tuples(totals_df) == to_sorted_tuples(
        run_sql(awkward_dir, totals_sql)
    )


def test_statuses_are_validated_against_outstanding_capital_and_interest(make_book):
    statuses = ["PAG", "PAG", "PEND", "PEND", "CAN", "CAN", "pag", None]
    book = make_book(
        crcronograma=[
            {"id": instalment_id, "estatus": status}
            for instalment_id, status in enumerate(statuses)
        ],
        crcronograma_det=[
            line(0, 48, 9, 4),
            line(1, 50, 9, 0),
            line(2, 47, 9, 0),
            line(4, 47, 7, 0),
        ],
    )
    assert to_sorted_tuples(
        find_status_mismatches(book).select("cronograma_id", "owed", "problem")
    ) == [
        (0, 5, "paid_but_owing"),
        (3, 0, "pending_but_settled"),
        (4, 7, "cancelled_but_owing"),
        (6, 0, "unknown_state"),
        (7, 0, "unknown_state"),
    ]


def test_refresh_recomputes_only_changed_loans_and_is_idempotent(
    make_book, tables, warehouse
):
    tables["crcreditos"].append({"id": 2})
    tables["crcronograma"][1]["fecha_creacion"] = datetime(2024, 12, 25, tzinfo=UTC)
    book = make_book(**tables)
    target = warehouse.table("t")
    last_week = date(2024, 12, 25)
    stored_balances.seed_capital_balances(book, target, last_week)
    assert to_sorted_tuples(target.read()) == [
        (1, 60, 0, last_week),
        (2, 0, 0, last_week),
    ]
    for _ in range(2):
        stored_balances.refresh_capital_balances(book, target, TODAY)
        assert to_sorted_tuples(target.read()) == [
            (1, 200, 60, TODAY),
            (2, 0, 0, last_week),
        ]


def test_backfill_overwrites_month_end_snapshots(make_book, tables, tmp_path):
    instalment = tables["crcronograma"][0]
    instalment.update(
        fecha_creacion=datetime(2024, 11, 30, 23, tzinfo=UTC),
        fecha_ven=date(2024, 12, 1),
    )

    def run_backfill() -> list[tuple]:
        book = make_book(**tables)
        path = str(tmp_path / "ends")
        return to_sorted_tuples(
            stored_balances.backfill_month_ends(
                book, path, date(2024, 10, 1), YESTERDAY
            )
        )

    november_row = (date(2024, 11, 30), 1, 1, 100, 0, 0)
    assert run_backfill() == [november_row, (YESTERDAY, 1, 1, 100, 100, 30)]
    instalment.update(estatus="PAG", fecha_pago=YESTERDAY)
    assert run_backfill() == [november_row]


def test_export_line_numbers_are_consecutive_in_filename_order(
    spark, awkward_dir, as_if_large, tmp_path
):
    book = LoanBook.from_parquet(spark, awkward_dir)
    for shard_bytes in (300, 700):
        row_count = export_accounts(book, str(tmp_path), shard_bytes).count()
    shards = sorted(tmp_path.glob("*.json"))
    records = [
        json.loads(line) for shard in shards for line in shard.read_bytes().splitlines()
    ]
    assert len(shards) > 8 and [record["line_no"] for record in records] == list(
        range(1, row_count + 1)
    )


def test_export_preserves_order_beyond_1000_shards_per_task(make_book, tmp_path):
    book = make_book(
        crcreditos=[{"id": n, "validado": 3, "revisado": 3} for n in range(1020)]
    )
    export_accounts(book, str(tmp_path / "export"), shard_bytes=1)
    shards = sorted((tmp_path / "export").glob("*.json"))
    assert [json.loads(shard.read_text())["line_no"] for shard in shards] == list(
        range(1, 1021)
    )


def test_failed_export_preserves_previous_export(make_book, tmp_path, monkeypatch):
    def fail_during_write(df, *args):
        write_json_shards(df.selectExpr("string(raise_error('disk full')) AS v"), *args)

    book = make_book(crcreditos=[{"id": 7, "validado": 3, "revisado": 3}])
    path = str(tmp_path / "export")
    previous_df = export_accounts(book, path)
    monkeypatch.setattr(
        "loanhouse.plans.portfolio.export.write_json_shards", fail_during_write
    )
    with pytest.raises(Exception, match="disk full"):
        export_accounts(book, path)
    assert to_sorted_tuples(previous_df.select("line_no", "credito_id")) == [(1, 7)]


def test_export_rejects_directory_with_unrelated_files(make_book, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        export_accounts(make_book(), str(tmp_path))
