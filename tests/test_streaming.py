"""Streaming tests with late-arriving rows, where each micro-batch is interrupted and replayed."""

from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from loanhouse.sources.book import source_schema
from loanhouse.sources.files import Location
from loanhouse.streaming import alerts, audit_log, landing, notes
from loanhouse.streaming.backlog import Backlog
from loanhouse.streaming.increments import run_available_now
from tests.compare import to_sorted_tuples

NOON = datetime(2024, 12, 1, 12, tzinfo=UTC)


@pytest.fixture
def run_with_stops(tmp_path, monkeypatch):
    """Return a runner that processes backlogs, failing and restarting the job after each table commit."""
    original_publish = Location.publish

    def publish_and_fail(*args):
        original_publish(*args)
        raise RuntimeError("stopped by the test")

    def run(writer, *backlogs: Backlog) -> None:
        monkeypatch.setattr(Location, "publish", publish_and_fail)
        for batch in sorted(set().union(*(backlog.pieces for backlog in backlogs))):
            for backlog in backlogs:
                backlog.deliver(batch)
            for _ in range(3):
                try:
                    run_available_now(writer, str(tmp_path / "progress"))
                    break
                except StreamingQueryException as error:
                    assert "stopped by the test" in str(error)
            else:
                pytest.fail("the job keeps changing tables for the same increment")

    return run


def minutes_after_noon(minutes: float) -> datetime:
    return NOON + timedelta(minutes=minutes)


def batch_by_id_range(df) -> Backlog:
    """Build a backlog that delivers ids 0 to 9 first, then 10 to 19, and so on."""
    return Backlog(df, F.floor(F.col("id") / 10))


def entry(
    entry_id: int, type_id: int, created_at: datetime | None, note: str | None = None
) -> dict:
    return dict(
        id=entry_id,
        tipo_bitacora_id=type_id,
        dato="007",
        observaciones=note,
        fecha_creacion=created_at,
    )


def landed(frame, *lines: tuple[int, int, str]) -> Backlog:
    """Build a backlog from (batch, day of December, text) tuples. Malformed lines are synthetic."""
    rows = [
        (date(2024, 12, day), batch, n, text)
        for n, (batch, day, text) in enumerate(lines)
    ]
    schema = "fecha_ejecucion date, fragmento bigint, no_linea bigint, linea string"
    return Backlog(frame(schema, *rows), F.col("fragmento"))


def test_late_file_does_not_overwrite_newer_data(frame, warehouse, run_with_stops):
    backlog = landed(
        frame,
        (0, 5, '{"id": 1, "estatus": "PAG"}'),
        (0, 5, '{"id": 2, "estatus": "PAG"}'),
        (0, 5, '{"id": 3, "esta'),
        (1, 4, '{"id": 1, "estatus": "PEND"}'),
        (1, 6, '{"id": 2}'),
        (1, 6, "{}"),
    )
    replica = warehouse.table("replica")
    quarantine = warehouse.table("quarantine")
    job = landing.maintain_replica(
        backlog.stream, source_schema("crcronograma"), "id", replica, quarantine
    )
    run_with_stops(job, backlog)
    assert to_sorted_tuples(replica.read().select("id", "estatus")) == [
        (1, "PAG"),
        (2, None),
    ]
    quarantined_rows = to_sorted_tuples(quarantine.read().select("problem", "linea"))
    assert quarantined_rows == [
        ("does not fit", '{"id": 3, "esta'),
        ("has no key", "{}"),
    ]


def test_each_status_change_is_emitted_once(frame, warehouse, run_with_stops):
    statuses = [
        (0, 1, '"PEND"'),
        (0, 2, '"REV"'),
        (0, 2, '"PEND"'),
        (1, 9, '"PAG"'),
        (1, 10, "null"),
    ]
    backlog = landed(
        frame,
        *((batch, day, f'{{"id": 1, "estatus": {s}}}') for batch, day, s in statuses),
    )
    feed = warehouse.table("feed")
    run_with_stops(
        landing.emit_status_changes(backlog.stream, warehouse.table("seen"), feed),
        backlog,
    )
    day_exprs = ["day(previous_date)", "day(fecha_ejecucion)"]
    changes_df = feed.read().selectExpr(*day_exprs, "old_estatus", "new_estatus")
    assert to_sorted_tuples(changes_df) == [(2, 9, "PEND", "PAG"), (9, 10, "PAG", None)]


def test_redelivered_batch_emits_no_duplicate_changes(frame, warehouse, run_with_stops):
    statuses = [(0, 1, "PEND"), (0, 2, "PAG"), (1, 1, "PEND"), (1, 2, "PAG")]
    backlog = landed(
        frame,
        *((batch, day, f'{{"id": 1, "estatus": "{s}"}}') for batch, day, s in statuses),
    )
    feed = warehouse.table("feed")
    run_with_stops(
        landing.emit_status_changes(backlog.stream, warehouse.table("seen"), feed),
        backlog,
    )
    assert to_sorted_tuples(feed.read().select("old_estatus", "new_estatus")) == [
        ("PEND", "PAG")
    ]


def test_micro_batch_rewrites_only_affected_key_range(spark, warehouse, tmp_path):
    record_expr = "named_struct('id', id % 150000, 'estatus', md5(string(id)))"
    metadata_exprs = (
        "DATE '2024-12-01' AS fecha_ejecucion",
        "id div 150000 AS fragmento",
        "id AS no_linea",
    )
    backlog = Backlog(
        spark.range(150_001).selectExpr(
            *metadata_exprs, f"to_json({record_expr}) AS linea"
        ),
        F.col("fragmento"),
    )
    replica, files = warehouse.table("replica"), []
    job = landing.maintain_replica(
        backlog.stream,
        source_schema("crcronograma"),
        "id",
        replica,
        warehouse.table("q"),
    )
    for batch in (0, 1):
        backlog.deliver(batch)
        run_available_now(job, str(tmp_path / "progress"))
        files.append(set(replica.read().inputFiles()))
    assert (
        len(files[0]) >= 4
        and len(files[0] - files[1]) == 1
        and replica.read().count() == 150_000
    )


def test_limit_increases_are_deduplicated_across_micro_batches(
    make_book, warehouse, run_with_stops
):
    events = [(NOON, "5"), (None, None), (NOON, "x")]
    rows = [
        entry(start_id + n, 16, *event)
        for start_id in (0, 5, 10)
        for n, event in enumerate(events)
    ]
    log = batch_by_id_range(
        make_book(ncbitacora=[*rows, entry(19, 16, NOON, "5.0")]).log
    )
    totals = warehouse.table("totals")
    run_with_stops(
        audit_log.aggregate_limit_increases(
            log.stream, warehouse.table("seen"), totals
        ),
        log,
    )
    assert to_sorted_tuples(totals.read()) == [("007", 4, NOON.date(), 5.0, 1)]


def test_row_arriving_a_year_late_is_counted_in_seven_windows(
    make_book, warehouse, run_with_stops
):
    book = make_book(
        ncbitacora=[
            entry(0, 3, NOON),
            entry(10, 3, NOON - timedelta(365)),
            entry(11, 3, NOON),
        ]
    )
    log = batch_by_id_range(book.log)
    activity = warehouse.table("activity")
    run_with_stops(audit_log.count_activity(log.stream, book, activity), log)
    assert (
        to_sorted_tuples(activity.read().select("tipo", "entries"))
        == [("UNKNOWN", 1)] * 7 + [("UNKNOWN", 2)] * 7
    )


def test_late_contact_merges_two_sessions(make_book, warehouse, run_with_stops):
    rows = [
        entry(0, 3, minutes_after_noon(0)),
        entry(1, 4, minutes_after_noon(58)),
        entry(2, 3, minutes_after_noon(88)),
    ]
    log = batch_by_id_range(
        make_book(ncbitacora=[*rows, entry(10, 5, minutes_after_noon(29))]).log
    )
    sessions = warehouse.table("sessions")
    run_with_stops(audit_log.track_contact_sessions(log.stream, sessions), log)
    assert to_sorted_tuples(sessions.read()) == [
        ("007", minutes_after_noon(0), minutes_after_noon(58), 3, 1),
        ("007", minutes_after_noon(88), minutes_after_noon(88), 1, 0),
    ]


def test_current_notes_keep_latest_snapshot_and_history_keeps_all(
    spark, frame, warehouse, tmp_path, run_with_stops
):
    day_by_id = {0: 2, 10: 3, 11: 2, 20: 3, 21: 1, 30: 1}
    rows = [(note_id, date(2024, 12, day)) for note_id, day in day_by_id.items()]
    snapshots = batch_by_id_range(
        frame("id int, fecha_ejecucion date", *rows, (1, None))
    )
    current_table = warehouse.table("current")
    history_path = str(tmp_path / "history")
    run_with_stops(
        notes.maintain_current_notes(snapshots.stream, history_path, current_table),
        snapshots,
    )
    assert to_sorted_tuples(current_table.read().select("id")) == [(10,), (20,)]
    assert to_sorted_tuples(spark.read.parquet(history_path).drop("increment")) == rows


def test_alert_window_bounds_are_inclusive_regardless_of_arrival_order(
    make_book, warehouse, run_with_stops
):
    day = timedelta(1)
    microsecond = timedelta(microseconds=1)
    event_times = {
        0: NOON - day,
        1: NOON - day - microsecond,
        20: NOON,
        21: NOON + microsecond,
    }
    drawdown_fields = {"credito_id": 1, "fecha_creacion": NOON}
    book = make_book(
        crcreditos=[{"id": 1, "cuenta": "007"}],
        crdisposiciones=[
            {"id": 10, "estatus": 1, **drawdown_fields},
            {"id": 11, "estatus": 0, **drawdown_fields},
        ],
        ncbitacora=[
            entry(entry_id, 16, created_at)
            for entry_id, created_at in event_times.items()
        ],
    )
    drawdowns = batch_by_id_range(book.drawdowns)
    log = batch_by_id_range(book.log)
    alerts_table = warehouse.table("alerts")
    job = alerts.alert_on_drawdowns(
        drawdowns.stream, log.stream, book, warehouse.table("events"), alerts_table
    )
    run_with_stops(job, drawdowns, log)
    assert to_sorted_tuples(alerts_table.read()) == [(10, "007", None, NOON, 2, NOON)]
