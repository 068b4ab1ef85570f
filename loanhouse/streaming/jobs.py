"""Registry of streaming jobs with their source and target tables."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql.streaming import DataStreamWriter

from loanhouse.sources.book import LoanBook, source_schema
from loanhouse.sources.warehouse import Table
from loanhouse.streaming import alerts, audit_log, landing, notes

# Maps each job name to its target table.
STREAMS = {
    "instalments": "crcronograma",
    "status-changes": "cambios_estatus",
    "limit-increases": "aumentos",
    "activity": "actividad",
    "sessions": "sesiones",
    "notes": "pagares_actual",
    "alerts": "alertas",
}


class StreamJob(NamedTuple):
    writer: DataStreamWriter
    result: Table


def build_stream_job(
    job_name: str,
    streaming_book: LoanBook,
    static_book: LoanBook,
    get_table: Callable[[str], Table],
) -> StreamJob:
    """Build the named job from `STREAMS` without starting it.

    The job reads streams from ``streaming_book``, looks up loans and reference data in
    ``static_book``, and resolves the tables it writes with ``get_table``.
    """
    target_table = get_table(STREAMS[job_name])
    match job_name:
        case "instalments":
            lines_df = streaming_book.landed_lines("crcronograma")
            schema = source_schema("crcronograma")
            writer = landing.maintain_replica(
                lines_df, schema, "id", target_table, get_table("cuarentena")
            )
        case "status-changes":
            lines_df = streaming_book.landed_lines("crcronograma")
            writer = landing.emit_status_changes(
                lines_df, get_table("ultimo_estatus"), target_table
            )
        case "limit-increases":
            writer = audit_log.aggregate_limit_increases(
                streaming_book.log, get_table("aumentos_vistos"), target_table
            )
        case "activity":
            writer = audit_log.count_activity(
                streaming_book.log, static_book, target_table
            )
        case "sessions":
            writer = audit_log.track_contact_sessions(streaming_book.log, target_table)
        case "notes":
            history_path = f"{target_table.location.url}_historico"
            writer = notes.maintain_current_notes(
                streaming_book.note_snapshots, history_path, target_table
            )
        case "alerts":
            events_table = get_table("eventos")
            writer = alerts.alert_on_drawdowns(
                streaming_book.drawdowns,
                streaming_book.log,
                static_book,
                events_table,
                target_table,
            )
    return StreamJob(writer, target_table)
