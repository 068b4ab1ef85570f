"""Command-line interface with one subcommand per scheduled job. See ``python -m loanhouse --help``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import os
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial
from pathlib import Path
from string import Template
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from loanhouse.plans.close.daily import STAGES, DailyClose
from loanhouse.plans.close.nightly import OUTPUTS, NightlyRun, replicated_book
from loanhouse.plans.portfolio import sheet
from loanhouse.plans.replication.batches import get_batch_statuses, replay_batches
from loanhouse.plans.replication.extracts import load_sql_file
from loanhouse.plans.replication.replicator import Replicator
from loanhouse.plans.replication.settings import TableSpec, only_spec, table_specs
from loanhouse.plans.settings import JobSettings
from loanhouse.plans.snapshots.freeze import freeze
from loanhouse.plans.staff.key_data import KeyDataRun
from loanhouse.session import build_session
from loanhouse.sources.book import LoanBook, source_schema
from loanhouse.sources.landing import SHARD_BYTES, LandingZone
from loanhouse.sources.systems import JdbcSource, ParquetSource, SourceSystem
from loanhouse.sources.warehouse import Warehouse
from loanhouse.streaming.increments import run_available_now
from loanhouse.streaming.jobs import STREAMS, build_stream_job

QUERY_PACKAGES = (
    "loanhouse.plans.replication",
    "loanhouse.plans.portfolio",
    "loanhouse.plans.staff",
    "loanhouse.plans.close",
    "loanhouse.plans.snapshots",
    "loanhouse.plans.audits",
    "loanhouse.plans.reports",
    "loanhouse.plans.models",
    "loanhouse.streaming",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = (
        importlib.import_module(f"{package}.queries") for package in QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


@dataclass
class Deployment:
    """What a settings file describes; ``examples/settings.json`` shows every key."""

    spark: SparkSession
    settings: Mapping[str, Any]

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(
            self.spark,
            self.settings["warehouse"],
            self.settings.get("database", "default"),
        )

    @cached_property
    def jobs(self) -> JobSettings:
        return JobSettings(**self.settings.get("jobs", {}))

    @cached_property
    def specs(self) -> list[TableSpec]:
        return table_specs(self.settings["connections"])

    @cached_property
    def replicator(self) -> Replicator:
        sources = {name: self.source(name) for name in self.settings["connections"]}
        options = dict(self.settings.get("replication", {}))
        landing = LandingZone(
            self.spark,
            self.settings["landing"],
            options.pop("shard_bytes", SHARD_BYTES),
        )
        return Replicator(sources, landing, self.warehouse, **options)

    @cached_property
    def book(self) -> LoanBook:
        """The loan book, read from the ``book`` Parquet folder if set, otherwise from the replicas."""
        if "book" in self.settings:
            return LoanBook.from_parquet(self.spark, self.settings["book"])
        return replicated_book(self.warehouse, self.specs)

    def spec(self, table: str) -> TableSpec:
        return only_spec(self.specs, table)

    def source(self, connection: str) -> SourceSystem:
        """Build a Parquet or JDBC source. ``${NAME}`` in JDBC properties expands from the environment."""
        config = self.settings["connections"][connection]
        if "folder" in config:
            return ParquetSource(self.spark, config["folder"])
        raw_properties = config.get("properties", {})
        properties = {
            name: Template(value).substitute(os.environ)
            for name, value in raw_properties.items()
        }
        num_connections = config.get("parallel_reads", JdbcSource.connections)
        return JdbcSource(self.spark, config["url"], properties, num_connections)

    def sheet_publisher(self, as_of: date) -> Callable[[DataFrame], None]:
        def publish(loaded_df: DataFrame) -> None:
            final_df = sheet.final_sheet(loaded_df, self.book, as_of)
            self.jobs.table(self.warehouse, sheet.FINAL_SHEET).create(
                final_df.schema
            ).overwrite(final_df)

        return publish


def _replicate(site: Deployment, options: argparse.Namespace) -> int:
    """Replicate the configured tables. Exits with 1 if any of them failed."""
    specs = [site.spec(table) for table in options.tables] or site.specs
    outcomes = site.replicator.replicate_all(
        specs, options.date, resume=not options.again
    )
    for outcome in outcomes:
        print(json.dumps(outcome._asdict()))
    return int(any(outcome.status == "failed" for outcome in outcomes))


def _replay(site: Deployment, options: argparse.Namespace) -> None:
    """Merge a table's landed batches up to the date into another table, skipping bad ones."""
    spec = site.spec(options.table)
    target = site.jobs.table(site.warehouse, options.target)
    replica = site.replicator.target(spec)
    schema = replica.schema if replica.exists() else source_schema(spec.table)
    replay_batches(
        site.replicator.landed(spec), schema, target, spec.key or "id", options.date
    )
    for batch_date, status in get_batch_statuses(target).items():
        print(batch_date, status)


def _archive(site: Deployment, options: argparse.Namespace) -> None:
    """Archive the date's landed lines to the loan book for the landing audits and streams."""
    for spec in map(
        site.spec, options.tables or [spec.table for spec in site.specs if spec.enabled]
    ):
        if options.date in site.replicator.landed(spec).run_dates():
            site.replicator.archive(spec, [options.date], site.settings["book"])
            print(spec.table, "archived")


def _stream(site: Deployment, options: argparse.Namespace) -> None:
    """Update a stream's tables from the files currently available in the loan book, then stop."""
    streaming_book = LoanBook.from_parquet(
        site.spark, site.settings["book"], streaming=True
    )
    job = build_stream_job(
        options.name,
        streaming_book,
        site.book,
        partial(site.jobs.table, site.warehouse),
    )
    run_available_now(
        job.writer, f"{site.warehouse.root}/stream-progress/{options.name}"
    )


def _load_sql(site: Deployment, options: argparse.Namespace) -> None:
    """Overwrite a table with the result of a date-parameterized SQL file, unless the result is empty."""
    target = site.jobs.table(site.warehouse, options.target)
    load_sql_file(
        site.source(options.connection),
        options.sql_file,
        target,
        options.date,
        options.formats,
    )


def _daily_close(site: Deployment, options: argparse.Namespace) -> None:
    """Run the key-data and balance sheet jobs, resuming where an interrupted close left off."""
    publish = site.sheet_publisher(options.date)
    close = DailyClose(site.book, site.warehouse, site.jobs, finish_sheet=publish)
    close.run(options.date, options.until, resume=not options.again)


def _nightly(site: Deployment, options: argparse.Namespace) -> None:
    """Replicate all tables, then build the allowance, balance sheet and reports from the replicas."""
    nightly_run = NightlyRun(site.replicator, site.specs, site.jobs)
    nightly_run.run(options.date, options.since or options.date.replace(day=1))
    nightly_run.control_totals().show(len(site.specs) + len(OUTPUTS), truncate=False)


def _compact(site: Deployment, options: argparse.Namespace) -> None:
    """Compact a table that incremental writes have fragmented into many small folders."""
    site.jobs.table(site.warehouse, options.target).compact()


def _retired(site: Deployment, options: argparse.Namespace) -> None:
    """List warehouse folders no longer referenced by any table, for a retention policy to remove."""
    for table in site.warehouse.tables():
        for folder in table.retired_folders():
            print(folder)


def _key_data(site: Deployment, options: argparse.Namespace) -> None:
    """Archive on day 1, then refresh employee buckets and grant allowances according to the flags."""
    KeyDataRun(
        site.book, site.warehouse, site.jobs, {"fecha_ejecucion": options.date}
    ).run()


def _balance_sheet(site: Deployment, options: argparse.Namespace) -> None:
    """Load the balance sheet and publish its final form."""
    target = site.jobs.table(site.warehouse, sheet.SHEET)
    sheet.load_balance_sheet(
        site.book, target, options.date, site.sheet_publisher(options.date)
    )


def _freeze(site: Deployment, options: argparse.Namespace) -> None:
    """Republish the date's snapshots in contingency mode; otherwise rebuild the work tables."""
    freeze(site.book, site.warehouse, site.jobs, {"fecha_ejecucion": options.date})


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="loanhouse")
    commands = parser.add_subparsers(required=True, dest="command")

    def add_job(
        name: str, handler: Callable, *, requires_date: bool = True
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.add_argument(
            "--settings", type=Path, required=True, help="JSON settings file"
        )
        if requires_date:
            command.add_argument(
                "--date", type=date.fromisoformat, required=True, help="YYYY-MM-DD"
            )
        command.set_defaults(run=handler)
        return command

    again_kwargs = {
        "action": "store_true",
        "help": "also redo what is done for this or a later date",
    }
    command = add_job("replicate", _replicate)
    command.add_argument("tables", nargs="*", help="by default, all configured tables")
    command.add_argument("--again", **again_kwargs)
    command = add_job("replay", _replay)
    command.add_argument("table")
    command.add_argument("target", help="[dataset.]table")
    command = add_job("archive", _archive)
    command.add_argument("tables", nargs="*", help="by default, all configured tables")
    command = add_job("stream", _stream, requires_date=False)
    command.add_argument("name", choices=STREAMS)
    command = add_job("load-sql", _load_sql)
    command.add_argument(
        "--time-format",
        dest="formats",
        action="append",
        default=[],
        help="besides ISO, such as dd/MM/yyyy",
    )
    command.add_argument("connection")
    command.add_argument("sql_file", type=Path)
    command.add_argument("target", help="[dataset.]table")
    command = add_job("daily-close", _daily_close)
    command.add_argument(
        "--until", choices=STAGES, default=STAGES[-1], help="the last stage to run"
    )
    command.add_argument("--again", **again_kwargs)
    command = add_job("nightly", _nightly)
    command.add_argument(
        "--since",
        type=date.fromisoformat,
        help="start of the daily report; default: day 1",
    )
    add_job("compact", _compact, requires_date=False).add_argument(
        "target", help="[dataset.]table"
    )
    add_job("retired", _retired, requires_date=False)
    add_job("key-data", _key_data)
    add_job("balance-sheet", _balance_sheet)
    add_job("freeze", _freeze)

    commands.add_parser("list", help="List the ready-made queries.")
    command = commands.add_parser(
        "query", help="Run a ready-made query over a Parquet book."
    )
    command.add_argument("name", choices=discover_queries(), metavar="name")
    command.add_argument("book", help="folder of source tables")
    command.add_argument(
        "--date", type=date.fromisoformat, help="report as of this date, YYYY-MM-DD"
    )
    command.add_argument(
        "--output", help="new Parquet folder; without one, print the first rows"
    )
    return parser


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    query = discover_queries()[options.name]
    if options.date and "as_of" not in inspect.signature(query).parameters:
        raise SystemExit(f"{options.name} takes no date")
    result_df = query(
        spark, options.book, **({"as_of": options.date} if options.date else {})
    )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)


def main(argv: Sequence[str] | None = None) -> int:
    options = _parser().parse_args(argv)
    if options.command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("loanhouse").setLevel(logging.INFO)
    is_query = options.command == "query"
    settings = (
        {} if is_query else json.loads(options.settings.read_text(encoding="utf-8"))
    )
    spark = SparkSession.getActiveSession() or build_session(
        settings=settings.get("spark")
    )
    if is_query:
        _query(spark, options)
        return 0
    site = Deployment(spark, settings)
    site.warehouse.register()
    return options.run(site, options) or 0
