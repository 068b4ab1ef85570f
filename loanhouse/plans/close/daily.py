"""The daily close: archive, employee buckets, allowances and balance sheet, then control totals."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanhouse.functions.money import MONEY_TOTAL_TYPE, total
from loanhouse.plans.close.context import build_run_contexts
from loanhouse.plans.portfolio.sheet import SHEET, load_balance_sheet
from loanhouse.plans.settings import JobSettings
from loanhouse.plans.staff import key_data
from loanhouse.plans.staff.buckets import BucketRule, every_adviser_bucket
from loanhouse.sources.book import LoanBook
from loanhouse.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

STAGES = ("archive", "buckets", "allowance", "sheet", "totals")

CONTROL_TOTALS_TABLE = "control_cierre"
_CONTROL_TOTALS_SCHEMA = (
    f"fecha_ejecucion date, target string, target_rows bigint, total {MONEY_TOTAL_TYPE}"
)

# Maps each output table of the close to the column summed for its control total, if any.
_CONTROL_AMOUNT_COLUMNS = {
    key_data.ALLOWANCES: "bolsa_semanal",
    key_data.ALLOWANCE_HISTORY: "bolsa_semanal",
    key_data.EMPLOYEE_BUCKETS: None,
    key_data.EMPLOYEE_BUCKETS_MIRROR: None,
    SHEET: "capital_vencido",
}


@dataclass(frozen=True)
class DailyClose:
    """Runs the daily close. The ``finish_sheet`` callback receives each balance sheet once loaded."""

    book: LoanBook
    warehouse: Warehouse
    settings: JobSettings
    bucket_rule: BucketRule = every_adviser_bucket
    finish_sheet: Callable[[DataFrame], object] | None = None

    @property
    def control_totals(self) -> Table:
        """The table of row counts and totals per output table and run date. Its marks track progress."""
        table = self.settings.table(self.warehouse, CONTROL_TOTALS_TABLE)
        return table.create(StructType.fromDDL(_CONTROL_TOTALS_SCHEMA))

    def run(
        self, run_date: date, last_stage: str = STAGES[-1], *, resume: bool = True
    ) -> list[str]:
        """Run the `STAGES` in order, through ``last_stage``, and return those that ran.

        A failure aborts the run. With ``resume``, stages already completed for this date are skipped.
        Stages are idempotent, so one interrupted before its completion was recorded reruns safely.
        """
        control_table = self.control_totals
        checkpoint_key = f"finished {run_date}"
        last_completed = control_table.marks.get(checkpoint_key) if resume else None
        pending = STAGES[
            STAGES.index(last_completed) + 1 if last_completed else 0 : STAGES.index(
                last_stage
            )
            + 1
        ]

        context = build_run_contexts(self.book, run_date, run_date).first().asDict()
        staff_run = key_data.KeyDataRun(
            self.book, self.warehouse, self.settings, context, self.bucket_rule
        )
        sheet_table = self.settings.table(self.warehouse, SHEET)
        stage_handlers = {
            "archive": staff_run.archive,
            "buckets": staff_run.refresh_buckets,
            "allowance": staff_run.grant_allowances,
            "sheet": lambda: load_balance_sheet(
                self.book, sheet_table, run_date, self.finish_sheet
            ),
            "totals": lambda: self._record_totals(control_table, run_date),
        }
        for stage in pending:
            log.info("Close of %s: %s", run_date, stage)
            stage_handlers[stage]()
            control_table.mark({checkpoint_key: stage})
        return list(pending)

    def _record_totals(self, control_table: Table, run_date: date) -> None:
        totals_dfs = [control_table.read().filter(F.col("fecha_ejecucion") != run_date)]
        for name, amount_column in _CONTROL_AMOUNT_COLUMNS.items():
            table = self.settings.table(self.warehouse, name)
            if table.exists():
                total_amount = total(amount_column) if amount_column else F.lit(None)
                totals_dfs.append(
                    table.read().agg(
                        F.lit(run_date), F.lit(name), F.count("*"), total_amount
                    )
                )
        control_table.overwrite(reduce(DataFrame.union, totals_dfs))
