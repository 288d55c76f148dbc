"""End-to-end pipeline from CSV to the validated target, split into resumable stages.

Each stage writes one table, labelled with the run timestamp. That write is also the stage's completion marker,
so data and run state stay consistent. A resumed run skips the stages whose table already has the run's label
and reads exactly those versions, never a partial or newer one.
"""

import logging
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from ledgerflow.analytics.balances import account_totals, build_staging_rows_from_gold
from ledgerflow.layouts import ACCOUNTS, BY_CUSTOMER, CUSTOMERS, TARGET_NAME
from ledgerflow.operators.profiling import build_quality_report
from ledgerflow.plans.curation import (
    PERMISSIVE_OPTIONS,
    LoadOptions,
    delivery_path,
    load_table,
)
from ledgerflow.plans.gold import ACCOUNT_TOTALS
from ledgerflow.plans.merging import merge_into
from ledgerflow.session import run_concurrently
from ledgerflow.sources.namespace import Namespace
from ledgerflow.sources.staging import StagingArea, format_run_id
from ledgerflow.sources.tables import Table
from ledgerflow.specs import TableSpec

log = logging.getLogger(__name__)

# Stages in execution order. Stages in the same tuple are independent and run concurrently.
STEPS = (
    ("curated_accounts", "curated_customers"),
    ("quality", "gold"),
    ("staging",),
    ("target",),
)
STAGES = tuple(stage for step in STEPS for stage in step)


class NightlyRun:
    """A nightly pipeline run, identified by the timestamp ``at``. Pass the same timestamp to resume a run."""

    def __init__(
        self,
        raw_root: str,
        curated: Namespace,
        gold: Namespace,
        warehouse: Namespace,
        at: datetime,
        target_name: str = TARGET_NAME,
        options: LoadOptions = PERMISSIVE_OPTIONS,
    ):
        self.spark = warehouse.spark
        self.label = format_run_id(at)
        self._raw_root, self._options = raw_root, options
        self._stages: dict[str, tuple[Table, Callable[[Table], object]]] = {
            "curated_accounts": (
                curated.table(ACCOUNTS.name),
                partial(self._curate, ACCOUNTS),
            ),
            "curated_customers": (
                curated.table(CUSTOMERS.name),
                partial(self._curate, CUSTOMERS),
            ),
            "quality": (
                curated.table(f"{ACCOUNTS.name}_quality"),
                self._report_quality,
            ),
            "gold": (gold.table(ACCOUNT_TOTALS), self._build_gold),
            "staging": (
                warehouse.table(StagingArea(warehouse, target_name).name_at(at)),
                self._stage,
            ),
            "target": (warehouse.table(target_name), self._merge_and_validate),
        }

    def finished(self) -> list[str]:
        """Return the names of this run's completed stages."""
        return [
            stage for stage, (table, _) in self._stages.items() if table.has(self.label)
        ]

    def run(self, until: str = STAGES[-1]) -> list[str]:
        """Run the pending stages up to and including ``until``, and return their names."""
        finished = self.finished()
        pending = [
            stage
            for stage in STAGES[: STAGES.index(until) + 1]
            if stage not in finished
        ]
        for step in STEPS:
            run_concurrently(
                self.spark,
                [partial(self._run_stage, stage) for stage in step if stage in pending],
            )
        return pending

    def output(self, stage: str) -> DataFrame:
        """Read the output of a completed stage of this run."""
        table, _ = self._stages[stage]
        return table.read(self.label)

    def _run_stage(self, stage: str) -> None:
        table, write = self._stages[stage]
        write(table)
        log.info("Run %s finished %s", self.label, stage)

    def _curate(self, spec: TableSpec, table: Table) -> None:
        load_table(
            spec, delivery_path(self._raw_root, spec), table, self._options, self.label
        )

    def _report_quality(self, table: Table) -> None:
        table.replace(
            build_quality_report(self.output("curated_accounts"), ACCOUNTS.key),
            self.label,
        )

    def _build_gold(self, table: Table) -> None:
        table.replace(
            account_totals(
                self.output("curated_accounts"), self.output("curated_customers")
            ),
            self.label,
        )

    def _stage(self, table: Table) -> None:
        table.replace(build_staging_rows_from_gold(self.output("gold")), self.label)

    def _merge_and_validate(self, table: Table) -> None:
        merge_into(
            table, self.output("staging"), BY_CUSTOMER, self.label, validate=True
        )
