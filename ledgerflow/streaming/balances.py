"""Incremental balance updates from staging tables and account changes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType

from ledgerflow.layouts import ACCOUNTS, BY_CUSTOMER, DATE, NUMBER, TEXT, fields
from ledgerflow.operators.dedupe import deduplicate_by_key
from ledgerflow.operators.joins import semi_join, anti_join
from ledgerflow.operators.rows import require
from ledgerflow.plans.merging import merge_batches
from ledgerflow.sources.journals import ChangeLog
from ledgerflow.sources.namespace import Namespace
from ledgerflow.sources.scratch import materialize
from ledgerflow.sources.staging import BATCH_COLUMN, StagingArea
from ledgerflow.streaming.sinks import for_each_batch

_ACCOUNT_KEY = ["account_id"]
_ACCOUNT_STATE_SCHEMA = fields(
    account_id=TEXT, customer_id=TEXT, balance=NUMBER, batch_date=DATE
)
_TOTALS_SCHEMA = fields(
    customer_id=TEXT, account_count=LongType(), total_balance=NUMBER
)


def merge_staged_batches(
    staging: StagingArea,
    checkpoint_dir: str,
    keys: Sequence[str] = BY_CUSTOMER,
    every: str | None = None,
) -> StreamingQuery:
    """Merge the staging tables registered since the last run into their target.

    The most recently arrived batch takes precedence, even if its name is older. Rows that cannot be merged
    are quarantined.
    """

    def merge_arrivals(arrivals_df: DataFrame, batch_label: str) -> None:
        batch_names = [
            row[BATCH_COLUMN]
            for row in arrivals_df.orderBy("arrived_at", BATCH_COLUMN).collect()
        ]
        if not batch_names:
            return
        batch_ranks = {name: rank for rank, name in enumerate(batch_names)}
        arrival_rank = F.map_from_arrays(
            F.lit(list(batch_ranks)), F.lit(list(batch_ranks.values()))
        )[F.col(BATCH_COLUMN)]
        staged_df = staging.read(list(batch_ranks)).withColumn("arrival", arrival_rank)
        merge_batches(
            staging.namespace,
            staging.target_name,
            staged_df,
            keys,
            ["arrival", BATCH_COLUMN],
            batch_label,
        )

    return for_each_batch(
        staging.stream_arrivals(), merge_arrivals, checkpoint_dir, every
    )


class CustomerTotals:
    """Account count and total balance per customer, stored as a change log in a namespace.

    A second change log tracks the current state of each account. It is used to detect late-arriving changes
    and to look up an account's previous owner.
    """

    def __init__(self, namespace: Namespace):
        self.accounts = ChangeLog(
            namespace.spark,
            f"{namespace.path}/account_changes",
            _ACCOUNT_KEY,
            _ACCOUNT_STATE_SCHEMA,
        )
        self.totals = ChangeLog(
            namespace.spark,
            f"{namespace.path}/customer_total_changes",
            BY_CUSTOMER,
            _TOTALS_SCHEMA,
        )

    def read(self) -> DataFrame:
        """Return the current totals for customers with at least one account."""
        return self.totals.current().filter(F.col("account_count") > 0)

    def follow(
        self,
        changes_df: DataFrame,
        snapshot_df: DataFrame,
        checkpoint_dir: str,
        every: str | None = None,
    ) -> StreamingQuery:
        """Update the totals incrementally. Each micro-batch writes only the affected accounts and owners.

        ``changes_df`` is a stream of raw account rows with a ``batch_date``. ``snapshot_df`` is the initial
        snapshot of the accounts, before any change.
        """
        if not self.accounts.exists():
            initial_df = require(snapshot_df, ACCOUNTS.required).withColumn(
                "batch_date", F.lit(None).cast("date")
            )
            self.accounts.append(
                deduplicate_by_key(
                    initial_df.select(*_ACCOUNT_STATE_SCHEMA.names),
                    _ACCOUNT_KEY,
                    _latest_first_ordering(),
                )
            )
        if not self.totals.exists():
            self.totals.append(_aggregate_customer_totals(self.accounts.current()))
        return for_each_batch(
            require(changes_df, ACCOUNTS.required).select(*_ACCOUNT_STATE_SCHEMA.names),
            self._apply,
            checkpoint_dir,
            every,
        )

    def _apply(self, batch: DataFrame, batch_label: str) -> None:
        if not self.accounts.has(batch_label):
            self._append_changes(batch, batch_label)
        self.totals.compact()
        self.accounts.compact()

    def _append_changes(self, batch: DataFrame, batch_label: str) -> None:
        current_df = self.accounts.current()
        candidates_df = materialize(
            semi_join(current_df, batch, _ACCOUNT_KEY).unionByName(batch),
            "changed-accounts",
        )
        latest_df = deduplicate_by_key(
            candidates_df, _ACCOUNT_KEY, _latest_first_ordering()
        )
        unchanged_df = anti_join(
            semi_join(current_df, candidates_df, BY_CUSTOMER),
            candidates_df,
            _ACCOUNT_KEY,
            probe=candidates_df,
        )
        # Owners with no remaining accounts get a count of 0, which acts as a tombstone for their earlier totals.
        owner_accounts_df = unchanged_df.unionByName(latest_df).unionByName(
            candidates_df.select(*BY_CUSTOMER), allowMissingColumns=True
        )
        # Write the totals first: if the job stops between the writes, the replay can still find the previous owners.
        self.totals.append(_aggregate_customer_totals(owner_accounts_df), batch_label)
        self.accounts.append(latest_df, batch_label)


def _latest_first_ordering() -> list[Column]:
    """Sort latest first, breaking ties by lowest balance and customer ID so that arrival order does not matter."""
    return [
        F.col("batch_date").isNull(),
        -F.unix_date("batch_date"),
        F.col("balance"),
        F.col("customer_id"),
    ]


def _aggregate_customer_totals(accounts_df: DataFrame) -> DataFrame:
    per_customer = accounts_df.groupBy(*BY_CUSTOMER)
    return per_customer.agg(
        F.count("account_id").alias("account_count"),
        F.sum("balance").alias("total_balance"),
    )
