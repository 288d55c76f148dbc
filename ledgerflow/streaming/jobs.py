"""Preconfigured streaming jobs over a directory of bank tables."""

from dataclasses import dataclass

from pyspark.sql.streaming import StreamingQuery

from ledgerflow.layouts import ACCOUNTS, TRANSACTIONS
from ledgerflow.sources.bank import BankTables
from ledgerflow.sources.namespace import Namespace
from ledgerflow.streaming.balances import CustomerTotals
from ledgerflow.streaming.ingest import monitor_quality
from ledgerflow.streaming.transactions import (
    enrich_with_owners,
    deduplicate_transactions,
    maintain_daily_totals,
)

STREAMS = (
    "distinct_transactions",
    "owned_transactions",
    "daily_totals",
    "customer_totals",
    "delivery_quality",
)

# Aggregations split a large backlog into micro-batches, so an interruption loses only part of the work. Jobs that
# read a stored table in every micro-batch process the whole backlog at once.
_RATE_LIMIT_OPTIONS = {"maxBytesPerTrigger": str(256 << 30)}


@dataclass(frozen=True)
class BankStream:
    """A single stream over new files in ``bank``. Each method maintains the table of the same name in ``output``.

    ``progress`` is the checkpoint directory and ``every`` is the trigger interval; see ``ledgerflow.streaming.sinks``.
    """

    bank: BankTables
    output: Namespace
    progress: str
    every: str | None = None

    def distinct_transactions(self) -> StreamingQuery:
        journal = self.output.journal("distinct_transactions", TRANSACTIONS.schema)
        return deduplicate_transactions(
            self.bank.stream_raw(TRANSACTIONS), journal, self.progress, self.every
        )

    def owned_transactions(self) -> StreamingQuery:
        transactions_df = self.bank.stream_raw(TRANSACTIONS)
        accounts_df = self.bank.curated(ACCOUNTS)
        return enrich_with_owners(
            transactions_df,
            accounts_df,
            self.output.journal("owned_transactions"),
            self.progress,
            self.every,
        )

    def daily_totals(self) -> StreamingQuery:
        transactions_df = self.bank.stream_raw(TRANSACTIONS, **_RATE_LIMIT_OPTIONS)
        return maintain_daily_totals(
            transactions_df,
            self.output.table("daily_totals"),
            self.progress,
            self.every,
        )

    def customer_totals(self) -> StreamingQuery:
        """Maintain customer totals. Unlike the other outputs, these are read through ``CustomerTotals(output)``."""
        changes_df = self.bank.stream_account_updates()
        snapshot_df = self.bank.raw(ACCOUNTS)
        return CustomerTotals(self.output).follow(
            changes_df, snapshot_df, self.progress, self.every
        )

    def delivery_quality(self) -> StreamingQuery:
        updates_df = self.bank.stream_account_updates(**_RATE_LIMIT_OPTIONS)
        quality_table = self.output.table("delivery_quality")
        return monitor_quality(
            updates_df, ACCOUNTS, "batch_date", quality_table, self.progress, self.every
        )
