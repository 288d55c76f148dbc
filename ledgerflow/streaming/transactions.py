"""Streaming transaction jobs. See ``ledgerflow.streaming.sinks`` for ``checkpoint_dir`` and ``every``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.analytics.transactions import daily_totals
from ledgerflow.layouts import BY_ACCOUNT, TRANSACTIONS
from ledgerflow.operators.cleaning import curate
from ledgerflow.operators.dedupe import distinct_keys
from ledgerflow.operators.joins import semi_join, prefilter_by_keys, pair
from ledgerflow.operators.rows import require
from ledgerflow.sources.journals import Journal
from ledgerflow.sources.scratch import materialize
from ledgerflow.sources.tables import Table
from ledgerflow.streaming.sinks import for_each_batch, overwrite_with_aggregate

# Rows without a parseable month are hashed by ID into this many partitions.
UNDATED_PARTITIONS = 32


def deduplicate_transactions(
    raw_df: DataFrame, output: Journal, checkpoint_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append transactions that have an ID to ``output``, dropping exact duplicates. Corrections differ and are kept.

    Duplicates can arrive arbitrarily late, so streaming state would grow into a second copy of the table. Instead,
    rows are deduplicated against the output. It is partitioned by transaction month, which a duplicate shares with
    its original, so a micro-batch scans only the IDs in its own months. Full rows are read only from partitions
    with a matching ID.
    """
    partition_key = _partition_key()
    key = TRANSACTIONS.key

    def get_partition_values(df: DataFrame) -> list[int]:
        return [value for (value,) in df.select(partition_key).distinct().collect()]

    def append_batch(batch_df: DataFrame, batch_label: str) -> None:
        if not output.has(batch_label):
            new_df = batch_df.distinct()
            if output.exists():
                new_df = materialize(new_df, "arrived")
                matched_df = semi_join(
                    output.read(get_partition_values(new_df)).select(
                        key, "transaction_date"
                    ),
                    new_df,
                    [key],
                )
                new_df = _exclude_stored_rows(
                    new_df, output.read(get_partition_values(matched_df))
                )
            output.append(new_df, batch_label, partition_key)
        output.compact(partition_key)

    return for_each_batch(
        require(raw_df, [TRANSACTIONS.key]), append_batch, checkpoint_dir, every
    )


def maintain_daily_totals(
    raw_df: DataFrame, table: Table, checkpoint_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain counts, credits and debits per day and type. Late rows count toward their transaction date."""
    return overwrite_with_aggregate(daily_totals(raw_df), table, checkpoint_dir, every)


def enrich_with_owners(
    raw_df: DataFrame,
    accounts_df: DataFrame,
    output: Journal,
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append each curated transaction once per account owner, or once with a null owner if there is no match.

    Owners are read from the curated ``accounts_df`` once, at startup. Each micro-batch is joined only to the
    owners of its own accounts, and its hot account keys are split to mitigate skew.
    """
    owners_df = materialize(distinct_keys(accounts_df, BY_ACCOUNT), "owners")

    def append_batch(batch_df: DataFrame, batch_label: str) -> None:
        if not output.has(batch_label):
            enriched_df = pair(
                batch_df,
                prefilter_by_keys(owners_df, batch_df, ["account_id"]),
                ["account_id"],
                "left",
            )
            enriched_df = enriched_df.select(
                "transaction_id",
                "account_id",
                "customer_id",
                "transaction_date",
                "amount",
            )
            output.append(enriched_df, batch_label)
        output.compact()

    return for_each_batch(
        curate(raw_df, TRANSACTIONS).drop("type", "description"),
        append_batch,
        checkpoint_dir,
        every,
    )


def _partition_key() -> Column:
    """Return the year-month prefix of the transaction date (e.g. 202403), or a hash bucket below 100 if unparseable."""
    month_start = F.left("transaction_date", F.lit(len("yyyy-MM"))).try_cast("date")
    year_month = F.when(
        F.year(month_start).between(1, 9999),
        F.year(month_start) * 100 + F.month(month_start),
    )
    return F.coalesce(
        year_month, F.pmod(F.hash(TRANSACTIONS.key), F.lit(UNDATED_PARTITIONS))
    )


def _exclude_stored_rows(new_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the rows of ``new_df`` not in ``stored_df``. Joining on a struct makes nulls equal, and NaNs too."""
    new_df, stored_df = (
        df.select(F.struct(*new_df.columns).alias("row")) for df in (new_df, stored_df)
    )
    # Semi-joining first lets Spark broadcast a small batch and avoid shuffling the stored rows.
    duplicates_df = stored_df.join(new_df, "row", "left_semi")
    return new_df.join(duplicates_df, "row", "left_anti").select("row.*")
