"""Data skew handling: detect hot keys with too many rows for one task, and salt their rows into slices.

Hot keys are detected from a small sample. Sampling only affects partitioning: every row is still processed, and
results are the same regardless of which keys are classified as hot.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField

from ledgerflow.functions.columns import column
from ledgerflow.session import MAX_PARTITIONS, SHUFFLE_PARTITIONS

ROWS_PER_SLICE = "spark.ledgerflow.skew.rowsPerSlice"
SMALL_INPUT_BYTES = "spark.ledgerflow.skew.smallInputBytes"
DEFAULTS = {ROWS_PER_SLICE: 10_000, SMALL_INPUT_BYTES: 2 << 20}

# A key is hot if its rows fill at least this many slices.
MIN_SLICES = 4
# Slice budget shared by all hot keys. Beyond it slices get larger, which limits replication in a salted join.
MAX_SLICES = 1 << 16
# Limits the size of per-hot-key broadcasts. Any further key has under 1/10,000 of the rows and is not salted.
MAX_HOT_KEYS = 10_000
# Target partition size for non-hot keys, in slices. Each aggregate in a task may buffer the whole partition.
SLICES_PER_PARTITION = 25

_COPY = "_copy"


@dataclass(frozen=True)
class HotKeys:
    """The hot keys detected for a set of key columns. ``hashes`` groups their hashes by required slice count.

    ``ordinary_slices`` is the estimated total size of all non-hot keys, in slices.
    """

    fields: Sequence[StructField]
    hashes: Mapping[int, list[int]] = field(default_factory=dict)
    ordinary_slices: int = 0

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def keys(self) -> list[str]:
        return [key.name for key in self.fields]

    def key_hash(self) -> Column:
        # Equal keys of different types, such as int and bigint, must have the same hash on both sides of a join.
        return F.xxhash64(
            *(column(key.name).try_cast(key.dataType) for key in self.fields)
        )

    def holds_row(self) -> Column:
        return self.key_hash().isin(
            [key_hash for key_hashes in self.hashes.values() for key_hash in key_hashes]
        )

    def scatter(self, rows: DataFrame, salt_col: str) -> DataFrame:
        """Add ``salt_col``, which assigns each row to one of its key's slices.

        The salt is derived from the first non-key string or integer column, usually an ID, and from the input
        partition ID, which spreads even identical rows. Unlike a random number or a floating-point sum, both are
        deterministic across task retries.
        """
        candidate_cols = [
            col.name
            for col in rows.schema
            if isinstance(col.dataType, StringType | IntegralType)
        ]
        salt_source = next(
            (column(name) for name in candidate_cols if name not in self.keys), F.lit(0)
        )
        raw_salt = (
            F.pmod(F.xxhash64(salt_source), F.lit(MAX_SLICES)) + F.spark_partition_id()
        )
        return rows.withColumn(salt_col, (raw_salt % self._slices()).cast("int"))

    def replicate(self, rows: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        return rows.withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), self._slices() - 1))
        )

    def _slices(self) -> Column:
        slice_counts = (
            F.when(self.key_hash().isin(key_hashes), count)
            for count, key_hashes in self.hashes.items()
        )
        return F.coalesce(*slice_counts, F.lit(1))


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Detect keys, including null, whose rows fill several slices. Costs one scan of the key columns."""
    if is_small_input(rows):
        return HotKeys([rows.schema[key] for key in keys])
    return find_hot_keys_in_sample(sample_for_skew(rows.select(*keys)), keys)


def apply_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    hot_transform: Callable[[DataFrame, HotKeys], DataFrame] | None = None,
) -> DataFrame:
    """Apply ``transform``, which must process each key independently, with one shuffle for all its steps.

    Non-hot rows are repartitioned by key first, so the aggregates, windows and joins in ``transform`` need no
    further shuffle. Hot key rows skip this repartitioning and go to ``hot_transform`` if given. Otherwise they go
    through ``transform`` with its own finer-grained shuffles, so it should start with aggregates that shrink any group.
    """
    hot_keys = find_hot_keys(rows, keys)
    if not hot_keys:
        return transform(_repartition_by_key(rows, keys, hot_keys.ordinary_slices))
    non_hot_df = _repartition_by_key(
        rows.filter(~hot_keys.holds_row()), keys, hot_keys.ordinary_slices
    )
    hot_df = rows.filter(hot_keys.holds_row())
    return transform(non_hot_df).unionByName(
        transform(hot_df) if hot_transform is None else hot_transform(hot_df, hot_keys)
    )


def replicate_rows(rows: DataFrame, count_col: str, estimated_rows: int) -> DataFrame:
    """Repeat each row ``count_col`` times and drop that column. Counts must be positive.

    ``estimated_rows`` is the approximate sum of ``count_col``. It sets the number of tasks; even the copies of a
    single row can be spread across them.
    """
    chunk_size = MIN_SLICES * get_rows_per_slice(rows)
    if estimated_rows > chunk_size:
        chunks = rows.withColumn(
            count_col, F.explode(F.sequence(count_col, F.lit(1), F.lit(-chunk_size)))
        )
        rows = chunks.withColumn(
            count_col, F.least(count_col, F.lit(chunk_size))
        ).repartition(min(math.ceil(estimated_rows / chunk_size), MAX_SLICES))
    return rows.withColumn(_COPY, F.explode(F.sequence(F.lit(1), count_col))).drop(
        count_col, _COPY
    )


def before_fan_out(rows: DataFrame) -> DataFrame:
    """Repartition distinct rows before a fan-out, since AQE would size the tasks by their input alone."""
    spark = rows.sparkSession
    partitions_by_size = min(
        estimate_input_bytes(rows) >> 20, int(spark.conf.get(SHUFFLE_PARTITIONS))
    )
    return rows.repartition(
        max(partitions_by_size, spark.sparkContext.defaultParallelism), *rows.columns
    )


def sample_for_skew(rows: DataFrame) -> DataFrame:
    """Sample approximately one row per slice."""
    return rows.sample(fraction=1 / get_rows_per_slice(rows), seed=1)


def find_hot_keys_in_sample(sample: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Detect hot keys in the output of ``sample_for_skew``, or in a DataFrame derived from it."""
    counts = (
        sample.select(F.xxhash64(*keys).alias("hash"))
        .rollup("hash")
        .count()
        .filter(F.col("count") >= MIN_SLICES)
    )
    top_counts = dict(counts.orderBy(F.desc("count")).take(MAX_HOT_KEYS + 1))
    # Even a null key has a hash, so the row with a null hash is the rollup's grand total.
    sampled_total = top_counts.pop(None, 0)
    sampled_hot = sum(top_counts.values())
    sampled_per_slice = max(1, sampled_hot / MAX_SLICES)
    hashes: dict[int, list[int]] = {}
    for key_hash, count in top_counts.items():
        # Rounding up to powers of two keeps the buckets few, so finding a row's slice count takes few set lookups.
        hashes.setdefault(
            2 ** max(1, math.ceil(math.log2(count / sampled_per_slice))), []
        ).append(key_hash)
    return HotKeys(
        [sample.schema[key] for key in keys], hashes, sampled_total - sampled_hot
    )


def is_small_input(rows: DataFrame) -> bool:
    """Return whether the input is small enough to skip skew handling."""
    return estimate_input_bytes(rows) < _get_int_conf(rows, SMALL_INPUT_BYTES)


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate total source size from plan statistics, without running a job. Unknown sizes count as very large."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        sources.apply(index).computeStats().sizeInBytes()
        for index in range(sources.size())
    )


def get_rows_per_slice(rows: DataFrame) -> int:
    """Return the number of rows per hot key slice from the DataFrame's session config."""
    return _get_int_conf(rows, ROWS_PER_SLICE)


def _repartition_by_key(
    rows: DataFrame, keys: Sequence[str], num_slices: int
) -> DataFrame:
    """Repartition by key, scaling the partition count with ``num_slices`` to keep task size bounded.

    AQE never adds partitions, and coalesces them by compressed size, which can leave a task with millions of
    rows. The partition count is therefore left to AQE only when one task per core is enough.
    """
    spark = rows.sparkSession
    required_partitions = min(
        math.ceil(num_slices / SLICES_PER_PARTITION), MAX_PARTITIONS
    )
    default_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS))
    if required_partitions <= min(
        default_partitions, spark.sparkContext.defaultParallelism
    ):
        return rows.repartition(*keys)
    # Use the default count when it is enough, to stay co-partitioned with other tables grouped by the same keys.
    return rows.repartition(max(required_partitions, default_partitions), *keys)


def _get_int_conf(rows: DataFrame, conf_key: str) -> int:
    return int(rows.sparkSession.conf.get(conf_key, str(DEFAULTS[conf_key])))
