"""Helpers for materializing intermediate results and joining them back to their source documents."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.columns import column
from ledgerflow.llm.expressions import text_or_empty
from ledgerflow.operators.skew import estimate_input_bytes
from ledgerflow.session import temporarily
from ledgerflow.sources.scratch import materialize

ROW_COLUMN = "row"
ROW_KEY = ("id_hash", "text_hash")
BATCH_BYTES = 6_000_000

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Text processing is expensive per byte, so even this much input justifies a separate task.
_MIN_BYTES_PER_TASK = 1 << 20
_SPLIT_BYTES = 4 << 20


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` and immediately clean up its upstream shuffle files to free disk space."""
    with temporarily(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return materialize(df, purpose)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input that is too small for its file splits to use all cores. Larger inputs are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    input_bytes = estimate_input_bytes(df)
    if not _MIN_BYTES_PER_TASK < input_bytes < parallelism * _SPLIT_BYTES:
        return df
    return df.repartition(
        min(parallelism, math.ceil(input_bytes / _MIN_BYTES_PER_TASK))
    )


def prepare_for_python_workers(df: DataFrame) -> DataFrame:
    """Prepare text for Python workers: limit Arrow batches to a few megabytes and apply ``repartition_if_small``."""
    limit_arrow_batches(df.sparkSession)
    return repartition_if_small(df)


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured. The JVM and Python each hold several batches off-heap."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, BATCH_BYTES)


def pack_rows(documents: DataFrame, key: str, text: str) -> DataFrame:
    """Return ``ROW_KEY``, ``id``, ``text`` (empty if null) and ``ROW_COLUMN``, a struct of all input columns.

    The row key is never null and is shared only by rows with the same id and text, so it works as a join key
    even when ids are null or duplicated. Nesting the input columns avoids name collisions with operator columns.
    """
    id_col = column(key)
    text_col = text_or_empty(text)
    return documents.select(
        F.xxhash64(id_col).alias(ROW_KEY[0]),
        F.xxhash64(text_col).alias(ROW_KEY[1]),
        id_col.alias("id"),
        text_col.alias("text"),
        F.struct("*").alias(ROW_COLUMN),
    )


def unpack_rows(df: DataFrame, results: dict[str, Column] | None = None) -> DataFrame:
    """Expand the ``ROW_COLUMN`` struct and add ``results``, replacing any columns with the same name."""
    columns = {
        name.lower(): F.col(ROW_COLUMN).getField(name).alias(name)
        for name in df.schema[ROW_COLUMN].dataType.names
    }
    columns |= {
        name.lower(): value.alias(name) for name, value in (results or {}).items()
    }
    return df.select(*columns.values())


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    label: str,
    max_rows: int,
    key: str,
    text: str,
) -> DataFrame:
    """Return ``id``, ``label`` (boolean) and ``text`` for up to ``max_rows`` labelled documents, sampled by id hash.

    Null ids and labels are dropped. Duplicate ids are resolved by taking the maximum label and the minimum text.
    """
    valid_labels_df = (
        labels.groupBy(column(key).alias("id"))
        .agg(F.max(column(label).cast("boolean")).alias("label"))
        .dropna()
    )
    texts_df = documents.select(
        column(key).alias("id"), text_or_empty(text).alias("text")
    )
    matched_labels_df = stored(
        valid_labels_df.join(texts_df.select("id").distinct(), "id", "left_semi"),
        "labels",
    )
    # Downsample first to bound the number of rows sent to the single task that applies the limit.
    downsampled_df = matched_labels_df.filter(
        F.pmod(
            F.xxhash64("id"), F.lit(max(1, matched_labels_df.count() // (2 * max_rows)))
        )
        == 0
    )
    sampled_labels_df = stored(
        downsampled_df.orderBy(F.xxhash64("id"), "id").limit(max_rows), "sampled-labels"
    )
    examples_df = repartition_if_small(texts_df).join(
        F.broadcast(sampled_labels_df), "id"
    )
    return examples_df.groupBy("id", "label").agg(F.min("text").alias("text"))
