"""Count the units in a corpus, such as words or byte n-grams, and sum their model scores.

The model grows with the corpus, so it stays in a DataFrame. Only a bounded set of the most frequent units is
broadcast, which covers most of each text. The remaining units are scored by joining to the model. Every unit is
scored, and keeping the frequent ones out of the join avoids skew.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.arrays import to_list_array, lookup_indices, rebatch_by_text_size
from ledgerflow.llm.frames import ROW_KEY, prepare_for_python_workers, stored

MAX_FREQUENT_UNITS = 1 << 19

_TEXT_BYTES_PER_COUNT_BATCH = 2 << 20


@dataclass(frozen=True)
class UnitSplitter:
    """Splits texts into units of the Spark type ``kind``.

    ``split`` returns the flattened units and each text's offsets. It must produce at least one unit per text.
    """

    kind: str
    split: Callable[[pa.Array], tuple[pa.Array, np.ndarray]]


def count_units(texts: DataFrame, splitter: UnitSplitter) -> DataFrame:
    """Return each distinct ``unit`` in the ``text`` column with its ``count``."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _TEXT_BYTES_PER_COUNT_BATCH):
            yield pa.record_batch(
                splitter.split(batch["text"])[0].value_counts().flatten(),
                ["unit", "count"],
            )

    partial_counts = prepare_for_python_workers(texts.select("text")).mapInArrow(
        count_batches, f"unit {splitter.kind}, count long"
    )
    return partial_counts.groupBy("unit").agg(F.sum("count").alias("count"))


def top_n_by_count(counts: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` rows with the highest ``count``, using a histogram threshold to avoid a sort."""
    histogram = counts.groupBy(F.floor(4 * F.log2("count"))).agg(
        F.min("count"), F.count("*")
    )
    threshold = None
    for _, bucket_min, bucket_size in sorted(histogram.collect(), reverse=True):
        if (limit := limit - bucket_size) < 0:
            break
        threshold = bucket_min
    return counts.filter(F.col("count") >= F.lit(threshold))


def sum_unit_scores(
    texts: DataFrame,
    splitter: UnitSplitter,
    frequent_units: DataFrame,
    score_rare_units: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return ``n_units``, ``n_known`` and ``score`` for each distinct ``ROW_KEY`` in ``texts``.

    ``frequent_units`` is a bounded table of known units and their ``score``. ``score_rare_units`` adds ``score``
    and ``known`` to rows with any other ``unit``.
    """
    broadcast_scores = texts.sparkSession.sparkContext.broadcast(
        frequent_units.select("unit", "score").toArrow().combine_chunks()
    )

    def score_frequent_units(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        scores = np.append(broadcast_scores.value["score"].to_numpy(), 0.0)
        for batch in rebatch_by_text_size(batches):
            units, offsets = splitter.split(batch["text"])
            dict_encoded = units.dictionary_encode()
            score_indices = lookup_indices(
                broadcast_scores.value["unit"], dict_encoded.dictionary
            )[dict_encoded.indices.to_numpy()]
            rare_indices = np.flatnonzero(score_indices < 0)
            yield pa.record_batch(
                {name: batch[name] for name in ROW_KEY}
                | {
                    "n_units": np.diff(offsets),
                    "score": np.add.reduceat(scores[score_indices], offsets[:-1]),
                    "rare": to_list_array(
                        units.take(rare_indices), np.searchsorted(rare_indices, offsets)
                    ),
                }
            )

    schema = f"id_hash long, text_hash long, n_units long, score double, rare array<{splitter.kind}>"
    partial_scores = prepare_for_python_workers(
        texts.select(*ROW_KEY, "text")
    ).mapInArrow(score_frequent_units, schema)
    # Materialize the generated row ids so they stay stable when downstream tasks are retried.
    partial_scores = stored(
        partial_scores.withColumn("number", F.monotonically_increasing_id()),
        "partial-scores",
    )
    rare_scores = score_rare_units(
        partial_scores.select("number", F.explode("rare").alias("unit"))
    )
    rare_totals = rare_scores.groupBy("number").agg(
        F.sum("score").alias("rest"), F.count_if(~F.col("known")).alias("unknown")
    )
    totals = (
        partial_scores.join(rare_totals, "number", "left")
        .groupBy(*ROW_KEY)
        .agg(
            F.max("n_units").alias("n_units"),
            F.max(F.col("n_units") - F.zeroifnull("unknown")).alias("n_known"),
            F.max(F.col("score") + F.zeroifnull("rest")).alias("score"),
        )
    )
    return stored(totals, "scores")
