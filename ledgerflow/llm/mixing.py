"""Mix sources to weighted word count targets, using only built-in Spark functions.

Each source is repeated for as many full epochs as fit in its target. To fill the remainder, a document is sampled
once more if its hash is below the source's threshold. The threshold comes from a histogram of word counts by hash
bucket: buckets that fit in the budget are included, and only the boundary bucket is refined further. Documents are
never sorted, and mixes are nested: a mix with smaller targets is a subset of any mix with larger ones.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import column
from ledgerflow.llm.expressions import text_or_empty, extract_words
from ledgerflow.llm.frames import ROW_COLUMN, stored, unpack_rows
from ledgerflow.operators.joins import lookup
from ledgerflow.operators.ordered import with_running_sum

# Takes one row per ``source``, with its ``source_size``, and adds ``weight``.
WeightFunction = Callable[[DataFrame], DataFrame]

HASH_BITS = 60
BITS_PER_LEVEL = 12


def fixed_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Return a function that assigns weights by source name. Unlisted sources get weight 0."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    weight = F.coalesce(*cases, F.lit(0.0))
    return lambda sources: sources.withColumn("weight", weight)


def cycling_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that assigns ``weights`` round-robin to sources ordered by name, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        keyed = sources.withColumns(
            {"all": F.lit(1), "unnamed": F.isnull("source"), "one": F.lit(1)}
        )
        numbered = with_running_sum(
            keyed, ["all"], ["unnamed", "source"], "one", "number"
        )
        index = ((F.col("number") - 1) % len(weights)).cast("int")
        return numbered.select(
            *sources.columns,
            F.get(F.lit(list(map(float, weights))), index).alias("weight")
        )

    return assign_weights


@dataclass(frozen=True)
class MixConfig:
    """Mix settings. The total budget is ``share`` times the corpus word count, split across sources by weight.

    Each target is capped at ``max_epochs`` times the source's size, and the excess is redistributed by weight.
    Changing ``seed`` samples different documents.
    """

    weigh: WeightFunction
    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0


def plan_mix(
    documents: DataFrame,
    config: MixConfig,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return one row per document: its id, ``size``, ``source_size``, ``target``, ``taken``, ``copies`` and source.

    ``size`` is the word count and ``taken`` is ``copies * size``. Each source is within half a document's size of
    its ``target``. Rows with the same id and text are sampled together, as if they were one document. Null is
    treated as a separate source, ids may be null, and null or empty text has size 0.
    """
    sizes, cutoffs = _compute_sizes_and_cutoffs(
        documents, config, id_col, text_col, source_col
    )
    copies = _num_copies()
    return lookup(sizes, cutoffs, ["pool"], "inner").select(
        F.col("id").alias(id_col),
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        copies.alias("copies"),
        F.col("pool.source").alias(source_col),
    )


def mix_sources(
    documents: DataFrame,
    config: MixConfig,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return each row unchanged, repeated by the number of ``copies`` that ``plan_mix`` assigns to it."""
    _, cutoffs = _compute_sizes_and_cutoffs(
        documents, config, id_col, text_col, source_col
    )
    packed = documents.select(
        F.struct("*").alias(ROW_COLUMN),
        *_source_key_and_hash(config, id_col, text_col, source_col)
    )
    repeats = F.explode(F.array_repeat(F.lit(0), _num_copies().cast("int")))
    return unpack_rows(
        lookup(packed, cutoffs, ["pool"], "inner").select(ROW_COLUMN, repeats)
    )


def _source_key_and_hash(
    config: MixConfig, id_col: str, text_col: str, source_col: str
) -> tuple[Column, Column]:
    """Return a null-safe join key (the source wrapped in a struct) and the document hash."""
    doc_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(config.seed), column(id_col), text_or_empty(text_col)),
        64 - HASH_BITS,
    )
    return F.struct(column(source_col).alias("source")).alias("pool"), doc_hash.alias(
        "lot"
    )


def _num_copies() -> Column:
    return F.col("epochs") + (F.col("lot") < F.col("threshold")).cast("long")


def _compute_sizes_and_cutoffs(
    documents: DataFrame, config: MixConfig, id_col: str, text_col: str, source_col: str
) -> tuple[DataFrame, DataFrame]:
    size = F.size(extract_words(text_col)).cast("long").alias("size")
    sizes = stored(
        documents.select(
            column(id_col).alias("id"),
            size,
            *_source_key_and_hash(config, id_col, text_col, source_col)
        ),
        "sizes",
    )
    totals = (
        sizes.groupBy("pool")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source", F.col("pool.source"))
    )
    sources = _allocate_targets(config.weigh(stored(totals, "sources")), config)
    epochs = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    budget = F.col("target") - epochs * F.col("source_size")
    cutoffs = sources.select("pool", "source_size", "target").withColumns(
        {"epochs": epochs, "threshold": F.lit(0).cast("long"), "budget": budget}
    )
    cutoffs = stored(cutoffs, "cutoffs")
    for shift in range(HASH_BITS - BITS_PER_LEVEL, -1, -BITS_PER_LEVEL):
        if cutoffs.filter(F.col("budget") > 0).isEmpty():
            break
        cutoffs = stored(_refine_cutoffs(cutoffs, sizes, shift), "cutoffs")
    return sizes, cutoffs


def _allocate_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate targets by water-filling: raise words per unit weight until uncapped sources absorb the remainder."""
    size = F.col("source_size")
    weight = F.col("weight")
    cap, level = config.max_epochs * size, 0.0
    while True:
        is_capped = cap <= level * weight
        remaining = config.share * F.sum(size) - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_level = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn(
                "target", F.least(cap.cast("double"), level * weight)
            )
        level = next_level


def _refine_cutoffs(cutoffs: DataFrame, sizes: DataFrame, shift: int) -> DataFrame:
    """Resolve the next bits of each threshold with remaining ``budget``, using a histogram of its boundary bucket."""
    unresolved = cutoffs.filter(F.col("budget") > 0).select(
        "pool", "threshold", "budget"
    )
    in_boundary = F.shiftright("lot", shift + BITS_PER_LEVEL) == F.shiftright(
        "threshold", shift + BITS_PER_LEVEL
    )
    histogram = (
        lookup(sizes, unresolved, ["pool"], "inner")
        .filter(in_boundary)
        .groupBy(
            "pool",
            "budget",
            F.shiftleft(F.shiftright("lot", shift), shift).alias("bucket"),
        )
        .agg(
            F.sum("size").alias("words"),
            (F.min("lot") < F.max("lot")).alias("divisible"),
        )
    )
    prior_words = F.sum("words").over(
        Window.partitionBy("pool").orderBy("bucket")
    ) - F.col("words")
    remaining = F.col("left")
    is_splittable = F.col("divisible")
    boundary = histogram.withColumn("left", F.col("budget") - prior_words).filter(
        (remaining >= 0) & (remaining < F.col("words"))
    )
    # Include an unsplittable bucket only if that brings the total closer to the target.
    include_bucket = ~is_splittable & (2 * remaining > F.col("words"))
    updates = boundary.select(
        "pool",
        (F.col("bucket") + F.shiftleft(include_bucket.cast("long"), shift)).alias(
            "next_threshold"
        ),
        F.when(is_splittable, remaining).alias("next_budget"),
    )
    updated_cols = {
        "threshold": F.coalesce("next_threshold", "threshold"),
        "budget": F.zeroifnull("next_budget"),
    }
    return (
        cutoffs.join(updates, "pool", "left")
        .withColumns(updated_cols)
        .select(*cutoffs.columns)
    )
