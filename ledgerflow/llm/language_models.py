"""Score documents with corpus-trained language models: prediction by partial matching (PPM) and a unigram baseline.

Both lowercase ASCII letters, split the text into words and append an end marker. Null text is treated as empty,
so only the end marker is scored. Scores are log10 probabilities; divide by -log10(2) for the code length in bits.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.arrays import to_list_array, split_words, to_utf8_bytes
from ledgerflow.llm.expressions import text_or_empty
from ledgerflow.llm.frames import ROW_COLUMN, ROW_KEY, pack_rows, stored, unpack_rows
from ledgerflow.llm.unit_scores import (
    MAX_FREQUENT_UNITS,
    UnitSplitter,
    count_units,
    top_n_by_count,
    sum_unit_scores,
)
from ledgerflow.operators.joins import lookup

BYTE_VALUES = 256
# The context, the next byte and a leading 1 that encodes their length must fit in a long.
MAX_ORDER = 6

# This byte never occurs in UTF-8. It marks the end of a text and pads the context of the first bytes.
_BOUNDARY_BYTE = 0xFF
# Whitespace cannot collide with a real word.
_END_TOKEN = " "
_MAX_FREQUENT_WORD_LENGTH = 32


@dataclass(frozen=True)
class PpmModel:
    """Byte-level prediction by partial matching, with escape method C and full exclusion (Moffat, 1990).

    A byte is encoded in the longest context, up to ``order`` bytes, that it followed in training. Each longer
    observed context costs an escape, whose count is the number of distinct bytes that followed it. Those bytes
    are then excluded from the next shorter context. The empty context backs off to a uniform distribution.

    The trie is stored as two tables. ``edges`` holds the ``count`` of each ``edge``, a context plus the next byte.
    ``nodes`` holds, per ``context``, the sum of its edge counts (``total``), its number of distinct edges
    (``kinds``), and the total count those edges exclude from the next shorter context (``excluded``).
    """

    order: int
    edges: DataFrame
    nodes: DataFrame

    @classmethod
    def train(
        cls, documents: DataFrame, order: int = 4, text_col: str = "text"
    ) -> "PpmModel":
        """Train on the byte n-gram counts of all documents, including duplicates."""
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"The order must be from 0 to {MAX_ORDER}, not {order}")
        ngram_counts = count_units(
            documents.select(text_or_empty(text_col).alias("text")), _byte_units(order)
        )
        suffixes = ngram_counts.select(
            F.explode(_suffixes(F.col("unit"), order)).alias("edge"), "count"
        )
        edges = stored(
            suffixes.groupBy("edge").agg(F.sum("count").alias("count")), "ppm-edges"
        )

        # No key skew here: an edge has at most 256 one-byte extensions, and a context has at most 256 edges.
        backoff = edges.select(
            F.col("edge").alias("shorter"), F.col("count").alias("shorter_count")
        )
        joined = edges.withColumn(
            "shorter", _drop_first_byte(F.col("edge"), order)
        ).join(backoff, "shorter", "left")
        nodes = joined.groupBy(_context().alias("context")).agg(
            F.sum("count").alias("total"),
            F.count("*").alias("kinds"),
            F.sum(F.coalesce("shorter_count", F.lit(1))).alias("excluded"),
        )
        return cls(order, edges, stored(nodes, "ppm-nodes"))

    def scores(self, texts: DataFrame, frequent_units: int) -> DataFrame:
        """Return ``score`` and ``n_bytes`` (including the end marker) for each ``ROW_KEY``."""
        top_edges = top_n_by_count(self._longest_edges(), frequent_units)
        totals = sum_unit_scores(
            texts, _byte_units(self.order), self._without_escape(top_edges), self._price
        )
        return totals.select(*ROW_KEY, "score", F.col("n_units").alias("n_bytes"))

    def _longest_edges(self) -> DataFrame:
        return self.edges.filter(F.col("edge") >= _length_marker(self.order + 1))

    def _price(self, units: DataFrame) -> DataFrame:
        distinct_edges = units.select(F.col("unit").alias("edge")).distinct()
        edges = stored(
            distinct_edges.join(self._longest_edges(), "edge", "left"), "ppm-units"
        )
        is_known = F.isnotnull("count")
        scores = self._without_escape(edges.filter(is_known)).unionByName(
            self._with_escapes(edges.filter(~is_known))
        )
        return lookup(units, stored(scores, "ppm-prices"), ["unit"], "inner")

    def _without_escape(self, edges: DataFrame) -> DataFrame:
        """Score bytes that were observed after their full context in training."""
        score = F.log10(F.col("count") / (F.col("total") + F.col("kinds")))
        joined = edges.withColumn("context", _context()).join(self.nodes, "context")
        return joined.select(
            F.col("edge").alias("unit"),
            score.alias("score"),
            F.lit(True).alias("known"),
        )

    def _with_escapes(self, edges: DataFrame) -> DataFrame:
        """Score unseen n-grams by backing off to the longest context in which the byte was observed."""
        paths = edges.select(
            F.col("edge").alias("unit"),
            F.explode(_suffixes(F.col("edge"), self.order)).alias("edge"),
        )
        paths = paths.withColumn("context", _context())
        steps = lookup(
            lookup(paths, self.nodes, ["context"]), self.edges, ["edge"], probe=paths
        )
        step = F.when(
            F.isnotnull("total"),
            F.struct("context", "count", "total", "kinds", "excluded"),
        )
        unit_steps = steps.groupBy("unit").agg(
            F.sort_array(F.collect_list(step), asc=False).alias("steps")
        )
        return unit_steps.select(
            "unit",
            _byte_log_prob(F.col("steps")).alias("score"),
            F.lit(False).alias("known"),
        )


@dataclass(frozen=True)
class UnigramModel:
    """Unigram model over words and end markers, with add-one smoothing and a single out-of-vocabulary bucket."""

    counts: DataFrame
    tokens: int
    distinct: int

    @classmethod
    def train(cls, documents: DataFrame, text_col: str = "text") -> "UnigramModel":
        """Train on the token counts of all documents, including duplicates."""
        counts = stored(
            count_units(
                documents.select(text_or_empty(text_col).alias("text")), _word_units()
            ),
            "word-counts",
        )
        return cls(
            counts, *counts.agg(F.zeroifnull(F.sum("count")), F.count("*")).first()
        )

    def scores(self, texts: DataFrame, frequent_units: int) -> DataFrame:
        """Return ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score`` for each ``ROW_KEY``."""
        score = F.log10((F.zeroifnull("count") + 1) / (self.tokens + self.distinct + 1))

        def score_units(units: DataFrame) -> DataFrame:
            return lookup(units, self.counts, ["unit"]).withColumns(
                {"score": score, "known": F.isnotnull("count")}
            )

        short_words = self.counts.filter(
            F.octet_length("unit") <= _MAX_FREQUENT_WORD_LENGTH
        )
        top_words = top_n_by_count(short_words, frequent_units).withColumn(
            "score", score
        )
        totals = sum_unit_scores(texts, _word_units(), top_words, score_units)
        return totals.withColumnsRenamed({"n_units": "n_tokens", "score": "base_score"})


def score_documents(
    documents: DataFrame,
    *models: PpmModel | UnigramModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    frequent_units: int = MAX_FREQUENT_UNITS,
) -> DataFrame:
    """Add the columns from each model's ``scores``, replacing existing columns with the same names.

    Every row is scored on its full text, even if its id is null or duplicated. A model trained on an empty corpus
    treats all bytes, or all words, as equally likely. ``frequent_units`` limits how much of a model is broadcast to
    every task and does not affect the scores.
    """
    packed = pack_rows(documents, id_col, text_col)
    scored, score_cols = packed.select(*ROW_KEY, ROW_COLUMN), []
    for model in models:
        scores = model.scores(packed, frequent_units)
        scored = lookup(scored, scores, ROW_KEY, "inner", probe=packed)
        score_cols += scores.drop(*ROW_KEY).columns
    return unpack_rows(scored, {name: F.col(name) for name in score_cols})


def _byte_log_prob(steps: Column) -> Column:
    """Compute a byte's log10 probability from its observed contexts, ordered longest first."""

    def make_state(probability: Column, excluded: Column, found: Column) -> Column:
        return F.struct(
            probability.alias("probability"),
            excluded.cast("long").alias("excluded"),
            found.alias("found"),
        )

    def merge(acc: Column, step: Column) -> Column:
        step_prob = F.coalesce(step["count"], step["kinds"]) / (
            step["total"] - acc["excluded"] + step["kinds"]
        )
        next_state = make_state(
            acc["probability"] * step_prob, step["excluded"], step["count"].isNotNull()
        )
        return F.when(acc["found"], acc).otherwise(next_state)

    def finish(acc: Column) -> Column:
        return F.log10(
            acc["probability"]
            / F.when(acc["found"], 1).otherwise(BYTE_VALUES - acc["excluded"])
        )

    return F.aggregate(
        steps, make_state(F.lit(1.0), F.lit(0), F.lit(False)), merge, finish
    )


def _length_marker(length: int) -> int:
    """Return the leading 1 bit that marks a packed n-gram of ``length`` bytes."""
    return BYTE_VALUES**length


def _last_bytes(ngram: Column, length: int) -> Column:
    return ngram.bitwiseAND(_length_marker(length) - 1) + _length_marker(length)


def _suffixes(ngram: Column, order: int) -> Column:
    return F.array(*(_last_bytes(ngram, length) for length in range(1, order + 2)))


def _drop_first_byte(ngram: Column, order: int) -> Column:
    lengths = range(order, -1, -1)
    return F.coalesce(
        *(
            F.when(ngram >= _length_marker(length + 1), _last_bytes(ngram, length))
            for length in lengths
        )
    )


def _context() -> Column:
    return F.shiftright("edge", 8)


def _byte_units(order: int) -> UnitSplitter:
    return UnitSplitter("long", partial(_extract_byte_ngrams, order=order))


def _extract_byte_ngrams(texts: pa.Array, order: int) -> tuple[pa.Array, np.ndarray]:
    text_bytes, offsets = to_utf8_bytes(
        pc.binary_join(to_list_array(*split_words(pc.ascii_lower(texts))), " ")
    )
    symbols = np.insert(text_bytes, offsets[1:], _BOUNDARY_BYTE)
    offsets = offsets + np.arange(len(offsets))
    ngrams = np.zeros((len(symbols), 8), np.uint8)
    ngrams[:, order + 1] = 1
    for lag in range(order + 1):
        ngrams[:, lag] = symbols
        symbols = np.roll(symbols, 1)
        symbols[offsets[:-1]] = _BOUNDARY_BYTE
    return pa.array(ngrams.view("<i8").ravel()), offsets


def _word_units() -> UnitSplitter:
    return UnitSplitter("string", _tokens)


def _tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    all_words, offsets = split_words(pc.ascii_lower(texts))
    indices = np.insert(np.arange(len(all_words)), offsets[1:], len(all_words))
    return pa.concat_arrays([all_words, pa.array([_END_TOKEN])]).take(
        indices
    ), offsets + np.arange(len(offsets))
