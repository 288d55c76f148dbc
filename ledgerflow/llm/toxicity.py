"""Toxicity scoring with a weighted lexicon, either hand-written or learned from labels.

Text is normalized, then a single Aho-Corasick automaton matches all terms and exception phrases. The weights of
terms outside those phrases are summed, divided by the text length, and mapped to a probability.
"""

import heapq
import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from statistics import median_low

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import ColumnOrName
from ledgerflow.llm.arrays import rebatch_by_text_size
from ledgerflow.llm.expressions import text_or_empty
from ledgerflow.llm.folding import extract_normalized_words, generate_spelling_variants
from ledgerflow.llm.frames import (
    prepare_for_python_workers,
    sample_labelled_documents,
    stored,
)

# Benign phrases containing words that are often used as insults.
ALLOWED_PHRASES = (
    "class clown",
    "clown fish",
    "idiot proof",
    "pond scum",
    "soap scum",
    "trash bag",
    "trash can",
)

SAMPLE_ROWS = 40_000
# Added to every word count so that one match in a very short text does not outweigh many in a long one.
DAMPING_WORDS = 100

_STEM_LENGTHS = range(4, 10)
_MIN_TOXIC_USES, _MIN_LIFT = 3, 8.0
_SHINGLE_WORDS, _SKETCH_SHINGLES = 3, 9
_SWEEPS, _PENALTY, _MAX_STEP = 60, 0.1, 2.0
_COUNT_COLUMNS = ("clean", "toxic", "clean_share", "toxic_share")
# Sample weights are fixed-point integers so that their sums do not depend on row order.
_WEIGHT_SCALE = 1 << 24


@dataclass(frozen=True)
class Lexicon:
    """A weighted lexicon. Each key of ``weights`` is a word, a phrase, or a prefix marked by a trailing ``*``.

    Matches inside any of the ``exceptions`` are ignored. ``bias`` is the log-odds of a text with no matches.
    """

    weights: Mapping[str, float]
    bias: float = -4.0
    exceptions: Sequence[str] = ALLOWED_PHRASES


class TermMatcher:
    """Matches terms on word boundaries in a single pass over a text."""

    def __init__(self, terms: Sequence[str], exceptions: Sequence[str]):
        self._automaton = ahocorasick.Automaton()
        for term_index, phrase in [
            *enumerate(terms),
            *((None, phrase) for phrase in exceptions),
        ]:
            if normalized := " ".join(extract_normalized_words(phrase)):
                for pattern in generate_spelling_variants(
                    f" {normalized}" if phrase.endswith("*") else f" {normalized} "
                ):
                    self._automaton.add_word(pattern, (term_index, len(pattern)))
        self._automaton.make_automaton()

    def densities(self, text: str) -> dict[int, float]:
        """Return the matches per hundred words for each term in the text, keyed by term index."""
        words = extract_normalized_words(text)
        matched_terms = []
        matches = (
            self._automaton.iter(f" {' '.join(words)} ") if len(self._automaton) else ()
        )
        # Scan right to left, longest match first, so an exception phrase is seen before the terms it contains.
        exception_start = math.inf
        for end, (term_index, length) in sorted(
            matches, key=lambda match: (-match[0], -match[1][1])
        ):
            if term_index is None:
                exception_start = min(exception_start, end - length)
            elif end - length < exception_start:
                matched_terms.append(term_index)
        return {
            term_index: 100 * count / (len(words) + DAMPING_WORDS)
            for term_index, count in Counter(matched_terms).items()
        }


def toxicity_probability(text: ColumnOrName, lexicon: Lexicon) -> Column:
    """Return the probability that a whole text is toxic. Null and empty texts are scored as having no matches."""
    terms = list(lexicon.weights)
    weights = list(lexicon.weights.values())

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = TermMatcher(terms, lexicon.exceptions)
        for texts in batches:
            densities_per_text = (
                matcher.densities(content.as_py()).items() for content in texts
            )
            weighted_sums = [
                sum(weights[term_index] * density for term_index, density in densities)
                for densities in densities_per_text
            ]
            yield pa.array(_sigmoid(lexicon.bias + np.array(weighted_sums, float)))

    return score(text_or_empty(text))


def score_toxicity(
    documents: DataFrame, lexicon: Lexicon, text: str = "text"
) -> DataFrame:
    """Add ``score`` (see ``toxicity_probability``) and ``predicted`` (1 if the score is at least 0.5, else 0).

    Rows are scored independently, including duplicates. Existing columns with these names are overwritten.
    """
    scored = prepare_for_python_workers(documents).withColumn(
        "score", toxicity_probability(text, lexicon)
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def learn_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    exceptions: Sequence[str] = ALLOWED_PHRASES,
    sample_rows: int = SAMPLE_ROWS,
    key: str = "doc_id",
    text: str = "text",
) -> Lexicon:
    """Learn terms and weights from at most ``sample_rows`` labelled documents.

    Words and stems overrepresented in toxic documents are candidates, and an L1-regularized logistic regression
    selects among them. Texts are deduplicated within each label. Returns an empty lexicon if there are no toxic
    examples.
    """
    labelled = sample_labelled_documents(
        documents, labels, label, sample_rows, key, text
    )
    sample = stored(
        labelled.groupBy("label", "text").agg(F.min("id").alias("id")),
        "toxicity-examples",
    )
    terms = _find_candidate_terms(prepare_for_python_workers(sample))

    @F.arrow_udf("array<struct<term: int, density: double>>")
    def find_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = TermMatcher(terms, exceptions)
        match_type = pa.struct({"term": pa.int32(), "density": pa.float64()})
        for texts in batches:
            yield pa.array(
                [list(matcher.densities(content.as_py()).items()) for content in texts],
                pa.list_(match_type),
            )

    examples = (
        prepare_for_python_workers(sample)
        .select("id", "label", find_terms("text").alias("hits"))
        .toArrow()
        .sort_by("id")
    )
    weights, bias = _fit_logistic_regression(
        examples["hits"].combine_chunks(),
        np.asarray(examples["label"], float),
        len(terms),
    )
    return Lexicon(
        {term: weight for term, weight in zip(terms, weights, strict=True) if weight},
        bias,
        exceptions,
    )


def _find_candidate_terms(sample: DataFrame) -> list[str]:
    """Return the words, and stems shared by several words, that are strongly overrepresented in toxic documents.

    Near-duplicates of one long text would make all other words look rare, so document frequency is computed both
    raw and weighted, with near-duplicates counting once in total. High lift on either qualifies a term, and the
    weighted counts determine the ranking.
    """
    sample_weights = _compute_sample_weights(sample)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            counts = {name: Counter() for name in _COUNT_COLUMNS}
            for row in batch.to_pylist():
                class_name = "toxic" if row["label"] else "clean"
                weight = sample_weights[row["id"]]
                distinct_words = set(extract_normalized_words(row["text"]))
                counts[class_name].update(distinct_words)
                counts[f"{class_name}_share"].update(
                    dict.fromkeys(distinct_words, weight)
                )
            if batch_words := list(counts["clean"].keys() | counts["toxic"].keys()):
                yield pa.record_batch(
                    {"word": batch_words}
                    | {
                        name: [counts[name][word] for word in batch_words]
                        for name in counts
                    }
                )

    partial_counts = sample.mapInArrow(
        count_words,
        ", ".join(["word string", *(f"{name} long" for name in _COUNT_COLUMNS)]),
    )
    sum_exprs = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    vocabulary = stored(
        partial_counts.groupBy("word").agg(*sum_exprs), "toxicity-words"
    )
    totals = vocabulary.agg(*sum_exprs).first()
    if not totals.toxic:
        return []

    def compute_lift(clean_col: str, toxic_col: str, scale: int) -> Column:
        return (
            F.col(toxic_col)
            / totals[toxic_col]
            / ((F.col(clean_col) + scale / 2) / (totals[clean_col] + scale / 2))
        )

    word, toxic_count = F.col("word"), F.col("toxic")
    length = F.col("length")
    next_char = F.when(toxic_count > 0, F.substr(word, length + 1, F.lit(1)))
    stems = (
        vocabulary.withColumn("length", F.explode(F.lit(list(_STEM_LENGTHS))))
        .filter(length <= F.length(word))
        .groupBy(F.concat(F.left(word, length), F.lit("*")).alias("word"))
        .agg(*sum_exprs, (F.min(next_char) < F.max(next_char)).alias("branches"))
        .filter("branches")
    )
    raw_lift = compute_lift("clean", "toxic", 1)
    weighted_lift = compute_lift("clean_share", "toxic_share", _WEIGHT_SCALE)
    is_candidate = (toxic_count >= _MIN_TOXIC_USES) & (
        F.greatest(raw_lift, weighted_lift) >= _MIN_LIFT
    )
    candidates = vocabulary.unionByName(stems.drop("branches")).filter(is_candidate)
    return [
        row.word
        for row in candidates.orderBy(
            F.desc(F.col("toxic_share") * F.log(weighted_lift)), "word"
        ).collect()
    ]


def _compute_sample_weights(sample: DataFrame) -> dict[object, int]:
    """Return sample weights by id, splitting ``_WEIGHT_SCALE`` among near-duplicates with the same label.

    Duplicate counts are estimated as the median frequency of the shingle hashes in a text's bottom-k MinHash sketch.
    """

    def compute_sketch(content: bytes) -> list[int]:
        words = content.lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(_SHINGLE_WORDS)), strict=False
        )
        return heapq.nsmallest(
            _SKETCH_SHINGLES,
            {xxhash.xxh64_intdigest(b" ".join(shingle)) >> 1 for shingle in shingles},
        )

    @F.arrow_udf("array<long>")
    def compute_sketches(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_sketch(content.as_py()) for content in texts], pa.list_(pa.int64())
        )

    rows = (
        sample.select(
            "id",
            "label",
            compute_sketches(F.col("text").cast("binary")).alias("sketch"),
        )
        .toArrow()
        .to_pylist()
    )
    shingle_counts = Counter(
        (row["label"], shingle) for row in rows for shingle in row["sketch"]
    )
    duplicate_counts = {
        row["id"]: median_low(
            [shingle_counts[row["label"], shingle] for shingle in row["sketch"]] or [1]
        )
        for row in rows
    }
    return {
        doc_id: _WEIGHT_SCALE // count for doc_id, count in duplicate_counts.items()
    }


def _fit_logistic_regression(
    matches: pa.ListArray, labels: np.ndarray, num_terms: int
) -> tuple[list[float], float]:
    """Fit non-negative weights and a bias by coordinate descent with Newton steps."""
    term_indices, densities = (
        field.to_numpy() for field in matches.flatten().flatten()
    )
    row_indices = matches.value_parent_indices().to_numpy()
    matches_by_term = np.split(
        np.argsort(term_indices, kind="stable"),
        np.bincount(term_indices, minlength=num_terms).cumsum(),
    )
    sparse_columns = [
        (row_indices[match_indices], densities[match_indices])
        for match_indices in matches_by_term[:num_terms]
    ]

    def newton_step(gradient: float, hessian: float) -> float:
        return float(np.clip(gradient / (hessian + 1e-9), -_MAX_STEP, _MAX_STEP))

    weights = [0.0] * num_terms
    weighted_sums = np.zeros(len(labels))
    bias = 0.0
    for _ in range(_SWEEPS):
        # Three pseudo-observations with no matches (one toxic, two clean) keep the bias finite.
        probabilities = _sigmoid(bias + np.pad(weighted_sums, (0, 3)))
        bias += newton_step(
            labels.sum() + 1 - probabilities.sum(), probabilities @ (1 - probabilities)
        )
        for term_index, (rows, density) in enumerate(sparse_columns):
            probabilities = _sigmoid(bias + weighted_sums[rows])
            gradient = density @ (labels[rows] - probabilities) - _PENALTY
            if gradient > 0 or weights[term_index]:
                delta = max(
                    newton_step(
                        gradient, density**2 @ (probabilities * (1 - probabilities))
                    ),
                    -weights[term_index],
                )
                weights[term_index] += delta
                weighted_sums[rows] += delta * density
    return weights, bias


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
