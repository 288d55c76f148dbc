"""Document quality filtering: two base rules, then a decision list learned from labelled documents.

Statistics and rules are built-in Spark expressions, so evaluating a corpus takes one scan and no shuffle.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import ColumnOrName, evaluate_once
from ledgerflow.llm.decision_lists import DecisionList, learn_decision_list
from ledgerflow.llm.expressions import WORD_PATTERN, let, text_or_empty, extract_words
from ledgerflow.llm.frames import (
    ROW_COLUMN,
    sample_labelled_documents,
    repartition_if_small,
    unpack_rows,
)

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SAMPLE_ROWS = 20_000
# Rejecting a good document is the costlier error, so thresholds stay this many standard deviations from good ones.
MARGIN = 3.0

REPORTED_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def compute_text_statistics(text: ColumnOrName) -> Column:
    """Return a struct of counts over the whole text. All counts are zero for null or empty text.

    The fields are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (any of ``#*$%&|<>``),
    ``n_capitals``, ``n_digits``, ``n_lines`` (non-blank lines), ``n_dup_lines`` (duplicates of an earlier line),
    ``n_stutters`` (words equal to the previous word) and ``n_repeat_words`` (words covered by an 8-gram that occurs
    more than once in the text).
    """
    content = text_or_empty(text)
    non_blank_lines = F.filter(
        F.split(content, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(content, F.lit("[#*$%&|<>]")),
            "n_capitals": F.regexp_count(content, F.lit(r"\p{Lu}")),
            "n_digits": F.regexp_count(content, F.lit("[0-9]")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_stutters": F.size(
                F.filter(words, lambda word, i: word == F.get(words, i - 1))
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(
        extract_words(content),
        lambda words: let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def build_rule_features(statistics: Column) -> dict[str, Column]:
    """Return the features available to rules. All are ratios, so rules generalize across document lengths."""

    def ratio(numerator: str, denominator: str) -> Column:
        return statistics[numerator] / F.greatest(statistics[denominator], F.lit(1))

    return {
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "stutter_share": ratio("n_stutters", "n_words"),
        "digit_share": ratio("n_digits", "word_chars"),
        "repeated_line_share": ratio("n_dup_lines", "n_lines"),
        "mean_word_length": ratio("word_chars", "n_words"),
    }


def learn_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    sample_rows: int = SAMPLE_ROWS,
    key: str = "doc_id",
    text: str = "text",
) -> DecisionList:
    """Learn rules that match documents labelled 0, using at most ``sample_rows`` labelled documents.

    If the sample lacks either class, the decision list is empty and only the base rules reject documents.
    """
    sample_df = sample_labelled_documents(
        documents, labels, label, sample_rows, key, text
    )
    features = build_rule_features(F.col("statistics"))
    statistics_df = sample_df.select(
        "id",
        "label",
        evaluate_once(compute_text_statistics("text")).alias("statistics"),
    )
    examples = sorted(
        statistics_df.select(
            F.xxhash64("id"), ~F.col("label"), *features.values()
        ).collect()
    )
    _, is_low_quality, *feature_values = (
        np.array(examples, float).reshape(-1, len(features) + 2).T
    )
    return learn_decision_list(
        dict(zip(features, feature_values, strict=True)),
        is_low_quality.astype(bool),
        MARGIN,
    )


def evaluate_quality(
    documents: DataFrame, rules: DecisionList, text: str = "text"
) -> DataFrame:
    """Add the ``REPORTED_STATISTICS``, ``base_failed``, ``kept`` and ``rejected_by`` (the rule's description).

    A document fails the base rules if it has fewer than 20 words (including null and empty text) or more than 30
    percent of its words are in repeated n-grams. Rows are evaluated independently, including duplicates. Existing
    columns with the same names are overwritten.
    """
    statistics = F.col("statistics")
    reason = F.col("rejected_by")
    result_cols = {
        "base_failed": _base_rejection_reason(statistics).isNotNull(),
        "kept": reason.isNull(),
        "rejected_by": reason,
    }
    return unpack_rows(
        _apply_quality_rules(documents, rules, text),
        {name: statistics[name] for name in REPORTED_STATISTICS} | result_cols,
    )


def drop_low_quality(
    documents: DataFrame, rules: DecisionList, text: str = "text"
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, unchanged."""
    return unpack_rows(
        _apply_quality_rules(documents, rules, text).filter(F.isnull("rejected_by"))
    )


def _apply_quality_rules(
    documents: DataFrame, rules: DecisionList, text: str
) -> DataFrame:
    statistics_df = repartition_if_small(documents).select(
        F.struct("*").alias(ROW_COLUMN),
        evaluate_once(compute_text_statistics(text)).alias("statistics"),
    )
    statistics = F.col("statistics")
    reason = F.coalesce(
        _base_rejection_reason(statistics),
        rules.first_match(build_rule_features(statistics)),
    )
    return statistics_df.withColumn("rejected_by", reason)


def _base_rejection_reason(statistics: Column) -> Column:
    n_words = statistics["n_words"]
    is_repetitive = 100 * statistics["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    return F.when(n_words < MIN_WORDS, "too short").when(
        is_repetitive, "too repetitive"
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting the n-grams so that duplicates are adjacent."""
    starts = F.sequence(F.lit(1), F.size(words) - (REPEAT_WINDOW - 1))
    ngrams_expr = F.transform(
        starts, lambda start: F.concat_ws(" ", F.slice(words, start, REPEAT_WINDOW))
    )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                F.get(sorted_ngrams, i - 1)["words"],
                F.get(sorted_ngrams, i + 1)["words"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(dup_starts: Column) -> Column:
        increments = F.transform(
            dup_starts,
            lambda start, i: F.least(
                start - F.get(dup_starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_from_ngrams(ngrams: Column) -> Column:
        indexed = F.transform(
            ngrams,
            lambda ngram, start: F.struct(ngram.alias("words"), start.alias("start")),
        )
        all_distinct = F.size(F.array_distinct(ngrams)) == F.size(ngrams)
        return F.when(all_distinct, 0).otherwise(
            let(let(F.sort_array(indexed), find_duplicate_starts), count_covered_words)
        )

    return F.when(
        F.size(words) > REPEAT_WINDOW, let(ngrams_expr, count_from_ngrams)
    ).otherwise(0)
