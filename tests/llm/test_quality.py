"""Tests for text statistics against a reference implementation, and for learned rules on held-out rows."""

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from ledgerflow.llm.decision_lists import DecisionList, Threshold, learn_decision_list
from ledgerflow.llm.quality import (
    REPORTED_STATISTICS,
    drop_low_quality,
    evaluate_quality,
    learn_quality_rules,
)
from ledgerflow.llm.queries import read_table
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    has_conflicting_columns_intact,
    make_edge_case_documents,
    generate_text,
    split,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_physical_plan

LABEL_SCHEMA = "doc_id long, quality int"


def compute_reference_statistics(text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
        not failed,
    )


def test_statistics_and_base_rules_match_reference(frame):
    passage = generate_text("nine", 9)
    edge_cases = [
        "a " * 8,
        "a " * 9,
        generate_text(1, 19),
        generate_text(1, 20),
        "x\nx\n \n \nx \nx\r\n",
    ]
    edge_cases += [
        f"{passage} {generate_text('rest', filler_length)} {passage}"
        for filler_length in (41, 42)
    ]
    documents = [*enumerate(edge_cases), *make_edge_case_documents()]
    input_df = with_conflicting_columns(frame(documents, DOCUMENT_SCHEMA)).withColumn(
        "kept", F.lit("replaced")
    )
    evaluated = evaluate_quality(input_df, DecisionList()).collect()
    columns = ("doc_id", *REPORTED_STATISTICS, "base_failed", "kept")
    assert_rows(
        [[row[name] for name in columns] for row in evaluated],
        [(k, *compute_reference_statistics(t)) for k, t in documents],
    )
    assert has_conflicting_columns_intact(evaluated)


def test_sequential_covering_learns_conjunction_and_second_rule_despite_label_noise():
    rng = np.random.default_rng(1)
    train, holdout = ({name: rng.random(3000) for name in "abcd"} for _ in range(2))

    def compute_labels(features):
        return (features["a"] > 0.6) & (features["b"] <= 0.5) | (features["c"] > 0.9)

    model = learn_decision_list(
        train, compute_labels(train) ^ (rng.random(3000) < 0.02)
    )
    predicted = np.any(
        [
            np.all([condition.holds(holdout) for condition in rule], axis=0)
            for rule in model.rules
        ],
        axis=0,
    )
    assert (predicted == compute_labels(holdout)).mean() > 0.99 and len(
        model.rules
    ) <= 5


def test_margin_prefers_well_separated_rules_over_single_narrow_margin_rule():
    classes = np.repeat([0, 1, 2], [200, 30, 30])
    noise = np.random.default_rng(2).random((3, 260))
    features = {
        "narrow": noise[0] + (classes > 0),
        "one": noise[1] + 9 * (classes == 1),
        "two": noise[2] + 9 * (classes == 2),
    }
    for margin, expected_features in ((0, {"narrow"}), (3, {"one", "two"})):
        model = learn_decision_list(features, classes > 0, margin)
        assert {
            condition.feature for rule in model.rules for condition in rule
        } == expected_features


def test_rule_has_at_most_one_lower_and_upper_bound_per_feature():
    for seed in range(20):
        values, noise = np.random.default_rng(seed).random((2, 600))
        model = learn_decision_list({"a": values}, values + 0.3 * noise > 0.8)
        assert model.rules and all(
            len({condition.above for condition in rule}) == len(rule)
            for rule in model.rules
        )


def test_reports_first_matching_rule(frame):
    rules = DecisionList(
        [[Threshold("a", True, 1), Threshold("b", False, 5)], [Threshold("a", True, 0)]]
    )
    matched_rule = rules.first_match({name: F.col(name) for name in "ab"})
    result_df = frame([(2, 5), (2, 6), (0, 0)], "a int, b int").select(
        "b", matched_rule
    )
    assert_rows(result_df, [(5, "a > 1 and b <= 5"), (6, "a > 0"), (0, None)])


def test_learned_rules_generalize_to_held_out_documents(spark, bank):
    documents_df = read_table(spark, bank, "documents")
    labels_df = read_table(spark, bank, "labels")
    rules = learn_quality_rules(documents_df, labels_df.filter("doc_id % 2 = 0"))
    holdout_df = (
        evaluate_quality(documents_df, rules)
        .join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
        .filter("NOT base_failed")
    )
    keep_rates = dict(
        holdout_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.97 and keep_rates[0] < 0.15


def test_learns_no_rules_without_examples_of_both_classes(frame):
    documents_df = frame(make_edge_case_documents(), DOCUMENT_SCHEMA)
    for labels in ([], [(2000, 0), (2000, 0), (None, 1), (1000, None), (7, 1)]):
        assert (
            learn_quality_rules(documents_df, frame(labels, LABEL_SCHEMA))
            == DecisionList()
        )
    assert_rows(evaluate_quality(frame([], DOCUMENT_SCHEMA), DecisionList()), [])


def test_filter_computes_statistics_once_without_python_udfs_or_shuffle(
    spark, frame, tmp_path
):
    frame(make_edge_case_documents(), DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents")
    )
    rules = DecisionList(
        [
            [Threshold("capital_share", True, 0.5)],
            [Threshold("symbols_per_word", True, 0.5)],
        ]
    )
    plan = get_physical_plan(
        drop_low_quality(spark.read.parquet(str(tmp_path / "documents")), rules)
    )
    assert (
        not re.search("Python|Arrow|Exchange", plan) and plan.count("[#*$%&|<>]") == 1
    )
