"""Test the unigram and PPM models against textbook reference implementations."""

import math
from collections import Counter, defaultdict

import pytest

from ledgerflow.llm.language_models import PpmModel, UnigramModel, score_documents
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    has_conflicting_columns_intact,
    lower_ascii,
    make_edge_case_documents,
    generate_text,
    split,
    with_conflicting_columns,
)
from tests.support import assert_rows

MODEL_ORDER = 3
TRAINING_DOCUMENTS = [
    (1, generate_text(1, 400)),
    (2, generate_text(2, 300).upper()),
    (3, None),
    (4, "one two"),
    (4, "one two"),
]


def get_context_byte_pairs(text):
    padded = (
        b"\xff" * MODEL_ORDER + " ".join(split(lower_ascii(text))).encode() + b"\xff"
    )
    return [
        (padded[index - MODEL_ORDER : index], padded[index])
        for index in range(MODEL_ORDER, len(padded))
    ]


def build_reference_ppm(training_documents):
    counts_by_context = defaultdict(Counter)
    for context, byte in (
        pair for _, text in training_documents for pair in get_context_byte_pairs(text)
    ):
        for offset in range(MODEL_ORDER + 1):
            counts_by_context[context[offset:]][byte] += 1

    def probability(context, byte):
        excluded, escape_prob = set(), 1.0
        for byte_counts in filter(
            None,
            (counts_by_context[context[offset:]] for offset in range(MODEL_ORDER + 1)),
        ):
            total = sum(
                count for symbol, count in byte_counts.items() if symbol not in excluded
            ) + len(byte_counts)
            if byte in byte_counts:
                return escape_prob * byte_counts[byte] / total
            escape_prob, excluded = escape_prob * len(
                byte_counts
            ) / total, excluded | set(byte_counts)
        return escape_prob / (256 - len(excluded))

    return probability


def expected_scores(training_documents, documents):
    probability = build_reference_ppm(training_documents)
    counts = Counter(
        token
        for _, text in training_documents
        for token in [*split(lower_ascii(text)), None]
    )
    for doc_id, text in documents:
        tokens = [*split(lower_ascii(text)), None]
        unigram_score = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in tokens
        )
        ppm_score = sum(
            count * math.log10(probability(*pair))
            for pair, count in Counter(get_context_byte_pairs(text)).items()
        )
        yield doc_id, len(tokens), sum(
            token in counts for token in tokens
        ), unigram_score, ppm_score


def extract_scores(scored_rows):
    return [
        (row.doc_id, row.n_tokens, row.n_known, row.base_score, row.score)
        for row in scored_rows
    ]


@pytest.fixture(scope="module")
def models(frame):
    return UnigramModel.train(
        frame(TRAINING_DOCUMENTS, DOCUMENT_SCHEMA)
    ), PpmModel.train(frame(TRAINING_DOCUMENTS, DOCUMENT_SCHEMA), MODEL_ORDER)


@pytest.mark.parametrize("context", [b"\xff\xff\xff", b"an ", b"?an", b"???"])
def test_next_byte_probabilities_sum_to_one(context):
    probability = build_reference_ppm(TRAINING_DOCUMENTS)
    assert sum(probability(context, byte) for byte in range(256)) == pytest.approx(1)


@pytest.mark.parametrize("frequent_units", [0, 200])
def test_scores_match_reference_regardless_of_broadcast_size(
    frame, models, frequent_units
):
    documents = [*TRAINING_DOCUMENTS, *make_edge_case_documents()]
    documents_df = with_conflicting_columns(
        frame(documents, DOCUMENT_SCHEMA)
    ).selectExpr("*", "'replaced' AS score")
    scored_rows = score_documents(
        documents_df, *models, frequent_units=frequent_units
    ).collect()
    assert_rows(
        extract_scores(scored_rows), expected_scores(TRAINING_DOCUMENTS, documents)
    )
    assert has_conflicting_columns_intact(scored_rows)


def test_unseen_text_scores_higher_than_reversed_text(frame, models, as_if_large):
    text = generate_text("unseen", 200)
    scored_df = score_documents(
        frame([(1, text), (2, text[::-1])], DOCUMENT_SCHEMA), models[1]
    )
    scores = dict(scored_df.select("doc_id", "score").collect())
    assert scores[2] < 2 * scores[1] < 0


def test_empty_training_set_yields_uniform_distribution(frame):
    empty_df = frame([], DOCUMENT_SCHEMA)
    documents = [(1, "a b"), (2, None)]
    empty_models = UnigramModel.train(empty_df), PpmModel.train(empty_df, MODEL_ORDER)
    scored_rows = score_documents(
        frame(documents, DOCUMENT_SCHEMA), *empty_models
    ).collect()
    assert_rows(extract_scores(scored_rows), expected_scores([], documents))
    assert_rows(score_documents(empty_df, *empty_models), [])
