"""Tests for obfuscated term matching, and for learned lexicons on held-out documents. The insults are synthetic."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm.queries import read_table, toxicity_scores
from ledgerflow.llm.toxicity import Lexicon, TermMatcher, learn_lexicon, score_toxicity
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    has_conflicting_columns_intact,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows

LABEL_SCHEMA = "doc_id long, toxic int"
TERMS = ["idiot", "loser", "worthless", "trash", "stupid*", "shut up", "ass"]


def find_matched_terms(text):
    return {
        TERMS[index]
        for index in TermMatcher(TERMS, ["trash can", "empty the trash"]).densities(
            text
        )
    }


@pytest.mark.parametrize(
    ("text", "term"),
    [
        ("You IDIOT!!!", "idiot"),
        ("1d10t", "idiot"),
        ("id!ot$$$", "idiot"),
        ("іdіоt", "idiot"),
        ("id\u200biot", "idiot"),
        ("ｉｄｉｏｔ", "idiot"),
        ("@10ser", "loser"),
        ("w0rth1e$$.", "worthless"),
        ("$tupidly", "stupid*"),
        ("shut,\n up", "shut up"),
        ("trash can trash", "trash"),
        ("trash canal", "trash"),
    ],
)
def test_matches_obfuscated_terms(text, term):
    assert find_matched_terms(text) == {term}


@pytest.mark.parametrize(
    "text",
    ["closer", "idiots", "classic", "room 455", "a Tr4sh  can", "Empty the trash.", ""],
)
def test_ignores_other_words_numbers_and_allowlisted_phrases(text):
    assert find_matched_terms(text) == set()


def test_same_matches_score_lower_in_longer_text(frame):
    documents = [
        (1, "idiot loser " + generate_text(1, 20)),
        (2, "idiot loser " + generate_text(1, 3000)),
        *make_edge_case_documents(),
    ]
    input_df = with_conflicting_columns(frame(documents, DOCUMENT_SCHEMA)).withColumn(
        "score", F.lit("replaced")
    )
    scored = score_toxicity(input_df, Lexicon({"idiot": 4.0, "loser": 2.0})).collect()
    assert len(scored) == len(documents) and all(0 < row.score < 1 for row in scored)
    assert [row.doc_id for row in scored if row.predicted] == [1]
    assert has_conflicting_columns_intact(scored)


def test_learned_stem_matches_unseen_word_forms(frame):
    toxic = [
        (
            doc_id,
            f"{generate_text(doc_id, 60)} zorg{'abcdefgh'[doc_id % 8]} zorg{'ijklm'[doc_id % 5]}",
        )
        for doc_id in range(20)
    ]
    clean = [(doc_id, generate_text(doc_id, 60)) for doc_id in range(20, 120)]
    labels_df = frame(
        [(doc_id, int(doc_id < 20)) for doc_id in range(120)], LABEL_SCHEMA
    )
    lexicon = learn_lexicon(frame([*toxic, *clean], DOCUMENT_SCHEMA), labels_df)
    holdout_df = frame(
        [(1, f"Z0RGUL {generate_text('a', 60)} zorgy"), (2, generate_text("b", 60))],
        DOCUMENT_SCHEMA,
    )
    assert_rows(
        score_toxicity(holdout_df, lexicon).select("doc_id", "predicted"),
        [(1, 1), (2, 0)],
    )


def test_evaluates_all_candidate_terms_regardless_of_count(frame):
    insults = ["".join(letters) for letters in product("bcdfghjkmnpqrs", repeat=3)]
    toxic = [" ".join([*insults[:-1], "x" * i]) for i in range(1, 6)]
    toxic += [f"{insults[-1]} {insults[-1]} {'x' * i}" for i in range(1, 4)]
    documents = list(
        enumerate([*toxic, *(generate_text(seed, 400) for seed in range(100))])
    )
    labels_df = frame(
        [(doc_id, int(doc_id < len(toxic))) for doc_id, _ in documents], LABEL_SCHEMA
    )
    assert (
        insults[-1]
        in learn_lexicon(frame(documents, DOCUMENT_SCHEMA), labels_df).weights
    )


@pytest.mark.parametrize("changed_words", [0, 1, 100])
def test_learns_insults_despite_near_duplicates_of_long_toxic_text(
    frame, changed_words
):
    original = f"{generate_text('long', 5000)} {'zorg ' * 50}".split()

    def make_near_duplicate(seed):
        changed_positions = set(
            random.Random(seed).sample(range(len(original)), changed_words)
        )
        return " ".join(
            "an" if pos in changed_positions else word
            for pos, word in enumerate(original)
        )

    toxic = [
        *(f"{generate_text(seed, 60)} {TERMS[seed % 2]}" for seed in range(20)),
        *map(make_near_duplicate, range(300)),
    ]
    documents = list(
        enumerate([*toxic, *(generate_text(seed, 60) for seed in range(20, 420))])
    )
    labels_df = frame(
        [(doc_id, int(doc_id < len(toxic))) for doc_id, _ in documents], LABEL_SCHEMA
    )
    lexicon = learn_lexicon(frame(documents, DOCUMENT_SCHEMA), labels_df)
    holdout_df = frame(
        [
            (1, f"idiot {generate_text('a', 60)}"),
            (2, f"loser {generate_text('b', 60)}"),
            (3, generate_text("c", 60)),
        ],
        DOCUMENT_SCHEMA,
    )
    assert_rows(
        score_toxicity(holdout_df, lexicon).select("doc_id", "predicted"),
        [(1, 1), (2, 1), (3, 0)],
    )


def test_flags_nothing_without_toxic_training_examples(frame):
    for documents, labels in (
        ([], []),
        (make_edge_case_documents(), [(1000, 0), (2000, 0), (None, 1), (1003, None)]),
    ):
        input_df = frame(documents, DOCUMENT_SCHEMA)
        scored_df = score_toxicity(
            input_df, learn_lexicon(input_df, frame(labels, LABEL_SCHEMA))
        )
        assert_rows(scored_df.select("predicted"), [(0,)] * len(documents))


def test_classifies_held_out_documents(spark, large_bank):
    labels_df = read_table(spark, large_bank, "labels")
    scored_df = (
        toxicity_scores(spark, large_bank).filter("held_out").join(labels_df, "doc_id")
    )
    flag_rates = dict(scored_df.groupBy("toxic").agg(F.avg("predicted")).collect())
    assert flag_rates[1] > 0.9 and flag_rates[0] < 0.02
