"""Tests for the built-in queries against their reference SQL, and for each pipeline stage."""

import hashlib
from collections import Counter

import duckdb
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerflow.llm import queries, queries_sql
from ledgerflow.llm.__main__ import main
from ledgerflow.llm.frames import stored
from ledgerflow.llm.vocabulary import resolve_tokenizer_path
from tests.llm.corpora import (
    has_conflicting_columns_intact,
    make_edge_case_documents,
    generate_text,
    split,
    with_conflicting_columns,
)
from tests.support import assert_rows

CORPUS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABEL_SCHEMA = "doc_id long, quality int, toxic int"


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.quality_verdicts, queries_sql.QUALITY_STATISTICS),
        (queries.repeated_passages, queries_sql.TEXTS_WITHOUT_REPEATED_PASSAGES),
        (queries.source_mix, queries_sql.SOURCE_TARGETS),
    ],
    ids=["quality", "passages", "mix"],
)
def test_query_matches_reference_sql(spark, bank, query, sql):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS SELECT * FROM '{bank}/documents.parquet'"
    )
    expected = connection.sql(sql)
    assert_rows(query(spark, bank).select(*expected.columns), expected.fetchall())


def test_cli_writes_result_as_plain_parquet(spark, bank, tmp_path):
    main(["page_texts", "--data", bank, "--output", str(tmp_path / "texts")], spark)
    assert (
        spark.read.parquet(str(tmp_path / "texts")).count()
        == queries.read_table(spark, bank, "pages").count()
    )


def test_pipeline_applies_each_stage_and_preserves_clean_documents(
    spark, frame, tmp_path
):
    clean = {doc_id: generate_text(f"clean {doc_id}", 120) for doc_id in range(40)}
    low_quality = {
        doc_id: generate_text(doc_id, 80).replace(" ", "### ")
        for doc_id in range(40, 55)
    }
    passage = generate_text("passage", 55)
    duplicates = {
        60: clean[0].replace(" ", "  "),
        61: f"{generate_text(61, 200)} {passage}",
        62: f"{passage} {generate_text(62, 200)}",
    }
    texts = [
        *clean.items(),
        *low_quality.items(),
        *duplicates.items(),
        (63, passage),
        *make_edge_case_documents(),
    ]
    rows = [
        (doc_id, text, None, [None, "a", "b"][(doc_id or 0) % 3], len(text or ""))
        for doc_id, text in texts
    ]
    frame(
        [(doc_id, int(doc_id < 40), 0) for doc_id in range(10, 50)], LABEL_SCHEMA
    ).write.parquet(f"{tmp_path}/labels.parquet")

    documents_df = with_conflicting_columns(frame(rows, CORPUS_SCHEMA))
    stage_outputs = []
    input_dtypes = documents_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert documents_df.dtypes == input_dtypes
        documents_df = stored(stage(spark, documents_df, str(tmp_path)), name)
        stage_outputs.append(documents_df.collect())
    filtered, deduplicated, passages_removed, mixed, encoded = stage_outputs

    def count_dropped_by_id(before, after):
        return Counter(row[0] for row in before) - Counter(row[0] for row in after)

    assert count_dropped_by_id(rows, filtered).keys() == {
        *low_quality,
        None,
        *range(1000, 1009),
    }
    assert count_dropped_by_id(filtered, deduplicated) == {60: 1, 2000: 1}
    assert count_dropped_by_id(deduplicated, passages_removed) == {63: 1}
    changed = {
        row.doc_id: split(row.text) for row in set(passages_removed) - set(deduplicated)
    }
    assert changed == {doc_id: split(generate_text(doc_id, 200)) for doc_id in (61, 62)}
    assert all(row.n_chars == len(row.text) for row in passages_removed)
    assert (
        set(mixed) <= set(passages_removed)
        and max(Counter(mixed).values()) > 1
        and has_conflicting_columns_intact(mixed)
    )

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER_FILE))
    tokenized = [
        (row.doc_id, tokenizer.encode(row.text, add_special_tokens=False).ids)
        for row in mixed
    ]
    expected = [
        (doc_id, hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(), ids)
        for doc_id, ids in tokenized
    ]
    assert_rows([(row.doc_id, row.ids_sha256, row.ids) for row in encoded], expected)


def test_pipeline_handles_empty_corpus(spark, frame, tmp_path):
    frame([], CORPUS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    frame([], LABEL_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    assert_rows(corpus_pipeline.run(spark, str(tmp_path)), [])
