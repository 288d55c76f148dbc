"""Tests for publishing to fixed paths: what a plain Parquet reader sees, and how often schemas are inferred."""

import math
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader

from ledgerflow.layouts import ACCOUNTS, CUSTOMERS
from ledgerflow.plans.publishing import GOLD, publish
from ledgerflow.queries.curation import publish_plain_tables
from ledgerflow.queries.curation_sql import PUBLISHED_METRICS
from ledgerflow.sources.csv import write_csv
from tests.support import assert_matches_sql, assert_rows

SCHEMAS = {spec.name: spec.schema for spec in (ACCOUNTS, CUSTOMERS)}

# Synthetic customers and accounts.
EXTRACTS = {
    "accounts": [
        *[("A1", "C1", 10.0, "savings", "2024-01-31")] * 2,
        ("A2", "C1", 5.0, None, "not a date"),
        ("A3", "c1", 7.0, "savings", None),
        ("A4", None, 1.0, "savings", None),
        ("A5", "C1", math.nan, "savings", None),
        ("A6", "C2", 2.0, "savings", None),
    ],
    "customers": [
        *[("C1", "Ana", None, "ana@example.com", None, None, "1990-05-01")] * 2,
        ("C2", "Bo", None, "", None, None, None),
        (None, "Cy", None, "cy@example.com", None, None, None),
    ],
}
INITIAL_GOLD_ROWS = [("A1", 25.0)] * 4 + [("A2", 25.0)] * 2


@pytest.fixture
def paths(tmp_path):
    return {
        name: str(tmp_path / "published tables" / name) for name in (*SCHEMAS, GOLD)
    }


@pytest.fixture
def publish_rows(spark, frame, paths, tmp_path_factory):
    """Return a function that writes rows, keyed by table name, as CSV extracts and publishes them."""

    def run(extracts):
        extract_dir = tmp_path_factory.mktemp("extracts")
        for name, rows in extracts.items():
            write_csv(frame(rows, SCHEMAS[name]), str(extract_dir / name))
        return publish(
            spark, {name: str(extract_dir / name) for name in extracts}, paths
        )

    return run


@pytest.fixture
def inferred(monkeypatch):
    """Record the names of Parquet directories read without a schema. Each triggers a Spark job to infer it."""
    names, readers_with_schema = [], []
    original_schema = DataFrameReader.schema
    original_parquet = DataFrameReader.parquet

    def spy_schema(reader, schema):
        readers_with_schema.append(reader)
        return original_schema(reader, schema)

    def spy_parquet(reader, *input_paths, **options):
        if reader not in readers_with_schema:
            names.extend(Path(path).name for path in input_paths)
        return original_parquet(reader, *input_paths, **options)

    monkeypatch.setattr(DataFrameReader, "schema", spy_schema)
    monkeypatch.setattr(DataFrameReader, "parquet", spy_parquet)
    return names


@pytest.mark.parametrize("tables", ["awkward_bank", "empty_bank"])
def test_schema_is_inferred_only_for_tables_not_written_by_load(
    request, spark, tables, inferred
):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        publish_plain_tables(spark, data_dir), PUBLISHED_METRICS, data_dir
    )
    assert inferred == ["customers"]


def test_returned_tables_match_plain_parquet_reads(spark, publish_rows, paths):
    published = publish_rows(EXTRACTS)
    assert published.keys() == paths.keys()
    for name, path in paths.items():
        parquet_df = spark.read.parquet(path)
        assert published[name].schema == parquet_df.schema
        assert sorted(published[name].inputFiles()) == sorted(parquet_df.inputFiles())
    assert_rows(
        published[GOLD].select("account_id", "total_balance"), INITIAL_GOLD_ROWS
    )
    assert publish_rows({"accounts": []}).keys() == {"accounts", GOLD}


@pytest.mark.parametrize(
    ("second", "gold"),
    [
        (
            {
                "accounts": [
                    ("A7", "C1", 3.0, None, None),
                    (None, "C1", 4.0, None, None),
                ]
            },
            [("A7", 3.0)] * 2,
        ),
        (
            {"customers": [("C2", "Bo", None, "bo@example.com", None, None, None)]},
            [("A6", 2.0)],
        ),
        ({"accounts": []}, []),
        ({}, INITIAL_GOLD_ROWS),
    ],
    ids=["new accounts", "new customers", "empty extract", "no extract"],
)
def test_gold_joins_new_extract_with_existing_table(
    spark, publish_rows, paths, either_size, second, gold
):
    publish_rows(EXTRACTS)
    publish_rows(second)
    assert_rows(
        spark.read.parquet(paths[GOLD]).select("account_id", "total_balance"), gold
    )
