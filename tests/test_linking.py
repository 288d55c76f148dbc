"""Tests for loading related tables with foreign key checks: valid rows, quarantined rows and scan counts."""

import math

import pytest

from ledgerflow.layouts import NUMBER, TEXT, fields
from ledgerflow.plans.curation import store_judged
from ledgerflow.plans.linking import load_with_foreign_key_checks
from ledgerflow.sources.journals import compute_content_label
from ledgerflow.sources.namespace import Namespace
from ledgerflow.specs import Reference, TableSpec
from tests.lost_output import losing_shuffle_output
from tests.support import assert_rows, recorded_plans

OWNERS_SPEC = TableSpec(
    "owners", fields(owner_id=TEXT, region=TEXT), required=["owner_id", "region"]
)
CARDS_SPEC = TableSpec(
    "cards",
    fields(card_id=TEXT, owner_id=TEXT, credit=NUMBER),
    ["card_id", "owner_id", "credit"],
)
LAYOUT = (OWNERS_SPEC, CARDS_SPEC)
REFERENCES = {"cards": Reference("owner_id", "owners")}

# Synthetic rows, each ending with its expected validation outcome.
EXPECTED_OUTCOMES = {
    "owners": [
        *[("O1", "north", "kept")] * 2,
        ("O1", None, "missing_required"),
        ("O2", "", "missing_required"),
        (None, "south", "missing_required"),
    ],
    "cards": [
        *[("K1", "O1", 1.0, "kept")] * 40,
        *[("K2", "O2", 2.0, "rejected_parent")] * 2,
        ("K3", "o1", 3.0, "unknown_parent"),
        ("K4", None, 4.0, "missing_required"),
        ("K5", "O1", math.nan, "missing_required"),
        (None, None, None, "missing_required"),
    ],
}


@pytest.fixture
def curated(spark, tmp_path):
    return Namespace(spark, tmp_path / "curated")


@pytest.fixture
def load(frame, curated):
    def run(rows_by_table):
        raw = {
            spec.name: frame(
                [row[:-1] for row in rows_by_table[spec.name]], spec.schema
            )
            for spec in LAYOUT
        }
        return load_with_foreign_key_checks(raw, curated, LAYOUT, REFERENCES)

    return run


@pytest.mark.parametrize(
    "judged",
    [
        EXPECTED_OUTCOMES,
        {"owners": [], "cards": [("K1", "O1", 1.0, "unknown_parent")]},
        {**EXPECTED_OUTCOMES, "cards": []},
    ],
    ids=["awkward", "no parents", "no children"],
)
def test_each_row_is_loaded_or_quarantined_exactly_once(
    load, curated, either_size, judged
):
    load(judged)
    load(judged)
    for name, rows in judged.items():
        assert_rows(
            curated.table(name).read(), [row[:-1] for row in rows if row[-1] == "kept"]
        )
        assert_rows(
            curated.quarantine(name).read(), [row for row in rows if row[-1] != "kept"]
        )


def test_validated_rows_are_scanned_only_for_table_and_quarantine_writes(spark, load):
    with recorded_plans(spark) as plans:
        load(EXPECTED_OUTCOMES)
    assert sum(plan.count("FileScan parquet [card_id") for plan in plans) == 2


def test_rows_quarantined_by_another_loader_are_not_duplicated(frame, load, curated):
    store_judged(
        frame(EXPECTED_OUTCOMES["cards"], fields(*CARDS_SPEC.schema, outcome=TEXT)),
        CARDS_SPEC,
        curated,
    )
    load(EXPECTED_OUTCOMES)
    assert_rows(
        curated.quarantine("cards").read(),
        [row for row in EXPECTED_OUTCOMES["cards"] if row[-1] != "kept"],
    )


def test_content_label_is_stable_after_shuffle_output_loss(
    spark, curated, spread_over_tasks
):
    owners = spark.range(900).selectExpr("string(id) AS owner_id", "'north' AS region")
    cards = spark.range(50_000).selectExpr(
        "string(id) AS card_id", "string(id % 1000) AS owner_id", "1d AS credit"
    )
    with losing_shuffle_output(spark):
        valid, rejected = load_with_foreign_key_checks(
            {"owners": owners, "cards": cards}, curated, LAYOUT, REFERENCES
        )["cards"]
    assert curated.quarantine("cards").has(
        compute_content_label(rejected.union(valid.selectExpr("*", "'kept'")))
    )
