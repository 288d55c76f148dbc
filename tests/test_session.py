"""Test shuffle partition tuning and concurrent job execution."""

import pytest

from ledgerflow import session
from ledgerflow.session import (
    SHUFFLE_PARTITIONS,
    run_concurrently,
    tune_shuffle_partitions,
)


def test_shuffle_partitions_scale_with_input_unless_explicitly_set(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "INPUT_BYTES_PER_PARTITION", 10)
    (tmp_path / "file").write_bytes(bytes(50_000))
    isolated_spark = spark.newSession()
    tune_shuffle_partitions(isolated_spark, [tmp_path])
    assert isolated_spark.conf.get(SHUFFLE_PARTITIONS) == "8"
    isolated_spark.conf.unset(SHUFFLE_PARTITIONS)
    tune_shuffle_partitions(isolated_spark, [tmp_path, tmp_path / "missing"])
    assert isolated_spark.conf.get(SHUFFLE_PARTITIONS) == "5000"


def test_run_concurrently_preserves_order_and_waits_for_all_jobs_before_raising(spark):
    assert run_concurrently(spark, [spark.range(size).count for size in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    completed_counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            [lambda: 1 / 0, lambda: completed_counts.append(spark.range(5).count())],
        )
    assert completed_counts == [5]
