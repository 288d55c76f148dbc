import os
from pathlib import Path

import pytest
from hypothesis import Phase, settings
from pyspark.sql.types import StructType

from ledgerflow.operators.skew import ROWS_PER_SLICE
from ledgerflow.session import build_session
from ledgerflow.sources.scratch import CHECKPOINT_DIR
from tests.awkward_bank import write_edge_case_bank, write_empty_bank
from tests.support import LARGE_INPUT_CONF, to_arrow_table, session_settings

# Every example runs Spark jobs, so use a few deterministic examples and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.explicit, Phase.generate],
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with daylight saving time to expose time-zone-dependent results."""
    session = build_session(
        "ledgerflow-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # The suite runs thousands of tiny jobs, too short to benefit from the JVM's slower optimizing compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "1m",
            # Some tests delete a stage's input once per concurrent job, forcing repeated retries.
            "spark.stage.maxConsecutiveAttempts": "50",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(CHECKPOINT_DIR, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from tuples and a StructType or DDL string."""

    def create_df(rows, schema):
        return spark.createDataFrame(
            to_arrow_table(
                rows, StructType.fromDDL(schema) if type(schema) is str else schema
            )
        )

    return create_df


@pytest.fixture
def spread_over_tasks(spark):
    """Set the hot key threshold to 400 rows and disable partition coalescing so tests can inspect row distribution."""
    conf = {
        **LARGE_INPUT_CONF,
        ROWS_PER_SLICE: "100",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, conf):
        yield


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture(params=["small", "as_if_large"])
def either_size(request):
    """Run a test on both the small-input and large-input code paths."""
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def bank() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_bank() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_bank(tmp_path_factory) -> str:
    return write_edge_case_bank(tmp_path_factory.mktemp("awkward bank"))


@pytest.fixture(scope="session")
def empty_bank(tmp_path_factory) -> str:
    return write_empty_bank(tmp_path_factory.mktemp("empty"))
