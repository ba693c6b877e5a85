import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from pitboard.config import BROADCAST_LIMIT, COPY_BYTES, PAIR_LIMIT, WINDOW_LIMIT
from pitboard.session import create_session
from tests.support.messy import generate_messy_tables
from tests.support.tables import Dataset, write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "6g",
        # Disable the optimising JIT compiler: the suite's thousands of jobs are too short to benefit from it.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone far from UTC with daylight saving to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = create_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained_spark(spark: SparkSession) -> SparkSession:
    """Return a session that forces large-data code paths: no broadcasts or partition coalescing, low skew thresholds."""
    session = spark.newSession()
    settings = {
        WINDOW_LIMIT.key: "5",
        PAIR_LIMIT.key: "3",
        BROADCAST_LIMIT.key: "1",
        COPY_BYTES.key: "8192",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(params=["spark", "strained_spark"])
def any_spark(request: pytest.FixtureRequest) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample(spark: SparkSession) -> Dataset:
    return Dataset(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.01")


@pytest.fixture(scope="session")
def small_sample(spark: SparkSession) -> Dataset:
    return Dataset(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001")


@pytest.fixture(scope="session")
def large_sample(spark: SparkSession) -> Dataset:
    return Dataset(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.1")


@pytest.fixture(scope="session")
def messy(
    strained_spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Dataset:
    return Dataset(
        strained_spark,
        write_tables(tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=7)),
    )


@pytest.fixture(scope="session")
def empty(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Dataset:
    return Dataset(spark, write_tables(tmp_path_factory.mktemp("empty")))


@pytest.fixture(params=["small_sample", "messy", "empty"])
def dataset(request: pytest.FixtureRequest) -> Dataset:
    return request.getfixturevalue(request.param)
