import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from adtally.scaling.joins import BROADCAST_SETTING
from adtally.session import build_session
from tests.datasets import generate_edge_case_tables
from tests.support import settings, write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session that retries failed tasks once, with the JIT tuned for short jobs."""
    session = build_session(
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _sample_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample data folder {scale}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_data() -> str:
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return _sample_folder("sf0.01")


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[str]:
    """Run a test with broadcast joins enabled, then disabled to simulate large lookup tables."""
    no_broadcast_conf = {
        BROADCAST_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, no_broadcast_conf if request.param == "shuffled" else {}):
        yield request.param


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"), {})
