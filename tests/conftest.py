import os
from pathlib import Path

import pytest

from stintworks.jobs.models import ml_features
from stintworks.session import build_session
from tests.support import spark_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def small(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def features(spark, small):
    return ml_features(spark, small)


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins to get the join plans used for large tables."""
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
