import os
from pathlib import Path

import pytest

from tests import corner_shop
from tests.support import settings, write_tables
from tillwright import Warehouse, build_session
from tillwright.operators.skew import HOT_GROUP_ROWS
from tillwright.schemas import SHOP_TABLES

# The tests run thousands of tiny jobs, which load many classes and are too short to benefit from the optimizing JIT.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m -XX:+UseParallelGC"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession that retries failed tasks, as a cluster would."""
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def as_if_large(spark):
    """Exercise large-data code paths on small inputs: lower the hot-key threshold and disable AQE coalescing."""
    with settings(
        spark,
        {HOT_GROUP_ROWS: "4", "spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        yield


@pytest.fixture(scope="session")
def corner_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("corner"), corner_shop.TABLES)


@pytest.fixture
def corner(spark, corner_dir, tmp_path) -> Warehouse:
    """Create a fresh warehouse seeded with the ``corner_shop`` tables."""
    return Warehouse(spark, str(tmp_path / "warehouse")).adopt(corner_dir, *SHOP_TABLES)
