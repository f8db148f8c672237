import os
from pathlib import Path

import pytest

from lotledger.session import build_session
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        # Retry each failed task once to mimic task retries on a cluster.
        "local[*, 2]",
        {
            "spark.driver.memory": "4g",
            # The tests run thousands of tiny jobs that don't benefit from the C2 JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with DST to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            # Stop AQE from coalescing tiny shuffles into one partition, to mimic a cluster.
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory):
    """Return a directory containing the small dataset with edge-case values injected."""
    target_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(small_dir, target_dir)
    return str(target_dir)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins so that queries are planned as they are for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
