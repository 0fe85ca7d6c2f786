import os
import uuid

import pytest
from pyspark.sql import SparkSession

from ringwright.operators import fragment_sets, itemsets, networks, set_similarity, skew
from tests.made_up_tables import make_edge_case_tables
from tests.support import session_setting, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "3g")
        .config("spark.buffer.pageSize", "2m")
        .config(
            "spark.driver.extraJavaOptions",
            f"-Dderby.stream.error.file={temp_dir}/derby.log",
        )
        .config("spark.sql.warehouse.dir", f"{temp_dir}/warehouse")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(f"{temp_dir}/checkpoints")
    return session


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins to exercise shuffle joins and hot key detection, as with large tables."""
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture
def many_partitions(spark, without_broadcasts):
    """Also disable AQE partition coalescing so that small datasets use all shuffle partitions."""
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        yield


@pytest.fixture
def as_if_huge(without_broadcasts, monkeypatch):
    """Lower the size thresholds so that a few rows trigger handling for hot keys, large sets and oversized tiles."""
    monkeypatch.setattr(skew, "ROWS_PER_DRAW", 3)
    monkeypatch.setattr(skew, "TILE_ROWS", 5)
    monkeypatch.setattr(fragment_sets, "MAX_LISTED", 5)
    monkeypatch.setattr(set_similarity, "MAX_CARRIED", 4)
    monkeypatch.setattr(itemsets, "PAGE_SIZE", 2)
    monkeypatch.setattr(itemsets, "MAX_BASKET", 4)
    monkeypatch.setattr(networks, "LISTED_NEIGHBOURS", 2)
    monkeypatch.setattr(networks, "SLICE_NODES", 60)


def _sample_data_path(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1."
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def given_data():
    return _sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def larger_data():
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def largest_data():
    return _sample_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["awkward_data", "given_data"])
def data(request):
    return request.getfixturevalue(request.param)
