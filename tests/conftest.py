import os

import pytest

from rostersift.operators.ordered import MIN_BLOCK_ROWS_SETTING
from rostersift.schemas import TABLE_SCHEMAS
from rostersift.session import build_session
from tests.support.frames import settings, write_table
from tests.support.odd_tables import generate_edge_case_tables

# On tables this small, the JVM's optimizing compiler costs more than it saves.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "rostersift tests",
        {
            # Use all cores and allow one retry per task.
            "spark.master": "local[*,2]",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.extraJavaOptions": FAST_JIT_OPTIONS,
            "spark.driver.memory": "3g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Write small synthetic tables with many nulls, duplicates, ties and hot keys."""
    folder = tmp_path_factory.mktemp("odd")
    for name, rows in generate_edge_case_tables(seed=1).items():
        write_table(folder / f"{name}.parquet", name, rows)
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in TABLE_SCHEMAS:
        write_table(folder / f"{name}.parquet", name, [])
    return str(folder)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def small_blocks(spark):
    """Lower the hot-key threshold so that small tables exercise the skew-handling path."""
    with settings(spark, {MIN_BLOCK_ROWS_SETTING: "8"}):
        yield
