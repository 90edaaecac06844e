import pytest

from cohortspark.operators import ranking
from cohortspark.runtime import build_session
from tests.odd_tables import write_learnable_cohort, write_edge_case_tables
from tests.support import data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*, 2]",  # Retry a failed task once to mimic task retries on a cluster.
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "3g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("cohortspark-tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def small_tables():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd-tables")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session")
def learnable(spark, tmp_path_factory):
    """Return the path to a cohort large enough to evaluate model quality."""
    folder = tmp_path_factory.mktemp("learnable")
    write_learnable_cohort(folder)
    return str(folder)


@pytest.fixture
def tiny_ranges(monkeypatch):
    """Split groups into ranges of a few rows to exercise the range partitioning used for large groups."""
    monkeypatch.setattr(ranking, "MIN_RANGE_ROWS", 1)
    monkeypatch.setattr(ranking, "MAX_RANGE_ROWS", 7)
    monkeypatch.setattr(ranking, "SAMPLES_PER_RANGE", 2)
