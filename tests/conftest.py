import os

import pytest
from pyspark.sql import DataFrameWriter

from rowmill.session import BROADCAST_LIMIT, session_builder
from tests.support import tables


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder("tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory):
    """The smallest dataset plus edge-case rows, skewed so that one repeated line is a third of each line table."""
    return tables.copy_tables_with_edge_cases(small_dir, tmp_path_factory.mktemp("odd"))


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcasts by treating every table as too large."""
    settings = {BROADCAST_LIMIT: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture
def executors_get_lost(spark, monkeypatch):
    """Simulate executor loss by dropping all cached blocks and shuffle outputs before each collect or write."""
    sc = spark._jsc.sc()

    def with_executor_loss(action):
        def wrapper(*args, **kwargs):
            for rdd_id in spark._jsc.getPersistentRDDs():
                sc.env().blockManager().master().removeRdd(rdd_id, True)
            sc.env().mapOutputTracker().removeOutputsOnExecutor(sc.env().executorId())
            return action(*args, **kwargs)

        return wrapper

    for cls, action in (
        (type(spark.range(0)), "collect"),
        (DataFrameWriter, "parquet"),
        (DataFrameWriter, "text"),
    ):
        monkeypatch.setattr(cls, action, with_executor_loss(getattr(cls, action)))
