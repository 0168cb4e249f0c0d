import os
import tempfile

import pytest

from fleetlake.session import builder


def pytest_configure(config):
    os.environ.setdefault("PYSPARK_PYTHON", os.environ.get("PYSPARK_PYTHON", "python"))


@pytest.fixture(scope="session")
def spark():
    s = builder("fleetlake-tests", master="local[4]", shuffle_partitions=4) \
        .config("spark.driver.memory", "4g").getOrCreate()
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fleetlake-tests-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    """The folder holding sf0.001, sf0.01, sf0.1 and odd."""
    d = os.environ.get("TEST_DATA_DIR")
    if not d:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding the table folders")
    return d


@pytest.fixture(scope="session")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def messages_df(spark, rows):
    """Build a broker log from (topic, value-text-or-None) pairs."""
    import datetime as dt
    data = []
    for i, (topic, value) in enumerate(rows):
        data.append((topic, i % 3, i, dt.datetime(2026, 3, 2, 0, 0, i % 60),
                     None if value is None else str(i).encode(),
                     None if value is None else value.encode("utf-8")))
    return spark.createDataFrame(
        data, "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary")
