import logging
import os

import pytest

from respframe import get_session
from respframe.session import create_local_dataframe
from tests.awkward import write_edge_case_copy
from tests.comparison import connect


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    }
    # Retry failed tasks once, to mimic task retries on a cluster.
    session = get_session("local[*, 2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory):
    """Return a copy of the smallest data directory with edge-case names, ids and numbers injected."""
    target_dir = tmp_path_factory.mktemp("data")
    write_edge_case_copy(
        os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), target_dir
    )
    return str(target_dir)


@pytest.fixture(scope="session")
def learnable_dir():
    """Return a data directory with enough rows to train models."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def duck(data_dir):
    return connect(data_dir)


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and tuples."""

    def create_df(schema, rows):
        columns = create_local_dataframe(spark, [], schema).columns
        return create_local_dataframe(
            spark, [dict(zip(columns, row, strict=True)) for row in rows], schema
        )

    return create_df


@pytest.fixture
def reports(caplog):
    """Return a function that looks up the metrics logged under a given title during the test."""
    caplog.set_level(logging.INFO, "respframe")
    return lambda title: [
        record.figures
        for record in caplog.records
        if getattr(record, "title", "") == title
    ]


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of a test."""
    original_conf = {}

    def override_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
