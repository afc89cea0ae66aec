"""Shared fixtures: one local Spark session and the test table folders (from TEST_DATA_DIR)."""

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from splitlab.session import SESSION_CONF

TABLES = ["experiments", "variants", "app_users", "assignments", "exp_events", "outbox_events", "cdc_messages",
          "stream_records", "past_experiments", "optimization_patterns", "experiment_embeddings",
          "routing_log"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[*]").appName("splitlab-tests").config(
        "spark.sql.shuffle.partitions", "8")
    for k, v in SESSION_CONF.items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="splitlab-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="splitlab-test-")
