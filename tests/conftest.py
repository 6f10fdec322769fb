"""Shared fixtures for Spark sessions and input directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from seatwise.operators.shares import ROWS_PER_TASK_SETTING
from seatwise.plans.stages import load_health
from seatwise.session import BROADCAST_LIMIT_SETTING, build_session, checkpointed
from seatwise.settings import DEFAULTS
from tests.awkward import awkward_tables
from tests.compare import ExpectedResults
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cluster_like(spark: SparkSession) -> SparkSession:
    """Return a session with broadcast joins disabled and a time zone that observes daylight saving time."""
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    return session


@pytest.fixture(scope="session")
def small_tasks(spark: SparkSession) -> SparkSession:
    """Return a session configured for 100 rows per task, so the test tables are treated as large."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, "100")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def sample(sample_dir: str) -> ExpectedResults:
    return ExpectedResults(sample_dir)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward_tables())


@pytest.fixture(scope="session")
def awkward(awkward_dir: str) -> ExpectedResults:
    return ExpectedResults(awkward_dir)


@pytest.fixture(scope="session")
def awkward_health(spark: SparkSession, awkward_dir: str) -> DataFrame:
    return checkpointed(load_health(spark, awkward_dir, DEFAULTS))
