"""Shared fixtures for the Spark session and input data directories."""

import os
from pathlib import Path

import pytest

from quarterbook.session import build_session
from quarterbook.sources.inputs import SCHEMAS
from quarterbook.sources.store import Store
from tests import odd_rows
from tests.builders import write_table
from tests.event_log import EventLog


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={tmp_dir / 'derby.log'}",
        "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
        # The default checkpoint directory may contain tables from other sessions on this machine.
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        "spark.ui.showConsoleProgress": "false",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        # Use a non-UTC zone to verify that no result depends on the session time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    # Allow one retry per task, since tasks are retried on a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def as_on_a_cluster(configure):
    """Disable partition coalescing and automatic broadcast joins, so small data is planned like large data."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def events(spark):
    return EventLog(spark)


@pytest.fixture
def scalable_plans(events):
    """Fail the test if any physical plan it executed contains a non-scalable operator."""
    yield
    assert not events.unscalable_steps()


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("odd")
    for table, rows in odd_rows.TABLES.items():
        write_table(base_dir, table, rows)
    return str(base_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("empty")
    for table in SCHEMAS:
        write_table(base_dir, table, [])
    return str(base_dir)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)
