"""Shared pytest fixtures for the Spark session and input datasets."""

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from seealso.operators import skew
from seealso.session import build_session
from tests.sample_site import write_edge_case_site
from tests.support import get_executed_plan, tighten_limits, write_inputs


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        # Retry a failed task once, to mimic task retries on a cluster.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # Far from UTC and observes DST, to verify that results are independent of the time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def site() -> str:
    """Return the path to a generated wiki with a few hundred pages and their traffic."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_site(tmp_path_factory) -> str:
    """Return the path to a small site that consists mostly of edge cases."""
    return write_edge_case_site(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_site(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tight_limits(monkeypatch):
    tighten_limits(monkeypatch)


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written, including intermediate tables."""
    plans = []
    original_init = DataFrameWriter.__init__

    def record_plan(writer, df):
        plans.append(get_executed_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", record_plan)
    return plans


@pytest.fixture
def large_cluster(spark, monkeypatch):
    """Return a Spark session in which no table falls under the broadcast threshold."""
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    return session
