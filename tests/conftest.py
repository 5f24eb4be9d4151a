from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from haulhouse.operators import skew
from haulhouse.session import get_session
from haulhouse.sources.scratch import clear_scratch
from tests.odd_data import write_edge_case_tables

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # On small inputs, full JIT compilation costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        # Use a time zone with daylight saving time, which must not affect the tables' local timestamps.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = get_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    clear_scratch(session)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR names no folder of sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> Path:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), seed=1)


@pytest.fixture
def split_hot_keys(monkeypatch):
    """Detect hot keys by their share of rows alone, so that small inputs exercise the skew-handling paths."""
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 0)


@pytest.fixture(scope="module")
def write_plans():
    """Capture a (job name, physical plan) pair for every write during a test module."""
    plans: list[tuple[str | None, str]] = []

    def with_plan_capture(write_method):
        def wrapper(writer: DataFrameWriter, *args, **kwargs):
            job_name = writer._spark.sparkContext.getLocalProperty(
                "haulhouse.testedJob"
            )
            plans.append(
                (job_name, writer._df._jdf.queryExecution().executedPlan().toString())
            )
            return write_method(writer, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for method in ("save", "parquet"):
            patch.setattr(
                DataFrameWriter,
                method,
                with_plan_capture(getattr(DataFrameWriter, method)),
            )
        yield plans
