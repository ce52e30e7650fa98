import os
import uuid
from pathlib import Path

import pytest

from emenda.plans.timeline import SLICE_ROWS_SETTING
from emenda.session import build_session
from emenda.sources.warehouse import Warehouse
from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import Tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        # Disable the C2 JIT compiler, which speeds up a suite of thousands of short jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a fractional-hour UTC offset to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_if_any() -> Tables | None:
    return (
        Tables(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")
        if "TEST_DATA_DIR" in os.environ
        else None
    )


@pytest.fixture(scope="session")
def sample(sample_if_any) -> Tables:
    return sample_if_any or pytest.skip("TEST_DATA_DIR does not name the sample tables")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> Tables:
    return Tables.write(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=7)
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(
        spark, "spark_catalog", f"test_{uuid.uuid4().hex}", str(tmp_path / "warehouse")
    )


@pytest.fixture
def tiny_slices(spark):
    """Lower the hot-key threshold to 12 rows so that small tables exercise the skew-handling code paths."""
    spark.conf.set(SLICE_ROWS_SETTING, "12")
    yield
    spark.conf.unset(SLICE_ROWS_SETTING)
