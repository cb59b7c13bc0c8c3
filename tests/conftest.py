import os
from pathlib import Path

import pytest

from backhaul.operators import ordered
from backhaul.session import build_session
from backhaul.sources.tables import SCHEMAS
from tests.hostile import add_adversarial_tables
from tests.support import Tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        # Use a time zone with daylight saving to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def small_slices():
    """Split skewed groups even in tiny tables, so tests exercise the same code path as large inputs."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ordered, "MIN_SLICE_ROWS", 1)
        yield


@pytest.fixture(scope="session")
def hostile_dir(spark, tmp_path_factory) -> str:
    adversarial_tables = Tables(tmp_path_factory.mktemp("hostile"))
    add_adversarial_tables(adversarial_tables, seed=1)
    return adversarial_tables.path


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    empty_tables = Tables(tmp_path_factory.mktemp("empty"))
    for name in SCHEMAS:
        empty_tables.add(name, [])
    return empty_tables.path


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def tables(spark, tmp_path) -> Tables:
    """Return a table writer backed by an empty input directory."""
    return Tables(tmp_path / "input")


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "output")
