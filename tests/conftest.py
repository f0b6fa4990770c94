from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from hearthline.operators import components, joins, windows
from hearthline.session import build_session
from hearthline.sources import layout
from hearthline.sources.warehouse import Warehouse
from tests.odd_tables import generate_edge_case_tables
from tests.support import data_folder, session_settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "4",
        # Results must not depend on the session time zone, so use one with a half-hour offset and DST.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": f"-Xmn512m -Dderby.stream.error.file={base_dir / 'derby.log'}",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@contextmanager
def _simulate_large_data(spark: SparkSession) -> Iterator[None]:
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, settings), pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "HOT_KEY_ROWS", 5)
        patch.setattr(windows, "SINGLE_SLICE_ROWS", 0)
        patch.setattr(components, "MIN_EDGES_PER_TASK", 10)
        patch.setattr(layout, "MIN_RANGE_ROWS", 1)
        yield


@pytest.fixture
def large_table_plans(spark: SparkSession) -> Iterator[None]:
    """Force large-table code paths on small tables: disable auto-broadcast, salt join keys and slice windows."""
    with _simulate_large_data(spark):
        yield


@pytest.fixture(scope="module")
def small_row_groups() -> Iterator[None]:
    """Write small tables with many row groups. Parquet only checks the row group size after 100 rows."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(layout, "ROW_GROUP_BYTES", 1)
        yield


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="module", params=["shared", "odd"])
def data_dir(
    request: pytest.FixtureRequest, spark: SparkSession, odd_dir: str
) -> Iterator[str]:
    """Yield each data directory: shared tables with default plans, then edge-case tables with large-table plans."""
    if request.param == "shared":
        yield data_folder("sf0.01")
    else:
        with _simulate_large_data(spark):
            yield odd_dir


@pytest.fixture
def warehouse_of(spark: SparkSession, tmp_path):
    """Return a factory that creates a warehouse seeded with the given tables."""

    def make_warehouse(**tables: list[dict]) -> Warehouse:
        return Warehouse(
            spark,
            str(tmp_path / "warehouse"),
            write_tables(tmp_path / "seed", **tables),
        )

    return make_warehouse
