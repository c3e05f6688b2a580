from __future__ import annotations

import os
from pathlib import Path

import pytest

from foldspar.runtime import get_session, small_table
from tests.awkward_data import generate_edge_case_rows, write_table
from tests.helpers import force_shuffle_plans, physical_plan


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    session = get_session("foldspar-tests", "local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


def _sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in generate_edge_case_rows().items():
        write_table(data_dir, name, rows)
    return str(data_dir)


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from a DDL schema and rows."""
    return lambda ddl, rows: small_table(spark, rows, ddl)


@pytest.fixture
def large_plans(spark):
    """Force the shuffle-based query plans that Spark uses for large tables."""
    with force_shuffle_plans(spark):
        yield


@pytest.fixture
def stored_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame that the test writes or checkpoints."""
    plans, df_class = [], type(spark.range(0))

    def capture_plan(method):
        def wrapper(df, *args):
            plans.append(physical_plan(df))
            return method(df, *args)

        return wrapper

    monkeypatch.setattr(df_class, "write", property(capture_plan(df_class.write.fget)))
    monkeypatch.setattr(df_class, "checkpoint", capture_plan(df_class.checkpoint))
    return plans
