import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from logtriage.plans.catalog import named_queries
from logtriage.session import create_session_builder
from tests.messy import MessyCluster
from tests.support import (
    to_table_rows,
    write_data_dir,
    get_query_plan,
    collect_sorted_rows,
)


@pytest.fixture(scope="session")
def spark():
    """Create a session in a daylight saving time zone, so unintended time zone conversions give wrong results."""
    session = (
        create_session_builder("logtriage-tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.buffer.pageSize", "2m")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Europe/Berlin")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spread_spark(spark):
    """Create a session that mimics large-data plans by disabling auto broadcast joins and partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def folders(test_data, tmp_path_factory) -> dict[str, str]:
    return {
        "generated": str(test_data / "sf0.01"),
        "messy": write_data_dir(
            tmp_path_factory.mktemp("messy"),
            **MessyCluster(seed=1, applications=120).tables()
        ),
        "empty": write_data_dir(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(params=["generated", "messy", "empty"])
def any_folder(request, folders) -> str:
    return folders[request.param]


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a named query on the given lines and records.

    The result rows are sorted, with cluster timestamps dropped and floats rounded to six decimal places.
    """

    def run_query(
        name: str, lines=(), records=(), options: dict | None = None, **tables
    ) -> list[tuple]:
        tables = {
            "rm_log": to_table_rows(lines),
            "container_records": to_table_rows(records),
            **tables,
        }
        result = named_queries()[name](
            spark, write_data_dir(tmp_path, **tables), **(options or {})
        )
        rows = collect_sorted_rows(result.drop("cluster_ts", "good_cluster_ts"))
        return [
            tuple(
                round(value, 6) if isinstance(value, float) else value for value in row
            )
            for row in rows
        ]

    return run_query


@pytest.fixture
def recorded_plans(monkeypatch) -> list[str]:
    """Capture the query plan of every checkpoint and Parquet write during a test."""
    plans = []
    original_checkpoint = DataFrame.checkpoint
    original_parquet = DataFrameWriter.parquet

    def checkpoint_spy(df):
        plans.append(get_query_plan(df))
        return original_checkpoint(df)

    def parquet_spy(writer, path):
        plans.append(get_query_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrame, "checkpoint", checkpoint_spy)
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return plans


@pytest.fixture
def recorded_checkpoints(monkeypatch) -> list[DataFrame]:
    """Capture every DataFrame checkpointed during a test."""
    checkpoints = []
    original_checkpoint = DataFrame.checkpoint

    def checkpoint_spy(df):
        checkpoints.append(original_checkpoint(df))
        return checkpoints[-1]

    monkeypatch.setattr(DataFrame, "checkpoint", checkpoint_spy)
    return checkpoints
