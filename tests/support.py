"""Helpers for writing small test datasets and comparing Spark results with expected rows."""

import math
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from logtriage.plans.statements import build_sql
from logtriage.sources.tables import SCHEMAS

ARRIVAL_TIME = datetime(2025, 3, 10, 12)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_parquet(path: Path, table: str, rows: Sequence[tuple]) -> None:
    schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, SCHEMAS[table].split(", "))
        ]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_data_dir(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write every input table as Parquet, using an empty table for any that is not provided."""
    for name in SCHEMAS:
        write_parquet(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def to_table_rows(
    values: Iterable[str | None], first_id: int = 1, arrived_at: datetime = ARRIVAL_TIME
) -> list[tuple]:
    """Convert log lines, records or dumps to input table rows."""
    return [
        (row_id, "test.log", arrived_at, value)
        for row_id, value in enumerate(values, start=first_id)
    ]


def create_text_df(spark: SparkSession, values: Iterable[str | None]) -> DataFrame:
    return frame(spark, [(value,) for value in values], "value string")


def frame(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame via Arrow so that jobs do not need a Python worker to read it."""
    names = [column.split()[0] for column in schema.split(", ")]
    columns = list(zip(*rows)) or [[] for _ in names]
    return spark.createDataFrame(pa.table(dict(zip(names, columns))), schema)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted by value for a deterministic order."""
    return sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value):
        return (
            value is not None,
            round(value, 7) if isinstance(value, float) else value,
        )

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def get_query_plan(df: DataFrame) -> str:
    """Return the output of ``explain("formatted")`` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def run_reference_sql(
    query_name: str, data_dir: str | Path, extra_sql_dirs: Iterable[Path] = ()
) -> duckdb.DuckDBPyRelation:
    """Run the named SQL query in DuckDB against the tables in ``data_dir``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection.sql(build_sql(query_name, extra_sql_dirs))


def assert_matches(actual_df: DataFrame, expected: duckdb.DuckDBPyRelation) -> None:
    """Assert that columns and rows match, ignoring row order and allowing a small floating-point tolerance."""
    assert actual_df.columns == expected.columns
    actual_rows = collect_sorted_rows(actual_df)
    expected_rows = sort_rows(expected.fetchall())
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def run_concurrently(check: Callable, cases: Iterable[tuple]) -> dict[tuple, Future]:
    """Run ``check`` on each case in a thread pool. Jobs on tiny tables are bound by query planning, not by cores."""
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {case: pool.submit(check, *case) for case in cases}


def get_selected_cases(request, test_name: str, *param_names: str) -> list[tuple]:
    """Return the parameter values for each case of ``test_name`` selected in the current pytest session."""
    items = [
        item
        for item in request.session.items
        if item.module is request.module and item.originalname == test_name
    ]
    return [tuple(item.callspec.params[name] for name in param_names) for item in items]


def _is_close(actual, wanted) -> bool:
    if isinstance(actual, float) and wanted is not None:
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return actual == wanted
