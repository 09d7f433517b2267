"""Test helpers for comparing results and running DuckDB reference queries on the same files."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from paymart.operators.skew import HOT_KEY_ROWS_SETTING
from paymart.streaming.keyed import RANGE_ROWS_SETTING

STRESS_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HOT_KEY_ROWS_SETTING: "8",
    RANGE_ROWS_SETTING: "30",
    "spark.sql.session.timeZone": "America/New_York",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
}


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@cache
def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """Return a cached DuckDB connection with one view per Parquet table in `folder`."""
    connection = duckdb.connect()
    for file in Path(folder).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
    return connection


def query_records(folder: str, query: str) -> list[dict]:
    relation = duck(folder).sql(query)
    return [
        dict(zip(relation.columns, row, strict=True)) for row in relation.fetchall()
    ]


def read_table_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def _collect_as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result if isinstance(result, pa.Table) else result.toArrow()


def tuples(result: DataFrame | pa.Table) -> list[tuple]:
    return list(
        zip(
            *(column.to_pylist() for column in _collect_as_arrow(result).columns),
            strict=True,
        )
    )


def bag(result: DataFrame | pa.Table) -> Counter:
    return Counter(tuples(result))


def assert_matches_sql(result: DataFrame | pa.Table, folder: str, query: str) -> None:
    """Assert that `result` has the same column names, types and rows as the DuckDB query output.

    Row order is also checked if the query has an unindented ORDER BY on a new line.
    """
    actual = _collect_as_arrow(result)
    expected = pa.table(duck(folder).sql(query))
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    collect_rows = tuples if "\nORDER BY" in query else bag
    assert collect_rows(actual) == collect_rows(expected)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def data_files(folder: Path) -> set[Path]:
    return set(folder.rglob("*.parquet"))
