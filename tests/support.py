"""Helpers for building small tables and comparing results."""

import datetime as dt
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.jobs.sql import build_statement
from shoptrail.sources.schemas import SCHEMAS

EPOCH = dt.datetime(1970, 1, 1)


def make_arrow_table(table: str, rows: Iterable[dict | tuple]) -> pa.Table:
    column_names = SCHEMAS[table].fieldNames()
    records = [
        row if isinstance(row, dict) else dict(zip(column_names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[table]))


def make_input_df(
    spark: SparkSession, table: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame with an input table's schema. Columns missing from a dict row are null."""
    return spark.createDataFrame(make_arrow_table(table, rows))


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def append_source_file(source: Path, table: str, rows: Iterable[dict | tuple]) -> None:
    """Append rows to a table in the source directory as a new Parquet file."""
    table_dir = source / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows),
        table_dir / f"part-{len(list(table_dir.iterdir())):04}.parquet",
    )


def read_stored_rows(source: Path | str, table: str) -> list[dict]:
    """Read a Parquet table as a list of dicts, converting timestamps to naive UTC."""
    rows = pq.read_table(Path(source) / f"{table}.parquet").to_pylist()
    return [
        {name: _normalize_value(value) for name, value in row.items()} for row in rows
    ]


def make_action(
    session: str | None = "s",
    time: str | None = "2019-11-26 10:00:00",
    page: int = 1,
    **overrides,
) -> dict:
    """Build an action row that defaults to a page view, with ``overrides`` applied to its columns."""
    defaults = {
        "date": "2019-11-26",
        "user_id": 1,
        "city_id": 1,
        "click_category_id": -1,
        "click_product_id": -1,
    }
    return {
        **defaults,
        "session_id": session,
        "action_time": time,
        "page_id": page,
        **overrides,
    }


def epoch_ms(time: dt.datetime) -> int:
    return (time - EPOCH) // dt.timedelta(milliseconds=1)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, converting timestamps to naive UTC."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return _sort_rows(zip(*columns))


def get_query_plan(df: DataFrame) -> str:
    """Return the query plan as printed by ``explain("formatted")``."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def query_duckdb(source: Path | str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query against the tables in the source directory."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(source) / f"{table}.parquet"
        if path.exists():
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection.sql(sql)


def assert_matches_sql(result: DataFrame, job: str, source: Path | str) -> int:
    """Assert that the result has the same columns, types and rows as the job's SQL query. Return the row count."""
    expected = query_duckdb(source, build_statement(job))
    duckdb_to_spark = {
        "VARCHAR": "string",
        "INTEGER": "int",
        "BIGINT[]": "array<bigint>",
    }
    expected_types = [
        duckdb_to_spark.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result.dtypes == list(
        zip(expected.columns, expected_types)
    ), f"{result.dtypes} != {expected.columns}, {expected_types}"
    rows = collect_sorted_rows(result)
    assert_same_rows(rows, expected.fetchall())
    return len(rows)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, comparing floats with a relative tolerance of 1e-9."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(map(_is_close, actual_row, expected_row)) and len(actual_row) == len(
            expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _normalize_value(value):
    if isinstance(value, dt.datetime) and value.tzinfo:
        return value.astimezone(dt.UTC).replace(tzinfo=None)
    return tuple(value) if isinstance(value, list) else value


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(
        (tuple(map(_normalize_value, row)) for row in rows),
        key=lambda row: [(v is not None, v) for v in row],
    )
