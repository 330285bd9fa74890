"""Read the input tables using their declared schemas.

A source is a folder that contains one ``<table>.parquet`` file or folder per table, or
``catalog:<database>`` for tables in the session's catalog.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shoptrail.sources.folders import Folder
from shoptrail.sources.schemas import SCHEMAS, check_schema

CATALOG_PREFIX = "catalog:"


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read an input table, resolving its columns by name."""
    if source.startswith(CATALOG_PREFIX):
        return read_checked_table(spark, source, table)
    return _select_declared_columns(
        spark.read.schema(SCHEMAS[table]).parquet(_path(source, table)), table
    )


def read_fresh_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Like ``read_table``, but refresh the catalog's cached file listing to pick up writes from other processes."""
    if source.startswith(CATALOG_PREFIX):
        spark.catalog.refreshTable(_get_qualified_name(source, table))
    return read_table(spark, source, table)


def count_rows(spark: SparkSession, source: str, table: str) -> int:
    """Return the table's current row count, or 0 if its path doesn't exist yet."""
    if (
        not source.startswith(CATALOG_PREFIX)
        and not Folder(spark, _path(source, table)).exists()
    ):
        return 0
    return read_fresh_table(spark, source, table).count()


def read_tables(spark: SparkSession, source: str, *tables: str) -> list[DataFrame]:
    """Read several input tables from the same source."""
    return [read_table(spark, source, table) for table in tables]


def read_checked_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Like ``read_table``, but validate the stored schema first and fail on a missing or mistyped column."""
    if source.startswith(CATALOG_PREFIX):
        df = spark.table(_get_qualified_name(source, table))
    else:
        df = spark.read.option("mergeSchema", True).parquet(_path(source, table))
    check_schema(table, df.schema)
    return _select_declared_columns(df, table)


def stream_table(
    spark: SparkSession,
    source: str,
    table: str,
    bytes_per_batch: int | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read an input table as a stream, processing existing files first and then new files as they arrive."""
    reader = spark.readStream.options(**(options or {}))
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    if source.startswith(CATALOG_PREFIX):
        return _select_declared_columns(
            reader.table(_get_qualified_name(source, table)), table
        )
    # The file stream source rejects a path to a single file but accepts a glob that matches it.
    glob_prefix = Folder(spark, source).pattern()
    return _select_declared_columns(
        reader.schema(SCHEMAS[table]).parquet(f"{glob_prefix}/{{{table}.parquet}}"),
        table,
    )


def _path(source: str, table: str) -> str:
    return f"{source.rstrip('/')}/{table}.parquet"


def _get_qualified_name(source: str, table: str) -> str:
    return f"{source.removeprefix(CATALOG_PREFIX)}.{table}"


def _select_declared_columns(df: DataFrame, table: str) -> DataFrame:
    columns = SCHEMAS[table].fieldNames()
    return df if df.columns == columns else df.select(*columns)
