"""Output targets for batch jobs: a folder of Parquet tables, a catalog database or a JDBC database."""

import uuid
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shoptrail.sources.database import JdbcTarget
from shoptrail.sources.folders import Folder
from shoptrail.sources.scratch import get_work_folder
from shoptrail.sources.tables import CATALOG_PREFIX


class Target(Protocol):
    """Interface for writing named tables. Both methods return the full stored table after the write."""

    def append(self, table: str, df: DataFrame) -> DataFrame: ...

    def replace(self, table: str, df: DataFrame) -> DataFrame: ...


class FolderTarget:
    """A target that writes one ``<table>.parquet`` folder per table, so another job can use it as a source."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def append(self, table: str, df: DataFrame) -> DataFrame:
        df.write.mode("append").parquet(self._path(table))
        return self._read(table, df)

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(self._path(table))
        return self._read(table, df)

    def replace_partitions(
        self, table: str, df: DataFrame, partition_col: str
    ) -> DataFrame:
        """Overwrite only the ``partition_col`` partitions present in ``df`` (dynamic partition overwrite)."""
        # Rebalance so that small partitions get a single file and large ones are split across tasks.
        writer = df.hint("rebalance", partition_col).write.partitionBy(partition_col)
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
            self._path(table)
        )
        return self._read(table, df).select(*df.columns)

    def _path(self, table: str) -> str:
        return (self.folder / f"{table}.parquet").path

    def _read(self, table: str, reference_df: DataFrame) -> DataFrame:
        return self.folder.spark.read.schema(reference_df.schema).parquet(
            self._path(table)
        )


class CatalogTarget:
    """A target that writes Parquet tables to a catalog database, creating the database if it doesn't exist."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = database
        location_clause = f" LOCATION {_quote_sql_string(location)}" if location else ""
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS IDENTIFIER({_quote_sql_string(database)}){location_clause}"
        )

    def append(self, table: str, df: DataFrame) -> DataFrame:
        return self._save(table, df, "append")

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        return self._save(table, df, "overwrite")

    def _save(self, table: str, df: DataFrame, mode: str) -> DataFrame:
        qualified_name = f"{self.database}.{table}"
        df.write.format("parquet").mode(mode).saveAsTable(qualified_name)
        return self.spark.table(qualified_name)


def open_target(spark: SparkSession, target: str | None) -> Target:
    """Open ``jdbc:<url>``, ``catalog:<database>`` or a folder. Defaults to a new folder under the shared folder."""
    if target and target.startswith("jdbc:"):
        return JdbcTarget(spark, target)
    if target and target.startswith(CATALOG_PREFIX):
        return CatalogTarget(spark, target.removeprefix(CATALOG_PREFIX))
    return FolderTarget(get_work_folder(spark, target))


def new_task_id() -> str:
    """Generate the ID shared by all output rows of a run."""
    return str(uuid.uuid4())


def with_task_id(df: DataFrame, task_id: str | None = None) -> DataFrame:
    """Prepend a constant ``task_id`` column, generating an ID if none is given."""
    return df.select(lit(task_id or new_task_id()).alias("task_id"), "*")


def _quote_sql_string(value: str) -> str:
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
