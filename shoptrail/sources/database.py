"""Atomic writes of report tables to a relational database."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shoptrail.sources.scratch import is_local

SETTING_PREFIX = "spark.shoptrail.jdbc."
_ROW_KEY = "staged_row_key"
_COPY_KEY = "staged_copy_key"

# Key columns use VARCHAR, which every database can compare. Other strings use the database's unbounded text type.
_KEY_WIDTHS = {"task_id": 255, _ROW_KEY: 100, _COPY_KEY: 36}


class JdbcTarget:
    """A JDBC output target for batch jobs.

    Executors load a staging table in parallel, and a single transaction then moves its rows into the
    report table. Readers never see a partial write, and any failure fails the job. An existing table keeps
    its schema: columns are matched by name (case-insensitively), or by position if the names differ.

    Session settings named ``spark.shoptrail.jdbc.<option>`` are passed through as Spark JDBC options,
    such as ``user``, ``password``, ``batchsize`` or ``numPartitions``.
    """

    def __init__(
        self, spark: SparkSession, url: str, options: Mapping[str, str] | None = None
    ):
        self.spark = spark
        session_options = {
            name.removeprefix(SETTING_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTING_PREFIX)
        }
        self.options = {
            "numPartitions": "8",
            **session_options,
            **(options or {}),
            "url": url,
        }
        self._dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)

    def append(self, table: str, df: DataFrame) -> DataFrame:
        return self._publish(table, df, first=[])

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        return self._publish(table, df, first=[f"DELETE FROM {table}"])

    def read(self, table: str) -> DataFrame:
        return (
            self.spark.read.format("jdbc").options(**self.options, dbtable=table).load()
        )

    def _publish(self, table: str, df: DataFrame, first: list[str]) -> DataFrame:
        staging_table = f"{table}_{uuid.uuid4().hex[:12]}"
        quote = self._dialect.quoteIdentifier
        # A task retried after committing stages its rows twice, so they must be deduplicated. The row key is unique
        # even for identical rows and stable across attempts, while the copy key is regenerated on each attempt.
        staged_df = df.selectExpr(
            "*", f"sha2(to_json(struct(*)), 256) AS {_ROW_KEY}"
        ).selectExpr(
            f"* EXCEPT ({_ROW_KEY})",
            f"concat({_ROW_KEY}, row_number() OVER (PARTITION BY {_ROW_KEY} ORDER BY {_ROW_KEY})) AS {_ROW_KEY}",
            f"java_method('java.util.UUID', 'randomUUID') AS {_COPY_KEY}",
        )
        self._insert(table, df.limit(0), mode="ignore")
        columns = _align_column_order(df.columns, self.read(table).columns)
        dedup_sql = f"SELECT MIN({quote(_COPY_KEY)}) AS first_copy FROM {staging_table} GROUP BY {quote(_ROW_KEY)}"
        insert_sql = (
            f"INSERT INTO {table} SELECT {', '.join(map(quote, columns))} FROM {staging_table} "
            f"JOIN ({dedup_sql}) chosen ON {quote(_COPY_KEY)} = first_copy"
        )

        self._insert(staging_table, staged_df.limit(0))
        try:
            self._insert(staging_table, staged_df)
            self._transact(table, [*first, insert_sql])
        finally:
            self._transact(staging_table, [f"DROP TABLE {staging_table}"])
        return self.read(table)

    def _insert(self, table: str, df: DataFrame, mode: str = "append") -> None:
        """Insert rows with Spark's JDBC writer, which creates the table if it doesn't exist."""
        column_types = [
            f"{name} VARCHAR({_KEY_WIDTHS[name]})"
            for name in df.columns
            if name in _KEY_WIDTHS
        ]
        writer = df.write.format("jdbc").mode(mode)
        if column_types:
            writer = writer.option("createTableColumnTypes", ", ".join(column_types))
        writer.options(**self.options, dbtable=table).save()

    def _transact(self, table: str, statements: list[str]) -> None:
        jvm = self.spark._jvm
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            jvm.PythonUtils.toScalaMap({**self.options, "dbtable": table})
        )
        connection = self._dialect.createConnectionFactory(options).apply(-1)
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        except Exception:
            connection.rollback()
            raise
        finally:
            connection.close()


def _align_column_order(source_cols: list[str], target_cols: list[str]) -> list[str]:
    if len(source_cols) != len(target_cols):
        raise ValueError(
            f"the columns {source_cols} don't fit a table of {target_cols}"
        )
    by_name = {name.lower(): name for name in source_cols}
    return (
        [by_name[name.lower()] for name in target_cols]
        if by_name.keys() == set(map(str.lower, target_cols))
        else source_cols
    )


def get_jdbc_url(spark: SparkSession) -> str:
    """The database named by ``spark.shoptrail.jdbc.url``.

    A local session without that setting gets a new, empty Derby database in its own memory. No other
    process can see that one, so on a cluster the setting is required.
    """
    url = spark.conf.get(f"{SETTING_PREFIX}url", None)
    if url:
        return url
    if not is_local(spark):
        raise ValueError(
            f"set {SETTING_PREFIX}url to a database that every executor can reach"
        )
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return f"jdbc:derby:memory:reports_{uuid.uuid4().hex};create=true"
