"""SparkSession setup and tuning for these jobs. The jobs also run on any other session."""

import math
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, ExitStack, contextmanager, nullcontext

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Fraud counters never expire, so keep state on disk and use changelog checkpointing.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the number of state rows would cost a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Share one memory budget across all state store partitions on an executor.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Every micro-batch rebuilds its query plans, and capturing call sites slows that down.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs checkpoint every iteration; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_SCAN_PARTITIONS = "spark.sql.files.minPartitionNum"
_ADVISORY_PARTITION_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

# Sorting or aggregating this many log rows takes a few hundred megabytes per task.
ROWS_PER_TASK = 500_000


def build_session(
    app_name: str = "shoptrail",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
    hive: bool = False,
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``.

    With ``hive``, the catalog is backed by the Hive metastore, so tables persist across runs.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    builder = builder.enableHiveSupport() if hive else builder
    return (builder.master(master) if master else builder).getOrCreate()


def task_count(spark: SparkSession, row_count: int = 0) -> int:
    """Return the partition count to use where adaptive query execution can't choose one.

    Uses the configured shuffle partitions, or one per core if unset, and increases the count as needed to
    split ``row_count`` rows into at most ``ROWS_PER_TASK`` per task.
    """
    configured = int(
        spark.conf.get(SHUFFLE_PARTITIONS, None)
        or spark.sparkContext.defaultParallelism
    )
    return max(configured, math.ceil(row_count / ROWS_PER_TASK))


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


@contextmanager
def all_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override several session settings, restoring them on exit."""
    with ExitStack() as stack:
        for name, value in values.items():
            stack.enter_context(setting(spark, name, value))
        yield


def tune_partitions(
    spark: SparkSession, row_count: int, row_bytes: int = 32
) -> AbstractContextManager[None]:
    """Temporarily size scan and shuffle partitions for ``row_count`` rows, at about ``ROWS_PER_TASK`` per task.

    Spark coalesces small partitions but never splits those of an aggregation or a window, so with a fixed partition
    count, task memory grows with the input. ``row_bytes`` is the estimated shuffle size of a row, used to stop Spark
    from coalescing the partitions again. This is a no-op if the session already has enough partitions.
    """
    num_partitions = task_count(spark, row_count)
    if num_partitions == task_count(spark):
        return nullcontext()
    advisory_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            spark.conf.get(_ADVISORY_PARTITION_SIZE)
        )
    )
    overrides = {
        name: max(num_partitions, int(spark.conf.get(name, None) or 0))
        for name in (SHUFFLE_PARTITIONS, _SCAN_PARTITIONS)
    }
    overrides[_ADVISORY_PARTITION_SIZE] = min(advisory_bytes, ROWS_PER_TASK * row_bytes)
    return all_settings(spark, {name: str(value) for name, value in overrides.items()})
