"""Helpers for starting and stopping streaming queries."""

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shoptrail.session import (
    SETTINGS,
    SHUFFLE_PARTITIONS,
    all_settings,
    setting,
    task_count,
)
from shoptrail.sources.folders import Folder

_ADAPTIVE = "spark.sql.adaptive.enabled"
_CACHE_COMPRESSION = "spark.sql.inMemoryColumnarStorage.compressed"
_STATE_STORE_SETTINGS = {
    name: value for name, value in SETTINGS.items() if ".stateStore." in name
}
_QUERY_START_LOCK = Lock()


def start_foreach_batch(
    stream: DataFrame,
    folder: Folder,
    process_batch: Callable[[DataFrame, int], object],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch's new or updated rows and its batch ID.

    The query checkpoints to ``folder`` and resumes from there on restart. With a ``trigger_interval`` such as
    ``3 seconds`` it runs until stopped; otherwise it terminates after processing the available data.
    """
    spark = stream.sparkSession

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with (
            # Spark disables AQE for stateful queries, but the streaming plan is fixed by now. The downstream
            # batch plans need AQE to split skewed joins and avoid writing many small files.
            setting(batch_df.sparkSession, _ADAPTIVE, spark.conf.get(_ADAPTIVE)),
            # Dictionary encoding isn't worth the cost for a single-batch cache. Spilled data is still compressed.
            setting(batch_df.sparkSession, _CACHE_COMPRESSION, "false"),
        ):
            process_batch(batch_df, batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(run_batch)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    # The shuffle partition count is fixed on a query's first run, and Spark's default of 200 rarely fits the cluster.
    with _QUERY_START_LOCK, setting(spark, SHUFFLE_PARTITIONS, str(task_count(spark))):
        # State never expires here, and Spark's default state store would keep all of it on the executor heaps.
        missing_settings = {
            name: value
            for name, value in _STATE_STORE_SETTINGS.items()
            if spark.conf.get(name, None) is None
        }
        with all_settings(spark, missing_settings):
            return writer.option(
                "checkpointLocation", (folder / "progress").path
            ).start()


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails or the wait is interrupted, stop them all."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()
