"""Checkpointing and scratch storage for intermediate results that must survive executor loss.

Results are written to the shared folder configured in ``spark.checkpoint.dir``. The setting is required
except in local mode, which falls back to a temporary folder.
"""

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from shoptrail.concurrency import run_concurrently
from shoptrail.sources.folders import Folder, StagingFolder


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared folder path, setting Spark's checkpoint directory if needed."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="shoptrail-"))
    return configured_dir or sc.getCheckpointDir()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_work_folder(spark: SparkSession, path: str | None = None) -> Folder:
    """Return the folder at ``path``, or a new one under the shared folder if no path is given."""
    if path:
        return Folder(spark, path)
    folder = _new_unique_folder(Folder(spark, get_shared_root(spark)))
    logging.getLogger(__name__).info("no target given; writing to %s", folder.path)
    return folder


def _new_unique_folder(parent: Folder) -> Folder:
    return parent / f"shoptrail-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(
    spark: SparkSession, parent: Folder | None = None
) -> Iterator[Folder]:
    """Yield a temporary folder under ``parent`` or the shared folder, and delete it recursively on exit."""
    folder = StagingFolder(parent or Folder(spark, get_shared_root(spark)))
    try:
        yield folder
    finally:
        folder.discard()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, truncating the lineage."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_all(*dfs: DataFrame) -> list[DataFrame]:
    """Checkpoint independent DataFrames concurrently."""
    spark = dfs[0].sparkSession
    get_shared_root(spark)
    return run_concurrently(spark, *(df.checkpoint for df in dfs))


def checkpoint_with_metrics(
    rows: DataFrame, free_shuffles: bool = False, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and compute the given SQL aggregates in the same pass.

    ``free_shuffles`` removes upstream shuffle files immediately instead of waiting for garbage collection.
    """
    observation = Observation()
    metric_exprs = [
        expr(f"{aggregate} AS `{name}`") for name, aggregate in aggregates.items()
    ]
    observed_df = rows.observe(observation, *metric_exprs)
    checkpointed_df = checkpoint(observed_df)
    if free_shuffles:
        observed_df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df, observation.get


def checkpoint_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``rows`` and count them in the same pass."""
    checkpointed_df, metrics = checkpoint_with_metrics(rows, rows_stored="count(*)")
    return checkpointed_df, metrics["rows_stored"]


def materialize(rows: DataFrame, parent: Folder | None = None) -> DataFrame:
    """Truncate lineage by writing to Parquet under ``parent`` (default: the shared folder) and reading it back.

    Slower than ``checkpoint``, but it also resets Spark's size estimate, which grows with iterative
    self-joins until query planning takes longer than execution.
    """
    path = _new_unique_folder(
        parent or Folder(rows.sparkSession, get_shared_root(rows.sparkSession))
    ).path
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` and unpersist on exit. Caching also gives Spark accurate size statistics."""
    rows.persist()
    try:
        rows.select().write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()
