"""Replay the ad log into streaming jobs, always finishing with a stream on the source table."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shoptrail.functions.times import MINUTE, time_bucket_index
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.sequences import with_global_rank
from shoptrail.sources.folders import Folder
from shoptrail.sources.schemas import SCHEMAS
from shoptrail.sources.scratch import checkpoint_with_count
from shoptrail.sources.tables import read_table, stream_table

_FILE_PATH_EXPR = "_metadata.file_path AS file"


@dataclass(frozen=True)
class Pace:
    """Trigger and batching options for ingesting the ad log.

    If the trigger interval ``every`` is set (e.g. ``3 seconds``), the job runs until stopped; otherwise it exits
    after processing the available data. By default, the backlog is a single micro-batch. ``bytes_per_batch`` splits
    it at file boundaries, which suits files written in arrival order. ``deliveries`` works for any file layout:
    the first run copies the backlog into that many batches by arrival time. ``reader_options`` are ``name=value``
    options for the stream reader.
    """

    every: str | None = None
    deliveries: int | None = None
    bytes_per_batch: int | None = None
    reader_options: Sequence[str] = ()


def parse_key_values(settings: Sequence[str]) -> dict[str, str]:
    """Parse ``name=value`` strings into a dictionary."""
    return dict(setting.split("=", 1) for setting in settings)


class LandingFolder:
    """Streaming source directory for ad records. Each batch is moved in with a single rename."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def receive(self, batch_dir: Folder, name: str) -> None:
        self.folder.create()
        batch_dir.rename(self.folder / name)

    def stream(self) -> DataFrame:
        return self.folder.spark.readStream.schema(SCHEMAS["ads_log"]).parquet(
            f"{self.folder.pattern()}/*"
        )


def split_into_batches(
    records: DataFrame, folder: Folder, max_batches: int
) -> list[Folder]:
    """Copy a log into at most ``max_batches`` directories of similar size, ordered by arrival time.

    If ``folder`` was already written, return only the batches that remain in it.
    """
    if not (folder / "_SUCCESS").exists():
        bucketed = records.withColumn(
            "minute", time_bucket_index("arrival_time", MINUTE)
        )
        minute_counts = with_global_rank(
            bucketed.groupBy("minute").count(), ["minute"], "count"
        )
        batch_ids = minute_counts.selectExpr(
            "minute",
            f"lpad((running - count) * {int(max_batches)} div total, 6, '0') AS delivery",
        )
        batch_ids, num_minutes = checkpoint_with_count(batch_ids)
        batched = lookup_join(
            bucketed, batch_ids, "minute", row_count=num_minutes
        ).drop("minute")
        batched.write.partitionBy("delivery").mode("overwrite").parquet(folder.path)
    return [folder / name for name in folder.names() if name.startswith("delivery=")]


def replay_ad_log(
    source: str, folder: Folder, config: Pace
) -> Iterator[tuple[DataFrame, str | None]]:
    """Yield ``(stream, trigger interval)`` pairs. The caller must run each query to completion before the next.

    The last stream reads the source table. If the backlog was split into batches, those are replayed first and the
    last stream excludes their source files, so each record is read exactly once however the job is resumed.
    """
    spark = folder.spark
    manifest_dir = folder / "covered_files"
    replay_done_marker = folder / "follows_the_table"
    if not replay_done_marker.exists() and (config.deliveries or manifest_dir.exists()):
        backlog = read_table(spark, source, "ads_log")
        staging_dir = folder / "waiting"
        landing = LandingFolder(folder / "inbox")
        if not (staging_dir / "_SUCCESS").exists():
            backlog.selectExpr(_FILE_PATH_EXPR).distinct().write.mode(
                "overwrite"
            ).parquet(manifest_dir.path)
        if landing.folder.exists():
            yield landing.stream(), None
        for batch_dir in split_into_batches(
            backlog, staging_dir, config.deliveries or 1
        ):
            landing.receive(batch_dir, batch_dir.path.rpartition("=")[2])
            yield landing.stream(), None
    replay_done_marker.create()
    records = stream_table(
        spark,
        source,
        "ads_log",
        config.bytes_per_batch,
        parse_key_values(config.reader_options),
    )
    if manifest_dir.exists():
        replayed_files = spark.read.parquet(manifest_dir.path)
        records = (
            records.selectExpr("*", _FILE_PATH_EXPR)
            .join(replayed_files, "file", "left_anti")
            .drop("file")
        )
    yield records, config.every
