"""Kafka source and sink for the ad topic. Requires the ``spark-sql-kafka`` connector on the classpath."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

AD_TOPIC = "ads_log"
_SHARD_BITS = 16


def build_reader_options(brokers: str, topic: str = AD_TOPIC) -> dict[str, str]:
    """Build Kafka reader options. New queries start at the latest offset; restarts resume from their checkpoint."""
    return {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "startingOffsets": "latest",
    }


def read_ad_topic(
    spark: SparkSession,
    brokers: str,
    topic: str = AD_TOPIC,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the topic as a stream. ``options`` extend or override the defaults from ``build_reader_options``."""
    return (
        spark.readStream.format("kafka")
        .options(**{**build_reader_options(brokers, topic), **(options or {})})
        .load()
    )


def to_ad_records(messages_df: DataFrame) -> DataFrame:
    """Convert Kafka messages to the ``ads_log`` schema, deriving the record ID from the offset and partition.

    The topic should use broker-side timestamps (``message.timestamp.type=LogAppendTime``).
    """
    return messages_df.selectExpr(
        f"shiftleft(offset, {_SHARD_BITS}) + partition AS record_id",
        "partition AS shard",
        "timestamp AS arrival_time",
        "string(value) AS value",
    )


def write_ad_topic(df: DataFrame, brokers: str, topic: str = AD_TOPIC) -> None:
    """Publish the ``value`` column to the topic."""
    df.select("value").write.format("kafka").option(
        "kafka.bootstrap.servers", brokers
    ).option("topic", topic).save()
