"""Streaming jobs.

Each job stores its checkpoints, state and tables in the ``target`` folder and resumes from there on restart. The folder
must not be shared with another job. By default, a job processes all available input and returns its result.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from shoptrail.plans.ad_bans import DEFAULT_BAN_RULE, BanRule
from shoptrail.session import tune_partitions
from shoptrail.sources.broker import AD_TOPIC, to_ad_records, read_ad_topic
from shoptrail.sources.folders import Folder
from shoptrail.sources.scratch import get_work_folder
from shoptrail.sources.serving import KeyValueStore, ServingTable
from shoptrail.sources.tables import (
    count_rows,
    read_fresh_table,
    read_table,
    read_tables,
    stream_table,
)
from shoptrail.streaming import ad_monitors, outputs
from shoptrail.streaming.app import TREND_MINUTES, AdApp
from shoptrail.streaming.conversion import OrderConversion
from shoptrail.streaming.gate import FraudFilter, ClickFilter, Sink
from shoptrail.streaming.ledger import LedgerGate
from shoptrail.streaming.replay import Pace, parse_key_values, replay_ad_log
from shoptrail.streaming.runner import run_to_end
from shoptrail.streaming.shop import DailyPageTransitions, HotProducts

DEFAULT_REPLAY_CONFIG = Pace()
# Jobs that don't depend on input order process a backlog in micro-batches of this on-disk size.
BYTES_PER_BATCH = 256 * 2**30


def _consume_ad_log(
    source: str,
    folder: Folder,
    pace: Pace,
    start: Callable[[DataFrame, str | None], Iterable[StreamingQuery]],
) -> None:
    record_count = count_rows(folder.spark, source, "ads_log")
    for records, every in replay_ad_log(source, folder, pace):
        # A query copies the config at startup, but each batch's file splits still use this session's config. Keep the
        # overrides until it terminates, or the tasks that read and count the records would grow with the log.
        with tune_partitions(folder.spark, record_count):
            run_to_end(*start(records, every))


def _run_fraud_filter(
    source: str, fraud_filter: ClickFilter, pace: Pace, *sinks: Sink
) -> None:
    """Run a fraud filter, quarantining malformed lines and updating the given sinks."""
    sinks = (outputs.Quarantine(fraud_filter.folder), *sinks)
    _consume_ad_log(
        source,
        fraud_filter.folder,
        pace,
        lambda records, every: [fraud_filter.start(records, sinks, every)],
    )


def _get_serving_table(folder: Folder) -> ServingTable:
    return ServingTable(folder / "serving")


def _make_edits_reader(spark: SparkSession, source: str) -> Callable[[], DataFrame]:
    return partial(read_fresh_table, spark, source, "blacklist_edits")


def realtime_ad_app(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    rule: BanRule = DEFAULT_BAN_RULE,
    pace: Pace = DEFAULT_REPLAY_CONFIG,
    trend_minutes: int = TREND_MINUTES,
    preview: int = 0,
) -> DataFrame:
    """Filter click fraud and maintain the blacklist, counters, daily counts, top ads and trend in the serving table."""
    folder = get_work_folder(spark, target)
    store = _get_serving_table(folder)
    _consume_ad_log(
        source,
        folder,
        pace,
        AdApp(folder, store, rule, trend_minutes, preview=preview).start,
    )
    return store.read()


def moderated_ad_app(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    rule: BanRule = DEFAULT_BAN_RULE,
    pace: Pace = DEFAULT_REPLAY_CONFIG,
    trend_minutes: int = TREND_MINUTES,
    preview: int = 0,
) -> DataFrame:
    """Run the real-time ad application, applying manual bans and unbans to its counts and served results."""
    folder = get_work_folder(spark, target)
    store = _get_serving_table(folder)
    app = AdApp(
        folder, store, rule, trend_minutes, _make_edits_reader(spark, source), preview
    )
    _consume_ad_log(source, folder, pace, app.start)
    return store.read()


def stream_broker_to_store(
    spark: SparkSession,
    source: str,
    *,
    target: str,
    store_url: str,
    topic: str = AD_TOPIC,
    reader_options: Sequence[str] = (),
    edits_source: str | None = None,
    rule: BanRule = DEFAULT_BAN_RULE,
    trend_minutes: int = TREND_MINUTES,
    preview: int = 0,
) -> None:
    """Run the real-time ad application from a Kafka topic into Redis until it is stopped.

    Here ``source`` is the list of brokers. The first run starts at the topic's latest offset. Reader options are
    key-value strings such as ``kafka.group.id=ads`` or ``maxOffsetsPerTrigger=1000000``. ``edits_source`` is the source
    of a ``blacklist_edits`` table to apply.
    """
    edits_reader = _make_edits_reader(spark, edits_source) if edits_source else None
    app = AdApp(
        Folder(spark, target),
        KeyValueStore.from_url(store_url),
        rule,
        trend_minutes,
        edits_reader,
        preview,
    )
    messages = read_ad_topic(spark, source, topic, parse_key_values(reader_options))
    run_to_end(
        *app.start(to_ad_records(messages), every=f"{rule.tick_seconds} seconds")
    )


def stream_admitted_clicks(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    rule: BanRule = DEFAULT_BAN_RULE,
    pace: Pace = DEFAULT_REPLAY_CONFIG,
) -> DataFrame:
    """Filter click fraud and append the admitted clicks to a table for downstream jobs."""
    folder = get_work_folder(spark, target)
    admitted_clicks = outputs.AdmittedClicks(folder)
    _run_fraud_filter(source, FraudFilter(folder, rule), pace, admitted_clicks)
    return admitted_clicks.table.read()


def stream_ad_blacklist(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    rule: BanRule = DEFAULT_BAN_RULE,
    pace: Pace = DEFAULT_REPLAY_CONFIG,
) -> DataFrame:
    """Ban users who click one ad too often in a day, and serve the blacklist and the counters."""
    folder = get_work_folder(spark, target)
    fraud_filter = FraudFilter(folder, rule)
    click_counts = outputs.UserClickCounts(folder)
    store = _get_serving_table(folder)
    _run_fraud_filter(
        source,
        fraud_filter,
        pace,
        click_counts,
        outputs.Blacklist(store),
        outputs.FraudCounters(folder, store),
    )
    return fraud_filter.blacklist().join(click_counts.table.read(), "userid")


def stream_daily_ad_counts(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    rule: BanRule = DEFAULT_BAN_RULE,
    pace: Pace = DEFAULT_REPLAY_CONFIG,
) -> DataFrame:
    """Maintain and serve running totals of admitted clicks per day, area, city and ad."""
    folder = get_work_folder(spark, target)
    counts = outputs.DailyCounts(folder, _get_serving_table(folder))
    _run_fraud_filter(source, FraudFilter(folder, rule), pace, counts)
    return counts.table.read()


def stream_daily_ads_top3(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    rule: BanRule = DEFAULT_BAN_RULE,
    pace: Pace = DEFAULT_REPLAY_CONFIG,
) -> DataFrame:
    """Maintain and serve the top three ads per day and area, ranked by admitted clicks."""
    folder = get_work_folder(spark, target)
    top_ads = outputs.TopAds(folder, _get_serving_table(folder))
    _run_fraud_filter(source, FraudFilter(folder, rule), pace, top_ads)
    return top_ads.leaders.read()


def stream_ad_click_trend(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    rule: BanRule = DEFAULT_BAN_RULE,
    pace: Pace = DEFAULT_REPLAY_CONFIG,
    window_minutes: int = 3,
    slide_minutes: int = 1,
) -> DataFrame:
    """Count each ad's admitted clicks per minute in sliding event-time windows, including late arrivals."""
    folder = get_work_folder(spark, target)
    trend = outputs.WindowTrend(folder, window_minutes, slide_minutes, "event_time")
    _run_fraud_filter(source, FraudFilter(folder, rule), pace, trend)
    return trend.table.read()


def stream_arrival_window_trend(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    rule: BanRule = DEFAULT_BAN_RULE,
    pace: Pace = DEFAULT_REPLAY_CONFIG,
    window_minutes: int = 3,
    slide_minutes: int = 1,
) -> DataFrame:
    """Maintain the trend history in arrival-time windows, as a live dashboard would have shown it each minute."""
    folder = get_work_folder(spark, target)
    trend = outputs.WindowTrend(folder, window_minutes, slide_minutes, "arrival_time")
    _run_fraud_filter(source, FraudFilter(folder, rule), pace, trend)
    return trend.table.read()


def stream_last_hour_trend(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    rule: BanRule = DEFAULT_BAN_RULE,
    pace: Pace = DEFAULT_REPLAY_CONFIG,
) -> DataFrame:
    """Serve each ad's admitted clicks per minute for the last hour as JSON, overwriting the previous snapshot."""
    folder = get_work_folder(spark, target)
    trend = outputs.RecentTrend(folder, _get_serving_table(folder), minutes=60)
    _run_fraud_filter(source, FraudFilter(folder, rule), pace, trend)
    return trend.table.read()


def stream_restart_counters(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    rule: BanRule = DEFAULT_BAN_RULE,
    pace: Pace = DEFAULT_REPLAY_CONFIG,
) -> DataFrame:
    """Resume the fraud filter from a previous run's counters, and return all counters."""
    fraud_filter = LedgerGate(get_work_folder(spark, target), rule)
    fraud_filter.carry_over(read_table(spark, source, "carried_counters"))
    _run_fraud_filter(source, fraud_filter, pace)
    return fraud_filter.counters()


def stream_gate_with_edits(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    rule: BanRule = DEFAULT_BAN_RULE,
    pace: Pace = DEFAULT_REPLAY_CONFIG,
) -> DataFrame:
    """Run the fraud filter with manual bans and unbans, and return click and automatic ban counts per user."""
    folder = get_work_folder(spark, target)
    fraud_filter = LedgerGate(
        folder, rule, _make_edits_reader(spark, source), separator=" "
    )
    click_counts = outputs.UserClickCounts(folder)
    _run_fraud_filter(source, fraud_filter, pace, click_counts)
    ban_counts = (
        fraud_filter.automatic_bans()
        .groupBy("userid")
        .agg(expr("count(*) AS automatic_bans"))
    )
    return click_counts.table.read().join(ban_counts, "userid", "left").fillna(0)


def stream_dedup_ad_clicks(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    pace: Pace = DEFAULT_REPLAY_CONFIG,
) -> DataFrame:
    """Deduplicate redelivered ad clicks so that retries don't inflate counts or trigger bans."""
    clicks = ad_monitors.DistinctClicks(get_work_folder(spark, target))
    _consume_ad_log(source, clicks.folder, pace, clicks.start)
    return clicks.read()


def stream_daily_counts_late_cutoff(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    pace: Pace = DEFAULT_REPLAY_CONFIG,
    grace_seconds: int = 3600,
) -> DataFrame:
    """Finalize daily ad counts after a grace period past midnight, and count later arrivals separately."""
    counts = ad_monitors.ClosedDayCounts(get_work_folder(spark, target), grace_seconds)
    _consume_ad_log(source, counts.folder, pace, counts.start)
    return counts.read()


def stream_ad_click_bursts(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    pace: Pace = DEFAULT_REPLAY_CONFIG,
    pause_seconds: int = 300,
) -> DataFrame:
    """Sessionize each user's ad click stream into bursts to detect bot-like click rates."""
    bursts = ad_monitors.ClickBursts(get_work_folder(spark, target), pause_seconds)
    _consume_ad_log(source, bursts.folder, pace, bursts.start)
    return bursts.read()


def stream_ad_spike_alerts(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    pace: Pace = DEFAULT_REPLAY_CONFIG,
    min_clicks: int = 20,
) -> DataFrame:
    """Alert when an ad's clicks in a ten-minute window spike relative to the previous hour."""
    alerts = ad_monitors.SpikeAlerts(get_work_folder(spark, target), min_clicks)
    _consume_ad_log(source, alerts.folder, pace, alerts.start)
    return alerts.read()


def stream_ad_order_conversion(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    every: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Join the ad click and shop action streams to find clicks followed by an order within 30 minutes."""
    conversion = OrderConversion(get_work_folder(spark, target))
    streams = (
        stream_table(spark, source, table, bytes_per_batch)
        for table in ("ads_log", "user_visit_action")
    )
    run_to_end(conversion.start(*streams, every))
    return conversion.matches.read()


def stream_page_jumps(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    every: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Maintain daily conversion rates for the shopping funnel from an out-of-order action stream."""
    transitions = DailyPageTransitions(get_work_folder(spark, target))
    run_to_end(
        transitions.start(
            stream_table(spark, source, "user_visit_action", bytes_per_batch), every
        )
    )
    return transitions.read().drop("to_page")


def stream_area_hot_products(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    every: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Maintain the three most clicked products per day and area from the action stream."""
    top_products = HotProducts(
        get_work_folder(spark, target),
        *read_tables(spark, source, "city_info", "product_info"),
    )
    run_to_end(
        top_products.start(
            stream_table(spark, source, "user_visit_action", bytes_per_batch), every
        )
    )
    return top_products.read()
