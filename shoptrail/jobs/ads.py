"""Batch jobs over the archived ad log."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shoptrail.concurrency import run_concurrently
from shoptrail.plans import (
    ad_audience,
    ad_bans,
    ad_counts,
    ad_fraud,
    ad_log,
    ban_history,
)
from shoptrail.plans.ad_bans import DEFAULT_BAN_RULE, BanRule
from shoptrail.plans.ad_log import CLICK_FIELDS
from shoptrail.sources.batch_tables import SnapshotTable
from shoptrail.sources.broker import AD_TOPIC, write_ad_topic
from shoptrail.sources.scratch import checkpoint, get_work_folder
from shoptrail.sources.tables import read_table
from shoptrail.sources.targets import FolderTarget, open_target


def _clicks(spark: SparkSession, source: str) -> DataFrame:
    return ad_log.get_valid_ad_clicks(read_table(spark, source, "ads_log"))


def parse_ad_log(
    spark: SparkSession, source: str, *, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Parse the raw log lines into the ``ad_clicks`` table, and write malformed ones to ``ad_quarantine``.

    With ``strict``, a malformed line fails the job before any click is written.
    """
    records = read_table(spark, source, "ads_log")
    parsed = ad_log.parse_ad_log(records, strict)
    if strict:
        ad_log.get_malformed_records(parsed).count()
    output_target = open_target(spark, target)
    clicks, rejected = run_concurrently(
        spark,
        partial(
            output_target.replace, "ad_clicks", ad_log.get_valid_ad_clicks(records)
        ),
        partial(
            output_target.replace, "ad_quarantine", ad_log.get_malformed_records(parsed)
        ),
    )
    return clicks.unionByName(rejected, allowMissingColumns=True).select(
        "record_id", *CLICK_FIELDS, "reject_reason"
    )


def format_ad_log(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    brokers: str | None = None,
    topic: str = AD_TOPIC
) -> DataFrame:
    """Write valid clicks in wire format to the ``ad_lines`` text folder and, if ``brokers`` is set, a Kafka topic."""
    lines = ad_log.format_ad_log(_clicks(spark, source)).select("record_id", "value")
    lines.select("value").write.mode("overwrite").text(
        (get_work_folder(spark, target) / "ad_lines").path
    )
    if brokers:
        write_ad_topic(lines, brokers, topic)
    return lines


def drop_blacklisted_clicks(spark: SparkSession, source: str) -> DataFrame:
    """Filter out all clicks by users on the current manual blacklist."""
    blacklist = ad_bans.get_blacklisted_users(
        read_table(spark, source, "blacklist_edits")
    )
    return ad_bans.drop_blacklisted(
        _clicks(spark, source).select("record_id", *CLICK_FIELDS), blacklist
    )


def blacklist_merge(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    threshold: int = DEFAULT_BAN_RULE.threshold
) -> DataFrame:
    """Write the manual blacklist to the ``target`` folder, and merge in the users flagged by the click threshold."""
    table = SnapshotTable(
        get_work_folder(spark, target) / "blacklist",
        "userid string, origin string, peak_count bigint",
    )
    version = (table.last_batch() or 0) + 1
    manual_blacklist = ad_bans.get_blacklisted_users(
        read_table(spark, source, "blacklist_edits")
    )
    snapshot = table.replace(
        manual_blacklist.selectExpr("userid", "'edit' AS origin", "0L AS peak_count"),
        version,
    )
    return table.replace(
        ad_bans.merge_offenders(snapshot, _clicks(spark, source), threshold),
        version + 1,
    )


def blacklist_history(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Build the ``ban_periods`` table: each user's manual ban periods and the clicks that arrived during them."""
    periods = ban_history.build_ban_history(
        read_table(spark, source, "blacklist_edits"), _clicks(spark, source)
    )
    return open_target(spark, target).replace("ban_periods", periods)


def ad_blacklist(
    spark: SparkSession, source: str, *, rule: BanRule = DEFAULT_BAN_RULE
) -> DataFrame:
    """Compute the fraud filter's banned users and their dropped clicks from the archive, without streaming state."""
    return ad_bans.build_ad_blacklist(_clicks(spark, source), rule)


def daily_ad_counts(
    spark: SparkSession, source: str, *, rule: BanRule = DEFAULT_BAN_RULE
) -> DataFrame:
    """Recount admitted clicks per day, area, city and ad from the archive, to reconcile the streaming totals."""
    return ad_counts.count_daily_ad_clicks(
        ad_bans.admitted_clicks(_clicks(spark, source), rule)
    )


def daily_top_ads(
    spark: SparkSession, source: str, *, rule: BanRule = DEFAULT_BAN_RULE, n: int = 3
) -> DataFrame:
    """Return the top ``n`` ads per day and area, ranked by admitted clicks in the archive."""
    return ad_counts.get_daily_top_ads(
        ad_bans.admitted_clicks(_clicks(spark, source), rule), n
    )


def ad_click_trend(
    spark: SparkSession,
    source: str,
    *,
    rule: BanRule = DEFAULT_BAN_RULE,
    window_minutes: int = 3,
    slide_minutes: int = 1
) -> DataFrame:
    """Rebuild the per-minute trend of admitted clicks from the archive, with a configurable window length."""
    admitted_clicks = ad_bans.admitted_clicks(_clicks(spark, source), rule)
    return ad_counts.ad_click_trend(admitted_clicks, window_minutes, slide_minutes)


def ad_counts_backfill(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    rule: BanRule = DEFAULT_BAN_RULE
) -> DataFrame:
    """Backfill the daily counts in one batch run, and report the cost of click fraud per ad.

    Only the date partitions present in the log are overwritten in ``ad_daily_counts`` under the ``target`` folder.
    """
    records = read_table(spark, source, "ads_log")
    output_target = FolderTarget(get_work_folder(spark, target))
    counts, _ = run_concurrently(
        spark,
        lambda: checkpoint(
            ad_bans.compute_fraud_cost_per_ad(ad_log.get_valid_ad_clicks(records), rule)
        ),
        partial(
            output_target.replace,
            "ad_quarantine",
            ad_log.get_malformed_records(ad_log.parse_ad_log(records)),
        ),
    )
    output_target.replace_partitions("ad_daily_counts", counts, "event_day")
    return counts


def ban_threshold_sweep(
    spark: SparkSession,
    source: str,
    *,
    thresholds: Sequence[int] = (5, 10, 20, 40, 60, 100)
) -> DataFrame:
    """Compare ban thresholds by the users and clicks each would block, and by those users' fraud review labels."""
    return ad_bans.sweep_thresholds(
        _clicks(spark, source), read_table(spark, source, "fraud_reviews"), thresholds
    )


def ad_sliding_day_offenders(
    spark: SparkSession, source: str, *, threshold: int = DEFAULT_BAN_RULE.threshold
) -> DataFrame:
    """Find users over the click limit in any sliding 24-hour window, including windows that span midnight."""
    return ad_fraud.find_sliding_day_offenders(_clicks(spark, source), threshold)


def ad_area_hopping(
    spark: SparkSession, source: str, *, within_seconds: int = 600, min_hops: int = 3
) -> DataFrame:
    """Flag users whose clicks repeatedly show impossible travel between areas."""
    return ad_fraud.detect_rapid_area_changes(
        _clicks(spark, source), within_seconds, min_hops
    )


def click_fraud_rings(
    spark: SparkSession, source: str, *, min_occasions: int = 3, min_members: int = 3
) -> DataFrame:
    """Detect fraud rings of accounts with synchronized clicks, even if each stays under the daily limit."""
    return ad_fraud.detect_click_rings(
        _clicks(spark, source), min_occasions, min_members
    )


def ad_audience_cube(spark: SparkSession, source: str) -> DataFrame:
    """Count each ad's clicks and users by gender and age band, with all subtotals."""
    return ad_audience.build_audience_cube(
        _clicks(spark, source), read_table(spark, source, "user_info")
    )


def ad_payment_attribution(
    spark: SparkSession, source: str, *, reach_seconds: int = 86400
) -> DataFrame:
    """Attribute each shop payment to the user's last preceding ad click, and aggregate per ad."""
    actions = read_table(spark, source, "user_visit_action")
    return ad_audience.attribute_payments(
        _clicks(spark, source), actions, reach_seconds
    )


def ad_arrival_lag(spark: SparkSession, source: str) -> DataFrame:
    """Report click arrival lag per hour and shard, to assess the reliability of the recent trend."""
    return ad_log.compute_arrival_lag(_clicks(spark, source))


def approx_ad_reach(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Write one sketch per ad and day to ``ad_reach_sketches``, and estimate daily and weekly reach from them."""
    sketches = ad_audience.build_daily_reach_sketches(_clicks(spark, source))
    return ad_audience.estimate_reach(
        open_target(spark, target).replace("ad_reach_sketches", sketches)
    )


def approx_ad_audience_overlap(
    spark: SparkSession, source: str, *, n: int = 20
) -> DataFrame:
    """Estimate the audience overlap between the top ``n`` ads."""
    return ad_audience.estimate_audience_overlap(_clicks(spark, source), n)
