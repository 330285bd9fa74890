"""History of manual bans and the clicks received during each ban period."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shoptrail.functions.times import MINUTE
from shoptrail.operators.joins import asof_join, lookup_join
from shoptrail.operators.sequences import SkewAwareWindow
from shoptrail.sources.scratch import checkpoint, checkpoint_with_count

_BUCKET_MICROS = MINUTE * 1_000_000


def build_ban_periods(edits: DataFrame) -> DataFrame:
    """Build each user's ban periods, numbered from 1. ``banned_until`` is null for an active ban."""
    # Once no-op edits are filtered out, bans and unbans alternate.
    return (
        SkewAwareWindow.of_rows(edits, ["userid"], ["edited_at", "edit_id"])
        .with_neighbours(was_banned=("banned", -1))
        .where("banned != coalesce(was_banned, false)")
        .numbered("change_no")
        .with_neighbours(banned_until=("edited_at", 1))
        .rows()
        .where("banned")
        .selectExpr(
            "userid",
            "(change_no + 1) div 2 AS period_no",
            "edited_at AS banned_from",
            "banned_until",
        )
    )


def build_ban_history(edits: DataFrame, clicks: DataFrame) -> DataFrame:
    """Extend ``build_ban_periods`` with the ``click_count`` of clicks arriving in ``[banned_from, banned_until)``."""
    periods, period_count = checkpoint_with_count(build_ban_periods(edits))
    banned_user_clicks = lookup_join(
        clicks,
        periods.where("period_no = 1").select("userid"),
        "userid",
        "left_semi",
        period_count,
    )
    arrival_counts = checkpoint(
        banned_user_clicks.groupBy(
            "userid", expr("unix_micros(arrival_time) AS micros")
        ).count()
    )
    period_starts = periods.where("NOT banned_from <=> banned_until").selectExpr(
        "userid",
        "unix_micros(banned_from) AS micros",
        "unix_micros(banned_until) AS until",
        "period_no",
    )
    click_counts = (
        asof_join(arrival_counts, period_starts, ["userid"], "micros", _BUCKET_MICROS)
        .where("match IS NOT NULL AND (match.until IS NULL OR micros < match.until)")
        .groupBy("userid", "match.period_no")
        .agg(expr("sum(count) AS click_count"))
    )
    return periods.join(click_counts, ["userid", "period_no"], "left").fillna(0)
