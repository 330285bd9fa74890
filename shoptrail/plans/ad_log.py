"""Parse and serialize ad log lines, ``<epoch ms> <area> <city> <userid> <adid>``, and measure arrival lag."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shoptrail.functions.times import HOUR, MINUTE, time_bucket_start, utc_day
from shoptrail.operators.quantiles import cumulative_histogram, percentile

TEXT_FIELDS = ["area", "city", "userid", "adid"]
CLICK_FIELDS = ["event_time", *TEXT_FIELDS]

# A valid click has five non-empty fields delimited by single spaces. Any trailing fields are ignored.
_REJECT_REASON_SQL = r"""CASE WHEN value IS NULL OR value = '' THEN 'empty'
                 WHEN size(fields) < 5 THEN 'short'
                 WHEN '' IN (fields[0], fields[1], fields[2], fields[3], fields[4]) THEN 'blank_field'
                 WHEN fields[0] NOT RLIKE r'^[0-9]{1,13}\z' THEN 'bad_time' END"""


def get_valid_ad_clicks(records: DataFrame) -> DataFrame:
    """Parse valid records into typed columns and add ``event_day``, dropping malformed records."""
    return _cast_fields(
        _split_fields(records).where(f"{_REJECT_REASON_SQL} IS NULL")
    ).drop("value")


def parse_ad_log(records: DataFrame, strict: bool = False) -> DataFrame:
    """Parse all records, keeping malformed ones with null fields and a ``reject_reason``.

    With ``strict``, a malformed line fails the query instead.
    """
    assertion_sql = f"string(assert_true({_REJECT_REASON_SQL} IS NULL, concat('malformed ad record ', record_id, ': ', {_REJECT_REASON_SQL})))"
    validated = _split_fields(records).selectExpr(
        "*", f"{assertion_sql if strict else _REJECT_REASON_SQL} AS reject_reason"
    )
    return _cast_fields(
        validated.withColumn("fields", expr("if(reject_reason IS NULL, fields, NULL)"))
    )


def _split_fields(records: DataFrame) -> DataFrame:
    # Spark would inline a plain projection into every filter that uses it. A generator splits each line only once.
    return records.selectExpr("*", "explode(array(split(value, ' ', 6))) AS fields")


def _cast_fields(records: DataFrame) -> DataFrame:
    return records.selectExpr(
        "* EXCEPT (fields)",
        "timestamp_micros(try_multiply(try_cast(fields[0] AS bigint), 1000)) AS event_time",
        *(
            f"get(fields, {index}) AS {name}"
            for index, name in enumerate(TEXT_FIELDS, start=1)
        ),
    ).withColumn("event_day", utc_day("event_time"))


def get_malformed_records(parsed: DataFrame) -> DataFrame:
    """Return the records rejected by ``parse_ad_log``, with the raw line and the reject reason."""
    rejected = parsed.where("reject_reason IS NOT NULL")
    return rejected.selectExpr(
        "record_id", "shard", "arrival_time", "value", "reject_reason"
    )


def format_ad_log(clicks: DataFrame) -> DataFrame:
    """Add a ``value`` column with each click serialized in the wire format.

    The format has no escaping, so a field that is null, is empty or contains a space fails the query.
    """
    field_exprs = [
        f"if({name} != '' AND NOT contains({name}, ' '), {name}, raise_error('{name} is empty or holds a space'))"
        for name in TEXT_FIELDS
    ]
    millis_sql = "unix_millis(event_time)"
    timestamp_sql = f"if({millis_sql} BETWEEN 0 AND {10**13 - 1}, {millis_sql}, raise_error('event_time is out of range'))"
    return clicks.withColumn(
        "value", expr(f"concat_ws(' ', {timestamp_sql}, {', '.join(field_exprs)})")
    )


def compute_arrival_lag(clicks: DataFrame, late_seconds: int = 3 * MINUTE) -> DataFrame:
    """Compute early and late click counts and exact lag percentiles per arrival hour and shard."""
    lags = clicks.select(
        time_bucket_start("arrival_time", HOUR).alias("arrival_hour"),
        "shard",
        expr("unix_millis(arrival_time) - unix_millis(event_time) AS lag"),
    )
    return (
        cumulative_histogram(lags, ["arrival_hour", "shard"], "lag")
        .groupBy("arrival_hour", "shard")
        .agg(
            expr("sum(frequency) AS click_count"),
            expr("sum(if(lag < 0, frequency, 0)) AS early_count"),
            expr(
                f"sum(if(lag > {int(late_seconds) * 1000}, frequency, 0)) AS late_count"
            ),
            percentile("lag", 50).alias("median_lag_ms"),
            percentile("lag", 99).alias("p99_lag_ms"),
            expr("max(lag) AS max_lag_ms"),
        )
    )
