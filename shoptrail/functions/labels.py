"""Normalize free text into labels that reports can group by."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

UNKNOWN = "unknown"


def normalize_keyword(column: str) -> Column:
    """Lowercase and trim a search keyword and collapse repeated spaces; return null if it is blank."""
    return expr(
        f"CASE WHEN trim({column}) != '' THEN regexp_replace(lower(trim({column})), '  +', ' ') END"
    )


def normalize_segment(column: str) -> Column:
    """Lowercase and trim a profile field; return ``unknown`` if it is null or blank."""
    return expr(
        f"CASE WHEN trim({column}) != '' THEN lower(trim({column})) ELSE '{UNKNOWN}' END"
    )


def age_band(column: str) -> Column:
    """Bucket an age by decade (``20`` for 27); return ``unknown`` if it is null or negative."""
    return expr(
        f"CASE WHEN {column} >= 0 THEN cast({column} div 10 * 10 AS string) ELSE '{UNKNOWN}' END"
    )
