"""Parse the comma-separated ID lists used for orders, payments and page flows."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, isnotnull, regexp_extract, size, split

# An ID has 1 to 18 digits, so it always fits in a bigint. Surrounding spaces are ignored.
_ID_PATTERN = " *+([0-9]{1,18}+) *+"


def parse_id(piece: Column) -> Column:
    """Parse one list element as a bigint, returning null if it is not a valid ID."""
    return regexp_extract(piece, rf"^{_ID_PATTERN}\z", 1).try_cast("bigint")


def parse_id_list(column: str) -> Column:
    """Parse an ID list, preserving order and duplicates. Invalid elements are skipped; null input returns null."""
    return expr(
        rf"cast(regexp_extract_all({column}, r'(?:^|,){_ID_PATTERN}(?=,|\z)', 1) AS array<bigint>)"
    )


def parse_digit_list(column: str) -> Column:
    """Parse each digit in a list as a separate ID, matching how legacy reports read payments."""
    return expr(f"cast(regexp_extract_all({column}, '[0-9]', 0) AS array<bigint>)")


def has_bad_piece(column: str) -> Column:
    """Check whether a list is non-null and contains an element that is empty or otherwise not a valid ID."""
    return isnotnull(column) & (size(parse_id_list(column)) < size(split(column, ",")))
