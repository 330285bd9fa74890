"""Expand one row into multiple rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr


def explode_fixed_rows(rows: Sequence[Mapping[str, object]]) -> Column:
    """Generate one output row per mapping of column names to SQL expressions.

    When applied to global aggregates, this produces every report row even if the input table is empty.
    """
    values = ", ".join(str(expression) for row in rows for expression in row.values())
    return expr(f"stack({len(rows)}, {values}) AS ({', '.join(rows[0])})")
