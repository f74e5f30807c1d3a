"""Half-up rounding on the exact binary value of a double."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up_2_sql(x: str) -> str:
    """SQL rounding ``x`` half-up to two places, judged on its exact binary
    value.

    A double can sit exactly on a two-place tie only when it is a multiple of
    1/8, so such values use ``round`` (half-up).  Every other value is printed
    with two places from its exact value, which cannot be a tie, and read
    back.  So 29/200 gives 0.14, 3/40 gives 0.07 and 1/8 gives 0.13.
    """
    return (
        f"CASE WHEN ({x}) IS NULL THEN CAST(NULL AS DOUBLE) "
        f"WHEN ({x}) * 8 = floor(({x}) * 8) THEN round({x}, 2) "
        f"ELSE CAST(format_number({x}, '0.00') AS DOUBLE) END"
    )


def half_up_2(x: str) -> Column:
    """Column form of :func:`half_up_2_sql` over a SQL expression text."""
    return F.expr(half_up_2_sql(x))
