"""Optional question filters: an exact location and an inclusive price cap.

A null, empty or 0 filter is disabled, and a listing with a missing value fails the active filter on that column. To
match locations with an equi-join, each question has one *scope* as its join key and each listing has two: its
location and ``GLOBAL_SCOPE``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, lit, nanvl, when

GLOBAL_SCOPE = ""


def question_scope(location_filter: Column) -> Column:
    return coalesce(location_filter, lit(GLOBAL_SCOPE))


def listing_scopes(location: Column) -> Column:
    """Return the array of question scopes that a listing matches."""
    return when(location != GLOBAL_SCOPE, array(lit(GLOBAL_SCOPE), location)).otherwise(
        array(lit(GLOBAL_SCOPE))
    )


def price_cap(max_price: Column) -> Column:
    """Return the price cap, or null if it is disabled. A NaN cap rejects every price."""
    return when(max_price != 0, nanvl(max_price, lit(float("-inf"))))


def within_cap(price: Column, cap: Column) -> Column:
    """Check whether a price satisfies a :func:`price_cap`. Never null."""
    return cap.isNull() | (price.isNotNull() & (price <= cap))


def passes_filters(
    location: str | None = None, max_price: float | None = None
) -> Column:
    """Build a predicate on ``location`` and ``price`` from literal filters. It is pushed down to the Parquet scan."""
    in_scope = col("location") == location if location else lit(True)
    return in_scope & within_cap(col("price"), price_cap(lit(max_price).cast("double")))
