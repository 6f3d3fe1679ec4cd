"""Validation and hashing for embedding columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    coalesce,
    concat_ws,
    greatest,
    lit,
    when,
    xxhash64,
)


def vector_status(vector: Column, size: int) -> Column:
    """Return ``usable``, or why the vector is invalid for similarity search: missing, wrong_size, not_finite, zero."""
    max_abs = greatest(array_max(vector), -array_min(vector))
    # array_contains returns null if the array has a null element and no NaN.
    has_nan_or_null = coalesce(
        array_contains(vector, lit(float("nan")).cast("float")), lit(True)
    )
    return (
        when(vector.isNull(), "missing")
        .when(F.size(vector) != size, "wrong_size")
        .when(has_nan_or_null | (max_abs == float("inf")), "not_finite")
        .when(max_abs == 0, "zero")
        .otherwise("usable")
    )


def is_usable(vector: Column, size: int) -> Column:
    return vector_status(vector, size) == "usable"


def vector_fingerprint(vector: Column) -> Column:
    """Return a 128-bit hash that is identical for equal vectors."""
    return concat_ws("-", F.hex(xxhash64(vector)), F.hex(xxhash64(lit(1), vector)))
