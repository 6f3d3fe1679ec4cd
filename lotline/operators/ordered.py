"""Order-dependent calculations that stay parallel when groups are heavily skewed.

A plain window sends a whole group to one task. Here each row is first assigned a *block* number that is non-decreasing
in its group's sort order. Windows run within blocks, and a second pass over one summary row per block carries the
partial results forward.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    col,
    concat,
    count,
    desc,
    floor,
    greatest,
    isnotnull,
    least,
    posexplode,
    row_number,
    sort_array,
    spark_partition_id,
    when,
    zeroifnull,
)

from lotline.sources.scratch import materialize

BLOCK_COLUMN = "_block"


def assign_range_blocks(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition rows into blocks of similar size. ``order_by`` must list the group columns first.

    Range boundaries come from sampling, so the result is materialized: every later step must see the same blocks.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(BLOCK_COLUMN, spark_partition_id())
    )


class RunningAggregate(NamedTuple):
    """A value to accumulate, with functions to aggregate it over rows and to merge two partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> RunningAggregate:
    """Define a sum over the preceding rows, which is 0 for a group's first row."""
    return RunningAggregate(
        value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
    )


def running_min(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.min, least)


def running_max(value: Column | str) -> RunningAggregate:
    """Define a running maximum. For a struct that starts with the sort columns, this gives the previous row."""
    return RunningAggregate(value, F.max, greatest)


def _preceding_window(
    group: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*group)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_running_aggregates(
    partitioned: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column | str],
    **aggs: RunningAggregate,
) -> DataFrame:
    """Add one column per aggregate, computed over the group's preceding rows. Group columns must not be null."""
    block_key = [*group, BLOCK_COLUMN]
    block_window = _preceding_window(group, [BLOCK_COLUMN])
    row_window = _preceding_window(block_key, order_by)
    block_prefixes = (
        partitioned.groupBy(*block_key)
        .agg(*(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items()))
        .select(
            *block_key,
            *(
                agg.aggregate(name).over(block_window).alias(name)
                for name, agg in aggs.items()
            ),
        )
        .dropna(how="all", subset=list(aggs))
    )
    merged = {
        name: agg.merge(col(name), agg.aggregate(agg.value).over(row_window))
        for name, agg in aggs.items()
    }
    return partitioned.join(block_prefixes, block_key, "left").withColumns(merged)


def _with_smallest_n_over_window(
    df: DataFrame, window: WindowSpec, value: str, n: int, name: str
) -> DataFrame:
    """Add the ``n`` smallest values in ``window`` as a sorted array.

    Each rank is a running minimum. The larger of that minimum and the row's candidate is the next rank's candidate.
    """
    rank_columns = [f"_place{rank}" for rank in range(n)]
    df = df.withColumn("_contender", col(value))
    for column in rank_columns:
        next_candidate = when(
            isnotnull("_contender") & isnotnull(column), greatest("_contender", column)
        )
        df = df.withColumn(column, F.min("_contender").over(window)).withColumn(
            "_contender", next_candidate
        )
    return df.withColumn(name, array_compact(array(*rank_columns))).drop(
        "_contender", *rank_columns
    )


def with_running_smallest_n(
    partitioned: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column | str],
    value: str,
    n: int,
    name: str,
) -> DataFrame:
    """Add the ``n`` smallest non-null values of the group's preceding rows, as a sorted array."""
    block_key = [*group, BLOCK_COLUMN]
    value_order = [col(value).asc_nulls_last()]
    candidates = top_per_group(
        partitioned.select(*block_key, value), block_key, value_order, n
    )
    block_prefixes = (
        _with_smallest_n_over_window(
            candidates,
            _preceding_window(group, [BLOCK_COLUMN, "rank"]),
            value,
            n,
            "_carried",
        )
        .where(col("rank") == 1)
        .select(*block_key, "_carried")
    )
    return (
        _with_smallest_n_over_window(
            partitioned, _preceding_window(block_key, order_by), value, n, name
        )
        .join(block_prefixes, block_key)
        .withColumn(name, F.slice(sort_array(concat("_carried", name)), 1, n))
        .drop("_carried")
    )


def top_per_group(
    df: DataFrame, group: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return each group's top ``n`` rows with their ``rank``. Spark applies the limit before and after the shuffle."""
    ranked = df.withColumn(
        "rank", row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    )
    return ranked.where(col("rank") <= n)


def last_per_group(
    df: DataFrame, group: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row of each group when sorted by ``order_by`` with nulls first."""
    return top_per_group(df, group, [desc(name) for name in order_by], 1).drop("rank")


def exact_quantiles(
    df: DataFrame,
    group: Sequence[str],
    count_name: str,
    quantiles: Mapping[str, tuple[str, float]],
) -> DataFrame:
    """Compute each group's row count and its exact, linearly interpolated quantiles.

    ``quantiles`` maps an output name to a non-null column and a quantile from 0 to 1. Duplicate values are counted
    before the shuffle, and only the blocks that contain a quantile position are sorted.
    """
    measures = list(dict.fromkeys(column for column, _ in quantiles.values()))
    series_key = [*group, "measure"]
    block_key = [*series_key, BLOCK_COLUMN]
    values = posexplode(array(*(col(name).cast("double") for name in measures))).alias(
        "measure", "value"
    )
    value_counts = (
        df.select(*group, values)
        .groupBy(*series_key, "value")
        .agg(count("*").alias("copies"))
    )
    value_counts = assign_range_blocks(value_counts, *series_key, "value")

    def get_position(q: float) -> Column:
        return (col("total") - 1) * float(q)

    def contains(index: Column) -> Column:
        return (col("start") <= index) & (index < col("start") + col("copies"))

    def interpolate(column: str, q: float) -> Column:
        in_series = col("measure") == measures.index(column)
        lower = F.max(when(in_series & contains(floor(get_position(q))), col("value")))
        upper = F.max(when(in_series & contains(ceil(get_position(q))), col("value")))
        return when(lower == upper, lower).otherwise(
            lower + (upper - lower) * F.max(get_position(q) % 1)
        )

    predicates = [
        contains(round_fn(get_position(q)))
        for _, q in quantiles.values()
        for round_fn in (floor, ceil)
    ]
    target_blocks = (
        value_counts.groupBy(*block_key)
        .agg(F.sum("copies").alias("copies"))
        .withColumn(
            "start",
            zeroifnull(
                F.sum("copies").over(_preceding_window(series_key, [BLOCK_COLUMN]))
            ),
        )
        .withColumn("total", F.sum("copies").over(Window.partitionBy(*series_key)))
        .where(reduce(or_, predicates))
        .drop("copies")
    )
    return (
        value_counts.join(target_blocks, block_key)
        .withColumn(
            "start",
            col("start")
            + zeroifnull(F.sum("copies").over(_preceding_window(block_key, ["value"]))),
        )
        .groupBy(*group)
        .agg(
            F.max("total").alias(count_name),
            *(interpolate(*spec).alias(name) for name, spec in quantiles.items()),
        )
    )
