"""Tests that skew-handling operators split the hot key and match the results of a standard window or join."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    percentile,
    sort_array,
    zeroifnull,
)

from lotline.operators import lookup, ordered
from lotline.operators.ordered import running_max, running_min, running_sum
from tests.support import (
    assert_same_rows,
    physical_plan,
    records,
    collect_sorted_tuples,
)


def earlier():
    return (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame where key 5 holds most rows and values include duplicates and nulls."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "10")
    yield spark.range(0, 900, numPartitions=4).selectExpr(
        "id",
        "if(id % 4 > 0, 5, id % 37) as key",
        "nullif(pmod(hash(id), 200), 7) - 50 as value",
    )
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def test_range_blocks_split_hot_key(skewed):
    block_sizes = collect_sorted_tuples(
        ordered.assign_range_blocks(skewed, "key", "id")
        .groupBy(ordered.BLOCK_COLUMN)
        .count(),
        "count",
    )
    assert max(block_sizes) < (900 * 2 / 10,)


def test_running_aggregates_match_standard_window(skewed):
    with_blocks = ordered.assign_range_blocks(skewed, "key", "id")
    aggregates = {
        "total": running_sum("value"),
        "low": running_min("value"),
        "high": running_max("value"),
    }
    expected_sum, expected_min, expected_max = (
        agg_fn("value").over(earlier()) for agg_fn in (F.sum, F.min, F.max)
    )
    actual = ordered.with_running_aggregates(with_blocks, ["key"], ["id"], **aggregates)
    assert collect_sorted_tuples(actual, "id", *aggregates) == collect_sorted_tuples(
        skewed, "id", zeroifnull(expected_sum), expected_min, expected_max
    )


def test_running_smallest_n_matches_standard_window(skewed):
    with_blocks = ordered.assign_range_blocks(skewed, "key", "id")
    actual = ordered.with_running_smallest_n(
        with_blocks, ["key"], ["id"], "value", 4, "best"
    )
    expected_col = F.slice(sort_array(collect_list("value").over(earlier())), 1, 4)
    assert collect_sorted_tuples(actual, "id", "best") == collect_sorted_tuples(
        skewed, "id", expected_col
    )


def test_exact_quantiles_match_spark_percentile(skewed):
    df = skewed.dropna()
    quantiles = {"low": ("value", 0), "mid": ("value", 0.5), "p95": ("value", 0.95)}
    quantiles |= {"third": ("id", 1 / 3), "top": ("id", 1)}
    expected = df.groupBy("key").agg(
        count("*").alias("rows"),
        *(percentile(*spec).alias(name) for name, spec in quantiles.items()),
    )
    assert_same_rows(
        records(ordered.exact_quantiles(df, ["key"], "rows", quantiles)),
        records(expected),
    )


def test_top_per_group_limits_before_shuffle(skewed):
    assert "Partial" in physical_plan(ordered.top_per_group(skewed, ["key"], ["id"], 3))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_is_broadcast_below_size_threshold_and_salted_above(
    spark, skewed, monkeypatch, how
):
    names = spark.range(20).selectExpr(
        "id % 15 as key", "repeat('x', 1000 + cast(id as int)) as name"
    )
    lookup_table = lookup.LookupTable.of(names)
    expected = collect_sorted_tuples(skewed.join(names, "key", how))
    assert lookup_table.size > 20_000
    assert "_salt" not in physical_plan(lookup_table.attach_to(skewed, "key", how))
    assert collect_sorted_tuples(lookup_table.attach_to(skewed, "key", how)) == expected

    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 20_000)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 200)
    salted = lookup_table.attach_to(skewed, "key", how)
    assert "_salt" in physical_plan(salted)
    assert collect_sorted_tuples(salted) == expected
    assert collect_sorted_tuples(
        lookup_table.select_from(skewed, "key"), "id"
    ) == collect_sorted_tuples(skewed.where("key < 15"), "id")
