"""Asking prices by district and over time, based on values extracted from listing text."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    exp,
    isnotnull,
    lit,
    ln,
    max_by,
    stddev_pop,
    struct,
    try_divide,
    unix_date,
)

from lotline.functions.listing import (
    district_number,
    extract_price,
    is_positive,
    is_positive_and_finite,
    listing_metadata,
    unambiguous_district_number,
)
from lotline.functions.frames import union_by_name, with_costly_columns
from lotline.functions.utc import utc_week
from lotline.operators.lookup import LookupTable
from lotline.operators.messages import VERSION_ORDER
from lotline.operators.ordered import (
    exact_quantiles,
    assign_range_blocks,
    last_per_group,
    running_max,
    with_running_aggregates,
)
from lotline.schemas import METADATA
from lotline.sources.scratch import cached, materialize


def _get_priced_listings(listings: DataFrame, district: Column) -> DataFrame:
    """Return listings with a district and a positive price and area, adding ``district`` and the price ``per_m2``."""
    valid = listings.withColumn("district", district)
    valid = valid.where(
        isnotnull("district") & is_positive(col("price")) & (col("area") > 0)
    )
    return valid.withColumn("per_m2", try_divide("price", "area"))


def district_stats(listings: DataFrame) -> DataFrame:
    """Compute each district's exact median price and area, and the quartiles of its price per square metre."""
    quantiles = {
        "median_price": ("price", 0.5),
        "median_area": ("area", 0.5),
        "p25_per_m2": ("per_m2", 0.25),
        "median_per_m2": ("per_m2", 0.5),
        "p75_per_m2": ("per_m2", 0.75),
    }
    priced = _get_priced_listings(listings, district_number(col("location")))
    return exact_quantiles(priced, ["district"], "listing_count", quantiles)


def weekly_prices(versions: DataFrame) -> DataFrame:
    """Compute the median price per square metre by district and week, and its week-over-week ratio.

    Only the latest version of each file in each week is used.
    """
    enriched = versions.withColumns(
        {"week_start": utc_week("msg_timestamp"), **listing_metadata(col("content"))}
    )
    file_week_key = ["file_path", "week_start"]
    latest = last_per_group(
        enriched.select(*file_week_key, *VERSION_ORDER, *METADATA),
        file_week_key,
        VERSION_ORDER,
    )
    priced = _get_priced_listings(latest, district_number(col("location")))
    medians = exact_quantiles(
        priced,
        ["district", "week_start"],
        "listing_count",
        {"median_per_m2": ("per_m2", 0.5)},
    )
    previous_week = (
        Window.partitionBy("district")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return medians.withColumn(
        "weekly_ratio",
        try_divide("median_per_m2", F.max("median_per_m2").over(previous_week)),
    )


def find_price_changes(versions: DataFrame) -> DataFrame:
    """Return each file version whose price differs from that file's previous non-null price."""
    prices = with_costly_columns(versions, {"price": extract_price(col("content"))})
    with cached(
        prices.select("file_path", *VERSION_ORDER, "price").where(isnotnull("price"))
    ) as priced:
        partitioned = assign_range_blocks(priced, "file_path", *VERSION_ORDER)
    previous = running_max(struct(*VERSION_ORDER, "price"))
    return (
        with_running_aggregates(
            partitioned, ["file_path"], VERSION_ORDER, previous=previous
        )
        .where(col("price") != col("previous.price"))
        .select(
            "msg_partition",
            "msg_offset",
            "file_path",
            col("msg_timestamp").alias("changed_at"),
            col("previous.price").alias("old_price"),
            col("price").alias("new_price"),
        )
    )


def sigma_clip_prices(listings: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Compute each district's geometric mean price per square metre after sigma clipping log prices to convergence.

    A district's retained values always form one interval, so an iteration needs only one summary row per district.
    Each iteration is one aggregation over the materialized values of the districts that still have outliers.
    """
    finite = listings.where(is_positive_and_finite(col("price")))
    prices = materialize(
        _get_priced_listings(
            finite, unambiguous_district_number(col("location"))
        ).select("district", "per_m2")
    )

    def is_inlier(column: str) -> Column:
        return F.abs(ln(column) - col("mean")) <= num_stddevs * col("deviation") + 1e-9

    was_inlier = col("per_m2").between(col("min_per_m2"), col("max_per_m2"))
    has_converged = is_inlier("min_per_m2") & is_inlier("max_per_m2")
    iteration_stats, inliers = [], prices
    for iteration in count():
        unconverged = Observation()
        stats = LookupTable.of(
            _compute_log_price_stats(inliers).observe(
                unconverged, count_if(~has_converged).alias("districts")
            )
        )
        iteration_stats.append(stats.rows.withColumn("rounds", lit(iteration)))
        if not unconverged.get["districts"]:
            break
        inliers = (
            stats.where(~has_converged)
            .attach_to(prices, "district")
            .where(was_inlier & is_inlier("per_m2"))
        )
    return (
        union_by_name(*iteration_stats)
        .groupBy("district")
        .agg(
            F.max("listings").alias("listing_count"),
            F.min("listings").alias("kept_count"),
            F.max("rounds").alias("rounds"),
            exp(max_by("mean", "rounds")).alias("typical_per_m2"),
            F.max("min_per_m2").alias("min_per_m2"),
            F.min("max_per_m2").alias("max_per_m2"),
        )
    )


def _compute_log_price_stats(prices: DataFrame) -> DataFrame:
    return prices.groupBy("district").agg(
        F.count("*").alias("listings"),
        avg(ln("per_m2")).alias("mean"),
        stddev_pop(ln("per_m2")).alias("deviation"),
        F.min("per_m2").alias("min_per_m2"),
        F.max("per_m2").alias("max_per_m2"),
    )
