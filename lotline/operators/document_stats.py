"""Document count and size statistics. Size is the length of ``content`` in code points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    percentile_approx,
    row_number,
    struct,
    try_divide,
    zeroifnull,
)

from lotline.functions.listing import listing_metadata
from lotline.functions.text import text_length
from lotline.functions.utc import micros_between, utc_date
from lotline.operators.messages import VERSION_ORDER
from lotline.operators.ordered import exact_quantiles, top_per_group

SAMPLE_SIZE = 3


def _mean_size(total: Column, count: Column) -> Column:
    return try_divide(total, count).alias("avg_size")


def size_stats(documents: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute ``doc_count`` and the min, max, total and mean size, per group or over all documents."""
    return (
        documents.withColumn("size", text_length("content"))
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("doc_count"),
            F.min("size").alias("min_size"),
            F.max("size").alias("max_size"),
            F.sum("size").alias("total_size"),
            _mean_size(F.sum("size"), F.count("*")),
        )
    )


def merge_size_stats(
    stats: DataFrame, group_cols: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Roll up :func:`size_stats` rows into coarser groups, placing any ``extra_aggs`` after ``doc_count``."""
    return stats.groupBy(*group_cols).agg(
        zeroifnull(F.sum("doc_count")).alias("doc_count"),
        *extra_aggs,
        F.min("min_size").alias("min_size"),
        F.max("max_size").alias("max_size"),
        F.sum("total_size").alias("total_size"),
        _mean_size(F.sum("total_size"), F.sum("doc_count")),
    )


def rank_domains(domain_stats: DataFrame) -> DataFrame:
    """Rank per-domain :func:`size_stats` by descending document count, breaking ties by name.

    The input is already aggregated, so the unpartitioned window sorts only one narrow row per domain.
    """
    ranked = domain_stats.withColumn(
        "rank", row_number().over(Window.orderBy(desc("doc_count"), "domain"))
    )
    return ranked.select(
        "domain", "rank", "doc_count", "min_size", "max_size", "total_size", "avg_size"
    )


def get_earliest_documents(documents: DataFrame, limit: int = SAMPLE_SIZE) -> DataFrame:
    """Return the earliest documents across all domains as a deterministic preview."""
    return (
        documents.orderBy(*VERSION_ORDER)
        .limit(limit)
        .select("domain", "filename", "file_path")
    )


def get_earliest_documents_per_domain(
    documents: DataFrame, limit: int = SAMPLE_SIZE
) -> DataFrame:
    earliest = top_per_group(documents, ["domain"], VERSION_ORDER, limit)
    return earliest.select(
        "domain", col("rank").alias("position"), "filename", "file_path"
    )


def approximate_domain_profile(documents: DataFrame) -> DataFrame:
    """Estimate distinct files (~1% error) and size quantiles (0.1% rank error) per domain with fixed-size sketches."""
    quantiles = {"p50_size": 0.5, "p95_size": 0.95, "p99_size": 0.99}
    doc_sizes = documents.select(
        "domain", "file_path", text_length("content").alias("size")
    )
    profile = doc_sizes.groupBy("domain").agg(
        F.count("*").alias("doc_count"),
        hll_sketch_estimate(hll_sketch_agg("file_path", 14)).alias("approx_files"),
        percentile_approx("size", list(quantiles.values()), 1000).alias("sizes"),
    )
    return profile.withColumns(
        {name: get("sizes", index) for index, name in enumerate(quantiles)}
    ).drop("sizes")


def stored_batch_reports(stored_documents: DataFrame) -> DataFrame:
    """Rebuild the report for each stored batch, identified by its ``processed_at``."""
    top_domain_order = struct(-col("doc_count"), "domain")
    return merge_size_stats(
        size_stats(stored_documents, "processed_at", "domain"),
        ["processed_at"],
        F.count("*").alias("domain_count"),
        F.min(top_domain_order)["domain"].alias("top_domain"),
        F.max("doc_count").alias("top_domain_count"),
    )


def lag_by_day(stored_documents: DataFrame) -> DataFrame:
    """Compute the median, p95 and max ingestion lag from Kafka to the store, in seconds, per UTC send date."""
    lag = micros_between("kafka_timestamp", "processed_at") / 1e6
    lags = stored_documents.select(
        utc_date("kafka_timestamp").alias("sent_on"), lag.alias("lag")
    )
    quantiles = {
        "median_lag": ("lag", 0.5),
        "p95_lag": ("lag", 0.95),
        "max_lag": ("lag", 1),
    }
    return exact_quantiles(lags, ["sent_on"], "doc_count", quantiles)


def metadata_coverage(documents: DataFrame) -> DataFrame:
    """Count documents with each metadata field per domain, plus the filterable fraction (has price and location)."""
    enriched = documents.withColumns(listing_metadata(col("content")))
    return enriched.groupBy("domain").agg(
        F.count("*").alias("doc_count"),
        *(
            F.count(name).alias(f"with_{name}")
            for name in ("price", "area", "location")
        ),
        (count_if(isnotnull("price") & isnotnull("location")) / F.count("*")).alias(
            "filterable_share"
        ),
    )
