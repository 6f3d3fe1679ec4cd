"""Market analytics on listing prices, areas and districts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotline.jobs.imputation import estimate_prices, infer_districts
from lotline.operators import corpus, document_stats, filtering, prices
from lotline.operators.messages import decode_file_versions
from lotline.plans.inputs import (
    load_input_chunks,
    load_listing_tree,
    load_topic_messages,
    tables,
)
from lotline.sources.scratch import scratch_folder
from lotline.sources.tables import read_table, repartition_small_scan


def attach_listing_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the price, area and district from each listing file's text."""
    texts = corpus.filter_readable(
        corpus.decode_texts(load_listing_tree(spark, data_dir))
    )
    return corpus.with_listing_metadata(texts).select(
        "doc_path", "source", "price", "area", "location"
    )


def metadata_coverage_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price, area and district coverage of the stored listings per domain."""
    return document_stats.metadata_coverage(
        repartition_small_scan(read_table(spark, data_dir, "stored_documents"))
    )


def district_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median price, median area and quartiles of price per square metre by district."""
    return prices.district_stats(attach_listing_metadata(spark, data_dir))


def district_weekly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly median price per square metre by district."""
    return prices.weekly_prices(
        decode_file_versions(load_topic_messages(spark, data_dir))
    )


def listing_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per change in a republished listing's asking price."""
    return prices.find_price_changes(
        decode_file_versions(load_topic_messages(spark, data_dir))
    )


def clip_district_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each district's typical price per square metre after removing outliers by sigma clipping."""
    return prices.sigma_clip_prices(
        filtering.get_first_chunks(read_table(spark, data_dir, "indexed_chunks"))
    )


def filter_by_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and price range of indexed chunks matching each logged question's filters."""
    return filtering.count_matching_chunks(
        *tables(spark, data_dir, "question_log", "indexed_chunks")
    )


def best_value_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five matching listings with the lowest price per square metre for each logged question."""
    return filtering.find_best_value_listings(
        *tables(spark, data_dir, "question_log", "indexed_chunks")
    )


def unmet_filter_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the district and budget filters that have no matches in the collection."""
    return filtering.compute_unmet_demand(
        *tables(spark, data_dir, "question_log", "indexed_chunks")
    )


def estimate_missing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each listing's price from its area, district and embedding."""
    estimates = estimate_prices(
        load_input_chunks(spark, data_dir), scratch_folder(spark, "price-model")
    )
    return estimates.listings.select("doc_path", "role", "price", "estimated_price")


def infer_missing_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each listing's district from its embedding."""
    predictions = infer_districts(
        load_input_chunks(spark, data_dir), scratch_folder(spark, "district-model")
    )
    return predictions.listings.select(
        "doc_path", "role", "district", "predicted_district"
    )
