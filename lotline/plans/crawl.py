"""Queries over the crawl state, crawl history and stored ads."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit, unix_micros

from lotline.jobs import crawl
from lotline.operators import crawl_history, frontier, raw_ads, responses
from lotline.plans.inputs import init_crawl_state
from lotline.plans.rehearsal import PlannedStop, deliveries, replay_batches, stop_after
from lotline.sources.crawl_state import (
    CrawlState,
    export_json,
    import_json,
    read_crawl_state,
)
from lotline.sources.scratch import materialize, scratch_folder
from lotline.sources.tables import read_table, repartition_small_scan
from lotline.streaming.ad_payloads import start_payload_merge

BASE_URL = "https://listings.example/ads"
_REFRESH_INPUT_TABLES = ("known_ids", "raw_ads", "listing_pages", "detail_responses")


def _read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables, repartitioning ``listing_pages`` because its few rows are expensive to parse."""
    tables = {name: read_table(spark, data_dir, name) for name in names}
    return [
        repartition_small_scan(df) if name == "listing_pages" else df
        for name, df in tables.items()
    ]


def _with_is_new(rows: DataFrame, earlier: DataFrame) -> DataFrame:
    existing_ids = earlier.select("list_id").distinct().withColumn("is_new", lit(False))
    return rows.join(existing_ids, "list_id", "left").fillna({"is_new": True})


def _join_ids_and_ads(state: CrawlState) -> DataFrame:
    return (
        state.ids.withColumn("is_known", lit(True))
        .join(state.ads, "list_id", "full")
        .fillna({"is_known": False})
    )


def refresh_crawl_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full crawl refresh and return every known or stored ID with its payload, if any."""
    response_tables = _read_tables(spark, data_dir, "listing_pages", "detail_responses")
    return _join_ids_and_ads(
        crawl.refresh(init_crawl_state(spark, data_dir), *response_tables)
    )


def collect_listing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the IDs from the listing pages to the saved ID set and return it with new IDs flagged."""
    known_ids, pages = _read_tables(spark, data_dir, "known_ids", "listing_pages")
    return _with_is_new(
        crawl.collect_ids(init_crawl_state(spark, data_dir), pages).ids, known_ids
    )


def resume_crawl_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt the detail stage between two saves, resume it and return the payload store."""
    ads, pages, details = _read_tables(
        spark, data_dir, "raw_ads", "listing_pages", "detail_responses"
    )
    state_dir = init_crawl_state(spark, data_dir)
    crawl.collect_ids(state_dir, pages)
    with suppress(PlannedStop):
        crawl.store_details(state_dir, details, saves=3, after_save=stop_after(0))
    return _with_is_new(crawl.store_details(state_dir, details, saves=3).ads, ads)


def stream_merge_raw_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream detail responses into the payload store, restarting halfway, and return the stored ads."""
    ads, pages, details = _read_tables(
        spark, data_dir, "raw_ads", "listing_pages", "detail_responses"
    )
    state_dir = init_crawl_state(spark, data_dir)
    crawl.collect_ids(state_dir, pages)
    batches = deliveries(details, unix_micros("fetched_at"))
    replay_batches(
        batches,
        lambda stream, schedule: start_payload_merge(stream, state_dir, schedule),
    )
    return _with_is_new(read_crawl_state(spark, state_dir).ads, ads).select(
        "list_id", "is_new", "raw_json"
    )


def crawl_state_json_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the crawl state to JSON, re-import it and return it with each ad's title and description."""
    work_dir = scratch_folder(spark, "crawl-json")
    export_json(
        CrawlState(*_read_tables(spark, data_dir, "known_ids", "raw_ads")),
        f"{work_dir}/ids",
        f"{work_dir}/ads",
    )
    imported = _join_ids_and_ads(
        import_json(spark, f"{work_dir}/ids", f"{work_dir}/ads")
    )
    is_stored = isnotnull("raw_json").alias("is_stored")
    return raw_ads.with_ad_texts(imported).select(
        "list_id", "is_known", is_stored, "title", "description"
    )


def plan_listing_requests(
    spark: SparkSession, data_dir: str, base_url: str = BASE_URL
) -> DataFrame:
    """Build the listing page URLs to request for each crawl run."""
    return responses.build_listing_requests(
        read_table(spark, data_dir, "crawl_runs"), base_url
    )


def crawl_frontier(
    spark: SparkSession, data_dir: str, base_url: str = BASE_URL
) -> DataFrame:
    """Return the IDs and URLs of ads whose details still need to be fetched."""
    pending_ids = frontier.get_pending_ids(
        *_read_tables(spark, data_dir, "known_ids", "listing_pages", "raw_ads")
    )
    return responses.build_detail_requests(pending_ids, base_url)


def extract_listing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every ID and its position from valid page responses, without deduplicating."""
    return responses.extract_listed_ids(
        repartition_small_scan(read_table(spark, data_dir, "listing_pages"))
    )


def route_fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each detail response as a successful fetch, a removed ad or a retryable failure."""
    classified = responses.with_outcome(read_table(spark, data_dir, "detail_responses"))
    return classified.select("list_id", "run_id", "fetched_at", "status", "outcome")


def crawl_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a refresh with counts of pending fetches and of known IDs and stored payloads before and after."""
    return frontier.refresh_counts(
        *_read_tables(spark, data_dir, *_REFRESH_INPUT_TABLES)
    )


def retry_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ads still pending after a refresh, with their failed attempts."""
    return frontier.get_retry_backlog(
        *_read_tables(spark, data_dir, *_REFRESH_INPUT_TABLES)
    )


def new_ids_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new IDs per page, with a running total of known IDs, to help tune crawl depth."""
    return crawl_history.count_new_ids_per_page(
        *_read_tables(spark, data_dir, "listing_pages", "known_ids")
    )


def replay_crawl_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all responses chronologically and return each ad's final state. Removed ads can be relisted."""
    return crawl_history.replay_history(
        *_read_tables(spark, data_dir, *_REFRESH_INPUT_TABLES)
    )


def missing_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find planned pages that have no valid response and should be refetched."""
    return crawl_history.find_missing_pages(
        *_read_tables(spark, data_dir, "crawl_runs", "listing_pages")
    )


def crawl_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize page and detail request outcomes per run to detect blocking and outages."""
    return crawl_history.compute_run_health(
        *_read_tables(
            spark, data_dir, "crawl_runs", "listing_pages", "detail_responses"
        )
    )


def listing_time_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ad's first-seen and last-seen times, its run count and when its removal was detected."""
    return crawl_history.compute_time_on_market(
        *_read_tables(spark, data_dir, "listing_pages", "detail_responses")
    )


def raw_ad_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the frequency of each field and JSON type in the stored payloads."""
    return raw_ads.profile_fields(
        repartition_small_scan(read_table(spark, data_dir, "raw_ads"))
    )


def flatten_raw_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the stored ads into a typed table, write it and read it back."""
    return materialize(
        raw_ads.flatten_ads(
            repartition_small_scan(read_table(spark, data_dir, "raw_ads"))
        )
    )


def audit_metadata_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often the price, area and district extracted from an ad's text match its structured fields."""
    return raw_ads.audit_extraction(
        repartition_small_scan(read_table(spark, data_dir, "raw_ads"))
    )


def stale_raw_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored ads that were later removed or repriced. The insert-only store does not reflect these changes."""
    return raw_ads.find_stale_ads(
        *_read_tables(spark, data_dir, "raw_ads", "detail_responses")
    )
