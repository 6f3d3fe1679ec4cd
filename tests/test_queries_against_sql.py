"""Check that every named query with a SQL equivalent returns exactly the same rows as its reference SQL."""

import hashlib

import pytest

from lotline.plans import (
    crawl,
    crawl_sql,
    indexing,
    indexing_sql,
    ingest,
    ingest_sql,
    market,
    market_sql,
    retrieval,
    retrieval_sql,
    topic,
    topic_sql,
)
from tests.support import assert_same_rows, records, run_sql

STATEMENTS = {
    crawl.refresh_crawl_state: crawl_sql.REFRESHED_STATE,
    crawl.collect_listing_ids: crawl_sql.COLLECTED_IDS,
    crawl.resume_crawl_details: crawl_sql.PAYLOAD_STORE,
    crawl.stream_merge_raw_ads: crawl_sql.STREAMED_PAYLOAD_STORE,
    crawl.crawl_state_json_round_trip: crawl_sql.IMPORTED_STATE,
    crawl.plan_listing_requests: crawl_sql.LISTING_REQUESTS,
    crawl.crawl_frontier: crawl_sql.FRONTIER,
    crawl.extract_listing_ids: crawl_sql.LISTED_IDS,
    crawl.route_fetch_outcomes: crawl_sql.FETCH_OUTCOMES,
    crawl.crawl_summary: crawl_sql.REFRESH_COUNTS,
    crawl.retry_backlog: crawl_sql.RETRY_BACKLOG,
    crawl.new_ids_per_page: crawl_sql.NEW_IDS_PER_PAGE,
    crawl.replay_crawl_history: crawl_sql.REPLAYED_HISTORY,
    crawl.missing_listing_pages: crawl_sql.MISSING_PAGES,
    crawl.crawl_run_health: crawl_sql.RUN_HEALTH,
    crawl.listing_time_on_market: crawl_sql.TIME_ON_MARKET,
    crawl.raw_ad_field_profile: crawl_sql.FIELD_PROFILE,
    crawl.flatten_raw_ads: crawl_sql.FLAT_ADS,
    crawl.audit_metadata_extraction: crawl_sql.EXTRACTION_AUDIT,
    crawl.stale_raw_ads: crawl_sql.STALE_ADS,
    topic.publish_text_tree: topic_sql.TREE_MESSAGES,
    topic.publish_raw_ads: topic_sql.AD_MESSAGES,
    topic.publish_summary: topic_sql.PUBLISH_COUNTS,
    topic.reconcile_tree_with_topic: topic_sql.RECONCILIATION,
    topic.decode_messages: topic_sql.DECODED,
    topic.rank_domains: topic_sql.DOMAIN_RANKING,
    topic.sample_documents: topic_sql.DOMAIN_SAMPLES,
    topic.message_key_collisions: topic_sql.KEY_COLLISIONS,
    topic.topic_offset_gaps: topic_sql.OFFSET_GAPS,
    topic.topic_partition_health: topic_sql.PARTITION_HEALTH,
    ingest.ingest_stream: ingest_sql.INGESTED_DOCUMENTS,
    ingest.ingest_batch_report: ingest_sql.COMBINED_REPORT,
    ingest.resume_from_checkpoint: ingest_sql.DOCUMENTS_BY_OFFSET,
    ingest.replay_topic_from_time: ingest_sql.REPLAYED_DOCUMENTS,
    ingest.stream_drop_resends: ingest_sql.DEDUPLICATED_DOCUMENTS,
    ingest.publish_and_ingest: ingest_sql.TWICE_PUBLISHED_DOMAINS,
    ingest.quarantine_messages: ingest_sql.QUARANTINE,
    ingest.append_partitioned: ingest_sql.BACKFILLED_DOMAINS,
    ingest.stored_batch_reports: ingest_sql.STORED_BATCH_REPORTS,
    ingest.ingest_lag_by_day: ingest_sql.LAG_BY_DAY,
    ingest.stream_hourly_arrivals: ingest_sql.HOURLY_ARRIVALS,
    ingest.stream_upsert_documents: ingest_sql.CURRENT_FILES,
    ingest.stream_listing_alerts: ingest_sql.ALERT_SUMMARY,
    indexing.scan_corpus_lenient: indexing_sql.REPAIRED_TEXTS,
    indexing.open_vector_index: indexing_sql.VECTOR_STATES,
    indexing.embed_questions: indexing_sql.QUESTION_VECTORS,
    retrieval.similarity_top_k: retrieval_sql.NEAREST_CHUNKS,
    retrieval.filtered_top_k: retrieval_sql.FILTERED_NEAREST_CHUNKS,
    retrieval.top_k_listings: retrieval_sql.NEAREST_LISTINGS,
    retrieval.reembed_and_search: retrieval_sql.NEAREST_BY_TEXT,
    retrieval.assemble_context: retrieval_sql.CONTEXTS,
    retrieval.render_prompt: retrieval_sql.PROMPTS,
    retrieval.answer_questions: retrieval_sql.ANSWERS,
    retrieval.answer_questions_filtered: retrieval_sql.FILTERED_ANSWERS,
    retrieval.stream_answer_questions: retrieval_sql.ANSWERS_WITH_SOURCES,
    market.attach_listing_metadata: market_sql.LISTING_METADATA,
    market.metadata_coverage_by_domain: market_sql.METADATA_COVERAGE,
    market.district_price_stats: market_sql.DISTRICT_STATS,
    market.district_weekly_prices: market_sql.WEEKLY_PRICES,
    market.listing_price_changes: market_sql.PRICE_CHANGES,
    market.clip_district_prices: market_sql.CLIPPED_PRICES,
    market.filter_by_metadata: market_sql.MATCHING_CHUNK_COUNTS,
    market.best_value_listings: market_sql.BEST_VALUE,
    market.unmet_filter_demand: market_sql.UNMET_DEMAND,
}


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, check_plan, query):
    result = query(spark, data_dir)
    check_plan(result)
    assert_same_rows(records(result), run_sql(data_dir, STATEMENTS[query]))


def test_adopted_store_is_readable_as_plain_parquet(spark, data_dir):
    """A plain Parquet reader sees a hash in place of any domain that is not a valid partition directory name."""
    expected = run_sql(data_dir, ingest_sql.CONTINUED_STORE)
    for row in expected:
        if len(row["domain"]) > 255 or row["domain"] in (
            "__HIVE_DEFAULT_PARTITION__",
            "x._COPYING_",
        ):
            row["domain"] = f"__{hashlib.md5(row['domain'].encode()).hexdigest()}"
    assert_same_rows(records(ingest.adopt_plain_store(spark, data_dir)), expected)
