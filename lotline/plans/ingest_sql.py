"""DuckDB SQL equivalents of the queries in ``lotline.plans.ingest``."""

from lotline.plans.common_sql import (
    DECODED_MESSAGES,
    DOCUMENTS,
    FILE_VERSIONS,
    IS_VALID_DOCUMENT,
    NEWEST_FIRST,
    MATCHES_FILTERS,
    SIZE_AGGREGATES,
    TREE_DOCUMENTS,
    extract_metadata,
)

INGESTED_DOCUMENTS = f"SELECT domain, filename, content, file_path, msg_timestamp AS kafka_timestamp FROM {DOCUMENTS}"

CONTINUED_STORE = f"""
    SELECT domain, filename, content, file_path, kafka_timestamp FROM stored_documents UNION ALL {INGESTED_DOCUMENTS}"""

COMBINED_REPORT = f"SELECT count(*) AS doc_count, count(DISTINCT domain) AS domain_count, {SIZE_AGGREGATES} FROM {DOCUMENTS}"

DOCUMENTS_BY_OFFSET = f"""
    SELECT msg_partition, msg_offset, domain, filename, length(content) AS content_size FROM {DOCUMENTS}"""

REPLAYED_DOCUMENTS = f"""
    SELECT msg_partition, msg_offset, domain, filename, msg_timestamp AS kafka_timestamp
    FROM {DOCUMENTS} JOIN (
        SELECT msg_partition, min(msg_offset) AS first_offset FROM topic_messages
        WHERE msg_timestamp >= TIMESTAMPTZ '2025-03-17 00:00:00+00' GROUP BY msg_partition) USING (msg_partition)
    WHERE msg_offset >= first_offset"""

DEDUPLICATED_DOCUMENTS = f"""
    SELECT DISTINCT ON (msg_key, msg_value, msg_timestamp)
        domain, filename, file_path, length(content) AS content_size, msg_timestamp AS kafka_timestamp
    FROM {DOCUMENTS}"""

TWICE_PUBLISHED_DOMAINS = f"""
    SELECT domain, count(*) AS file_count, 2 * count(*) AS doc_count, 2 * sum(length(content))::BIGINT AS total_size
    FROM {TREE_DOCUMENTS} WHERE content IS NOT NULL GROUP BY domain"""

QUARANTINE = f"""
    SELECT msg_partition, msg_offset, octet_length(msg_value) AS value_bytes,
        CASE WHEN msg_value IS NULL THEN 'no_value' WHEN json_type(j) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN domain IS NULL THEN 'no_domain' WHEN filename IS NULL THEN 'no_filename'
            ELSE 'no_content' END AS reason
    FROM {DECODED_MESSAGES} WHERE NOT {IS_VALID_DOCUMENT}"""

BACKFILLED_DOMAINS = f"""
    SELECT domain, count(*) FILTER (was_stored) AS rows_before, count(*) AS rows_after,
        sum(length(content))::BIGINT AS total_size
    FROM (SELECT domain, content, true AS was_stored FROM stored_documents
        UNION ALL SELECT domain, content, false FROM {DOCUMENTS})
    GROUP BY domain"""

STORED_BATCH_REPORTS = f"""
    SELECT processed_at, count(*) AS doc_count, count(DISTINCT domain) AS domain_count,
        first(domain ORDER BY domain_rows DESC, domain) AS top_domain, max(domain_rows) AS top_domain_count, {SIZE_AGGREGATES}
    FROM (SELECT *, count(*) OVER (PARTITION BY processed_at, domain) AS domain_rows FROM stored_documents)
    GROUP BY processed_at"""

LAG_BY_DAY = """
    SELECT sent_on, count(*) AS doc_count, quantile_cont(waited, 0.5) AS median_lag,
        quantile_cont(waited, 0.95) AS p95_lag, max(waited) AS max_lag
    FROM (
        SELECT make_timestamp(epoch_us(kafka_timestamp))::DATE AS sent_on,
            (epoch_us(processed_at) - epoch_us(kafka_timestamp)) / 1e6 AS waited
        FROM stored_documents)
    GROUP BY sent_on"""

HOURLY_ARRIVALS = f"""
    SELECT domain, to_timestamp(floor(epoch(msg_timestamp) / 3600) * 3600) AS hour_start, count(*) AS doc_count,
        sum(length(content))::BIGINT AS total_size, max(length(content)) AS max_size
    FROM {DOCUMENTS} GROUP BY ALL"""

CURRENT_FILES = f"""
    WITH stored AS (
        SELECT * FROM stored_documents WHERE file_path IS NOT NULL QUALIFY row_number() OVER (
            PARTITION BY file_path ORDER BY kafka_timestamp DESC, processed_at DESC, content DESC) = 1),
    sent AS (
        SELECT * FROM {FILE_VERSIONS} QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY {NEWEST_FIRST}) = 1)
    SELECT file_path,
        if(msg_timestamp IS NULL OR kafka_timestamp > msg_timestamp, stored.content, sent.content) AS content,
        greatest(kafka_timestamp, msg_timestamp) AS kafka_timestamp
    FROM stored FULL JOIN sent USING (file_path)"""

ALERT_SUMMARY = f"""
    WITH offers AS MATERIALIZED (SELECT file_path, msg_timestamp, {extract_metadata("content")} FROM {FILE_VERSIONS})
    SELECT question_id, count(DISTINCT file_path) AS alert_count, min(msg_timestamp) AS first_match_at,
        min(price) AS min_price
    FROM questions LEFT JOIN offers ON {MATCHES_FILTERS}
    WHERE q_location <> '' OR max_price <> 0 GROUP BY question_id"""
