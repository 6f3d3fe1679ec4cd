"""DuckDB SQL equivalents of the queries in ``lotline.plans.topic``."""

from lotline.plans.common_sql import (
    DECODED_MESSAGES,
    DOCUMENTS,
    FILE_VERSIONS,
    IS_VALID_DOCUMENT,
    NEWEST_FIRST,
    SIZE_AGGREGATES,
    TREE_DOCUMENTS,
    json_string_at,
    valid_json,
)

TREE_MESSAGES = f"""
    SELECT file_path, domain || '_' || filename AS msg_key, domain, filename, content
    FROM {TREE_DOCUMENTS} WHERE content IS NOT NULL"""

AD_MESSAGES = f"""
    SELECT domain || '/' || filename AS file_path, domain || '_' || filename AS msg_key, domain, filename, content
    FROM (
        SELECT 'listings.example' AS domain, list_id || '.txt' AS filename,
            coalesce({json_string_at("j", "$.ad.title")} || chr(10), '') || {json_string_at("j", "$.ad.description")}
                AS content
        FROM (SELECT list_id, {valid_json("raw_json")} AS j FROM raw_ads))
    WHERE content IS NOT NULL"""

PUBLISH_COUNTS = f"""
    SELECT domain, count(*) AS files_found, count(content) AS files_queued, count(*) - count(content) AS files_skipped
    FROM {TREE_DOCUMENTS} GROUP BY domain"""

RECONCILIATION = f"""
    SELECT file_path,
        CASE WHEN sent IS NULL THEN 'unsent' WHEN content IS NULL THEN 'orphan'
            WHEN sent = content THEN 'current' ELSE 'changed' END AS state,
        coalesce(deliveries, 0) AS deliveries, last_sent_at
    FROM (SELECT * FROM {TREE_DOCUMENTS} WHERE content IS NOT NULL)
    FULL JOIN (
        SELECT file_path, first(content ORDER BY {NEWEST_FIRST}) AS sent, count(*) AS deliveries,
            max(msg_timestamp) AS last_sent_at
        FROM {FILE_VERSIONS} GROUP BY file_path) USING (file_path)"""

DECODED = f"""
    SELECT msg_partition, msg_offset, msg_timestamp AS kafka_timestamp, domain, filename, content, file_path,
        {IS_VALID_DOCUMENT} AS is_valid
    FROM {DECODED_MESSAGES}"""

DOMAIN_RANKING = f"""
    SELECT domain, (row_number() OVER (ORDER BY count(*) DESC, domain))::INT AS rank, count(*) AS doc_count, {SIZE_AGGREGATES}
    FROM {DOCUMENTS} GROUP BY domain"""

DOMAIN_SAMPLES = f"""
    SELECT domain,
        (row_number() OVER (PARTITION BY domain ORDER BY msg_timestamp, msg_partition, msg_offset))::INT AS position,
        filename, file_path
    FROM {DOCUMENTS} QUALIFY position <= 3"""

KEY_COLLISIONS = f"""
    SELECT try(decode(msg_key)) AS msg_key, count(DISTINCT file_path) AS file_count, count(*) AS doc_count,
        min(file_path) AS first_path
    FROM {FILE_VERSIONS} WHERE try(decode(msg_key)) IS NOT NULL GROUP BY 1 HAVING file_count > 1"""

OFFSET_GAPS = """
    SELECT msg_partition, lag(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset) + 1 AS first_missing,
        msg_offset - 1 AS last_missing, msg_offset - first_missing AS missing_count, msg_timestamp AS resumed_at
    FROM topic_messages QUALIFY missing_count > 0"""

PARTITION_HEALTH = """
    SELECT msg_partition, count(*) AS message_count, coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
        max(key_count) AS top_key_count, count(*) FILTER (late_by > 0) AS late_count,
        max(late_by) // 1000 AS max_late_ms
    FROM (
        SELECT *, count(msg_key) OVER (PARTITION BY msg_partition, msg_key) AS key_count,
            max(epoch_us(msg_timestamp)) OVER (PARTITION BY msg_partition ORDER BY msg_offset)
                - epoch_us(msg_timestamp) AS late_by
        FROM topic_messages)
    GROUP BY msg_partition"""
