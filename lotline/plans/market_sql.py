"""DuckDB SQL equivalents of the queries in ``lotline.plans.market``."""

from lotline.plans.common_sql import (
    FILE_VERSIONS,
    NEWEST_FIRST,
    MATCHES_FILTERS,
    TREE_TEXTS,
    extract_metadata,
)

_DISTRICT = "try_cast(regexp_extract(location, '[0-9]+') AS BIGINT) AS district"
_IS_PRICED = "district IS NOT NULL AND price > 0 AND area > 0"
_LISTINGS = "(SELECT * FROM indexed_chunks QUALIFY chunk_id = min(chunk_id) OVER (PARTITION BY doc_path))"
_QUESTIONS = "(SELECT DISTINCT question_id, q_location, max_price FROM question_log)"

LISTING_METADATA = (
    f"SELECT doc_path, source, {extract_metadata('text')} FROM {TREE_TEXTS}"
)

METADATA_COVERAGE = f"""
    SELECT domain, count(*) AS doc_count, count(price) AS with_price, count(area) AS with_area,
        count(location) AS with_location, count(price) FILTER (location IS NOT NULL) / count(*) AS filterable_share
    FROM (SELECT domain, {extract_metadata("content")} FROM stored_documents) GROUP BY domain"""

DISTRICT_STATS = f"""
    SELECT district, count(*) AS listing_count, median(price) AS median_price, median(area::DOUBLE) AS median_area,
        quantile_cont(price / area, 0.25) AS p25_per_m2, median(price / area) AS median_per_m2,
        quantile_cont(price / area, 0.75) AS p75_per_m2
    FROM (SELECT *, {_DISTRICT} FROM ({LISTING_METADATA})) WHERE {_IS_PRICED} GROUP BY district"""

WEEKLY_PRICES = f"""
    WITH latest AS (
        SELECT date_trunc('week', make_timestamp(epoch_us(msg_timestamp)))::DATE AS week_start, {extract_metadata("content")}
        FROM {FILE_VERSIONS}
        QUALIFY row_number() OVER (PARTITION BY file_path, week_start ORDER BY {NEWEST_FIRST}) = 1),
    weeks AS (
        SELECT district, week_start, count(*) AS listing_count, median(price / area) AS median_per_m2
        FROM (SELECT *, {_DISTRICT} FROM latest) WHERE {_IS_PRICED} GROUP BY ALL)
    SELECT this.*, this.median_per_m2 / earlier.median_per_m2 AS weekly_ratio
    FROM weeks this
    LEFT JOIN weeks earlier ON earlier.district = this.district AND earlier.week_start = this.week_start - 7"""

PRICE_CHANGES = f"""
    SELECT msg_partition, msg_offset, file_path, msg_timestamp AS changed_at,
        lead(price) OVER (PARTITION BY file_path ORDER BY {NEWEST_FIRST}) AS old_price, price AS new_price
    FROM (SELECT *, {extract_metadata("content")} FROM {FILE_VERSIONS})
    WHERE price IS NOT NULL QUALIFY old_price <> new_price"""

CLIPPED_PRICES = f"""
    WITH RECURSIVE kept AS (
        SELECT district, price / area AS per_m2, 0 AS rounds FROM (SELECT *, {_DISTRICT} FROM {_LISTINGS})
        WHERE {_IS_PRICED} AND isfinite(price) AND len(regexp_extract_all(location, '[0-9]+')) = 1
        UNION ALL
        SELECT district, per_m2, rounds + 1 FROM (
            SELECT *, abs(ln(per_m2) - avg(ln(per_m2)) OVER d) > 3 * stddev_pop(ln(per_m2)) OVER d + 1e-9 AS is_outlier
            FROM kept WINDOW d AS (PARTITION BY district))
        QUALIFY bool_or(is_outlier) OVER (PARTITION BY district) AND NOT is_outlier)
    SELECT district, max(count(*)) OVER d AS listing_count, count(*) AS kept_count, rounds,
        exp(avg(ln(per_m2))) AS typical_per_m2, min(per_m2) AS min_per_m2, max(per_m2) AS max_per_m2
    FROM kept GROUP BY district, rounds WINDOW d AS (PARTITION BY district) QUALIFY rounds = max(rounds) OVER d"""

MATCHING_CHUNK_COUNTS = f"""
    SELECT question_id, count(doc_path) AS chunk_count, min(price) AS min_price, max(price) AS top_price
    FROM {_QUESTIONS} LEFT JOIN indexed_chunks ON {MATCHES_FILTERS} GROUP BY question_id"""

BEST_VALUE = f"""
    SELECT question_id, (row_number() OVER (PARTITION BY question_id ORDER BY price / area, doc_path))::INT AS rank,
        doc_path, price, area, price / area AS price_per_m2
    FROM {_QUESTIONS} JOIN {_LISTINGS} ON {MATCHES_FILTERS}
    WHERE price > 0 AND NOT isnan(price) AND area > 0 QUALIFY rank <= 5"""

UNMET_DEMAND = f"""
    WITH demand AS (
        SELECT coalesce(q_location, '') AS q_location, count(*) AS question_count,
            count(*) FILTER (chunk_count = 0) AS unmet_count
        FROM {_QUESTIONS} JOIN ({MATCHING_CHUNK_COUNTS}) USING (question_id) GROUP BY 1)
    SELECT q_location, question_count, unmet_count, count(DISTINCT doc_path) AS listing_count, min(price) AS min_price
    FROM demand LEFT JOIN indexed_chunks ON q_location IN ('', location) GROUP BY ALL"""
