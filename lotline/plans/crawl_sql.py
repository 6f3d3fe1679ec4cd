"""DuckDB reference queries for ``lotline.plans.crawl``."""

from lotline.plans.common_sql import json_string_at, extract_metadata, valid_json

_PAGES = f"""(
    SELECT *, coalesce(
        status < 400 AND json_type(j) = 'OBJECT' AND coalesce(json_type(j, '$.ads'), 'ARRAY') = 'ARRAY', false) AS good
    FROM (SELECT *, {valid_json("body")} AS j FROM listing_pages))"""

LISTED_IDS = f"""
    SELECT run_id, page, fetched_at, position::INT AS position, list_id FROM (
        SELECT *, json_extract_string(j, '$.ads[' || position || '].list_id') AS list_id
        FROM (SELECT *, unnest(range(json_array_length(j, '$.ads')::BIGINT)) AS position FROM {_PAGES} WHERE good))
    WHERE list_id IS NOT NULL"""

_RESPONSES = """(
    SELECT *, CASE WHEN status < 400 AND json_valid(body) THEN 'ok' WHEN status = 404 THEN 'gone' ELSE 'retry' END
        AS outcome
    FROM detail_responses)"""

_REFRESH_CTES = f"""
    WITH listed AS ({LISTED_IDS}),
    responses AS {_RESPONSES},
    known AS (SELECT DISTINCT list_id FROM known_ids WHERE list_id IS NOT NULL),
    candidates AS (SELECT list_id FROM known UNION SELECT list_id FROM listed),
    pending AS (SELECT list_id FROM candidates EXCEPT SELECT list_id FROM raw_ads),
    fetched AS (
        SELECT list_id, first(body ORDER BY fetched_at, body) AS raw_json
        FROM responses JOIN pending USING (list_id) WHERE outcome = 'ok' GROUP BY list_id),
    removed AS (
        SELECT list_id FROM responses JOIN pending USING (list_id) WHERE outcome = 'gone'
        EXCEPT SELECT list_id FROM fetched),
    store AS (SELECT list_id, raw_json, false AS is_new FROM raw_ads UNION ALL SELECT *, true FROM fetched)"""

_PAYLOADS = f"(SELECT list_id, {valid_json('raw_json')} AS j FROM raw_ads)"
_LAST_STATUS = (
    "first(status ORDER BY fetched_at DESC, status DESC NULLS LAST) AS last_status"
)


def _numeric_field(name: str) -> str:
    text = f"json_extract_string(j, '$.ad.{name}')"
    return f"""(CASE WHEN json_type(j, '$.ad.{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        OR regexp_full_match({text}, '[0-9]+') THEN try_cast({text} AS DOUBLE) END)"""


REFRESHED_STATE = f"""{_REFRESH_CTES}
    SELECT list_id, coalesce(is_known, false) AS is_known, raw_json
    FROM (SELECT list_id, true AS is_known FROM candidates ANTI JOIN removed USING (list_id))
    FULL JOIN store USING (list_id)"""

COLLECTED_IDS = f"{_REFRESH_CTES} SELECT list_id, list_id NOT IN (FROM known) AS is_new FROM candidates"

PAYLOAD_STORE = f"{_REFRESH_CTES} SELECT list_id, raw_json, is_new FROM store"

STREAMED_PAYLOAD_STORE = f"{_REFRESH_CTES} SELECT list_id, is_new, raw_json FROM store"

FRONTIER = f"{_REFRESH_CTES} SELECT list_id, 'https://listings.example/ads/' || list_id AS url FROM pending"

REFRESH_COUNTS = f"""{_REFRESH_CTES}
    SELECT (SELECT count(*) FROM known) AS known_before,
        (SELECT count(*) FROM candidates ANTI JOIN known USING (list_id)) AS discovered,
        (SELECT count(*) FROM raw_ads) AS stored_before,
        (SELECT count(*) FROM pending) AS pending,
        (SELECT count(*) FROM fetched) AS fetched,
        (SELECT count(*) FROM removed) AS gone,
        (SELECT count(*) FROM store) AS stored_after,
        (SELECT count(*) FROM candidates ANTI JOIN removed USING (list_id)) AS known_after"""

RETRY_BACKLOG = f"""{_REFRESH_CTES}
    SELECT list_id, count(DISTINCT fetched_at) AS attempts, min(fetched_at) AS first_attempt_at,
        max(fetched_at) AS last_attempt_at, {_LAST_STATUS}
    FROM pending LEFT JOIN responses USING (list_id)
    GROUP BY list_id HAVING count(*) FILTER (outcome <> 'retry') = 0"""

IMPORTED_STATE = f"""
    SELECT list_id, coalesce(is_known, false) AS is_known, j IS NOT NULL AS is_stored,
        {json_string_at("j", "$.ad.title")} AS title, {json_string_at("j", "$.ad.description")} AS description
    FROM (SELECT DISTINCT list_id, true AS is_known FROM known_ids WHERE list_id IS NOT NULL)
    FULL JOIN (SELECT * FROM {_PAYLOADS} WHERE j IS NOT NULL) USING (list_id)"""

LISTING_REQUESTS = """
    SELECT run_id, page::INT AS page, format('https://listings.example/ads?region_v2={}&cg={}&o={}&limit={}',
        region_code, category_code, page * page_size, page_size) AS url
    FROM (SELECT *, unnest(range(page_start, page_end)) AS page FROM crawl_runs)"""

FETCH_OUTCOMES = (
    f"SELECT list_id, run_id, fetched_at, status, outcome FROM {_RESPONSES}"
)

NEW_IDS_PER_PAGE = f"""{_REFRESH_CTES},
    ordered AS (
        SELECT run_id, page, row_number() OVER (ORDER BY min(fetched_at), run_id, page) AS turn
        FROM {_PAGES} WHERE good GROUP BY run_id, page),
    firsts AS (
        SELECT list_id, min(turn) AS turn
        FROM listed JOIN ordered USING (run_id, page) ANTI JOIN known USING (list_id) GROUP BY list_id)
    SELECT run_id, page, count(list_id) AS new_ids,
        ((SELECT count(*) FROM known) + sum(count(list_id)) OVER (ORDER BY turn))::BIGINT AS total_ids
    FROM ordered LEFT JOIN firsts USING (turn) GROUP BY run_id, page, turn"""

REPLAYED_HISTORY = f"""{_REFRESH_CTES.replace("WITH", "WITH RECURSIVE", 1)},
    history AS MATERIALIZED (
        SELECT *, row_number() OVER (
            PARTITION BY list_id ORDER BY fetched_at, list_position(['listed', 'ok', 'gone'], outcome)) AS turn
        FROM (SELECT list_id, fetched_at, 'listed' AS outcome FROM listed
            UNION SELECT list_id, fetched_at, outcome FROM responses)),
    walk AS (
        SELECT list_id, 0::BIGINT AS turn,
            CASE WHEN list_id IN (SELECT list_id FROM raw_ads) THEN 'stored'
                WHEN list_id IN (FROM known) THEN 'pending' ELSE 'unknown' END AS state,
            NULL::TIMESTAMPTZ AS changed_at, 0::BIGINT AS comebacks
        FROM (FROM known UNION SELECT list_id FROM raw_ads UNION SELECT list_id FROM history)
        UNION ALL
        SELECT list_id, turn, next_state, if(next_state = state, changed_at, fetched_at),
            comebacks + (state = 'gone' AND next_state = 'pending')::INT
        FROM (
            SELECT h.*, state, changed_at, comebacks,
                CASE WHEN outcome = 'listed' AND state IN ('unknown', 'gone') THEN 'pending'
                    WHEN outcome = 'ok' AND state = 'pending' THEN 'stored'
                    WHEN outcome = 'gone' AND state = 'pending' THEN 'gone' ELSE state END AS next_state
            FROM walk w JOIN history h ON h.list_id = w.list_id AND h.turn = w.turn + 1))
    SELECT list_id, state, changed_at, comebacks FROM walk QUALIFY turn = max(turn) OVER (PARTITION BY list_id)"""

MISSING_PAGES = f"""
    SELECT run_id, page, count(DISTINCT fetched_at) AS attempts, {_LAST_STATUS}
    FROM ({LISTING_REQUESTS}) LEFT JOIN {_PAGES} USING (run_id, page)
    GROUP BY run_id, page HAVING count(*) FILTER (good) = 0"""

RUN_HEALTH = f"""
    SELECT run_id, count(*) FILTER (good) AS pages_good, count(*) FILTER (NOT good) AS pages_failed,
        count(*) FILTER (outcome = 'ok') AS details_ok, count(*) FILTER (outcome = 'gone') AS details_gone,
        count(*) FILTER (outcome = 'retry') AS details_retry, count(*) FILTER (status = 429) AS throttled,
        max(fetched_at) AS last_response_at
    FROM crawl_runs LEFT JOIN ({_PAGES} UNION BY NAME {_RESPONSES}) USING (run_id) GROUP BY run_id"""

TIME_ON_MARKET = f"""
    SELECT *, (epoch_us(last_seen) - epoch_us(first_seen)) / 3.6e9 AS hours_listed,
        (SELECT min(fetched_at) FROM detail_responses d
            WHERE d.list_id = seen.list_id AND status = 404 AND fetched_at >= last_seen) AS gone_at
    FROM (
        SELECT list_id, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(DISTINCT run_id) AS run_count
        FROM ({LISTED_IDS}) GROUP BY list_id) seen"""

FIELD_PROFILE = f"""
    WITH ads AS (SELECT json_extract(j, '$.ad') AS ad FROM {_PAYLOADS} WHERE json_type(j, '$.ad') = 'OBJECT')
    SELECT entry.key AS field,
        CASE WHEN entry.type = 'VARCHAR' THEN 'string' WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(entry.type) END AS json_type,
        count(*) AS ad_count, count(*) / (SELECT count(*) FROM ads) AS share
    FROM ads, json_each(ad) entry GROUP BY 1, 2"""

FLAT_ADS = f"""
    SELECT list_id, {json_string_at("j", "$.ad.title")} AS title, {json_string_at("j", "$.ad.kind")} AS kind,
        {json_string_at("j", "$.ad.district")} AS district, {_numeric_field("price")} AS price,
        {_numeric_field("area_m2")} AS area_m2,
        CASE WHEN json_type(j, '$.ad.posted_ms') IN ('BIGINT', 'UBIGINT')
            THEN try(timezone('UTC', epoch_ms(json_extract(j, '$.ad.posted_ms')::BIGINT))) END AS posted_at,
        CASE WHEN json_type(j, '$.ad.photos') = 'ARRAY' THEN json_array_length(j, '$.ad.photos')::INT END AS photo_count
    FROM {_PAYLOADS}"""

EXTRACTION_AUDIT = f"""
    WITH compared AS (
        SELECT {extract_metadata("description")}, {_numeric_field("price")} AS stated_price, {_numeric_field("area_m2")} AS stated_area,
            lower({json_string_at("j", "$.ad.district")}) AS stated_location
        FROM (SELECT j, {json_string_at("j", "$.ad.description")} AS description FROM {_PAYLOADS})
        WHERE description IS NOT NULL),
    checks(field, unread, unstated, agrees) AS (
        SELECT 'price', price IS NULL, stated_price IS NULL, abs(price - stated_price) < 1 FROM compared UNION ALL
        SELECT 'area', area IS NULL, stated_area IS NULL, abs(area - stated_area) < 1 FROM compared UNION ALL
        SELECT 'location', location IS NULL, stated_location IS NULL, location = stated_location FROM compared)
    SELECT field, CASE WHEN unread AND unstated THEN 'both_missing' WHEN unread THEN 'not_extracted'
        WHEN unstated THEN 'not_stated' WHEN agrees THEN 'agree' ELSE 'differ' END AS verdict, count(*) AS ad_count
    FROM checks GROUP BY ALL"""

STALE_ADS = f"""
    WITH latest AS (
        SELECT list_id, outcome, fetched_at AS checked_at, {_numeric_field("price")} AS latest_price
        FROM (SELECT *, if(outcome = 'ok', body, NULL) AS j FROM {_RESPONSES} WHERE outcome <> 'retry')
        QUALIFY row_number() OVER (
            PARTITION BY list_id ORDER BY checked_at DESC, outcome, latest_price DESC NULLS LAST) = 1)
    SELECT list_id,
        CASE WHEN outcome = 'gone' THEN 'removed' WHEN stored_price IS NULL THEN 'priced' ELSE 'repriced' END AS change,
        stored_price, latest_price, checked_at
    FROM (SELECT list_id, {_numeric_field("price")} AS stored_price FROM {_PAYLOADS}) JOIN latest USING (list_id)
    WHERE outcome = 'gone' OR (latest_price IS NOT NULL AND stored_price IS DISTINCT FROM latest_price)"""
