"""Build requests to the listing service and parse its responses. Fetching happens outside Spark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    exists,
    explode,
    format_string,
    isnotnull,
    least,
    lit,
    posexplode_outer,
    sequence,
    transform,
    when,
)

from lotline.functions.json_text import (
    as_text,
    array_elements,
    has_member,
    is_json,
    may_be_rounded,
    get_member,
    members_of,
    with_json_object,
    with_typed_members,
)

NOT_FOUND = 404
TOO_MANY_REQUESTS = 429
_PAGES_PER_TASK = 100_000


def explode_page_ranges(runs: DataFrame) -> DataFrame:
    """Explode each run into one row per ``page`` in its range. Very long ranges are split across tasks."""
    first = col("page_start").cast("bigint")
    last = col("page_end").cast("bigint") - 1
    page_batch = sequence(
        "first_page", least(col("first_page") + _PAGES_PER_TASK - 1, last)
    )
    return (
        runs.where(col("page_end") > col("page_start"))
        .withColumn("first_page", explode(sequence(first, last, lit(_PAGES_PER_TASK))))
        .repartition(
            runs.sparkSession.sparkContext.defaultParallelism, "run_id", "first_page"
        )
        .withColumn("page", explode(page_batch.cast("array<int>")))
        .drop("first_page")
    )


def build_listing_requests(runs: DataFrame, base_url: str) -> DataFrame:
    """Build the request URL for every page of each run."""
    offset = col("page").cast("bigint") * col("page_size")
    # The listing service's query parameters: region, category, offset and page size.
    url_template = "%s?region_v2=%d&cg=%d&o=%d&limit=%d"
    url = format_string(
        url_template, lit(base_url), "region_code", "category_code", offset, "page_size"
    )
    return explode_page_ranges(runs).select("run_id", "page", url.alias("url"))


def build_detail_requests(ids: DataFrame, base_url: str) -> DataFrame:
    return ids.select("list_id", concat(lit(f"{base_url}/"), "list_id").alias("url"))


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add ``ids``, with one entry per element of the page's ``ads``, and the validity flag ``is_good``.

    A valid response has no HTTP error and is a JSON object whose ``ads``, if present, is an array.
    """
    body = when(col("status") < 400, col("body"))
    fast_ids = col("_quick.ads.list_id")
    exact = col("_exact")
    parsed = with_json_object(
        pages, "_quick", body, {"ads": "array<struct<list_id: string>>"}
    )
    # Fall back to schemaless parsing for the few pages that do not match the schema or that have a decimal ID.
    needs_reparse = fast_ids.isNull() | exists(fast_ids, may_be_rounded)
    parsed = with_typed_members(parsed, "_exact", when(needs_reparse, body))
    ads = transform(array_elements(get_member(exact, "ads")), members_of)
    ids = coalesce(
        transform(ads, lambda ad: as_text(get_member(ad, "list_id"))), fast_ids
    )
    is_valid = (
        fast_ids.isNotNull()
        | get_member(exact, "ads").startswith("[")
        | ~has_member(exact, "ads")
    )
    return parsed.withColumns({"ids": ids, "is_good": is_valid.eqNullSafe(True)}).drop(
        "_quick", "_exact"
    )


def extract_listed_ids(pages: DataFrame) -> DataFrame:
    """Return one row per listed ID, as a string, with its ``position`` on the page. Failed pages are skipped."""
    return (
        parse_pages(pages.where(col("status") < 400))
        .select(
            "run_id",
            "page",
            "fetched_at",
            posexplode_outer("ids").alias("position", "list_id"),
        )
        .where(isnotnull("list_id"))
    )


def has_valid_payload() -> Column:
    """Check whether a detail response can be stored: it has no HTTP error and its body is JSON."""
    return (col("status") < 400) & is_json(col("body"))


def with_outcome(responses: DataFrame) -> DataFrame:
    """Label each detail response ``ok``, ``gone`` (the ad was removed) or ``retry``."""
    outcome = (
        when(has_valid_payload(), "ok")
        .when(col("status") == NOT_FOUND, "gone")
        .otherwise("retry")
    )
    return responses.withColumn("outcome", outcome)
