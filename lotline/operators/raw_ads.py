"""Views of the schemaless ad payloads in the raw store. Malformed payloads produce nulls instead of errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    size,
    timestamp_millis,
    when,
)

from lotline.functions.frames import with_costly_columns
from lotline.functions.json_text import (
    as_number_literal,
    as_string,
    array_elements,
    json_type,
    get_member,
    members_of,
    with_typed_members,
)
from lotline.functions.listing import listing_metadata, lower_location
from lotline.operators.ordered import last_per_group
from lotline.operators.responses import NOT_FOUND, with_outcome
from lotline.sources.scratch import materialize

# A timestamp is a 64-bit count of microseconds.
_MAX_EPOCH_MILLIS = 2**63 // 1000


def _parse_payloads(ads: DataFrame) -> DataFrame:
    """Parse ``raw_json`` and add the fields of its ``ad`` object as the ``ad`` column."""
    payloads = with_typed_members(ads, "payload", col("raw_json"))
    return with_costly_columns(
        payloads, {"ad": members_of(get_member(col("payload"), "ad"))}
    ).drop("payload")


def _ad_field(name: str) -> Column:
    return get_member(col("ad"), name)


def _string_field(name: str) -> Column:
    return as_string(_ad_field(name))


def _numeric_field(name: str) -> Column:
    """Parse a field as a double. Accept JSON numbers and digit strings, since some sellers' ads use the latter."""
    return coalesce(
        as_number_literal(_ad_field(name)),
        regexp_extract(_string_field(name), r"\A[0-9]+\z", 0),
    ).try_cast("double")


def _timestamp_field(name: str) -> Column:
    millis = as_number_literal(_ad_field(name)).try_cast("bigint")
    return timestamp_millis(
        when(millis.between(-_MAX_EPOCH_MILLIS, _MAX_EPOCH_MILLIS), millis)
    )


def with_ad_texts(ads: DataFrame) -> DataFrame:
    """Add each payload's ``title`` and ``description``. Non-string values become null."""
    return (
        _parse_payloads(ads)
        .withColumns({name: _string_field(name) for name in ("title", "description")})
        .drop("ad")
    )


def flatten_ads(ads: DataFrame) -> DataFrame:
    """Flatten each stored ad into a typed row. Fields that are missing or have the wrong type become null."""
    return _parse_payloads(ads).select(
        "list_id",
        *(_string_field(name).alias(name) for name in ("title", "kind", "district")),
        *(_numeric_field(name).alias(name) for name in ("price", "area_m2")),
        _timestamp_field("posted_ms").alias("posted_at"),
        array_size(array_elements(_ad_field("photos"))).alias("photo_count"),
    )


def profile_fields(ads: DataFrame) -> DataFrame:
    """Compute the count and share of payloads for each combination of ``ad`` field and JSON type."""
    deduplicated = F.filter(
        "ad", lambda entry, index: array_position("ad.key", entry["key"]) == index + 1
    )
    fields = when(size(array_distinct("ad.key")) < size("ad"), deduplicated).otherwise(
        col("ad")
    )
    # Append one null entry per payload so that the same aggregation also counts the payloads.
    entries = _parse_payloads(ads).select(inline(array_append(fields, lit(None))))
    grouped = entries.groupBy(
        as_string(col("key")).alias("field"), json_type(col("value")).alias("json_type")
    )
    counts = materialize(grouped.agg(count("*").alias("ad_count")))
    payload_count = counts.where(isnull("field")).select("ad_count").scalar()
    return counts.where(isnotnull("field")).withColumn(
        "share", col("ad_count") / payload_count
    )


def ads_to_documents(ads: DataFrame, domain: str) -> DataFrame:
    """Build a document from each ad's title and description. ``content`` is null if there is no description."""
    filename = concat("list_id", lit(".txt"))
    heading = coalesce(concat("title", lit("\n")), lit(""))
    return with_ad_texts(ads).select(
        lit(domain).alias("domain"),
        filename.alias("filename"),
        concat(heading, "description").alias("content"),
        concat(lit(f"{domain}/"), filename).alias("file_path"),
        when(isnull("description"), "no_description").alias("reason"),
        when(
            isnull("description"), "The payload has no string at ad.description"
        ).alias("detail"),
    )


def audit_extraction(ads: DataFrame) -> DataFrame:
    """Compare the values extracted from each ad's description with its structured fields, and count the outcomes."""
    parsed = _parse_payloads(ads).select(
        _string_field("description").alias("description"),
        _numeric_field("price").alias("stated_price"),
        _numeric_field("area_m2").alias("stated_area"),
        lower_location(_string_field("district")).alias("stated_location"),
    )
    enriched = parsed.where(isnotnull("description")).withColumns(
        listing_metadata(col("description"))
    )

    def compare(name: str) -> Column:
        extracted = col(name)
        stated = col(f"stated_{name}")
        return (
            when(extracted.isNull() & stated.isNull(), "both_missing")
            .when(extracted.isNull(), "not_extracted")
            .when(stated.isNull(), "not_stated")
            .when(
                (
                    extracted == stated
                    if name == "location"
                    else F.abs(extracted - stated) < 1
                ),
                "agree",
            )
            .otherwise("differ")
        )

    fields = ["price", "area", "location"]
    verdicts = enriched.select(*(compare(name).alias(name) for name in fields)).unpivot(
        [], fields, "field", "verdict"
    )
    return verdicts.groupBy("field", "verdict").agg(count("*").alias("ad_count"))


def find_stale_ads(ads: DataFrame, responses: DataFrame) -> DataFrame:
    """Return stored ads whose latest non-retry response shows them as ``removed``, ``repriced`` or newly ``priced``.

    Stored payloads are immutable, so without this check such ads would appear current indefinitely. A response without
    a price does not count as a price change.
    """
    conclusive = with_outcome(responses).where(col("outcome") != "retry")
    fetched = _parse_payloads(
        conclusive.withColumn("raw_json", when(col("status") != NOT_FOUND, col("body")))
    )
    updates = fetched.select(
        "list_id",
        col("fetched_at").alias("checked_at"),
        (col("status") == NOT_FOUND).alias("is_removed"),
        _numeric_field("price").alias("latest_price"),
    )
    latest = last_per_group(
        updates, ["list_id"], ["checked_at", "is_removed", "latest_price"]
    )
    stored = _parse_payloads(ads).select(
        "list_id", _numeric_field("price").alias("stored_price")
    )
    change_type = (
        when(col("is_removed"), "removed")
        .when(col("stored_price") != col("latest_price"), "repriced")
        .when(isnull("stored_price") & isnotnull("latest_price"), "priced")
    )
    stale_ads = (
        stored.join(latest, "list_id")
        .withColumn("change", change_type)
        .where(isnotnull("change"))
    )
    return stale_ads.select(
        "list_id", "change", "stored_price", "latest_price", "checked_at"
    )
