"""Track the crawl frontier: known, stored and pending ads. IDs are compared as exact strings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, max_by

from lotline.functions.frames import union_by_name, with_costly_columns
from lotline.operators.ordered import top_per_group
from lotline.operators.responses import (
    NOT_FOUND,
    has_valid_payload,
    extract_listed_ids,
    with_outcome,
)


def build_membership_flags(**id_tables: DataFrame) -> DataFrame:
    """Return one row per non-null ID, with a boolean membership flag for each table.

    A single aggregation replaces a chain of joins, and partial aggregation collapses hot keys (such as an ad at the
    top of every page) before the shuffle.
    """
    tagged = [
        ids.select("list_id", lit(tag).alias("tag"))
        for tag, ids in enumerate(id_tables.values())
    ]
    flags = [F.max(col("tag") == tag).alias(name) for tag, name in enumerate(id_tables)]
    return (
        union_by_name(*tagged)
        .where(isnotnull("list_id"))
        .groupBy("list_id")
        .agg(*flags)
    )


def get_candidate_ids(known_ids: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the distinct IDs that are known or listed."""
    return build_membership_flags(
        known=known_ids, listed=extract_listed_ids(pages)
    ).select("list_id")


def get_unstored_ids(ids: DataFrame, ads: DataFrame) -> DataFrame:
    """Return the distinct IDs that have no stored payload."""
    return (
        build_membership_flags(wanted=ids, stored=ads)
        .where(~col("stored"))
        .select("list_id")
    )


def get_pending_ids(
    known_ids: DataFrame, pages: DataFrame, ads: DataFrame
) -> DataFrame:
    """Return the crawl frontier: known or listed IDs that have no stored payload."""
    return get_unstored_ids(union_by_name(known_ids, extract_listed_ids(pages)), ads)


def get_earliest_payloads(responses: DataFrame) -> DataFrame:
    """Return each ad's earliest valid response body as ``raw_json``, breaking ties lexicographically."""
    flagged = with_costly_columns(responses, {"is_usable": has_valid_payload()})
    valid_payloads = flagged.where("is_usable").select(
        "list_id", "fetched_at", col("body").alias("raw_json")
    )
    return top_per_group(
        valid_payloads, ["list_id"], ["fetched_at", "raw_json"], 1
    ).select("list_id", "raw_json")


def drop_removed_ids(
    known_ids: DataFrame, ads: DataFrame, responses: DataFrame
) -> DataFrame:
    """Drop IDs that were reported removed and never stored. A later page may list them again."""
    flags = build_membership_flags(
        known=known_ids, stored=ads, gone=responses.where(col("status") == NOT_FOUND)
    )
    return flags.where(col("known") & (col("stored") | ~col("gone"))).select("list_id")


def refresh_counts(
    known_ids: DataFrame, ads: DataFrame, pages: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return a one-row summary of how a refresh with these pages and responses changes the crawl state."""
    flags = build_membership_flags(
        known=known_ids,
        listed=extract_listed_ids(pages),
        stored=ads,
        ok=responses.where(has_valid_payload()),
        removed=responses.where(col("status") == NOT_FOUND),
    )
    is_pending = (col("known") | col("listed")) & ~col("stored")
    counts = flags.agg(
        count_if("known").alias("known_before"),
        count_if(col("listed") & ~col("known")).alias("discovered"),
        count_if("stored").alias("stored_before"),
        count_if(is_pending).alias("pending"),
        count_if(is_pending & col("ok")).alias("fetched"),
        count_if(is_pending & col("removed") & ~col("ok")).alias("gone"),
    )
    return counts.withColumns(
        {
            "stored_after": col("stored_before") + col("fetched"),
            "known_after": col("known_before") + col("discovered") - col("gone"),
        }
    )


def summarize_attempts(responses: DataFrame, *key_cols: str) -> DataFrame:
    """Summarize the attempts for each request. The ``settled`` input column marks responses that need no retry.

    Responses with the same timestamp count as one attempt.
    """
    attempts = responses.groupBy(*key_cols, "fetched_at").agg(
        F.max("status").alias("status"), F.max("settled").alias("settled")
    )
    return attempts.groupBy(*key_cols).agg(
        count("*").alias("attempts"),
        F.min("fetched_at").alias("first_attempt_at"),
        F.max("fetched_at").alias("last_attempt_at"),
        max_by("status", "fetched_at").alias("last_status"),
        F.max("settled").alias("settled"),
    )


def get_unresolved_requests(wanted: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return the ``wanted`` requests that have no terminal response, with their :func:`summarize_attempts` columns."""
    joined = wanted.join(attempts, wanted.columns, "left")
    return (
        joined.where(~col("settled").eqNullSafe(True))
        .drop("settled")
        .fillna({"attempts": 0})
    )


def get_retry_backlog(
    known_ids: DataFrame, ads: DataFrame, pages: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return the ads still pending after a refresh, with their attempt counts and timestamps."""
    flagged = with_outcome(responses).withColumn("settled", col("outcome") != "retry")
    return get_unresolved_requests(
        get_pending_ids(known_ids, pages, ads), summarize_attempts(flagged, "list_id")
    )
