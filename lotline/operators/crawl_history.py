"""Reports over the full history of crawl runs and their responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from lotline.functions.text import digest
from lotline.functions.utc import micros_between
from lotline.operators.frontier import summarize_attempts, get_unresolved_requests
from lotline.operators.lookup import LookupTable
from lotline.operators.ordered import (
    BLOCK_COLUMN,
    assign_range_blocks,
    running_max,
    running_min,
    running_sum,
    with_running_aggregates,
)
from lotline.sources.scratch import materialize
from lotline.operators.responses import (
    NOT_FOUND,
    TOO_MANY_REQUESTS,
    extract_listed_ids,
    parse_pages,
    explode_page_ranges,
    with_outcome,
)
from lotline.functions.frames import union_by_name

# Ad event types, in tie-break order for events with the same timestamp.
_SAVED, _LISTED, _FETCHED, _REMOVED = range(4)


def count_new_ids_per_page(pages: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Return the new ID count and the running total of distinct IDs for each valid page, in fetch order."""
    page_key = ["run_id", "page"]
    order_cols = ["fetched_at", "run_id", "page"]
    valid_pages = materialize(
        parse_pages(pages.where(col("status") < 400))
        .where("is_good")
        .select(*order_cols, "ids")
    )
    first_fetches = LookupTable.of(
        valid_pages.groupBy(*page_key).agg(F.min("fetched_at").alias("fetched_at"))
    )
    listed_ids = first_fetches.attach_to(
        valid_pages.drop("fetched_at"), page_key
    ).select(*order_cols, explode("ids").alias("list_id"))
    # Known IDs get null page columns, so they sort first and seed the running total.
    first_occurrences = (
        union_by_name(listed_ids, known_ids.select("list_id"))
        .where(isnotnull("list_id"))
        .groupBy("list_id")
        .agg(F.min(struct(*order_cols)).alias("first"))
        .select("first.*", "list_id")
    )
    counts = (
        union_by_name(first_occurrences, first_fetches.rows)
        .groupBy(*order_cols)
        .agg(count("list_id").alias("new_ids"))
    )
    return (
        with_running_aggregates(
            assign_range_blocks(counts, *order_cols),
            [],
            order_cols,
            earlier_ids=running_sum("new_ids"),
        )
        .where(isnotnull("run_id"))
        .select(
            *page_key,
            "new_ids",
            (col("earlier_ids") + col("new_ids")).alias("total_ids"),
        )
    )


def find_missing_pages(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Return planned pages that have no valid response, with their attempt count and last status."""
    attempts = summarize_attempts(
        parse_pages(pages).withColumnRenamed("is_good", "settled"), "run_id", "page"
    )
    missing = get_unresolved_requests(
        explode_page_ranges(runs).select("run_id", "page"), attempts
    )
    return missing.select("run_id", "page", "attempts", "last_status")


def compute_run_health(
    runs: DataFrame, pages: DataFrame, responses: DataFrame
) -> DataFrame:
    """Count request outcomes per run after deduplicating the responses."""
    dedup_cols = ["run_id", "status", "fetched_at", digest("body").alias("body")]
    page_result = when(col("is_good"), "pages_good").otherwise("pages_failed")
    results = union_by_name(
        parse_pages(pages).select(*dedup_cols, "page", page_result.alias("result")),
        with_outcome(responses).select(
            *dedup_cols, "list_id", concat(lit("details_"), "outcome").alias("result")
        ),
    )
    result_types = [
        "pages_good",
        "pages_failed",
        "details_ok",
        "details_gone",
        "details_retry",
    ]
    totals = (
        results.distinct()
        .groupBy("run_id")
        .agg(
            *(
                count_if(col("result") == result_type).alias(result_type)
                for result_type in result_types
            ),
            count_if(col("status") == TOO_MANY_REQUESTS).alias("throttled"),
            F.max("fetched_at").alias("last_response_at"),
        )
    )
    return (
        runs.select("run_id")
        .join(totals, "run_id", "left")
        .fillna(0, [*result_types, "throttled"])
    )


def compute_time_on_market(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each listed ad's first and last seen times, run count, hours listed and subsequent removal time."""
    seen = (
        extract_listed_ids(pages)
        .groupBy("list_id")
        .agg(
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            count_distinct("run_id").alias("run_count"),
        )
    )
    removals = responses.where(col("status") == NOT_FOUND).select(
        "list_id", col("fetched_at").alias("removed_at")
    )
    # In descending time order, every removal at or after an ad's ``last_seen`` precedes its ``last_seen`` row.
    timeline = union_by_name(seen, removals.distinct()).withColumn(
        "at", coalesce("last_seen", "removed_at")
    )
    latest_first = [desc("at"), asc_nulls_first("last_seen")]
    range_blocks = assign_range_blocks(timeline, "list_id", *latest_first)
    hours = micros_between("first_seen", "last_seen") / 3_600_000_000
    return (
        with_running_aggregates(
            range_blocks, ["list_id"], latest_first, gone_at=running_min("removed_at")
        )
        .where(isnotnull("last_seen"))
        .select(
            "list_id",
            "first_seen",
            "last_seen",
            "run_count",
            hours.alias("hours_listed"),
            "gone_at",
        )
    )


def replay_history(
    known_ids: DataFrame, ads: DataFrame, pages: DataFrame, responses: DataFrame
) -> DataFrame:
    """Replay events in time order to get each ad's final ``state``, last change time and relist count (``comebacks``).

    Until it is stored, an ad is pending if and only if its previous event was ``_LISTED``. An event therefore changes
    the state when either it or its predecessor is ``_LISTED``, but not both, so no single task has to scan an ad's
    full history. The saved state is added as events with a null timestamp, which sort first.
    """
    response_event = when(col("outcome") == "ok", _FETCHED).when(
        col("outcome") == "gone", _REMOVED
    )
    events = union_by_name(
        extract_listed_ids(pages).select(
            "list_id", "fetched_at", lit(_LISTED).alias("event")
        ),
        with_outcome(responses).select(
            "list_id", "fetched_at", response_event.alias("event")
        ),
        known_ids.select("list_id", lit(_LISTED).alias("event")),
        ads.select("list_id", lit(_SAVED).alias("event")),
    )
    order_cols = ["fetched_at", "event"]
    range_blocks = assign_range_blocks(
        events.dropna(subset=["list_id", "event"]).distinct(), "list_id", *order_cols
    )
    is_listed = col("event") == _LISTED
    was_pending = col("previous.event").eqNullSafe(_LISTED)
    changes = (
        with_running_aggregates(
            range_blocks,
            ["list_id"],
            order_cols,
            previous=running_max(struct(*order_cols)),
        )
        .where((col("event") == _SAVED) | (is_listed != was_pending))
        .select(
            "list_id",
            BLOCK_COLUMN,
            struct(*order_cols).alias("change"),
            is_listed.cast("bigint").alias("entries"),
        )
    )
    last_changes = _last_change_until_stored(
        _last_change_until_stored(changes, "list_id", BLOCK_COLUMN), "list_id"
    )

    event = col("change.event")
    state = when(event.isin(_SAVED, _FETCHED), "stored").when(
        event == _LISTED, "pending"
    )
    return last_changes.join(
        responses.select("list_id").distinct(), "list_id", "full"
    ).select(
        "list_id",
        state.when(event == _REMOVED, "gone").otherwise("unknown").alias("state"),
        col("change.fetched_at").alias("changed_at"),
        greatest(col("entries") - 1, lit(0)).alias("comebacks"),
    )


def _last_change_until_stored(changes: DataFrame, *group_cols: str) -> DataFrame:
    """Reduce each group to its last state change, ignoring changes after the ad was first stored."""
    stored_change = when(col("change.event").isin(_SAVED, _FETCHED), col("change"))
    return (
        changes.withColumn(
            "stored_by", F.min(stored_change).over(Window.partitionBy(*group_cols))
        )
        .where(isnull("stored_by") | (col("change") <= col("stored_by")))
        .groupBy(*group_cols)
        .agg(F.max("change").alias("change"), F.sum("entries").alias("entries"))
    )
