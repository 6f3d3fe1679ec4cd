"""Emit alerts when a published listing matches a saved question's district and price cap.

Each (question, file) pair must alert only once. The job tracks the lowest price per file and location, which needs
far less state than tracking sent alerts. An alert fires when a file matches a question for the first time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    sequence,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from lotline.functions.filters import (
    GLOBAL_SCOPE,
    price_cap,
    question_scope,
    within_cap,
)
from lotline.functions.frames import union_by_name
from lotline.functions.listing import extract_location, extract_price
from lotline.operators.filtering import (
    explode_scopes,
    aggregate_matching_rows,
    get_question_filters,
)
from lotline.operators.lookup import LookupTable
from lotline.operators.messages import decode_file_versions
from lotline.operators.ordered import running_min
from lotline.sources.snapshots import Snapshot, Table
from lotline.sources.tables import repartition_small_scan
from lotline.streaming.batches import Schedule, start_batches

# Prices are binned into logarithmic bands, each spanning a factor of sqrt(2), from 2^24 to 2^40 VND.
_LOWEST_BAND, _HIGHEST_BAND = 48, 80

ALERTS = Table(
    "alerts",
    {
        "question_id": "bigint",
        "file_path": "string",
        "price": "double",
        "batch_id": "bigint",
    },
)
LOWEST_OFFERS = Table(
    "lowest_offers",
    {"file_path": "string", "location": "string", "price": "double"},
    combine=lambda offers: offers.groupBy("file_path", "location").agg(
        F.min("price").alias("price")
    ),
    bucket_by="xxhash64(file_path)",
)
FIRST_OFFERS = Table(
    "first_offers",
    {"location": "string", "price": "double", "offered_at": "timestamp"},
    combine=lambda offers: offers.groupBy("location", "price").agg(
        F.min("offered_at").alias("offered_at")
    ),
)


def _questions_with_filters(questions: DataFrame) -> DataFrame:
    """Keep questions with a location or price filter. Unfiltered questions would match every listing."""
    has_location = question_scope(col("q_location")) != GLOBAL_SCOPE
    return questions.where(has_location | price_cap(col("max_price")).isNotNull())


def _band(price_col: str) -> Column:
    """Return the price band. A null price or disabled cap maps to a band above all others."""
    band = least(
        greatest(floor(2 * log2(price_col)), lit(_LOWEST_BAND)), lit(_HIGHEST_BAND)
    )
    return when(isnull(price_col), _HIGHEST_BAND + 1).otherwise(band)


def _build_question_lookup(questions: DataFrame) -> LookupTable:
    """Explode each question into one row per price band up to its cap, so the join excludes most offers above it."""
    bands = sequence(lit(_LOWEST_BAND), _band("cap"))
    return LookupTable.of(
        get_question_filters(_questions_with_filters(questions)).withColumn(
            "band", explode(bands)
        )
    )


def _matches(offers: DataFrame, question_lookup: LookupTable) -> DataFrame:
    candidates = question_lookup.attach_to(
        offers.withColumn("band", _band("price")), ["scope", "band"]
    )
    return candidates.where(within_cap(col("price"), col("cap")))


def find_new_alerts(
    offers: DataFrame, previous_offers: DataFrame, question_lookup: LookupTable
) -> DataFrame:
    """Return the (question, file) pairs that match in ``offers`` but did not match in ``previous_offers``."""
    previous = previous_offers.withColumnRenamed("price", "earlier_price").withColumn(
        "was_offered", lit(True)
    )
    min_prices = (
        explode_scopes(
            union_by_name(offers.withColumn("was_offered", lit(False)), previous)
        )
        .groupBy("scope", "file_path")
        .agg(
            F.min("price").alias("price"),
            F.min("earlier_price").alias("earlier_price"),
            F.max("was_offered").alias("was_offered"),
        )
    )
    is_cheaper = isnotnull("price") & (
        isnull("earlier_price") | (col("price") < col("earlier_price"))
    )
    already_matched = col("was_offered") & within_cap(col("earlier_price"), col("cap"))
    return _matches(
        min_prices.where(~col("was_offered") | is_cheaper), question_lookup
    ).where(~already_matched)


def start_alerts(
    messages: DataFrame, questions: DataFrame, alerts_dir: str, schedule: Schedule
) -> StreamingQuery:
    """Write each alert exactly once. Questions added on restart get alerts only for new matches, with no backfill."""
    question_lookup = _build_question_lookup(questions)

    def process_batch(
        snapshot: Snapshot, batch_df: DataFrame, batch_id: int
    ) -> Snapshot:
        text = col("content")
        offers = LookupTable.of(
            decode_file_versions(repartition_small_scan(batch_df))
            .groupBy(
                "file_path",
                extract_location(text).alias("location"),
                extract_price(text).alias("price"),
            )
            .agg(F.min("msg_timestamp").alias("offered_at"))
        )
        alerts = find_new_alerts(
            offers.rows,
            snapshot.read_matching(LOWEST_OFFERS, offers, "file_path"),
            question_lookup,
        )
        alerts = alerts.withColumn("batch_id", lit(batch_id))
        snapshot = snapshot.append_all(
            {ALERTS: alerts, LOWEST_OFFERS: offers.rows, FIRST_OFFERS: offers.rows}
        )
        return snapshot.fold(ALERTS).fold(LOWEST_OFFERS).fold(FIRST_OFFERS)

    return start_batches(messages, alerts_dir, process_batch, schedule)


def alert_summary(questions: DataFrame, alerts_dir: str) -> DataFrame:
    """Return the alert count, first match time and lowest matching price for each question that has a filter."""
    snapshot = Snapshot.latest(questions.sparkSession, alerts_dir)
    aggregates = {
        "first_match_at": running_min("offered_at"),
        "min_price": running_min("price"),
    }
    match_stats = aggregate_matching_rows(
        _questions_with_filters(questions),
        explode_scopes(snapshot.read(FIRST_OFFERS)),
        **aggregates,
    )
    summary = match_stats.join(
        snapshot.read(ALERTS).groupBy("question_id").count(), "question_id", "left"
    )
    return summary.select(
        "question_id", zeroifnull("count").alias("alert_count"), *aggregates
    )
