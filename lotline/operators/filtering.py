"""Evaluate the filters of an entire question log without joining questions to individual listings.

Within a scope, a price cap matches every listing at or below it. Distinct filters and listings are therefore sorted
together by price, each filter gets a running aggregate over the preceding rows, and the results are joined back to
the questions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    posexplode,
    struct,
    zeroifnull,
)

from lotline.functions.filters import (
    listing_scopes,
    price_cap,
    question_scope,
    within_cap,
)
from lotline.functions.frames import union_by_name
from lotline.functions.listing import is_positive
from lotline.operators.lookup import LookupTable
from lotline.operators.ordered import (
    RunningAggregate,
    assign_range_blocks,
    running_max,
    running_min,
    running_sum,
    top_per_group,
    with_running_aggregates,
    with_running_smallest_n,
)


def filter_columns() -> list[Column]:
    """Derive the ``scope`` and ``cap`` columns from a question's ``q_location`` and ``max_price``."""
    return [
        question_scope(col("q_location")).alias("scope"),
        price_cap(col("max_price")).alias("cap"),
    ]


def get_question_filters(questions: DataFrame) -> DataFrame:
    """Return the deduplicated questions with their scope and cap."""
    return questions.select("question_id", *filter_columns()).distinct()


def get_first_chunks(chunks: DataFrame) -> DataFrame:
    """Return the chunk with the lowest ``chunk_id`` for each listing."""
    return top_per_group(chunks, ["doc_path"], ["chunk_id"], 1).drop("rank")


def explode_scopes(listings: DataFrame) -> DataFrame:
    return listings.withColumn("scope", explode(listing_scopes(col("location"))))


def _price_order() -> list[Column]:
    """Sort each filter after the listings priced at its cap. Uncapped filters sort last, after unpriced listings."""
    return [asc_nulls_last("level"), asc_nulls_first("is_filter")]


def _build_price_blocks(candidates: DataFrame, questions: DataFrame) -> DataFrame:
    filters = (
        questions.select(*filter_columns())
        .distinct()
        .selectExpr("scope", "cap as level", "true as is_filter")
    )
    return assign_range_blocks(
        union_by_name(candidates.withColumn("level", col("price")), filters),
        "scope",
        *_price_order(),
    )


def _join_results_to_questions(
    questions: DataFrame, results: DataFrame, *result_cols: Column | str
) -> DataFrame:
    """Join each question to the results on its filter's row. A null cap (no limit) becomes 0 in the join key."""
    filter_results = LookupTable.of(
        results.where("is_filter").select(
            "scope", zeroifnull("level").alias("cap"), *result_cols
        )
    )
    question_filters = get_question_filters(questions).fillna({"cap": 0})
    return filter_results.attach_to(question_filters, ["scope", "cap"]).drop(
        "scope", "cap"
    )


def aggregate_matching_rows(
    questions: DataFrame, candidates: DataFrame, **aggregates: RunningAggregate
) -> DataFrame:
    """Aggregate the rows of ``candidates`` (``scope``, ``price``) that match each question's filters."""
    totals = with_running_aggregates(
        _build_price_blocks(candidates, questions),
        ["scope"],
        _price_order(),
        **aggregates,
    )
    return _join_results_to_questions(questions, totals, *aggregates)


def count_matching_chunks(questions: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return the count and the min and max price of the chunks that match each question's filters."""
    chunk_counts = (
        explode_scopes(chunks).groupBy("scope", "price").agg(count("*").alias("chunks"))
    )
    price_aggs = {"min_price": running_min("price"), "top_price": running_max("price")}
    return aggregate_matching_rows(
        questions, chunk_counts, chunk_count=running_sum("chunks"), **price_aggs
    )


def find_best_value_listings(
    questions: DataFrame, chunks: DataFrame, limit: int = 5
) -> DataFrame:
    """Return each question's matching listings with the lowest price per square metre, breaking ties by path."""
    listings = get_first_chunks(chunks).where(
        is_positive(col("price")) & (col("area") > 0)
    )
    offer = struct(
        (col("price") / col("area")).alias("price_per_m2"), "doc_path", "price", "area"
    )
    offers = explode_scopes(listings).select("scope", "price", offer.alias("offer"))
    candidates = top_per_group(offers, ["scope", "price"], ["offer"], limit).drop(
        "rank"
    )
    price_blocks = _build_price_blocks(candidates, questions)
    price_blocks = with_running_smallest_n(
        price_blocks, ["scope"], _price_order(), "offer", limit, "top"
    )
    ranked = price_blocks.select(
        "*", posexplode("top").alias("place", "best")
    ).withColumn("rank", col("place") + 1)
    return _join_results_to_questions(
        questions,
        ranked,
        "rank",
        "best.doc_path",
        "best.price",
        "best.area",
        "best.price_per_m2",
    )


def compute_unmet_demand(questions: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return the total and unmatched question counts, listing count and min price for each requested location."""
    listing_stats = LookupTable.of(
        explode_scopes(chunks)
        .groupBy("scope")
        .agg(
            count_distinct("doc_path").alias("listing_count"),
            F.min("price").alias("min_price"),
        )
    )
    has_match = isnotnull("listing_count") & within_cap(col("min_price"), col("cap"))
    return (
        listing_stats.attach_to(get_question_filters(questions), "scope", "left")
        .groupBy(col("scope").alias("q_location"))
        .agg(
            count("*").alias("question_count"),
            count_if(~has_match).alias("unmet_count"),
            zeroifnull(F.max("listing_count")).alias("listing_count"),
            F.min("min_price").alias("min_price"),
        )
    )
