"""Ingestion reports stored alongside the documents. Metrics are per micro-batch, not cumulative."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull

from lotline.operators.document_stats import (
    merge_size_stats,
    get_earliest_documents,
    rank_domains,
    size_stats,
)
from lotline.sources.document_store import open_store
from lotline.sources.snapshots import Snapshot, Table

# Batch IDs reset with each new checkpoint. processed_at is unique and is also set on the batch's documents.
_BATCH_SCHEMA = {"batch_id": "bigint", "processed_at": "timestamp"}
_SIZE_STATS_SCHEMA = {
    **dict.fromkeys(("doc_count", "min_size", "max_size", "total_size"), "bigint"),
    "avg_size": "double",
}

BATCH_TOTALS = Table("batch_totals", {**_BATCH_SCHEMA, **_SIZE_STATS_SCHEMA})
BATCH_DOMAINS = Table(
    "batch_domains",
    {**_BATCH_SCHEMA, "rank": "int", "domain": "string", **_SIZE_STATS_SCHEMA},
)
BATCH_SAMPLES = Table(
    "batch_samples",
    {**_BATCH_SCHEMA, "domain": "string", "filename": "string", "file_path": "string"},
)
BATCH_PARTITION_STATS = Table(
    "batch_intake",
    {
        **_BATCH_SCHEMA,
        "msg_partition": "int",
        "message_count": "bigint",
        "doc_count": "bigint",
        "last_offset": "bigint",
    },
)


def with_batch_report(
    store: Snapshot, documents: DataFrame, batch_columns: Mapping[str, Column]
) -> Snapshot:
    """Append a batch's ranked domains, totals and samples to the store. The documents are aggregated only once."""
    tables = {
        BATCH_DOMAINS: rank_domains(size_stats(documents, "domain")),
        BATCH_SAMPLES: get_earliest_documents(documents),
    }
    store = store.append_all(
        {table: df.withColumns(batch_columns) for table, df in tables.items()}
    )
    store = store.append(
        BATCH_TOTALS,
        merge_size_stats(store.added(BATCH_DOMAINS).coalesce(1)).withColumns(
            batch_columns
        ),
    )
    return store.fold(BATCH_DOMAINS).fold(BATCH_SAMPLES).fold(BATCH_TOTALS)


def batch_intake(decoded: DataFrame) -> DataFrame:
    """Return a batch's message count (including invalid messages), document count and last offset per partition."""
    return decoded.groupBy("msg_partition").agg(
        count("*").alias("message_count"),
        count_if(isnull("reason")).alias("doc_count"),
        F.max("msg_offset").alias("last_offset"),
    )


def read_latest_report(spark: SparkSession, store_dir: str) -> list[DataFrame]:
    """Return the totals, ranked domains and samples of the latest batch that contained documents."""
    store = open_store(spark, store_dir)
    is_latest = (
        col("processed_at")
        == store.read(BATCH_TOTALS).agg(F.max("processed_at")).scalar()
    )
    report_dfs = (
        store.read(BATCH_TOTALS),
        store.read(BATCH_DOMAINS).orderBy("rank"),
        store.read(BATCH_SAMPLES),
    )
    return [df.where(is_latest) for df in report_dfs]


def aggregate_reports(spark: SparkSession, store_dir: str) -> DataFrame:
    """Aggregate all stored reports into one row. The result is independent of batch boundaries."""
    domain_stats = open_store(spark, store_dir).read(BATCH_DOMAINS)
    return merge_size_stats(
        domain_stats, [], count_distinct("domain").alias("domain_count")
    )


def aggregate_partition_stats(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the cumulative counts, last offset and largest batch size for each partition."""
    batch_stats = open_store(spark, store_dir).read(BATCH_PARTITION_STATS)
    return batch_stats.groupBy("msg_partition").agg(
        F.sum("message_count").alias("message_count"),
        F.sum("doc_count").alias("doc_count"),
        F.max("last_offset").alias("last_offset"),
        F.max("message_count").alias("largest_batch"),
    )
