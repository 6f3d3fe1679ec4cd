"""Queries for the ingest job, the other topic consumers and the document store they populate."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    count_if,
    isnull,
    octet_length,
    unix_micros,
)

from lotline.functions.text import text_length
from lotline.jobs.publish import publish_tree
from lotline.jobs.store import backfill, compact
from lotline.operators import document_stats
from lotline.plans.inputs import load_listing_tree, load_topic_messages, tables
from lotline.plans.rehearsal import (
    await_planned_stop,
    deliveries,
    replay_batches,
    stop_after,
    split_topic_by_offset,
)
from lotline.schemas import DOCUMENT, STORED_DOCUMENT, to_ddl
from lotline.sources.document_store import (
    append_documents,
    read_documents,
    read_quarantine,
    read_with_file_metadata,
    write_domain_partitions,
)
from lotline.sources.scratch import materialize, scratch_folder
from lotline.sources.tables import read_table, table_path
from lotline.sources.topics import FolderTopic, offsets_for_timestamp
from lotline.streaming import alerts, arrivals, current_files, reports
from lotline.streaming.batches import Schedule
from lotline.streaming.ingest import IngestOptions, start_ingest

INCIDENT_START = datetime(2025, 3, 17, tzinfo=timezone.utc)


@dataclass(frozen=True)
class _IngestHarness:
    """A topic, an initially empty store and a checkpoint for running the ingest job until it catches up."""

    spark: SparkSession
    topic: FolderTopic
    store_dir: str
    schedule: Schedule

    @classmethod
    def fresh(
        cls, spark: SparkSession, topic_path: str | None = None
    ) -> _IngestHarness:
        work_dir = scratch_folder(spark, "ingest")
        topic = FolderTopic(topic_path or f"{work_dir}/topic")
        return cls(
            spark,
            topic,
            f"{work_dir}/store",
            Schedule(f"{work_dir}/checkpoint", drain=True),
        )

    def catch_up(
        self, options: IngestOptions = IngestOptions(), **schedule_overrides: object
    ) -> None:
        query = start_ingest(
            self.spark,
            self.topic,
            self.store_dir,
            replace(self.schedule, **schedule_overrides),
            options,
        )
        await_planned_stop(query)

    def documents(self) -> DataFrame:
        return read_documents(self.spark, self.store_dir).withColumn(
            "content_size", text_length("content")
        )


def ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full ingest job, streaming the topic into an empty store, and return the stored documents."""
    harness = _IngestHarness.fresh(spark, table_path(data_dir, "topic_messages"))
    harness.catch_up()
    return harness.documents().select(*DOCUMENT, "kafka_timestamp")


def ingest_batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job and aggregate its saved micro-batch reports into one row."""
    harness = _IngestHarness.fresh(spark)
    for batch in split_topic_by_offset(
        read_table(spark, data_dir, "topic_messages"), 3
    ):
        harness.topic.append(batch)
        harness.catch_up(IngestOptions(report=True))
    return reports.aggregate_reports(spark, harness.store_dir)


def resume_from_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash between writing and committing a batch, resume ingestion and return the stored documents."""
    harness = _IngestHarness.fresh(spark)
    options = IngestOptions(keep_offsets=True)
    committed_batch, interrupted_batch, final_batch = split_topic_by_offset(
        read_table(spark, data_dir, "topic_messages"), 3
    )
    harness.topic.append(committed_batch)
    harness.catch_up(options)
    harness.topic.append(interrupted_batch)
    harness.catch_up(options, after_batch=stop_after(1))
    harness.topic.append(final_batch)
    harness.catch_up(options)
    # Restarting with no new messages must be a no-op.
    harness.catch_up(options)
    return harness.documents().select(
        "msg_partition", "msg_offset", "domain", "filename", "content_size"
    )


def limit_ingest_rate(
    spark: SparkSession, data_dir: str, rate: int = 1000, interval_seconds: int = 10
) -> DataFrame:
    """Ingest the topic at no more than ``rate`` records per second and return per-partition statistics."""
    harness = _IngestHarness.fresh(spark, table_path(data_dir, "topic_messages"))
    harness.catch_up(
        IngestOptions(max_rate=rate, record_intake=True),
        interval_seconds=interval_seconds,
    )
    return reports.aggregate_partition_stats(spark, harness.store_dir)


def replay_topic_from_time(
    spark: SparkSession, data_dir: str, start: datetime = INCIDENT_START
) -> DataFrame:
    """Replay each partition from its first message at or after ``start`` and return the stored documents."""
    harness = _IngestHarness.fresh(spark, table_path(data_dir, "topic_messages"))
    harness.catch_up(
        IngestOptions(
            starting_offsets=offsets_for_timestamp(harness.topic.read(spark), start),
            keep_offsets=True,
        )
    )
    return harness.documents().select(
        "msg_partition", "msg_offset", "domain", "filename", "kafka_timestamp"
    )


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic with publisher resends deduplicated, restarting halfway, and return the stored documents."""
    harness = _IngestHarness.fresh(spark)
    for batch in split_topic_by_offset(read_table(spark, data_dir, "topic_messages")):
        harness.topic.append(batch)
        harness.catch_up(IngestOptions(drop_resends=True))
    return harness.documents().select(
        "domain", "filename", "file_path", "content_size", "kafka_timestamp"
    )


def publish_and_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and ingest the file tree twice, then summarize the store by domain."""
    harness = _IngestHarness.fresh(spark)
    for _ in range(2):
        publish_tree(spark, load_listing_tree(spark, data_dir), harness.topic)
        harness.catch_up()
    per_domain = harness.documents().groupBy("domain")
    return per_domain.agg(
        count_distinct("file_path").alias("file_count"),
        count("*").alias("doc_count"),
        F.sum("content_size").alias("total_size"),
    )


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill from the topic and return the quarantined messages with their rejection reasons."""
    store_dir = scratch_folder(spark, "store")
    backfill(load_topic_messages(spark, data_dir), store_dir, quarantine=True)
    value_bytes = octet_length("msg_value").cast("bigint").alias("value_bytes")
    return read_quarantine(spark, store_dir).select(
        "msg_partition", "msg_offset", value_bytes, "reason"
    )


def append_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per domain before and after appending the whole topic to a non-empty store."""
    store_dir = scratch_folder(spark, "store")
    append_documents(read_table(spark, data_dir, "stored_documents"), store_dir)
    backfill(load_topic_messages(spark, data_dir), store_dir, keep_offsets=True)
    # Only the rows that came from the topic have an offset.
    return (
        read_documents(spark, store_dir)
        .groupBy("domain")
        .agg(
            count_if(isnull("msg_offset")).alias("rows_before"),
            count("*").alias("rows_after"),
            F.sum(text_length("content")).alias("total_size"),
        )
    )


def adopt_plain_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an externally created store, ingest into it and read it back with a plain Parquet reader."""
    harness = _IngestHarness.fresh(spark, table_path(data_dir, "topic_messages"))
    write_domain_partitions(
        read_table(spark, data_dir, "stored_documents").hint("rebalance", "domain"),
        harness.store_dir,
    )
    harness.catch_up()
    documents = spark.read.schema(to_ddl(STORED_DOCUMENT)).parquet(harness.store_dir)
    return documents.fillna({"domain": ""}).select(*DOCUMENT, "kafka_timestamp")


def compact_document_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a store written in several appends and summarize each domain, with file counts before and after."""
    store_dir = scratch_folder(spark, "store")
    for batch in deliveries(
        read_table(spark, data_dir, "stored_documents"), unix_micros("processed_at"), 3
    ):
        store = append_documents(batch, store_dir)
    file_count = count_distinct("data_file")
    counts_before = materialize(
        read_with_file_metadata(store)
        .groupBy("domain")
        .agg(file_count.alias("files_before"))
    )
    per_domain = read_with_file_metadata(compact(spark, store_dir)).groupBy("domain")
    summary = per_domain.agg(
        count("*").alias("doc_count"),
        F.sum(text_length("content")).alias("total_size"),
        F.max("processed_at").alias("last_processed_at"),
        file_count.alias("files_after"),
    ).join(counts_before, "domain")
    return summary.select(
        "domain",
        "doc_count",
        "total_size",
        "last_processed_at",
        "files_before",
        "files_after",
    )


def stored_batch_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the report for every past batch from the document store."""
    return document_stats.stored_batch_reports(
        read_table(spark, data_dir, "stored_documents")
    )


def ingest_lag_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily ingestion lag between the topic and the store to detect outages."""
    return document_stats.lag_by_day(read_table(spark, data_dir, "stored_documents"))


def stream_hourly_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic, restarting halfway, and return document counts and sizes per domain and hour."""
    table_dir = scratch_folder(spark, "arrivals")
    batches = split_topic_by_offset(read_table(spark, data_dir, "topic_messages"))
    replay_batches(
        batches,
        lambda stream, schedule: arrivals.start_hourly_arrivals(
            stream, table_dir, schedule
        ),
    )
    return arrivals.read_hourly_arrivals(spark, table_dir)


def stream_upsert_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert topic messages into the stored documents, restarting halfway, and return each file's current version."""
    stored_documents, messages = tables(
        spark, data_dir, "stored_documents", "topic_messages"
    )
    table_dir = scratch_folder(spark, "current-files")
    current_files.seed_current_files(stored_documents, table_dir)
    batches = split_topic_by_offset(messages)
    replay_batches(
        batches,
        lambda stream, schedule: current_files.start_file_upserts(
            stream, table_dir, schedule
        ),
    )
    return current_files.read_current_files(spark, table_dir)


def stream_listing_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic, restarting halfway, and summarize the alerts for each saved question."""
    questions, messages = tables(spark, data_dir, "questions", "topic_messages")
    alerts_dir = scratch_folder(spark, "alerts")
    batches = split_topic_by_offset(messages)
    replay_batches(
        batches,
        lambda stream, schedule: alerts.start_alerts(
            stream, questions, alerts_dir, schedule
        ),
    )
    return alerts.alert_summary(questions, alerts_dir)
