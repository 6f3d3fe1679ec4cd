"""Ingest documents from the topic into the store, with one directory per domain."""

from __future__ import annotations

import logging
from contextlib import nullcontext
from dataclasses import dataclass, replace
from datetime import datetime, timezone
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from lotline.jobs.store import compact
from lotline.operators.messages import filter_valid_messages, decode_messages
from lotline.sources.document_store import (
    QUARANTINE,
    appended_count,
    to_quarantine_rows,
    open_store,
    with_timestamps,
    with_documents,
)
from lotline.sources.scratch import cached
from lotline.sources.snapshots import Snapshot
from lotline.sources.tables import repartition_small_scan
from lotline.sources.topics import StartingOffsets, Topic
from lotline.streaming.batches import Schedule, start_batches
from lotline.streaming.reports import (
    BATCH_PARTITION_STATS,
    batch_intake,
    with_batch_report,
)
from lotline.streaming.resends import with_fingerprint, deduplicate_messages

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestOptions:
    """Ingestion options. By default every valid document is stored, including late arrivals and duplicates.

    starting_offsets: where to start reading with a new checkpoint.
    max_rate: maximum records per second per partition. Multiplied by the trigger interval to cap each batch.
    keep_offsets: also store each document's ``msg_partition`` and ``msg_offset``.
    drop_resends: deduplicate messages by key, value and timestamp.
    quarantine: keep invalid messages instead of dropping them.
    report: save each batch's counts, domain ranking, sizes and samples.
    record_intake: save each batch's message count per partition.
    compact_every: number of batches between compactions of the store's small files.
    """

    starting_offsets: StartingOffsets = "earliest"
    max_rate: int | None = None
    keep_offsets: bool = False
    drop_resends: bool = False
    quarantine: bool = False
    report: bool = False
    record_intake: bool = False
    compact_every: int | None = None


def start_ingest(
    spark: SparkSession,
    topic: Topic,
    store_dir: str,
    schedule: Schedule,
    options: IngestOptions = IngestOptions(),
) -> StreamingQuery:
    """Start ingesting into a new or existing store. All writes in a batch are committed atomically."""
    should_cache = (
        options.drop_resends
        or options.quarantine
        or options.report
        or options.record_intake
    )

    def process_batch(store: Snapshot, batch_df: DataFrame, batch_id: int) -> Snapshot:
        decoded = _decode_batch(repartition_small_scan(batch_df), options)
        with cached(decoded) if should_cache else nullcontext():
            return _ingest_batch(store, decoded, batch_id, options)

    def after_batch(batch_id: int) -> None:
        if options.compact_every and (batch_id + 1) % options.compact_every == 0:
            compact(spark, store_dir)
        schedule.after_batch(batch_id)

    partition_cap = (
        max(1, int(options.max_rate * schedule.interval_seconds))
        if options.max_rate
        else None
    )
    records_dir = open_store(spark, store_dir).root
    stream = topic.stream(spark, options.starting_offsets, partition_cap)
    split_batches = partial(topic.portions, partition_cap=partition_cap)
    return start_batches(
        stream,
        records_dir,
        process_batch,
        replace(schedule, after_batch=after_batch),
        split_batches,
    )


def _decode_batch(messages: DataFrame, options: IngestOptions) -> DataFrame:
    """Decode a batch. Only invalid messages keep their raw value, which avoids caching each text twice."""
    decoded = decode_messages(
        with_fingerprint(messages) if options.drop_resends else messages
    )
    return decoded.withColumn("msg_value", when(isnotnull("reason"), col("msg_value")))


def _ingest_batch(
    store: Snapshot, decoded: DataFrame, batch_id: int, options: IngestOptions
) -> Snapshot:
    now = datetime.now(timezone.utc)
    count_before = appended_count(store)
    documents = with_timestamps(filter_valid_messages(decoded), now)
    if options.drop_resends:
        store, documents = deduplicate_messages(store, documents)
    store = with_documents(store, documents, options.keep_offsets)
    log.info(
        "Batch %d stored %d documents",
        batch_id,
        stored_count := appended_count(store) - count_before,
    )

    batch_metadata = {"batch_id": lit(batch_id), "processed_at": lit(now)}
    rows_by_table = {}
    if options.report and stored_count:
        store = with_batch_report(store, documents, batch_metadata)
    if options.record_intake:
        rows_by_table[BATCH_PARTITION_STATS] = batch_intake(decoded).withColumns(
            batch_metadata
        )
    if options.quarantine:
        rows_by_table[QUARANTINE] = to_quarantine_rows(decoded)
    return reduce(Snapshot.fold, rows_by_table, store.append_all(rows_by_table))
