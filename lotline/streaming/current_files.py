"""Maintain a table of the latest version of every file by upserting from the topic.

Each batch writes only its own latest versions, and rows are deduplicated by path on read or during compaction.
Batch cost therefore does not grow with table size, and a late message never replaces a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from lotline.operators.messages import decode_file_versions
from lotline.operators.ordered import last_per_group
from lotline.sources.snapshots import Snapshot, Table
from lotline.sources.tables import repartition_small_scan
from lotline.streaming.batches import Schedule, start_batches

# Rows seeded from the store have a null partition, so a message with the same timestamp takes precedence.
_VERSION_SCHEMA = {
    "kafka_timestamp": "timestamp",
    "msg_partition": "int",
    "msg_offset": "bigint",
    "processed_at": "timestamp",
}

CURRENT_FILES = Table(
    "current_files",
    {"file_path": "string", "content": "string", **_VERSION_SCHEMA},
    combine=lambda versions: last_per_group(
        versions, ["file_path"], [*_VERSION_SCHEMA, "content"]
    ),
)


def seed_current_files(stored_documents: DataFrame, table_dir: str) -> None:
    """Upsert stored documents into the table, usually before the stream first starts."""
    versions = stored_documents.where(isnotnull("file_path")).withColumns(
        {"msg_partition": lit(None), "msg_offset": lit(None)}
    )
    Snapshot.latest(stored_documents.sparkSession, table_dir).append(
        CURRENT_FILES, versions
    ).commit()


def start_file_upserts(
    messages: DataFrame, table_dir: str, schedule: Schedule
) -> StreamingQuery:
    def process_batch(snapshot: Snapshot, batch_df: DataFrame, _: int) -> Snapshot:
        versions = decode_file_versions(
            repartition_small_scan(batch_df)
        ).withColumnRenamed("msg_timestamp", "kafka_timestamp")
        return snapshot.append(
            CURRENT_FILES, versions.withColumn("processed_at", lit(None))
        ).fold(CURRENT_FILES)

    return start_batches(messages, table_dir, process_batch, schedule)


def read_current_files(spark: SparkSession, table_dir: str) -> DataFrame:
    return (
        Snapshot.latest(spark, table_dir)
        .read(CURRENT_FILES)
        .select("file_path", "content", "kafka_timestamp")
    )
