"""Streaming document counts and sizes per domain and event-time hour.

Documents can arrive weeks late and must still count toward their original hour, which rules out a watermark. Each
batch is therefore aggregated independently and merged into the output table, keeping the query stateless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotline.functions.utc import utc_hour
from lotline.operators.document_stats import size_stats
from lotline.operators.messages import decode_valid_documents
from lotline.sources.snapshots import Snapshot, Table
from lotline.sources.tables import repartition_small_scan
from lotline.streaming.batches import Schedule, start_batches


def _merge_hourly_stats(hours: DataFrame) -> DataFrame:
    return hours.groupBy("domain", "hour_start").agg(
        F.sum("doc_count").alias("doc_count"),
        F.sum("total_size").alias("total_size"),
        F.max("max_size").alias("max_size"),
    )


_METRICS_SCHEMA = dict.fromkeys(("doc_count", "total_size", "max_size"), "bigint")
HOURLY_ARRIVALS = Table(
    "hourly_arrivals",
    {"domain": "string", "hour_start": "timestamp", **_METRICS_SCHEMA},
    combine=_merge_hourly_stats,
)


def start_hourly_arrivals(
    messages: DataFrame, table_dir: str, schedule: Schedule
) -> StreamingQuery:
    def process_batch(snapshot: Snapshot, batch_df: DataFrame, _: int) -> Snapshot:
        hourly_stats = size_stats(
            decode_valid_documents(repartition_small_scan(batch_df)),
            "domain",
            utc_hour("msg_timestamp").alias("hour_start"),
        )
        return snapshot.append(HOURLY_ARRIVALS, hourly_stats).fold(HOURLY_ARRIVALS)

    return start_batches(messages, table_dir, process_batch, schedule)


def read_hourly_arrivals(spark: SparkSession, table_dir: str) -> DataFrame:
    return Snapshot.latest(spark, table_dir).read(HOURLY_ARRIVALS)
