"""Audits of the document topic: offset gaps, late messages, partition skew, key collisions and missing files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    octet_length,
    struct,
    when,
    zeroifnull,
)

from lotline.functions.text import decode_strictly, digest
from lotline.functions.utc import micros_between
from lotline.operators.messages import VERSION_ORDER, decode_file_versions
from lotline.operators.ordered import (
    BLOCK_COLUMN,
    running_max,
    running_sum,
    with_running_aggregates,
)

OFFSETS_PER_BLOCK = 1 << 16


def assign_offset_blocks(messages: DataFrame) -> DataFrame:
    """Assign offset blocks for window functions. Offsets are unique per partition, bounding block size without sampling."""
    return messages.withColumn(
        BLOCK_COLUMN, expr(f"msg_offset div {OFFSETS_PER_BLOCK}")
    )


def with_sequence(messages: DataFrame) -> DataFrame:
    """Add a zero-based ``sequence`` number within each partition. Unlike the offset, it has no gaps."""
    with_blocks = assign_offset_blocks(messages)
    return with_running_aggregates(
        with_blocks, ["msg_partition"], ["msg_offset"], sequence=running_sum(lit(1))
    ).drop(BLOCK_COLUMN)


def _with_preceding_max(messages: DataFrame, column: str) -> DataFrame:
    positions = assign_offset_blocks(messages.select(*VERSION_ORDER))
    return with_running_aggregates(
        positions, ["msg_partition"], ["msg_offset"], earlier=running_max(column)
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return each range of missing offsets between consecutive messages in a partition."""
    gaps = _with_preceding_max(messages, "msg_offset").select(
        "msg_partition",
        (col("earlier") + 1).alias("first_missing"),
        (col("msg_offset") - 1).alias("last_missing"),
        (col("msg_offset") - col("earlier") - 1).alias("missing_count"),
        col("msg_timestamp").alias("resumed_at"),
    )
    return gaps.where(col("missing_count") > 0)


def compute_partition_health(messages: DataFrame) -> DataFrame:
    """Compute volume, key skew and lateness per partition. A message is late if an earlier offset has a later timestamp."""
    per_key = messages.groupBy("msg_partition", "msg_key").agg(
        count("*").alias("messages"), F.sum(octet_length("msg_value")).alias("bytes")
    )
    volume = per_key.groupBy("msg_partition").agg(
        F.sum("messages").alias("message_count"),
        zeroifnull(F.sum("bytes")).alias("value_bytes"),
        F.max(when(isnotnull("msg_key"), col("messages")).otherwise(0)).alias(
            "top_key_count"
        ),
    )
    lateness_micros = greatest(micros_between("msg_timestamp", "earlier"), lit(0))
    lateness = (
        _with_preceding_max(messages, "msg_timestamp")
        .withColumn("late_by", lateness_micros)
        .groupBy("msg_partition")
        .agg(
            count_if(col("late_by") > 0).alias("late_count"),
            expr("max(late_by) div 1000").alias("max_late_ms"),
        )
    )
    return volume.join(lateness, "msg_partition")


def find_key_collisions(messages: DataFrame) -> DataFrame:
    """Find message keys shared by multiple files. Log compaction would retain only one file per key."""
    file_keys = decode_file_versions(messages).select(
        decode_strictly(col("msg_key")).alias("msg_key"), "file_path"
    )
    per_file = (
        file_keys.where(isnotnull("msg_key"))
        .groupBy("msg_key", "file_path")
        .agg(count("*").alias("documents"))
    )
    per_key = per_file.groupBy("msg_key").agg(
        count("*").alias("file_count"),
        F.sum("documents").alias("doc_count"),
        F.min("file_path").alias("first_path"),
    )
    return per_key.where(col("file_count") > 1)


def reconcile(documents: DataFrame, messages: DataFrame) -> DataFrame:
    """Compare file tree documents with the topic, marking each path ``current``, ``changed``, ``unsent`` or ``orphan``."""
    disk_digests = documents.where(isnotnull("content")).select(
        "file_path", digest("content").alias("on_disk")
    )
    latest_published = (
        decode_file_versions(messages)
        .select(
            "file_path",
            struct(*VERSION_ORDER, digest("content").alias("digest")).alias("version"),
        )
        .groupBy("file_path")
        .agg(F.max("version").alias("latest"), count("*").alias("deliveries"))
    )
    state = (
        when(isnull("latest"), "unsent")
        .when(isnull("on_disk"), "orphan")
        .when(col("on_disk") == col("latest.digest"), "current")
        .otherwise("changed")
    )
    return disk_digests.join(latest_published, "file_path", "full").select(
        "file_path",
        state.alias("state"),
        zeroifnull("deliveries").alias("deliveries"),
        col("latest.msg_timestamp").alias("last_sent_at"),
    )
