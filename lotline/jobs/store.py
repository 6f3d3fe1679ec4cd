"""Batch jobs for the document store: topic backfill and small-file compaction."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest, pmod, xxhash64, zeroifnull

from lotline.operators.lookup import LookupTable
from lotline.operators.messages import filter_valid_messages, decode_messages
from lotline.sources.document_store import (
    QUARANTINE,
    to_quarantine_rows,
    open_store,
    read_with_file_metadata,
    with_timestamps,
    with_documents,
    with_rewritten_files,
)
from lotline.sources.scratch import materialize, scratch_scope
from lotline.sources.snapshots import Snapshot

TARGET_FILE_BYTES = 128 << 20
# Duplicate rows compress to almost nothing, so a byte limit alone would not bound the work per task.
_MAX_ROWS_PER_FILE = 2_000_000


def backfill(
    messages: DataFrame,
    store_dir: str,
    quarantine: bool = False,
    keep_offsets: bool = False,
    processed_at: datetime | None = None,
) -> Snapshot:
    """Append all valid documents as one batch, optionally quarantining invalid messages in the same commit."""
    decoded = decode_messages(messages)
    store = open_store(messages.sparkSession, store_dir)
    if quarantine:
        store = store.append(QUARANTINE, to_quarantine_rows(decoded))
    return with_documents(
        store,
        with_timestamps(filter_valid_messages(decoded), processed_at),
        keep_offsets,
    ).commit()


@scratch_scope()
def compacted(store: Snapshot, target_bytes: int = TARGET_FILE_BYTES) -> Snapshot:
    """Compact each domain's small files into files of about ``target_bytes``, if that reduces the file count.

    Files of at least half the target size are skipped, so the cost scales with the data added since the last
    compaction. The store is unchanged until the result is committed, so an interruption before then loses no data.
    """
    small_file_rows = read_with_file_metadata(store).where(
        2 * col("file_bytes") < target_bytes
    )
    files = materialize(
        small_file_rows.groupBy("domain", "data_file", "file_bytes").agg(
            count("*").alias("rows")
        )
    )
    target_files = greatest(
        F.sum("file_bytes") / target_bytes, F.sum("rows") / _MAX_ROWS_PER_FILE
    ).alias("_filled")
    domains = (
        files.groupBy("domain")
        .agg(target_files, count("*").alias("files"))
        .where(ceil("_filled") < col("files"))
    )
    observation = Observation()
    plan = LookupTable.of(
        domains.drop("files").observe(
            observation, ceil(zeroifnull(F.sum("_filled"))).alias("files")
        )
    )
    num_partitions = (
        store.spark.sparkContext.defaultParallelism + observation.get["files"]
    )

    def repartition_for_compaction(df: DataFrame) -> DataFrame:
        # Hash each row's file and position rather than its content, so that duplicate rows do not cause skew.
        bucket = pmod(xxhash64("data_file", "row"), ceil("_filled"))
        return (
            plan.attach_to(df, "domain", "left")
            .repartition(num_partitions, "domain", bucket)
            .drop("_filled")
        )

    return with_rewritten_files(
        store, plan.select_from(files, "domain"), repartition_for_compaction
    )


def compact(
    spark: SparkSession, store_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> Snapshot:
    """Compact a store, which must have no concurrent writers. Old files are retained in ``_lotline/replaced``."""
    return compacted(open_store(spark, store_dir), target_bytes).commit()
