"""Deduplicate messages resent by publisher retries, no matter how late they arrive.

A watermark would evict the state for old messages, and streaming deduplication would shuffle every duplicate of a hot
key to one task. Instead, the ingestion job maintains a narrow table of fingerprints, committed with the documents.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    concat,
    lit,
    sha2,
    struct,
    unix_micros,
)

from lotline.functions.text import digest
from lotline.operators.lookup import LookupTable
from lotline.sources.snapshots import Snapshot, Table

_DEDUP_KEY = ["sent_micros", "fingerprint"]
_OFFSET_COLUMNS = ["msg_partition", "msg_offset"]

# Duplicates share a timestamp, so a batch reads only the hourly buckets that its own messages fall into.
SEEN_MESSAGES = Table(
    "seen_messages",
    {
        "sent_micros": "bigint",
        "fingerprint": "binary",
        "msg_partition": "int",
        "msg_offset": "bigint",
    },
    bucket_by="sent_micros div 3600000000",
)


def with_fingerprint(messages: DataFrame) -> DataFrame:
    """Add a hash of the message key and value. Messages with the same fingerprint and timestamp are duplicates."""
    key_hash = coalesce(sha2("msg_key", 256), lit("none")).cast("binary")
    return messages.withColumn("fingerprint", digest(concat(key_hash, "msg_value")))


def deduplicate_messages(
    store: Snapshot, messages: DataFrame
) -> tuple[Snapshot, DataFrame]:
    """Mark a batch's fingerprinted messages as seen. Return the updated snapshot and the new, deduplicated messages."""
    batch_keys = (
        messages.groupBy(
            unix_micros("msg_timestamp").alias("sent_micros"), "fingerprint"
        )
        .agg(F.min(struct(*_OFFSET_COLUMNS)).alias("first"))
        .select(*_DEDUP_KEY, "first.*")
    )
    store = store.append(SEEN_MESSAGES, _filter_unseen(store, batch_keys))
    new_messages = messages.join(
        store.added(SEEN_MESSAGES), _OFFSET_COLUMNS, "left_semi"
    )
    return (
        store.fold(SEEN_MESSAGES, lambda df: df.repartitionByRange(*_DEDUP_KEY)),
        new_messages,
    )


def _filter_unseen(store: Snapshot, batch_keys: DataFrame) -> DataFrame:
    """Return the keys not seen in earlier batches. Their buckets are observed during the write to avoid another scan."""
    if not store.parts_of(SEEN_MESSAGES):
        return batch_keys
    observation = Observation()
    batch_lookup = LookupTable.of(
        batch_keys.observe(
            observation, collect_set(SEEN_MESSAGES.bucket()).alias("buckets")
        )
    )
    # The duplicates are a subset of the batch keys, so the lookup table's measured size is an upper bound for them.
    duplicates = replace(
        batch_lookup,
        rows=store.read_matching(
            SEEN_MESSAGES, batch_lookup, _DEDUP_KEY, observation.get["buckets"]
        ),
    )
    return duplicates.remove_from(batch_lookup.rows, _DEDUP_KEY)
