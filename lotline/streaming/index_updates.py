"""Incrementally update a vector collection from the document topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct
from pyspark.sql.streaming import StreamingQuery

from lotline.functions.portions import portion_sized_batches
from lotline.functions.text import digest
from lotline.jobs.index import as_texts, embedded_chunks
from lotline.models.encoders import Encoder
from lotline.operators.chunking import ChunkingConfig
from lotline.operators.lookup import LookupTable
from lotline.operators.messages import (
    VERSION_ORDER,
    decode_file_versions,
    newest_versions,
)
from lotline.sources.collection import (
    INDEXED_VERSIONS,
    Collection,
    validate_vector_space,
    get_vector_space,
    with_replaced_documents,
    with_vector_space,
)
from lotline.sources.scratch import materialize
from lotline.sources.snapshots import Snapshot
from lotline.sources.tables import repartition_small_scan
from lotline.streaming.batches import Schedule, start_batches


def find_changed_documents(incoming: DataFrame, indexed: DataFrame) -> DataFrame:
    """Return documents that need embedding: new paths, and newer versions whose text differs from the indexed one."""
    version = struct(*VERSION_ORDER)
    existing = indexed.select(
        "file_path",
        version.alias("indexed_version"),
        col("digest").alias("indexed_digest"),
    )
    is_update = (version > col("indexed_version")) & (
        col("digest") != col("indexed_digest")
    )
    return incoming.join(existing, "file_path", "left").where(
        isnull("indexed_version") | is_update
    )


def start_index_updates(
    messages: DataFrame,
    collection: Collection,
    encoder: Encoder,
    schedule: Schedule,
    chunking: ChunkingConfig = ChunkingConfig(),
) -> StreamingQuery:
    """Replace all chunks of each changed document in one commit. Creates an empty collection if none exists."""
    initial_snapshot = Snapshot.latest(messages.sparkSession, collection.path)
    validate_vector_space(initial_snapshot, encoder.space)
    if get_vector_space(initial_snapshot) is None:
        with_vector_space(initial_snapshot, encoder.space).commit()

    def process_batch(snapshot: Snapshot, batch_df: DataFrame, _: int) -> Snapshot:
        validate_vector_space(snapshot, encoder.space)
        versions = decode_file_versions(repartition_small_scan(batch_df)).select(
            "file_path", "filename", "content", *VERSION_ORDER
        )
        incoming = materialize(
            newest_versions(versions).withColumn("digest", digest("content"))
        )
        indexed = snapshot.read_matching(
            INDEXED_VERSIONS, LookupTable.of(incoming.select("file_path")), "file_path"
        )
        changed = as_texts(
            find_changed_documents(repartition_small_scan(incoming), indexed)
        )
        snapshot = snapshot.append(INDEXED_VERSIONS, incoming).fold(INDEXED_VERSIONS)
        with portion_sized_batches(batch_df.sparkSession):
            return with_replaced_documents(
                snapshot, changed, embedded_chunks(changed, encoder, chunking)
            )

    return start_batches(messages, collection.path, process_batch, schedule)
