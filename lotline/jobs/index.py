"""Build a vector collection from listing texts."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit
from pyspark.sql.types import StructType

from lotline.functions.portions import portion_sized_batches
from lotline.functions.text import digest
from lotline.models.encoders import Encoder
from lotline.operators.chunking import ChunkingConfig, chunk_batches, chunk_documents
from lotline.operators.corpus import (
    filter_readable,
    decode_texts,
    unreadable,
    with_listing_metadata,
)
from lotline.operators.inference import embed_batches, with_embedding
from lotline.operators.ordered import last_per_group
from lotline.sources.collection import CHUNKS, INDEXED_VERSIONS, Collection
from lotline.sources.file_tree import FileTree, open_tree
from lotline.sources.scratch import materialize, scratch_scope
from lotline.sources.snapshots import Snapshot
from lotline.sources.tables import repartition_small_scan

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IndexReport:
    """Counts from an index build. ``skipped`` is lazily evaluated and lists each unreadable file with the reason."""

    documents: int
    chunks: int
    unreadable: int
    skipped: DataFrame | None = None


class Corpus(NamedTuple):
    """A file tree's texts, and its unreadable files with the reason. Both are lazily evaluated."""

    texts: DataFrame
    skipped: DataFrame


def read_corpus(spark: SparkSession, root: FileTree | str) -> Corpus:
    """Return the texts that :func:`index_tree` would index and the files it would skip."""
    texts = decode_texts(open_tree(spark, root))
    return Corpus(filter_readable(texts), unreadable(texts))


def embedded_chunks(
    texts: DataFrame, encoder: Encoder, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Convert ``doc_path``, ``source`` and ``text`` into chunks with metadata and embeddings. No shuffle is required.

    Spark starts a separate worker for each Python operator in a task, and even an idle worker uses over 100 MB.
    Chunking and embedding are therefore fused, unless the encoder repartitions the chunks between the two steps.
    """
    documents = with_listing_metadata(texts.select("doc_path", "source", "text"))
    if encoder.tasks:
        return with_embedding(
            chunk_documents(documents, chunking), "chunk_text", encoder
        )

    def chunk_and_embed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return embed_batches(chunk_batches(batches, chunking), "chunk_text", encoder)

    chunk_schema = StructType.fromDDL(
        "chunk_id int, chunk_text string, embedding array<float>"
    )
    return documents.mapInArrow(
        chunk_and_embed,
        StructType([*documents.drop("text").schema.toNullable(), *chunk_schema]),
    )


def index_texts(
    texts: DataFrame,
    collection: Collection,
    encoder: Encoder,
    chunking: ChunkingConfig = ChunkingConfig(),
    check: Callable[[IndexReport], None] | None = None,
    versions: DataFrame | None = None,
) -> IndexReport:
    """Overwrite the collection with one built from ``texts``, unless they produce no chunks.

    ``check`` receives the counts after the new version is staged. If it raises, readers keep the old version.
    ``versions`` records the source message of each text, so that streaming updates can resume from this build.
    """
    observation = Observation()
    metrics = count("text").alias("documents"), count_if(isnull("text")).alias(
        "unreadable"
    )
    with portion_sized_batches(texts.sparkSession):
        staged = collection.stage(
            embedded_chunks(texts.observe(observation, *metrics), encoder, chunking),
            encoder.space,
        )
    report = IndexReport(chunks=staged.added_count(CHUNKS), **observation.get)
    log.info("Cut %d documents into %d chunks", report.documents, report.chunks)
    if report.unreadable:
        log.warning("Skipped %d files that could not be opened", report.unreadable)
    if check:
        check(report)
    _commit_staged(
        staged if versions is None else staged.append(INDEXED_VERSIONS, versions)
    )
    return report


def index_tree(
    spark: SparkSession,
    root: FileTree | str,
    collection: Collection,
    encoder: Encoder,
    **options: Any,
) -> IndexReport:
    """Index every file under ``root`` whose name contains a dot, passing ``options`` to :func:`index_texts`.

    Invalid bytes are dropped and the rest of the file is indexed.
    """
    texts = decode_texts(open_tree(spark, root))
    return replace(
        index_texts(texts, collection, encoder, **options), skipped=unreadable(texts)
    )


@scratch_scope()
def index_store(
    stored: DataFrame, collection: Collection, encoder: Encoder, **options: Any
) -> IndexReport:
    """Index the latest stored version of every file, passing ``options`` to :func:`index_texts`.

    Version timestamps are also saved, so that a late-arriving older message cannot overwrite a newer version.
    """
    valid_df = stored.where(isnotnull("file_path"))
    latest_df = materialize(
        last_per_group(
            valid_df, ["file_path"], ["kafka_timestamp", "processed_at", "content"]
        )
    )
    missing_cols = {
        name: lit(None)
        for name in ("msg_partition", "msg_offset")
        if name not in latest_df.columns
    }
    versions = latest_df.withColumns(
        {
            "digest": digest("content"),
            "msg_timestamp": col("kafka_timestamp"),
            **missing_cols,
        }
    )
    return index_texts(
        as_texts(repartition_small_scan(latest_df)),
        collection,
        encoder,
        versions=versions,
        **options,
    )


def as_texts(documents: DataFrame) -> DataFrame:
    """Project documents from the topic or store to the input schema used for indexing."""
    return documents.selectExpr(
        "file_path as doc_path", "filename as source", "content as text"
    )


def reembed(chunks: DataFrame, collection: Collection, encoder: Encoder) -> None:
    """Re-embed existing chunks with another encoder and save them, preserving their text and metadata."""
    with portion_sized_batches(chunks.sparkSession):
        _commit_staged(
            collection.stage(
                with_embedding(chunks, "chunk_text", encoder), encoder.space
            )
        )


def _commit_staged(staged: Snapshot) -> None:
    """Commit the staged version, unless it is empty and would overwrite an existing collection."""
    if staged.added_count(CHUNKS) or staged.number == 0:
        staged.commit()
    else:
        log.warning("There are no chunks, so %s stays as it is", staged.root)
