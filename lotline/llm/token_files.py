"""Read and write a tokenized corpus as seekable Zstandard files, with random access to individual documents.

Tasks write uniquely named files, and Spark then commits a Parquet ``manifest`` that lists them in order.
Readers open only the files in the manifest, so orphan files from failed or retried tasks are never read.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Collection, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    input_file_block_start,
    input_file_name,
    length,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from lotline import schemas
from lotline.llm.arrays import counts_to_offsets, pack_binary, portions
from lotline.llm.frames import frugal_steps
from lotline.llm.seekable import TokenFileReader, TokenFileWriter
from lotline.llm.tokenizing import TokenizerSpec, unload_encoders
from lotline.llm.words import split_batches
from lotline.operators.ordered import (
    assign_range_blocks,
    running_sum,
    with_running_aggregates,
)
from lotline.sources.filesystem import Location, open_in_task
from lotline.sources.scratch import materialize

TOKENS_PER_FILE = 1 << 26
_DOCUMENTS_PER_FILE = 1 << 20
_ENCODE_BATCH_BYTES = 5 << 20
_READ_BATCH_TOKENS = 1 << 21

_STATS_COLUMNS = ("task", "sequence", "n_docs", "n_tokens", "min_doc_id", "max_doc_id")
_WRITTEN_FILE_SCHEMA = {"file": "string", **dict.fromkeys(_STATS_COLUMNS, "bigint")}
_MANIFEST_SCHEMA = {**_WRITTEN_FILE_SCHEMA, "start": "bigint"}


def stored_order() -> list[Column]:
    """Return sort keys for :func:`write_token_files` that preserve the on-disk row order of a freshly read table."""
    file_name = input_file_name()
    return [
        length(file_name),
        file_name,
        input_file_block_start(),
        monotonically_increasing_id(),
    ]


def write_token_files(
    docs_df: DataFrame,
    folder: str,
    tokenizer_spec: TokenizerSpec,
    order_by: Sequence[Column | str] = ("doc_id",),
    file_tokens: int = TOKENS_PER_FILE,
) -> DataFrame:
    """Tokenize each text in full, write to a new folder accessible to all executors, and return the manifest.

    Documents are sorted by ``order_by``, nulls first, with a hash of the text as the tiebreaker. Files roll over after
    the document that reaches ``file_tokens``. A null or empty text encodes to just the end-of-document ID. Rows with
    a null ID and duplicate rows are all written. Empty input produces an empty manifest.
    """
    spark = docs_df.sparkSession
    if Location(spark, f"{folder}/manifest").exists():
        raise FileExistsError(f"{folder} already holds token files.")
    (target := Location(spark, folder)).make_folder()
    uri = target.qualified()
    text = coalesce("text", lit(""))
    sort_key = struct(*order_by, xxhash64(text)).alias("place")
    file_stats_df = (
        docs_df.select(
            sort_key, col("doc_id").cast("long").alias("doc_id"), text.alias("text")
        )
        .repartitionByRange("place")
        .sortWithinPartitions("place")
        .drop("place")
        .mapInArrow(
            lambda batches: _write_files(batches, uri, tokenizer_spec, file_tokens),
            schemas.to_ddl(_WRITTEN_FILE_SCHEMA),
        )
    )
    with frugal_steps(spark):
        files_df = assign_range_blocks(materialize(file_stats_df), "task", "sequence")
        manifest_df = with_running_aggregates(
            files_df, [], ["task", "sequence"], start=running_sum("n_tokens")
        )
        schemas.conform_to_schema(manifest_df, _MANIFEST_SCHEMA).write.parquet(
            f"{folder}/manifest"
        )
    unload_encoders(spark)
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(schemas.to_ddl(_MANIFEST_SCHEMA)).parquet(
        f"{folder}/manifest"
    )


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read all documents, or only those in ``doc_ids`` without reading or decompressing other documents' frames.

    Returns ``doc_id``, ``start`` (the token offset within the corpus), ``n_tokens``, ``tokens`` (little-endian
    unsigned 32-bit integers) and ``file``. A frame checksum mismatch fails the read.
    """
    uri = Location(spark, folder).qualified()
    requested_ids = None if doc_ids is None else np.array(sorted(doc_ids), np.int64)
    # Repartition for parallelism: the manifest is tiny compared to the files, so Spark would otherwise use one task.
    manifest_df = read_manifest(spark, folder).repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "start"
    )
    output_schema = "doc_id long, start long, n_tokens long, tokens binary, file string"
    return manifest_df.mapInArrow(
        lambda batches: _read_files(batches, uri, requested_ids), output_schema
    )


def _encode_documents(
    batches: Iterator[pa.RecordBatch], tokenizer_spec: TokenizerSpec
) -> Iterator[tuple[int | None, np.ndarray]]:
    for batch in split_batches(batches, _ENCODE_BATCH_BYTES):
        tokens, offsets = tokenizer_spec.encoder().encode(batch["text"])
        pa.default_memory_pool().release_unused()
        yield from zip(batch["doc_id"].to_pylist(), np.split(tokens, offsets[1:-1]))


def _write_files(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    tokenizer_spec: TokenizerSpec,
    file_tokens: int,
) -> Iterator[pa.RecordBatch]:
    (fs, root), partition_id = open_in_task(uri), TaskContext.get().partitionId()
    documents = _encode_documents(batches, tokenizer_spec)
    for sequence, first_document in enumerate(documents):
        file_name = (
            f"tokens-{partition_id:06d}-{sequence:04d}-{uuid.uuid4().hex[:12]}.zst"
        )
        with fs.open_output_stream(
            posixpath.join(root, file_name), compression=None, buffer_size=1 << 20
        ) as stream:
            writer = TokenFileWriter(stream, tokenizer_spec.encoder().token_bytes)
            for doc_id, tokens in chain([first_document], documents):
                writer.add(doc_id, tokens)
                if (
                    writer.n_tokens >= file_tokens
                    or len(writer.doc_ids) >= _DOCUMENTS_PER_FILE
                ):
                    break
            writer.finish()
        id_range = pc.min_max(pa.array(writer.doc_ids, pa.int64())).as_py().values()
        stats = partition_id, sequence, len(writer.doc_ids), writer.n_tokens, *id_range
        yield pa.record_batch(
            [[file_name], *(pa.array([value], pa.int64()) for value in stats)],
            list(_WRITTEN_FILE_SCHEMA),
        )


def _read_files(
    batches: Iterator[pa.RecordBatch], uri: str, wanted: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    fs, root = open_in_task(uri)
    for entry in (row for batch in batches for row in batch.to_pylist()):
        min_id = entry["min_doc_id"]
        max_id = entry["max_doc_id"]
        if wanted is not None and (
            min_id is None
            or wanted.searchsorted(min_id) == wanted.searchsorted(max_id, "right")
        ):
            continue
        with fs.open_input_file(posixpath.join(root, entry["file"])) as stream:
            reader = TokenFileReader(stream)
            token_counts, frames = np.diff(reader.token_bounds), np.arange(
                len(reader.doc_ids)
            )
            if wanted is not None:
                frames = np.flatnonzero(pc.is_in(reader.doc_ids, pa.array(wanted)))
            for batch_frames in (
                frames[rows]
                for rows in portions(token_counts[frames], _READ_BATCH_TOKENS)
            ):
                tokens = np.concatenate(
                    [reader.tokens(frame) for frame in batch_frames.tolist()],
                    dtype="<u4",
                )
                yield pa.record_batch(
                    {
                        "doc_id": reader.doc_ids.take(batch_frames),
                        "start": entry["start"] + reader.token_bounds[batch_frames],
                        "n_tokens": token_counts[batch_frames],
                        "tokens": pack_binary(
                            tokens, counts_to_offsets(token_counts[batch_frames])
                        ),
                        "file": pa.repeat(entry["file"], len(batch_frames)),
                    }
                )
