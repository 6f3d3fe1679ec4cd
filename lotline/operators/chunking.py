"""Split texts at natural boundaries into short, overlapping chunks."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    isnull,
    length,
    posexplode,
    posexplode_outer,
    zeroifnull,
)

from lotline.functions.portions import text_portions
from lotline.functions.text import WHITE_SPACE

# In priority order: paragraphs, lines, words. Text with none of these is split between characters.
SEPARATORS = ("\n\n", "\n", " ")


@dataclass(frozen=True)
class ChunkingConfig:
    """Maximum chunk size and maximum overlap with the previous chunk, both in code points."""

    size: int = 500
    overlap: int = 100

    def __post_init__(self) -> None:
        if not 0 <= self.overlap < self.size:
            raise ValueError(
                "The overlap must be at least 0 and smaller than the chunk size."
            )

    def split(self, text: str) -> list[str]:
        segments = (
            [text] if len(text) <= self.size else self._stretches(text, SEPARATORS)
        )
        return [chunk for segment in segments if (chunk := segment.strip(WHITE_SPACE))]

    def _stretches(self, text: str, separators: Sequence[str]) -> Iterator[str]:
        """Slide a window over the split offsets, yielding the longest segment within the chunk size at each step."""
        found_separators = [separator for separator in separators if separator in text]
        offsets = (
            _find_split_offsets(found_separators[0], text)
            if found_separators
            else range(len(text) + 1)
        )
        start, last = 0, len(offsets) - 1
        while start < last:
            if found_separators and offsets[start + 1] - offsets[start] >= self.size:
                yield from self._stretches(
                    text[offsets[start] : offsets[start + 1]], found_separators[1:]
                )
                start += 1
                continue
            end = bisect_right(offsets, offsets[start] + self.size) - 1
            yield text[offsets[start] : offsets[end]]
            if end == last:
                return
            start = bisect_left(
                offsets,
                max(offsets[end] - self.overlap, offsets[end + 1] - self.size),
                start,
                end,
            )


def _find_split_offsets(separator: str, text: str) -> list[int]:
    """Return the offsets of the start of the text, each separator and the end of the text."""
    ends = accumulate(
        (len(part) + len(separator) for part in text.split(separator)),
        initial=-len(separator),
    )
    return [0, *(end for end in ends if end > 0)]


def _split_text_batches(
    batches: Iterable[pa.Array], chunking: ChunkingConfig
) -> Iterator[pa.ListArray]:
    for texts in text_portions(batches):
        yield pa.array(
            [chunking.split(text or "") for text in texts.to_pylist()],
            pa.list_(pa.string()),
        )


def chunk_text(text: Column, chunking: ChunkingConfig = ChunkingConfig()) -> Column:
    """Split a text column into an array of chunks.

    Uses a UDF because each chunk boundary depends on the previous ones, which no built-in function can express.
    """

    @arrow_udf("array<string>")
    def split_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _split_text_batches(batches, chunking)

    return split_texts(text)


def chunk_documents(
    documents: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Explode ``text`` into one row per chunk, numbered from 0. Other columns are kept; blank texts yield no rows."""
    chunks = posexplode(chunk_text(col("text"), chunking)).alias(
        "chunk_id", "chunk_text"
    )
    return documents.select("*", chunks).drop("text")


def chunk_batches(
    documents: Iterable[pa.RecordBatch], chunking: ChunkingConfig
) -> Iterator[pa.RecordBatch]:
    """Chunk Arrow batches like :func:`chunk_documents`, so that the next step can run in the same Python worker."""
    for batch in documents:
        passthrough = batch.select(
            [name for name in batch.schema.names if name != "text"]
        )
        for chunk_lists in _split_text_batches([batch["text"]], chunking):
            parent_indices = chunk_lists.value_parent_indices().to_numpy()
            chunk_ids = (
                np.arange(len(parent_indices), dtype=np.int32)
                - chunk_lists.offsets.to_numpy()[parent_indices]
            )
            columns = [
                *passthrough.take(parent_indices).columns,
                chunk_ids,
                chunk_lists.flatten(),
            ]
            yield pa.record_batch(
                columns, names=[*passthrough.schema.names, "chunk_id", "chunk_text"]
            )
            passthrough = passthrough[len(chunk_lists) :]


def summarize_chunks(
    documents: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return one row with the counts of documents, documents without chunks and chunks, plus the total chunk length."""
    chunks = posexplode_outer(chunk_text(col("text"), chunking)).alias(
        "chunk_id", "chunk_text"
    )
    return documents.select(chunks).agg(
        count_if(zeroifnull("chunk_id") == 0).alias("doc_count"),
        count_if(isnull("chunk_id")).alias("empty_doc_count"),
        count("chunk_id").alias("chunk_count"),
        zeroifnull(F.sum(length("chunk_text"))).alias("total_size"),
    )
