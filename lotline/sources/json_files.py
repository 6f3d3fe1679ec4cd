"""Parallel reader for files that each contain a single JSON array or object.

Spark's built-in readers process such a file in a single task and reject it above 2 GB. Here, a first pass summarizes
the quotes and brackets in each byte range to locate top-level commas, which are then used as split boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    get,
    lead,
    lit,
    sequence,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotline.sources.filesystem import open_in_task

SPLIT_BYTES = 32 << 20

_RANGE_SUMMARY_SCHEMA = (
    "path string, length long, start long, quotes long, "
    "readings array<struct<nesting long, comma long, comma_depth long>>"
)
_SPLIT_SCHEMA = "path string, start long, content binary"
_IS_STRUCTURAL_BYTE = np.isin(np.arange(256), list(b'",[]{}'))


def split_json_files(
    files_df: DataFrame, brackets: bytes, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Divide the files of a ``binaryFile`` scan into splits of about ``split_bytes``, between top-level elements.

    Returns ``path``, ``start`` and ``content``, which is wrapped in ``brackets`` to form a standalone document. A file
    is valid JSON if and only if all its splits are. Files that need splitting are read through Arrow's file systems.
    """
    is_small = col("length") <= split_bytes
    small_files_df = files_df.where(is_small).select(
        "path", lit(0).cast("long").alias("start"), "content"
    )
    if (large_files_df := files_df.where(~is_small).select("path", "length")).isEmpty():
        return small_files_df
    offsets = sequence(lit(0), col("length") - 1, lit(split_bytes))
    ranges_df = large_files_df.withColumn("start", explode(offsets)).withColumn(
        "end", col("start") + split_bytes
    )
    splits_df = _compute_split_ranges(
        _map_byte_ranges(ranges_df, _summarize_range, _RANGE_SUMMARY_SCHEMA)
    )
    return small_files_df.union(
        _map_byte_ranges(splits_df, partial(_read_split, brackets), _SPLIT_SCHEMA)
    )


def _map_byte_ranges(
    ranges_df: DataFrame, func: Callable[[pa.NativeFile, dict], dict], output_ddl: str
) -> DataFrame:
    """Apply ``func`` to each byte range and its open file in parallel, merging the result into the range's row."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(output_ddl))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            fs, path = open_in_task(quote(row["path"], safe="/:@"))
            with fs.open_input_file(path) as stream:
                yield pa.RecordBatch.from_pylist(
                    [row | func(stream, row)], arrow_schema
                )

    num_partitions = int(
        ranges_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return ranges_df.repartition(num_partitions, "path", "start").mapInArrow(
        process_batches, output_ddl
    )


def _summarize_range(stream: pa.NativeFile, span: dict) -> dict:
    """Count a range's unescaped quotes and compute two ``readings``: one starting outside a string, one inside.

    Each holds the net change in nesting depth, and the offset and depth of the first of the least nested commas.
    """
    start = read_start = span["start"]
    while read_start and stream.read_at(1, read_start - 1) == b"\\":
        read_start -= 1
    data = stream.read_at(min(span["end"], span["length"]) - read_start, read_start)
    byte_values = np.frombuffer(
        data.replace(b"\\\\", b"  ").replace(b'\\"', b"  "), np.uint8
    )[start - read_start :]
    token_offsets = np.flatnonzero(_IS_STRUCTURAL_BYTE[byte_values])
    tokens = byte_values[token_offsets]
    is_quote = tokens == ord('"')
    depth_deltas = np.isin(tokens, list(b"[{")).astype(np.int8) - np.isin(
        tokens, list(b"]}")
    )

    def summarize_nesting(starts_in_string: bool) -> dict:
        is_outside_string = np.logical_xor.accumulate(is_quote) == starts_in_string
        depths = np.cumsum(depth_deltas * is_outside_string, dtype=np.int32)
        summary = {"nesting": int(depth_deltas[is_outside_string].sum())}
        if len(
            comma_indices := np.flatnonzero(is_outside_string & (tokens == ord(",")))
        ):
            outermost_idx = comma_indices[depths[comma_indices].argmin()]
            summary |= {
                "comma": start + int(token_offsets[outermost_idx]),
                "comma_depth": int(depths[outermost_idx]),
            }
        return summary

    return {
        "quotes": int(is_quote.sum()),
        "readings": [summarize_nesting(False), summarize_nesting(True)],
    }


def _compute_split_ranges(summary_df: DataFrame) -> DataFrame:
    """Compute byte ranges that cover each file. Every range except the first starts at a top-level comma."""
    file_window = Window.partitionBy("path").orderBy("start")
    preceding = file_window.rowsBetween(Window.unboundedPreceding, -1)
    is_first = col("start") == 0
    return (
        summary_df.withColumn(
            "reading",
            get(
                "readings",
                (zeroifnull(F.sum("quotes").over(preceding)) % 2).cast("int"),
            ),
        )
        .withColumn(
            "depth",
            F.sum("reading.nesting").over(preceding) + col("reading.comma_depth"),
        )
        .where(is_first | (col("depth") == 1))
        .select(
            "path",
            "length",
            when(is_first, 0).otherwise(col("reading.comma")).alias("start"),
        )
        .withColumn("end", coalesce(lead("start").over(file_window), "length"))
    )


def _read_split(brackets: bytes, stream: pa.NativeFile, span: dict) -> dict:
    data = stream.read_at(span["end"] - span["start"], span["start"])
    is_first = span["start"] == 0
    is_last = span["end"] == span["length"]
    content = (data if is_first else brackets[:1] + data[1:]) + (
        b"" if is_last else brackets[1:]
    )
    # An empty split means the boundary was a stray comma, which the added brackets must not turn into valid JSON.
    has_stray_comma = not (is_first and is_last) and not content.strip()[1:-1].strip()
    return {"content": b"," if has_stray_comma else content}
