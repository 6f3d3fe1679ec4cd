"""Persisted crawl state: the set of known IDs and the insert-only table of ad payloads.

The state is stored in Parquet. It can be exchanged with a single-machine crawler as JSON files: arrays of IDs, and
objects that map an ID to its payload.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lotline import schemas
from lotline.functions.json_text import is_json, json_string
from lotline.sources.filesystem import Location, input_file_count
from lotline.sources.json_files import SPLIT_BYTES, split_json_files
from lotline.sources.scratch import materialize
from lotline.sources.snapshots import CorruptStateError, Snapshot, Table

KNOWN_IDS = Table("known_ids", schemas.KNOWN_ID, bucket_by="xxhash64(list_id)")
RAW_ADS = Table("raw_ads", schemas.RAW_AD, bucket_by="xxhash64(list_id)")

_IMPORT_SCHEMA = {
    **schemas.RAW_AD,
    "path": "string",
    "start": "bigint",
    "is_sound": "boolean",
}


class CrawlState(NamedTuple):
    ids: DataFrame
    ads: DataFrame


def read_crawl_state(spark: SparkSession, state_dir: str) -> CrawlState:
    """Read the latest saved state. A missing directory yields an empty state; a corrupt one raises an error."""
    snapshot = Snapshot.latest(spark, state_dir)
    return CrawlState(snapshot.read(KNOWN_IDS), snapshot.read(RAW_ADS))


def write_crawl_state(state: CrawlState, state_dir: str) -> None:
    """Overwrite the saved state, committing both tables atomically."""
    snapshot = Snapshot.latest(state.ids.sparkSession, state_dir)
    snapshot.rewrite(KNOWN_IDS, state.ids.dropna().distinct()).rewrite(
        RAW_ADS, state.ads
    ).commit()


def init_crawl_state_from_parquet(
    spark: SparkSession, state_dir: str, ids_path: str, ads_path: str | None = None
) -> None:
    """Initialize the saved state from existing Parquet tables, which are referenced in place and never modified."""
    snapshot = Snapshot.latest(spark, state_dir).emptied().link(KNOWN_IDS, ids_path)
    (snapshot.link(RAW_ADS, ads_path) if ads_path else snapshot).commit()


def export_json(
    state: CrawlState, ids_dir: str, ads_dir: str, file_bytes: int = 16 << 20
) -> None:
    """Export the state to two new directories as JSON files of about ``file_bytes``, skipping invalid payloads."""
    list_id = col("list_id")
    # Crawlers store an ID as a number unless that would change its string representation.
    id_literal = when(list_id.rlike(r"\A[1-9][0-9]{0,14}\z"), list_id).otherwise(
        json_string(list_id)
    )
    ids_df = state.ids.dropna().distinct()
    _write_json_files(
        ids_df, id_literal, "[]", ids_dir, _estimate_file_count(state.ids, file_bytes)
    )
    valid_ads_df = state.ads.where(is_json(col("raw_json")))
    entry = concat(json_string(list_id), lit(": "), "raw_json")
    _write_json_files(
        valid_ads_df, entry, "{}", ads_dir, _estimate_file_count(state.ads, file_bytes)
    )


def _estimate_file_count(df: DataFrame, file_bytes: int) -> int:
    total_bytes = df.agg(
        F.sum(sum(octet_length(name) + 6 for name in df.columns))
    ).first()[0]
    return max(1, math.ceil((total_bytes or 0) / file_bytes))


def _write_json_files(
    df: DataFrame, entry: Column, brackets: str, output_dir: str, file_count: int
) -> None:
    entries = array_join(sort_array(collect_list(entry)), ",\n  ")
    (
        df.withColumn("file", pmod(xxhash64("list_id"), lit(file_count)))
        .repartition(file_count, "file")
        .groupBy("file")
        .agg(
            concat(lit(f"{brackets[0]}\n  "), entries, lit(f"\n{brackets[1]}")).alias(
                "text"
            )
        )
        .write.partitionBy("file")
        .text(output_dir)
    )


def import_json(
    spark: SparkSession, ids_path: str, ads_path: str, piece_bytes: int = SPLIT_BYTES
) -> CrawlState:
    """Import state from JSON files or directories. A missing path is treated as empty; a corrupt file raises an error.

    Files of any size are read in parallel, in splits of about ``piece_bytes``. Payloads are deduplicated by ID, keeping
    the last occurrence, with files ordered by path.
    """
    ids_df = _read_json_files(spark, ids_path, b"[]", _parse_ids, piece_bytes)
    ads_df = _read_json_files(
        spark, ads_path, b"{}", _extract_raw_payloads, piece_bytes
    )
    last_payload = max_by("raw_json", struct("path", "start")).alias("raw_json")
    return CrawlState(
        ids_df.select("list_id").distinct(), ads_df.groupBy("list_id").agg(last_payload)
    )


def _read_json_files(
    spark: SparkSession,
    path: str,
    brackets: bytes,
    parse_entries: Callable[[str], dict],
    piece_bytes: int,
) -> DataFrame:
    if not Location(spark, path).exists():
        return schemas.empty_dataframe(spark, _IMPORT_SCHEMA)

    def parse_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Parse each split into rows, plus one null-ID sentinel row used to count files and detect corruption."""
        for file_path, start, content in (
            split for batch in batches for split in zip(*batch.columns)
        ):
            try:
                entries, is_valid = {
                    None: None,
                    **parse_entries(content.as_py().decode()),
                }, True
            except ValueError:
                entries, is_valid = {None: None}, False
            columns = [
                pa.array(list(values), pa.string())
                for values in (entries.keys(), entries.values())
            ]
            metadata_columns = [
                pa.repeat(value, len(entries)) for value in (file_path, start, is_valid)
            ]
            yield pa.record_batch(
                columns + metadata_columns, names=list(_IMPORT_SCHEMA)
            )

    files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    df = split_json_files(files_df, brackets, piece_bytes).mapInArrow(
        parse_splits, schemas.to_ddl(_IMPORT_SCHEMA)
    )
    metrics = Observation()
    file_count = count_if(isnull("list_id") & (col("start") == 0)).alias("files")
    first_corrupt_path = F.min(when(~col("is_sound"), col("path"))).alias("corrupt")
    df = materialize(df.observe(metrics, file_count, first_corrupt_path))
    if metrics.get["corrupt"]:
        raise CorruptStateError(
            f"{metrics.get['corrupt']} is not JSON of the expected form"
        )
    # Spark skips empty files, so they can only be detected by comparing file counts.
    if empty_file_count := input_file_count(files_df) - metrics.get["files"]:
        raise CorruptStateError(f"{empty_file_count} file(s) in {path} are empty")
    return df.where(isnotnull("list_id"))


def _parse_ids(text: str) -> dict[str, None]:
    if not isinstance(ids := json.loads(text), list):
        raise ValueError("Expected an array of IDs")
    return {
        item if isinstance(item, str) else json.dumps(item): None
        for item in ids
        if item is not None
    }


def _extract_raw_payloads(text: str) -> dict[str, str]:
    """Extract each payload verbatim. Spark's parsers, like a JSON round trip, would lose precision on long numbers."""
    if not isinstance(json.loads(text), dict):
        raise ValueError("Expected an object of payloads")
    decode_value = json.JSONDecoder().raw_decode
    skip_separators = re.compile(r"[\s,:]*").match
    payloads, end = {}, text.index("{") + 1
    while text[start := skip_separators(text, end).end()] != "}":
        list_id, end = decode_value(text, start)
        _, end = decode_value(text, start := skip_separators(text, end).end())
        payloads[list_id] = text[start:end]
    return payloads
