"""Benchmark decontamination using a distributed positional inverted index.

The corpus is indexed once, after which any benchmark can be checked without rereading the documents. The index is a
Parquet table with one row per term and *segment* (a few megabytes of documents). This distributes even the largest
posting list across the cluster, while all posting lists a phrase needs within a segment are processed by one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    inline,
    isnotnull,
    lit,
    pmod,
    sha2,
    size,
    sort_array,
    when,
    xxhash64,
    zeroifnull,
)

from lotline import schemas
from lotline.functions.frames import union_by_name
from lotline.llm import postings
from lotline.llm.frames import deduplicate_by_id, merge_intervals, staged, texts
from lotline.operators.lookup import LookupTable
from lotline.sources.scratch import materialize, scratch_folder

# Benchmark items are sent to tasks in blocks of about this size. Each block requires one scan of the index.
ITEM_BLOCK_BYTES = 4 << 20


@dataclass(frozen=True)
class PhraseSearchConfig:
    """Settings for matching items by sliding windows of ``window_words`` words. A shorter item is a single window.

    A proximity match contains a window's words in order, with up to ``slop`` other words among them.
    """

    window_words: int = 10
    slop: int = 2

    def __post_init__(self) -> None:
        if self.window_words < 1 or self.slop < 0:
            raise ValueError("A window needs a word, and the slop cannot be negative.")


def write_index(docs: DataFrame, folder: str) -> DataFrame:
    """Write an inverted index of all documents to a new folder, without a shuffle, and return it.

    Words are runs of letters, digits and non-ASCII characters, with A to Z lower-cased. Null text has no words. Rows
    with a null ID are dropped, and duplicate IDs keep the lexicographically greatest text.
    """
    segments_df = deduplicate_by_id(texts(docs)).mapInArrow(
        postings.index_segments, postings.INDEX_SCHEMA
    )
    segments_df.write.parquet(folder, compression="zstd")
    return read_index(docs.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(postings.INDEX_SCHEMA).parquet(folder)


def find_matches(
    index: DataFrame,
    items: DataFrame,
    search: PhraseSearchConfig = PhraseSearchConfig(),
) -> DataFrame:
    """Find document spans that match windows of the benchmark ``items``, a DataFrame of ``item_id`` and ``text``.

    Returns ``doc_id``, ``item_id``, ``start`` and ``end`` (zero-based word offsets, end-exclusive) and ``exact``, which
    is false for proximity matches. An item's overlapping matches of the same type are merged. An item with no words
    matches nothing.
    """
    items = items.select("item_id", coalesce("text", lit("")).alias("text"))
    match_schema = {
        "doc_id": "long",
        "item_id": items.dtypes[0][1],
        "start": "long",
        "end": "long",
        "exact": "boolean",
    }
    match_dfs = [
        _search_block(index, block, search, match_schema)
        for block in _iter_item_blocks(items)
    ]
    return union_by_name(
        schemas.empty_dataframe(index.sparkSession, match_schema), *match_dfs
    )


def contamination(
    index: DataFrame,
    items: DataFrame,
    search: PhraseSearchConfig = PhraseSearchConfig(),
) -> DataFrame:
    """Compute benchmark contamination metrics for each indexed document.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside exact matches), ``n_items`` and ``items_sha256`` (count and
    hash of the exactly matched item IDs, sorted as strings and comma-joined), ``contaminated`` (has any exact match)
    and ``n_near_items`` (items with only proximity matches). Duplicate item IDs count once. Items with a null ID
    contribute to ``n_hit`` but not to the item counts.
    """
    matches_df = find_matches(index, items, search)
    word_count = F.sum(col("end") - col("start"))
    hits_df = (
        merge_intervals(matches_df.where("exact"), ["doc_id"])
        .groupBy("doc_id")
        .agg(word_count.alias("n_hit"))
    )
    item_id = col("item_id").cast("string")
    matched_items_df = matches_df.groupBy("doc_id").agg(
        sort_array(collect_set(when(col("exact"), item_id))).alias("items"),
        size(collect_set(item_id)).alias("n_any"),
    )
    n_items = zeroifnull(array_size("items")).cast("long")
    docs_df = index.where(col("term") == postings.DIRECTORY_TERM).select(
        inline("documents")
    )
    return (
        docs_df.join(hits_df, "doc_id", "left")
        .join(matched_items_df, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            zeroifnull("n_hit").alias("n_hit"),
            n_items.alias("n_items"),
            sha2(concat_ws(",", "items"), 256).alias("items_sha256"),
            isnotnull("n_hit").alias("contaminated"),
            (zeroifnull("n_any") - n_items).alias("n_near_items"),
        )
    )


@staged
def check_contamination(
    docs: DataFrame, items: DataFrame, search: PhraseSearchConfig = PhraseSearchConfig()
) -> DataFrame:
    """Run :func:`contamination` for a single benchmark using a temporary index."""
    return contamination(
        write_index(docs, f"{scratch_folder(docs.sparkSession, 'index')}/postings"),
        items,
        search,
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, search: PhraseSearchConfig = PhraseSearchConfig()
) -> DataFrame:
    """Drop documents that contain an exact match for any item window. All input columns are preserved."""
    contaminated_df = (
        check_contamination(docs, items, search).where("contaminated").select("doc_id")
    )
    return LookupTable.of(contaminated_df).remove_from(
        deduplicate_by_id(docs), "doc_id"
    )


def _iter_item_blocks(items: DataFrame) -> Iterator[pa.Table]:
    distinct_items = LookupTable.of(items.distinct())
    n_blocks = math.ceil(distinct_items.size / ITEM_BLOCK_BYTES)
    for block_idx in range(n_blocks):
        block = distinct_items.rows.where(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_idx
        ).toArrow()
        if len(block):
            yield block


def _search_block(
    index: DataFrame, block: pa.Table, search: PhraseSearchConfig, match: schemas.Schema
) -> DataFrame:
    spark = index.sparkSession
    phrases = postings.Phrases.of(block, search.window_words)
    terms = [*phrases.vocabulary.to_pylist(), postings.DIRECTORY_TERM]
    terms_df = spark.createDataFrame(
        pa.table({"term": terms, "code": range(len(terms))})
    )
    segments = index.join(broadcast(terms_df), "term").drop("term").groupBy("segment")
    return materialize(
        segments.applyInArrow(
            lambda posting_lists: postings.search_segment(
                posting_lists, phrases, search.slop
            ),
            schemas.to_ddl(match),
        )
    )
