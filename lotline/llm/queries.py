"""Named queries that apply each corpus operator, with its production settings, to a directory of Parquet tables."""

from __future__ import annotations

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from lotline.llm import (
    chat,
    decontamination,
    licenses,
    mixing,
    passages,
    quality,
    sharding,
    token_files,
    toxicity,
)
from lotline.llm.minhash import SimilarityConfig
from lotline.llm.near_duplicates import near_duplicate_groups
from lotline.llm.tokenizing import TokenizerSpec
from lotline.sources.scratch import scratch_folder
from lotline.sources.tables import repartition_small_scan, table_path

_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``conversations`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents that are excluded from training and reserved for evaluation."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % _FOLDS == 0, lit(False)
    )


def train_toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    return toxicity.train_from_labels(
        docs.where(~is_held_out()), read_table(docs.sparkSession, data_dir, "labels")
    )


def load_vocabulary(tokenizer_dir: str | None = None) -> TokenizerSpec:
    """Load the uncased 49,408-token BPE vocabulary from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    vocab_dir = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return TokenizerSpec.from_file(
        vocab_dir / "word_bpe_49k.json", end_id=1, drops_spaces=True
    )


def tokenize_and_summarize(
    docs: DataFrame, output_dir: str, order_by: Sequence[Column | str] = ("doc_id",)
) -> DataFrame:
    """Write token files, then read back each document's offset, token count and checksum."""
    token_files.write_token_files(docs, output_dir, load_vocabulary(), order_by)
    tokenized = token_files.read_token_files(docs.sparkSession, output_dir)
    return tokenized.select(
        "doc_id", "start", "n_tokens", crc32("tokens").alias("ids_crc32")
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in a data mixture that weights sources by the square root of their size."""
    return mixing.schedule(read_table(spark, data_dir, "documents"))


def dedup_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also occur in an earlier document."""
    return passages.remove_repeated_passages(_read_documents(spark, data_dir))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses each document mentions, by exact phrase or by fuzzy match against a notice template."""
    return licenses.scan_licenses(_read_documents(spark, data_dir))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near duplicates by transitively linking documents that share 80% of their four-word shingles."""
    return near_duplicate_groups(
        _read_documents(spark, data_dir), SimilarityConfig(shingle_words=4)
    )


def clean_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, its text with failing lines removed, and whether it passes the filter."""
    return quality.clean_lines(read_table(spark, data_dir, "documents"))


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that fall in a 10-gram shared with a benchmark item, and report the matching items."""
    return decontamination.check_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def format_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with a loss mask over the assistant's words."""
    return chat.format_chats(read_table(spark, data_dir, "conversations"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 16 shards of nearly equal byte size. ``slot`` is its position within the shard."""
    checksum = crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32")
    docs = read_table(spark, data_dir, "documents")
    slot_map_dir = scratch_folder(spark, "slot-map")
    return sharding.assign_shards(
        docs, slot_map_dir, carry=["doc_id", checksum]
    ).select(
        *(
            "doc_id",
            "size",
            "text_crc32",
            lit("bytes").alias("law"),
            "shard",
            col("position").alias("slot"),
        ),
        *(lit(None).cast("int").alias("grown_shard"), "virtual_slot", "map_version"),
    )


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files in ID order and return a per-document summary read back from the files."""
    return tokenize_and_summarize(
        read_table(spark, data_dir, "documents"), scratch_folder(spark, "tokens")
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels or texts of ``held_out`` documents."""
    docs = _read_documents(spark, data_dir)
    scored = train_toxicity_model(docs, data_dir).score(docs)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )
