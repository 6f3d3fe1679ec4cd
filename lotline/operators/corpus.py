"""Read text files from a directory tree, decoding strictly for publishing and leniently for indexing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    octet_length,
    when,
)

from lotline.functions.frames import union_by_name, with_costly_columns
from lotline.functions.listing import listing_metadata
from lotline.functions.text import (
    decode_leniently,
    decode_strictly,
    file_name,
    parent_name,
    normalize_newlines,
)
from lotline.sources.file_tree import FileTree

_UNREADABLE = "unreadable"


def parse_documents(tree: FileTree) -> DataFrame:
    """Parse each ``*.txt`` file into a document, using its parent directory name as the domain.

    ``content`` is null if the file is unreadable or not valid UTF-8. ``reason`` and ``detail`` then describe the error.
    """
    path = col("file_path")
    text = normalize_newlines(decode_strictly(col("content")))
    return with_costly_columns(
        tree.files(path.endswith(".txt")), {"text": text}
    ).select(
        parent_name(path, tree.root_name).alias("domain"),
        file_name(path).alias("filename"),
        col("text").alias("content"),
        "file_path",
        when(isnotnull("fault"), _UNREADABLE)
        .when(isnull("text"), "invalid_utf8")
        .alias("reason"),
        coalesce(
            "fault", when(isnull("text"), "The file's bytes are not valid UTF-8")
        ).alias("detail"),
    )


def get_skipped_documents(documents: DataFrame) -> DataFrame:
    """Return the ``file_path``, ``reason`` and ``detail`` of each document with null content."""
    return documents.where(isnull("content")).select("file_path", "reason", "detail")


def decode_texts(tree: FileTree) -> DataFrame:
    """Decode each file with a dot in its name, dropping invalid bytes. ``text`` is null if the file is unreadable."""
    path = col("file_path")
    decoded = tree.files(file_name(path).contains(".")).withColumn(
        "decoded", decode_leniently(col("content"))
    )
    return decoded.select(
        path.alias("doc_path"),
        file_name(path).alias("source"),
        normalize_newlines(col("decoded")).alias("text"),
        (octet_length("content") - octet_length("decoded"))
        .cast("bigint")
        .alias("dropped_bytes"),
        "fault",
    )


def filter_readable(texts: DataFrame) -> DataFrame:
    """Keep the rows from :func:`decode_texts` that were read successfully."""
    return texts.where(isnull("fault")).drop("fault")


def unreadable(texts: DataFrame) -> DataFrame:
    """Return the ``file_path``, ``reason`` and ``detail`` of each row that :func:`filter_readable` drops."""
    skipped = texts.where(isnotnull("fault")).select(
        "doc_path", lit(_UNREADABLE), "fault"
    )
    return skipped.toDF("file_path", "reason", "detail")


def find_skipped_files(tree: FileTree) -> DataFrame:
    """Return the files that each ``job`` would skip. Publishing also skips invalid UTF-8, which indexing repairs."""
    by_job = {
        "publish": get_skipped_documents(parse_documents(tree)),
        "index": unreadable(decode_texts(tree)),
    }
    return union_by_name(
        *(skipped.select(lit(job).alias("job"), "*") for job, skipped in by_job.items())
    )


def with_listing_metadata(texts: DataFrame) -> DataFrame:
    """Add ``price``, ``area`` and ``location``, each extracted from the full ``text``."""
    return with_costly_columns(texts, listing_metadata(col("text")))


def publish_counts(documents: DataFrame) -> DataFrame:
    """Count the files found, queued and skipped per domain in the output of :func:`parse_documents`."""
    return documents.groupBy("domain").agg(
        count("*").alias("files_found"),
        count("content").alias("files_queued"),
        (count("*") - count("content")).alias("files_skipped"),
    )
