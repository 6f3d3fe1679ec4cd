"""Remove listings whose source files were deleted from the document store and the vector collection."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    explode,
    isnotnull,
    isnull,
    split,
    transform,
)

from lotline.operators.lookup import LookupTable
from lotline.sources.collection import Collection, without_documents
from lotline.sources.document_store import (
    open_store,
    read_with_file_metadata,
    with_rewritten_files,
)
from lotline.sources.file_tree import FileTree, open_tree
from lotline.sources.scratch import scratch_scope
from lotline.sources.snapshots import Snapshot

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PurgeReport:
    """Number of paths removed from the store and from the collection."""

    stored_paths: int = 0
    indexed_paths: int = 0


def find_deleted_paths(paths: DataFrame, file_listing: DataFrame) -> DataFrame:
    """Return non-empty ``file_path`` values missing from the listing, except under directories that failed to list."""
    distinct_paths = paths.select("file_path").where(col("file_path") != "").distinct()
    missing_paths = distinct_paths.join(file_listing, "file_path", "left_anti")
    failed_dirs = LookupTable.of(
        file_listing.where(isnotnull("fault")).select(col("file_path").alias("folder"))
    )
    if not failed_dirs.size:
        return missing_paths
    segments = split("file_path", "/")
    parent_dirs = transform(
        segments, lambda _, depth: array_join(F.slice(segments, 1, depth), "/")
    )
    unverified_paths = failed_dirs.select_from(
        missing_paths.withColumn("folder", explode(parent_dirs)), "folder"
    )
    return missing_paths.join(unverified_paths, "file_path", "left_anti")


@scratch_scope()
def purge(
    spark: SparkSession, root: FileTree | str, store_dir: str, collection: Collection
) -> PurgeReport:
    """Remove all stored versions and chunks of deleted paths. This is a no-op if the file tree is missing or empty.

    Only store files containing a deleted path are rewritten, and nothing is re-embedded. The store and the collection
    are each compared with the tree and updated in a single commit, so an interrupted purge is safe to rerun.
    """
    file_listing = open_tree(spark, root).listing()
    if file_listing.where(isnull("fault")).isEmpty():
        log.warning("The tree has no files, so nothing is purged")
        return PurgeReport()
    store = open_store(spark, store_dir)
    chunks = collection.open(spark).chunks
    documents = read_with_file_metadata(store)
    store_deletes = LookupTable.of(find_deleted_paths(documents, file_listing))
    index_deletes = LookupTable.of(
        find_deleted_paths(
            chunks.withColumnRenamed("doc_path", "file_path"), file_listing
        )
    )
    if store_deletes.size:
        matched_df = store_deletes.select_from(documents, "file_path")
        with_rewritten_files(
            store, matched_df, lambda df: store_deletes.remove_from(df, "file_path")
        ).commit()
    if index_deletes.size:
        without_documents(
            Snapshot.latest(spark, collection.path), index_deletes.rows
        ).commit()
    report = PurgeReport(store_deletes.rows.count(), index_deletes.rows.count())
    log.info(
        "Purged %d paths from the store and %d from the collection",
        report.stored_paths,
        report.indexed_paths,
    )
    return report
