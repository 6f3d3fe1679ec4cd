"""Read a directory tree as rows of relative ``file_path``, ``content`` and, if that is null, an error in ``fault``.

Spark's built-in file sources skip empty files and names starting with ``.`` or ``_``, and fail on unreadable files.
Listing trees contain all three, so executors list and read directories through Arrow's file systems instead.
"""

from __future__ import annotations

import errno
import math
import os
import posixpath
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, isnull, lit, when
from pyspark.sql.pandas.types import from_arrow_schema

from lotline import schemas
from lotline.functions.frames import union_by_name
from lotline.sources.filesystem import Location, open_in_task
from lotline.sources.scratch import materialize
from lotline.sources.tables import repartition_small_scan

_TASK_BYTES = 128 << 20
_BATCH_BYTES = 16 << 20
_OPEN_COST_BYTES = 32 << 10
_LISTING_BATCH_SIZE = 10_000

_ENTRY_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "is_folder": pa.bool_(),
        "size": pa.int64(),
        "fault": pa.string(),
    }
)
_LISTING_SCHEMA = {"file_path": "string", "fault": "string"}
_READ_SCHEMA = {**schemas.FILE, "fault": "string"}
_NON_RETRYABLE_ERRNOS = (
    errno.ELOOP,
    errno.ENAMETOOLONG,
    errno.ENOTDIR,
    errno.EISDIR,
    errno.ENXIO,
    errno.EINVAL,
)


@dataclass(frozen=True)
class TableTree:
    """A tree whose files are already packed into a table."""

    rows: DataFrame
    root_name: str

    def files(self, wanted: Column) -> DataFrame:
        error_message = when(
            isnull("content"), "The file could not be opened when the tree was packed"
        )
        return repartition_small_scan(self.rows.where(wanted)).withColumn(
            "fault", error_message
        )

    def listing(self) -> DataFrame:
        return self.rows.select("file_path", lit(None).cast("string").alias("fault"))


@dataclass(frozen=True)
class FolderTree:
    """A directory tree on a file system accessible to every executor. A missing root is treated as empty."""

    spark: SparkSession
    root: str

    @property
    def root_name(self) -> str:
        return Location(self.spark, self.root).name()

    def files(self, wanted: Column) -> DataFrame:
        """Read the files whose ``file_path`` satisfies ``wanted``, and report directories that could not be listed.

        Files are repartitioned by path to balance reads, even when directory sizes are skewed.
        """
        uri, (listing_df, cost_bytes) = (
            Location(self.spark, self.root).qualified(),
            self._walk(),
        )
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism,
            math.ceil(cost_bytes / _TASK_BYTES),
        )
        repartitioned_df = listing_df.where(wanted | isnotnull("fault")).repartition(
            num_partitions, "file_path"
        )
        return repartitioned_df.mapInArrow(
            lambda batches: _read_files(uri, batches), schemas.to_ddl(_READ_SCHEMA)
        )

    def listing(self) -> DataFrame:
        """List every ``file_path`` without reading files. A ``fault`` marks a directory that could not be listed."""
        return self._walk()[0]

    def _walk(self) -> tuple[DataFrame, int]:
        """List the tree breadth-first, one job per level. Return the listing and its estimated read cost in bytes."""
        if not (root := Location(self.spark, self.root)).exists():
            return schemas.empty_dataframe(self.spark, _LISTING_SCHEMA), 0
        uri = root.qualified()
        dirs_df = self.spark.range(0, 1, numPartitions=1).select(
            lit("").alias("file_path")
        )
        level_dfs, cost_bytes = [], 0
        while True:
            level_df = dirs_df.mapInArrow(
                lambda batches: _list_folders(uri, batches),
                from_arrow_schema(_ENTRY_SCHEMA),
            )
            metrics = Observation()
            totals = count_if("is_folder").alias("folders"), F.sum(
                col("size") + _OPEN_COST_BYTES
            ).alias("cost")
            level_dfs.append(materialize(level_df.observe(metrics, *totals)))
            cost_bytes += metrics.get["cost"] or 0
            if not metrics.get["folders"]:
                return (
                    union_by_name(*level_dfs)
                    .where(~col("is_folder"))
                    .select(*_LISTING_SCHEMA),
                    cost_bytes,
                )
            num_partitions = min(
                metrics.get["folders"], self.spark.sparkContext.defaultParallelism
            )
            dirs_df = (
                level_dfs[-1]
                .where("is_folder")
                .select("file_path")
                .repartition(num_partitions)
            )


FileTree = TableTree | FolderTree


def open_tree(spark: SparkSession, tree: FileTree | str) -> FileTree:
    """Wrap a root directory path in a :class:`FolderTree`, or return an existing tree unchanged."""
    return FolderTree(spark, tree) if isinstance(tree, str) else tree


class Entry(NamedTuple):
    """A file, a directory not yet listed or, if ``fault`` is set, a directory that cannot be listed."""

    file_path: str
    is_folder: bool = False
    size: int = 0
    fault: str | None = None


def describe_error_or_raise(error: OSError) -> str:
    """Return a message for a non-retryable error. Re-raise others, which may be transient, so that Spark retries."""
    is_inaccessible = isinstance(
        error, (FileNotFoundError, PermissionError)
    ) or "ACCESS_DENIED" in str(error)
    if not is_inaccessible and error.errno not in _NON_RETRYABLE_ERRNOS:
        raise error
    return (
        os.strerror(error.errno) if error.errno else f"{type(error).__name__}: {error}"
    )


def list_folder(fs: FileSystem, root: str, relative_dir: str) -> Iterator[Entry]:
    """Yield the entries of one directory, with paths relative to the root."""
    try:
        for entry in _entries(fs, posixpath.join(root, relative_dir)):
            yield entry._replace(
                file_path=posixpath.join(relative_dir, entry.file_path)
            )
    except OSError as error:
        yield Entry(
            relative_dir,
            fault=f"The folder cannot be listed: {describe_error_or_raise(error)}",
        )


def _entries(fs: FileSystem, dir_path: str) -> Iterator[Entry]:
    if fs.type_name != "local":
        for info in fs.get_file_info(FileSelector(dir_path)):
            yield Entry(info.base_name, info.type == FileType.Directory, info.size or 0)
        return
    # On a local file system, Arrow would hide broken symlinks, which should be reported, and follow symlink cycles.
    with os.scandir(dir_path) as entries:
        for entry in entries:
            name, is_dir = entry.name.encode(errors="replace").decode(), entry.is_dir(
                follow_symlinks=False
            )
            if is_dir or os.path.isfile(entry) or not os.path.exists(entry):
                yield Entry(name, is_dir, entry.stat(follow_symlinks=False).st_size)
            elif Path(dir_path).resolve().is_relative_to(os.path.realpath(entry)):
                yield Entry(name, fault="The link leads back to a folder above it")


def _list_folders(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = open_in_task(uri)
    dir_paths = (
        dir_path for batch in batches for dir_path in batch["file_path"].to_pylist()
    )
    listing = (
        entry._asdict()
        for dir_path in dir_paths
        for entry in list_folder(fs, root, dir_path)
    )
    while rows := list(islice(listing, _LISTING_BATCH_SIZE)):
        yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)


def _opened(fs: FileSystem, path: str) -> dict:
    try:
        with fs.open_input_stream(path, compression=None) as stream:
            return {"content": stream.read()}
    except OSError as error:
        return {"fault": describe_error_or_raise(error)}


def _read_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = open_in_task(uri)
    schema = pa.schema(
        {"file_path": pa.string(), "content": pa.binary(), "fault": pa.string()}
    )
    rows, buffered_bytes = [], 0
    for row in (row for batch in batches for row in batch.to_pylist()):
        rows.append(
            row
            if row["fault"]
            else row | _opened(fs, posixpath.join(root, row["file_path"]))
        )
        buffered_bytes += len(row["file_path"]) + len(rows[-1].get("content", b""))
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)
