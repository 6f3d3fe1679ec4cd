"""The document store: plain Parquet files in Hive-style ``domain=<name>`` partitions, readable by any Parquet reader.

Job metadata is stored in ``_lotline``, which Parquet readers ignore. New files are staged there, committed, and only
then moved into their partitions. An interrupted move is completed the next time the store is opened, so a failure
never loses or duplicates rows. A store that another program wrote in this layout needs no migration.
"""

from __future__ import annotations

import hashlib
import posixpath
import re
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    is_valid_utf8,
    isnotnull,
    lit,
    md5,
    octet_length,
    regexp_count,
)

from lotline import schemas
from lotline.sources.filesystem import Location, NewFolder, literal_path
from lotline.sources.snapshots import Snapshot, Table

QUARANTINE = Table("quarantine", {**schemas.MESSAGE, "reason": "string"})

_OFFSET_SCHEMA = {"msg_partition": "int", "msg_offset": "bigint"}
# ``domain_text`` is only written for domains that are not valid partition values.
_DATA_FILE_SCHEMA = {
    **schemas.STORED_DOCUMENT,
    **_OFFSET_SCHEMA,
    "domain_text": "string",
}
_FILE_METADATA_FIELDS = {
    "data_file": "file_path",
    "file_bytes": "file_size",
    "row": "row_index",
}

# Hive partition naming: the partition for an empty domain, the characters escaped as %XX, and the value length limit.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ESCAPED_CHARS_PATTERN = r"""[\x01-\x1f"#%'*/:=?\[\\\]^{\x7f]"""
_MAX_DOMAIN_BYTES = 255 - len("domain=")


class NotAStoreError(ValueError):
    """The directory contains data other than domain partitions, which writing to it could corrupt."""


def open_store(spark: SparkSession, store_dir: str) -> Snapshot:
    """Finish any pending file moves and return the latest snapshot. A missing directory is an empty store."""
    names = Location(spark, store_dir).children()
    # If a file sink's ``_spark_metadata`` log is present, Spark's readers would ignore the files we add.
    if unexpected := [
        name
        for name in names
        if name == "_spark_metadata" or not name.startswith(("domain=", "_", "."))
    ]:
        raise NotAStoreError(
            f"{store_dir} is not a document store: it holds {unexpected[0]}"
        )
    store = Snapshot.latest(spark, f"{store_dir.rstrip('/')}/_lotline")
    _apply_committed_change(store)
    return store


def with_timestamps(
    documents_df: DataFrame, processed_at: datetime | None = None
) -> DataFrame:
    """Add ``kafka_timestamp`` and a constant ``processed_at`` (default: now) to documents read from the topic."""
    processing_time = lit(processed_at or datetime.now(timezone.utc))
    return documents_df.withColumns(
        {"kafka_timestamp": col("msg_timestamp"), "processed_at": processing_time}
    )


def with_documents(
    store: Snapshot, documents_df: DataFrame, keep_offsets: bool = False
) -> Snapshot:
    """Stage timestamped documents, which become visible when the returned snapshot is committed.

    Rebalancing writes one file per batch for a small domain and spreads a large domain across many tasks.
    """
    df = schemas.conform_to_schema(
        documents_df,
        {**schemas.STORED_DOCUMENT, **(_OFFSET_SCHEMA if keep_offsets else {})},
    )
    updated_store, row_count = _stage_change(store, df.hint("rebalance", "domain"))
    return (
        updated_store.with_properties(appended=appended_count(store) + row_count)
        if row_count
        else store
    )


def appended_count(store: Snapshot) -> int:
    """Return the cumulative number of documents appended by the jobs."""
    return store.properties.get("appended", 0)


def with_rewritten_files(
    store: Snapshot, files_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> Snapshot:
    """Rewrite the files listed in ``data_file`` by applying ``transform`` to their rows. Other files are unchanged.

    ``transform`` receives every column in those files, including unknown ones, plus the three metadata columns that
    :func:`read_with_file_metadata` adds.
    """
    paths = [
        unquote(path) for (path,) in files_df.select("data_file").distinct().collect()
    ]
    if not paths:
        return store
    escaped_paths = [literal_path(path) for path in paths]
    schema = store.spark.read.parquet(*escaped_paths, mergeSchema=True).schema.add(
        "domain", "string"
    )
    df = (
        store.spark.read.schema(schema)
        .option("basePath", _store_dir(store))
        .parquet(*escaped_paths)
    )
    rewritten_df = transform(_with_exact_domain(_with_file_metadata(df))).drop(
        *_FILE_METADATA_FIELDS
    )
    return _stage_change(
        store, rewritten_df, ["/".join(path.split("/")[-2:]) for path in paths]
    )[0]


def write_domain_partitions(df: DataFrame, output_dir: str) -> int:
    """Append rows partitioned by domain, without a commit or any store metadata, and return the row count."""
    is_valid = _is_valid_partition_value(
        coalesce("domain", lit("")), Location(df.sparkSession, output_dir)
    )

    def write(subset_df: DataFrame) -> None:
        subset_df.write.mode("append").partitionBy("domain").parquet(output_dir)

    metrics = Observation()
    write(
        df.observe(
            metrics, count("*").alias("rows"), count_if(~is_valid).alias("unfit")
        ).where(is_valid)
    )
    if metrics.get["unfit"]:
        fallback_columns = {
            "domain_text": col("domain"),
            "domain": concat(lit("__"), md5("domain")),
        }
        write(df.where(~is_valid).withColumns(fallback_columns))
    return metrics.get["rows"]


def to_quarantine_rows(decoded_df: DataFrame) -> DataFrame:
    """Select invalid messages for ``QUARANTINE``, keeping the raw key and value so they can be fixed and replayed."""
    return decoded_df.where(isnotnull("reason")).hint("rebalance")


def append_documents(documents_df: DataFrame, store_dir: str) -> Snapshot:
    """Append timestamped documents as one batch, without modifying existing rows or deduplicating."""
    return with_documents(
        open_store(documents_df.sparkSession, store_dir), documents_df
    ).commit()


def read_documents(
    spark: SparkSession, store_dir: str, domain: str | None = None
) -> DataFrame:
    """Read the stored documents. If ``domain`` is given, only its partition is listed and scanned.

    ``msg_partition`` and ``msg_offset`` are null unless the job that wrote the row was configured to keep offsets.
    """
    open_store(spark, store_dir)
    if domain is None:
        return _with_exact_domain(_read_partitions(spark, [store_dir]))
    escaped = (
        re.sub(_ESCAPED_CHARS_PATTERN, lambda match: f"%{ord(match[0]):02X}", domain)
        or _HIVE_DEFAULT_PARTITION
    )
    paths = [
        f"{store_dir}/domain={name}"
        for name in (escaped, f"__{hashlib.md5(domain.encode()).hexdigest()}")
    ]
    return _with_exact_domain(_read_partitions(spark, paths)).where(
        col("domain") == domain
    )


def read_quarantine(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read the raw rejected messages, each with its ``reason``."""
    return open_store(spark, store_dir).read(QUARANTINE)


def read_with_file_metadata(store: Snapshot) -> DataFrame:
    """Read the documents with their file path (``data_file``), file size (``file_bytes``) and row index (``row``)."""
    if not Location(store.spark, _store_dir(store)).exists():
        metadata_schema = {
            "data_file": "string",
            "file_bytes": "bigint",
            "row": "bigint",
        }
        return _with_exact_domain(
            schemas.empty_dataframe(
                store.spark, {**_DATA_FILE_SCHEMA, **metadata_schema}
            )
        )
    return _with_exact_domain(
        _with_file_metadata(_read_partitions(store.spark, [_store_dir(store)]))
    )


def unused_paths(store: Snapshot) -> list[str]:
    """List replaced files, incomplete writes and old metadata. These are safe to delete while no job is running."""
    leftover_paths = Location(
        store.spark, f"{literal_path(store.root)}/{{replaced,staged}}/*"
    ).matches()
    return [*leftover_paths, *store.unused_paths()]


def _store_dir(store: Snapshot) -> str:
    return posixpath.dirname(store.root)


def _read_partitions(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    if not (existing := [path for path in paths if Location(spark, path).exists()]):
        return schemas.empty_dataframe(spark, _DATA_FILE_SCHEMA)
    reader = spark.read.schema(schemas.to_ddl(_DATA_FILE_SCHEMA)).option(
        "basePath", re.sub("/domain=[^/]*$", "", existing[0])
    )
    return reader.parquet(*map(literal_path, existing)).select(*_DATA_FILE_SCHEMA)


def _with_file_metadata(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: col(f"_metadata.{field}")
            for name, field in _FILE_METADATA_FIELDS.items()
        }
    )


def _with_exact_domain(df: DataFrame) -> DataFrame:
    domain_columns = [name for name in ("domain_text", "domain") if name in df.columns]
    return df.withColumn("domain", coalesce(*domain_columns, lit(""))).drop(
        "domain_text"
    )


def _is_valid_partition_value(domain: Column, parent: Location) -> Column:
    """Check that a domain can name a partition, so one overlong or reserved name cannot fail ingestion or hide rows."""
    escaped_bytes = octet_length(domain) + 2 * regexp_count(
        domain, lit(_ESCAPED_CHARS_PATTERN)
    )
    unsupported_chars = r"\x00" if parent.takes_unicode_names() else r"[^\x01-\x7f]"
    is_reserved = domain.rlike(
        rf"{unsupported_chars}|\A{_HIVE_DEFAULT_PARTITION}\z|\._COPYING_\z"
    )
    return (escaped_bytes <= _MAX_DOMAIN_BYTES) & is_valid_utf8(domain) & ~is_reserved


def _stage_change(
    store: Snapshot, df: DataFrame, replaced_paths: Sequence[str] = ()
) -> tuple[Snapshot, int]:
    """Stage rows and return the updated snapshot and row count. Each commit supports only one staged change."""
    staging_dir = NewFolder(store.spark, f"{store.root}/staged", "change")
    if (
        not (row_count := write_domain_partitions(df, staging_dir.uri))
        and not replaced_paths
    ):
        staging_dir.remove()
        return store, 0

    def on_commit(committed_store: Snapshot) -> None:
        _apply_committed_change(committed_store)
        staging_dir.remove()

    change = {"name": staging_dir.name(), "replaced": list(replaced_paths)}
    return store.with_properties(change=change).followed_by(on_commit), row_count


def _apply_committed_change(store: Snapshot) -> None:
    """Apply or resume the last committed change. New files are moved in before replaced files are archived."""
    if not (change := store.properties.get("change")):
        return
    metadata_dir = Location(store.spark, store.root)
    root = Location(store.spark, _store_dir(store))
    if not (staging_dir := metadata_dir.child(f"staged/{change['name']}")).exists():
        return
    for partition in (
        name for name in staging_dir.children() if name.startswith("domain=")
    ):
        source = staging_dir.child(partition)
        target = root.child(partition)
        if not target.exists():
            source.move_to(target)
            continue
        for name in source.children():
            source.child(name).move_to(target.child(name))
    for path in change["replaced"]:
        metadata_dir.child(
            f"replaced/{change['name']}/{posixpath.dirname(path)}"
        ).make_folder()
        root.child(path).move_to(
            metadata_dir.child(f"replaced/{change['name']}/{path}.old")
        )
