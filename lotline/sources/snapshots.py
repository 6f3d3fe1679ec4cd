"""Atomic updates to a group of Parquet tables.

Each write goes to its own directory, called a part. A numbered JSON manifest in ``_commits`` then lists the
parts that make up each table. Readers use the latest manifest, so partial writes from a failed job are never
visible. Files are never overwritten or deleted. Each root directory supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from typing import Any, NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, count, expr

from lotline import schemas
from lotline.operators.lookup import LookupTable
from lotline.sources.filesystem import Location
from lotline.sources.tables import SMALL_ROW_GROUPS

FOLD_AT = 8
COMMITS_PER_FOLDER = 1000
_NUM_BUCKETS = 4096


class CorruptStateError(ValueError):
    """Saved state exists but cannot be read. Treating it as empty would lose data."""


@dataclass(frozen=True, eq=False)
class Table:
    """Definition of a persisted table.

    ``combine`` makes it a keyed table: it reduces rows to one per key and must be associative and commutative.
    ``bucket_by`` is an integer SQL expression derived from the key. Files are sorted by bucket, so small key lookups
    skip most of the table. ``fetch_by`` names a column to index with Bloom filters instead, which require no sort.
    """

    name: str
    schema: schemas.Schema
    combine: Callable[[DataFrame], DataFrame] | None = None
    bucket_by: str | None = None
    fetch_by: str | None = None

    def bucket(self) -> Column:
        return expr(f"int(pmod({self.bucket_by}, {_NUM_BUCKETS}))")

    def write_options(self) -> dict[str, str]:
        options = dict(SMALL_ROW_GROUPS) if self.bucket_by else {}
        if self.fetch_by:
            # A lookup probes each filter with thousands of keys, so the false positive rate must be very low.
            bloom_options = {"enabled": "true", "fpp": "1e-6", "candidates.number": "8"}
            options |= {
                f"parquet.bloom.filter.{name}#{self.fetch_by}": value
                for name, value in bloom_options.items()
            }
            options["parquet.bloom.filter.adaptive.enabled"] = "true"
        return options


class Part(NamedTuple):
    """One write to a table. A part without a row count is external data, and its name is an absolute path."""

    name: str
    rows: int | None
    commit: int


@dataclass(frozen=True)
class Snapshot:
    """One version of a directory's tables. Changes return a new snapshot, visible to readers after :meth:`commit`."""

    spark: SparkSession
    root: str
    number: int = 0
    parts: Mapping[str, Sequence[Part]] = field(default_factory=dict)
    properties: Mapping[str, Any] = field(default_factory=dict)
    after_commit: Callable[[Snapshot], None] | None = None

    @classmethod
    def latest(cls, spark: SparkSession, root: str) -> Snapshot:
        """Load the latest committed snapshot, or an empty one if the directory is missing or has no commits."""
        commit_dirs = reversed(Location(spark, f"{root}/_commits").children())
        latest_paths = (
            Location(spark, f"{root}/_commits/{name}/*.json").last_match()
            for name in commit_dirs
        )
        if (path := next(filter(None, latest_paths), None)) is None:
            if Location(spark, f"{root}/_commits/*.json").last_match():
                raise CorruptStateError(
                    f"{root} was saved in the format of version 0.1"
                )
            return cls(spark, root)
        try:
            manifest = json.loads(Location(spark, path).read_bytes())
            parts = {
                table: [Part(*part) for part in entries]
                for table, entries in manifest["parts"].items()
            }
            return cls(spark, root, manifest["number"], parts, manifest["properties"])
        except (ValueError, KeyError, TypeError, AttributeError) as error:
            raise CorruptStateError(f"Cannot read {path}") from error

    def refreshed(self, spark: SparkSession) -> Snapshot:
        """Refresh a committed snapshot, listing files only if another writer has committed since."""
        is_stale = self._commit_file(self.number + 1).exists()
        return self.latest(spark, self.root) if is_stale else replace(self, spark=spark)

    def commit(self) -> Snapshot:
        """Commit all changes atomically. Fails if another writer has committed since this snapshot was read."""
        committed = replace(self, number=self.number + 1, after_commit=None)
        manifest = {
            "number": committed.number,
            "parts": self.parts,
            "properties": self.properties,
        }
        self._commit_file(committed.number).create_atomically(
            json.dumps(manifest).encode()
        )
        if self.after_commit:
            self.after_commit(committed)
        return committed

    def followed_by(self, action: Callable[[Snapshot], None]) -> Snapshot:
        """Register ``action`` as a callback that :meth:`commit` invokes with the committed snapshot."""
        if self.after_commit:
            raise ValueError("Commit the earlier change first.")
        return replace(self, after_commit=action)

    def parts_of(self, table: Table) -> Sequence[Part]:
        return self.parts.get(table.name, [])

    def read(self, table: Table) -> DataFrame:
        return self._read(table, self.parts_of(table))

    def read_matching(
        self,
        table: Table,
        wanted: LookupTable,
        key: str | list[str],
        buckets: Sequence[int] | None = None,
    ) -> DataFrame:
        """Read the rows of a bucketed table whose key is in ``wanted``, scanning only the matching buckets.

        Pass ``buckets`` if known to avoid scanning the keys. Linked external data is unbucketed and scanned in full.
        """
        if buckets is None and self.parts_of(table):
            buckets = wanted.rows.agg(collect_set(table.bucket())).first()[0]
        if not buckets:
            return schemas.empty_dataframe(self.spark, table.schema)
        predicate = (
            f"bucket is null or bucket in ({', '.join(map(str, sorted(buckets)))})"
        )
        return self._read(
            table,
            self.parts_of(table),
            lambda rows: wanted.select_from(rows.where(predicate), key),
        )

    def added(self, table: Table) -> DataFrame:
        """Read back the rows written since the last commit."""
        return self._read(table, self._uncommitted(table))

    def added_count(self, table: Table) -> int:
        return sum(part.rows or 0 for part in self._uncommitted(table))

    def append(self, table: Table, rows: DataFrame) -> Snapshot:
        """Append rows to a table. In a keyed table, they are merged with existing rows that have the same key."""
        return self._with_written(table, self._write(table, rows))

    def append_all(self, rows_by_table: Mapping[Table, DataFrame]) -> Snapshot:
        """Append to several tables concurrently, so small writes do not block each other."""
        with ThreadPoolExecutor() as pool:
            futures = {
                table: pool.submit(
                    inheritable_thread_target(self.spark)(self._write), table, rows
                )
                for table, rows in rows_by_table.items()
            }
        snapshot = self
        for table, future in futures.items():
            snapshot = snapshot._with_written(table, future.result())
        return snapshot

    def rewrite(self, table: Table, rows: DataFrame) -> Snapshot:
        """Replace the table's contents with ``rows``, which may be derived from the table itself."""
        return self.without(table).append(table, rows)

    def without(self, table: Table) -> Snapshot:
        return self._with_parts(table, [])

    def link(self, table: Table, path: str) -> Snapshot:
        """Register existing Parquet data in an unpartitioned table without copying it."""
        part = Part(Location(self.spark, path).absolute(), None, self.number + 1)
        return self._with_parts(table, [part, *self.parts_of(table)])

    def emptied(self) -> Snapshot:
        return replace(self, parts={})

    def with_properties(self, **properties: Any) -> Snapshot:
        return replace(self, properties={**self.properties, **properties})

    def split_recent(self, table: Table) -> tuple[Snapshot, Snapshot]:
        """Split a table into leading base parts, each larger than all later parts combined, and recent parts."""
        parts = self.parts_of(table)
        remaining_rows = sum(part.rows or 0 for part in parts)
        split_index = 0
        for part in parts:
            remaining_rows -= part.rows or 0
            if part.rows is not None and part.rows <= remaining_rows:
                break
            split_index += 1
        return self._with_parts(table, parts[:split_index]), self._with_parts(
            table, parts[split_index:]
        )

    def fold(
        self,
        table: Table,
        transform: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> Snapshot:
        """Compact the recent parts once there are at least ``FOLD_AT``, applying ``transform`` to their rows.

        Base parts are not rewritten, so both the part count and write amplification grow logarithmically with
        table size.
        """
        base, recent = self.split_recent(table)
        if len(recent.parts_of(table)) < FOLD_AT:
            return self
        return base.append(table, transform(recent.read(table)))

    def unused_paths(self) -> list[str]:
        """List old commits and replaced or uncommitted parts. These are safe to delete while no job is running."""
        live_parts = {part.name for parts in self.parts.values() for part in parts}
        part_dirs = Location(self.spark, f"{self.root}/*/part=*").matches()
        old_commits = Location(self.spark, f"{self.root}/_commits/*/*.json").matches()[
            :-1
        ]
        return [
            *(
                part_dir
                for part_dir in part_dirs
                if part_dir.rpartition("=")[2] not in live_parts
            ),
            *old_commits,
        ]

    def _commit_file(self, number: int) -> Location:
        """Locate a commit's manifest. Commits are grouped in directories so finding the latest avoids a full listing."""
        return Location(
            self.spark,
            f"{self.root}/_commits/{number // COMMITS_PER_FOLDER:09d}/{number:012d}.json",
        )

    def _uncommitted(self, table: Table) -> list[Part]:
        return [part for part in self.parts_of(table) if part.commit > self.number]

    def _with_parts(self, table: Table, parts: Sequence[Part]) -> Snapshot:
        return replace(self, parts={**self.parts, table.name: parts})

    def _with_written(self, table: Table, part: Part) -> Snapshot:
        return (
            self._with_parts(table, [*self.parts_of(table), part])
            if part.rows
            else self
        )

    def _write(self, table: Table, rows: DataFrame) -> Part:
        name = f"{self.number + 1:06d}-{uuid.uuid4().hex[:12]}"
        observation = Observation()
        rows = schemas.conform_to_schema(rows, table.schema)
        rows = table.combine(rows) if table.combine else rows
        if table.bucket_by:
            rows = rows.withColumn("bucket", table.bucket()).sortWithinPartitions(
                "bucket"
            )
        writer = rows.observe(observation, count("*").alias("rows")).write
        writer.options(**table.write_options()).parquet(
            f"{self.root}/{table.name}/part={name}"
        )
        return Part(name, observation.get["rows"], self.number + 1)

    def _read(
        self,
        table: Table,
        parts: Sequence[Part],
        filter_rows: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        if not parts:
            return schemas.empty_dataframe(self.spark, table.schema)
        paths = [
            (
                part.name
                if part.rows is None
                else f"{self.root}/{table.name}/part={part.name}"
            )
            for part in parts
        ]
        reader = self.spark.read.schema(
            schemas.to_ddl({**table.schema, "bucket": "int"})
        )
        rows = filter_rows(reader.parquet(*paths, recursiveFileLookup=True)).select(
            *table.schema
        )
        return table.combine(rows) if table.combine and len(parts) > 1 else rows
