"""The document topic, backed by Kafka or by a Parquet directory when no broker is available.

Both backends return records with the ``schemas.MESSAGE`` schema, so jobs can use them interchangeably.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    current_timestamp,
    expr,
    flatten,
    from_json,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from lotline import schemas
from lotline.operators.lookup import LookupTable
from lotline.operators.topic_audit import with_sequence
from lotline.sources.filesystem import Location
from lotline.sources.scratch import materialize, scratch_scope
from lotline.sources.tables import SMALL_ROW_GROUPS, stream_parquet

# "earliest", "latest", or the first offset to read in each partition. Partitions without an offset are not read.
StartingOffsets = str | Mapping[int, int]
# The last consumed offset per partition. Partition IDs are strings, as in JSON keys.
Bookmark = Mapping[str, int]

_LAST_OFFSET = 2**63 - 1

# Producer settings: compressed batches that every replica must acknowledge.
PRODUCER_SETTINGS = {
    "kafka.compression.type": "gzip",
    "kafka.acks": "all",
    "kafka.retries": "5",
    "kafka.batch.size": "16384",
    "kafka.linger.ms": "10",
    "kafka.max.in.flight.requests.per.connection": "5",
}


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector, to which ``options`` are passed.

    The connector limits the total batch size and divides that limit in proportion to partition lag. ``busiest_share``
    is the largest fraction of total lag expected in one partition. Lowering it allows larger batches for the same
    per-partition cap.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    busiest_share: float = 1.0

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **PRODUCER_SETTINGS,
            **self.options,
        }

    def read_options(
        self, start: StartingOffsets = "earliest", partition_cap: int | None = None
    ) -> dict[str, str]:
        options = {"kafka.bootstrap.servers": self.servers, "failOnDataLoss": "false"}
        if isinstance(start, str):
            options |= {"subscribe": self.name, "startingOffsets": start}
        else:
            options["assign"] = json.dumps({self.name: sorted(start)})
            options["startingOffsets"] = json.dumps({self.name: dict(start)})
        if partition_cap:
            options["maxOffsetsPerTrigger"] = str(
                int(partition_cap / self.busiest_share)
            )
        return {**options, **self.options}

    def publish(self, messages: DataFrame) -> None:
        records = messages.select(
            col("msg_key").alias("key"), col("msg_value").alias("value")
        )
        records.write.format("kafka").options(**self.write_options()).save()

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.read.format("kafka").options(**self.read_options()).load()
        )

    def stream(
        self,
        spark: SparkSession,
        start: StartingOffsets = "earliest",
        partition_cap: int | None = None,
    ) -> DataFrame:
        options = self.read_options(start, partition_cap)
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def portions(
        self,
        trigger_df: DataFrame,
        bookmark: Bookmark | None,
        partition_cap: int | None = None,
    ) -> Iterator[tuple[DataFrame, Bookmark | None]]:
        """Yield the trigger's records as a single batch, since the connector has already applied the rate limit."""
        yield trigger_df, None


def from_kafka_records(records: DataFrame) -> DataFrame:
    return records.select(
        *(col(name.removeprefix("msg_")).alias(name) for name in schemas.MESSAGE)
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. Offsets in each partition must increase from one write to the next."""

    path: str
    partitions: int = 12

    @scratch_scope()
    def publish(self, messages: DataFrame) -> None:
        """Publish messages with Kafka-style metadata: a timestamp, a partition by key hash and contiguous offsets."""
        end_offsets = (
            self.read(messages.sparkSession)
            .groupBy("msg_partition")
            .agg(F.max("msg_offset") + 1)
            .collect()
        )
        partition = pmod(F.hash("msg_key"), lit(self.partitions))
        numbered = _with_partition_row_number(
            messages.withColumn("msg_partition", partition)
        )
        offset = zeroifnull(offset_in_partition(dict(end_offsets))) + col("number")
        self.append(
            numbered.withColumns(
                {"msg_timestamp": current_timestamp(), "msg_offset": offset}
            )
        )

    def append(self, records: DataFrame) -> None:
        """Append records that already have a timestamp, partition and offset."""
        writer = schemas.conform_to_schema(records, schemas.MESSAGE).write.options(
            **SMALL_ROW_GROUPS
        )
        writer.parquet(f"{self.path}/{uuid.uuid4().hex}")

    def read(self, spark: SparkSession) -> DataFrame:
        if not Location(spark, self.path).exists():
            return schemas.empty_dataframe(spark, schemas.MESSAGE)
        return spark.read.schema(schemas.to_ddl(schemas.MESSAGE)).parquet(
            self.path, recursiveFileLookup=True
        )

    def stream(
        self,
        spark: SparkSession,
        start: StartingOffsets = "earliest",
        partition_cap: int | None = None,
    ) -> DataFrame:
        """Stream the records. With a cap, stream only partition, offset and file ID; :meth:`portions` reads the rest."""
        if isinstance(start, str) and start != "earliest":
            raise ValueError("A folder topic starts at 'earliest' or at given offsets.")
        if not (folder := Location(spark, self.path)).exists():
            folder.make_folder()
        records = stream_parquet(spark, self.path, schemas.MESSAGE)
        if start != "earliest":
            records = records.where(
                _in_offset_ranges(
                    (partition, first, _LAST_OFFSET)
                    for partition, first in start.items()
                )
            )
        return (
            records.select("msg_partition", "msg_offset", _file_id().alias("file_id"))
            if partition_cap
            else records
        )

    def portions(
        self,
        trigger_df: DataFrame,
        bookmark: Bookmark | None,
        partition_cap: int | None = None,
    ) -> Iterator[tuple[DataFrame, Bookmark | None]]:
        """Split a trigger's records after ``bookmark`` into batches of at most ``partition_cap`` per partition.

        Offset ranges are planned from record metadata alone, and each batch reads its ranges from the source files.
        The plan also lists each batch's files. Parquet statistics cover all topic partitions in a file, whose offsets
        can differ widely, so filtering on ranges alone could scan the whole topic for every batch.
        """
        if bookmark:
            trigger_df = trigger_df.where(
                coalesce(col("msg_offset") > offset_in_partition(bookmark), lit(True))
            )
        if not partition_cap:
            yield trigger_df, None
            return
        records = self.read(trigger_df.sparkSession)
        plans = _plan_offset_ranges(trigger_df, partition_cap).toLocalIterator()
        for (ranges, file_ids), next_plan in pairwise(chain(plans, [None])):
            bookmark = {
                **(bookmark or {}),
                **{str(partition): last for partition, _, last in ranges},
            }
            yield records.where(_in_files(file_ids) & _in_offset_ranges(ranges)), (
                bookmark if next_plan else None
            )


Topic = KafkaTopic | FolderTopic


def _with_partition_row_number(messages: DataFrame) -> DataFrame:
    """Add a zero-based ``number`` within each topic partition.

    Each task numbers its own rows and only the counts are exchanged, which avoids shuffling payloads.
    """
    id_columns = {"task": spark_partition_id(), "number": monotonically_increasing_id()}
    numbered = materialize(
        messages.sortWithinPartitions("msg_partition").withColumns(id_columns)
    )
    keys = ["msg_partition", "task"]
    prior_tasks = (
        Window.partitionBy("msg_partition")
        .orderBy("task")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    task_stats = numbered.groupBy(keys).agg(
        count("*").alias("size"), F.min("number").alias("first")
    )
    shifts = LookupTable.of(
        task_stats.select(
            *keys,
            (zeroifnull(F.sum("size").over(prior_tasks)) - col("first")).alias("shift"),
        )
    )
    return shifts.attach_to(numbered, keys).withColumn(
        "number", col("number") + col("shift")
    )


def _plan_offset_ranges(offsets: DataFrame, partition_cap: int) -> DataFrame:
    """Return one row per batch, in order, with each partition's inclusive offset range and the batch's file IDs."""
    ranges = collect_list(struct("msg_partition", "first", "last"))
    return (
        with_sequence(offsets)
        .groupBy(
            expr(f"sequence div {partition_cap}").alias("batch"),
            "msg_partition",
            "file_id",
        )
        .agg(F.min("msg_offset").alias("first"), F.max("msg_offset").alias("last"))
        # Both aggregations below and the final sort reuse this shuffle.
        .repartitionByRange("batch")
        .groupBy("batch", "msg_partition")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            collect_list("file_id").alias("file_ids"),
        )
        .groupBy("batch")
        .agg(
            ranges.alias("ranges"),
            array_distinct(flatten(collect_list("file_ids"))).alias("file_ids"),
        )
        .orderBy("batch")
        .select("ranges", "file_ids")
    )


def _file_id() -> Column:
    """Return a hash ID for a record's file, more compact than its path. Collisions only cause extra file reads."""
    return xxhash64("_metadata.file_name", "_metadata.file_size")


def _in_files(file_ids: list[int]) -> Column:
    """Build a file ID predicate that lets Spark prune all other files."""
    return _file_id().isin(file_ids)


def _in_offset_ranges(ranges: Iterable[tuple[int, int, int]]) -> Column:
    """Build a predicate on per-partition offset ranges that can be pushed down to Parquet."""
    terms = [
        f"msg_partition = {partition} and msg_offset between {first} and {last}"
        for partition, first, last in ranges
    ]
    return expr(" or ".join(terms) or "false")


def offset_in_partition(offsets: Mapping[int, int] | Bookmark) -> Column:
    """Look up the offset for a record's partition, returning null if there is none."""
    offset_map = from_json(lit(json.dumps(dict(offsets))), "map<string, bigint>").cast(
        "map<int, bigint>"
    )
    return offset_map[col("msg_partition")]


def offsets_for_timestamp(messages: DataFrame, timestamp: datetime) -> dict[int, int]:
    """Return each partition's lowest offset at or after ``timestamp``. Collects at most one row per partition."""
    offsets = (
        messages.where(col("msg_timestamp") >= lit(timestamp))
        .groupBy("msg_partition")
        .agg(F.min("msg_offset"))
    )
    return dict(offsets.collect())
