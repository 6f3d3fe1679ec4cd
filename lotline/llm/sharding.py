"""Hash sharding with a fixed number of virtual slots.

Each record's ID hashes to a stable virtual slot. A small versioned map assigns slots to shards, balancing the shards
by byte size. Rebalancing updates the map and moves only a few slots instead of rehashing every record.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    get,
    lit,
    octet_length,
    pmod,
    row_number,
    struct,
    xxhash64,
    zeroifnull,
)

from lotline.llm.frames import flatten_record
from lotline.sources.filesystem import Location

MAX_VIRTUAL_SLOTS = 1 << 20


@dataclass(frozen=True)
class ShardingConfig:
    """Sharding settings. Shards are rebalanced when their max-min size gap exceeds ``tolerance`` times the mean."""

    shards: int = 16
    virtual_slots: int = 4096
    tolerance: float = 0.01

    def __post_init__(self) -> None:
        if not 0 < self.shards <= self.virtual_slots <= MAX_VIRTUAL_SLOTS:
            raise ValueError(
                f"Give at least one shard, a slot for each, and at most {MAX_VIRTUAL_SLOTS} slots."
            )


@dataclass(frozen=True)
class SlotMap:
    """Maps virtual slots to shards. All versions are retained in the map's folder, so older shards remain readable."""

    version: int
    shards: int
    owners: list[int]

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, version: int | None = None
    ) -> SlotMap | None:
        """Load the given version (the latest by default), or return None if it does not exist."""
        pattern = "*" if version is None else f"{version:08d}"
        path = Location(spark, f"{folder}/{pattern}.json").last_match()
        return cls(**json.loads(Location(spark, path).read_bytes())) if path else None

    def save(self, spark: SparkSession, folder: str) -> None:
        Location(spark, f"{folder}/{self.version:08d}.json").create_atomically(
            json.dumps(asdict(self)).encode()
        )


def rebalance_slots(
    previous_map: SlotMap | None, slot_bytes: np.ndarray, config: ShardingConfig
) -> SlotMap:
    """Rebalance slots by size and return the next map version, or ``previous_map`` itself if nothing changed.

    Unassigned slots go to the least loaded shard, largest slot first. Slots then move from the largest shard to the
    smallest until the skew is within tolerance or no move reduces it.
    """
    if previous_map and len(previous_map.owners) != config.virtual_slots:
        raise ValueError(
            f"The saved map has {len(previous_map.owners)} virtual slots, and their number cannot change."
        )
    slot_to_shard = (
        np.array(previous_map.owners)
        if previous_map
        else np.full(config.virtual_slots, config.shards)
    )
    is_assigned = slot_to_shard < config.shards
    shard_bytes = np.zeros(config.shards, np.int64)
    np.add.at(shard_bytes, slot_to_shard[is_assigned], slot_bytes[is_assigned])
    for slot in sorted(
        np.flatnonzero(~is_assigned), key=lambda slot: -slot_bytes[slot]
    ):
        slot_to_shard[slot] = (
            shard_bytes.argmin() if slot_bytes[slot] else slot % config.shards
        )
        shard_bytes[slot_to_shard[slot]] += slot_bytes[slot]
    while (skew := np.ptp(shard_bytes)) > config.tolerance * shard_bytes.mean():
        largest_shard = shard_bytes.argmax()
        smallest_shard = shard_bytes.argmin()
        movable_slots = np.flatnonzero(
            (slot_to_shard == largest_shard) & (slot_bytes > 0) & (slot_bytes < skew)
        )
        if not len(movable_slots):
            break
        slot = movable_slots[np.abs(2 * slot_bytes[movable_slots] - skew).argmin()]
        slot_to_shard[slot] = smallest_shard
        shard_bytes[[largest_shard, smallest_shard]] += (
            -slot_bytes[slot],
            slot_bytes[slot],
        )
    if previous_map and (previous_map.shards, previous_map.owners) == (
        config.shards,
        slot_to_shard.tolist(),
    ):
        return previous_map
    return SlotMap(
        previous_map.version + 1 if previous_map else 1,
        config.shards,
        slot_to_shard.tolist(),
    )


def assign_shards(
    docs_df: DataFrame,
    map_folder: str,
    config: ShardingConfig = ShardingConfig(),
    carry: Sequence[Column | str] = ("*",),
) -> DataFrame:
    """Update the slot map in ``map_folder`` for the input rows and assign each row to a shard.

    Adds ``size`` (UTF-8 bytes of the text, plus one), ``virtual_slot``, ``shard``, ``position`` (contiguous from 0 within
    the shard, ordered by slot) and ``map_version`` to the columns in ``carry``, replacing any of the same name.
    Duplicate texts are distributed like any other rows. Rows with a null ID are hashed by text, and rows are not
    deduplicated. Only the row count and byte total of each virtual slot are collected to the driver.
    """
    spark = docs_df.sparkSession
    shard_key = coalesce(col("doc_id").cast("long"), xxhash64("text"))
    slotted_df = docs_df.select(
        struct(*carry).alias("record"),
        struct(shard_key, xxhash64("text")).alias("order"),
        (zeroifnull(octet_length("text")).cast("long") + 1).alias("size"),
        pmod(xxhash64(shard_key), lit(config.virtual_slots))
        .cast("int")
        .alias("virtual_slot"),
    )
    slot_counts, slot_bytes = np.zeros((2, config.virtual_slots), np.int64)
    for slot, count, size in (
        slotted_df.groupBy("virtual_slot").agg(F.count("*"), F.sum("size")).collect()
    ):
        slot_counts[slot], slot_bytes[slot] = count, size
    previous_map = SlotMap.load(spark, map_folder)
    if (
        current_map := rebalance_slots(previous_map, slot_bytes, config)
    ) is not previous_map:
        current_map.save(spark, map_folder)

    shard_counts = [0] * current_map.shards
    slot_offsets = []
    for shard, count in zip(current_map.owners, slot_counts.tolist()):
        slot_offsets.append(shard_counts[shard])
        shard_counts[shard] += count
    position_in_slot = (
        row_number().over(Window.partitionBy("virtual_slot").orderBy("order")) - 1
    )
    output_columns = {
        "size": col("size"),
        "virtual_slot": col("virtual_slot"),
        "shard": _lookup_by_slot(current_map.owners).cast("int"),
        "position": _lookup_by_slot(slot_offsets) + position_in_slot,
        "map_version": lit(current_map.version),
    }
    return flatten_record(slotted_df, output_columns)


def write_shards(
    docs_df: DataFrame,
    folder: str,
    map_folder: str,
    config: ShardingConfig = ShardingConfig(),
) -> None:
    """Write the rows to a new folder as Parquet, partitioned by ``shard``. Each shard is written by multiple tasks."""
    sharded_df = assign_shards(docs_df, map_folder, config)
    sharded_df.sortWithinPartitions("shard", "position").write.partitionBy(
        "shard"
    ).parquet(folder)


def _lookup_by_slot(values: list[int]) -> Column:
    """Index ``values`` by each row's virtual slot. The list is embedded in the query plan as a single literal."""
    return get(from_json(lit(json.dumps(values)), "array<long>"), "virtual_slot")
