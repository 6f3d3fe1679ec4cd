import numpy as np
import pytest

from lotline.llm.sharding import (
    ShardingConfig,
    SlotMap,
    assign_shards,
    rebalance_slots,
    write_shards,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, edge_case_documents
from tests.support import group_by_key, records, collect_sorted_tuples


def imbalance(slot_map, slot_bytes):
    shard_bytes = np.bincount(slot_map.owners, slot_bytes, slot_map.shards)
    return np.ptp(shard_bytes) / shard_bytes.mean()


def moved_bytes_fraction(before, after, slot_bytes):
    return slot_bytes[np.array(before.owners) != after.owners].sum() / slot_bytes.sum()


def test_rebalancing_keeps_data_movement_near_minimum():
    slot_bytes = np.random.default_rng(1).integers(500, 1500, 4096)
    initial_map = rebalance_slots(None, slot_bytes, ShardingConfig())
    assert (
        imbalance(initial_map, slot_bytes) <= 0.01
        and rebalance_slots(initial_map, slot_bytes, ShardingConfig()) is initial_map
    )
    for n_shards, min_fraction in ((17, 1 / 17), (15, 1 / 16)):
        resized_map = rebalance_slots(initial_map, slot_bytes, ShardingConfig(n_shards))
        assert resized_map.version == 2 and imbalance(resized_map, slot_bytes) <= 0.01
        assert (
            moved_bytes_fraction(initial_map, resized_map, slot_bytes)
            < 1.05 * min_fraction
        )
    skewed_bytes = np.where(
        np.array(initial_map.owners) == 3, 2 * slot_bytes, slot_bytes
    )
    rebalanced_map = rebalance_slots(initial_map, skewed_bytes, ShardingConfig())
    assert (
        imbalance(rebalanced_map, skewed_bytes) <= 0.01
        and moved_bytes_fraction(initial_map, rebalanced_map, skewed_bytes) < 0.06
    )
    with pytest.raises(ValueError):
        rebalance_slots(initial_map, slot_bytes[:64], ShardingConfig(virtual_slots=64))


def test_balances_shard_bytes_despite_duplicates_and_retains_map_versions(
    spark, tmp_path
):
    docs_df = documents(
        spark, ["the same é" * 9 if i % 3 else "x" * (i % 400) for i in range(3000)]
    )
    map_dir = str(tmp_path / "maps")
    shards = group_by_key(records(assign_shards(docs_df, map_dir)), "shard")
    shard_bytes = [
        sum(len(row["text"].encode()) + 1 for row in rows) for rows in shards.values()
    ]
    assert sorted(shards) == list(range(16)) and max(shard_bytes) < 1.011 * min(
        shard_bytes
    )
    assert all(
        sorted(row["position"] for row in rows) == list(range(len(rows)))
        for rows in shards.values()
    )

    write_shards(docs_df.repartition(5), str(tmp_path / "shards"), map_dir)
    written = collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "shards")),
        "doc_id",
        "shard",
        "position",
        "map_version",
    )
    assert written == sorted(
        (r["doc_id"], r["shard"], r["position"], 1)
        for rows in shards.values()
        for r in rows
    )

    assign_shards(docs_df, map_dir, ShardingConfig(17))
    assert (
        SlotMap.load(spark, map_dir).version,
        SlotMap.load(spark, map_dir, 1).shards,
    ) == (2, 16)


def test_edge_case_rows(spark, tmp_path):
    rows = records(assign_shards(edge_case_documents(spark), str(tmp_path)))
    assert sorted(row["size"] for row in rows) == sorted(
        len((row[1] or "").encode()) + 1 for row in EDGE_CASE_ROWS
    )
    assert len({(row["shard"], row["position"]) for row in rows}) == len(EDGE_CASE_ROWS)
    assert {(row["record"], row["a.b"], "Shard" in row) for row in rows} == {
        ("mine", "mine", False)
    }
    assert (
        records(
            assign_shards(edge_case_documents(spark).limit(0), str(tmp_path / "other"))
        )
        == []
    )
