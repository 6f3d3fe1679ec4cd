from collections import Counter

import pytest

from lotline.llm.mixing import MixtureConfig, mix, schedule
from tests.llm.corpora import EDGE_CASE_ROWS, documents, edge_case_documents
from tests.support import group_by_key, physical_plan, records, collect_sorted_tuples


def one_block_documents(spark, source_counts, num_partitions=3):
    sources = [source for source, count in source_counts.items() for _ in range(count)]
    return documents(
        spark,
        [(doc_id, "x" * 9, source) for doc_id, source in enumerate(sources)],
        num_partitions,
    )


def test_every_mix_prefix_is_within_one_block_of_target_weights(spark):
    # Sorting by deadline alone would schedule the high-weight source several blocks ahead of the many low-weight ones.
    weights = {"heavy": 0.6, **{f"light{i}": 0.04 for i in range(10)}}
    docs = one_block_documents(
        spark, {"heavy": 400, **dict.fromkeys(list(weights)[1:], 12), "unwanted": 5}
    )
    rows = records(schedule(docs, MixtureConfig(weights, block_chars=10, period=100)))
    mixed_rows = sorted(
        (row for row in rows if row["in_mix"]), key=lambda row: row["slot"]
    )
    assert len(rows) == 525 and 300 <= len(mixed_rows) < 325
    block_counts = Counter()
    for slot, row in enumerate(mixed_rows):
        assert (row["slot"], row["block"], row["weight"]) == (
            slot,
            block_counts[row["source"]],
            weights[row["source"]],
        )
        assert row["release"] <= slot < row["deadline"]
        assert all(
            later_row["deadline"] >= row["deadline"]
            for later_row in mixed_rows[slot:]
            if later_row["release"] <= slot
        )
        block_counts[row["source"]] += 1
        assert all(
            abs(block_counts[source] - weight * (slot + 1)) < 1
            for source, weight in weights.items()
        )
    assert {row["slot"] for row in rows if row["source"] == "unwanted"} == {None}


def test_dominant_source_is_downsampled_and_tiny_sources_do_not_truncate_mix(spark):
    source_counts = {"hot": 1200, "a": 300, "b": 300, "c": 300, "tiny": 1, "tinier": 1}
    config = MixtureConfig(block_chars=10, period=200)
    mixed_counts = Counter(
        row["source"]
        for row in records(mix(one_block_documents(spark, source_counts), config))
    )
    assert (
        mixed_counts["tiny"] == mixed_counts["tinier"] == 1
        and min(mixed_counts["a"], mixed_counts["b"], mixed_counts["c"]) >= 299
    )
    assert 550 < mixed_counts["hot"] < 750


def test_mix_order_matches_schedule_regardless_of_partitioning(spark):
    source_counts = {"a": 40, "b": 25}
    config = MixtureConfig(block_chars=25, period=20)
    schedule_df = schedule(one_block_documents(spark, source_counts, 1), config).where(
        "in_mix"
    )
    mixed_df = mix(one_block_documents(spark, source_counts, 5), config)
    assert [row["doc_id"] for row in records(mixed_df)] == [
        row[2] for row in collect_sorted_tuples(schedule_df, "slot", "offset", "doc_id")
    ]
    assert not any(
        name in physical_plan(mixed_df)
        for name in ("Python", "Pandas", "InArrow", "NestedLoop")
    )


def test_schedules_all_edge_case_rows_contiguously_per_source(spark):
    docs = edge_case_documents(spark)
    config = MixtureConfig({"web": 2, "books": 1, "": 1}, period=8)
    rows = [
        {**row, "source": row["source"] or ""}
        for row in records(schedule(docs, config))
    ]
    assert len(rows) == len(EDGE_CASE_ROWS)
    for source_rows in group_by_key(rows, "source").values():
        spans = sorted(
            (row["block"] * 4096 + row["offset"], row["size"]) for row in source_rows
        )
        assert [start for start, _ in spans] == [
            0,
            *(start + size for start, size in spans[:-1]),
        ]
    assert list(records(mix(docs, config))[0]) == docs.columns
    assert records(mix(docs.limit(0))) == []


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        MixtureConfig({"web": -1})
