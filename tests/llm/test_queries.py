"""Tests for the named corpus queries, run against the sample tables."""

import zlib
from itertools import accumulate

import duckdb
import numpy as np
import pytest

from lotline.llm import queries, queries_sql
from lotline.sources.tables import table_path
from tests.llm.test_chat import collect_digests, expected_digests
from tests.llm.test_near_duplicates import brute_force_groups
from tests.llm.test_passages import find_exact_duplicate_words
from tests.llm.test_token_files import reference_token_ids
from tests.support import (
    assert_same_rows,
    group_by_key,
    input_records,
    records,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def tables(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(tables):
    return dict(
        sorted(
            (row["doc_id"], row["text"] or "")
            for row in input_records(tables, "documents")
        )
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(queries.scan_licenses, queries_sql.LICENSE_PHRASES, id="licenses"),
        pytest.param(
            queries.clean_documents, queries_sql.QUALITY_MEASURES, id="quality"
        ),
        pytest.param(
            queries.find_contamination, queries_sql.CONTAMINATION, id="contamination"
        ),
    ],
)
def test_query_matches_reference_sql(spark, tables, query, statement):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(table_path(tables, name)).create_view(name)
        expected = conn.sql(statement).to_arrow_table()
    assert_same_rows(
        records(query(spark, tables).select(expected.column_names)),
        expected.to_pylist(),
    )


def test_near_duplicates_match_brute_force(spark, tables, texts):
    assert collect_sorted_tuples(
        queries.group_near_duplicates(spark, tables)
    ) == brute_force_groups(texts, 4)


def test_removes_all_exact_duplicate_passages(spark, tables, texts):
    rows = records(queries.dedup_passages(spark, tables))
    duplicates = find_exact_duplicate_words(texts)
    assert len(rows) == len(texts) and duplicates
    assert all(row["n_removed_words"] >= len(duplicates[row["doc_id"]]) for row in rows)
    assert all(
        len(row["text"].encode().split()) == row["n_words"] - row["n_removed_words"]
        for row in rows
    )


def test_conversations_round_trip(spark, tables):
    expected = expected_digests(input_records(tables, "conversations"))
    assert collect_digests(queries.format_conversations(spark, tables)) == expected


def test_token_files_match_reference_tokenizer(spark, tables, texts):
    tokens = reference_token_ids(queries.load_vocabulary(), texts.values())
    checksums = [zlib.crc32(np.array(ids, "<u4").tobytes()) for ids in tokens]
    expected = zip(
        texts, accumulate(map(len, tokens), initial=0), map(len, tokens), checksums
    )
    assert collect_sorted_tuples(queries.tokenize_documents(spark, tables)) == list(
        expected
    )


def test_every_document_is_in_one_shard(spark, tables, texts):
    sharded_df = queries.shard_documents(spark, tables)
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert collect_sorted_tuples(sharded_df, "doc_id", "size", "text_crc32") == expected
    shards = group_by_key(records(sharded_df), "shard").values()
    assert len(shards) == 16 and all(
        sorted(row["slot"] for row in rows) == list(range(len(rows))) for rows in shards
    )


def test_mixing_schedules_every_block_within_its_window(spark, tables, texts):
    rows = records(queries.mix_sources(spark, tables))
    assert sorted(row["doc_id"] for row in rows) == list(texts)
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in rows)
    assert all(abs(row["block"] - row["weight"] * row["slot"]) < 1 for row in rows)


def test_quality_filter_matches_labels(spark, data_root):
    tables = str(data_root / "sf0.01")
    labels = {
        row["doc_id"]: row["quality"] == 1 for row in input_records(tables, "labels")
    }
    predictions = collect_sorted_tuples(
        queries.clean_documents(spark, tables).where("not base_failed"),
        "doc_id",
        "kept",
    )
    assert (
        np.mean(
            [
                is_kept == labels[doc_id]
                for doc_id, is_kept in predictions
                if doc_id in labels
            ]
        )
        > 0.99
    )


def test_toxicity_model_is_accurate_on_held_out_documents(spark, data_root):
    tables = str(data_root / "sf0.1")
    labels = {row["doc_id"]: row["toxic"] for row in input_records(tables, "labels")}
    rows = records(queries.score_toxicity(spark, tables))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in rows
    )
    positive_rates = [
        np.mean(
            [
                row["predicted"]
                for row in rows
                if row["held_out"] and labels.get(row["doc_id"]) == label
            ]
        )
        for label in (0, 1)
    ]
    assert positive_rates[0] < 0.02 and positive_rates[1] > 0.8
