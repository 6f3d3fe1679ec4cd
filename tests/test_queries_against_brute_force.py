"""Check named queries with no SQL equivalent against Python reference results, error bounds or held-out listings."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest

from lotline.functions.prompts import ADVISER_PROMPT, CONTEXT_BLOCK, NO_MATCHING_DATA
from lotline.plans import indexing, ingest, market, retrieval, topic
from lotline.plans.common_sql import DOCUMENTS
from lotline.plans.crawl_sql import PAYLOAD_STORE
from lotline.plans.retrieval_sql import FILTERED_NEAREST_CHUNKS
from lotline.plans.topic_sql import AD_MESSAGES
from tests import brute_force
from tests.support import (
    assert_same_rows,
    group_by_key,
    input_records,
    read_store_as_parquet,
    records,
    run_sql,
    collect_sorted_tuples,
)

pytestmark = pytest.mark.usefixtures("check_plan")


def latest_content_by_path(documents, *order_by):
    sorted_rows = sorted(
        documents, key=lambda row: [row[column] for column in order_by]
    )
    return {
        row["file_path"]: row["content"]
        for row in sorted_rows
        if row["file_path"] is not None
    }


def format_price(price):
    return None if price is None else f"{Decimal(repr(price)):.1f}"


def assign_split(path):
    return "test" if hashlib.md5(path.encode()).hexdigest()[0] in "012" else "train"


@pytest.fixture
def corpus(data_dir):
    return brute_force.build_corpus(input_records(data_dir, "text_files"))


@pytest.fixture
def documents(data_dir):
    return run_sql(data_dir, f"SELECT * FROM {DOCUMENTS}")


@pytest.fixture
def usable_chunks(data_dir):
    return [
        row
        for row in input_records(data_dir, "indexed_chunks")
        if brute_force.is_usable(row["embedding"])
    ]


def test_chunk_documents(spark, data_dir, corpus):
    expected = [
        {"doc_path": path, "chunk_id": chunk_id, "chunk_text": chunk}
        for path, text in corpus.items()
        for chunk_id, chunk in enumerate(brute_force.chunk_text(text))
    ]
    assert_same_rows(records(indexing.chunk_documents(spark, data_dir)), expected)


def test_index_summary(spark, data_dir, corpus):
    chunks = [brute_force.chunk_text(text) for text in corpus.values()]
    expected = {
        "doc_count": len(chunks),
        "empty_doc_count": chunks.count([]),
        "chunk_count": sum(map(len, chunks)),
        "total_size": sum(len("".join(doc_chunks)) for doc_chunks in chunks),
    }
    assert_same_rows(records(indexing.index_summary(spark, data_dir)), [expected])


def test_build_index(spark, data_dir, corpus):
    assert_same_rows(
        records(indexing.build_index(spark, data_dir)),
        brute_force.build_index_rows(corpus, with_source=True),
    )


def test_index_stored_documents(spark, data_dir):
    texts = latest_content_by_path(
        input_records(data_dir, "stored_documents"),
        "kafka_timestamp",
        "processed_at",
        "content",
    )
    assert_same_rows(
        records(indexing.index_stored_documents(spark, data_dir)),
        brute_force.build_index_rows(texts),
    )


def test_crawl_to_index(spark, data_dir):
    published = run_sql(
        data_dir, AD_MESSAGES.replace("FROM raw_ads", f"FROM ({PAYLOAD_STORE})")
    )
    assert_same_rows(
        records(indexing.crawl_to_index(spark, data_dir)),
        brute_force.build_index_rows(latest_content_by_path(published)),
    )


def test_purge_deleted_files(spark, data_dir):
    stored = input_records(data_dir, "stored_documents")
    texts = latest_content_by_path(stored, "kafka_timestamp", "processed_at", "content")
    source_paths = {row["file_path"] for row in input_records(data_dir, "text_files")}
    expected = []
    for path, row_count in Counter(row["file_path"] or "" for row in stored).items():
        chunk_count = len(brute_force.chunk_text(texts.get(path, "")))
        is_retained = path in source_paths or not path or not source_paths
        expected.append(
            (
                path,
                row_count,
                row_count * is_retained,
                chunk_count,
                chunk_count * is_retained,
            )
        )
    assert collect_sorted_tuples(
        indexing.purge_deleted_files(spark, data_dir)
    ) == sorted(expected)


def test_report_skipped_files(spark, data_dir):
    expected = []
    for path, content in (
        row.values() for row in input_records(data_dir, "text_files")
    ):
        if content is None and "." in path.rpartition("/")[2]:
            expected.append(("index", path, "unreadable"))
        if path.endswith(".txt") and (
            content is None or content.decode(errors="ignore").encode() != content
        ):
            expected.append(
                ("publish", path, "unreadable" if content is None else "invalid_utf8")
            )
    result = collect_sorted_tuples(indexing.report_skipped_files(spark, data_dir))
    assert [row[:3] for row in result] == sorted(expected) and all(
        row[3] for row in result
    )


def test_stream_update_index(spark, data_dir, documents):
    texts = latest_content_by_path(
        documents, "msg_timestamp", "msg_partition", "msg_offset"
    )
    assert_same_rows(
        records(indexing.stream_update_index(spark, data_dir)),
        brute_force.build_index_rows(texts),
    )


def test_replace_vector_index(spark, data_dir, corpus):
    old_chunks = input_records(data_dir, "indexed_chunks")
    new_chunks = brute_force.build_index_rows(corpus)
    expected = [
        {
            "stage": stage,
            "doc_path": path,
            "chunk_count": len(rows),
            "total_size": sum(len(row["chunk_text"]) for row in rows),
        }
        for stage, chunks in {
            "empty": old_chunks,
            "stopped": old_chunks,
            "rebuilt": new_chunks,
        }.items()
        for path, rows in group_by_key(chunks, "doc_path").items()
    ]
    assert_same_rows(records(indexing.replace_vector_index(spark, data_dir)), expected)


def test_limit_ingest_rate(spark, data_dir, documents):
    """Check ingestion with a per-partition batch limit of about a third of the largest partition's backlog."""
    batch_limit = (
        1
        + max(Counter(row["msg_partition"] for row in documents).values(), default=0)
        // 3
    )
    result = records(
        ingest.limit_ingest_rate(spark, data_dir, rate=1, interval_seconds=batch_limit)
    )
    assert all(
        row.pop("largest_batch") == min(batch_limit, row["message_count"])
        for row in result
    )
    doc_counts = Counter(row["msg_partition"] for row in documents)
    expected = [
        {
            "msg_partition": partition,
            "message_count": len(rows),
            "doc_count": doc_counts[partition],
            "last_offset": max(row["msg_offset"] for row in rows),
        }
        for partition, rows in group_by_key(
            input_records(data_dir, "topic_messages"), "msg_partition"
        ).items()
    ]
    assert_same_rows(result, expected)


def test_compact_document_store(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(ingest, "scratch_folder", lambda spark, label: str(tmp_path))
    result = records(ingest.compact_document_store(spark, data_dir))
    assert len(list(tmp_path.rglob("*.parquet"))) == sum(
        row["files_after"] for row in result
    )
    assert read_store_as_parquet(spark, str(tmp_path)).count() == len(
        input_records(data_dir, "stored_documents")
    )
    files_before = [row.pop("files_before") for row in result]
    assert not result or (min(files_before) >= 1 and max(files_before) > 1)
    expected = [
        {
            "domain": domain,
            "doc_count": len(rows),
            "total_size": sum(len(row["content"]) for row in rows),
            "last_processed_at": max(row["processed_at"] for row in rows),
            "files_after": 1,
        }
        for domain, rows in group_by_key(
            input_records(data_dir, "stored_documents"), "domain"
        ).items()
    ]
    assert_same_rows(result, expected)


def test_approx_domain_profile(spark, data_dir, documents):
    docs_by_domain = group_by_key(documents, "domain")
    result = records(topic.approx_domain_profile(spark, data_dir))
    assert sorted(row["domain"] for row in result) == sorted(docs_by_domain)
    for row in result:
        sizes = np.array(
            [len(document["content"]) for document in docs_by_domain[row["domain"]]]
        )
        file_count = len(
            {document["file_path"] for document in docs_by_domain[row["domain"]]}
            - {None}
        )
        assert row["doc_count"] == len(sizes)
        assert abs(row["approx_files"] - file_count) <= max(2, 0.05 * file_count)
        for quantile in (0.5, 0.95, 0.99):
            size = row[f"p{quantile * 100:.0f}_size"]
            assert (
                size in sizes
                and (sizes < size).mean() <= quantile + 0.01
                and (sizes <= size).mean() >= quantile - 0.01
            )


@pytest.mark.parametrize("filtered", [False, True])
def test_approximate_search(spark, data_dir, usable_chunks, filtered):
    query = retrieval.approx_filtered_top_k if filtered else retrieval.approx_top_k
    result = records(query(spark, data_dir))
    hits_by_question = group_by_key(result, "question_id")
    questions = [
        row
        for row in input_records(data_dir, "questions")
        if brute_force.is_usable(row["embedding"])
    ]
    true_positives = 0
    for question, scores in zip(
        questions,
        brute_force.unit_vectors(questions) @ brute_force.unit_vectors(usable_chunks).T,
    ):
        exact_scores = {
            (chunk["doc_path"], chunk["chunk_id"]): score
            for chunk, score in zip(usable_chunks, scores)
            if not filtered or brute_force.passes(question, chunk)
        }
        hits = hits_by_question.pop(question["question_id"], [])
        true_positives += brute_force.count_top_k_hits(
            hits, exact_scores, lambda hit: (hit["doc_path"], hit["chunk_id"])
        )
    assert not hits_by_question
    assert true_positives >= 0.9 * len(result)


def test_approx_search_recall(spark, data_dir):
    exact_hits = group_by_key(run_sql(data_dir, FILTERED_NEAREST_CHUNKS), "question_id")
    approx_hits = group_by_key(
        records(retrieval.approx_filtered_top_k(spark, data_dir)), "question_id"
    )
    totals = defaultdict(lambda: np.zeros(3, int))
    for question in input_records(data_dir, "questions"):
        if scores := [hit["score"] for hit in exact_hits[question["question_id"]]]:
            true_positives = sum(
                hit["score"] >= min(scores)
                for hit in approx_hits[question["question_id"]]
            )
            totals[bool(question["q_location"]), bool(question["max_price"])] += [
                1,
                len(scores),
                true_positives,
            ]
    expected = [
        (*filter_flags, questions, hits, true_positives / hits)
        for filter_flags, (questions, hits, true_positives) in sorted(totals.items())
    ]
    assert (
        collect_sorted_tuples(retrieval.approx_search_recall(spark, data_dir))
        == expected
    )


def test_index_and_answer(spark, data_dir, corpus):
    chunks = brute_force.build_index_rows(corpus, with_source=True)
    vectors = np.array([chunk["embedding"] for chunk in chunks]).reshape(-1, 64)
    expected = []
    for question in input_records(data_dir, "questions"):
        query_vector, hits = (
            np.array(brute_force.token_counts(question["question"] or "")),
            [],
        )
        if query_vector.any():
            scores = np.floor(
                vectors
                @ query_vector
                / np.sqrt((vectors**2).sum(1) * (query_vector @ query_vector))
                * 1e6
                + 0.5
            )
            candidates = (
                pair
                for pair in zip(scores, chunks)
                if brute_force.passes(question, pair[1])
            )
            top_k = sorted(
                (-score, chunk["doc_path"], chunk["chunk_id"], chunk)
                for score, chunk in candidates
            )[:5]
            hits = [hit | {"price": format_price(hit["price"])} for *_, hit in top_k]
        context = "\n".join(
            CONTEXT_BLOCK.format(rank=rank, **hit) for rank, hit in enumerate(hits, 1)
        )
        prompt = ADVISER_PROMPT.format(
            question=question["question"] or "", context=context
        )
        answer = hashlib.md5(prompt.encode()).hexdigest() if hits else NO_MATCHING_DATA
        expected.append(
            (
                question["question_id"],
                len(hits),
                [hit["doc_path"] for hit in hits],
                answer,
            )
        )
    assert collect_sorted_tuples(retrieval.index_and_answer(spark, data_dir)) == sorted(
        expected
    )


def test_approx_similar_listings(spark, data_dir, usable_chunks):
    result = records(retrieval.approx_similar_listings(spark, data_dir))
    brute_force.assert_neighbour_recall(
        result, brute_force.first_chunk_per_listing(usable_chunks)
    )


def test_cluster_index_vectors(spark, data_dir, usable_chunks):
    result = records(retrieval.cluster_index_vectors(spark, data_dir))
    assert len(result) == len(usable_chunks)
    if not result:
        return
    by_key = {(row["doc_path"], row["chunk_id"]): row for row in result}
    rows = [by_key[chunk["doc_path"], chunk["chunk_id"]] for chunk in usable_chunks]
    points = brute_force.unit_vectors(usable_chunks)
    cells = np.array([row["cell"] for row in rows])
    assert set(cells) == set(range(16))
    centroids = np.array([points[cells == cell].mean(axis=0) for cell in range(16)])
    similarities = (
        points @ (centroids / np.linalg.norm(centroids, axis=1, keepdims=True)).T
    )
    assigned_similarities = similarities[np.arange(len(points)), cells]
    assert [row["similarity"] for row in rows] == pytest.approx(
        assigned_similarities, abs=1e-7
    )
    assert (assigned_similarities >= similarities.max(axis=1) - 1e-9).mean() >= 0.97
    assert (1 - assigned_similarities).mean() <= 0.7 * (
        1 - np.linalg.norm(points.mean(axis=0))
    )


def test_estimate_missing_prices_covers_every_listing(spark, data_dir):
    result = records(market.estimate_missing_prices(spark, data_dir))
    assert all(0 < row.pop("estimated_price") < math.inf for row in result)
    expected = [
        {
            "doc_path": row["doc_path"],
            "role": (
                assign_split(row["doc_path"])
                if 0 < (row["price"] or 0) < math.inf
                else "unpriced"
            ),
            "price": row["price"],
        }
        for row in brute_force.first_chunk_per_listing(
            input_records(data_dir, "indexed_chunks")
        )
    ]
    assert_same_rows(result, expected)


def test_estimated_prices_beat_median_baseline_on_held_out_listings(spark, data_root):
    splits = group_by_key(
        records(market.estimate_missing_prices(spark, str(data_root / "sf0.1"))), "role"
    )
    prices, estimates = (
        np.array([row[column] for row in splits["test"]])
        for column in ("price", "estimated_price")
    )
    baseline = np.median([row["price"] for row in splits["train"]])
    assert len(prices) >= 500
    assert np.median(abs(np.log(estimates / prices))) <= 0.6 * np.median(
        abs(np.log(baseline / prices))
    )


def test_infer_missing_districts_covers_every_usable_listing(spark, data_dir):
    result = records(market.infer_missing_districts(spark, data_dir))
    train_districts = {row["district"] for row in result if row["role"] == "train"}
    assert all(row.pop("predicted_district") in train_districts for row in result)
    expected = []
    for row in brute_force.first_chunk_per_listing(
        input_records(data_dir, "indexed_chunks")
    ):
        if brute_force.is_usable(row["embedding"]):
            match = re.search("[0-9]+", row["location"] or "")
            district = int(match[0]) if match and int(match[0]) < 2**63 else None
            role = "unlabelled" if district is None else assign_split(row["doc_path"])
            expected.append(
                {"doc_path": row["doc_path"], "role": role, "district": district}
            )
    assert_same_rows(result, expected)


def test_inferred_districts_beat_majority_class_baseline_on_held_out_listings(
    spark, data_root
):
    splits = group_by_key(
        records(market.infer_missing_districts(spark, str(data_root / "sf0.1"))), "role"
    )
    [(majority_class, _)] = Counter(
        row["district"] for row in splits["train"]
    ).most_common(1)
    error_count = sum(
        row["predicted_district"] != row["district"] for row in splits["test"]
    )
    assert len(splits["test"]) >= 200
    assert error_count <= 0.25 * sum(
        row["district"] != majority_class for row in splits["test"]
    )
