"""Tests for indexing, models and question answering. Listings, questions and model responses are synthetic."""

import io
import json
import os
import sys
import tracemalloc
import urllib.error
import uuid
from collections import Counter
from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit

from lotline import schemas
from lotline.functions.prompts import ADVISER_INSTRUCTIONS, NO_DATA, NO_MATCHING_DATA
from lotline.jobs.answer import QuestionAnswerer, Answering, answer_all
from lotline.jobs.index import embedded_chunks, index_tree
from lotline.models.encoders import (
    Encoder,
    VectorSpace,
    onnx_encoder,
    sentence_encoder,
    token_count_encoder,
)
from lotline.models.generators import Generator, chat_generator
from lotline.operators.answers import answers
from lotline.operators.chunking import ChunkingConfig, chunk_batches, chunk_text
from lotline.operators.inference import embed, embed_batches
from lotline.operators.scoring import Search
from lotline.sources.collection import (
    Collection,
    EncoderMismatchError,
    MissingCollectionError,
)
from tests import brute_force
from tests.support import FileCounter, create_df, collect_sorted_tuples, write_files

ENCODER = token_count_encoder()
LISTINGS = {
    "a/flat.txt": "Căn hộ Quận 9, 70m2, giá 2.5 tỷ".encode(),
    "b/villa.md": "Biệt thự Quận 2, 300m2, giá 40 tỷ".encode() + b"\xff",
    "b/blank.txt": b"",
}


@pytest.fixture
def corpus_dir(tmp_path):
    root = write_files(tmp_path / "corpus", LISTINGS)
    (tmp_path / "corpus" / "dangling.txt").symlink_to(tmp_path / "nowhere")
    return root


def test_only_successful_non_empty_rebuild_replaces_collection(
    spark, tmp_path, corpus_dir
):
    collection = Collection(str(tmp_path))
    with pytest.raises(MissingCollectionError):
        collection.open(spark)
    report = index_tree(spark, corpus_dir, collection, ENCODER)
    assert (report.documents, report.chunks, report.unreadable) == (3, 2, 1)
    assert collect_sorted_tuples(report.skipped, "file_path", "reason") == [
        ("dangling.txt", "unreadable")
    ]
    original_chunks = collection.open(spark, ENCODER.space).chunks

    other_dir = write_files(tmp_path / "other", {"new.txt": b"new"})
    assert (
        index_tree(
            spark, write_files(tmp_path / "blank", {"x.txt": b" "}), collection, ENCODER
        ).chunks
        == 0
    )
    with pytest.raises(Exception, match="ZeroDivisionError"):
        index_tree(
            spark,
            other_dir,
            collection,
            Encoder(VectorSpace("broken", 4), lambda: 1 / 0),
        )
    assert collect_sorted_tuples(
        collection.open(spark, ENCODER.space).chunks
    ) == collect_sorted_tuples(original_chunks)

    index_tree(spark, other_dir, collection, ENCODER)
    assert collect_sorted_tuples(collection.open(spark).chunks, "doc_path") == [
        ("new.txt",)
    ]
    assert collect_sorted_tuples(original_chunks, "doc_path", "price") == [
        ("a/flat.txt", 2.5e9),
        ("b/villa.md", 40e9),
    ]
    for space in (VectorSpace("another", 64), VectorSpace(ENCODER.space.name, 32)):
        with pytest.raises(EncoderMismatchError):
            collection.open(spark, space)


def test_task_retries_produce_same_collection(spark, tmp_path, corpus_dir):
    def flaky_encode(texts):
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost")
        return base_encode(texts)

    base_encode, results = ENCODER.load(), []
    for encoder in (
        ENCODER,
        Encoder(ENCODER.space, lambda: flaky_encode),
        Encoder(ENCODER.space, lambda: flaky_encode, tasks=3),
    ):
        report = index_tree(spark, corpus_dir, Collection(str(tmp_path)), encoder)
        results.append(
            (
                report.documents,
                report.chunks,
                collect_sorted_tuples(Collection(str(tmp_path)).open(spark).chunks),
            )
        )
    assert results[0] == results[1] == results[2]


@pytest.mark.parametrize("tasks", [None, 3])
def test_blank_documents_are_counted_but_produce_no_chunks(spark, tmp_path, tasks):
    blank_dir = write_files(tmp_path / "blank", {"x.txt": b" ", "y.txt": b""})
    report = index_tree(
        spark, blank_dir, Collection(str(tmp_path)), replace(ENCODER, tasks=tasks)
    )
    assert (report.documents, report.chunks) == (2, 0)


def test_generator_processes_each_prompt_once_and_skips_questions_without_hits(
    spark, tmp_path, corpus_dir
):
    collection = Collection(str(tmp_path))
    index_tree(spark, corpus_dir, collection, ENCODER)
    prompt_counter = FileCounter(tmp_path)

    def echo(prompts):
        prompt_counter.add(len(prompts))
        return prompts

    config = Answering(
        Generator(lambda: echo, tasks=2), Search(1, filtered=True), encoder=ENCODER
    )
    villa_query = "biệt thự"
    questions = [
        (1, villa_query, None, None),
        (2, villa_query, None, 3e9),
        (3, villa_query, "quận 5", None),
        (4, None, None, None),
    ]
    saved_answers = answer_all(
        collection,
        create_df(spark, schemas.QUESTION_BASE, questions),
        config,
        str(tmp_path / "answers"),
    )
    answers_by_id = dict(collect_sorted_tuples(saved_answers, "question_id", "answer"))
    assert prompt_counter.value == 2
    assert (
        answers_by_id[1].startswith(ADVISER_INSTRUCTIONS)
        and "villa.md" in answers_by_id[1]
        and "flat.txt" not in answers_by_id[1]
    )
    assert "flat.txt" in answers_by_id[2]
    assert answers_by_id[3] == answers_by_id[4] == NO_MATCHING_DATA

    assert (
        QuestionAnswerer(spark, collection, config).ask(villa_query, max_price=3e9)
        == answers_by_id[2]
    )
    unfiltered_answerer = QuestionAnswerer(
        spark, collection, Answering(config.generator, encoder=ENCODER)
    )
    assert unfiltered_answerer.ask("") == NO_DATA
    with pytest.raises(ValueError, match="filtered"):
        unfiltered_answerer.ask(villa_query, "quận 2")


def test_shares_replies_deduplicates_prompts(spark, tmp_path):
    prompt_counter = FileCounter(tmp_path)

    def generate_unique_replies(prompts):
        prompt_counter.add(len(prompts))
        return [uuid.uuid4().hex for _ in prompts]

    question_prompts = spark.range(30).selectExpr(
        "id as question_id",
        "int(id % 3) as hit_count",
        "array('a') as sources",
        "string(nullif(id % 3, 0)) as prompt",
    )
    generated_answers = answers(
        question_prompts,
        Generator(lambda: generate_unique_replies, tasks=2, shares_replies=True),
        NO_DATA,
    )
    answer_counts = Counter(
        answer for (answer,) in collect_sorted_tuples(generated_answers, "answer")
    )
    assert (
        prompt_counter.value == 2
        and list(answer_counts.values()) == [10, 10, 10]
        and NO_DATA in answer_counts
    )


def test_model_is_loaded_once_per_worker_across_tasks_and_jobs(spark):
    def load():
        load_id = [os.getpid(), uuid.uuid4().int % 10**6]
        return lambda texts: [load_id] * len(texts)

    load_id_col = embed(
        col("id").cast("string"), Encoder(VectorSpace("stamps", 2), load)
    )
    load_ids = {
        tuple(load_id)
        for _ in range(2)
        for (load_id,) in collect_sorted_tuples(
            spark.range(0, 24, numPartitions=24), load_id_col
        )
    }
    assert len(load_ids) == len(dict(load_ids)) < 48


def test_long_texts_are_encoded_in_size_limited_sub_batches(spark):
    def encode_lengths(texts):
        return [[len(text), sum(map(len, texts))] for text in texts]

    texts = spark.range(100, numPartitions=1).selectExpr(
        "id", "repeat('a', int(nullif(id, 0)) * 1000) as text"
    )
    encoder = Encoder(
        VectorSpace("sizes", 2), lambda: encode_lengths, batch_size=10_000
    )
    vectors = dict(texts.select("id", embed(col("text"), encoder)).collect())
    assert [vectors[row_id][0] for row_id in range(100)] == list(
        range(0, 100_000, 1000)
    )
    assert max(batch_chars for _, batch_chars in vectors.values()) <= 1 << 20


@pytest.fixture
def default_batch_bytes(spark):
    """Use Spark's default Arrow batch byte limit, since an earlier job may have changed it on the shared session."""
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(config_key)
    spark.conf.unset(config_key)
    yield
    spark.conf.set(config_key, original_value)


def test_chunking_does_not_materialize_full_batch_as_python_strings(
    spark, default_batch_bytes
):
    def split_and_trace_memory(text):
        if text.startswith("0 "):
            tracemalloc.start()
        chunks = ChunkingConfig().split(text)
        allocated_bytes = tracemalloc.get_traced_memory()[0]
        if text.startswith("99 "):
            tracemalloc.stop()
        return [str(allocated_bytes), *chunks]

    texts = spark.range(100, numPartitions=1).selectExpr(
        "id", "concat(id, ' ', repeat('a', 100000)) as text"
    )
    chunks = chunk_text(col("text"), SimpleNamespace(split=split_and_trace_memory))
    rows = (
        texts.select("id", chunks.alias("chunks"))
        .selectExpr("id", "int(chunks[0])", "int(chunks[1])")
        .collect()
    )
    assert [(row_id, first_chunk) for row_id, _, first_chunk in rows] == [
        (row_id, row_id) for row_id in range(100)
    ]
    assert max(allocated_bytes for _, allocated_bytes, _ in rows) < 3 << 20


@pytest.mark.parametrize("batch_size", [7, 10_000])
def test_embedded_chunks_match_with_and_without_repartitioning(spark, batch_size):
    long_text = " ".join(f"từ{index}" for index in range(70_000))
    bodies = [
        None,
        "Quận 9, 70m2",
        " ",
        f"2 tỷ {long_text}",
        "",
        f"Quận 2 {long_text}",
        None,
        "nhà 3 tỷ " * 100,
        "cuối",
    ]
    rows = [
        (f"a/{index % 8}", str(index) if index % 2 else None, body)
        for index, body in enumerate(bodies)
    ]
    texts = create_df(
        spark, {"doc_path": "string", "source": "string", "text": "string"}, rows
    ).coalesce(1)
    baseline, repartitioned = (
        embedded_chunks(texts, replace(ENCODER, batch_size=batch_size, tasks=n))
        for n in (None, 2)
    )
    assert baseline.dtypes == repartitioned.dtypes
    baseline_rows = baseline.sort("doc_path", "chunk_id").collect()
    assert baseline_rows == repartitioned.sort("doc_path", "chunk_id").collect()
    assert len(baseline_rows) == sum(
        len(ChunkingConfig().split(body or "")) for body in bodies
    )


def test_long_text_embeddings_are_yielded_in_batches():
    chunks = chunk_batches(
        [pa.record_batch([["a" * 100_100]], names=["text"])], ChunkingConfig()
    )
    embedded = embed_batches(chunks, "chunk_text", replace(ENCODER, batch_size=100))
    assert [len(batch) for batch in embedded] == [100, 100, 50]


def test_embedding_dimension_mismatch_fails_job(spark):
    mismatched_encoder = Encoder(
        VectorSpace("short", 4), lambda: lambda texts: np.ones((len(texts), 3))
    )
    with pytest.raises(Exception, match="shape"):
        spark.range(2).select(embed(lit("x"), mismatched_encoder)).collect()


def test_token_count_encoder_counts_lowercased_tokens():
    texts = [
        "tỷ",
        "",
        " \N{IDEOGRAPHIC SPACE}",
        " TỶ\xa0tỷ, ΟΔΟΣ İ\x85a\x1fb\N{ZERO WIDTH SPACE}c\n",
    ]
    vectors = ENCODER.load()(texts)
    assert vectors[0, 55] == 1
    assert vectors.tolist() == [brute_force.token_counts(text) for text in texts]


def encode_protobuf(**fields) -> bytes:
    """Encode small protobuf fields, passed as keyword arguments named `<label>_<ONNX field number>`."""
    encoded = b""
    for name, values in fields.items():
        field_number = int(name.rpartition("_")[2])
        for value in values if isinstance(values, list) else [values]:
            if isinstance(value, int):
                encoded += bytes([field_number << 3, value])
            else:
                encoded += (
                    bytes(
                        [field_number << 3 | 2, len(value) & 127 | 128, len(value) >> 7]
                    )
                    + value
                )
    return encoded


def build_lookup_model(embeddings: np.ndarray) -> bytes:
    """Build a serialized ONNX model that maps each token ID to its row in the embedding table."""

    def encode_value_info(name, element_type):
        return encode_protobuf(
            name_1=name,
            type_2=encode_protobuf(tensor_1=encode_protobuf(element_1=element_type)),
        )

    graph = encode_protobuf(
        node_1=encode_protobuf(
            input_1=[b"table", b"input_ids"], output_2=b"tokens", op_4=b"Gather"
        ),
        name_2=b"lookup",
        initializer_5=encode_protobuf(
            dims_1=list(embeddings.shape),
            type_2=1,
            name_8=b"table",
            data_9=embeddings.tobytes(),
        ),
        input_11=encode_value_info(b"input_ids", 7),
        output_12=encode_value_info(b"tokens", 1),
    )
    return encode_protobuf(
        version_1=8, graph_7=graph, opset_8=encode_protobuf(version_2=13)
    )


def test_onnx_encoder_averages_all_text_windows_in_one_inference_call(
    spark, tmp_path, monkeypatch
):
    session_cls = pytest.importorskip("onnxruntime").InferenceSession
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"?": 0, "nhà": 1, "đất": 2}, unk_token="?")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.WhitespaceSplit()
    tokenizer.enable_truncation(3)
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "model.onnx").write_bytes(
        build_lookup_model(np.array([[9, 9], [4, 0], [0, 4]], np.float32))
    )
    texts = create_df(spark, {"text": "string"}, zip([None, "nhà", "nhà nhà nhà đất"]))
    vectors = collect_sorted_tuples(
        texts, embed(col("text"), onnx_encoder("lookup", 2, str(tmp_path)))
    )
    assert vectors == [([0, 0],), ([3, 1],), ([4, 0],)]

    input_shapes, original_run = [], session_cls.run
    monkeypatch.setattr(
        session_cls,
        "run",
        lambda *args: input_shapes.append(args[2]["input_ids"].shape)
        or original_run(*args),
    )
    onnx_encoder("lookup", 2, str(tmp_path)).load()(
        ["nhà", "đất đất", "nhà nhà nhà đất"]
    )
    assert input_shapes == [(4, 3)]


def test_sentence_encoder_loads_model_by_name(monkeypatch):
    def make_fake_model(name):
        return SimpleNamespace(
            encode=lambda texts, show_progress_bar: [[name, text] for text in texts]
        )

    monkeypatch.setitem(
        sys.modules,
        "sentence_transformers",
        SimpleNamespace(SentenceTransformer=make_fake_model),
    )
    assert sentence_encoder("some/model", 2, "query: ").load()(["nhà"]) == [
        ["some/model", "query: nhà"]
    ]


def make_flaky_generator(monkeypatch, *statuses):
    """Return a chat generator whose requests fail with the given statuses, then echo their body. HTTP is mocked."""
    failures = list(statuses)

    def fake_urlopen(request, timeout):
        if failures:
            raise urllib.error.HTTPError(
                request.full_url, failures.pop(0), "refused", {}, None
            )
        return io.BytesIO(
            json.dumps(
                {"choices": [{"message": {"content": request.data.decode()}}]}
            ).encode()
        )

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    monkeypatch.setattr("time.sleep", lambda seconds: None)
    return chat_generator("http://model.example/v1/chat/completions", "small").load()


def test_chat_generator_retries_transient_errors_and_preserves_order(monkeypatch):
    replies = make_flaky_generator(monkeypatch, 429, 503)(list("abcde"))
    expected = [
        {
            "model": "small",
            "temperature": 0.1,
            "messages": [{"role": "user", "content": p}],
        }
        for p in "abcde"
    ]
    assert [json.loads(reply) for reply in replies] == expected


@pytest.mark.parametrize("statuses", [[404], [500] * 4])
def test_chat_generator_raises_on_non_retryable_error_or_exhausted_retries(
    monkeypatch, statuses
):
    with pytest.raises(urllib.error.HTTPError):
        make_flaky_generator(monkeypatch, *statuses)(["a"])
