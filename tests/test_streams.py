"""Test the remaining streaming jobs, with a crash and restart after every batch and compaction forced early."""

import os
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from lotline import schemas
from lotline.functions.portions import text_portions
from lotline.jobs.answer import Answering, read_answers
from lotline.jobs.index import index_store, index_texts, reembed
from lotline.models.encoders import Encoder, VectorSpace, token_count_encoder
from lotline.models.generators import digest_generator
from lotline.plans.rehearsal import stop_after
from lotline.sources import snapshots
from lotline.sources.collection import Collection, EncoderMismatchError
from lotline.sources.crawl_state import CrawlState, read_crawl_state, write_crawl_state
from lotline.sources.tables import stream_parquet
from lotline.streaming import alerts, arrivals, current_files
from lotline.streaming.ad_payloads import start_payload_merge
from lotline.streaming.answering import start_answering
from lotline.streaming.batches import Schedule
from lotline.streaming.index_updates import start_index_updates
from tests.support import FileCounter, at, create_df, message, collect_sorted_tuples

TEXT_SCHEMA = {"doc_path": "string", "source": "string", "text": "string"}


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def run_with_crashes(spark, tmp_path, monkeypatch):
    """Return a runner that crashes after writing each new batch but before checkpointing it, forcing a replay on restart."""
    monkeypatch.setattr(snapshots, "FOLD_AT", 2)

    def run(start_query, *batches, schema=schemas.MESSAGE):
        for batch_id, rows in enumerate(batches):
            create_df(spark, schema, rows).write.parquet(
                str(tmp_path / "inbox" / str(batch_id))
            )
            schedule = Schedule(
                str(tmp_path / "checkpoint"),
                drain=True,
                after_batch=stop_after(batch_id),
            )
            with pytest.raises(StreamingQueryException, match="PlannedStop"):
                start_query(
                    stream_parquet(spark, str(tmp_path / "inbox"), schema), schedule
                ).awaitTermination()

    return run


def test_late_documents_are_counted_once_in_event_time_window(
    spark, out, run_with_crashes
):
    run_with_crashes(
        lambda stream, schedule: arrivals.start_hourly_arrivals(stream, out, schedule),
        [message(0, "abc", hours=0.99), message(1, "a", hours=900)],
        [message(2, "abcde", hours=0), message(3, "", hours=1)],
    )
    expected = [("a", at(0), 2, 8, 5), ("a", at(1), 1, 0, 0), ("a", at(900), 1, 1, 1)]
    assert collect_sorted_tuples(arrivals.read_hourly_arrivals(spark, out)) == expected


def test_late_messages_never_replace_newer_versions(spark, out, run_with_crashes):
    stored_rows = [
        ("a", name, "stored", f"a/{name}", at(5), at(6)) for name in ("tie", "late")
    ]
    current_files.seed_current_files(
        create_df(spark, schemas.STORED_DOCUMENT, stored_rows), out
    )
    run_with_crashes(
        lambda stream, schedule: current_files.start_file_upserts(
            stream, out, schedule
        ),
        [message(0, "sent", "a/tie", 5), message(1, "v2", "a/new", 2, partition=1)],
        [message(2, "sent", "a/late", 4), message(3, "v1", "a/new", 2)],
    )
    expected = [
        ("a/late", "stored", at(5)),
        ("a/new", "v2", at(2)),
        ("a/tie", "sent", at(5)),
    ]
    assert (
        collect_sorted_tuples(current_files.read_current_files(spark, out)) == expected
    )


def test_payloads_are_inserted_once_and_never_replaced(spark, out, run_with_crashes):
    state = CrawlState(
        create_df(spark, schemas.KNOWN_ID, zip("123")),
        create_df(spark, schemas.RAW_AD, [("1", "0")]),
    )
    write_crawl_state(state, out)
    run_with_crashes(
        lambda stream, schedule: start_payload_merge(stream, out, schedule),
        [
            ("1", 1, 200, "1", at()),
            ("2", 1, 200, "1", at()),
            ("3", 1, 404, "1", at()),
            ("9", 1, 200, "1", at()),
        ],
        [
            ("2", 1, 200, "2", at(-1)),
            ("3", 1, 200, "2", at()),
            ("3", 1, 200, "2", at()),
        ],
        schema=schemas.DETAIL_RESPONSE,
    )
    assert collect_sorted_tuples(read_crawl_state(spark, out).ads) == [
        ("1", "0"),
        ("2", "1"),
        ("3", "2"),
    ]


def test_each_alert_is_written_once_in_first_matching_batch(
    spark, out, run_with_crashes
):
    saved_searches = [
        (1, "", "quận 9", None),
        (2, "", None, 3e9),
        (3, "", "", 0.0),
        (4, "", "x", 0.0),
    ]
    questions = create_df(spark, schemas.QUESTION_BASE, saved_searches)
    run_with_crashes(
        lambda stream, schedule: alerts.start_alerts(stream, questions, out, schedule),
        [message(0, "Quận 9", hours=3), message(1, "Quận 9, 4 tỷ", hours=4)],
        [message(2, "Quận 7, 3 tỷ", hours=5)],
        [message(3, "Quận 9, 2 tỷ", hours=1)],
    )
    alerts_df = snapshots.Snapshot.latest(spark, out).read(alerts.ALERTS)
    assert collect_sorted_tuples(alerts_df) == [
        (1, "a/1.txt", 4e9, 0),
        (2, "a/1.txt", 3e9, 1),
    ]
    assert collect_sorted_tuples(alerts.alert_summary(questions, out)) == [
        (1, 1, at(1), 2e9),
        (2, 1, at(1), 2e9),
        (4, 0, None, None),
    ]


@pytest.mark.parametrize("job", ["update", "build", "reembed"])
def test_indexing_limits_arrow_batch_size_for_large_partitions(
    spark, tmp_path, out, monkeypatch, job
):
    def text_portions_spy(batches):
        for batch in batches:
            with open(tmp_path / "sizes", "a") as size_log:
                print(batch.nbytes, file=size_log)
            yield from text_portions([batch])

    for module_name in ("chunking", "inference"):
        monkeypatch.setattr(
            f"lotline.operators.{module_name}.text_portions", text_portions_spy
        )
    collection = Collection(out)
    encoder = token_count_encoder()
    paths = [f"a/{i}" for i in range(100)]
    text = "a" * 100_100
    original_max_bytes = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    if job == "update":
        messages = [message(offset, text, path) for offset, path in enumerate(paths)]
        create_df(spark, schemas.MESSAGE, messages).write.parquet(
            str(tmp_path / "inbox")
        )
        stream = stream_parquet(spark, str(tmp_path / "inbox"), schemas.MESSAGE)
        schedule = Schedule(str(tmp_path / "checkpoint"), drain=True)
        start_index_updates(stream, collection, encoder, schedule).awaitTermination()
    elif job == "build":
        index_texts(
            create_df(spark, TEXT_SCHEMA, [(path, path, text) for path in paths]),
            collection,
            encoder,
        )
    else:
        chunks = [
            {"doc_path": path, "chunk_id": 0, "chunk_text": text} for path in paths
        ]
        reembed(create_df(spark, schemas.CHUNK, chunks), collection, encoder)
    assert collection.open(spark).chunks.count() == (
        100 if job == "reembed" else 25_000
    )
    assert max(map(int, (tmp_path / "sizes").read_text().split())) < 1 << 20
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
        == original_max_bytes
    )


@pytest.mark.parametrize("job", ["update", "build"])
def test_chunking_and_embedding_run_in_same_python_worker(
    spark, out, run_with_crashes, job
):
    collection = Collection(out)
    chunker = SimpleNamespace(split=lambda text: [str(os.getpid())])
    encoder = Encoder(
        VectorSpace("workers", 1), lambda: lambda texts: [[os.getpid()]] * len(texts)
    )
    if job == "update":
        run_with_crashes(
            lambda stream, schedule: start_index_updates(
                stream, collection, encoder, schedule, chunker
            ),
            [message(0, "text")],
        )
    else:
        index_texts(
            create_df(spark, TEXT_SCHEMA, [("a/1", "1", "text")]),
            collection,
            encoder,
            chunker,
        )
    [(chunker_pid, [encoder_pid])] = collect_sorted_tuples(
        collection.open(spark).chunks, "chunk_text", "embedding"
    )
    assert int(chunker_pid) == encoder_pid


def test_index_updates_replace_whole_documents_and_embed_only_changes(
    spark, tmp_path, out, run_with_crashes
):
    collection = Collection(out)
    base_encoder = token_count_encoder()
    initial_rows = [("a/kept", "kept", "kept"), ("a/long", "long", "word " * 300)]
    index_texts(create_df(spark, TEXT_SCHEMA, initial_rows), collection, base_encoder)
    embedding_counter = FileCounter(tmp_path)

    def encode(texts):
        embedding_counter.add(len(texts))
        return base_encoder.load()(texts)

    counting_encoder = Encoder(base_encoder.space, lambda: encode)
    run_with_crashes(
        lambda stream, schedule: start_index_updates(
            stream, collection, counting_encoder, schedule
        ),
        [
            message(0, "short", "a/long", 1),
            message(1, "same", "a/same", 1),
            message(2, "soon blank", "a/blank", 1),
        ],
        [message(3, "same", "a/same", 9), message(4, " ", "a/blank", 9)],
        [
            message(5, "late", "a/same", 5),
            message(6, "late", "a/blank", 5),
            message(7, "third", "a/long", 5),
        ],
    )
    chunks = collect_sorted_tuples(
        collection.open(spark, base_encoder.space).chunks,
        "doc_path",
        "chunk_id",
        "chunk_text",
    )
    assert chunks == [
        ("a/kept", 0, "kept"),
        ("a/long", 0, "third"),
        ("a/same", 0, "same"),
    ]
    assert embedding_counter.value == 4
    with pytest.raises(EncoderMismatchError):
        start_index_updates(
            create_df(spark, schemas.MESSAGE, []),
            collection,
            token_count_encoder(32),
            Schedule(out),
        )


def test_late_message_does_not_replace_version_indexed_from_store(
    spark, out, run_with_crashes
):
    collection = Collection(out)
    encoder = token_count_encoder()
    stored_rows = [
        ("a", name, "from ten", f"a/{name}", at(10), at(11)) for name in "12"
    ]
    index_store(
        create_df(spark, schemas.STORED_DOCUMENT, stored_rows), collection, encoder
    )
    run_with_crashes(
        lambda stream, schedule: start_index_updates(
            stream, collection, encoder, schedule
        ),
        [message(0, "from one", "a/1", 1), message(1, "from noon", "a/2", 12)],
    )
    chunks = collect_sorted_tuples(
        collection.open(spark).chunks, "doc_path", "chunk_text"
    )
    assert chunks == [("a/1", "from ten"), ("a/2", "from noon")]


def test_duplicate_questions_are_answered_once(spark, tmp_path, out, run_with_crashes):
    collection = Collection(str(tmp_path))
    encoder = token_count_encoder()
    index_texts(
        create_df(spark, TEXT_SCHEMA, [("a/1", "1", "nhà đẹp")]), collection, encoder
    )
    config = Answering(digest_generator(), encoder=encoder)
    run_with_crashes(
        lambda stream, schedule: start_answering(
            stream, collection, config, out, schedule
        ),
        [(1, "nhà", None, None)] * 2,
        [(1, "nhà", None, None), (2, None, None, None)],
        schema=schemas.QUESTION_BASE,
    )
    assert collect_sorted_tuples(
        read_answers(spark, out), "question_id", "sources"
    ) == [(1, ["a/1"]), (2, [])]
