"""Tests for publishing, using real directory trees and topics. The corrupt files are synthetic."""

import errno
import json
import os

import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem

from lotline import schemas
from lotline.jobs.index import read_corpus
from lotline.jobs.publish import publish_ads, publish_tree
from lotline.operators.messages import decode_valid_documents
from lotline.operators.topic_audit import find_offset_gaps
from lotline.sources.file_tree import Entry, list_folder
from lotline.sources.filesystem import arrow_uri
from lotline.sources.topics import FolderTopic, KafkaTopic, from_kafka_records
from tests.support import at, create_df, collect_sorted_tuples, write_files


@pytest.fixture
def root(tmp_path):
    files = {
        "a/x.txt": b"l1\r\nl2\rl3",
        "a/b c%20/nhà+z [1].txt": "\N{BOM}bom".encode(),
        "top.txt": b"t",
        "a/bad.txt": b"ab\xffcd",
        "a/note.gz": b"m",
        "a/UP.TXT": b"u",
        "v1.2/noext": b"n",
        "a/empty.txt": b"",
        "_drafts/_u.txt": b"u",
        ".hidden/.h.txt": b"h",
    }
    folder = tmp_path / "kho 50%" / "3"
    write_files(folder, files)
    (folder / "a" / "dangling.txt").symlink_to(folder / "nowhere")
    (folder / "a" / "self.txt").symlink_to("self.txt")
    (folder / "a" / "loop").symlink_to(folder)
    (folder / "folder.txt").mkdir()
    return str(folder)


@pytest.fixture
def topic(tmp_path):
    return FolderTopic(str(tmp_path / "topic"))


def test_publish_includes_hidden_and_empty_files_and_reports_unreadable_files(
    spark, root, topic
):
    report = publish_tree(spark, root, topic)
    assert (report.found, report.queued) == (10, 6)
    assert collect_sorted_tuples(report.skipped) == [
        ("a/bad.txt", "invalid_utf8", "The file's bytes are not valid UTF-8"),
        ("a/dangling.txt", "unreadable", os.strerror(errno.ENOENT)),
        ("a/loop", "unreadable", "The link leads back to a folder above it"),
        ("a/self.txt", "unreadable", os.strerror(errno.ELOOP)),
    ]
    assert collect_sorted_tuples(
        decode_valid_documents(topic.read(spark)), "file_path", "domain", "content"
    ) == [
        (".hidden/.h.txt", ".hidden", "h"),
        ("_drafts/_u.txt", "_drafts", "u"),
        ("a/b c%20/nhà+z [1].txt", "b c%20", "\N{BOM}bom"),
        ("a/empty.txt", "a", ""),
        ("a/x.txt", "a", "l1\nl2\nl3"),
        ("top.txt", "3", "t"),
    ]


def test_read_corpus_repairs_invalid_utf8_and_accepts_any_extension(spark, root):
    corpus = read_corpus(spark, root)
    texts = {path: rest for path, _, *rest in collect_sorted_tuples(corpus.texts)}
    assert len(texts) == 9
    assert (texts["a/bad.txt"], texts["a/note.gz"], texts["a/UP.TXT"]) == (
        ["abcd", 1],
        ["m", 0],
        ["u", 0],
    )
    assert collect_sorted_tuples(corpus.skipped, "file_path") == [
        ("a/dangling.txt",),
        ("a/loop",),
        ("a/self.txt",),
    ]


def test_list_folder_reports_permission_errors_and_raises_transient_errors_for_retry(
    monkeypatch,
):
    def list_with_error(error_code):
        def scandir(folder):
            raise OSError(error_code, os.strerror(error_code))

        with monkeypatch.context() as patch:
            patch.setattr(os, "scandir", scandir)
            return list(list_folder(LocalFileSystem(), "/tree", "a/shut"))

    denied_entry = Entry(
        "a/shut", fault=f"The folder cannot be listed: {os.strerror(errno.EACCES)}"
    )
    assert list_with_error(errno.EACCES) == [denied_entry]
    with pytest.raises(TimeoutError):
        list_with_error(errno.ETIMEDOUT)


def test_arrow_uri_converts_s3a_scheme_to_s3():
    assert [arrow_uri(uri) for uri in ("s3a://bucket/s3a", "hdfs://node/a")] == [
        "s3://bucket/s3a",
        "hdfs://node/a",
    ]


def test_list_folder_is_consistent_across_filesystems(tmp_path):
    write_files(tmp_path, {"_empty.txt": b"", ".b.txt": b"12", "folder/c.txt": b"3"})
    subtree_fs = SubTreeFileSystem(str(tmp_path.parent), LocalFileSystem())
    for fs, folder in [(subtree_fs, tmp_path.name), (LocalFileSystem(), str(tmp_path))]:
        entries = {
            name: "folder" if is_folder else size
            for name, is_folder, size, _ in list_folder(fs, folder, "")
        }
        assert entries == {"_empty.txt": 0, ".b.txt": 2, "folder": "folder"}


def test_missing_root_is_treated_as_empty(spark, tmp_path, topic):
    report = publish_tree(spark, str(tmp_path / "missing"), topic)
    assert (report.found, report.queued, topic.read(spark).count()) == (0, 0, 0)
    assert (
        collect_sorted_tuples(read_corpus(spark, str(tmp_path / "missing")).texts) == []
    )


def test_republish_preserves_key_partitioning_without_offset_gaps(spark, topic):
    rows = [(str(ad_id), '{"ad":{"description":"x"}}') for ad_id in range(20)] + [
        ("mute", '{"ad":{"title":"x"}}')
    ]
    ads = create_df(spark, schemas.RAW_AD, rows).repartition(3)
    assert collect_sorted_tuples(
        publish_ads(ads, "d", topic).skipped, "file_path", "reason"
    ) == [("d/mute.txt", "no_description")]
    first_run = set(
        collect_sorted_tuples(topic.read(spark), "msg_partition", "msg_offset")
    )
    publish_ads(ads, "d", topic)
    second_run = (
        set(collect_sorted_tuples(topic.read(spark), "msg_partition", "msg_offset"))
        - first_run
    )
    assert len(first_run) == len(second_run) == 20
    assert all(
        offset < new_offset
        for partition, offset in first_run
        for new_partition, new_offset in second_run
        if new_partition == partition
    )
    assert (
        len(set(collect_sorted_tuples(topic.read(spark), "msg_key", "msg_partition")))
        == 20
    )
    assert collect_sorted_tuples(find_offset_gaps(topic.read(spark))) == []


def test_partition_offsets_are_consecutive_from_zero(spark, tmp_path):
    topic = FolderTopic(str(tmp_path), partitions=1)
    ads = create_df(
        spark,
        schemas.RAW_AD,
        [(ad_id, '{"ad":{"description":"x"}}') for ad_id in "abc"],
    ).repartition(3)
    for _ in range(2):
        publish_ads(ads, "d", topic)
    assert collect_sorted_tuples(topic.read(spark), "msg_offset") == [
        (0,),
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]


def test_kafka_write_options_enable_compression_acks_and_retries():
    options = KafkaTopic(
        "broker.example:9092", "documents", {"kafka.linger.ms": "50"}
    ).write_options()
    expected = {
        "topic": "documents",
        "kafka.compression.type": "gzip",
        "kafka.acks": "all",
        "kafka.retries": "5",
    }
    assert options.items() >= (expected | {"kafka.linger.ms": "50"}).items()


def test_kafka_read_options_tolerate_data_loss_and_apply_starting_offsets_and_rate_limit():
    kafka = KafkaTopic("broker.example:9092", "documents", busiest_share=0.25)
    default_options = {
        "subscribe": "documents",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
    }
    assert kafka.read_options() == default_options | {
        "kafka.bootstrap.servers": "broker.example:9092"
    }
    replay_options = kafka.read_options({3: 70, 0: 5}, partition_cap=10_000)
    assert (
        json.loads(replay_options["assign"]) == {"documents": [0, 3]}
        and "subscribe" not in replay_options
    )
    assert json.loads(replay_options["startingOffsets"]) == {
        "documents": {"0": 5, "3": 70}
    }
    assert replay_options["maxOffsetsPerTrigger"] == "40000"


def test_kafka_records_map_to_message_schema(spark):
    columns = {
        "key": "binary",
        "value": "binary",
        "partition": "int",
        "offset": "bigint",
        "timestamp": "timestamp",
    }
    messages = from_kafka_records(create_df(spark, columns, [(b"k", b"v", 3, 9, at())]))
    assert dict(messages.dtypes) == schemas.MESSAGE
    assert collect_sorted_tuples(messages) == [(b"k", b"v", at(), 3, 9)]


def test_folder_topic_rejects_latest_starting_offsets(spark, topic):
    with pytest.raises(ValueError, match="earliest"):
        topic.stream(spark, "latest")
