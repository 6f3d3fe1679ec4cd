"""Test that document store adoption, compaction and purging work with external readers. All test data is synthetic."""

from collections import Counter
from pathlib import Path

import pytest

from lotline import schemas
from lotline.jobs.index import index_store
from lotline.jobs.purge import PurgeReport, find_deleted_paths, purge
from lotline.jobs.store import backfill, compact, compacted
from lotline.models.encoders import token_count_encoder
from lotline.sources.collection import Collection
from lotline.sources.document_store import (
    NotAStoreError,
    open_store,
    read_documents,
    unused_paths,
)
from lotline.sources.filesystem import Location
from lotline.sources.topics import FolderTopic
from lotline.streaming.batches import Schedule
from lotline.streaming.index_updates import start_index_updates
from tests.support import (
    at,
    create_df,
    message,
    read_store_as_parquet,
    stop_while_moving,
    collect_sorted_tuples,
    write_files,
)


@pytest.fixture
def store_dir(tmp_path):
    return str(tmp_path / "kho 50%")


def data_files(store_dir):
    return sorted(Path(store_dir).glob("domain=*/*.parquet"))


def messages(spark, *paths, hours=0, first_offset=0):
    rows = [
        message(offset, path=path, hours=hours)
        for offset, path in enumerate(paths, first_offset)
    ]
    return create_df(spark, schemas.MESSAGE, rows)


def test_backfill_preserves_layout_and_schema_of_existing_parquet_store(
    spark, store_dir
):
    domains = ["007", "7", "", "loai=ban", "giam 50%", "nhà phố", "a}b", "A"]
    existing_df = create_df(
        spark,
        schemas.STORED_DOCUMENT,
        [(name, "0", "old", None, at(), at(1)) for name in domains],
    )
    existing_df.write.partitionBy("domain").parquet(store_dir)
    original_contents = {path: path.read_bytes() for path in data_files(store_dir)}
    assert collect_sorted_tuples(
        read_documents(spark, store_dir), *schemas.STORED_DOCUMENT
    ) == collect_sorted_tuples(existing_df)
    assert not Path(store_dir, "_lotline").exists()

    backfill(messages(spark, *(f"{name}/1" for name in domains)), store_dir)
    assert collect_sorted_tuples(
        read_store_as_parquet(spark, store_dir), "domain"
    ) == sorted(zip(domains * 2))
    assert collect_sorted_tuples(
        read_store_as_parquet(spark, store_dir)
    ) == collect_sorted_tuples(
        read_documents(spark, store_dir), *schemas.STORED_DOCUMENT
    )
    assert set(spark.read.parquet(store_dir, mergeSchema=True).columns) == set(
        schemas.STORED_DOCUMENT
    )
    assert all(
        path.read_bytes() == content for path, content in original_contents.items()
    )
    for name in ("", "giam 50%", "a}b"):
        domain_df = read_documents(spark, store_dir, name)
        assert (
            collect_sorted_tuples(domain_df, "domain", "filename")
            == [(name, "0"), (name, "1")]
            and len(domain_df.inputFiles()) == 2
        )


@pytest.mark.parametrize("stranger", ["year=2025", "_spark_metadata"])
def test_backfill_rejects_non_store_directory_before_writing(spark, tmp_path, stranger):
    write_files(tmp_path, {f"{stranger}/0": b""})
    with pytest.raises(NotAStoreError, match=stranger):
        backfill(messages(spark, "a/1"), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == [stranger]


@pytest.mark.parametrize("has_unicode", [True, False])
def test_domain_partition_names_are_filesystem_safe(
    spark, store_dir, monkeypatch, has_unicode
):
    if not has_unicode:
        monkeypatch.setattr(Location, "takes_unicode_names", lambda location: False)
    domains = [
        "nhà phố",
        "nhà phô",
        "x" * 300,
        "a\nb",
        "a\0",
        "__HIVE_DEFAULT_PARTITION__",
        "x._COPYING_",
        "%" * 83,
    ]
    backfill(messages(spark, *(f"{name}/1" for name in domains)), store_dir)
    partition_dirs = [path.parent.name for path in data_files(store_dir)]
    assert len(set(partition_dirs)) == len(domains) and (
        has_unicode or all(name.isascii() for name in partition_dirs)
    )
    assert collect_sorted_tuples(read_documents(spark, store_dir), "domain") == sorted(
        zip(domains)
    )
    assert read_documents(spark, store_dir, "x" * 300).count() == 1


def test_compaction_splits_large_partition_and_survives_interruption(
    spark, store_dir, monkeypatch
):
    hot_messages = [
        message(offset, f"text {offset}", "hot/same.txt") for offset in range(200)
    ]
    batch = create_df(
        spark, schemas.MESSAGE, [*hot_messages, message(200, path="cold 1%/1.txt")]
    )
    for _ in range(4):
        backfill(batch, store_dir, keep_offsets=True, processed_at=at())
    expected_rows = collect_sorted_tuples(read_documents(spark, store_dir))
    original_files = data_files(store_dir)
    compacted(open_store(spark, store_dir))
    assert data_files(store_dir) == original_files

    with stop_while_moving(monkeypatch, after=4):
        compact(
            spark,
            store_dir,
            sum(
                path.stat().st_size
                for path in original_files
                if path.parent.name == "domain=hot"
            )
            - 1,
        )
    assert collect_sorted_tuples(read_documents(spark, store_dir)) == expected_rows
    assert Counter(path.parent.name for path in data_files(store_dir)) == {
        "domain=cold 1%25": 1,
        "domain=hot": 2,
    }
    assert read_store_as_parquet(spark, store_dir).count() == len(expected_rows)
    [replaced_dir] = [
        path
        for path in unused_paths(open_store(spark, store_dir))
        if "/replaced/" in path
    ]
    assert len(list(Path(replaced_dir.removeprefix("file:")).glob("*/*.old"))) == len(
        original_files
    )


def test_compaction_preserves_columns_from_external_writers(spark, store_dir):
    existing_df = create_df(
        spark,
        {**schemas.STORED_DOCUMENT, "tag": "int"},
        [("a", "0", "old", None, at(), at(), 7)],
    )
    existing_df.write.partitionBy("domain").parquet(store_dir)
    backfill(messages(spark, "a/1", "b/1"), store_dir)
    untouched_file = data_files(store_dir)[-1]
    compact(spark, store_dir)
    assert len(data_files(store_dir)) == 2 and untouched_file.exists()
    assert collect_sorted_tuples(
        spark.read.parquet(store_dir, mergeSchema=True), "tag"
    ) == [(None,), (None,), (7,)]


def test_purged_file_is_reindexed_only_by_newer_message(spark, tmp_path, store_dir):
    collection = Collection(str(tmp_path))
    encoder = token_count_encoder()
    topic = FolderTopic(str(tmp_path / "topic"))
    backfill(
        messages(spark, "a/kept", "a/gone", "a/gone", "b/back", "c/kept", hours=5),
        store_dir,
    )
    index_store(read_documents(spark, store_dir), collection, encoder)
    root = write_files(tmp_path / "tree", {"a/kept": b"", "c/kept": b"\xff"})
    untouched_file = data_files(store_dir)[-1]

    assert (
        purge(spark, str(tmp_path / "missing"), store_dir, collection) == PurgeReport()
    )
    assert purge(spark, root, store_dir, collection) == PurgeReport(2, 2)
    assert purge(spark, root, store_dir, collection) == PurgeReport()
    assert (
        collect_sorted_tuples(read_store_as_parquet(spark, store_dir), "file_path")
        == [("a/kept",), ("c/kept",)]
        and untouched_file.exists()
    )

    topic.append(
        messages(spark, "a/gone", hours=1).union(
            messages(spark, "b/back", hours=9, first_offset=1)
        )
    )
    schedule = Schedule(str(tmp_path / "checkpoint"), drain=True)
    start_index_updates(
        topic.stream(spark), collection, encoder, schedule
    ).awaitTermination()
    assert collect_sorted_tuples(collection.open(spark).chunks, "doc_path") == [
        ("a/kept",),
        ("b/back",),
        ("c/kept",),
    ]


def test_paths_under_unreadable_directory_are_not_marked_deleted(spark):
    listing = create_df(
        spark,
        {"file_path": "string", "fault": "string"},
        [("a/1", None), ("a/shut", "Permission denied")],
    )
    paths = create_df(
        spark,
        {"file_path": "string"},
        zip(["a/1", "A/1", "a/shut/deep/2", "a/shutter/3", "", None]),
    )
    assert collect_sorted_tuples(find_deleted_paths(paths, listing)) == [
        ("A/1",),
        ("a/shutter/3",),
    ]
