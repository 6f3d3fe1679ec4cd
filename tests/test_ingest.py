"""Tests for streaming ingestion and the document store. The invalid messages are synthetic."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from lotline import schemas
from lotline.operators.lookup import LookupTable
from lotline.plans.rehearsal import stop_after
from lotline.sources import scratch, snapshots
from lotline.sources.document_store import open_store, read_documents, read_quarantine
from lotline.sources.filesystem import Location
from lotline.sources.snapshots import Snapshot
from lotline.sources.topics import FolderTopic
from lotline.streaming import reports
from lotline.streaming.batches import Schedule
from lotline.streaming.ingest import IngestOptions, start_ingest
from lotline.streaming.resends import (
    SEEN_MESSAGES,
    with_fingerprint,
    deduplicate_messages,
)
from tests.support import (
    arrow_table,
    at,
    create_df,
    message,
    physical_plan,
    read_store_as_parquet,
    count_scanned_rows,
    stop_while_moving,
    collect_sorted_tuples,
)


class IngestHarness:
    """Run ingestion against a temporary topic, store and checkpoint."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.store_dir = str(folder / "store")
        self.topic = FolderTopic(str(folder / "topic"))

    def send(self, *messages):
        self.topic.append(create_df(self.spark, schemas.MESSAGE, messages).coalesce(1))

    def ingest(
        self, after_batch=lambda batch_id: None, checkpoint="checkpoint", **options
    ):
        schedule = Schedule(
            str(self.folder / checkpoint), drain=True, after_batch=after_batch
        )
        options = IngestOptions(keep_offsets=True, **options)
        start_ingest(
            self.spark, self.topic, self.store_dir, schedule, options
        ).awaitTermination()

    def store(self):
        return open_store(self.spark, self.store_dir)

    def stored(self, column="msg_offset"):
        return [
            value
            for (value,) in collect_sorted_tuples(
                read_documents(self.spark, self.store_dir), column
            )
        ]


@pytest.fixture
def site(spark, tmp_path):
    return IngestHarness(spark, tmp_path)


def test_running_ingest_timestamps_each_batch_and_partitions_by_domain(spark, site):
    schedule = Schedule(str(site.folder / "checkpoint"), 0.2)
    query = start_ingest(
        spark, site.topic, site.store_dir, schedule, IngestOptions(keep_offsets=True)
    )
    try:
        for start in (0, 3):
            site.send(
                *(
                    message(offset, path=f"{domain}/x.txt")
                    for offset, domain in enumerate(["007", "7", ""], start)
                )
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert list(Counter(site.stored("processed_at")).values()) == [3, 3]
    partition_dirs = {path.name for path in (site.folder / "store").glob("domain=*")}
    assert len(partition_dirs) == 3 and partition_dirs > {"domain=007", "domain=7"}
    assert collect_sorted_tuples(
        read_documents(spark, site.store_dir, ""), "domain", "msg_offset"
    ) == [("", 2), ("", 5)]


def test_batch_overhead_does_not_grow_with_history(site, monkeypatch):
    monkeypatch.setattr(snapshots, "FOLD_AT", 3)
    monkeypatch.setattr(
        scratch,
        "TemporaryFolder",
        lambda *args: pytest.fail("A batch wrote a scratch table"),
    )
    list_calls, last_match = [], Location.last_match
    monkeypatch.setattr(
        Location,
        "last_match",
        lambda pattern: list_calls.append(pattern) or last_match(pattern),
    )
    site.send(*map(message, range(80)))
    cumulative_list_calls = []
    site.ingest(
        lambda batch_id: cumulative_list_calls.append(len(list_calls)),
        max_rate=1,
        report=True,
    )
    assert cumulative_list_calls == cumulative_list_calls[:1] * 8
    assert max(map(len, site.store().parts.values())) <= 4
    assert site.stored() == list(range(80))


def test_restart_after_interrupted_file_move_stores_rows_exactly_once(
    spark, site, monkeypatch
):
    site.send(*(message(offset, path=f"{offset}/x.txt") for offset in range(4)))
    with stop_while_moving(monkeypatch, after=2):
        site.ingest()
    site.ingest()
    assert collect_sorted_tuples(
        read_store_as_parquet(spark, site.store_dir), "domain"
    ) == list(zip("0123"))


def test_uncommitted_batch_is_reprocessed(site, monkeypatch):
    site.send(message(0), message(1))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            Snapshot, "commit", lambda snapshot: stop_after(0)(snapshot.number)
        )
        site.ingest()
    assert site.stored() == []
    site.ingest()
    assert site.stored() == [0, 1]


def test_replaying_committed_batch_is_idempotent(site):
    site.send(message(0))
    site.ingest()
    site.send(message(1))
    with pytest.raises(StreamingQueryException):
        site.ingest(stop_after(1))
    site.send(message(2))
    batch_ids = []
    site.ingest(batch_ids.append)
    site.ingest(batch_ids.append)
    assert batch_ids == [1, 2]
    assert site.stored() == [0, 1, 2]


def test_new_checkpoint_reingests_from_starting_offsets(site):
    site.send(message(0), message(1), message(7), message(7, partition=1))
    site.ingest()
    site.ingest(checkpoint="replay", starting_offsets={0: 1})
    assert site.stored() == [0, 1, 1, 7, 7, 7]


def test_reports_are_computed_per_batch(site):
    site.send(message(0, None), (None, b"ping", at(), 0, 1))
    site.ingest(report=True)
    assert site.store().number == 0 and not list(
        (site.folder / "store").rglob("*.parquet")
    )
    site.send(
        *(
            message(2 + size, "é" * size, f"{domain}/{size}.txt")
            for size, domain in enumerate("cbba")
        )
    )
    site.ingest(report=True)
    site.send(message(9, "😀", "a/9.txt"))
    site.ingest(report=True)
    store = site.store()
    totals = store.read(reports.BATCH_TOTALS)
    assert dict(collect_sorted_tuples(totals, "processed_at", "doc_count")) == Counter(
        site.stored("processed_at")
    )
    assert collect_sorted_tuples(totals.drop("processed_at")) == [
        (1, 4, 0, 3, 6, 1.5),
        (2, 1, 1, 1, 1, 1.0),
    ]
    ranking = collect_sorted_tuples(
        store.read(reports.BATCH_DOMAINS), "batch_id", "rank", "domain", "doc_count"
    )
    assert ranking == [(1, 1, "b", 2), (1, 2, "a", 1), (1, 3, "c", 1), (2, 1, "a", 1)]
    samples = collect_sorted_tuples(
        store.read(reports.BATCH_SAMPLES), "batch_id", "filename"
    )
    assert samples == [(1, "0.txt"), (1, "1.txt"), (1, "2.txt"), (2, "9.txt")]


def test_rate_limit_delays_messages_without_data_loss(spark, site):
    backlog = [message(offset**3) for offset in range(23)] + [
        message(offset, None, partition=1) for offset in range(7)
    ]
    site.send(*backlog)
    with pytest.raises(StreamingQueryException):
        site.ingest(stop_after(0), max_rate=1, record_intake=True)
    site.ingest(max_rate=1, record_intake=True)
    large_partition, small_partition = collect_sorted_tuples(
        reports.aggregate_partition_stats(spark, site.store_dir)
    )
    assert (large_partition, small_partition) == (
        (0, 23, 23, 22**3, 10),
        (1, 7, 0, 6, 7),
    )
    partition_stats = (
        site.store().read(reports.BATCH_PARTITION_STATS).where("msg_partition = 0")
    )
    assert collect_sorted_tuples(partition_stats, "batch_id", "last_offset") == [
        (0, 9**3),
        (1, 19**3),
        (2, 22**3),
    ]
    assert site.stored() == [offset**3 for offset in range(23)]


def test_rate_limited_batch_scans_only_files_containing_its_messages(site, monkeypatch):
    scanned_row_counts = []
    original_portions = FolderTopic.portions

    def spy_portions(*args, **options):
        for batch, bookmark in original_portions(*args, **options):
            scanned_row_counts.append(
                count_scanned_rows(batch.select("msg_value"), "msg_value")
            )
            yield batch, bookmark

    monkeypatch.setattr(FolderTopic, "portions", spy_portions)
    # The partitions' offsets are far apart, so each file's min/max statistics overlap every batch's offset ranges.
    for start in (0, 10, 20):
        site.send(
            *(
                message(1000 * partition + start + i, partition=partition)
                for i in range(10)
                for partition in range(3)
            )
        )
    site.ingest(max_rate=1)
    assert site.stored() == [
        1000 * partition + i for partition in range(3) for i in range(30)
    ]
    assert scanned_row_counts == [30, 30, 30]


def test_rate_limited_ingest_handles_irregular_rows_in_unsorted_files_with_special_paths(
    spark, site
):
    filenames = ["a b/same.parquet", "c/same.parquet", "50% [x] {y}+#.parquet"]
    backlog = [
        *map(message, range(14)),
        message(3),
        (None, None, at(), 0, 14),
        message(None, partition=1),
    ]
    backlog.append(message(0, partition=1))
    for i, filename in enumerate(filenames):
        (path := Path(site.topic.path, filename)).parent.mkdir(
            parents=True, exist_ok=True
        )
        pq.write_table(arrow_table(schemas.MESSAGE, backlog[i::3][::-1]), path)
    site.ingest(max_rate=1, record_intake=True, starting_offsets={0: 1, 1: 0})
    assert site.stored() == sorted([*range(14), 3])
    assert collect_sorted_tuples(
        reports.aggregate_partition_stats(spark, site.store_dir)
    ) == [(0, 15, 14, 14, 10), (1, 1, 1, 0, 1)]


def test_rate_limit_can_be_removed_mid_backlog(site):
    site.send(
        *(
            message(offset, partition=partition)
            for offset in range(12)
            for partition in range(5)
        )
    )
    with pytest.raises(StreamingQueryException):
        site.ingest(stop_after(0), max_rate=1)
    assert site.stored() == sorted([*range(10)] * 5)
    site.ingest()
    assert site.stored() == sorted([*range(12)] * 5)


def test_late_message_lookup_prunes_history_to_matching_hour_buckets(spark, site):
    columns = (
        "id * 3600000000 as sent_micros",
        "x'00' as fingerprint",
        "0 as msg_partition",
        "id as msg_offset",
    )
    history = spark.range(1000).selectExpr(*columns)
    batch = LookupTable.of(history.where("msg_offset in (3, 999)"))
    duplicates = (
        site.store()
        .append(SEEN_MESSAGES, history)
        .read_matching(SEEN_MESSAGES, batch, ["sent_micros", "fingerprint"])
    )
    assert "In(bucket, [3,999])" in physical_plan(duplicates)
    assert collect_sorted_tuples(duplicates, "msg_offset") == [(3,), (999,)]


def test_fingerprints_are_materialized_only_for_history_lookup_and_not_rescanned(
    spark, site, monkeypatch
):
    written_paths, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: written_paths.append(path) or write(writer, path),
    )
    monkeypatch.setattr(
        type(spark.range(0)),
        "first",
        lambda df: pytest.fail("The fingerprints were scanned again"),
    )

    def create_batch(*messages):
        return with_fingerprint(create_df(spark, schemas.MESSAGE, messages))

    store, deduplicated = deduplicate_messages(
        site.store(), create_batch(message(0), message(1), message(2, hours=5))
    )
    assert (
        collect_sorted_tuples(deduplicated, "msg_offset") == [(0,), (2,)]
        and len(written_paths) == 1
    )
    store, deduplicated = deduplicate_messages(
        store.commit(), create_batch(message(3, hours=5), message(4, hours=7))
    )
    assert (
        collect_sorted_tuples(deduplicated, "msg_offset") == [(4,)]
        and len(written_paths) == 3
    )


def test_deduplication_handles_irregular_rows_and_batches_without_documents(site):
    null_key_msg = (None, *message(1)[1:])
    null_timestamp_msg = (*message(2)[:2], None, 0, 2)
    site.send(
        message(0),
        message(0),
        null_key_msg,
        null_timestamp_msg,
        message(None, "no offset"),
    )
    site.ingest(drop_resends=True)
    site.send((None, None, at(), 0, 3))
    site.ingest(drop_resends=True)
    site.send(
        message(4), (*null_key_msg[:4], 5), (*null_timestamp_msg[:4], 6), message(7, "")
    )
    site.ingest(drop_resends=True)
    assert site.stored() == [0, 0, 1, 2, 6, 7]


def test_deduplicates_across_restarts_and_quarantines_invalid_messages(site):
    checkpoint_dir = Path(scratch.get_checkpoint_dir(site.spark))
    scratch_before = set(checkpoint_dir.iterdir())
    null_key_msg = (None, *message(3)[1:])
    site.send(
        message(0),
        message(1),
        message(2, hours=1),
        null_key_msg,
        (b"k", b"{", at(), 0, 4),
    )
    site.ingest(drop_resends=True, quarantine=True, compact_every=2)
    site.send(
        message(5),
        (*null_key_msg[:4], 6),
        (b"", *null_key_msg[1:4], 7),
        message(8, hours=-900),
        message(9, "other"),
    )
    site.ingest(drop_resends=True, quarantine=True, compact_every=2)
    assert site.stored() == [0, 2, 3, 7, 8, 9]
    assert collect_sorted_tuples(read_quarantine(site.spark, site.store_dir)) == [
        (b"k", b"{", at(), 0, 4, "malformed")
    ]
    assert len(list(Path(site.store_dir).glob("domain=*/*.parquet"))) == 1
    assert set(checkpoint_dir.iterdir()) == scratch_before
