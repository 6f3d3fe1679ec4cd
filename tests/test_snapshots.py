from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lotline.sources import snapshots
from lotline.sources.scratch import (
    materialize,
    scratch_folder,
    scratch_scope,
    get_checkpoint_dir,
)
from lotline.sources.snapshots import CorruptStateError, Part, Snapshot, Table
from tests.support import create_df, collect_sorted_tuples

NUMBERS = Table("numbers", {"id": "bigint"})
TOTALS = Table(
    "totals",
    {"key": "string", "n": "bigint"},
    combine=lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
)


@pytest.fixture
def latest(spark, tmp_path):
    return lambda: Snapshot.latest(spark, str(tmp_path / "my 50% state"))


def test_missing_directory_reads_as_empty_table(latest):
    assert latest().read(NUMBERS).dtypes == [("id", "bigint")]
    assert collect_sorted_tuples(latest().read(NUMBERS)) == []


def test_writes_are_invisible_until_committed(spark, latest):
    first_snapshot = latest().append(NUMBERS, spark.range(2)).commit()
    staged_snapshot = first_snapshot.rewrite(
        NUMBERS, first_snapshot.read(NUMBERS).selectExpr("id + 10 as id")
    )
    assert collect_sorted_tuples(latest().read(NUMBERS)) == [(0,), (1,)]
    staged_snapshot.commit()
    assert collect_sorted_tuples(latest().read(NUMBERS)) == [(10,), (11,)]
    assert collect_sorted_tuples(first_snapshot.read(NUMBERS)) == [(0,), (1,)]
    unused_names = [Path(path).name for path in latest().unused_paths()]
    assert unused_names == [
        f"part={first_snapshot.parts_of(NUMBERS)[0].name}",
        "000000000001.json",
    ]


def test_latest_commit_is_found_across_directories_and_from_stale_snapshot(
    spark, latest, monkeypatch
):
    monkeypatch.setattr(snapshots, "COMMITS_PER_FOLDER", 2)
    first_snapshot = snapshot = latest().commit()
    for _ in range(4):
        snapshot = snapshot.commit()
    Path(snapshot.root, "_commits", "000000003").mkdir()
    assert (
        latest().number
        == first_snapshot.refreshed(spark).number
        == snapshot.refreshed(spark).number
        == 5
    )


def test_concurrent_commit_fails_instead_of_overwriting(spark, latest):
    first_writer = latest().append(NUMBERS, spark.range(1))
    second_writer = latest().append(NUMBERS, spark.range(5))
    first_writer.commit()
    with pytest.raises(FileExistsError):
        second_writer.commit()
    assert collect_sorted_tuples(latest().read(NUMBERS)) == [(0,)]


def test_append_all_fails_if_any_write_fails(spark, latest):
    failing_df = spark.range(1).selectExpr(
        "cast(raise_error('disk full') as string) as key", "id as n"
    )
    with pytest.raises(Exception, match="disk full"):
        latest().append_all({NUMBERS: spark.range(3), TOTALS: failing_df})


@pytest.mark.parametrize(
    "damage", [b"", b'{"number": 1', b"[]", b'{"parts": 3}', b"\xff\xfe\xfd"]
)
def test_corrupt_commit_raises_error(spark, latest, damage):
    root = Path(latest().append(NUMBERS, spark.range(1)).commit().root)
    # Simulate a corrupt commit file.
    (root / "_commits" / "000000000" / "000000000002.json").write_bytes(damage)
    with pytest.raises(CorruptStateError):
        latest()


def test_compaction_preserves_keyed_table_rows(spark, latest, monkeypatch):
    monkeypatch.setattr(snapshots, "FOLD_AT", 3)
    snapshot = latest()
    for i in range(5):
        snapshot = snapshot.append(
            TOTALS,
            create_df(spark, TOTALS.schema, [("all", 1), ("all", 1), (str(i % 2), 1)]),
        )
        snapshot = snapshot.fold(TOTALS).commit()
        assert len(snapshot.parts_of(TOTALS)) < 3
    assert collect_sorted_tuples(latest().read(TOTALS)) == [
        ("0", 3),
        ("1", 2),
        ("all", 10),
    ]


def test_large_and_linked_parts_are_excluded_from_recent_parts(spark):
    parts = [
        Part(str(i), row_count, 1)
        for i, row_count in enumerate([None, 1000, 100, 9, 10, 1])
    ]
    base, recent = Snapshot(spark, "unused", 1, {NUMBERS.name: parts}).split_recent(
        NUMBERS
    )
    assert (base.parts_of(NUMBERS), recent.parts_of(NUMBERS)) == (parts[:3], parts[3:])


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_directories(spark):
    outer_dir = scratch_folder(spark, "outer")
    with pytest.raises(ZeroDivisionError), scratch_scope():
        inner_dir = scratch_folder(spark, "inner")
        assert Path(inner_dir).exists()
        raise ZeroDivisionError
    later_dir = scratch_folder(spark, "later")
    assert [
        Path(directory).exists() for directory in (outer_dir, inner_dir, later_dir)
    ] == [True, False, True]


def test_cluster_requires_checkpoint_dir():
    yarn_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(yarn_session)
