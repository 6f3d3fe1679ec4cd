"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import contextlib
import itertools
import json
import math
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lotline import schemas
from lotline.plans.rehearsal import stop_after
from lotline.sources.filesystem import Location
from lotline.sources.tables import INPUT_TABLES, table_path

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
}


def at(hours: float = 0) -> datetime:
    return datetime(2025, 3, 10, tzinfo=timezone.utc) + timedelta(hours=hours)


def arrow_table(schema, rows) -> pa.Table:
    """Build an Arrow table from tuples in schema order, or from dicts that may omit columns."""
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        row_dicts,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def create_df(spark, schema, rows):
    return spark.createDataFrame(arrow_table(schema, rows))


def records(df) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        (tuple(row.values()) for row in records(df.select(*columns or "*"))),
        key=_sort_key,
    )


def group_by_key(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


def physical_plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def count_scanned_rows(df, column: str) -> int:
    """Execute the query and count the rows decoded by Parquet scans that read ``column``."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    count = 0
    while stack:
        node = stack.pop()
        if (name := node.nodeName()) == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        elif name.startswith("Scan parquet") and column in list(
            node.schema().fieldNames()
        ):
            count += node.metrics().apply("numOutputRows").value()
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return count


def message(offset, content="text", path="a/1.txt", hours=0, partition=0) -> tuple:
    """Build a topic record containing one document."""
    domain, _, filename = path.partition("/")
    value = json.dumps(
        {"domain": domain, "filename": filename, "content": content, "file_path": path}
    )
    return f"{domain}_{filename}".encode(), value.encode(), at(hours), partition, offset


class FileCounter:
    """File-backed counter. An accumulator won't work inside a model, which outlives the task that loaded it."""

    def __init__(self, folder: Path):
        self._path = folder / "tally"
        self._path.touch()

    def add(self, count: int) -> None:
        with self._path.open("ab") as counter_file:
            counter_file.write(b"." * count)

    @property
    def value(self) -> int:
        return self._path.stat().st_size


def read_store_as_parquet(spark, store_dir):
    """Read a store as plain Parquet, like an external reader that knows only the directory layout."""
    df = spark.read.schema(schemas.to_ddl(schemas.STORED_DOCUMENT)).parquet(store_dir)
    return df.fillna({"domain": ""}).select(*schemas.STORED_DOCUMENT)


@contextlib.contextmanager
def stop_while_moving(monkeypatch, after: int):
    """Inject a failure into the enclosed job once it has moved ``after`` committed files."""
    original_move = Location.move_to
    move_counter = itertools.count()

    def move_or_fail(source, target):
        stop_after(after)(next(move_counter))
        original_move(source, target)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="Planned stop"):
        patch.setattr(Location, "move_to", move_or_fail)
        yield


def write_files(root: Path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)


def input_records(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def run_sql(data_dir: str, statement: str) -> list[dict]:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            conn.read_parquet(table_path(data_dir, name)).create_view(name)
        return conn.sql(statement).to_arrow_table().to_pylist()


def _sort_key(row):
    def to_comparable(value):
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.6g}"))
        return (0, 0) if value is None else (1, value)

    return [to_comparable(value) for value in row]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that both results have the same columns and rows, counting duplicates and ignoring row order."""
    sorted_results = [
        sorted(rows, key=lambda row: _sort_key(row.values()))
        for rows in (actual, expected)
    ]
    for actual_row, expected_row in zip(*sorted_results):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} should be {list(expected_row)}"
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} should be {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows should be {len(expected)}"
