"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re

import pyarrow as pa

CORPUS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score",
    "record",
    "size",
    "salt",
    "start",
    "slot",
    "words",
    "row",
    "rank",
    "place",
    "Shard",
    "a.b",
)


def words(seed: int, count: int, vocab_size: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def random_text(seed: int, count: int) -> str:
    return " ".join(words(seed, count)) + "."


def apply_random_edits(tokens: list[str], seed: int, num_edits: int) -> list[str]:
    rng, edited = random.Random(seed), list(tokens)
    for index in rng.sample(range(len(edited)), num_edits):
        edited[index] = f"edit{rng.randrange(10**9)}"
    return edited


def split_at_spaces(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def split_at_punctuation(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def ngrams(tokens: list, n: int) -> list[tuple]:
    """Return all n-grams. A non-empty input with fewer than ``n`` tokens produces one tuple of all its tokens."""
    return [
        tuple(tokens[start : start + n])
        for start in range(max(len(tokens) - n + 1, min(len(tokens), 1)))
    ]


def documents(spark, rows, num_partitions: int = 3):
    """Create a corpus DataFrame from ``(doc_id, text, source)`` tuples or from texts, which are assigned IDs from 0."""
    normalized_rows = [
        row if isinstance(row, tuple) else (doc_id, row, "web")
        for doc_id, row in enumerate(rows)
    ]
    table = pa.Table.from_pylist(
        [dict(zip(CORPUS_SCHEMA.names, row)) for row in normalized_rows], CORPUS_SCHEMA
    )
    return spark.createDataFrame(table).repartition(num_partitions)


EDGE_CASE_ROWS = [
    (1, None, "web"),
    (2, "", None),
    (3, " \n\t ", "web"),
    (4, random_text(4, 80), "books"),
    (4, random_text(4, 80), "books"),
    (5, random_text(5, 70), "books"),
    (5, "a lesser text under the same ID", "web"),
    (None, random_text(6, 60), None),
    (None, None, None),
    (-(2**63), random_text(4, 80), "web"),
    (2**63 - 1, "É é ü \x00 😀 " + "x" * 5000, ""),
    (7, random_text(7, 60_000), "web"),
    (8, "la " * 5000, "web"),
]
EDGE_CASE_IDS = sorted({row[0] for row in EDGE_CASE_ROWS} - {None})


def edge_case_documents(spark):
    """Create a corpus with nulls, blank and very long texts, duplicate rows and IDs, extreme IDs and conflicting column names."""
    return documents(spark, EDGE_CASE_ROWS).selectExpr(
        "*", *(f"'mine' as `{name}`" for name in CONFLICTING_COLUMNS)
    )
