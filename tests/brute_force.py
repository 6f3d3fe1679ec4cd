"""Brute-force reference implementations of logic that SQL cannot express."""

from __future__ import annotations

import hashlib
import re
from decimal import Decimal

import numpy as np

from tests.support import group_by_key

# Exclude the four control characters that Python treats as whitespace but Unicode does not.
_WHITESPACE_PATTERN = r"[^\S\x1c-\x1f]"


def chunk_text(text: str, size: int = 500, overlap: int = 100) -> list[str]:
    def split_recursively(text: str, separators: list[str]) -> list[str]:
        separator = next(separator for separator in separators if separator in text)
        if separator:
            first, *rest = text.split(separator)
            segments = [first] + [separator + segment for segment in rest]
        else:
            segments = list(text)
        chunks, buffer = [], []
        for segment in filter(None, segments):
            if separator and len(segment) >= size:
                chunks += [
                    "".join(buffer),
                    *split_recursively(
                        segment, separators[separators.index(separator) + 1 :]
                    ),
                ]
                buffer = []
                continue
            if len("".join(buffer) + segment) > size:
                chunks.append("".join(buffer))
                while len("".join(buffer)) > min(overlap, size - len(segment)):
                    buffer.pop(0)
            buffer.append(segment)
        return [*chunks, "".join(buffer)]

    stripped = (
        re.sub(rf"\A{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+\Z", "", chunk)
        for chunk in split_recursively(text, ["\n\n", "\n", " ", ""])
    )
    return list(filter(None, stripped))


def parse_metadata(text: str) -> dict:
    location = re.search(rf"quận{_WHITESPACE_PATTERN}*[0-9]+", text.lower())
    price = re.search(rf"([0-9]+(?:\.[0-9]+)?){_WHITESPACE_PATTERN}*tỷ", text.lower())
    area = re.search(rf"([0-9]+){_WHITESPACE_PATTERN}*m2", text.lower())
    return {
        "location": location and location[0],
        "price": price and float(Decimal(price[1] + "e9")),
        "area": int(area[1]) if area and int(area[1]) < 2**63 else None,
    }


def token_counts(text: str) -> list[float]:
    counts = [0.0] * 64
    for token in filter(None, re.split(f"{_WHITESPACE_PATTERN}+", text.lower())):
        counts[int(hashlib.md5(token.encode()).hexdigest()[:8], 16) % 64] += 1
    return counts


def build_corpus(files: list[dict]) -> dict[str, str]:
    return {
        file["file_path"]: re.sub(
            "\r\n?", "\n", file["content"].decode(errors="ignore")
        )
        for file in files
        if file["content"] is not None and "." in file["file_path"].rpartition("/")[2]
    }


def build_index_rows(texts: dict[str, str], with_source: bool = False) -> list[dict]:
    rows = []
    for path, text in texts.items():
        metadata = (
            {"source": path.rpartition("/")[2]} if with_source else {}
        ) | parse_metadata(text)
        for chunk_id, chunk in enumerate(chunk_text(text)):
            row = {"doc_path": path, "chunk_id": chunk_id, "chunk_text": chunk}
            rows.append(row | metadata | {"embedding": token_counts(chunk)})
    return rows


def is_usable(vector: list | None) -> bool:
    return bool(
        vector
        and len(vector) == 64
        and None not in vector
        and np.isfinite(vector).all()
        and any(vector)
    )


def unit_vectors(rows: list[dict]) -> np.ndarray:
    matrix = np.array([row["embedding"] for row in rows], float).reshape(len(rows), 64)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def passes(question: dict, chunk: dict) -> bool:
    if question["q_location"] and chunk["location"] != question["q_location"]:
        return False
    return not question["max_price"] or (
        chunk["price"] is not None and chunk["price"] <= question["max_price"]
    )


def first_chunk_per_listing(chunks: list[dict]) -> list[dict]:
    return list(
        {
            chunk["doc_path"]: chunk
            for chunk in sorted(chunks, key=lambda row: -row["chunk_id"])
        }.values()
    )


def count_top_k_hits(hits, true_scores, key):
    """Validate the count, order and exact scores of one question's hits, and return how many are in the true top 5."""
    hits = sorted(hits, key=lambda hit: hit["rank"])
    assert [hit["rank"] for hit in hits] == list(range(1, min(5, len(true_scores)) + 1))
    assert len({key(hit) for hit in hits}) == len(hits)
    assert hits == sorted(hits, key=lambda hit: (-hit["score"], key(hit)))
    assert all(abs(hit["score"] - true_scores[key(hit)]) <= 5.1e-7 for hit in hits)
    top_scores = sorted(true_scores.values())[-5:]
    return sum(hit["score"] >= top_scores[0] - 5.1e-7 for hit in hits)


def assert_neighbour_recall(result, listings):
    hits_by_path = group_by_key(result, "doc_path")
    paths = [row["doc_path"] for row in listings]
    vectors = unit_vectors(listings)
    true_positives = 0
    for path, vector in zip(paths, vectors):
        true_scores = dict(zip(paths, (vectors @ vector).tolist()))
        del true_scores[path]
        true_positives += count_top_k_hits(
            hits_by_path.pop(path, []), true_scores, lambda hit: hit["similar_path"]
        )
    assert not hits_by_path
    assert true_positives >= 0.8 * len(result)
