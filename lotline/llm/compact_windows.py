"""NumPy routines for passage search: compact window generation and candidate verification.

A *token* is the hash of a word shingle. For a given hash function, a document's smallest token is the min-hash of every
subsequence containing it, and the same holds recursively to its left and right. Each node of the resulting Cartesian
tree therefore represents many subsequences, a compact window (Peng, Wang and Deng, "Near-Duplicate Sequence Search at
Scale for Large Language Model Memorization Evaluation"). ``passages`` joins the windows across all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from lotline.llm.arrays import (
    LOW_32_MASK,
    counts_to_offsets,
    to_list_array,
    owners,
    pack_binary,
    ranges,
    mix64,
    unpack_binary,
)
from lotline.llm.words import WHITESPACE, WordBatch, run_hashes, split_batches

WINDOW_SCHEMA = pa.schema(
    dict.fromkeys(("min_hash", "doc_id"), pa.int64())
    | dict.fromkeys(("centre", "start", "end"), pa.int32())
)
UNRESOLVED_START_SCHEMA = pa.schema(
    {"print": pa.int64(), "doc_id": pa.int64(), "start": pa.int32()}
)
EXCERPT_SCHEMA = (
    "source_id long, excerpt_start long, excerpt_end long, salts long, excerpt binary"
)
VERIFICATION_SCHEMA = (
    "doc_id long, open_starts array<int>, fingerprints array<long>, passages "
    "array<struct<start long, end long, source_id long, source_start long, source_end long, similarity double>>"
)
_POSITION_FIELDS = ("start", "end", "source_id", "source_start", "source_end")
_PASSAGE_TYPE = pa.struct(
    {**dict.fromkeys(_POSITION_FIELDS, pa.int64()), "similarity": pa.float64()}
)

# An odd multiplier and its modular inverse. Breaking ties by permuted position keeps trees shallow on repetitive text.
_PERMUTATION_MULTIPLIER = 0x9E3779B1
_PERMUTATION_INVERSE = pow(_PERMUTATION_MULTIPLIER, -1, 1 << 32)


@dataclass(frozen=True)
class PassageSearchConfig:
    """Settings for near-duplicate passage search.

    Passages of at least ``min_words`` are duplicates when the Jaccard similarity of their shingle sets reaches
    ``threshold``. A subsequence becomes a candidate when ``agreeing_hashes`` out of ``hashes`` hash functions point to
    the same position in an earlier document. Passages with fewer fall back to the exact search in ``open_stretches``.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 4
    agreeing_hashes: int = 2

    def __post_init__(self) -> None:
        if not (
            0 < self.shingle_words < self.min_words
            and 0 < self.agreeing_hashes <= self.hashes
        ):
            raise ValueError(
                "A passage must be longer than a shingle, and no more hashes can agree than there are."
            )

    @property
    def width(self) -> int:
        """The minimum passage length in tokens."""
        return self.min_words - self.shingle_words + 1

    def tokens(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return WordBatch.of(batch["text"], WHITESPACE).shingles(self.shingle_words)


def build_cartesian_nodes(
    priorities: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Build each document's Cartesian tree level by level, keeping nodes that span at least ``width`` tokens.

    Returns four rows: each node's document index, start position, minimum-token position and exclusive end position.
    """
    positions = np.arange(offsets[-1], dtype=np.uint32) - np.repeat(
        offsets[:-1].astype(np.uint32), np.diff(offsets)
    )
    keys = np.zeros(len(positions) + 1, np.uint64)
    np.left_shift(priorities, np.uint64(32), out=keys[:-1])
    keys[:-1] |= positions * np.uint32(_PERMUTATION_MULTIPLIER)
    spans = np.stack([np.arange(len(offsets) - 1), offsets[:-1], offsets[1:]])
    nodes = [np.empty((4, 0), np.int64)]
    while (spans := spans.compress(spans[2] - spans[1] >= width, axis=1)).size:
        doc_idx, left, right = spans
        min_keys = np.minimum.reduceat(keys[: right[-1] + 1], spans[1:].T.ravel())[::2]
        centre = offsets[doc_idx] + (
            min_keys * np.uint64(_PERMUTATION_INVERSE) & np.uint64(LOW_32_MASK)
        ).view(np.int64)
        nodes.append(np.stack([doc_idx, left, centre, right]))
        spans = np.stack(
            [[doc_idx, left, centre], [doc_idx, centre + 1, right]], axis=-1
        ).reshape(3, -1)
    return np.concatenate(nodes, axis=1)


def windows(
    batches: Iterator[pa.RecordBatch], search: PassageSearchConfig
) -> Iterator[pa.RecordBatch]:
    """Emit one row per compact window. Minimum-length passages starting in ``[start, end)`` share its ``min_hash``."""
    for batch in split_batches(batches):
        tokens, offsets = search.tokens(batch)
        for seed in range(search.hashes):
            priorities = mix64(tokens + np.uint64(seed))
            doc_idx, left, centre, right = build_cartesian_nodes(
                priorities, offsets, search.width
            )
            start = np.maximum(left, centre - search.width + 1)
            last = np.minimum(centre, right - search.width)
            positions = {"centre": centre, "start": start, "end": last + 1}
            yield pa.record_batch(
                {
                    "min_hash": priorities[centre].view(np.int64),
                    "doc_id": batch["doc_id"].take(doc_idx),
                }
                | {
                    name: (pos - offsets[doc_idx]).astype(np.int32)
                    for name, pos in positions.items()
                }
            )


def extract_excerpts(
    batches: Iterator[pa.RecordBatch], search: PassageSearchConfig
) -> Iterator[pa.RecordBatch]:
    """Extract the tokens in each document's ``wanted`` ranges, along with the ``salts`` of the requesting rows."""
    for batch in split_batches(batches):
        tokens, offsets = search.tokens(batch)
        doc_idx = batch["wanted"].value_parent_indices().to_numpy()
        start, end, salts = (
            field.to_numpy() for field in batch["wanted"].flatten().flatten()
        )
        counts = (np.minimum(end, np.diff(offsets)[doc_idx]) - start).clip(0)
        excerpt = pack_binary(
            tokens[ranges(offsets[doc_idx] + start, counts)], counts_to_offsets(counts)
        )
        key = {
            "source_id": batch["doc_id"].take(doc_idx),
            "excerpt_start": start,
            "excerpt_end": end,
        }
        yield pa.record_batch(key | {"salts": salts, "excerpt": excerpt})


def _align_tokens(
    doc_tokens: np.ndarray, source_tokens: np.ndarray, shift: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of shared tokens in both arrays, preferring offset ``shift`` if the source repeats one."""
    order = source_tokens.argsort(kind="stable")
    source_pos = np.arange(shift, shift + len(doc_tokens))
    source_pos = np.minimum(np.maximum(source_pos, 0), len(source_tokens) - 1)
    (misaligned,) = (source_tokens[source_pos] != doc_tokens).nonzero()
    source_pos[misaligned] = order.take(
        source_tokens.searchsorted(doc_tokens[misaligned], sorter=order), mode="clip"
    )
    (doc_pos,) = (source_tokens[source_pos] == doc_tokens).nonzero()
    return doc_pos, source_pos[doc_pos]


def _distinct_count(*arrays: np.ndarray) -> int:
    """Count the distinct tokens across the arrays, at least one of which must be non-empty."""
    tokens = np.concatenate(arrays)
    tokens.sort()
    return np.count_nonzero(tokens[1:] != tokens[:-1]) + 1


def _find_similar_spans(
    doc_tokens: np.ndarray,
    source_tokens: np.ndarray,
    doc_pos: np.ndarray,
    source_pos: np.ndarray,
    search: PassageSearchConfig,
) -> Iterator[tuple[int, int, int, int, float]]:
    """Trim a candidate to its shared tokens and split at the widest gap until spans meet the similarity threshold."""
    stack = [(doc_pos, source_pos)] if len(doc_pos) else []
    while stack:
        doc_pos, source_pos = stack.pop()
        start, end = int(doc_pos[0]), int(doc_pos[-1]) + 1
        if end - start < search.width:
            continue
        source_start = int(source_pos[source_pos.argmin()])
        source_end = int(source_pos[source_pos.argmax()]) + 1
        if source_end - source_start < search.width:
            continue
        doc_span = doc_tokens[start:end]
        source_span = source_tokens[source_start:source_end]
        union = _distinct_count(doc_span, source_span)
        if (
            similarity := (
                _distinct_count(doc_span) + _distinct_count(source_span) - union
            )
            / union
        ) >= search.threshold:
            yield start, end, source_start, source_end, similarity
            continue
        gaps = np.maximum(
            doc_pos[1:] - doc_pos[:-1], np.abs(source_pos[1:] - source_pos[:-1])
        )
        (widest,) = (gaps == gaps[gaps.argmax()]).nonzero()
        split_idx = widest[len(widest) // 2] + 1
        stack += [
            (doc_pos[:split_idx], source_pos[:split_idx]),
            (doc_pos[split_idx:], source_pos[split_idx:]),
        ]


def _find_exact_match_starts(
    doc_pos: np.ndarray, source_pos: np.ndarray, width: int
) -> np.ndarray:
    """Return the start positions of runs of ``width`` tokens that are consecutive in both document and source."""
    breaks = counts_to_offsets(
        (doc_pos[1:] - doc_pos[:-1] != 1) | (source_pos[1:] - source_pos[:-1] != 1)
    )
    return doc_pos[(breaks[width - 1 :] == breaks[: 1 - width]).nonzero()]


def _compute_fingerprints(
    tokens: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Hash the ``width`` tokens at each of ``starts``, which must be ascending. Other tokens are not hashed."""
    counts = np.diff(starts, append=len(tokens)).clip(max=width)
    return run_hashes(tokens[ranges(starts, counts)], width)[
        counts_to_offsets(counts)[:-1]
    ]


def verify(
    batches: Iterator[pa.RecordBatch], search: PassageSearchConfig
) -> Iterator[pa.RecordBatch]:
    """Verify each document's ``candidates`` against their source excerpts.

    Emits the verified passages and the unresolved starts: positions in the ``shared`` intervals with no exact match in
    any excerpt. Each comes with a fingerprint of the minimum-length passage starting there.
    """
    for batch in split_batches(batches):
        tokens, offsets = search.tokens(batch)
        is_unresolved = np.zeros(len(tokens), bool)
        start, end = (field.to_numpy() for field in batch["shared"].flatten().flatten())
        is_unresolved[
            ranges(
                offsets[batch["shared"].value_parent_indices().to_numpy()] + start,
                end - start,
            )
        ] = True

        passages = [[] for _ in range(len(batch))]
        *position_columns, excerpt_column = batch["candidates"].flatten().flatten()
        excerpt_tokens, excerpt_offsets = unpack_binary(excerpt_column, np.uint64)
        for doc_idx, source_tokens, start, end, source_id, shift, excerpt_start in zip(
            batch["candidates"].value_parent_indices().to_pylist(),
            np.split(excerpt_tokens, excerpt_offsets[1:-1]),
            *(column.to_pylist() for column in position_columns),
        ):
            doc_tokens = tokens[offsets[doc_idx] : offsets[doc_idx + 1]][start:end]
            excerpt_pos = start + shift - excerpt_start
            if (
                excerpt_pos >= 0
                and doc_tokens.tobytes()
                == source_tokens[excerpt_pos : excerpt_pos + end - start].tobytes()
            ):
                is_unresolved[
                    offsets[doc_idx] + start : offsets[doc_idx] + end - search.width + 1
                ] = False
                passages[doc_idx].append(
                    (start, end, source_id, start + shift, end + shift, 1.0)
                )
                continue
            doc_pos, source_pos = _align_tokens(doc_tokens, source_tokens, excerpt_pos)
            is_unresolved[
                offsets[doc_idx]
                + start
                + _find_exact_match_starts(doc_pos, source_pos, search.width)
            ] = False
            passages[doc_idx] += [
                (
                    start + doc_lo,
                    start + doc_hi,
                    source_id,
                    excerpt_start + source_lo,
                    excerpt_start + source_hi,
                    similarity,
                )
                for doc_lo, doc_hi, source_lo, source_hi, similarity in _find_similar_spans(
                    doc_tokens, source_tokens, doc_pos, source_pos, search
                )
            ]

        starts = np.flatnonzero(is_unresolved)
        start_offsets = np.searchsorted(starts, offsets)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "open_starts": to_list_array(
                    (starts - offsets[owners(start_offsets)]).astype(np.int32),
                    start_offsets,
                ),
                "fingerprints": to_list_array(
                    _compute_fingerprints(tokens, starts, search.width).view(np.int64),
                    start_offsets,
                ),
                "passages": pa.array(passages, pa.list_(_PASSAGE_TYPE)),
            }
        )


def open_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per start position that :func:`verify` left unresolved, with its fingerprint."""
    for batch in batches:
        doc_ids = batch["doc_id"].take(batch["open_starts"].value_parent_indices())
        yield pa.record_batch(
            [batch["fingerprints"].flatten(), doc_ids, batch["open_starts"].flatten()],
            UNRESOLVED_START_SCHEMA,
        )
