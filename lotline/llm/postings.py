"""Build and intersect the posting lists of one segment of a positional index."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

from lotline.llm.arrays import (
    LOW_32_MASK,
    counts_to_offsets,
    to_list_array,
    parent_indices,
    owners,
    pack_binary,
    portions,
    ranges,
    unpack_binary,
)
from lotline.llm.words import NON_ALPHANUMERIC, WordBatch, split_batches

INDEX_SCHEMA = "segment long, term string, positions binary, documents array<struct<doc_id long, n_words long>>"
# Reserved term that never matches a word. Its row lists the segment's documents in order.
DIRECTORY_TERM = ""

_SEGMENT_BYTES = 8 << 20
_CANDIDATES_AT_ONCE = 1 << 19
_SENTINEL_POSITION = 1 << 62


def index_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build an inverted index of a task's texts. Positions are ascending 32-bit word offsets within the segment."""
    for segment_index, batch in enumerate(split_batches(batches, _SEGMENT_BYTES)):
        words = WordBatch.of(batch["text"], NON_ALPHANUMERIC)
        terms, codes = words.coded()
        positions = np.sort((codes << 32) | np.arange(len(codes))).astype(np.uint32)
        documents = pa.StructArray.from_arrays(
            [batch["doc_id"], words.counts], ["doc_id", "n_words"]
        )
        num_rows = len(terms) + 1
        yield pa.record_batch(
            {
                "segment": np.full(
                    num_rows, (TaskContext.get().partitionId() << 32) + segment_index
                ),
                "term": pa.concat_arrays(
                    [terms.cast(pa.string()), pa.array([DIRECTORY_TERM])]
                ),
                "positions": pack_binary(
                    positions, counts_to_offsets(np.bincount(codes, minlength=num_rows))
                ),
                "documents": to_list_array(
                    documents, np.append(np.zeros(num_rows, np.int64), len(documents))
                ),
            }
        )


@dataclass(frozen=True)
class Phrases:
    """Sliding word windows over benchmark items.

    Each row of ``terms`` holds one window's ``vocabulary`` indices, padded with -1. ``items`` maps rows to their items.
    """

    item_ids: pa.Array
    vocabulary: pa.Array
    terms: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, width: int) -> Phrases:
        words = WordBatch.of(items["text"].combine_chunks(), NON_ALPHANUMERIC)
        vocabulary, codes = words.coded()
        window_counts = np.maximum(
            words.counts - width + 1, np.minimum(words.counts, 1)
        )
        item_indices = owners(counts_to_offsets(window_counts))
        positions = ranges(words.bounds[:-1], window_counts)[:, None] + np.arange(width)
        terms = np.where(
            positions < words.bounds[item_indices + 1, None],
            codes.take(positions, mode="clip"),
            -1,
        )
        return cls(
            items["item_id"].combine_chunks(),
            vocabulary,
            terms.astype(np.int32),
            item_indices,
        )


def _intersect(
    keys: np.ndarray,
    terms: np.ndarray,
    rarity_order: np.ndarray,
    windows: np.ndarray,
    anchors: np.ndarray,
    slop: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the positions of a window's rarest term where every other term occurs within ``slop`` of its offset.

    Terms are checked from rarest to most frequent.
    """
    for rank in range(1, terms.shape[1]):
        column = rarity_order[windows, rank]
        term = terms[windows, column]
        offset = column - rarity_order[windows, 0]
        min_key = (term << 32) + anchors + offset - slop * (offset < 0)
        is_match = (term < 0) | (keys[np.searchsorted(keys, min_key)] <= min_key + slop)
        windows = windows[is_match]
        anchors = anchors[is_match]
    return windows, anchors


def _walk_nearest_terms(
    keys: np.ndarray,
    terms: np.ndarray,
    column: np.ndarray,
    positions: np.ndarray,
    step: int,
) -> np.ndarray:
    """Advance to the nearest occurrence of each successive term. A missing term yields an out-of-range position."""
    width = terms.shape[1]
    for _ in range(1, width):
        column = column + step
        term = terms[np.arange(len(positions)), column % width]
        nearest = np.searchsorted(
            keys, (term << 32) + positions, "right" if step > 0 else "left"
        ) - (step < 0)
        positions = np.where(
            (column == column % width) & (term >= 0),
            keys.take(nearest, mode="clip") - (term << 32),
            positions,
        )
    return positions.clip(-LOW_32_MASK, LOW_32_MASK)


def _merge_spans(group: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Merge overlapping spans within each group."""
    starts = np.sort((group << 32) + start)
    ends = np.sort((group << 32) + end)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= ends[:-1]
    return np.stack(
        [
            starts[is_boundary[:-1]] >> 32,
            starts[is_boundary[:-1]] & LOW_32_MASK,
            ends[is_boundary[1:]] & LOW_32_MASK,
        ]
    )


def search_segment(postings: pa.Table, phrases: Phrases, slop: int) -> pa.Table:
    """Find phrase matches in a segment, given its directory row and the terms' posting lists, keyed by ``code``."""
    postings = postings.sort_by("code")
    doc_ids, n_words = postings["documents"][len(postings) - 1].values.flatten()
    doc_offsets = counts_to_offsets(n_words.to_numpy())
    codes = postings["code"].to_numpy()
    positions, list_offsets = unpack_binary(postings["positions"], np.uint32)
    keys = np.concatenate(
        [
            [-_SENTINEL_POSITION],
            (codes[owners(list_offsets)] << 32) + positions,
            [_SENTINEL_POSITION],
        ]
    )
    lengths = np.zeros(len(phrases.vocabulary) + 1, np.int64)
    lengths[codes] = np.diff(list_offsets)
    list_starts, lengths[-1] = counts_to_offsets(lengths) + 1, _SENTINEL_POSITION

    candidate_windows = np.flatnonzero((lengths > 0)[phrases.terms].all(axis=1))
    terms = phrases.terms[candidate_windows].astype(np.int64)
    items = phrases.items[candidate_windows]
    rarity_order = np.argsort(lengths[terms], axis=1, kind="stable")
    rarest_terms = terms[np.arange(len(terms)), rarity_order[:, 0]]
    spans = np.empty((3, 0), np.int64)
    for chunk in portions(lengths[rarest_terms], _CANDIDATES_AT_ONCE):
        counts = lengths[rarest_terms[chunk]]
        anchors = keys[ranges(list_starts[rarest_terms[chunk]], counts)] & LOW_32_MASK
        windows, anchors = _intersect(
            keys,
            terms,
            rarity_order,
            chunk.start + owners(counts_to_offsets(counts)),
            anchors,
            slop,
        )
        first, last = (
            _walk_nearest_terms(
                keys, terms[windows], rarity_order[windows, 0], anchors, step
            )
            for step in (-1, 1)
        )
        extra_words = last + 1 - first - (terms[windows] >= 0).sum(axis=1)
        is_match = (extra_words <= slop) & (
            parent_indices(doc_offsets, first) == parent_indices(doc_offsets, last)
        )
        spans = _merge_spans(
            *np.hstack(
                [
                    spans,
                    np.stack(
                        [2 * items[windows] + (extra_words == 0), first, last + 1]
                    )[:, is_match],
                ]
            )
        )

    group, start, end = spans
    doc_indices = parent_indices(doc_offsets, start)
    span_columns = {
        "start": start - doc_offsets[doc_indices],
        "end": end - doc_offsets[doc_indices],
        "exact": group % 2 == 1,
    }
    return pa.table(
        {
            "doc_id": doc_ids.take(doc_indices),
            "item_id": phrases.item_ids.take(group // 2),
            **span_columns,
        }
    )
