"""Source index for one tile of the exact passage search, with an upper bound that prunes a span's candidates in bulk.

In a cluster of near-duplicates, each document looks like a source of every other until edits on both sides are counted.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lotline.llm.arrays import (
    LOW_32_MASK,
    counts_to_offsets,
    owners,
    portions,
    ranges,
    sorted_set,
)
from lotline.llm.compact_windows import PassageSearchConfig
from lotline.llm.words import MAX_BATCH_BYTES

_TOLERANCE = 1e-3
_TOKENS_PER_BATCH = 1 << 16
_PAIRS_PER_BATCH = 1 << 20
# With fewer sources, or more matches per span token, computing the bound costs more than the full comparison.
_MIN_SOURCES = 3
_MAX_MATCHES = 16


class _SpanIndex(NamedTuple):
    """``first`` maps each position to its token's first occurrence. The ``bounds`` offsets group ``places`` by that key."""

    tokens: np.ndarray
    is_open: np.ndarray
    first: np.ndarray
    places: np.ndarray
    bounds: np.ndarray


class _RunBoundaries(NamedTuple):
    """Starts or ends of matching runs: candidate row, span position, source position and cumulative score."""

    row: np.ndarray
    here: np.ndarray
    there: np.ndarray
    balance: np.ndarray


class SourceIndex:
    """Inverted index of the ``wanted`` tokens over source texts, which are numbered in ``source_id`` order."""

    def __init__(
        self, texts: pa.Table, wanted: np.ndarray, search: PassageSearchConfig
    ):
        texts = texts.sort_by("source_id")
        token_batches = [
            search.tokens(batch[rows])
            for batch in texts.to_batches()
            for rows in portions(
                pc.binary_length(batch["text"]).to_numpy(), MAX_BATCH_BYTES
            )
        ]
        self.ids = texts["source_id"].to_numpy()
        self._search = search
        self._vocabulary = sorted_set(wanted)
        self._tokens = np.concatenate([tokens for tokens, _ in token_batches])
        self._bounds = counts_to_offsets(
            np.concatenate([np.diff(offsets) for _, offsets in token_batches])
        )

        order = np.argsort(self._tokens)
        token_sources = owners(self._bounds)
        sorted_tokens = self._tokens[order]
        is_first = np.ones(len(order), bool)
        is_new_token = sorted_tokens[1:] != sorted_tokens[:-1]
        order = np.sort((counts_to_offsets(is_new_token) << 32) + order) & LOW_32_MASK
        is_first[order[1:]] = is_new_token | (np.diff(token_sources[order]) != 0)
        low, high = (
            np.searchsorted(sorted_tokens, self._vocabulary, side)
            for side in ("left", "right")
        )
        postings = order[ranges(low, high - low)]
        posting_offsets = counts_to_offsets(high - low)
        self._holders = token_sources[postings[is_first[postings]]]
        self._holder_bounds = counts_to_offsets(is_first[postings])[posting_offsets]

        codes = np.full(len(order), -1)
        codes[postings] = owners(posting_offsets)
        self._places = np.flatnonzero(codes >= 0)
        self._codes, self._code_bounds = codes[self._places], np.searchsorted(
            self._places, self._bounds
        )
        self._distinct_before, self._in_stretch = counts_to_offsets(is_first), np.full(
            len(self._vocabulary), -1
        )

    def tokens(self, source_index: int) -> np.ndarray:
        return self._tokens[self._bounds[source_index] : self._bounds[source_index + 1]]

    def before(
        self, doc_id: int, source_ids: np.ndarray, probe_tokens: np.ndarray
    ) -> np.ndarray:
        """Return the indices of sources with an ID below ``doc_id`` that are in ``source_ids`` or contain a probe token."""
        is_candidate = np.zeros(len(self.ids), bool)
        codes = np.searchsorted(self._vocabulary, probe_tokens)
        starts = self._holder_bounds[codes]
        is_candidate[
            self._holders[ranges(starts, self._holder_bounds[codes + 1] - starts)]
        ] = True
        source_indices = np.searchsorted(self.ids[:-1], source_ids)
        is_candidate[source_indices[self.ids[source_indices] == source_ids]] = True
        return np.flatnonzero(is_candidate & (self.ids < doc_id))

    def hopeful(
        self, candidates: np.ndarray, span_tokens: np.ndarray, is_open: np.ndarray
    ) -> np.ndarray:
        """Filter ``candidates`` to those that may match a passage of the span containing a token flagged in ``is_open``.

        Candidates must be in ascending order. The filter has no false negatives.
        """
        if len(candidates) < _MIN_SOURCES:
            return candidates
        unique_tokens, first, inverse = np.unique(
            span_tokens, return_index=True, return_inverse=True
        )
        codes = np.searchsorted(self._vocabulary, unique_tokens)
        counts = np.bincount(first[inverse], minlength=len(span_tokens))
        span = _SpanIndex(
            span_tokens,
            is_open,
            first[inverse],
            np.argsort(first[inverse], kind="stable"),
            counts_to_offsets(counts),
        )
        sizes = (
            self._code_bounds[candidates + 1]
            - self._code_bounds[candidates]
            + len(span_tokens)
        )
        self._in_stretch[codes] = first
        masks = [
            self._may_match(candidates[chunk], span)
            for chunk in portions(sizes, _TOKENS_PER_BATCH)
        ]
        self._in_stretch[codes] = -1
        return candidates[np.concatenate(masks)]

    def _matches(
        self, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the candidate row, first span position and source position of each source token found in the span."""
        counts = self._code_bounds[candidates + 1] - self._code_bounds[candidates]
        entries = ranges(self._code_bounds[candidates], counts)
        span_pos = self._in_stretch[self._codes[entries]]
        matched = np.flatnonzero(span_pos >= 0)
        return (
            owners(np.searchsorted(matched, counts_to_offsets(counts))),
            span_pos[matched],
            self._places[entries[matched]],
        )

    def _may_match(self, candidates: np.ndarray, span: _SpanIndex) -> np.ndarray:
        """Return a mask of the candidates that the score upper bound cannot rule out.

        Between some run start and run end, matches must outweigh the tokens present on only one side. Those tokens
        count only at their first occurrence, while every match counts, so the score is never underestimated.
        Span positions are flattened as if the span were concatenated once per candidate.
        """
        threshold = self._search.threshold
        span_len = len(span.tokens)
        freqs = np.diff(span.bounds)
        row, span_pos, source_pos = self._matches(candidates)
        if not len(row):
            return np.zeros(len(candidates), bool)
        in_source = np.zeros((len(candidates), span_len), bool)
        in_source.ravel()[row * span_len + span_pos] = True
        span_only = np.flatnonzero(~in_source & (freqs > 0))
        open_pos = np.flatnonzero(in_source.take(span.first, axis=1) & span.is_open)

        is_unique = (freqs == 1)[span_pos]
        same_run = (
            (np.diff(span_pos) == 1)
            & (np.diff(source_pos) == 1)
            & (row[1:] == row[:-1])
            & is_unique[1:]
            & is_unique[:-1]
        )
        breaks = np.flatnonzero(~same_run)
        starts = np.append(0, breaks + 1)
        ends = np.append(breaks, len(row) - 1)
        n_source_only = counts_to_offsets(
            self._distinct_before[source_pos[breaks + 1]]
            - self._distinct_before[source_pos[breaks] + 1]
        )
        match_counts = np.bincount(
            row[starts], freqs[span_pos[starts]], len(candidates)
        )
        is_repetitive = match_counts > min(_MAX_MATCHES * span_len, _PAIRS_PER_BATCH)

        def find_edges(entries: np.ndarray, direction: int) -> _RunBoundaries:
            counts = freqs[span_pos[entries]] * ~is_repetitive[row[entries]]
            run = owners(counts_to_offsets(counts))
            edge_pos = span.places[ranges(span.bounds[span_pos[entries]], counts)]
            source = candidates[row[entries[run]]]
            span_next = edge_pos + direction
            source_next = source_pos[entries[run]] + direction
            is_interior = (
                (span_next >= 0)
                & (span_next < span_len)
                & (source_next >= self._bounds[source])
            )
            is_interior &= source_next < self._bounds[source + 1]
            is_interior &= span.tokens.take(
                span_next, mode="clip"
            ) == self._tokens.take(source_next, mode="clip")
            run, entry = run[~is_interior], entries[run[~is_interior]]
            edge_pos = row[entry] * span_len + edge_pos[~is_interior]
            penalty = threshold * (
                np.searchsorted(span_only, edge_pos) + n_source_only[run]
            ) + row[entry] * (len(row) + 1)
            return _RunBoundaries(
                row[entry],
                edge_pos,
                source_pos[entry],
                (1 - threshold) * (entry + (direction > 0)) - penalty,
            )

        return is_repetitive | _balanced_row_mask(
            find_edges(starts, -1),
            find_edges(ends, 1),
            open_pos,
            len(candidates),
            self._search.width,
        )


def _balanced_row_mask(
    starts: _RunBoundaries,
    ends: _RunBoundaries,
    open_pos: np.ndarray,
    n_rows: int,
    min_len: int,
) -> np.ndarray:
    """Flag rows with a start-to-end interval of at least ``min_len`` tokens that covers one of ``open_pos`` and scores >= 0."""
    order = np.argsort(ends.here, kind="stable")
    has_match = np.zeros(n_rows, bool)
    ends = _RunBoundaries(*(column[order] for column in ends))
    next_open = np.append(open_pos, np.iinfo(np.int64).max)[
        np.searchsorted(open_pos, starts.here)
    ]
    first_end = np.searchsorted(
        ends.here, np.maximum(starts.here + min_len - 1, next_open)
    )
    suffix_max = np.maximum.accumulate(np.append(ends.balance, -np.inf)[::-1])[::-1]
    viable_starts = np.flatnonzero(suffix_max[first_end] + _TOLERANCE >= starts.balance)
    counts = (
        np.searchsorted(
            -suffix_max, _TOLERANCE - starts.balance[viable_starts], "right"
        )
        - first_end[viable_starts]
    ).clip(0)
    for chunk in portions(counts, _TOKENS_PER_BATCH):
        pair_counts = counts[chunk] * ~has_match[starts.row[viable_starts[chunk]]]
        start = np.repeat(viable_starts[chunk], pair_counts)
        end = ranges(first_end[viable_starts[chunk]], pair_counts)
        meets_min_len = ends.there[end] - starts.there[start] >= min_len - 1
        has_match[
            starts.row[
                start[
                    meets_min_len
                    & (ends.balance[end] + _TOLERANCE >= starts.balance[start])
                ]
            ]
        ] = True
    return has_match
