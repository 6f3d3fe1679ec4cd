"""NumPy kernels for the exact passage search, which handles the text that the MinHash pass leaves uncovered.

A token is *shared* if it also occurs in an earlier document. A copied passage starts and ends with shared tokens and
consists mostly of them, which filters out nearly all text without any pairwise comparison. ``passages`` finds the
candidate source documents for the remaining spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash

from lotline.llm.arrays import (
    LOW_32_MASK,
    counts_to_offsets,
    portions,
    ranges,
    sorted_set,
    unpack_binary,
)
from lotline.llm.borrowed_tokens import SHARED_TOKEN_FIELDS
from lotline.llm.compact_windows import PassageSearchConfig
from lotline.llm.tile_sources import SourceIndex
from lotline.llm.words import split_batches

SPAN_SCHEMA = pa.schema(
    dict.fromkeys(("doc_id", "start", "leader"), pa.int64())
    | dict.fromkeys(("tokens", "is_open"), pa.binary())
    | dict.fromkeys(("probes", "first_holders"), pa.list_(pa.int64()))
)
PASSAGE_SCHEMA = pa.schema(
    dict.fromkeys(
        ("doc_id", "start", "end", "source_id", "source_start", "source_end"),
        pa.int64(),
    )
    | {"similarity": pa.float64()}
)

# Prevents floating-point error from rejecting a passage exactly at the threshold.
_TOLERANCE = 1e-6
_RANGES_PER_BATCH = 1 << 20
# Up to this many start positions, checking each one is faster than pruning them first.
_START_COUNT_THRESHOLD = 6


def _previous_occurrences(tokens: np.ndarray) -> np.ndarray:
    """Return the index of each token's previous occurrence, or -1 if there is none."""
    sorted_tokens = np.sort(tokens)
    previous = np.full(len(tokens), -1)
    if (is_repeat := sorted_tokens[1:] == sorted_tokens[:-1]).any():
        order = np.argsort(tokens, kind="stable")
        previous[order[1:][is_repeat]] = order[:-1][is_repeat]
    return previous


def _find_candidate_ranges(
    is_shared: np.ndarray,
    is_first: np.ndarray,
    is_uncovered: np.ndarray,
    search: PassageSearchConfig,
) -> list[tuple[int, int]]:
    """Return the merged ranges where a passage could match a source that contains only the ``is_shared`` tokens.

    The passage must share at least one uncovered token. Unshared tokens penalize a range at their first occurrence.
    The penalty must be offset both by the shared tokens in that range and by all distinct shared tokens, which is the
    tighter bound for repetitive text.
    """
    (shared_idx,) = is_shared.nonzero()
    if (
        not np.count_nonzero(is_uncovered := is_uncovered[shared_idx])
        or shared_idx[-1] + 1 - shared_idx[0] < search.width
    ):
        return []
    span = int(shared_idx[0]), int(shared_idx[-1]) + 1
    if span[1] - span[0] == len(shared_idx):
        return [span]
    penalty = search.threshold * counts_to_offsets(is_first & ~is_shared)[shared_idx]
    gain = (1 - search.threshold) * np.arange(len(shared_idx) + 1.0)
    suffix_max = np.maximum.accumulate((gain[1:] - penalty)[::-1])[::-1]
    max_penalty = (1 - search.threshold) * np.count_nonzero(
        is_first & is_shared
    ) + _TOLERANCE
    limits = (-suffix_max).searchsorted(_TOLERANCE - (gain[:-1] - penalty), "right")
    limits = np.minimum(limits, penalty.searchsorted(penalty + max_penalty, "right"))
    cum_uncovered = counts_to_offsets(is_uncovered)
    ends = shared_idx[limits - 1] + 1
    (valid_idx,) = (
        (ends - shared_idx >= search.width)
        & (cum_uncovered[limits] > cum_uncovered[:-1])
    ).nonzero()
    if not len(valid_idx):
        return []
    starts = shared_idx[valid_idx]
    ends = np.maximum.accumulate(ends[valid_idx])
    is_disjoint = starts[1:] >= ends[:-1]
    return list(
        zip(
            [int(starts[0]), *starts[1:][is_disjoint].tolist()],
            [*ends[:-1][is_disjoint].tolist(), int(ends[-1])],
        )
    )


def _select_probe_tokens(
    holders: np.ndarray,
    is_first: np.ndarray,
    is_uncovered: np.ndarray,
    search: PassageSearchConfig,
) -> np.ndarray:
    """Return a mask of probe tokens, chosen so that every matching source contains at least one.

    Tokens are selected rarest first, preferring uncovered ones, until the rest can no longer form a passage. This
    keeps a common line from pairing up all the documents that contain it.
    """
    is_remaining = holders > 0
    log_frequency = np.frexp(holders)[1]
    for level, is_eligible in product(
        sorted_set(log_frequency[is_remaining]), (is_uncovered, True)
    ):
        if not (
            candidate_ranges := _find_candidate_ranges(
                is_remaining, is_first, is_uncovered, search
            )
        ):
            break
        is_selected = (log_frequency == level) & is_eligible
        for start, end in candidate_ranges:
            is_remaining[start:end] &= ~is_selected[start:end]
    return (holders > 0) & ~is_remaining


def _select_leader(
    holders: np.ndarray, first_holder: np.ndarray, is_probe: np.ndarray
) -> int:
    """Return the ``first_holder`` document that contributes most to a span.

    Tokens that are rarer than the span's most frequent probe get a lower weight.
    """
    source_ids, source_idx = np.unique(first_holder, return_inverse=True)
    return source_ids[
        np.bincount(source_idx, np.minimum(holders, holders[is_probe].max())).argmax()
    ]


def find_candidate_spans(
    batches: Iterator[pa.RecordBatch], search: PassageSearchConfig
) -> Iterator[pa.RecordBatch]:
    """Find the spans that may contain a passage with uncovered tokens.

    A token is uncovered (``is_open``) if it is shared and lies outside the ``covered`` word ranges. Every source of a
    span is either in its ``first_holders`` or shares one of its ``probes`` with an earlier document.
    """
    for batch in split_batches(batches):
        tokens, offsets = search.tokens(batch)
        span_rows = []
        for doc_idx, row in enumerate(batch.drop_columns("text").to_pylist()):
            doc_tokens = tokens[offsets[doc_idx] : offsets[doc_idx + 1]].view(np.int64)
            positions, *token_stats = (
                np.frombuffer(row[name], dtype)
                for name, dtype in SHARED_TOKEN_FIELDS.items()
            )
            doc_counts, first_doc_ids = np.zeros((2, len(doc_tokens)), np.int64)
            doc_counts[positions], first_doc_ids[positions] = token_stats
            is_uncovered = doc_counts > 0
            for word_range in row["covered"] or ():
                is_uncovered[
                    word_range["start"] : word_range["end"] - search.shingle_words + 1
                ] = False
            if not is_uncovered.any():
                continue
            previous = _previous_occurrences(doc_tokens)
            for start, end in _find_candidate_ranges(
                doc_counts > 0, previous < 0, is_uncovered, search
            ):
                span = slice(start, end)
                is_probe = _select_probe_tokens(
                    doc_counts[span], previous[span] < start, is_uncovered[span], search
                )
                if is_probe.any():
                    leader = _select_leader(
                        doc_counts[span], first_doc_ids[span], is_probe
                    )
                    lookup_keys = (
                        doc_tokens[span][is_probe & (doc_counts[span] > 1)],
                        first_doc_ids[span][is_probe],
                    )
                    payload = doc_tokens[span].tobytes(), is_uncovered[span].tobytes()
                    span_rows.append(
                        (
                            row["doc_id"],
                            start,
                            leader,
                            *payload,
                            *map(sorted_set, lookup_keys),
                        )
                    )
        yield from _rows_to_table(span_rows, SPAN_SCHEMA).to_batches()


def _find_run_starts(
    target: np.ndarray, source: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs at which a run of matching tokens starts, ordered by position in ``target``.

    Tokens must be encoded as consecutive integers from 0. Positions are sorted by token and preceding token, so pairs
    inside a run are never generated.
    """
    base = len(target) + len(source) + 2
    target_keys, source_keys = (
        side * base + np.append(base - side_id, side[:-1])
        for side_id, side in enumerate((target, source), 1)
    )
    order = np.argsort(source_keys, kind="stable")
    min_keys = target_keys - target_keys % base
    bounds = np.searchsorted(
        source_keys[order],
        np.stack([min_keys, target_keys, target_keys + 1, min_keys + base], axis=1),
    ).reshape(-1, 2)
    counts = bounds[:, 1] - bounds[:, 0]
    return (
        np.repeat(np.arange(len(counts)) // 2, counts),
        order[ranges(bounds[:, 0], counts)],
    )


def _min_distinct_to_shared_ratio(
    previous: np.ndarray,
    is_shared: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    min_ends: np.ndarray,
) -> np.ndarray:
    """For each start, return the minimum ratio of distinct to distinct shared tokens over all ends >= ``min_ends``."""
    (unique_starts, first_idx, inverse), ends = np.unique(
        starts, return_index=True, return_inverse=True
    ), sorted_set(ends)
    positions = np.arange(len(previous))
    min_ratios = []
    # Pack both counts into one int64, with the shared token count in the upper 32 bits.
    column = np.searchsorted(ends, positions, "right")
    packed_counts = (is_shared.astype(np.int64) << 32) + 1
    for rows in portions(np.full(len(unique_starts), len(ends)), _RANGES_PER_BATCH):
        # A token adds to the distinct count of the ranges that contain it and start after its previous occurrence.
        n_rows = len(unique_starts[rows]) + 1
        n_cols = len(ends) + 1
        sums = np.zeros((n_rows, n_cols), np.int64)
        for ufunc, boundary in ((np.add, previous), (np.subtract, positions)):
            ufunc.at(
                sums.ravel(),
                unique_starts[rows].searchsorted(boundary, "right") * n_cols + column,
                packed_counts,
            )
        sums = sums.cumsum(0, out=sums).cumsum(1, out=sums)[:-1, :-1]
        ratios = (sums & LOW_32_MASK) / np.maximum(sums >> 32, 1)
        min_ratios.append(
            ratios.min(
                axis=1, where=ends >= min_ends[first_idx[rows], None], initial=np.inf
            )
        )
    return np.concatenate(min_ratios)[inverse]


def _find_copied_passages(
    target: np.ndarray,
    source: np.ndarray,
    is_uncovered: np.ndarray,
    search: PassageSearchConfig,
) -> Iterator[tuple[int, int, int, int, float]]:
    """Yield passages that cover every uncovered token that any ``target`` passage shares with its match in ``source``.

    Extending both sides by the same token never lowers their similarity, so it is enough to try each start of a
    matching run with each run end. Most starts are pruned up front using the tokens that occur on only one side.
    """
    vocab, codes = np.unique(np.concatenate([target, source]), return_inverse=True)
    target, source = codes[: len(target)], codes[len(target) :]
    in_both = (
        np.bincount(target, minlength=len(vocab))
        * np.bincount(source, minlength=len(vocab))
        > 0
    )
    is_uncovered = is_uncovered & in_both[target]
    previous = _previous_occurrences(target)
    if not _find_candidate_ranges(in_both[target], previous < 0, is_uncovered, search):
        return
    (starts, source_starts), source_previous, cum_uncovered = (
        _find_run_starts(target, source),
        _previous_occurrences(source),
        counts_to_offsets(is_uncovered),
    )
    ends, source_ends = (
        len(side) - reversed_starts
        for side, reversed_starts in zip(
            (target, source), _find_run_starts(target[::-1], source[::-1])
        )
    )
    min_ends = np.maximum(
        starts + search.width,
        np.searchsorted(cum_uncovered, cum_uncovered[starts], "right"),
    )
    source_min_ends = source_starts + search.width
    is_candidate = (min_ends <= len(target)) & (source_min_ends <= len(source))
    if np.count_nonzero(is_candidate) > _START_COUNT_THRESHOLD:
        ratio_sum = _min_distinct_to_shared_ratio(
            previous, in_both[target], starts, ends, min_ends
        )
        ratio_sum += _min_distinct_to_shared_ratio(
            source_previous,
            in_both[source],
            source_starts,
            source_ends,
            source_min_ends,
        )
        is_candidate = search.threshold * (ratio_sum - 1) <= 1 + _TOLERANCE
    for start, source_start in zip(
        starts[is_candidate].tolist(), source_starts[is_candidate].tolist()
    ):
        if cum_uncovered[start] == cum_uncovered[-1]:
            return
        is_valid_end = (
            np.minimum(ends - start, source_ends - source_start) >= search.width
        ) & (cum_uncovered[ends] > cum_uncovered[start])
        target_idx = start + np.flatnonzero(previous[start:] < start)
        source_idx = source_start + np.flatnonzero(
            source_previous[source_start:] < source_start
        )
        first_in_source = np.full(len(vocab), len(source))
        first_in_source[source[source_idx]] = source_idx
        if match := _find_similar_end(
            target_idx,
            source_idx,
            first_in_source[target[target_idx]],
            ends[is_valid_end],
            source_ends[is_valid_end],
            search,
        ):
            end, source_end, similarity = match
            yield start, end, source_start, source_end, similarity
            is_uncovered[start:end] = False
            cum_uncovered = counts_to_offsets(is_uncovered)


def _find_similar_end(
    target_idx: np.ndarray,
    source_idx: np.ndarray,
    first_in_source: np.ndarray,
    ends: np.ndarray,
    source_ends: np.ndarray,
    search: PassageSearchConfig,
) -> tuple[int, int, float] | None:
    """Return the first pair of end positions that reaches the threshold and its Jaccard similarity, or ``None``.

    ``target_idx`` and ``source_idx`` are the positions of each side's distinct tokens. ``first_in_source`` is the
    position at which each distinct target token first occurs in the source.
    """
    target_size = np.searchsorted(target_idx, ends)
    source_size = np.searchsorted(source_idx, source_ends)
    max_intersection = np.minimum(
        counts_to_offsets(first_in_source <= source_idx[-1])[target_size],
        np.searchsorted(np.sort(first_in_source), source_ends),
    )
    candidates = np.flatnonzero(
        max_intersection + _TOLERANCE
        >= search.threshold * (target_size + source_size - max_intersection)
    )
    _, unique_idx = np.unique(
        (target_size[candidates] << 32) + source_size[candidates], return_index=True
    )
    for pair in candidates[np.sort(unique_idx)]:
        intersection = np.count_nonzero(
            first_in_source[: target_size[pair]] < source_ends[pair]
        )
        if (
            similarity := intersection
            / (target_size[pair] + source_size[pair] - intersection)
        ) >= search.threshold:
            return ends[pair], source_ends[pair], similarity
    return None


def _match_sources(
    target: np.ndarray,
    is_uncovered: np.ndarray,
    sources: SourceIndex,
    candidates: np.ndarray,
    search: PassageSearchConfig,
) -> Iterator[tuple[int, int, int, int, int, float]]:
    """Yield the copied passages in one span. Sources whose relevant excerpts are identical are compared only once."""
    if not len(candidates := sources.hopeful(candidates, target, is_uncovered)):
        return
    (vocab, codes), is_first = (
        np.unique(target, return_inverse=True),
        _previous_occurrences(target) < 0,
    )
    is_uncovered, seen = is_uncovered.copy(), set()
    while len(candidates) and (uncovered_before := np.count_nonzero(is_uncovered)):
        source_id = sources.ids[candidates[0]]
        source = sources.tokens(candidates[0])
        candidates = candidates[1:]
        source_codes = np.searchsorted(vocab[:-1], source)
        shared_idx = np.flatnonzero(vocab[source_codes] == source)
        is_shared = (
            np.bincount(source_codes[shared_idx], minlength=len(vocab))[codes] > 0
        )
        for start, end in _find_candidate_ranges(
            is_shared, is_first, is_uncovered, search
        ):
            positions = shared_idx[
                np.bincount(codes[start:end], minlength=len(vocab))[
                    source_codes[shared_idx]
                ]
                > 0
            ]
            excerpt = source[positions[0] : positions[-1] + 1]
            if (
                key := (start, end, xxhash.xxh3_128_intdigest(excerpt.tobytes()))
            ) in seen:
                continue
            seen.add(key)
            for (
                match_start,
                match_end,
                source_start,
                source_end,
                similarity,
            ) in _find_copied_passages(
                target[start:end], excerpt, is_uncovered[start:end], search
            ):
                is_uncovered[start + match_start : start + match_end] = False
                yield start + match_start, start + match_end, source_id, positions[
                    0
                ] + source_start, positions[0] + source_end, similarity
        if 0 < np.count_nonzero(is_uncovered) < uncovered_before:
            candidates = sources.hopeful(candidates, target, is_uncovered)


def verify(
    stretches: pa.Table, texts: pa.Table, search: PassageSearchConfig
) -> pa.Table:
    """Compare each span in a tile with its candidate sources in ``texts``, and return the matching passages."""
    if not (len(stretches) and len(texts)):
        return PASSAGE_SCHEMA.empty_table()
    sources = SourceIndex(
        texts, unpack_binary(stretches["tokens"], np.uint64)[0], search
    )
    passage_rows = []
    rows = stretches.select(["doc_id", "start", "tokens", "is_open"]).to_pylist()
    for row, first_doc_ids, probes in zip(
        rows, stretches["first_holders"], stretches["probes"]
    ):
        target = np.frombuffer(row["tokens"], np.uint64)
        is_uncovered = np.frombuffer(row["is_open"], bool)
        candidates = sources.before(
            row["doc_id"],
            first_doc_ids.values.to_numpy(),
            probes.values.to_numpy().view(np.uint64),
        )
        passages = _match_sources(target, is_uncovered, sources, candidates, search)
        passage_rows += [
            (row["doc_id"], row["start"] + start, row["start"] + end, *rest)
            for start, end, *rest in passages
        ]
    return _rows_to_table(passage_rows, PASSAGE_SCHEMA)


def _rows_to_table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
