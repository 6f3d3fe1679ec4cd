"""Count token occurrences across a corpus to find *shared* tokens: those that also occur in an earlier document.

Tokens are identified by their partition and a 32-bit ``key``, so tokens that collide on both are treated as equal.
Collisions can add candidate documents or sources but never cause false negatives, and comparisons use the full tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa

from lotline.llm import parcels
from lotline.llm.arrays import (
    counts_to_offsets,
    to_list_array,
    group_into_lists,
    owners,
    pack_binary,
    ranges,
    sorted_set,
)
from lotline.llm.compact_windows import PassageSearchConfig
from lotline.llm.words import lookup_indices, split_batches

_OCCURRENCE_FIELDS = {"key": np.int32, "doc_id": np.int64, "place": np.int32}
SHARED_TOKEN_FIELDS = {"place": np.int32, "holders": np.int32, "first_holder": np.int64}

OCCURRENCE_SCHEMA = parcels.schema(_OCCURRENCE_FIELDS)
SHARED_TOKEN_SCHEMA = (
    f"{parcels.schema(_OCCURRENCE_FIELDS | SHARED_TOKEN_FIELDS)}, key_part int"
)
CANDIDATE_DOC_SCHEMA = "doc_id long, place binary, holders binary, first_holder binary"
GROUP_SOURCES_SCHEMA = "groups array<long>, source_ids array<long>"

_PRIME = 65521
# Cumulative sums span many documents here, so they need a larger floating-point tolerance than per-document sums.
_TOLERANCE = 0.01

Ids = TypeVar("Ids")


def document_partition(doc_id: Ids, parts: int) -> Ids:
    """Map document IDs to partitions.

    Spark columns and NumPy arrays give the same result despite their different modulo sign conventions. Reducing
    modulo a prime first avoids skew from evenly spaced IDs.
    """
    return (doc_id % _PRIME + _PRIME) % _PRIME % parts


def holdings(
    batches: Iterator[pa.RecordBatch],
    search: PassageSearchConfig,
    parts: int,
    wanted: range,
) -> Iterator[pa.RecordBatch]:
    """Hash tokens into ``parts`` partitions and return those in ``wanted``, with each token's document and position."""

    def extract_occurrences(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens, offsets = search.tokens(batch)
        part = tokens.view(np.int64) % parts
        selected = np.flatnonzero((part >= wanted.start) & (part < wanted.stop))
        doc_idx = owners(np.searchsorted(selected, offsets))
        locations = {
            "doc_id": batch["doc_id"].to_numpy()[doc_idx],
            "place": (selected - offsets[doc_idx]).astype(np.int32),
        }
        return pa.record_batch(
            {"part": part[selected], "key": _token_key(tokens[selected])} | locations
        )

    return (
        parcels.pack(**records)
        for records in parcels.coalesce_batches(
            map(extract_occurrences, split_batches(batches))
        )
    )


def _token_key(tokens: np.ndarray) -> np.ndarray:
    return (tokens.view(np.int64) >> 32).astype(np.int32)


def find_shared_tokens(part: pa.Table, parts: int) -> pa.Table:
    """Return the occurrences of shared tokens, repartitioned by document.

    ``holders`` counts the earlier documents containing the token, and ``first_holder`` is the first of them. Repeat
    occurrences within that first document are also included, with ``holders`` set to 0.
    """
    key, doc_id, position = parcels.unpack(part, _OCCURRENCE_FIELDS).values()
    indexed_keys = np.sort((key.astype(np.int64) << 32) + np.arange(len(key)))
    is_duplicate = np.diff(indexed_keys >> 32) == 0
    order = indexed_keys[
        np.append(is_duplicate, False) | np.append(False, is_duplicate)
    ].astype(np.uint32)
    order = order[np.lexsort((position[order], doc_id[order], key[order]))]
    key = key[order]
    doc_id = doc_id[order]
    position = position[order]
    dup_idx = np.flatnonzero(key[1:] == key[:-1]) + 1
    first_idx = np.searchsorted(key, key[dup_idx])
    doc_rank = counts_to_offsets(doc_id[1:] != doc_id[:-1]).astype(np.int32)
    shared = {
        "place": position[dup_idx],
        "holders": doc_rank[dup_idx] - doc_rank[first_idx],
        "first_holder": doc_id[first_idx],
    }
    packed = parcels.pack(
        document_partition(doc_id[dup_idx], parts),
        key=key[dup_idx],
        doc_id=doc_id[dup_idx],
        **shared,
    )
    return pa.table(packed).append_column(
        "key_part", pa.repeat(part["part"][0], len(packed))
    )


def suspects(
    part: pa.Table, covered: pa.Table, search: PassageSearchConfig
) -> pa.Table:
    """Return candidate documents whose shared tokens are dense enough to form a passage not fully within ``covered``.

    The text is not needed: any position absent from ``part`` has a new token, which lowers the passage score.
    """
    shared = parcels.unpack(part, {"doc_id": np.int64} | SHARED_TOKEN_FIELDS)
    doc_ids, doc_idx = np.unique(shared.pop("doc_id"), return_inverse=True)
    order = np.argsort(positions := (doc_idx << 32) + shared["place"])
    shared_idx = np.flatnonzero(shared["holders"][order])
    cum_new_tokens = counts_to_offsets(
        (np.diff(positions[order]) - 1).clip(max=len(order))
    )[shared_idx]
    order = order[shared_idx]
    doc_idx, positions = doc_idx[order], positions[order]

    doc_base = np.searchsorted(doc_ids, covered["doc_id"].to_numpy()) << 32
    bounds = (
        doc_base + covered["start"].to_numpy(),
        doc_base + covered["end"].to_numpy() - search.shingle_words + 1,
    )
    is_uncovered = np.equal(
        *(np.searchsorted(np.sort(bound), positions, "right") for bound in bounds)
    )
    next_uncovered = np.append(np.flatnonzero(is_uncovered), len(positions))[
        counts_to_offsets(is_uncovered)[:-1]
    ]
    min_end = np.maximum(
        next_uncovered, np.searchsorted(positions, positions + search.width - 1)
    )
    prefix_score = (1 - search.threshold) * np.arange(
        len(positions)
    ) - search.threshold * cum_new_tokens
    suffix_max = np.maximum.accumulate(
        np.append(prefix_score + 1 - search.threshold, -np.inf)[::-1]
    )[::-1]
    candidates = sorted_set(doc_idx[suffix_max[min_end] + _TOLERANCE >= prefix_score])

    counts = np.bincount(doc_idx)[candidates]
    selected = order[ranges(np.searchsorted(doc_idx, candidates), counts)]
    offsets = counts_to_offsets(counts)
    return pa.table(
        {"doc_id": doc_ids[candidates]}
        | {
            name: pack_binary(values[selected], offsets)
            for name, values in shared.items()
        }
    )


def later_holders(part: pa.Table, probes: pa.Table) -> pa.Table:
    """Return the probing groups and source documents for each key in ``probes``.

    Sources are the documents containing the key, other than the first, whose ID is below the key's maximum ``latest``.
    """
    probe_keys = _token_key(probes["token"].to_numpy())
    order = np.argsort(probe_keys)
    unique_keys, starts = np.unique(probe_keys[order], return_index=True)
    latest_doc_id = np.maximum.reduceat(probes["latest"].to_numpy()[order], starts)
    key, doc_id, prior_doc_count = parcels.unpack(
        part, {"key": np.int32, "doc_id": np.int64, "holders": np.int32}
    ).values()
    key_idx = lookup_indices(pa.array(key), pa.array(unique_keys))
    # Rows with the same key and document are contiguous, so comparing adjacent rows is enough to deduplicate.
    is_first = np.ones(len(key), bool)
    is_first[1:] = (key[1:] != key[:-1]) | (doc_id[1:] != doc_id[:-1])
    selected = np.flatnonzero(is_first & (key_idx >= 0) & (prior_doc_count > 0))
    selected = selected[doc_id[selected] < latest_doc_id[key_idx[selected]]]
    selected = selected[np.argsort(key_idx[selected])]
    groups = to_list_array(
        probes["group"].to_numpy()[order], np.append(starts, len(order))
    )
    return pa.table(
        {
            "groups": groups,
            "source_ids": group_into_lists(
                doc_id[selected], key_idx[selected], len(unique_keys)
            ),
        }
    )
