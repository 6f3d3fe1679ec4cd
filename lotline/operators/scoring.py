"""Per-task vector search: score a batch of chunks against a bounded set of questions."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lotline.functions.filters import GLOBAL_SCOPE

_MAX_SCORES_PER_BATCH = 1 << 20
# Allows for float32 and rounding error, so the approximate pass never prunes a chunk that could make or tie the top k.
_SCORE_MARGIN = 1e-4
_SENTINEL_SCORE = -2.0


@dataclass(frozen=True)
class Search:
    """Search options: hits per question, whether to apply filters, and whether to allow only one hit per document."""

    k: int = 5
    filtered: bool = False
    per_document: bool = False

    def __post_init__(self) -> None:
        if self.k < 1:
            raise ValueError("k must be at least 1.")


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length vectors to a float64 matrix with one row per vector."""
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.sqrt(_squared_lengths(matrix))[:, None]


def as_vectors(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def _squared_lengths(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", matrix, matrix)


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]])


def _round_scores(cosines: np.ndarray) -> np.ndarray:
    """Round half away from zero to six decimal places, tolerating floating-point error just short of the midpoint."""
    return np.trunc(cosines * 1e6 + np.copysign(0.5 + 1e-9, cosines)) / 1e6 + 0.0


class FilterMatcher:
    """Matches chunk metadata (``location``, ``price``) against question filters (``scope``, ``cap``)."""

    def __init__(self, questions: pa.Table, chunks: pa.Table):
        scopes = pc.unique(questions["scope"])
        self._is_anywhere = pc.equal(questions["scope"], GLOBAL_SCOPE).to_numpy()
        self._scope = pc.index_in(questions["scope"], scopes).to_numpy()
        self._cap = questions["cap"].to_numpy()
        self._location = (
            pc.index_in(chunks["location"], scopes).fill_null(-1).to_numpy()
        )
        self._price = chunks["price"].to_numpy()

    def __call__(self, questions: np.ndarray, chunks: slice) -> np.ndarray:
        in_scope = self._is_anywhere[questions, None] | (
            self._scope[questions, None] == self._location[chunks]
        )
        max_price = self._cap[questions, None]
        return in_scope & (np.isnan(max_price) | (self._price[chunks] <= max_price))


class Scorer:
    """Finds each question's top-k candidates among the chunks in the ``cells`` that it probes.

    A score threshold per question tracks the k-th best score across batches, so later batches yield very few rows.
    """

    def __init__(self, questions: pa.Table, search: Search):
        self._questions = questions.combine_chunks()
        self._search = search
        self._vectors = as_matrix(questions["embedding"])
        self._units = normalize_rows(self._vectors).astype(np.float32)
        self._bar = np.full(len(questions), _SENTINEL_SCORE, np.float32)
        cells = pc.list_flatten(self._questions["cells"]).to_numpy()
        question_rows = pc.list_parent_indices(self._questions["cells"]).to_numpy()
        scopes = np.zeros(len(question_rows), np.int32)
        if search.filtered:
            scopes = pc.index_in(
                questions["scope"], pc.unique(questions["scope"])
            ).to_numpy()[question_rows]
        order = np.lexsort((scopes, cells))
        self._cells = cells[order]
        self._scopes = scopes[order]
        self._askers = question_rows[order]

    def contenders(self, chunks: pa.Table) -> pa.Table:
        """Return the candidate chunks, adding ``question_id`` and ``score`` and dropping ``embedding`` and ``cell``."""
        # Sort so that row order breaks ties within a cell: the earlier row ranks higher.
        chunks = chunks.sort_by(
            [(name, "ascending") for name in ("cell", "doc_path", "chunk_id")]
        ).combine_chunks()
        empty = (np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0))
        question_rows, chunk_rows, scores = map(
            np.concatenate, zip(empty, *(self._by_block(chunks) if len(chunks) else ()))
        )
        candidates = chunks.drop_columns(["embedding", "cell"]).take(chunk_rows)
        return candidates.append_column(
            "question_id", self._questions["question_id"].take(question_rows)
        ).append_column("score", pa.array(scores))

    def _by_block(
        self, chunks: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        vectors = as_matrix(chunks["embedding"])
        normalized = normalize_rows(vectors).astype(np.float32)
        matcher = (
            FilterMatcher(self._questions, chunks) if self._search.filtered else None
        )
        dedup_keys = np.arange(len(chunks))
        if self._search.per_document:
            dedup_keys = (
                chunks["doc_path"].chunk(0).dictionary_encode().indices.to_numpy()
            )
        for question_rows, chunk_slice in self._blocks(chunks["cell"].to_numpy()):
            chunk_rows = np.arange(chunk_slice.start, chunk_slice.stop)
            if matcher:
                mask = matcher(question_rows, chunk_slice)
                if not (has_match := mask.any(axis=0)).any():
                    continue
                chunk_rows = chunk_rows[has_match]
                approx_scores = np.where(
                    mask[:, has_match],
                    self._units[question_rows] @ normalized[chunk_rows].T,
                    np.float32(-np.inf),
                )
            else:
                approx_scores = self._units[question_rows] @ normalized[chunk_slice].T
            self._raise_bar(question_rows, approx_scores, dedup_keys[chunk_rows])
            question_idx, chunk_idx = np.divmod(
                np.flatnonzero(
                    approx_scores >= self._bar[question_rows, None] - _SCORE_MARGIN
                ),
                len(chunk_rows),
            )
            if len(candidate_rows := chunk_rows[chunk_idx]):
                scores = self._exact_scores(
                    question_rows, vectors, question_idx, candidate_rows
                )
                top_k = self._best(question_idx, scores, dedup_keys[candidate_rows])
                yield question_rows[question_idx[top_k]], candidate_rows[top_k], scores[
                    top_k
                ]

    def _blocks(self, cells: np.ndarray) -> Iterator[tuple[np.ndarray, slice]]:
        """Yield the questions that probe each cell and its slice of chunks, with a bounded number of scores per block.

        All questions in a block have the same scope, so that filtering leaves few rows to multiply.
        """
        for start, end in pairwise([*_run_starts(cells), len(cells)]):
            low, high = (
                np.searchsorted(self._cells, cells[start], side)
                for side in ("left", "right")
            )
            batch_size = max(1, _MAX_SCORES_PER_BATCH // (end - start))
            for scope_start, scope_end in pairwise(
                [*low + _run_starts(self._scopes[low:high]), high]
            ):
                for offset in range(scope_start, scope_end, batch_size):
                    yield self._askers[
                        offset : min(offset + batch_size, scope_end)
                    ], slice(start, end)

    def _raise_bar(
        self, question_rows: np.ndarray, scores: np.ndarray, dedup_keys: np.ndarray
    ) -> None:
        if self._search.per_document:
            scores = np.maximum.reduceat(scores, _run_starts(dedup_keys), axis=1)
        if scores.shape[1] >= (k := self._search.k):
            self._bar[question_rows] = np.maximum(
                self._bar[question_rows], np.partition(scores, -k, axis=1)[:, -k]
            )

    def _exact_scores(
        self,
        question_rows: np.ndarray,
        vectors: np.ndarray,
        question_idx: np.ndarray,
        candidate_rows: np.ndarray,
    ) -> np.ndarray:
        chunk_rows, chunk_idx = np.unique(candidate_rows, return_inverse=True)
        left = self._vectors[question_rows]
        right = vectors[chunk_rows]
        norm_products = np.sqrt(
            _squared_lengths(left)[question_idx] * _squared_lengths(right)[chunk_idx]
        )
        return _round_scores((left @ right.T)[question_idx, chunk_idx] / norm_products)

    def _best(
        self, question_idx: np.ndarray, scores: np.ndarray, dedup_keys: np.ndarray
    ) -> np.ndarray:
        """Return the indices of each question's top k pairs, with at most one per deduplication key.

        The sort is stable, so ties keep their row order.
        """
        order = np.lexsort((-scores, question_idx))
        if self._search.per_document:
            order = order[
                np.sort(
                    np.unique(
                        (question_idx * (dedup_keys.max() + 1) + dedup_keys)[order],
                        return_index=True,
                    )[1]
                )
            ]
        rank = np.arange(len(order)) - np.searchsorted(
            question_idx[order], question_idx[order]
        )
        return order[rank < self._search.k]
