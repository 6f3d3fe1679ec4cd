"""NumPy kernels for near-duplicate detection: MinHash signatures, Bayesian pruning and exact Jaccard verification.

Pruning follows BayesLSH-Lite (Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity
Search"). ``near_duplicates`` partitions the documents into the tiles that these functions process.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from lotline.llm.arrays import (
    counts_to_offsets,
    group_into_lists,
    owners,
    pack_binary,
    ranges,
    mix64,
    unpack_binary,
)
from lotline.llm.words import WHITESPACE, WordBatch, split_batches

SKETCH_SCHEMA = "doc_id long, n_shingles long, set_sum long, set_check long, signature binary, buckets array<long>"
SHINGLE_SET_SCHEMA = "doc_id long, shingles binary"
SHINGLE_SCHEMA = "doc_id long, component long, n_shingles long, shingle long"
CANDIDATE_SCHEMA = "tile long, doc_id long, component long, partners array<long>"
EDGE_SCHEMA = "left long, right long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    A pair exactly at ``threshold`` is missed with a probability of about ``miss_probability``, split evenly between
    banding and pruning. More similar pairs are missed far less often. The number of bands is derived from this target.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-6
    band_hashes: int = 5
    batch_hashes: int = 32

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "The threshold and the miss probability must lie between 0 and 1."
            )

    @cached_property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.miss_probability / 2)
            / math.log1p(-(self.threshold**self.band_hashes))
        )

    @property
    def hashes(self) -> int:
        return self.bands * self.band_hashes

    @cached_property
    def checkpoints(self) -> list[tuple[slice, int]]:
        """The slice for each batch of hashes, with the minimum cumulative matches a pair needs to remain a candidate.

        Under a uniform prior, the similarity after m matches in n hashes is Beta(m + 1, n - m + 1). Its mass above the
        threshold equals the probability of at most m successes in n + 1 trials at the threshold.
        """
        starts = range(0, self.hashes, self.batch_hashes)
        miss_budget = self.miss_probability / 2 / len(starts)
        checkpoints = []
        for start in starts:
            end = min(start + self.batch_hashes, self.hashes)
            pmf = np.ones(1)
            for _ in range(end + 1):
                pmf = np.convolve(pmf, [1 - self.threshold, self.threshold])
            checkpoints.append(
                (slice(start, end), int(np.searchsorted(np.cumsum(pmf), miss_budget)))
            )
        return checkpoints

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def reached_by(
        self, intersection: np.ndarray | Column, union: np.ndarray | Column
    ) -> np.ndarray | Column:
        """Check ``intersection / union >= threshold`` using integers, so a pair exactly at the threshold matches."""
        numerator, denominator = self._ratio
        return denominator * intersection >= numerator * union


def _hash_shingle_sets(
    batch: pa.RecordBatch, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's sorted, deduplicated shingle hashes as a flat array with per-document offsets."""
    shingles, offsets = WordBatch.of(batch["text"], WHITESPACE).shingles(width)
    for doc_shingles in np.split(shingles, offsets[1:-1]):
        doc_shingles.sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], counts_to_offsets(is_first)[offsets]


def compute_sketches(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Compute each document's shingle count, 128-bit set fingerprint, 16-bit min-hashes and one LSH bucket per band."""
    multipliers = mix64(np.arange(1, similarity.hashes + 1, dtype=np.uint64)).astype(
        np.uint32
    ) | np.uint32(1)
    for batch in split_batches(batches):
        shingles, offsets = _hash_shingle_sets(batch, similarity.shingle_words)
        non_empty = np.flatnonzero(np.diff(offsets))
        row_offsets = np.arange(len(batch) + 1)
        starts, shingles32 = offsets[non_empty], shingles.astype(np.uint32)
        checksums = np.zeros((2, len(batch)), np.uint64)
        checksums[:, non_empty] = np.add.reduceat(shingles, starts), np.add.reduceat(
            mix64(shingles), starts
        )
        signatures = np.zeros((len(batch), similarity.hashes), np.uint16)
        signatures[non_empty] = np.column_stack(
            [np.minimum.reduceat(shingles32 * factor, starts) for factor in multipliers]
        )
        buckets = np.arange(similarity.bands, dtype=np.uint64) << np.uint64(16)
        for hash_idx in range(similarity.band_hashes):
            buckets = mix64(buckets + signatures[:, hash_idx :: similarity.band_hashes])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": np.diff(offsets),
                "set_sum": checksums[0].view(np.int64),
                "set_check": checksums[1].view(np.int64),
                "signature": pack_binary(signatures, row_offsets * similarity.hashes),
                "buckets": pa.ListArray.from_arrays(
                    row_offsets * similarity.bands, buckets.ravel().view(np.int64)
                ),
            }
        )


def compute_shingle_sets(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        shingle_sets = pack_binary(*_hash_shingle_sets(batch, similarity.shingle_words))
        yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": shingle_sets})


def explode_shingles(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Emit one row per document and distinct shingle, with the document's ``component`` and shingle count."""
    for batch in split_batches(batches):
        shingles, offsets = _hash_shingle_sets(batch, similarity.shingle_words)
        documents = batch.select(["doc_id", "component"]).append_column(
            "n_shingles", pa.array(np.diff(offsets))
        )
        yield documents.take(owners(offsets)).append_column(
            "shingle", pa.array(shingles.view(np.int64))
        )


def prune_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Compare the signatures of a tile's left and right documents, and return those still in a candidate pair.

    Pairs that collide in a band before the tile's ``band`` are skipped, because another tile handles them.
    """
    ids, components, sizes, on_left, on_right, is_probe = (
        tile[name].to_numpy()
        for name in (
            "doc_id",
            "component",
            "n_shingles",
            "on_left",
            "on_right",
            "probes",
        )
    )
    signatures = unpack_binary(tile["signature"], np.uint16)[0].reshape(len(ids), -1)
    left, right = (
        side.ravel()
        for side in np.meshgrid(on_left.nonzero(), on_right.nonzero(), indexing="ij")
    )
    is_candidate = (components[left] != components[right]) & (
        ~is_probe[right] | (ids[left] < ids[right])
    )
    is_candidate &= similarity.reached_by(
        np.minimum(sizes[left], sizes[right]), np.maximum(sizes[left], sizes[right])
    )
    left = left[is_candidate]
    right = right[is_candidate]
    matches = 0
    for hash_slice, min_matches in similarity.checkpoints:
        matches = matches + (
            signatures[left, hash_slice] == signatures[right, hash_slice]
        ).sum(axis=1)
        passed = matches >= min_matches
        left = left[passed]
        right = right[passed]
        matches = matches[passed]
    earlier_bands = signatures.reshape(len(ids), similarity.bands, -1)[
        :, : tile["band"][0].as_py()
    ]
    is_first_collision = (
        ~(earlier_bands[left] == earlier_bands[right]).all(axis=2).any(axis=1)
    )
    left = left[is_first_collision]
    right = right[is_first_collision]
    docs = tile.select(["tile", "doc_id", "component"])
    return docs.append_column(
        "partners", group_into_lists(ids[right], left, len(ids))
    ).take(np.union1d(left, right))


def verify_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Verify candidate pairs by exact Jaccard similarity, and return only the edges needed to connect the matches."""
    tile = tile.sort_by("doc_id")
    ids = tile["doc_id"].to_numpy()
    components = tile["component"].to_numpy().copy()
    shingles, offsets = unpack_binary(tile["shingles"], np.uint64)
    sizes = np.diff(offsets)
    initial_components = components.copy()
    for row, candidate_ids in enumerate(tile["partners"].to_numpy()):
        candidates = np.searchsorted(ids, candidate_ids)
        candidates = candidates[components[candidates] != components[row]]
        if not len(candidates):
            continue
        doc_set = shingles[offsets[row] : offsets[row + 1]]
        candidate_sets = shingles[ranges(offsets[candidates], sizes[candidates])]
        is_shared = (
            doc_set.take(np.searchsorted(doc_set, candidate_sets), mode="clip")
            == candidate_sets
        )
        intersection = np.add.reduceat(
            is_shared, counts_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        matches = candidates[
            similarity.reached_by(
                intersection, sizes[row] + sizes[candidates] - intersection
            )
        ]
        to_merge = components[np.append(matches, row)]
        components[np.isin(components, to_merge)] = to_merge.min()
    is_changed = components != initial_components
    return pa.table(
        {"left": initial_components[is_changed], "right": components[is_changed]}
    )
