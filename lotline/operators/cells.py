"""Cluster vectors by cosine similarity (spherical k-means). Each cluster is called a cell.

Centroids are initialized from a hash-based sample and then refined on all rows. The result therefore depends only on
the data and not on its partitioning, which MLlib's k-means does not guarantee.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, lit, struct, xxhash64

from lotline.operators.scoring import as_matrix, as_vectors, normalize_rows
from lotline.operators.search import CHUNK_KEY

SAMPLE_PER_CELL = 256
_EXTRA_SAMPLES = 64
_MAX_ITERATIONS = 200
_SAME_DIRECTION_THRESHOLD = 1 - 1e-12


def hash_fraction(*key_cols: str) -> Column:
    """Hash the key columns to a deterministic pseudo-random number between 0 and 1."""
    return xxhash64(*key_cols) / 2.0**64 + 0.5


def sample_by_hash(chunks: DataFrame, row_count: int, limit: int) -> pa.Table:
    """Collect a deterministic sample of ``limit`` out of ``row_count`` chunks, filtering before any shuffle."""
    fraction = (2 * limit + _EXTRA_SAMPLES) / row_count
    candidates = chunks.withColumn("_draw", hash_fraction(*CHUNK_KEY)).where(
        col("_draw") <= fraction
    )
    return candidates.orderBy("_draw").limit(limit).drop("_draw").toArrow()


def _sum_by_cell(
    points: np.ndarray, cell_ids: np.ndarray, cell_count: int
) -> np.ndarray:
    return np.stack(
        [np.bincount(cell_ids, axis_values, cell_count) for axis_values in points.T],
        axis=1,
    )


def _normalize_centroids(sums: np.ndarray, fallback: np.ndarray) -> np.ndarray:
    """Normalize sums to unit length, using ``fallback`` for zero sums. Rounding masks summation-order differences."""
    sums = np.where(sums.any(axis=1, keepdims=True), sums, fallback)
    return normalize_rows(normalize_rows(sums).round(9))


def find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centroid."""
    blocks = np.array_split(points, 1 + len(points) * len(centroids) // (1 << 22))
    return np.concatenate(
        [(block @ centroids.T).argmax(axis=1) for block in blocks]
    ).astype(np.int32)


def init_centroids(sample: np.ndarray, cell_count: int, passes: int) -> np.ndarray:
    """Seed centroids from a sample of unit vectors with k-means++, then refine them ``passes`` times.

    Returns fewer than ``cell_count`` centroids if the sample has too few distinct directions.
    """
    rng = np.random.default_rng(0)
    points = sample.astype(np.float32)
    seeds, similarity = [0], points @ points[0]
    while (
        len(seeds) < cell_count
        and (
            distances := np.where(
                similarity < 1 - 1e-5, 1 - similarity.astype(np.float64), 0
            )
        ).any()
    ):
        seeds.append(rng.choice(len(points), p=distances / distances.sum()))
        similarity = np.maximum(similarity, points @ points[seeds[-1]])
    centroids = sample[seeds]
    for _ in range(passes):
        centroids = _normalize_centroids(
            _sum_by_cell(
                sample,
                find_nearest_centroids(points, centroids.astype(np.float32)),
                len(seeds),
            ),
            centroids,
        )
    return centroids


def fit_centroids(
    chunks: DataFrame, row_count: int, cell_count: int, passes: int
) -> np.ndarray:
    """Sample initial centroids from the chunks, then run ``passes`` k-means iterations over all chunks."""
    sample = sample_by_hash(
        chunks.select(*CHUNK_KEY, "embedding"), row_count, cell_count
    )
    centroids = np.unique(normalize_rows(as_matrix(sample["embedding"])), axis=0)
    for _ in range(passes):
        centroids = _update_centroids(chunks.select("embedding"), centroids)
    return centroids


def _update_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one k-means iteration using per-partition partial sums. Empty cells are dropped."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(centroids)
        is_occupied = np.zeros(len(centroids), bool)
        for batch in batches:
            points = normalize_rows(as_matrix(batch["embedding"]))
            cell_ids = find_nearest_centroids(points, centroids)
            sums += _sum_by_cell(points, cell_ids, len(centroids))
            is_occupied[cell_ids] = True
        yield pa.record_batch(
            {"cell": np.flatnonzero(is_occupied), "sum": as_vectors(sums[is_occupied])}
        )

    vector_sum = vector_to_array(Summarizer.sum(array_to_vector(col("sum")))).alias(
        "sum"
    )
    cell_sums = (
        vectors.mapInArrow(sum_partition, "cell long, sum array<double>")
        .groupBy("cell")
        .agg(vector_sum)
    )
    cell_sums = cell_sums.toArrow().sort_by("cell")
    return _normalize_centroids(
        as_matrix(cell_sums["sum"]), centroids[cell_sums["cell"].to_numpy()]
    )


def nearest_cell(vector: Column, centroids: np.ndarray) -> Column:
    @arrow_udf("int")
    def assign_cells(vectors: pa.Array) -> pa.Array:
        return pa.array(find_nearest_centroids(as_matrix(vectors), centroids))

    return assign_cells(vector)


@dataclass(frozen=True)
class ClusteringResult:
    """Rows with their ``cell`` and ``similarity`` to its centroid, the unit centroids, and the iteration count."""

    members: DataFrame
    centres: np.ndarray
    passes: int


def cluster(
    df: DataFrame, cell_count: int = 16, tolerance: float = 0.02
) -> ClusteringResult:
    """Run k-means until at most a ``tolerance`` fraction of rows is closer to another cell's centroid.

    Every ``embedding`` must be usable. Empty cells are reseeded from the vectors least similar to their own centroid,
    so fewer than ``cell_count`` cells are returned only if there are too few distinct directions.
    """
    vectors = df.select("embedding")
    if not (row_count := vectors.count()):
        unassigned = {
            "cell": lit(None).cast("int"),
            "similarity": lit(None).cast("double"),
        }
        return ClusteringResult(df.withColumns(unassigned), np.empty((0, 0)), 0)
    sample = sample_by_hash(df, row_count, SAMPLE_PER_CELL * cell_count)
    centroids = init_centroids(
        normalize_rows(as_matrix(sample["embedding"])), cell_count, passes=20
    )
    # When set, ``centroids`` are the means of the cells assigned by ``prev_centroids``.
    prev_centroids = None
    for iteration in range(1, _MAX_ITERATIONS + 1):
        stats = _compute_cluster_stats(vectors, centroids, prev_centroids)
        if (
            prev_centroids is not None
            and stats["moved"].to_numpy().sum() <= tolerance * row_count
        ):
            return ClusteringResult(
                _assign_clusters(df, prev_centroids, centroids), centroids, iteration
            )
        means = _normalize_centroids(
            as_matrix(stats["sum"]), centroids[stats["cell"].to_numpy()]
        )
        min_similarity = stats["worst_fit"].to_numpy()
        outlier_cells = [
            cell
            for cell in np.argsort(min_similarity, kind="stable")
            if min_similarity[cell] < _SAME_DIRECTION_THRESHOLD
        ]
        new_seeds = as_matrix(stats["worst"])[outlier_cells[: cell_count - len(means)]]
        prev_centroids = (
            centroids if len(means) == len(centroids) and not len(new_seeds) else None
        )
        centroids = np.vstack([means, new_seeds])
    raise RuntimeError(f"The cells did not settle in {_MAX_ITERATIONS} passes.")


def _compute_cluster_stats(
    vectors: DataFrame, centroids: np.ndarray, prev_centroids: np.ndarray | None
) -> pa.Table:
    """Compute each non-empty cell's vector sum, count of newly assigned rows and least similar member in one pass."""

    def compute_batch_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = normalize_rows(as_matrix(batch["embedding"]))
            cell_ids = find_nearest_centroids(points, centroids)
            prev_cell_ids = (
                cell_ids
                if prev_centroids is None
                else find_nearest_centroids(points, prev_centroids)
            )
            similarity = np.einsum("ij,ij->i", points, centroids[cell_ids])
            by_similarity = np.argsort(similarity)
            occupied, first_indices = np.unique(
                cell_ids[by_similarity], return_index=True
            )
            columns = {
                "cell": occupied,
                "sum": as_vectors(
                    _sum_by_cell(points, cell_ids, len(centroids))[occupied]
                ),
                "moved": np.bincount(
                    cell_ids[cell_ids != prev_cell_ids], minlength=len(centroids)
                )[occupied],
                "worst_fit": similarity[by_similarity[first_indices]],
                "worst": as_vectors(points[by_similarity[first_indices]]),
            }
            yield pa.record_batch(columns)

    schema = "cell int, sum array<double>, moved bigint, worst_fit double, worst array<double>"
    vector_sum = expr(
        f"array({', '.join(f'sum(sum[{axis}])' for axis in range(centroids.shape[1]))})"
    )
    least_similar = F.min(struct("worst_fit", "worst"))
    return (
        vectors.mapInArrow(compute_batch_stats, schema)
        .groupBy("cell")
        .agg(
            vector_sum.alias("sum"),
            F.sum("moved").alias("moved"),
            least_similar.alias("misfit"),
        )
        .select("cell", "sum", "moved", "misfit.*")
        .toArrow()
        .sort_by("cell")
    )


def _assign_clusters(
    df: DataFrame, prev_centroids: np.ndarray, centroids: np.ndarray
) -> DataFrame:
    @arrow_udf("cell int, similarity double")
    def assign_cells(vectors: pa.Array) -> pa.Array:
        points = normalize_rows(as_matrix(vectors))
        cell_ids = find_nearest_centroids(points, prev_centroids)
        similarity = np.einsum("ij,ij->i", points, centroids[cell_ids]).clip(-1, 1)
        return pa.StructArray.from_arrays(
            [pa.array(cell_ids), pa.array(similarity)], ["cell", "similarity"]
        )

    return df.withColumn("_place", assign_cells("embedding")).select(
        *df.columns, "_place.*"
    )
