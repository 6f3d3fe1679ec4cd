"""Build and save a collection's IVF cell index for reuse by later searches and reports."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lotline import schemas
from lotline.operators.approx_search import (
    IvfSettings,
    CellRouter,
    compute_cell_stats,
    fit_and_assign_cells,
    find_approx_nearest_chunks,
    estimate_probe_count,
)
from lotline.operators.cells import ClusteringResult, cluster
from lotline.operators.scoring import Search, as_matrix, as_vectors
from lotline.operators.search import CHUNK_KEY, usable
from lotline.sources.collection import (
    CollectionSnapshot,
    validate_vector_space,
    with_vector_space,
)
from lotline.sources.snapshots import Snapshot, Table

log = logging.getLogger(__name__)

_SEARCH_COLUMNS = (*CHUNK_KEY, "location", "price", "embedding")

CENTROIDS = Table("centres", {"cell": "int", "centre": "array<double>"})
CELLS = Table(
    "cells", {"cell": "int", **{name: schemas.CHUNK[name] for name in _SEARCH_COLUMNS}}
)
CELL_STATS = Table(
    "contents",
    {
        "scope": "string",
        "cell": "int",
        "chunks": "bigint",
        "lowest": "double",
        "highest": "double",
    },
)


class StaleIndexError(ValueError):
    """The collection has changed since its cell index was built."""


@dataclass(frozen=True)
class CellIndex:
    """A collection's usable vectors, range-partitioned by cell so that searches can skip irrelevant files."""

    collection: CollectionSnapshot
    cells: DataFrame
    router: CellRouter

    def search(
        self,
        questions: DataFrame,
        search: Search = Search(),
        detail_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Return approximate hits with the same schema as the exact results of ``find_nearest_chunks``."""
        details_df = self.collection.chunks.select(*CHUNK_KEY, *detail_columns)
        return find_approx_nearest_chunks(
            questions, self.cells, self.router, search, details_df
        )


def _empty_snapshot(collection: CollectionSnapshot, snapshot_dir: str) -> Snapshot:
    snapshot = Snapshot.latest(collection.chunks.sparkSession, snapshot_dir).emptied()
    return with_vector_space(snapshot, collection.space).with_properties(
        collection_version=collection.version
    )


def _centroids_to_df(spark: SparkSession, centroids: np.ndarray) -> DataFrame:
    return spark.createDataFrame(
        pa.table({"cell": np.arange(len(centroids)), "centre": as_vectors(centroids)})
    ).coalesce(1)


def build_cell_index(
    collection: CollectionSnapshot,
    index_dir: str,
    settings: IvfSettings = IvfSettings(),
) -> CellIndex:
    """Build, save and open an IVF index for approximate search, overwriting any existing index."""
    chunks_df = usable(collection.chunks, collection.space.size).select(
        *_SEARCH_COLUMNS
    )
    centroids, assigned_df = fit_and_assign_cells(
        chunks_df, collection.space.size, settings
    )
    snapshot = _empty_snapshot(collection, index_dir).append(
        CELLS, assigned_df.orderBy("cell", "location", *CHUNK_KEY)
    )
    cells_df = snapshot.read(CELLS)
    snapshot = snapshot.append_all(
        {
            CELL_STATS: compute_cell_stats(cells_df),
            CENTROIDS: _centroids_to_df(chunks_df.sparkSession, centroids),
        }
    )
    probe_count = estimate_probe_count(cells_df, centroids, settings)
    snapshot.with_properties(probes=probe_count).commit()
    log.info(
        "Built %d cells, of which a question without filters visits %d",
        len(centroids),
        probe_count,
    )
    return open_cell_index(collection, index_dir)


def open_cell_index(collection: CollectionSnapshot, index_dir: str) -> CellIndex:
    """Open a saved index, which must have been built from the same collection version."""
    snapshot = Snapshot.latest(collection.chunks.sparkSession, index_dir)
    if "probes" not in snapshot.properties:
        raise FileNotFoundError(f"There is no cell index in {index_dir}")
    validate_vector_space(snapshot, collection.space)
    if snapshot.properties["collection_version"] != collection.version:
        raise StaleIndexError(
            f"Build the cell index in {index_dir} again: its collection has changed"
        )
    centroids = as_matrix(snapshot.read(CENTROIDS).toArrow().sort_by("cell")["centre"])
    router = CellRouter.of(
        centroids, snapshot.read(CELL_STATS), snapshot.properties["probes"]
    )
    return CellIndex(collection, snapshot.read(CELLS), router)


def build_segments(
    collection: CollectionSnapshot, segments_dir: str, cell_count: int = 16
) -> ClusteringResult:
    """Cluster the collection into a few stable market segments, and save the centroids and iteration count."""
    chunks_df = usable(collection.chunks, collection.space.size).select(
        *CHUNK_KEY, "embedding"
    )
    segments = cluster(chunks_df, cell_count)
    centroids_df = _centroids_to_df(chunks_df.sparkSession, segments.centres)
    _empty_snapshot(collection, segments_dir).append(
        CENTROIDS, centroids_df
    ).with_properties(passes=segments.passes).commit()
    log.info("%d cells settled after %d passes", len(segments.centres), segments.passes)
    return segments
