"""Find similar listings with approximate nearest neighbour search, avoiding an all-pairs comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number

from lotline.functions.vectors import vector_fingerprint
from lotline.operators.approx_search import (
    IvfSettings,
    CellRouter,
    compute_cell_stats,
    fit_and_assign_cells,
    find_approx_nearest_chunks,
    estimate_probe_count,
)
from lotline.operators.filtering import get_first_chunks
from lotline.operators.lookup import LookupTable
from lotline.operators.ordered import top_per_group
from lotline.operators.scoring import Search
from lotline.operators.search import CHUNK_KEY, usable
from lotline.sources.scratch import materialize


def find_similar_listings(
    chunks: DataFrame,
    dimension: int,
    k: int = 5,
    settings: IvfSettings = IvfSettings(recall=0.9),
) -> DataFrame:
    """Return each listing's ``k`` approximate nearest neighbours.

    The output columns are ``doc_path``, ``rank``, ``similar_path`` and the exact ``score``.

    Each listing is represented by its first usable vector. Identical vectors share one query, and since ties are broken
    by path, only the first k + 1 of them can be a neighbour. Large numbers of duplicates therefore add little cost.
    """
    first_chunks = get_first_chunks(usable(chunks, dimension)).select(
        *CHUNK_KEY, "location", "price", "embedding"
    )
    # Treat each distinct vector as one search query.
    listings = materialize(
        first_chunks.withColumn("question_id", vector_fingerprint(col("embedding")))
    )
    config_with_self = Search(k + 1)
    candidates = materialize(
        top_per_group(listings, ["question_id"], ["doc_path"], config_with_self.k)
    )
    centroids, assigned = fit_and_assign_cells(candidates, dimension, settings)
    assigned = materialize(assigned)
    router = CellRouter.of(
        centroids,
        compute_cell_stats(assigned),
        estimate_probe_count(assigned, centroids, settings),
    )

    hits = find_approx_nearest_chunks(
        candidates.where(col("rank") == 1), assigned, router, config_with_self
    )
    neighbours = LookupTable.of(
        hits.withColumnRenamed("doc_path", "similar_path").drop("chunk_id")
    )
    return (
        neighbours.attach_to(listings.select("doc_path", "question_id"), "question_id")
        .where(col("similar_path") != col("doc_path"))
        .withColumn(
            "rank", row_number().over(Window.partitionBy("doc_path").orderBy("rank"))
        )
        .where(col("rank") <= k)
        .select("doc_path", "rank", "similar_path", "score")
    )
