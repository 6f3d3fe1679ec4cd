"""Approximate search with an inverted file (IVF) index: a question is compared only with chunks in its nearest cells.

Only candidate selection is approximate. Scores and filters are exact, and k hits are returned whenever enough chunks
match. An index of n chunks always has about sqrt(n) cells, so both the cost per question and the centroids sent to
every task grow with sqrt(n): ten billion 64-dimensional chunks need 51 MB of centroids.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    log2,
    pmod,
    sequence,
    size,
    xxhash64,
)

from lotline.functions.filters import GLOBAL_SCOPE
from lotline.operators.cells import sample_by_hash, nearest_cell, fit_centroids
from lotline.operators.filtering import filter_columns, explode_scopes
from lotline.operators.lookup import LookupTable
from lotline.operators.scoring import Search, as_matrix, as_vectors
from lotline.operators.search import (
    CHUNK_KEY,
    find_nearest_chunks,
    search_cells,
    usable,
)
from lotline.sources.scratch import materialize

_MIN_PROBES = 8
_CALIBRATION_NEIGHBOURS = 10
_PRICE_BANDS_PER_DOUBLING = 4
_ROUTING_BATCH_SIZE = 16_384


@dataclass(frozen=True)
class IvfSettings:
    """Settings for centroid training and probe count calibration.

    passes: number of centroid refinement iterations, each over all chunks.
    recall: target fraction of true nearest neighbours to retrieve.
    trials: number of chunks used as exact search queries to estimate the probe count needed for that recall.
    """

    passes: int = 4
    recall: float = 0.97
    trials: int = 1024


@dataclass(frozen=True)
class ProbePlan:
    """Cell centroids (``centres``), cell ``sizes``, and the number of ``probes`` for an unfiltered question."""

    centres: np.ndarray
    sizes: np.ndarray
    probes: int

    def visits(
        self, vectors: np.ndarray, match_counts: np.ndarray, k: int
    ) -> list[np.ndarray]:
        """Return the cells to probe for each query vector, nearest first.

        ``match_counts`` is a lower bound on the chunks per cell that pass the filters. Cells with no matches are
        skipped. A partially matching cell counts as a fraction of a probe, so selective filters probe more cells.
        Probing also continues until ``k`` matches are guaranteed.
        """
        cells = np.flatnonzero(match_counts).astype(np.int32)
        centroids = self.centres[cells]
        counts = match_counts[cells]
        weights = np.sqrt(match_counts[cells] / self.sizes[cells])
        probe_lists = []
        for block in np.array_split(
            vectors, 1 + len(vectors) * len(cells) // (1 << 21)
        ):
            nearest = np.argsort(-(block @ centroids.T), axis=1)
            needs_more = (weights[nearest].cumsum(1) < self.probes) | (
                counts[nearest].cumsum(1) < k
            )
            probe_lists += [
                cells[order[:n_probes]]
                for order, n_probes in zip(nearest, needs_more.sum(1) + 1)
            ]
        return probe_lists


@dataclass(frozen=True)
class CellRouter:
    """Selects the cells to probe for each question, using the exact counts from :func:`compute_cell_stats`."""

    probing: ProbePlan
    contents: DataFrame

    @classmethod
    def of(
        cls, centroids: np.ndarray, cell_stats: DataFrame, n_probes: int
    ) -> CellRouter:
        cell_totals = (
            cell_stats.where(col("scope") == GLOBAL_SCOPE)
            .groupBy("cell")
            .agg(F.sum("chunks").alias("size"))
            .toArrow()
        )
        sizes = np.bincount(
            cell_totals["cell"].to_numpy(),
            cell_totals["size"].to_numpy(),
            len(centroids),
        )
        return cls(ProbePlan(centroids, sizes, n_probes), cell_stats)

    def route(self, questions: DataFrame, search: Search) -> DataFrame:
        """Return the questions that have a valid embedding, each with the ``cells`` to probe."""
        probe_plan = self.probing
        valid_questions = usable(questions, probe_plan.centres.shape[1])
        if search.filtered:
            return self._route_by_scope(
                valid_questions.select(
                    "question_id", "embedding", "q_location", "max_price"
                ),
                search.k,
            )

        @arrow_udf("array<int>")
        def select_cells(vectors: pa.Array) -> pa.Array:
            return pa.array(
                probe_plan.visits(as_matrix(vectors), probe_plan.sizes, search.k),
                pa.list_(pa.int32()),
            )

        return valid_questions.select(
            "question_id", "embedding", select_cells("embedding").alias("cells")
        )

    def _route_by_scope(self, questions: DataFrame, k: int) -> DataFrame:
        """Route questions by cogrouping them with the cell statistics of their scope, in groups of bounded size."""
        probe_plan = self.probing
        columns = questions.columns

        def route_group(group: pa.Table, cell_stats: pa.Table) -> pa.Table:
            if not len(group):
                return pa.table({})
            group = group.sort_by("cap")
            cell_ids, chunk_counts, min_prices, max_prices = (
                cell_stats[name].to_numpy()
                for name in ("cell", "chunks", "lowest", "highest")
            )
            price_caps, starts = np.unique(group["cap"].to_numpy(), return_index=True)
            probe_lists = []
            for cap, vectors in zip(
                price_caps, np.split(as_matrix(group["embedding"]), starts[1:])
            ):
                min_matches = np.where(
                    np.isnan(cap) | (max_prices <= cap), chunk_counts, min_prices <= cap
                )
                probe_lists += probe_plan.visits(
                    vectors,
                    np.bincount(cell_ids, min_matches, len(probe_plan.sizes)),
                    k,
                )
            return group.select(columns).append_column(
                "cells", pa.array(probe_lists, pa.list_(pa.int32()))
            )

        scoped = questions.select("*", *filter_columns())
        group_counts = LookupTable.of(
            scoped.groupBy("scope").agg(
                ceil(count("*") / _ROUTING_BATCH_SIZE).alias("groups")
            )
        )
        salted_questions = group_counts.attach_to(scoped, "scope").withColumn(
            "group", pmod(xxhash64("question_id"), "groups")
        )
        group_ids = explode(sequence(lit(0), col("groups") - 1))
        replicated_stats = (
            group_counts.attach_to(self.contents, "scope")
            .withColumn("group", group_ids)
            .drop("groups")
        )
        cogrouped = (
            salted_questions.drop("groups")
            .groupBy("scope", "group")
            .cogroup(replicated_stats.groupBy("scope", "group"))
        )
        return cogrouped.applyInArrow(
            route_group, questions.withColumn("cells", lit([0])).schema.toNullable()
        )


def fit_and_assign_cells(
    chunks: DataFrame, dim: int, settings: IvfSettings
) -> tuple[np.ndarray, DataFrame]:
    """Fit centroids on all ``chunks`` and assign each chunk to its nearest ``cell``. Embeddings must be valid."""
    n_chunks = chunks.count()
    centroids = (
        fit_centroids(chunks, n_chunks, math.isqrt(n_chunks), settings.passes)
        if n_chunks
        else np.eye(1, dim)
    )
    return centroids, chunks.withColumn(
        "cell", nearest_cell(col("embedding"), centroids)
    )


def compute_cell_stats(assigned_chunks: DataFrame) -> DataFrame:
    """Compute the exact chunk count and price range per ``scope``, ``cell`` and narrow price band."""
    band_columns = floor(_PRICE_BANDS_PER_DOUBLING * log2("price")).alias(
        "band"
    ), isnull("price").alias("is_unpriced")
    aggregates = (
        count("*").alias("chunks"),
        F.min("price").alias("lowest"),
        F.max("price").alias("highest"),
    )
    return (
        explode_scopes(assigned_chunks)
        .groupBy("scope", "cell", *band_columns)
        .agg(*aggregates)
        .drop("band", "is_unpriced")
    )


def estimate_probe_count(
    assigned_chunks: DataFrame, centroids: np.ndarray, settings: IvfSettings
) -> int:
    """Estimate the probe count needed for the target recall, using sampled chunks as exact search queries."""
    chunks = assigned_chunks.select(*CHUNK_KEY, "embedding", col("cell").alias("home"))
    if (n_chunks := chunks.count()) < 2:
        return _MIN_PROBES
    vectors = np.unique(
        as_matrix(sample_by_hash(chunks, n_chunks, settings.trials)["embedding"]),
        axis=0,
    )
    queries = pa.table(
        {
            "question_id": np.arange(len(vectors)),
            "embedding": as_vectors(vectors.astype(np.float32)),
        }
    )
    search_with_self = Search(_CALIBRATION_NEIGHBOURS + 1)
    hits = find_nearest_chunks(
        chunks.sparkSession.createDataFrame(queries),
        chunks,
        centroids.shape[1],
        search_with_self,
        ["home"],
    )
    neighbour_cells = (
        hits.where(col("rank") > 1)
        .groupBy("question_id")
        .agg(collect_list("home"))
        .collect()
    )
    cell_ranks = [
        (-(centroids @ vectors[query_id])).argsort().argsort()[cells] + 1
        for query_id, cells in neighbour_cells
    ]
    return max(
        int(np.quantile(np.concatenate(cell_ranks), settings.recall, method="higher")),
        _MIN_PROBES,
    )


def find_approx_nearest_chunks(
    questions: DataFrame,
    assigned_chunks: DataFrame,
    router: CellRouter,
    search: Search = Search(),
    details: DataFrame | None = None,
) -> DataFrame:
    """Hits in the form of :func:`lotline.operators.search.search_cells`, from chunks that know their ``cell``."""
    return search_cells(
        materialize(router.route(questions, search)).where(size("cells") > 0),
        assigned_chunks,
        search,
        details,
    )


def recall_by_filter(
    questions: DataFrame, exact_hits: DataFrame, approx_hits: DataFrame
) -> DataFrame:
    """Compute recall per combination of active filters.

    An approximate hit counts as correct if it scores at least as high as the question's lowest-scoring exact hit.
    """
    score_thresholds = exact_hits.groupBy("question_id").agg(
        count("*").alias("exact_hits"), F.min("score").alias("bar")
    )
    per_question = (
        score_thresholds.join(approx_hits, "question_id", "left")
        .groupBy("question_id", "exact_hits")
        .agg(count_if(col("score") >= col("bar")).alias("good_hits"))
    )
    return (
        per_question.join(
            questions.select("question_id", *filter_columns()), "question_id"
        )
        .groupBy(
            (col("scope") != GLOBAL_SCOPE).alias("by_location"),
            isnotnull("cap").alias("by_price"),
        )
        .agg(
            count("*").alias("question_count"),
            F.sum("exact_hits").alias("exact_hits"),
            (F.sum("good_hits") / F.sum("exact_hits")).alias("recall"),
        )
    )
