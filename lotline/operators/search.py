"""Find each question's nearest chunks by cosine similarity.

Scores are exact to six decimal places, and ties are broken by ``doc_path`` and ``chunk_id``. The cross join of
questions and chunks is never materialized: tasks multiply blocks of vectors and emit only the top-k candidates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from lotline.functions.filters import GLOBAL_SCOPE
from lotline.functions.vectors import is_usable, vector_status
from lotline.operators.filtering import filter_columns
from lotline.operators.lookup import BROADCAST_BYTES, LookupTable
from lotline.operators.ordered import top_per_group
from lotline.operators.scoring import Scorer, Search

CHUNK_KEY = ["doc_path", "chunk_id"]
BROADCAST_QUESTIONS = 4096
MAX_BROADCAST_HITS = 100_000
# Maximum number of hits whose document paths are pushed down to the details scan.
MAX_PUSHDOWN_HITS = 5_000
TILE_ROWS = 16_384
_TILED_ROWS_PER_TASK = 16 * TILE_ROWS


def find_nearest_chunks(
    questions: DataFrame,
    chunks: DataFrame,
    size: int,
    search: Search = Search(),
    details: Sequence[str] = (),
) -> DataFrame:
    """Return the exact top-k hits: ``question_id``, ``rank``, the chunk key, the ``details`` columns and ``score``.

    Filters apply before the limit. Questions and chunks without a usable vector of dimension ``size`` are skipped.
    """
    single_cell = lit(0)
    return search_cells(
        usable(questions, size).withColumn("cells", array(single_cell)),
        usable(chunks, size).withColumn("cell", single_cell),
        search,
        chunks.select(*CHUNK_KEY, *details),
    )


def usable(rows: DataFrame, size: int) -> DataFrame:
    return rows.where(is_usable(col("embedding"), size))


def count_vector_states(chunks: DataFrame, size: int) -> DataFrame:
    """Count chunks and documents by vector status, showing how many are searchable and why the others are not."""
    return chunks.groupBy(vector_status(col("embedding"), size).alias("state")).agg(
        F.count("*").alias("chunk_count"), count_distinct("doc_path").alias("doc_count")
    )


def search_cells(
    questions: DataFrame,
    chunks: DataFrame,
    search: Search,
    details: DataFrame | None = None,
) -> DataFrame:
    """Return each question's top k chunks among those whose ``cell`` is in its ``cells``. All vectors must be usable.

    A small question set is broadcast to every task to avoid shuffling the chunks. Larger sets are scored in tiles.
    Columns of ``details``, a table keyed by ``CHUNK_KEY``, are joined onto the final hits only.
    """
    questions = questions.select(
        "question_id",
        "embedding",
        "cells",
        *(filter_columns() if search.filtered else ()),
    )
    chunks = chunks.select(
        *CHUNK_KEY,
        "embedding",
        "cell",
        *(("location", "price") if search.filtered else ()),
    )
    chunk_fields = [
        field for field in chunks.schema if field.name not in ("embedding", "cell")
    ]
    schema = StructType(
        [
            *chunk_fields,
            questions.schema["question_id"],
            StructField("score", DoubleType()),
        ]
    ).toNullable()

    head = questions.limit(BROADCAST_QUESTIONS + 1).toArrow()
    can_broadcast = len(head) <= BROADCAST_QUESTIONS and head.nbytes <= BROADCAST_BYTES
    candidates = (
        _score_broadcast(head, chunks, search, schema)
        if can_broadcast
        else _score_tiled(questions, chunks, search, schema)
    )

    rank_order = [desc("score"), *CHUNK_KEY]
    if search.per_document:
        candidates = top_per_group(
            candidates, ["question_id", "doc_path"], rank_order, 1
        )
    hits = top_per_group(candidates, ["question_id"], rank_order, search.k)

    output_columns = CHUNK_KEY if details is None else details.columns
    if missing_columns := [name for name in output_columns if name not in hits.columns]:
        max_hits = len(head) * search.k if can_broadcast else math.inf
        hits = _with_details(
            hits, details.select(*CHUNK_KEY, *missing_columns), max_hits
        )
    return hits.select("question_id", "rank", *output_columns, "score")


def _with_details(hits: DataFrame, details: DataFrame, max_hits: float) -> DataFrame:
    """Join ``details`` onto the hits.

    A small result is collected first, so that the ``details`` scan can skip row groups with no matching documents.
    """
    if max_hits <= MAX_PUSHDOWN_HITS:
        collected_hits = hits.toArrow()
        paths = pc.unique(
            collected_hits["doc_path"].drop_null().cast("binary")
        ).to_pylist()
        # Hex-encoded paths need no escaping, and one SQL expression is much faster to build than many literals.
        literals = ", ".join(f"string(x'{path.hex()}')" for path in paths)
        details = details.where(f"doc_path in ({literals or 'null'})")
        hits = hits.sparkSession.createDataFrame(collected_hits, hits.schema)
    return details.join(
        broadcast(hits) if max_hits <= MAX_BROADCAST_HITS else hits, CHUNK_KEY
    )


def _score_broadcast(
    questions: pa.Table, chunks: DataFrame, search: Search, schema: StructType
) -> DataFrame:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(questions, search)
        for batch in batches:
            yield from scorer.contenders(pa.Table.from_batches([batch])).to_batches()

    if not len(questions):
        return chunks.mapInArrow(score_batches, schema).limit(0)
    return chunks.where(_build_pushdown_filter(questions, search)).mapInArrow(
        score_batches, schema
    )


def _build_pushdown_filter(questions: pa.Table, search: Search) -> Column:
    """Build a predicate to push down to the Parquet scan, pruning chunks that no question can match."""
    cells = pc.unique(pc.list_flatten(questions["cells"])).to_pylist()
    predicate = expr(f"cell in ({', '.join(map(str, cells))})")
    if search.filtered:
        if GLOBAL_SCOPE not in (scopes := pc.unique(questions["scope"]).to_pylist()):
            predicate &= col("location").isin(scopes)
        if not questions["cap"].null_count:
            predicate &= col("price") <= pc.max(questions["cap"]).as_py()
    return predicate


def _score_tiled(
    questions: DataFrame, chunks: DataFrame, search: Search, schema: StructType
) -> DataFrame:
    """Hash-partition each cell's questions and chunks into bands of bounded size, then score each tile.

    A tile pairs one question band with one chunk band.
    """
    probes = questions.withColumn("cell", explode("cells")).withColumn(
        "cells", array("cell")
    )
    sizes = _bands(probes, "question").join(_bands(chunks, "chunk"), "cell")
    metrics = Observation()
    total_rows = expr("sum(question_rows * chunk_bands + chunk_rows * question_bands)")
    grid = LookupTable.of(
        sizes.observe(
            metrics, zeroifnull(total_rows).alias("rows"), F.count("*").alias("cells")
        )
    )
    # Tiles are small but compute-heavy, so set the partition count explicitly rather than rely on adaptive coalescing.
    num_partitions = max(
        chunks.sparkSession.sparkContext.defaultParallelism,
        metrics.get["rows"] // _TILED_ROWS_PER_TASK,
    )
    tile_key = ["cell", "question_band", "chunk_band"]

    def with_band_counts(rows: DataFrame) -> DataFrame:
        """Add each cell's band counts, skipping the join when there is only one cell, as in an exact search."""
        if metrics.get["cells"] != 1:
            return grid.attach_to(rows, "cell")
        cell_row = grid.rows.first()
        band_counts = {
            name: lit(cell_row[name]).cast("bigint")
            for name in ("question_bands", "chunk_bands")
        }
        return rows.where(col("cell") == cell_row["cell"]).withColumns(band_counts)

    def group_by_tile(
        rows: DataFrame, side: str, other_side: str, key: Sequence[str]
    ) -> GroupedData:
        return (
            with_band_counts(rows)
            .withColumn(f"{side}_band", pmod(xxhash64(*key), col(f"{side}_bands")))
            .withColumn(
                f"{other_side}_band",
                explode(sequence(lit(0), col(f"{other_side}_bands") - 1)),
            )
            # Re-alias the columns to avoid ambiguous references when both sides come from the same table.
            .select(
                *(
                    col(name).alias(name)
                    for name in [*rows.columns, "question_band", "chunk_band"]
                )
            )
            .repartition(num_partitions, *tile_key)
            .groupBy(*tile_key)
        )

    def score_tile(question_band: pa.Table, chunk_band: pa.Table) -> pa.Table:
        if not len(question_band) or not len(chunk_band):
            return pa.table({})
        return Scorer(question_band, search).contenders(
            chunk_band.drop_columns(["question_band", "chunk_band"])
        )

    question_groups = group_by_tile(probes, "question", "chunk", ["question_id"])
    chunk_groups = group_by_tile(chunks, "chunk", "question", CHUNK_KEY)
    return question_groups.cogroup(chunk_groups).applyInArrow(score_tile, schema)


def _bands(rows: DataFrame, side: str) -> DataFrame:
    count = F.count("*")
    return rows.groupBy("cell").agg(
        count.alias(f"{side}_rows"), ceil(count / TILE_ROWS).alias(f"{side}_bands")
    )
