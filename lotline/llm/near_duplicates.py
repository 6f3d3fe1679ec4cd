"""Near-duplicate detection with MinHash LSH, sequential Bayesian pruning and exact verification of the candidates.

No step materializes all pairs in a bucket as rows, and bucket sizes are not capped:

1. Deduplicate documents with identical shingle sets.
2. Compare every document with the leader (smallest ID) of each of its buckets. This connects most of a duplicate
   cluster of any size in linear time.
3. In buckets that still contain several components, compare the documents outside the largest one with all the rest.
4. A shared passage can skew a bucket with documents that are similar but below the threshold. Before step 3, count
   their shingles to filter out those with too much unique text. This takes linear time and loses no matches.

Comparisons run in tiles of bounded size, so a large bucket is spread across many tasks. Full shingle sets are fetched
only for documents that pass pruning, and are shuffled once per tile instead of once per pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    coalesce,
    col,
    concat,
    count,
    expr,
    greatest,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from lotline.llm import minhash
from lotline.llm.components import connected_components
from lotline.llm.frames import (
    join_groups,
    deduplicate_by_id,
    with_salt,
    merge_salt_masks,
    staged,
    texts,
)
from lotline.llm.minhash import SimilarityConfig
from lotline.operators.lookup import LookupTable
from lotline.sources.scratch import materialize

# Approximate tile capacity per side, in size units (``seats``). A document's size scales with its shingle count.
TILE_SEATS = 256
_SHINGLES_PER_SIZE_UNIT = 4096
# A bucket is skewed when its probes fill more tile rows than this. Below that, comparing is cheaper than counting shingles.
_SKEWED_GROUP_ROWS = 4

_NON_LEADER_COLUMNS = ["group", "band", "doc_id", "seats", "component"]


@staged
def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest connected ID) and ``kept`` for each document.

    Documents match when the Jaccard similarity of their word shingles reaches the threshold. Words are split on
    whitespace, A to Z are lowercased, and shingles are compared by 64-bit hash. A text with too few words is a single
    shingle. Null or blank texts never match, so they are kept. Rows with a null ID are dropped, and for duplicate IDs
    the greatest text is used.
    """
    docs = deduplicate_by_id(texts(docs))
    sketches = materialize(
        docs.mapInArrow(
            lambda batches: minhash.compute_sketches(batches, similarity),
            minhash.SKETCH_SCHEMA,
        )
    )
    exact_duplicates = materialize(_find_exact_duplicates(sketches))
    distinct_sketches = LookupTable.of(exact_duplicates.select("doc_id")).remove_from(
        sketches.where(col("n_shingles") > 0), "doc_id"
    )
    bucket_members = materialize(_find_shared_buckets(distinct_sketches))

    leader_components = connected_components(
        _find_duplicate_edges(
            _plan_leader_comparisons(bucket_members), docs, sketches, similarity
        )
    )
    remaining_groups = materialize(
        _plan_remaining_comparisons(_get_non_leaders(bucket_members, leader_components))
    )
    remaining_edges = _find_duplicate_edges(
        _replan_skewed_groups(remaining_groups, docs, similarity),
        docs,
        sketches,
        similarity,
    )
    components = connected_components(
        remaining_edges.union(leader_components)
    ).withColumnRenamed("doc_id", "original")

    component = coalesce("component", "original")
    return (
        sketches.join(exact_duplicates, "doc_id", "left")
        .select(
            "doc_id", "n_shingles", coalesce("original", "doc_id").alias("original")
        )
        .transform(
            lambda df: LookupTable.of(components).attach_to(df, "original", "left")
        )
        .select(
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            (component == col("doc_id")).alias("kept"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Drop near duplicates, keeping the full row with the smallest ``doc_id`` in each group."""
    duplicate_ids = (
        near_duplicate_groups(docs, similarity).where(~col("kept")).select("doc_id")
    )
    return LookupTable.of(duplicate_ids).remove_from(deduplicate_by_id(docs), "doc_id")


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Map each exact duplicate to its ``original``, the smallest ID with the same shingle set."""
    key_cols = ["set_sum", "set_check"]
    salted = with_salt(
        sketches.where(col("n_shingles") > 0).select("doc_id", *key_cols)
    )
    groups = salted.groupBy(key_cols).agg(
        F.min("doc_id").alias("original"), count("*").alias("size"), merge_salt_masks()
    )
    duplicates = join_groups(salted, groups.where(col("size") > 1), key_cols)
    return duplicates.where(col("doc_id") != col("original")).select(
        "doc_id", "original"
    )


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return one row per member of each multi-document bucket, with the bucket's smallest ID as ``leader``."""
    size_units = ceil(col("n_shingles") / _SHINGLES_PER_SIZE_UNIT).alias("seats")
    salted = with_salt(
        sketches.select(
            "doc_id", size_units, posexplode("buckets").alias("band", "bucket")
        )
    )
    buckets = salted.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), count("*").alias("size"), merge_salt_masks()
    )
    return join_groups(salted, buckets.where(col("size") > 1).drop("size"), ["bucket"])


def _plan_leader_comparisons(bucket_members: DataFrame) -> DataFrame:
    """Build one comparison group per leader, in which it probes the documents of all the buckets it leads."""
    salted = with_salt(
        bucket_members.select(
            col("leader").alias("group"), "doc_id", "seats"
        ).distinct()
    )
    groups = salted.groupBy("group").agg(
        lit(1).alias("left_seats"),
        F.sum("seats").alias("right_seats"),
        merge_salt_masks(),
    )
    return join_groups(salted, groups, ["group"]).withColumns(
        {
            "band": lit(0),
            "component": col("doc_id"),
            "probes": col("doc_id") == col("group"),
        }
    )


def _get_non_leaders(bucket_members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the non-leader members of each bucket with their current ``component``."""
    return (
        bucket_members.where(col("doc_id") != col("leader"))
        .join(components, "doc_id", "left")
        .withColumns(
            {"group": col("bucket"), "component": coalesce("component", "doc_id")}
        )
        .select(*_NON_LEADER_COLUMNS, lit(False).alias("distant"))
    )


def _plan_remaining_comparisons(non_leaders: DataFrame) -> DataFrame:
    """Build comparison groups in which every document is a probe, except one subset that needs no internal comparison.

    That subset is the largest component or, if their total size is greater, the ``distant`` documents, which cannot
    match each other.
    """
    salted = with_salt(non_leaders)
    groups = (
        salted.groupBy("group", "component")
        .agg(
            F.sum("seats").alias("seats"),
            expr("sum(if(distant, seats, 0))").alias("distant_seats"),
            merge_salt_masks(),
        )
        .groupBy("group")
        .agg(
            F.max(struct("seats", "component"))["component"].alias("largest"),
            (F.sum("distant_seats") > F.max("seats")).alias("mostly_distant"),
            (F.sum("seats") - greatest(F.max("seats"), F.sum("distant_seats"))).alias(
                "left_seats"
            ),
            F.sum("seats").alias("right_seats"),
            merge_salt_masks(),
        )
        .where(col("left_seats") > 0)
    )
    is_non_probe = when(col("mostly_distant"), col("distant")).otherwise(
        col("component") == col("largest")
    )
    planned = join_groups(salted, groups, ["group"]).withColumn("probes", ~is_non_probe)
    return planned.select(*_NON_LEADER_COLUMNS, "left_seats", "right_seats", "probes")


def _replan_skewed_groups(
    groups: DataFrame, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Replan skewed groups using only the documents that could still match another component."""
    is_skewed = col("left_seats") > _SKEWED_GROUP_ROWS * TILE_SEATS
    if (skewed := groups.where(is_skewed).select(_NON_LEADER_COLUMNS)).isEmpty():
        return groups
    linkable = _filter_linkable_docs(
        LookupTable.of(skewed.select("doc_id", "component").distinct()),
        docs,
        similarity,
    )
    return groups.where(~is_skewed).unionByName(
        _plan_remaining_comparisons(skewed.join(linkable, "doc_id"))
    )


def _filter_linkable_docs(
    skewed_members: LookupTable, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the members of skewed groups that share enough shingles with all the other components combined.

    A document that shares s of its n shingles has a similarity of at most s / n with any of their documents, and at
    most s / (2n - s) with one of equal or greater size. If the second bound is below the threshold, it is flagged
    ``distant``: it can only match a smaller document.
    """
    skewed_docs = skewed_members.attach_to(docs, "doc_id")
    shingles = skewed_docs.mapInArrow(
        lambda batches: minhash.explode_shingles(batches, similarity),
        minhash.SHINGLE_SCHEMA,
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("is_common")
    )
    n_shingles = col("n_shingles")
    n_common = col("n_common")
    return materialize(
        LookupTable.of(shingle_flags.where("is_common").select("shingle"))
        .attach_to(shingles, "shingle")
        .groupBy("doc_id", "n_shingles")
        .agg(count("*").alias("n_common"))
        .where(similarity.reached_by(n_common, n_shingles))
        .select(
            "doc_id",
            (~similarity.reached_by(n_common, 2 * n_shingles - n_common)).alias(
                "distant"
            ),
        )
    )


def _tiles(groups: DataFrame) -> DataFrame:
    """Partition each group into a grid of tiles, with its probes on the left and all its documents on the right."""

    def num_blocks(side: str) -> Column:
        return ceil(col(f"{side}_seats") / TILE_SEATS)

    def block_indices(side: str) -> Column:
        return sequence(lit(0).cast("long"), num_blocks(side) - 1)

    def make_cell(row: Column, column: Column) -> Column:
        return struct(row.alias("row"), column.alias("column"))

    doc_row, doc_column = (
        pmod(xxhash64("doc_id"), num_blocks(side)) for side in ("left", "right")
    )
    column_cells = transform(
        block_indices("left"), lambda row: make_cell(row, doc_column)
    )
    row_cells = transform(
        array_remove(block_indices("right"), doc_column),
        lambda column: make_cell(doc_row, column),
    )
    return groups.select(
        "*",
        inline(
            when(col("probes"), concat(column_cells, row_cells)).otherwise(column_cells)
        ),
    ).select(
        xxhash64("group", "row", "column").alias("tile"),
        (col("probes") & (col("row") == doc_row)).alias("on_left"),
        (col("column") == doc_column).alias("on_right"),
        *("doc_id", "band", "component", "probes"),
    )


def _find_duplicate_edges(
    groups: DataFrame,
    docs: DataFrame,
    sketches: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Prune each tile's pairs by signature, then verify the remaining candidates on their full shingle sets."""
    candidates = materialize(
        _tiles(groups)
        .join(sketches.select("doc_id", "n_shingles", "signature"), "doc_id")
        .groupBy("tile")
        .applyInArrow(
            lambda tile: minhash.prune_tile(tile, similarity), minhash.CANDIDATE_SCHEMA
        )
    )
    candidate_docs = LookupTable.of(candidates.select("doc_id").distinct()).select_from(
        docs, "doc_id"
    )
    shingle_sets = candidate_docs.mapInArrow(
        lambda batches: minhash.compute_shingle_sets(batches, similarity),
        minhash.SHINGLE_SET_SCHEMA,
    )
    tiles = candidates.join(shingle_sets, "doc_id").groupBy("tile")
    return materialize(
        tiles.applyInArrow(
            lambda tile: minhash.verify_tile(tile, similarity), minhash.EDGE_SCHEMA
        )
    )
