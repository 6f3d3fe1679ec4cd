"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, when

from lotline.operators.lookup import LookupTable
from lotline.sources.scratch import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Label each ``doc_id`` in a ``left``/``right`` edge list with its ``component``, the smallest reachable ID.

    Component roots are omitted from the output. In each iteration, a node takes its smallest neighbour as its parent
    and shortcuts to its grandparent, and all other edges are rewired to the parents of their endpoints. Paths halve in
    length and the edge count never grows (Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected
    Components").
    """
    ordered_endpoints = greatest("left", "right").alias("high"), least(
        "left", "right"
    ).alias("low")
    edges_df = pairs_df.where(col("left") != col("right")).select(*ordered_endpoints)
    while True:
        parent_lookup = LookupTable.of(
            edges_df.groupBy(col("high").alias("node")).agg(
                F.min("low").alias("parent")
            )
        )
        for endpoint in ("high", "low"):
            edges_df = parent_lookup.attach_to(
                edges_df.withColumn("node", col(endpoint)), "node", "left"
            )
            edges_df = edges_df.withColumn(
                f"{endpoint}_parent", coalesce("parent", endpoint)
            ).drop("node", "parent")
        is_parent_edge = col("low") == col("high_parent")
        rewired_df = edges_df.select(
            when(is_parent_edge, col("high"))
            .otherwise(col("high_parent"))
            .alias("left"),
            col("low_parent").alias("right"),
            (~is_parent_edge | (col("low_parent") != col("low"))).alias("changed"),
        )
        observation = Observation()
        deduplicated_df = rewired_df.groupBy(*ordered_endpoints).agg(
            F.max("changed").alias("changed")
        )
        edges_df = materialize(
            deduplicated_df.observe(
                observation, count_if("changed").alias("changes")
            ).drop("changed")
        )
        edges_df = edges_df.where(col("high") != col("low"))
        if not observation.get["changes"]:
            return edges_df.select(
                col("high").alias("doc_id"), col("low").alias("component")
            )
