"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def union_by_name(df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    for other_df in other_dfs:
        df = df.unionByName(other_df, allowMissingColumns=True)
    return df


def with_costly_columns(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add new columns that are evaluated only once per row.

    After a plain ``withColumns``, Spark inlines a column's expression into every filter that uses it, which would
    repeat a JSON parse or a regex search. Filters on a generator's output are not pushed down through it.
    """
    return rows.select(
        "*",
        inline(array(struct(*(expr.alias(name) for name, expr in columns.items())))),
    )
