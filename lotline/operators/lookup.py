"""Joins with a table that is usually small but has no guaranteed size."""

from __future__ import annotations

import re
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from lotline.sources.scratch import materialize

BROADCAST_BYTES = 32 << 20
ROWS_PER_SALT = 1_000_000
MAX_SALTED_KEYS = 10_000


@dataclass(frozen=True)
class LookupTable:
    """A materialized table of scalar columns and its estimated size in bytes."""

    rows: DataFrame
    size: int

    @classmethod
    def of(cls, rows: DataFrame) -> LookupTable:
        if nested_columns := [
            name for name, dtype in rows.dtypes if "<" in dtype or dtype == "variant"
        ]:
            raise TypeError(
                f"A lookup cannot measure nested columns: {', '.join(nested_columns)}"
            )
        lengths = [
            zeroifnull(octet_length(name))
            for name, dtype in rows.dtypes
            if dtype in ("string", "binary")
        ]
        row_bytes = sum(lengths, lit(8 + 8 * len(rows.columns)))
        observation = Observation()
        materialized = materialize(
            rows.observe(observation, F.sum(row_bytes).alias("size"))
        )
        return cls(materialized, observation.get["size"] or 0)

    @property
    def is_small(self) -> bool:
        return self.size <= BROADCAST_BYTES

    def where(self, condition: Column) -> LookupTable:
        return replace(self, rows=self.rows.where(condition))

    def attach_to(
        self, df: DataFrame, key: str | list[str], how: str = "inner"
    ) -> DataFrame:
        """Join onto a possibly skewed table. Use a broadcast join if this lookup is small, otherwise a salted join."""
        if self.is_small:
            return df.join(broadcast(self.rows), key, how)
        return salted_join(df, self.rows, key, how)

    def select_from(self, df: DataFrame, key: str | list[str]) -> DataFrame:
        """Return the rows of ``df`` whose key is in this lookup. Broadcast a small lookup to avoid shuffling ``df``."""
        return df.join(
            broadcast(self.rows) if self.is_small else self.rows, key, "left_semi"
        )

    def remove_from(self, df: DataFrame, key: str | list[str]) -> DataFrame:
        """Return the rows of ``df`` whose key is not in this lookup."""
        return df.join(
            broadcast(self.rows) if self.is_small else self.rows, key, "left_anti"
        )


def salted_join(
    skewed: DataFrame, other: DataFrame, key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left join, salting the most frequent keys to spread each one across several tasks.

    Rows of ``other`` are replicated only for those keys. The remaining keys are not salted: each has at most
    ``ROWS_PER_SALT`` rows, or less than ``1 / MAX_SALTED_KEYS`` of all rows.
    """
    key = [key] if isinstance(key, str) else key
    salts = skewed.groupBy(key).agg(ceil(count("*") / ROWS_PER_SALT).alias("_salts"))
    hot_keys = broadcast(
        materialize(
            salts.where(col("_salts") > 1)
            .orderBy(desc("_salts"))
            .limit(MAX_SALTED_KEYS)
        )
    )
    salt_count = coalesce("_salts", lit(1))
    hashable_columns = [
        skewed[i]
        for i, (_, dtype) in enumerate(skewed.dtypes)
        if not re.search("map<|variant", dtype)
    ]
    salt = pmod(xxhash64(spark_partition_id(), *hashable_columns), salt_count)
    left = skewed.join(hot_keys, key, "left").withColumn("_salt", salt)
    right = other.join(hot_keys, key, "left").withColumn(
        "_salt", explode(sequence(lit(0), salt_count - 1))
    )
    return (
        left.drop("_salts")
        .join(right.drop("_salts"), [*key, "_salt"], how)
        .drop("_salt")
    )
