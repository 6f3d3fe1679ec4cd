"""Process Arrow batches of text in small slices to limit Python worker memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Text takes many times its raw size as Python strings, words and chunks, and a single Spark batch can hold 64 MB.
ARROW_BATCH_BYTES = 512 << 10
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def portion_sized_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches to about ``ARROW_BATCH_BYTES`` for jobs in the block, then restore the previous setting.

    A worker holds its entire current batch in memory, so its usage would otherwise grow with the task's input.
    """
    previous_limit = spark.conf.get(_ARROW_BATCH_BYTES_KEY)
    spark.conf.set(_ARROW_BATCH_BYTES_KEY, str(ARROW_BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, previous_limit)


def text_portions(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Yield all texts in order, in slices of at most ``ARROW_BATCH_BYTES``. An oversized text gets its own slice."""
    for texts in batches:
        byte_offsets = np.append(
            0,
            np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64),
        )
        start = 0
        while start < len(texts):
            end = max(
                start + 1,
                int(
                    np.searchsorted(
                        byte_offsets, byte_offsets[start] + ARROW_BATCH_BYTES, "right"
                    )
                )
                - 1,
            )
            yield texts[start:end]
            start = end
