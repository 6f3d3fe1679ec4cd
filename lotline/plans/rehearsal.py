"""Replay a recorded table through a streaming job in arrival order, restarting the job between batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from lotline.sources.scratch import scratch_folder
from lotline.sources.tables import SMALL_ROW_GROUPS, stream_parquet
from lotline.sources.topics import offset_in_partition
from lotline.streaming.batches import Schedule


class PlannedStop(Exception):
    """Injected failure used to test a job's recovery."""


def stop_now(progress: object) -> None:
    """Stop the calling job by raising ``PlannedStop``. Intended for use as a callback."""
    raise PlannedStop(f"Planned stop at {progress}")


def stop_after(last_batch_id: int) -> Callable[[int], None]:
    """Return a callback that stops the job once save or batch number ``last_batch_id`` is written."""

    def stop(batch_id: int) -> None:
        if batch_id >= last_batch_id:
            stop_now(batch_id)

    return stop


def await_planned_stop(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    except StreamingQueryException as error:
        if PlannedStop.__name__ not in str(error):
            raise


def _split_at_bounds(
    df: DataFrame, split_col: Column, bounds: Sequence[Column]
) -> list[DataFrame]:
    """Split ``df`` at the given bounds so that each row falls in exactly one range."""
    bound_checks = [lit(True), *(split_col > bound for bound in bounds), lit(False)]
    return [
        df.where(above_lower & ~above_upper)
        for above_lower, above_upper in zip(bound_checks, bound_checks[1:])
    ]


def _interpolate_bound(lower: int, upper: int, step: int, num_batches: int) -> int:
    return lower + (upper - lower) * step // num_batches


def deliveries(
    df: DataFrame, split_col: Column, num_batches: int = 2
) -> list[DataFrame]:
    """Split ``df`` into batches by consecutive ranges of ``split_col``, which must be a non-null integer column."""
    lower, upper = df.agg(
        zeroifnull(F.min(split_col)), zeroifnull(F.max(split_col))
    ).first()
    return _split_at_bounds(
        df,
        split_col,
        [
            lit(_interpolate_bound(lower, upper, step, num_batches))
            for step in range(1, num_batches)
        ],
    )


def split_topic_by_offset(messages: DataFrame, num_batches: int = 2) -> list[DataFrame]:
    """Split a topic into batches by consecutive offset ranges within each partition."""
    offset_ranges = (
        messages.groupBy("msg_partition")
        .agg(F.min("msg_offset"), F.max("msg_offset"))
        .collect()
    )
    bounds = [
        offset_in_partition(
            {
                partition: _interpolate_bound(lower, upper, step, num_batches)
                for partition, lower, upper in offset_ranges
            }
        )
        for step in range(1, num_batches)
    ]
    return _split_at_bounds(messages, col("msg_offset"), bounds)


def replay_batches(
    parts: Sequence[DataFrame], start: Callable[[DataFrame, Schedule], StreamingQuery]
) -> None:
    """Write each batch to the source, then run the job from its checkpoint until all available data is processed."""
    spark = parts[0].sparkSession
    work_dir = scratch_folder(spark, "rehearsal")
    for batch_id, batch_df in enumerate(parts):
        batch_df.write.options(**SMALL_ROW_GROUPS).parquet(
            f"{work_dir}/inbox/{batch_id}"
        )
        stream = stream_parquet(spark, f"{work_dir}/inbox", dict(batch_df.dtypes))
        start(stream, Schedule(f"{work_dir}/checkpoint", drain=True)).awaitTermination()
