"""Run a streaming query that commits each micro-batch to its output directory exactly once."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lotline.sources.scratch import scratch_scope
from lotline.sources.snapshots import Snapshot

# Takes the current output snapshot, a micro-batch and its ID; returns a snapshot with the batch applied.
BatchStep = Callable[[Snapshot, DataFrame, int], Snapshot]
# Splits a trigger's records into batches, resuming from a bookmark. Every batch except the last has its own bookmark.
BatchSplitter = Callable[[DataFrame, Any], Iterable[tuple[DataFrame, Any]]]


@dataclass(frozen=True)
class Schedule:
    """Trigger and checkpoint settings for a streaming query.

    By default a batch starts every ``interval_seconds`` until the query is stopped. With ``drain``, the query processes
    all available data and stops. ``after_batch`` is called with each batch ID once its output is committed.
    """

    checkpoint: str
    interval_seconds: float = 10
    drain: bool = False
    after_batch: Callable[[int], None] = lambda batch_id: None


class _Progress(NamedTuple):
    """The last completed trigger, the last batch, and the resume position within the next trigger."""

    trigger_id: int = -1
    batch_id: int = -1
    bookmark: Any = None


def start_batches(
    stream: DataFrame,
    output_dir: str,
    process_batch: BatchStep,
    schedule: Schedule,
    split_batches: BatchSplitter = lambda trigger_df, bookmark: [(trigger_df, None)],
) -> StreamingQuery:
    """Start a streaming query that applies ``process_batch`` to each micro-batch.

    The batch ID is committed atomically with the output. If the write fails, the query fails and the batch is retried
    on restart. If the job stops after the commit, Spark replays the batch and it is skipped as already processed.
    The output snapshot is reused across batches, so per-batch cost does not grow with the commit history.
    """
    snapshot = Snapshot.latest(stream.sparkSession, output_dir)

    def process_trigger(trigger_df: DataFrame, trigger_id: int) -> None:
        nonlocal snapshot
        snapshot = snapshot.refreshed(trigger_df.sparkSession)
        # The query ID is tied to the checkpoint, so batch 0 of a new checkpoint is not mistaken for a replay.
        query_id = trigger_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        progress_by_query = snapshot.properties.get("progress", {})
        progress = _Progress(*progress_by_query.get(query_id, ()))
        if trigger_id <= progress.trigger_id:
            schedule.after_batch(progress.batch_id)
            return
        for batch_df, bookmark in split_batches(trigger_df, progress.bookmark):
            next_start = time.monotonic() + schedule.interval_seconds
            was_mid_trigger = bool(progress.bookmark)
            progress = _Progress(
                progress.trigger_id if bookmark else trigger_id,
                max(trigger_id, progress.batch_id + 1),
                bookmark,
            )
            with scratch_scope():
                updated = process_batch(snapshot, batch_df, progress.batch_id)
            if updated != snapshot or was_mid_trigger:
                snapshot = updated.with_properties(
                    progress={**progress_by_query, query_id: progress}
                ).commit()
            schedule.after_batch(progress.batch_id)
            if bookmark and not schedule.drain:
                time.sleep(max(0, next_start - time.monotonic()))

    writer = stream.writeStream.foreachBatch(process_trigger).option(
        "checkpointLocation", schedule.checkpoint
    )
    if schedule.drain:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=f"{schedule.interval_seconds} seconds").start()
