"""Mix sources to target weights with Pfair scheduling, using only built-in DataFrame functions.

Each source is randomly ordered and split into equal-sized blocks. Block j (zero-based) of a source with weight w is
released at slot floor(j / w) and due before slot ceil((j + 1) / w). Each slot is assigned to the released block with
the earliest deadline. After any t slots, each source has therefore received more than w t - 1 and fewer than w t + 1 of
them (Baruah, Cohen, Plaxton and Varvel, "Proportionate Progress"). Weights are whole numbers of slots per period, so
the schedule repeats: only one period is computed, and each document's slot is derived from it arithmetically.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    map_from_arrays,
    posexplode_outer,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from lotline.llm.frames import flatten_record, integer_divide
from lotline.operators.lookup import LookupTable
from lotline.sources.scratch import materialize

_POOL = "pool"
_RANGES_PER_TASK = 4


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for each source's target share of the mix, measured in characters.

    ``weights`` are relative, and unlisted sources get no weight. By default, a source's weight is its size to the
    power ``1 / temperature``, capped at ``max_boost`` times its natural share so that small sources are not exhausted
    early. Weights are rounded down to whole slots out of about ``period``. Sources below one slot share a pooled stream.
    """

    weights: Mapping[str, float] | None = None
    temperature: float = 2.0
    max_boost: float = 1.25
    block_chars: int = 4096
    period: int = 2000
    seed: int = 0

    def __post_init__(self) -> None:
        if self.weights is not None and not (
            self.weights and all(0 <= w < math.inf for w in self.weights.values())
        ):
            raise ValueError(
                "Weights must name a source, and be finite and not negative."
            )
        if min(self.temperature, self.max_boost, self.block_chars, self.period) <= 0:
            raise ValueError(
                "The temperature, the boost, the block size and the period must be positive."
            )


def schedule(docs: DataFrame, mixture: MixtureConfig = MixtureConfig()) -> DataFrame:
    """Compute each row's position in the mix, given a DataFrame with ``doc_id``, ``text`` and ``source``.

    Returns ``doc_id``, ``source``, ``size`` (characters plus one), the effective ``weight``, the ``block`` in which the
    document starts and its ``offset`` in that block, the block's ``release``, ``deadline`` and ``slot``, and ``in_mix``.
    A long document spans consecutive blocks. Documents are never repeated, so the mix ends at the first slot whose
    source is exhausted. ``in_mix`` is false for later rows and for rows with no weight, whose other results are null.

    A null source is treated as ``''``. Rows with null IDs and duplicate rows are scheduled like any other row.
    """
    return (
        _schedule_documents(docs, struct("doc_id", "source"), mixture)
        .select("record.*", "*")
        .drop("record")
    )


def mix(docs: DataFrame, mixture: MixtureConfig = MixtureConfig()) -> DataFrame:
    """Return the rows that :func:`schedule` includes in the mix, in schedule order and with only the input columns."""
    selected = _schedule_documents(docs, struct("*"), mixture).where("in_mix")
    return flatten_record(selected.orderBy("slot", "offset"), {})


def _release_time(block: Column, quota: Column) -> Column:
    return integer_divide(block * col("period"), quota)


def _deadline(block: Column, quota: Column) -> Column:
    return integer_divide((block + 1) * col("period") + quota - 1, quota)


def _slot(block: Column) -> Column:
    slot_in_period = get("slots", (block % col("quota")).cast("int"))
    return integer_divide(block, col("quota")) * col("period") + slot_in_period


def _fraction_of_total(sources: DataFrame, value: Column) -> Column:
    return value / float(sources.agg(F.sum(value)).first()[0] or 1)


def _compute_source_quotas(df: DataFrame, mixture: MixtureConfig) -> LookupTable:
    """Return the ``size``, slots per period (``claim``) and ``stream`` of each source with a positive weight."""
    sources = materialize(df.groupBy("name").agg(F.sum("size").alias("size")))
    if mixture.weights is None:
        scaled_share = _fraction_of_total(
            sources, F.pow("size", 1 / mixture.temperature)
        )
        weight = least(
            scaled_share, mixture.max_boost * _fraction_of_total(sources, col("size"))
        )
    else:
        weight_map = map_from_arrays(
            lit(list(mixture.weights)),
            lit([float(w) for w in mixture.weights.values()]),
        )
        weight = try_element_at(weight_map, "name")
    quotas = sources.where(weight > 0).withColumn(
        "claim", F.round(_fraction_of_total(sources, weight) * mixture.period, 9)
    )
    stream = when(col("claim") >= 1, concat(lit("source "), "name")).otherwise(_POOL)
    return LookupTable.of(quotas.withColumn("stream", stream))


def _earliest_deadline_first(quotas: Column) -> Column:
    """Return the index in ``quotas`` of the stream assigned to each slot of a period. Ties go to the lowest index."""

    def priority_if_released(block: Column, index: Column, slot: Column) -> Column:
        priority = struct(
            _deadline(block, quotas[index]).alias("deadline"), index.alias("place")
        )
        return when(_release_time(block, quotas[index]) <= slot, priority)

    def update_state(state: Column, selected: Column) -> Column:
        block_counts = transform(
            state["sent"], lambda count, index: count + (index == selected).cast("long")
        )
        return struct(
            block_counts.alias("sent"),
            array_append(state["order"], selected).alias("order"),
        )

    def assign_slot(state: Column, slot: Column) -> Column:
        selected = array_min(
            transform(
                state["sent"],
                lambda block, index: priority_if_released(block, index, slot),
            )
        )["place"]
        return aggregate(array(selected), state, update_state)

    zero_counts = transform(quotas, lambda quota: quota * 0).alias("sent")
    initial_state = struct(zero_counts, array().cast("array<int>").alias("order"))
    return aggregate(sequence(lit(0), col("period") - 1), initial_state, assign_slot)[
        "order"
    ]


def _build_slot_schedule(sources: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Return each stream's ``slots`` per ``period`` and the mix's end (``horizon``), in at most ``period + 1`` rows."""
    streams = sources.groupBy("stream").agg(
        F.sum("size").alias("size"), F.sum("claim").alias("claim")
    )
    streams = streams.withColumn("quota", greatest(floor("claim"), lit(1)))
    all_streams = streams.agg(
        sort_array(collect_list(struct("*"))).alias("all"),
        F.sum("quota").alias("period"),
    )
    assignments = transform(
        _earliest_deadline_first(col("all.quota")), lambda index: col("all")[index]
    )
    # A pool that was rounded up to one slot is exhausted early by design, so it must not end the mix.
    exhausted_at = when(
        col("claim") >= 1,
        _slot(integer_divide(col("size") - 1, mixture.block_chars) + 1),
    )
    return materialize(
        all_streams.select(
            "period", posexplode_outer(assignments).alias("slot", "owner")
        )
        .select("period", "slot", "owner.*")
        .groupBy("period", *streams.columns)
        .agg(sort_array(collect_list("slot")).alias("slots"))
        .withColumn("horizon", F.min(exhausted_at).over(Window.partitionBy("period")))
        .select("stream", "quota", "period", "slots", "horizon")
    )


def _with_start_offset(df: DataFrame) -> DataFrame:
    """Add ``start``, the cumulative size of the rows in the same stream with a smaller ``draw``.

    ``draw`` is a uniform hash, so its leading bits range-partition even the largest stream evenly without sampling.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df = df.withColumn(
        "range",
        shiftright("draw", 64 - (_RANGES_PER_TASK * num_partitions).bit_length()),
    )
    key_cols = ["stream", "range"]

    def sum_preceding_sizes(partition_cols: list[str], order_col: str) -> Column:
        window = (
            Window.partitionBy(partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return zeroifnull(F.sum("size").over(window))

    range_sizes = df.groupBy(key_cols).agg(F.sum("size").alias("size"))
    range_offsets = range_sizes.select(
        *key_cols, sum_preceding_sizes(["stream"], "range").alias("carried")
    )
    return df.join(range_offsets, key_cols, "left").withColumn(
        "start", col("carried") + sum_preceding_sizes(key_cols, "draw")
    )


def _schedule_documents(
    docs: DataFrame, record: Column, mixture: MixtureConfig
) -> DataFrame:
    df = docs.select(
        record.alias("record"),
        coalesce(col("source").cast("string"), lit("")).alias("name"),
        (zeroifnull(length("text")).cast("long") + 1).alias("size"),
        xxhash64(lit(mixture.seed), "doc_id", "source", "text").alias("draw"),
    )
    sources = _compute_source_quotas(df, mixture)
    df = LookupTable(sources.rows.select("name", "stream"), sources.size).attach_to(
        df, "name", "left"
    )
    block = integer_divide(col("start"), mixture.block_chars)
    quota = col("quota")
    return (
        _with_start_offset(df)
        .join(broadcast(_build_slot_schedule(sources.rows, mixture)), "stream", "left")
        .select(
            "record",
            "size",
            (quota / col("period")).alias("weight"),
            block.alias("block"),
            (col("start") % mixture.block_chars).alias("offset"),
            _release_time(block, quota).alias("release"),
            _deadline(block, quota).alias("deadline"),
            _slot(block).alias("slot"),
            coalesce(_slot(block) < col("horizon"), lit(False)).alias("in_mix"),
        )
    )
