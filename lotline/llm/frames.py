"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    desc,
    explode_outer,
    expr,
    getbit,
    inline,
    isnotnull,
    lead,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from lotline.sources.scratch import scratch_folder, scratch_scope

NUM_SALTS = 64
# Each text batch has several copies in memory, off-heap and in Python, so stay below Spark's 64 MB default.
SMALL_ARROW_BATCHES = "spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20)
_SHUFFLE_FILE_CLEANUP = (
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
    "true",
)


def texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce("text", lit("")).alias("text"),
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop null IDs and deduplicate by ``doc_id``, keeping the row with the lexicographically greatest text.

    Checks for duplicate IDs first, to avoid shuffling the text when there are none.
    """
    non_null_df = docs.where(isnotnull("doc_id"))
    if (
        non_null_df.groupBy("doc_id")
        .agg(count("*").alias("rows"))
        .where(col("rows") > 1)
        .isEmpty()
    ):
        return non_null_df
    max_record = max_by(struct("*"), coalesce("text", lit("")))
    return (
        non_null_df.groupBy("doc_id").agg(max_record.alias("record")).select("record.*")
    )


def flatten_record(df: DataFrame, result_cols: Mapping[str, Column]) -> DataFrame:
    """Expand the ``record`` struct into columns and append ``result_cols``, which replace fields of the same name.

    Operators nest pass-through columns in this struct to avoid name collisions with intermediate columns.
    """
    passthrough_cols = [
        name
        for name in df.schema["record"].dataType.names
        if name.lower() not in result_cols
    ]
    columns = {
        **{name: col("record").getField(name) for name in passthrough_cols},
        **result_cols,
    }
    return df.select(*(value.alias(name) for name, value in columns.items()))


@contextmanager
def frugal_steps(spark: SparkSession) -> Iterator[None]:
    """Reduce memory and disk usage for steps that each materialize their output, so it survives executor loss.

    Text is sent to Python in small Arrow batches. Shuffle files are cleaned up after each step. On exit, intermediate
    tables are deleted and the original session config is restored.
    """
    overrides = dict([SMALL_ARROW_BATCHES, _SHUFFLE_FILE_CLEANUP])
    original_conf = {name: spark.conf.get(name) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        with scratch_scope():
            yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def staged(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a multi-step operator to run eagerly and keep only its final result in the shared scratch folder."""

    @functools.wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        output_path = f"{scratch_folder(spark, 'result')}/rows"
        with frugal_steps(spark):
            result_df = operator(df, *args, **kwargs)
            result_df.write.parquet(output_path)
        return spark.read.schema(result_df.schema).parquet(output_path)

    return wrapper


def with_salt(df: DataFrame) -> DataFrame:
    """Add ``salt``, derived from a hash of ``doc_id``, and ``salts``, a bitmask with only that salt's bit set."""
    salt = pmod(xxhash64("doc_id"), lit(NUM_SALTS)).cast("int")
    return df.withColumn("salt", salt).withColumn("salts", expr("shiftleft(1L, salt)"))


def merge_salt_masks() -> Column:
    return bit_or("salts").alias("salts")


def join_groups(
    salted_df: DataFrame,
    agg_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join salted rows to their group aggregates, which must include :func:`merge_salt_masks`.

    Aggregates are replicated only for the salts present in each group. This spreads skewed keys across tasks, while a
    small group never gets more copies than it has rows.
    """
    present_salts = F.filter(
        sequence(lit(0), lit(NUM_SALTS - 1)), lambda salt: getbit("salts", salt) == 1
    )
    replicated_df = agg_df.withColumn("salt", explode_outer(present_salts)).drop(
        "salts"
    )
    return (
        salted_df.drop("salts")
        .join(replicated_df, [*join_keys, "salt"], how)
        .drop("salt")
    )


def merge_intervals(
    intervals_df: DataFrame, group_cols: Sequence[str], min_depth: int = 1
) -> DataFrame:
    """Return each group's maximal ``[start, end)`` ranges covered throughout by at least ``min_depth`` intervals.

    Uses a single sweep-line pass over the endpoints to avoid a pairwise self-join.
    """
    deltas = {"start": 1, "end": -1}
    events = array(
        *(
            struct(col(name).cast("long").alias("at"), lit(deltas[name]).alias("step"))
            for name in deltas
        )
    )
    window = Window.partitionBy(*group_cols).orderBy("at", desc("step"))
    is_start = col("step") == 1
    return (
        intervals_df.select(*group_cols, inline(events))
        .withColumn(
            "level",
            F.sum("step").over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
        )
        .where(col("level") == when(is_start, min_depth).otherwise(min_depth - 1))
        .withColumn("end", lead("at").over(window))
        .where(is_start & (col("end") > col("at")))
        .select(*group_cols, col("at").alias("start"), "end")
    )


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division that stays exact beyond a double's 53 bits of precision."""
    return call_function("div", dividend, lit(divisor))
