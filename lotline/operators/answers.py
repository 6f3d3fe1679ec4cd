"""Build contexts, prompts and answers from questions and their search hits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from lotline.functions.prompts import ADVISER_PROMPT, context_block, prompt_text
from lotline.functions.text import digest
from lotline.models.generators import Generator
from lotline.operators.inference import generate
from lotline.operators.lookup import LookupTable
from lotline.sources.scratch import materialize

# Chunk columns that hits must include to build the prompt context.
CONTEXT_COLUMNS = ("source", "location", "price", "area", "chunk_text")


def build_contexts(hits: DataFrame) -> DataFrame:
    """Aggregate hits per question into ``hit_count``, ``sources`` (document paths) and a concatenated ``context``."""
    # Each group has at most k rows.
    sorted_hits = sort_array(
        collect_list(struct("rank", "doc_path", context_block().alias("block")))
    )
    grouped = hits.groupBy("question_id").agg(sorted_hits.alias("hits"))
    return grouped.select(
        "question_id",
        size("hits").alias("hit_count"),
        col("hits.doc_path").alias("sources"),
        array_join("hits.block", "\n").alias("context"),
    )


def prompts(
    questions: DataFrame, hits: DataFrame, template: str = ADVISER_PROMPT
) -> DataFrame:
    """Return ``hit_count``, ``sources`` and ``prompt`` for every question. The prompt is null if there are no hits."""
    question_texts = questions.select("question_id", "question")
    return question_texts.join(build_contexts(hits), "question_id", "left").select(
        "question_id",
        zeroifnull("hit_count").alias("hit_count"),
        coalesce("sources", array()).alias("sources"),
        prompt_text(template, col("question"), col("context")).alias("prompt"),
    )


def answers(prompts_df: DataFrame, generator: Generator, fallback: str) -> DataFrame:
    """Generate an ``answer`` per row of :func:`prompts`. Questions with no hits get ``fallback`` without a model call.

    Materialize the result before reusing it, otherwise Spark will call the model again.
    """
    if generator.shares_replies:
        keyed_prompts = materialize(
            prompts_df.withColumn("prompt_key", digest("prompt"))
        )
        distinct_prompts = (
            keyed_prompts.select("prompt_key", "prompt").dropna().distinct()
        )
        replies = LookupTable.of(
            _with_reply(distinct_prompts, generator).drop("prompt")
        )
        with_replies = replies.attach_to(keyed_prompts, "prompt_key", "left")
    else:
        with_replies = _with_reply(prompts_df, generator)
    answer = when(col("hit_count") == 0, fallback).otherwise(col("reply"))
    return with_replies.select(
        "question_id", "hit_count", "sources", answer.alias("answer")
    )


def _with_reply(prompts_df: DataFrame, generator: Generator) -> DataFrame:
    partitioned = (
        prompts_df.repartition(generator.tasks) if generator.tasks else prompts_df
    )
    return partitioned.withColumn("reply", generate(col("prompt"), generator))
