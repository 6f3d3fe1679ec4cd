"""Run batch inference with user-supplied models. Each worker loads a model once and reuses it across Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from lotline.functions.portions import text_portions
from lotline.models.encoders import Encoder
from lotline.models.generators import Generator
from lotline.models.loading import once_per_worker


def _iter_text_batches(texts: pa.Array, batch_size: int) -> Iterator[list[str]]:
    return (
        texts.slice(start, batch_size).to_pylist()
        for start in range(0, len(texts), batch_size)
    )


def _vectors(batches: Iterable[pa.Array], encoder: Encoder) -> Iterator[pa.ListArray]:
    get_model = partial(once_per_worker, "encoder", encoder.identity, encoder.load)
    dimension = encoder.space.size
    for texts in text_portions(batches):
        outputs = [
            np.asarray(get_model()(batch), np.float32)
            for batch in _iter_text_batches(texts, encoder.batch_size)
        ]
        vectors = np.concatenate(outputs)
        if vectors.shape != (len(texts), dimension):
            raise ValueError(
                f"{encoder.space} gave vectors of shape {vectors.shape} for {len(texts)} texts"
            )
        yield pa.ListArray.from_arrays(
            np.arange(len(texts) + 1, dtype=np.int32) * dimension, vectors.ravel()
        )


def embed(text: Column, encoder: Encoder) -> Column:
    """Compute the embedding of a text column. Nulls are treated as empty strings."""

    @arrow_udf("array<float>")
    def embed_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _vectors(batches, encoder)

    return embed_texts(coalesce(text, lit("")))


def with_embedding(df: DataFrame, text_col: str, encoder: Encoder) -> DataFrame:
    """Add or replace the ``embedding`` column by encoding ``text_col``."""
    partitioned = (
        df.drop("embedding").repartition(encoder.tasks) if encoder.tasks else df
    )
    return partitioned.withColumn("embedding", embed(col(text_col), encoder))


def embed_batches(
    batches: Iterable[pa.RecordBatch], text_col: str, encoder: Encoder
) -> Iterator[pa.RecordBatch]:
    """Add ``embedding`` within a task, yielding a batch after each model call. ``text_col`` must not contain nulls."""
    for batch in batches:
        texts, batch_size = batch[text_col], encoder.batch_size
        for vectors in _vectors(
            (
                texts.slice(start, batch_size)
                for start in range(0, len(texts), batch_size)
            ),
            encoder,
        ):
            yield pa.record_batch(
                [*batch[: len(vectors)].columns, vectors],
                names=[*batch.schema.names, "embedding"],
            )
            batch = batch[len(vectors) :]


def generate(prompt: Column, generator: Generator) -> Column:
    """Generate a reply for each prompt. Null prompts return null and are not sent to the model."""

    @arrow_udf("string")
    def generate_replies(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get_model = partial(
            once_per_worker, "generator", generator.identity, generator.load
        )
        for prompts in batches:
            non_null_prompts = prompts.drop_null()
            replies = [
                reply
                for batch in _iter_text_batches(non_null_prompts, generator.batch_size)
                for reply in get_model()(batch)
            ]
            if len(replies) != len(non_null_prompts):
                raise ValueError(
                    f"The generator gave {len(replies)} replies to {len(non_null_prompts)} prompts"
                )
            reply_iter = iter(replies)
            yield pa.array(
                [next(reply_iter) if item.is_valid else None for item in prompts],
                pa.string(),
            )

    # Generation is nondeterministic and expensive, so the optimizer must not reorder or duplicate the call.
    return generate_replies.asNondeterministic()(prompt)
