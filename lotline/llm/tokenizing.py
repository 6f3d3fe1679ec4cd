"""Encode batches of texts as token IDs using the ``tokenizers`` library."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from lotline.llm.arrays import (
    counts_to_offsets,
    to_list_array,
    portions,
    ranges,
    unpack_binary,
)
from lotline.llm.words import WHITESPACE, WordBatch, lookup_indices, release_memory
from lotline.models.loading import once_per_worker

_REMEMBERED_BYTES = 96 << 20
_BYTES_PER_CALL = 16 << 10
_UNLOAD_TASKS_PER_CORE = 4


@dataclass(frozen=True)
class TokenizerSpec:
    """A tokenizer definition, serialized with each task, and its end-of-document token ID.

    Set ``drops_spaces`` for a tokenizer that splits on whitespace and discards it. Texts are then tokenized word by
    word with a per-worker cache, which produces the same IDs many times faster.
    """

    definition: str = field(repr=False)
    end_id: int
    drops_spaces: bool = False
    identity: uuid.UUID = field(default_factory=uuid.uuid4, compare=False, repr=False)

    @classmethod
    def from_file(
        cls, path: str | Path, end_id: int, drops_spaces: bool = False
    ) -> TokenizerSpec:
        return cls(Path(path).read_text(encoding="utf-8"), end_id, drops_spaces)

    def encoder(self) -> TextEncoder:
        return once_per_worker("tokenizer", self.identity, lambda: TextEncoder(self))


def unload_encoders(spark: SparkSession) -> None:
    """Evict each worker's tokenizer and word cache. Best effort: a worker that runs no unload task keeps them."""

    def unload(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once_per_worker("tokenizer", None, lambda: None)
        release_memory()
        yield from batches

    n_tasks = _UNLOAD_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    spark.range(0, n_tasks, numPartitions=n_tasks).mapInArrow(unload, "id long").count()


class TextEncoder:
    """A loaded tokenizer with a word-to-tokens cache. Truncation and padding are disabled."""

    def __init__(self, tokenizer_spec: TokenizerSpec):
        # Each task has one core, so extra tokenizer threads would only add per-thread cache and heap overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._vocabulary = tokenizer_spec
        self._tokenizer = Tokenizer.from_str(tokenizer_spec.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.token_bytes = (
            2
            if max(tokenizer_spec.end_id, *self._tokenizer.get_vocab().values())
            < 1 << 16
            else 4
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and per-text offsets, with the end-of-document ID appended to each text."""
        if self._vocabulary.drops_spaces:
            words = WordBatch.of(texts, WHITESPACE, lower=False)
            unique_words, codes = words.coded()
            word_tokens = self._of_words(unique_words)
            word_offsets = word_tokens.offsets.to_numpy()
            counts = np.diff(word_offsets)[codes]
            tokens = word_tokens.values.to_numpy()[ranges(word_offsets[codes], counts)]
            offsets = counts_to_offsets(counts)[words.bounds]
        else:
            text_tokens = self._tokenize(texts)
            tokens = text_tokens.values.to_numpy()
            offsets = text_tokens.offsets.to_numpy()
        return np.insert(
            tokens, offsets[1:], self._vocabulary.end_id
        ), offsets + np.arange(len(offsets))

    def _forget(self) -> None:
        self._words, self._tokens = pa.array([], pa.large_string()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _of_words(self, unique_words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._tokens.nbytes > _REMEMBERED_BYTES:
            self._forget()
        # Look up the cached words in the batch so that the hash table is built on the smaller side.
        batch_indices = lookup_indices(self._words, unique_words)
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        tokens = pa.concat_arrays(
            [self._tokens, self._tokenize(unique_words.take(cache_misses))]
        )
        self._words, self._tokens = (
            pa.concat_arrays([self._words, unique_words.take(cache_misses)]),
            tokens,
        )
        return tokens.take(cache_indices)

    def _tokenize(self, texts: pa.Array) -> pa.ListArray:
        tokens, counts = [np.empty(0, np.uint32)], []
        for chunk in portions(
            np.diff(unpack_binary(texts, np.uint8)[1]), _BYTES_PER_CALL
        ):
            encodings = self._tokenizer.encode_batch_fast(
                texts[chunk].to_pylist(), add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            tokens.append(np.fromiter(chain.from_iterable(ids), np.uint32))
            counts += map(len, ids)
        return to_list_array(np.concatenate(tokens), counts_to_offsets(counts))
