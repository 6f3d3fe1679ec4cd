"""Vectorized tokenization and hashing of Arrow text batches, without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lotline.llm.arrays import counts_to_offsets, portions, ranges, mix64, unpack_binary

# Word separator sets: ASCII whitespace, and all ASCII characters except letters and digits.
WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

MAX_BATCH_BYTES = 1 << 20
_LONG_WORD_BYTES = 32
_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LENGTH_HASHES = mix64(np.arange(_LONG_WORD_BYTES + 1, dtype=np.uint64))


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = MAX_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``max_bytes`` of ``text`` to bound task memory."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield from (batch[rows] for rows in portions(sizes, max_bytes))
    release_memory()


def release_memory() -> None:
    """Return freed Arrow and NumPy memory to the OS, so a reused worker does not hold it through later stages."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


@dataclass(frozen=True)
class WordBatch:
    """The words of a batch of texts, stored in one contiguous buffer.

    ``offsets`` delimit the words in ``letters``, and ``bounds`` delimit the words of each text. ``starts`` are the
    words' byte offsets in the concatenated input texts.
    """

    letters: bytes
    offsets: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes, lower: bool = True) -> WordBatch:
        """Tokenize ``texts`` on ``separators``. ``lower`` only lowercases A to Z. A null text has no words."""
        data, text_bounds = unpack_binary(texts.fill_null(""), np.uint8)
        data = data.tobytes()
        in_word = np.frombuffer(
            data.translate(bytes(code not in separators for code in range(256))),
            np.bool_,
        )
        continues_word = np.zeros(len(in_word) + 1, bool)
        np.logical_and(in_word[:-1], in_word[1:], out=continues_word[1:-1])
        continues_word[text_bounds] = False
        starts = np.flatnonzero(in_word ^ continues_word[:-1])
        ends = np.flatnonzero(in_word ^ continues_word[1:])
        word_bytes = data.translate(
            bytes(range(256)).lower() if lower else None, separators
        )
        return cls(
            word_bytes,
            counts_to_offsets(ends - starts + 1),
            np.searchsorted(starts, text_bounds),
            starts,
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def strings(self) -> pa.LargeStringArray:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.letters)]
        return pa.Array.from_buffers(pa.large_string(), len(self.offsets) - 1, buffers)

    def coded(self) -> tuple[pa.LargeStringArray, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index into them."""
        encoded = self.strings().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, processing eight bytes at a time."""
        starts = self.offsets[:-1]
        lengths = np.diff(self.offsets)
        uint64_view = np.ndarray(
            len(self.letters) + 1, "<u8", self.letters + bytes(8), strides=(1,)
        )
        hashes = uint64_view[starts]
        hashes &= _PREFIX_MASKS.take(lengths, mode="clip")
        hashes ^= _LENGTH_HASHES.take(lengths, mode="clip")
        hashes = mix64(hashes)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            next_block = (
                uint64_view[starts[pending] + offset]
                & _PREFIX_MASKS[remaining_bytes.clip(0, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ next_block)
            pending = pending[remaining_bytes > 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.letters[self.offsets[index] : self.offsets[index + 1]]
            )
        return hashes

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of each text's ``width``-word shingles, in order, and the per-text offsets.

        A text shorter than ``width`` yields a single shingle of all its words. A text without words yields none.
        """
        padded = np.insert(self.hashes(), np.repeat(self.bounds[1:], width - 1), 0)
        counts = np.maximum(self.counts - width + 1, np.minimum(self.counts, 1))
        starts = self.bounds[:-1] + (width - 1) * np.arange(len(counts))
        return run_hashes(padded, width)[ranges(starts, counts)], counts_to_offsets(
            counts
        )


def run_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` hashes. Each step merges two windows into one up to twice as wide."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix64(
            hashes[:-step] * np.uint64(2 * current_width + 1) + hashes[step:]
        )
        current_width += step
    return hashes


def lookup_indices(values: pa.Array, vocab: pa.Array) -> np.ndarray:
    """Return the index of each value in ``vocab``, or -1 if it is missing."""
    return (
        pc.index_in(values, value_set=vocab.cast(values.type))
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
