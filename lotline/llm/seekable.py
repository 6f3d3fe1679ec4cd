"""Token files in the Zstandard seekable format, with one independent frame per document.

The document frames are followed by two skippable frames, which Zstandard decoders ignore: a catalogue with the
bytes per token and each frame's document ID, and the standard seek table with each frame's sizes and checksum.
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from lotline.llm.arrays import LOW_32_MASK, counts_to_offsets

# Magic numbers and struct layouts from the format spec. The catalogue uses the first unused skippable magic number.
_CATALOGUE_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER, _ENTRY, _FOOTER = "<II", "<III", "<IBI"

_CATALOGUE_ENTRY = np.dtype([("doc_id", "<i8"), ("is_null", "?")])


class CorruptTokenFileError(ValueError):
    """Raised when a token file is truncated or corrupted."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & LOW_32_MASK


def _skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_HEADER, magic, len(content)) + content


class TokenFileWriter:
    """Appends documents to a stream. The file can be read only after :meth:`finish`."""

    def __init__(self, stream: BinaryIO, token_bytes: int, level: int = 3):
        self._stream = stream
        self._token_bytes = token_bytes
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries = bytearray()
        self.doc_ids: list[int | None] = []
        self.n_tokens = 0

    def add(self, doc_id: int | None, tokens: np.ndarray) -> None:
        content = tokens.astype(f"<u{self._token_bytes}").tobytes()
        self._write(self._compressor.compress(content), content)
        self.doc_ids.append(doc_id)
        self.n_tokens += len(tokens)

    def finish(self) -> None:
        entries = np.array(
            [(doc_id or 0, doc_id is None) for doc_id in self.doc_ids], _CATALOGUE_ENTRY
        )
        catalogue = bytes([self._token_bytes]) + entries.tobytes()
        compressed = zstandard.ZstdCompressor(write_checksum=True).compress(catalogue)
        self._write(_skippable_frame(_CATALOGUE_MAGIC, compressed), b"")
        footer = struct.pack(
            _FOOTER, len(self.doc_ids) + 1, _HAS_CHECKSUMS, _FOOTER_MAGIC
        )
        self._stream.write(
            _skippable_frame(_SEEK_TABLE_MAGIC, bytes(self._entries) + footer)
        )

    def _write(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries += struct.pack(
            _ENTRY, len(frame), len(content), _checksum(content)
        )


class TokenFileReader:
    """Loads the seek table and catalogue on open, then reads document frames on demand."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        footer_start = stream.seek(0, 2) - struct.calcsize(_FOOTER)
        n_frames, flags, magic = struct.unpack(
            _FOOTER, self._read(footer_start, struct.calcsize(_FOOTER))
        )
        if (flags, magic) != (_HAS_CHECKSUMS, _FOOTER_MAGIC) or not n_frames:
            raise CorruptTokenFileError("The file does not end in a seek table.")
        table_bytes = n_frames * struct.calcsize(_ENTRY)
        seek_table = np.frombuffer(
            self._read(footer_start - table_bytes, table_bytes), "<u4"
        ).reshape(-1, 3)
        self._offsets = counts_to_offsets(seek_table[:, 0])
        self._sizes = seek_table[:, 1]
        self._checksums = seek_table[:, 2]
        if self._offsets[-1] + struct.calcsize(_HEADER) + table_bytes != footer_start:
            raise CorruptTokenFileError("The seek table does not fit the file's size.")
        catalogue = self._decompress(
            self._frame(n_frames - 1)[struct.calcsize(_HEADER) :]
        )
        entries = np.frombuffer(catalogue, _CATALOGUE_ENTRY, offset=1)
        self._dtype = f"<u{catalogue[0]}"
        self.doc_ids = pa.array(
            entries["doc_id"].copy(), mask=entries["is_null"].copy()
        )
        self.token_bounds = counts_to_offsets(self._sizes[:-1] // catalogue[0])

    def tokens(self, frame_index: int) -> np.ndarray:
        content = self._decompress(self._frame(frame_index))
        if (
            len(content) != self._sizes[frame_index]
            or _checksum(content) != self._checksums[frame_index]
        ):
            raise CorruptTokenFileError(
                f"Frame {frame_index} does not match its checksum."
            )
        return np.frombuffer(content, self._dtype)

    def _read(self, start: int, n_bytes: int) -> bytes:
        if start < 0:
            raise CorruptTokenFileError("The file is cut short.")
        self._stream.seek(start)
        return self._stream.read(n_bytes)

    def _frame(self, frame_index: int) -> bytes:
        start, end = self._offsets[frame_index : frame_index + 2].tolist()
        return self._read(start, end - start)

    def _decompress(self, frame: bytes) -> bytes:
        try:
            return self._decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise CorruptTokenFileError("A frame cannot be decompressed.") from error
