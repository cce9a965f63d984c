"""Read and write the Zstandard Seekable Format: independent frames followed by a seek table.

The seek table and an optional caller-supplied index are stored as skippable frames, so any
Zstandard tool can still decompress the whole file.
"""

import struct
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

# Magic numbers and layouts from the format spec. The index takes an unused skippable-frame magic.
_SEEK_TABLE_MAGIC = 0x184D2A5E
_INDEX_MAGIC = 0x184D2A50
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_HEADER, _HEADER_SIZE = "<II", 8
_ENTRY, _ENTRY_SIZE = "<III", 12
_FOOTER, _FOOTER_SIZE = "<IBI", 9


class CorruptFileError(ValueError):
    """Raised when a file is truncated or fails checksum validation."""


def create_frame_compressor(level: int = 3) -> zstandard.ZstdCompressor:
    """Create a compressor for independent frames that record their content size and checksum."""
    return zstandard.ZstdCompressor(level, write_checksum=True, write_content_size=True)


class SeekableWriter:
    """Appends frames to a stream, keeping only the seek table in memory."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._table = bytearray()
        self.size = 0

    def add(self, frame: bytes) -> None:
        """Write a `create_frame_compressor` frame; the seek table reuses its trailing checksum."""
        checksum = int.from_bytes(frame[-4:], "little")
        self._write(frame, zstandard.frame_content_size(frame), checksum)

    def finish(self, index: bytes) -> None:
        """Finalize the file by writing the caller's index and the seek table."""
        self._write(
            _skippable_frame(_INDEX_MAGIC, create_frame_compressor().compress(index)),
            0,
            _checksum(b""),
        )
        num_frames = len(self._table) // _ENTRY_SIZE
        footer = struct.pack(_FOOTER, num_frames, _CHECKSUM_FLAG, _FOOTER_MAGIC)
        self._stream.write(_skippable_frame(_SEEK_TABLE_MAGIC, self._table + footer))

    def _write(self, frame: bytes, content_size: int, checksum: int) -> None:
        self._stream.write(frame)
        self._table += struct.pack(_ENTRY, len(frame), content_size, checksum)
        self.size += len(frame)


class SeekableReader:
    """Provides random access to a file's frames, reading only those requested."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        stream.seek(0, 2)
        table_end = stream.tell() - _FOOTER_SIZE
        num_frames, flags, magic = struct.unpack(
            _FOOTER, self._read(table_end, _FOOTER_SIZE)
        )
        if (flags, magic) != (_CHECKSUM_FLAG, _FOOTER_MAGIC):
            raise CorruptFileError(
                "the file does not end in a seek table with checksums"
            )
        table = self._read(
            table_end - num_frames * _ENTRY_SIZE, num_frames * _ENTRY_SIZE
        )
        self._entries = np.frombuffer(table, "<u4").reshape(num_frames, 3)
        self._starts = [0, *np.cumsum(self._entries[:, 0], dtype=np.int64).tolist()]

    def index(self) -> bytes:
        """Return the index that was passed to `SeekableWriter.finish`."""
        (index_frame,) = self._stored([len(self._entries) - 1])
        return self._decompress(index_frame[_HEADER_SIZE:])

    def contents(self, frame_ids: Sequence[int]) -> list[bytes]:
        """Decompress the given frames and validate them against the seek table."""
        contents = list(map(self._decompress, self._stored(frame_ids)))
        for frame_id, content, entry in zip(
            frame_ids, contents, self._entries[frame_ids, 1:].tolist()
        ):
            if [len(content), _checksum(content)] != entry:
                raise CorruptFileError(f"frame {frame_id} does not match its checksum")
        return contents

    def _stored(self, frame_ids: Sequence[int]) -> Iterator[bytes]:
        """Yield raw frames, coalescing adjacent reads because object stores charge per request."""
        for contiguous_ids in filter(
            len, np.split(frame_ids, np.flatnonzero(np.diff(frame_ids) != 1) + 1)
        ):
            offsets = self._starts[contiguous_ids[0] : contiguous_ids[-1] + 2]
            buffer = self._read(offsets[0], offsets[-1] - offsets[0])
            for start, end in pairwise(offsets):
                yield buffer[start - offsets[0] : end - offsets[0]]

    def _read(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise CorruptFileError("the file is cut short")
        self._stream.seek(offset)
        return self._stream.read(size)

    def _decompress(self, frame: bytes) -> bytes:
        try:
            return self._decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise CorruptFileError(f"a frame is damaged: {error}") from error


def _skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_HEADER, magic, len(content)) + content


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
