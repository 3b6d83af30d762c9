"""Read and write independently compressed records in the Zstandard seekable format.

Each record is one frame. The records are followed by two skippable frames: the file's metadata,
then the seek table. The table stores every frame's compressed size, its decompressed size, and
the low 32 bits of its content's XXH64 hash. Any Zstandard tool can decompress the file to the
concatenated records.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from lodgelens.llm import arrays

# Magic numbers and checksum flag of the seekable format, and the metadata frame's magic number.
_SEEK_TABLE_FRAME = 0x184D2A5E
_SEEKABLE = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_METADATA_FRAME_MAGIC = 0x184D2A50
_HEADER, _ENTRY, _FOOTER = "<II", "<III", "<IBI"
_HEADER_BYTES, _ENTRY_BYTES, _FOOTER_BYTES = map(
    struct.calcsize, (_HEADER, _ENTRY, _FOOTER)
)
_READ_BYTES = 2**22


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class SeekableWriter:
    """Appends records to a stream. The file is readable once ``finish`` has been called."""

    def __init__(self, stream: BinaryIO, level: int = 3) -> None:
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level)
        self._entries = bytearray()

    def append(self, record: bytes) -> None:
        self._write_frame(self._compressor.compress(record), record)

    def finish(self, metadata: bytes) -> None:
        self._write_frame(
            struct.pack(_HEADER, _METADATA_FRAME_MAGIC, len(metadata)) + metadata, b""
        )
        n_frames = len(self._entries) // _ENTRY_BYTES
        table = bytes(self._entries) + struct.pack(
            _FOOTER, n_frames, _HAS_CHECKSUMS, _SEEKABLE
        )
        self._stream.write(struct.pack(_HEADER, _SEEK_TABLE_FRAME, len(table)) + table)

    def _write_frame(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries += struct.pack(
            _ENTRY, len(frame), len(content), _checksum(content)
        )


class SeekableReader:
    """Provides random access to records. Reading a corrupt record raises ``ValueError``."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        size = stream.seek(0, 2)
        footer = self._read(size - _FOOTER_BYTES, size)
        n_frames, flags, magic = struct.unpack(_FOOTER, footer)
        if (flags, magic) != (_HAS_CHECKSUMS, _SEEKABLE):
            raise ValueError("the file does not end in a seek table with checksums")
        table = self._read(
            size - _FOOTER_BYTES - n_frames * _ENTRY_BYTES, size - _FOOTER_BYTES
        )
        compressed_sizes, decompressed_sizes, self._checksums = (
            np.frombuffer(table, "<u4").reshape(-1, 3).T
        )
        self.record_sizes = decompressed_sizes[:-1].astype(np.int64)
        self._offsets = arrays.sizes_to_offsets(compressed_sizes)
        self.metadata = self._read(self._offsets[-2] + _HEADER_BYTES, self._offsets[-1])

    def records(self, positions: np.ndarray) -> Iterator[bytes]:
        """Yield the records at ascending ``positions``, coalescing reads of adjacent frames."""
        decompressor = zstandard.ZstdDecompressor()
        run_ids = positions - np.arange(len(positions))
        block_ids = self._offsets[positions] // _READ_BYTES
        for run in np.split(
            positions, np.flatnonzero(arrays.run_start_mask(run_ids, block_ids))
        )[1:]:
            offsets = self._offsets[run[0] : run[-1] + 2].tolist()
            frames = memoryview(self._read(offsets[0], offsets[-1]))
            for position, start, end in zip(run.tolist(), offsets, offsets[1:]):
                try:
                    record = decompressor.decompress(
                        frames[start - offsets[0] : end - offsets[0]]
                    )
                except zstandard.ZstdError as error:
                    raise ValueError(f"frame {position} is damaged: {error}") from error
                if _checksum(record) != self._checksums[position]:
                    raise ValueError(
                        f"frame {position} is damaged: its checksum differs"
                    )
                yield record

    def _read(self, start: int, end: int) -> bytes:
        if start < 0:
            raise ValueError("the file is cut short")
        self._stream.seek(int(start))
        return self._stream.read(int(end - start))
