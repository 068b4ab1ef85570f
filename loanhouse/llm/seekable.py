"""Read and write the seekable Zstandard format: independent frames followed by a seek table.

The seek table is stored in a skippable frame, so any Zstandard tool can decompress the whole file.
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard

from loanhouse.llm.arrays import lengths_to_offsets

# Magic numbers defined by the format for the seek table's frame and footer.
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_UINT32_PAIR = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_CHECKSUM_FLAG = 0x80


class FrameWriter:
    """Groups records into frames of about ``frame_bytes``. Records are never split across frames."""

    def __init__(self, out: BinaryIO, frame_bytes: int, level: int = 3):
        self.size = 0
        self._out, self._frame_bytes = out, frame_bytes
        self._compress = zstandard.ZstdCompressor(
            level=level, write_checksum=True
        ).compress
        self._frame = bytearray()
        self._table = bytearray()

    def add(self, record: bytes) -> tuple[int, int]:
        """Append ``record`` and return its frame index and its offset in the uncompressed frame."""
        position = len(self._table) // _UINT32_PAIR.size, len(self._frame)
        self._frame += record
        if len(self._frame) >= self._frame_bytes:
            self._flush()
        return position

    def finish(self) -> None:
        self._flush()
        seek_table = self._table + _FOOTER.pack(
            len(self._table) // _UINT32_PAIR.size, 0, _SEEKABLE
        )
        self._out.write(_UINT32_PAIR.pack(_SKIPPABLE, len(seek_table)) + seek_table)

    def _flush(self) -> None:
        if self._frame:
            compressed_size = self._out.write(self._compress(self._frame))
            self.size += compressed_size
            self._table += _UINT32_PAIR.pack(compressed_size, len(self._frame))
            self._frame.clear()


class FrameReader:
    """Exposes the frames of an open file as a sequence. Indexing reads only the requested frame."""

    def __init__(self, file: pa.NativeFile):
        table_end = file.size() - _FOOTER.size
        n_frames, flags, magic = _FOOTER.unpack(file.read_at(_FOOTER.size, table_end))
        if magic != _SEEKABLE:
            raise ValueError("The file does not end in a seek table")
        n_fields = 3 if flags & _CHECKSUM_FLAG else 2
        size = 4 * n_fields * n_frames
        self._offsets = lengths_to_offsets(
            np.frombuffer(file.read_at(size, table_end - size), "<u4")[::n_fields]
        ).tolist()
        self._file = file

    def __len__(self) -> int:
        return len(self._offsets) - 1

    def __getitem__(self, index: int) -> bytes:
        start = self._offsets[index]
        end = self._offsets[index + 1]
        return zstandard.decompress(self._file.read_at(end - start, start))
