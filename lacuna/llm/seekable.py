"""Reader and writer for the Zstandard seekable format: independent frames followed by a seek table of their sizes.

The seek table is a skippable frame, so any Zstandard decoder can still read the file sequentially.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import zstandard

from lacuna.llm.arrays import sizes_to_offsets

# Magic numbers for the seek table frame, its footer, and the skippable frame used here for attachments.
_SEEK_TABLE_FRAME = 0x184D2A5E
_SEEKABLE = 0x8F92EAB1
_ATTACHMENT_FRAME = 0x184D2A50
_SKIPPABLE_HEADER_FORMAT = "<II"
_ENTRY_DTYPE = np.dtype([("stored", "<u4"), ("plain", "<u4")])
_FOOTER_FORMAT = "<IBI"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)


class SeekableWriter:
    """Buffers records into frames of about ``frame_bytes`` uncompressed bytes. Records never span frames."""

    def __init__(self, stream: pa.NativeFile, frame_bytes: int, compression_level: int):
        self._stream = stream
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(
            compression_level, write_checksum=True
        )
        self._pending = bytearray()
        self._entries: list[tuple[int, int]] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within that frame."""
        position = len(self._entries), len(self._pending)
        self._pending += record
        if len(self._pending) >= self._frame_bytes:
            self._end_frame()
        return position

    def finish(self, attachment: bytes) -> None:
        """Flush buffered records, then write ``attachment`` as a skippable frame, followed by the seek table."""
        if self._pending:
            self._end_frame()
        self._entries.append(
            (
                self._write_skippable(
                    _ATTACHMENT_FRAME, self._compressor.compress(attachment)
                ),
                0,
            )
        )
        seek_table = np.array(self._entries, _ENTRY_DTYPE).tobytes() + struct.pack(
            _FOOTER_FORMAT, len(self._entries), 0, _SEEKABLE
        )
        self._write_skippable(_SEEK_TABLE_FRAME, seek_table)

    def _end_frame(self) -> None:
        self._entries.append(
            (
                self._stream.write(self._compressor.compress(self._pending)),
                len(self._pending),
            )
        )
        self._pending.clear()

    def _write_skippable(self, magic: int, payload: bytes) -> int:
        return self._stream.write(
            struct.pack(_SKIPPABLE_HEADER_FORMAT, magic, len(payload)) + payload
        )


class SeekableReader:
    """Reads individual frames from a file written by :class:`SeekableWriter`."""

    def __init__(self, stream: pa.NativeFile):
        footer_offset = stream.size() - _FOOTER_BYTES
        entry_count, _, magic = struct.unpack(
            _FOOTER_FORMAT, stream.read_at(_FOOTER_BYTES, footer_offset)
        )
        if magic != _SEEKABLE:
            raise ValueError("not a seekable Zstandard file, or one that was cut short")
        table_bytes = entry_count * _ENTRY_DTYPE.itemsize
        entries = np.frombuffer(
            stream.read_at(table_bytes, footer_offset - table_bytes), _ENTRY_DTYPE
        )
        self._stream = stream
        self._starts = sizes_to_offsets(entries["stored"]).tolist()
        self._decompressor = zstandard.ZstdDecompressor()
        self.frame_count = entry_count - 1

    def frame(self, index: int) -> bytes:
        return self._decompressor.decompress(self._stored(index))

    def attachment(self) -> bytes:
        return self._decompressor.decompress(
            self._stored(self.frame_count)[struct.calcsize(_SKIPPABLE_HEADER_FORMAT) :]
        )

    def _stored(self, index: int) -> bytes:
        return self._stream.read_at(
            self._starts[index + 1] - self._starts[index], self._starts[index]
        )
