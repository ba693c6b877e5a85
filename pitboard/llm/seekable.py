"""Read and write documents in the Zstandard seekable format.

Each document is compressed as an independent frame. These are followed by a skippable frame holding the
document IDs, and then by the seek table with each frame's sizes and checksum. Any Zstandard tool can
decompress the file into the concatenated document contents.
"""

import struct
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import zstandard
from xxhash import xxh64_intdigest

from pitboard.llm.arrays import lengths_to_offsets

# Magic numbers and binary layouts of the format.
_IDS_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_SKIPPABLE_HEADER = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_SEEK_ENTRY_DTYPE = np.dtype([("stored", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
_DOC_ID_DTYPE = np.dtype([("value", "<i8"), ("null", "?")])


class CorruptFileError(ValueError):
    """Raised when a file is truncated or a frame does not match its seek table entry."""


def _checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF


def write_frames(
    sink: pa.NativeFile, documents: Iterable[tuple[int | None, bytes]], level: int
) -> None:
    """Write a complete seekable file from ``(doc_id, content)`` pairs."""
    compressor = zstandard.ZstdCompressor(level)
    ids = []
    entries = []
    for doc_id, content in documents:
        entries.append(
            (sink.write(compressor.compress(content)), len(content), _checksum(content))
        )
        ids.append((doc_id or 0, doc_id is None))
    ids_payload = np.array(ids, _DOC_ID_DTYPE).tobytes()
    ids_payload += _checksum(ids_payload).to_bytes(4, "little")
    entries.append(
        (
            sink.write(
                _SKIPPABLE_HEADER.pack(_IDS_MAGIC, len(ids_payload)) + ids_payload
            ),
            0,
            _checksum(b""),
        )
    )
    seek_table = np.array(entries, _SEEK_ENTRY_DTYPE).tobytes() + _FOOTER.pack(
        len(entries), _CHECKSUM_FLAG, _SEEKABLE_MAGIC
    )
    sink.write(_SKIPPABLE_HEADER.pack(_SEEK_TABLE_MAGIC, len(seek_table)) + seek_table)


class FrameReader:
    """Random-access reader that loads the trailing metadata eagerly and reads document frames on demand.

    ``doc_ids`` and ``plain_offsets`` hold each document's ID and its offset in the decompressed data.
    """

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = source.size() - _FOOTER.size
        num_frames, flags, magic = (
            _FOOTER.unpack(source.read_at(_FOOTER.size, footer_offset))
            if footer_offset > 0
            else (0, 0, 0)
        )
        table_offset = footer_offset - num_frames * _SEEK_ENTRY_DTYPE.itemsize
        if (
            (flags, magic) != (_CHECKSUM_FLAG, _SEEKABLE_MAGIC)
            or not num_frames
            or table_offset < 0
        ):
            raise CorruptFileError("the file does not end in a seek table")
        self._entries = np.frombuffer(
            source.read_at(footer_offset - table_offset, table_offset),
            _SEEK_ENTRY_DTYPE,
        )
        self._offsets = lengths_to_offsets(self._entries["stored"].astype(np.int64))
        if self._offsets[-1] + _SKIPPABLE_HEADER.size != table_offset:
            raise CorruptFileError("the seek table does not add up to the file")
        ids_payload = self._stored(num_frames - 1)[_SKIPPABLE_HEADER.size :]
        if _checksum(ids_payload[:-4]).to_bytes(4, "little") != ids_payload[-4:]:
            raise CorruptFileError("the list of documents fails its checksum")
        ids = np.frombuffer(ids_payload[:-4], _DOC_ID_DTYPE)
        self.doc_ids = pa.array(ids["value"].copy(), mask=ids["null"].copy())
        self.plain_offsets = lengths_to_offsets(
            self._entries["plain"][:-1].astype(np.int64)
        )

    def content(self, frame_index: int) -> bytes:
        try:
            content = self._decompressor.decompress(self._stored(frame_index))
        except zstandard.ZstdError as error:
            raise CorruptFileError(f"frame {frame_index} cannot be unpacked") from error
        if (len(content), _checksum(content)) != self._entries[frame_index].item()[1:]:
            raise CorruptFileError(f"frame {frame_index} fails its checksum")
        return content

    def _stored(self, frame_index: int) -> bytes:
        start, end = self._offsets[frame_index : frame_index + 2].tolist()
        return self._source.read_at(end - start, start)
