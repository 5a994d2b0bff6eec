"""A random-access file format for token ids, compressed by byte or bit plane.

The ids are split into fixed-size blocks. Each block is transposed into planes, the first holding
the least significant byte (or bit) of every id, and each plane is compressed as one zstandard
frame. Planes above the vocabulary's highest bit are omitted. All numbers are little-endian::

    frames           the planes of the first block, then those of the second, ...
    chunk index      int64: the start offset of each frame, then the end offset of the last
    document index   one DOCUMENT_ENTRY_DTYPE record per document
    footer           FOOTER_FORMAT: magic bytes, layout, id count and document count
"""

import os
import struct
from dataclasses import astuple, dataclass
from itertools import pairwise
from typing import BinaryIO

import numpy as np
import zstandard

MAGIC = b"IDPLANE1"
FOOTER_FORMAT = "<8s3I2Q"
FOOTER_BYTES = struct.calcsize(FOOTER_FORMAT)

# ``end`` is the document's exclusive end offset, measured in ids from the start of the file.
DOCUMENT_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("end", "<i8"), ("lacks_id", "?")])


@dataclass(frozen=True)
class PlaneLayout:
    """Block layout: ``block_ids`` ids of ``id_bits`` bits, in planes of ``plane_bits`` (1 or 8)."""

    id_bits: int
    plane_bits: int
    block_ids: int

    def __post_init__(self):
        if (
            self.plane_bits not in (1, 8)
            or not 0 < self.id_bits <= 32
            or self.block_ids < 1
        ):
            raise ValueError(f"Not a valid layout: {self}.")

    @property
    def shifts(self) -> range:
        """The bit offset of each plane within an id."""
        return range(0, self.id_bits, self.plane_bits)

    def split(self, ids: np.ndarray) -> list[np.ndarray]:
        planes = [(ids >> shift).astype(np.uint8) for shift in self.shifts]
        return (
            planes
            if self.plane_bits == 8
            else [np.packbits(plane & 1) for plane in planes]
        )

    def join(self, planes: list[np.ndarray], count: int) -> np.ndarray:
        if self.plane_bits == 1:
            planes = [np.unpackbits(plane, count=count) for plane in planes]
        return sum(
            plane.astype(np.uint32) << shift
            for plane, shift in zip(planes, self.shifts)
        )


class PlaneWriter:
    """Writes documents to a stream, buffering only the indexes and less than one block of ids."""

    def __init__(self, stream: BinaryIO, layout: PlaneLayout):
        self.n_ids = self.n_documents = 0
        self._stream, self._layout = stream, layout
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._pending = np.empty(0, np.uint32)
        self._frame_offsets = [0]
        self._document_index = bytearray()

    def add(
        self, doc_ids: np.ma.MaskedArray, ids: np.ndarray, bounds: np.ndarray
    ) -> None:
        """Append documents, given their concatenated token ``ids`` and the offsets ``bounds``."""
        columns = [doc_ids.data, self.n_ids + bounds[1:], np.ma.getmaskarray(doc_ids)]
        self._document_index += np.rec.fromarrays(
            columns, DOCUMENT_ENTRY_DTYPE
        ).tobytes()
        self.n_ids += len(ids)
        self.n_documents += len(doc_ids)
        self._pending = np.append(self._pending, ids.astype(np.uint32))
        while len(self._pending) >= self._layout.block_ids:
            self._write_block()

    def finish(self) -> None:
        if len(self._pending):
            self._write_block()
        self._stream.write(np.array(self._frame_offsets, "<i8").tobytes())
        self._stream.write(self._document_index)
        counts = self.n_ids, self.n_documents
        self._stream.write(
            struct.pack(FOOTER_FORMAT, MAGIC, *astuple(self._layout), *counts)
        )

    def _write_block(self) -> None:
        block, self._pending = np.split(self._pending, [self._layout.block_ids])
        for plane in self._layout.split(block):
            frame = self._compressor.compress(plane)
            self._stream.write(frame)
            self._frame_offsets.append(self._frame_offsets[-1] + len(frame))


class PlaneReader:
    """Reads ranges of ids from a seekable stream. ``documents`` holds the document index."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = max(stream.seek(0, os.SEEK_END) - FOOTER_BYTES, 0)
        footer = self._read(footer_offset, footer_offset + FOOTER_BYTES)
        if not footer.startswith(MAGIC):
            raise ValueError("Not a whole file of token planes: its footer is missing.")
        _, *layout, self.n_ids, n_documents = struct.unpack(FOOTER_FORMAT, footer)
        self.layout = PlaneLayout(*layout)
        n_frames = -(-self.n_ids // self.layout.block_ids) * len(self.layout.shifts)
        doc_index_offset = footer_offset - n_documents * DOCUMENT_ENTRY_DTYPE.itemsize
        chunk_index_offset = doc_index_offset - 8 * (n_frames + 1)
        self._frame_offsets = np.frombuffer(
            self._read(chunk_index_offset, doc_index_offset), "<i8"
        )
        self.documents = np.frombuffer(
            self._read(doc_index_offset, footer_offset), DOCUMENT_ENTRY_DTYPE
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the ids in ``[start, stop)``, reading only the blocks that contain them."""
        block_size = self.layout.block_ids
        block_indices = range(
            start // block_size, -(-min(stop, self.n_ids) // block_size)
        )
        decoded_ids = np.concatenate(
            [np.empty(0, np.uint32), *map(self._block, block_indices)]
        )
        return decoded_ids[start % block_size :][: stop - start]

    def _block(self, block_index: int) -> np.ndarray:
        block_size = self.layout.block_ids
        n_planes = len(self.layout.shifts)
        offsets = self._frame_offsets[
            block_index * n_planes : (block_index + 1) * n_planes + 1
        ]
        chunk = self._read(int(offsets[0]), int(offsets[-1]))
        frames = (chunk[start:end] for start, end in pairwise(offsets - offsets[0]))
        planes = [
            np.frombuffer(self._decompressor.decompress(frame), np.uint8)
            for frame in frames
        ]
        return self.layout.join(
            planes, min(block_size, self.n_ids - block_index * block_size)
        )

    def _read(self, start: int, end: int) -> bytes:
        self._stream.seek(start)
        return self._stream.read(end - start)
