"""Split ZIP archives into parts (groups of consecutive members) for parallel extraction.

Only an archive's central directory is read here. A part of a listed file references its ``path``.
A part of an archive stored in a table holds only the bytes of its own members and the directory.
"""

import io
import lzma
import struct
import zipfile
import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from quarterbook.core.files import SeekableFile

LEDGER_SUFFIXES = (".csv", ".txt")

# Every part reads the whole central directory, so large archives get larger parts rather than more.
MAX_PARTS = 256
_BATCH_BYTES = 8 << 20

# ``members`` is null for an archive that cannot be opened.
PART_SCHEMA = pa.schema(
    {
        "name": pa.string(),
        "arrived_at": pa.timestamp("us"),
        "path": pa.string(),
        "members": pa.list_(pa.string()),
        "start": pa.int64(),
        "content": pa.binary(),
        "directory_start": pa.int64(),
        "directory": pa.binary(),
    }
)

# Exceptions raised by zipfile and its codecs for corrupt, encrypted or unsupported content.
CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def open_source(file: dict) -> BinaryIO:
    """Open a file from its ``path`` or its in-memory ``content``."""
    return (
        SeekableFile(file["path"]) if file.get("path") else io.BytesIO(file["content"])
    )


def open_part(part: dict) -> BinaryIO:
    """Open a part's archive. Bytes not included in the part read as zeros and use no memory."""
    if part["path"]:
        return open_source(part)
    buffer = np.zeros(part["directory_start"] + len(part["directory"]), np.uint8)
    buffer[part["start"] :][: len(part["content"])] = memoryview(part["content"])
    buffer[part["directory_start"] :] = memoryview(part["directory"])
    return pa.BufferReader(pa.py_buffer(buffer))


def _group_members_by_size(
    archive: zipfile.ZipFile, part_bytes: int
) -> Iterator[list[zipfile.ZipInfo]]:
    """Yield ledger members in offset order, in groups of about ``part_bytes`` uncompressed."""
    paths = {
        path for path in archive.namelist() if path.lower().endswith(LEDGER_SUFFIXES)
    }
    members = sorted(
        map(archive.getinfo, sorted(paths)), key=lambda member: member.header_offset
    )
    part_bytes = max(
        part_bytes, sum(member.file_size for member in members) // MAX_PARTS
    )
    group, group_bytes = [], 0
    for member in members:
        group.append(member)
        group_bytes += member.file_size
        if group_bytes >= part_bytes or member is members[-1]:
            yield group
            group, group_bytes = [], 0


def _iter_archive_parts(file: dict, part_bytes: int) -> Iterator[dict]:
    metadata = {key: file.get(key) for key in ("name", "arrived_at", "path")}
    with open_source(file) as stream:
        try:
            archive = zipfile.ZipFile(stream)
        except CORRUPT_ARCHIVE_ERRORS:
            yield metadata
            return
    offsets = sorted(
        {archive.start_dir, *(member.header_offset for member in archive.infolist())}
    )
    for group in _group_members_by_size(archive, part_bytes):
        start = min(max(group[0].header_offset, 0), archive.start_dir)
        end = offsets[
            min(bisect_right(offsets, group[-1].header_offset), len(offsets) - 1)
        ]
        part = metadata | {
            "members": [member.filename for member in group],
            "start": start,
        }
        if content := file.get("content"):
            part["content"], part["directory"] = (
                content[start:end],
                content[archive.start_dir :],
            )
            part["directory_start"] = archive.start_dir
        yield part


def split_archives(
    batches: Iterable[pa.RecordBatch], part_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Map batches of ``name``, ``arrived_at`` and ``content`` or ``path`` to ``PART_SCHEMA``."""
    parts, buffered_bytes = [], 0
    for batch in batches:
        for index in range(len(batch)):
            for part in _iter_archive_parts(
                *batch.slice(index, 1).to_pylist(), part_bytes
            ):
                parts.append(part)
                buffered_bytes += (
                    len(part.get("content", b""))
                    + len(part.get("directory", b""))
                    + 1024
                )
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(parts, PART_SCHEMA)
                    parts, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(parts, PART_SCHEMA)
