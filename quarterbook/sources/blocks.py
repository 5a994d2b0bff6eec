"""Split delimited files into blocks: the only read step that must run in Python on the executors.

Spark has no ZIP codec, and a file whose cells may contain line breaks cannot be split at arbitrary
offsets. This step streams through each file and splits it into blocks of complete records. Parsing
blocks into records and cells is left to Spark, which can distribute them across the cluster.
"""

import codecs
import hashlib
import re
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa

from quarterbook.sources.zip_parts import CORRUPT_ARCHIVE_ERRORS, open_part, open_source

OK = "ok"
FAILED = "failed"
BAD_ARCHIVE = "bad_archive"
BLOCK_BYTES = 1 << 20
_HEADER_CHUNK_BYTES = 1 << 12

# A Spark value must be under 2 GiB, and one Latin-1 byte can take two bytes in UTF-8.
MAX_VALUE_BYTES = (1 << 30) - 1024

BLOCK_SCHEMA = pa.schema(
    {
        "name": pa.string(),
        "arrived_at": pa.timestamp("us"),
        "member_path": pa.string(),
        "status": pa.string(),
        "encoding": pa.string(),
        "delimiter": pa.string(),
        "header_line": pa.string(),
        "record_count": pa.int64(),
        "digest": pa.binary(),
        "first_record_no": pa.int64(),
        "text": pa.string(),
    }
)

# CSV grammar as regexes valid in both Python and Java; ``;`` is a placeholder for the delimiter.
# A cell is an optional RFC 4180 quoted part followed by plain text, in which quotes and a lone CR
# are literal characters.
QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
CELL = rf'(?:"{QUOTED_TEXT}"|(?!"))[^;\r\n]*+(?:\r(?!\n)[^;\r\n]*+)*+'
LINE_END = r"\r?\n"
BLANK_LINES = rf"(?:{LINE_END})*+"


class RecordTooLargeError(Exception):
    """A record in a valid file exceeds Spark's size limit. Skipping the file would lose data."""


def _compile_pattern(pattern: str, delimiter: str) -> re.Pattern[bytes]:
    return re.compile(pattern.replace(";", delimiter).encode(), re.DOTALL)


def _build_record_pattern(repeat: str = "*") -> str:
    return rf"{CELL}(?:;{CELL}){repeat}+"


class _ChunkScanner:
    """Chunked file reader. ``pending`` buffers the incomplete record and the latest chunk."""

    def __init__(self, stream: BinaryIO, delimiter: str, chunk_bytes: int):
        self.pending, self.at_end = b"", False
        self._stream = stream
        self._delimiter = delimiter
        self._chunk_bytes = chunk_bytes
        self._bytes_read = 0

    def read_on(self) -> bytes:
        """Buffer and return the next chunk. EOF terminates a line but does not close a quote."""
        if self.at_end:
            raise ValueError("no header, or a quote that is never closed")
        if len(self.pending) > self._chunk_bytes:
            self.pending = self._outline(self.pending)
        read_size = max(self._chunk_bytes, len(self.pending))
        chunk = self._stream.read(read_size)
        self.at_end = len(chunk) < read_size
        appended = chunk + b"\r\n" if self.at_end else chunk
        self.pending += appended
        self._bytes_read += len(appended)
        return chunk

    def advance(self, index: int) -> int:
        """Consume ``pending`` up to ``index``, skip blank lines, and return the new offset."""
        blank_lines = _compile_pattern(BLANK_LINES, self._delimiter).match(
            self.pending, index
        )
        self.pending = self.pending[blank_lines.end() :]
        return self._bytes_read - len(self.pending)

    def split_last(self, record: bytes) -> tuple[int, bytes]:
        """Return the number of delimiter-terminated cells in ``record`` and the remaining bytes."""
        remainders = _compile_pattern(f"{CELL};|(.+)", self._delimiter).findall(record)
        return remainders.count(b""), b"".join(remainders[-1:])

    def _outline(self, record: bytes) -> bytes:
        """Reduce the incomplete ``record`` to a short placeholder with the same parser state.

        This avoids buffering a huge cell, or everything after an unclosed quote, in memory.
        """
        complete_count, last_cell = self.split_last(record)
        if _compile_pattern(f'"{QUOTED_TEXT}', self._delimiter).fullmatch(last_cell):
            last_cell = b'"'
        elif _compile_pattern(f'"{QUOTED_TEXT}"', self._delimiter).fullmatch(last_cell):
            last_cell = b'""'
        elif last_cell:
            last_cell = b"x"
        return complete_count * self._delimiter.encode() + last_cell


def _scan_header(open_file: Callable[[], BinaryIO], delimiter: str) -> tuple[int, int]:
    """Return the header's column count and the byte offset at which the data starts."""
    with open_file() as stream:
        scanner = _ChunkScanner(stream, delimiter, _HEADER_CHUNK_BYTES)
        has_bom = scanner.read_on().startswith(codecs.BOM_UTF8)
        scanner.advance(len(codecs.BOM_UTF8) if has_bom else 0)
        record_regex = _compile_pattern(
            f"({_build_record_pattern()}){LINE_END}", delimiter
        )
        while not (header_match := record_regex.match(scanner.pending)):
            scanner.read_on()
            scanner.advance(0)
        return scanner.split_last(header_match[1])[0] + 1, scanner.advance(
            header_match.end()
        )


def _check_size(size: int) -> int:
    if size > MAX_VALUE_BYTES:
        raise RecordTooLargeError(
            f"a record of about {size:,} bytes is more than Spark can hold"
        )
    return size


class FileLayout:
    """A file's dialect, header and block sizes, detected in a single pass.

    Raises ``ValueError`` if the file has no header, an unclosed quote or a record with more cells
    than the header. Only the header and one chunk are held in memory at a time.
    """

    def __init__(self, open_file: Callable[[], BinaryIO], block_bytes: int):
        self.encoding = "UTF-8"
        self.digest = hashlib.sha256()
        self._utf8 = codecs.getincrementaldecoder("utf-8")()
        self.delimiter = ";"
        num_columns, self.data_start = _scan_header(open_file, ";")
        if num_columns < 2:
            self.delimiter = ","
            num_columns, self.data_start = _scan_header(open_file, ",")
        with open_file() as stream:
            header_bytes = stream.read(_check_size(self.data_start))
            self._take_in(header_bytes, is_last=False)
            self.blocks = list(
                self._blocks(
                    _ChunkScanner(stream, self.delimiter, block_bytes), num_columns
                )
            )
        header_regex = _compile_pattern(
            f"{BLANK_LINES}({_build_record_pattern()})", self.delimiter
        )
        self.header = header_regex.match(header_bytes.removeprefix(codecs.BOM_UTF8))[1]

    def _take_in(self, chunk: bytes, is_last: bool) -> None:
        self.digest.update(chunk)
        if self.encoding == "UTF-8":
            try:
                self._utf8.decode(chunk, is_last)
            except UnicodeDecodeError:
                self.encoding = "ISO-8859-1"

    def _blocks(
        self, scanner: _ChunkScanner, num_columns: int
    ) -> Iterator[tuple[int, int]]:
        valid_pattern = _build_record_pattern(f"{{0,{num_columns - 1}}}") + LINE_END
        record_or_rest_regex = _compile_pattern(
            f"{BLANK_LINES}{valid_pattern}|(.+)", self.delimiter
        )
        any_record_regex = _compile_pattern(
            _build_record_pattern() + LINE_END, self.delimiter
        )
        start = 0
        while scanner.pending or not scanner.at_end:
            self._take_in(scanner.read_on(), scanner.at_end)
            remainders = record_or_rest_regex.findall(scanner.pending)
            end = scanner.advance(len(scanner.pending) - len(remainders[-1]))
            if any_record_regex.match(scanner.pending):
                raise ValueError("a record has more cells than the header")
            if record_count := remainders.count(b""):
                yield end - start, record_count
                start = end


def _iter_file_rows(
    open_file: Callable[[], BinaryIO], with_text: bool, block_bytes: int
):
    """Yield one row per block, or a single row if there are no blocks or ``with_text`` is false.

    The whole file is validated before its first block is yielded, so a malformed file never
    produces partial output.
    """
    try:
        layout = FileLayout(open_file, block_bytes)
    except CORRUPT_ARCHIVE_ERRORS:
        yield {"status": FAILED}
        return
    metadata = {
        "status": OK,
        "encoding": layout.encoding,
        "delimiter": layout.delimiter,
        "header_line": layout.header.decode(layout.encoding),
        "record_count": sum(record_count for _, record_count in layout.blocks),
        "digest": layout.digest.digest(),
    }
    if not (with_text and metadata["record_count"]):
        yield metadata
        return
    with open_file() as stream:
        stream.read(layout.data_start)
        record_no = 1
        for size, record_count in layout.blocks:
            text = stream.read(_check_size(size)).decode(layout.encoding) + "\r\n"
            if record_count:
                yield metadata | {"first_record_no": record_no, "text": text}
            record_no += record_count


def _iter_part_rows(part: dict, with_text: bool, block_bytes: int):
    if part["members"] is None:
        yield {"member_path": "", "status": BAD_ARCHIVE}
        return
    with open_part(part) as stream, zipfile.ZipFile(stream) as archive:
        for path in part["members"]:
            for row in _iter_file_rows(
                partial(archive.open, path), with_text, block_bytes
            ):
                yield row | {"member_path": path}


def _iter_source_rows(source: dict, with_text: bool, block_bytes: int):
    try:
        if "members" in source:
            yield from _iter_part_rows(source, with_text, block_bytes)
        else:
            yield from _iter_file_rows(
                partial(open_source, source), with_text, block_bytes
            )
    except RecordTooLargeError as error:
        raise RecordTooLargeError(f"Cannot read {source['name']}: {error}.") from None


def split_into_blocks(
    batches: Iterable[pa.RecordBatch], with_text: bool, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Map batches of standalone files or ``zip_parts`` rows to batches of ``BLOCK_SCHEMA``."""
    rows, buffered_bytes = [], 0
    for batch in batches:
        for index in range(len(batch)):
            (source,) = batch.slice(index, 1).to_pylist()
            for row in _iter_source_rows(source, with_text, block_bytes):
                rows.append(
                    row | {"name": source["name"], "arrived_at": source["arrived_at"]}
                )
                buffered_bytes += len(row.get("text", "")) + 1024
                if buffered_bytes >= 8 * BLOCK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, BLOCK_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, BLOCK_SCHEMA)
