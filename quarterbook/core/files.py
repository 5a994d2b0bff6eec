"""File access from Python workers, where Spark's Hadoop file system API is unavailable."""

import io
from collections.abc import Iterable, Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from quarterbook.core import storage

_LISTING_ARROW_SCHEMA = pa.schema(
    {
        "name": pa.string(),
        "arrived_at": pa.timestamp("us"),
        "path": pa.string(),
        "size": pa.int64(),
    }
)
LISTING_SCHEMA = from_arrow_schema(_LISTING_ARROW_SCHEMA, prefer_timestamp_ntz=True)

# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class StorageError(Exception):
    """Raised when storage fails to open or read a file. It does not imply the file is corrupt."""


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Split a ``storage.qualify_path`` result into an Arrow file system and a path within it."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, '/:@')}"
    )


class SeekableFile(io.RawIOBase):
    """A seekable stream over a file of any size. Raises ``StorageError`` on storage failures."""

    def __init__(self, path: str):
        self._path, self._file = path, None
        try:
            filesystem, fs_path = resolve_filesystem(path)
            self._file = filesystem.open_input_file(fs_path)
        except (OSError, pa.ArrowException) as error:
            raise StorageError(f"Cannot open {path}: {error}") from error

    def read(self, size: int = -1) -> bytes:
        try:
            remaining = max(self._file.size() - self._file.tell(), 0)
            return self._file.read(remaining if size < 0 else min(size, remaining))
        except (OSError, pa.ArrowException) as error:
            raise StorageError(f"Cannot read {self._path}: {error}") from error

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        try:
            return self._file.seek(offset, whence)
        except pa.ArrowInvalid as error:
            raise OSError(f"No such position in {self._path}.") from error

    def close(self) -> None:
        if self._file is not None:
            self._file.close()
        super().close()


def _iter_file_entries(path: str, suffix: str) -> Iterator[dict]:
    filesystem, fs_path = resolve_filesystem(path)
    path_info = filesystem.get_file_info(fs_path)
    for entry in (
        [path_info]
        if path_info.is_file
        else filesystem.get_file_info(fs.FileSelector(fs_path))
    ):
        name = entry.base_name
        is_marker = name == "_SUCCESS" or (
            name.startswith(".") and name.endswith(".crc")
        )
        if entry.is_file and name.lower().endswith(suffix) and not is_marker:
            file_path = path if path_info.is_file else f"{path}/{name}"
            yield dict(
                zip(
                    _LISTING_ARROW_SCHEMA.names,
                    (name, entry.mtime_ns // 1000, file_path, entry.size),
                )
            )


def list_files(
    spark: SparkSession, paths: Sequence[str], suffix: str = ""
) -> DataFrame:
    """List the files at or directly under ``paths`` whose lower-cased names end in ``suffix``.

    Unlike Spark's file sources, this includes empty files and names starting with ``_`` or ``.``,
    except Hadoop's marker and checksum files. No file is opened. The result has ``LISTING_SCHEMA``
    and is materialized, so it is a stable snapshot.
    """
    paths = sorted(
        {
            storage.qualify_path(spark, storage.require_path(spark, path))
            for path in paths
        }
    )

    def list_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in batch["id"].to_pylist():
                yield pa.RecordBatch.from_pylist(
                    list(_iter_file_entries(paths[index], suffix)),
                    _LISTING_ARROW_SCHEMA,
                )

    num_partitions = min(len(paths), spark.sparkContext.defaultParallelism) or 1
    path_indices = spark.range(len(paths), numPartitions=num_partitions)
    return storage.materialize(path_indices.mapInArrow(list_paths, LISTING_SCHEMA))
