"""Store a corpus as a single stream of token ids, in ``token_planes`` shards with a manifest."""

import json
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.core import storage
from quarterbook.core.files import resolve_filesystem
from quarterbook.core.sizing import estimate_scan_tasks
from quarterbook.llm.arrays import to_binary_array, to_list_array, chunk_by_size
from quarterbook.llm.batches import broadcast_function, iter_slices, sanitized_text
from quarterbook.llm.byte_bpe import ByteBpe
from quarterbook.llm.token_planes import PlaneLayout, PlaneReader, PlaneWriter

MANIFEST_FILE = "manifest.json"
_IDS_PER_BATCH = 1 << 20
_SHARD_SCHEMA = "file string, n_documents long, n_tokens long"

# Length of the text prefix in the range partition key, which lets one doc_id span several shards.
_BOUND_CHARACTERS = 128


def _write_shard(
    batches: Iterable[pa.RecordBatch],
    folder: str,
    vocabulary: ByteBpe,
    end_id: int,
    layout: PlaneLayout,
) -> Iterator[pa.RecordBatch]:
    """Tokenize a partition's documents into a shard file and yield one row of shard metadata.

    The shard is written to a temporary path and renamed once complete. Every task attempt writes
    identical bytes, so it does not matter which attempt finishes last.
    """
    filesystem, folder = resolve_filesystem(folder)
    filename = f"shard-{TaskContext.get().partitionId():06}.planes"
    temp_path = f"{folder}/.{filename}.{uuid.uuid4().hex}"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        writer = PlaneWriter(stream, layout)
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                doc_ids, texts = batch[row_slice].columns
                ids, bounds = vocabulary.encode(texts)
                writer.add(
                    np.ma.array(doc_ids.fill_null(0), mask=doc_ids.is_null()),
                    np.insert(ids, bounds[1:], end_id),
                    bounds + np.arange(len(bounds)),
                )
        writer.finish()
    filesystem.move(temp_path, f"{folder}/{filename}")
    yield pa.record_batch(
        {
            "file": [filename],
            "n_documents": [writer.n_documents],
            "n_tokens": [writer.n_ids],
        }
    )


def write_tokens(
    documents: DataFrame,
    folder: str,
    vocabulary: ByteBpe,
    end_id: int,
    *,
    plane_bits: int = 8,
    block_ids: int = 1 << 16,
    shards: int | None = None,
) -> None:
    """Write each document's token ids, followed by ``end_id``, in ``doc_id`` order.

    Documents are shuffled once into ``shards`` range partitions (by default, one per input split),
    and each task tokenizes and writes one shard. The manifest is written last and records each
    shard's start offset in the stream. A folder with a manifest is never overwritten; a run that
    failed before writing the manifest can safely be retried.

    Null or empty text is stored as ``end_id`` alone, and long texts span multiple blocks. Rows with
    a null ``doc_id`` sort first, ties are broken by text, and duplicate rows are preserved. Empty
    input produces an empty store. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    spark = documents.sparkSession
    if not 0 <= end_id < 2**31:
        raise ValueError(f"Not a token id: {end_id}.")
    if storage.exists(spark, f"{folder}/{MANIFEST_FILE}"):
        raise storage.UnsafeOutputError(
            f"Not replacing the finished token store at {folder}."
        )
    write_partition = partial(
        _write_shard,
        folder=storage.qualify_path(spark, folder),
        vocabulary=vocabulary,
        end_id=end_id,
        layout=PlaneLayout(
            max(vocabulary.size - 1, end_id).bit_length(), plane_bits, block_ids
        ),
    )
    broadcast_writer = broadcast_function(write_partition)
    text_prefix = F.substring("text", 1, _BOUND_CHARACTERS)
    shard_metadata_df = (
        documents.select(F.col("doc_id").cast("long"), sanitized_text().alias("text"))
        .repartitionByRange(
            shards or estimate_scan_tasks(documents), "doc_id", text_prefix
        )
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(lambda batches: broadcast_writer.value(batches), _SHARD_SCHEMA)
    )
    shard_rows = sorted(shard_metadata_df.collect())
    starts = accumulate((row.n_tokens for row in shard_rows), initial=0)
    entries = [
        row.asDict() | {"start": start} for row, start in zip(shard_rows, starts)
    ]
    manifest = {"end_id": end_id, "shards": entries}
    storage.write_text_file(
        spark, f"{folder}/{MANIFEST_FILE}", json.dumps(manifest, indent=1)
    )


def _read_shard(path: str, start: int, packed: bool) -> Iterator[pa.RecordBatch]:
    filesystem, path = resolve_filesystem(path)
    with filesystem.open_input_file(path) as stream:
        reader = PlaneReader(stream)
        doc_bounds = np.append(0, reader.documents["end"])
        for row_slice in chunk_by_size(np.diff(doc_bounds), _IDS_PER_BATCH):
            entries, bounds = (
                reader.documents[row_slice],
                doc_bounds[row_slice.start : row_slice.stop + 1],
            )
            ids = reader.ids(int(bounds[0]), int(bounds[-1]))
            columns = {
                "doc_id": pa.array(
                    entries["doc_id"].copy(), mask=entries["lacks_id"].copy()
                ),
                "start": start + bounds[:-1],
                "n_tokens": np.diff(bounds),
            }
            if packed:
                columns["packed_ids"] = to_binary_array(
                    ids.astype("<u4"), bounds - bounds[0]
                )
            else:
                columns["token_ids"] = to_list_array(
                    ids.astype(np.int32), bounds - bounds[0]
                )
            yield pa.record_batch(columns)


def read_tokens(spark: SparkSession, folder: str, packed: bool = False) -> DataFrame:
    """Read the documents in a token store, using one task per shard. A corrupt shard fails the job.

    Each row has ``doc_id``, its ``start`` offset in the stream, ``n_tokens`` and ``token_ids``,
    including the end id. If ``packed`` is true, the ids are returned in ``packed_ids`` instead, as
    little-endian unsigned 32-bit integers.
    """
    manifest = storage.read_text_file(
        spark, storage.require_path(spark, f"{folder}/{MANIFEST_FILE}")
    )
    folder = storage.qualify_path(spark, folder)
    shards = [
        (f"{folder}/{entry['file']}", entry["start"])
        for entry in json.loads(manifest)["shards"]
    ]

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_index in batch["id"].to_pylist():
                yield from _read_shard(*shards[shard_index], packed)

    ids_ddl = "packed_ids binary" if packed else "token_ids array<int>"
    shard_indices_df = spark.range(len(shards), numPartitions=max(len(shards), 1))
    return shard_indices_df.mapInArrow(
        read_partition, f"doc_id long, start long, n_tokens long, {ids_ddl}"
    )
