import io
import zlib

import numpy as np
import pytest
import zstandard
from pyspark import TaskContext

from quarterbook.core.storage import UnsafeOutputError
from quarterbook.llm import jobs
from quarterbook.llm.token_planes import PlaneLayout, PlaneReader, PlaneWriter
from quarterbook.llm.token_store import read_tokens, write_tokens
from tests.llm.brute_force import pack_token_ids, token_ids
from tests.llm.samples import documents, generate_prose
from tests.support import assert_rows, largest_task_share


def written(ids: np.ndarray, layout: PlaneLayout) -> bytes:
    stream = io.BytesIO()
    writer = PlaneWriter(stream, layout)
    for doc_id, chunk in enumerate(np.array_split(ids, 7)):
        writer.add(np.ma.array([doc_id]), chunk, np.array([0, len(chunk)]))
    writer.finish()
    return stream.getvalue()


def expected_token_stream(rows: list[tuple], end_id: int = 2) -> list[tuple]:
    """Return the document ID, start offset, length and token IDs of each row, in input order."""
    expected, start = [], 0
    for doc_id, text in rows:
        ids = [*token_ids(text), end_id]
        expected.append((doc_id, start, len(ids), ids))
        start += len(ids)
    return expected


@pytest.mark.parametrize(
    "id_bits, plane_bits", [(16, 8), (17, 8), (17, 1), (32, 8), (32, 1)]
)
@pytest.mark.parametrize("count", [0, 1, 200, 205])
def test_range_reads_round_trip(id_bits, plane_bits, count):
    ids = np.random.default_rng(0).integers(2**id_bits, size=count)
    reader = PlaneReader(io.BytesIO(written(ids, PlaneLayout(id_bits, plane_bits, 50))))
    for start, stop in [(0, count), (0, 0), (49, 51), (50, 100), (130, 999)]:
        assert reader.ids(start, stop).tolist() == ids[start:stop].tolist()


def test_planes_compress_below_two_bytes_per_token(sample_texts):
    ids = np.array(token_ids(" ".join(list(sample_texts.values())[:100])), np.uint32)
    assert len(written(ids, PlaneLayout(16, 8, 1 << 16))) < 1.5 * len(ids)


def test_corruption_is_detected_and_isolated_to_its_block():
    ids = np.random.default_rng(0).integers(2**16, size=200)
    content = bytearray(written(ids, PlaneLayout(16, 8, 100)))
    content[40] ^= 1
    reader = PlaneReader(io.BytesIO(content))
    assert reader.ids(100, 200).tolist() == ids[100:].tolist()
    with pytest.raises(zstandard.ZstdError):
        reader.ids(0, 1)
    with pytest.raises(ValueError, match="footer"):
        PlaneReader(io.BytesIO(content[:-1]))


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_stores_edge_case_rows_in_sorted_order(
    spark, vocabulary, odd_rows, tmp_path, plane_bits
):
    output_dir = str(tmp_path / "with space %20")
    conflicting_df = documents(spark, odd_rows[::-1]).selectExpr(
        "*", "'x' as start", "'x' as token_ids"
    )
    write_tokens(
        conflicting_df,
        output_dir,
        vocabulary,
        70_000,
        plane_bits=plane_bits,
        block_ids=999,
    )
    sorted_rows = sorted(
        odd_rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    )
    assert_rows(
        read_tokens(spark, output_dir), expected_token_stream(sorted_rows, 70_000)
    )
    assert len(list(tmp_path.glob("*/shard-*"))) > 1


def test_distributes_skewed_doc_id_across_shards(spark, vocabulary, tmp_path):
    texts = sorted(generate_prose(seed, 30) for seed in range(120))
    rows = [(None, text) for text in texts] + [(1, texts[0])] * 2
    write_tokens(documents(spark, rows[::-1]), str(tmp_path), vocabulary, 2, shards=4)
    assert_rows(read_tokens(spark, str(tmp_path)), expected_token_stream(rows))
    assert largest_task_share(read_tokens(spark, str(tmp_path))) < 0.4


def test_empty_store_round_trips_and_is_not_overwritten(spark, vocabulary, tmp_path):
    write_tokens(documents(spark, []), str(tmp_path), vocabulary, 2)
    assert read_tokens(spark, str(tmp_path)).collect() == []
    with pytest.raises(UnsafeOutputError):
        write_tokens(documents(spark, [(1, "text")]), str(tmp_path), vocabulary, 2)


def test_task_retries_do_not_affect_stored_tokens(spark, vocabulary, tmp_path):
    class FlakyVocabulary:
        size = vocabulary.size

        def encode(self, texts):
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("made-up loss of an executor")
            return vocabulary.encode(texts)

    rows = [(doc_id, generate_prose(doc_id)) for doc_id in range(20)]
    write_tokens(documents(spark, rows), str(tmp_path), FlakyVocabulary(), 2, shards=2)
    assert_rows(read_tokens(spark, str(tmp_path)), expected_token_stream(rows))


def test_job_matches_brute_force(spark, sample_dir, sample_texts):
    stream = expected_token_stream(sorted(sample_texts.items()))
    expected = [
        (*index_entry, zlib.crc32(pack_token_ids(ids))) for *index_entry, ids in stream
    ]
    assert_rows(jobs.store_token_ids(spark, sample_dir), expected)
