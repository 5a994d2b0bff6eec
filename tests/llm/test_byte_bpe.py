import random
from base64 import b64encode
from itertools import pairwise

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from quarterbook.llm import byte_bpe, jobs
from quarterbook.llm.byte_bpe import (
    ByteBpe,
    decode_ids,
    encode_texts,
    resolve_vocabulary_path,
)
from tests.llm.brute_force import pack_token_ids, sha256, token_ids
from tests.llm.samples import documents, generate_fuzz_text, table
from tests.support import assert_rows


def encode_to_lists(vocabulary: ByteBpe, texts: list[str]) -> list[list[int]]:
    ids, offsets = vocabulary.encode(pa.array(texts))
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@pytest.mark.parametrize(
    "file_name",
    ["byte_bpe_50k.json", "byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"],
)
def test_piecewise_encoding_matches_whole_text_encoding(file_name):
    rng = random.Random(0)
    texts = [generate_fuzz_text(rng, 40) for _ in range(5000)]
    ranks_file = file_name.replace(".json", ".tiktoken")
    vocabulary = ByteBpe.load(resolve_vocabulary_path(file_name))
    assert encode_to_lists(vocabulary, texts) == [
        token_ids(text, ranks_file) for text in texts
    ]


def test_does_not_split_within_whitespace(vocabulary):
    texts = [
        f"a{chr(codepoint)}\n\nb{chr(codepoint)}  "
        for codepoint in range(0x3100)
        if chr(codepoint).isspace()
    ]
    assert encode_to_lists(vocabulary, texts) == list(map(token_ids, texts))


def test_cache_eviction_does_not_change_encoding(vocabulary, monkeypatch):
    monkeypatch.setattr(byte_bpe, "CACHE_BYTES", 0)
    for text in ("one two", "two three", "", "one"):
        assert encode_to_lists(vocabulary, [text]) == [token_ids(text)]


def test_encodes_token_unreachable_by_merges(tmp_path):
    tokens = [*(bytes([byte]) for byte in range(256)), b"abc"]
    ranks_path = tmp_path / "ranks.tiktoken"
    ranks_path.write_text(
        "".join(
            f"{b64encode(token).decode()} {rank}\n" for rank, token in enumerate(tokens)
        )
    )
    assert encode_to_lists(ByteBpe.load(str(ranks_path)), ["abc.abcd"]) == [
        [256, *b".abcd"]
    ]


def test_load_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a byte-level"):
        ByteBpe.load(resolve_vocabulary_path("word_bpe_49k.json"))


def test_edge_cases_round_trip_and_match_reference_offsets(spark, vocabulary, odd_rows):
    reference_tokenizer = Tokenizer.from_file(
        resolve_vocabulary_path("byte_bpe_50k.json")
    )
    reference_tokenizer.encode_special_tokens = True
    encoded_df = encode_texts(
        documents(spark, odd_rows), vocabulary, offsets=True, packed=True
    )
    rows = decode_ids(encoded_df, vocabulary).collect()
    assert len(rows) == len(odd_rows)
    for row in rows:
        text = row.text or ""
        assert (row.token_ids, row.n_tokens) == (token_ids(text), len(row.token_ids))
        assert (
            list(zip(row.token_starts, row.token_ends))
            == reference_tokenizer.encode(text).offsets
        )
        assert (row.packed_ids, row.decoded_text) == (
            pack_token_ids(row.token_ids),
            text,
        )


def test_decode_replaces_partial_characters_and_unknown_ids(spark, vocabulary):
    first_id, second_id = token_ids("😀")
    input_rows = [
        ([first_id, second_id],),
        ([64, first_id],),
        ([second_id, 64],),
        ([-1, None, 99_999],),
        (None,),
    ]
    decoded = decode_ids(
        table(spark, input_rows, "token_ids array<long>"), vocabulary
    ).collect()
    assert [row.decoded_text for row in decoded] == ["😀", "a�", "�a", "���", ""]
    assert decoded[1].decoded_bytes + decoded[2].decoded_bytes == "a😀a".encode()


def test_round_trip_job_matches_reference(spark, sample_dir, sample_texts):
    expected = [
        (
            doc_id,
            len(ids := token_ids(text)),
            sha256(pack_token_ids(ids)),
            sha256(text),
            len(text),
        )
        for doc_id, text in sample_texts.items()
    ]
    assert_rows(jobs.check_token_round_trip(spark, sample_dir), expected)
