"""Byte-level BPE with the tokenizers library: texts to ids and offsets, and ids back to bytes.

Most of a corpus is words that were seen before. Each batch is cut where the library would cut it
anyway, and only the pieces that the worker has not met yet go through the library.
"""

import base64
import codecs
import json
import os
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from quarterbook.llm.arrays import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    sizes_to_bounds,
    flatten_bytes,
    utf8_char_offsets,
    flatten_lists,
)
from quarterbook.llm.batches import sliced_udf, sanitized_text, with_struct_fields
from quarterbook.llm.words import build_byte_mask

# A vocabulary writes these bytes as the Latin-1 characters that they are, and the others, in order,
# as the characters from U+0100 on.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_BYTE_TO_CHAR = "".join(
    chr(byte if byte in _PRINTABLE_BYTES else 0x100 + _NON_PRINTABLE_BYTES.index(byte))
    for byte in range(256)
)
_CHAR_TO_BYTE = {ord(character): byte for byte, character in enumerate(_BYTE_TO_CHAR)}

# The library's cost is mostly per word, so it is given many as one, with gaps between them. No byte
# is written as a space, so nothing merges across a gap.
_GAP, _PRE_TOKENS_PER_WORD = " ", 64

# A worker forgets the pieces that it has encoded once they take about this much memory.
CACHE_BYTES = 96 << 20
_ENTRY_BYTES = 140


def _build_safe_split_table() -> np.ndarray:
    """For each pair of bytes: whether a pre-token ends between them, whatever is around them.

    That is so where an ASCII letter or digit meets ASCII of another class, and where white space
    follows a character that is none.
    """
    letter = build_byte_mask(rb"[A-Za-z]")
    digit = build_byte_mask(rb"[0-9]")
    space = build_byte_mask(rb"[\x20\x09-\x0D]")
    is_ascii = build_byte_mask(rb"[\x00-\x7F]")
    # The bytes with which a white space character of Unicode can end.
    may_be_space = space | build_byte_mask(
        rb"[\x1C-\x1F\x80-\x8A\x8E\x9F\xA0\xA8\xA9\xAF]"
    )
    return (
        np.outer(letter, is_ascii & ~letter)
        | np.outer(digit, is_ascii & ~digit)
        | np.outer(~may_be_space, space)
    ).ravel()


_SAFE_SPLIT_TABLE = _build_safe_split_table()


def split_pieces(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Texts cut into pieces of whole pre-tokens, mostly one each, and the bounds of the texts.

    The ids of a text are those of its pieces. A cut depends only on the two characters beside it.
    """
    data, text_bounds = flatten_bytes(texts)
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[1:-1] = _SAFE_SPLIT_TABLE[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_cut[text_bounds] = True
    cuts = np.flatnonzero(is_cut)
    return to_binary_array(data, cuts), np.searchsorted(cuts, text_bounds)


def resolve_vocabulary_path(file_name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"Name the folder that holds {file_name}, or set TOKENIZER_DIR."
        )
    return str(Path(folder, file_name))


def _bytes_to_unicode(content: bytes) -> str:
    return codecs.charmap_decode(content, "strict", _BYTE_TO_CHAR)[0]


def _pre_tokenize(pieces: pa.BinaryArray) -> list[str]:
    """The pre-tokens of ``pieces`` as a vocabulary writes them. A plain word needs no splitting."""
    split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
    are_words = np.asarray(
        pc.match_substring_regex(pieces.view(pa.string()), r"\A ?\pL+\z")
    )
    found = []
    for piece, is_word in zip(
        pieces.to_numpy(zero_copy_only=False), are_words.tolist()
    ):
        if is_word:
            found.append(_bytes_to_unicode(piece))
        else:
            found += (pre_token for pre_token, _ in split(piece.decode()))
    return found


def _build_model_from_ranks(lines: list[str]) -> dict:
    """A model that merges any two tokens that spell a third, lowest rank of the third first."""
    vocabulary = {
        _bytes_to_unicode(base64.b64decode(token)): int(rank)
        for token, rank in map(str.split, filter(None, lines))
    }
    merges = [
        (token[:cut], token[cut:])
        for token in sorted(vocabulary, key=vocabulary.get)
        for cut in range(1, len(token))
        if token[:cut] in vocabulary and token[cut:] in vocabulary
    ]
    return {"type": "BPE", "vocab": vocabulary, "merges": merges, "ignore_merges": True}


class ByteBpe:
    """A byte-level BPE ``model`` of the tokenizers library, whose ids are below ``size``.

    It is sent to the executors, so they need no file. The strings of special tokens are ordinary
    text.
    """

    def __init__(self, model: dict):
        tokens = model["vocab"]
        by_id = {
            number: token.translate(_CHAR_TO_BYTE).encode("latin-1")
            for token, number in tokens.items()
        }
        self.size = max(by_id) + 1
        # After the bytes of the last id come those that stand for an unknown one.
        self._spellings = pa.array(
            [by_id.get(at, "�".encode()) for at in range(self.size + 1)]
        )
        self._token_bytes = np.diff(flatten_bytes(self._spellings)[1])
        self._definition = json.dumps(
            {"model": model | {"vocab": tokens | {_GAP: self.size}}}
        )
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0
        self._per_word = _PRE_TOKENS_PER_WORD
        # A token that no merges lead to is only found when it stands alone.
        if model.get("ignore_merges") and not self._merges_reach(list(tokens)):
            self._per_word = 1

    def __getstate__(self) -> dict:
        state = vars(self) | {"_known": {}, "_known_bytes": 0}
        state.pop("_tokenizer", None)
        return state

    @classmethod
    def load(cls, path: str) -> "ByteBpe":
        """Read a ``.tiktoken`` file of ranks, or a JSON file of the tokenizers library."""
        content = Path(path).read_text(encoding="utf-8")
        if path.endswith(".tiktoken"):
            return cls(_build_model_from_ranks(content.splitlines()))
        definition = json.loads(content)
        splitter = {"use_regex": True} | (definition.get("pre_tokenizer") or {})
        expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        if definition.get("normalizer") or not expected.items() <= splitter.items():
            raise ValueError(
                f"{path} is not a byte-level tokenizer that leaves texts as they are."
            )
        return cls(definition["model"])

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core, and the library would start a thread for each of the machine's.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(self._definition)

    def _merge(self, pre_tokens: list[str]) -> np.ndarray:
        """The ids of ``pre_tokens``, one after the other."""
        starts = range(0, len(pre_tokens), self._per_word)
        words = [
            _GAP.join(pre_tokens[start : start + self._per_word]) for start in starts
        ]
        encodings = self._tokenizer.encode_batch_fast(words, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        return ids[ids != self.size]

    def _merges_reach(self, tokens: list[str]) -> bool:
        return len(self._merge([token + _GAP for token in tokens])) == len(tokens)

    def _learn(self, pieces: pa.BinaryArray) -> pa.BinaryArray:
        """Encode and remember ``pieces``. The ids of each are returned as their bytes."""
        ids = self._merge(_pre_tokenize(pieces))
        bounds = np.searchsorted(
            sizes_to_bounds(self._token_bytes[ids]), flatten_bytes(pieces)[1]
        )
        packed = to_binary_array(ids, bounds)
        self._known.update(zip(np.asarray(pieces), np.asarray(packed)))
        self._known_bytes += pieces.nbytes + ids.nbytes + _ENTRY_BYTES * len(pieces)
        return packed

    def encode_pieces(self, pieces: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the pieces from ``split_pieces``, and the bounds of each piece among them."""
        if self._known_bytes > CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        encoded = pieces.dictionary_encode()
        packed = pa.array(
            list(map(self._known.get, np.asarray(encoded.dictionary))), pa.binary()
        )
        if packed.null_count:
            learned = self._learn(encoded.dictionary.filter(packed.is_null()))
            packed = pc.replace_with_mask(packed, packed.is_null(), learned)
        data, bounds = flatten_bytes(packed.take(encoded.indices))
        return data.view(np.int32), bounds // 4

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ``texts``, and the bounds of each text among them."""
        pieces, piece_bounds = split_pieces(texts)
        ids, bounds = self.encode_pieces(pieces)
        return ids, bounds[piece_bounds]

    def offsets(
        self, texts: pa.Array, ids: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The start and end of each token in its text, widened to whole characters."""
        data, text_bounds = flatten_bytes(texts)
        characters = utf8_char_offsets(data)
        edges = sizes_to_bounds(self._token_bytes[ids])
        origins = np.repeat(characters[text_bounds[:-1]], np.diff(bounds))
        starts = characters[edges[:-1] + 1] - 1
        ends = characters[edges[1:]]
        return (starts - origins).astype(np.int32), (ends - origins).astype(np.int32)

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
        """The bytes that each row's ids spell."""
        known = np.where((ids >= 0) & (ids < self.size), ids, self.size)
        data, edges = flatten_bytes(self._spellings.take(known))
        return to_binary_array(data, edges[bounds])


def encode_texts(
    documents: DataFrame,
    vocabulary: ByteBpe,
    *,
    offsets: bool = False,
    packed: bool = False,
    decoded: bool = False,
) -> DataFrame:
    """Add the ``token_ids`` of every text and their number, ``n_tokens``. Nothing is shuffled.

    In the same pass, on request:

    - ``offsets``: ``token_starts`` and ``token_ends``. Where a character is split over several
      tokens, each of them spans all of it.
    - ``packed``: ``packed_ids``, the ids as little-endian unsigned 32-bit integers.
    - ``decoded``: ``decoded_bytes``, which ``decode_ids`` would give, to prove nothing is lost.

    A null or empty text has no tokens. Long texts are encoded whole, repeated rows get equal ids,
    an empty table stays empty, and columns that have these names already are replaced.
    """

    def encode(texts: pa.Array) -> pa.StructArray:
        ids, bounds = vocabulary.encode(texts)
        fields = {"token_ids": to_list_array(ids, bounds), "n_tokens": np.diff(bounds)}
        if offsets:
            starts, ends = (
                to_list_array(at, bounds)
                for at in vocabulary.offsets(texts, ids, bounds)
            )
            fields |= {"token_starts": starts, "token_ends": ends}
        if packed:
            fields["packed_ids"] = to_binary_array(ids.astype("<u4"), bounds)
        if decoded:
            fields["decoded_bytes"] = vocabulary.decode(ids, bounds)
        return to_struct_array(**fields)

    wanted = {
        "token_ids array<int>, n_tokens long": True,
        "token_starts array<int>, token_ends array<int>": offsets,
        "packed_ids binary": packed,
        "decoded_bytes binary": decoded,
    }
    schema = ", ".join(fields for fields, is_wanted in wanted.items() if is_wanted)
    return with_struct_fields(documents, sliced_udf(encode, schema)(sanitized_text()))


def decode_ids(rows: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Add the ``decoded_bytes`` and the ``decoded_text`` that each row's ``token_ids`` spell.

    Bytes are joined before they are read as UTF-8, so a character split over tokens comes out
    whole. Where the ids begin or end within one, the bytes keep its part and the text has U+FFFD.
    An id that is null or not in the vocabulary is U+FFFD in both, and no ids give an empty text.
    Repeated rows stay, an empty table stays empty, and columns of these names are replaced.
    """

    def decode(lists: pa.ListArray) -> pa.StructArray:
        ids, bounds = flatten_lists(lists)
        return to_struct_array(
            decoded_bytes=vocabulary.decode(ids.fill_null(-1).to_numpy(), bounds)
        )

    spelled = sliced_udf(decode, "decoded_bytes binary")(
        F.col("token_ids").try_cast("array<int>")
    )
    text = F.make_valid_utf8(F.col("decoded_bytes").cast("string"))
    return with_struct_fields(rows, spelled).withColumn("decoded_text", text)
