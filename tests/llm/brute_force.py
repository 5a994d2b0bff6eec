"""Naive Python reference implementations of the corpus operators."""

import base64
import hashlib
import math
import re
import struct
from collections import Counter
from functools import cache
from pathlib import Path

import tiktoken
import xxhash

from quarterbook.llm.byte_bpe import resolve_vocabulary_path

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def build_ngrams(items: list, n: int) -> list[tuple]:
    return [tuple(items[start : start + n]) for start in range(len(items) - n + 1)]


def compute_quality_counts(text: str | None) -> tuple:
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngram_counts = Counter(build_ngrams(doc_words, 3))
    repeated_positions = {
        pos + i
        for pos, ngram in enumerate(build_ngrams(doc_words, 3))
        if ngram_counts[ngram] > 1
        for i in range(3)
    }
    return (
        len(doc_words),
        sum(map(len, doc_words)),
        sum(map((text or "").count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(doc_words) < 50 or 100 * len(repeated_positions) > 50 * len(doc_words),
    )


@cache
def _load_encoding(file_name: str) -> tiktoken.Encoding:
    lines = map(
        bytes.split, Path(resolve_vocabulary_path(file_name)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def token_ids(text: str | None, file_name: str = "byte_bpe_50k.tiktoken") -> list[int]:
    return _load_encoding(file_name).encode_ordinary(text or "")


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def split_normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def build_item_windows(
    items: list[tuple], min_words: int = 10, coverage: float = 1
) -> dict[tuple, set]:
    windows = {}
    for item_id, text in items:
        if item_words := split_normalized_words(text):
            for ngram in build_ngrams(
                item_words, min(min_words, math.ceil(coverage * len(item_words)))
            ):
                windows.setdefault(ngram, set()).add(item_id)
    return windows


def find_contamination(
    text: str | None, windows: dict[tuple, set]
) -> tuple[int, int, list[str]]:
    """Return the word count, the contaminated word count and the matching benchmark item ids."""
    doc_words = split_normalized_words(text)
    matched_positions = set()
    item_ids = set()
    for length in set(map(len, windows)):
        for pos, ngram in enumerate(build_ngrams(doc_words, length)):
            if ngram in windows:
                matched_positions.update(range(pos, pos + length))
                item_ids |= windows[ngram]
    return len(doc_words), len(matched_positions), sorted(map(str, item_ids - {None}))


def simhash(text: str | None) -> int:
    doc_words = words(lower(text))
    shingles = build_ngrams(doc_words, min(3, len(doc_words))) if doc_words else []
    hash_bits = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    majority_bits = [
        2 * column.count("1") > len(hash_bits) for column in zip(*hash_bits)
    ]
    return sum(is_set << 63 - pos for pos, is_set in enumerate(majority_bits))


def find_connected_components(
    fingerprints: dict[int, int], max_distance: int = 3
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component, using all-pairs Hamming distance."""
    component_ids = {}
    for root_id in sorted(fingerprints):
        frontier = [] if root_id in component_ids else [root_id]
        while frontier:
            fingerprint = fingerprints[frontier.pop()]
            for other_id, other_fingerprint in fingerprints.items():
                if (
                    other_id not in component_ids
                    and ((fingerprint ^ other_fingerprint) % 2**64).bit_count()
                    <= max_distance
                ):
                    component_ids[other_id] = root_id
                    frontier.append(other_id)
    return component_ids


def find_known_secrets(text: str | None) -> list[tuple[str, int, int]]:
    keywords = "password|passwd|secret|token|api_?key"
    assignment_pattern = (
        rf"""({keywords})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    )
    rules = [
        ("assign", re.compile(assignment_pattern, re.ASCII | re.IGNORECASE), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    secrets = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(secrets, key=lambda secret: secret[1])


def peak_entropy(candidate: str, window_size: int) -> float:
    return max(
        -sum(
            count / window_size * math.log2(count / window_size)
            for count in Counter(window).values()
        )
        for window in build_ngrams(list(candidate), window_size)
    )
