"""Exact, incremental token counts that re-encode only the edited parts of a text.

Each text is split into segments of a few pre-tokens, which can be counted independently. These form
the leaves of a segment tree whose nodes hold the character and token counts of their subtrees. The
tree is a column, so it can be persisted with its text and updated by a later job.
"""

from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.llm.arrays import (
    to_list_array,
    to_struct_array,
    sizes_to_bounds,
    flatten_bytes,
    utf8_char_offsets,
    concat_ranges,
    flatten_lists,
)
from quarterbook.llm.batches import sliced_udf, sanitized_text, with_struct_fields
from quarterbook.llm.byte_bpe import ByteBpe, split_pieces

PIECES_PER_SEGMENT = 16

_TREE_SCHEMA = "struct<chars:array<int>,tokens:array<int>>"
_TOKEN_COUNT_SCHEMA = f"token_tree {_TREE_SCHEMA}, n_tokens long"
_CHARS, _TOKENS = 0, 1


class _SegmentTree:
    """An array-backed segment tree in which column ``i`` of ``sums`` is node ``i``.

    The root is node 1, its children are 2 and 3, and so on. The leaves occupy the second half of
    the array. Their count is a power of two, and any of them may be empty.
    """

    def __init__(self, sums: np.ndarray):
        self.sums = sums

    @classmethod
    def over(cls, segments: np.ndarray) -> "_SegmentTree":
        n_segments = segments.shape[1]
        tree = cls(np.zeros((2, 2 << max(n_segments - 1, 0).bit_length()), np.int32))
        tree._put(0, segments)
        return tree

    @property
    def _first_leaf(self) -> int:
        return self.sums.shape[1] // 2

    def locate(self, position: int) -> tuple[int, int, int]:
        """Return the index, start and end of the leaf at ``position``, clamped to the text."""
        char_count = self.sums[_CHARS].item
        node = 1
        start = 0
        position = min(max(position, 0), char_count(1) - 1)
        while node < self._first_leaf:
            node *= 2
            if position >= start + char_count(node):
                start += char_count(node)
                node += 1
        return node - self._first_leaf, start, start + char_count(node)

    def replace(self, first: int, last: int, segments: np.ndarray) -> None:
        """Replace leaves ``first`` through ``last`` with ``segments``.

        Each leaf takes up to two segments. Later leaves are shifted only if these do not fit.
        """
        n_leaves = last - first + 1
        if segments.shape[1] > 2 * n_leaves:
            leaves = self.sums[:, self._first_leaf :]
            trailing = leaves[:, last + 1 :]
            spliced = np.hstack(
                [leaves[:, :first], segments, trailing[:, trailing[_CHARS] > 0]]
            )
            self.sums = self.over(spliced).sums
        else:
            padded = np.zeros((2, 2 * n_leaves), np.int32)
            step = 2 if segments.shape[1] <= n_leaves else 1
            padded[:, : step * segments.shape[1] : step] = segments
            self._put(first, padded[:, ::2] + padded[:, 1::2])

    def _put(self, first: int, leaves: np.ndarray) -> None:
        """Overwrite the leaves starting at ``first`` and recompute their ancestors' sums."""
        low = self._first_leaf + first
        high = low + leaves.shape[1]
        self.sums[:, low:high] = leaves
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            children = self.sums[:, 2 * low : 2 * high]
            self.sums[:, low:high] = children[:, ::2] + children[:, 1::2]


@dataclass
class _EditRegion:
    """Leaves ``first`` through ``last``, with their character range and the edits within it."""

    first: int
    last: int
    start: int
    end: int
    edits: list[tuple[int, int, str]] = field(default_factory=list)


def _splice_edits(
    text: str, start: int, end: int, edits: list[tuple[int, int, str]]
) -> str:
    parts = []
    for edit_start, edit_end, replacement in edits:
        parts += text[start:edit_start], replacement
        start = edit_end
    return "".join(parts) + text[start:end]


def _find_edited_regions(
    tree: _SegmentTree, length: int, edits: list[dict]
) -> list[_EditRegion]:
    """Return the leaf ranges affected by ``edits``. One character on each side of an edit is
    included, because a segment boundary depends on both adjacent characters.
    """
    regions, cursor = [], 0
    for edit in sorted(edits, key=lambda edit: (edit["start"], edit["end"])):
        start = min(max(edit["start"], cursor), length)
        cursor = min(max(edit["end"], start), length)
        (first, region_start, _), (last, _, region_end) = tree.locate(
            start - 1
        ), tree.locate(cursor)
        if not regions or regions[-1].last < first:
            regions.append(_EditRegion(first, last, region_start, region_end))
        regions[-1].last, regions[-1].end = last, region_end
        regions[-1].edits.append((start, cursor, edit["replacement"]))
    return regions


def _measure_segments(texts: pa.Array, vocabulary: ByteBpe) -> list[np.ndarray]:
    """Return a two-row array for each text: the character and token counts of its segments."""
    pieces, piece_bounds = split_pieces(texts)
    data, byte_bounds = flatten_bytes(pieces)
    segment_counts = -(-np.diff(piece_bounds) // PIECES_PER_SEGMENT)
    piece_offsets = (
        concat_ranges(np.zeros_like(segment_counts), segment_counts)
        * PIECES_PER_SEGMENT
    )
    segment_bounds = np.append(
        np.repeat(piece_bounds[:-1], segment_counts) + piece_offsets, len(pieces)
    )
    _, token_bounds = vocabulary.encode_pieces(pieces)
    sizes = np.diff(
        [
            utf8_char_offsets(data)[byte_bounds[segment_bounds]],
            token_bounds[segment_bounds],
        ]
    )
    return [
        sizes[:, start:stop]
        for start, stop in pairwise(sizes_to_bounds(segment_counts).tolist())
    ]


def _serialize_trees(trees: list[_SegmentTree]) -> dict[str, pa.Array | np.ndarray]:
    chars, tokens = np.hstack([tree.sums for tree in trees])
    bounds = sizes_to_bounds(np.array([tree.sums.shape[1] for tree in trees]))
    return {
        "token_tree": to_struct_array(
            chars=to_list_array(chars, bounds), tokens=to_list_array(tokens, bounds)
        ),
        "n_tokens": tokens[bounds[:-1] + 1].astype(np.int64),
    }


def _build_trees(texts: pa.Array, vocabulary: ByteBpe) -> list[_SegmentTree]:
    return list(map(_SegmentTree.over, _measure_segments(texts, vocabulary)))


def _load_or_build_trees(
    texts: pa.Array, stored: pa.StructArray, vocabulary: ByteBpe
) -> list[_SegmentTree]:
    """Deserialize the ``stored`` trees and build new ones for texts that have none."""
    (chars, bounds), (tokens, _) = map(flatten_lists, stored.flatten())
    sums = np.vstack([chars, tokens])
    new_trees = iter(_build_trees(texts.filter(np.diff(bounds) == 0), vocabulary))
    trees = [
        _SegmentTree(sums[:, start:stop]) if stop > start else next(new_trees)
        for start, stop in pairwise(bounds.tolist())
    ]
    if [tree.sums[_CHARS, 1] for tree in trees] != pc.utf8_length(texts).to_pylist():
        raise ValueError(
            "A token_tree does not belong to its text. Count the tokens again."
        )
    return trees


def _count_tokens_batch(texts: pa.Array, vocabulary: ByteBpe) -> pa.StructArray:
    return to_struct_array(**_serialize_trees(_build_trees(texts, vocabulary)))


def _apply_edits_batch(
    column: pa.Array, stored: pa.StructArray, edits: pa.ListArray, vocabulary: ByteBpe
) -> pa.StructArray:
    texts = column.to_pylist()
    trees = _load_or_build_trees(column, stored, vocabulary)
    n_tokens_before = np.array([tree.sums[_TOKENS, 1] for tree in trees], np.int64)
    dirty_regions = []
    region_texts = []
    n_reencoded_chars = np.zeros(len(texts), np.int64)
    for row, (text, tree, row_edits) in enumerate(zip(texts, trees, edits.to_pylist())):
        regions = _find_edited_regions(tree, len(text), row_edits or [])
        replacements = [
            (r.start, r.end, _splice_edits(text, r.start, r.end, r.edits))
            for r in regions
        ]
        texts[row] = _splice_edits(text, 0, len(text), replacements)
        dirty_regions += [(tree, region) for region in regions]
        region_texts += [region_text for _, _, region_text in replacements]
        n_reencoded_chars[row] = sum(
            len(region_text) for _, _, region_text in replacements
        )
    new_segments = _measure_segments(pa.array(region_texts, pa.string()), vocabulary)
    # Update from right to left, because a replacement may shift the indices of later leaves.
    for (tree, region), segments in zip(
        reversed(dirty_regions), reversed(new_segments)
    ):
        tree.replace(region.first, region.last, segments)
    updated_fields = {"text": pa.array(texts, pa.string())} | _serialize_trees(trees)
    return to_struct_array(
        **updated_fields,
        n_tokens_before=n_tokens_before,
        n_reencoded_chars=n_reencoded_chars,
    )


def count_tokens(documents: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Add an ``n_tokens`` column and the ``token_tree`` column that ``apply_edits`` maintains.

    Null or empty text has 0 tokens. Long texts are counted in full, duplicate rows get identical
    counts, empty input returns an empty DataFrame, and existing columns with the same names are
    overwritten.
    """
    count_udf = sliced_udf(
        partial(_count_tokens_batch, vocabulary=vocabulary), _TOKEN_COUNT_SCHEMA
    )
    return with_struct_fields(documents, count_udf(sanitized_text()))


def apply_edits(
    documents: DataFrame, edits: Column | str, vocabulary: ByteBpe
) -> DataFrame:
    """Edit the output of ``count_tokens``, updating ``text``, ``token_tree`` and ``n_tokens``.

    ``edits`` is an array of structs with ``start``, ``end`` and ``replacement``; all offsets refer
    to the text before editing. Only the affected segments are re-encoded. ``n_reencoded_chars``
    reports their total length and ``n_tokens_before`` holds the previous count. The result can be
    edited again. Rows without a tree have one built in the same pass.

    Edits are applied in order of start, then end, then array position. Out-of-range offsets are
    clamped to the text, and an edit that overlaps an earlier one starts where that one ends. Edits
    with a null start or end are ignored, a null replacement deletes the range, and a null array is
    a no-op. Null text is treated as empty. Duplicate rows are preserved, and empty input returns an
    empty DataFrame. The job fails if a tree was built for a text of a different length.
    """

    def normalize_edit(edit: Column) -> Column:
        return F.struct(
            edit.start.cast("long").alias("start"),
            edit.end.cast("long").alias("end"),
            F.make_valid_utf8(F.coalesce(edit.replacement, F.lit(""))).alias(
                "replacement"
            ),
        )

    valid_edits = F.filter(
        edits, lambda edit: edit.start.isNotNull() & edit.end.isNotNull()
    )
    edit_udf = sliced_udf(
        partial(_apply_edits_batch, vocabulary=vocabulary),
        f"text string, {_TOKEN_COUNT_SCHEMA}, n_tokens_before long, n_reencoded_chars long",
    )
    trees = (
        F.col("token_tree")
        if ("token_tree", _TREE_SCHEMA) in documents.dtypes
        else F.lit(None)
    )
    return with_struct_fields(
        documents,
        edit_udf(
            sanitized_text(),
            trees.cast(_TREE_SCHEMA),
            F.transform(valid_edits, normalize_edit),
        ),
    )
