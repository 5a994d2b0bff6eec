"""Column expressions that find, merge and mask text spans in the JVM.

A span is a struct with a ``start`` and an ``end``. None of these expressions rescans the text for
each span, so they remain efficient on long texts with many spans.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java strips a leading BOM when decoding, so prepend one to each piece to preserve its content.
_UTF32_BOM = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda acc, x: acc + x)


def prefix_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an integer array.

    Appending to an array copies it, so the sums are computed in blocks of about sqrt(n) elements,
    each offset by the total of the preceding blocks.
    """

    def running_sums(offset: Column, block: Column) -> Column:
        return F.aggregate(
            block,
            F.array(offset).cast("array<int>"),
            lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x)),
        )

    def split_into_blocks(values: Column) -> Column:
        block_size = F.sqrt(F.size(values)).cast("int") + 1
        starts = F.sequence(F.lit(1), F.size(values) + 1, block_size)
        return F.transform(starts, lambda start: F.slice(values, start, block_size))

    def accumulate_blocks(blocks: Column) -> Column:
        offsets = F.slice(
            running_sums(F.lit(0), F.transform(blocks, total)), 1, F.size(blocks)
        )
        return F.zip_with(
            offsets,
            blocks,
            lambda offset, block: F.slice(
                running_sums(offset, block), 2, F.size(block)
            ),
        )

    return F.flatten(let(let(numbers, split_into_blocks), accumulate_blocks))


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern`` as spans with a ``value`` field.

    The pattern must not match the empty string.
    """

    def make_span(value: Column, end: Column) -> Column:
        start = end - F.length(value)
        return F.struct(start.alias("start"), end.alias("end"), value.alias("value"))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, F.size(matches) + 1), 1, F.size(matches))
        end_deltas = F.zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        spans = F.zip_with(matches, prefix_sums(end_deltas), make_span)
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _find_gaps(starts: Column, ends: Column, length: Column) -> Column:
    """Return the ranges within ``length`` positions that no span covers.

    With starts and ends sorted independently, a gap occurs wherever an end precedes the next start.
    The first and last gaps are always included, even if empty.
    """
    gaps = F.zip_with(
        F.array_prepend(F.sort_array(ends), 0),
        F.concat(F.sort_array(starts), F.array(length.cast("int"))),
        lambda start, end: F.struct(start.alias("start"), (end - start).alias("size")),
    )
    return F.filter(
        gaps, lambda gap, i: (gap.size > 0) | (i == 0) | (i == F.size(starts))
    )


def count_covered_positions(starts: Column, ends: Column, length: Column) -> Column:
    """Count how many of the ``length`` positions are covered by at least one span."""
    return length - total(_find_gaps(starts, ends, length).size)


def mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace each contiguous range covered by ``spans`` with ``mask``. Spans may overlap."""

    def extract_unmasked(utf32_bytes: Column) -> Column:
        def decode_gap(gap: Column) -> Column:
            content = F.substring(utf32_bytes, 4 * gap.start + 1, 4 * gap.size)
            return F.decode(F.concat(F.lit(_UTF32_BOM), content), "UTF-32")

        return F.transform(
            _find_gaps(spans.start, spans.end, F.length(text)), decode_gap
        )

    # Indexing UTF-8 requires a scan from the start; fixed-width UTF-32 allows random access.
    masked_text = F.array_join(let(F.encode(text, "UTF-32"), extract_unmasked), mask)
    return F.when(F.size(spans) > 0, masked_text).otherwise(text)
