"""Detect and remove passages of benchmark items from training texts.

Texts are compared word by word, ignoring case, punctuation and whitespace. The corpus is not
shuffled: the items are shipped to it as a ``SuffixAutomaton`` of bounded size. If they need several
automata, an ``NgramBloomFilter`` first selects the candidate texts to scan. Both structures are
built on the executors.
"""

import math
import pickle
import re
import string
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.core.joins import lookup_join
from quarterbook.core.storage import checkpoint, materialize
from quarterbook.llm import spans
from quarterbook.llm.arrays import (
    to_list_array,
    to_struct_array,
    utf8_char_offsets,
    flatten_lists,
)
from quarterbook.llm.batches import (
    sliced_udf,
    iter_slices,
    temp_column_name,
    sanitized_text,
    with_struct_fields,
)
from quarterbook.llm.suffix_automaton import BenchmarkItem, SuffixAutomaton
from quarterbook.llm.window_sieve import (
    BYTES_PER_WINDOW,
    PAGE_SCHEMA,
    NgramBloomFilter,
    merge_pages,
)
from quarterbook.llm.words import NOT_PUNCTUATION, TokenizedTexts, split_words

# The ellipsis is tokenized as its own word, so the words on either side cannot form a new match.
REMOVAL_MARKER = " … "

_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_FINDINGS_SCHEMA = (
    "n_words long, longest_match long, item_ids array<string>,"
    " leaks array<struct<start: int, end: int, start_word: int, end_word: int>>"
)

# Items are partitioned by row count rather than by length, so leave headroom in each task's block.
_BLOCK_FILL_RATIO = 0.9
# Bytes of text per bundle. An automaton is deserialized once per bundle.
_BUNDLE_BYTES = 16 << 20

_Batches = Iterable[pa.RecordBatch]
_BlockSplitter = Callable[[_Batches], Iterator[list[BenchmarkItem]]]


def _split_items_into_blocks(
    batches: _Batches, min_words: int, min_coverage: float, block_words: int
) -> Iterator[list[BenchmarkItem]]:
    """Split a partition's items into one or more blocks of at most ``block_words`` words.

    An item longer than a block is split into chunks that overlap by one word less than its window
    size, so that every window is fully contained in a chunk.
    """
    block, word_count = [], 0
    for item_id, text in (
        row.values() for batch in batches for row in batch.to_pylist()
    ):
        words = _WORD_PATTERN.findall(text.translate(_ASCII_LOWER))
        window_size = max(min(min_words, math.ceil(min_coverage * len(words))), 1)
        for start in range(
            0, len(words) - window_size + 1, block_words - window_size + 1
        ):
            chunk = words[start : start + block_words]
            if word_count + len(chunk) > block_words:
                yield block
                block, word_count = [], 0
            block.append(BenchmarkItem(item_id, chunk, window_size))
            word_count += len(chunk)
    yield block


def _build_leak_spans(
    words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    """Merge the windows from ``starts`` to ``ends`` into spans per text. ``ends`` must be sorted."""
    starts = np.sort(starts)
    is_span_start = starts >= np.append(0, ends[:-1])
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    rows = np.searchsorted(words.bounds, starts, "right") - 1
    char_offsets = utf8_char_offsets(words.data)
    text_starts = char_offsets[words.text_bounds[rows]]
    fields = {
        "start": char_offsets[words.starts[starts]] - text_starts,
        "end": char_offsets[words.ends[ends - 1]] - text_starts,
        "start_word": starts - words.bounds[rows],
        "end_word": ends - words.bounds[rows],
    }
    records = to_struct_array(
        **{name: values.astype(np.int32) for name, values in fields.items()}
    )
    return to_list_array(records, np.searchsorted(starts, words.bounds))


def _scan_texts(texts: pa.Array, automaton: SuffixAutomaton) -> pa.StructArray:
    words = split_words(pc.ascii_lower(texts), NOT_PUNCTUATION)
    word_ids, distinct_words = words.numbered()
    vocab_ids = (
        pc.index_in(distinct_words, automaton.vocabulary)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    ends, window_ids, match_lengths = automaton.occurrences(
        vocab_ids[word_ids], words.bounds
    ).T
    rows = np.searchsorted(words.bounds, ends) - 1
    longest_match = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_match, rows, match_lengths)
    row_window_keys = np.unique(rows << 32 | window_ids)
    item_ids, bounds = flatten_lists(
        automaton.window_items.take(row_window_keys & 0xFFFFFFFF)
    )
    pairs = pa.table(
        {"row": np.repeat(row_window_keys >> 32, np.diff(bounds)), "item_id": item_ids}
    )
    pairs = (
        pairs.group_by(pairs.column_names, use_threads=False)
        .aggregate([])
        .sort_by("row")
    )
    item_bounds = np.searchsorted(pairs["row"], np.arange(len(texts) + 1))
    return to_struct_array(
        n_words=np.diff(words.bounds),
        longest_match=longest_match,
        item_ids=to_list_array(pairs["item_id"].combine_chunks(), item_bounds),
        leaks=_build_leak_spans(
            words, ends - np.asarray(automaton.window_lengths)[window_ids], ends
        ),
    )


def _findings_column(automaton: SuffixAutomaton) -> Column:
    return sliced_udf(partial(_scan_texts, automaton=automaton), _FINDINGS_SCHEMA)(
        sanitized_text()
    )


def _build_automata(
    items: DataFrame, split_blocks: _BlockSplitter, tasks: int
) -> DataFrame:
    """Return one row per block, holding its pickled ``automaton``."""

    def build_partition(batches: _Batches) -> _Batches:
        for block in split_blocks(batches):
            yield pa.record_batch(
                {"automaton": [cloudpickle.dumps(SuffixAutomaton(block))]}
            )

    return items.repartition(tasks).mapInArrow(build_partition, "automaton binary")


def _build_prefilter(
    items: DataFrame, split_blocks: _BlockSplitter, tasks: int, size_bytes: int
) -> NgramBloomFilter:
    """Build a Bloom filter over all items by merging per-partition filters page by page."""

    def build_partition(batches: _Batches) -> _Batches:
        return NgramBloomFilter(split_blocks(batches), size_bytes).pages()

    partitioned = items.repartition(
        min(tasks, items.sparkSession.sparkContext.defaultParallelism)
    )
    pages = (
        partitioned.mapInArrow(build_partition, PAGE_SCHEMA)
        .groupBy("start")
        .applyInArrow(merge_pages, PAGE_SCHEMA)
    )
    bloom_filter = NgramBloomFilter([], size_bytes)
    for page in pages.collect():
        bloom_filter.add_page(*page)
    return bloom_filter


def _text_digest() -> Column:
    return F.unhex(F.sha2(sanitized_text(), 256))


def _bundle_texts(batches: _Batches) -> _Batches:
    for batch in batches:
        for rows in iter_slices(batch["text"], _BUNDLE_BYTES):
            texts = to_struct_array(key=batch["key"][rows], text=batch["text"][rows])
            yield pa.record_batch(
                {"bundle": to_list_array(texts, np.array([0, len(texts)]))}
            )


def _scan_bundles(batches: _Batches) -> _Batches:
    for batch in batches:
        for bundle, pickled in zip(batch["bundle"], batch["automaton"]):
            automaton, (keys, texts) = (
                pickle.loads(pickled.as_buffer()),
                bundle.values.flatten(),
            )
            for rows in iter_slices(texts):
                findings = pa.RecordBatch.from_struct_array(
                    _scan_texts(texts[rows], automaton)
                )
                has_leak = pc.greater(findings["longest_match"], 0)
                yield findings.append_column("key", keys[rows]).filter(has_leak)


def _find_contaminated_texts(documents: DataFrame, automata: DataFrame) -> DataFrame:
    """Materialize each automaton's findings for the texts it matches, keyed by text digest.

    All blocks run in a single job, with one task per pair of text partition and block partition.
    """
    texts = documents.select(
        _text_digest().alias("key"), sanitized_text().alias("text")
    )
    bundles = texts.mapInArrow(
        _bundle_texts, "bundle array<struct<key: binary, text: string>>"
    )
    pairs = bundles.crossJoin(checkpoint(automata).hint("shuffle_replicate_nl"))
    return materialize(
        pairs.mapInArrow(_scan_bundles, f"{_FINDINGS_SCHEMA}, key binary").drop(
            "n_words"
        )
    )


def _merge_overlapping_leaks(leaks: Column) -> Column:
    """Sort the leak spans from several blocks and merge those that overlap.

    With starts and ends sorted independently, a new span begins wherever an end is at or before the
    next start.
    """

    def combine_spans(first: Column, last: Column) -> Column:
        return first.withField("end", last.end).withField("end_word", last.end_word)

    def merge_sorted(starts: Column, ends: Column) -> Column:
        def is_span_start(i: Column) -> Column:
            return F.coalesce(
                F.get(ends, i - 1).end <= F.get(starts, i).start, F.lit(True)
            )

        span_starts = F.filter(starts, lambda _, i: is_span_start(i))
        return F.zip_with(
            span_starts,
            F.filter(ends, lambda _, i: is_span_start(i + 1)),
            combine_spans,
        )

    sorted_ends = F.sort_array(
        F.transform(leaks, lambda leak: leak.dropFields("start", "start_word"))
    )
    return spans.let(
        F.sort_array(leaks),
        lambda starts: spans.let(sorted_ends, partial(merge_sorted, starts)),
    )


def _join_block_findings(scanned: DataFrame, block_findings: DataFrame) -> DataFrame:
    """Aggregate the per-block findings from ``_find_contaminated_texts`` and join them to ``scanned``."""
    key_col = temp_column_name()
    findings_col = temp_column_name()
    aggregations = {
        "longest_match": F.max("longest_match"),
        "item_ids": F.flatten(F.collect_set("item_ids")),
        "leaks": spans.let(F.flatten(F.collect_set("leaks")), _merge_overlapping_leaks),
    }
    findings_struct = F.struct(
        *(value.alias(name) for name, value in aggregations.items())
    )
    aggregated = (
        block_findings.groupBy("key").agg(findings_struct).toDF(key_col, findings_col)
    )
    joined = lookup_join(
        scanned.withColumn(key_col, _text_digest()),
        aggregated,
        [key_col],
        spread_by=["doc_id"],
    )
    merged_columns = {
        name: F.coalesce(F.col(findings_col)[name], name) for name in aggregations
    }
    return joined.withColumns(merged_columns).drop(key_col, findings_col)


def _apply_prefilter(texts: pa.Array, sieve: NgramBloomFilter) -> pa.BooleanArray:
    return pa.array(sieve.suspects(split_words(pc.ascii_lower(texts), NOT_PUNCTUATION)))


def _count_words(benchmark: DataFrame) -> int:
    word_count = F.regexp_count(F.lower(sanitized_text()), F.lit(_WORD_PATTERN.pattern))
    return benchmark.agg(F.sum(word_count)).first()[0] or 0


def _scan_in_blocks(
    documents: DataFrame, automata: DataFrame, sieve: NgramBloomFilter
) -> DataFrame:
    """Materialize the rows that pass the Bloom filter, and scan only those against each block."""
    is_candidate = sliced_udf(partial(_apply_prefilter, sieve=sieve), "boolean")(
        sanitized_text()
    )
    candidates = materialize(documents.filter(is_candidate))
    block_findings = _find_contaminated_texts(candidates, automata)
    no_findings = _findings_column(SuffixAutomaton([]))
    non_candidates = with_struct_fields(documents.filter(~is_candidate), no_findings)
    return non_candidates.union(
        _join_block_findings(
            with_struct_fields(candidates, no_findings), block_findings
        )
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    min_coverage: float = 1.0,
    max_hit_share: float = 0.5,
    block_words: int = 500_000,
    max_sieve_bytes: int = 128 << 20,
) -> DataFrame:
    """Find and remove passages of ``documents`` that match ``benchmark`` (``item_id``, ``text``).

    Texts are split into words on ASCII whitespace and punctuation, with A-Z lower-cased. A word
    sequence that also occurs in an item is a leak if it has at least ``min_words`` words, or covers
    at least the fraction ``min_coverage`` of the item. Adds these columns:

    - ``leaks``: the leaked spans in order, as character and word offsets;
    - ``n_words``, ``n_hit``, ``longest_match``: word counts of the text, its leaks and its longest match;
    - ``item_ids``: the ids of the leaked items, as sorted strings;
    - ``contaminated``: whether the text has any leak;
    - ``clean_text``: the text with each leak replaced by ``REMOVAL_MARKER``;
    - ``kept``: false if the fraction of leaked words exceeds ``max_hit_share``.

    Each automaton holds at most ``block_words`` words. A larger benchmark gives the same matches in
    two scans of the corpus, regardless of the number of blocks, because the blocks only scan texts
    that pass a Bloom filter of at most ``max_sieve_bytes``. Beyond one benchmark word per four of
    those bytes, the filter's false positive rate rises.

    A null or empty text has no words and is kept, and a null or empty item matches nothing. Items
    that share an id count as one, and matches of an item with a null id are removed but not listed.
    Long texts and items are not truncated, and duplicate rows get identical results. An empty
    benchmark matches nothing, an empty input gives an empty output, and existing columns with these
    names are overwritten.
    """
    if not (0 < min_words <= block_words and 0 < min_coverage <= 1):
        raise ValueError("Need 0 < min_words <= block_words and 0 < min_coverage <= 1.")
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitized_text().alias("text")
    )
    split_blocks = partial(
        _split_items_into_blocks,
        min_words=min_words,
        min_coverage=min_coverage,
        block_words=block_words,
    )
    word_count = _count_words(items)
    if word_count > block_words:
        tasks = math.ceil(word_count / (_BLOCK_FILL_RATIO * block_words))
        bloom_filter = _build_prefilter(
            items,
            split_blocks,
            tasks,
            min(BYTES_PER_WINDOW * word_count, max_sieve_bytes),
        )
        scanned = _scan_in_blocks(
            documents, _build_automata(items, split_blocks, tasks), bloom_filter
        )
    elif word_count:
        (row,) = _build_automata(items, split_blocks, tasks=1).collect()
        scanned = with_struct_fields(
            documents, _findings_column(pickle.loads(row.automaton))
        )
    else:
        scanned = with_struct_fields(documents, _findings_column(SuffixAutomaton([])))
    leaks = F.col("leaks")
    return scanned.withColumns(
        {
            "item_ids": F.sort_array(F.array_distinct("item_ids")),
            "n_hit": spans.count_covered_positions(
                leaks.start_word, leaks.end_word, F.col("n_words")
            ),
            "contaminated": F.size(leaks) > 0,
            "clean_text": spans.mask_spans(sanitized_text(), leaks, REMOVAL_MARKER),
        }
    ).withColumn("kept", F.col("n_hit") <= max_hit_share * F.col("n_words"))
