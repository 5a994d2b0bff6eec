import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarterbook.llm import jobs
from quarterbook.llm.decontamination import decontaminate
from quarterbook.llm.suffix_automaton import BenchmarkItem, SuffixAutomaton
from quarterbook.llm.window_sieve import BYTES_PER_WINDOW, NgramBloomFilter
from quarterbook.llm.words import NOT_PUNCTUATION, split_words
from tests.llm.brute_force import build_item_windows, find_contamination, sha256
from tests.llm.samples import make_benchmark_df, documents, generate_prose
from tests.support import assert_rows, read_table_rows


def random_letters(
    rng: random.Random, min_length: int, max_length: int, alphabet: str = "abc"
) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))


@pytest.mark.parametrize("seed", range(20))
def test_suffix_automaton_finds_longest_match_at_each_position(seed):
    rng = random.Random(seed)
    items = ["abc", *(random_letters(rng, 1, 15) for _ in range(8))]
    text = random_letters(rng, 80, 80)
    automaton = SuffixAutomaton([BenchmarkItem(None, item, 1) for item in items])
    word_ids = list(map(automaton.vocabulary.to_pylist().index, text))
    expected = [
        max(
            size
            for size in range(end + 1)
            if any(text[end - size : end] in item for item in items)
        )
        for end in range(1, len(text) + 1)
    ]
    assert [length for _, length in automaton.longest_matches(word_ids)] == expected


@pytest.mark.parametrize(
    "min_words, coverage, block_words",
    [(6, 1.0, 10_000), (7, 0.6, 10_000), (6, 1.0, 100)],
)
def test_hits_match_brute_force(spark, min_words, coverage, block_words):
    rng = random.Random(1)
    items = [(item_id, " ".join(random_letters(rng, 4, 14))) for item_id in range(20)]
    items.append((20, " ".join(random_letters(rng, 130, 130))))
    rows = [
        (doc_id, ", ".join(random_letters(rng, 0, 40, "aabbcCd")))
        for doc_id in range(400)
    ]
    results = decontaminate(
        documents(spark, rows),
        make_benchmark_df(spark, items),
        min_words,
        coverage,
        0.5,
        block_words,
    ).collect()
    windows = build_item_windows(items, min_words, coverage)
    assert (
        len(results) == len(rows)
        and 50 < sum(row.contaminated for row in results) < 380
    )
    for row in results:
        assert (row.n_words, row.n_hit, row.item_ids) == find_contamination(
            row.text, windows
        )
        assert find_contamination(row.clean_text, windows)[1] == 0


@pytest.mark.parametrize("bytes_per_window", [BYTES_PER_WINDOW, 1])
def test_bloom_filter_has_no_false_negatives_and_false_positives_only_when_undersized(
    bytes_per_window,
):
    rng = random.Random(2)
    items = [
        BenchmarkItem(None, random_letters(rng, 7, 30, "abcdé"), 4 + i % 4)
        for i in range(20)
    ]
    texts = [random_letters(rng, 0, 12, "abcdé") for _ in range(3000)]
    windows = {
        words[i : i + size]
        for _, words, size in items
        for i in range(len(words) - size + 1)
    }
    bloom_filter = NgramBloomFilter(
        [items[:3], [], items[3:]], bytes_per_window * len(windows)
    )
    is_candidate = bloom_filter.suspects(
        split_words(pa.array(map(" ".join, texts)), NOT_PUNCTUATION)
    )
    contaminated = [
        i for i, text in enumerate(texts) if any(window in text for window in windows)
    ]
    assert len(contaminated) > 100 and is_candidate[contaminated].all()
    assert (is_candidate.sum() == len(contaminated)) == (
        bytes_per_window == BYTES_PER_WINDOW
    )


@pytest.mark.parametrize("max_sieve_bytes", [1 << 20, 1])
def test_multi_block_output_matches_single_block(
    spark, odd_rows, without_broadcasts, max_sieve_bytes
):
    rng = random.Random(3)
    benchmark_df = make_benchmark_df(
        spark, [(i, " ".join(random_letters(rng, 3, 12))) for i in range(12)]
    )
    rows = [(None, " ".join(random_letters(rng, 0, 40))) for _ in range(100)] * 2
    docs_df = documents(spark, odd_rows + rows).withColumns(
        {"LEAKS": F.lit(1), "a.b": F.lit(2)}
    )
    multi_block_df = decontaminate(
        docs_df, benchmark_df, 5, block_words=40, max_sieve_bytes=max_sieve_bytes
    )
    single_block_df = decontaminate(docs_df, benchmark_df, 5)
    assert multi_block_df.dtypes == single_block_df.dtypes
    assert_rows(multi_block_df, single_block_df)


def test_multi_block_run_scans_corpus_twice(spark):
    read_count = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def count_reads(text):
        read_count.add(1)
        return text

    rows = [(doc_id, generate_prose(doc_id, 30)) for doc_id in range(50)]
    docs_df = documents(spark, rows).withColumn(
        "text", count_reads.asNondeterministic()("text")
    )
    results = decontaminate(
        docs_df, make_benchmark_df(spark, rows[:5]), block_words=30
    ).collect()
    assert sorted(row.doc_id for row in results if row.contaminated) == list(range(5))
    assert len(results) == len(rows) and read_count.value == 2 * len(rows)


@pytest.mark.parametrize("block_words", [500_000, 8000])
def test_benchmark_items_are_not_streamed_to_driver(spark, monkeypatch, block_words):
    rows = [(doc_id, generate_prose(doc_id, 500)) for doc_id in range(60)]
    docs_df = documents(spark, rows)
    benchmark_df = make_benchmark_df(spark, rows[:40])
    monkeypatch.setattr(type(benchmark_df), "toLocalIterator", None)
    contaminated_df = decontaminate(
        docs_df, benchmark_df, block_words=block_words
    ).filter("contaminated")
    assert_rows(
        contaminated_df.select("item_ids", "n_hit"),
        [([str(i)], 500) for i in range(40)],
    )


def test_spark_job_count_is_independent_of_block_count(spark):
    sc = spark.sparkContext
    rows = [(doc_id, generate_prose(doc_id, 30)) for doc_id in range(8)]

    def count_jobs(blocks: int) -> int:
        sc.setLocalProperty("spark.jobGroup.id", f"{blocks} blocks")
        try:
            decontaminate(
                documents(spark, rows),
                make_benchmark_df(spark, rows[:blocks]),
                block_words=30,
            )
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(f"{blocks} blocks"))

    assert count_jobs(8) == count_jobs(2)


def test_removes_only_contaminated_spans(spark):
    item = "one two three four five six seven eight nine ten eleven"
    texts = [
        "Très 😀 bien: ONE, two three four five\nsix seven eight nine ten! "
        + "And so on. " * 3,
        "one two three four five six seven eight nine",
        f"{item}.",
    ]
    result_df = decontaminate(
        documents(spark, enumerate(texts)), make_benchmark_df(spark, [(7, item)])
    )
    assert_rows(
        result_df.select("clean_text", "longest_match", "kept"),
        [
            ("Très 😀 bien:  … ! " + "And so on. " * 3, 10, True),
            (texts[1], 0, True),
            (" … .", 11, False),
        ],
    )


@pytest.mark.parametrize(
    "items",
    [
        [],
        [(1, None), (2, ""), (3, "?!")],
        [
            (10, "one"),
            (9, "ONE"),
            (9, "a b"),
            (9, "a b"),
            (None, "same"),
            (4, generate_prose(0, 900)),
        ],
    ],
)
def test_handles_edge_case_rows_and_benchmark_items(spark, odd_rows, items):
    result_df = decontaminate(
        documents(spark, odd_rows), make_benchmark_df(spark, items)
    )
    expected = [
        (doc_id, *find_contamination(text, build_item_windows(items)))
        for doc_id, text in odd_rows
    ]
    assert_rows(result_df.select("doc_id", "n_words", "n_hit", "item_ids"), expected)


def test_job_matches_brute_force(spark, sample_dir, sample_texts):
    windows = build_item_windows(read_table_rows(sample_dir, "benchmark"))
    expected = [
        (doc_id, n_words, n_hit, len(item_ids), sha256(",".join(item_ids)), n_hit > 0)
        for doc_id, text in sample_texts.items()
        for n_words, n_hit, item_ids in [find_contamination(text, windows)]
    ]
    assert any(row[-1] for row in expected)
    assert_rows(
        jobs.find_benchmark_leaks(spark, sample_dir).drop("longest_match"), expected
    )
