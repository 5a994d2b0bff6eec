import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from quarterbook.core.storage import materialize
from quarterbook.llm.token_counts import apply_edits, count_tokens
from tests.llm.brute_force import token_ids
from tests.llm.samples import documents, generate_prose, generate_fuzz_text, table
from tests.support import assert_rows

EDITS_SCHEMA = "edits array<struct<start: long, end: long, replacement: string>>"


def random_edits(rng: random.Random, text: str) -> tuple[list[tuple], str]:
    """Return up to four non-overlapping random edits, occasionally large, and the edited text."""
    offsets = sorted(rng.choices(range(len(text) + 1), k=2 * rng.randint(0, 4)))
    edits = [
        (
            start,
            min(end, start + rng.choice([0, 1, 3, 999])),
            generate_fuzz_text(rng, max_length),
        )
        for start, end in zip(offsets[::2], offsets[1::2])
        for max_length in [rng.choice([0, 2, 2, 400])]
    ]
    for start, end, replacement in reversed(edits):
        text = text[:start] + replacement + text[end:]
    return edits, text


def test_counts_on_edge_case_rows(spark, vocabulary, odd_rows):
    counts_df = count_tokens(documents(spark, odd_rows), vocabulary).select(
        "doc_id", "n_tokens"
    )
    assert_rows(
        counts_df, [(doc_id, len(token_ids(text))) for doc_id, text in odd_rows]
    )


def test_materialized_token_trees_stay_exact_after_repeated_edits(spark, vocabulary):
    rng = random.Random(0)
    texts = [generate_fuzz_text(rng, rng.choice([0, 5, 300])) for _ in range(600)]
    counts_df = materialize(
        count_tokens(documents(spark, enumerate(texts)), vocabulary)
    )
    for _ in range(4):
        edits, texts = zip(*(random_edits(rng, text) for text in texts))
        with_edits_df = counts_df.join(
            table(spark, enumerate(edits), f"doc_id long, {EDITS_SCHEMA}"), "doc_id"
        )
        counts_df = materialize(
            apply_edits(with_edits_df, "edits", vocabulary).drop("edits")
        )
        expected = [
            (doc_id, text, len(token_ids(text))) for doc_id, text in enumerate(texts)
        ]
        assert_rows(counts_df.select("doc_id", "text", "n_tokens"), expected)
    for (tree,) in counts_df.select("token_tree").collect():
        for sums in tree:
            assert sums[1 : len(sums) // 2] == list(
                map(sum, zip(sums[2::2], sums[3::2]))
            )


def test_small_edit_to_long_text_reencodes_few_characters(spark, vocabulary):
    docs_df = table(
        spark,
        [(generate_prose(0, 100_000), [(300_000, 300_004, "x y")])],
        f"text string, {EDITS_SCHEMA}",
    )
    result = apply_edits(count_tokens(docs_df, vocabulary), "edits", vocabulary).first()
    assert result.n_tokens == len(token_ids(result.text))
    assert 0 < result.n_reencoded_chars < 400


def test_handles_edge_case_edits(spark, vocabulary):
    cases = [
        (None, [(0, 0, "new")], "new"),
        ("abcdef", None, "abcdef"),
        ("abcdef", [None, (None, 2, "x"), (1, None, "x")], "abcdef"),
        ("abcdef", [(0, 6, None)], ""),
        ("abcdef", [(99, 100, ">"), (-5, 1, "<")], "<bcdef>"),
        ("abcdef", [(2, 5, "Y"), (1, 3, "X")], "aXYf"),
        ("abcdef", [(3, 3, "2"), (3, 3, "1"), (5, 2, "!")], "abc21de!f"),
    ]
    cases_df = table(spark, cases, f"text string, {EDITS_SCHEMA}, expected string")
    for row in apply_edits(
        count_tokens(cases_df, vocabulary), "edits", vocabulary
    ).collect():
        assert (row.text, row.n_tokens) == (row.expected, len(token_ids(row.expected)))
    assert apply_edits(
        count_tokens(cases_df.limit(0), vocabulary), "edits", vocabulary
    ).isEmpty()


def test_apply_edits_counts_rows_without_token_tree(spark, vocabulary):
    rows = [(doc_id, generate_prose(doc_id), [(5, 9, "x")]) for doc_id in range(9)]
    docs_df = table(spark, rows, f"doc_id long, text string, {EDITS_SCHEMA}")
    partly_counted_df = count_tokens(docs_df, vocabulary).withColumn(
        "token_tree", F.expr("if(doc_id % 2 = 0, token_tree, null)")
    )
    expected = [
        (len(token_ids(text)), len(token_ids(f"{text[:5]}x{text[9:]}")))
        for _, text, _ in rows
    ]
    for input_df in (
        docs_df,
        partly_counted_df,
        docs_df.withColumn("token_tree", F.lit("something else")),
    ):
        edited_df = apply_edits(input_df, "edits", vocabulary)
        assert_rows(edited_df.select("n_tokens_before", "n_tokens"), expected)


def test_rejects_token_tree_from_different_text(spark, vocabulary):
    counts_df = count_tokens(
        table(spark, [("short", [])], f"text string, {EDITS_SCHEMA}"), vocabulary
    )
    with pytest.raises(PythonException, match="does not belong"):
        apply_edits(
            counts_df.withColumn("text", F.lit("longer")), "edits", vocabulary
        ).collect()
