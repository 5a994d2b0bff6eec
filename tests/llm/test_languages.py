from dataclasses import replace

import numpy as np
import pytest

from quarterbook.llm import jobs
from quarterbook.llm.languages import PROBES, fit_language_filters, identify_languages
from tests.llm.samples import documents, generate_prose, table
from tests.support import assert_rows, read_table_rows

# Synthetic languages in real scripts, enough of them to need more than one bitmask byte.
ALPHABETS = "abcde cdefg hijkl lmnop αβγδε абвгд אבגדה 日本語文字 àéîõü qrstu".split()
LABELLED_SCHEMA = "doc_id long, text string, lang string"


def generate_language_text(language_index: int, seed: int, n_words: int) -> str:
    return generate_prose(seed, n_words, list(ALPHABETS[language_index]))


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        (i, generate_language_text(i % 10, i, 150), f"l{i % 10}") for i in range(200)
    ]
    noisy_rows = [
        (200, generate_language_text(5, 0, 150), "l0"),
        (201, None, "l1"),
        (202, "abc", None),
    ]
    return fit_language_filters(table(spark, rows + noisy_rows, LABELLED_SCHEMA))


def test_classifies_short_unseen_texts(spark, filters):
    rows = [
        (i, generate_language_text(i % 10, -i, 8).upper(), f"l{i % 10}")
        for i in range(1, 200)
    ]
    predictions = identify_languages(
        table(spark, rows, LABELLED_SCHEMA), filters
    ).collect()
    assert all(
        row.lang_pred == row.lang and 0.6 < row.score <= 1 for row in predictions
    )


def test_corrects_for_false_positives_of_saturated_filter(spark, filters):
    slots = filters.slots.copy()
    false_positive_rates = filters.false_positives.copy()
    slots[np.random.default_rng(0).random(len(slots)) < 0.9, 0] |= 1
    false_positive_rates[0] = (slots[:, 0] & 1).mean() ** PROBES
    half_unknown_df = documents(
        spark,
        [
            (
                1,
                f"{generate_language_text(4, 0, 200)} {generate_prose(0, 200, [*'vwxyz'])}",
            )
        ],
    )
    uncorrected = replace(filters, slots=slots)
    corrected = replace(uncorrected, false_positives=false_positive_rates)
    assert (
        identify_languages(half_unknown_df, uncorrected).first().lang_pred
        == filters.languages[0]
    )
    assert identify_languages(half_unknown_df, corrected).first().lang_pred == "l4"


def test_handles_edge_case_rows_and_long_text_with_misleading_prefix(
    spark, filters, odd_rows
):
    rows = [
        *odd_rows,
        (98, "12 ... 😀"),
        (99, generate_language_text(3, 0, 2000) + generate_language_text(5, 0, 30_000)),
    ]
    predictions = identify_languages(documents(spark, rows), filters).collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    undetermined = {
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    }
    assert undetermined == {(0, 0), (1, 0), (2, 0), (98, 0)}
    assert predictions[-1].lang_pred == "l5"


def test_predictions_are_independent_of_row_order_and_partitioning(spark, filters):
    rows = [
        (doc_id, text)
        for doc_id, text in enumerate(["a", "", "ab cd", "!", "bc", "e"] * 2)
    ]
    single_partition_df = identify_languages(
        documents(spark, rows).coalesce(1), filters
    )
    assert_rows(
        single_partition_df,
        identify_languages(documents(spark, rows[::-1]).repartition(7), filters),
    )


def test_tie_resolves_to_more_frequent_language(spark):
    rows = [(1, "same", "rare"), (2, "same", "usual"), (3, "same", "usual")]
    duplicates_df = table(spark, rows, LABELLED_SCHEMA)
    assert (
        identify_languages(duplicates_df, fit_language_filters(duplicates_df))
        .first()
        .lang_pred
        == "usual"
    )


def test_predicts_undetermined_without_labelled_examples(spark):
    unlabelled_df = table(spark, [(1, "text", None)], LABELLED_SCHEMA)
    predictions_df = identify_languages(
        unlabelled_df, fit_language_filters(unlabelled_df)
    )
    assert_rows(predictions_df.select("lang_pred", "score"), [("und", 0.0)])


def test_job_accuracy_on_held_out_documents(spark, sample_dir):
    lang_by_doc_id = {
        row[0]: row[2] for row in read_table_rows(sample_dir, "documents")
    }
    predictions = jobs.detect_document_languages(spark, sample_dir).collect()
    assert len(predictions) == len(lang_by_doc_id)
    assert (
        np.mean(
            [
                row.lang_pred == lang_by_doc_id[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.98
    )
