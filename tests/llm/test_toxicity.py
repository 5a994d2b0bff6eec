"""Tests for the toxicity classifier. All labelled comments are synthetic, about fictional groups."""

import random
import zlib
from itertools import combinations

import numpy as np
import pytest

from quarterbook.llm import jobs
from quarterbook.llm.factorization import FactorizationMachine
from quarterbook.llm.fitting import sample_labelled_documents, sigmoid
from quarterbook.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.samples import documents, generate_prose, table
from tests.support import read_table_rows

LABELLED_SCHEMA = "doc_id long, text string, toxic int"


def generate_labelled_comments(count: int) -> list[tuple]:
    """Generate comments whose label depends on a (group, word) interaction.

    Each word is toxic for one group and harmless for the other, so no single word is predictive.
    """
    rng = random.Random(count)
    cases = [
        ("zorbs", "slimy", 1),
        ("zorbs", "rusty", 0),
        ("klanks", "rusty", 1),
        ("klanks", "slimy", 0),
    ]
    return [
        (doc_id, f"{group} {generate_prose(rng.random(), 6)} {word}", toxic)
        for doc_id, (group, word, toxic) in enumerate(rng.choices(cases, k=count))
    ]


def test_fast_pairwise_interactions_match_naive_sum():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(0.3, rng.normal(size=6), rng.normal(size=(6, 3)))
    features = np.array([0, 2, 3, 5])
    values = rng.random(4)
    entries = list(zip(model.factors[features], values))
    interaction_sum = sum(
        v_i @ v_j * x_i * x_j for (v_i, x_i), (v_j, x_j) in combinations(entries, 2)
    )
    logit = (
        0.3
        + model.weights[features] @ values
        + interaction_sum / np.sqrt(1 + values @ values)
    )
    probabilities = model.chances(np.zeros(4, int), features, values, row_count=2)
    assert probabilities == pytest.approx(sigmoid(np.array([logit, 0.3])))


@pytest.mark.parametrize("rank, lowest, highest", [(8, 0.99, 1), (0, 0, 0.8)])
def test_learns_interactions_that_linear_model_misses(spark, rank, lowest, highest):
    train_df, test_df = (
        table(spark, generate_labelled_comments(count), LABELLED_SCHEMA)
        for count in (600, 200)
    )
    scored = score_toxicity(
        test_df, fit_toxicity(train_df, train_df, rank=rank)
    ).collect()
    assert lowest <= np.mean([row.predicted == row.toxic for row in scored]) <= highest


def test_toxic_near_duplicates_do_not_displace_insult_features(spark):
    insults = ["grubwit", "snarfle", "dweezil", "ockbrain", "yelchface"]

    def make_comment(doc_id: int) -> tuple:
        toxic = int(doc_id % 4 == 0)
        return (
            doc_id,
            generate_prose(doc_id, 30) + f" {insults[doc_id % 5]}" * toxic,
            toxic,
        )

    long_text = f"{generate_prose(5000, 2500)} {insults[0]}"
    near_duplicates = [
        (doc_id, f"{long_text} {generate_prose(doc_id, 3)}", 1)
        for doc_id in range(1000, 1200)
    ]
    train_df = table(
        spark, [*map(make_comment, range(400)), *near_duplicates], LABELLED_SCHEMA
    )
    test_df = table(spark, map(make_comment, range(400, 600)), LABELLED_SCHEMA)
    scored = score_toxicity(test_df, fit_toxicity(train_df, train_df)).collect()
    assert [row.predicted for row in scored] == [row.toxic for row in scored]


def test_learns_interactions_between_rare_words(spark):
    rng = random.Random(0)
    common_words = [f"{number:04}" for number in range(700)]
    distractor_rows = [
        (doc_id, " ".join(rng.sample(common_words[doc_id % 2 :: 2], 150)), doc_id % 2)
        for doc_id in range(1000, 2400)
    ]
    train_df = table(
        spark, generate_labelled_comments(400) + distractor_rows, LABELLED_SCHEMA
    )
    test_df = table(spark, generate_labelled_comments(200), LABELLED_SCHEMA)
    scored = score_toxicity(test_df, fit_toxicity(train_df, train_df)).collect()
    assert np.mean([row.predicted == row.toxic for row in scored]) >= 0.99


def test_scores_edge_case_rows_and_does_not_truncate_long_text(spark, odd_rows):
    labels = enumerate([1, 0, 0, 0, 0] * 40)
    examples = [
        (doc_id, generate_prose(doc_id, 30) + " “Grubwit”" * toxic, toxic)
        for doc_id, toxic in labels
    ]
    train_df = table(spark, examples, LABELLED_SCHEMA)
    rows = [*odd_rows, (99, f"{'1 ' * 600_000}GRUBWITS, grubwit!")]
    scored = score_toxicity(
        documents(spark, rows), fit_toxicity(train_df, train_df)
    ).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert [row.doc_id for row in scored if row.predicted] == [99]


@pytest.mark.parametrize(
    "examples, score",
    [([], 0.1), ([(1, "a", 0), (2, None, 0), (3, "c", None)], 1 / 12)],
)
def test_score_is_constant_when_a_class_is_missing(spark, examples, score):
    train_df = table(spark, examples, LABELLED_SCHEMA)
    model = fit_toxicity(train_df, train_df)
    scored_df = score_toxicity(documents(spark, [(1, "a"), (2, None)]), model)
    assert [row.score for row in scored_df.collect()] == pytest.approx([score, score])


def test_sample_respects_size_limit_with_duplicate_ids(spark):
    df = table(
        spark, [(i % 30, f"text {i}", i % 2) for i in range(300)], LABELLED_SCHEMA
    )
    assert (
        sample_labelled_documents(
            df, df.dropDuplicates(["doc_id"]), "toxic", 10
        ).count()
        == 10
    )


def test_job_meets_f1_threshold_on_held_out_documents(spark, sample_dir, sample_texts):
    scored = {
        row.doc_id: row for row in jobs.toxicity_scores(spark, sample_dir).collect()
    }
    assert scored.keys() == sample_texts.keys()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, row in scored.items()
    )
    y_true, y_pred = np.transpose(
        [
            (toxic, scored[doc_id].predicted)
            for doc_id, _, toxic in read_table_rows(sample_dir, "labels")
            if scored[doc_id].held_out
        ]
    )
    assert 2 * (y_true @ y_pred) / (y_true.sum() + y_pred.sum()) >= 0.9
