from itertools import pairwise, product

import numpy as np
import pytest

from quarterbook.llm import jobs
from quarterbook.llm.chain import ChainModel
from quarterbook.llm.corpus import read_corpus_table
from quarterbook.llm.fitting import is_held_out
from quarterbook.llm.line_quality import PRIOR_MODEL, fit_line_model, assess_quality
from tests.llm import brute_force
from tests.llm.samples import documents, generate_prose, table
from tests.support import assert_rows

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def score_all_paths(model: ChainModel, features: np.ndarray) -> dict[tuple, float]:
    return {
        path: features @ model.weights @ path
        + sum(model.transitions[pair] for pair in pairwise(path))
        for path in product((0, 1), repeat=len(features))
    }


@pytest.mark.parametrize("seed", range(5))
def test_decoding_and_expectations_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    model = ChainModel(rng.normal(size=3), rng.normal(size=(2, 2)))
    bounds = np.array([0, 0, 1, 8, 8, 12])
    features = rng.normal(size=(12, 3))
    best_path, log_partition, marginals = [], 0, []
    for start, stop in pairwise(np.unique(bounds)):
        path_scores = score_all_paths(model, features[start:stop])
        weights = np.exp(list(path_scores.values()))
        best_path += max(path_scores, key=path_scores.get)
        log_partition += np.log(weights.sum())
        marginals += list(weights @ list(path_scores) / weights.sum())
    assert model.decode(features, bounds).tolist() == best_path
    actual_log_partition, actual_marginals, transition_counts = model.expectations(
        features, bounds
    )
    assert (actual_log_partition, *actual_marginals) == pytest.approx(
        (log_partition, *marginals)
    )
    assert transition_counts.sum() == pytest.approx(9)


def test_tie_resolves_to_content():
    zero_model = ChainModel(np.zeros(1), np.zeros((2, 2)))
    assert zero_model.decode(np.ones((3, 1)), np.array([0, 3])).all()


def test_training_learns_label_transitions():
    rng = np.random.default_rng(0)
    labels = rng.integers(2, size=200).repeat(10)
    features = (2 * labels - 1 + rng.normal(0, 1.5, 2000))[:, None]
    bounds = np.arange(0, 2001, 50)
    untrained = ChainModel(np.zeros(1), np.zeros((2, 2)))
    model = untrained.refit(features[:1000], labels[:1000], bounds[:21])
    baseline_accuracy = ((features[1000:, 0] > 0) == labels[1000:]).mean()
    assert (
        model.decode(features[1000:], bounds[:21]) == labels[1000:]
    ).mean() > baseline_accuracy + 0.1


def test_counts_on_edge_case_rows(spark, odd_rows):
    quality_df = assess_quality(documents(spark, odd_rows))
    expected = [
        (doc_id, *brute_force.compute_quality_counts(text)) for doc_id, text in odd_rows
    ]
    assert_rows(quality_df.select("doc_id", *COUNT_COLUMNS), expected)
    assert_rows(
        quality_df.filter("n_words = 0").select("content_share", "kept"),
        [(0.0, False)] * 3,
    )


def test_labels_ambiguous_lines_by_context_and_keeps_documents_by_content_share(spark):
    menus = [
        " | ".join(generate_prose(seed, 30).lower().replace(".", "").split())
        for seed in (1, 2)
    ]
    texts = [
        "\n".join(
            [
                generate_prose(1, 40),
                "More news",
                generate_prose(2, 40),
                "All rights reserved.",
            ]
        ),
        "\n".join([menus[0], "More news", menus[1], generate_prose(3, 40)]),
    ]
    quality_df = assess_quality(documents(spark, enumerate(texts)))
    assert_rows(
        quality_df.select("content_lines", "base_failed", "kept"),
        [
            ([True, True, True, False], False, True),
            ([False, False, False, True], False, False),
        ],
    )


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, None), (None, 0), (2, 7)]])
def test_falls_back_to_prior_model_when_a_class_is_missing(spark, labels):
    docs_df = documents(
        spark, [(doc_id, generate_prose(doc_id)) for doc_id in range(3)]
    )
    assert (
        fit_line_model(docs_df, table(spark, labels, "doc_id long, quality int"))
        is PRIOR_MODEL
    )


@pytest.mark.parametrize(
    "seeds, is_content", [([2, 3, 4, 5], False), ([2, 3, 4, 4, 4], True)]
)
def test_footer_frequency_includes_unlabelled_documents(
    spark, monkeypatch, seeds, is_content
):
    # The footer is synthetic test data.
    footer = "Écrit par la rédaction du journal de Bafigor\r"
    texts = [f"{generate_prose(0, 40)}\n{footer}", generate_prose(1, 40)]
    texts += [f"{footer}\n{generate_prose(seed, 40)}\n{footer}" for seed in seeds]
    labels_df = table(spark, [(0, 1), (1, 0)], "doc_id long, quality int")
    monkeypatch.setattr(
        ChainModel, "refit", lambda model, features, targets, bounds: targets
    )
    targets = fit_line_model(documents(spark, enumerate([*texts, None])), labels_df)
    assert (len(targets), targets.sum()) == (3, 1 + is_content)


def test_accuracy_on_held_out_documents(spark, sample_dir):
    docs_df, labels_df = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = fit_line_model(docs_df, labels_df.filter(~is_held_out()))
    quality_df = assess_quality(docs_df.filter(is_held_out()), model).filter(
        "not base_failed"
    )
    results = quality_df.join(labels_df, "doc_id").select("quality", "kept").collect()
    assert {quality for quality, _ in results} == {0, 1}
    assert np.mean([quality == kept for quality, kept in results]) >= 0.98


def test_job_matches_brute_force(spark, sample_dir, sample_texts):
    expected = [
        (doc_id, *brute_force.compute_quality_counts(text))
        for doc_id, text in sample_texts.items()
    ]
    assert_rows(
        jobs.classify_quality(spark, sample_dir).select("doc_id", *COUNT_COLUMNS),
        expected,
    )
