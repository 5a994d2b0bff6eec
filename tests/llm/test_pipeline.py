"""The documents, benchmark items and credentials in this file are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quarterbook.llm.corpus import read_corpus_table
from tests.llm.brute_force import token_ids
from tests.llm.samples import make_benchmark_df, documents, generate_prose, table
from tests.support import assert_rows

BENCHMARK_ITEM = generate_prose(100, 60).replace("\n", " ").rstrip(".")
LONG_TEXT = generate_prose(1, 3000)
TEXTS = {
    1: LONG_TEXT,
    2: LONG_TEXT,
    3: f"{LONG_TEXT} End.",
    4: "Too short.",
    5: " | ".join(generate_prose(5).split()),
    6: f"{generate_prose(6)} {BENCHMARK_ITEM}. {generate_prose(7)}",
    7: f"{BENCHMARK_ITEM}.",
    8: f"{generate_prose(8)} password = hunter2hunter2 {generate_prose(9)}",
    9: generate_prose(10),
    10: None,
}
EXPECTED_TEXTS = {
    1: LONG_TEXT,
    6: f"{generate_prose(6)}  … . {generate_prose(7)}",
    8: f"{generate_prose(8)} [SECRET] {generate_prose(9)}",
    9: generate_prose(10),
}
CONFLICTING_COLUMNS = [
    "row",
    "kept",
    "n_words",
    "fingerprint",
    "leaks",
    "clean_text",
    "secrets",
    "a.b",
]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    base_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": documents(spark, TEXTS.items()).withColumn(
            "n_chars", F.length("text")
        ),
        "labels": table(spark, [(9, 1), (8, 1), (5, 0)], "doc_id long, quality int"),
        "benchmark": make_benchmark_df(spark, [(1, BENCHMARK_ITEM)]),
    }
    for name, df in tables.items():
        df.write.parquet(f"{base_dir}/{name}.parquet")
    return str(base_dir)


def test_applies_all_stages_and_resumes_interrupted_run(
    spark, corpus_dir, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*stages[:2], (stages[2][0], interrupt)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
    completed_stages = [(name, interrupt) for name, _ in stages[:2]]
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*completed_stages, *stages[2:]])
    assert_rows(
        corpus_pipeline.run(spark, corpus_dir, str(tmp_path)),
        [
            (doc_id, len(text), ids := token_ids(text), len(ids), True)
            for doc_id, text in EXPECTED_TEXTS.items()
        ],
    )
    checkpoint_dfs = [
        read_corpus_table(spark, tmp_path, name).select("doc_id")
        for name, _ in stages[:2]
    ]
    assert [sorted(doc_id for (doc_id,) in df.collect()) for df in checkpoint_dfs] == [
        [1, 2, 3, 6, 7, 8, 9],
        [1, 6, 7, 8, 9],
    ]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_conflicting_columns_and_empty_input(
    spark, corpus_dir, odd_rows, name, stage
):
    docs_df = documents(spark, odd_rows).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine"))
    )
    docs_df = docs_df.withColumn("n_chars", F.lit(None).cast("long"))
    passthrough_values = (*["mine"] * len(CONFLICTING_COLUMNS), None)
    result_df = stage(spark, docs_df, corpus_dir)
    if name == "byte_level_bpe":
        expected = [
            (doc_id, *passthrough_values, ids := token_ids(text), len(ids), True)
            for doc_id, text in odd_rows
        ]
    else:
        assert result_df.dtypes == docs_df.dtypes
        retained_by_stage = {
            "quality_rules": [max(odd_rows, key=lambda row: len(row[1] or ""))],
            "simhash_near_dedup": set(odd_rows) - set(odd_rows[1:3]),
        }
        expected = [
            (*row, *passthrough_values) for row in retained_by_stage.get(name, odd_rows)
        ]
    assert_rows(result_df, expected)
    assert stage(spark, docs_df.limit(0), corpus_dir).collect() == []


def test_retains_most_sample_documents_and_tokenizes_losslessly(
    spark, sample_dir, sample_texts
):
    results = (
        corpus_pipeline.run(spark, sample_dir).select("doc_id", "is_lossless").collect()
    )
    assert 0.7 * len(sample_texts) < len(results) < 0.9 * len(sample_texts)
    assert all(row.is_lossless for row in results)
