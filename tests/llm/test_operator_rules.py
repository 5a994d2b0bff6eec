"""Contract tests shared by all operators that add columns."""

import re

import pytest
from pyspark.sql import functions as F

from quarterbook.llm import jobs
from quarterbook.llm.byte_bpe import encode_texts
from quarterbook.llm.corpus import read_corpus_table
from quarterbook.llm.decontamination import decontaminate
from quarterbook.llm.fitting import is_held_out
from quarterbook.llm.languages import fit_language_filters, identify_languages
from quarterbook.llm.line_quality import assess_quality
from quarterbook.llm.near_duplicates import with_fingerprints
from quarterbook.llm.secret_scan import scan_secrets
from quarterbook.llm.token_counts import count_tokens
from quarterbook.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.samples import make_benchmark_df, documents, table
from tests.support import assert_rows


@pytest.fixture(
    scope="module",
    params=[
        "quality",
        "leaks",
        "counts",
        "toxicity",
        "simhash",
        "language",
        "ids",
        "secrets",
    ],
)
def operator(request, spark, vocabulary):
    rows = [(1, "one two", "en", 0), (2, "one zwei", "de", 1)]
    train_df = table(spark, rows, "doc_id long, text string, lang string, toxic int")
    transform, make_args = {
        "quality": (assess_quality, list),
        "leaks": (decontaminate, lambda: [make_benchmark_df(spark, [(1, "two")])]),
        "counts": (count_tokens, lambda: [vocabulary]),
        "toxicity": (score_toxicity, lambda: [fit_toxicity(train_df, train_df)]),
        "simhash": (with_fingerprints, list),
        "language": (identify_languages, lambda: [fit_language_filters(train_df)]),
        "ids": (encode_texts, lambda: [vocabulary]),
        "secrets": (scan_secrets, list),
    }[request.param]
    args = make_args()
    return lambda df: transform(df, *args)


def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).collect() == []


def test_overwrites_conflicting_columns_and_preserves_others(spark, operator):
    input_df = documents(spark, [(1, "one two")]).withColumn(
        "a.b `c`", F.expr("map('k', array(1))")
    )
    expected_df = operator(input_df)
    added_columns = expected_df.columns[len(input_df.columns) :]
    actual_df = operator(
        input_df.withColumns({name.upper(): F.lit("old") for name in added_columns})
    )
    assert sorted(actual_df.columns) == sorted(expected_df.columns)
    assert actual_df.first().asDict() == expected_df.first().asDict()


def test_treats_null_as_empty_text_and_replaces_invalid_utf8(spark, operator):
    def run_operator(*text_exprs: str) -> list[tuple]:
        docs_df = spark.sql(
            f"select 1L doc_id, explode(array({', '.join(text_exprs)})) text"
        )
        return [
            row[2:] for row in operator(docs_df.repartitionByRange(2, "text")).collect()
        ]

    assert run_operator("null", "string(X'61FF20C3')") == run_operator("''", "'a� �'")


def test_processes_texts_in_single_pass_without_shuffle(
    spark, operator, sample_dir, capsys
):
    result_df = operator(read_corpus_table(spark, sample_dir, "documents"))
    result_df.where(F.col(result_df.columns[-1]).isNotNull()).explain()
    plan = capsys.readouterr().out
    python_node_count = len(re.findall("Python|Pandas|MapInArrow", plan))
    assert "Exchange" not in plan and python_node_count == (
        0 if "secrets" in result_df.columns else 1
    )


@pytest.mark.parametrize("job", [jobs.toxicity_scores, jobs.detect_document_languages])
def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path, job):
    def write_corrupted_labels(table_name: str, column: str, value) -> None:
        corrupted_label = F.when(is_held_out(), value).otherwise(F.col(column))
        corrupted_df = read_corpus_table(spark, sample_dir, table_name).withColumn(
            column, corrupted_label
        )
        corrupted_df.repartition(3).write.parquet(f"{tmp_path}/{table_name}.parquet")

    write_corrupted_labels("documents", "lang", "xx")
    write_corrupted_labels("labels", "toxic", 1 - F.col("toxic"))
    assert_rows(job(spark, str(tmp_path)), job(spark, sample_dir))
