"""Pipeline that turns raw documents into a cleaned, tokenized training corpus.

Each stage takes a session, the previous stage's output, and the directory containing the other
tables. All but the last return exactly their input columns, whatever their names, and pass
unaffected documents through unchanged. Texts are never truncated, and empty input produces empty
output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.core import storage
from quarterbook.core.sizing import (
    auto_scale_shuffles,
    repartition_if_small,
    scale_shuffle_partitions,
)
from quarterbook.llm.batches import sanitized_text
from quarterbook.llm.byte_bpe import ByteBpe, encode_texts, resolve_vocabulary_path
from quarterbook.llm.corpus import read_corpus_table
from quarterbook.llm.decontamination import decontaminate
from quarterbook.llm.line_quality import fit_line_model, assess_quality
from quarterbook.llm.near_duplicates import drop_near_duplicates
from quarterbook.llm.secret_scan import scan_secrets
from quarterbook.sources.tables import table_path, write_table


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select id and text, and pack the original row into a struct so operators can't overwrite it."""
    return repartition_if_small(docs, "doc_id").select(
        "doc_id", "text", F.struct("*").alias("row")
    )


def _unpack_rows(
    packed_df: DataFrame, is_changed: Column, new_text: Column
) -> DataFrame:
    """Restore the packed rows, updating the text and its length where ``is_changed`` is true."""
    updated_row = F.col("row").withField("text", new_text)
    for field in packed_df.schema["row"].dataType:
        if field.name == "n_chars":
            updated_row = updated_row.withField(
                field.name, F.length(new_text).cast(field.dataType)
            )
    output_row = F.when(is_changed, updated_row).otherwise(F.col("row"))
    return packed_df.select(F.inline(F.array(output_row)))


def filter_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, short, repetitive or mostly boilerplate.

    The line classifier is trained on the labelled documents in ``sf_dir``. Duplicate rows are kept.
    """
    training_docs, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    assessed_df = assess_quality(
        _pack_rows(docs), fit_line_model(training_docs, labels)
    )
    return assessed_df.filter("kept").select("row.*")


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates.

    Identical rows count as duplicates, as do all texts without words. Null ids sort last.
    """
    return drop_near_duplicates(
        repartition_if_small(docs, "doc_id"), shingle_words=3, max_distance=3
    )


def remove_benchmark_contamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that overlap a benchmark item, and drop documents that are mostly overlap.

    Null texts, empty texts and duplicate rows are kept.
    """
    scanned_df = decontaminate(
        _pack_rows(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _unpack_rows(
        scanned_df.filter("kept"), F.col("contaminated"), F.col("clean_text")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact every credential. No rows are dropped, and null and empty texts are unchanged."""
    return _unpack_rows(
        scan_secrets(_pack_rows(docs)), F.size("secrets") > 0, F.col("redacted_text")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text with ``token_ids``, ``n_tokens`` and an ``is_lossless`` round-trip flag.

    No rows are dropped. A null or empty text has no token ids. Existing columns with these names
    are overwritten.
    """
    vocabulary = ByteBpe.load(resolve_vocabulary_path("byte_bpe_50k.tiktoken"))
    encoded_df = encode_texts(
        repartition_if_small(docs, "doc_id"), vocabulary, decoded=True
    )
    is_lossless = F.col("decoded_bytes") == sanitized_text().cast("binary")
    return encoded_df.withColumn("is_lossless", is_lossless).drop(
        "text", "decoded_bytes"
    )


STAGES = [
    ("quality_rules", filter_low_quality),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", remove_benchmark_contamination),
    ("secret_scan", mask_secrets),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``. Each writes ``<name>.parquet``, which the next one reads.

    Pass the ``out_dir`` of an interrupted run to resume after its last completed stage.
    """
    output_dir = out_dir or storage.new_work_dir(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    is_resuming = True
    for name, stage in STAGES:
        path = table_path(output_dir, name)
        is_resuming = is_resuming and storage.is_complete(spark, path)
        if not is_resuming:
            with storage.scratch_space(spark), auto_scale_shuffles(spark):
                write_table(stage(spark, scale_shuffle_partitions(docs), sf_dir), path)
        docs = spark.read.parquet(path)
    return docs
