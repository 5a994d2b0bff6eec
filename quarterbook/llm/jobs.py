"""Jobs that run each operator on a whole corpus directory and return one summary row per document.

The rows hold counts and digests instead of full texts and id lists, so two runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.core.storage import new_work_dir
from quarterbook.llm.byte_bpe import ByteBpe, encode_texts, resolve_vocabulary_path
from quarterbook.llm.corpus import read_corpus_table, read_documents
from quarterbook.llm.decontamination import decontaminate
from quarterbook.llm.fitting import is_held_out
from quarterbook.llm.languages import fit_language_filters, identify_languages
from quarterbook.llm.line_quality import fit_line_model, assess_quality
from quarterbook.llm.near_duplicates import group_near_duplicates
from quarterbook.llm.secret_scan import RULES, scan_secrets
from quarterbook.llm.token_store import read_tokens, write_tokens
from quarterbook.llm.toxicity import fit_toxicity, score_toxicity


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a line-level content model on the quality labels and classify every document."""
    documents = read_documents(spark, data_dir)
    model = fit_line_model(documents, read_corpus_table(spark, data_dir, "labels"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return assess_quality(documents, model).select(
        "doc_id", *count_cols, "base_failed", "kept", "content_share"
    )


def store_token_ids(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write the corpus as compressed planes of token ids, then read back a summary per document."""
    output_path = out_dir or new_work_dir(spark, "token_ids")
    tokenizer = ByteBpe.load(
        resolve_vocabulary_path("byte_bpe_50k.json", tokenizer_dir)
    )
    write_tokens(
        read_corpus_table(spark, data_dir, "documents"), output_path, tokenizer, end_id
    )
    return read_tokens(spark, output_path, packed=True).select(
        "doc_id", "start", "n_tokens", F.crc32("packed_ids").alias("ids_crc32")
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the contaminated words and matching benchmark items in each document."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontaminate(read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on the labels outside the held-out fold and score every document."""
    documents = read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return score_toxicity(documents, fit_toxicity(documents, labels)).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def find_near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum id among its exact and near duplicates."""
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return group_near_duplicates(read_documents(spark, data_dir)).withColumn(
        "fingerprint", fingerprint_hex
    )


def detect_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit language filters outside the held-out fold and predict every document's language."""
    documents = read_documents(spark, data_dir)
    filters = fit_language_filters(documents.filter(~is_held_out()))
    return identify_languages(documents, filters).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def check_token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every text, returning digests of the token ids and the decoded bytes."""
    tokenizer = ByteBpe.load(
        resolve_vocabulary_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    documents = read_documents(spark, data_dir)
    return encode_texts(
        documents, tokenizer, offsets=True, packed=True, decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_bytes", 256).alias("decoded_sha256"),
        F.zeroifnull(F.try_element_at("token_ends", F.lit(-1))).alias("last_offset"),
    )


def _filter_secrets_by_kind(*kinds: str) -> Column:
    return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))


def _format_secrets(secrets: Column) -> Column:
    formatted = F.transform(
        secrets, lambda secret: F.concat_ws(":", secret.kind, secret.start, secret.end)
    )
    return F.array_join(formatted, ",")


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the spans of credentials in each document, detected by pattern or by randomness."""
    kinds = [rule.kind for rule in RULES]
    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(_filter_secrets_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(_format_secrets(_filter_secrets_by_kind(*kinds)), 256).alias(
            "base_sha256"
        ),
        _format_secrets(F.col("secrets")).alias("spans"),
    )
