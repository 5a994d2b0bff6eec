"""Classify ledger lines as expense or non-expense from their description alone.

The model is naive Bayes on hashed words and word pairs, fitted in a single pass. It is trained on
distinct descriptions, so each has the same weight regardless of how many lines repeat it.
"""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.core.storage import checkpoint
from quarterbook.operators.ledger import is_expense

FEATURE_COUNT = 1 << 16

# Descriptions whose length is a multiple of this value are held out for evaluation.
TEST_LENGTH_MODULUS = 5

# Accented Portuguese letters and their unaccented equivalents.
_ACCENTED = "áàâãéêíóôõúüç"
_PLAIN = "aaaaeeiooouuc"


def _tokenize(description_col: str) -> Column:
    normalized = F.regexp_replace(
        F.translate(F.lower(description_col), _ACCENTED, _PLAIN), r"\p{M}", ""
    )
    return F.regexp_extract_all(normalized, F.lit(r"\p{L}+"), 0)


def _build_terms(words_col: str) -> Column:
    """Return the words plus each word paired with the first, which indicates the entry type."""
    first_word = F.get(words_col, 0)
    return F.concat(
        words_col,
        F.transform(words_col, lambda word: F.concat_ws(" ", first_word, word)),
    )


def classify_descriptions(ledger: DataFrame) -> DataFrame:
    """Return each distinct description with its known label, ``fold`` and ``predicted`` label."""
    coded_count = F.count("cd_conta_contabil")
    fold = (
        F.when(F.col("is_expense").isNull(), "unknown")
        .when(F.length("descricao") % TEST_LENGTH_MODULUS == 0, "test")
        .otherwise("train")
    )
    descriptions = (
        ledger.filter(F.col("descricao").isNotNull())
        .groupBy("descricao")
        .agg(
            coded_count.alias("coded_count"),
            (F.count("*") - coded_count).alias("uncoded_count"),
            F.when(coded_count > 0, F.count_if(is_expense()) * 2 > coded_count).alias(
                "is_expense"
            ),
        )
        .withColumn("fold", fold)
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=FEATURE_COUNT, binary=True
    )
    tokenized = descriptions.withColumn("words", _tokenize("descricao")).withColumn(
        "terms", _build_terms("words")
    )
    features_df = checkpoint(hashing_tf.transform(tokenized).drop("words", "terms"))
    train_df = features_df.filter("fold = 'train'").selectExpr(
        "features", "double(is_expense) as label"
    )
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return features_df.select(
            *descriptions.columns, F.lit(bool(max_label)).alias("predicted")
        )
    model = NaiveBayes(smoothing=0.01).fit(train_df)
    predicted = (F.col("prediction") == 1).alias("predicted")
    return model.transform(features_df).select(*descriptions.columns, predicted)
