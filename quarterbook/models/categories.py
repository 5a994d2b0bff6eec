"""Predict an operator's business category from the accounts it uses.

Categories such as dental plans and hospital cooperatives post to different parts of the chart of
accounts. The model is multinomial naive Bayes on the number of distinct accounts per group, so it
is unaffected by inflated amounts and can be fitted in a single pass.
"""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.core.storage import checkpoint
from quarterbook.models import features
from quarterbook.operators.reports import join_dimension
from quarterbook.schemas import NOT_AVAILABLE, NOT_PROVIDED

# Operators whose tax ID ends in one of these digits are held out for evaluation.
TEST_FOLD_DIGITS = ("7", "8", "9")


def predict_categories(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Return the stored category, ``fold`` and ``predicted`` category of operators with expenses."""
    category = F.col("modalidade")
    fold = (
        F.when(
            category.isNull() | category.isin(NOT_PROVIDED, NOT_AVAILABLE), "unknown"
        )
        .when(F.right("cnpj", F.lit(1)).isin(*TEST_FOLD_DIGITS), "test")
        .otherwise("train")
    )
    account_counts = (
        fact.filter(F.col("valor_despesa") > 0)
        .groupBy("cnpj", features.account_group("conta_contabil"))
        .agg(F.count_distinct("conta_contabil").alias("accounts"))
        .groupBy("cnpj")
        .agg(features.values_by_group("accounts").alias("accounts"))
    )
    output_columns = ["cnpj", "modalidade", "fold"]
    labelled = join_dimension(account_counts, dim).withColumn("fold", fold)
    operators = checkpoint(labelled.select(*output_columns, "accounts"))
    is_train = F.col("fold") == "train"
    indexer = StringIndexer(inputCol="modalidade", outputCol="label").fit(
        operators.filter(is_train)
    )
    groups = features.collect_account_groups(operators.filter(is_train), "accounts")
    if not groups:
        majority_class = next(iter(indexer.labels), None)
        return operators.select(
            *output_columns, F.lit(majority_class).cast("string").alias("predicted")
        )
    features_df = features.with_features(
        operators, features.to_dense_array("accounts", groups)
    )
    model = NaiveBayes().fit(indexer.transform(features_df.filter(is_train)))
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=indexer.labels
    )
    return label_decoder.transform(model.transform(features_df)).select(
        *output_columns, "predicted"
    )
