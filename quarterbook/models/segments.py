"""Cluster operators into peer groups using k-means on their expense shares by account group."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.core.storage import checkpoint
from quarterbook.functions.money import sum_where
from quarterbook.models import features


def segment_operators(fact: DataFrame, k: int = 6, seed: int = 1) -> DataFrame:
    """Return each operator's total, ``segment`` and Euclidean distance to the segment centroid."""
    expenses = fact.dropna(subset=["cnpj", "conta_contabil"]).filter(
        F.col("valor_despesa") > 0
    )
    # Compute shares from whole cents so that equal mixes give identical vectors at any scale.
    operators = checkpoint(
        expenses.groupBy("cnpj", features.account_group("conta_contabil"))
        .agg(sum_where("valor_despesa").alias("total"))
        .withColumn("cents", F.col("total") * 100)
        .groupBy("cnpj")
        .agg(
            sum_where("total").alias("total"),
            features.values_by_group("cents").alias("cents"),
        )
        .sortWithinPartitions("cnpj")
    )
    groups = features.collect_account_groups(operators, "cents")
    if not groups:
        return operators.selectExpr("cnpj", "total", "0 as segment", "0d as distance")
    total_cents = (F.col("total") * 100).cast("double")
    shares = F.transform(
        features.to_dense_array("cents", groups), lambda cents: cents / total_cents
    )
    features_df = features.with_features(operators, shares)
    model = KMeans(k=k, seed=seed, maxIter=50, tol=1e-3, predictionCol="segment").fit(
        features_df
    )
    clustered = model.transform(features_df)
    centroids = clustered.groupBy("segment").agg(
        Summarizer.mean(F.col("features")).alias("centre")
    )
    diffs = F.zip_with(
        vector_to_array("features"),
        vector_to_array("centre"),
        lambda share, mean: share - mean,
    )
    distance = F.sqrt(
        F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)
    )
    # Safe to broadcast: there are at most k centroids.
    return clustered.join(F.broadcast(centroids), "segment").select(
        "cnpj", "total", "segment", distance.alias("distance")
    )
