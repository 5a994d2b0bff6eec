"""Build operator feature vectors from the account groups they post to."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCOUNT_GROUP_LENGTH = 2


def account_group(account_col: str) -> Column:
    return F.left(account_col, F.lit(ACCOUNT_GROUP_LENGTH)).alias("account_group")


def values_by_group(value_col: str) -> Column:
    """Aggregate into a map from ``account_group`` to ``value_col``. Requires one row per group."""
    entry = F.when(
        F.col("account_group").isNotNull(), F.struct("account_group", value_col)
    )
    return F.map_from_entries(F.collect_list(entry))


def collect_account_groups(df: DataFrame, map_col: str) -> list[str]:
    """Return the sorted distinct keys of a ``values_by_group`` column.

    Keys are two characters long, so there are few enough to collect to the driver.
    """
    keys = df.select(F.explode(F.map_keys(map_col))).distinct()
    return sorted(key for (key,) in keys.collect())


def to_dense_array(map_col: str, groups: list[str]) -> Column:
    """Convert a ``values_by_group`` column to doubles in ``groups`` order, with 0 for missing keys."""
    return F.transform(
        F.lit(groups).cast("array<string>"),
        lambda group: F.coalesce(F.col(map_col)[group].cast("double"), F.lit(0.0)),
    )


def with_features(df: DataFrame, values: Column) -> DataFrame:
    return df.withColumn("features", array_to_vector(values))
