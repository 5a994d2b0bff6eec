"""Total, mean and standard deviation of expenses per company name and state.

The statistics are derived from three exact moments: row count, sum of amounts and sum of squared
cents. Merging them is associative and commutative, so the batch job (which pre-aggregates by tax id
before the state lookup) and the stream (which aggregates incrementally) give identical results.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.core.ordering import add_row_number
from quarterbook.functions.money import sum_where
from quarterbook.operators.enrichment import enrich_companies

GROUP_KEYS = ("RazaoSocial", "UF")
STATISTIC_COLUMNS = (
    "Total_Despesas",
    "Media_Despesas",
    "Desvio_Padrao",
    "Qtd_Registros",
)


def compute_line_moments(df: DataFrame, keys: Sequence[str] = GROUP_KEYS) -> DataFrame:
    """Compute the count, sum and sum of squared cents per group, dropping rows with a null key."""
    cents = (F.col("ValorDespesas") * 100).cast("decimal(15,0)")
    return (
        df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("Qtd_Registros"),
            sum_where("ValorDespesas").alias("Total_Despesas"),
            F.sum(cents * cents).alias("squared_cents"),
        )
    )


def merge_moments(moments_df: DataFrame, keys: Sequence[str] = GROUP_KEYS) -> DataFrame:
    """Merge partial aggregates from ``compute_line_moments`` into one row per group."""
    return moments_df.groupBy(*keys).agg(
        F.sum("Qtd_Registros").alias("Qtd_Registros"),
        sum_where("Total_Despesas").alias("Total_Despesas"),
        F.sum("squared_cents").alias("squared_cents"),
    )


def compute_company_moments(valid_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Compute moments per name and state from unenriched rows, aggregating before the join."""
    return merge_moments(
        enrich_companies(
            compute_line_moments(valid_df, ["CNPJ", "RazaoSocial"]), registry_df
        )
    )


def with_statistics(moments_df: DataFrame) -> DataFrame:
    """Add the mean and the sample standard deviation, rounded half to even to cents.

    The sum of squares is first centered on the mean, truncated to cents, in exact arithmetic. Only
    the small residual uses floating point, which avoids catastrophic cancellation for large amounts
    with low variance.
    """
    count = F.col("Qtd_Registros")
    total_cents = (F.col("Total_Despesas") * 100).cast("decimal(25,0)")
    remainder = total_cents % count
    truncated_mean = ((total_cents - remainder) / count).cast("decimal(16,0)")
    shifted_sum_squares = F.col("squared_cents") - truncated_mean * (
        total_cents + remainder
    )
    sum_squared_deviations = (
        shifted_sum_squares.cast("double") - F.pow(remainder, 2) / count
    )
    stddev = F.rint(F.sqrt(F.try_divide(sum_squared_deviations, count - 1))) / 100
    return moments_df.withColumns(
        {
            "Media_Despesas": F.bround(F.col("Total_Despesas") / count, 2).cast(
                "double"
            ),
            "Desvio_Padrao": F.coalesce(stddev, F.lit(0.0)),
        }
    )


def build_expense_summary(
    enriched_df: DataFrame, keys: Sequence[str] = GROUP_KEYS
) -> DataFrame:
    """Summarize enriched rows. By default, companies sharing a name and state form one group."""
    return with_statistics(compute_line_moments(enriched_df, keys)).select(
        *keys, *STATISTIC_COLUMNS
    )


def build_summary_from_valid(valid_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Equivalent to ``build_expense_summary(enrich(valid_df, registry_df))``, but pre-aggregates."""
    return with_statistics(compute_company_moments(valid_df, registry_df)).select(
        *GROUP_KEYS, *STATISTIC_COLUMNS
    )


def sort_summary(summary_df: DataFrame, keys: Sequence[str] = GROUP_KEYS) -> DataFrame:
    """Add ``rank_no``, ranking the summary by total expenses in descending order."""
    return add_row_number(summary_df, [F.desc("Total_Despesas"), *keys], "rank_no")
