"""Ad hoc warehouse queries for users and services.

The jobs in ``requests`` process a whole log of these queries in batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.core.columns import conform_schema
from quarterbook.operators import lookups
from quarterbook.sources.warehouse import read_dimension, read_star


def find_operators(
    spark: SparkSession,
    data_dir: str,
    term: str | None = None,
    page: int = 1,
    limit: int = lookups.DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Return one page of operators whose name or tax id contains ``term``, sorted by name.

    Each row includes the pagination fields ``total`` (matches across all pages), ``page`` and
    ``limit``. An empty page is returned as one row with those fields and null operator columns.
    """
    result = lookups.list_operators(read_dimension(spark, data_dir), page, limit, term)
    is_empty = (page - 1) * limit >= result.total
    page_df = (
        conform_schema(spark.range(1), result.data.schema) if is_empty else result.data
    )
    pagination = {"total": result.total, "page": page, "limit": limit}
    return page_df.withColumns(
        {name: F.lit(value).cast("long") for name, value in pagination.items()}
    )


def show_operator(spark: SparkSession, data_dir: str, cnpj: str) -> DataFrame:
    """Return the operator with this exact tax id, or an empty DataFrame if there is no match."""
    return lookups.get_operator(read_dimension(spark, data_dir), cnpj)


def show_history(spark: SparkSession, data_dir: str, cnpj: str) -> DataFrame:
    """Return all expense lines of the operator with this tax id, newest first."""
    return lookups.operator_history(*read_star(spark, data_dir), cnpj)


def run_sql(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Run a Spark SQL statement over ``fact_despesas`` and ``dim_operadoras``."""
    read_star(spark, data_dir).offer_to_sql()
    return spark.sql(statement)
