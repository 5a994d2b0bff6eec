"""Storage for the star schema and the quarantine table."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from quarterbook.core import storage
from quarterbook.core.columns import MissingColumnError, conform_schema
from quarterbook.operators.validation import filter_rejected_rows, filter_valid_rows
from quarterbook.schemas import TABLE_SCHEMAS
from quarterbook.sources.tables import WriteResult, read_table, table_path, write_table
from quarterbook.sources.versioned import VersionedTable

FACT = "fact_despesas"
DIMENSION = "dim_operadoras"


class StarSchema(NamedTuple):
    """The warehouse's expense fact table and operator dimension."""

    fact: DataFrame
    dim: DataFrame

    def offer_to_sql(self) -> None:
        self.fact.createOrReplaceTempView(FACT)
        self.dim.createOrReplaceTempView(DIMENSION)


def get_versioned_dimension(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the dimension's merge target; each version is a full snapshot with ``change_kind``."""
    schema = f"{TABLE_SCHEMAS[DIMENSION].toDDL()}, change_kind string"
    return VersionedTable(spark, f"{folder}/{DIMENSION}", schema)


def read_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest merged operator dimension, or the base table if no merge has committed."""
    versioned_dim = get_versioned_dimension(spark, data_dir)
    if versioned_dim.versions():
        return versioned_dim.latest().drop("change_kind")
    return read_table(spark, data_dir, DIMENSION)


def read_fact(
    spark: SparkSession, data_dir: str, needs: Sequence[str] = ()
) -> DataFrame:
    """Read the expense fact table. Missing columns read as null, or raise if in ``needs``."""
    fact_df = read_table(spark, data_dir, FACT)
    path = table_path(data_dir, FACT)
    if needs and (sample_file := storage.find_first_data_file(spark, path)):
        if missing := sorted(set(needs) - set(spark.read.parquet(sample_file).columns)):
            raise MissingColumnError(
                f"{path} lacks the columns {missing}, which this job needs. "
                "ledger_to_warehouse loads a fact that has them."
            )
    return fact_df


def read_star(
    spark: SparkSession, data_dir: str, needs: Sequence[str] = ()
) -> StarSchema:
    return StarSchema(
        read_fact(spark, data_dir, needs), read_dimension(spark, data_dir)
    )


def has_partitioned_fact(spark: SparkSession, folder: str) -> bool:
    """Check whether ``folder`` holds a complete fact table partitioned as by ``write_fact``."""
    path = table_path(folder, FACT)
    if not storage.is_complete(spark, path):
        return False
    sample_file = storage.find_first_data_file(spark, path)
    return sample_file is None or "/data_referencia=" in sample_file


def _rebalance_by_date(fact_df: DataFrame) -> DataFrame:
    """Rebalance each date into as few tasks as its size allows, to avoid small files."""
    return fact_df.hint("rebalance", "data_referencia")


def write_fact(fact_df: DataFrame, folder: str) -> WriteResult:
    """Overwrite the fact table.

    Partitioning by date lets a query for one quarter prune the others. Files are sorted by tax ID,
    so a lookup of one operator skips most Parquet pages.
    """
    return write_table(
        _rebalance_by_date(fact_df),
        table_path(folder, FACT),
        ["data_referencia"],
        ["cnpj"],
    )


def overwrite_quarters(fact_df: DataFrame, folder: str) -> None:
    """Overwrite only the fact table's date partitions that are present in ``fact_df``."""
    writer = (
        _rebalance_by_date(fact_df)
        .sortWithinPartitions("data_referencia", "cnpj")
        .write
    )
    writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(
        table_path(folder, FACT), mode="overwrite", partitionBy="data_referencia"
    )


def write_star(dim_df: DataFrame, fact_df: DataFrame, folder: str) -> StarSchema:
    """Overwrite both tables and register them as temp views. Any report can read ``folder``."""
    for df, table in ((fact_df, FACT), (dim_df, DIMENSION)):
        storage.check_safe_to_overwrite(df, table_path(folder, table))
    fact_result, dim_result = storage.run_concurrently(
        fact_df.sparkSession,
        lambda: write_fact(fact_df, folder),
        lambda: write_table(dim_df, table_path(folder, DIMENSION)),
    )
    versioned_dim = get_versioned_dimension(dim_df.sparkSession, folder)
    if versioned_dim.versions():
        # Readers prefer the latest version, so write a new one to supersede earlier merges.
        versioned_dim.write(
            conform_schema(dim_result.rows, versioned_dim.schema),
            versioned_dim.next_version(),
        )
    star = StarSchema(fact_result.rows, dim_result.rows)
    star.offer_to_sql()
    return star


def write_valid_and_rejected(
    validated_df: DataFrame, valid_path: str, rejected_path: str
) -> tuple[WriteResult, WriteResult]:
    """Write each row to either the valid or the rejected table; only rejected rows keep the reason.

    If either path is unsafe to overwrite, neither is written. Validation is computed once, during
    the first write, and cached for the second.
    """
    for path in (valid_path, rejected_path):
        storage.check_safe_to_overwrite(validated_df, path)
    validated_df.persist()
    try:
        valid_result = write_table(filter_valid_rows(validated_df), valid_path)
        return valid_result, write_table(
            filter_rejected_rows(validated_df), rejected_path
        )
    finally:
        validated_df.unpersist()
