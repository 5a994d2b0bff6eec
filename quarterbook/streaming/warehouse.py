"""Streaming jobs over the warehouse fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.core.joins import lookup_join
from quarterbook.functions.money import sum_where
from quarterbook.operators.reports import exclude_unknown_region
from quarterbook.plans.outputs import resolve_output_folder
from quarterbook.sources.warehouse import FACT, read_dimension
from quarterbook.streaming.arrivals import upsert_streaming_aggregate, read_table_stream
from quarterbook.streaming.state import use_large_state_settings

_REGION_KEYS = ("uf", "data_referencia")


def stream_region_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert totals per state and quarter into ``region_totals`` as fact rows arrive.

    One marker row with a null amount is added for each distinct operator and date. Counting the
    markers gives an exact distinct operator count without storing a set of operators per state.
    """
    fact_df = read_table_stream(spark, data_dir, FACT, files_per_batch).dropna(
        subset="valor_despesa"
    )
    operator_states_df = exclude_unknown_region(read_dimension(spark, data_dir)).select(
        "cnpj", "uf"
    )
    markers_df = fact_df.select("cnpj", "data_referencia").dropDuplicates()
    combined_df = fact_df.unionByName(markers_df, allowMissingColumns=True)
    joined_df = lookup_join(
        combined_df,
        operator_states_df,
        ["cnpj"],
        "inner",
        spread_by=["fact_id", "valor_despesa"],
    )
    totals_df = joined_df.groupBy(*_REGION_KEYS).agg(
        sum_where("valor_despesa").alias("total"),
        F.count("valor_despesa").alias("line_count"),
        F.count_if(F.isnull("valor_despesa")).alias("operator_count"),
    )
    output_dir = resolve_output_folder(spark, out_dir, "stream_region_totals")
    with use_large_state_settings(spark):
        return upsert_streaming_aggregate(
            totals_df, _REGION_KEYS, output_dir, "region_totals"
        )
