"""Streaming jobs over raw ledger lines."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.operators.ledger import summarize_daily_intake
from quarterbook.operators.restatements import ACCOUNT_KEY, get_latest_balances
from quarterbook.plans.outputs import resolve_output_folder
from quarterbook.streaming.arrivals import upsert_streaming_aggregate, read_table_stream
from quarterbook.streaming.state import (
    use_large_state_settings,
    use_small_state_settings,
)


def stream_latest_balances(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each operator's latest balances into ``balances``, handling out-of-order corrections.

    The table has one row per registration, quarter and expense account. It keeps the line with the
    latest ``received_at`` regardless of processing order, and ``version_count`` counts all versions.
    """
    balances_df = get_latest_balances(
        read_table_stream(spark, data_dir, "ledger_lines", files_per_batch)
    )
    output_dir = resolve_output_folder(spark, out_dir, "stream_latest_balances")
    with use_large_state_settings(spark):
        return upsert_streaming_aggregate(
            balances_df, ACCOUNT_KEY, output_dir, "balances"
        )


def stream_daily_intake(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the volume, late lines and unparseable amounts per day into ``daily_intake``.

    A line is late if it was received six months or more after the start of its quarter. A day's
    row is updated whenever more lines for that day arrive.
    """
    daily_intake_df = summarize_daily_intake(
        read_table_stream(spark, data_dir, "ledger_lines", files_per_batch)
    )
    output_dir = resolve_output_folder(spark, out_dir, "stream_daily_intake")
    with use_small_state_settings(spark):
        return upsert_streaming_aggregate(
            daily_intake_df, ["received_on"], output_dir, "daily_intake"
        )
