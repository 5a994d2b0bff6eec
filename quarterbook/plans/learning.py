"""Machine learning jobs that train a model and apply it."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.models import categories, descriptions, filings, forecast, segments
from quarterbook.sources.registry_files import read_registry
from quarterbook.sources.tables import read_table
from quarterbook.sources.warehouse import read_fact, read_star


def forecast_operator_expenses(
    spark: SparkSession, data_dir: str, ahead: int = 0
) -> DataFrame:
    """Forecast each operator's expenses for the warehouse's latest quarter from prior quarters.

    The latest quarter is held out, so the result serves as a backtest. With ``ahead=1``, the
    forecast is for the first unreported quarter instead.
    """
    return forecast.forecast_last_quarter(read_fact(spark, data_dir), ahead)


def segment_operators(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """Cluster operators into ``k`` peer groups by their mix of expense accounts.

    The features are the shares of each two-digit account group, so operator size has no effect. A
    large ``distance`` indicates an outlier that fits no cluster well.
    """
    return segments.segment_operators(
        read_fact(spark, data_dir, needs=["conta_contabil"]), k
    )


def predict_operator_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each operator's business category from its expenses, to impute unknown categories.

    Operators whose tax id ends in 7, 8 or 9 are held out as the ``test`` fold. Compare their actual
    and predicted categories to estimate accuracy on the ``unknown`` fold.
    """
    return categories.predict_categories(
        *read_star(spark, data_dir, needs=["conta_contabil"])
    )


def classify_uncoded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict from the description whether a line without an account code is an expense.

    The account filter silently drops these lines. Returns one row per description with its count of
    uncoded lines. A ``test`` fold of labeled descriptions is held out for evaluation.
    """
    return descriptions.classify_descriptions(
        read_table(spark, data_dir, "ledger_lines")
    )


def score_unusual_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank filings for audit by an anomaly score based on size, account mix and reversals.

    The baseline is the operator's other filings, or its category if there are too few.
    ``main_reason`` names the feature with the largest deviation.
    """
    ledger_df = read_table(spark, data_dir, "ledger_lines")
    return filings.score_filings(ledger_df, read_registry(spark, data_dir))
