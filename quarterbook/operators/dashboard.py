"""Dashboard statistics, as a single nested record or as flattened, ranked rows."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.core.storage import checkpoint
from quarterbook.operators import reports

KPI_COLUMNS = ("total_geral", "media_lancamento")

# Maps each ranking array in the record to the field that labels its entries.
RANKINGS = {"top_5_operadoras": "razao_social", "distribuicao_uf": "uf"}


def _build_ranking(name: str) -> Column:
    label_col = RANKINGS[name]
    entry = F.struct(F.negative("total").alias("order"), label_col, "total")
    entries = F.sort_array(F.collect_list(F.when(F.col("section") == name, entry)))
    return F.transform(entries, lambda item: item.dropFields("order")).alias(name)


def compute_statistics(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Return one record: grand total, mean line amount, top five operator names and state totals.

    The fact table is scanned once. Only the top five and one row per state are collected into arrays.
    """
    totals = checkpoint(reports.aggregate_line_totals(fact, "cnpj"))
    sections = [
        reports.compute_global_kpis(totals),
        reports.top_operators(totals, dim).withColumn(
            "section", F.lit("top_5_operadoras")
        ),
        reports.region_distribution(totals, dim).withColumn(
            "section", F.lit("distribuicao_uf")
        ),
    ]
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), sections
    )
    return combined.agg(
        *(F.max(name).alias(name) for name in KPI_COLUMNS),
        *map(_build_ranking, RANKINGS)
    )


def flatten_statistics(stats: DataFrame) -> DataFrame:
    """Flatten ``compute_statistics`` into ``section``, ``rank_no``, ``label`` and ``amount``."""

    def build_row(section: str, rank: Column, label: Column, amount: Column) -> Column:
        return F.struct(
            F.lit(section).alias("section"),
            rank.alias("rank_no"),
            label.cast("string").alias("label"),
            amount.cast("double").alias("amount"),
        )

    def build_ranked_rows(name: str) -> Column:
        return F.transform(
            name,
            lambda entry, index: build_row(
                name, index + 1, entry[RANKINGS[name]], entry["total"]
            ),
        )

    kpi_rows = F.array(
        *(build_row(name, F.lit(1), F.lit(None), F.col(name)) for name in KPI_COLUMNS)
    )
    return stats.select(F.inline(F.concat(kpi_rows, *map(build_ranked_rows, RANKINGS))))
