"""Jobs that load and maintain the warehouse tables."""

from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.core import storage
from quarterbook.operators import reports, star, validation
from quarterbook.plans.inputs import read_consolidated, read_valid
from quarterbook.plans.outputs import log, resolve_output_folder, write_stage_metrics
from quarterbook.sources import warehouse
from quarterbook.sources.registry_files import read_registry
from quarterbook.sources.stage_files import read_stage
from quarterbook.sources.tables import read_table, table_path
from quarterbook.sources.warehouse import FACT, StarSchema, read_dimension

# Post-load reports: name -> (report function, label column, measure column).
LOAD_REPORTS = {
    "top_growth": (reports.top_growth, "razao_social", "crescimento_pct"),
    "top_regions": (reports.top_regions, "uf", "total_despesas_estado"),
    "above_market_by_name": (
        reports.above_market_by_name,
        "razao_social",
        "qtd_trimestres_acima",
    ),
}
_REPORT_SCHEMA = "report string, rank_no int, label string, measure double"


def _build_and_write_star(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    valid_path: str | None,
    enriched_path: str | None,
) -> StarSchema:
    lines_path = valid_path or enriched_path
    with storage.scratch_space(spark):
        if lines_path:
            valid = read_stage(spark, lines_path)
        else:
            valid = storage.materialize(read_valid(spark, data_dir))
        fact = star.build_fact(valid)
        if enriched_path:
            dim = star.build_dim(
                read_stage(spark, enriched_path) if valid_path else valid
            )
        else:
            dim = star.build_dim_from_valid(valid, read_registry(spark, data_dir))
        return warehouse.write_star(dim, fact, folder)


def load_star_schema(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    valid_path: str | None = None,
    enriched_path: str | None = None,
) -> DataFrame:
    """Overwrite the fact and dimension tables and return the fact rows joined to their operators.

    The fact table has one row per valid line, dated to the first day of its quarter, and the
    dimension has one row per tax id. Both can then be queried by name in SQL, and ``out_dir`` can
    be used as input to the reports. Consolidated lines have no account codes; for account-level
    reports, load with ``ledger_to_warehouse``.
    """
    folder = resolve_output_folder(spark, out_dir, "load_star_schema")
    return star.denormalize_fact(
        *_build_and_write_star(spark, data_dir, folder, valid_path, enriched_path)
    ).select(
        "cnpj", "data_referencia", "valor_despesa", "razao_social", "uf", "modalidade"
    )


def _run_report(name: str, stored: StarSchema, folder: str) -> DataFrame:
    spark = stored.fact.sparkSession
    build_report, label_col, measure_col = LOAD_REPORTS[name]
    try:
        report = build_report(*stored).select(
            F.lit(name).alias("report"),
            "rank_no",
            F.col(label_col).alias("label"),
            F.col(measure_col).cast("double").alias("measure"),
        )
        result = storage.checkpoint(report)
    except (PySparkException, Py4JJavaError) as error:
        log.exception("The report %s failed", name)
        write_stage_metrics(
            spark, folder, name, status="failed", error=str(error).partition("\n")[0]
        )
        return spark.createDataFrame([], _REPORT_SCHEMA)
    write_stage_metrics(spark, folder, name, status="ok")
    return result


def load_and_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    valid_path: str | None = None,
    enriched_path: str | None = None,
) -> DataFrame:
    """Load the star schema, then run the growth, state and above-market reports on it.

    A failed report is recorded under ``reports`` in ``out_dir`` and does not stop the others.
    """
    folder = resolve_output_folder(spark, out_dir, "load_and_report")
    star_schema = _build_and_write_star(
        spark, data_dir, folder, valid_path, enriched_path
    )
    report_tasks = (
        partial(_run_report, name, star_schema, folder) for name in LOAD_REPORTS
    )
    return reduce(DataFrame.union, storage.run_concurrently(spark, *report_tasks))


def upsert_operator_dimension(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    registry_path: str | None = None,
) -> DataFrame:
    """Upsert the registry into the dimension in ``out_dir`` and return it with ``change_kind``.

    New valid tax ids are inserted, and relocated or renamed companies are updated. No rows are
    deleted, and a null in the registry does not overwrite the existing value.

    The first run is seeded from the dimension in ``data_dir``, which may be the same folder. The
    result is written as a new version, so reports read the previous one until the write completes.
    """
    registry = read_registry(spark, data_dir, registry_path)
    folder = resolve_output_folder(spark, out_dir, "upsert_operator_dimension")
    dim_table = warehouse.get_versioned_dimension(spark, folder)
    if not dim_table.versions():
        initial_dim = read_dimension(spark, data_dir)
        dim_table.write(initial_dim.withColumn("change_kind", F.lit("unchanged")), 0)
    merged = star.merge_dimension(dim_table.latest(), registry)
    return dim_table.write(merged, dim_table.next_version()).rows


def replace_fact_quarters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    consolidated_path: str | None = None,
) -> DataFrame:
    """Overwrite the incoming quarters of the fact table in ``out_dir`` and summarize the result.

    The first run is seeded from the fact table in ``data_dir``. Invalid lines and lines with an
    ambiguous quarter are written to ``set_aside``. The job is idempotent, even when rerun after an
    interruption.
    """
    lines = read_consolidated(spark, data_dir, consolidated_path)
    folder = resolve_output_folder(spark, out_dir, "replace_fact_quarters")

    def seed_fact_if_missing() -> None:
        if not warehouse.has_partitioned_fact(spark, folder):
            warehouse.write_fact(read_table(spark, data_dir, FACT), folder)

    validated = validation.validate(lines, [star.rule_unambiguous_quarter()])
    paths = table_path(folder, "delivery"), table_path(folder, "set_aside")
    (valid, rejected), _ = storage.run_concurrently(
        spark,
        lambda: warehouse.write_valid_and_rejected(validated, *paths),
        seed_fact_if_missing,
    )
    dated_lines = star.with_fact_date(valid.rows)
    incoming_fact = star.build_incoming_fact(
        dated_lines, read_table(spark, folder, FACT)
    )
    warehouse.overwrite_quarters(incoming_fact, folder)
    write_stage_metrics(
        spark, folder, "reload", delivered=valid.row_count, set_aside=rejected.row_count
    )
    return star.summarize_reload(read_table(spark, folder, FACT), dated_lines)
