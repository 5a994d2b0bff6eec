"""Ingest archives into normalized expense lines and audit their contents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.core.columns import (
    Aliases,
    conform_schema,
    map_aliases,
    normalize_headers,
    get_source_order_columns,
    filter_no_pushdown,
)
from quarterbook.core.joins import lookup_join
from quarterbook.core.ordering import dedup_keep_first
from quarterbook.core.storage import materialize
from quarterbook.functions.text import base_name, normalize_header_cell
from quarterbook.operators.ledger import (
    EXPENSE_ACCOUNT_PREFIX,
    filter_account_prefix,
    is_expense,
    parse_amounts,
)
from quarterbook.schemas import NORMALIZED_SCHEMA
from quarterbook.sources.archives import describe_members, read_member_blocks
from quarterbook.sources.blocks import OK
from quarterbook.sources.delimited import split_records, with_cells

# Accepted source header names for each ledger column, in order of preference.
LEDGER_ALIASES = {
    "data_referencia": ("DATA", "DT_REGISTRO", "ANO_TRIMESTRE"),
    "reg_ans": ("REG_ANS", "REGISTRO_ANS", "CD_OPERADORA"),
    "cd_conta_contabil": ("CD_CONTA_CONTABIL", "CONTA"),
    "descricao": ("DESCRICAO", "DS_CONTA"),
    "vl_saldo_final": ("VL_SALDO_FINAL", "VALOR", "SALDO"),
}

LINEAGE_COLUMNS = ("archive_name", "member_path", "record_no")
_RETAINED_COLUMNS = ("reg_ans", "cd_conta_contabil", "descricao", "vl_saldo_final")


def _find_header_indexes(aliases: Sequence[str]) -> Column:
    """Return the indexes of the header ``names`` that match ``aliases``, in order of preference."""

    def match_alias(alias: str) -> Column:
        return F.transform("names", lambda name, index: F.when(name == alias, index))

    return F.array_compact(F.concat(*map(match_alias, aliases)))


def with_lineage(lines: DataFrame) -> DataFrame:
    """Add ``arquivo_origem``, the base name of each line's source file."""
    return lines.withColumn("arquivo_origem", base_name(F.col("member_path")))


def consolidate_files(
    archives: DataFrame,
    aliases: Aliases = LEDGER_ALIASES,
    prefix: str = EXPENSE_ACCOUNT_PREFIX,
) -> DataFrame:
    """Read all ledger files' expense lines into one schema, with an error row per unreadable file.

    Lines and errors are returned together, distinguished by ``status``, so archives are extracted
    only once. Headers are matched once per block, not per line. A file without an account column
    keeps all its records.
    """
    blocks = (
        read_member_blocks(archives)
        .withColumn("names", F.transform("header", normalize_header_cell))
        .withColumns(
            {
                f"{name}_at": _find_header_indexes(aliases[name])
                for name in _RETAINED_COLUMNS
            }
        )
    )
    has_account_column = (F.col("status") == OK) & (F.size("cd_conta_contabil_at") > 0)
    records = with_cells(
        split_records(blocks), {name: F.col(f"{name}_at") for name in _RETAINED_COLUMNS}
    )
    lines = filter_no_pushdown(records, ~has_account_column | is_expense(prefix))
    parsed = parse_amounts(lines).withColumn("vl_saldo_final", F.col("amount"))
    return with_lineage(parsed).select(
        *LINEAGE_COLUMNS, *NORMALIZED_SCHEMA.names, "status"
    )


def normalize_ledger(
    df: DataFrame,
    aliases: Aliases = LEDGER_ALIASES,
    prefix: str = EXPENSE_ACCOUNT_PREFIX,
) -> DataFrame:
    """Apply the ``consolidate_files`` normalization to a ledger already split into columns.

    ``df`` gives each line's source file in ``arquivo_origem``. Source order columns are preserved.
    """
    order_cols = get_source_order_columns(df)
    passthrough_aliases = {
        name: [name.upper()] for name in (*order_cols, "arquivo_origem")
    }
    lines = filter_account_prefix(
        map_aliases(normalize_headers(df), passthrough_aliases | aliases), prefix
    )
    if "vl_saldo_final" in lines.columns:
        lines = parse_amounts(lines).withColumn("vl_saldo_final", F.col("amount"))
    return conform_schema(lines, NORMALIZED_SCHEMA, keep=order_cols)


def filter_ingested_lines(ingested: DataFrame) -> DataFrame:
    """Return the expense lines from the output of ``consolidate_files``."""
    return ingested.filter(F.col("status") == OK).select(
        *LINEAGE_COLUMNS, *NORMALIZED_SCHEMA.names
    )


def filter_ingest_errors(ingested: DataFrame) -> DataFrame:
    """Return the unreadable archives and members from the output of ``consolidate_files``."""
    return ingested.filter(F.col("status") != OK).select(
        "archive_name", "member_path", "status"
    )


def archive_members(archives: DataFrame) -> DataFrame:
    """List each ledger file's status and, if readable, its dialect and column and record counts."""
    return describe_members(archives).select(
        "archive_name",
        "member_path",
        "status",
        "encoding",
        "delimiter",
        F.array_size("header").alias("column_count"),
        "record_count",
    )


def header_drift(archives: DataFrame, aliases: Aliases = LEDGER_ALIASES) -> DataFrame:
    """Report each header name's target column, frequency, first and last dates, and collisions."""
    alias_to_target = F.create_map(
        *(
            F.lit(item)
            for target, names in aliases.items()
            for name in names
            for item in (name, target)
        )
    )

    def has_multiple_sources(target: Column) -> Column:
        return F.size(F.filter("targets", lambda other: other == target)) > 1

    header_cells = (
        describe_members(archives)
        .withColumn(
            "targets",
            F.transform(
                "header", lambda cell: alias_to_target[normalize_header_cell(cell)]
            ),
        )
        .withColumn("clashing", F.filter(F.lit(list(aliases)), has_multiple_sources))
        .withColumn("spelling", F.explode(F.array_compact("header")))
        .withColumn("header_name", normalize_header_cell(F.col("spelling")))
        .withColumn("target", alias_to_target[F.col("header_name")])
    )
    member_key = F.struct("archive_name", "member_path")
    has_collision = F.array_contains("clashing", F.col("target"))
    return header_cells.groupBy("header_name", "target").agg(
        F.count_distinct(member_key).alias("member_count"),
        F.count_distinct("spelling").alias("spelling_count"),
        F.count_distinct(F.when(has_collision, member_key)).alias("clash_count"),
        F.min("landed_at").cast("date").alias("first_landed"),
        F.max("landed_at").cast("date").alias("last_landed"),
    )


def duplicate_deliveries(archives: DataFrame) -> DataFrame:
    """Return each ledger file that is byte-identical to an earlier one, paired with the original.

    SHA-256 digests are shuffled instead of contents, and each duplicate joins only to the original.
    """
    member_key = ["archive_name", "member_path"]
    members = materialize(
        describe_members(archives)
        .filter(F.col("record_count") > 0)
        .select("digest", "landed_at", *member_key, "record_count")
    )
    originals = dedup_keep_first(
        members, ["digest"], ["landed_at", *member_key]
    ).select(
        "digest",
        F.col("archive_name").alias("original_archive"),
        F.col("member_path").alias("original_member"),
    )
    return (
        lookup_join(
            members,
            originals,
            ["digest"],
            "inner",
            spread_by=member_key,
            bounded_by=members,
        )
        .filter("archive_name != original_archive or member_path != original_member")
        .select(*member_key, "original_archive", "original_member", "record_count")
    )
