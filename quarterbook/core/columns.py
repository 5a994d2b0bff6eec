"""Schema normalization for tables with varying column names, and other column utilities."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Aliases = Mapping[str, Sequence[str]]

# Candidate sort keys that record a table's source order, most specific first.
_SOURCE_ORDER_KEYS = (
    ("record_id",),
    ("line_id", "entry_id"),
    ("line_id",),
    ("archive_name", "member_path", "record_no", "entry_id"),
    ("archive_name", "member_path", "record_no"),
)


class MissingColumnError(ValueError):
    """Raised when an input is missing a required column."""


def get_source_order_columns(rows: DataFrame) -> list[str]:
    """Return the columns that sort ``rows`` in source order, or an empty list if there are none."""
    input_cols = set(rows.columns)
    return next(
        (
            list(sort_key)
            for sort_key in _SOURCE_ORDER_KEYS
            if input_cols.issuperset(sort_key)
        ),
        [],
    )


def has_unique_order(rows: DataFrame) -> bool:
    """Return whether the columns from ``get_source_order_columns`` uniquely identify each row.

    Consolidation replaces a line's registration number with every matching registry entry. After
    that fan-out, a line's position is only unique in combination with ``entry_id``.
    """
    order_cols = set(get_source_order_columns(rows))
    return bool(
        order_cols & {"record_id", "entry_id"}
        or (order_cols and "reg_ans" in rows.columns)
    )


def with_column_no_pushdown(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add or replace a column that is evaluated exactly once per row, regardless of later use.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference in the predicate. It cannot do this through a generator, so the value is wrapped in
    a single-element explode. Filters on other columns are still pushed down to the scan.
    """
    return rows.withColumn(name, F.explode(F.array(value)))


def filter_no_pushdown(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive columns without predicate pushdown recomputing them."""
    return (
        with_column_no_pushdown(rows, "_keep", condition).filter("_keep").drop("_keep")
    )


def normalize_headers(rows: DataFrame) -> DataFrame:
    """Remove double quotes from the column names, then trim and upper-case them."""
    return rows.toDF(*(name.replace('"', "").strip().upper() for name in rows.columns))


def map_aliases(rows: DataFrame, aliases: Aliases) -> DataFrame:
    """Rename aliased columns to their target names, and keep all other columns.

    If several aliases of one target are present, they are coalesced in the order listed.
    """
    names = rows.columns
    positional_df = rows.toDF(*(f"_{position}" for position in range(len(names))))
    columns = [(name, F.col(f"_{position}")) for position, name in enumerate(names)]
    all_aliases = {
        alias for target_aliases in aliases.values() for alias in target_aliases
    }
    selected = []
    for target, target_aliases in aliases.items():
        matches = [
            column
            for alias in target_aliases
            for name, column in columns
            if name == alias
        ]
        if matches:
            selected.append(F.coalesce(*matches).alias(target))
    selected += [
        column.alias(name) for name, column in columns if name not in all_aliases
    ]
    return positional_df.select(*selected)


def resolve_columns(
    rows: DataFrame,
    candidates: Aliases,
    optional: Collection[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select ``keep`` and, for each target, the first candidate column present in ``rows``.

    An unmatched target is omitted if ``optional``, and otherwise raises ``MissingColumnError``.
    """
    input_cols = rows.columns
    selected = [F.col(name) for name in keep]
    for target, names in candidates.items():
        source_col = next((name for name in names if name in input_cols), None)
        if source_col is not None:
            selected.append(F.col(f"`{source_col}`").alias(target))
        elif target not in optional:
            raise MissingColumnError(
                f"No column for {target}: expected one of {list(names)}, found {input_cols}."
            )
    return rows.select(*selected)


def conform_schema(
    rows: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Select ``keep`` and cast to ``schema``, dropping extra columns and null-filling missing ones."""
    input_cols = set(rows.columns)
    return rows.select(
        *keep,
        *(
            (F.col(field.name) if field.name in input_cols else F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        ),
    )


def fill_sentinels(rows: DataFrame, sentinels: Mapping[str, str]) -> DataFrame:
    """Fill nulls with each column's sentinel value, adding the column if it is missing."""
    input_cols = set(rows.columns)
    return rows.withColumns(
        {
            name: (
                F.coalesce(F.col(name), F.lit(sentinel))
                if name in input_cols
                else F.lit(sentinel)
            )
            for name, sentinel in sentinels.items()
        }
    )
