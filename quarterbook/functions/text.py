"""Validation and normalization of names, headers and codes."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from quarterbook.schemas import NOT_AVAILABLE, NOT_PROVIDED


def is_name_present(name: Column) -> Column:
    """Return whether a legal name is neither null, blank nor the placeholder. Never null."""
    return name.isNotNull() & name.rlike(r"\P{IsWhite_Space}") & (name != NOT_AVAILABLE)


def is_known_state(uf: Column) -> Column:
    return uf.isNotNull() & (uf != NOT_PROVIDED)


def is_all_digits(text: Column) -> Column:
    return text.rlike(r"\A\d++\z")


def normalize_header_cell(cell: Column) -> Column:
    """Trim whitespace from a header cell and convert it to uppercase."""
    whitespace = r"\p{IsWhite_Space}"
    return F.upper(
        F.regexp_replace(
            cell, rf"\A{whitespace}++|(?<!{whitespace}){whitespace}++\z", ""
        )
    )


def base_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def normalize_registration(registration: Column) -> Column:
    """Strip padding, leading zeros and a trailing ``.0``, all of which vary between exports."""
    return F.regexp_replace(F.trim(registration), r"\A0+|\.0\z", "")


def normalize_nfd(text: Column) -> Column:
    """Normalize to Unicode NFD with an Arrow UDF, splitting accents into separate characters."""

    @F.arrow_udf("string")
    def to_nfd(values: pa.Array) -> pa.Array:
        return pc.utf8_normalize(values, "NFD")

    return to_nfd(text)


def normalize_alphanumeric(text: Column) -> Column:
    """Convert to uppercase, strip accents and keep only ASCII letters and digits."""
    return F.regexp_replace(F.upper(normalize_nfd(text)), "[^A-Z0-9]+", "")
