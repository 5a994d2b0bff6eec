"""Reporting period parsing from file names and date strings, and calendar quarter arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Period formats in portal archive names: "1T2025.zip" or "1t25.zip", and "2008_1_trimestre.zip".
QUARTER_FIRST_PATTERN = r"(\d)t(\d{2,4})"
YEAR_FIRST_PATTERN = r"(\d{4})_(\d)_trim"

# Patterns for the quarter and year in a ledger file name.
SOURCE_QUARTER_PATTERN = r"(\d)T"
SOURCE_YEAR_PATTERN = r"(\d{4})"


def extract_int(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract a capture group of ``pattern`` as an integer, or null if there is no match."""
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit("")).cast("int")


def parse_archive_period(
    filename: Column,
    quarter_first: str = QUARTER_FIRST_PATTERN,
    year_first: str = YEAR_FIRST_PATTERN,
) -> tuple[Column, Column]:
    """Parse the year and quarter from an archive name, ignoring case. Both are null if absent.

    Years with fewer than four digits are prefixed with "20". Ranges are not validated.
    """
    quarter_first = f"(?i){quarter_first}"
    year_first = f"(?i){year_first}"
    year_digits = F.nullif(F.regexp_extract(filename, quarter_first, 2), F.lit(""))
    year = F.when(F.length(year_digits) == 4, year_digits).otherwise(
        F.concat(F.lit("20"), year_digits)
    )
    return (
        F.coalesce(year.cast("int"), extract_int(filename, year_first, 1)),
        F.coalesce(
            extract_int(filename, quarter_first, 1),
            extract_int(filename, year_first, 2),
        ),
    )


def _extract_int_or_zero(text: Column, pattern: str) -> Column:
    # Cheaper than try_cast, which throws and catches an exception for every non-matching value.
    return F.concat_ws("", F.lit("0"), F.regexp_extract(text, pattern, 1)).cast("int")


def extract_source_year(filename: Column) -> Column:
    """Extract the first four consecutive digits as the year, or 0 if there is no match."""
    return _extract_int_or_zero(filename, SOURCE_YEAR_PATTERN)


def extract_source_quarter(filename: Column) -> Column:
    """Extract the first digit followed by an uppercase T, or 0 if there is no match."""
    return _extract_int_or_zero(filename, SOURCE_QUARTER_PATTERN)


def quarter_start(year: Column, quarter: Column) -> Column:
    """Return the quarter's first day. An unknown quarter defaults to January; year 0 gives null."""
    month = F.when(quarter.between(2, 4), quarter * 3 - 2).otherwise(1)
    return F.when(year > 0, F.make_date(year, month, F.lit(1)))


def parse_quarter_start(year: Column, quarter: Column) -> Column:
    """Return the first day of a quarter given as free text, such as ``3``, ``3T`` or ``3.0``.

    The lowest digit from 1 to 4 found in the text is used as the quarter.
    """
    year, quarter = year.cast("string"), quarter.cast("string")
    quarter_number = F.coalesce(
        *(F.when(quarter.contains(str(digit)), digit) for digit in (1, 2, 3, 4))
    )
    return quarter_start(
        F.when(year.rlike(r"\A\d{1,4}\z"), year.try_cast("int")), quarter_number
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict ``YYYY-MM-DD`` format, returning null if it is invalid."""
    return F.when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def to_iso_date_string(text: Column) -> Column:
    """Convert ``DD/MM/YYYY`` to ``YYYY-MM-DD``, leaving other strings unchanged."""
    return F.regexp_replace(text, r"\A(\d\d)/(\d\d)/(\d{4})\z", "$3-$2-$1")


def parse_date(text: Column) -> Column:
    """Parse ``YYYY-MM-DD``, ``DD/MM/YYYY`` or ``YYYY_0Q`` (the quarter's first day) as a date."""
    quarter_pattern = r"\A(\d{4})_0([1-4])\z"
    return F.coalesce(
        parse_iso_date(to_iso_date_string(text)),
        quarter_start(
            extract_int(text, quarter_pattern, 1), extract_int(text, quarter_pattern, 2)
        ),
    )


def quarter_index(date: Column) -> Column:
    """Return a sequential index of the date's quarter. Consecutive quarters differ by one."""
    return F.year(date) * 4 + F.quarter(date) - 1


def quarter_start_from_index(index: Column) -> Column:
    """Convert a ``quarter_index`` value to the first day of that quarter."""
    return F.make_date(
        F.shiftright(index, 2), F.pmod(index, F.lit(4)) * 3 + 1, F.lit(1)
    )
