"""Brazilian currency and date formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_brazilian_money(amount: Column) -> Column:
    """Format an amount as ``1.234,50``, with a third decimal if nonzero. Null becomes ``0,00``."""
    formatted = F.format_number(F.round(F.coalesce(amount, F.lit(0)), 3), 3)
    return F.translate(F.regexp_replace(formatted, r"0\z", ""), ",.", ".,")


def format_brazilian_date(day: Column) -> Column:
    """Format a date as ``31/12/2025``. Null becomes ``-``."""
    return F.coalesce(F.date_format(day, "dd/MM/yyyy"), F.lit("-"))
