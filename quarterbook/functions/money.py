"""Parsing of monetary amounts and exact decimal arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarterbook.schemas import MONEY_TYPE, TOTAL_TYPE

# Spark's cast accepts non-ASCII digits and control characters, and hangs on exponents in the
# millions, so input is validated with a regex before casting.
_NUMBER_PATTERN = r"\A\s*+[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
_SHORT_NUMBER_PATTERN = r"\A\s*+[+-]?\d{1,20}+(?:\.\d{0,20}+)?\s*+\z"


def zero_money() -> Column:
    return F.lit(0).cast(MONEY_TYPE)


def _truncate_number(number: Column) -> Column:
    """Rewrite a numeric string in bounded scientific notation that rounds to the same cents.

    The money type has 15 digits of precision and the 16th determines rounding. Clamping the
    magnitude is safe because values outside the bounds round to 0 or overflow either way.
    """
    digits = F.ltrim(
        F.replace(F.regexp_extract(number, r"[\d.]++", 0), F.lit(".")), F.lit("0")
    )
    scale = F.length(F.regexp_extract(number, r"\.(\d*+)", 1))
    exponent = F.regexp_extract(F.concat(number, F.lit(" e0")), r"[eE](\S++)", 1).cast(
        "double"
    )
    magnitude = F.least(
        F.greatest(F.length(digits) - scale + exponent, F.lit(-9)), F.lit(20)
    )
    sign = F.regexp_extract(number, r"\A\s*+(-?)", 1)
    return F.format_string("%s0.%.16s0e%d", sign, digits, magnitude.cast("int"))


def parse_decimal(text: Column) -> Column:
    """Parse ``1234.56`` or ``1.2e3``, rounding half away from zero to cents; null if invalid."""
    number = F.when(text.rlike(_SHORT_NUMBER_PATTERN), text).when(
        text.rlike(_NUMBER_PATTERN), _truncate_number(text)
    )
    return number.try_cast(MONEY_TYPE)


def parse_brazilian_decimal(text: Column) -> Column:
    """Parse ``1.234,56``. Every dot is treated as a thousands separator, so ``10.50`` is 1050."""
    return parse_decimal(F.replace(F.replace(text, F.lit(".")), F.lit(","), F.lit(".")))


def sum_where(amount: Column | str, condition: Column | None = None) -> Column:
    """Sum ``amount`` over the rows matching ``condition``, returning 0 if there are none."""
    if condition is not None:
        amount = F.when(condition, F.col(amount) if isinstance(amount, str) else amount)
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL_TYPE)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide in double precision, returning null unless the denominator is positive."""
    return F.when(
        denominator > 0, numerator.cast("double") / denominator.cast("double")
    )


def rounded_percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half away from zero to two decimals.

    Decimal division already rounds, so the quotient is first truncated exactly to three decimals
    to avoid double rounding errors.
    """
    scaled = part * 100_000
    thousandths = F.try_divide(scaled - F.try_mod(scaled, total), total)
    return (F.round(thousandths, -1) / 1000).cast("double")


def exceeds_mean(value: Column, total: Column, count: Column) -> Column:
    """Return whether ``value`` is strictly greater than ``total / count``, without dividing."""
    return value * count > total
