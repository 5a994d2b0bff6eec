"""Parse and validate CNPJs: 14-digit company tax IDs ending in two modulo 11 check digits."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TAX_ID_LENGTH = 14

# Weights of the digits that precede the first and the second check digit.
FIRST_CHECK_WEIGHTS = (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
SECOND_CHECK_WEIGHTS = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)


def parse_tax_id(text: Column) -> Column:
    """Parse a tax ID as a long, ignoring non-digits. Return null unless it has 14 digits."""
    digits = F.regexp_replace(text, r"\D+", "")
    is_unformatted = text.rlike(rf"\A\d{{{TAX_ID_LENGTH}}}\z")
    return (
        F.when(is_unformatted, text)
        .when(F.length(digits) == TAX_ID_LENGTH, digits)
        .try_cast("long")
    )


def has_valid_check_digits(column_name: str) -> Column:
    """Return whether the named column of ``parse_tax_id`` results holds a valid ID. Never null.

    The expression references its input 28 times, so it takes the name of a precomputed column.
    IDs consisting of one repeated digit are placeholders and always invalid.
    """
    quoted_name = f"`{column_name}`"
    digits = [
        f"({quoted_name} div {10**power} % 10)"
        for power in reversed(range(TAX_ID_LENGTH))
    ]
    conditions = [f"{quoted_name} % {'1' * TAX_ID_LENGTH} != 0"]
    for weights in (FIRST_CHECK_WEIGHTS, SECOND_CHECK_WEIGHTS):
        # Doubles are exact for these small sums and avoid an overflow check per term in codegen.
        weighted_sum = " + ".join(
            f"{weight}d * {digit}" for weight, digit in zip(weights, digits)
        )
        # sum * 10 % 11 equals (11 - sum % 11) % 11; the final % 10 maps 10 to 0.
        conditions.append(f"({weighted_sum}) * 10 % 11 % 10 = {digits[len(weights)]}")
    return F.expr(f"coalesce({' and '.join(conditions)}, false)")


def restore_tax_id(text: Column) -> Column:
    """Repair an ID that was read as a number: strip a trailing ``.0`` and restore leading zeros."""
    digits = F.regexp_extract(text, rf"\A(\d{{1,{TAX_ID_LENGTH}}})(?:\.0)?\z", 1)
    return F.when(digits != "", F.lpad(digits, TAX_ID_LENGTH, "0")).otherwise(text)
