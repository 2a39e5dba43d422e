"""Money and quantity expressions. Amounts are exact decimals, rounded half away from zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.text import SPACES_PATTERN
from tallyhouse.schemas import AMOUNT_SUM_TYPE, PRICE_TYPE

# Removed from an amount, in this order, before parsing. A comma is always a thousands separator.
CURRENCY_STRIP_TOKENS = ("$", "USD", "usd", ",", " ")

NUMBER_PATTERN = r"[-+]?(?:\d++\.?\d*+|\.\d++)(?:[eE][-+]?\d++)?"


def extract_numeric_string(text: Column) -> Column:
    """Return the trimmed text if it is a number in plain or scientific notation, else null."""
    pattern = rf"^{SPACES_PATTERN}({NUMBER_PATTERN}){SPACES_PATTERN}\z"
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))


def extract_amount_string(text: Column) -> Column:
    """Return the numeric part of a currency string such as ``USD 1,234.50``, or null if invalid."""
    for token in CURRENCY_STRIP_TOKENS:
        text = F.replace(text, F.lit(token))
    return extract_numeric_string(text)


def to_price(numeric_str: Column) -> Column:
    """Round ``extract_numeric_string`` output to six decimals; null if its magnitude is >= 10^12."""
    # The decimal cast hangs or fails on extreme exponents, so check the range as a double first.
    magnitude = F.abs(numeric_str.cast("double"))
    return F.when(magnitude < 1e-7, 0).when(
        magnitude <= 1e12, numeric_str.try_cast(PRICE_TYPE)
    )


def to_quantity(numeric_str: Column) -> Column:
    """Truncate ``extract_numeric_string`` output toward zero; null on 32-bit overflow."""
    as_double = numeric_str.cast("double")
    as_long = as_double.cast("bigint")
    # Casting to double rounds 2.99999999999999999 up to 3; detect this from the leading digits.
    digits = F.rpad(F.regexp_replace(numeric_str, r"^[-+0.]+|\.|[eE].*", ""), 10, "0")
    rounded_up = (F.length(numeric_str) > 15) & ~digits.startswith(
        F.abs(as_long).cast("string")
    )
    truncated = F.when(
        rounded_up, as_long - F.signum(as_long).cast("bigint")
    ).otherwise(as_long)
    return F.when(F.abs(as_double) < 2**32, truncated.try_cast("int"))


def compute_line_total(qty: Column, unit_price: Column) -> Column:
    """Multiply quantity by price and round to cents, in a type wide enough to avoid overflow."""
    return (qty * unit_price).cast("decimal(26,2)")


def or_zero(amount: Column | str) -> Column:
    """Coalesce a null amount to 0 and cast it to ``AMOUNT_SUM_TYPE`` for reporting."""
    return F.coalesce(amount, F.lit(0)).cast(AMOUNT_SUM_TYPE)


def sum_amounts(amount: Column | str) -> Column:
    """Return the exact sum of a group's amounts, or 0 if it has no non-null values."""
    return or_zero(F.sum(amount))


def format_pesos(amount: Column) -> Column:
    """Format an amount as Argentine pesos, such as ``-$ 1.234,50`` with a non-breaking space."""
    symbol = F.when(amount < 0, "-$\xa0").otherwise("$\xa0")
    magnitude = F.format_number(F.round(F.abs(amount), 2), 2)
    return F.concat(symbol, F.translate(magnitude, ",.", ".,"))
