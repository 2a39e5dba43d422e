"""Expressions for parsing point-of-sale dates and deriving date keys and calendar attributes.

Parsing has three steps: ``extract_date_token``, ``parse_date_fields`` and ``resolve_date``. Each
references its argument several times, so use a separate projection per step to evaluate the regex
only once per row.
"""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.text import SPACES_PATTERN

DatePolicy = Literal["iso", "legacy"]

# Two-digit years resolve to within 50 years of this year.
PIVOT_YEAR = 2026

ENGLISH_MONTHS = (
    "january february march april may june july august september october november december"
).split()

_WORD = "[A-Za-z]++"
_NUMBER = r"(?:[1-9]\d{3}|\d{1,2})"
_DELIMITED_DATE = (
    rf"(?:{_NUMBER}[-/.](?:{_NUMBER}|{_WORD})|{_WORD}[-/.]{_NUMBER})[-/.]{_NUMBER}"
)
_COMPACT_DATE = r"[1-9]\d{7}|\d{6}"
_DATE_PATTERN = (
    rf"^{SPACES_PATTERN}({_DELIMITED_DATE}|{_COMPACT_DATE})(?: |T\d|{SPACES_PATTERN}\z)"
)


def extract_date_token(text: Column) -> Column:
    """Return the leading date in hyphenated or compact form, or an empty string if absent."""
    token = F.coalesce(F.regexp_extract(text, _DATE_PATTERN, 1), F.lit(""))
    return F.replace(F.replace(token, F.lit("/"), F.lit("-")), F.lit("."), F.lit("-"))


def parse_date_fields(token: Column) -> Column:
    """Parse a date token into a struct of its numeric parts ``a, b, c``, plus ``named``.

    ``named`` is the 1-based position of the month name, or 0 if there is none. Empty tokens and
    unrecognized month names parse to zeros, which resolve to a null date.
    """
    month_names = F.lit(",".join(f"{name[:3]},{name}" for name in ENGLISH_MONTHS))

    def select_field(if_delimited: Column, if_compact: Column) -> Column:
        return F.when(token.contains("-"), if_delimited).otherwise(if_compact)

    def parse_field(text: Column) -> Column:
        month = F.shiftright(F.find_in_set(F.lower(text), month_names) + 1, 1)
        starts_with_digit = text.between("0", ":")
        return F.coalesce(F.when(starts_with_digit, text.cast("int")), month)

    first_two = F.substring_index(token, "-", 2)
    a = select_field(
        F.substring_index(token, "-", 1), F.substring(token, 1, F.length(token) - 4)
    )
    b = select_field(F.substring_index(first_two, "-", -1), F.substring(token, -4, 2))
    c = select_field(F.substring_index(token, "-", -1), F.substring(token, -2, 2))
    month_name_pos = F.when(a >= "A", 1).when(b >= "A", 2).otherwise(0)
    return F.struct(
        parse_field(a).alias("a"),
        parse_field(b).alias("b"),
        parse_field(c).alias("c"),
        month_name_pos.alias("named"),
    )


def resolve_date(
    fields: Column, policy: DatePolicy = "iso", pivot: int = PIVOT_YEAR
) -> Column:
    """Resolve three parsed fields to a date, or null if the date is invalid.

    Field order precedence is year-first, then day-first, then month-first. The ``legacy`` policy
    reproduces a bug in the old loader, which parsed 2024-01-05 as May 1.
    """
    if policy not in ("iso", "legacy"):
        raise ValueError(f"The date policy must be 'iso' or 'legacy', not {policy!r}")
    a = fields["a"]
    b = fields["b"]
    c = fields["c"]
    month_name_pos = fields["named"]
    is_numeric = month_name_pos == 0
    year_first = (is_numeric & (a > 31)) | (
        (month_name_pos != 1) & (b <= 12) & (c <= 31)
    )
    month_first = (month_name_pos == 1) | ((a <= 12) & (b > 12))
    year = F.when(year_first, a).otherwise(c)
    month = F.when(month_first, a).otherwise(b)
    day = F.when(year_first, c).when(month_first, b).otherwise(a)
    if policy == "legacy":
        should_swap = year_first & is_numeric & (c <= 12)
        month = F.when(should_swap, c).otherwise(month)
        day = F.when(should_swap, b).otherwise(day)
    return try_make_date(expand_two_digit_year(year, pivot), month, day)


def expand_two_digit_year(year: Column, pivot: int = PIVOT_YEAR) -> Column:
    """Expand two-digit years into [pivot - 50, pivot + 49], leaving other years unchanged."""
    min_year = pivot - 50
    return F.when(year < 100, F.pmod(year - min_year, 100) + min_year).otherwise(year)


def try_make_date(year: Column, month: Column, day: Column) -> Column:
    """Build a date from its parts, returning null where ``make_date`` would fail the job."""
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(year, month, day, zero, zero, zero).cast("date")


def date_key(date: Column) -> Column:
    """Return the date dimension key as a YYYYMMDD integer."""
    return (F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)).cast(
        "bigint"
    )


def date_from_key(date_id: Column) -> Column:
    """Convert a ``date_key`` value back to a date, or null if the key is invalid."""
    is_eight_digits = date_id.between(10_000_000, 99_999_999)
    year = (date_id / 10000).cast("int")
    month = (date_id / 100).cast("int") % 100
    return F.when(
        is_eight_digits, try_make_date(year, month, (date_id % 100).cast("int"))
    )


def month_index(date: Column) -> Column:
    """Return an index that increments with each calendar month."""
    return F.year(date) * 12 + F.month(date)


def calendar_attributes(date: Column) -> list[Column]:
    """Return the date dimension columns for a date.

    Weeks start on Sunday, which is weekday 1; days before the year's first Sunday are in week 0.
    """
    weekday = F.dayofweek(date)
    return [
        date_key(date).alias("date_id"),
        date.alias("full_date"),
        F.dayofmonth(date).alias("day_no"),
        F.month(date).alias("month_no"),
        F.year(date).alias("year_no"),
        F.quarter(date).alias("quarter_no"),
        ((F.dayofyear(date) + 7 - weekday) / 7).cast("int").alias("week_of_year"),
        weekday.alias("day_of_week"),
        weekday.isin(1, 7).alias("is_weekend"),
    ]
