"""Fallback parsing for the issue dates that cleaning rejects.

Recovered dates are suggestions, so they are kept separate from cleaning and record their method.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import (
    ENGLISH_MONTHS,
    expand_two_digit_year,
    try_make_date,
)
from tallyhouse.functions.text import lower, strip
from tallyhouse.operators.cleaning import clean_fields

SPANISH_MONTHS = (
    "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre"
).split()
MONTH_NUMBERS = {
    spelling: number
    for months in (ENGLISH_MONTHS, SPANISH_MONTHS)
    for number, name in enumerate(months, 1)
    for spelling in (name, name[:3])
} | {"sept": 9, "set": 9, "setiembre": 9}

# Serial dates count days from this epoch. Five-digit numbers in this range (1954 to 2091) qualify.
SPREADSHEET_EPOCH = "1899-12-30"
SPREADSHEET_SERIAL_RANGE = (20_000, 70_000)

# Times of day, weekdays, ordinal suffixes and stop words, none of which affects the date.
_IGNORED_TOKENS_PATTERN = (
    r"t?\d{1,2}:\d\d.*"
    r"|\b(?:mon|tues?|wed(?:nes)?|thu(?:rs)?|fri|sat(?:ur)?|sun)(?:day)?\b"
    r"|\b(?:lunes|martes|mi[eé]rcoles|jueves|viernes|s[aá]bado|domingo)\b"
    r"|(?<=\d)(?:(?:st|nd|rd|th|ro)\b|[º°])"
    r"|\b(?:the|of|del?)\b"
)


def _parse_with_fallbacks(tokens: Column, sent_date: Column) -> Column:
    """Return a (``method``, ``day``) struct for the first rule that parses the tokens as a date."""
    month_lookup = F.create_map(
        *(F.lit(item) for pair in MONTH_NUMBERS.items() for item in pair)
    )
    has_one_token, has_two_tokens, has_three_tokens = (
        F.size(tokens) == count for count in (1, 2, 3)
    )

    def parse_int_token(index: int, pattern: str) -> Column:
        token = F.get(tokens, index)
        return F.when(token.rlike(f"^{pattern}$"), token.cast("int"))

    def infer_latest_date(month: Column, day: Column) -> Column:
        same_year, previous_year = (
            try_make_date(F.year(sent_date) - n, month, day) for n in (0, 1)
        )
        return F.when(same_year <= sent_date, same_year).otherwise(previous_year)

    year = [parse_int_token(index, r"[12]\d{3}") for index in range(3)]
    short_num = [parse_int_token(index, r"\d\d?") for index in range(3)]
    named_month = [
        F.try_element_at(month_lookup, F.get(tokens, index)) for index in range(2)
    ]
    month = [F.coalesce(named_month[index], short_num[index]) for index in range(2)]
    trailing_year = F.coalesce(year[2], expand_two_digit_year(short_num[2]))
    first_day = F.lit(1)
    serial = parse_int_token(0, r"\d{5}")
    is_serial = serial.between(*SPREADSHEET_SERIAL_RANGE) & (
        has_one_token | has_two_tokens & F.get(tokens, 1).rlike(r"^\d")
    )

    parse_rules = [
        (
            "spelled_out",
            has_three_tokens,
            try_make_date(trailing_year, named_month[1], short_num[0]),
        ),
        (
            "spelled_out",
            has_three_tokens,
            try_make_date(trailing_year, named_month[0], short_num[1]),
        ),
        (
            "spelled_out",
            has_three_tokens,
            try_make_date(year[0], named_month[1], short_num[2]),
        ),
        (
            "loose_separators",
            has_three_tokens,
            try_make_date(year[0], short_num[1], short_num[2]),
        ),
        (
            "loose_separators",
            has_three_tokens,
            try_make_date(year[2], short_num[1], short_num[0]),
        ),
        (
            "loose_separators",
            has_three_tokens,
            try_make_date(year[2], short_num[0], short_num[1]),
        ),
        (
            "day_before_month",
            has_three_tokens,
            try_make_date(year[0], short_num[2], short_num[1]),
        ),
        ("spreadsheet_day", is_serial, F.date_add(F.lit(SPREADSHEET_EPOCH), serial)),
        ("day_missing", has_two_tokens, try_make_date(year[0], month[1], first_day)),
        ("day_missing", has_two_tokens, try_make_date(year[1], month[0], first_day)),
        ("year_missing", has_two_tokens, infer_latest_date(month[1], short_num[0])),
        ("year_missing", has_two_tokens, infer_latest_date(month[0], short_num[1])),
    ]
    candidates = [
        F.struct(F.lit(method).alias("method"), F.when(condition, day).alias("day"))
        for method, condition, day in parse_rules
    ]
    return F.get(
        F.filter(F.array(*candidates), lambda candidate: candidate["day"].isNotNull()),
        0,
    )


def recover_dates(raw: DataFrame) -> DataFrame:
    """Return a recovery result for each raw row with a non-blank date that cleaning cannot parse.

    ``recovered_date`` is null where the ``method`` is ``unrecoverable``, e.g. for 30 February.
    ``is_exact`` is false where a part is inferred: the first of the month for ``day_missing``, and
    the latest matching date on or before ``sent_at`` for ``year_missing``. ``days_before_sent``
    helps check whether the date is plausible.
    """
    raw_date = F.col("written_date")
    # The explode blocks predicate pushdown, so the filter does not parse the date a second time.
    rejected = (
        clean_fields(raw.withColumn("written_date", F.col("issue_date")))
        .select(
            "row_id",
            "sent_at",
            raw_date,
            F.explode_outer(F.array("issue_date")).alias("read"),
        )
        .filter(F.isnull("read") & (strip(raw_date) != ""))
    )
    text = F.regexp_replace(lower(raw_date), _IGNORED_TOKENS_PATTERN, " ")
    sent_date = F.col("sent_at").cast("date")
    recovered_date = F.col("found.day")
    method = F.col("found.method")
    return (
        rejected.withColumn(
            "words", F.regexp_extract_all(text, F.lit(r"\d+|\p{L}+"), 0)
        )
        .withColumn("found", _parse_with_fallbacks(F.col("words"), sent_date))
        .select(
            "row_id",
            raw_date,
            recovered_date.alias("recovered_date"),
            F.coalesce(method, F.lit("unrecoverable")).alias("method"),
            (~method.isin("day_missing", "year_missing")).alias("is_exact"),
            F.datediff(sent_date, recovered_date).alias("days_before_sent"),
        )
    )
