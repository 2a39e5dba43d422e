"""Scalar Python reference implementation of the cleaning rules, used to test Spark expressions."""

import calendar
import datetime
import decimal
import hashlib
import re
from decimal import Decimal

_WHITESPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"
)
_MONTHS = {
    name.lower(): number
    for names in (calendar.month_name, calendar.month_abbr)
    for number, name in enumerate(names)
    if number
}
_DECIMAL_CONTEXT = decimal.Context(prec=200, rounding=decimal.ROUND_HALF_UP)


def strip(text: str) -> str:
    return text.strip(_WHITESPACE)


def parse_date(text: str | None, legacy: bool = False) -> datetime.date | None:
    token = re.split("T[0-9]", strip(text or "").split(" ")[0])[0]
    is_compact = re.fullmatch("[0-9]{8}|[0-9]{6}", token)
    parts = (
        [token[:-4], token[-4:-2], token[-2:]]
        if is_compact
        else re.split("[-/.]", token)
    )
    if len(parts) != 3:
        return None
    a, b, c = (
        int(p) if re.fullmatch("[0-9]{1,2}|[1-9][0-9]{3}", p) else None for p in parts
    )
    month_a = _MONTHS.get(parts[0].lower())
    month_b = _MONTHS.get(parts[1].lower())
    if None in (month_a or a, month_b or b, c) or (month_a and month_b):
        return None
    if month_a:
        year, month, day = c, month_a, b
    elif month_b:
        year, month, day = (c, month_b, a) if c > 31 else (a, month_b, c)
    elif a > 31 or (b <= 12 and c <= 31):
        year, month, day = (a, c, b) if legacy and c <= 12 else (a, b, c)
    else:
        year, month, day = (c, b, a) if a > 12 or b <= 12 else (c, a, b)
    if year < 100:
        year += 2000 if year < 76 else 1900
    try:
        return datetime.date(year, month, day)
    except ValueError:
        return None


def parse_number(text: str | None) -> Decimal | None:
    text = strip(text or "")
    is_number = re.fullmatch(r"[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?", text)
    return Decimal(text) if is_number else None


def round_within_limit(
    number: Decimal | None, scale: int, limit: int
) -> Decimal | None:
    if number is None or number.copy_abs() >= limit:
        return None
    number = number.quantize(Decimal(10) ** -scale, context=_DECIMAL_CONTEXT)
    return number if abs(number) < limit else None


def parse_money(text: str | None) -> Decimal | None:
    for symbol in ("$", "USD", "usd", ",", " "):
        text = (text or "").replace(symbol, "")
    return round_within_limit(parse_number(text), 6, 10**12)


def parse_quantity(text: str | None) -> int:
    number = parse_number(text)
    return int(number) if number is not None and -(2**31) - 1 < number < 2**31 else 0


def derive_customer_id(name: str) -> str:
    return "C-" + hashlib.sha1(name.encode()).hexdigest()[:16]
