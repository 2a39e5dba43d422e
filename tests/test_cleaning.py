"""Tests for the cleaning rules. All dirty values are synthetic."""

import datetime
import itertools
import random
import unicodedata
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import format_pesos
from tallyhouse.functions.dates import calendar_attributes
from tallyhouse.functions.status import STATUS_KEYWORDS
from tallyhouse.functions.text import WHITE_SPACE, fold_case_and_accents, strip
from tallyhouse.operators.cleaning import (
    AUDIT_COLUMNS,
    CleaningRules,
    clean_fields,
    clean_sales,
)
from tallyhouse.schemas import INVOICE_FIELDS
from tests import plain_rules
from tests.support import make_df, collect_sorted, collect_tuples


def clean_field_values(spark, field, texts, *columns, rules=CleaningRules()):
    """Clean raw values of one field and return the output columns, keyed by raw value."""
    raw_df = make_df(
        spark, f"written string, {field} string", [(text, text) for text in texts]
    )
    rows = collect_tuples(
        clean_fields(raw_df, rules, AUDIT_COLUMNS), "written", *(columns or [field])
    )
    return {
        text: values[0] if len(values) == 1 else tuple(values) for text, *values in rows
    }


def random_strings(fragments, count, max_fragments):
    rng = random.Random(1)
    return {
        "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    }


def test_parses_known_date_formats(spark):
    to_date = datetime.date.fromisoformat
    expected = {
        "2024-01-05": (to_date("2024-01-05"), to_date("2024-05-01")),
        "20240105": (to_date("2024-01-05"), to_date("2024-05-01")),
        "2024/1/5T10:30:00-03:00": (to_date("2024-01-05"), to_date("2024-05-01")),
        "\xa02024-01-20 23:59\t": (to_date("2024-01-20"),) * 2,
        "05/01/2024": (to_date("2024-01-05"),) * 2,
        "01/20/2024": (to_date("2024-01-20"),) * 2,
        "05/01/24": (to_date("2005-01-24"),) * 2,
        "05.01.76": (to_date("1976-01-05"),) * 2,
        "05.01.75": (to_date("2075-01-05"),) * 2,
        "2024-OCT-05": (to_date("2024-10-05"),) * 2,
        "may/5/24": (to_date("2024-05-05"),) * 2,
        "2024-13-01": (None, to_date("2024-01-13")),
        **dict.fromkeys(
            [None, "", "2023-02-29", "5 Jan 2024", "0999-01-01", "2024"], (None, None)
        ),
    }
    assert (
        clean_field_values(spark, "issue_date", expected, "issue_date", "legacy_date")
        == expected
    )


def test_date_parsing_matches_reference(spark):
    fields = ["", *"0 1 02 12 13 29 31 32 76 024 0024 2024 feb AUGUST sept".split()]
    texts = {
        sep.join(parts)
        for parts in itertools.product(fields, repeat=3)
        for sep in ("-", "")
    }
    texts |= random_strings([*"1-/.T \t٣", "12", "2024", "Oct", "1/2/3"], 9000, 7)
    expected = {
        t: (plain_rules.parse_date(t), plain_rules.parse_date(t, legacy=True))
        for t in texts
    }
    assert (
        clean_field_values(spark, "issue_date", texts, "issue_date", "legacy_date")
        == expected
    )


def test_date_policy_and_pivot_year_are_configurable(spark):
    rules = CleaningRules(date_policy="legacy", pivot_year=1950)
    assert clean_field_values(
        spark, "issue_date", ["2024-01-05", "05/01/60"], rules=rules
    ) == {
        "2024-01-05": datetime.date(2024, 5, 1),
        "05/01/60": datetime.date(1960, 1, 5),
    }
    with pytest.raises(ValueError, match="date policy"):
        clean_field_values(
            spark, "issue_date", [], rules=CleaningRules(date_policy="american")
        )


NUMERIC_STRINGS = {
    *(
        None,
        "12,50",
        "1.234,56",
        "-$5",
        "Usd 5",
        "US$D5",
        "U,SD5",
        "5d",
        "inf",
        "NaN",
        "1_000",
    ),
    *(
        "0.0000005",
        "-0.00000049999999999999999999",
        "999999999999.9999995",
        "999999999999.9999994",
    ),
    *(
        "0e999",
        "1e-999999999",
        "1e999999999",
        "1e-99999999999",
        "0." + "0" * 400 + "5e401",
    ),
    *(
        "2.99999999999999999999",
        "-9.99999999999999999999",
        "0.99999999999999999999",
        "1" * 400,
    ),
    *(
        "2147483647.99999999999",
        "2147483648",
        "-2147483648.9",
        "-2147483649",
        "0" * 50 + "7",
    ),
    *random_strings([*"01259.,-+e$ \t", "99", "USD", "usd", "\xa0", "５"], 12000, 7),
}


def test_price_parsing_matches_reference(spark):
    expected = {text: plain_rules.parse_money(text) for text in NUMERIC_STRINGS}
    assert clean_field_values(spark, "unit_price", NUMERIC_STRINGS) == expected


def test_quantity_parsing_matches_reference(spark):
    expected = {text: plain_rules.parse_quantity(text) for text in NUMERIC_STRINGS}
    assert clean_field_values(spark, "qty", NUMERIC_STRINGS) == expected


def test_imputes_missing_and_zero_totals(spark):
    cases = [
        (("2", "5", None), ("10", True)),
        (("2", "5", "0.0000004"), ("10", True)),
        (("2", "5", "0.004"), ("0", False)),
        (("2", "5", "-3"), ("-3", False)),
        (("2", None, "junk"), ("0", True)),
        (("-1", "0.125", None), ("-0.13", True)),
        (("2000000000", "999999999999", None), (None, True)),
        (("1", "1", "9999999999.995"), (None, False)),
    ]
    raw_df = make_df(
        spark, "qty string, unit_price string, total string", [row for row, _ in cases]
    )
    totals = collect_tuples(
        clean_fields(raw_df, audit=["was_imputed"]), "total", "was_imputed"
    )
    assert totals == [
        (total and Decimal(total), imputed) for _, (total, imputed) in cases
    ]


def test_normalizes_customer_names_and_derives_ids(spark):
    unknown_id = "C-50d8b4a941c26b89"
    expected = {
        None: ("unknown", unknown_id),
        " NaN ": ("unknown", unknown_id),
        WHITE_SPACE: ("", unknown_id),
        "\tJOSÉ  Paz ": ("josé  paz", plain_rules.derive_customer_id("josé  paz")),
        "ΟΔΟΣ İ": ("ΟΔΟΣ İ".lower(), plain_rules.derive_customer_id("ΟΔΟΣ İ".lower())),
    }
    assert (
        clean_field_values(
            spark, "customer_name", expected, "customer_name", "customer_id"
        )
        == expected
    )


def test_uppercases_provided_customer_ids(spark):
    expected = {
        " straße-007\n": ("STRASSE-007", False),
        "nan": ("C-50d8b4a941c26b89", True),
    }
    assert (
        clean_field_values(spark, "customer_id", expected, "customer_id", "id_derived")
        == expected
    )


def test_status_keywords_are_configurable(spark):
    texts = [" PAGADO\t", "Pago", None]
    assert clean_field_values(spark, "status", texts, "status", "status_defaulted") == {
        " PAGADO\t": ("paid", False),
        "Pago": ("pending", True),
        None: ("pending", True),
    }
    rules = CleaningRules(status_words=(*STATUS_KEYWORDS, ("paid", ("pago",))))
    assert clean_field_values(spark, "status", texts, rules=rules)["Pago"] == "paid"


def test_strip_removes_exactly_unicode_whitespace(spark):
    texts = [
        *(f"{chr(c)}a b{chr(c)}" for c in range(0x3100)),
        *random_strings(" \xa0~!a📦", 300, 4),
    ]
    df = make_df(spark, "text string", zip(texts))
    assert collect_tuples(df.select(strip(F.col("text")))) == [
        (plain_rules.strip(t),) for t in texts
    ]


def test_accent_folding_removes_nfd_combining_marks(spark):
    texts = [
        "Ñandú",
        unicodedata.normalize("NFD", "Ñandú"),
        "Й ё",
        "Việt",
        "ø ß",
        "İ",
        " A-1 ",
    ]
    folded_df = make_df(spark, "text string", zip(texts)).select(
        fold_case_and_accents(F.col("text"))
    )
    assert collect_tuples(folded_df) == list(
        zip(["nandu", "nandu", "и е", "viet", "ø ß", "i", " a-1 "])
    )


def test_calendar_attributes_for_fifty_years(spark):
    days = [datetime.date(1990, 1, 1) + datetime.timedelta(n) for n in range(50 * 366)]
    attributes_df = make_df(spark, "day date", zip(days)).select(
        calendar_attributes(F.col("day"))
    )
    assert collect_tuples(
        attributes_df, "date_id", "week_of_year", "day_of_week", "is_weekend"
    ) == [
        (int(f"{d:%Y%m%d}"), int(f"{d:%U}"), int(f"{d:%w}") + 1, d.weekday() >= 5)
        for d in days
    ]


def test_format_pesos(spark):
    amounts = [None, Decimal("0"), Decimal("-0.05"), Decimal("12345678901234567890.5")]
    formatted_df = make_df(spark, "amount decimal(22,2)", zip(amounts)).select(
        format_pesos(F.col("amount"))
    )
    expected = [None, "$\xa00,00", "-$\xa00,05", "$\xa012.345.678.901.234.567.890,50"]
    assert collect_tuples(formatted_df) == list(zip(expected))


@pytest.fixture
def versions(spark):
    return make_df(
        spark,
        "row_id long, invoice_id string, total string, `till.no` string",
        [
            (4, "A", None, "1"),
            (1, "A", "5", "1"),
            (2, "a", "6", "1"),
            (7, None, "$7.00", "1"),
            (5, None, "7", "1"),
            (6, None, "7", "2"),
        ],
    )


def test_dedup_keeps_latest_row_per_invoice_and_first_null_key_duplicate(versions):
    assert collect_sorted(clean_sales(versions), "row_id", "total") == [
        (2, 6),
        (4, 0),
        (5, 7),
        (6, 7),
    ]


def test_collapse_null_keys_treats_null_ids_as_one_invoice(versions):
    sales_df = clean_sales(versions, CleaningRules(collapse_null_keys=True))
    assert collect_sorted(sales_df, "row_id") == [(2,), (4,), (7,)]


def test_adds_missing_fields_and_preserves_extra_columns(versions):
    sales_df = clean_sales(versions)
    assert set(sales_df.columns) == {"row_id", "till.no", *INVOICE_FIELDS}
    assert set(
        collect_tuples(sales_df, "issue_date", "customer_name", "qty", "status")
    ) == {(None, "unknown", 0, "pending")}


def test_case_conversion_is_locale_independent(spark):
    raw_df = make_df(
        spark, "customer_id string, customer_name string", [(None, "IBÁÑEZ"), ("niño",)]
    )
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr-TR"))
    try:
        cleaned_rows = collect_sorted(
            clean_fields(raw_df), "customer_id", "customer_name"
        )
    finally:
        locale.setDefault(original_locale)
    assert cleaned_rows == [("C-e2003bdde13015ee", "ibáñez"), ("NIÑO", "unknown")]
