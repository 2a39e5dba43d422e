import datetime

from tallyhouse.operators.date_recovery import SPANISH_MONTHS, recover_dates
from tallyhouse.plans.cleaning import recover_free_text_dates
from tallyhouse.schemas import RAW_INVOICES
from tests.support import make_df, collect_tuples


def run_date_recovery(spark, texts):
    sent_at = datetime.datetime(2026, 3, 10, 12)
    raw_df = make_df(
        spark,
        RAW_INVOICES,
        [{"issue_date": text, "sent_at": sent_at} for text in texts],
    )
    rows = collect_tuples(
        recover_dates(raw_df), "written_date", "recovered_date", "method"
    )
    return {text: (day and day.isoformat(), method) for text, day, method in rows}


def test_recovers_each_date_format_with_expected_method(spark):
    expected = {
        "Friday, March 1st, 2024 10:30": ("2024-03-01", "spelled_out"),
        "1º de Setiembre del 2025": ("2025-09-01", "spelled_out"),
        "05-ene-2024": ("2024-01-05", "spelled_out"),
        "2024 01 05": ("2024-01-05", "loose_separators"),
        "5 / 1 / 2024": ("2024-01-05", "loose_separators"),
        "2024-13-01": ("2024-01-13", "day_before_month"),
        "2024-07": ("2024-07-01", "day_missing"),
        "julio 2024": ("2024-07-01", "day_missing"),
        "45292.75": ("2024-01-01", "spreadsheet_day"),
        "5 Jan 24": ("2024-01-05", "spelled_out"),
        "10/03": ("2026-03-10", "year_missing"),
        "March 11": ("2025-03-11", "year_missing"),
        **dict.fromkeys(
            ["sin fecha", "0000-00-00", "2024-02-30", "99999", "9" * 30, "?"],
            (None, "unrecoverable"),
        ),
    }
    assert run_date_recovery(spark, [*expected, None, " ", "2024-01-05"]) == expected


def test_formatted_dates_round_trip(spark):
    expected = {}
    for offset in range(0, 1500, 7):
        day = datetime.date(2023, 1, 1) + datetime.timedelta(offset)
        serial = (day - datetime.date(1899, 12, 30)).days
        spanish_text = f"{day.day} de {SPANISH_MONTHS[day.month - 1]} de {day.year}"
        for text in (
            f"{day:%d %b %Y}",
            f"{day:%a, %B %d, %Y}",
            spanish_text,
            str(serial),
        ):
            expected[text] = day.isoformat()
    assert {
        text: day for text, (day, _) in run_date_recovery(spark, expected).items()
    } == expected


def test_exact_recoveries_are_close_to_sent_date(spark, medium_dir):
    exact_df = recover_free_text_dates(spark, medium_dir).filter("is_exact")
    lags = [lag for (lag,) in collect_tuples(exact_df, "days_before_sent")]
    assert len(lags) > 50
    assert sum(0 <= lag <= 60 for lag in lags) > 0.8 * len(lags)
