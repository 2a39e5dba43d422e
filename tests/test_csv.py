"""Tests for reading and writing CSV. The malformed files are synthetic."""

import csv
import io
import random

import pytest

from tallyhouse.plans.csv_files import csv_ingest, csv_malformed_records
from tallyhouse.workspace import materialize
from tests.support import collect_sorted


def random_text(rng, alphabet, max_symbols):
    return "".join(rng.choices(alphabet, k=rng.randint(0, max_symbols)))


def random_csv(rng, n_records):
    def make_field():
        if rng.random() < 0.5:
            return "x" + random_text(rng, 'añ"\\ ', 4)
        content = random_text(
            rng, ["a", ",", '""', "\n", "\n", "\r\n"], rng.choice([6, 90])
        )
        return f'"x{content}"'

    line_endings = ["\n", "\r\n", "\n\n"]
    return "".join(
        f"{make_field()},{make_field()},{make_field()}{rng.choice(line_endings)}"
        for _ in range(n_records)
    )


def quote_state_after(line, state):
    """Return the quote state at the end of ``line``: ``inside``, ``outside`` or ``broken``.

    ``broken`` means that text follows the closing quote of a field opened on an earlier line.
    """
    in_continued_field = state == "inside"
    at_field_start = state == "outside"
    for character in line:
        if state == "inside":
            state = "closed" if character == '"' else "inside"
        elif character == '"' and (state == "closed" or at_field_start):
            state = "inside"
        elif state == "closed" and in_continued_field and character != ",":
            return "broken"
        else:
            state, in_continued_field = "outside", False
        at_field_start = state == "outside" and character == ","
    return "inside" if state == "inside" else "outside"


def split_records_reference(lines):
    while lines:
        state = quote_state_after(lines[0], "outside")
        n_consumed = 1
        while state == "inside" and n_consumed < len(lines):
            state = quote_state_after(lines[n_consumed], state)
            n_consumed = n_consumed + 1
        n_consumed = n_consumed if state == "outside" else 1
        yield "\n".join(lines[:n_consumed])
        lines = lines[n_consumed:]


def test_rejected_and_malformed_records_are_quarantined_with_raw_text(
    spark, odd_dir, tmp_path
):
    csv_ingest(spark, odd_dir, output=str(tmp_path))
    csv_malformed_records(spark, odd_dir, output=str(tmp_path))
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine").filter(
        "problem = 'too_many_fields'"
    )
    rejected_rows = collect_sorted(
        spark.read.parquet(f"{tmp_path}/rejected"), "field_count", "record_text"
    )
    assert rejected_rows and rejected_rows == collect_sorted(
        quarantine_df, "field_count", "record_text"
    )
    for field_count, record_text in rejected_rows:
        assert (
            len(next(csv.reader(io.StringIO(record_text, newline="")))) == field_count
        )
