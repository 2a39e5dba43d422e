import random

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators.ordering import (
    number_rows,
    split_and_renumber,
    with_running_columns,
)
from tests.support import make_df, collect_sorted

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def entries(spark):
    rng = random.Random(5)
    skewed_keys = ["hot"] * 30 + [None] * 15 + list("abcdefgxyz")
    rows = [
        (rng.choice(skewed_keys), n, rng.choice([None, -3, 1, 10])) for n in range(600)
    ]
    rng.shuffle(rows)
    return make_df(spark, "account string, moment long, amount long", rows)


def test_row_numbers_are_ordered_and_consecutive(entries):
    order_by = [F.desc_nulls_last("account"), "moment"]
    numbered_df = number_rows(entries, order_by, "number", after=2**40)
    assert len(numbered_df.inputFiles()) > 1
    expected_number = (
        F.row_number().over(Window.orderBy(*order_by)).cast("long") + 2**40
    )
    assert collect_sorted(numbered_df) == collect_sorted(
        entries.withColumn("number", expected_number)
    )


def test_row_numbers_are_consecutive_without_sort_keys(entries):
    numbered_df = number_rows(
        entries.repartition(30, "account"), [], "number", after=-5
    )
    assert collect_sorted(numbered_df, "number") == list(zip(range(-4, 596)))


def test_row_numbers_are_consecutive_after_write_task_retries(entries):
    @F.udf("boolean")
    def is_retry(moment):
        attempt = TaskContext.get().attemptNumber()
        if attempt == 0 and moment % 50 == 49:
            raise OSError("executor lost")
        return attempt > 0

    flaky_df = entries.repartitionByRange("moment").withColumn(
        "retried", is_retry("moment")
    )
    numbered_df = number_rows(flaky_df, ["moment"], "number")
    expected = [(moment, moment + 1, True) for moment in range(600)]
    assert collect_sorted(numbered_df, "moment", "number", "retried") == expected


@pytest.mark.parametrize("group", [["account"], []])
def test_running_columns_match_native_window_functions(entries, group):
    amount = F.col("amount")
    running_df = with_running_columns(
        entries,
        group,
        ["moment"],
        sums={"line": F.lit(1), "sum": amount},
        previous={"last": amount},
    )
    window = Window.partitionBy(*group).orderBy("moment")
    expected_df = entries.select(
        "*",
        F.row_number().over(window).alias("line"),
        F.sum(F.coalesce(amount, F.lit(0))).over(window).alias("sum"),
        F.lag(amount).over(window).alias("last"),
    )
    assert collect_sorted(running_df) == collect_sorted(expected_df)


@pytest.mark.parametrize("year", ["0001", "1582", "2026", "+12345"])
def test_running_columns_order_timestamps_with_microsecond_precision(entries, year):
    timestamp = F.expr(
        f"timestamp_ntz'{year}-10-10' + moment * 7 * INTERVAL 1 MICROSECOND"
    )
    running_df = with_running_columns(entries, [], [timestamp], sums={"line": F.lit(1)})
    assert collect_sorted(running_df, "moment", "line") == [
        (moment, moment + 1) for moment in range(600)
    ]


@pytest.mark.parametrize("after", [-300, 2**62])
def test_split_renumbers_remaining_rows_without_gaps(entries, after):
    numbered_df = number_rows(entries.select("moment"), ["moment"], "number", after)
    chosen = {0, 599, *range(100, 260), *random.Random(6).sample(range(400), 150)}
    removed_df, remaining_df = split_and_renumber(
        numbered_df, "number", numbered_df.filter(F.col("moment").isin(chosen))
    )
    assert collect_sorted(removed_df) == [
        (moment, after + 1 + moment) for moment in sorted(chosen)
    ]
    remaining_moments = sorted(set(range(600)) - chosen)
    assert collect_sorted(remaining_df, "number", "moment") == list(
        enumerate(remaining_moments, after + 1)
    )


@pytest.mark.parametrize("chosen", [[], [130, 130, 131, 400]])
def test_split_evaluates_input_lazily(spark, chosen):
    numbered_df = spark.range(600).selectExpr("id AS number", "id AS moment")
    numbers_df = make_df(spark, "number long", zip(chosen))
    split_and_renumber(
        numbered_df.filter("assert_true(number < 0, 'rows were read') IS NULL"),
        "number",
        numbers_df,
    )

    removed_df, remaining_df = split_and_renumber(numbered_df, "number", numbers_df)
    assert collect_sorted(removed_df, "moment") == sorted(zip(set(chosen)))
    assert collect_sorted(remaining_df) == list(
        enumerate(sorted(set(range(600)) - set(chosen)))
    )
