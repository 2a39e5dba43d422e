"""Check approximate aggregates against exact results, within each job's documented error bounds."""

import pytest

from tallyhouse.plans import analysis, profiling
from tallyhouse.plans.expected import load_expected_sql
from tests.support import connect_duckdb, collect_tuples


@pytest.fixture(params=["odd_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_exact_query(data_dir, query, source_name):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(
            f"WITH source AS ({load_expected_sql(source_name)}) {query}"
        ).fetchall()


def about(count):
    return pytest.approx(count, rel=0.05, abs=2 if count else 0)


def test_distinct_values(spark, data_dir):
    query = """
        SELECT column_name, coalesce(CAST(batch_no AS TEXT), 'all'),
               count(value), count(DISTINCT value)
        FROM source GROUP BY column_name, ROLLUP (batch_no)"""
    expected = [
        (*row[:3], about(row[3]))
        for row in sorted(run_exact_query(data_dir, query, "raw_cells"))
    ]
    assert (
        sorted(collect_tuples(profiling.profile_distinct_approx(spark, data_dir)))
        == expected
    )


def test_frequent_values(spark, data_dir):
    query = """
        SELECT column_name, value, count(*), sum(count(*)) OVER (PARTITION BY column_name) AS size
        FROM source WHERE value IS NOT NULL GROUP BY column_name, value
        QUALIFY count(*) >= 0.005 * size"""
    allowed = {
        row[:2]: row[2:] for row in run_exact_query(data_dir, query, "raw_cells")
    }
    actual = {
        row[:2]: row[2:]
        for row in collect_tuples(profiling.frequent_values_approx(spark, data_dir))
    }
    required = {key for key, (count, size) in allowed.items() if count >= 0.01 * size}
    assert required and required <= actual.keys() <= allowed.keys()
    for key, (size, estimate) in actual.items():
        assert allowed[key] == (pytest.approx(estimate, abs=0.005 * size), size)


def test_ticket_percentiles(spark, data_dir):
    query = """
        SELECT month_start, list(total ORDER BY total)
        FROM source WHERE total IS NOT NULL GROUP BY month_start"""
    totals_by_month = dict(run_exact_query(data_dir, query, "dated_sales"))
    actual = collect_tuples(analysis.ticket_percentiles_approx(spark, data_dir))
    assert {row[:2] for row in actual} == {
        (month, len(totals)) for month, totals in totals_by_month.items()
    }
    for month, count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = [
                rank
                for rank, total in enumerate(totals_by_month[month], 1)
                if total == estimate
            ]
            assert any(
                abs(rank - quantile * count) <= 0.001 * count + 1 for rank in ranks
            )


def test_buyers_and_debtors(spark, data_dir):
    query = """
        SELECT period, sum(if(unpaid, amount, 0)), count(DISTINCT customer_id),
               count(DISTINCT customer_id) FILTER (unpaid)
        FROM (SELECT *,
                     lower(status) NOT IN ('paid', 'pagado', 'completado', 'completed') AS unpaid,
                     strftime(full_date, '%Y-%m') AS month,
                     unnest([month, month[1:4], 'all']) AS period
              FROM source)
        GROUP BY period ORDER BY period"""
    expected = [
        (*row[:2], *map(about, row[2:]))
        for row in run_exact_query(data_dir, query, "dated_sales")
    ]
    assert sorted(collect_tuples(analysis.debtors_approx(spark, data_dir))) == expected
