"""Tests for the physical plan properties that determine whether the jobs scale."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import joins
from tallyhouse.operators.cleaning import clean_sales, clean_sales_for_load
from tallyhouse.operators.dedup import prune_hot_keys
from tallyhouse.operators.dimensions import load_order, with_product_id
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.ordering import with_running_columns
from tallyhouse.plans import analysis, audits, cleaning, dimensions, identity, metrics
from tallyhouse.plans._inputs import read_sales_for_load
from tallyhouse.schemas import FOREIGN_KEYS
from tallyhouse.session import settings
from tallyhouse.star import Star
from tallyhouse.warehouse.loader import select_load_columns
from tests.support import collect_sorted

# Small thresholds make a small table behave like one that is too large to broadcast.
SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def explain(capsys):
    def get_plan(df, mode="formatted"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one hot key."""
    return spark.range(90_000, numPartitions=16).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )


def max_partition_share(df):
    sizes = (
        df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max(F.hash("*")))
        .collect()
    )
    return max(size[1] for size in sizes) / sum(size[1] for size in sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_lookup_join_spreads_hot_key_across_partitions(spark, many_tasks, skewed, how):
    with settings(spark, SHUFFLE_JOIN_CONF):
        assert (
            max_partition_share(
                join_lookup(skewed, skewed.groupBy("key").count(), "key", how)
            )
            < 0.1
        )


def test_flatten_uses_skew_join_for_every_dimension(spark, many_tasks, explain, skewed):
    facts = skewed.selectExpr(
        "id AS sale_id", *(f"key AS {key}" for key in FOREIGN_KEYS)
    )
    dim_tables = (
        skewed.selectExpr(f"id AS {key}", f"-id AS of_{key}") for key in FOREIGN_KEYS
    )
    with settings(spark, SHUFFLE_JOIN_CONF):
        flat_df = Star(*dim_tables, facts).flatten()
        assert len(flat_df.toArrow()) == 90_000
        assert explain(flat_df, "simple").count("skew=true") == 3


@pytest.mark.parametrize(("room", "fits"), [(2**28, True), (2**20, False)])
def test_facts_are_shuffled_only_if_dimension_exceeds_broadcast_limit(
    spark, explain, monkeypatch, room, fits
):
    monkeypatch.setattr(joins, "LARGEST_BROADCAST", room)
    facts = spark.range(10**9).selectExpr(*(f"id AS {key}" for key in FOREIGN_KEYS))
    products = spark.range(600_000).selectExpr(
        "id AS product_id", "hex(id) AS item_description"
    )
    customers, dates = (spark.range(9).toDF(key) for key in ("customer_id", "date_id"))
    sales = with_product_id(Star(customers, products, dates, facts).flatten(), products)
    assert explain(sales, "simple").count("BroadcastHashJoin") == (4 if fits else 2)


def test_running_sums_spread_hot_key_across_partitions(spark, many_tasks, skewed):
    with settings(spark, SHUFFLE_JOIN_CONF):
        assert (
            max_partition_share(
                with_running_columns(skewed, ["key"], ["id"], sums={"line": F.lit(1)})
            )
            < 0.2
        )


def test_running_sums_shuffle_rows_once(spark, many_tasks, explain, skewed):
    running_df = with_running_columns(skewed, ["key"], ["id"], sums={"line": F.lit(1)})
    ids_by_file = [
        pq.read_table(file)["id"].to_pylist()
        for file in sorted(running_df.inputFiles())
    ]
    assert sum(ids_by_file, []) == list(range(90_000))
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\([^)]*key#", explain(running_df, "simple")
            )
        )
        == 1
    )


def test_range_partition_lookup_takes_logarithmic_steps(spark, explain, skewed):
    with settings(spark, {"spark.sql.shuffle.partitions": "3000"}):
        running_df = with_running_columns(
            skewed, ["key"], ["id"], sums={"line": F.lit(1)}
        )
        assert explain(running_df, "simple").count(" ELSE 0 END") <= 2 * 12


@pytest.mark.parametrize(
    "job",
    [
        cleaning.clean_sales,
        cleaning.recover_free_text_dates,
        dimensions.product_lookup,
        audits.fill_missing_prices,
        audits.revenue_restatements,
        analysis.customer_revenue_concentration,
        analysis.top_products_by_month,
        identity.similar_customer_names,
    ],
)
def test_plans_have_no_python_udfs_or_cross_joins(spark, small_dir, explain, job):
    assert not re.search(
        "EvalPython|InPandas|Cartesian|NestedLoop", explain(job(spark, small_dir))
    )


def test_invoices_are_partially_deduplicated_before_shuffle(spark, small_dir, explain):
    assert (
        explain(cleaning.clean_sales(spark, small_dir)).count(
            "row_number(), 1, Partial"
        )
        == 2
    )


def test_sorting_into_load_order_shuffles_invoices_once(spark, odd_dir, explain):
    plan = explain(
        select_load_columns(read_sales_for_load(spark, odd_dir)).orderBy(*load_order()),
        "simple",
    )
    assert plan.count("Exchange rangepartitioning") == 1
    # Only the window that deduplicates rows without an invoice ID needs its own shuffle.
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*_w0", plan)) == 1


def test_hot_and_null_invoice_ids_do_not_skew_range_partitions(many_tasks, skewed):
    invoice_id_expr = "if(id % 3 = 1, NULL, string(key)) AS invoice_id"
    raw_df = skewed.selectExpr("id AS row_id", invoice_id_expr, "string(id) AS remarks")
    hot_key_df = prune_hot_keys(raw_df, ["invoice_id"], "row_id").where(
        "invoice_id = '0'"
    )
    assert collect_sorted(hot_key_df, "row_id") == [(89_997,)]
    sales = clean_sales_for_load(raw_df).select("row_id")
    assert max_partition_share(sales) < 0.4
    assert collect_sorted(sales) == collect_sorted(clean_sales(raw_df), "row_id")


def test_scans_prune_unused_columns(spark, small_dir, explain):
    monthly_plan = explain(metrics.sales_by_month(spark, small_dir))
    assert "struct<date_id:bigint,total:decimal(12,2)>" in monthly_plan
    dates_plan = explain(cleaning.clean_sales(spark, small_dir).select("issue_date"))
    assert "struct<row_id:bigint,invoice_id:string,issue_date:string>" in dates_plan


def test_each_string_column_is_parsed_once(spark, small_dir, explain):
    assert (
        explain(cleaning.normalize_dates_legacy(spark, small_dir)).count(
            "regexp_extract("
        )
        == 1
    )
    assert (
        explain(cleaning.normalize_amounts(spark, small_dir)).count("regexp_extract(")
        == 3
    )


def test_cleaning_codegen_stays_below_jit_method_size_limit(spark, small_dir, explain):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        sales = cleaning.clean_sales(spark, small_dir)
        code = explain(sales, "codegen") + explain(sales.drop("issue_date"), "codegen")
    assert 0 < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000
