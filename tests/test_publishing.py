import datetime
import json
import uuid

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from tallyhouse.operators.cleaning import clean_sales
from tallyhouse.plans import metrics
from tallyhouse.reports.views import register_view
from tallyhouse.sources.tables import read_star
from tallyhouse.warehouse.catalog import SalesDatabase
from tests.support import make_df, collect_tuples


def test_persistent_views_and_statistics_reflect_only_successful_loads(
    spark, tmp_path, monkeypatch
):
    database = SalesDatabase(spark, "loaded", str(tmp_path))
    original_insert = SalesDatabase.insert
    database.set_up()
    sales_df = clean_sales(
        make_df(spark, "row_id long, item_description string", [(1, "Rope")])
    )

    def fail_on_fact_insert(self, table, rows):
        failing_df = rows.withColumn("qty", F.raise_error("disk full").cast("int"))
        original_insert(self, table, failing_df if table == "fact_sales" else rows)

    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="disk full"
    ):
        patch.setattr(SalesDatabase, "insert", fail_on_fact_insert)
        database.load(sales_df)
    assert database.read("fact_sales").isEmpty()
    database.load(sales_df)
    assert collect_tuples(spark.sql("SELECT * FROM loaded.vw_top_products")) == [
        (1, "Rope", 1, 0, 0)
    ]
    assert database.read("fact_sales").first().created_at
    stats_df = spark.sql("DESCRIBE EXTENDED loaded.fact_sales").filter(
        "col_name = 'Statistics'"
    )
    assert "1 rows" in stats_df.first().data_type


def test_manual_inserts_use_column_defaults_and_appear_in_views(spark, tmp_path):
    database = SalesDatabase(spark, "shop", f"{tmp_path}/o'brien")
    database.set_up()
    spark.sql(
        "INSERT INTO shop.fact_sales (sale_id, date_id, total) VALUES (1, 20240229, 9.5)"
    )
    database.set_up()
    facts_df = database.read("fact_sales").selectExpr(
        "qty", "status", "created_at IS NOT NULL"
    )
    assert collect_tuples(facts_df) == [(1, "Pago", True)]
    monthly_df = spark.sql(
        "SELECT year, month, total_vendido FROM shop.vw_sales_by_month"
    )
    assert collect_tuples(monthly_df) == [(2024, 2, 9.5)]
    assert spark.catalog.getTable("shop.fact_sales").description
    assert all(
        column.description for column in spark.catalog.listColumns("shop.dim_date")
    )


def test_views_are_queryable_by_name_and_preserve_sort_order(spark, odd_dir):
    metrics.vw_top_products(spark, odd_dir)
    revenues = collect_tuples(
        spark.sql("SELECT * FROM vw_top_products"), "ingresos_totales"
    )
    assert len(revenues) > 5 and revenues == sorted(revenues, reverse=True)


def test_pending_keywords_are_configurable(spark, odd_dir):
    tables = read_star(spark, odd_dir).tables()
    assert collect_tuples(
        register_view("vw_pending_payments", tables, ["unheard"])
    ) == [(0, 0, None, None)]
    with pytest.raises(ValueError, match="plain words"):
        register_view("vw_pending_payments", tables, ["it's"])


def test_top_customers_limit_is_configurable(spark, odd_dir):
    assert collect_tuples(
        metrics.top_customers(spark, odd_dir, limit=2), "position"
    ) == [(1,), (2,)]
    assert metrics.top_customers(spark, odd_dir, limit=0).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        metrics.top_customers(spark, odd_dir, limit=-1)
