"""Data quality checks on sale prices and totals, which the cleaning step does not validate."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import compute_line_total
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.ordering import with_running_columns
from tallyhouse.workspace import materialize


def find_total_mismatches(
    sales_df: DataFrame, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Find sales whose total differs from quantity times price by more than ``tolerance``.

    Imputed totals use the same formula, so they are never flagged.
    """
    expected_total = compute_line_total(F.col("qty"), F.col("unit_price"))
    amounts = F.struct(
        *("qty", "unit_price", "total"),
        expected_total.alias("expected_total"),
        (F.col("total") - expected_total).cast("decimal(26,2)").alias("difference"),
    )
    # The generator blocks predicate pushdown, so the filters do not re-parse the cleaned amounts.
    return (
        sales_df.select("row_id", "invoice_id", F.inline_outer(F.array(amounts)))
        .filter("qty <> 0 AND unit_price <> 0")
        .filter(F.abs("difference") > F.lit(tolerance))
    )


def find_price_outliers(sales_df: DataFrame, factor: int = 10) -> DataFrame:
    """Find sales priced at least ``factor`` times above or below their product's exact median.

    The median uses cumulative counts over distinct prices, so no task holds all a product's rows.
    """
    prices_df = materialize(
        sales_df.select("row_id", "item_description", "unit_price"), "prices"
    )
    valid_prices_df = prices_df.filter(
        "item_description IS NOT NULL AND unit_price > 0"
    )
    cumulative_counts_df = with_running_columns(
        valid_prices_df.groupBy("item_description", "unit_price").count(),
        ["item_description"],
        ["unit_price"],
        sums={"rows_through": F.col("count")},
    )
    product_counts_df = valid_prices_df.groupBy("item_description").agg(
        F.count("*").alias("priced_rows")
    )
    medians_df = (
        join_lookup(
            cumulative_counts_df, product_counts_df, "item_description", "inner"
        )
        .filter("2 * rows_through >= priced_rows")
        .groupBy("item_description")
        .agg(
            F.min("unit_price").alias("median_price"),
            F.max("priced_rows").alias("priced_rows"),
        )
    )
    price = F.col("unit_price")
    median = F.col("median_price")
    direction = F.when(price >= median * factor, "high").when(
        price * factor <= median, "low"
    )
    return (
        join_lookup(valid_prices_df, medians_df, "item_description", "inner")
        .withColumn("direction", direction)
        .filter("direction IS NOT NULL")
    )


def propose_missing_prices(sales_df: DataFrame) -> DataFrame:
    """For each sale with a missing price, suggest the product's latest price as of the sale date.

    Prices are forward-filled over one row per product and day, which bounds the window size.
    """
    product_date_keys = ["item_description", "issue_date"]
    sales_df = materialize(
        sales_df.select("row_id", *product_date_keys, "qty", "unit_price", "total"),
        "prices",
    )
    priced_row_id = F.when(F.col("unit_price") > 0, F.col("row_id"))
    daily_prices_df = (
        sales_df.dropna(subset=product_date_keys)
        .groupBy(*product_date_keys)
        .agg(
            F.max(priced_row_id).alias("source_row_id"),
            F.max_by("unit_price", priced_row_id).alias("filled_price"),
            F.bool_or(F.isnull("unit_price")).alias("is_needed"),
        )
    )
    forward_fill_window = Window.partitionBy("item_description").orderBy("issue_date")
    forward_fill_exprs = {
        name: F.last(name, ignorenulls=True).over(forward_fill_window)
        for name in ("source_row_id", "filled_price")
    }
    price_lookup_df = daily_prices_df.withColumns(forward_fill_exprs).filter(
        "is_needed"
    )
    filled_total = compute_line_total(F.col("qty"), F.col("filled_price")).alias(
        "filled_total"
    )
    return join_lookup(
        sales_df.filter("unit_price IS NULL"), price_lookup_df, product_date_keys
    ).select("row_id", "total", "source_row_id", "filled_price", filled_total)
