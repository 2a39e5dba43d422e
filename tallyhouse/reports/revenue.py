"""Revenue time series reports.

Facts are aggregated by month first, so windows run over at most one row per calendar month.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import sum_amounts, or_zero
from tallyhouse.functions.dates import month_index
from tallyhouse.functions.sketches import build_distinct_sketch, estimate_distinct_count
from tallyhouse.functions.status import CANONICAL_STATUSES, is_unpaid, normalize_status
from tallyhouse.schemas import AMOUNT_SUM_TYPE
from tallyhouse.workspace import materialize

# An approximate percentile's rank error is at most the month's sale count divided by this value.
PERCENTILE_ACCURACY = 10_000

_PERIOD_FORMATS = {
    "month": "yyyy-MM",
    "quarter": "yyyy-'Q'Q",
    "year": "yyyy",
    "all": "'all'",
}


def dated_sales(facts: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Return the facts that have a known date, adding ``full_date`` and ``month_start``."""
    dates = dim_date.filter("full_date IS NOT NULL").selectExpr(
        "date_id", "full_date", "trunc(full_date, 'month') AS month_start"
    )
    return facts.join(dates, "date_id")


def _explode_periods(*period_kinds: str) -> Column:
    """Explode ``month_start`` into one (``period``, ``period_kind``) row per granularity."""
    periods = [
        F.struct(
            F.date_format("month_start", _PERIOD_FORMATS[kind]).alias("period"),
            F.lit(kind).alias("period_kind"),
        )
        for kind in period_kinds
    ]
    return F.inline(F.array(*periods))


def monthly_trend(sales: DataFrame) -> DataFrame:
    """Return gap-filled monthly revenue with MoM and YoY changes, moving average and YTD total."""
    month_window = Window.orderBy("month_start")
    month = F.col("month_start")
    revenue = F.col("revenue")
    fill_end = F.coalesce(F.add_months(F.lead(month).over(month_window), -1), month)
    filled_months = (
        sales.groupBy("month_start")
        .agg(sum_amounts("total").alias("revenue"))
        .select(
            F.sequence(month, fill_end, F.expr("INTERVAL 1 MONTH")).alias("months"),
            "revenue",
        )
        .select(F.posexplode("months").alias("months_later", "month_start"), "revenue")
        .select(
            month, or_zero(F.when(F.col("months_later") == 0, revenue)).alias("revenue")
        )
    )
    rolling_window = month_window.rowsBetween(-2, 0)
    ytd_window = Window.partitionBy(F.year(month)).orderBy(month)
    moving_avg = F.sum(revenue).over(rolling_window).cast("double") / F.count("*").over(
        rolling_window
    )
    return filled_months.select(
        "month_start",
        "revenue",
        (revenue - F.lag(revenue).over(month_window))
        .cast(AMOUNT_SUM_TYPE)
        .alias("month_change"),
        (revenue - F.lag(revenue, 12).over(month_window))
        .cast(AMOUNT_SUM_TYPE)
        .alias("year_change"),
        moving_avg.alias("moving_average"),
        F.sum(revenue).over(ytd_window).cast(AMOUNT_SUM_TYPE).alias("year_to_date"),
    )


def rollup_by_state(sales: DataFrame) -> DataFrame:
    """Roll up sale counts, exact distinct customer counts and revenue by payment status.

    Returns one row per month, quarter and year, plus a grand total.
    """
    amount_by_state = {
        state: F.when(F.col("state") == state, F.col("total"))
        for state in CANONICAL_STATUSES
    }
    measures = ["sales", *CANONICAL_STATUSES]

    def sum_measures() -> list[Column]:
        return [F.sum(measure).alias(measure) for measure in measures]

    customer_months = (
        sales.withColumn("state", normalize_status(F.col("status")))
        .groupBy("customer_id", "month_start")
        .agg(
            F.count("*").alias("sales"),
            *(F.sum(a).alias(s) for s, a in amount_by_state.items()),
        )
    )
    # Count each customer only in their first active month of a period. This needs just the previous
    # purchase month and avoids a distinct count over four copies of the rows.
    prev_purchase_month = F.lag("month_start").over(
        Window.partitionBy("customer_id").orderBy("month_start")
    )
    monthly_activity = (
        customer_months.withColumn("visit_before", prev_purchase_month)
        .groupBy("month_start", "visit_before")
        .agg(F.count("customer_id").alias("customers"), *sum_measures())
    )
    is_first_in_period = F.expr(
        "visit_before IS NULL OR period_kind <> 'all'"
        " AND visit_before < trunc(month_start, period_kind)"
    )
    period_totals = (
        monthly_activity.select("*", _explode_periods(*_PERIOD_FORMATS))
        .groupBy("period", "period_kind")
        .agg(
            F.sum(F.when(is_first_in_period, F.col("customers"))).alias("customers"),
            *sum_measures(),
        )
    )
    state_totals = [or_zero(state).alias(state) for state in CANONICAL_STATUSES]
    revenue = (
        sum(map(or_zero, CANONICAL_STATUSES)).cast(AMOUNT_SUM_TYPE).alias("revenue")
    )
    return period_totals.select(
        "period", "period_kind", "sales", "customers", revenue, *state_totals
    )


def top_products_by_month(
    sales: DataFrame, dim_product: DataFrame, limit: int = 5
) -> DataFrame:
    """Return each month's top products by revenue, with their overall rank in the previous month.

    Avoids ranking every product in a month: each task emits only its top ``limit`` products per
    month, and a top product's previous rank is computed by counting the products ahead of it.
    """
    if limit < 0:
        raise ValueError(f"The limit must not be negative, but is {limit}")
    monthly_totals = materialize(
        sales.groupBy("month_start", "product_id")
        .agg(
            sum_amounts("total").alias("revenue"),
            F.coalesce(F.sum("qty"), F.lit(0)).alias("units"),
        )
        .join(dim_product, "product_id", "left_semi"),
        "product-months",
    )
    rank_window = Window.partitionBy("month_start").orderBy(
        F.desc("revenue"), "product_id"
    )
    top_products = monthly_totals.withColumn(
        "position", F.row_number().over(rank_window)
    )
    top_products = top_products.filter(F.col("position") <= limit)

    join_keys = ["month_start", "product_id"]
    prev_month = monthly_totals.select(
        F.add_months("month_start", 1).alias("month_start"),
        "product_id",
        F.struct((-F.col("revenue")).alias("lack"), "product_id").alias("standing"),
    )
    # Safe to broadcast: at most `limit` rows per calendar month, regardless of fact table size.
    prev_sort_keys = prev_month.join(F.broadcast(top_products), join_keys, "left_semi")
    prev_ranks = (
        prev_month.selectExpr("month_start", "standing AS rival")
        .join(F.broadcast(prev_sort_keys), "month_start")
        .filter("rival <= standing")
        .groupBy(*join_keys)
        .agg(F.count("*").alias("previous_position"))
    )
    return dim_product.join(
        F.broadcast(top_products.join(prev_ranks, join_keys, "left")), "product_id"
    ).select(
        *("month_start", "position", "product_id", "item_description"),
        *("revenue", "units", "previous_position"),
    )


def product_trends(sales: DataFrame, min_months: int = 3) -> DataFrame:
    """Fit a least-squares trend line to each product's monthly revenue since its first sale.

    Months without sales contribute zero to the regression sums, so no gap filling is needed.
    """
    month = month_index(F.col("month_start"))
    product_sums = materialize(
        sales.filter("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(
            F.min(month).alias("first_month"),
            F.max(month).alias("last_month"),
            sum_amounts("total").alias("revenue"),
            F.coalesce(F.sum(month * F.col("total")), F.lit(0)).alias("weighted"),
        ),
        "product-sums",
    )
    last_month = product_sums.agg(F.max("last_month")).scalar()
    n = F.col("months").cast("bigint")
    sum_y = F.col("revenue")
    sum_xy = (F.col("weighted") - F.col("first_month") * sum_y).cast("decimal(28,2)")
    span = (n - 1).cast("int")
    slope = (12 * sum_xy - 6 * span * sum_y).cast("double") / (n * (n * n - 1))
    intercept = ((4 * span + 2) * sum_y - 6 * sum_xy).cast("double") / (n * (n + 1))
    return (
        product_sums.withColumn("months", last_month - F.col("first_month") + 1)
        .filter(n >= max(min_months, 2))
        .withColumns({"slope": slope, "intercept": intercept})
        .select("product_id", "months", "revenue", "slope", "intercept")
    )


def ticket_percentiles(sales: DataFrame) -> DataFrame:
    """Return the approximate median, 90th and 99th percentiles of sale totals per month."""
    percentiles = F.percentile_approx("total", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (
        sales.filter("total IS NOT NULL")
        .groupBy("month_start")
        .agg(F.count("*").alias("sales"), percentiles.alias("p"))
        .selectExpr("month_start", "sales", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99")
    )


def estimate_debtors(sales: DataFrame) -> DataFrame:
    """Return unpaid totals and approximate buyer and debtor counts by month, year and overall."""
    unpaid = is_unpaid(F.col("status"))
    customer_id = F.col("customer_id")
    monthly_stats = sales.groupBy("month_start").agg(
        sum_amounts(F.when(unpaid, F.col("total"))).alias("pending_total"),
        build_distinct_sketch(customer_id).alias("buyers"),
        build_distinct_sketch(F.when(unpaid, customer_id)).alias("debtors"),
    )
    return (
        monthly_stats.select("*", _explode_periods("month", "year", "all"))
        .groupBy("period")
        .agg(
            sum_amounts("pending_total").alias("pending_total"),
            estimate_distinct_count("buyers").alias("buyers_estimate"),
            estimate_distinct_count("debtors").alias("debtors_estimate"),
        )
    )
