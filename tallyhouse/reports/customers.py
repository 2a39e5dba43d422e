"""Customer-level reports. Sales may be heavily skewed toward a single customer."""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import sum_amounts
from tallyhouse.functions.dates import month_index
from tallyhouse.functions.status import is_pending, is_unpaid
from tallyhouse.operators.ordering import with_running_columns
from tallyhouse.schemas import AMOUNT_SUM_TYPE
from tallyhouse.workspace import materialize

# A customer gets the first tier whose threshold exceeds the revenue share of those ranked higher.
TIER_PERCENTAGES = {"A": 80, "B": 95, "C": 100}


def revenue_concentration(facts_df: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Rank known customers with positive revenue, adding cumulative share and ABC tier."""
    customer_revenue_df = materialize(
        facts_df.groupBy("customer_id")
        .agg(sum_amounts("total").alias("revenue"))
        .filter("revenue > 0")
        .join(dim_customer, "customer_id", "left_semi"),
        "customer-revenue",
    )
    revenue = F.col("revenue")
    ranked_df = with_running_columns(
        customer_revenue_df,
        [],
        [-revenue, "customer_id"],
        sums={"position": F.lit(1), "so_far": revenue},
    )
    cumulative_revenue = F.col("so_far").cast(AMOUNT_SUM_TYPE)
    total_revenue = F.col("overall")
    tier_exprs = [
        F.when((cumulative_revenue - revenue) * 100 < total_revenue * percentage, tier)
        for tier, percentage in TIER_PERCENTAGES.items()
    ]
    return ranked_df.withColumn(
        "overall", customer_revenue_df.agg(sum_amounts(revenue)).scalar()
    ).select(
        "customer_id",
        "position",
        "revenue",
        cumulative_revenue.alias("cumulative_revenue"),
        (cumulative_revenue.cast("double") / total_revenue.cast("double")).alias(
            "cumulative_share"
        ),
        F.coalesce(*tier_exprs).alias("tier"),
    )


def receivables_aging(
    facts_df: DataFrame,
    dim_customer: DataFrame,
    dim_date: DataFrame,
    as_of: datetime.date,
) -> DataFrame:
    """Split each customer's pending amount into aging buckets by invoice age on ``as_of``."""
    age_days = F.datediff(F.lit(as_of.isoformat()).cast("date"), "full_date")
    aging_buckets = {
        "up_to_30": age_days <= 30,
        "days_31_60": age_days.between(31, 60),
        "days_61_90": age_days.between(61, 90),
        "over_90": age_days > 90,
        "undated": age_days.isNull(),
    }
    aging_df = (
        facts_df.filter(is_pending(F.col("status")) & F.isnotnull("customer_id"))
        .join(dim_date, "date_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("invoices"),
            F.min("full_date").alias("oldest_date"),
            *(
                sum_amounts(F.when(condition, F.col("total"))).alias(bucket)
                for bucket, condition in aging_buckets.items()
            ),
            sum_amounts("total").alias("pending_total"),
        )
    )
    enriched_df = aging_df.join(dim_customer, "customer_id", "left")
    return enriched_df.select("customer_id", "customer_name", *aging_df.columns[1:])


def statements(facts_df: DataFrame, dim_date: DataFrame) -> DataFrame:
    """List each customer's sales by date (nulls last), with running billed and unpaid totals."""
    total = F.col("total")
    lines_df = (
        facts_df.filter("customer_id IS NOT NULL")
        .join(dim_date, "date_id", "left")
        .withColumn("due", is_unpaid(F.col("status")))
        .select("sale_id", "customer_id", "full_date", "total", "due")
    )
    running_totals_df = with_running_columns(
        lines_df,
        ["customer_id"],
        [F.isnull("full_date"), "full_date", "sale_id"],
        sums={
            "line_no": F.lit(1),
            "billed": total,
            "unpaid": F.when(F.col("due"), total),
        },
    )
    return running_totals_df.select(
        *("sale_id", "customer_id", "line_no", "full_date", "total"),
        F.col("billed").cast(AMOUNT_SUM_TYPE).alias("billed_to_date"),
        F.col("unpaid").cast(AMOUNT_SUM_TYPE).alias("unpaid_to_date"),
    )


def cohort_retention(sales_df: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts based on each customer's first dated sale.

    Both windows have at most one row per calendar month in each partition.
    """
    first_month = F.min("month_start").over(Window.partitionBy("customer_id"))
    months_since = month_index(F.col("month_start")) - month_index(
        F.col("cohort_month")
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        sales_df.filter("customer_id IS NOT NULL")
        .groupBy("customer_id", "month_start")
        .agg(F.sum("total").alias("total"))
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            F.count("*").alias("active_customers"),
            sum_amounts("total").alias("revenue"),
        )
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_customers",
            (F.col("active_customers") / cohort_size).alias("retention"),
            "revenue",
        )
    )
