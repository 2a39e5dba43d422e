"""Jobs that fit a model to the stored sales."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.status import is_unpaid
from tallyhouse.models.forecast import forecast_revenue
from tallyhouse.models.payment_risk import PaymentRiskModel
from tallyhouse.models.segments import segment_customers
from tallyhouse.plans._inputs import dated_sales
from tallyhouse.plans.outputs import resolve_output_folder


def revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    trained_through: datetime.date = datetime.date(2025, 9, 30),
) -> DataFrame:
    """Return forecast and actual daily revenue for the quarter after ``trained_through``."""
    return forecast_revenue(dated_sales(spark, data_dir), trained_through)


def unpaid_risk_model(
    spark: SparkSession,
    data_dir: str,
    score_from: datetime.date = datetime.date(2025, 7, 1),
    output: str | None = None,
) -> DataFrame:
    """Fit a payment risk model on sales before ``score_from``, save it, and score the rest."""
    sales_df = dated_sales(spark, data_dir).filter("status IS NOT NULL")
    sales_df = sales_df.withColumn("is_unpaid", is_unpaid(F.col("status")))
    is_training = F.col("full_date") < score_from.isoformat()
    model_path = f"{resolve_output_folder(spark, output)}/payment_risk"
    PaymentRiskModel.fit(sales_df.filter(is_training)).save(model_path)
    scored_df = PaymentRiskModel.load(spark, model_path).score(
        sales_df.filter(~is_training)
    )
    return scored_df.select("sale_id", "is_unpaid", "risk")


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five segments by recency, frequency and monetary value (RFM)."""
    return segment_customers(dated_sales(spark, data_dir))
