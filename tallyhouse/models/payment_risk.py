"""Predict the probability that a sale stays unpaid from customer payment history and sale amount."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.models.logistic import fit_logistic, predict_probability
from tallyhouse.sources.filesystem import Folder
from tallyhouse.workspace import run_concurrently, materialize

# Pseudo-count of sales that smooths each customer's unpaid share towards the overall share.
SMOOTHING_SALES = 5


def _build_features(
    sales_count: Column, unpaid_count: Column, overall_share: float
) -> list[Column]:
    """Build a sale's features, given the total and unpaid counts of its customer's other sales."""
    unpaid_share = (unpaid_count + SMOOTHING_SALES * overall_share) / (
        sales_count + SMOOTHING_SALES
    )
    unpaid_share = F.coalesce(unpaid_share, F.lit(overall_share))
    total = F.coalesce("total", F.lit(0))
    return [
        F.log(unpaid_share / (1 - unpaid_share)),
        F.log1p(F.abs(total)),
        total == 0,
        (total < 0) | (F.coalesce("qty", F.lit(0)) < 0),
        F.isnull("total") | F.isnull("qty"),
    ]


@dataclass(frozen=True)
class PaymentRiskModel:
    """A logistic regression and the per-customer payment history from its training data."""

    regression: LogisticRegressionModel
    customers: DataFrame
    overall_share: float

    @classmethod
    def fit(cls, sales: DataFrame) -> "PaymentRiskModel":
        """Train on sales with a non-null ``is_unpaid`` label. The input may be empty."""
        counts = F.count("*").alias("past_sales"), F.count_if("is_unpaid").alias(
            "past_unpaid"
        )
        customers = materialize(
            sales.groupBy("customer_id").agg(*counts), "payment-records"
        )
        sales_count, unpaid_count = customers.agg(
            F.sum("past_sales"), F.sum("past_unpaid")
        ).first()
        overall_share = ((unpaid_count or 0) + 1) / ((sales_count or 0) + 2)
        # Leave each sale out of its customer's history, as at scoring time, to avoid target leakage.
        features = _build_features(
            F.col("past_sales") - 1,
            F.col("past_unpaid") - F.col("is_unpaid").cast("int"),
            overall_share,
        )
        neutral_prior = [([0] * len(features), label) for label in (False, True)]
        examples = sales.join(customers, "customer_id", "left")
        regression = fit_logistic(examples, features, F.col("is_unpaid"), neutral_prior)
        return cls(regression, customers, overall_share)

    def score(self, sales: DataFrame) -> DataFrame:
        """Add a non-null ``risk`` score from 0 to 1. The status of the scored sales is not used."""
        features = _build_features(
            F.col("past_sales"), F.col("past_unpaid"), self.overall_share
        )
        risk = predict_probability(self.regression, features).alias("risk")
        return sales.join(self.customers, "customer_id", "left").select(
            *sales.columns, risk
        )

    def save(self, folder: str) -> None:
        """Write the model to a folder, which must not already contain one."""
        spark = self.customers.sparkSession
        run_concurrently(
            spark,
            lambda: self.regression.write().session(spark).save(f"{folder}/regression"),
            lambda: self.customers.write.parquet(f"{folder}/customers"),
        )
        Folder(spark, folder).publish_text(
            "overall_share.txt", repr(self.overall_share)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "PaymentRiskModel":
        return cls(
            LogisticRegressionModel.read().session(spark).load(f"{folder}/regression"),
            spark.read.parquet(f"{folder}/customers"),
            float(Folder(spark, folder).read_text("overall_share.txt")),
        )
