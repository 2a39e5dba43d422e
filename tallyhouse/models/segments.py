"""Customer segmentation with k-means on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import sum_amounts
from tallyhouse.workspace import materialize

RFM_COLUMNS = ("recency_days", "purchases", "revenue")


def buying_figures(sales: DataFrame) -> DataFrame:
    """Compute RFM metrics per customer, with recency relative to the latest sale of any customer."""
    customers = materialize(
        sales.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            F.max("full_date").alias("last_date"),
            F.count("*").alias("purchases"),
            sum_amounts("total").alias("revenue"),
        ),
        "buying-figures",
    )
    last_sale_day = F.unix_date("last_date")
    reference_day = customers.agg(F.max(last_sale_day)).first()[0] or 0
    return customers.withColumn("recency_days", reference_day - last_sale_day).select(
        "customer_id", *RFM_COLUMNS
    )


def segment_customers(
    sales: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each customer's RFM metrics and ``segment``; segment 0 has the highest revenue.

    The metrics are log-transformed and standardized before clustering, so that a few very
    large accounts do not form clusters of their own.
    """
    customers = buying_figures(sales)
    log_metrics = [
        F.log1p(F.greatest(F.col(metric).cast("double"), F.lit(0)))
        for metric in RFM_COLUMNS
    ]
    means, stddevs = customers.agg(
        F.array(*map(F.avg, log_metrics)), F.array(*map(F.stddev_pop, log_metrics))
    ).first()
    if not any(stddevs):
        return customers.withColumn("segment", F.lit(0))
    scaled_metrics = [
        (log_metric - mean) / stddev if stddev else F.lit(0.0)
        for log_metric, mean, stddev in zip(log_metrics, means, stddevs, strict=True)
    ]
    customer_features = customers.withColumn(
        "features", array_to_vector(F.array(*scaled_metrics))
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=5e-3).fit(
        customer_features
    )
    revenues = [
        centroid[RFM_COLUMNS.index("revenue")] for centroid in model.clusterCenters()
    ]
    clusters_by_revenue = sorted(
        range(len(revenues)), key=revenues.__getitem__, reverse=True
    )
    segment = (
        F.array_position(F.lit(clusters_by_revenue), F.col("prediction")).cast("int")
        - 1
    )
    return model.transform(customer_features).select(
        *customers.columns, segment.alias("segment")
    )
