"""Container for the four star schema tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyhouse.operators.joins import broadcast_if_fits
from tallyhouse.schemas import DIMENSIONS, FOREIGN_KEYS
from tallyhouse.workspace import map_concurrently

# Columns of a denormalized sale: the fact columns plus a label from each dimension.
LABELLED_SALE_COLUMNS = (
    "sale_id",
    "invoice_id",
    "customer_id",
    "customer_name",
    "product_id",
    "item_description",
    "date_id",
    "full_date",
    "qty",
    "total",
    "status",
)


class Star(NamedTuple):
    """The three dimension tables and the fact table, independent of their source."""

    dim_customer: DataFrame
    dim_product: DataFrame
    dim_date: DataFrame
    fact_sales: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """Return the tables keyed by name, dimensions first."""
        return self._asdict()

    def flatten(self) -> DataFrame:
        """Left join the facts to every dimension, leaving attributes null for unmatched keys.

        Dimensions are broadcast when small enough. In a shuffle join, adaptive query execution
        splits skewed partitions.
        """

        def prepare_dimension(dimension: str) -> DataFrame:
            return broadcast_if_fits(getattr(self, dimension).drop("created_at"))

        sales = self.fact_sales
        dim_tables = map_concurrently(sales.sparkSession, DIMENSIONS, prepare_dimension)
        for join_key, dimension in FOREIGN_KEYS.items():
            sales = sales.join(dim_tables[dimension], join_key, "left")
        return sales
