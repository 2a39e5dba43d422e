"""Expose the star schema as a Spark catalog database for SQL clients and the optimizer."""

import datetime
from decimal import Decimal
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField, StructType

from tallyhouse.functions.text import quoted
from tallyhouse.operators.dimensions import (
    CALENDAR_END,
    CALENDAR_START,
    exclude_existing_keys,
    find_new_calendar_dates,
)
from tallyhouse.reports.views import COMBINED_VIEWS_SQL, VIEWS, build_view_sql
from tallyhouse.schemas import DIMENSIONS, STAR_TABLES
from tallyhouse.star import Star
from tallyhouse.warehouse.loader import build_star_inserts
from tallyhouse.workspace import map_concurrently, scratch_scope

TABLE_COMMENTS = {
    "dim_customer": "One row per customer",
    "dim_product": "One row per product",
    "dim_date": "One row per day",
    "fact_sales": "One row per sale",
}
COLUMN_COMMENTS = {
    "customer_id": "Account id, or an id derived from the name",
    "customer_name": "Name under which the customer was first loaded",
    "product_id": "Surrogate key of the product",
    "item_description": "Product text as invoiced",
    "date_id": "The day as the number YYYYMMDD",
    "full_date": "The day",
    "day_no": "Day of the month, from 1",
    "month_no": "Month, 1 to 12",
    "year_no": "Year",
    "quarter_no": "Quarter, 1 to 4",
    "week_of_year": "Week, 0 to 53; weeks start on Sunday",
    "day_of_week": "1 for Sunday to 7 for Saturday",
    "is_weekend": "True on Saturday and Sunday",
    "sale_id": "Surrogate key of the sale, in load order",
    "invoice_id": "Invoice that the sale came from",
    "qty": "Units sold",
    "total": "Amount in pesos",
    "status": "Payment state",
    "created_at": "When the row was loaded",
}
# Defaults for columns omitted from the INSERT when a sale is entered manually.
COLUMN_DEFAULTS = {"qty": "1", "status": "'Pago'", "created_at": "localtimestamp()"}

STATISTICS = pa.schema(
    {
        "table_name": pa.string(),
        "column_name": pa.string(),
        "row_count": pa.int64(),
        "null_count": pa.int64(),
        "min_number": pa.decimal128(22, 2),
        "max_number": pa.decimal128(22, 2),
        "max_length": pa.int64(),
        "distinct_estimate": pa.int64(),
    }
)


class SalesDatabase:
    """A catalog database of the four star schema tables, stored as Parquet under ``location``."""

    def __init__(self, spark: SparkSession, name: str, location: str) -> None:
        self.spark = spark
        self.name = name
        self.location = location

    def full_name(self, table: str) -> str:
        return f"{quoted(self.name)}.{table}"

    def read(self, table_or_view: str) -> DataFrame:
        return self.spark.table(self.full_name(table_or_view))

    def create_tables(self, schemas: dict[str, StructType] = STAR_TABLES) -> None:
        """Create the database and its tables, with comments and defaults, if they do not exist."""
        location = self.location.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.name)} LOCATION '{location}'"
        )
        for table, schema in schemas.items():
            columns = ", ".join(map(_build_column_ddl, schema))
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.full_name(table)} ({columns}) "
                f"USING parquet COMMENT '{TABLE_COMMENTS[table]}'"
            )

    def set_up(
        self, start: datetime.date = CALENDAR_START, end: datetime.date = CALENDAR_END
    ) -> None:
        """Create missing tables, populate the date dimension and define the views. Idempotent."""
        self.create_tables()
        self.insert(
            "dim_date", find_new_calendar_dates(self.read("dim_date"), start, end)
        )
        tables = {table: self.full_name(table) for table in STAR_TABLES}
        for view in VIEWS:
            query = build_view_sql(view).format(**tables)
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.full_name(view)} AS {query}")

    def insert(self, table: str, df: DataFrame) -> None:
        """Append rows by column name, using the defaults for missing columns."""
        self.spark.sql(
            f"INSERT INTO {self.full_name(table)} BY NAME TABLE {{rows}}", rows=df
        )

    def insert_absent(self, star: Star) -> None:
        """Append rows whose keys do not exist yet to each of the four tables. Idempotent."""

        def insert_new_rows(table: str) -> None:
            key = STAR_TABLES[table].names[0]
            self.insert(
                table,
                exclude_existing_keys(getattr(star, table), self.read(table), key),
            )

        map_concurrently(self.spark, STAR_TABLES, insert_new_rows)

    def load(self, sales: DataFrame) -> None:
        """Load cleaned sales into the dimension and fact tables, then refresh the statistics.

        Facts are written last, in a single job whose files become visible only on success. A failed
        load therefore exposes no new facts and can be retried.
        """
        with scratch_scope():
            inserts = build_star_inserts(Star(*map(self.read, STAR_TABLES)), sales)
            map_concurrently(
                self.spark,
                DIMENSIONS,
                lambda table: self.insert(table, getattr(inserts, table)),
            )
            self.insert("fact_sales", inserts.fact_sales)
        map_concurrently(self.spark, STAR_TABLES, self._store_statistics)

    def view_rows(self) -> DataFrame:
        """Return the union of all four views in one schema: key, label, sales, units and amount."""
        return self.spark.sql(
            COMBINED_VIEWS_SQL.format(**{view: self.full_name(view) for view in VIEWS})
        )

    def inventory(self) -> DataFrame:
        """Return the row count of each table and view."""
        kinds = dict.fromkeys(STAR_TABLES, "table") | dict.fromkeys(VIEWS, "view")
        counts = (
            self.read(name).agg(
                F.lit(name).alias("object_name"),
                F.lit(kind).alias("object_kind"),
                F.count("*").alias("row_count"),
            )
            for name, kind in kinds.items()
        )
        return reduce(DataFrame.union, counts)

    def refresh_statistics(self) -> DataFrame:
        """Recompute the catalog statistics in one scan per table, and return them."""
        stats_by_table = map_concurrently(
            self.spark, STAR_TABLES, self._analyze
        ).values()
        column_stats = [
            stats for table_stats in stats_by_table for stats in table_stats
        ]
        return self.spark.createDataFrame(
            pa.Table.from_pylist(column_stats, STATISTICS)
        )

    def _store_statistics(self, table: str) -> None:
        self.spark.sql(
            f"ANALYZE TABLE {self.full_name(table)} COMPUTE STATISTICS FOR ALL COLUMNS"
        )

    def _analyze(self, table: str) -> list[dict]:
        name = self.full_name(table)
        self._store_statistics(table)
        row_count = self.read(table).count()

        def get_column_stats(field: StructField) -> dict:
            stats = dict(
                self.spark.sql(f"DESCRIBE EXTENDED {name} {field.name}").collect()
            )
            null_count = int(stats["num_nulls"])
            has_numbers = null_count < row_count and isinstance(
                field.dataType, NumericType
            )
            has_strings = null_count < row_count and isinstance(
                field.dataType, StringType
            )
            return {
                "table_name": table,
                "column_name": field.name,
                "row_count": row_count,
                "null_count": null_count,
                "min_number": Decimal(stats["min"]) if has_numbers else None,
                "max_number": Decimal(stats["max"]) if has_numbers else None,
                "max_length": int(stats["max_col_len"]) if has_strings else None,
                "distinct_estimate": int(stats["distinct_count"]),
            }

        return [get_column_stats(field) for field in self.read(table).schema]


def _build_column_ddl(field: StructField) -> str:
    default = (
        f" DEFAULT {COLUMN_DEFAULTS[field.name]}"
        if field.name in COLUMN_DEFAULTS
        else ""
    )
    comment = (
        f" COMMENT '{COLUMN_COMMENTS[field.name]}'"
        if field.name in COLUMN_COMMENTS
        else ""
    )
    return f"{quoted(field.name)} {field.dataType.simpleString()}{default}{comment}"
