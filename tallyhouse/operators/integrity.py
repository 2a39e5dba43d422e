"""Integrity checks for the star schema, since Parquet tables do not enforce constraints."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import sum_amounts
from tallyhouse.schemas import FACT_VALUE_COLUMNS, FOREIGN_KEYS
from tallyhouse.star import Star

# Maximum lengths, in code points, declared by the relational schema.
ID_WIDTH = 50
NAME_WIDTH = 200
STATUS_WIDTH = 50
# The smallest magnitude that overflows DECIMAL(10,2), the narrowest declared type of a total.
TOTAL_LIMIT = 10**8

UNIQUE_COLUMNS = {
    "dim_customer": ("customer_id",),
    "dim_product": ("product_id", "item_description"),
    "dim_date": ("date_id", "full_date"),
    "fact_sales": ("sale_id", "invoice_id"),
}
REQUIRED_COLUMNS = {
    "dim_customer": ("customer_name",),
    "dim_product": ("item_description",),
    "dim_date": ("full_date",),
    "fact_sales": FACT_VALUE_COLUMNS,
}
COLUMN_WIDTHS = {
    "dim_customer": {"customer_id": ID_WIDTH, "customer_name": NAME_WIDTH},
    "fact_sales": {"customer_id": ID_WIDTH, "status": STATUS_WIDTH},
}
COLUMN_LIMITS = {"fact_sales": {"total": TOTAL_LIMIT}}


def row_counts(star: Star) -> DataFrame:
    """Return the row count (``cantidad``) of each table (``tabla``)."""
    counts = (
        table.agg(F.lit(name).alias("tabla"), F.count("*").alias("cantidad"))
        for name, table in star.tables().items()
    )
    return reduce(DataFrame.union, counts)


def find_orphan_keys(star: Star) -> DataFrame:
    """Return one row per fact and orphaned non-null foreign key, scanning the facts once."""
    facts = star.fact_sales.select("sale_id", *FOREIGN_KEYS)
    for key, dimension in FOREIGN_KEYS.items():
        parent_keys = getattr(star, dimension).select(key, F.lit(True).alias("found"))
        orphan_key = F.when(F.isnull("found"), F.col(key).cast("string"))
        facts = (
            facts.join(parent_keys, key, "left")
            .withColumn(key, orphan_key)
            .drop("found")
        )
    keys = facts.unpivot("sale_id", list(FOREIGN_KEYS), "key_column", "key_value")
    return keys.filter("key_value IS NOT NULL")


def dimension_coverage(star: Star) -> DataFrame:
    """Aggregate sales and revenue per foreign key as ``matched``, ``missing`` or ``unknown``.

    Reports by customer, product or month count only matched sales, so their totals differ.
    """

    def compute_coverage(key: str) -> DataFrame:
        parent_keys = getattr(star, FOREIGN_KEYS[key]).select(
            key, F.lit("matched").alias("found")
        )
        coverage = F.coalesce(
            "found", F.when(F.isnull(key), "missing"), F.lit("unknown")
        )
        return (
            star.fact_sales.groupBy(key)
            .agg(F.count("*").alias("sales"), F.sum("total").alias("revenue"))
            .join(parent_keys, key, "left")
            .groupBy(F.lit(key).alias("key_column"), coverage.alias("coverage"))
            .agg(F.sum("sales").alias("sales"), sum_amounts("revenue").alias("revenue"))
        )

    return reduce(DataFrame.union, map(compute_coverage, FOREIGN_KEYS))


def uniqueness(star: Star) -> DataFrame:
    """Return duplicate statistics for each of the ``UNIQUE_COLUMNS``. Nulls are ignored."""

    def check_unique(table: str, column: str) -> DataFrame:
        value_counts = (
            getattr(star, table).filter(F.isnotnull(column)).groupBy(column).count()
        )
        checked_rows = F.coalesce(F.sum("count"), F.lit(0))
        return value_counts.agg(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            checked_rows.alias("checked_rows"),
            F.count_if(F.col("count") > 1).alias("repeated_values"),
            (checked_rows - F.count("*")).alias("surplus_rows"),
            F.coalesce(F.max("count"), F.lit(0)).alias("most_copies"),
        )

    checks = (
        check_unique(table, c)
        for table, columns in UNIQUE_COLUMNS.items()
        for c in columns
    )
    return reduce(DataFrame.union, checks).withColumn(
        "passed", F.col("surplus_rows") == 0
    )


def _build_column_constraints(table: str) -> list[tuple[str, str, Column]]:
    """Return a table's constraints as (column, rule name, violation condition) tuples."""
    return [
        *((c, "required", F.isnull(c)) for c in REQUIRED_COLUMNS[table]),
        *(
            (c, "width", F.length(c) > width)
            for c, width in COLUMN_WIDTHS.get(table, {}).items()
        ),
        *(
            (c, "range", F.abs(c) >= limit)
            for c, limit in COLUMN_LIMITS.get(table, {}).items()
        ),
    ]


def rule_violations(star: Star) -> DataFrame:
    """Count the rows that violate each column constraint, in one scan per table."""

    def count_violations(table_name: str, df: DataFrame) -> DataFrame:
        results = [
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.lit(rule).alias("rule"),
                F.count("*").alias("checked_rows"),
                F.count_if(is_violation).alias("violations"),
            )
            for column, rule, is_violation in _build_column_constraints(table_name)
        ]
        return df.agg(F.array(*results).alias("results")).select(F.inline("results"))

    return reduce(
        DataFrame.union, (count_violations(*table) for table in star.tables().items())
    )


def with_rejection_reasons(sales: DataFrame) -> DataFrame:
    """Add ``reasons``: why the strict schema would reject a clean sale, or an empty string."""
    rejection_rules = {
        "no_date": F.isnull("issue_date"),
        "no_product": F.isnull("item_description"),
        "total_out_of_range": F.isnull("total"),
        "customer_id_too_long": F.length("customer_id") > ID_WIDTH,
        "customer_name_too_long": F.length("customer_name") > NAME_WIDTH,
    }
    reasons = [
        F.when(condition, reason) for reason, condition in rejection_rules.items()
    ]
    return sales.withColumn("reasons", F.concat_ws(",", *reasons))


def fingerprint(df: DataFrame) -> tuple[int, int]:
    """Return the row count and a checksum that is independent of row order and file layout."""
    # Spark's hash functions skip nulls, so hash each column's null flag as well.
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
    count, checksum = df.agg(
        F.count("*"), F.sum(row_hash.cast("decimal(28,0)"))
    ).first()
    return count, int(checksum or 0)
