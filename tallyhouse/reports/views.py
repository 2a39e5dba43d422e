"""The four analytical views. Column names match those used by existing SQL clients."""

import string
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.status import PENDING_KEYWORDS
from tallyhouse.star import Star

SALES_BY_MONTH = """
WITH daily AS (
    SELECT date_id, count(*) AS sales, sum(qty) AS units, sum(total) AS revenue,
           count(total) AS priced
    FROM {fact_sales}
    GROUP BY date_id
)
SELECT year_no AS year,
       month_no AS month,
       min(date_id) AS date_id,
       sum(sales) AS cantidad_transacciones,
       sum(units) AS cantidad_vendida,
       CAST(sum(revenue) AS DECIMAL(22, 2)) AS total_vendido,
       CAST(try_divide(total_vendido, sum(priced)) AS DECIMAL(16, 6)) AS ticket_promedio
FROM daily JOIN {dim_date} USING (date_id)
GROUP BY year_no, month_no
ORDER BY year DESC, month DESC
"""

TOP_CUSTOMERS = """
WITH billed AS (
    SELECT customer_id, count(*) AS cantidad_compras, sum(qty) AS cantidad_vendida,
           sum(total) AS total_facturado, avg(total) AS compra_promedio
    FROM {fact_sales}
    GROUP BY customer_id
)
SELECT *
FROM (SELECT customer_id, customer_name FROM {dim_customer}) JOIN billed USING (customer_id)
ORDER BY total_facturado DESC NULLS LAST, customer_id
"""

PENDING_PAYMENTS = """
SELECT count(DISTINCT customer_id) AS cantidad_deudores,
       count(*) AS cantidad_facturas_pendientes,
       sum(total) AS monto_pendiente_total,
       avg(total) AS factura_promedio_pendiente
FROM {fact_sales}
WHERE lower(status COLLATE UNICODE) COLLATE UTF8_BINARY IN ($pending_words)
"""

TOP_PRODUCTS = """
WITH sold AS (
    SELECT product_id, count(*) AS cantidad_ventas, sum(qty) AS cantidad_vendida,
           sum(total) AS ingresos_totales
    FROM {fact_sales}
    GROUP BY product_id
)
SELECT *
FROM (SELECT product_id, item_description FROM {dim_product}) JOIN sold USING (product_id)
ORDER BY ingresos_totales DESC NULLS LAST, product_id
"""

VIEWS = {
    "vw_sales_by_month": SALES_BY_MONTH,
    "vw_top_customers": TOP_CUSTOMERS,
    "vw_pending_payments": PENDING_PAYMENTS,
    "vw_top_products": TOP_PRODUCTS,
}

COMBINED_VIEWS_SQL = """
SELECT 'vw_sales_by_month' AS view_name, string(date_id) AS row_key, NULL AS label,
       cantidad_transacciones AS sales, cantidad_vendida AS units, total_vendido AS amount
FROM {vw_sales_by_month}
UNION ALL
SELECT 'vw_top_customers', customer_id, customer_name,
       cantidad_compras, cantidad_vendida, total_facturado
FROM {vw_top_customers}
UNION ALL
SELECT 'vw_top_products', string(product_id), item_description,
       cantidad_ventas, cantidad_vendida, ingresos_totales
FROM {vw_top_products}
UNION ALL
SELECT 'vw_pending_payments', 'all', NULL, cantidad_facturas_pendientes, NULL, monto_pendiente_total
FROM {vw_pending_payments}
"""


def build_view_sql(
    name: str, pending_keywords: Sequence[str] = PENDING_KEYWORDS
) -> str:
    """Return a view's SQL, with table names left as ``{table}`` placeholders."""
    if not pending_keywords or not all(
        word.replace(" ", "").isalnum() for word in pending_keywords
    ):
        raise ValueError(
            f"Pending statuses must be plain words, not {pending_keywords!r}"
        )
    quoted_keywords = ", ".join(f"'{word}'" for word in pending_keywords)
    return string.Template(VIEWS[name]).substitute(pending_words=quoted_keywords)


def register_view(
    name: str,
    tables: Mapping[str, DataFrame],
    pending_keywords: Sequence[str] = PENDING_KEYWORDS,
) -> DataFrame:
    """Register a temporary view over the given star schema tables and return it."""
    spark = tables["fact_sales"].sparkSession
    spark.sql(build_view_sql(name, pending_keywords), **tables).createOrReplaceTempView(
        name
    )
    return spark.table(name)


def register_all(star: Star) -> None:
    """Register the four star schema tables and the four analytical views as temporary views."""
    for name, table in star.tables().items():
        table.createOrReplaceTempView(name)
    for name in VIEWS:
        register_view(name, star.tables())
