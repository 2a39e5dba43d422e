"""Schema definitions for the input tables and the star schema."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PRICE_TYPE = DecimalType(18, 6)
AMOUNT_TYPE = DecimalType(12, 2)
AMOUNT_SUM_TYPE = DecimalType(22, 2)

# Fields of an exported invoice row. All of them arrive as strings.
INVOICE_FIELDS = (
    "invoice_id",
    "issue_date",
    "customer_id",
    "customer_name",
    "item_description",
    "qty",
    "unit_price",
    "total",
    "status",
    "remarks",
)
OPTIONAL_FIELDS = ("item_description", "remarks")
EXPECTED_FIELDS = tuple(name for name in INVOICE_FIELDS if name not in OPTIONAL_FIELDS)

# Fact columns that describe the sale, excluding its identifiers and load timestamp.
FACT_VALUE_COLUMNS = ("customer_id", "product_id", "date_id", "qty", "total", "status")


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RAW_INVOICES = _schema(
    row_id=LongType(),
    batch_no=IntegerType(),
    sent_at=TimestampNTZType(),
    **dict.fromkeys(INVOICE_FIELDS, StringType()),
)
INVOICE_CSV = _schema(
    file_name=StringType(), record_no=LongType(), record_text=StringType()
)
EXPORTED_ROWS = _schema(
    file_name=StringType(),
    data_no=LongType(),
    **dict.fromkeys(INVOICE_FIELDS, StringType()),
)
CUSTOMER_EDITS = _schema(
    edit_id=LongType(),
    requested_at=TimestampNTZType(),
    edit_kind=StringType(),
    customer_id=StringType(),
    new_customer_id=StringType(),
)
PRODUCT_EDITS = _schema(
    edit_id=LongType(),
    requested_at=TimestampNTZType(),
    edit_kind=StringType(),
    product_id=LongType(),
    new_product_id=LongType(),
)

DIM_CUSTOMER = _schema(
    customer_id=StringType(), customer_name=StringType(), created_at=TimestampNTZType()
)
DIM_PRODUCT = _schema(
    product_id=LongType(), item_description=StringType(), created_at=TimestampNTZType()
)
DIM_DATE = _schema(
    date_id=LongType(),
    full_date=DateType(),
    day_no=IntegerType(),
    month_no=IntegerType(),
    year_no=IntegerType(),
    quarter_no=IntegerType(),
    week_of_year=IntegerType(),
    day_of_week=IntegerType(),
    is_weekend=BooleanType(),
)
# Warehouses without a full calendar store only these four date dimension columns.
SHORT_DIM_DATE = StructType(
    [DIM_DATE[name] for name in ("date_id", "full_date", "month_no", "year_no")]
)
FACT_SALES = _schema(
    sale_id=LongType(),
    invoice_id=StringType(),
    customer_id=StringType(),
    product_id=LongType(),
    date_id=LongType(),
    qty=IntegerType(),
    total=AMOUNT_TYPE,
    status=StringType(),
    created_at=TimestampNTZType(),
)

# Dimensions come before the fact table that references them.
STAR_TABLES = {
    "dim_customer": DIM_CUSTOMER,
    "dim_product": DIM_PRODUCT,
    "dim_date": DIM_DATE,
    "fact_sales": FACT_SALES,
}
INPUT_TABLES = {
    **STAR_TABLES,
    "dim_date": SHORT_DIM_DATE,
    "raw_invoices": RAW_INVOICES,
    "invoice_csv": INVOICE_CSV,
    "customer_edits": CUSTOMER_EDITS,
    "product_edits": PRODUCT_EDITS,
}

# Maps each foreign key in the fact table to the dimension it references.
FOREIGN_KEYS = {
    "customer_id": "dim_customer",
    "product_id": "dim_product",
    "date_id": "dim_date",
}
DIMENSIONS = tuple(FOREIGN_KEYS.values())
