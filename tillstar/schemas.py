"""Schema definitions for the source, landing, staging, dimension and fact tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
PRICE = DecimalType(10, 2)
AMOUNT = DecimalType(20, 2)


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_SALE = dict(
    order_id=BIGINT,
    product_id=BIGINT,
    category_id=BIGINT,
    category_code=TEXT,
    brand=TEXT,
    user_id=BIGINT,
    price=PRICE,
    event_time=TIMESTAMP_NTZ,
)
_PRODUCT = dict(id=TEXT, category_code=TEXT, brand=TEXT)

# The fields required in every sale document. Together they form the deduplication key for sales.
SALE_FIELDS = list(_SALE)

SALE_DOCUMENTS = schema_of(mongo_id=TEXT, body=TEXT)
DOCUMENT_EDITS = schema_of(edit_id=BIGINT, mongo_id=TEXT, body=TEXT)
SALES_EXTRACT = schema_of(**{**_SALE, "price": DoubleType()})
QUARANTINE = schema_of(mongo_id=TEXT, body=TEXT, reason=TEXT, field=TEXT)
LANDING_SCHEMA = schema_of(id=BIGINT, mongo_id=TEXT, **_SALE)
# Spark pushes Parquet filters down for numeric columns but not for TIMESTAMP_NTZ, so the hour key is stored as well.
WAREHOUSE_LANDING_SCHEMA = schema_of(
    id=BIGINT, mongo_id=TEXT, **_SALE, date_key=BIGINT, out_of_turn=BOOLEAN
)
STAGING_SCHEMA = schema_of(**_SALE, product_hash=TEXT, date_key=BIGINT)
RUN_STATE_SCHEMA = schema_of(table_name=TEXT, key_name=TEXT, key_value=TEXT)

DIM_DATE_SCHEMA = schema_of(
    date_key=BIGINT,
    full_date=DATE,
    year=INT,
    quarter=INT,
    month=INT,
    day=INT,
    weekday=INT,
    hour=INT,
    day_of_week=INT,
    is_weekend=BOOLEAN,
)

DIM_PRODUCTS_SCHEMA = schema_of(**_PRODUCT)
# A dimension that receives out-of-order updates tracks the source row of each product's values.
PRODUCTS_WITH_SOURCE_ID_SCHEMA = schema_of(**_PRODUCT, source_id=BIGINT)
LATEST_DOCUMENT_SCHEMA = schema_of(mongo_id=TEXT, late_id=BIGINT)
ATTRIBUTE_SETS_SCHEMA = schema_of(
    product_id=BIGINT,
    category_code=TEXT,
    brand=TEXT,
    row_count=BIGINT,
    last_id=BIGINT,
    newest=LATEST_DOCUMENT_SCHEMA,
)
PRODUCT_CONFLICTS_SCHEMA = schema_of(
    product_id=BIGINT, row_count=BIGINT, attribute_sets=BIGINT
)
COMPOSITE_PRODUCTS_SCHEMA = schema_of(
    id=BIGINT, product_id=BIGINT, category_id=BIGINT, category_code=TEXT, brand=TEXT
)

# Fact measures use wider types than in legacy warehouses to prevent overflow in high-volume hours.
FACT_SALES_SCHEMA = schema_of(
    id=BIGINT, date_key=BIGINT, product_hash=TEXT, sales_count=BIGINT, price=AMOUNT
)
NARROW_FACT_SALES_SCHEMA = schema_of(
    id=BIGINT, date_key=BIGINT, product_hash=TEXT, sales_count=INT, price=PRICE
)
FACT_GROUPS_SCHEMA = schema_of(date_key=BIGINT, product_id=BIGINT)
