"""Parsing and validation of source documents, in a single pass and without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    struct,
    when,
)

from tillstar.functions.categories import category_leaf
from tillstar.functions.json_values import (
    MONEY,
    STRING,
    UTC_TIME,
    INTEGER,
    FieldType,
    is_json_null,
    with_typed_fields,
)
from tillstar.schemas import QUARANTINE, SALE_FIELDS

MALFORMED = "malformed"
MISSING_KEY = "missing_key"
BAD_VALUE = "bad_value"
REASONS = (MALFORMED, MISSING_KEY, BAD_VALUE)

ID_KEY = "_id"
# Document keys, in the order the source writes them.
_FIELD_TYPES = {
    ID_KEY: STRING,
    "order_id": INTEGER,
    "product_id": INTEGER,
    "category_id": INTEGER,
    "category_code": FieldType(category_leaf),
    "brand": STRING,
    "user_id": INTEGER,
    "price": MONEY,
    "event_time": UTC_TIME,
}
_NULLABLE_FIELDS = ("order_id", "category_id", "brand", "user_id")


def validate_documents(documents: DataFrame) -> DataFrame:
    """Return one row per document with ``mongo_id``, the typed sale fields, ``reason``, ``field`` and ``body``.

    The last three are null for a valid document. Otherwise ``reason`` is the first failed check out of 'malformed'
    (not a single JSON object), 'missing_key' (an explicit null counts as present) and 'bad_value', and ``field`` is
    the first failing key. Without a ``mongo_id`` column, the id is the document's ``_id``, which is then required.
    """
    has_id = "mongo_id" in documents.columns
    keys = SALE_FIELDS if has_id else [ID_KEY, *SALE_FIELDS]
    raw_values = {key: col(f"written.{key}") for key in keys}
    parsed = with_typed_fields(documents, "written", "body", _FIELD_TYPES).withColumns(
        {
            "missing": coalesce(*(when(isnull(raw_values[key]), key) for key in keys)),
            "bad": coalesce(
                *(when(_is_bad_value(key, raw_values[key]), key) for key in keys)
            ),
        }
    )
    reason = (
        when(isnull("written"), MALFORMED)
        .when(isnotnull("missing"), MISSING_KEY)
        .when(isnotnull("bad"), BAD_VALUE)
    )
    result = struct(
        *SALE_FIELDS,
        reason.alias("reason"),
        when(isnotnull("written"), coalesce("missing", "bad")).alias("field"),
        when(reason.isNotNull(), col("body")).alias("body"),
    )
    # The generator blocks predicate pushdown, which would otherwise make each filter parse the document again.
    return parsed.select(
        col("mongo_id" if has_id else ID_KEY).alias("mongo_id"), inline(array(result))
    )


def is_valid() -> Column:
    return isnull("reason")


def filter_above_watermark(validated: DataFrame, watermark: str | None) -> DataFrame:
    """Return the documents with an id above ``watermark``, if set. Rows without an id are always included."""
    return (
        validated
        if watermark is None
        else validated.filter((col("mongo_id") > watermark) | isnull("mongo_id"))
    )


def valid_sales(validated: DataFrame) -> DataFrame:
    """Return the valid documents as typed rows."""
    return validated.filter(is_valid()).drop("reason", "field", "body")


def rejected_documents(validated: DataFrame) -> DataFrame:
    """Return the invalid documents with their raw body and rejection reason."""
    return validated.filter(~is_valid()).select(QUARANTINE.names)


def validation_counts() -> dict[str, Column]:
    """Return aggregate expressions that summarise validation results."""
    return {
        "document_count": count("*"),
        "valid_count": count_if(is_valid()),
        **{f"{reason}_count": count_if(col("reason") == reason) for reason in REASONS},
        "last_valid_id": F.max(when(is_valid(), col("mongo_id"))),
    }


def _is_bad_value(key: str, raw_value: Column) -> Column:
    parsed_is_null = isnull(key)
    if key in _NULLABLE_FIELDS:
        return parsed_is_null & ~is_json_null(raw_value)
    # A negative id has no product key.
    return parsed_is_null | (col(key) < 0) if key == "product_id" else parsed_is_null
