"""DuckDB SQL fragments shared by the queries of several jobs."""

from tillstar.functions.product_key import ALPHABET
from tillstar.functions.times import DEFAULT_FLOOR
from tillstar.schemas import SALE_FIELDS

SALE_COLUMNS = ", ".join(SALE_FIELDS)
AFTER_FLOOR = f"event_time > TIMESTAMP '{DEFAULT_FLOOR}'"
HOUR_KEY = "strftime(event_time, '%Y%m%d%H')::BIGINT"
PRODUCT_KEY = f"""CASE WHEN product_id >= 0 THEN array_to_string(list_transform(
    regexp_extract_all(repeat('0', length(product_id::VARCHAR) % 2) || product_id::VARCHAR, '[0-9][0-9]'),
    lambda pair: substr('{ALPHABET}', pair::INT + 1, 1)), '') END"""
RECEIVED_AT = """CASE WHEN regexp_matches(mongo_id, '^[0-9a-fA-F]{8}')
    THEN make_timestamp(('0x' || substr(mongo_id, 1, 8))::BIGINT * 1000000) END"""
CALENDAR_COLUMNS = """strftime(hour_start, '%Y%m%d%H')::BIGINT AS date_key, hour_start::DATE AS full_date,
    year(hour_start)::INT AS year, quarter(hour_start)::INT AS quarter, month(hour_start)::INT AS month,
    day(hour_start)::INT AS day, dayofweek(hour_start)::INT AS weekday, hour(hour_start)::INT AS hour,
    dayofweek(hour_start)::INT AS day_of_week, dayofweek(hour_start) IN (0, 6) AS is_weekend"""

WATERMARK = "(SELECT max(key_value) FROM meta_table WHERE table_name = 'raw_sales' AND key_name = 'last_processed_id')"
RUN_BOUND = """(SELECT coalesce(max(try_cast(key_value AS BIGINT)), 0) FROM meta_table
    WHERE table_name = 'raw_sales' AND key_name = 'max_id_before_current_run'
        AND regexp_full_match(key_value, '[0-9]+'))"""
IS_FIRST_LOAD = f"({WATERMARK} IS NULL OR NOT EXISTS (FROM raw_sales))"

FACT_TOTALS = """coalesce(sum(sales_count), 0)::BIGINT AS sales_count,
    coalesce(sum(price), 0)::DECIMAL(20, 2) AS revenue"""


def validated_documents_sql(documents_table: str = "sale_documents") -> str:
    """Build a subquery that parses each document into typed columns, with the ``reason`` and ``field`` of any error."""

    def extract_string(key: str) -> str:
        return f"CASE WHEN json_type(object, '$.{key}') = 'VARCHAR' THEN object ->> '$.{key}' END"

    def cast_if_matches(value: str, pattern: str, sql_type: str) -> str:
        return f"try_cast(nullif(regexp_extract({value}, '^{pattern}$', 1), '') AS {sql_type})"

    number_pattern = r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)"
    timestamp_pattern = "([0-9]{4}-[0-9]{1,2}-[0-9]{1,2} (?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]) UTC"
    field_exprs = {
        key: cast_if_matches(f"object ->> '$.{key}'", "(-?[0-9]+)", "BIGINT")
        for key in SALE_FIELDS
    }
    field_exprs["category_code"] = (
        f"string_split({extract_string('category_code')}, '.')[-1]"
    )
    field_exprs["brand"] = extract_string("brand")
    field_exprs["price"] = cast_if_matches(
        "object ->> '$.price'", number_pattern, "DECIMAL(10, 2)"
    )
    field_exprs["event_time"] = cast_if_matches(
        extract_string("event_time"), timestamp_pattern, "TIMESTAMP"
    )

    invalid_conditions = {
        key: f"{key} IS NULL AND json_type(object, '$.{key}') <> 'NULL'"
        for key in SALE_FIELDS
    }
    invalid_conditions |= {
        key: f"{key} IS NULL" for key in ("category_code", "event_time")
    }
    invalid_conditions["product_id"] = "product_id IS NULL OR product_id < 0"
    invalid_conditions["price"] = "price IS NULL OR abs(price::DOUBLE) >= 100000000"
    return f"""(
    SELECT mongo_id, {", ".join(f"{value} AS {key}" for key, value in field_exprs.items())},
        CASE {" ".join(f"WHEN NOT json_exists(object, '$.{key}') THEN '{key}'" for key in SALE_FIELDS)} END AS missing,
        CASE {" ".join(f"WHEN {condition} THEN '{key}'" for key, condition in invalid_conditions.items())} END AS bad,
        CASE WHEN object IS NULL THEN 'malformed' WHEN missing IS NOT NULL THEN 'missing_key'
            WHEN bad IS NOT NULL THEN 'bad_value' END AS reason,
        CASE WHEN object IS NOT NULL THEN coalesce(missing, bad) END AS field
    FROM {json_objects_sql(documents_table)})"""


def json_objects_sql(documents_table: str = "sale_documents") -> str:
    """Build a subquery that selects each document's body as ``object``, or null if it is not a JSON object."""
    return f"""(SELECT mongo_id,
        CASE WHEN json_valid(body) AND regexp_matches(body, '^\\s*[{{]') THEN body END AS object FROM {documents_table})"""


def valid_documents_sql(documents_table: str = "sale_documents") -> str:
    """Build a subquery that returns the valid documents as typed rows."""
    return f"(SELECT mongo_id, {SALE_COLUMNS} FROM {validated_documents_sql(documents_table)} WHERE reason IS NULL)"


def newly_landed_sql() -> str:
    """Build a subquery for the documents that the next load appends to the existing landing table."""
    return f"""(FROM {valid_documents_sql()} AS document WHERE {IS_FIRST_LOAD}
        OR mongo_id > {WATERMARK} AND NOT EXISTS (FROM raw_sales WHERE raw_sales.mongo_id = document.mongo_id))"""


def staged_sales_sql(landing_table: str = "raw_sales") -> str:
    """Build a subquery for the deduplicated sales after the event-time floor, with product and date keys."""
    return f"""(SELECT *, {PRODUCT_KEY} AS product_hash, {HOUR_KEY} AS date_key
        FROM (SELECT DISTINCT {SALE_COLUMNS} FROM {landing_table} WHERE {AFTER_FLOOR}))"""


def facts(landing_table: str = "raw_sales") -> str:
    """Build a subquery that aggregates the landed rows into hourly facts per product."""
    return f"""(SELECT date_key, product_hash, count(*) AS sales_count, sum(price)::DECIMAL(20, 2) AS price
        FROM {staged_sales_sql(landing_table)} WHERE product_id >= 0 GROUP BY ALL)"""


def merged_facts_sql(landing_table: str = "raw_sales") -> str:
    """Build a subquery for the fact table after an upsert from the landed rows."""
    return f"""(SELECT old.id AS stored_id, date_key, product_hash,
        coalesce(new.sales_count, old.sales_count)::BIGINT AS sales_count,
        if(new.sales_count IS NULL, old.price, new.price)::DECIMAL(20, 2) AS price,
        CASE WHEN old.id IS NULL THEN 'inserted'
            WHEN new.sales_count IS NOT NULL AND (new.sales_count IS DISTINCT FROM old.sales_count
                OR new.price IS DISTINCT FROM old.price) THEN 'updated'
            ELSE 'unchanged' END AS outcome
        FROM fact_sales AS old FULL JOIN {facts(landing_table)} AS new USING (date_key, product_hash))"""


def products(landing_table: str = "raw_sales", order_by: str = "id") -> str:
    """Build a subquery that returns each sold product with the attributes of its latest row."""
    return f"""(SELECT {PRODUCT_KEY} AS id, category_code, brand FROM (
        FROM {landing_table} WHERE {AFTER_FLOOR} AND product_id >= 0
        QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY {order_by} DESC) = 1))"""


def merged_products_sql(landing_table: str = "raw_sales") -> str:
    """Build a subquery for the product dimension after an upsert from the landed rows."""
    return f"""(SELECT id, if(new.id IS NULL, old.category_code, new.category_code) AS category_code,
        if(new.id IS NULL, old.brand, new.brand) AS brand,
        CASE WHEN old.id IS NULL THEN 'inserted'
            WHEN new.id IS NOT NULL AND (new.category_code IS DISTINCT FROM old.category_code
                OR new.brand IS DISTINCT FROM old.brand) THEN 'updated'
            ELSE 'unchanged' END AS outcome
        FROM dim_products AS old FULL JOIN {products(landing_table)} AS new USING (id))"""


def calendar(landing_table: str = "raw_sales") -> str:
    """Build a subquery for the hourly calendar rows, with ``hour_start``, that cover the sales date range."""
    return f"""(SELECT {CALENDAR_COLUMNS}, hour_start
        FROM (SELECT unnest(generate_series(min(event_time)::DATE::TIMESTAMP,
                max(event_time)::DATE + INTERVAL 23 HOUR, INTERVAL 1 HOUR)) AS hour_start
            FROM {landing_table} WHERE {AFTER_FLOOR}))"""
