"""Builders for small test tables. All sales, ids and invalid documents are synthetic."""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests.support.model import make_calendar_row, encode, hour_key
from tillstar import schemas
from tillstar.sources.stored import STORED_SCHEMAS

MAX_ID = 2**63 - 1
# This hour is skipped by the DST transition in the test session's time zone.
DST_GAP_TIME = datetime(2020, 3, 8, 2, 30)

SALE = {
    "order_id": 1,
    "product_id": 123,
    "category_id": 7,
    "category_code": "toaster",
    "brand": "acme",
    "user_id": 9,
    "price": Decimal("10.00"),
    "event_time": datetime(2021, 5, 3, 14, 7, 9),
}
BODY = {
    **SALE,
    "category_code": "cookery.heat.toaster",
    "price": 10.0,
    "event_time": "2021-05-03 14:07:09 UTC",
}


def document_id(number):
    """Return an ObjectId that increases with `number` and has a timestamp on 3 May 2021."""
    return f"6090{number:04x}{0:016x}"


def document(number, without=(), **changes):
    """Build a source document from valid defaults, applying `changes` and omitting the keys in `without`."""
    body = {
        key: value
        for key, value in {"_id": document_id(number), **BODY, **changes}.items()
        if key not in without
    }
    return {"mongo_id": document_id(number), "body": json.dumps(body)}


def make_landed_row(number, **changes):
    return {"id": number, "mongo_id": document_id(number), **SALE, **changes}


def make_fact_row(*values):
    """Build a fact table row from its id, hour key, product key, sales count and total."""
    return dict(zip(schemas.FACT_SALES_SCHEMA.names, values, strict=True))


def make_state_row(key_name, value, table_name="raw_sales"):
    return {"table_name": table_name, "key_name": key_name, "key_value": value}


def create_arrow_table(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(spark, rows, schema=schemas.LANDING_SCHEMA):
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def create_documents_df(spark, documents):
    return create_df(spark, documents, schemas.SALE_DOCUMENTS)


def write_parquet(path, rows, schema):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, schema), path)


def write_tables(folder, **tables):
    """Write every stored table to `folder` as Parquet. Tables that are not provided are written empty."""
    for name, schema in STORED_SCHEMAS.items():
        write_parquet(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


_TIMES = [
    None,
    datetime(1970, 1, 1),
    datetime(1970, 1, 1, 0, 33, 40),
    datetime(2020, 1, 1),
    datetime(2020, 1, 1, 0, 0, 1),
    datetime(2020, 1, 5, 23, 59, 59, 999999),
    datetime(2020, 2, 29, 12),
    DST_GAP_TIME,
    DST_GAP_TIME + timedelta(minutes=1),
    datetime(2020, 10, 10),
    datetime(2020, 10, 10, 23, 59, 59),
    datetime(2020, 10, 11),
    datetime(2020, 11, 1, 1, 30),
    datetime(2021, 1, 1, 5),
]
_PRODUCTS = [
    None,
    -1,
    0,
    1,
    27,
    99,
    100,
    123,
    9999,
    3106517793054471928,
    3106517793054471929,
    MAX_ID,
]
_TEXTS = [
    None,
    "",
    "acme",
    "Acme",
    "acme ",
    "café",
    "café",
    "two\nlines",
    "～",
    "\U0001f600",
    "x" * 256,
]
_CATEGORY_PATHS = [
    None,
    "",
    "solo",
    "a.b.c",
    "a.b",
    "a.B.c",
    "x.c",
    "a..c",
    "a.",
    ".c",
    "ü.\U0001f600",
]
_PRICES = [None, *map(Decimal, ["0", "-5.10", "0.01", "19.99", "19.99", "99999999.99"])]
_DOUBLES = [
    None,
    0.0,
    19.095,
    -1.005,
    2.675,
    99999999.994,
    99999999.995,
    1e300,
    float("nan"),
    float("-inf"),
]
_INVALID_OVERRIDES = [
    {"price": "on request"},
    {"price": 1e8},
    {"order_id": MAX_ID + 1},
    {"user_id": 1.5},
    {"brand": {"name": "acme"}},
    {"category_code": 7},
    {"event_time": "2021-02-30 10:00:00 UTC"},
    {"without": ["brand"]},
    {"without": ["price", "user_id"], "Price": 3, "payment": {"price": 3}},
]


def generate_edge_case_tables(seed=7):
    """Generate every table from a small set of edge-case values to cover nulls, ties, duplicates and overflows."""
    choice = random.Random(seed).choice

    def generate_sale():
        return {
            "order_id": choice([None, 3399417260583190247, *range(40)]),
            "product_id": choice(_PRODUCTS),
            "category_id": choice([None, 1, 2]),
            "category_code": choice(_TEXTS),
            "brand": choice(_TEXTS),
            "user_id": choice([None, 5]),
            "price": choice(_PRICES),
            "event_time": choice(_TIMES),
        }

    def generate_document(number, sale):
        mongo_id = f"{0x60800000 + number * 0x4000:08x}{number:016x}"
        event_time = sale["event_time"]
        fields = {
            **sale,
            "_id": mongo_id,
            "category_code": f"top.{sale['category_code']}",
            "price": sale["price"] is not None and choice([str, float])(sale["price"]),
            "event_time": event_time
            and f"{event_time.year}-{event_time.month}-{event_time.day} {event_time:%H:%M:%S} UTC",
        }
        body = document(0, **{**fields, **choice([{}] * 40 + _INVALID_OVERRIDES)})[
            "body"
        ]
        return {
            "mongo_id": mongo_id,
            "body": choice(
                [body] * 30 + [body[:-9], f"[{body}]", body.replace(", ", ",\n")]
            ),
        }

    hot_key_sale = {**SALE, "event_time": DST_GAP_TIME}
    sales = [generate_sale() for _ in range(200)] + [hot_key_sale] * 100
    sampled_sales = [choice(sales) for _ in range(450)]
    documents = [
        generate_document(number, sale) for number, sale in enumerate(sampled_sales)
    ]
    documents[-1]["body"] = "{}"
    landed_rows = [
        {
            "id": 3 * i + 1,
            "mongo_id": choice([documents[number]["mongo_id"]] * 9 + [None]),
            **sampled_sales[number],
        }
        for i, number in enumerate(choice(range(250)) for _ in range(500))
    ]

    calendar_by_hour = {
        hour_key(timestamp): make_calendar_row(timestamp) for timestamp in _TIMES[3:-2]
    }
    calendar_overrides = [
        {},
        {},
        {"quarter": None},
        {"weekday": 7},
        {"full_date": None},
    ]
    product_keys = [encode(product_id) for product_id in _PRODUCTS[2:]]
    tables = {
        "sale_documents": documents,
        "raw_sales": landed_rows,
        "sales_extract": [
            {
                **generate_sale(),
                "category_code": choice(_CATEGORY_PATHS),
                "price": choice(_DOUBLES),
            }
            for _ in range(80)
        ]
        * 2,
        "dim_date": [
            {**row, **choice(calendar_overrides)} for row in calendar_by_hour.values()
        ],
        "dim_products": [
            {"id": key, "category_code": choice(_TEXTS[:4]), "brand": choice(_TEXTS)}
            for key in [
                *product_keys[:-2],
                "",
                "AB",
                "B ",
                "•" * 10,
                "B" * 11,
                "J" + "•" * 9,
            ]
        ],
        "dim_products_v1": [
            {
                **generate_sale(),
                "id": 10 * number,
                "product_id": choice(_PRODUCTS[1:]),
                "category_code": choice(_CATEGORY_PATHS),
            }
            for number in range(1, 25)
        ],
        "fact_sales": [
            {
                "id": 2 * number,
                "date_key": choice([None, 2019123123, 2021010105, *calendar_by_hour]),
                "product_hash": choice([None, "bx", *product_keys]),
                "sales_count": choice([None, 1, 1, 2, 2**31 - 1]),
                "price": choice(_PRICES),
            }
            for number in range(1, 200)
        ],
        "meta_table": [
            make_state_row("last_processed_id", documents[200]["mongo_id"]),
            make_state_row("max_id_before_current_run", "01200"),
            make_state_row("remark", None),
            make_state_row("last_processed_id", "ffffffff", table_name="raw_returns"),
        ],
    }

    # These documents were deleted from the source, so their latest version exists only in the edit log.
    deleted_documents = [
        generate_document(-number, sale)
        for number, sale in enumerate(sampled_sales[:40], start=1)
    ]
    for i, number in enumerate(choice(range(35)) for _ in range(50)):
        landed_rows.append(
            {
                "id": 3 * i + 2,
                "mongo_id": deleted_documents[number]["mongo_id"],
                **sampled_sales[number],
            }
        )
    edited_documents = (
        choice([*deleted_documents, *documents[:10]]) for _ in range(120)
    )
    edits = [
        {**row, "edit_id": 2 * i, "body": choice([row, choice(documents)])["body"]}
        for i, row in enumerate(edited_documents)
    ]
    return {**tables, "document_edits": edits}
