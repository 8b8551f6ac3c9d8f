"""Row-by-row Python reference implementation of the warehouse rules, used to verify the Spark jobs."""

import json
import re
import string
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from tillstar.schemas import SALE_FIELDS

DATE_FLOOR = datetime(2020, 1, 1)
KEY_ALPHABET = (
    string.ascii_uppercase
    + string.ascii_lowercase
    + string.digits
    + "".join(char for char in string.punctuation if char not in "'/\\")
    + "©®§¶€£¥™•"
)


def encode(product_id):
    quotient, remainder = divmod(product_id, 100)
    return (encode(quotient) if quotient else "") + KEY_ALPHABET[remainder]


def hour_key(timestamp):
    return int(f"{timestamp:%Y%m%d%H}")


def make_calendar_row(timestamp):
    weekday = timestamp.isoweekday() % 7
    return {
        "date_key": hour_key(timestamp),
        "full_date": timestamp.date(),
        "year": timestamp.year,
        "quarter": (timestamp.month + 2) // 3,
        "month": timestamp.month,
        "day": timestamp.day,
        "weekday": weekday,
        "hour": timestamp.hour,
        "day_of_week": weekday,
        "is_weekend": weekday in (0, 6),
    }


class JsonNumber(str):
    """A JSON number preserved as its source text."""


def parse_object(body):
    """Parse the body into a dict, or return None if it is not exactly one JSON object."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(
            body,
            parse_int=JsonNumber,
            parse_float=JsonNumber,
            parse_constant=reject_constant,
        )
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def json_type(value):
    type_names = {
        JsonNumber: "number",
        str: "string",
        bool: "boolean",
        type(None): "null",
        dict: "object",
        list: "array",
    }
    return type_names[type(value)]


def validate_body(body):
    """Return (None, None, typed values) for a valid document, or (reason, field, None) for an invalid one."""
    parsed = parse_object(body)
    if parsed is None:
        return "malformed", None, None
    for key in SALE_FIELDS:
        if key not in parsed:
            return "missing_key", key, None
    typed_values = {}
    for key in SALE_FIELDS:
        try:
            typed_values[key] = _parse_field(key, parsed[key])
        except (ValueError, ArithmeticError):
            return "bad_value", key, None
    return None, None, typed_values


def _parse_field(key, value):
    def require(condition):
        if not condition:
            raise ValueError(key)
        return condition

    if value is None and key in ("order_id", "category_id", "brand", "user_id"):
        return None
    require(isinstance(value, str))
    if key.endswith("_id"):
        require(
            re.fullmatch("-?[0-9]+", value)
            and (0 if key == "product_id" else -(2**63)) <= int(value) < 2**63
        )
        return int(value)
    if key == "price":
        require(re.fullmatch(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?", value))
        rounded_price = Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)
        require(abs(rounded_price) < 10**8)
        return rounded_price
    require(not isinstance(value, JsonNumber))
    if key == "event_time":
        match = require(
            re.fullmatch(
                r"(\d{4})-(\d\d?)-(\d\d?) (\d\d?):(\d\d?):(\d\d?) UTC", value, re.ASCII
            )
        )
        return datetime(*map(int, match.groups()))
    # A JSON escape can produce an unpaired surrogate, which UTF-8 cannot encode.
    text = value.encode(errors="replace").decode()
    return text.rpartition(".")[2] if key == "category_code" else text


def compute_expected_first_load(documents, date_floor=DATE_FLOOR):
    """Return the expected warehouse rows after an initial load, as lists of tuples keyed by table."""
    validation_results = {
        row["mongo_id"]: validate_body(row["body"])
        for row in sorted(documents, key=lambda row: row["mongo_id"])
    }
    landed_sales = {
        mongo_id: sale for mongo_id, (_, _, sale) in validation_results.items() if sale
    }
    recent_sales = [
        sale for sale in landed_sales.values() if sale["event_time"] > date_floor
    ]

    prices = defaultdict(list)
    for sale in {tuple(sale.values()): sale for sale in recent_sales}.values():
        prices[hour_key(sale["event_time"]), encode(sale["product_id"])].append(
            sale["price"]
        )
    products = {
        encode(sale["product_id"]): (sale["category_code"], sale["brand"])
        for sale in recent_sales
    }
    attributes_by_product = defaultdict(list)
    for sale in recent_sales:
        attributes_by_product[sale["product_id"]].append(
            (sale["category_code"], sale["brand"])
        )
    days = sorted(
        sale["event_time"].replace(hour=0, minute=0, second=0) for sale in recent_sales
    )
    num_hours = 24 * ((days[-1] - days[0]).days + 1) if days else 0
    return {
        "landing": [
            (mongo_id, *sale.values()) for mongo_id, sale in landed_sales.items()
        ],
        "quarantine": [
            (mongo_id, reason, field)
            for mongo_id, (reason, field, _) in validation_results.items()
            if reason
        ],
        "calendar": [
            tuple(make_calendar_row(days[0] + timedelta(hours=hour)).values())
            for hour in range(num_hours)
        ],
        "products": [(key, *attributes) for key, attributes in products.items()],
        "conflicts": [
            (key, len(rows), len(set(rows)))
            for key, rows in attributes_by_product.items()
            if len(set(rows)) > 1
        ],
        "facts": [(*key, len(values), sum(values)) for key, values in prices.items()],
    }
