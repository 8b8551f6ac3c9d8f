"""Tests for document validation and type casting. The corrupted documents are synthetic test data."""

import json
import random
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest

from tests.support import model
from tests.support.tables import BODY, document_id, create_documents_df
from tillstar.operators.document_reports import field_profile
from tillstar.operators.documents import validate_documents
from tillstar.schemas import SALE_FIELDS
from tillstar.sources.stored import read_documents

INVALID = object()

# Each case is (key, raw JSON value, expected parsed value).
FIELD_VALUE_CASES = [
    ("order_id", "9223372036854775807", 2**63 - 1),
    ("order_id", "-9223372036854775808", -(2**63)),
    ("order_id", '"0000000000000000000000007"', 7),
    ("order_id", '"\\u0031"', 1),
    ("order_id", "null", None),
    ("order_id", "9223372036854775808", INVALID),
    ("order_id", "1.0", INVALID),
    ("order_id", "1e3", INVALID),
    ("order_id", '"+1"', INVALID),
    ("order_id", '" 1"', INVALID),
    ("order_id", '"1\\n"', INVALID),
    ("order_id", '"/1"', INVALID),
    ("order_id", '"٣"', INVALID),
    ("order_id", '"null"', INVALID),
    ("order_id", '"end"', INVALID),
    ("order_id", "true", INVALID),
    ("order_id", "[1]", INVALID),
    ("product_id", "-0", 0),
    ("product_id", "-5", INVALID),
    ("product_id", "null", INVALID),
    ("category_code", '"a.b.c"', "c"),
    ("category_code", '"solo"', "solo"),
    ("category_code", '"a."', ""),
    ("category_code", '""', ""),
    ("category_code", '"a\\u002eb"', "b"),
    ("category_code", "12", INVALID),
    ("category_code", "null", INVALID),
    ("brand", '" caf\\u00e9 \\ud83d\\ude00\\t"', " café \U0001f600\t"),
    ("brand", '"\\"price\\": 5, \\\\"', '"price": 5, \\'),
    ("brand", '"$1 \\/ null"', "$1 / null"),
    ("brand", '"null"', "null"),
    ("brand", "null", None),
    ("brand", "12", INVALID),
    ("brand", "false", INVALID),
    ("brand", '{"a": 1, "a": 2}', INVALID),
    ("price", "1.005", Decimal("1.01")),
    ("price", '"-2.675"', Decimal("-2.68")),
    ("price", "1.00499999999999999999999999999999999999999999", Decimal("1.00")),
    ("price", "100499999999999999999e-20", Decimal("1.00")),
    ("price", "5E-3", Decimal("0.01")),
    ("price", "1e-999999999", Decimal("0.00")),
    ("price", "0e99", Decimal("0.00")),
    ("price", "99999999.994", Decimal("99999999.99")),
    ("price", "99999999.995", INVALID),
    ("price", "-1e8", INVALID),
    ("price", "1e999999999", INVALID),
    ("price", '"NaN"', INVALID),
    ("price", '".5"', INVALID),
    ("price", '"05"', INVALID),
    ("price", '"19,90"', INVALID),
    ("price", "null", INVALID),
    ("event_time", '"2020-4-4 1:5:9 UTC"', datetime(2020, 4, 4, 1, 5, 9)),
    ("event_time", '"2020-03-08 02:30:00 UTC"', datetime(2020, 3, 8, 2, 30)),
    ("event_time", '"2020-02-29 23:59:59 UTC"', datetime(2020, 2, 29, 23, 59, 59)),
    ("event_time", '"1582-10-10 00:00:00 UTC"', datetime(1582, 10, 10)),
    ("event_time", '"2021-02-29 00:00:00 UTC"', INVALID),
    ("event_time", '"2021-01-01 24:00:00 UTC"', INVALID),
    ("event_time", '"2021-01-01 00:00:60 UTC"', INVALID),
    ("event_time", '"0000-01-01 00:00:00 UTC"', INVALID),
    ("event_time", '"2021-01-01 00:00:00"', INVALID),
    ("event_time", '"2021-01-01 00:00:00 utc"', INVALID),
    ("event_time", '"2021-01-01 00:00:00 UTC\\n"', INVALID),
    ("event_time", '"2021-01-01T00:00:00Z"', INVALID),
    ("event_time", "1618000000", INVALID),
]

VALID_BODY = json.dumps(BODY)
MALFORMED_BODIES = [
    "",
    " ",
    "null",
    "12",
    '"text"',
    VALID_BODY[:-1],
    VALID_BODY[:-8],
    f"[{VALID_BODY}]",
    f"{VALID_BODY} x",
    f"{VALID_BODY}{VALID_BODY}",
    f"{VALID_BODY},{VALID_BODY}",
    f"{VALID_BODY}]",
    f'{VALID_BODY},{{"order_id": "end"}}]',
    f'{VALID_BODY},{{"end": "end"}}]',
    f"﻿{VALID_BODY}",
    VALID_BODY.replace('"', "'"),
    f"{VALID_BODY[:-1]}, }}",
    f"{VALID_BODY[:-1]}, 1: 2}}",
    *(
        f'{VALID_BODY[:-1]}, "a": {value}}}'
        for value in ("NaN", "01", "1.", "1.5.5", "+1", '"\\x"', '"\n"', "{null: 1}")
    ),
    "\t" * 9 + "}",
]

# Values for an extra key. Simple scalars keep a document in the standard layout, which bypasses the JSON parser.
ANY_EXTRAS = [
    '{"price": [1, {"brand": null}], "x": -1.5e3}',
    '"a \\" : \\\\"',
    "[true, [], {}]",
    "false",
]
SCALAR_EXTRAS = ['"app"', '""', "-1.5e3", "null", "true"]
parametrize_extras = pytest.mark.parametrize(
    "extras", [ANY_EXTRAS, SCALAR_EXTRAS], ids=["any", "plain"]
)


def make_body(**overrides):
    """Return the valid body with the given fields set to raw JSON values."""
    fields = {**{key: json.dumps(value) for key, value in BODY.items()}, **overrides}
    return "{" + ",".join(f'"{key}":{text}' for key, text in fields.items()) + "}"


def bodies_to_df(spark, bodies):
    return create_documents_df(
        spark,
        [{"mongo_id": document_id(i), "body": body} for i, body in enumerate(bodies)],
    )


def validate_bodies(spark, bodies):
    return (
        validate_documents(bodies_to_df(spark, bodies))
        .orderBy("mongo_id")
        .toArrow()
        .to_pylist()
    )


def get_validation_result(row):
    return (
        row["reason"],
        row["field"],
        None if row["reason"] else {key: row[key] for key in SALE_FIELDS},
    )


def generate_mutated_bodies(count, extras):
    """Yield bodies with edge-case values, most with one or two random insertions, replacements or deletions."""
    rng = random.Random(11)
    fragments = [
        *'{}[]":,\\ \t\n0159.eE+-/$x',
        "",
        "",
        "null",
        "true",
        '"price":',
        '"a":1,',
        "\\u0041",
        "\x0b",
    ]
    for _ in range(count):
        key, text, _ = rng.choice(FIELD_VALUE_CASES)
        body = make_body(**{key: text, "extra": rng.choice(extras)})
        for _ in range(rng.choice([0, 1, 1, 1, 2])):
            offset = rng.randrange(len(body) + 1)
            body = (
                body[:offset]
                + rng.choice(fragments)
                + body[offset + rng.choice([0, 1]) :]
            )
        yield body


@pytest.fixture(scope="module")
def checked_values(spark):
    rows = validate_bodies(
        spark, [make_body(**{key: text}) for key, text, _ in FIELD_VALUE_CASES]
    )
    return {
        (key, text): row
        for (key, text, _), row in zip(FIELD_VALUE_CASES, rows, strict=True)
    }


@pytest.mark.parametrize(("key", "text", "expected"), FIELD_VALUE_CASES)
def test_field_value_is_parsed_or_rejected(checked_values, key, text, expected):
    row = checked_values[key, text]
    if expected is INVALID:
        assert (row["reason"], row["field"]) == ("bad_value", key)
    else:
        assert (row["reason"], row[key]) == (None, expected)


def test_anything_but_one_json_object_is_malformed(spark):
    rows = validate_bodies(spark, MALFORMED_BODIES)
    assert [(row["body"], row["reason"], row["field"]) for row in rows] == [
        (b, "malformed", None) for b in MALFORMED_BODIES
    ]


def test_reports_first_failing_field_and_prioritizes_missing_keys(spark):
    incomplete_body = (
        make_body(order_id='"pending"')
        .replace('"brand"', '"Brand"')
        .replace('"price"', '"cost"')
    )
    rows = validate_bodies(
        spark, [incomplete_body, make_body(price="null", category_id='""'), "{}"]
    )
    assert [(row["reason"], row["field"]) for row in rows] == [
        ("missing_key", "brand"),
        ("bad_value", "category_id"),
        ("missing_key", "order_id"),
    ]


def test_duplicate_key_uses_last_top_level_value(spark):
    body = f' {{ "price" : "bad",\n{VALID_BODY[1:-1]}, "\\u0070rice": 7, "shipping": {{"price": 1}} }}\r\n'
    assert validate_bodies(spark, [body])[0]["price"] == 7


def test_very_long_string_field_is_fully_parsed(spark):
    note = json.dumps('a "quoted" word\n' * 100_000)
    full_body = (
        f'{{"note": {note}, "tags": {json.dumps([[]] * 50_000)}, {VALID_BODY[1:]}'
    )
    assert [
        row["reason"]
        for row in validate_bodies(spark, [full_body, full_body[: len(note) // 2]])
    ] == [None, "malformed"]


def test_id_is_read_from_body_when_id_column_is_missing(spark):
    bodies = [make_body(_id='"abc"'), make_body(_id="5"), VALID_BODY]
    rows = validate_documents(bodies_to_df(spark, bodies).drop("mongo_id")).collect()
    assert Counter((row.mongo_id, row.reason, row.field) for row in rows) == Counter(
        [("abc", None, None), (None, "bad_value", "_id"), (None, "missing_key", "_id")]
    )


@parametrize_extras
def test_mutated_document_validation_matches_reference_parser(spark, extras):
    bodies = list(generate_mutated_bodies(20_000, extras))
    expected_results = [model.validate_body(body) for body in bodies]
    assert min(Counter(reason for reason, _, _ in expected_results).values()) > 1000
    for body, row, expected in zip(
        bodies, validate_bodies(spark, bodies), expected_results, strict=True
    ):
        assert get_validation_result(row) == expected, body


def test_sample_document_validation_matches_reference_parser(spark, large_sample_dir):
    documents_df = read_documents(spark, large_sample_dir)
    expected = {
        row.mongo_id: model.validate_body(row.body) for row in documents_df.collect()
    }
    assert {
        row["mongo_id"]: get_validation_result(row)
        for row in validate_documents(documents_df).toArrow().to_pylist()
    } == expected


@parametrize_extras
def test_field_profile_of_mutated_documents(spark, extras):
    bodies = [
        *generate_mutated_bodies(5_000, extras),
        *MALFORMED_BODIES,
        '{"a": 1, "a": "again", " a": null, "end": "end"}',
    ]
    expected = Counter()
    for parsed in map(model.parse_object, bodies):
        if parsed is not None:
            expected.update(
                (key, model.json_type(value)) for key, value in parsed.items()
            )
            expected.update((key, "absent") for key in SALE_FIELDS if key not in parsed)
    profile = field_profile(bodies_to_df(spark, bodies)).collect()
    assert {
        (row.field, row.json_type): row.document_count for row in profile
    } == expected
