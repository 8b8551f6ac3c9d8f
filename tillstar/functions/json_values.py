"""Parse JSON objects while preserving the information needed for validation.

On its own, ``from_json`` cannot distinguish a missing key from a null, does not preserve quoting, parses decimals
as doubles and ignores trailing content. To avoid this, every scalar is first wrapped in a string with a tag prefix,
so that Spark's parser returns it verbatim:

    absent -> SQL null     "abc" -> "/abc     1.005 -> /1.005     null -> /null     nested -> its JSON text

A :class:`FieldType` converts a tagged value to a typed value, or to null if it is invalid for that type.
"""

import json
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    concat,
    from_json,
    get,
    instr,
    isnull,
    lit,
    map_entries,
    nullif,
    regexp_replace,
    size,
    split,
    struct,
    substr,
    substring_index,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType

from tillstar.schemas import BIGINT, PRICE, TEXT, TIMESTAMP_NTZ, schema_of

_QUOTED_TAG = '"/'
_UNQUOTED_TAG = "/"

# These patterns never backtrack, so input of any length is matched in linear time and constant stack space.
_STRING_CHARACTERS = r'(?>[^"\\]*)(?:\\.[^"\\]*+)*+'
_UNESCAPED_CHARACTERS = r'(?>[^"\\\x00-\x1f]*)'
_INTEGER = r"(?>-?(?:0|[1-9]\d*))"
_NUMBER = rf"(?>{_INTEGER}(?:\.\d+)?(?:[eE][+-]?\d+)?)"
_NEVER_MATCH = "(?!)"

_PUNCTUATION_AND_KEYS = rf'(?:[ \t\r\n,{{}}\[\]]++(?:"{_STRING_CHARACTERS}"\s*+:)?+)*+'
_NEXT_SCALAR = rf'\G({_PUNCTUATION_AND_KEYS})(?:(")({_STRING_CHARACTERS})"|({_NUMBER}|true|false|null)(?!\s*+:))'
# The backslash escapes the captured quote for strings, or the slash for unquoted values.
_TAGGED_SCALAR = r'$1"\\$2/$3$4"'

# A skeleton keeps only the quotes of a well-formed string and the first digit of a number.
_WELL_FORMED_CHARACTERS = rf'{_UNESCAPED_CHARACTERS}(?:\\(?:["\\/bfnrt]|u\p{{XDigit}}{{4}}){_UNESCAPED_CHARACTERS})*+'
_SKELETON_SCALAR = (
    rf'(?:("){_WELL_FORMED_CHARACTERS}(")|(?=-?(\d)){_NUMBER}|(true|false|null))'
)
_NEXT_SKELETON_SCALAR = rf"\G({_PUNCTUATION_AND_KEYS}){_SKELETON_SCALAR}(?=\s*+[,}}\]])"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_END_SENTINEL = "end"


@dataclass(frozen=True)
class FieldType:
    """Validation and conversion rules for a JSON field.

    Attributes:
        convert: Casts the raw text to the target type, returning null if it is out of range.
        quoted: Regex that the content of a quoted value must match, or None to accept any string.
        bare: Regex that an unquoted value must match.
    """

    convert: Callable[[Column], Column]
    quoted: str | None = None
    bare: str = _NEVER_MATCH

    def read(self, tagged_value: Column, is_prevalidated: Column) -> Column:
        """Convert a tagged value to this type, returning null if it is missing, null or invalid."""
        quoted_pattern = rf"{self.quoted}\z" if self.quoted else ""
        is_valid = is_prevalidated | tagged_value.rlike(
            rf"^(?:{_QUOTED_TAG}{quoted_pattern}|{_UNQUOTED_TAG}{self.bare}\z)"
        )
        text = substr(tagged_value, instr(tagged_value, _UNQUOTED_TAG) + 1)
        return when(is_valid & ~is_json_null(tagged_value), self.convert(text))


def _parse_price(number: Column) -> Column:
    # The double cast only guards against extreme exponents such as 1e-999999999, which decimal arithmetic cannot handle.
    magnitude = F.abs(number.cast("double"))
    return when(magnitude < 0.001, lit(0).cast(PRICE)).when(
        magnitude < 1e9, number.try_cast(PRICE)
    )


STRING = FieldType(lambda text: text)
# A quoted or unquoted 64-bit integer: digits with an optional minus sign.
INTEGER = FieldType(
    lambda digits: digits.try_cast(BIGINT), quoted=r"-?\d++", bare=_INTEGER
)
# A quoted or unquoted number that fits the PRICE type after its exact value is rounded to cents.
MONEY = FieldType(_parse_price, quoted=_NUMBER, bare=_NUMBER)
# A valid timestamp string in 'YYYY-MM-DD HH:MM:SS UTC' format. All fields except the year may be a single digit.
UTC_TIME = FieldType(
    lambda text: substring_index(text, " ", 2).try_cast(TIMESTAMP_NTZ),
    quoted=r"(?!0000)\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d? UTC",
)


def with_typed_fields(
    df: DataFrame, output_col: str, json_col: str, field_types: Mapping[str, FieldType]
) -> DataFrame:
    """Extract the given top-level JSON keys into typed columns, plus a struct ``output_col`` of their tagged values.

    The struct is null unless ``json_col`` contains exactly one JSON object. For duplicate keys, the last value is used.

    Nearly all objects from a source share the same layout. These take a single-regex fast path at about half the
    cost, and the rest fall back to the JSON parser. Both paths produce the same result.
    """
    group_ids = count(1)
    replacement = (
        "".join(
            f"${next(group_ids)}{_UNQUOTED_TAG}${next(group_ids)}${next(group_ids)}\t"
            for _ in field_types
        )
        + f"${next(group_ids)}"
    )
    tokens = split(
        regexp_replace(
            json_col,
            rf"\A(?:{_build_flat_object_pattern(field_types)}|(?s:.*))",
            replacement,
        ),
        "\t",
    )
    tokenized_df = df.withColumn("cells", tokens).withColumn(
        "is_usual", get("cells", len(field_types)) == "}"
    )

    is_fast_path = col("is_usual")
    fast_path_struct = struct(
        *(
            nullif(get("cells", i), lit(_UNQUOTED_TAG)).alias(key)
            for i, key in enumerate(field_types)
        )
    )
    schema = schema_of(**dict.fromkeys(field_types, TEXT))
    return (
        _with_parsed_object(
            tokenized_df,
            output_col,
            when(~is_fast_path, col(json_col)),
            schema,
            schema.names[0],
        )
        .withColumn(
            output_col, when(is_fast_path, fast_path_struct).otherwise(col(output_col))
        )
        .withColumns(
            {
                key: field_type.read(col(output_col)[key], is_fast_path)
                for key, field_type in field_types.items()
            }
        )
        .drop("cells", "is_usual")
    )


def with_object_entries(df: DataFrame, output_col: str, json_col: str) -> DataFrame:
    """Add an array of top-level (key, tagged value) entries, which is null unless the input is a single JSON object."""
    parsed_df = _with_parsed_object(
        df, output_col, col(json_col), MapType(TEXT, TEXT), _END_SENTINEL
    )
    return parsed_df.withColumn(output_col, map_entries(output_col)).withColumn(
        output_col, _keep_last_entry_per_key(col(output_col))
    )


def json_skeleton(json_col: str) -> Column:
    """Reduce values to placeholders, as in ``{"a": "", "b": 1}``, preserving keys, types and syntax errors."""
    return regexp_replace(json_col, _NEXT_SKELETON_SCALAR, "$1$2$3$4$5")


def is_json_null(tagged_value: Column) -> Column:
    """Check whether the key is present with an explicit JSON ``null``."""
    return tagged_value == f"{_UNQUOTED_TAG}null"


def json_type(tagged_value: Column) -> Column:
    """Return the JSON type: 'absent', 'string', 'object', 'array', 'null', 'boolean' or 'number'."""
    return (
        when(tagged_value.isNull(), "absent")
        .when(tagged_value.startswith(_QUOTED_TAG), "string")
        .when(tagged_value.startswith("{"), "object")
        .when(tagged_value.startswith("["), "array")
        .when(is_json_null(tagged_value), "null")
        .when(
            tagged_value.isin(f"{_UNQUOTED_TAG}true", f"{_UNQUOTED_TAG}false"),
            "boolean",
        )
        .otherwise("number")
    )


def _build_flat_object_pattern(field_types: Mapping[str, FieldType]) -> str:
    """Build a regex for a flat object without escapes whose given keys, if present, are in order and correctly typed.

    Other keys may come before and after them. Each given key has three capture groups: the opening quote, the string
    content and the unquoted value. A final group captures the closing brace.
    """
    separator = r'(?:, ?(?=")|(?=\}))'
    extra_key = (
        rf'"(?!(?:{"|".join(map(re.escape, field_types))})"){_UNESCAPED_CHARACTERS}"'
    )
    extra_fields = rf'(?:{extra_key}: ?(?:"{_UNESCAPED_CHARACTERS}"|{_NUMBER}|true|false|null){separator})*+'
    expected_fields = "".join(
        rf'(?:"{re.escape(key)}": ?(?:(")({field_type.quoted or _UNESCAPED_CHARACTERS})"|({field_type.bare}|null)){separator})?+'
        for key, field_type in field_types.items()
    )
    return rf"\{{{extra_fields}{expected_fields}{extra_fields}(\}})\z"


def _with_parsed_object(
    df: DataFrame,
    output_col: str,
    json_text: Column,
    schema: DataType,
    sentinel_key: str,
) -> DataFrame:
    """Parse a JSON object into ``output_col`` by wrapping it as ``{"items": [<json_text>, {sentinel_key: "end"}]}``.

    No tagged value equals "end", so finding the sentinel as the second item proves that the input was a single object
    with no trailing content. The outer object provides the ``corrupt`` field, without which Spark silently ignores
    errors inside a value.
    """
    tagged_json = regexp_replace(json_text, _NEXT_SCALAR, _TAGGED_SCALAR)
    wrapped_json = concat(
        lit('{"items":['),
        tagged_json,
        lit(f",{json.dumps({sentinel_key: _END_SENTINEL})}]}}"),
    )
    parsed = from_json(
        wrapped_json,
        schema_of(items=ArrayType(schema), corrupt=TEXT),
        _STRICT_JSON_OPTIONS,
    )
    is_single_object = isnull(f"{output_col}.corrupt") & (
        get(f"{output_col}.items", 1)[sentinel_key] == _END_SENTINEL
    )
    return df.withColumn(output_col, parsed).withColumn(
        output_col, when(is_single_object, get(f"{output_col}.items", 0))
    )


def _keep_last_entry_per_key(entries: Column) -> Column:
    """Deduplicate entries by key, keeping the last occurrence."""
    keys = entries["key"]
    deduplicated = F.filter(
        entries,
        lambda entry, i: ~array_contains(
            F.slice(keys, i + 2, size(keys)), entry["key"]
        ),
    )
    return when(size(array_distinct(keys)) == size(keys), entries).otherwise(
        deduplicated
    )
