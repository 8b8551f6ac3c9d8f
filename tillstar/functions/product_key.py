"""Product keys: a reversible base-100 encoding of the product ID that halves its length.

The key is derived from the ID, so building facts requires no lookup in the product dimension.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    expr,
    get,
    length,
    lit,
    lpad,
    ltrim,
    position,
    split,
    transform,
    translate,
    when,
)

# Characters encoding the digit pairs 00 to 99, in order.
ALPHABET = 'ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789!"#$%&()*+,-.:;<=>?@[]^_`{|}~©®§¶€£¥™•'

# A 64-bit ID has at most 19 digits.
MAX_KEY_LENGTH = 10


def product_key(product_id_col: str = "product_id") -> Column:
    """Encode a product ID as a base-100 key, returning null for null or negative IDs."""
    characters = split(lit(ALPHABET), "")
    *leading_chars, last_char = (
        get(characters, expr(f"int(`{product_id_col}` div {100**exponent} % 100)"))
        for exponent in reversed(range(MAX_KEY_LENGTH))
    )
    key = concat(ltrim(concat(*leading_chars), lit(ALPHABET[0])), last_char)
    return when(col(product_id_col) >= 0, key)


def non_null_product_key() -> Column:
    """Return a non-nullable :func:`product_key` for rows whose ``product_id`` is known to be valid.

    With a nullable join key, Spark would push down an IS NOT NULL filter and compute the key for every input row.
    """
    return coalesce(product_key(), lit(""))


def decode_product_key(key_col: str) -> Column:
    """Decode a product key to its ID, returning null unless the key is the canonical encoding of an ID."""
    key = col(key_col)
    digit_pairs = transform(
        split(key, ""), lambda character: position(character, lit(ALPHABET)) - 1
    )
    digits = array_join(
        transform(digit_pairs, lambda pair: lpad(pair.cast("string"), 2, "0")), ""
    )
    is_well_formed = (
        length(key).between(1, MAX_KEY_LENGTH)
        & (translate(key, ALPHABET, "") == "")
        & ((length(key) == 1) | ~key.startswith(ALPHABET[0]))
    )
    return when(is_well_formed, digits.try_cast("bigint"))
