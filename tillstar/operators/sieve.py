"""A Bloom filter that avoids shuffling unmatched rows when there are too many join keys to broadcast.

The filter is stored as a table of 64-bit words, and each key sets a few bits in one word. It can produce false
positives but no false negatives, so it must be followed by an exact join and does not change that join's result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Up to this many keys, Spark broadcasts them automatically.
FEW_KEYS = 2**15
# The filter is broadcast, so its size is capped. Beyond the cap, the false positive rate rises.
KEYS_PER_WORD, MAX_WORDS = 6, 2**20
BITS_PER_KEY = 3


def split_by_candidate_keys(
    rows: DataFrame,
    join_columns: Sequence[Column | str],
    keys: DataFrame,
    n_keys: int,
    *,
    always: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches of ``keys`` on ``join_columns`` (null-safe).

    ``n_keys`` is the approximate key count. If it is small, all rows are possible matches unless ``always`` is set.
    """
    if n_keys <= FEW_KEYS and not always:
        return rows, rows.limit(0)
    word_index = pmod(
        shiftright("sieve_hash", 6 * BITS_PER_KEY),
        lit(min(n_keys // KEYS_PER_WORD + 1, MAX_WORDS)),
    )
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(sieve_hash, {6 * n}) & 63))"
            for n in range(BITS_PER_KEY)
        )
    )
    # Cast the keys to the join columns' types, because the hash of a value depends on its type.
    cast_keys = (
        col(name).try_cast(field.dataType)
        for name, field in zip(keys.columns, rows.select(*join_columns).schema)
    )
    by_word = keys.select(xxhash64(*cast_keys).alias("sieve_hash")).groupBy(
        word_index.alias("sieve_word")
    )
    bloom_filter = broadcast(by_word.agg(bit_or(mask).alias("sieve_bits")))

    probed = rows.withColumn("sieve_hash", xxhash64(*join_columns)).join(
        bloom_filter, word_index == col("sieve_word"), "left"
    )
    might_match = col("sieve_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.filter(might_match).select(rows.columns), probed.filter(
        ~might_match
    ).select(rows.columns)
