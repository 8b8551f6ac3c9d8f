"""A word-level language model based on a probabilistic suffix tree (Ron, Singer and Tishby, 1996).

Each text is tokenized into ASCII-lowercased words followed by an end token. Words are identified by a 64-bit hash.

The root is the additively smoothed unigram distribution of the training tokens. Below it, a context is a candidate if
it occurs at least ``min_count`` times, regardless of corpus size, and becomes a state if its next-token distribution
diverges enough from that of its suffix. Tokens below ``min_count`` map to a single rare symbol and share its
probability in the same proportions as at the root. Every state therefore has a normalized distribution over the
vocabulary plus one unknown token.

Every level grows with the corpus, so it is stored as a table and only accessed through joins. Texts traverse the tree
one level at a time. A sequence has a ``node`` id within its level, and its join ``key`` is
``context * n_symbols + last symbol``.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial, reduce
from math import log10

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    isnotnull,
    lit,
    log,
    octet_length,
    when,
)

from tillstar.llm.arrays import Batches, lengths_to_offsets
from tillstar.llm.key_blocks import (
    BLOCK_COLUMNS,
    estimate_bucket_count,
    count_keys,
    build_key_block,
    look_up_keys,
    build_packed_table,
    apply_lookup_results,
    waves,
)
from tillstar.llm.steps import working_space
from tillstar.llm.words import hash_words, text_slices
from tillstar.sources.workspace import (
    Materializer,
    MaterializedResult,
    save,
    scratch_space,
)

END_TOKEN = 0
RARE_SYMBOL, END_SYMBOL = 0, 1
# Additive smoothing constant for the root distribution.
PSEUDO_COUNT = 0.1
# Approximate number of tokens whose keys a task pre-aggregates at a time before the shuffle.
BLOCK_TOKENS = 2**20
# Estimated bytes of text per key, used to size the buckets before the words are counted.
BYTES_PER_KEY = 8

# Per-text running totals that a block accumulates across tree levels.
SUMS_DTYPE = np.dtype(
    {
        "names": ["doc_id", "tokens", "known", "depth", "weight", "lift"],
        "formats": ["i8"] * 4 + ["f8"] * 2,
    }
)
SUMS_SCHEMA = (
    "doc_id long, tokens long, known long, depth long, weight double, lift double"
)


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for training a suffix tree.

    Attributes:
        max_depth: Maximum context length, in tokens.
        min_count: Minimum occurrences for a sequence to get its own node, to avoid fitting noise.
        min_gain: A context is kept if its KL divergence from its suffix, summed over its occurrences, exceeds this many
            nats per probability it stores.
        smoothing: Weight of the suffix's distribution in a context's distribution, as a pseudo-count.
    """

    max_depth: int = 3
    min_count: int = 8
    min_gain: float = 2.0
    smoothing: float = 20.0


@dataclass(frozen=True)
class SuffixTree:
    """A trained suffix tree model.

    Attributes:
        levels: The vocabulary with each token's ``count``, followed by one table per sequence length. Each row has an
            ``is_state`` flag and the ``lift`` that each occurrence adds to a text's score.
        rare: ``is_state`` and ``lift`` for the symbol that represents rare and unknown tokens.
    """

    levels: list[MaterializedResult]
    rare: dict[str, float]
    n_symbols: int
    train_tokens: int
    distinct_tokens: int


def train_tree(
    documents: DataFrame, settings: TreeSettings = TreeSettings()
) -> SuffixTree:
    """Train on the full ``text`` of every row. Null text is treated as empty, and rows are not deduplicated.

    With empty input, the model contains only the unknown token and assigns probability 1 to every text.
    """
    spark = documents.sparkSession
    texts = documents.select(lit(0).cast("long").alias("doc_id"), "text")
    with working_space(spark) as materialize:
        vocabulary, *sequence_levels = _frequent_sequences(texts, settings, materialize)
        total_tokens = vocabulary.metrics["total"] or 0
        n_symbols = _node_count(vocabulary)
        frequent_tokens = vocabulary.rows.filter(col("node") != RARE_SYMBOL)

        levels = [materialize(_root(vocabulary, total_tokens)).rows]
        for sequences in sequence_levels:
            levels.append(
                materialize(
                    _smooth_probabilities(
                        sequences.rows, levels[-1], n_symbols, settings
                    )
                ).rows
            )
        states = _select_states(levels[1:], settings, materialize)

        alphabet = _scoring_rows(frequent_tokens, states, 0)
        rare = (
            _scoring_rows(
                spark.range(RARE_SYMBOL, RARE_SYMBOL + 1, 1, 1).toDF("node"), states, 0
            )
            .first()
            .asDict()
        )
        rare_tokens = vocabulary.rows.filter(col("node") == RARE_SYMBOL)
        rare_tokens = rare_tokens.withColumns(
            {name: lit(rare[name]) for name in ("lift", "is_state")}
        )
        tables = [save(alphabet.unionByName(rare_tokens))]
        for depth, level in enumerate(levels[1:], 1):
            tables.append(
                save(
                    _scoring_rows(level, states, depth).select(
                        "key", "node", "lift", "is_state"
                    )
                )
            )
    return SuffixTree(tables, rare, n_symbols, total_tokens, vocabulary.row_count)


def score_documents(documents: DataFrame, tree: SuffixTree) -> DataFrame:
    """Return one row per ``doc_id`` with the log10 probability of its full text.

    ``score`` predicts each token from the longest state preceding it, while ``base_score`` uses only the root.
    ``n_known`` is how many of the ``n_tokens`` were seen in training, and ``mean_depth`` is the mean length of the
    states used. Null text is treated as empty. Rows with the same id are summed, and rows with a null id are dropped.
    """
    spark = documents.sparkSession
    texts = documents.select(col("doc_id").cast("long"), "text").filter(
        isnotnull("doc_id")
    )
    buckets = estimate_bucket_count(
        _estimate_key_count(texts) + max(level.row_count for level in tree.levels)
    )

    unknown_score = log10(
        PSEUDO_COUNT / _root_mass(tree.train_tokens, tree.distinct_tokens)
    )
    base_score = F.sum("tokens") * unknown_score + F.sum("weight")
    with working_space(spark) as materialize:
        levels = (
            _with_symbol(level.rows, depth, tree.n_symbols)
            for depth, level in enumerate(tree.levels)
        )
        *upper_levels, last_level = (
            build_packed_table(level, buckets, materialize) for level in levels
        )
        token_blocks = materialize(
            _token_blocks(texts, buckets).drop("counts"), total=F.sum("n_slots")
        )
        total_slots = token_blocks.metrics["total"] or 0
        partial_sums = []
        for blocks in waves(token_blocks.rows, total_slots):
            with scratch_space(spark) as materialize_temp:
                for depth, level in enumerate(upper_levels):
                    update = partial(
                        _score_block, depth, tree.rare, tree.n_symbols, buckets
                    )
                    blocks = materialize_temp(
                        apply_lookup_results(
                            blocks, total_slots, look_up_keys(blocks, level), update
                        ).drop("counts")
                    ).rows
                update = partial(_final_sums, len(upper_levels), tree.rare)
                partial_sums.append(
                    materialize(
                        apply_lookup_results(
                            blocks,
                            total_slots,
                            look_up_keys(blocks, last_level),
                            update,
                            SUMS_SCHEMA,
                        )
                    ).rows
                )
        sums = reduce(DataFrame.union, partial_sums)
        scores = sums.groupBy("doc_id").agg(
            F.sum("tokens").alias("n_tokens"),
            F.sum("known").alias("n_known"),
            base_score.alias("base_score"),
            (base_score + F.sum("lift")).alias("score"),
            (F.sum("depth") / F.sum("tokens")).alias("mean_depth"),
        )
        return save(scores).rows


def _root_mass(total_tokens: int, distinct_tokens: int) -> float:
    return total_tokens + PSEUDO_COUNT * (distinct_tokens + 1)


def _take_or_default(values: np.ndarray, at: np.ndarray, default: float) -> np.ndarray:
    """Return ``values`` at the given indices, using ``default`` where the index is -1."""
    return np.append(values, default)[at]


def _node_count(level: MaterializedResult) -> int:
    """Return the level's maximum node id plus one."""
    return (level.metrics["last"] or END_SYMBOL) + 1


def _estimate_key_count(texts: DataFrame) -> int:
    return (texts.agg(F.sum(octet_length("text"))).first()[0] or 0) // BYTES_PER_KEY


def _token_blocks(texts: DataFrame, buckets: int) -> DataFrame:
    """Group consecutive texts into blocks, with their tokens as keys and :data:`SUMS_DTYPE` records as rows."""

    def build_block(
        slice_index: int, slices: list[tuple[np.ndarray, ...]]
    ) -> list[pa.RecordBatch]:
        doc_ids, lengths, tokens = map(np.concatenate, zip(*slices))
        sums = np.zeros(len(doc_ids), SUMS_DTYPE)
        sums["doc_id"], sums["tokens"] = doc_ids, lengths
        return build_key_block(
            (TaskContext.get().partitionId() << 32) + slice_index,
            sums.tobytes(),
            tokens,
            buckets,
        ).to_batches()

    def tokenize_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        slices, n_tokens = [], 0
        for slice_index, rows in enumerate(text_slices(batches)):
            hashes, offsets = hash_words(rows["text"])
            tokens = np.insert(hashes.view(np.int64), offsets[1:], END_TOKEN)
            slices.append((rows["doc_id"].to_numpy(), np.diff(offsets) + 1, tokens))
            n_tokens += len(tokens)
            if n_tokens >= BLOCK_TOKENS:
                yield from build_block(slice_index, slices)
                slices, n_tokens = [], 0
        if slices:
            yield from build_block(slice_index, slices)

    return texts.mapInArrow(tokenize_partition, BLOCK_COLUMNS)


def _with_symbol(level: DataFrame, depth: int, n_symbols: int) -> DataFrame:
    return level.withColumn("symbol", col("key") % n_symbols) if depth else level


def _next_level_keys(
    depth: int, n_symbols: int, found: np.ndarray | dict, at: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the key of the next-level sequence ending at each token, and a mask of the candidates among them.

    A sequence can only be frequent, and so a candidate, if both its prefix and its suffix are frequent. Each text
    starts with an end token as its context, and contexts never extend into the previous text.
    """
    if depth:
        symbols = _take_or_default(found["symbol"], at, RARE_SYMBOL)
        contexts = np.roll(
            _take_or_default(
                np.where(found["symbol"] == END_SYMBOL, -1, found["node"]), at, -1
            ),
            1,
        )
        is_candidate = (contexts >= 0) & (at >= 0)
    else:
        symbols = _take_or_default(found["node"], at, RARE_SYMBOL)
        contexts = np.roll(symbols, 1)
        is_candidate = np.ones(len(at), bool)
    return contexts * n_symbols + symbols, is_candidate


def _advance_count_block(
    depth: int,
    n_symbols: int,
    buckets: int,
    block: int,
    rows: bytes,
    found: np.ndarray,
    at: np.ndarray,
) -> pa.Table:
    """Build a block of next-level keys from the ids assigned to this level's keys during counting."""
    keys, key_ids = found["key"], found["number"]
    if depth:
        level = {"node": key_ids, "symbol": keys % n_symbols}
    else:
        word_symbols = np.where(key_ids < 0, RARE_SYMBOL, key_ids + END_SYMBOL + 1)
        level = {"node": np.where(keys == END_TOKEN, END_SYMBOL, word_symbols)}
    next_keys, is_candidate = _next_level_keys(depth, n_symbols, level, at)
    return build_key_block(block, rows, next_keys, buckets, is_candidate)


def _add_level_sums(
    depth: int, rare: dict, rows: bytes, found: np.ndarray, at: np.ndarray
) -> np.ndarray:
    """Return a block's per-text sums with this level's contribution added."""
    source_columns = {"lift": "lift", "depth": "is_state"}
    increments = {
        field: (found[name], 0 if depth else rare[name])
        for field, name in source_columns.items()
    }
    if not depth:
        increments |= {
            "known": (found["count"] > 0, False),
            "weight": (np.log10(1 + found["count"] / PSEUDO_COUNT), 0),
        }
    sums = np.frombuffer(rows, SUMS_DTYPE).copy()
    starts = lengths_to_offsets(sums["tokens"])[:-1]
    for field, (values, default) in increments.items():
        sums[field] += np.add.reduceat(_take_or_default(values, at, default), starts)
    return sums


def _score_block(
    depth: int,
    rare: dict,
    n_symbols: int,
    buckets: int,
    block: int,
    rows: bytes,
    found: np.ndarray,
    at: np.ndarray,
) -> pa.Table:
    """Add this level's contribution to the per-text sums and build the block for the next level."""
    next_keys, is_candidate = _next_level_keys(depth, n_symbols, found, at)
    return build_key_block(
        block,
        _add_level_sums(depth, rare, rows, found, at).tobytes(),
        next_keys,
        buckets,
        is_candidate,
    )


def _final_sums(
    depth: int, rare: dict, _: int, rows: bytes, found: np.ndarray, at: np.ndarray
) -> pa.Table:
    """Add the deepest level's contribution and return one row per text."""
    sums = _add_level_sums(depth, rare, rows, found, at)
    return pa.table({name: sums[name] for name in SUMS_DTYPE.names})


def _frequent_sequences(
    texts: DataFrame, settings: TreeSettings, materialize: Materializer
) -> list[MaterializedResult]:
    """Return ``key``, ``count`` and ``node`` per level: all tokens first, then frequent sequences of length 2 and up.

    Each level's blocks are deleted as soon as the next level's blocks are written.
    """
    word_symbol = when(col("number") < 0, RARE_SYMBOL).otherwise(
        col("number") + END_SYMBOL + 1
    )
    symbol = when(col("key") == END_TOKEN, END_SYMBOL).otherwise(word_symbol)
    buckets = estimate_bucket_count(_estimate_key_count(texts))
    levels = []
    block_dfs = [_token_blocks(texts, buckets)]
    with ExitStack() as even_stack, ExitStack() as odd_stack:
        for depth in range(settings.max_depth + 1):
            current_stack, previous_stack = (
                (odd_stack, even_stack) if depth % 2 else (even_stack, odd_stack)
            )
            materialize_temp = current_stack.enter_context(
                scratch_space(texts.sparkSession)
            )
            blocks = reduce(
                DataFrame.union, [materialize_temp(df).rows for df in block_dfs]
            )
            previous_stack.close()

            key_counts, lookup_results = count_keys(
                blocks,
                buckets,
                settings.min_count,
                materialize_temp,
                with_rare=not depth,
            )
            nodes = key_counts.select(
                "key", "count", (col("number") if depth else symbol).alias("node")
            )
            level = materialize(nodes, last=F.max("node"), total=F.sum("count"))
            if level.row_count or not depth:
                levels.append(level)
            if not level.row_count or depth == settings.max_depth:
                break

            n_contexts, n_symbols = _node_count(level), _node_count(levels[0])
            if n_contexts * n_symbols >= 2**63:
                raise OverflowError(
                    f"{n_contexts} contexts of {n_symbols} symbols do not fit 64-bit keys"
                )
            total_tokens, buckets = levels[0].metrics["total"], estimate_bucket_count(
                level.metrics["total"]
            )
            update = partial(_advance_count_block, depth, n_symbols, buckets)
            batches = zip(
                waves(blocks, total_tokens), waves(lookup_results.rows, total_tokens)
            )
            block_dfs = [
                apply_lookup_results(
                    batch, total_tokens, lookup_results._replace(rows=rows), update
                )
                for batch, rows in batches
            ]
    return levels


def _root(vocabulary: MaterializedResult, total_tokens: int) -> DataFrame:
    """Build the unigram level, with one row per symbol. The rare symbol also covers the unknown token."""
    distinct_tokens = F.count("*") + (col("node") == RARE_SYMBOL).cast("long")
    probability = (F.sum("count") + PSEUDO_COUNT * distinct_tokens) / _root_mass(
        total_tokens, vocabulary.row_count
    )
    symbols = vocabulary.rows.groupBy("node").agg(
        F.sum("count").alias("count"), probability.alias("probability")
    )
    return symbols.withColumns({"key": col("node"), "suffix": lit(0).cast("long")})


def _smooth_probabilities(
    sequences: DataFrame,
    previous_level: DataFrame,
    n_symbols: int,
    settings: TreeSettings,
) -> DataFrame:
    """Add each last symbol's ``probability`` given its ``context``, smoothed towards the suffix's (``expected``)."""
    contexts = previous_level.selectExpr(
        "node AS context", "count AS occurrences", "suffix AS context_suffix"
    )
    suffixes = previous_level.selectExpr(
        "key AS suffix_key", "node AS suffix", "probability AS expected"
    )
    joined = sequences.withColumn("context", expr(f"key DIV {n_symbols}")).join(
        contexts, "context"
    )
    joined = joined.withColumn(
        "suffix_key", col("context_suffix") * n_symbols + col("key") % n_symbols
    )
    probability = _smoothed_probability(col("count"), col("expected"), settings)
    return (
        joined.join(suffixes, "suffix_key")
        .drop("suffix_key")
        .withColumn("probability", probability)
    )


def _smoothed_probability(
    count: Column, expected: Column, settings: TreeSettings
) -> Column:
    return (count + settings.smoothing * expected) / (
        col("occurrences") + settings.smoothing
    )


def _divergence(count: Column, expected: Column) -> Column:
    return when(
        count > 0, count * log(count / (col("occurrences") * expected))
    ).otherwise(0.0)


def _select_states(
    levels: list[DataFrame], settings: TreeSettings, materialize: Materializer
) -> dict[int, DataFrame]:
    """Return each ``context`` that passes the divergence test or is a suffix of one that does, keyed by length.

    ``other_lift`` is the log10 backoff weight: for any symbol with no stored sequence in this context, the ratio of its
    probability under the context to its probability under the context's suffix.
    """
    other_count = col("occurrences") - F.sum("count")
    other_expected = greatest(1 - F.sum("expected"), lit(float(np.finfo(float).eps)))
    divergence = F.sum(_divergence(col("count"), col("expected"))) + _divergence(
        other_count, other_expected
    )
    states = {}
    for length, level in reversed(list(enumerate(levels, 1))):
        candidates = level.groupBy("context", "context_suffix", "occurrences").agg(
            (divergence > settings.min_gain * F.count("*")).alias("passes"),
            F.log10(
                _smoothed_probability(other_count, other_expected, settings)
                / other_expected
            ).alias("other_lift"),
        )
        is_state = col("passes")
        if states:
            required_suffixes = (
                states[length + 1]
                .selectExpr("context_suffix AS context", "true AS needed")
                .distinct()
            )
            candidates = candidates.join(required_suffixes, "context", "left")
            is_state = is_state | col("needed")
        states[length] = materialize(
            candidates.filter(is_state).select(
                "context", "context_suffix", "other_lift"
            )
        ).rows
    return states


def _scoring_rows(
    level: DataFrame, states: dict[int, DataFrame], depth: int
) -> DataFrame:
    """Add ``lift`` and ``is_state`` columns to a level's sequences.

    Every suffix of a state is also a state, so the lifts along a token's path sum to the lift of its longest state.
    A state applies its ``other_lift`` to the next token, and a sequence extending the state replaces that with its own.
    """
    rows = level
    lift = lit(0.0)
    is_state = lit(False)
    if depth in states:
        rows = rows.join(
            states[depth].select("context", "other_lift"), "context", "left"
        )
        lift = coalesce(
            F.log10(col("probability") / col("expected")) - col("other_lift"), lift
        )
    if depth + 1 in states:
        rows = rows.join(
            states[depth + 1].selectExpr("context AS node", "other_lift AS next_lift"),
            "node",
            "left",
        )
        lift = lift + coalesce("next_lift", lit(0.0))
        is_state = isnotnull("next_lift")
    return rows.select(*level.columns, lift.alias("lift"), is_state.alias("is_state"))
