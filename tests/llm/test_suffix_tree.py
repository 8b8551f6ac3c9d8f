import random
from collections import Counter, defaultdict
from functools import cache
from math import log, log10
from zlib import crc32

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    split_lowercase_words,
    with_conflicting_columns,
)
from tillstar.llm import key_blocks
from tillstar.llm.arrays import GOLDEN_GAMMA
from tillstar.llm.jobs import language_model_scores
from tillstar.llm.suffix_tree import TreeSettings, train_tree, score_documents
from tillstar.sources.workspace import save

END, RARE = " end", " rare"
SETTINGS = TreeSettings(min_count=4)


def story(seed):
    """Generate synthetic text in which the word after 'x y' depends on the word before 'x y'."""
    rng = random.Random(seed)
    phrases = ["a x y p", "B x y q", "c", "d", "d c", f"rare{rng.randrange(150)}"]
    return " ".join(rng.choices(phrases, k=rng.randrange(12)))


class ReferenceSuffixTree:
    """Reference implementation of the suffix tree model that uses word tuples and computes one probability at a time."""

    def __init__(self, texts):
        self.words = Counter(
            token for text in texts for token in [*split_lowercase_words(text), END]
        )
        self.mass = self.words.total() + 0.1 * (len(self.words) + 1)
        self.alphabet = {
            word for word, count in self.words.items() if count >= SETTINGS.min_count
        }
        self.after = defaultdict(Counter)
        for history, symbol, _ in (step for text in texts for step in self.steps(text)):
            for start in range(len(history)):
                self.after[history[start:]][symbol] += 1
        self.probability = cache(self.probability)
        selected_contexts = [context for context in self.after if self.passes(context)]
        self.states = {
            context[start:]
            for context in selected_contexts
            for start in range(len(context))
        }

    def steps(self, text):
        history = (END,)
        for token in [*split_lowercase_words(text), END]:
            symbol = token if token in self.alphabet else RARE
            yield history, symbol, token
            history = (*history, symbol)[-SETTINGS.max_depth :]

    def root(self, token):
        return (
            1 - sum(map(self.root, self.alphabet))
            if token == RARE
            else (self.words[token] + 0.1) / self.mass
        )

    def cells(self, context):
        """Return the count and backoff probability of each frequent next symbol, pooling all others under None."""
        frequent = {
            symbol: count
            for symbol, count in self.after[context].items()
            if count >= SETTINGS.min_count
        }
        cells = {
            symbol: (count, self.probability(context[1:], symbol))
            for symbol, count in frequent.items()
        }
        infrequent_count = self.after[context].total() - sum(frequent.values())
        return cells | {
            None: (infrequent_count, 1 - sum(prob for _, prob in cells.values()))
        }

    def passes(self, context):
        cells = self.cells(context)
        total = self.after[context].total()
        divergence = sum(
            count * log(count / (total * prob))
            for count, prob in cells.values()
            if count
        )
        return len(cells) > 1 and divergence > SETTINGS.min_gain * (len(cells) - 1)

    def probability(self, context, symbol):
        if not context:
            return self.root(symbol)
        cells = self.cells(context)
        count, backoff_prob = cells.get(symbol, cells[None])
        smoothed = (count + SETTINGS.smoothing * backoff_prob) / (
            self.after[context].total() + SETTINGS.smoothing
        )
        return smoothed * self.probability(context[1:], symbol) / backoff_prob

    def scores(self, text):
        base_score = score = depth = num_known = 0
        steps = list(self.steps(text))
        for history, symbol, token in steps:
            state = next(
                (
                    history[start:]
                    for start in range(len(history))
                    if history[start:] in self.states
                ),
                (),
            )
            base_score += log10(self.root(token))
            score += log10(
                self.probability(state, symbol) * self.root(token) / self.root(symbol)
            )
            depth = depth + len(state)
            num_known = num_known + (token in self.words)
        return len(steps), num_known, base_score, score, depth / len(steps)


def test_scores_match_reference_tree_with_normalized_probabilities(spark):
    train_texts = [*map(story, range(300)), *EDGE_CASE_TEXTS, story(0)]
    texts = [
        *map(story, range(290, 330)),
        *EDGE_CASE_TEXTS,
        "never seen",
        " ".join(map(story, range(2000))),
    ]
    reference = ReferenceSuffixTree(train_texts)
    assert ("a", "x", "y") in reference.states and (
        "c",
        "c",
        "c",
    ) not in reference.states
    for state in reference.states:
        assert sum(
            reference.probability(state, symbol)
            for symbol in [*reference.alphabet, RARE]
        ) == pytest.approx(1)

    tree = train_tree(
        with_conflicting_columns(
            create_corpus_df(spark, enumerate(train_texts)), "token"
        ),
        SETTINGS,
    )
    scores_df = score_documents(
        with_conflicting_columns(
            create_corpus_df(spark, enumerate(texts)), "score", "tokens"
        ),
        tree,
    )
    assert {row[0]: tuple(row[1:]) for row in scores_df.collect()} == {
        doc_id: pytest.approx(reference.scores(text))
        for doc_id, text in enumerate(texts)
    }

    (merged,) = score_documents(
        create_corpus_df(spark, [(7, "c d"), (7, "c d"), (None, "c")]), tree
    ).collect()
    assert (merged.doc_id, merged.n_tokens, merged.score) == (
        7,
        6,
        pytest.approx(2 * reference.scores("c d")[3]),
    )


def test_learns_phrase_regardless_of_corpus_size(spark):
    filler_df = spark.range(900).selectExpr("repeat('z ', 10000) AS text")
    phrase_df = create_corpus_df(
        spark, [(n, "a b c d") for n in range(TreeSettings().min_count)]
    )
    tree = train_tree(filler_df.union(phrase_df.select("text")))
    assert tree.train_tokens > 9_000_000
    seen, shuffled = (
        score_documents(
            create_corpus_df(spark, enumerate(["a b c d", "d c b a"])), tree
        )
        .orderBy("doc_id")
        .collect()
    )
    assert seen.base_score == pytest.approx(shuffled.base_score)
    assert seen.score > shuffled.score + 10


def test_scores_match_reference_with_many_buckets_and_passes_without_broadcast(
    spark, monkeypatch, session_settings
):
    monkeypatch.setattr(key_blocks, "BUCKET_KEYS", 100)
    monkeypatch.setattr(key_blocks, "WAVE_KEYS", 10)
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    train_texts = [*map(story, range(300))]
    texts = [*map(story, range(295, 305)), "never seen", None]
    reference = ReferenceSuffixTree(train_texts)
    tree = train_tree(create_corpus_df(spark, enumerate(train_texts), 7), SETTINGS)
    scores_df = score_documents(create_corpus_df(spark, enumerate(texts), 12), tree)
    assert {row[0]: tuple(row[1:]) for row in scores_df.collect()} == {
        doc_id: pytest.approx(reference.scores(text))
        for doc_id, text in enumerate(texts)
    }


def test_extra_passes_do_not_send_more_tree_rows_through_python(spark, monkeypatch):
    df_class = type(spark.range(0))
    map_in_arrow = df_class.mapInArrow
    row_counter = spark.sparkContext.accumulator(0)

    def instrumented_map_in_arrow(df, function, schema):
        def count_batch_rows(batches):
            for batch in function(batches):
                row_counter.add(len(batch))
                yield batch

        return map_in_arrow(df, count_batch_rows, schema)

    def count_emitted_rows():
        row_counter.value = 0
        score_documents(docs_df, tree)
        return row_counter.value

    docs_df = create_corpus_df(
        spark, [(n, " ".join(f"w{word}" for word in range(500))) for n in range(8)], 2
    )
    tree = train_tree(docs_df, TreeSettings(max_depth=1))
    monkeypatch.setattr(df_class, "mapInArrow", instrumented_map_in_arrow)
    single_pass_count = count_emitted_rows()
    monkeypatch.setattr(key_blocks, "WAVE_KEYS", 10)
    assert count_emitted_rows() == single_pass_count < tree.levels[1].row_count


def test_adjacent_keys_in_a_bucket_are_counted_separately(spark):
    adjacent_hashes = np.array([3, 1, 2, 1, 3, 1, 0, 2**64 - 1], np.uint64)
    keys = (adjacent_hashes * np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))).view(
        np.int64
    )
    rows = [
        row
        for block in range(2)
        for row in key_blocks.build_key_block(block, b"", keys, 3).to_pylist()
    ]
    counts_df, _ = key_blocks.count_keys(
        spark.createDataFrame(rows, key_blocks.BLOCK_COLUMNS), 3, 1, save
    )
    assert dict(counts_df.select("key", "count").collect()) == Counter(
        2 * keys.tolist()
    )


def test_empty_corpus_produces_empty_model(spark):
    tree = train_tree(create_corpus_df(spark, []))
    assert score_documents(create_corpus_df(spark, [(1, "a b")]), tree).collect() == [
        (1, 3, 0, 0.0, 0.0, 0.0)
    ]
    assert score_documents(create_corpus_df(spark, []), tree).count() == 0


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    rows = language_model_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 10 == 0) for row in rows
    )
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    held_out = [row for row in rows if row.held_out]
    assert sum(row.score - row.base_score for row in held_out) > 0.1 * sum(
        row.n_tokens for row in held_out
    )
