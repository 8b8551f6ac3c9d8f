import random
from collections import Counter

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    with_conflicting_columns,
)
from tests.support.compare import to_multiset, snapshot_file_mtimes, rows_of
from tillstar.llm.token_ledger import COUNTS, TokenLedger, count_tokens
from tillstar.schemas import BIGINT, schema_of
from tillstar.sources.files import HadoopFileSystem
from tillstar.sources.literals import create_literal_df


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger(spark, str(tmp_path))


def commit(ledger, batch_id, counts=(), deletes=()):
    deletes_df = create_literal_df(
        ledger.spark, [(doc_id,) for doc_id in deletes], schema_of(doc_id=BIGINT)
    )
    counts_df = with_conflicting_columns(
        create_literal_df(ledger.spark, counts, COUNTS), "documents"
    )
    return ledger.commit(
        batch_id, counts_df, with_conflicting_columns(deletes_df, "tokens")
    )


def test_token_counts_match_reference_tokenizer(spark, tokenizer, plain_ids):
    counts_df = count_tokens(
        with_conflicting_columns(
            create_corpus_df(spark, enumerate(EDGE_CASE_TEXTS)), "tokens", "tokenizer"
        ),
        tokenizer,
    )
    expected = [
        (doc_id, None, None, tokenizer.version, len(plain_ids(text)))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert rows_of(counts_df) == to_multiset(expected)
    assert count_tokens(create_corpus_df(spark, []), tokenizer).count() == 0


def test_totals_track_random_upserts_and_deletes(ledger):
    rng, expected_state = random.Random(3), {}
    for batch_id in range(4):
        counts = {
            (rng.randrange(30), rng.choice("vw")): (
                rng.choice(["a", "b", None]),
                "en",
                rng.randrange(4),
            )
            for _ in range(20)
        }
        deletes = rng.choices(range(40), k=6)
        commit(
            ledger,
            batch_id,
            [
                (doc_id, source, lang, version, count)
                for (doc_id, version), (source, lang, count) in counts.items()
            ],
            deletes,
        )
        expected_state = {
            key: value
            for key, value in (expected_state | counts).items()
            if key[0] not in deletes
        }
        document_counts, token_counts = Counter(), Counter()
        for (_, version), (source, lang, count) in expected_state.items():
            document_counts[source, lang, version] += 1
            token_counts[source, lang, version] += count
        assert rows_of(ledger.totals()) == to_multiset(
            (*group, document_counts[group], token_counts[group])
            for group in document_counts
        )


def test_commit_handles_empty_batches_duplicates_and_nulls(ledger):
    assert ledger.totals().count() == 0
    assert commit(ledger, "empty")
    duplicates = [
        (1, "a", None, "v", 5),
        (1, "a", None, "v", 5),
        (1, "b", None, "v", 2),
    ]
    commit(
        ledger,
        "odd",
        [*duplicates, (None, "a", None, "v", 9), (2, "a", None, "v", None)],
        [None, 77],
    )
    assert rows_of(ledger.totals()) == to_multiset([("a", None, "v", 2, 5)])
    commit(ledger, "gone", deletes=[1, 1, 2])
    assert ledger.totals().count() == 0


def test_batch_is_applied_exactly_once_after_interrupted_commit(ledger, monkeypatch):
    commit(ledger, "first", [(1, "a", "en", "v", 5)])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(HadoopFileSystem, "create_text", lambda *_: 1 / 0)
        commit(ledger, "second", [(1, "a", "en", "v", 8)])
    assert rows_of(ledger.totals(), "tokens") == to_multiset([(5,)])

    assert commit(ledger, "second", [(1, "a", "en", "v", 8)])
    mtimes_before = snapshot_file_mtimes(ledger.folder)
    assert not commit(
        TokenLedger(ledger.spark, ledger.folder), "first", [(1, "a", "en", "v", 5)]
    )
    assert snapshot_file_mtimes(ledger.folder) == mtimes_before
    assert rows_of(ledger.totals(), "documents", "tokens") == to_multiset([(1, 8)])
    assert rows_of(ledger.entries(), "documents", "tokens") == to_multiset(
        [(1, 5), (0, 3)]
    )
