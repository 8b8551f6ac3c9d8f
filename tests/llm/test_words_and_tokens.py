import os
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_TEXTS, split_lowercase_words, generate_text
from tillstar.llm.tokenizer import Tokenizer
from tillstar.llm.words import SLICE_BYTES, hash_words, text_slices

TEXT_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\r",
    " ",
    " ",
    "　",
    "\x1c",
    "\x85",
    "\x00",
    "a",
    "A",
    "the",
    "'s",
    "'",
]
TEXT_FRAGMENTS += ["é", "ж", "語", "😀", "“", "1", "!", "abcdefgh", "<|endoftext|>"]
TEXTS_STRATEGY = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=6,
)


def split_by_offsets(values, offsets):
    return [values[start:stop].tolist() for start, stop in pairwise(offsets)]


@settings(deadline=None, max_examples=300)
@given(TEXTS_STRATEGY)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes = split_by_offsets(
        *hash_words(pa.array(["skipped", *texts], pa.string()).slice(1))
    )
    assert [len(row) for row in hashes] == [
        len(split_lowercase_words(text)) for text in texts
    ]
    pairs = {
        pair
        for text, row in zip(texts, hashes)
        for pair in zip(split_lowercase_words(text), row)
    }
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_text_slices_preserve_rows_and_limit_slice_size():
    texts = ["x" * (SLICE_BYTES // 3), None, ""] * 10
    slices = list(
        text_slices(
            [
                pa.record_batch({"text": texts}),
                pa.record_batch({"text": texts}).slice(0, 0),
            ]
        )
    )
    assert [text for batch in slices for text in batch["text"].to_pylist()] == texts
    assert all(0 < len(batch) <= 12 for batch in slices)


@settings(deadline=None, max_examples=500)
@given(TEXTS_STRATEGY)
@example(["\n\n<|endoftext|>"])
def test_cached_word_encoding_matches_full_text_encoding(tokenizer, plain_ids, texts):
    assert split_by_offsets(*tokenizer.encode(pa.array(texts, pa.string()))) == [
        plain_ids(text) for text in texts
    ]


def test_encodes_long_and_edge_case_texts_without_truncation(tokenizer, plain_ids):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 30_000)]
    assert split_by_offsets(*tokenizer.encode(pa.array(texts))) == [
        plain_ids(text) for text in texts
    ]


def test_tiktoken_format_yields_same_ids_with_different_version(tokenizer, plain_ids):
    tiktoken_tokenizer = Tokenizer.load("byte_bpe_50k.tiktoken")
    texts = [*EDGE_CASE_TEXTS[:-1], generate_text(2, 500)]
    assert split_by_offsets(*tiktoken_tokenizer.encode(pa.array(texts))) == [
        plain_ids(text) for text in texts
    ]
    assert tiktoken_tokenizer.version != tokenizer.version


@pytest.mark.parametrize("text", [None, "Mixed CASE,  two blanks\nand a line"])
def test_tokenizer_with_normalizer_encodes_full_text(text):
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    )
    ids, _ = Tokenizer.load("word_bpe_49k.json").encode(pa.array([text], pa.string()))
    assert (
        ids.tolist()
        == reference_tokenizer.encode(text or "", add_special_tokens=False).ids
    )
