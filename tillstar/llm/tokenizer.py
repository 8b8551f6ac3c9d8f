"""Encode texts as token ids using a pretrained vocabulary."""

import base64
import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import tokenizers

from tillstar.llm.arrays import Batches, lengths_to_offsets, pack_binary, unpack_binary
from tillstar.llm.words import text_slices

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
TOKEN_ID = np.dtype("<u4")

# Pre-tokenization pattern for byte-level BPE. A piece always starts at the last whitespace character before a word.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# UTF-8 lead bytes of all non-ASCII whitespace characters.
WIDE_SPACE_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
# Prefix of special tokens. They are split out first, so whitespace before one does not count as preceding a word.
SPECIAL_START = "<"

# Approximate size limit of each worker's cache of words and their token ids.
CACHE_BYTES = 16 * 2**20
WORDS_PER_CALL = 256

Encode = Callable[[list[str]], list[list[int]]]


class Tokenizer:
    """A tokenizer with a vocabulary ``size`` and a ``version`` made of the vocabulary's file name and content hash.

    BPE merging is slow and most words repeat, so each word is encoded once and cached when its ids cannot depend on
    adjacent words. Passing ``token_bytes``, the byte length of each token id, indicates that this is safe.
    """

    def __init__(
        self, version: str, size: int, encode: Encode, token_bytes: np.ndarray | None
    ):
        self.version = version
        self.size = size
        self._encode = encode
        self._token_bytes = token_bytes
        self._remembered = pa.schema(
            {"word": pa.binary(), "ids": pa.binary()}
        ).empty_table()

    @classmethod
    def load(
        cls, name: str = DEFAULT_VOCABULARY, folder: str | None = None
    ) -> "Tokenizer":
        """Load a ``tokenizers`` JSON file or ``.tiktoken`` ranks file from ``folder`` (default: ``$TOKENIZER_DIR``)."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", "."), name)
        content = path.read_bytes()
        loader = (
            _load_ranks_tokenizer
            if path.suffix == ".tiktoken"
            else _load_json_tokenizer
        )
        return cls(
            f"{path.stem}@{hashlib.sha256(content).hexdigest()[:12]}", *loader(content)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets, with no truncation or added tokens. Null is treated as empty."""
        if self._token_bytes is None:
            return self._encode_plainly(texts.fill_null("").to_pylist())
        data, text_offsets = unpack_binary(texts)
        word_offsets = _word_bounds(data, text_offsets)
        words = pack_binary(data, word_offsets).dictionary_encode()
        ids, id_offsets = unpack_binary(
            self._ids_of(words.dictionary).take(words.indices), TOKEN_ID
        )
        return ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]

    def documents(
        self, batches: Batches, eos_id: int
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield batch slices with their token ids and offsets, appending ``eos_id`` to every text."""
        for batch in text_slices(batches):
            ids, offsets = self.encode(batch["text"])
            yield batch, np.insert(ids, offsets[1:], eos_id), offsets + np.arange(
                len(offsets)
            )

    def _encode_plainly(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = self._encode(texts)
        return np.fromiter(chain.from_iterable(encoded), TOKEN_ID), lengths_to_offsets(
            [len(ids) for ids in encoded]
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        cached = self._remembered.filter(pc.is_in(self._remembered["word"], words))
        uncached_words = words.filter(pc.invert(pc.is_in(words, cached["word"])))
        new_entries = pa.table(
            {"word": uncached_words, "ids": self._merge(uncached_words)}
        )
        if (
            len(new_entries)
            and self._remembered.nbytes + new_entries.nbytes <= CACHE_BYTES
        ):
            self._remembered = pa.concat_tables(
                [self._remembered, new_entries]
            ).combine_chunks()
        lookup = pa.concat_tables([cached, new_entries])
        return (
            lookup["ids"]
            .take(pc.index_in(words, lookup["word"]))
            .cast(pa.large_binary())
            .combine_chunks()
        )

    def _merge(self, words: pa.Array) -> pa.Array:
        """BPE-encode words, concatenating them at guaranteed piece boundaries to reduce library call overhead."""
        data, offsets = unpack_binary(words)
        is_chunk_boundary = ~_starts_piece(data, offsets)[offsets]
        is_chunk_boundary[::WORDS_PER_CALL] = True
        ids, _ = self._encode_plainly(
            pack_binary(data, offsets[is_chunk_boundary]).cast(pa.string()).to_pylist()
        )
        return pack_binary(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )


def _starts_piece(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces and line feeds that are guaranteed to precede a word in the same text.

    The mask has one entry per byte, plus one for the end offset.
    """
    is_start = np.zeros(len(data) + 1, bool)
    is_start[:-2] = ((data[:-1] == 0x20) | (data[:-1] == 0x0A)) & (data[1:] > 0x20)
    for byte in [*WIDE_SPACE_BYTES, ord(SPECIAL_START)]:
        is_start[:-2] &= data[1:] != byte
    is_start[offsets - 1] = False
    return is_start


def _word_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    is_start = _starts_piece(data, text_offsets)
    is_start[text_offsets] = True
    return np.flatnonzero(is_start)


def _load_json_tokenizer(content: bytes) -> tuple[int, Encode, np.ndarray | None]:
    library = tokenizers.Tokenizer.from_buffer(content)
    library.no_truncation()
    library.no_padding()
    config = json.loads(content)
    # A byte-level vocabulary represents each byte as one character.
    lengths = {token_id: len(token) for token, token_id in library.get_vocab().items()}
    lengths |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    token_bytes = _build_id_lookup(lengths)
    return (
        len(token_bytes),
        partial(_encode_with_tokenizers, library),
        token_bytes if _is_plain_byte_bpe(config) else None,
    )


def _load_ranks_tokenizer(content: bytes) -> tuple[int, Encode, np.ndarray]:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    library = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    token_bytes = _build_id_lookup({rank: len(token) for token, rank in ranks.items()})
    return len(token_bytes), partial(_encode_with_tiktoken, library), token_bytes


def _encode_with_tokenizers(
    library: tokenizers.Tokenizer, texts: list[str]
) -> list[list[int]]:
    return [
        library.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in texts
    ]


def _encode_with_tiktoken(
    library: tiktoken.Encoding, texts: list[str]
) -> list[list[int]]:
    return [library.encode_ordinary(text) for text in texts]


def _build_id_lookup(values_by_id: dict[int, int]) -> np.ndarray:
    lookup = np.zeros(max(values_by_id) + 1, np.int64)
    lookup[list(values_by_id)] = list(values_by_id.values())
    return lookup


def _is_plain_byte_bpe(config: dict) -> bool:
    """Return whether tokenization is lossless and no token can span a :data:`SPLIT_PATTERN` boundary."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type", "BPE") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(
            byte in model["vocab"]
            for byte in tokenizers.pre_tokenizers.ByteLevel.alphabet()
        )
        and not any(
            token["lstrip"] or token["rstrip"] for token in config["added_tokens"]
        )
        and all(
            re.fullmatch(rf"{SPECIAL_START}\S*", token["content"])
            for token in config["added_tokens"]
        )
    )
