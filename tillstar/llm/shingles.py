"""Word shingling and the Jaccard similarity test for near-duplicate documents."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tillstar.llm.arrays import (
    GOLDEN_GAMMA,
    Batches,
    lengths_to_offsets,
    mix64,
    run_starts,
)
from tillstar.llm.words import hash_words, text_slices


@dataclass(frozen=True)
class Similarity:
    """The shingle size (``words``) and minimum Jaccard similarity (``percent``) for two texts to match.

    Only ASCII letters are lowercased. A text shorter than the shingle size yields a single shingle, and a text without
    words yields none. Shingles are represented by 64-bit hashes.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must be from 1 to 100 percent"
            )

    def links(
        self, intersection_size: Column | np.ndarray, total_size: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Check the Jaccard threshold using integer arithmetic. ``total_size`` is the sum of the two set sizes."""
        return 100 * intersection_size >= self.percent * (
            total_size - intersection_size
        )

    def sets_of(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the distinct shingle hashes of each full text, in ascending order."""
        hashes, offsets = hash_words(texts)
        padded = np.insert(hashes, np.repeat(offsets[1:], self.words), 0)
        shingle_hashes = np.zeros(len(padded) - self.words, np.uint64)
        for step in range(self.words):
            shingle_hashes = (
                shingle_hashes * GOLDEN_GAMMA
                + padded[step : step + len(shingle_hashes)]
            )
        shingle_hashes = mix64(shingle_hashes).view(np.int64)
        starts = offsets[:-1] + self.words * np.arange(len(texts))
        for start, n_words in zip(starts.tolist(), np.diff(offsets).tolist()):
            sorted_hashes = np.sort(
                shingle_hashes[
                    start : start + max(n_words - self.words + 1, min(n_words, 1))
                ]
            )
            yield sorted_hashes[run_starts(sorted_hashes)]

    def bit_sketches(self, texts: pa.Array) -> np.ndarray:
        """Compute 64 one-bit MinHashes per text. Texts with Jaccard similarity J differ in about 32 * (1 - J) bits."""
        probes = np.arange(-32, 32) << 58
        successors = np.zeros((len(texts), len(probes)), np.int64)
        for row, shingles in enumerate(self.sets_of(texts)):
            if len(shingles):
                successors[row] = shingles.take(
                    np.searchsorted(shingles, probes), mode="wrap"
                )
        return (
            np.packbits(mix64((successors ^ probes).view(np.uint64)) & 1 > 0, axis=1)
            .view(np.int64)
            .ravel()
        )


def shingle_sets(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each row's ``doc_id`` and the distinct hashed ``shingles`` of its ``text``."""

    def compute_shingles(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = list(similarity.sets_of(batch["text"]))
            offsets = lengths_to_offsets([len(shingles) for shingles in sets]).astype(
                np.int32
            )
            shingle_lists = pa.ListArray.from_arrays(offsets, np.concatenate(sets))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "shingles": shingle_lists}
            )

    return texts.mapInArrow(compute_shingles, "doc_id long, shingles array<long>")
