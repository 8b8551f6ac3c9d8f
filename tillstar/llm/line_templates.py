"""Remove boilerplate lines using a log-template tree, including lines that differ in a name, date or number.

As in the Drain log parser (He et al., 2017), numbers are masked first, and a fixed-depth tree then assigns lines to
leaves by word count and leading words. Drain merges the lines in a leaf sequentially. This module uses voting among a
leaf's distinct lines instead, so the result is independent of row order and partitioning. A word gets one vote per line
that has it at the same position, and is a variable field if it has at most half the votes of the line's well-supported
words. The remaining words form the template.

Tasks count votes in chunks of bounded size. Almost every leaf fits in one chunk; for the rest, Spark sums the partial
counts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    get,
    greatest,
    isnotnull,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from tillstar.llm.arrays import (
    Batches,
    lengths_to_offsets,
    expand_row_indices,
    find_indices,
    mix64,
    pack_binary,
    run_starts,
    unpack_binary,
)
from tillstar.llm.near_duplicates import verify_candidate_pairs
from tillstar.llm.shingles import Similarity, shingle_sets
from tillstar.llm.steps import broadcast_if_small, working_space, wrap_in_struct
from tillstar.llm.words import (
    WORD_PATTERN,
    hash_rows,
    hash_spans,
    text_slices,
    word_spans,
)
from tillstar.sources.workspace import Materializer, MaterializedResult, save

# Words are only compared at the same position within the same leaf, so a 16-bit hash is enough.
WORD_CODE_DTYPE = np.dtype("<u2")
MASKED_NUMBER = np.uint64(1)
WILDCARD = 2**16
# Approximate Hamming distance between the sketches of two texts that share half their shingles.
# Only pairs within this distance are compared.
SIMILARITY_BITS = 16

LINES_SCHEMA = "doc_id long, text_hash long, sketch long, line_no int, leaf long, line long, n_words long, codes binary"
TEMPLATES_SCHEMA = "line long, template long"


@dataclass(frozen=True)
class TemplateSettings:
    """Settings for detecting recurring lines.

    Attributes:
        min_documents: Minimum number of documents a template must appear in to count as recurring.
        keep_first: Keep a template's lines in the document with the smallest id, so no content is lost entirely.
        spare_copies: Also keep them in near duplicates of that document, verified on the full shingle sets both before
            and after the other lines are dropped. Use this ahead of document-level deduplication: a near duplicate
            stripped of its unedited lines is no longer detected, and its fragments remain in the corpus.
        leading_words: Depth of the tree below the word-count level. Among these words, only numbers can vary.
        constant_share: Minimum fraction of a line's remaining words that must be constant in its template.
        crowded_lines: Leaves with more lines than this are split into chunks of roughly this size.
        crowded_words: The equivalent limit on the number of words in a leaf.
    """

    min_documents: int = 2
    keep_first: bool = True
    spare_copies: bool = False
    leading_words: int = 2
    constant_share: float = 0.6
    crowded_lines: int = 1024
    crowded_words: int = 2**20


def drop_recurring_lines(
    documents: DataFrame,
    settings: TemplateSettings = TemplateSettings(),
    *,
    drop_emptied: bool = False
) -> DataFrame:
    """Remove lines with a recurring template from ``text``, preserving all other columns.

    Lines are split on line feeds and compared by their words, ignoring whitespace. Blank lines, null texts and rows
    with a null ``doc_id`` are left unchanged. Rows that share an id count as one document. Rows whose text loses all
    its words are kept unless ``drop_emptied`` is set.
    """
    cleaned = _with_dropped_lines(documents, settings).withColumn(
        "text", _remaining_text()
    )
    if drop_emptied:
        cleaned = cleaned.filter(
            (size("dropped_lines") == 0) | col("text").rlike(WORD_PATTERN)
        )
    return cleaned.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def report_recurring_lines(
    documents: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Return ``doc_id``, ``text`` as cleaned by :func:`drop_recurring_lines`, and 0-based ``dropped_lines`` indices."""
    annotated = _with_dropped_lines(documents, settings)
    return annotated.select(
        "row.doc_id", _remaining_text().alias("text"), "dropped_lines"
    )


def _remaining_text() -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), "dropped_lines"
        )
        return array_join(
            transform(remaining_indices, lambda line_no: get(lines, line_no)), "\n"
        )

    cleaned_text = transform(array(split("row.text", "\n")), join_remaining_lines)[0]
    return when(size("dropped_lines") > 0, cleaned_text).otherwise(col("row.text"))


def _with_dropped_lines(documents: DataFrame, settings: TemplateSettings) -> DataFrame:
    texts = documents.select(
        col("doc_id").cast("long"), xxhash64("text").alias("text_hash"), "text"
    )
    with working_space(documents.sparkSession) as materialize:
        lines = materialize(
            texts.filter(isnotnull("doc_id")).mapInArrow(
                partial(_parse_lines, settings), LINES_SCHEMA
            )
        ).rows
        lines_with_templates = lines.join(
            _infer_templates(lines, settings, materialize), "line", "left"
        )
        template = coalesce("template", "line").alias("template")
        occurrences = materialize(
            lines_with_templates.select(
                "doc_id", "text_hash", "sketch", "line_no", template
            )
        ).rows
        lines_to_drop = _find_occurrences_to_drop(occurrences, settings, materialize)
        if settings.spare_copies:
            lines_to_drop = _exclude_near_duplicates(
                texts.drop("text_hash"), materialize(lines_to_drop).rows, materialize
            )
        return _with_line_numbers(documents, lines_to_drop, save)


def _with_line_numbers(
    documents: DataFrame, lines_to_drop: DataFrame, materialize: Materializer
) -> DataFrame:
    line_numbers = sort_array(collect_set("line_no")).alias("dropped_lines")
    list_bytes = F.sum(4 * size("dropped_lines"))
    dropped_by_text = broadcast_if_small(
        materialize(
            lines_to_drop.groupBy("doc_id", "text_hash").agg(line_numbers),
            list_bytes=list_bytes,
        )
    )
    join_condition = (col("row.doc_id") == col("doc_id")) & (
        xxhash64("row.text") == col("text_hash")
    )
    joined = wrap_in_struct(documents).join(dropped_by_text, join_condition, "left")
    return joined.select(
        "row",
        coalesce("dropped_lines", array().cast("array<int>")).alias("dropped_lines"),
    )


def _find_occurrences_to_drop(
    occurrences: DataFrame, settings: TemplateSettings, materialize: Materializer
) -> DataFrame:
    template_stats = occurrences.groupBy("template").agg(
        count_distinct("doc_id").alias("documents"),
        F.min("doc_id").alias("first_id"),
        min_by("sketch", "doc_id").alias("first_sketch"),
    )
    lines_to_drop = occurrences.join(
        materialize(
            template_stats.filter(col("documents") >= settings.min_documents)
        ).rows,
        "template",
    )
    if settings.keep_first:
        lines_to_drop = lines_to_drop.filter(col("doc_id") != col("first_id"))
    return lines_to_drop


def _exclude_near_duplicates(
    texts: DataFrame, occurrences: DataFrame, materialize: Materializer
) -> DataFrame:
    """Exclude occurrences whose document is a near duplicate of the first document containing the template.

    Dropping lines can push a pair below the similarity threshold, in which case no later step would deduplicate the
    exempted lines. Pairs are therefore rechecked on the cleaned texts until neither document loses any more lines.
    """
    pair_cols = ["doc_id", "first_id"]
    candidate_pairs = materialize(
        occurrences.filter(expr("bit_count(sketch ^ first_sketch)") <= SIMILARITY_BITS)
        .select(pair_cols)
        .distinct()
    )
    texts = materialize(
        texts.join(
            _get_pair_doc_ids(candidate_pairs, materialize), "doc_id", "left_semi"
        ).distinct()
    ).rows
    exempt_pairs = pending_pairs = materialize(
        _filter_similar_pairs(candidate_pairs.rows, texts, materialize)
    )
    while pending_pairs.row_count:
        doc_ids = _get_pair_doc_ids(pending_pairs, materialize)
        lines_to_drop = occurrences.join(doc_ids, "doc_id", "left_semi").join(
            broadcast_if_small(exempt_pairs), pair_cols, "left_anti"
        )
        annotated = _with_line_numbers(
            texts.join(doc_ids, "doc_id", "left_semi"), lines_to_drop, materialize
        )
        cleaned_texts = annotated.select("row.doc_id", _remaining_text().alias("text"))
        diverged_pairs = materialize(
            pending_pairs.rows.join(
                _filter_similar_pairs(pending_pairs.rows, cleaned_texts, materialize),
                pair_cols,
                "left_anti",
            )
        )
        if not diverged_pairs.row_count:
            break
        exempt_pairs = materialize(
            exempt_pairs.rows.join(
                broadcast_if_small(diverged_pairs), pair_cols, "left_anti"
            )
        )
        pair_endpoints = exempt_pairs.rows.withColumn("end", explode(array(*pair_cols)))
        changed_doc_ids = broadcast_if_small(diverged_pairs).select(
            col("doc_id").alias("end")
        )
        pending_pairs = materialize(
            pair_endpoints.join(changed_doc_ids, "end", "left_semi")
            .select(pair_cols)
            .distinct()
        )
    return occurrences.join(broadcast_if_small(exempt_pairs), pair_cols, "left_anti")


def _get_pair_doc_ids(
    pairs: MaterializedResult, materialize: Materializer
) -> DataFrame:
    return broadcast_if_small(
        materialize(
            pairs.rows.select(
                explode(array("doc_id", "first_id")).alias("doc_id")
            ).distinct()
        )
    )


def _filter_similar_pairs(
    pairs: DataFrame, texts: DataFrame, materialize: Materializer
) -> DataFrame:
    shingles = materialize(shingle_sets(texts, Similarity())).rows
    verified_pairs = verify_candidate_pairs(
        pairs.withColumnRenamed("first_id", "neighbour"), shingles, Similarity()
    )
    return verified_pairs.withColumnRenamed("neighbour", "first_id").distinct()


def _infer_templates(
    lines: DataFrame, settings: TemplateSettings, materialize: Materializer
) -> DataFrame:
    """Return the ``template`` of each ``line`` that has at least one variable field."""
    size_ratio = greatest(
        count("*") / settings.crowded_lines, F.sum("n_words") / settings.crowded_words
    )
    large_leaves = broadcast_if_small(
        materialize(
            lines.groupBy("leaf")
            .agg(ceil(size_ratio).alias("chunks"))
            .filter("chunks > 1")
        )
    )
    encoded_lines = lines.select("leaf", "line", "codes")

    small_leaf_lines = (
        encoded_lines.join(large_leaves, "leaf", "left_anti")
        .repartition("leaf")
        .sortWithinPartitions("leaf", "line")
    )
    small_leaf_templates = small_leaf_lines.mapInArrow(
        partial(_vote_in_task, settings), TEMPLATES_SCHEMA
    )
    chunked_lines = encoded_lines.join(large_leaves, "leaf").select(
        "leaf", pmod("line", "chunks").alias("chunk"), "line", "codes"
    )
    return materialize(
        small_leaf_templates.union(
            _vote_in_chunks(
                materialize(chunked_lines.distinct()).rows, settings, materialize
            )
        )
    ).rows


def _vote_in_chunks(
    lines: DataFrame, settings: TemplateSettings, materialize: Materializer
) -> DataFrame:
    """Infer templates for multi-chunk leaves with a two-stage aggregation.

    Votes for each ``choice`` (a word at a position) are counted per chunk, summed per leaf, and joined back.
    """
    chunks = lines.groupBy("leaf", "chunk")
    chunk_votes = materialize(
        chunks.applyInArrow(
            _count_votes, "leaf long, chunk long, choice long, votes long"
        )
    ).rows
    leaf_votes = materialize(
        chunk_votes.groupBy("leaf", "choice").agg(F.sum("votes").alias("votes"))
    ).rows
    totals_by_chunk = (
        chunk_votes.drop("votes")
        .join(leaf_votes, ["leaf", "choice"])
        .groupBy("leaf", "chunk")
    )
    return chunks.cogroup(totals_by_chunk).applyInArrow(
        lambda chunk, totals: _apply_votes(chunk, totals, settings), TEMPLATES_SCHEMA
    )


def _parse_lines(
    settings: TemplateSettings, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Emit one row per non-blank line with its ``leaf``, a hash of its masked words (``line``) and their ``codes``."""
    for batch in text_slices(batches):
        split_texts = pc.split_pattern(batch["text"].fill_null(""), "\n")
        row_indices, line_numbers = expand_row_indices(
            split_texts.value_lengths().to_numpy()
        )
        word_hashes, offsets = _mask_numeric_words(split_texts.flatten())
        n_words = np.diff(offsets)
        _, word_positions = expand_row_indices(n_words)
        prefix_offsets = lengths_to_offsets(np.minimum(n_words, settings.leading_words))
        leaf_ids = mix64(
            hash_rows(
                word_hashes[word_positions < settings.leading_words], prefix_offsets
            )
            + n_words.view(np.uint64)
        )
        sketches = (
            Similarity().bit_sketches(batch["text"])
            if settings.spare_copies
            else np.zeros(len(batch), np.int64)
        )
        columns = {
            "doc_id": batch["doc_id"].take(row_indices),
            "text_hash": batch["text_hash"].take(row_indices),
            "sketch": sketches[row_indices],
            "line_no": line_numbers.astype(np.int32),
            "leaf": leaf_ids.view(np.int64),
            "line": hash_rows(word_hashes, offsets).view(np.int64),
            "n_words": n_words,
            "codes": pack_binary(word_hashes.astype(WORD_CODE_DTYPE), offsets),
        }
        yield pa.record_batch(columns).filter(n_words > 0)


def _mask_numeric_words(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and per-line offsets, mapping words that contain a digit to :data:`MASKED_NUMBER`.

    Lines in which over half the words contain a digit, such as rows of a numeric table, are not masked.
    """
    data, byte_offsets = unpack_binary(lines)
    starts, lengths = word_spans(data, byte_offsets)
    word_offsets = np.searchsorted(starts, byte_offsets)
    digit_indices = np.flatnonzero((data >= ord("0")) & (data <= ord("9")))
    is_number = np.zeros(len(starts), bool)
    is_number[np.searchsorted(starts, digit_indices, side="right") - 1] = True
    is_prose = 2 * np.diff(lengths_to_offsets(is_number)[word_offsets]) <= np.diff(
        word_offsets
    )
    is_masked = is_number & np.repeat(is_prose, np.diff(word_offsets))
    return (
        np.where(is_masked, MASKED_NUMBER, hash_spans(data, starts, lengths)),
        word_offsets,
    )


def _rebatch_by_leaf(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no leaf spans multiple batches. The input must be sorted by leaf."""
    carryover = []
    for batch in text_slices(batches, "codes"):
        batch = pa.concat_batches([*carryover, batch])
        leaf_ids = batch["leaf"].to_numpy()
        last_leaf_start = np.searchsorted(leaf_ids, leaf_ids[-1])
        yield batch.slice(0, last_leaf_start)
        carryover = [batch.slice(last_leaf_start)]
    yield from carryover


def _vote_in_task(
    settings: TemplateSettings, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_leaf(batches):
        batch = batch.filter(run_starts(batch["line"].to_numpy()))
        is_leaf_start = run_starts(batch["leaf"].to_numpy())
        batch = batch.filter(~(is_leaf_start & np.roll(is_leaf_start, -1)))
        if not len(batch):
            continue
        codes, offsets = unpack_binary(batch["codes"], WORD_CODE_DTYPE)
        leaf_ids = batch["leaf"].to_numpy()
        line_indices, word_positions = expand_row_indices(np.diff(offsets))
        leaf_position_ids = (
            offsets[np.searchsorted(leaf_ids, leaf_ids)][line_indices] + word_positions
        )
        _, choice_indices, votes = np.unique(
            leaf_position_ids * WILDCARD + codes,
            return_inverse=True,
            return_counts=True,
        )
        yield _build_templates(batch, codes, votes[choice_indices], offsets, settings)


def _encode_choices(chunk: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Encode each word's position and code as a single integer. Return these values and the per-line offsets."""
    codes, offsets = unpack_binary(chunk["codes"].combine_chunks(), WORD_CODE_DTYPE)
    return expand_row_indices(np.diff(offsets))[1] * WILDCARD + codes, offsets


def _count_votes(key: tuple[pa.Scalar, ...], chunk: pa.Table) -> pa.Table:
    choices, votes = np.unique(_encode_choices(chunk)[0], return_counts=True)
    leaf_ids, chunk_ids = (pa.repeat(value, len(choices)) for value in key)
    return pa.table(
        {"leaf": leaf_ids, "chunk": chunk_ids, "choice": choices, "votes": votes}
    )


def _apply_votes(
    chunk: pa.Table, totals: pa.Table, settings: TemplateSettings
) -> pa.Table:
    choices, offsets = _encode_choices(chunk)
    votes = totals["votes"].to_numpy()[
        find_indices(choices, totals["choice"].to_numpy())
    ]
    return pa.table(
        _build_templates(
            pa.concat_batches(chunk.to_batches()),
            choices % WILDCARD,
            votes,
            offsets,
            settings,
        )
    )


def _build_templates(
    lines: pa.RecordBatch,
    codes: np.ndarray,
    votes: np.ndarray,
    offsets: np.ndarray,
    settings: TemplateSettings,
) -> pa.RecordBatch:
    """Return the template hash of each line that has a variable field.

    A line's baseline is the lowest vote count among the words that must stay constant. Words with at most half that
    many votes become wildcards.
    """
    n_words = np.diff(offsets)
    line_indices, _ = expand_row_indices(n_words)
    n_trailing_words = np.maximum(n_words - settings.leading_words, 0)
    max_variable_words = np.minimum(
        n_trailing_words
        - np.ceil(settings.constant_share * n_trailing_words).astype(np.int64),
        n_words - 1,
    )
    baseline_votes = votes[np.lexsort((votes, line_indices))][
        offsets[:-1] + max_variable_words
    ]
    is_variable = 2 * votes <= baseline_votes[line_indices]
    template_hashes = hash_rows(
        np.where(is_variable, WILDCARD, codes.astype(np.int64)), offsets
    ).view(np.int64)
    templates = pa.record_batch(
        {"line": lines["line"], "template": template_hashes ^ lines["leaf"].to_numpy()}
    )
    return templates.filter(np.logical_or.reduceat(is_variable, offsets[:-1]))
