"""Quality filtering with statistically calibrated thresholds (Learn then Test; Angelopoulos et al., 2021).

Every rule has a grid of thresholds from lenient to strict, fixed before any label is seen. A *level* selects the same
grid position for all rules and rejects documents that violate any of those thresholds. For each stratum and level, an
exact binomial test on the labelled clean documents checks whether the false rejection rate could exceed the limit. The
levels are nested, so testing them in order needs no correction, and a Bonferroni correction covers the strata. With the
stated confidence, all passing levels meet the limit in all strata simultaneously, so the best one can be selected.

All logic uses DataFrame expressions; no Python runs on the executors.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import log, log1p, pi
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    concat_ws,
    exp,
    explode,
    expr,
    factorial,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    length,
    lit,
    min_by,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from tillstar.llm.steps import broadcast_if_small, working_space, wrap_in_struct
from tillstar.llm.words import WORD_PATTERN, split_words
from tillstar.sources.workspace import save

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

BASE_METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


class QualityRule(NamedTuple):
    """A SQL expression over text metrics, with its most lenient and strictest thresholds. Null values always pass."""

    name: str
    value: str
    lenient: float
    strict: float


RULES = (
    QualityRule("symbols", "try_divide(n_symbols, n_words)", lenient=1.0, strict=0.05),
    QualityRule(
        "capitals", "try_divide(n_capitals, word_chars)", lenient=0.8, strict=0.1
    ),
    QualityRule(
        "non_letters", "try_divide(n_non_letters, word_chars)", lenient=0.8, strict=0.2
    ),
    QualityRule(
        "repeated_lines", "try_divide(n_dup_lines, n_lines)", lenient=0.9, strict=0.2
    ),
    QualityRule(
        "long_words", "try_divide(word_chars, n_words)", lenient=20.0, strict=8.0
    ),
    QualityRule(
        "short_words", "try_divide(word_chars, n_words)", lenient=1.5, strict=3.5
    ),
    QualityRule(
        "small_vocabulary",
        "try_divide(ln(n_distinct_words), ln(n_words))",
        lenient=0.5,
        strict=0.9,
    ),
)


@dataclass(frozen=True)
class QualitySettings:
    """Configuration for the quality rules and their false rejection guarantee.

    Attributes:
        stratum: Column to stratify by. Each value, including null, gets its own level and guarantee.
        max_false_rejection: Maximum fraction of a stratum's clean documents that its level may reject, among those
            that pass the base checks.
        confidence: Probability that the bound holds in all strata, assuming the labelled documents are a random sample.
        levels: Number of strictness levels, at least 2.
    """

    stratum: str = "lang"
    max_false_rejection: float = 0.05
    confidence: float = 0.95
    rules: Sequence[QualityRule] = RULES
    levels: int = 20


def calibrate(
    documents: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> DataFrame:
    """Return the best certified ``level`` for each ``stratum`` that has one, with its counts and ``p_value``.

    ``labels`` maps ``doc_id`` to ``quality``: 1 for clean, 0 for junk and null for unlabelled. Duplicate texts count
    once, as clean if any of their labels is clean. The certified level with the fewest errors on the labels is chosen,
    with ties going to the most lenient. Strata with too few clean labels are omitted.
    """
    with working_space(documents.sparkSession) as materialize:
        non_null_labels = labels.filter(isnotnull("quality"))
        doc_labels = materialize(
            non_null_labels.groupBy("doc_id").agg(
                bool_or(col("quality") == 1).alias("clean")
            )
        )
        texts = documents.select(
            "doc_id", "text", col(settings.stratum).alias("stratum")
        )
        with_metrics = texts.join(broadcast_if_small(doc_labels), "doc_id").select(
            "*", _text_metrics(col("text"))
        )
        strictest_passed = size(
            F.filter(
                _levels(settings),
                lambda level: size(_violated_rules(level, settings)) == 0,
            )
        )
        distinct = (
            with_metrics.filter(~_fails_base_checks())
            .groupBy("stratum", xxhash64("text"))
            .agg(
                bool_or("clean").alias("clean"), F.min(strictest_passed).alias("passed")
            )
        )
        level_counts = materialize(
            _rejection_counts(
                distinct.groupBy("stratum", "clean", "passed").count(), settings
            )
        )

        n_strata = max(1, level_counts.row_count // settings.levels)
        risk = settings.max_false_rejection
        candidates = level_counts.rows.filter(
            col("clean_rejected") < risk * col("clean_labels")
        )
        tested = candidates.withColumn(
            "p_value", binomial_cdf(col("clean_rejected"), col("clean_labels"), risk)
        )
        certified = tested.filter(
            col("p_value") <= (1 - settings.confidence) / n_strata
        )
        errors = col("clean_rejected") + col("junk_labels") - col("junk_rejected")
        best = min_by(struct(tested.columns[1:]), struct(errors, "level")).alias("best")
        return save(
            certified.groupBy("stratum").agg(best).select("stratum", "best.*")
        ).rows


def evaluate_quality(
    documents: DataFrame,
    levels: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> DataFrame:
    """Return each row's ``doc_id``, text metrics and ``kept`` flag, using the levels from :func:`calibrate`.

    ``base_failed`` is true if a text has fewer than 20 words (including null or empty text) or over 30% of its words
    fall in repeated 8-grams. ``broken_rules`` lists the rules violated at its ``level``; a value equal to the threshold
    passes. Strata without a level have no guarantee, so only the base checks apply. Rows are evaluated independently,
    even if their ids are null or duplicated.
    """
    result_columns = ["base_failed", "kept", "level", "broken_rules"]
    return _with_quality_flags(documents, levels, settings).select(
        "row.doc_id", *BASE_METRICS, *result_columns
    )


def keep_good(
    documents: DataFrame,
    levels: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> DataFrame:
    """Return the rows kept by :func:`evaluate_quality`, preserving all columns."""
    return (
        _with_quality_flags(documents, levels, settings).filter("kept").select("row.*")
    )


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Compute ``P(X <= successes)`` by summing the binomial terms directly.

    By Hoeffding's inequality, tail terms further out than ``10 * sqrt(trials)`` are negligible in double precision.
    They are skipped, so even billions of labels need only a million terms.
    """
    mean = trials * probability
    margin = 10 * sqrt(trials)
    lower = greatest(floor(least(successes, mean) - margin), lit(0))
    upper = least(successes, ceil(mean + margin))

    def add_term(total: Column, k: Column) -> Column:
        log_coefficient = (
            _log_factorial(trials) - _log_factorial(k) - _log_factorial(trials - k)
        )
        return total + exp(
            log_coefficient + k * log(probability) + (trials - k) * log1p(-probability)
        )

    return aggregate(sequence(lower, upper), lit(0.0), add_term)


def _log_factorial(number: Column) -> Column:
    """Compute ``log(n!)``, using Stirling's series (accurate to 12 digits) when the factorial overflows 64 bits."""
    n = number.cast("double")
    series = (
        n * F.log(n)
        - n
        + F.log(2 * pi * n) / 2
        + 1 / (12 * n)
        - 1 / (360 * n**3)
        + 1 / (1260 * n**5)
    )
    return when(number <= 20, F.log(factorial(number.cast("int")))).otherwise(series)


def _with_quality_flags(
    documents: DataFrame, levels: DataFrame, settings: QualitySettings
) -> DataFrame:
    with_metrics = wrap_in_struct(documents).select(
        "row", _text_metrics(col("row.text"))
    )
    same_stratum = col("row")[settings.stratum].eqNullSafe(col("stratum"))
    return (
        with_metrics.join(levels.select("stratum", "level"), same_stratum, "left")
        .withColumns(
            {
                "base_failed": _fails_base_checks(),
                "broken_rules": _violated_rules(col("level"), settings),
            }
        )
        .withColumn("kept", ~col("base_failed") & (size("broken_rules") == 0))
    )


def _fails_base_checks() -> Column:
    return (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )


def _levels(settings: QualitySettings) -> Column:
    return sequence(lit(1), lit(settings.levels))


def _violated_rules(level: Column, settings: QualitySettings) -> Column:
    def is_violated(rule: QualityRule) -> Column:
        threshold = rule.lenient + (rule.strict - rule.lenient) * (level - 1) / (
            settings.levels - 1
        )
        return (
            expr(rule.value) > threshold
            if rule.strict < rule.lenient
            else expr(rule.value) < threshold
        )

    return array_compact(
        array(*(when(is_violated(rule), rule.name) for rule in settings.rules))
    )


def _rejection_counts(histogram: DataFrame, settings: QualitySettings) -> DataFrame:
    """Count the clean and junk texts, both total and rejected, for each stratum and level."""
    clean = col("clean")
    rejected = col("level") > col("passed")
    conditions = {
        "clean_labels": clean,
        "clean_rejected": clean & rejected,
        "junk_labels": ~clean,
        "junk_rejected": ~clean & rejected,
    }
    counts = (
        F.sum(when(cond, col("count")).otherwise(0)).alias(name)
        for name, cond in conditions.items()
    )
    return (
        histogram.withColumn("level", explode(_levels(settings)))
        .groupBy("stratum", "level")
        .agg(*counts)
    )


def _text_metrics(text: Column) -> Column:
    """Compute all text metrics in a single-row generator, so downstream filters cannot make Spark recompute them."""
    text = coalesce(text, lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_counts(parts: Column) -> Column:
        counts = {
            "n_words": size(parts.words),
            "word_chars": length(concat_ws("", parts.words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(parts.lines) - size(array_distinct(parts.lines)),
            "n_repeat_words": _count_repeated_words(parts.words),
            "n_lines": size(parts.lines),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_non_letters": regexp_count(text, lit(r"[^\p{L}\p{M}\s]")),
            "n_distinct_words": size(array_distinct(parts.words)),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    return inline(
        transform(
            array(struct(split_words(text).alias("words"), lines.alias("lines"))),
            compute_counts,
        )
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    A cheap hash check rules out repeats in most texts. The n-grams themselves are compared only for the rest.
    """
    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)

    def get_ngram(start: Column) -> list[Column]:
        return [get(words, start + step) for step in range(REPEAT_WINDOW)]

    def find_repeat_starts(ordered: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            return (item.words == get(ordered, index - 1).words) | (
                item.words == get(ordered, index + 1).words
            )

        return sort_array(F.filter(ordered, is_duplicate).start)

    def count_covered_words(positions: Column) -> Column:
        increments = transform(
            positions,
            lambda pos, i: least(pos - get(positions, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    hashes = transform(starts, lambda start: xxhash64(*get_ngram(start)))
    ngrams = transform(
        starts,
        lambda i: struct(
            concat_ws(" ", *get_ngram(i)).alias("words"), i.alias("start")
        ),
    )
    return (
        when(size(words) <= REPEAT_WINDOW, 0)
        .when(size(array_distinct(hashes)) == size(words) - (REPEAT_WINDOW - 1), 0)
        .otherwise(
            _evaluate_once(
                _evaluate_once(sort_array(ngrams), find_repeat_starts),
                count_covered_words,
            )
        )
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it."""
    return transform(array(value), func)[0]
