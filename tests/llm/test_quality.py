import random
import re
from collections import Counter
from fractions import Fraction
from math import comb

import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, lit, xxhash64

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    generate_text,
    create_partitioned_df,
    with_conflicting_columns,
    words,
)
from tests.support.compare import to_multiset, rows_of
from tillstar.llm.jobs import quality_verdicts, read_corpus_table
from tillstar.llm.quality import (
    BASE_METRICS,
    binomial_cdf,
    calibrate,
    evaluate_quality,
    keep_good,
)

LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})


def compute_reference_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = len(
        {
            start + step
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for step in range(8)
        }
    )
    symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(tokens) < 20 or 100 * repeated > 30 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbols,
        len(lines) - len(set(lines)),
        repeated,
        failed,
    )


def test_applies_only_base_rule_without_labels(spark):
    rng = random.Random(1)
    phrase = generate_text(0, 15)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 19),
        generate_text(1, 20),
        "a " * 8,
        "a " * 9,
        "#*$%&|<> @",
        generate_text(2, 40_000, vocabulary=4),
    ]
    texts += [
        f"{phrase} {generate_text(3, filler_length)} {phrase}"
        for filler_length in (69, 70)
    ]
    texts += [
        "".join(rng.choices(["a ", "b ", "a\n", "\n"], [9, 3, 1, 1], k=60))
        for _ in range(40)
    ]
    rows = [*enumerate(texts), (None, texts[9]), (9, texts[9])]
    docs_df = with_conflicting_columns(
        create_corpus_df(spark, rows), "n_words", "kept", "level", "stratum", "clean"
    )
    thresholds_df = calibrate(docs_df, create_partitioned_df(spark, [], LABELS_SCHEMA))
    expected = [
        (
            doc_id,
            *compute_reference_metrics(text),
            not compute_reference_metrics(text)[-1],
        )
        for doc_id, text in rows
    ]
    assert rows_of(
        evaluate_quality(docs_df, thresholds_df),
        "doc_id",
        *BASE_METRICS,
        "base_failed",
        "kept",
    ) == to_multiset(expected)
    passing_rows = [
        row for row in docs_df.collect() if not compute_reference_metrics(row.text)[-1]
    ]
    assert rows_of(keep_good(docs_df, thresholds_df)) == to_multiset(passing_rows)
    assert evaluate_quality(create_corpus_df(spark, []), thresholds_df).count() == 0


@pytest.mark.parametrize(
    "successes, trials", [(0, 0), (0, 59), (3, 200), (200, 200), (900, 20_000)]
)
def test_binomial_cdf_matches_exact_value(spark, successes, trials):
    exact = Fraction(
        sum(comb(trials, k) * 19 ** (trials - k) for k in range(successes + 1)),
        20**trials,
    )
    (value,) = (
        spark.range(1).select(binomial_cdf(lit(successes), lit(trials), 0.05)).first()
    )
    assert value == pytest.approx(float(exact), rel=1e-9)


def test_binomial_cdf_scales_to_billions_of_labels(spark):
    (cdf_at_mean,) = (
        spark.range(1)
        .select(binomial_cdf(lit(200_000_000), lit(4_000_000_000), 0.05))
        .first()
    )
    assert cdf_at_mean == pytest.approx(0.5, abs=1e-3)


def test_calibrates_thresholds_per_stratum(spark):
    def generate_with_symbols(seed, num_symbols):
        return f"{generate_text(seed, 100)}{'#' * num_symbols}"

    # With five strata, the minimum sample size is 90 clean texts: 0.95 ** 90 < 0.05 / 5 < 0.95 ** 89.
    clean_by_lang = {
        None: [generate_with_symbols(n, 0) for n in range(90)],
        "few": [generate_with_symbols(n, 0) for n in range(89)],
        "copies": [generate_with_symbols(0, 0)] * 200,
        "code": [generate_with_symbols(n, 60) for n in range(200)],
        "mixed": [generate_with_symbols(n, 60 * (n < 8)) for n in range(200)],
    }
    rows = [(text, lang, 1) for lang, texts in clean_by_lang.items() for text in texts]
    rows += [
        (generate_with_symbols(n, num_symbols), lang, 0)
        for lang in clean_by_lang
        for num_symbols in (50, 150)
        for n in range(30)
    ]
    docs_df = create_corpus_df(
        spark, [(n, text, lang) for n, (text, lang, _) in enumerate(rows)]
    )
    thresholds_df = calibrate(
        docs_df,
        create_partitioned_df(
            spark,
            [*((n, row[2]) for n, row in enumerate(rows)), (0, None)],
            LABELS_SCHEMA,
        ),
    )
    assert rows_of(
        thresholds_df, "stratum", "clean_rejected", "junk_rejected"
    ) == to_multiset([(None, 0, 60), ("code", 0, 30), ("mixed", 0, 30)])
    results_df = evaluate_quality(docs_df, thresholds_df)
    rejected = results_df.where("NOT kept").collect()
    assert Counter(rows[row.doc_id][1:] for row in rejected) == {
        (None, 0): 60,
        ("code", 0): 30,
        ("mixed", 0): 30,
    }
    assert all("symbols" in row.broken_rules for row in rejected)
    assert not re.search(
        "Python|Pandas|Arrow",
        results_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_error_rate_bounds_hold_on_held_out_labels(spark, large_sample_dir):
    docs_df, labels_df = (
        read_corpus_table(spark, large_sample_dir, name)
        for name in ("documents", "labels")
    )
    is_calibration = xxhash64("doc_id") > 0
    results_df = evaluate_quality(
        docs_df.join(labels_df.where(~is_calibration), "doc_id"),
        calibrate(docs_df, labels_df.where(is_calibration)),
    )
    labelled_df = (
        results_df.where("NOT base_failed")
        .join(labels_df, "doc_id")
        .join(docs_df, "doc_id")
    )
    for _, quality, pass_rate in (
        labelled_df.groupBy("lang", "quality")
        .agg(avg(col("kept").cast("int")))
        .collect()
    ):
        assert pass_rate >= 0.95 if quality else pass_rate <= 0.05


def test_sample_document_metrics_match_reference(spark, sample_dir):
    documents = read_corpus_table(spark, sample_dir, "documents").collect()
    actual = rows_of(
        quality_verdicts(spark, sample_dir), "doc_id", *BASE_METRICS, "base_failed"
    )
    assert actual == to_multiset(
        (row.doc_id, *compute_reference_metrics(row.text)) for row in documents
    )
