import random
import re
from collections import defaultdict
from math import ceil

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support.compare import to_multiset, rows_of
from tillstar.llm import steps
from tillstar.llm.jobs import read_corpus_table, texts_without_boilerplate
from tillstar.llm.line_templates import (
    TemplateSettings,
    drop_recurring_lines,
    report_recurring_lines,
)


def mask_numbers(line):
    tokens = words(line)
    number_flags = [bool(re.search("[0-9]", token)) for token in tokens]
    is_prose = 2 * sum(number_flags) <= len(tokens)
    return tuple(
        " number" if is_number and is_prose else token
        for token, is_number in zip(tokens, number_flags)
    )


def compute_reference_result(texts, settings):
    leaves = defaultdict(set)
    template_by_line = {(): None}
    doc_ids_by_template = defaultdict(set)
    parsed = {
        doc_id: [mask_numbers(line) for line in text.split("\n")]
        for doc_id, text in texts.items()
    }
    for line in {line for lines in parsed.values() for line in lines if line}:
        leaves[len(line), line[: settings.leading_words]].add(line)
    for (length, prefix), lines in leaves.items():
        for line in lines:
            counts = [
                sum(other[pos] == word for other in lines)
                for pos, word in enumerate(line)
            ]
            min_constant_words = len(prefix) + ceil(
                settings.constant_share * (length - len(prefix))
            )
            baseline = sorted(counts, reverse=True)[min_constant_words - 1]
            template_by_line[line] = tuple(
                None if 2 * count <= baseline else word
                for word, count in zip(line, counts)
            )
    for doc_id, lines in parsed.items():
        for line in filter(None, lines):
            doc_ids_by_template[template_by_line[line]].add(doc_id)
    for doc_id, lines in parsed.items():
        doc_ids_per_line = [
            doc_ids_by_template[template_by_line[line]] for line in lines
        ]
        recurring = [
            n
            for n, ids in enumerate(doc_ids_per_line)
            if len(ids) >= settings.min_documents
        ]
        dropped = [
            n
            for n in recurring
            if not (settings.keep_first and doc_id == min(doc_ids_per_line[n]))
        ]
        yield doc_id, "\n".join(
            line for n, line in enumerate(texts[doc_id].split("\n")) if n not in dropped
        ), dropped


def test_lines_differing_by_name_or_number_share_a_template(spark):
    passage = generate_text(99, 60)
    names = ["ada", "bo", "cy", "ada", "ed", "flo"]
    bodies = [f"{generate_text(n, 30)}\n\n{n} {n + 1} {n + 2}" for n in range(6)]
    texts = [
        f"Posted by {name} on 2021-05-0{n}\n{bodies[n]}\n{passage} "
        for n, name in enumerate(names)
    ]
    cleaned_df = drop_recurring_lines(create_corpus_df(spark, enumerate(texts)))
    assert rows_of(cleaned_df, "doc_id", "text") == to_multiset(
        enumerate([texts[0], *bodies[1:]])
    )


@pytest.mark.parametrize(
    "settings",
    [
        TemplateSettings(),
        TemplateSettings(crowded_lines=1),
        TemplateSettings(
            crowded_words=400, min_documents=3, keep_first=False, leading_words=1
        ),
    ],
)
def test_small_and_oversized_leaves_match_reference(spark, session_settings, settings):
    session_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(5)

    def generate_line():
        original = generate_text(
            rng.randrange(12), rng.choice([0, 1, 2, 5, 9]), vocabulary=3
        ).split()
        fields = [f"v{rng.randrange(9)}", generate_text(rng.random(), 1)]
        return " ".join(
            rng.choice(fields) if rng.random() < 0.2 else word for word in original
        )

    texts = {n: "\n".join(generate_line() for _ in range(5)) for n in range(150)}
    result_df = report_recurring_lines(
        create_corpus_df(spark, texts.items()), settings
    ).orderBy("doc_id")
    assert result_df.collect() == list(compute_reference_result(texts, settings))


def test_preserves_text_and_columns_of_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "one"),
        (4, "Two WORDS"),
        (4, "other\ntext"),
        (20, "ab\n" * 30_000),
    ]
    docs_df = with_conflicting_columns(
        create_corpus_df(spark, rows), "dropped_lines", "text_hash", "line"
    )
    assert rows_of(drop_recurring_lines(docs_df)) == rows_of(docs_df)
    assert drop_recurring_lines(create_corpus_df(spark, [])).count() == 0


def test_drop_emptied_only_drops_documents_that_lose_all_words(
    spark, monkeypatch, session_settings
):
    monkeypatch.setattr(steps, "MAX_BROADCAST_BYTES", 0)
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    texts = ["same line", "same line\n \nsame line", "same line\nown", "", None]
    cleaned_df = drop_recurring_lines(
        create_corpus_df(spark, enumerate(texts)), drop_emptied=True
    )
    assert rows_of(cleaned_df, "doc_id", "text") == to_multiset(
        [(0, "same line"), (2, "own"), (3, ""), (4, None)]
    )


def test_spare_copies_preserves_near_duplicate_content_but_drops_other_shared_lines(
    spark,
):
    lines = [generate_text(n, 40) for n in range(6)]
    copies = [
        "\n".join(
            f"{line} edited" if n == pos else line for n, line in enumerate(lines)
        )
        for pos in range(8)
    ]
    texts = [
        f"{generate_text(50, 100)}\nfooter",
        *(f"{copy}\nfooter" for copy in copies),
        f"{lines[2]}\n{generate_text(51, 99)}",
        None,
    ]
    report_df = report_recurring_lines(
        create_corpus_df(spark, enumerate(texts)), TemplateSettings(spare_copies=True)
    )
    assert [row.dropped_lines for row in report_df.orderBy("doc_id").collect()] == [
        [],
        *[[6]] * 8,
        [0],
        [],
    ]


def test_sample_documents_match_reference(spark, sample_dir):
    texts = dict(
        read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = sorted(compute_reference_result(texts, TemplateSettings()))
    assert (
        texts_without_boilerplate(spark, sample_dir).orderBy("doc_id").collect()
        == expected
    )
