"""Test repeated passage removal against a brute-force n-gram index, on synthetic documents."""

import random

import pytest

from policymart.llm.repeats import strip_repeated_spans, find_repeats, remove_repeats
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sorted_rows,
    random_words,
    check_and_collect_texts,
    with_extra_columns,
    words,
)
from tests.plans import settings

SINGLE_ROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}


def brute_force_remove_repeats(rows, width):
    def get_ngrams(text):
        tokens = words(text)
        return [tuple(tokens[i : i + width]) for i in range(len(tokens) - width + 1)]

    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for ngram in get_ngrams(text):
            first_doc_ids.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        indexed_ngrams = [] if doc_id is None else enumerate(get_ngrams(text))
        removed_positions = {
            i + n
            for i, ngram in indexed_ngrams
            if first_doc_ids[ngram] < doc_id
            for n in range(width)
        }
        yield doc_id, len(removed_positions), [
            word for n, word in enumerate(words(text)) if n not in removed_positions
        ]


def assert_matches_brute_force(spark, rows, width):
    stripped_rows = strip_repeated_spans(documents(spark, rows), width).collect()
    actual = (
        (row.document.doc_id, row.n_removed, words(row.text)) for row in stripped_rows
    )
    assert sorted_rows(actual) == sorted_rows(brute_force_remove_repeats(rows, width))


@pytest.mark.parametrize(
    "batches", [{}, SINGLE_ROW_BATCH_CONF], ids=["shared slabs", "separate slabs"]
)
def test_matches_brute_force_at_all_alignments_and_boundary_lengths(spark, batches):
    word_lists = []
    for shift in range(27):
        passage = random_words(shift, 49 + shift % 3)
        word_lists += [
            random_words(100 + shift, shift) + passage + ["a"],
            ["b"] * (shift % 2) + passage,
        ]
    anchor = random_words(200, 25)
    prefix = random_words(201, 20)
    suffix = random_words(202, 20)
    word_lists += [
        anchor,
        ["c"] * 5 + prefix + anchor + suffix,
        prefix + anchor + suffix,
    ]
    word_lists += [
        ["same"] * 200,
        ["same"] * 120,
        random_words(203, 60) * 3,
        *[random_words(204, 30_000)] * 2,
    ]
    rows = list(enumerate([*map(" ".join, word_lists), *EDGE_CASE_TEXTS], -5))
    shared_text = " ".join(random_words(205, 70))
    rows += [
        (500, shared_text),
        (500, shared_text),
        (501, shared_text),
        (501, f"x {shared_text} y"),
        (None, shared_text),
    ]
    with settings(spark, batches):
        assert_matches_brute_force(spark, rows, 50)


@pytest.mark.parametrize("width", [1, 9, 12])
def test_matches_brute_force_on_dense_random_repeats(spark, width):
    rng = random.Random(width)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randrange(60)))) for n in range(40)]
    with settings(spark, SINGLE_ROW_BATCH_CONF):
        assert_matches_brute_force(spark, rows, width)


def test_reports_repeat_as_single_maximal_span(spark):
    passage = " ".join(random_words(1, 333))
    docs = documents(spark, [(1, f"a {passage}"), (2, f"b c {passage} d")])
    (row,) = find_repeats(docs).collect()
    assert (row.doc_id, row.spans) == (2, [(2, 335)])


def test_removes_only_the_repeated_passage(spark):
    passage = " ".join(random_words(1, 60))
    unchanged_rows = [(1, f" {passage}\n"), (4, None), (5, ""), (None, passage)]
    rows = [*unchanged_rows, (2, f"Título:\n\n{passage}\n\nthe\tend "), (3, passage)]
    docs = with_extra_columns(documents(spark, rows))
    assert check_and_collect_texts(remove_repeats(docs), docs) == sorted_rows(
        [*unchanged_rows, (2, "Título:\n\nthe\tend ")]
    )


def test_repeat_removal_handles_empty_input(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
