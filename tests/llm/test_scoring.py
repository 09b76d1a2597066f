"""Test both language models against reference implementations, on synthetic documents."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from policymart.llm.scoring import score_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    lower,
    random_words,
    with_extra_columns,
    words,
)


def count_ngrams(text, order):
    data = b"\xff" * order + lower(text).encode() + b"\xff"
    return Counter((data[i - order : i], data[i]) for i in range(order, len(data)))


def train(texts, order):
    counts_by_context = defaultdict(Counter)
    for text in texts:
        for (context, byte), count in count_ngrams(text, order).items():
            for backoff in range(order + 1):
                counts_by_context[context[backoff:]][byte] += count
    return counts_by_context


def probability(counts_by_context, context, byte):
    escape_prob, excluded = 1.0, set()
    for backoff in range(len(context) + 1):
        candidates = {
            b: n
            for b, n in counts_by_context[context[backoff:]].items()
            if b not in excluded
        }
        total = sum(candidates.values()) + len(candidates)
        if byte in candidates:
            return escape_prob * candidates[byte] / total
        if candidates:
            escape_prob *= len(candidates) / total
            excluded |= set(candidates)
    return escape_prob / (256 - len(excluded))


def is_training(doc_id):
    return doc_id is not None and doc_id % 3 != 0


def expected_rows(rows, order):
    training_texts = [text for doc_id, text in rows if is_training(doc_id)]
    counts_by_context = train(training_texts, order)
    unigram_counts = Counter(
        token for text in training_texts for token in [*words(lower(text)), None]
    )
    total = unigram_counts.total()
    for doc_id, text in rows:
        frequencies = [unigram_counts[token] for token in [*words(lower(text)), None]]
        base_score = sum(
            math.log10((n + 1) / (total + len(unigram_counts) + 1)) for n in frequencies
        )
        ngram_counts = count_ngrams(text, order).items()
        score = sum(
            count * math.log10(probability(counts_by_context, *ngram))
            for ngram, count in ngram_counts
        )
        yield doc_id, is_training(doc_id), len(frequencies), sum(
            map(bool, frequencies)
        ), total, base_score, score


def test_reference_model_probabilities_sum_to_one():
    counts_by_context = train(["abracadabra", "abba"], 2)
    for context in (b"ab", b"ca", b"zb", b"zz"):
        assert sum(
            probability(counts_by_context, context, byte) for byte in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize("order, broadcast_keys", [(4, 2**19), (2, 0), (6, 100)])
def test_scores_match_reference_regardless_of_broadcast_limit(
    spark, order, broadcast_keys
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(random_words(n, 30)).title() for n in range(20)),
        "ab " * 100_000,
    ]
    rows = [*enumerate(texts), (10, texts[10]), (None, "no id")]
    docs = with_extra_columns(documents(spark, rows))
    scored_rows = score_documents(
        docs, col("doc_id") % 3 != 0, order, broadcast_keys
    ).collect()
    actual, expected = (
        sorted(results, key=lambda row: repr(row[0]))
        for results in (scored_rows, expected_rows(rows, order))
    )
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row[:5] == expected_row[:5] and actual_row[5:7] == pytest.approx(
            expected_row[5:], rel=1e-9
        )


def test_held_out_text_has_lower_bits_per_byte_than_shuffled_text(spark):
    text = " ".join(random_words(0, 200))
    shuffled = "".join(random.Random(0).sample(text, len(text)))
    rows = [
        (-2, text),
        (-1, shuffled),
        *((n, " ".join(random_words(n, 500))) for n in range(1, 30)),
    ]
    scored_rows = (
        score_documents(documents(spark, rows), col("doc_id") > 0)
        .orderBy("doc_id")
        .take(2)
    )
    assert scored_rows[0].bits_per_byte < 2 < 4 < scored_rows[1].bits_per_byte


def test_untrained_model_scores_eight_bits_per_byte(spark):
    (row,) = score_documents(documents(spark, [(1, "é a")]), lit(False)).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0)
    assert row.bits_per_byte == pytest.approx(8)
    assert score_documents(documents(spark, []), lit(True)).collect() == []
