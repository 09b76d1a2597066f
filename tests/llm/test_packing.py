"""Test best-fit packing against a list-based reference and by round trip on synthetic documents."""

import random
from collections import Counter

import numpy as np
import pytest

from policymart.llm.queries import WORD_TOKENIZER, word_token_pieces
from policymart.llm.tokens.encoding import JsonEncoder, tokenizer_file
from policymart.llm.tokens.packing import (
    OpenBins,
    build_sequences,
    split_into_pieces,
    pack_pieces,
)
from policymart.sources.tables import literal_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sorted_rows,
    random_words,
    with_extra_columns,
)
from tests.llm.test_token_files import encode_with_reference_tokenizer


@pytest.mark.parametrize("limit", [1, 3, 1000])
def test_selects_best_fit_bin_and_closes_fullest_at_limit(limit):
    rng = random.Random(limit)
    bins = OpenBins(100, limit)
    open_fills = []
    fill_by_bin = {}
    for length in (rng.randint(1, 100) for _ in range(2000)):
        fill = max((used for used in open_fills if used + length <= 100), default=0)
        if fill:
            open_fills.remove(fill)
        elif len(open_fills) == limit and length < 100:
            open_fills.remove(max(open_fills))
        if fill + length < 100:
            open_fills.append(fill + length)
        bin_id, offset = bins.place(length)
        assert (
            offset == fill == fill_by_bin.get(bin_id, 0)
            and bins.open == len(open_fills) <= limit
        )
        fill_by_bin[bin_id] = offset + length
    with pytest.raises(ValueError):
        bins.place(101)


def test_sequences_contain_each_piece_once_without_gaps(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        *(" ".join(random_words(n, n**2)) for n in range(40)),
    ]
    rows = [
        *enumerate(texts),
        (3, "one"),
        (None, "no id"),
        (99, " ".join(random_words(0, 20_000))),
    ]
    encoder = JsonEncoder(tokenizer_file(WORD_TOKENIZER))
    pieces = split_into_pieces(
        with_extra_columns(documents(spark, rows)), encoder, end_id=0, capacity=64
    )
    packed = pack_pieces(pieces, capacity=64, open_bins=16, stream_pieces=500)
    sequences = {row.sequence_id: row for row in build_sequences(packed).collect()}
    assert all(4 * row.length == len(row.ids) <= 4 * 64 for row in sequences.values())

    def read_token_ids(row):
        return np.frombuffer(
            sequences[row.sequence_id].ids, "<u4", row.length, 4 * row.offset
        )

    actual = [
        (row.doc_id, row.piece, row.start, read_token_ids(row).tolist())
        for row in packed.collect()
    ]
    expected = [
        (doc_id, start // 64, start, [*ids, 0][start : start + 64])
        for (doc_id, _), ids in zip(
            rows,
            encode_with_reference_tokenizer(WORD_TOKENIZER, (text for _, text in rows)),
        )
        for start in range(0, len(ids) + 1, 64)
    ]
    assert sorted_rows(actual) == sorted_rows(expected)
    assert sum(row.length for row in sequences.values()) == sum(
        len(row[3]) for row in expected
    )


def test_sequence_count_is_near_optimal(spark):
    lengths = np.random.default_rng(0).lognormal(6.2, 1, 40_000).astype(int) % 2048 + 1
    rows = [(n, 0, length) for n, length in enumerate(lengths.tolist())]
    packed = pack_pieces(
        literal_table(spark, rows, "doc_id long, piece int, length long")
    )
    assert (
        packed.select("sequence_id").distinct().count() < 1.002 * lengths.sum() / 2048
    )


def test_duplicate_ids_are_distributed_across_packers(spark):
    rows = [(7, 0, 10)] * 1000 + [(n, 0, 10) for n in range(100, 2100)]
    pieces = literal_table(spark, rows, "doc_id long, piece int, length long")
    packed = pack_pieces(pieces, capacity=64, stream_pieces=100).collect()
    assert sorted_rows(row[:3] for row in packed) == sorted_rows(rows)
    assert len({(row.sequence_id, row.offset) for row in packed}) == len(rows)
    assert max(Counter(row.sequence_id >> 32 for row in packed).values()) <= 200


def test_packing_of_distinct_documents_is_independent_of_partitioning(spark):
    rows = [(n, 0, n % 64 + 1) for n in range(1000)]
    pieces = literal_table(spark, rows, "doc_id long, piece int, length long")
    single_partition, multi_partition = (
        pack_pieces(pieces.repartition(n), 64, stream_pieces=100) for n in (1, 5)
    )
    assert sorted_rows(single_partition.collect()) == sorted_rows(
        multi_partition.collect()
    )


def test_empty_input_returns_no_pieces(spark):
    assert pack_pieces(word_token_pieces(documents(spark, []))).collect() == []
