"""End-to-end tests for the predefined corpus queries and the pipeline."""

import hashlib
import zlib
from itertools import accumulate

import duckdb
import pytest

import corpus_pipeline
from policymart.llm import queries
from policymart.llm.definitions import sql_definition
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sorted_rows,
    random_words,
    with_extra_columns,
)
from tests.llm.test_secret_scan import known_shapes
from tests.llm.test_token_files import encode_with_reference_tokenizer


def read_texts(spark, data_dir):
    df = queries.read_table(spark, data_dir, "documents").select("doc_id", "text")
    return dict(sorted(df.collect()))


@pytest.fixture(scope="module")
def texts(spark, small_dir):
    return read_texts(spark, small_dir)


def checksum(ids):
    return zlib.crc32(b"".join(n.to_bytes(4, "little") for n in ids))


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_components,
        queries.quality_verdicts,
        queries.repeated_passage_removal,
    ],
)
def test_query_matches_its_sql_definition(spark, small_dir, query):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_dir}/documents.parquet").create_view(
            "documents"
        )
        actual_df = query(spark, small_dir)
        expected = connection.sql(sql_definition(query))
        assert actual_df.columns == expected.columns
        assert_same_rows(actual_df.collect(), expected.fetchall())


def test_secret_digests(spark, large_dir):
    texts = read_texts(spark, large_dir)
    findings = queries.secret_findings(spark, large_dir).collect()
    assert len(findings) == len(texts) and any(row.spans for row in findings)
    for row in findings:
        matches = known_shapes(texts[row.doc_id], whole_matches=True)
        spans = [f"{kind}:{start}:{end}" for start, end, kind in matches]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
        assert set(spans) <= set(row.spans.split(","))


def test_reported_assignment_span_starts_at_keyword(spark, tmp_path):
    # These are fake test credentials.
    text = f"😀 Token = '{'a' * 24}' secret=short AKIA{'Z' * 16}"
    documents(spark, [(1, text)]).write.parquet(str(tmp_path / "documents.parquet"))
    spans = "assign:2:35,hex:11:35,access:50:70"
    expected = (1, 1, 1, 1, hashlib.sha256(spans.encode()).hexdigest(), spans)
    assert queries.secret_findings(spark, str(tmp_path)).collect() == [expected]


def test_stored_token_checksums(spark, small_dir, texts):
    ids = [
        [*row, 1]
        for row in encode_with_reference_tokenizer(
            queries.WORD_TOKENIZER, texts.values()
        )
    ]
    expected = zip(
        texts, accumulate(map(len, ids), initial=0), map(len, ids), map(checksum, ids)
    )
    assert sorted(queries.stored_token_checksums(spark, small_dir).collect()) == list(
        expected
    )


def test_all_documents_round_trip_through_sentencepiece(spark, small_dir, texts):
    encoded_df = queries.sentence_piece_ids(spark, small_dir)
    assert encoded_df.filter("round_trip AND n_tokens > 0").count() == len(texts)


def test_holds_out_one_seventh_of_documents(spark, small_dir, texts):
    scored_df = queries.language_model_scores(spark, small_dir).select(
        "doc_id", "held_out"
    )
    assert dict(scored_df.collect()) == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts
    }


def test_pipeline_applies_every_stage(spark, tmp_path):
    first, second, third = (" ".join(random_words(seed, 100)) for seed in range(3))
    # This is a fake test password.
    input_texts = [
        first,
        f"{first} again",
        f"{first} {second}",
        f"{third} passwd=abcdef",
        *EDGE_CASE_TEXTS,
    ]
    docs = with_extra_columns(
        documents(spark, [*enumerate(input_texts, 1), (1, first), (None, None)])
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    expected_texts = {1: first, 3: second, 4: f"{third} passwd=[SECRET]"}
    ids = [
        [*row, 0]
        for row in encode_with_reference_tokenizer(
            queries.WORD_TOKENIZER, expected_texts.values()
        )
    ]
    packed_df = corpus_pipeline.run(spark, str(tmp_path)).select(
        "doc_id", "ids_crc32", "sequence_id"
    )
    assert sorted_rows(packed_df.collect()) == sorted_rows(
        zip(expected_texts, map(checksum, ids), [0] * 3)
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
