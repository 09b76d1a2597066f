"""Exact round-trip tests for encoding, bit packing and token files, on synthetic documents."""

import io
import random
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from policymart.llm.queries import WORD_TOKENIZER
from policymart.llm.tokens import shards, store
from policymart.llm.tokens.encoding import (
    JsonEncoder,
    SegmentCache,
    encode_words,
    tokenizer_file,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    with_extra_columns,
)


def encode_with_reference_tokenizer(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(tokenizer_name)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(name):
    rng = random.Random(0)
    alphabet = [*"aSΣİ'1.< \n\t\x0b\x1c\x85 ́é😀", "'s", "<|endoftext|>"]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *("".join(rng.choices(alphabet, k=20)) for _ in range(2000)),
    ]
    encoder = JsonEncoder(tokenizer_file(name))
    assert encoder.drops_white_space == (name == WORD_TOKENIZER)
    encode = encoder.start()
    for batch in (texts[:1500], texts[500:]):
        ids, offsets = encode(pa.array(["skipped", *batch])[1:])
        assert [
            ids[start:end].tolist() for start, end in pairwise(offsets)
        ] == encode_with_reference_tokenizer(name, batch)


def test_cache_eviction_does_not_change_token_ids():
    tokenizer = Tokenizer.from_file(str(tokenizer_file(WORD_TOKENIZER)))
    cache = SegmentCache(partial(encode_words, tokenizer), max_bytes=500)
    word_lists = [
        [*random_words(seed, 99), last_word]
        for seed, last_word in enumerate(["a", "^", "2^x", "", "b"])
    ]
    actual = [
        cache.encode(pa.array(words), np.array([0, 100]))[0].tolist()
        for words in word_lists
    ]
    assert actual == encode_with_reference_tokenizer(
        WORD_TOKENIZER, map(" ".join, word_lists)
    )


@pytest.mark.parametrize("width", range(1, 33))
def test_bit_packing_is_contiguous_and_little_endian(width):
    ids = np.random.default_rng(width).integers(2**width, size=150, dtype=np.uint32)
    packed = shards.pack_bits(ids, width)
    expected = sum(int(value) << (i * width) for i, value in enumerate(ids))
    assert packed == expected.to_bytes(192 * width // 8, "little")
    assert shards.unpack_bits(packed, width)[:150].tolist() == ids.tolist()
    assert (
        shards.required_bit_width(2**width)
        == width
        == shards.required_bit_width(2**width + 1) - 1
    )


def test_shard_supports_arbitrary_range_reads(monkeypatch):
    monkeypatch.setattr(shards, "BLOCK_TOKENS", 100)
    ids = np.arange(700, dtype=np.uint32)
    buffer = io.BytesIO()
    runs = [([1, 5], ids[:450], [0, 3, 450]), ([9], ids[450:], [0, 250])]
    shards.write_shard(buffer, 10, runs)
    shard = shards.Shard(pa.BufferReader(buffer.getvalue()))
    for start, end in [(0, 0), (0, 700), (63, 65), (99, 101), (449, 451), (699, 700)]:
        assert shard.tokens(start, end).tolist() == list(range(start, end))
    assert shard.document(5).tolist() == list(range(3, 450))
    assert np.concatenate([run[1] for run in shard.runs()]).tolist() == ids.tolist()
    with pytest.raises(KeyError):
        shard.document(10)
    with pytest.raises(IndexError):
        shard.tokens(0, 701)
    with pytest.raises(ValueError, match="complete"):
        shards.Shard(pa.BufferReader(buffer.getvalue()[:-1]))
    with pytest.raises(ValueError, match="fit"):
        shards.pack_bits(ids, 9)


def test_corpus_round_trips_in_doc_id_order(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *(" ".join(random_words(n, 4**n)) for n in range(10))]
    rows = [*zip(range(-20, 99, 3), texts), (100, "twice"), (100, "twice")]
    docs = with_extra_columns(documents(spark, [(None, "left out"), *rows[::-1]]))
    output_dir = tmp_path / "a b%"
    encoder = JsonEncoder(tokenizer_file(WORD_TOKENIZER))
    store.write_token_files(docs, str(output_dir), encoder, end_id=1, shards=4)
    (output_dir / "tokens-000000-of-a-lost-task.bin").write_bytes(b"half a file")

    expected = [
        [*ids, 1]
        for ids in encode_with_reference_tokenizer(
            WORD_TOKENIZER, (text for _, text in rows)
        )
    ]
    stored_rows = (
        store.read_token_files(spark, str(output_dir)).orderBy("start").collect()
    )
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows] == expected
    assert [row.doc_id for row in stored_rows] == [doc_id for doc_id, _ in rows]
    assert [row.start + row.n_tokens for row in stored_rows] == list(
        accumulate(map(len, expected))
    )
    assert (
        sum(file.stat().st_size for file in output_dir.glob("*.bin"))
        < 2.01 * stored_rows[-1].start
    )

    last_entry = (
        store.read_manifest(spark, str(output_dir)).filter("last_doc_id = 100").first()
    )
    with store.open_shard(str(output_dir / last_entry.file)) as shard:
        assert (shard.width, shard.document(100).tolist()) == (16, expected[-1])
    with pytest.raises(AnalysisException, match="exists"):
        store.write_token_files(docs, str(output_dir), encoder, end_id=1)


def test_empty_corpus_round_trips(spark, tmp_path):
    encoder = JsonEncoder(tokenizer_file(WORD_TOKENIZER))
    store.write_token_files(documents(spark, []), str(tmp_path), encoder, end_id=1)
    assert store.read_token_files(spark, str(tmp_path)).collect() == []
