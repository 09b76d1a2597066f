"""Test parity with the sentencepiece library. The small models and all texts are synthetic."""

import random
import struct
from itertools import pairwise, product

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from policymart.llm.queries import PIECE_MODEL
from policymart.llm.tokens import piece_model
from policymart.llm.tokens.encoding import tokenizer_file
from policymart.llm.tokens.sentence_pieces import (
    PieceCodec,
    decode_documents,
    encode_documents,
)
from policymart.sources.tables import literal_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sorted_rows,
    random_words,
    with_extra_columns,
)


def field(field_number, value):
    def encode_varint(n):
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    if isinstance(value, float):
        return encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return encode_varint(field_number << 3) + encode_varint(value)
    return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value


def build_small_model(algorithm, byte_fallback, remove_extra_whitespaces):
    rng = random.Random(0)
    piece_texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(("", "▁"), *["abc"] * length)
    ]
    pieces = [("<unk>", 0.0, piece_model.UNKNOWN), ("<s>", 0.0, piece_model.CONTROL)]
    pieces += [
        (f"<0x{n:02X}>", 0.0, piece_model.BYTE) for n in range(256 * byte_fallback)
    ]
    # Scores are multiples of a power of two, so that sums tie in single and double precision alike.
    scores = (-n / 64 for n in rng.sample(range(100, 900), 200))
    pieces += [
        (text, next(scores), piece_model.NORMAL) for text in [*"▁<>s0x41", *piece_texts]
    ]
    vocabulary = b"".join(
        field(1, field(1, text.encode()) + field(2, score) + field(3, piece_type))
        for text, score, piece_type in pieces
    )
    trainer_spec = field(3, algorithm) + field(35, byte_fallback)
    return (
        vocabulary
        + field(2, trainer_spec)
        + field(3, field(4, remove_extra_whitespaces))
    )


def assert_parity(path, texts):
    codec = PieceCodec(path)
    reference = SentencePieceProcessor(model_file=str(path))
    ids, offsets = codec.start()(pa.array(texts))
    expected = reference.encode(texts)
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected
    rng = random.Random(1)
    expected += [
        rng.choices(range(min(codec.vocabulary_size, 400)), k=6) for _ in range(500)
    ]
    decoded = codec.start_decoding()(pa.array(expected, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [reference.decode(row) for row in expected]


def generate_random_texts(alphabet, count):
    rng = random.Random(2)
    return ["".join(rng.choices(alphabet, k=rng.randrange(30))) for _ in range(count)]


def test_public_model_parity_on_repeated_random_and_rare_characters():
    char_runs = [
        affix + char * n + affix
        for char in " .-=a*\n"
        for n in range(70)
        for affix in ("x", "")
    ]
    rare_chars = [chr(n) for n in range(0, 0x2FFFF, 37) if not 0xD800 <= n < 0xE000]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *char_runs,
        *generate_random_texts("the an.,\n\t▁é1 ", 3000),
        *generate_random_texts(rare_chars, 500),
    ]
    assert_parity(tokenizer_file(PIECE_MODEL), texts)


@pytest.mark.parametrize("squeezes_spaces", [0, 1])
@pytest.mark.parametrize("byte_fallback", [0, 1])
@pytest.mark.parametrize("algorithm", [piece_model.UNIGRAM, piece_model.BPE])
def test_parity_across_model_configurations(
    tmp_path, algorithm, byte_fallback, squeezes_spaces
):
    (tmp_path / "model").write_bytes(
        build_small_model(algorithm, byte_fallback, squeezes_spaces)
    )
    assert_parity(
        tmp_path / "model",
        [*EDGE_CASE_TEXTS[1:], *generate_random_texts("aabbcc  é漢", 1000)],
    )


def test_parity_with_nfkc_normalization(tmp_path):
    nfkc = SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    normalizer_flags = field(3, field(3, 1) + field(4, 1) + field(5, 1))
    (tmp_path / "model").write_bytes(
        build_small_model(piece_model.UNIGRAM, 1, 1) + nfkc + normalizer_flags
    )
    assert_parity(tmp_path / "model", generate_random_texts("abc \t\nａｂﬁ①é ", 1000))


@pytest.mark.parametrize(
    "content", [b"", b"\x0a\x7fshort", build_small_model(3, 0, 0)], ids=range(3)
)
def test_rejects_corrupt_or_unsupported_model(content):
    with pytest.raises(ValueError):
        piece_model.PieceModel.parse(content)


def test_encode_decode_round_trip(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, " ".join(random_words(1, 100_000))]),
        (3, "one"),
        (None, "no id"),
    ]
    codec = PieceCodec(tokenizer_file(PIECE_MODEL))
    encoded_df = encode_documents(
        with_extra_columns(documents(spark, rows)), codec, verify_every=1
    )
    expected = [(doc_id, (text or "").replace("▁", " ")) for doc_id, text in rows]
    assert sorted_rows(decode_documents(encoded_df, codec).collect()) == sorted_rows(
        expected
    )
    assert [row.doc_id for row in encoded_df.filter("NOT round_trip").collect()] == [
        len(EDGE_CASE_TEXTS) - 1
    ]

    null_ids_df = literal_table(
        spark, [(1, None), (2, [None, 1, 2])], "doc_id long, ids array<int>"
    )
    assert sorted_rows(decode_documents(null_ids_df, codec).collect()) == [
        (1, None),
        (2, ""),
    ]
    assert (
        decode_documents(encode_documents(documents(spark, []), codec), codec).collect()
        == []
    )


def test_verification_mismatch_fails_the_job(spark):
    class OffByOneCodec(PieceCodec):
        def start(self):
            encode = super().start()
            return lambda texts: (encode(texts)[0] + 1, encode(texts)[1])

    codec = OffByOneCodec(tokenizer_file(PIECE_MODEL))
    with pytest.raises(PythonException, match="differ from sentencepiece"):
        encode_documents(documents(spark, [(1, "a")]), codec).collect()
