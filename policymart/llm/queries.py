"""Queries that run the corpus operators with standard settings on a directory of input tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from policymart.llm.near_duplicates import near_duplicate_groups
from policymart.llm.neighbours import nearest_neighbours
from policymart.llm.quality import REPETITIVE, TOO_SHORT, evaluate_documents
from policymart.llm.repeats import strip_repeated_spans
from policymart.llm.scoring import score_documents
from policymart.llm.secret_scan import PATTERNS, Scanner, find_secrets
from policymart.llm.support.columns import text_or_empty, split_words
from policymart.llm.tokens.encoding import JsonEncoder, tokenizer_file
from policymart.llm.tokens.packing import split_into_pieces, pack_pieces
from policymart.llm.tokens.sentence_pieces import PieceCodec, encode_documents
from policymart.llm.tokens.store import read_token_files, write_token_files
from policymart.sources.scratch import Scratch

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<table>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count, near-duplicate group and whether it is kept."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents")).drop(
        "n_rows"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, a short-or-repetitive flag and whether all rules pass."""
    metric_names = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    evaluated = evaluate_documents(
        read_table(spark, data_dir, "documents"), metric_names
    )
    base_failed = TOO_SHORT.rejects(evaluated) | REPETITIVE.rejects(evaluated)
    return evaluated.select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts per known pattern, a digest of those, and all spans.

    The span of an assignment begins at its keyword.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    pattern_kinds = [pattern.kind for pattern in PATTERNS]
    docs = read_table(spark, data_dir, "documents")
    return find_secrets(docs, Scanner(whole_matches=True)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    codec = PieceCodec(tokenizer_file(PIECE_MODEL))
    encoded = encode_documents(read_table(spark, data_dir, "documents"), codec)
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each id divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability under language models trained on 6/7 of the corpus."""
    is_training = crc32(col("doc_id").cast("string").cast("binary")) % 7 != 2
    scores = score_documents(read_table(spark, data_dir, "documents"), is_training)
    return scores.withColumn("is_training", ~col("is_training")).withColumnRenamed(
        "is_training", "held_out"
    )


def stored_token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to bit-packed token files and read back their locations and checksums."""
    path = Scratch(spark).path("tokens")
    encoder = JsonEncoder(tokenizer_file(WORD_TOKENIZER))
    write_token_files(read_table(spark, data_dir, "documents"), path, encoder, end_id=1)
    return _with_checksum(read_token_files(spark, path)).drop("ids")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2048-token training sequences and return each chunk's position."""
    return pack_pieces(
        word_token_pieces(read_table(spark, data_dir, "documents")).drop("ids")
    )


def word_token_pieces(docs: DataFrame) -> DataFrame:
    """Chunk documents with the word tokenizer, returning each chunk's ``ids`` and checksum."""
    encoder = JsonEncoder(tokenizer_file(WORD_TOKENIZER))
    return _with_checksum(split_into_pieces(docs, encoder, end_id=0))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that also appear in an earlier document.

    Returns each document's total and removed word counts, and a digest of the remaining words.
    """
    deduped = strip_repeated_spans(read_table(spark, data_dir, "documents"))
    df = deduped.select(
        "document.doc_id", "n_removed", split_words(text_or_empty()).alias("kept")
    )
    return df.select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(concat_ws(" ", "kept"), 256).alias("kept_sha256"),
    )


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", crc32("ids"))
