"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)`` that consumes the previous stage's output.
Every stage except the last returns documents with the input schema. The last returns one row per
document piece, with its token ids and position, for ``build_sequences`` to assemble.
"""

from pyspark.sql import DataFrame, SparkSession

from policymart.llm.near_duplicates import drop_near_duplicates
from policymart.llm.quality import apply_quality_rules
from policymart.llm.queries import read_table, word_token_pieces
from policymart.llm.repeats import remove_repeats
from policymart.llm.secret_scan import redact_secrets
from policymart.llm.tokens.packing import pack_pieces
from policymart.sources.scratch import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail a quality rule, including those with null or empty text."""
    return apply_quality_rules(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group. Rows with no id or no words are all kept."""
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50+ words seen in an earlier document, and drop documents left empty."""
    return remove_repeats(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder. All rows are kept, and null text stays null."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into 2048-token sequences. Null text yields only the end token."""
    return pack_pieces(word_token_pieces(docs))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", deduplicate_documents),
    ("repeated_passages", deduplicate_passages),
    ("secret_redaction", redact),
    ("sequence_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the documents in ``sf_dir``, materializing the output of each in turn."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
