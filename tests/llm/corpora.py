"""Synthetic test documents and a reference implementation of word splitting."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from policymart.sources.tables import literal_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two parts stay \x1c one\x85word  ",
    "Émile ÉMILE émile İ ǅ ß 😀 𝔘 漢字 é ́",
    "nul\x00 nul \x00 ﻿mark",
    "x" * 70 + " " + "x" * 71,
    "<|endoftext|> <s> </s> <unk> <0x41> ▁marker▁",
]

# Column names that could collide with those the operators use internally.
CONFLICTING_COLUMNS = (
    "group kept component_id n_shingles payload tile weight spans document n_removed text_crc row "
    "key ids start length piece offset sequence_id secrets n_words is_training score listed_id "
    "_slice col dotted.name"
).split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def random_words(seed: int, length: int) -> list[str]:
    """Generate a reproducible random word sequence that differs between seeds."""
    rng = random.Random(seed)
    syllables = "ka lo mi nu re sa ti vo é ün".split()
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(length)]


def documents(spark: SparkSession, rows, num_partitions: int = 3) -> DataFrame:
    """Create a (doc_id, text) DataFrame with the given number of partitions."""
    return literal_table(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )


def with_extra_columns(docs: DataFrame) -> DataFrame:
    """Add ``n_chars`` and pass-through columns that operators must ignore and preserve."""
    extra_columns = (lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    return docs.select(
        *extra_columns, "doc_id", "text", F.length("text").cast("long").alias("n_chars")
    )


def check_and_collect_texts(result: DataFrame, source: DataFrame) -> list[tuple]:
    """Check the schema and ``with_extra_columns`` values, then return sorted (doc_id, text) rows."""
    assert result.dtypes == source.dtypes
    rows = result.collect()
    for row in rows:
        assert list(row[: len(CONFLICTING_COLUMNS)]) == CONFLICTING_COLUMNS
        assert row.n_chars == (None if row.text is None else len(row.text))
    return sorted_rows((row.doc_id, row.text) for row in rows)


def sorted_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
