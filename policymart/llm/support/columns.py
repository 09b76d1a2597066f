"""Column expressions for text and arrays that use only built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    get,
    lit,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
)

BLANKS = r"\x20\x09-\x0D"
WORD = f"[^{BLANKS}]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD), 0)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark would otherwise inline the expression at every reference, including inside higher-order
    functions, where it is re-evaluated for each element.
    """
    return transform(F.array(value), lambda bound: func(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of non-negative numbers using ``combine`` (sum or max).

    Each pass doubles the stride, for O(n log n) work. Appending element by element would be O(n^2).
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    strides = lit([2**power for power in range(31)])
    return bind(
        values,
        lambda array: aggregate(
            F.filter(strides, lambda n: n < size(array)), array, scan_step
        ),
    )


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and update ``n_chars``, if present, where the text changed."""
    return unwrap_document(
        docs.select(struct("*").alias("document"), text.alias("text"))
    )


def unwrap_document(edited: DataFrame) -> DataFrame:
    """Flatten the ``document`` struct, applying the row's new ``text`` as in ``with_text``."""
    schema = edited.schema["document"].dataType
    document = col("document").withField("text", col("text"))
    if "n_chars" in schema.names:
        is_unchanged = col("text").eqNullSafe(col("document.text"))
        length = when(is_unchanged, col("document.n_chars")).otherwise(
            F.length("text").cast(schema["n_chars"].dataType)
        )
        document = document.withField("n_chars", length)
    return edited.select(document.alias("document")).select("document.*")
