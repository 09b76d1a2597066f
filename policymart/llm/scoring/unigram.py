"""A unigram model with add-one (Laplace) smoothing, used as a baseline for context models."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, log10

from policymart.llm.scoring.lexicons import Lexicon, count_keys
from policymart.llm.support.words import Words
from policymart.sources.scratch import Scratch

_END_OF_TEXT = 0


def token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's ASCII-lowercased word hashes and end-of-text key, with per-text bounds."""
    words = Words(pc.ascii_lower(texts))
    keys = np.insert(words.hashes().view(np.int64), words.bounds[1:], _END_OF_TEXT)
    return keys, words.bounds + np.arange(len(words.bounds))


def unigram_lexicon(texts: DataFrame, scratch: Scratch) -> tuple[Lexicon, int]:
    """Train a unigram model and return its lexicon and the number of training tokens.

    The lexicon holds each token's contribution to ``n_tokens``, ``n_known`` and ``base_score``.
    With N training tokens and vocabulary size V, a token seen c times has probability
    (c + 1) / (N + V + 1).
    """
    counts = scratch.materialize(count_keys(texts, token_keys))
    is_known = col("n_train") > 0
    train_tokens, vocab_size = counts.agg(
        coalesce(F.sum("n_train"), lit(0)), count_if(is_known)
    ).first()
    table = counts.select(
        "key",
        "n_all",
        lit(1).alias("n_tokens"),
        is_known.cast("int").alias("n_known"),
        log10((col("n_train") + 1) / (train_tokens + vocab_size + 1)).alias(
            "base_score"
        ),
    )
    return Lexicon(token_keys, table), train_tokens
