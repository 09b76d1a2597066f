"""Train the unigram and PPM models in one pass each, then score all documents in a third pass."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, log10

from policymart.llm.scoring.lexicons import sum_values
from policymart.llm.scoring.ppm import ORDER, ppm_lexicon
from policymart.llm.scoring.unigram import unigram_lexicon
from policymart.llm.support.columns import text_or_empty
from policymart.llm.support.workspace import workspace
from policymart.sources.scratch import materialize

BROADCAST_KEYS = 2**19


def score_documents(
    docs: DataFrame,
    is_training: Column,
    order: int = ORDER,
    broadcast_keys: int = BROADCAST_KEYS,
) -> DataFrame:
    """Train on rows where ``is_training`` is true and score every row, ignoring ASCII case.

    In addition to ``doc_id`` and ``is_training``, the output contains:

    - ``score``, the log10 probability of the text's bytes and end-of-text marker under prediction
      by partial matching (PPM) with contexts of up to ``order`` bytes, and the equivalent code
      length as ``bits_per_byte``;
    - ``base_score``, the baseline from an add-one smoothed unigram model, along with ``n_tokens``
      (words plus the end-of-text marker), ``n_known`` (those tokens seen in training) and
      ``train_tokens`` (the total number of training tokens).

    Null texts are treated as empty. Rows with a duplicate or null id are scored and trained on like
    any other. With no training rows, all bytes are equally likely. The models are not pruned:
    ``broadcast_keys`` only limits how much of each model tasks hold in memory.
    """
    texts = docs.select(
        col("doc_id").cast("long"),
        coalesce(is_training, lit(False)).alias("is_training"),
        text_or_empty().alias("text"),
    )
    with workspace(docs.sparkSession) as scratch:
        word_lexicon, train_tokens = unigram_lexicon(texts, scratch)
        lexicons = [word_lexicon, ppm_lexicon(texts, order, scratch)]
        scores = sum_values(texts, lexicons, broadcast_keys, scratch).select(
            "doc_id",
            "is_training",
            col("n_tokens").cast("long"),
            col("n_known").cast("long"),
            lit(train_tokens).cast("long").alias("train_tokens"),
            "base_score",
            "score",
            (-col("score") / log10(lit(2.0)) / col("n_bytes")).alias("bits_per_byte"),
        )
        return materialize(scores)
