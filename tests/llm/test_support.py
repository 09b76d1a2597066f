"""Test the shared utilities against Python reference implementations."""

import random
from collections import Counter
from itertools import accumulate, pairwise
from operator import add

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, spark_partition_id

from policymart.llm.support.arrays import iter_slabs, rebatch_by_key
from policymart.llm.support.columns import prefix_scan
from policymart.llm.support.components import EDGE_SCHEMA, connected_components
from policymart.llm.support.exchange import Exchange
from policymart.llm.support.groups import with_group_aggregates
from policymart.llm.support.words import Words, rolling_hashes
from policymart.llm.support.workspace import low_footprint_settings
from policymart.sources.scratch import Scratch
from policymart.sources.tables import literal_table
from tests import plans
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, words


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from(EDGE_CASE_TEXTS) | st.text("ab é\n\x00")),
    st.integers(0, 2),
)
def test_word_splitting_and_hashing(texts, offset):
    actual = Words(pa.array(texts, pa.string())[offset:])
    tokens = [
        actual.data[start:end].tobytes().decode()
        for start, end in zip(actual.starts, actual.ends)
    ]
    assert [tokens[start:end] for start, end in pairwise(actual.bounds)] == list(
        map(words, texts[offset:])
    )
    hashes = actual.hashes().tolist()
    assert len(set(zip(tokens, hashes))) == len(set(tokens)) == len(set(hashes))


@pytest.mark.parametrize("width", [1, 2, 5, 25, 60, 61, 200])
def test_rolling_hashes_match_polynomial_definition(width):
    values = np.random.default_rng(0).integers(2**64, size=60, dtype=np.uint64)
    expected = [
        sum(int(v) * 7**power for power, v in enumerate(values[i : i + width][::-1]))
        % 2**64
        for i in range(len(values) - width + 1)
    ]
    assert rolling_hashes(values, width, 7).tolist() == expected


def test_rebatching_preserves_rows_and_key_groups():
    keys = [[1, 1], [], [1, 2, 2], [3], [3], [3, 4], [5]]
    batches = [
        pa.record_batch({"key": pa.array(batch_keys, pa.int64())})
        for batch_keys in keys
    ]
    rebatched_keys = [
        batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")
    ]
    assert rebatched_keys == [[1, 1, 1], [2, 2], [3, 3, 3], [4], [5]]

    texts = ["a" * 9000, None, "b", "c" * 3000, "d"]
    text_batches = [
        batch["text"].to_pylist()
        for batch in iter_slabs([pa.record_batch({"text": texts})], 4096)
    ]
    assert len(text_batches) > 1 and sum(text_batches, []) == texts


def test_settings_are_restored_when_last_overlapping_context_exits(spark):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    first = low_footprint_settings(spark)
    second = low_footprint_settings(spark)
    with plans.settings(spark, {conf_key: "33m"}):
        first.__enter__()
        with second:
            first.__exit__(None, None, None)
            value_in_context = spark.conf.get(conf_key)
        assert (value_in_context, spark.conf.get(conf_key)) == ("5m", "33m")


def test_running_sums(spark):
    arrays = [[], [4], list(range(37))]
    df = literal_table(spark, zip(arrays), "values array<int>")
    sums = [row[0] for row in df.select(prefix_scan(col("values"), add)).collect()]
    assert sums == [list(accumulate(values)) for values in arrays]


def test_group_aggregates_spread_hot_key_across_partitions(spark):
    skewed_df = spark.range(6000).withColumn("key", greatest("id", lit(2999)))
    with plans.settings(
        spark, plans.fixed_partitions_conf(24) | plans.NO_AUTOMATIC_BROADCAST
    ):
        aggregated_df = with_group_aggregates(
            skewed_df, "key", "id", size=(F.sum, lit(1))
        )
        rows = aggregated_df.select("size", spark_partition_id()).collect()
    assert Counter(size for size, _ in rows) == {3000: 3000, 1: 3000}
    assert max(Counter(partition_id for _, partition_id in rows).values()) < 1000


@pytest.mark.parametrize("links_per_task", [0, 1000])
def test_connected_components_of_chain_clique_and_star(spark, links_per_task):
    chain = random.Random(1).sample(range(-6, 6), 12)
    clique = [(a, b) for a in range(20, 24) for b in range(20, 24)]
    edges = [*pairwise(chain), *clique, *((99, leaf) for leaf in range(50, 60))]
    with Scratch(spark) as scratch:
        components_df = connected_components(
            literal_table(spark, edges, EDGE_SCHEMA), scratch, links_per_task
        )
        assert sorted(components_df.collect()) == [
            *((node, -6) for node in range(-5, 6)),
            *((node, 20) for node in range(21, 24)),
            *((node, 50) for node in [*range(51, 60), 99]),
        ]


@pytest.mark.parametrize("fan_out", [3, 64])
def test_exchange_delivers_complete_buckets_regardless_of_shuffle_count(spark, fan_out):
    record_dtype = np.dtype([("bucket", "<u4"), ("value", "<i8")])
    exchange = Exchange(record_dtype, buckets=20, fan_out=fan_out)

    def emit_records(batch):
        return np.array(
            [(n % 20, -n) for n in batch["doc_id"].to_pylist()], record_dtype
        )

    def collect_values(records):
        return pa.table({"values": [sorted(-records["value"])]})

    sent = exchange.send(
        documents(spark, [(n, "") for n in range(200)], 5), emit_records
    )
    buckets = exchange.receive(sent, collect_values, "values array<long>").collect()
    assert sorted(row[0] for row in buckets) == [
        list(range(n, 200, 20)) for n in range(20)
    ]
