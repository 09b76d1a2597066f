"""Skew-resistant joins using size-checked broadcasts and hot key salting."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    when,
    xxhash64,
)

from policymart.concurrency import map_concurrently
from policymart.operators.sizing import estimated_bytes, rows_per_task, scanned_bytes

# Broadcast threshold as an on-disk size. The same rows are many times larger in memory.
BROADCAST_BYTES = 8 * 2**20

# Maximum number of keys to salt, most frequent first. Any other key accounts for less than
# 1 / MAX_HOT_KEYS of its table and is joined unsalted.
MAX_HOT_KEYS = 50_000

# Skip hot key detection for inputs that fit in this many tasks.
_FEW_TASKS = 3

_SAMPLED_ROWS_PER_SLICE = 50
_KEY_SLOTS = 2**20
_BITS_PER_KEY = 3


def is_small(rows: DataFrame) -> bool:
    """Return whether both the input file size and Spark's size estimate allow a broadcast."""
    return max(scanned_bytes(rows), estimated_bytes(rows)) <= BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small; otherwise leave it to a shuffle join."""
    return broadcast(rows) if is_small(rows) else rows


@dataclass(frozen=True)
class JoinSide:
    """One input to ``join_splitting_hot_keys``.

    ``spread`` is an integer expression used to salt a hot key's rows, and must be stable across
    task retries. It defaults to the input partition id, which also separates identical rows. Hot
    key detection runs on ``counted_on`` if given, to avoid computing ``rows`` twice, and is skipped
    for a side that ``is_unique`` on the join keys.

    ``combine`` pre-aggregates the rows just before the join. It must group by the columns passed
    to it and by every column that ``spread`` depends on.
    """

    rows: DataFrame
    spread: Column | None = None
    counted_on: DataFrame | None = None
    is_unique: bool = False
    combine: Callable[[DataFrame, Sequence[str]], DataFrame] | None = None


@dataclass(frozen=True)
class Placement:
    """Custom partitioner that distributes a join over ``tasks`` partitions.

    ``task_of`` maps a row's salt to its partition and may also reference the join keys.
    """

    tasks: int
    task_of: Callable[[Column], Column]

    def deal(self, rows: DataFrame, salt: Column) -> DataFrame:
        """Add each row's target partition id as ``_task`` and repartition by it."""
        partition_id = pmod(self.task_of(salt), lit(self.tasks)).cast("int")
        # A nullable join key would be evaluated a second time, for a filter before the shuffle.
        partition_id = coalesce(partition_id, lit(0))
        return rows.withColumn("_task", partition_id).repartitionById(
            self.tasks, "_task"
        )


def join_splitting_hot_keys(
    sides: Sequence[JoinSide], keys: Sequence[str], placement: Placement | None = None
) -> DataFrame:
    """Inner-join any number of tables on the same keys, salting hot keys and shuffling each once.

    Adaptive query execution cannot split a partition shared by several joins. Instead, a key with
    too many rows for one task is salted on the side where it is most frequent, and the other sides
    replicate its rows for every salt value. Sampling only determines which keys are salted; the
    result is identical to a regular join.

    With a ``placement``, each side's ``combine`` reuses the same shuffle, and the result is
    partitioned as the caller needs it downstream.
    """
    hot_keys = _find_hot_keys(sides, keys)
    tables, salt = [side.rows for side in sides], lit(0)
    if hot_keys is not None:
        tables = [
            _with_slice(side, index, hot_keys, keys) for index, side in enumerate(sides)
        ]
        keys, salt = [*keys, "_slice"], col("_slice")
    if placement:
        tables, keys = [placement.deal(rows, salt) for rows in tables], [*keys, "_task"]
    combined = [
        side.combine(rows, keys) if side.combine else rows
        for side, rows in zip(sides, tables, strict=True)
    ]
    return _join_all(combined, keys).drop("_slice", "_task")


def semi_join_by_keys(side: JoinSide, keys_df: DataFrame) -> DataFrame:
    """Semi-join to ``keys_df``, which must contain unique keys, while avoiding skew.

    If ``keys_df`` is too large to broadcast, most unmatched rows are still dropped pre-shuffle.
    """
    if is_small(keys_df):
        return side.rows.join(broadcast(keys_df), keys_df.columns, "left_semi")
    counted_on = side.rows if side.counted_on is None else side.counted_on
    filtered = replace(
        side, rows=prefilter_by_keys(side.rows, keys_df), counted_on=counted_on
    )
    return join_splitting_hot_keys(
        [filtered, JoinSide(keys_df, is_unique=True)], keys_df.columns
    )


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Apply a Bloom filter built from ``keys_df`` to ``rows`` without shuffling them.

    Each key sets a few bits in one of a fixed number of 64-bit slots, and only the slots are
    broadcast. Matching rows always pass, and rows that share a key are kept or dropped together.
    The false positive rate is about 1 in 16 at ten million keys and grows with the key count.
    """
    if rows.select(*keys_df.columns).dtypes != keys_df.dtypes:
        # Equal values of different types have different hashes.
        return rows
    key_hash = xxhash64(*keys_df.columns)
    slot = pmod(key_hash, lit(_KEY_SLOTS))
    shifts = (
        shiftrightunsigned(key_hash, 58 - 6 * n) % 64 for n in range(_BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), n.cast("int")) for n in shifts
    )
    key_mask = reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
    bloom_filter = keys_df.groupBy(slot.alias("_slot")).agg(
        bit_or(key_mask).alias("_bits")
    )
    might_match = (slot == col("_slot")) & (
        key_mask.bitwiseAND(bitwise_not("_bits")) == 0
    )
    return rows.join(broadcast(bloom_filter), might_match, "left_semi")


def _join_all(tables: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    return reduce(lambda left, right: left.join(right, list(keys)), tables)


def _find_hot_keys(sides: Sequence[JoinSide], keys: Sequence[str]) -> DataFrame | None:
    """Return a local table of hot keys with their largest side and salt count, or None if empty."""
    spark = sides[0].rows.sparkSession
    rows_per_salt = rows_per_task(spark)
    fraction = min(1.0, _SAMPLED_ROWS_PER_SLICE / rows_per_salt)
    inputs = [
        side.rows if side.counted_on is None else side.counted_on for side in sides
    ]
    non_unique_indices = [
        index for index, side in enumerate(sides) if not side.is_unique
    ]
    counts = map_concurrently(
        spark, non_unique_indices, lambda index: inputs[index].count()
    )
    samples = [
        inputs[index]
        .select(*keys, lit(index).alias("_side"))
        .sample(fraction, seed=index)
        for index, count in zip(non_unique_indices, counts, strict=True)
        if count > _FEW_TASKS * rows_per_salt
    ]
    if not samples:
        return None
    hot_keys = (
        reduce(DataFrame.union, samples)
        .groupBy(*keys, "_side")
        .agg(ceil(F.count("*") / (fraction * rows_per_salt)).alias("_slices"))
        .filter(col("_slices") > 1)
        .groupBy(*keys)
        .agg(
            max_by("_side", "_slices").alias("_side"), F.max("_slices").alias("_slices")
        )
        .orderBy(desc("_slices"))
        .limit(MAX_HOT_KEYS)
        .toArrow()
    )
    return spark.createDataFrame(hot_keys) if hot_keys.num_rows else None


def _with_slice(
    side: JoinSide, index: int, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    rows = side.rows
    is_skewed_side = col("_side") == index
    salts = sequence(lit(0), coalesce("_slices", lit(1)) - 1)
    if not hot_keys.filter(is_skewed_side).isEmpty():
        salt_source = spark_partition_id() if side.spread is None else side.spread
        rows = rows.withColumn("_spread", salt_source)
        salts = when(is_skewed_side, array(pmod("_spread", "_slices"))).otherwise(salts)
    return rows.join(broadcast(hot_keys), list(keys), "left").select(
        *side.rows.columns, explode(salts).alias("_slice")
    )
