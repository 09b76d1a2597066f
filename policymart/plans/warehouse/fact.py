"""Build and store the insurance fact table: one row per customer, month and policy term."""

from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    count_distinct,
    get,
    lit,
    pmod,
    trim,
    xxhash64,
)

from policymart.config import CUT_MONTH, USD_RATE
from policymart.functions.bands import age_band_id, income_band_id
from policymart.functions.money import total, total_in_soles
from policymart.functions.months import checked_month
from policymart.functions.parsing import parse_age
from policymart.operators.aggregates import repartition_for_grouping, union_all
from policymart.operators.joins import (
    JoinSide,
    Placement,
    join_splitting_hot_keys,
    semi_join_by_keys,
)
from policymart.operators.sizing import (
    bytes_per_task,
    scanned_bytes,
    task_count_for_rows,
)
from policymart.schemas import (
    CUSTOMER,
    FACT_AMOUNTS,
    FACT_COLUMNS,
    FACT_TABLE,
    MONTH,
    POLICY_AMOUNTS,
    POLICY_TERMS,
    SNAPSHOT_KEY,
)
from policymart.sources.database import TableLayout
from policymart.sources.scratch import materialize
from policymart.sources.warehouse import Warehouse

# A new fact table gets one customer bucket per this many tasks of input, within the bounds below.
_TASKS_PER_BUCKET = 8
_MIN_BUCKETS, _MAX_BUCKETS = 4, 4096


def customer_snapshot(customers: DataFrame) -> DataFrame:
    """Parse age as an integer, trim the sign-up date and add the age and income band IDs."""
    typed = customers.withColumns(
        {"age": parse_age("age"), "signup_date": trim("signup_date")}
    )
    return typed.withColumns(
        {
            "age_band_id": age_band_id(col("age")),
            "income_band_id": income_band_id(col("income")),
        }
    )


def policy_totals(policies: DataFrame) -> DataFrame:
    """Aggregate policy amounts to the fact table's grain, in their original currency."""
    return _sum_by_policy_terms(
        repartition_for_grouping(
            _trim_policy_dates(policies), [*SNAPSHOT_KEY, *POLICY_TERMS]
        ),
        SNAPSHOT_KEY,
    )


def fact_rows(
    customers: DataFrame,
    policies: DataFrame,
    flags: DataFrame,
    layout: TableLayout | None = None,
) -> DataFrame:
    """Inner join the three history tables on customer and month.

    A customer-month missing from any table is dropped, and duplicate keys fan out. To limit skew,
    a group account with a large share of all policies is salted by its policy terms.

    If the target ``layout`` is given, each table is shuffled directly to the tasks that write its
    output partitions. Those tasks aggregate, join and write without another shuffle.
    """
    snapshot = customer_snapshot(customers)
    terms_hash = xxhash64(*POLICY_TERMS)
    if layout is None:
        totals = JoinSide(
            policy_totals(policies), spread=terms_hash, counted_on=policies
        )
        sides = [totals, JoinSide(snapshot), JoinSide(flags)]
        return join_splitting_hot_keys(sides, SNAPSHOT_KEY).select(*FACT_COLUMNS)
    policy_rows, *others = map(
        layout.with_bucket, (_trim_policy_dates(policies), snapshot, flags)
    )
    sides = [
        JoinSide(policy_rows, spread=terms_hash, combine=_sum_by_policy_terms),
        *map(JoinSide, others),
    ]
    placement = _plan_partition_placement([customers, policies, flags], layout)
    joined = join_splitting_hot_keys(sides, [*layout.folders, CUSTOMER], placement)
    return joined.select(*dict.fromkeys([*FACT_COLUMNS, *layout.folders]))


def compute_fact(histories: Sequence[DataFrame]) -> DataFrame:
    """Return the rows ``rebuild_fact`` would write, also with one shuffle per history table."""
    return fact_rows(*histories, _new_layout(*histories)).select(*FACT_COLUMNS)


def fact_join_side(fact: DataFrame) -> JoinSide:
    """Wrap fact rows in a ``JoinSide`` that salts group accounts by month and policy terms."""
    return JoinSide(fact, spread=xxhash64(MONTH, *POLICY_TERMS))


def write_fact(
    warehouse: Warehouse, fact: DataFrame, layout: TableLayout | None = None
) -> None:
    """Overwrite the fact table, partitioned by month and customer bucket and sorted by customer."""
    warehouse.replace(FACT_TABLE, fact, layout or _new_layout(fact))


def rebuild_fact(warehouse: Warehouse, histories: Sequence[DataFrame]) -> None:
    """Rebuild the fact table from the history tables, shuffling each of them once."""
    layout = _new_layout(*histories)
    write_fact(warehouse, fact_rows(*histories, layout), layout)


def stage_fact_rebuild(
    warehouse: Warehouse, histories: Sequence[DataFrame], months: Iterable[str]
) -> AbstractContextManager[DataFrame]:
    """Stage a rebuild of the given months, or a full build if the fact table does not exist.

    Follows write-audit-publish: the staged rows are yielded for auditing and published when the
    ``with`` block exits. Joins never cross months, so other months need not be read or written.
    """
    if not warehouse.exists(FACT_TABLE):
        layout = _new_layout(*histories)
        return warehouse.replacing(FACT_TABLE, fact_rows(*histories, layout), layout)
    months, layout = sorted(months), _stored_layout(warehouse)
    fact = fact_rows(*(df.filter(col(MONTH).isin(months)) for df in histories), layout)
    return warehouse.revising(FACT_TABLE, fact, layout, months)


def open_months(warehouse: Warehouse, cut_month: str) -> set[str]:
    """Return the fact table's month partitions from ``cut_month`` onward."""
    partitions = (
        warehouse.partitions(FACT_TABLE, MONTH) if warehouse.exists(FACT_TABLE) else []
    )
    return {month for month in partitions if month >= checked_month(cut_month)}


def refresh_fact_months(
    warehouse: Warehouse, histories: Sequence[DataFrame], cut_month: str = CUT_MONTH
) -> None:
    """Rebuild the fact table from ``cut_month`` onward. ``histories`` need not be stored tables."""
    _, _, flags = histories
    # A fact row needs a match in every history table, so scan the narrowest for candidate months.
    source_months = (
        flags.filter(col(MONTH) >= cut_month).agg(collect_set(MONTH)).first()[0]
    )
    with stage_fact_rebuild(
        warehouse, histories, {*source_months, *open_months(warehouse, cut_month)}
    ):
        pass


def lookup_fact_rows(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Look up fact rows by customer, and by month if ``requests`` has a month column.

    Partition pruning limits the scan to the requested buckets and months, regardless of the number
    of requests. Within a file, pages outside the requested customer ID range are skipped.
    """
    lookup_keys = materialize(
        requests.select(*set(SNAPSHOT_KEY) & set(requests.columns)).distinct()
    )
    buckets = collect_set(_stored_layout(warehouse).bucket())
    buckets, min_id, max_id = lookup_keys.agg(
        buckets, F.min(CUSTOMER), F.max(CUSTOMER)
    ).first()
    fact = warehouse.read_buckets(FACT_TABLE, buckets)
    fact = fact.filter(col(CUSTOMER).between(min_id, max_id))
    if MONTH in lookup_keys.columns:
        candidate_keys = lookup_keys.filter(
            col(MONTH).isin(warehouse.partitions(FACT_TABLE, MONTH))
        )
        fact = fact.filter(
            col(MONTH).isin(candidate_keys.agg(collect_set(MONTH)).first()[0])
        )
    return semi_join_by_keys(fact_join_side(fact), lookup_keys).select(*FACT_COLUMNS)


def build_statements(
    warehouse: Warehouse, customers: DataFrame, usd_rate: Decimal = USD_RATE
) -> DataFrame:
    """Return monthly fact row counts, product counts and totals in soles for the given customers.

    A customer with no fact rows gets one row of zeros, with an empty month.
    """
    customer_ids = materialize(customers.select(CUSTOMER).distinct())
    monthly_totals = (
        lookup_fact_rows(warehouse, customer_ids)
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            F.count("*").alias("fact_rows"),
            count_distinct("product_code").alias("products"),
            *(
                total_in_soles(f"total_{name}", usd_rate).alias(name)
                for name in POLICY_AMOUNTS
            ),
        )
    )
    return (
        customer_ids.join(monthly_totals, CUSTOMER, "left")
        .fillna({MONTH: ""})
        .fillna(0)
    )


def product_control_totals(fact: DataFrame) -> DataFrame:
    """Compute control totals of a stored fact table by month, product and currency.

    Distinct customers are counted in a separate pass to keep the amounts out of that shuffle.
    """
    keys = (MONTH, "product_code", "currency")
    sums = fact.groupBy(*keys).agg(
        F.count("*").alias("fact_rows"),
        *(total(amount).alias(amount) for amount in FACT_AMOUNTS),
    )
    policyholders = repartition_for_grouping(fact.select(*keys, CUSTOMER), SNAPSHOT_KEY)
    customer_counts = policyholders.groupBy(*keys).agg(
        count_distinct(CUSTOMER).alias("customers")
    )
    measures = (
        F.max(name).alias(name) for name in ("fact_rows", "customers", *FACT_AMOUNTS)
    )
    return union_all([sums, customer_counts]).groupBy(*keys).agg(*measures)


def _trim_policy_dates(policies: DataFrame) -> DataFrame:
    return policies.withColumns(
        {date: trim(date) for date in ("start_date", "expiry_date")}
    )


def _sum_by_policy_terms(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    sums = (F.sum(amount).alias(f"total_{amount}") for amount in POLICY_AMOUNTS)
    return lines.groupBy(*keys, *POLICY_TERMS).agg(*sums)


def _plan_partition_placement(
    histories: Sequence[DataFrame], layout: TableLayout
) -> Placement:
    """Divide each output partition by customer into task-sized splits, assigned round-robin."""
    spark = histories[0].sparkSession
    buckets = max(layout.buckets, 1)
    months = union_all(df.select(MONTH) for df in histories).dropna()
    row_counts = dict(sorted(months.groupBy(MONTH).count().collect())) or {"": 0}
    split_counts = [
        buckets * task_count_for_rows(spark, count // buckets)
        for count in row_counts.values()
    ]
    *offsets, total_splits = accumulate(split_counts, initial=0)

    def lookup_by_month(values: list[int]) -> Column:
        # All lookups share this array_position expression, which returns 0 for an unknown month.
        position = array_position(lit(list(row_counts)), col(MONTH)).cast("int")
        return get(lit([buckets, *values]), position)

    def get_split_id(salt: Column) -> Column:
        # Offsetting the hash by a multiple of the bucket count keeps the row in the same bucket.
        salted_hash = (
            pmod(xxhash64(*layout.sort_by), lookup_by_month(split_counts))
            + salt * buckets
        )
        return lookup_by_month(offsets) + salted_hash % lookup_by_month(split_counts)

    # Large splits are at least half full, so sizing for twice the rows gives each its own task.
    num_tasks = max(
        task_count_for_rows(spark, 2 * sum(row_counts.values())),
        spark.sparkContext.defaultParallelism,
    )
    return Placement(min(num_tasks, total_splits), get_split_id)


def _new_layout(*inputs: DataFrame) -> TableLayout:
    bucket_bytes = _TASKS_PER_BUCKET * bytes_per_task(inputs[0].sparkSession)
    buckets = sum(map(scanned_bytes, inputs)) // bucket_bytes
    return TableLayout(
        [MONTH], [CUSTOMER], min(max(buckets, _MIN_BUCKETS), _MAX_BUCKETS)
    )


def _stored_layout(warehouse: Warehouse) -> TableLayout:
    return TableLayout([MONTH], [CUSTOMER], warehouse.bucket_count(FACT_TABLE))
