"""Market basket analysis of product holdings.

A basket is a customer's set of product codes, so its size is bounded by the catalogue regardless
of the number of policy lines. Most baskets are shared by many customers, so each distinct basket
is processed once, weighted by its customer count.
"""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    explode,
    isnotnull,
    lit,
    size,
    sort_array,
    when,
)

from policymart.functions.money import ratio
from policymart.plans.rfm.metrics import filter_persons
from policymart.schemas import CUSTOMER
from policymart.sources.scratch import materialize


def build_baskets(df: DataFrame) -> DataFrame:
    """Build a sorted ``basket`` for each customer with at least one product."""
    holdings = (
        df.filter(isnotnull("product_code")).select(CUSTOMER, "product_code").distinct()
    )
    basket = sort_array(collect_list("product_code"))
    return holdings.groupBy(CUSTOMER).agg(basket.alias("basket"))


def product_cooccurrence(distinct_baskets: DataFrame, weight: str) -> DataFrame:
    """Sum basket weights per (``product_code``, ``other_product``) pair, including self-pairs.

    Repartitioning between the two explodes spreads large baskets across tasks to avoid skew.
    Partial aggregation then limits each task's shuffle output to one row per product pair.
    """
    return (
        distinct_baskets.withColumn("product_code", explode("basket"))
        .repartition("basket", "product_code")
        .withColumn("other_product", explode("basket"))
        .groupBy("product_code", "other_product")
        .agg(F.sum(weight).alias(weight))
    )


def product_affinity(policies: DataFrame) -> DataFrame:
    """Compute customer count, confidence and lift per ordered pair of co-occurring products."""
    distinct_baskets = materialize(build_baskets(policies).groupBy("basket").count())
    total_customers = distinct_baskets.select(F.sum("count")).scalar()
    is_self_pair = col("product_code") == col("other_product")
    holder_count = F.max(when(is_self_pair, col("count")))
    confidence = ratio("count", holder_count.over(Window.partitionBy("product_code")))
    other_support = ratio(
        holder_count.over(Window.partitionBy("other_product")), total_customers
    )
    return (
        product_cooccurrence(distinct_baskets, weight="count")
        .withColumns({"confidence": confidence, "lift": confidence / other_support})
        .filter(~is_self_pair)
        .withColumnRenamed("count", "both_customers")
    )


def frequent_bundles(fact: DataFrame, support_divisor: int = 1000) -> DataFrame:
    """Mine bundles held by two or more persons with support of at least ``1 / support_divisor``."""
    baskets = materialize(build_baskets(filter_persons(fact)).select("basket"))
    person_count = max(baskets.count(), 1)
    min_count = max(2, -(-person_count // support_divisor))
    # FP-growth rounds minSupport * count up. Subtract 0.5 so float error can't raise the threshold.
    fp_growth = FPGrowth(
        itemsCol="basket", minSupport=min(1.0, (min_count - 0.5) / person_count)
    )
    itemsets = fp_growth.fit(baskets).freqItemsets
    return itemsets.filter((size("items") > 1) & (col("freq") >= min_count)).select(
        array_join(sort_array("items"), "+").alias("bundle"),
        size("items").alias("bundle_size"),
        col("freq").alias("customers"),
        ratio("freq", lit(person_count)).alias("support"),
    )
