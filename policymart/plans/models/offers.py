"""Next-best-offer product recommendations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    collect_list,
    desc,
    explode,
    inline,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from policymart.config import TRAINING_MONTHS
from policymart.functions.money import ratio
from policymart.functions.months import Period
from policymart.operators.aggregates import union_all
from policymart.operators.joins import broadcast_if_small
from policymart.plans.portfolio.baskets import product_cooccurrence
from policymart.schemas import CUSTOMER, MONTH
from policymart.sources.scratch import Scratch

# Smooth co-occurrence scores with a popularity prior equivalent to this many extra holders,
# so that the few holders of a rare product don't dominate its recommendations.
POPULARITY_HOLDERS = 100


def recommend_offers(
    policies: DataFrame,
    products: DataFrame,
    period: Period = TRAINING_MONTHS,
    max_offers: int = 3,
    holdout_months: int = 3,
) -> DataFrame:
    """Return each customer's top offers at period end, flagging uptake in the holdout months.

    Offers depend only on the products held, so they are ranked once per distinct basket.
    """
    scratch = Scratch(policies.sparkSession)
    in_train = col(MONTH) <= period.last
    in_holdout = period.following(holdout_months).contains()
    customers = scratch.materialize(
        policies.filter(in_train | in_holdout)
        .groupBy(CUSTOMER, "product_code")
        .agg(
            bool_or(in_train).alias("is_held"),
            bool_or(in_holdout).alias("is_held_later"),
        )
        .groupBy(CUSTOMER)
        .agg(
            bool_or("is_held").alias("is_customer"),
            _collect_products_where("is_held").alias("basket"),
            _collect_products_where("is_held_later").alias("later_basket"),
        )
        .filter("is_customer")
    )
    distinct_baskets = scratch.materialize(customers.groupBy("basket").count())
    rank_window = Window.partitionBy("basket").orderBy(desc("score"), "product_code")
    ranked = scratch.materialize(
        _score_candidates(distinct_baskets, products)
        .withColumn("offer_rank", row_number().over(rank_window))
        .filter(col("offer_rank") <= max_offers)
    )
    return customers.join(broadcast_if_small(ranked), "basket").select(
        CUSTOMER,
        "offer_rank",
        "product_code",
        "score",
        array_contains("later_basket", col("product_code")).alias("taken_up"),
    )


def _score_candidates(distinct_baskets: DataFrame, products: DataFrame) -> DataFrame:
    """Score each catalogue product missing from a basket by its likelihood of being bought next.

    Each holder of a product contributes one vote, split evenly across their other products. A
    candidate's score is its share of the votes from holders of the basket's products.
    """
    multi_item = distinct_baskets.filter(size("basket") > 1)
    weighted = multi_item.withColumn(
        "votes", _to_vote_decimal(ratio("count", size("basket") - 1))
    )
    holdings = distinct_baskets.select(
        "basket", "count", explode("basket").alias("product_code")
    )
    pair_votes = holdings.join(
        product_cooccurrence(weighted, weight="votes"), "product_code"
    ).select("basket", col("other_product").alias("product_code"), "votes")

    holders = holdings.groupBy("product_code").agg(F.sum("count").alias("holders"))
    share = zeroifnull(ratio("holders", F.sum("holders").over(Window.partitionBy())))
    catalogue = (
        products.join(holders, "product_code", "left")
        .select(
            "product_code", _to_vote_decimal(share * POPULARITY_HOLDERS).alias("votes")
        )
        .agg(
            collect_list(struct("product_code", "votes", lit(True).alias("is_listed")))
        )
    )
    popularity_votes = distinct_baskets.withColumn(
        "catalogue", catalogue.scalar()
    ).select("basket", inline("catalogue"))

    total_votes = F.sum("votes").over(Window.partitionBy("basket"))
    return (
        union_all([pair_votes, popularity_votes])
        .filter(~array_contains("basket", col("product_code")))
        .groupBy("basket", "product_code")
        .agg(F.sum("votes").alias("votes"), bool_or("is_listed").alias("is_listed"))
        .filter("is_listed")
        .select(
            "basket",
            "product_code",
            zeroifnull(ratio("votes", total_votes)).alias("score"),
        )
    )


def _collect_products_where(flag_column: str) -> Column:
    return sort_array(collect_list(when(col(flag_column), col("product_code"))))


def _to_vote_decimal(value: Column) -> Column:
    """Cast votes to decimal so that sums, and therefore ties, are deterministic across runs."""
    return value.cast("decimal(24,9)")
