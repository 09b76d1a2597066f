"""Customer lifetime value (CLV) estimates and break-even loyalty budgets."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    greatest,
    lead,
    least,
    lit,
    row_number,
    sequence,
    sort_array,
    when,
    zeroifnull,
)

from policymart.config import CLOSED_MONTHS, USD_RATE
from policymart.functions.money import total, total_in_soles
from policymart.functions.months import Period
from policymart.functions.parsing import is_valid_month
from policymart.operators.aggregates import last_per_key, union_all
from policymart.operators.joins import broadcast_if_small
from policymart.plans.models.lapse import (
    LAPSE_MONTHS,
    LapseModel,
    build_monthly_features,
)
from policymart.schemas import CUSTOMER, MONTH, SNAPSHOT_KEY
from policymart.sources.scratch import Scratch, materialize

_AMOUNTS = ("premium", "commission")

# Customers inactive for at least this many months share a single reactivation rate.
_LONG_INACTIVITY_MONTHS = 6


@dataclass(frozen=True)
class ValuationParams:
    """Projection horizon, discount rate and share of lapses prevented by a loyalty offer."""

    horizon_months: int = 60
    annual_discount_rate: float = 0.10
    lapses_prevented: float = 0.25


STANDARD_VALUATION = ValuationParams()


def lifetime_values(
    histories: Sequence[DataFrame],
    period: Period = CLOSED_MONTHS,
    valuation: ValuationParams = STANDARD_VALUATION,
    usd_rate: Decimal = USD_RATE,
) -> DataFrame:
    """Estimate discounted future premium and commission in soles for each customer in any history.

    Estimates are fitted on all months up to the end of the period. Active customers keep paying
    the typical amounts for their products, with a monthly survival probability from the lapse
    model. Those amounts grow by the historical cross-sell among holders of the same products.

    Inactive customers reactivate with the ``return_probability`` observed for their length of
    inactivity, then keep their last products at the average lapse risk. Customers first seen after
    the period also get the average risk. Customers who never held a policy are valued at 0.

    ``loyalty_budget`` is the break-even spend: the expected commission lost to a lapse in the next
    quarter, multiplied by the share of lapses that an offer prevents.
    """
    _, policies, _ = histories
    scratch = Scratch(policies.sparkSession)
    period = period.reaching_back(policies)
    features = scratch.materialize(build_monthly_features(histories, period, usd_rate))
    risks = features.filter(col(MONTH) == period.last).select(
        CUSTOMER, LapseModel.fit(features).probability().alias("lapse_probability")
    )
    mean_risk = risks.agg(F.round(avg("lapse_probability"), 9)).first()[0]
    holdings = scratch.materialize(_monthly_holdings(policies, period.last, usd_rate))

    p_lapse = coalesce("lapse_probability", lit(mean_risk), lit(1.0))
    p_survival = F.pow(1 - p_lapse, 1 / LAPSE_MONTHS)
    discounted_survival = p_survival / (1 + valuation.annual_discount_rate) ** (1 / 12)
    level_factor, growth_factor = _annuity_factors(
        discounted_survival, valuation.horizon_months
    )
    is_active = col("paused_months").eqNullSafe(0)
    gap = least("paused_months", lit(_LONG_INACTIVITY_MONTHS))
    p_return = when(
        col("paused_months") > 0, lit(_reactivation_rates(holdings))[gap - 1]
    )
    p_active = when(is_active, 1.0).otherwise(zeroifnull(p_return))
    premium, commission = (
        p_active
        * (
            col(f"monthly_{name}") * level_factor
            + col(f"growth_{name}") * growth_factor
        )
        for name in _AMOUNTS
    )
    commission_at_risk = commission * zeroifnull("lapse_probability")
    customers = union_all(history.select(CUSTOMER) for history in histories).distinct()
    amounts = [f"{kind}_{name}" for kind in ("monthly", "growth") for name in _AMOUNTS]
    accounts = customers.join(_summarise_accounts(holdings), CUSTOMER, "left").fillna(
        0, amounts
    )
    return accounts.join(risks, CUSTOMER, "left").select(
        CUSTOMER,
        is_active.alias("is_active"),
        "monthly_premium",
        "monthly_commission",
        "lapse_probability",
        p_return.alias("return_probability"),
        (p_active * _annuity_factors(p_survival, valuation.horizon_months)[0]).alias(
            "expected_months"
        ),
        F.round(premium, 2).alias("future_premium"),
        F.round(p_active * col("growth_premium") * growth_factor, 2).alias(
            "cross_sell_premium"
        ),
        F.round(commission, 2).alias("future_commission"),
        F.round(commission_at_risk * valuation.lapses_prevented, 2).alias(
            "loyalty_budget"
        ),
    )


def _monthly_holdings(
    policies: DataFrame, last_month: str, usd_rate: Decimal
) -> DataFrame:
    """Aggregate ``products``, typical amounts and next-month cross-sell per customer and month.

    ``month_no`` is 0 in ``last_month``. A product's typical amount is the median of its last three
    months, which is robust to a single mistyped line. The ``next_`` amounts cover products first
    held in the following month, and are null if the customer was not observed in that month.
    """

    def to_month_index(month: Column) -> Column:
        return month.substr(1, 4).cast("int") * 12 + month.substr(5, 2).cast("int")

    def rolling_median(name: str) -> Column:
        lagged = (
            coalesce(F.lag(name, lag).over(product_window), col(name)) for lag in (1, 2)
        )
        return greatest(sort_array(array(name, *lagged))[1], lit(0))

    product_window = Window.partitionBy(CUSTOMER, "product_code").orderBy("month_no")
    customer_window = Window.partitionBy(CUSTOMER).orderBy("month_no")
    has_next = (lead("month_no").over(customer_window) == col("month_no") + 1) & (
        col("month_no") < 0
    )
    return (
        policies.filter(is_valid_month(MONTH))
        .groupBy(*SNAPSHOT_KEY, "product_code")
        .agg(*(total_in_soles(name, usd_rate).alias(name) for name in _AMOUNTS))
        # Safe to partition by customer: each now has at most one row per product and month.
        .repartition(CUSTOMER)
        .withColumn(
            "month_no", to_month_index(col(MONTH)) - to_month_index(lit(last_month))
        )
        .withColumn("is_new", row_number().over(product_window) == 1)
        .withColumns({name: rolling_median(name) for name in _AMOUNTS})
        .groupBy(CUSTOMER, "month_no")
        .agg(
            collect_set("product_code").alias("products"),
            *(total(name).alias(f"monthly_{name}") for name in _AMOUNTS),
            *(total(when(col("is_new"), col(name))).alias(name) for name in _AMOUNTS),
        )
        .withColumns(
            {
                f"next_{name}": when(has_next, lead(name).over(customer_window))
                for name in _AMOUNTS
            }
        )
    )


def _summarise_accounts(holdings: DataFrame) -> DataFrame:
    """Return each customer's ``paused_months``, monthly amounts and cross-sell growth.

    Uses the customer's latest month up to month 0, falling back to their first month after it.
    Growth is the mean monthly cross-sell per product, averaged over the customer's products.
    """
    growth = (
        holdings.withColumn("product_code", explode("products"))
        .groupBy("product_code")
        .agg(*(avg(f"next_{name}").alias(f"growth_{name}") for name in _AMOUNTS))
    )
    monthly_columns = [f"monthly_{name}" for name in _AMOUNTS]
    ranked = holdings.select(
        CUSTOMER,
        (col("month_no") <= 0).alias("is_known"),
        (-F.abs("month_no")).alias("nearness"),
        greatest(-col("month_no"), lit(0)).alias("paused_months"),
        "products",
        *monthly_columns,
    )
    return (
        last_per_key(ranked, [CUSTOMER], ["is_known", "nearness"])
        .withColumn("product_code", explode_outer("products"))
        .join(broadcast_if_small(materialize(growth)), "product_code", "left")
        .groupBy(CUSTOMER, "paused_months", *monthly_columns)
        .agg(*(avg(f"growth_{name}").alias(f"growth_{name}") for name in _AMOUNTS))
    )


def _reactivation_rates(holdings: DataFrame) -> list[float]:
    """Return the share of customers active a quarter later, after 1, 2, ... inactive months."""
    months, as_of = col("months"), col("then")
    last_seen = array_max(F.filter(months, lambda month: month <= as_of))
    rates = (
        holdings.filter("month_no <= 0")
        .groupBy(CUSTOMER)
        .agg(collect_set("month_no").alias("months"))
        .filter(array_min(months) < -LAPSE_MONTHS)
        .withColumn("then", explode(sequence(array_min(months), lit(-LAPSE_MONTHS))))
        .groupBy(least(as_of - last_seen, lit(_LONG_INACTIVITY_MONTHS)).alias("pause"))
        .agg(avg(array_contains(months, as_of + LAPSE_MONTHS).cast("int")))
    )
    rate_by_gap = dict(rates.collect())
    return [rate_by_gap.get(gap, 0.0) for gap in range(1, _LONG_INACTIVITY_MONTHS + 1)]


def _annuity_factors(factor: Column, months: int) -> tuple[Column, Column]:
    """Return the sums of ``factor**t`` and ``t * factor**t`` for t from 1 to ``months``."""
    # The closed forms divide by 1 - factor, so cap it just below 1 to avoid division by zero.
    q = least(factor, lit(1 - 1e-6))
    level_factor = q * (1 - F.pow(q, months)) / (1 - q)
    return level_factor, (level_factor - F.pow(q, months + 1) * months) / (1 - q)
