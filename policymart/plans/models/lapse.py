"""Lapse (churn) prediction: the probability that a customer holds no policy in three months."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    exp,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
    month,
    when,
    xxhash64,
    year,
)

from policymart.codes import CHANNEL_LABELS, FLAG_SET, STATUS_LABELS
from policymart.config import TRAINING_MONTHS, USD_RATE
from policymart.functions.money import total_in_soles
from policymart.functions.months import Period, add_months
from policymart.functions.parsing import parse_age, parse_date
from policymart.plans.rfm.metrics import is_person
from policymart.schemas import CUSTOMER, FLAGS, MONTH, SNAPSHOT_KEY
from policymart.sources.scratch import materialize

# Prediction horizon: a customer has lapsed if they have no policy line this many months later.
LAPSE_MONTHS = 3

# Thresholds, in years, for the binary features on age and tenure since signup.
AGE_THRESHOLDS = (30, 45, 60)
TENURE_THRESHOLDS = (1, 2, 5)

_NON_FEATURE_COLUMNS = (*SNAPSHOT_KEY, "lapsed")


@dataclass(frozen=True)
class LapseModel:
    """Logistic regression model over the features from ``build_monthly_features``."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(cls, features: DataFrame) -> "LapseModel":
        """Fit the model on the labeled rows.

        Coefficients are rounded to six decimals to hide noise from floating-point summation order.
        """
        labeled = features.filter(isnotnull("lapsed"))
        row_count, lapse_count = labeled.agg(count("*"), count_if("lapsed")).first()
        if not 0 < lapse_count < row_count:
            return cls(math.log((lapse_count + 1) / (row_count - lapse_count + 1)), {})
        feature_cols = [
            name for name in labeled.columns if name not in _NON_FEATURE_COLUMNS
        ]
        training_df = labeled.select(
            array_to_vector(array(*feature_cols)).alias("features"),
            col("lapsed").cast("double").alias("label"),
        )
        model = LogisticRegression(regParam=1e-3, tol=1e-5).fit(training_df)
        weights = (round(float(weight), 6) for weight in model.coefficients.toArray())
        return cls(
            round(model.intercept, 6), dict(zip(feature_cols, weights, strict=True))
        )

    def probability(self) -> Column:
        """Return the lapse probability for a row from ``build_monthly_features``."""
        terms = (col(name) * weight for name, weight in self.weights.items())
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))


def build_monthly_features(
    histories: Sequence[DataFrame], period: Period, usd_rate: Decimal = USD_RATE
) -> DataFrame:
    """Build one feature row per customer-month with a policy line, using only data in ``period``.

    The ``lapsed`` label is null if the outcome falls after the period. Each history table is first
    aggregated to one row per key, so duplicates and large accounts do not cause join fan-out.
    """
    customers, policies, flags = (
        df.filter(period.contains()).groupBy(*SNAPSHOT_KEY) for df in histories
    )
    month_window = Window.partitionBy(CUSTOMER).orderBy(period.position())
    has_lapsed = (
        count("*").over(month_window.rangeBetween(LAPSE_MONTHS, LAPSE_MONTHS)) == 0
    )
    return (
        _policy_features(policies, usd_rate)
        .join(_customer_features(customers), list(SNAPSHOT_KEY), "left")
        .join(_flag_features(flags), list(SNAPSHOT_KEY), "left")
        .fillna(0.0)
        .withColumn(
            "lapsed", when(period.position() < len(period) - LAPSE_MONTHS, has_lapsed)
        )
    )


def lapse_backtest(
    histories: Sequence[DataFrame], period: Period = TRAINING_MONTHS
) -> DataFrame:
    """Return the lapse probability and actual outcome per customer in the period's last month."""
    _, policies, _ = histories
    features = materialize(
        build_monthly_features(histories, period.reaching_back(policies))
    )
    predictions = features.filter(col(MONTH) == period.last).select(
        CUSTOMER, LapseModel.fit(features).probability().alias("lapse_probability")
    )
    holdout = policies.filter(col(MONTH) == add_months(period.last, LAPSE_MONTHS))
    retained = holdout.select(CUSTOMER).distinct().withColumn("lapsed", lit(False))
    return predictions.join(retained, CUSTOMER, "left").fillna({"lapsed": True})


def _policy_features(policies: GroupedData, usd_rate: Decimal) -> DataFrame:
    product_hash = xxhash64("product_code")
    return _aggregate_features(
        policies,
        log_lines=log(count("*")),
        log_premium=log1p(greatest(total_in_soles("premium", usd_rate), lit(0))),
        has_several_products=F.min(product_hash) != F.max(product_hash),
        **{
            f"channel_{code}": bool_or(col("channel_code") == code)
            for code in CHANNEL_LABELS
        },
    )


def _customer_features(customers: GroupedData) -> DataFrame:
    age = F.max(parse_age("age"))
    income = F.max("income")
    signup = F.max(parse_date("signup_date"))
    # Two yyyyMM values differ by less than 100 * n if and only if they are under n years apart.
    tenure_years = (col(MONTH).cast("int") - year(signup) * 100 - month(signup)) / 100
    return _aggregate_features(
        customers,
        is_person=bool_or(is_person()),
        has_income=income > 0,
        log_income=log1p(greatest(income, lit(0))),
        **{
            f"age_under_{threshold}": age.between(1, threshold - 1)
            for threshold in AGE_THRESHOLDS
        },
        **{
            f"tenure_under_{threshold}": tenure_years < threshold
            for threshold in TENURE_THRESHOLDS
        },
        **{
            f"status_{code}": bool_or(col("status_code") == code)
            for code in STATUS_LABELS
        },
    )


def _flag_features(flags: GroupedData) -> DataFrame:
    return _aggregate_features(
        flags, **{flag: bool_or(col(flag) == FLAG_SET) for flag in FLAGS}
    )


def _aggregate_features(grouped: GroupedData, **aggregates: Column) -> DataFrame:
    return grouped.agg(
        *(expr.cast("double").alias(name) for name, expr in aggregates.items())
    )
