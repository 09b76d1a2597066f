"""Convert RFM metrics into quintile scores, a weighted score and a segment."""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, datediff, lit

from policymart.codes import RFM_SEGMENTS
from policymart.config import AS_OF, CLOSED_MONTHS, USD_RATE
from policymart.functions.bands import band
from policymart.functions.months import Period
from policymart.functions.parsing import parse_date
from policymart.operators.ranking import with_tiles
from policymart.plans.rfm.metrics import base_metrics, monthly_metrics
from policymart.schemas import CUSTOMER, MONTH
from policymart.sources.scratch import Scratch, materialize

QUINTILES = 5
METRICS = ("recency", "frequency", "monetary")
SCORES = ("r_score", "f_score", "m_score")
SCORED_COLUMNS = (CUSTOMER, *METRICS, *SCORES, "score", "rfm_segment")


@dataclass(frozen=True)
class ScoreCard:
    """Weights for the three quintile scores and inclusive lower thresholds for the segments."""

    weights: tuple[int, int, int] = (1, 2, 3)
    medium_from: int = 20
    high_from: int = 27

    def total(self, score_columns: tuple[str, str, str] = SCORES) -> Column:
        """Return the weighted sum of the recency, frequency and monetary scores."""
        return sum(
            col(name) * weight
            for name, weight in zip(score_columns, self.weights, strict=True)
        )

    def segment(self, total_score: Column) -> Column:
        """Return the segment label for a total score."""
        return band(
            total_score, (self.medium_from - 1, self.high_from - 1), RFM_SEGMENTS
        )

    def apply(self, scores: DataFrame) -> DataFrame:
        """Add ``score`` and ``rfm_segment`` to rows that have the three quintile scores."""
        scored = scores.withColumn("score", self.total())
        return scored.withColumn("rfm_segment", self.segment(col("score")))


STANDARD_SCORECARD = ScoreCard()


def score_sort_keys() -> dict[str, Column]:
    """Map each score column to an integer sort key that orders its metric from worst to best."""
    cents = (col("monetary") * 100).cast("long")
    return dict(zip(SCORES, (-col("recency"), col("frequency"), cents), strict=True))


def score(
    metrics: DataFrame, card: ScoreCard = STANDARD_SCORECARD, by: str | None = None
) -> DataFrame:
    """Score materialized metrics by exact quintiles. Nulls rank lowest; customer IDs break ties."""
    return card.apply(with_tiles(metrics, score_sort_keys(), CUSTOMER, QUINTILES, by))


def segments(
    fact: DataFrame,
    as_of: date = AS_OF,
    usd_rate: Decimal = USD_RATE,
    card: ScoreCard = STANDARD_SCORECARD,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Return each person's metrics, scores, segment and ``last_month`` classified as a person.

    The result is a projection of one materialized table, so it is cheap to reuse.
    """
    metrics = base_metrics(fact, as_of, usd_rate, last_month=F.max(MONTH))
    return score((scratch or Scratch(fact.sparkSession)).materialize(metrics), card)


def monthly_segments(
    fact: DataFrame,
    period: Period = CLOSED_MONTHS,
    usd_rate: Decimal = USD_RATE,
    card: ScoreCard = STANDARD_SCORECARD,
) -> DataFrame:
    """Compute point-in-time segments for each month-end in the period."""
    return score(
        materialize(monthly_metrics(fact, period, usd_rate)), card, by="as_of_month"
    )


def purchase_segments(
    fact: DataFrame, as_of: date = AS_OF, usd_rate: Decimal = USD_RATE
) -> DataFrame:
    """Segment by days since the last policy start and active months; add the standard segment."""
    last_purchase = F.max(parse_date("start_date"))
    return _variant_segments(
        fact, last_purchase, count_distinct(MONTH), as_of, usd_rate
    )


def text_date_segments(
    fact: DataFrame, as_of: date = AS_OF, usd_rate: Decimal = USD_RATE
) -> DataFrame:
    """Segment with sign-up dates compared as strings; add the standard segment."""
    return _variant_segments(
        fact, parse_date(F.max("signup_date")), count("*"), as_of, usd_rate
    )


def _variant_segments(
    fact: DataFrame,
    last_activity: Column,
    frequency: Column,
    as_of: date,
    usd_rate: Decimal,
) -> DataFrame:
    """Score alternative recency and frequency definitions in the same pass as the standard ones."""
    metrics = base_metrics(
        fact, as_of, usd_rate, days=datediff(lit(as_of), last_activity), times=frequency
    ).toDF(
        CUSTOMER,
        "standard_recency",
        "standard_frequency",
        "monetary",
        "recency",
        "frequency",
    )
    sort_keys = {
        **score_sort_keys(),
        "standard_r": -col("standard_recency"),
        "standard_f": col("standard_frequency"),
    }
    scored = STANDARD_SCORECARD.apply(
        with_tiles(materialize(metrics), sort_keys, CUSTOMER, QUINTILES)
    )
    standard_segment = STANDARD_SCORECARD.segment(
        STANDARD_SCORECARD.total(("standard_r", "standard_f", "m_score"))
    )
    return scored.select(*SCORED_COLUMNS, standard_segment.alias("standard_segment"))
