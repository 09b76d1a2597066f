"""Queries that train and apply the models on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from policymart.functions.money import cast_decimals_to_double
from policymart.plans.models.clusters import rfm_clusters
from policymart.plans.models.forecast import premium_backtest
from policymart.plans.models.lapse import lapse_backtest
from policymart.plans.models.lifetime_value import lifetime_values
from policymart.plans.models.offers import recommend_offers
from policymart.plans.rfm.scoring import segments
from policymart.plans.warehouse.dimensions import PRODUCT
from policymart.plans.warehouse.star import Star
from policymart.sources.tables import ParquetFolder, read_histories, read_policies


def cluster_customers_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each person to one of three RFM clusters, reported alongside their segment."""
    return rfm_clusters(segments(Star.from_inputs(spark, data_dir).fact))


def predict_customer_lapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's probability of having no policy in three months, and the outcome."""
    return lapse_backtest(read_histories(ParquetFolder(spark, data_dir)))


def recommend_next_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three products per customer and flag those bought in the next quarter."""
    products = ParquetFolder(spark, data_dir).read(PRODUCT.master)
    return recommend_offers(read_policies(spark, data_dir), products)


def backtest_premium_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's premium forecast for the last quarter with actuals and a baseline."""
    return cast_decimals_to_double(premium_backtest(read_policies(spark, data_dir)))


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each customer's future premium, commission and break-even loyalty budget."""
    return cast_decimals_to_double(
        lifetime_values(read_histories(ParquetFolder(spark, data_dir)))
    )
