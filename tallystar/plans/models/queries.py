"""Entry points that fit models on the mart in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallystar.plans.models.clusters import cluster_customers
from tallystar.plans.models.forecast import forecast_revenue
from tallystar.plans.models.loss_risk import publish_loss_risk
from tallystar.sources.store import Store
from tallystar.sources.tables import read_mart


def loss_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on the years before 2014, and score the lines of 2014 with it."""
    snapshot = publish_loss_risk(
        read_mart(spark, data_dir), Store.scratch(spark, "loss-risk")
    )
    return snapshot.read("scores").select("row_id", "is_loss", "loss_probability")


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's monthly forecast for 2014, along with actual and prior-year revenue."""
    return forecast_revenue(read_mart(spark, data_dir))


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all customers into five clusters by purchasing behaviour."""
    return cluster_customers(read_mart(spark, data_dir).fact)
