"""Predict the probability that an order line makes a loss, using features known at the time of sale.

A line makes a loss when the cost of goods and freight exceeds the discounted price. The model is therefore a logistic
regression on discount and freight, with an offset per sub-category, market and ship mode to capture cost differences.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, least, lit

from tallystar.functions.money import ratio
from tallystar.operators.star import Star
from tallystar.runtime import stage
from tallystar.sources.store import Snapshot, Store

CATEGORICAL_FEATURES = ["sub_category", "market", "ship_mode"]
NUMERIC_FEATURES = ["discount", "freight_share", "freight_share_of_list_price"]

# Freight above twice the sales amount always results in a loss.
MAX_FREIGHT_SHARE = 2.0


def build_line_features(
    star: Star, max_freight_share: float = MAX_FREIGHT_SHARE
) -> DataFrame:
    """Return each line's order ``year``, ``is_loss`` label and features. No feature is derived from profit.

    The freight-to-sales ratio is capped at ``max_freight_share``, which is also the value used for lines without sales.
    """
    measures = ["sales", "discount", "shipping_cost", "profit"]
    lines = star.with_unmatched().lines(
        "row_id", "order_date", *CATEGORICAL_FEATURES, *measures
    )
    discount = col("discount").cast("double")
    freight_share = least(
        F.abs(ratio(col("shipping_cost"), col("sales"))), lit(max_freight_share)
    )
    return lines.select(
        "row_id",
        F.year("order_date").alias("year"),
        (col("profit") < 0).alias("is_loss"),
        *CATEGORICAL_FEATURES,
        discount,
        freight_share.alias("freight_share"),
        (freight_share * (1 - discount)).alias("freight_share_of_list_price"),
    )


def train_model(train_df: DataFrame) -> PipelineModel:
    """Fit the model on all given lines. Feature hashing keeps its size fixed regardless of category cardinality."""
    stages = [
        FeatureHasher(
            inputCols=CATEGORICAL_FEATURES, outputCol="categories", numFeatures=2048
        ),
        VectorAssembler(
            inputCols=[*NUMERIC_FEATURES, "categories"], outputCol="features"
        ),
        LogisticRegression(family="binomial", regParam=1e-4, maxIter=50, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(
        train_df.withColumn("label", col("is_loss").cast("double"))
    )


def score(model: PipelineModel, lines: DataFrame) -> DataFrame:
    """Add the predicted ``loss_probability`` to each line."""
    return model.transform(lines).select(
        *lines.columns, vector_to_array("probability")[1].alias("loss_probability")
    )


def errors(scored_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Compute the mean squared error of the model and of a baseline, the historical loss rate at the same discount."""
    label = col("is_loss").cast("double")
    rates = stage(
        train_df.groupBy("discount").agg(
            F.sum(label).alias("losses"), count("*").alias("lines")
        )
    )
    overall_rate = rates.agg(F.sum("losses") / F.sum("lines")).scalar()
    predictions = scored_df.join(rates, "discount", "left")
    return predictions.withColumn(
        "baseline", coalesce(col("losses") / col("lines"), overall_rate)
    ).agg(
        count("*").alias("line_count"),
        avg((col("loss_probability") - label) ** 2).alias("model_error"),
        avg((col("baseline") - label) ** 2).alias("baseline_error"),
    )


def publish_loss_risk(
    star: Star,
    store: Store,
    year: int = 2014,
    max_freight_share: float = MAX_FREIGHT_SHARE,
) -> Snapshot:
    """Train on the years before ``year``, save the model, and score that year's lines with the saved model.

    Publishes the ``scores`` and ``errors`` tables and records the model's path in the snapshot's ``model`` note.
    Without training data, no model is saved and every line gets a probability of 0.5.
    """
    features = stage(build_line_features(star, max_freight_share))
    train_df = features.where(col("year") < year)
    test_df = features.where(col("year") == year)
    draft = store.rebuild()
    if train_df.isEmpty():
        path = None
        scored_df = test_df.withColumn("loss_probability", lit(0.5))
    else:
        path = draft.path("model")
        train_model(train_df).save(path)
        scored_df = score(PipelineModel.load(path), test_df)
    draft.write(
        "scores", scored_df.select("row_id", "discount", "is_loss", "loss_probability")
    )
    draft.write("errors", errors(draft.read("scores"), train_df))
    return draft.publish(model=path)
