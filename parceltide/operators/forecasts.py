"""Forecasts for new orders and shipments, trained on the data available at a cutoff time.

Both use MLlib generalised linear models, which are fitted in a few passes. Categorical features
are hashed, so no vocabulary is needed and null or unseen values are safe. Seller cardinality is
too high for an in-memory model, so seller effects are joined from a separate table.
"""

import logging
import math
from collections.abc import Callable
from datetime import datetime

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parceltide.functions.expressions import aliased_columns
from parceltide.functions.times import HOUR, elapsed, timestamp_literal
from parceltide.operators.dedup import distinct_orders, distinct_shipments
from parceltide.operators.deliveries import first_deliveries
from parceltide.operators.joins import lookup
from parceltide.session import durable

logger = logging.getLogger(__name__)

# Amounts and durations are encoded as log ratios to these typical values.
_TYPICAL_FREIGHT_BRL = 20
_TYPICAL_PROMISED_HOURS = 144
_TYPICAL_TRANSIT_HOURS = 72

# Regularisation strength that shrinks effects towards 0, as an equivalent number of training examples.
_PRIOR_WEIGHT = 10.0
_HASH_BUCKETS = 512
# Huber loss threshold on the natural log scale. The influence of larger residuals is capped.
_HUBER_DELTA = 0.5


def _log_ratio(value: str, baseline: float) -> str:
    """Build SQL for a log ratio, using asinh to dampen outliers from clock and data entry errors."""
    return f"IF({value} > 0, asinh(ln({value} / {baseline}D)), 0D)"


_SHARED_FEATURES = {
    "product_category": "product_category",
    "state_code": "state_code",
    "freight": _log_ratio("freight_value_brl", _TYPICAL_FREIGHT_BRL),
    "promise": _log_ratio("promised_hours", _TYPICAL_PROMISED_HOURS),
}


def _filter_produced_before(events: DataFrame, cutoff: datetime) -> DataFrame:
    return events.filter(F.col("produced_at") < timestamp_literal(cutoff))


def _fit(
    training_data: DataFrame, features: list[str], family: str
) -> Callable[[DataFrame], DataFrame]:
    """Fit a model to ``label`` and return a function that adds the linear predictor as ``score``.

    Gaussian models are refitted once, downweighting examples with large residuals. With fewer than
    two distinct labels, no model is fitted and the score is a constant based on the smoothed label mean.
    """
    count, label_sum, has_variance = training_data.selectExpr(
        "count(*)", "coalesce(sum(label), 0D)", "min(label) < max(label)"
    ).first()
    if not has_variance:
        logger.warning(
            "The %d examples have no two different labels, so the forecast is a constant.",
            count,
        )
        score = (
            math.log((label_sum + 1) / (count - label_sum + 1))
            if family == "binomial"
            else label_sum / (count + 1)
        )
        return lambda df: df.withColumn("score", F.lit(score))
    hasher = FeatureHasher(
        inputCols=features, outputCol="features", numFeatures=_HASH_BUCKETS
    )
    estimator = GeneralizedLinearRegression(
        family=family,
        linkPredictionCol="score",
        regParam=_PRIOR_WEIGHT / count,
        tol=1e-2,
    )
    model = estimator.fit(hasher.transform(training_data))
    if family == "gaussian":
        weight_sql = (
            f"{_HUBER_DELTA}D / greatest(abs(label - score), {_HUBER_DELTA}D) AS weight"
        )
        weighted = model.transform(hasher.transform(training_data)).selectExpr(
            "label", "features", weight_sql
        )
        model = estimator.setWeightCol("weight").fit(weighted)
    return lambda df: model.transform(hasher.transform(df))


def sla_breach_risk(orders: DataFrame, scans: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the probability that each order placed at or after ``cutoff`` misses its delivery deadline.

    The model is trained on orders due before the cutoff, using only events produced before it.
    Each seller's effect is estimated with one damped Newton step on the residuals of its orders.
    """

    def prepare_orders(order_events: DataFrame) -> DataFrame:
        columns = (
            "seller_id",
            "product_category",
            "state_code",
            "freight_value_brl",
            "sla_deadline_at",
        )
        promised_hours = elapsed("event_time", "sla_deadline_at", HOUR)
        return distinct_orders(order_events, *columns).withColumn(
            "promised_hours", promised_hours
        )

    features = aliased_columns(seller_id="seller_id", **_SHARED_FEATURES)
    training_data = durable(
        prepare_orders(_filter_produced_before(orders, cutoff))
        .filter(F.col("sla_deadline_at") < timestamp_literal(cutoff))
        .join(
            first_deliveries(_filter_produced_before(scans, cutoff), "order_id"),
            "order_id",
            "left",
        )
        .select(
            *aliased_columns(label="IF(delivered_at <= sla_deadline_at, 0D, 1D)"),
            *features,
        )
    )
    predict = _fit(training_data, list(_SHARED_FEATURES), "binomial")
    seller_effects = (
        predict(training_data)
        .selectExpr("seller_id", "label", "1 / (1 + exp(-score)) AS risk")
        .groupBy("seller_id")
        .agg(
            *aliased_columns(
                effect=f"sum(label - risk) / (sum(risk * (1 - risk)) + {_PRIOR_WEIGHT})"
            )
        )
    )
    new_orders = (
        prepare_orders(orders)
        .filter(F.col("event_time") >= timestamp_literal(cutoff))
        .select("order_id", *features)
    )
    return lookup(
        predict(new_orders).select("order_id", "seller_id", "score"),
        seller_effects,
        ["seller_id"],
    ).selectExpr(
        "order_id", "1 / (1 + exp(-score - coalesce(effect, 0))) AS miss_probability"
    )


def transit_times(
    orders: DataFrame, shipments: DataFrame, scans: DataFrame, cutoff: datetime
) -> DataFrame:
    """Predict the hours from pickup to delivery for each shipment created at or after ``cutoff``.

    Transit times are approximately log-normal, so fitting their logarithm estimates the median,
    which minimises absolute error.
    """

    def enrich_shipments(
        unique_shipments: DataFrame, order_events: DataFrame
    ) -> DataFrame:
        order_details = distinct_orders(
            order_events, "product_category", "state_code", "freight_value_brl"
        )
        promised_hours = elapsed("actual_pickup_at", "estimated_delivery_at", HOUR)
        return lookup(
            unique_shipments.withColumn("promised_hours", promised_hours),
            order_details.drop("event_time"),
            ["order_id"],
        )

    shipment_columns = (
        "order_id",
        "event_time",
        "carrier_code",
        "actual_pickup_at",
        "estimated_delivery_at",
    )
    features = {"carrier_code": "carrier_code", **_SHARED_FEATURES}
    delivered = (
        distinct_shipments(
            _filter_produced_before(shipments, cutoff), *shipment_columns
        )
        .join(
            first_deliveries(_filter_produced_before(scans, cutoff), "shipment_id"),
            "shipment_id",
        )
        .withColumn("transit_hours", elapsed("actual_pickup_at", "delivered_at", HOUR))
        .filter("transit_hours > 0")
    )
    label = _log_ratio("transit_hours", _TYPICAL_TRANSIT_HOURS)
    training_data = durable(
        enrich_shipments(delivered, _filter_produced_before(orders, cutoff)).select(
            *aliased_columns(label=label, **features)
        )
    )
    predict = _fit(training_data, list(features), "gaussian")
    new_shipments = distinct_shipments(shipments, *shipment_columns).filter(
        F.col("event_time") >= timestamp_literal(cutoff)
    )
    return predict(
        enrich_shipments(new_shipments, orders).select(
            "shipment_id", *aliased_columns(**features)
        )
    ).selectExpr(
        "shipment_id", f"{_TYPICAL_TRANSIT_HOURS} * exp(score) AS predicted_hours"
    )
