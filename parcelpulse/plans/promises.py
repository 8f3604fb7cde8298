"""By when will a new order very probably arrive?

A ridge regression on the logarithm of the delivery time learns from past deliveries what route, goods and calendar
change. Deliveries that it has not seen then tell by how much its estimate must be stretched to hold for the wanted share
of orders. The estimate stored with an order plays no part, since the promise is to replace it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelpulse.functions.labels import DELIVERED
from parcelpulse.plans.orders import DELIVERED_AT, ESTIMATED_AT, PURCHASED_AT
from parcelpulse.plans.risk import AMOUNTS, HASHED, KINDS, late_after

#: Delivery times below half a day count as half a day, so that misdated ones don't bend the logarithm.
SHORTEST_DAYS = 0.5


def _days_taken() -> Column:
    return (F.unix_seconds(DELIVERED_AT) - F.unix_seconds(PURCHASED_AT)) / 86_400


def _arrived(features: DataFrame) -> DataFrame:
    return features.where((F.col("order_status") == DELIVERED) & F.col(DELIVERED_AT).isNotNull())


def fit_promises(features: DataFrame, cutoff: Column, chance: float = 0.9, settled_days: int = 60,
                 strength: float = 0.1, without_history: float = 30.0) -> PipelineModel:
    """Learn from orders bought and delivered before the cutoff; the model adds ``promised_days`` to purchase features.

    Orders of the last ``settled_days`` before the cutoff are left out, because only the quick ones among them have
    arrived. Four fifths of the orders, chosen by a hash of their id, fit the regression; the rest set how far it is
    stretched. Without past deliveries every order is promised in ``without_history`` days.
    """
    settled = cutoff - F.make_dt_interval(days=F.lit(settled_days))
    past = (_arrived(features).where((F.col(PURCHASED_AT) < settled) & (F.col(DELIVERED_AT) < cutoff))
            .withColumn("log_days", F.log(F.greatest(_days_taken(), F.lit(SHORTEST_DAYS))))
            .withColumn("_held_out", F.pmod(F.xxhash64("order_id"), F.lit(5)) == 0))
    fitted, held_out = past.where("not _held_out"), past.where("_held_out")
    if fitted.isEmpty() or held_out.isEmpty():
        return PipelineModel([SQLTransformer(statement=f"SELECT *, {without_history}D AS promised_days FROM __THIS__")])
    model = Pipeline(stages=[
        FeatureHasher(inputCols=KINDS, outputCol="kinds", numFeatures=HASHED),
        VectorAssembler(inputCols=[*AMOUNTS, "kinds"], outputCol="features"),
        LinearRegression(labelCol="log_days", predictionCol="expected", regParam=strength, solver="l-bfgs"),
    ]).fit(fitted)
    stretch = (model.transform(held_out)
               .agg(F.percentile_approx(F.exp(F.col("log_days") - F.col("expected")), chance, 10_000)).first()[0])
    return PipelineModel([*model.stages, SQLTransformer(
        statement=f"SELECT *, exp(expected) * {stretch!r}D AS promised_days FROM __THIS__")])


def delivery_date_promises(features: DataFrame, cutoff: Column, model: PipelineModel) -> DataFrame:
    """The time by which each order bought since the cutoff should arrive, whatever its status."""
    promised = F.timestamp_seconds(F.unix_seconds(PURCHASED_AT) + F.round(F.col("promised_days") * 86_400).cast("bigint"))
    return (model.transform(features.where(F.col(PURCHASED_AT) >= cutoff))
            .select("order_id", promised.alias("promised_by")))


def promise_quality(promises: DataFrame, features: DataFrame) -> DataFrame:
    """How the new promises and the stored estimates held for orders that have arrived since, one row each.

    ``in_time`` is the share of orders that kept the promise (an estimate is kept until 24 hours after it, as everywhere),
    ``mean_days`` how long after the purchase it lay. Orders without an estimate count for the new promise only.
    """
    known = _arrived(features).join(promises, "order_id")
    kinds = F.array(
        F.struct(F.lit("new").alias("promise"), F.col("promised_by").alias("by"),
                 (F.col(DELIVERED_AT) <= F.col("promised_by")).alias("kept")),
        F.struct(F.lit("estimate").alias("promise"), F.col(ESTIMATED_AT).alias("by"),
                 (F.col(DELIVERED_AT) < late_after(ESTIMATED_AT)).alias("kept")))
    return (known.select(PURCHASED_AT, F.inline(kinds)).where("by is not null").groupBy("promise")
            .agg(F.count("*").alias("orders"), F.avg(F.col("kept").cast("int")).alias("in_time"),
                 F.avg((F.unix_seconds("by") - F.unix_seconds(PURCHASED_AT)) / 86_400).alias("mean_days")))
