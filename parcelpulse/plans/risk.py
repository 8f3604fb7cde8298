"""Which new orders will probably arrive late?

A logistic regression learns from deliveries that were over before a cutoff and scores the orders
bought since. It sees only what is known at purchase: the promised date, the route, the goods and the
calendar. Kinds of sellers, states and categories are hashed into a fixed number of columns, so the model's
size doesn't depend on how many there are.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelpulse.functions.labels import DELIVERED
from parcelpulse.functions.times import month_start, utc_date
from parcelpulse.plans.orders import DELIVERED_AT, ESTIMATED_AT, PURCHASED_AT, typed_orders

#: Days of promised delivery time at which the trend of the risk may bend.
BENDS = (7, 12, 17, 22, 30, 45)
KINDS = ["state", "seller", "category", "weekday", "season"]
AMOUNTS = ["price", "freight", "weight", "items"]
#: Columns that the kinds are hashed into.
HASHED = 4096


def late_after(estimated: str) -> Column:
    """The moment from which an undelivered order counts as late: 24 hours after its estimated date."""
    return F.col(estimated) + F.expr("interval 24 hours")


def purchase_features(orders: DataFrame, lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Orders with a readable purchase time and what was known at that moment, missing values as 0 or '?'."""
    of_line = lines.join(products.select("product_id", "product_category_name", "product_weight_g"), "product_id", "left")
    basket = of_line.groupBy("order_id").agg(
        F.sum("price").alias("price"), F.sum("freight_value").alias("freight"), F.sum("product_weight_g").alias("weight"),
        F.count_distinct("order_item_id").alias("items"), F.min("seller_id").alias("seller"),
        F.min("product_category_name").alias("category"))
    promised = (F.unix_seconds(ESTIMATED_AT) - F.unix_seconds(PURCHASED_AT)) / 86_400
    known = (typed_orders(orders, (PURCHASED_AT, DELIVERED_AT, ESTIMATED_AT)).where(F.col(PURCHASED_AT).isNotNull())
             .join(customers.select("customer_id", F.col("customer_state").alias("state")), "customer_id", "left")
             .join(basket, "order_id", "left"))
    day = utc_date(PURCHASED_AT)
    return known.select(
        "order_id", "order_status", PURCHASED_AT, DELIVERED_AT, ESTIMATED_AT,
        F.isnull(ESTIMATED_AT).cast("double").alias("no_promise"), F.coalesce(promised, F.lit(0.0)).alias("promised"),
        *(F.coalesce(F.greatest(promised - b, F.lit(0.0)), F.lit(0.0)).alias(f"promised_over_{b}") for b in BENDS),
        *(F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))).alias(c) for c in AMOUNTS),
        *(F.coalesce(F.col(c), F.lit("?")).alias(c) for c in ("state", "seller", "category")),
        F.dayofweek(day).cast("string").alias("weekday"), F.month(day).cast("string").alias("season"))


def scoring_start(orders: DataFrame, months: int = 2) -> Column:
    """Start of the UTC month ``months`` before that of the latest purchase."""
    latest = typed_orders(orders, (PURCHASED_AT,)).agg(F.max(PURCHASED_AT).alias("latest"))
    return latest.select(F.timestamp_seconds(F.unix_date(F.add_months(month_start("latest"), -months)) * 86_400)).scalar()


def fit_late_risk(features: DataFrame, cutoff: Column, strength: float = 0.003) -> PipelineModel:
    """Learn from orders bought and delivered before the cutoff, so nothing is used that wasn't known then.

    Orders that could still have become late after the cutoff are left out: of those, only the quick deliveries
    would be there. ``strength`` is the L2 penalty that holds rare sellers and categories near the mean.
    """
    past = (features.where((F.col("order_status") == DELIVERED) & (F.col(PURCHASED_AT) < cutoff) & (F.col(DELIVERED_AT) < cutoff)
                           & (late_after(ESTIMATED_AT) < cutoff))
            .withColumn("late", (F.col(DELIVERED_AT) >= late_after(ESTIMATED_AT)).cast("double")))
    amounts = ["no_promise", "promised", *(f"promised_over_{b}" for b in BENDS), *AMOUNTS]
    return Pipeline(stages=[
        FeatureHasher(inputCols=KINDS, outputCol="kinds", numFeatures=HASHED),
        VectorAssembler(inputCols=[*amounts, "kinds"], outputCol="features"),
        LogisticRegression(labelCol="late", regParam=strength, maxIter=60),
    ]).fit(past)


def late_delivery_risk(features: DataFrame, cutoff: Column, model: PipelineModel) -> DataFrame:
    """The risk of a late arrival, 0 to 1, of each order bought since the cutoff, whatever its status."""
    return (model.transform(features.where(F.col(PURCHASED_AT) >= cutoff))
            .select("order_id", vector_to_array("probability")[1].alias("late_risk")))


def risk_quality(risks: DataFrame, features: DataFrame) -> DataFrame:
    """How good the risks were for those orders that have been delivered since.

    One row: scored orders, late_share, mean_risk, and ranking, the chance that a late order had a higher risk than another.
    """
    known = (risks.join(features.where((F.col("order_status") == DELIVERED) & F.col(DELIVERED_AT).isNotNull() & F.col(ESTIMATED_AT).isNotNull()), "order_id")
             .select("late_risk", (F.col(DELIVERED_AT) >= late_after(ESTIMATED_AT)).cast("double").alias("late")))
    sums = known.agg(F.count("*").alias("scored_orders"), F.avg("late").alias("late_share"), F.avg("late_risk").alias("mean_risk"))
    share = sums.first()["late_share"]
    ranking = None
    if share and share < 1:  # both kinds of orders are there
        ranking = BinaryClassificationEvaluator(rawPredictionCol="late_risk", labelCol="late").evaluate(known)
    return sums.withColumn("ranking", F.lit(ranking).cast("double"))
