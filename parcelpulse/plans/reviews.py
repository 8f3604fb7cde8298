"""Do late deliveries get lower review scores?

An order's review is its first ``order_reviews`` row in file order, even when
that row has no score and a later one does. Scored orders are clean delivered
orders whose first review has a score; scores outside 1-5 are kept as they
are except where a chart's axis limits them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelpulse.functions.labels import LATE, ON_TIME, low_review_label
from parcelpulse.functions.times import month_start
from parcelpulse.operators.distribution import boxplot_stats
from parcelpulse.operators.ordering import first_per_key
from parcelpulse.operators.significance import chi_square_test, contingency_table, rank_sum_test, stratified_odds_ratio
from parcelpulse.plans.orders import PURCHASED_AT
from parcelpulse.sources.tables import POS


def first_review_per_order(reviews: DataFrame) -> DataFrame:
    """One row per order: its first review row in file order.

    ``reviews`` must carry the file position column. Implemented as a
    ``min_by`` aggregate on order_id, so it combines map-side and needs one
    shuffle.
    """
    return first_per_key(
        reviews, ["order_id"], [F.col(POS)], ["review_id", "review_score", "review_creation_date"])


def first_review_scores(reviews: DataFrame) -> DataFrame:
    """(order_id, review_score) of each order's first review row, NULL scores kept.

    With a numeric value and a numeric position this is a hash aggregate.
    """
    return reviews.groupBy("order_id").agg(F.min_by("review_score", POS).alias("review_score"))


def orders_with_first_review(clean: DataFrame, reviews: DataFrame) -> DataFrame:
    """Clean delivered orders left-joined to their first review's score."""
    return clean.join(first_review_scores(reviews), "order_id", "left")


def scored_orders(clean: DataFrame, reviews: DataFrame) -> DataFrame:
    """Clean delivered orders whose first review has a score."""
    return orders_with_first_review(clean, reviews).where(F.col("review_score").isNotNull())


def review_availability(clean: DataFrame, reviews: DataFrame) -> DataFrame:
    """How many clean delivered orders have a first-review score (share to 4 digits)."""
    joined = orders_with_first_review(clean, reviews)
    out = joined.agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count("review_score").alias("with_review"),
    ).withColumn("without_review", F.col("delivered_orders") - F.col("with_review"))
    return out.withColumn(
        "share_with_review",
        F.bround(F.try_divide(F.col("with_review").cast("double"), F.col("delivered_orders")), 4))


def review_stats(scored: DataFrame) -> DataFrame:
    """Score count, mean, exact median and sample standard deviation per late label."""
    s = F.col("review_score")
    return scored.groupBy("late_delivery").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.avg(s).alias("mean_review"),
        F.median(s).cast("double").alias("median_review"),
        F.stddev_samp(s).alias("sd_review"),
    )


def review_stats_by_purchase_month(scored: DataFrame) -> DataFrame:
    """Scored orders, late share and mean first-review score per UTC purchase month.

    Follows satisfaction over time: the overall mean next to the on-time and
    late means, so a month where late orders pile up shows both effects. One
    hash aggregate on the month, combined map-side.
    """
    s = F.col("review_score")
    late = F.col("late_delivery") == LATE
    return scored.groupBy(month_start(PURCHASED_AT).alias("purchase_month")).agg(
        F.count(F.lit(1)).alias("scored_orders"),
        F.count_if(late).cast("bigint").alias("late_orders"),
        F.avg(late.cast("double")).alias("late_share"),
        F.avg(s).alias("mean_review"),
        F.avg(F.when(F.col("late_delivery") == ON_TIME, s)).alias("mean_review_on_time"),
        F.avg(F.when(late, s)).alias("mean_review_late"),
    )


def review_stats_by_state(scored: DataFrame, customers: DataFrame) -> DataFrame:
    """Scored orders, late share and mean first-review score per customer state.

    Does regional lateness explain regional satisfaction? Scored orders are
    first summed per customer_id (combined map-side, so a hot or NULL
    customer id reaches the join as one row), then joined to customers and
    summed per state. Orders without a customer row, or whose customer has no
    state, form the NULL state.
    """
    late = F.col("late_delivery") == LATE
    per_customer = scored.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_orders"),
        F.count_if(late).cast("bigint").alias("_late"),
        F.sum("review_score").cast("bigint").alias("_score"),
        F.sum(F.when(late, F.col("review_score"))).cast("bigint").alias("_late_score"))
    joined = per_customer.join(customers.select("customer_id", "customer_state"), "customer_id", "left")
    return (joined.groupBy("customer_state")
            .agg(F.sum("_orders").alias("scored_orders"), F.sum("_late").alias("late_orders"),
                 F.sum("_score").alias("_score"), F.sum("_late_score").alias("_late_score"))
            .select("customer_state", "scored_orders", "late_orders",
                    (F.col("late_orders") / F.col("scored_orders")).alias("late_share"),
                    (F.col("_score") / F.col("scored_orders")).alias("mean_review"),
                    F.try_divide(F.col("_late_score"), F.col("late_orders")).alias("mean_review_late")))


def mean_review_by_delay_days(scored: DataFrame) -> DataFrame:
    """Scored orders and their mean first-review score per whole-day delay."""
    return scored.groupBy("delivery_delay_days").agg(
        F.count(F.lit(1)).alias("n_orders"), F.avg("review_score").alias("mean_review"))


def review_boxplot(scored: DataFrame) -> DataFrame:
    """Box-plot numbers of scores 1-5 per late label."""
    return boxplot_stats(scored, "review_score", "late_delivery", limits=(1, 5))


def review_rank_sum_test(scored: DataFrame) -> DataFrame:
    """Rank-sum test of scores, late orders as the first sample."""
    return rank_sum_test(scored, "review_score", "late_delivery", LATE, ON_TIME)


def with_low_review(scored: DataFrame, highest_low: int = 3) -> DataFrame:
    return scored.withColumn("low_review", low_review_label("review_score", highest_low))


def low_review_contingency(scored: DataFrame) -> DataFrame:
    """Scored orders per (late label, low/high review), zero cells included."""
    return contingency_table(with_low_review(scored), "late_delivery", "low_review")


def low_review_chi_square(scored: DataFrame) -> DataFrame:
    """Chi-square test of late label against low/high review."""
    return chi_square_test(low_review_contingency(scored), "late_delivery", "low_review")


def review_score_distribution(scored: DataFrame) -> DataFrame:
    """Orders per (label, score) and their share within the label."""
    per = scored.groupBy("late_delivery", "review_score").agg(F.count(F.lit(1)).alias("n"))
    return per.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("late_delivery")))


def approx_review_median_by_status(scored: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate median score per late label."""
    return scored.groupBy("late_delivery").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.percentile_approx("review_score", 0.5, accuracy).cast("int").alias("approx_median"),
    )


def late_effect_adjusted(scored: DataFrame, customers: DataFrame, highest_low: int = 3) -> DataFrame:
    """Do late orders get more low reviews than others from the same state and purchase month?

    Orders without a customer row or a readable purchase time form strata of their own.
    """
    rows = scored.join(customers.select("customer_id", "customer_state"), "customer_id", "left").select(
        "customer_state", month_start(PURCHASED_AT).alias("purchase_month"),
        (F.col("late_delivery") == LATE).alias("late"), (F.col("review_score") <= highest_low).alias("low"))
    return stratified_odds_ratio(rows, ["customer_state", "purchase_month"], "late", "low").withColumnRenamed("n", "orders")


#: Letters with the marks that combine with them.
WORD = r"[\p{L}\p{M}]+"


def late_review_words(clean: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per word of review messages, the share of late and of other orders whose first review has it.

    Words are compared in lower case and otherwise as written, so accents count, and an accent typed as a mark of its own
    differs from an accented letter. Orders whose first review has no word are left out. Each order also counts once
    under a NULL word; these counts are the totals that the shares are taken of.
    """
    first = reviews.groupBy("order_id").agg(F.min_by("review_comment_message", POS).alias("message"))
    words = F.array_distinct(F.regexp_extract_all(F.lower("message"), F.lit(WORD), F.lit(0)))
    late = F.col("late_delivery") == LATE
    counts = (clean.join(first, "order_id").select("late_delivery", words.alias("words")).where(F.size("words") > 0)
              .select("late_delivery", F.explode(F.array_append("words", F.lit(None).cast("string"))).alias("word"))
              .groupBy("word").agg(F.count_if(late).alias("late_reviews"), F.count_if(~late).alias("other_reviews")))
    totals = counts.where("word is null").select(F.struct("late_reviews", "other_reviews")).scalar()
    return (counts.where("word is not null").withColumn("_all", totals)
            .withColumns({"late_share": F.expr("try_divide(late_reviews, _all.late_reviews)"),
                          "other_share": F.expr("try_divide(other_reviews, _all.other_reviews)")})
            .withColumn("ratio", F.try_divide("late_share", "other_share")).drop("_all"))
