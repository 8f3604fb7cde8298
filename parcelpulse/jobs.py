"""Runnable analyses: each takes a SparkSession and a folder of Parquet exports.

Every function reads the tables it needs by name from ``data_dir`` and
returns a lazy DataFrame; nothing is computed until the caller acts on it.
The folder holds ``shop_orders``, ``shop_customers``, ``order_lines``,
``order_reviews``, ``shop_products`` and ``category_names``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelpulse.plans import categories as cat
from parcelpulse.plans import cohorts as coh
from parcelpulse.plans import delivery as dlv
from parcelpulse.plans import facts, hotspots
from parcelpulse.plans import orders as ords
from parcelpulse.plans import quality as qa
from parcelpulse.plans import promises, reports
from parcelpulse.plans import retention as ret
from parcelpulse.plans import reviews as rev
from parcelpulse.plans import risk, sellers
from parcelpulse.session import fresh_subdir
from parcelpulse.sources.tables import CUSTOMERS, LINES, ORDERS, REVIEWS, ShopTables, table_path
from parcelpulse.streaming import alerts
from parcelpulse.streaming import jobs as sjobs


def _t(spark: SparkSession, data_dir: str) -> ShopTables:
    return ShopTables.load(spark, data_dir)


def _clean(t: ShopTables) -> DataFrame:
    return ords.clean_delivered_orders(t.orders)


def _clean_in_file_order(t: ShopTables) -> DataFrame:
    return ords.clean_delivered_orders(t.orders_in_file_order)


def _scored(t: ShopTables) -> DataFrame:
    return rev.scored_orders(_clean(t), t.reviews)


def _profile(t: ShopTables) -> DataFrame:
    return ret.customer_repeat_profile(_clean_in_file_order(t), t.customers)


def _pairs(t: ShopTables) -> DataFrame:
    return cat.order_category_revenue(t.lines, t.products, t.categories)


def _kpis(t: ShopTables) -> DataFrame:
    return cat.category_kpis(_pairs(t), _scored(t))


def _cells(t: ShopTables) -> DataFrame:
    return coh.cohort_revenue(_clean(t), t.customers, t.lines)


# Ingest and data quality ---------------------------------------------------

def order_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write typed orders (with file position) and the unreadable-time quarantine; return typed orders."""
    return reports.order_ingest_report(spark, data_dir, _report_dir(spark, "order_ingest"))


def time_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order time text that is present but unreadable: (order_id, column_name, raw_text)."""
    return ords.time_quarantine(_t(spark, data_dir).orders)


def timestamp_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.timestamp_parse_failures(_t(spark, data_dir).orders)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.table_profile(_t(spark, data_dir).by_name())


def has_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.has_missing(_t(spark, data_dir).by_name())


def missing_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.missing_by_column(_t(spark, data_dir).by_name())


def orphan_keys_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.orphan_keys_audit(_t(spark, data_dir).by_name())


def duplicate_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.duplicate_rows_audit(_t(spark, data_dir).by_name())


def review_multiplicity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.review_multiplicity_audit(_t(spark, data_dir).reviews)


def status_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.status_value_counts(_t(spark, data_dir).orders)


def unmapped_category_names(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return cat.unmapped_category_names(t.products, t.categories, t.lines)


# Delivery -------------------------------------------------------------------

def missing_delivery_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return dlv.missing_delivery_dates(_t(spark, data_dir).orders)


def delivery_cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return dlv.delivery_cleaning_summary(_t(spark, data_dir).orders)


def delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return ords.delivery_delay(_t(spark, data_dir).orders)


def delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return dlv.delay_histogram(_clean(_t(spark, data_dir)))


def late_delivery_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return dlv.late_delivery_share(_clean(_t(spark, data_dir)))


def late_share_by_purchase_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return dlv.late_share_by_purchase_month(_clean(_t(spark, data_dir)))


def late_share_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean delivered orders, late orders, late share and mean delay per customer state."""
    t = _t(spark, data_dir)
    return dlv.late_share_by_state(_clean(t), t.customers)


def delay_summary_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return dlv.delay_summary_by_status(_clean(_t(spark, data_dir)))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return dlv.approx_delay_quantiles(_clean(_t(spark, data_dir)))


# Reviews --------------------------------------------------------------------

def first_review_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return rev.first_review_per_order(_t(spark, data_dir).reviews)


def review_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return rev.review_availability(_clean(t), t.reviews)


def review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return rev.review_stats(_scored(_t(spark, data_dir)))


def review_stats_by_purchase_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored orders, late share and mean scores (overall, on time, late) per purchase month."""
    return rev.review_stats_by_purchase_month(_scored(_t(spark, data_dir)))


def review_stats_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored orders, late share, mean score and mean late-order score per customer state."""
    t = _t(spark, data_dir)
    return rev.review_stats_by_state(_scored(t), t.customers)


def mean_review_by_delay_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return rev.mean_review_by_delay_days(_scored(_t(spark, data_dir)))


def review_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    return rev.review_boxplot(_scored(_t(spark, data_dir)))


def review_rank_sum_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return rev.review_rank_sum_test(_scored(_t(spark, data_dir)))


def low_review_contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    return rev.low_review_contingency(_scored(_t(spark, data_dir)))


def low_review_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    return rev.low_review_chi_square(_scored(_t(spark, data_dir)))


def review_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return rev.review_score_distribution(_scored(_t(spark, data_dir)))


def approx_review_median_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return rev.approx_review_median_by_status(_scored(_t(spark, data_dir)))


# Retention ------------------------------------------------------------------

def delivered_orders_with_person(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return ret.delivered_orders_with_person(_clean(t), t.customers)


def first_delivered_order_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return ret.first_delivered_order_per_person(_clean_in_file_order(t), t.customers)


def customer_repeat_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return _profile(_t(spark, data_dir)).drop("first_order_id")


def repeat_rate_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    return ret.repeat_rate_by_experience(_profile(_t(spark, data_dir)))


def repeat_contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    return ret.repeat_contingency(_profile(_t(spark, data_dir)))


def repeat_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    return ret.repeat_chi_square(_profile(_t(spark, data_dir)))


def approx_monthly_active_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return ret.approx_monthly_active_persons(_clean(t), t.customers)


# Cohorts --------------------------------------------------------------------

def order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return coh.order_revenue(_t(spark, data_dir).lines)


def order_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return coh.order_cohorts(_clean(t), t.customers, t.lines)


def cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cells(_t(spark, data_dir))


def cohort_revenue_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return coh.cohort_revenue_retention(_cells(_t(spark, data_dir)))


def avg_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return coh.avg_cohort_retention(coh.cohort_revenue_retention(_cells(_t(spark, data_dir))))


# Categories -----------------------------------------------------------------

def product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return cat.product_categories(t.products, t.categories)


def order_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pairs(_t(spark, data_dir))


def category_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return _kpis(_t(spark, data_dir))


def freight_share_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, lines, item value, freight and freight share of item value per category."""
    t = _t(spark, data_dir)
    return cat.freight_share_by_category(t.lines, t.products, t.categories)


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.top_categories(_kpis(_t(spark, data_dir)))


def category_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return cat.category_revenue_share(t.lines, t.products, t.categories)


def approx_category_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return cat.approx_category_distinct_orders(t.lines, t.products, t.categories)


# Reports --------------------------------------------------------------------

def _report_dir(spark: SparkSession, job: str) -> str:
    """A new output folder per run, so that results of earlier runs stay readable."""
    return fresh_subdir(spark, f"report-{job}")


def delivery_satisfaction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.delivery_satisfaction_report(
        spark, data_dir, _report_dir(spark, "delivery_satisfaction"))


def repeat_purchase_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.repeat_purchase_report(spark, data_dir, _report_dir(spark, "repeat_purchase"))


def cohort_retention_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cohort_retention_report(spark, data_dir, _report_dir(spark, "cohort_retention"))


def category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_report(spark, data_dir, _report_dir(spark, "category"))


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.data_quality_report(spark, data_dir, _report_dir(spark, "data_quality"))


def report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_refresh(spark, data_dir, _report_dir(spark, "refresh"))


# Streams --------------------------------------------------------------------
# Each call starts a new stream with its own checkpoint folder and reads the
# exports as they are; the stream functions themselves resume from any
# checkpoint folder they are given.

def streaming_late_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return sjobs.streaming_late_share(
        spark, table_path(data_dir, ORDERS), fresh_subdir(spark, "stream-late-share"))


def streaming_daily_delivery_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sjobs.streaming_daily_delivery_counts(
        spark, table_path(data_dir, ORDERS), fresh_subdir(spark, "stream-daily-counts"))


def streaming_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return sjobs.streaming_category_revenue(
        spark, table_path(data_dir, LINES), t.products, t.categories,
        fresh_subdir(spark, "stream-category-revenue"))


def streaming_review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return sjobs.streaming_review_stats(
        spark, table_path(data_dir, ORDERS), table_path(data_dir, REVIEWS),
        fresh_subdir(spark, "stream-review-stats"))


def streaming_cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return sjobs.streaming_cohort_revenue(
        spark, table_path(data_dir, ORDERS), table_path(data_dir, CUSTOMERS),
        table_path(data_dir, LINES), fresh_subdir(spark, "stream-cohort-revenue"))


# Sellers --------------------------------------------------------------------

def seller_delivery_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller: orders, revenue, clean delivered and late orders, late rate, mean score."""
    t = _t(spark, data_dir)
    return sellers.seller_delivery_kpis(t.lines, _clean(t), t.reviews)


def late_delivery_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where late orders lose their time: approval, handover, carrier or a promise that was too short."""
    t = _t(spark, data_dir)
    return dlv.late_delivery_causes(_clean(t), t.lines)


def key_findings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the study's headline numbers, each with its value and readable text; return them."""
    return reports.key_findings_report(spark, data_dir, _report_dir(spark, "key_findings"))


def repeat_purchase_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """How soon people buy again after a late or an on-time first delivery; writes the test of the two curves too."""
    t, folder = _t(spark, data_dir), _report_dir(spark, "repeat_purchase_timing")
    spans = reports.write_output(ret.repeat_spans(_clean_in_file_order(t), t.customers), f"{folder}/spans")
    reports.write_output(ret.repeat_timing_test(spans), f"{folder}/log_rank_test")
    return reports.write_output(ret.repeat_purchase_timing(spans), f"{folder}/curves")


def late_effect_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether late orders get more low reviews than others from the same state and month."""
    t = _t(spark, data_dir)
    return rev.late_effect_adjusted(_scored(t), t.customers)


def late_review_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which words stand more often in reviews of late orders than in others."""
    t = _t(spark, data_dir)
    return rev.late_review_words(_clean(t), t.reviews)


def order_line_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide table of order lines and publish it in the catalog as ``order_line_facts``."""
    t = _t(spark, data_dir)
    table = facts.order_line_facts(t.lines, t.orders, t.customers, t.reviews, t.products, t.categories)
    return reports.publish_table(table, "order_line_facts", _report_dir(spark, "order_line_facts"))


def late_delivery_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn which orders arrive late and score those of the latest months; saves the model and its quality."""
    t, folder = _t(spark, data_dir), _report_dir(spark, "late_delivery_risk")
    features = reports.write_output(risk.purchase_features(t.orders, t.lines, t.customers, t.products), f"{folder}/features")
    cutoff = risk.scoring_start(t.orders)
    model = risk.fit_late_risk(features, cutoff)
    model.save(f"{folder}/model")
    risks = reports.write_output(risk.late_delivery_risk(features, cutoff, model), f"{folder}/risks")
    reports.write_output(risk.risk_quality(risks, features), f"{folder}/quality")
    return risks


def overdue_order_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for orders that were late before they arrived, from the order stream."""
    return alerts.overdue_order_alerts(spark, table_path(data_dir, ORDERS), fresh_subdir(spark, "stream-overdue-alerts"))


def delivery_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders underway and overdue at the end of each day."""
    return dlv.delivery_backlog(_t(spark, data_dir).orders)


def late_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sellers, states, categories, months and their pairs whose orders are late too often to be chance."""
    t, folder = _t(spark, data_dir), _report_dir(spark, "late_hotspots")
    groups = reports.write_output(
        hotspots.late_groups(_clean(t), t.customers, t.lines, t.products, t.categories), f"{folder}/groups")
    return hotspots.late_hotspots(groups)


def late_delivery_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Later revenue lost per person when the first delivery is late, with a margin of error."""
    t = _t(spark, data_dir)
    return ret.late_delivery_cost(_clean_in_file_order(t), t.customers, t.lines)


def next_purchase_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """What people buy next after a purchase in each category."""
    t = _t(spark, data_dir)
    return cat.next_purchase_categories(_clean_in_file_order(t), t.customers, t.lines, t.products, t.categories)


def delivery_date_promises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn how long deliveries take and promise a date for the orders of the latest months; saves the model and its quality."""
    t, folder = _t(spark, data_dir), _report_dir(spark, "delivery_date_promises")
    features = reports.write_output(risk.purchase_features(t.orders, t.lines, t.customers, t.products), f"{folder}/features")
    cutoff = risk.scoring_start(t.orders)
    model = promises.fit_promises(features, cutoff)
    model.save(f"{folder}/model")
    promised = reports.write_output(promises.delivery_date_promises(features, cutoff, model), f"{folder}/promises")
    reports.write_output(promises.promise_quality(promised, features), f"{folder}/quality")
    return promised
