"""End-to-end report jobs that write their outputs to a folder.

Each job cleans and classifies the orders once, writes that intermediate
table to the run's folder and reads it back, so every output starts from the
same materialised rows (no re-parsing, and lineage is cut: a lost executor
recomputes from the written table, not from the raw exports). Outputs are
complete or absent: each run has a folder of its own, so a job run again after a
stop starts afresh, and results of earlier runs stay readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelpulse.plans import categories as cat
from parcelpulse.plans import cohorts as coh
from parcelpulse.plans import delivery as dlv
from parcelpulse.plans import orders as ords
from parcelpulse.plans import quality as qa
from parcelpulse.plans import retention as ret
from parcelpulse.plans import reviews as rev
from parcelpulse.plans.findings import key_findings
from parcelpulse.plans.orders import clean_delivered_orders
from parcelpulse.sources.tables import ShopTables


def write_output(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` whole to the new folder ``path`` and return the written table."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def publish_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Write ``df`` to the new folder ``path`` and let the catalog's table ``name`` stand for it.

    The table moves to the new rows in one step once they are complete. The folders of earlier runs stay,
    so whoever is still reading them isn't disturbed. An existing table must have the same columns. Returns
    the written rows.
    """
    spark = df.sparkSession
    written = write_output(df, path)
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path, "parquet")
    elif spark.table(name).dtypes == written.dtypes:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        raise ValueError(f"table {name} exists with other columns")
    return written


class _Run:
    """Shared, materialised inputs of one report run."""

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str):
        self.spark = spark
        self.t = ShopTables.load(spark, data_dir)
        self.out = out_dir.rstrip("/")
        self._clean = None
        self._scored = None
        self._profile = None

    @property
    def clean(self) -> DataFrame:
        if self._clean is None:
            self._clean = write_output(clean_delivered_orders(self.t.orders_in_file_order),
                                       f"{self.out}/_work/clean_delivered_orders")
        return self._clean

    @property
    def scored(self) -> DataFrame:
        if self._scored is None:
            self._scored = write_output(rev.scored_orders(self.clean, self.t.reviews),
                                        f"{self.out}/_work/scored_orders")
        return self._scored

    @property
    def profile(self) -> DataFrame:
        if self._profile is None:
            self._profile = write_output(ret.customer_repeat_profile(self.clean, self.t.customers),
                                         f"{self.out}/_work/customer_repeat_profile")
        return self._profile

    def write(self, name: str, df: DataFrame) -> DataFrame:
        return write_output(df, f"{self.out}/{name}")


def delivery_satisfaction_report(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Delivery and review job; returns the review statistics."""
    r = _Run(spark, data_dir, out_dir)
    r.write("delivery_cleaning_summary", dlv.delivery_cleaning_summary(r.t.orders))
    r.write("delay_histogram", dlv.delay_histogram(r.clean))
    r.write("late_delivery_share", dlv.late_delivery_share(r.clean))
    r.write("review_availability", rev.review_availability(r.clean, r.t.reviews))
    r.write("review_rank_sum_test", rev.review_rank_sum_test(r.scored))
    r.write("low_review_chi_square", rev.low_review_chi_square(r.scored))
    return r.write("review_stats", rev.review_stats(r.scored))


def repeat_purchase_report(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Retention job; returns repeat rates by first delivery experience."""
    r = _Run(spark, data_dir, out_dir)
    r.write("customer_repeat_profile", r.profile.drop("first_order_id"))
    r.write("repeat_chi_square", ret.repeat_chi_square(r.profile))
    return r.write("repeat_rate_by_experience", ret.repeat_rate_by_experience(r.profile))


def cohort_retention_report(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Cohort job; returns average retention at months 0, 1, 3, 6, 9 and 12."""
    r = _Run(spark, data_dir, out_dir)
    cells = r.write("cohort_revenue", coh.cohort_revenue(r.clean, r.t.customers, r.t.lines))
    retention = r.write("cohort_revenue_retention", coh.cohort_revenue_retention(cells))
    return r.write("avg_cohort_retention", coh.avg_cohort_retention(retention))


def category_report(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Category job; returns the labelled top ten and writes the full KPI table."""
    r = _Run(spark, data_dir, out_dir)
    pairs = cat.order_category_revenue(r.t.lines, r.t.products, r.t.categories)
    kpis = r.write("category_kpis", cat.category_kpis(pairs, r.scored))
    top = r.write("top_categories", cat.top_categories(kpis))
    return top.select(cat.CATEGORY, "orders_in_category", "revenue_in_category", "late_rate",
                      "mean_review", "position", "label")


def order_ingest_report(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the typed orders table and the quarantine of unreadable time text; return typed orders."""
    orders = ShopTables.load(spark, data_dir).orders_in_file_order
    write_output(ords.time_quarantine(orders), f"{out_dir}/time_quarantine")
    return write_output(ords.ingest_orders(orders), f"{out_dir}/typed_orders")


def data_quality_report(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Profiling job, run before any analysis; returns the NULL ranking.

    The written profile holds every column's NULL count, so the tables are read for it alone.
    """
    profile = write_output(qa.table_profile(ShopTables.load(spark, data_dir).by_name()), f"{out_dir}/table_profile")
    write_output(qa.any_missing(profile), f"{out_dir}/has_missing")
    return write_output(qa.most_missing(profile), f"{out_dir}/missing_by_column")


def key_findings_report(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the results that the headline numbers come from, each once, and the numbers as text; returns these."""
    r = _Run(spark, data_dir, out_dir)
    cells = coh.cohort_revenue(r.clean, r.t.customers, r.t.lines)
    pairs = cat.order_category_revenue(r.t.lines, r.t.products, r.t.categories)
    return r.write("key_findings", key_findings(
        r.write("late_delivery_share", dlv.late_delivery_share(r.clean)),
        r.write("review_stats", rev.review_stats(r.scored)),
        r.write("low_review_chi_square", rev.low_review_chi_square(r.scored)),
        r.write("repeat_rate_by_experience", ret.repeat_rate_by_experience(r.profile)),
        r.write("avg_cohort_retention", coh.avg_cohort_retention(coh.cohort_revenue_retention(cells))),
        r.write("top_categories", cat.top_categories(cat.category_kpis(pairs, r.scored)))))


REFRESH_OUTPUTS = (
    "delivery_cleaning_summary", "delay_histogram", "late_delivery_share", "review_availability",
    "review_stats", "review_boxplot", "review_rank_sum_test", "low_review_chi_square",
    "repeat_rate_by_experience", "repeat_chi_square", "cohort_revenue_retention",
    "avg_cohort_retention", "category_kpis", "top_categories",
)


def report_refresh(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write all fourteen report outputs under ``out_dir``; list each with its row count.

    Outputs built from another output (average retention, the top ten) read the written table.
    The returned counts are read back from the written files.
    """
    r = _Run(spark, data_dir, out_dir)
    t = r.t
    written: dict[str, DataFrame] = {}

    def put(name: str, df: DataFrame) -> None:
        written[name] = r.write(name, df)

    put("delivery_cleaning_summary", dlv.delivery_cleaning_summary(t.orders))
    put("delay_histogram", dlv.delay_histogram(r.clean))
    put("late_delivery_share", dlv.late_delivery_share(r.clean))
    put("review_availability", rev.review_availability(r.clean, t.reviews))
    put("review_stats", rev.review_stats(r.scored))
    put("review_boxplot", rev.review_boxplot(r.scored))
    put("review_rank_sum_test", rev.review_rank_sum_test(r.scored))
    put("low_review_chi_square", rev.low_review_chi_square(r.scored))
    put("repeat_rate_by_experience", ret.repeat_rate_by_experience(r.profile))
    put("repeat_chi_square", ret.repeat_chi_square(r.profile))
    put("cohort_revenue_retention",
        coh.cohort_revenue_retention(coh.cohort_revenue(r.clean, t.customers, t.lines)))
    put("avg_cohort_retention", coh.avg_cohort_retention(written["cohort_revenue_retention"]))
    put("category_kpis", cat.category_kpis(cat.order_category_revenue(t.lines, t.products, t.categories),
                                           r.scored))
    put("top_categories", cat.top_categories(written["category_kpis"]))
    frames = [written[name].agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("output_name"), "row_count") for name in REFRESH_OUTPUTS]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
