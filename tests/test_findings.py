"""The headline numbers read as text, and say so when a source value is missing."""

from parcelpulse import jobs
from parcelpulse.plans.findings import key_findings


def test_findings_as_text(spark):
    def table(rows: str, columns: str):
        return spark.sql(f"select * from values {rows} as t({columns})")

    found = key_findings(
        table("('Late', 1234L, 0.0812D), ('On time or early', 1000000L, 0.9188D)", "late_delivery, n, share"),
        table("('Late', 4.2D)", "late_delivery, mean_review"),
        table("(1234.55D)", "statistic"),
        table("('Late', 0.0304D), ('On time or early', 0D)", "first_late_delivery, repeat_rate"),
        table("(0, 1D)", "months_since_cohort, avg_retention"),
        table("(1, 2500000.5BD), (2, 7BD)", "position, revenue_in_category"))
    assert {r.finding: r.text for r in found.collect()} == {
        "delivered_orders": "1,001,234", "late_orders": "1,234", "late_share": "8.1%", "mean_review_late": "4.20",
        "mean_review_on_time": "NA", "low_review_statistic": "1,234.6", "repeat_rate_late": "3.04%",
        "repeat_rate_on_time": "0.00%", "month_1_retention": "NA", "top_category_revenue": "2,500,000"}


def test_findings_hold_the_results(spark, data_root):
    folder = f"{data_root}/sf0.001"
    found = {r.finding: r.value for r in jobs.key_findings_report(spark, folder).collect()}
    shares = jobs.late_delivery_share(spark, folder).collect()
    assert len(found) == 10 and found["delivered_orders"] == sum(r.n for r in shares)
    assert found["top_category_revenue"] == float(jobs.top_categories(spark, folder).orderBy("position").first().revenue_in_category)
