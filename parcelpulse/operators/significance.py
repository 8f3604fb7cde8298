"""Hypothesis tests computed from aggregated counts.

Both tests reduce the data to counts per distinct value (or per cell) with an
ordinary map-side combined aggregation, then finish on that small table. Only
the count table, never the observations, is ordered or windowed, so the work
on the full data is one shuffle of partial counts. Counts are cast to double
before multiplying, so millions of tied rows cannot overflow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelpulse.functions.stats import chi_square_upper_tail, normal_two_sided_p


def contingency_table(df: DataFrame, row: str, col: str) -> DataFrame:
    """Counts per (row level, column level), including empty cells.

    Rows with a NULL in either variable are left out. The observations are
    counted once; each row level then looks up its count for every column
    level. Both variables should have few levels, as a test needs anyway.
    """
    counts = (df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
              .groupBy(row, col).agg(F.count(F.lit(1)).alias("n")))
    rows = (counts.withColumn("_levels", F.collect_set(col).over(Window.partitionBy()))
            .groupBy(row).agg(F.first("_levels").alias("_levels"),
                              F.map_from_entries(F.collect_list(F.struct(col, "n"))).alias("_counts")))
    return (rows.select(row, "_counts", F.explode("_levels").alias(col))
            .select(row, col, F.coalesce(F.try_element_at("_counts", F.col(col)), F.lit(0)).cast("bigint").alias("n")))


def chi_square_test(table: DataFrame, row: str, col: str, n: str = "n") -> DataFrame:
    """Pearson's independence test on a long contingency table.

    Expected counts use the margins; a 2×2 table gets Yates' continuity
    correction, clamped so it never exceeds |O − E|. With a single row or
    column level the test is undefined: dof 0, NULL statistic and p-value.
    Returns one row: statistic, dof, p_value, min_expected.
    """
    whole = Window.partitionBy()
    cells = table.select(
        row, col, F.col(n).cast("double").alias("o"),
        F.sum(F.col(n).cast("double")).over(Window.partitionBy(row)).alias("_rt"),
        F.sum(F.col(n).cast("double")).over(Window.partitionBy(col)).alias("_ct"),
        F.sum(F.col(n).cast("double")).over(whole).alias("_total"),
    ).withColumn("e", F.try_divide(F.col("_rt") * F.col("_ct"), F.col("_total")))
    summary = cells.agg(
        F.count_distinct(row).alias("r"),
        F.count_distinct(col).alias("c"),
        F.min("e").alias("min_expected"),
        F.collect_list(F.struct("o", "e")).alias("_cells"),
    )
    yates = (F.col("r") == 2) & (F.col("c") == 2)
    terms = F.transform(
        "_cells",
        lambda x: F.try_divide(
            F.pow(F.abs(x["o"] - x["e"])
                  - F.when(yates, F.least(F.lit(0.5), F.abs(x["o"] - x["e"]))).otherwise(0.0), 2),
            x["e"]))
    dof = ((F.col("r") - 1) * (F.col("c") - 1)).cast("int")
    stat = F.when(dof > 0, F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + t))
    return summary.select(
        stat.alias("statistic"),
        F.coalesce(dof, F.lit(0)).alias("dof"),
        chi_square_upper_tail(stat, dof).alias("p_value"),
        F.col("min_expected"),
    )


def rank_sum_test(df: DataFrame, value: str, group: str, x_level: str, y_level: str) -> DataFrame:
    """Two-sided Wilcoxon rank-sum (Mann–Whitney) test, normal approximation.

    Ties share their mid-rank; the variance has the tie correction and z the
    continuity correction. ``statistic`` is W = U of the x sample. z and the
    p-value are NULL when every value ties (zero variance). The job fails
    unless both levels are present, and rows of other levels are an error too.
    Returns one row: n_x, n_y, statistic, z, p_value.
    """
    obs = df.where(F.col(value).isNotNull() & F.col(group).isNotNull())
    per_value = obs.groupBy(value).agg(
        F.count(F.lit(1)).cast("double").alias("t"),
        F.count_if(F.col(group) == x_level).cast("double").alias("cx"),
        F.count_if(F.col(group) == y_level).cast("double").alias("cy"),
    )
    # The running count runs over distinct values only (five for review scores).
    below = F.coalesce(F.sum("t").over(
        Window.orderBy(value).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    ranked = per_value.withColumn("midrank", below + (F.col("t") + 1.0) / 2.0)
    s = ranked.agg(
        F.sum("cx").alias("nx"), F.sum("cy").alias("ny"), F.sum("t").alias("nn"),
        F.sum(F.col("cx") * F.col("midrank")).alias("rx"),
        F.sum(F.col("t") * F.col("t") * F.col("t") - F.col("t")).alias("ties"),
    )
    nx, ny, nn = F.col("nx"), F.col("ny"), F.col("nn")
    w = F.col("rx") - nx * (nx + 1.0) / 2.0
    var = nx * ny / 12.0 * (nn + 1.0 - F.try_divide(F.col("ties"), nn * (nn - 1.0)))
    d = w - nx * ny / 2.0
    sigma = F.sqrt(var)
    z = F.when(var > 0, (d - 0.5 * F.signum(d)) / sigma)
    checked = F.when(
        (nx > 0) & (ny > 0) & (nx + ny == nn), F.lit(True)
    ).otherwise(F.raise_error(F.lit("rank-sum test needs exactly the two groups, both non-empty")))
    return s.where(checked).select(
        nx.cast("bigint").alias("n_x"), ny.cast("bigint").alias("n_y"),
        w.alias("statistic"), z.alias("z"), normal_two_sided_p(z).alias("p_value"),
    )


def stratified_odds_ratio(df: DataFrame, strata: list[str], exposed: str, outcome: str) -> DataFrame:
    """Odds ratio of ``outcome`` for exposed against other rows, compared only within strata (Mantel-Haenszel).

    Both flags must be non-NULL; NULL is a stratum value like any other. Strata of one row compare nothing and
    are left out. Returns one row: strata, n, crude_odds_ratio (strata ignored), odds_ratio, statistic (with
    continuity correction) and p_value; what would divide by zero is NULL.
    """
    def cell(of_exposed: bool, with_outcome: bool):
        return F.count_if((F.col(exposed) == of_exposed) & (F.col(outcome) == with_outcome)).cast("double")

    per = (df.groupBy(*strata)
           .agg(cell(True, True).alias("a"), cell(True, False).alias("b"), cell(False, True).alias("c"), cell(False, False).alias("d"))
           .withColumn("n", F.expr("a + b + c + d")).where("n > 1"))
    s = per.agg(
        F.count(F.lit(1)).alias("strata"), F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n"),
        *(F.sum(x).alias(x) for x in "abcd"),
        F.expr("sum(a * d / n)").alias("agree"), F.expr("sum(b * c / n)").alias("differ"),
        F.abs(F.expr("sum(a - (a + b) * (a + c) / n)")).alias("excess"),
        F.expr("sum((a + b) * (c + d) * (a + c) * (b + d) / (n * n * (n - 1)))").alias("variance"))
    correction = F.when(F.col("excess") < 0.5, 0.0).otherwise(0.5)
    return (s.withColumn("statistic", F.try_divide(F.pow(F.col("excess") - correction, 2), F.col("variance")))
            .select("strata", "n", F.expr("try_divide(a * d, b * c)").alias("crude_odds_ratio"),
                    F.expr("try_divide(agree, differ)").alias("odds_ratio"), "statistic",
                    chi_square_upper_tail(F.col("statistic"), F.lit(1)).alias("p_value")))


def false_discovery_adjusted(tests: DataFrame, p: str, weight: str) -> DataFrame:
    """Add ``adjusted_p``, Benjamini and Hochberg's correction for having made many tests.

    A row stands for ``weight`` tests with the same p-value. Pass one row per distinct outcome: the windows order the
    whole table, which must therefore be far smaller than the number of tests.
    """
    upwards = Window.orderBy(p)  # equal p-values share their rank
    downwards = Window.orderBy(F.desc(p))
    level = F.col(p) * F.sum(weight).over(Window.partitionBy()) / F.sum(weight).over(upwards)
    return (tests.withColumn("_level", level)
            .withColumn("adjusted_p", F.least(F.min("_level").over(downwards), F.lit(1.0))).drop("_level"))
