"""Quality rules per document, and verdicts per host learned from all of its documents.

Everything is a column expression: texts are split, hashed and counted within the scan's own tasks.
Rule failures are summed per host before the shuffle. A host's failure rate is shrunk towards the
mean of all hosts by a beta prior, whose strength follows from how much the hosts differ beyond
chance, so a host with few documents is not condemned for one bad page. A condemned host loses its
documents that fail any rule; its clean documents stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words are parted by space and the controls 9 to 13.
_SPACE = r"[\x20\x09-\x0D]+"
_SYMBOLS = "#*$%&|<>"
#: Words in the windows that are searched for repeats.
_WINDOW = 5


def rule_measures(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed and failed to rows with a text.

    All are counted over the whole text; a null text has no words. ``base_failed`` marks fewer than 10
    words, or over a fifth of them inside repeated five-word windows; ``failed`` also marks more than
    one symbol per ten words, or over three repeated lines per hundred words. Input columns with these names are replaced,
    and those named ``_words``, ``_lines``, ``_windows``, ``_sorted`` or ``_starts`` are dropped.
    """
    text = F.coalesce("text", F.lit(""))
    measured = (docs.withColumn("_words", F.array_remove(F.split(text, _SPACE), ""))
                .withColumn("_lines", F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(" \t\x0b\f\r"))) > 0))
                .withColumns({
                    "n_words": F.size("_words").cast("long"),
                    "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                    "n_symbols": (F.length(text) - F.length(F.translate(text, _SYMBOLS, ""))).cast("long"),
                    "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                    "_windows": F.when(F.size("_words") > _WINDOW, F.transform(
                        F.sequence(F.lit(0), F.size("_words") - _WINDOW),
                        lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(_WINDOW)])))})
                .drop("_words", "_lines"))
    # only the windows of texts with a repeat are put in order
    measured = (measured.withColumn("_sorted", F.when(
                    F.size("_windows") > F.size(F.array_distinct("_windows")),
                    F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))))
                .drop("_windows")
                .withColumn("_starts", F.array_sort(F.transform(F.filter(
                    "_sorted", lambda x, i: F.get("_sorted", i - 1)["hash"].eqNullSafe(x["hash"])
                    | F.get("_sorted", i + 1)["hash"].eqNullSafe(x["hash"])), lambda x: x["at"])))
                .drop("_sorted")
                .withColumn("n_repeat_words", F.coalesce(F.aggregate(
                    F.transform("_starts", lambda x, i: F.least(F.lit(_WINDOW), F.coalesce(F.get("_starts", i + 1) - x, F.lit(_WINDOW)))),
                    F.lit(0), lambda total, n: total + n), F.lit(0)).cast("long"))
                .drop("_starts"))
    base = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    return measured.withColumns({"base_failed": base,
                                 "failed": base | F.expr("10 * n_symbols > n_words or 100 * n_dup_lines > 3 * n_words")})


def with_verdicts(measured: DataFrame, host: str = "source", limit: float = 0.5) -> DataFrame:
    """Add host_rate, the host's shrunk failure rate, and kept, the verdict on the document.

    ``measured`` has the columns of ``rule_measures`` and is read twice, so pass stored rows. Documents
    without a host form one host. A document goes if it fails a base rule, or if it fails any rule and
    its host's rate is above ``limit``. With a single host the prior is as weak as one document.
    """
    hosts = (measured.groupBy(F.col(host).alias("_host"))
             .agg(F.count("*").alias("_n"), F.count_if("failed").alias("_bad")))
    rate = F.col("_bad") / F.col("_n")
    spread = (hosts.agg(F.avg(rate).alias("mean"), F.var_pop(rate).alias("variance"), F.avg(1 / F.col("_n")).alias("per_n"))
              .withColumn("chance", F.expr("mean * (1 - mean) * per_n"))
              # beta prior by moments: what chance alone adds to the variance is taken off, and the strength is held to 1..1000 documents
              .withColumn("strength", F.expr("least(1000D, greatest(1D, mean * (1 - mean) / greatest(variance - chance, 1e-9) - 1))")))
    prior = spread.select(F.struct("mean", "strength")).scalar()
    hosts = (hosts.withColumn("_prior", prior)
             .select("_host", F.expr("(_bad + _prior.mean * _prior.strength) / (_n + _prior.strength)").alias("host_rate")))
    return (measured.drop("host_rate").join(hosts, F.col(host).eqNullSafe(F.col("_host")), "left").drop("_host")
            .withColumn("kept", ~F.col("base_failed") & ~(F.col("failed") & (F.col("host_rate") > limit))))
