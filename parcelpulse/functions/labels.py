"""Labels and display strings used by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LATE = "Late"
ON_TIME = "On time or early"
LOW_REVIEW = "Low (1-3)"
HIGH_REVIEW = "High (4-5)"
UNKNOWN_CATEGORY = "unknown"
DELIVERED = "delivered"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def late_label(delay_days: str | Column, late_after_days: int = 0) -> Column:
    """'Late' when the delay exceeds the threshold, else 'On time or early'; NULL stays NULL."""
    d = _col(delay_days)
    return F.when(d > late_after_days, F.lit(LATE)).when(d <= late_after_days, F.lit(ON_TIME))


def low_review_label(score: str | Column, highest_low: int = 3) -> Column:
    """'Low (1-3)' for scores up to ``highest_low`` (0 included), else 'High (4-5)'."""
    s = _col(score)
    return F.when(s <= highest_low, F.lit(LOW_REVIEW)).when(s > highest_low, F.lit(HIGH_REVIEW))


def percent_text(ratio: str | Column, decimals: int = 1) -> Column:
    """Ratio as a percentage rounded half-even, e.g. 0.0812 -> '8.1%' (decimals=1); NULL stays NULL."""
    pct = F.bround(_col(ratio) * 100, decimals)
    return F.when(pct.isNotNull(), F.concat(F.format_string(f"%.{decimals}f", pct), F.lit("%")))


def thousands_text(x: str | Column, decimals: int = 0) -> Column:
    """Number rounded half-even with a comma between thousands, e.g. 1234567.5 -> '1,234,568'; NULL stays NULL."""
    rounded = F.bround(_col(x), decimals)
    return F.when(rounded.isNotNull(), F.format_string(f"%,.{decimals}f", rounded))


def short_number_text(x: str | Column, decimals: int = 2) -> Column:
    """Number rounded half-even and written without trailing zeros; NULL as 'NA'.

    4.125 -> '4.12', 4.10 -> '4.1', 4.00 -> '4'.
    """
    rounded = F.bround(_col(x), decimals).cast(f"decimal(38,{decimals})")
    text = F.regexp_replace(F.regexp_replace(rounded.cast("string"), r"0+$", ""), r"\.$", "")
    text = F.when(rounded.isNotNull() & (text.isin("", "-")), F.lit("0")).otherwise(text)
    return F.coalesce(text, F.lit("NA"))
