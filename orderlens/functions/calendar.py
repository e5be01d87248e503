"""Calendar fields the report groups by, derived from a zone-less order timestamp."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter month abbreviations, January first.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def month_name(month: Column) -> Column:
    """Three-letter English month name of a month number 1-12, independent of the locale."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), month)


def calendar_columns(ts: Column | str) -> dict[str, Column]:
    """``year``, ``month``, ``quarter`` (``2021Q4``), ``month_name`` and ``year_month``.

    ``quarter`` and ``year_month`` sort chronologically as text.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    year = F.year(ts)
    month = F.month(ts)
    return {
        "year": year,
        "month": month,
        "quarter": F.concat(F.lpad(year.cast("string"), 4, "0"), F.lit("Q"), F.quarter(ts).cast("string")),
        "month_name": month_name(month),
        "year_month": F.concat(
            F.lpad(year.cast("string"), 4, "0"), F.lit("-"), F.lpad(month.cast("string"), 2, "0")
        ),
    }
