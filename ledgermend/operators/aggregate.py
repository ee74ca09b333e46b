"""Aggregations: calendar buckets and distinct parent keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERIOD_MONTHS = {"month": 1, "quarter": 3, "year": 12}


def group_by_period(df: DataFrame, date_col: str, period: str = "month",
                    count_col: str = "rows", distinct_col: str | None = None) -> DataFrame:
    """Bucket rows by calendar period.

    One row per period holding rows: ``<period>_start``, the count (of
    distinct ``distinct_col`` values when given), and ``date_from`` /
    ``date_to``, the inclusive and exclusive bounds that select the bucket.
    """
    start = F.trunc(F.col(date_col), period)
    counted = (F.count_distinct(F.col(distinct_col)) if distinct_col
               else F.count(F.lit(1))).alias(count_col)
    out = df.groupBy(start.alias(f"{period}_start")).agg(counted)
    return out.select(
        f"{period}_start", count_col,
        F.col(f"{period}_start").alias("date_from"),
        F.add_months(F.col(f"{period}_start"), PERIOD_MONTHS[period]).alias("date_to"),
    )


def distinct_parents(df: DataFrame, fk: str) -> DataFrame:
    """Distinct non-NULL parent keys of a set of child rows."""
    return df.select(fk).dropna().distinct()
