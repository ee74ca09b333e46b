"""Calendar helpers for accounting periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# First month of the fiscal year: September to August.
FISCAL_YEAR_START = 9


def month_of(date: Column) -> Column:
    """The first day of the date's calendar month."""
    return F.trunc(date, "month")


def fiscal_year(date: Column, start_month: int = FISCAL_YEAR_START) -> Column:
    """The year in which the date's fiscal year ends."""
    return F.year(F.add_months(date, (13 - start_month) % 12))
