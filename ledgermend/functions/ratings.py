"""Satisfaction ratings on the 0 to 10 scale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def classify_nps(rating: Column) -> Column:
    """At least 9 is a promoter, at most 6 a detractor, anything else (NULL too) neutral."""
    return (F.when(rating >= 9, F.lit("promoter"))
            .when(rating <= 6, F.lit("detractor"))
            .otherwise(F.lit("neutral")))
