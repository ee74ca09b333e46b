"""Sorting and top-1 per key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_keys(keys: Sequence[str | Column], defaults: Mapping[str, object] | None = None) -> list[Column]:
    """Sort expressions; a string ``"-col"`` sorts descending.

    ``defaults`` gives a stand-in for missing values (``''`` or ``0``), so
    NULL sorts as that value.
    """
    defaults = defaults or {}
    out = []
    for key in keys:
        if isinstance(key, Column):
            out.append(key)
            continue
        desc = key.startswith("-")
        name = key[1:] if desc else key
        col = F.col(name)
        if name in defaults:
            col = F.coalesce(col, F.lit(defaults[name]))
        out.append(col.desc() if desc else col.asc())
    return out


def sort_records(df: DataFrame, keys: Sequence[str | Column],
                 defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Total sort of ``df`` (range-partitioned, so it spreads over executors)."""
    return df.orderBy(*sort_keys(keys, defaults))


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """The first row of each key under ``order_by`` (which should be total).

    Planned as a window group limit: every map task keeps only its own top
    row per key before the shuffle, so a key holding many rows costs little.
    """
    w = Window.partitionBy(*keys).orderBy(*sort_keys(order_by))
    return df.withColumn("__rank", F.row_number().over(w)).filter("__rank = 1").drop("__rank")
