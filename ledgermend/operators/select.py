"""Projections and filters: conditions, patterns, archive scope, column copies."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Condition = tuple[str, str, object]


def condition(column: str, op: str, value: object = None) -> Column:
    """One ``(column, op, value)`` test.

    ``=``/``!=``/``>``/``>=``/``<``/``<=``/``in``/``not in`` follow SQL
    three-valued logic; ``set`` and ``unset`` test for a value.  ``= None`` is
    read as ``unset`` and ``!= None`` as ``set``, as search conditions on
    text and relation fields do.
    """
    col = F.col(column)
    if op == "set" or (op == "!=" and value is None):
        return col.isNotNull()
    if op == "unset" or (op == "=" and value is None):
        return col.isNull()
    if op == "=":
        return col == F.lit(value)
    if op == "!=":
        return col != F.lit(value)
    if op == ">":
        return col > F.lit(value)
    if op == ">=":
        return col >= F.lit(value)
    if op == "<":
        return col < F.lit(value)
    if op == "<=":
        return col <= F.lit(value)
    if op == "in":
        return col.isin(list(value))
    if op == "not in":
        return ~col.isin(list(value))
    raise ValueError(f"unknown operator {op!r}")


def filter_records(df: DataFrame, all_of: Iterable[Condition] = (),
                   any_of: Iterable[Condition] = ()) -> DataFrame:
    """Keep rows meeting every ``all_of`` condition and at least one ``any_of``."""
    tests = [condition(*c) for c in all_of]
    alternatives = [condition(*c) for c in any_of]
    if alternatives:
        tests.append(reduce(lambda a, b: a | b, alternatives))
    if not tests:
        return df
    return df.filter(reduce(lambda a, b: a & b, tests))


def pattern_test(column: str | Column, pattern: str, case_sensitive: bool = True,
                 anchored: bool = False) -> Column:
    """SQL ``LIKE`` test.  Unanchored patterns match anywhere in the value.

    ``%`` and ``_`` inside the pattern stay wildcards; brackets and
    parentheses are literal.  A NULL value gives NULL, which a filter drops;
    the plain test lets the scan push it down.
    """
    col = F.col(column) if isinstance(column, str) else column
    like = pattern if anchored else f"%{pattern}%"
    return col.like(like) if case_sensitive else col.ilike(like)


def filter_pattern(df: DataFrame, column: str, pattern: str, case_sensitive: bool = True,
                   anchored: bool = False) -> DataFrame:
    return df.filter(pattern_test(column, pattern, case_sensitive, anchored))


def contains_literal(column: str | Column, text: str) -> Column:
    """Case-sensitive literal substring test.

    A NULL value gives NULL (no match in a filter); kept plain so that the
    Parquet scan receives it as a pushed-down ``StringContains``.
    """
    col = F.col(column) if isinstance(column, str) else column
    return col.contains(text)


def scope_active(df: DataFrame, scope: str = "active", column: str = "active") -> DataFrame:
    """Select live (``active``), ``archived`` or ``all`` rows; NULL counts as archived."""
    if scope == "all":
        return df
    live = F.coalesce(F.col(column), F.lit(False))
    if scope == "active":
        return df.filter(live)
    if scope == "archived":
        return df.filter(~live)
    raise ValueError(f"unknown scope {scope!r}")


def copy_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Copy each old column into its successor on every row (one projection)."""
    return df.withColumns({new: F.col(old) for old, new in mapping.items()})
