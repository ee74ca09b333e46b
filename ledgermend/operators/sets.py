"""Unions, de-duplication of extracts, and drift against a golden copy."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_records(*dfs: DataFrame, distinct: bool = False) -> DataFrame:
    """Concatenate record sets by column name, optionally removing duplicates."""
    out = reduce(lambda a, b: a.unionByName(b), dfs)
    return out.distinct() if distinct else out


def unique_rows(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per distinct row.

    For tables whose rows sharing a key are exact copies (overlapping
    extracts), this is one row per key.  Copies collapse in each map task
    before the shuffle, so a key repeated very often costs little.

    Whole rows of a large table fill a map task's memory without getting
    fewer.  With ``by``, columns of many different values, they are spread by
    these first; joins and groupings on them need no further shuffle.
    """
    return (df.repartition(*by) if by else df).distinct()


def count_copies(df: DataFrame, by: Sequence[str], count_col: str = "copies") -> DataFrame:
    """Each distinct row once, with the number of times it occurs; rows are spread by ``by``."""
    return df.repartition(*by).groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_col))


def row_digest(columns: Sequence[str]) -> list[Column]:
    """128 bits that tell rows apart by ``columns``, as two numbers; NULL differs from any value."""
    cells = [cell for c in columns for cell in (F.col(c).isNull(), F.col(c))]
    return [F.xxhash64(F.lit(seed), *cells).alias(f"__digest_{seed}") for seed in (1, 2)]


def fail_on_key_conflicts(distinct_rows: DataFrame, keys: Sequence[str], what: str) -> DataFrame:
    """Pass through distinct rows, failing when two of them share a key."""
    versions = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    guard = F.when(versions > 1, F.raise_error(F.lit(
        f"{what}: rows sharing {list(keys)} differ; refusing to choose one")))
    return distinct_rows.withColumn("__guard", guard) \
        .filter(F.col("__guard").isNull()).drop("__guard")


def detect_drift(current: DataFrame, expected: DataFrame, keys: Sequence[str],
                 current_unique: bool = False, expected_unique: bool = False) -> DataFrame:
    """Report ``added``, ``removed`` and ``changed`` keys of ``current`` against ``expected``.

    Rows sharing a key are read as one row on each side (a side already known
    to hold one row per key skips that step).  Keys that are identical on
    both sides give no row.  Only keys and a digest of the other columns are
    shuffled; columns whose type differs between the sides are compared as they are.
    """
    keys = list(keys)
    given, wanted = dict(current.dtypes), dict(expected.dtypes)
    values = [c for c in expected.columns if c not in keys]
    digest = row_digest([c for c in values if given[c] == wanted[c]])
    retyped = [c for c in values if given[c] != wanted[c]]
    cur = current.select(*keys, *digest, *retyped)
    exp = expected.select(*keys, *digest, *retyped)
    compared = [c for c in cur.columns if c not in keys]
    cur = (cur if current_unique else unique_rows(cur, keys)).withColumn("__cur", F.lit(True))
    exp = (exp if expected_unique else unique_rows(exp, keys)).withColumn("__exp", F.lit(True))
    joined = cur.alias("c").join(exp.alias("e"), on=keys, how="full_outer")
    changed = reduce(lambda a, b: a | b,
                     [~F.col(f"c.{v}").eqNullSafe(F.col(f"e.{v}")) for v in compared])
    change = (F.when(F.col("__exp").isNull(), "added")
              .when(F.col("__cur").isNull(), "removed")
              .when(changed, "changed"))
    return joined.select(*keys, change.alias("change")).filter(F.col("change").isNotNull())
