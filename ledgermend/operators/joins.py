"""Joined updates, backfills, lookups and key-table filters.

Joined updates never add rows: the source is first reduced to one row per
key (or the job fails on conflicting source rows), and a match marker makes
a matched NULL overwrite the old value.  NULL keys never match.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermend.operators.mutate import MATCH, update_where
from ledgermend.operators.order import first_per_key


def one_row_per_key(source: DataFrame, keys: Sequence[str], values: Sequence[str],
                    order_by: Sequence[str | Column] | None = None,
                    what: str = "source") -> DataFrame:
    """Reduce ``source`` to ``keys + values`` with one row per key.

    With ``order_by`` the first row wins.  Without it, repeated identical
    rows collapse and differing rows for one key fail the job.
    """
    cols = [*keys, *values]
    if order_by is not None:
        extra = _order_cols(source, order_by, cols)
        ranked = source.select(*cols, *extra).dropna(subset=list(keys))
        return first_per_key(ranked, keys, order_by).select(*cols)
    distinct = source.select(*cols).dropna(subset=list(keys)).distinct()
    w = Window.partitionBy(*keys)
    versions = F.count(F.lit(1)).over(w)
    guard = F.when(versions > 1, F.raise_error(F.lit(
        f"{what}: several different rows for one key {list(keys)}; give an order_by")))
    return distinct.withColumn("__guard", guard).filter(F.col("__guard").isNull()).drop("__guard")


def _order_cols(source: DataFrame, order_by, cols) -> list[str]:
    names = []
    for key in order_by:
        if isinstance(key, str):
            name = key.lstrip("-")
            if name not in cols and name in source.columns:
                names.append(name)
    return names


def update_from(df: DataFrame, source: DataFrame, on: Sequence[str] | Mapping[str, str],
                assign: Mapping[str, str], where: Column | None = None,
                order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """``UPDATE df SET target = source.col FROM source WHERE keys match [AND where]``.

    ``on`` lists shared key names or maps ``df`` keys to ``source`` keys;
    ``assign`` maps target columns of ``df`` to source columns.  ``where``
    may refer to ``df`` columns and to the source columns as ``__src_<name>``.
    """
    pairs = dict(on) if isinstance(on, Mapping) else {k: k for k in on}
    src_keys = list(pairs.values())
    src_values = list(dict.fromkeys(assign.values()))
    one = one_row_per_key(source, src_keys, src_values, order_by)
    renamed = one.select(
        *[F.col(k).alias(f"__key_{i}") for i, k in enumerate(src_keys)],
        *[F.col(v).alias(f"__src_{v}") for v in src_values],
    ).withColumn(MATCH, F.lit(True))
    cond = [df[d] == renamed[f"__key_{i}"] for i, d in enumerate(pairs)]
    joined = df.join(renamed, on=cond, how="left")
    hit = F.col(MATCH) if where is None else (F.col(MATCH) & where)
    updated = update_where(joined.select(*[df[c] for c in df.columns], *[
        F.col(f"__src_{v}") for v in src_values], MATCH),
        hit, {t: F.col(f"__src_{s}") for t, s in assign.items()})
    return updated.select(*df.columns)


def backfill_nulls(df: DataFrame, source: DataFrame, on: Sequence[str] | Mapping[str, str],
                   columns: Mapping[str, str], order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """Fill only NULL cells of ``columns`` (target -> source column) from ``source``."""
    pairs = dict(on) if isinstance(on, Mapping) else {k: k for k in on}
    src_keys = list(pairs.values())
    src_values = list(dict.fromkeys(columns.values()))
    one = one_row_per_key(source, src_keys, src_values, order_by)
    renamed = one.select(
        *[F.col(k).alias(f"__key_{i}") for i, k in enumerate(src_keys)],
        *[F.col(v).alias(f"__src_{v}") for v in src_values],
    )
    cond = [df[d] == renamed[f"__key_{i}"] for i, d in enumerate(pairs)]
    joined = df.join(renamed, on=cond, how="left")
    types = dict(df.dtypes)
    return joined.select(*[
        F.coalesce(df[c], F.col(f"__src_{columns[c]}").cast(types[c])).alias(c) if c in columns else df[c]
        for c in df.columns
    ])


def set_from_lookup(df: DataFrame, where: Column | None, column: str, lookup: DataFrame) -> DataFrame:
    """Assign an uncorrelated scalar lookup: no row gives NULL, several rows fail."""
    return update_where(df, where, {column: lookup.select(lookup.columns[0]).scalar()})


def select_ids(df: DataFrame, ids: DataFrame, key: str = "id") -> DataFrame:
    """Keep the rows named by a one-column key table (``IN (subquery)``)."""
    src = ids.columns[0]
    return df.join(ids.select(F.col(src).alias("__id")), df[key] == F.col("__id"), "left_semi")


def exclude_ids(df: DataFrame, ids: DataFrame, key: str = "id") -> DataFrame:
    """Drop the rows named by a key table (``NOT IN`` over its non-NULL ids)."""
    src = ids.columns[0]
    keys = ids.select(F.col(src).alias("__id")).dropna()
    return df.join(keys, df[key] == F.col("__id"), "left_anti")


def delete_matching(df: DataFrame, keys: DataFrame, on: Sequence[str] | Mapping[str, str]) -> DataFrame:
    """Delete the rows whose key appears in ``keys`` (a key table or subquery)."""
    pairs = dict(on) if isinstance(on, Mapping) else {k: k for k in on}
    renamed = keys.select(*[F.col(s).alias(f"__key_{i}") for i, s in enumerate(pairs.values())])
    cond = [df[d] == renamed[f"__key_{i}"] for i, d in enumerate(pairs)]
    return df.join(renamed, on=cond, how="left_anti")


def filter_by_related(df: DataFrame, path: Sequence[tuple[str, DataFrame, str]],
                      where: Column) -> DataFrame:
    """Keep rows for which *any* record along a key path matches ``where``.

    ``path`` is a list of hops ``(fk column, related table, related key)``
    from ``df`` outwards; ``where`` applies to the last table.  The path is
    walked back from the far end with semi joins, so rows never multiply.
    """
    if not path:
        return df.filter(F.coalesce(where, F.lit(False)))
    hops = list(path)
    fk, table, key = hops[-1]
    keep = table.filter(F.coalesce(where, F.lit(False)))
    for prev_fk, prev_table, prev_key in reversed(hops[:-1]):
        keep = prev_table.join(keep.select(F.col(key).alias("__k")),
                               prev_table[fk] == F.col("__k"), "left_semi")
        fk, key = prev_fk, prev_key
    return df.join(keep.select(F.col(key).alias("__k")), df[fk] == F.col("__k"), "left_semi")
