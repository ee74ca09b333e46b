"""Row mutations re-expressed as rewrites of the whole table.

Every function returns the whole table with its schema unchanged.  The
predicate and every new value see the *old* row (statement semantics), so
all assignments happen in one projection.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermend.operators.sizing import bounded_broadcast

MATCH = "__matched"


def _as_column(value: object) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def update_where(df: DataFrame, where: Column | None, assign: Mapping[str, object]) -> DataFrame:
    """``UPDATE df SET col = value, ... WHERE where``.

    A NULL predicate leaves the row alone.  Values may be constants, ``None``
    or Columns over the old row; each is cast back to the column's type.
    """
    types = dict(df.dtypes)
    unknown = set(assign) - set(types)
    if unknown:
        raise ValueError(f"unknown columns {sorted(unknown)}")
    hit = F.coalesce(where, F.lit(False)) if where is not None else F.lit(True)
    cols = []
    for name in df.columns:
        if name in assign:
            new = _as_column(assign[name]).cast(types[name])
            cols.append(F.when(hit, new).otherwise(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def delete_where(df: DataFrame, where: Column) -> DataFrame:
    """``DELETE FROM df WHERE where``: rows where the predicate is NULL stay."""
    return df.filter(~F.coalesce(where, F.lit(False)))


def insert_ignore(df: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Append rows whose key is new (``INSERT ... ON CONFLICT DO NOTHING``).

    Rows repeating a key among themselves are added once.
    """
    rows = rows.select(*df.columns)
    fresh = rows.dropDuplicates(list(keys)) if set(keys) != set(df.columns) else rows.distinct()
    fresh = fresh.join(df.select(*keys), on=list(keys), how="left_anti")
    return df.unionByName(fresh)


def set_active(df: DataFrame, ids: DataFrame, active: bool, key: str = "id",
               column: str = "active") -> DataFrame:
    """Archive (``active=False``) or reactivate the rows named by ``ids``.

    ``ids`` is a one-column key table; unknown ids are ignored.
    """
    id_col = ids.columns[0]
    marks = ids.select(F.col(id_col).alias(key)).dropna().distinct() \
        .withColumn(MATCH, F.lit(True))
    joined = df.join(marks, on=key, how="left")
    return update_where(joined, F.col(MATCH), {column: active}).select(*df.columns)


def remap_values(df: DataFrame, column: str, mapping: DataFrame | Mapping[object, object],
                 spark=None) -> DataFrame:
    """Map old values of ``column`` to new ones, each row once.

    ``mapping`` is a dict or an ``(old, new)`` table.  A value mapped to
    ``None`` is cleared; unlisted values and NULL stay.  A new value is never
    mapped again, even when it equals another old value.
    """
    col_type = dict(df.dtypes)[column]
    if not isinstance(mapping, DataFrame):
        spark = spark or df.sparkSession
        pairs = [(k, v) for k, v in mapping.items()]
        mapping = F.broadcast(spark.createDataFrame(pairs, f"old {col_type}, new {col_type}"))
    else:
        old, new = mapping.columns[:2]
        mapping = bounded_broadcast(mapping.select(F.col(old).alias("old"), F.col(new).alias("new")))
    mapping = mapping.withColumn(MATCH, F.lit(True))
    joined = df.join(mapping, df[column] == mapping["old"], "left")
    out = F.when(joined[MATCH], joined["new"].cast(col_type)).otherwise(joined[column])
    return joined.select(*[out.alias(c) if c == column else df[c] for c in df.columns])


def reassign_key(df: DataFrame, in_scope: Column, column: str, sources: Sequence[object],
                 target: object, otherwise: str = "keep") -> DataFrame:
    """Within the scope, fold the ``sources`` values of ``column`` into ``target``.

    Other values in scope are kept (``otherwise="keep"``) or cleared
    (``otherwise="null"``).  Rows outside the scope never change.
    """
    folded = F.when(F.col(column).isin(list(sources)), F.lit(target))
    folded = folded.otherwise(F.col(column) if otherwise == "keep" else F.lit(None))
    return update_where(df, in_scope, {column: folded})


def add_links(links: DataFrame, left_ids: DataFrame, right_ids: Sequence[object],
              left_col: str, right_col: str) -> DataFrame:
    """Link every selected left record to each of a short list of right records.

    The right side is a literal list (a few groups, channels or methods), so
    each left key is paired by ``explode`` over that list; existing links are
    kept once.
    """
    src = left_ids.columns[0]
    pairs = left_ids.select(F.col(src).alias(left_col)).dropna().distinct().select(
        left_col, F.explode(F.array(*[F.lit(v) for v in right_ids])).alias(right_col))
    types = dict(links.dtypes)
    pairs = pairs.select(F.col(left_col).cast(types[left_col]), F.col(right_col).cast(types[right_col]))
    return insert_ignore(links, pairs, [left_col, right_col])


def upsert(df: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Set the row for each key of ``rows``, inserting it when absent.

    ``rows`` must hold at most one row per key; their columns replace the
    old ones, missing columns keep the old value (or NULL on insert).
    """
    keys = list(keys)
    values = [c for c in rows.columns if c not in keys]
    marked = rows.withColumn(MATCH, F.lit(True))
    joined = df.join(marked.select(*keys, *[F.col(c).alias(f"__new_{c}") for c in values], MATCH),
                     on=keys, how="full_outer")
    types = dict(df.dtypes)
    cols = []
    for c in df.columns:
        if c in keys:
            cols.append(F.col(c))
        elif c in values:
            cols.append(F.when(F.col(MATCH), F.col(f"__new_{c}").cast(types[c]))
                        .otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)
