"""Gapless numbering within groups, and dense new ids.

A window ``row_number()`` per group sorts each group in one task, so one
large group (a busy month, a hot prefix) would run on a single executor.
Here rows are range-partitioned on ``(group, order)`` instead: a large group
is split across many partitions.  Each row gets its position inside its
partition, each (partition, group) block gets the number of rows of its
group in earlier partitions, and the sum is the number.  Only the block
table (at most partitions + groups rows) is aggregated with a window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermend.operators.order import sort_keys
from ledgermend.session import work_root

_POS = "__pos"
_PART = "__part"


def number_within_groups(df: DataFrame, group_cols: Sequence[str],
                         order_by: Sequence[str | Column], out: str = "seq") -> DataFrame:
    """Add ``out`` = 1, 2, 3... within each group, following ``order_by``.

    ``order_by`` should be a total order inside each group (end it with a
    unique key); numbers are then deterministic and gapless under any
    partitioning.  NULL group values form a group of their own.
    """
    spark = df.sparkSession
    work_root(spark)  # checkpoints go to the shared folder
    groups = list(group_cols)
    order = [F.col(g).asc_nulls_first() for g in groups] + sort_keys(order_by)
    ranked = (df.repartitionByRange(*order)
              .sortWithinPartitions(*order)
              .withColumn(_POS, F.monotonically_increasing_id()))
    # Positions are assigned once and written to the shared checkpoint folder,
    # so both uses below read the same values.
    ranked = ranked.checkpoint(eager=True).withColumn(_PART, F.shiftright(F.col(_POS), 33))
    blocks = ranked.groupBy(_PART, *groups).agg(
        F.min(_POS).alias("__first"), F.count(F.lit(1)).alias("__rows"))
    earlier = Window.partitionBy(*groups).orderBy(_PART).rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("__before", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)))
    b = blocks.alias("b")
    r = ranked.alias("r")
    cond = [F.col(f"r.{_PART}") == F.col(f"b.{_PART}")] + [
        F.col(f"r.{g}").eqNullSafe(F.col(f"b.{g}")) for g in groups]
    joined = r.join(b, on=cond, how="inner")
    number = (F.col("b.__before") + (F.col(f"r.{_POS}") - F.col("b.__first")) + 1).cast("long")
    return joined.select(*[F.col(f"r.{c}") for c in df.columns], number.alias(out))


def assign_new_ids(rows: DataFrame, first_id: Column | int, order_by: Sequence[str | Column],
                   id_col: str = "id") -> DataFrame:
    """Give ``rows`` dense ids ``first_id, first_id + 1, ...`` in ``order_by`` order."""
    numbered = number_within_groups(rows.withColumn("__all", F.lit(0)), ["__all"], order_by, "__n")
    base = first_id if isinstance(first_id, Column) else F.lit(first_id)
    return numbered.withColumn(id_col, (base + F.col("__n") - 1).cast("long")).drop("__all", "__n")


def create_records(df: DataFrame, rows: DataFrame, order_by: Sequence[str | Column],
                   id_col: str = "id") -> tuple[DataFrame, DataFrame]:
    """Append ``rows`` with fresh ids after the highest existing one.

    Returns ``(table, new_rows)`` so that children and registry entries can
    refer to the new ids.  Columns missing from ``rows`` are NULL.
    """
    top = df.select(F.coalesce(F.max(id_col), F.lit(0)).alias("m")).scalar()
    new_rows = assign_new_ids(rows.drop(id_col) if id_col in rows.columns else rows,
                              top + 1, order_by, id_col)
    new_rows = new_rows.unionByName(df.limit(0), allowMissingColumns=True).select(*df.columns)
    types = dict(df.dtypes)
    new_rows = new_rows.select(*[F.col(c).cast(types[c]).alias(c) for c in df.columns])
    return df.unionByName(new_rows), new_rows


# Rows of a group whose running total one task works out at a time.
BLOCK_ROWS = 100_000


def running_total(df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str | Column],
                  value: str, out: str, block: int = BLOCK_ROWS) -> DataFrame:
    """Add ``out``, the sum of ``value`` up to and including each row of its group.

    A large group is cut into blocks of rows; each adds the totals of the
    blocks before it.  ``order_by`` should be a total order; NULL groups count.
    """
    groups = list(group_cols)
    numbered = number_within_groups(df, groups, order_by, "__n").withColumn("__block", F.expr(f"(__n - 1) div {block}"))
    inside = F.sum(value).over(Window.partitionBy(*groups, "__block").orderBy("__n"))
    earlier = Window.partitionBy(*groups).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = numbered.groupBy(*groups, "__block").agg(F.sum(value).alias("__total")) \
        .withColumn("__before", F.coalesce(F.sum("__total").over(earlier), F.lit(0)))
    r, b = numbered.withColumn("__inside", inside).alias("r"), blocks.alias("b")
    cond = [F.col(f"r.{c}").eqNullSafe(F.col(f"b.{c}")) for c in [*groups, "__block"]]
    return r.join(b, cond).select(*[F.col(f"r.{c}") for c in df.columns],
                                  (F.col("b.__before") + F.col("r.__inside")).alias(out))
