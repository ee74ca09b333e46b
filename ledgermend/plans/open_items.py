"""Open items of partners: how long they are overdue, and settling them against each other."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgermend.functions.money import MONEY
from ledgermend.operators.joins import select_ids
from ledgermend.operators.select import filter_records
from ledgermend.operators.sequence import BLOCK_ROWS, running_total
from ledgermend.operators.sets import unique_rows
from ledgermend.operators.sizing import bounded_broadcast
from ledgermend.plans.assets import LOCK_DATE
from ledgermend.session import new_run_dir
from ledgermend.sources.tables import materialize, read_table, table_path

RECEIVABLE = "asset_receivable"
PAYABLE = "liability_payable"
# Columns of the ageing report, by the last day overdue that each takes in.
AGES = (("not_due", 0), ("days_1_30", 30), ("days_31_60", 60), ("days_61_90", 90), ("days_91_120", 120), ("older", None))


def open_items(lines: DataFrame, moves: DataFrame, accounts: DataFrame, account_types: Sequence[str]) -> DataFrame:
    """Posted lines with a residual on accounts of some types, with their company and due date.

    Returns ``(id, account_id, partner_id, amount_residual, company_id, date,
    due)``; an item without a maturity date is due on its entry's date.
    """
    chosen = bounded_broadcast(filter_records(accounts, [("account_type", "in", account_types)]).select("id"))
    residuals = lines.filter(F.col("amount_residual") != 0).select(
        "id", "move_id", "account_id", "partner_id", "amount_residual", "date_maturity")
    posted = filter_records(moves, [("state", "=", "posted")]).select(F.col("id").alias("move_id"), "company_id", "date")
    return unique_rows(select_ids(residuals, chosen, "account_id")).join(posted, "move_id") \
        .withColumn("due", F.coalesce("date_maturity", "date")).drop("move_id", "date_maturity")


def aged_receivables(lines: DataFrame, moves: DataFrame, accounts: DataFrame, day: dt.date = LOCK_DATE) -> DataFrame:
    """What each customer owes a company on ``day``, by how long it is overdue.

    One row per company and partner with an open item, NULL being a value of
    its own, and one column per age; ``total`` adds them up.
    """
    items = open_items(lines, moves, accounts, [RECEIVABLE]).filter(F.col("date") <= F.lit(day))
    overdue = F.datediff(F.lit(day), "due")
    columns, after = [], None
    for name, last in AGES:
        inside = F.lit(True) if last is None else overdue <= last
        inside = inside if after is None else inside & (overdue > after)
        columns.append(F.coalesce(F.sum(F.when(inside, F.col("amount_residual"))), F.lit(0)).cast(MONEY).alias(name))
        after = last
    return items.groupBy("company_id", "partner_id").agg(
        *columns, F.sum("amount_residual").cast(MONEY).alias("total"))


def settle_open_items(items: DataFrame, block: int = BLOCK_ROWS) -> DataFrame:
    """Settle debits against credits of the same account and partner, earliest due date first.

    Laid end to end in their order, each side's residuals cover a stretch of
    one axis of amounts; where a debit and a credit overlap, that much is
    settled.  Every end on either side is a cut, and the stretch before it
    belongs to the next debit and the next credit that end.  The axis of a
    partner with very many items is split into parts that tasks share, and
    amounts of a pair that lie in several parts are added up.
    Returns ``(debit_line_id, credit_line_id, account_id, partner_id, amount)``.
    """
    keys = ["account_id", "partner_id"]
    sided = items.filter(F.col("partner_id").isNotNull()).select(
        *keys, "id", "due", (F.col("amount_residual") > 0).alias("debit"), F.abs("amount_residual").alias("amount"))
    ends = running_total(sided, [*keys, "debit"], ["due", "id"], "amount", "to")

    sizes = ends.groupBy(*keys).agg(F.max("to").alias("length"), F.ceil(F.count(F.lit(1)) / block).alias("parts"))
    width = F.ceil(F.col("length") / F.col("parts")).cast(MONEY)  # of a part, in whole units
    ends = ends.join(sizes.select(*keys, width.alias("width")), keys)
    # An item takes part wherever its stretch reaches, and ends there at the part's border at the latest.
    spread = ends.withColumn("part", F.explode(F.sequence(F.expr("(to - amount) div width"), F.expr("to div width"))))
    spread = spread.withColumns({"from": F.expr("part * width"), "end": F.expr("least(to, (part + 1) * width)")})
    cuts = spread.groupBy(*keys, "part", "from", "end").agg(
        F.max(F.when(F.col("debit"), F.col("id"))).alias("debit_end"),
        F.max(F.when(~F.col("debit"), F.col("id"))).alias("credit_end"))

    # From the far end backwards, the last end seen on a side is the next one; each row is read once.
    back = Window.partitionBy(*keys, "part").orderBy(F.desc("end"))
    seen = back.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    settled = cuts.select(
        F.last("debit_end", ignorenulls=True).over(seen).alias("debit_line_id"),
        F.last("credit_end", ignorenulls=True).over(seen).alias("credit_line_id"), *keys,
        (F.col("end") - F.coalesce(F.lead("end").over(back), "from")).alias("amount"))
    return settled.filter("debit_line_id IS NOT NULL AND credit_line_id IS NOT NULL AND amount > 0") \
        .groupBy("debit_line_id", "credit_line_id", *keys).agg(F.sum("amount").cast(MONEY).alias("amount"))


def reduce_residuals(lines: DataFrame, settled: DataFrame) -> DataFrame:
    """The line table, one row per line, with residuals reduced by what was settled."""
    sides = settled.select(F.explode(F.array(
        F.struct(F.col("debit_line_id").alias("id"), F.col("amount").alias("off")),
        F.struct(F.col("credit_line_id").alias("id"), (-F.col("amount")).alias("off")))).alias("s")).select("s.*")
    off = sides.groupBy("id").agg(F.sum("off").alias("__off"))
    left = F.col("amount_residual") - F.coalesce("__off", F.lit(0))
    return unique_rows(lines, ["id"]).join(off, "id", "left").withColumn("amount_residual", left.cast(MONEY)).select(*lines.columns)


def _tables(spark: SparkSession, source: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return tuple(read_table(spark, source, name) for name in ("account_move_line", "account_move", "account_account"))


def aged_receivables_job(spark: SparkSession, source: str) -> DataFrame:
    """Receivables of a snapshot by age, on the day its books were locked."""
    return aged_receivables(*_tables(spark, source))


def reconcile_open_items_job(spark: SparkSession, source: str) -> DataFrame:
    """Settle a snapshot's open items; write the settlements and the lines with what is left of them."""
    lines, moves, accounts = _tables(spark, source)
    target = new_run_dir(spark, "reconcile")
    settled = materialize(settle_open_items(open_items(lines, moves, accounts, [RECEIVABLE, PAYABLE])),
                          table_path(target, "settlement"))
    reduce_residuals(lines, settled).write.parquet(table_path(target, "account_move_line"))
    return settled
