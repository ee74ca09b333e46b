"""Sales figures for management: turnover over the fiscal year, and customer fidelity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgermend.functions.dates import FISCAL_YEAR_START, fiscal_year, month_of
from ledgermend.functions.money import MONEY
from ledgermend.operators.joins import select_ids
from ledgermend.operators.select import filter_records
from ledgermend.operators.sets import unique_rows
from ledgermend.operators.sizing import bounded_broadcast
from ledgermend.sources.tables import read_table


def turnover_cumulated(lines: DataFrame, moves: DataFrame, accounts: DataFrame,
                       start_month: int = FISCAL_YEAR_START) -> DataFrame:
    """Monthly turnover per company and its running total within the fiscal year.

    Turnover is what posted entries credit to income accounts.  Each company
    has a row for every month from its first to its last, also for those
    without sales; a NULL company is one of its own.  Everything after the
    first grouping works on one row per company and month.
    """
    income = bounded_broadcast(filter_records(accounts, [("account_type", "=", "income")]).select("id"))
    sales = unique_rows(select_ids(lines, income, "account_id").select("id", "move_id", "balance"))
    posted = filter_records(moves, [("state", "=", "posted")]).select(
        F.col("id").alias("move_id"), "company_id", month_of(F.col("date")).alias("month"))
    monthly = sales.join(posted, "move_id").groupBy("company_id", "month").agg(
        F.coalesce(-F.sum("balance"), F.lit(0)).cast(MONEY).alias("turnover"))

    company = Window.partitionBy("company_id").orderBy("month")
    # Each month also stands for the empty ones up to the company's next.
    until = F.coalesce(F.add_months(F.lead("month").over(company), -1), F.col("month"))
    every = monthly.withColumn("__until", until).select("company_id", "turnover", F.posexplode(
        F.sequence("month", "__until", F.expr("interval 1 month"))).alias("__gap", "month"))
    every = every.withColumn("turnover", F.when(F.col("__gap") == 0, F.col("turnover")).otherwise(0).cast(MONEY))
    year = Window.partitionBy("company_id", fiscal_year(F.col("month"), start_month)).orderBy("month")
    return every.select("company_id", "month", "turnover",
                        F.sum("turnover").over(year).cast(MONEY).alias("cumulated"))


def customer_fidelity(moves: DataFrame) -> DataFrame:
    """How many customers of each starting month are invoiced again, per month since.

    One row per ``cohort`` (the month of a customer's first posted invoice)
    and ``month_no`` (whole months since then) with an active customer.
    Invoices shrink to the set of months of each customer before the shuffle,
    so a customer with very many of them costs little.
    """
    invoices = filter_records(moves, [("move_type", "=", "out_invoice"), ("state", "=", "posted"),
                                      ("partner_id", "set", None)])
    months = invoices.groupBy("partner_id").agg(F.collect_set(month_of(F.col("date"))).alias("months"))
    active = months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    counted = active.withColumn("month_no", F.months_between("month", "cohort").cast("int")) \
        .groupBy("cohort", "month_no").agg(F.count(F.lit(1)).alias("customers"))
    size = F.first("customers").over(Window.partitionBy("cohort").orderBy("month_no"))
    return counted.withColumn("cohort_size", size).withColumn("share", F.col("customers") / F.col("cohort_size"))


def turnover_cumulated_job(spark: SparkSession, source: str) -> DataFrame:
    return turnover_cumulated(read_table(spark, source, "account_move_line"),
                              read_table(spark, source, "account_move"),
                              read_table(spark, source, "account_account"))


def customer_fidelity_job(spark: SparkSession, source: str) -> DataFrame:
    return customer_fidelity(read_table(spark, source, "account_move"))
