"""Breaks in the numbering of journal entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgermend.operators.aggregate import distinct_parents
from ledgermend.operators.sizing import bounded_broadcast
from ledgermend.sources.tables import read_table

# Numbers that one task puts in order at a time; a busy series is cut into such blocks.
BLOCK_NUMBERS = 1_000_000

SERIES = ("journal_id", "sequence_prefix")


def numbering_breaks(entries: DataFrame, block: int = BLOCK_NUMBERS) -> DataFrame:
    """Runs of missing numbers and numbers used twice, per journal and prefix.

    ``entries`` holds ``journal_id, sequence_prefix, sequence_number`` and
    ``checked``.  Only series with a checked entry are reported, but every
    entry in them holds its number.  ``missing``: a longest run of numbers
    that nobody holds, with its bounds and ``entries`` 0.  ``repeated``: a
    number with several holders, one of them checked.  A NULL journal or
    prefix is a value of its own; entries without a number are left out.

    Entries are counted per number first.  Neighbouring numbers are then
    compared within blocks of ``block`` numbers, and the ends of the blocks
    with each other, so no task sorts a whole series.
    """
    numbered = entries.filter(F.col("sequence_number").isNotNull())
    checked = bounded_broadcast(numbered.filter("checked").select(
        *[F.col(c).alias(f"__{c}") for c in SERIES]).distinct())
    same = [numbered[c].eqNullSafe(checked[f"__{c}"]) for c in SERIES]
    held = numbered.join(checked, same, "left_semi") \
        .groupBy(*SERIES, "sequence_number").agg(
            F.count(F.lit(1)).alias("entries"), F.max("checked").alias("checked")) \
        .withColumn("__block", F.floor(F.col("sequence_number") / block))

    repeated = held.filter((F.col("entries") > 1) & F.col("checked")).select(
        *SERIES, F.lit("repeated").alias("issue"), F.col("sequence_number").alias("first_number"),
        F.col("sequence_number").alias("last_number"), "entries")

    in_block = Window.partitionBy(*SERIES, "__block").orderBy("sequence_number")
    within = held.select(*SERIES, F.col("sequence_number").alias("__from"),
                         F.lead("sequence_number").over(in_block).alias("__to"))
    ends = held.groupBy(*SERIES, "__block").agg(
        F.min("sequence_number").alias("__least"), F.max("sequence_number").alias("__from"))
    between = ends.select(*SERIES, "__from", F.lead("__least").over(
        Window.partitionBy(*SERIES).orderBy("__block")).alias("__to"))
    missing = within.unionByName(between).filter(F.col("__to") > F.col("__from") + 1).select(
        *SERIES, F.lit("missing").alias("issue"), (F.col("__from") + 1).alias("first_number"),
        (F.col("__to") - 1).alias("last_number"), F.lit(0).cast("long").alias("entries"))
    return missing.unionByName(repeated)


def payment_number_continuity(payments: DataFrame, moves: DataFrame) -> DataFrame:
    """Breaks in every series of numbers that holds a payment's entry.

    Cancelled entries and entries that are no payment still hold their number.
    """
    paid = distinct_parents(payments, "move_id").withColumnRenamed("move_id", "id").withColumn("__paid", F.lit(True))
    entries = moves.select("id", *SERIES, "sequence_number").join(paid, "id", "left")
    return numbering_breaks(entries.select(*SERIES, "sequence_number",
                                           F.col("__paid").isNotNull().alias("checked")))


def payment_number_continuity_job(spark: SparkSession, source: str) -> DataFrame:
    """List the breaks in the payment numbering of a snapshot."""
    return payment_number_continuity(read_table(spark, source, "account_payment"),
                                     read_table(spark, source, "account_move"))
