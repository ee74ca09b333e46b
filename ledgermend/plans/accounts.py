"""Chart of accounts and entry-number fixes: root backfill, code rewrite, number audits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermend.functions.text import replace_text, sequence_number, sequence_prefix
from ledgermend.operators.joins import backfill_nulls
from ledgermend.operators.sets import unique_rows
from ledgermend.operators.sizing import bounded_broadcast
from ledgermend.sources.tables import read_table


def backfill_account_root(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Fill a journal item's missing ``account_root_id`` from its account's ``root_id``.

    Lines that already have a root keep it; repeated rows are read as one
    line.  Running it twice equals running it once.
    """
    roots = bounded_broadcast(accounts.select("id", "root_id"))
    return backfill_nulls(unique_rows(lines, ["id"]), roots, {"account_id": "id"},
                          {"account_root_id": "root_id"})


def normalize_account_codes(accounts: DataFrame, old: str = "-", new: str = ".") -> DataFrame:
    """Rewrite old-style account codes: every ``old`` becomes ``new``, literally."""
    return accounts.withColumn("code", replace_text(F.col("code"), old, new))


def split_move_names(moves: DataFrame) -> DataFrame:
    """Each entry number split into its prefix and trailing counter: ``id, prefix, number``."""
    return moves.select("id", sequence_prefix(F.col("name")).alias("prefix"),
                        sequence_number(F.col("name")).alias("number"))


def number_ranges(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Continuity of the ``sequence_number`` of ``entries`` per group of ``keys``.

    ``first``/``last`` number, ``used`` distinct numbers, ``missing`` numbers
    inside the range and ``repeated`` rows.  A gapless group has ``missing =
    0``.  Numbers are counted once each first, so a busy group is
    pre-aggregated in every map task.
    """
    per_number = entries.filter(F.col("sequence_number").isNotNull()) \
        .groupBy(*keys, "sequence_number").agg(F.count(F.lit(1)).alias("__rows"))
    groups = per_number.groupBy(*keys).agg(
        F.min("sequence_number").alias("first"), F.max("sequence_number").alias("last"),
        F.count(F.lit(1)).alias("used"), F.sum("__rows").alias("__rows"))
    return groups.select(
        *keys, "first", "last", "used",
        (F.col("last") - F.col("first") + 1 - F.col("used")).alias("missing"),
        (F.col("__rows") - F.col("used")).cast("long").alias("repeated"))


def sequence_gap_audit(moves: DataFrame, state: str = "posted") -> DataFrame:
    """Continuity of the numbers of moves in ``state``, per journal and prefix."""
    return number_ranges(moves.filter(F.col("state") == state), ["journal_id", "sequence_prefix"])


def backfill_account_root_job(spark: SparkSession, source: str) -> DataFrame:
    return backfill_account_root(read_table(spark, source, "account_move_line"),
                                 read_table(spark, source, "account_account"))


def normalize_account_codes_job(spark: SparkSession, source: str) -> DataFrame:
    return normalize_account_codes(read_table(spark, source, "account_account"))


def split_move_names_job(spark: SparkSession, source: str) -> DataFrame:
    return split_move_names(read_table(spark, source, "account_move"))


def sequence_gap_audit_job(spark: SparkSession, source: str) -> DataFrame:
    return sequence_gap_audit(read_table(spark, source, "account_move"))
