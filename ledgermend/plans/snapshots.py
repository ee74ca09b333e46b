"""Jobs over whole table sets: load, snapshot, publish, integrity checks, profiles, drift."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermend.operators.sets import detect_drift
from ledgermend.plans.ledger import ledger_repair
from ledgermend.session import new_run_dir
from ledgermend.sources.tables import (MIGRATION_TABLES, load_snapshot, publish_tables,
                                       read_table, read_tables, row_counts, snapshot_tables)

# Checks that only describe the extract (repeated rows and uploads); the
# others mean a broken copy.
TOLERATED_CHECKS = ("exact_repeat", "repeated_path")

# Relative error asked of the distinct-value sketches (about 1% standard error).
PROFILE_RSD = 0.01


def load_migration_snapshot_job(spark: SparkSession, source: str) -> DataFrame:
    """Validate every table of a snapshot folder against its declared schema; count rows."""
    return load_snapshot(spark, source)


def snapshot_step_job(spark: SparkSession, source: str, label: str = "loaded") -> DataFrame:
    """Save the table set under a new label and report the row counts of the copy."""
    copies = snapshot_tables(spark, read_tables(spark, source), new_run_dir(spark, "snapshots"), label)
    return row_counts(copies)


def publish_migrated_tables_job(spark: SparkSession, source: str) -> DataFrame:
    """Publish the table set as a new version under a fresh target and read it back."""
    version = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    _, counts = publish_tables(spark, read_tables(spark, source), new_run_dir(spark, "published"), version)
    return counts


def _check(table: str, name: str, bad_rows) -> DataFrame:
    return bad_rows.select(F.lit(table).alias("table_name"), F.lit(name).alias("check"),
                           F.col("bad_rows").cast("long"))


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("bad_rows"))


def _orphans(child: DataFrame, fk: str, parent: DataFrame, key: str = "id") -> DataFrame:
    keys = parent.select(F.col(key).alias("__key"))
    return _count(child.filter(F.col(fk).isNotNull())
                  .join(keys, child[fk] == F.col("__key"), "left_anti"))


def _repeated_keys(df: DataFrame, keys) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1) \
        .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("bad_rows"))


def _surplus(df: DataFrame, keys) -> DataFrame:
    """Rows beyond the first of each key: rows minus distinct keys."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")) \
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("bad_rows"))


def _line_copies(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Duplicate-id and exact-repeat counts from one aggregation of the lines.

    Each distinct row is counted once (partial in every map task); exact
    repeats are the surplus copies, and ids with several rows are found by
    regrouping the distinct rows, which are far fewer.  Both checks read the
    same aggregation, so its shuffle runs once.
    """
    counted = lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("n"))
    repeats = counted.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("bad_rows"))
    per_id = counted.groupBy("id").agg(F.sum("n").alias("rows")).filter(F.col("rows") > 1)
    duplicates = per_id.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("bad_rows"))
    return duplicates, repeats


def integrity_report(db: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, check, bad_rows)`` for every check, zero counts included; one job."""
    lines, moves = db["account_move_line"], db["account_move"]
    duplicates, repeats = _line_copies(lines)
    checks = [
        _check("account_move_line", "duplicate_id", duplicates),
        _check("account_move_line", "exact_repeat", repeats),
        _check("account_move_line", "orphan_move", _orphans(lines, "move_id", moves)),
        _check("account_move_line", "orphan_account", _orphans(lines, "account_id", db["account_account"])),
        _check("account_move", "unknown_company", _orphans(moves, "company_id", db["res_company"])),
        _check("account_move", "unknown_journal", _orphans(moves, "journal_id", db["account_journal"])),
        _check("res_company", "unknown_currency", _orphans(db["res_company"], "currency_id", db["res_currency"])),
        _check("account_asset_line", "orphan_asset", _orphans(db["account_asset_line"], "asset_id", db["account_asset"])),
        _check("account_asset_line", "orphan_move", _orphans(db["account_asset_line"], "move_id", moves)),
        _check("account_payment", "orphan_move", _orphans(db["account_payment"], "move_id", moves)),
        _check("ir_model_data", "duplicate_name", _repeated_keys(db["ir_model_data"], ["module", "name"])),
        _check("import_file", "repeated_path",
               _surplus(db["import_file"], ["path"])),
    ]
    return reduce(lambda a, b: a.unionByName(b), checks)


class IntegrityError(ValueError):
    """A restored copy has broken keys or references."""


def assert_integrity(report: DataFrame, tolerated=TOLERATED_CHECKS) -> None:
    """Fail the migration run when a check other than the tolerated ones is non-zero."""
    bad = report.filter((F.col("bad_rows") > 0) & ~F.col("check").isin(*tolerated)).collect()
    if bad:
        raise IntegrityError("; ".join(f"{r.table_name}.{r.check}: {r.bad_rows}" for r in bad))


def snapshot_integrity_check_job(spark: SparkSession, source: str) -> DataFrame:
    return integrity_report(read_tables(spark, source))


def column_hashes(name: str, df: DataFrame) -> DataFrame:
    """``(table_name, column_name, h)``: one row per cell, ``h`` a 64-bit hash (NULL for NULL)."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.when(F.col(c).isNotNull(), F.xxhash64(F.col(c))).alias("h"))
        for c in df.columns]))
    return df.select(pairs.alias("p")).select(F.lit(name).alias("table_name"), "p.column_name", "p.h")


def profile_tables(db: Mapping[str, DataFrame], rsd: float = PROFILE_RSD) -> DataFrame:
    """Profile every column of every table: exact rows and NULLs, approximate distinct values.

    Every cell is unpivoted into a ``(table, column, value hash)`` row and
    all tables go through one grouped aggregation, partial in every map
    task: each column gets one distinct-value sketch, and wide tables never
    become one huge aggregation row.
    """
    cells = reduce(lambda a, b: a.unionByName(b), [column_hashes(n, df) for n, df in db.items()])
    stats = cells.groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("row_count"), F.count("h").alias("filled"),
        F.approx_count_distinct("h", rsd).alias("approx_distinct"))
    return stats.select(
        "table_name", "column_name", F.col("row_count").cast("long"),
        (F.col("row_count") - F.col("filled")).cast("long").alias("null_count"),
        F.col("approx_distinct").cast("double"))


def snapshot_profile_approx_job(spark: SparkSession, source: str) -> DataFrame:
    return profile_tables(read_tables(spark, source, MIGRATION_TABLES))


def detect_drift_job(spark: SparkSession, source: str) -> DataFrame:
    """Repaired journal items against the original copy: added, removed and changed ids.

    The repair already returns one row per line, so only the original copy
    is de-duplicated (and that aggregation is shared with the repair's own).
    """
    lines = read_table(spark, source, "account_move_line")
    moves = read_table(spark, source, "account_move")
    return detect_drift(ledger_repair(lines, moves), lines, ["id"], current_unique=True)
