"""Running the ordered data-fix steps of an upgrade, with snapshots and resume.

A step is a function from the table set to the tables it replaces.  After
each step, only those tables are written under the step's own label, with a
completion marker last; the next step reads them back, so lineage never
grows across steps.  A failing step writes no marker and ends the run.  A
later run over the same folder skips every step whose marker exists and
continues from its tables, so a resumed run ends with the same tables as an
uninterrupted one.  This is a plain loop over functions, not a scheduler.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgermend.operators.sets import detect_drift
from ledgermend.plans import accounts, assets, filters, ledger, registry
from ledgermend.plans.snapshots import assert_integrity, integrity_report
from ledgermend.session import new_run_dir
from ledgermend.sources.tables import (COMPRESSION, TABLE_KEYS, is_complete, read_marker, read_tables,
                                       row_counts, table_path, write_marker)

log = logging.getLogger(__name__)

Tables = dict[str, DataFrame]
StepFn = Callable[[SparkSession, Mapping[str, DataFrame]], Mapping[str, DataFrame]]


# A step may return a table with this column: "changed" or "removed" by the step, else NULL.
# Its changes are then counted while it is written, and its removed rows left out;
# any other table is compared with the step's input.
CHANGE = "__change"


@dataclass(frozen=True)
class Step:
    name: str
    run: StepFn
    uncounted: tuple[str, ...] = ()  # tables it returns that its changed rows leave out


@dataclass(frozen=True)
class StepResult:
    step_no: int
    step_name: str
    rows_changed: int
    skipped: bool


def _backfill_account_root(spark, db):
    lines = db["account_move_line"].withColumn(CHANGE, F.col("account_root_id").isNull())
    filled = F.col(CHANGE) & F.col("account_root_id").isNotNull()
    return {"account_move_line": accounts.backfill_account_root(lines, db["account_account"])
            .withColumn(CHANGE, F.when(filled, "changed"))}


def _normalize_account_codes(spark, db):
    return {"account_account": accounts.normalize_account_codes(db["account_account"])}


def _rekey_external_ids(spark, db):
    return {"ir_model_data": registry.rekey_refs(db["ir_model_data"])}


def _repair_saved_filters(spark, db):
    return {"ir_filters": filters.repair_saved_filters(spark, db["ir_filters"], db["import_file"],
                                                       db["ir_model_data"])}


def _rehome_asset_entries(spark, db):
    moves, asset_lines = db["account_move"], db["account_asset_line"]
    lines = db["account_move_line"].withColumn(CHANGE, F.col("journal_id"))
    rehomed = ~F.col("journal_id").eqNullSafe(F.col(CHANGE))
    return {
        "account_move": assets.rehome_asset_entries(moves, asset_lines, db["account_asset"],
                                                    db["account_journal"]),
        "account_move_line": assets.rehome_asset_entry_lines(lines, moves, asset_lines, db["account_journal"])
        .withColumn(CHANGE, F.when(rehomed, "changed")),
        "account_journal": assets.with_asset_journal(db["account_journal"]),
    }


def _ledger_repair(spark, db):
    flagged = ledger.repaired_lines_with_flags(db["account_move_line"], db["account_move"])
    change = F.when(F.col("__deleted"), "removed").when(F.col("__changed") | F.col("__dated"), "changed")
    return {"account_move_line": flagged.select(*ledger.LINE_COLUMNS, change.alias(CHANGE))}


# The data-fix steps of the upgrade, in order.
UPGRADE_STEPS: tuple[Step, ...] = (
    Step("backfill_account_root", _backfill_account_root),
    Step("normalize_account_codes", _normalize_account_codes),
    Step("rekey_external_ids", _rekey_external_ids),
    Step("repair_saved_filters", _repair_saved_filters),
    Step("rehome_asset_entries", _rehome_asset_entries, uncounted=("account_journal",)),
    Step("ledger_repair", _ledger_repair),
)


def step_label(step_no: int, step: Step) -> str:
    return f"{step_no:02d}-{step.name}"


def count_changes(before: DataFrame, after: DataFrame, keys: Sequence[str],
                  before_unique: bool = False) -> int:
    """Keys added, removed or changed (NULL equal to NULL); repeated rows count once.

    ``after`` is a step's output, one row per key; ``before`` is read as one
    row per key unless it is known to be one already.
    """
    return detect_drift(after, before, keys, current_unique=True,
                        expected_unique=before_unique).count()


def write_step_table(df: DataFrame, path: str) -> int | None:
    """Write a table that a step returns; the number of its changes if the step marks them."""
    if CHANGE not in df.columns:
        df.write.mode("errorifexists").parquet(path, compression=COMPRESSION)
        return None
    changes = Observation()
    df.observe(changes, F.count(CHANGE).alias("rows")) \
        .filter(~F.col(CHANGE).eqNullSafe(F.lit("removed"))).drop(CHANGE) \
        .write.mode("errorifexists").parquet(path, compression=COMPRESSION)
    return int(changes.get.get("rows") or 0)


def apply_steps(spark: SparkSession, db: Mapping[str, DataFrame], root: str,
                steps: Sequence[Step] = UPGRADE_STEPS, last: int | None = None,
                first: int | None = None, check_first: bool = False) -> tuple[Tables, list[StepResult]]:
    """Run steps ``first`` to ``last`` (1-based, inclusive) over ``db``, snapshotting under ``root``.

    Returns the final tables and one result per completed step; steps whose
    snapshot is complete are skipped and their tables re-read.  Steps before
    ``first`` are not run: ``db`` is taken as their result.  ``check_first``
    fails the run before any step if ``db`` has broken keys or references.
    """
    if check_first:
        assert_integrity(integrity_report(db))
    tables: Tables = dict(db)
    stepped: set[str] = set()  # tables produced by a step hold one row per key
    results: list[StepResult] = []
    for step_no, step in enumerate(steps, start=1):
        if first is not None and step_no < first:
            continue
        if last is not None and step_no > last:
            break
        folder = f"{root.rstrip('/')}/{step_label(step_no, step)}"
        if is_complete(spark, folder):
            marker = read_marker(spark, folder)
            for name in marker["tables"]:
                tables[name] = spark.read.parquet(table_path(f"{folder}/{marker['attempt']}", name))
                stepped.add(name)
            results.append(StepResult(step_no, step.name, int(marker["rows_changed"]), True))
            log.info("step %d %s: complete, skipped", step_no, step.name)
            continue
        attempt = f"attempt-{uuid.uuid4().hex[:12]}"
        try:
            changed = dict(step.run(spark, tables))
            counted = {name: write_step_table(df, table_path(f"{folder}/{attempt}", name))
                       for name, df in changed.items()}
        except Exception:
            log.exception("step %d %s failed; the run stops here", step_no, step.name)
            break
        fresh = {name: spark.read.parquet(table_path(f"{folder}/{attempt}", name)) for name in changed}
        rows_changed = sum(count_changes(tables[name], fresh[name], TABLE_KEYS.get(name, ("id",)),
                                         before_unique=name in stepped)
                           if counted[name] is None else counted[name]
                           for name in fresh if name not in step.uncounted)
        write_marker(spark, folder, {"step": step.name, "attempt": attempt,
                                     "tables": sorted(fresh), "rows_changed": rows_changed})
        tables.update(fresh)
        stepped.update(fresh)
        results.append(StepResult(step_no, step.name, rows_changed, False))
        log.info("step %d %s: %d rows changed", step_no, step.name, rows_changed)
    return tables, results


def step_report(spark: SparkSession, results: Sequence[StepResult]) -> DataFrame:
    """``(step_no, step_name, rows_changed)``, one row per completed step."""
    rows = [(r.step_no, r.step_name, r.rows_changed) for r in results]
    return spark.createDataFrame(rows, "step_no int, step_name string, rows_changed bigint")


def run_migration_steps_job(spark: SparkSession, source: str) -> DataFrame:
    """Run every upgrade step over a snapshot; report each step's changed rows."""
    _, results = apply_steps(spark, read_tables(spark, source), new_run_dir(spark, "steps"))
    return step_report(spark, results)


def resume_migration_steps_job(spark: SparkSession, source: str, stop_after: int = 3) -> DataFrame:
    """Run the steps, stop after ``stop_after``, resume from its snapshot; report final row counts."""
    root = new_run_dir(spark, "steps")
    apply_steps(spark, read_tables(spark, source), root, last=stop_after)
    final, results = apply_steps(spark, read_tables(spark, source), root)
    if len(results) < len(UPGRADE_STEPS):
        raise RuntimeError(f"step {len(results) + 1} failed; the resumed run is not complete")
    return row_counts(final)
