"""Table-set jobs: loading, snapshots, integrity, profiles, drift and the step runner."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import duckdb
import pyarrow.parquet as pq
import pytest

from ledgermend.plans import ledger, snapshots, steps
from ledgermend.sources.tables import (MIGRATION_TABLES, SchemaMismatch, load_snapshot,
                                       read_tables, snapshot_tables)
from tests.conftest import assert_same_rows, data_dir, normal_rows

CASES = [
    ("load_migration_snapshot", snapshots.load_migration_snapshot_job),
    ("snapshot_step", snapshots.snapshot_step_job),
    ("publish_migrated_tables", snapshots.publish_migrated_tables_job),
    ("snapshot_integrity_check", snapshots.snapshot_integrity_check_job),
]


def test_run_with_a_gate_stops_before_the_first_step(spark):
    db = read_tables(spark, data_dir("sf0.001"))
    root = tempfile.mkdtemp(prefix="run-")
    with pytest.raises(snapshots.IntegrityError):
        steps.apply_steps(spark, db, root, check_first=True)
    assert not os.listdir(root)


def _copy_without(folder: str, table: str, column: str) -> str:
    out = tempfile.mkdtemp(prefix="snapshot-")
    for name in MIGRATION_TABLES:
        t = pq.read_table(f"{folder}/{name}.parquet")
        if name == table:
            t = t.drop([column])
        pq.write_table(t, f"{out}/{name}.parquet")
    return out


def test_load_fails_on_missing_column(spark):
    broken = _copy_without(data_dir("sf0.001"), "account_move", "ref")
    with pytest.raises(SchemaMismatch):
        load_snapshot(spark, broken)


def test_snapshot_refuses_existing_label(spark):
    db = read_tables(spark, data_dir("sf0.001"), ["res_currency"])
    root = tempfile.mkdtemp(prefix="labels-")
    snapshot_tables(spark, db, root, "one")
    with pytest.raises(FileExistsError):
        snapshot_tables(spark, db, root, "one")


def test_integrity_gate(spark):
    report = snapshots.snapshot_integrity_check_job(spark, data_dir("sf0.01"))
    with pytest.raises(snapshots.IntegrityError):
        snapshots.assert_integrity(report)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_profile_within_five_percent(spark, scale):
    folder = data_dir(scale)
    rows = snapshots.snapshot_profile_approx_job(spark, folder).collect()
    con = duckdb.connect()
    expected_columns = sum(len(pq.read_schema(f"{folder}/{t}.parquet").names) for t in MIGRATION_TABLES)
    assert len(rows) == expected_columns
    for r in rows:
        exact, nulls, n = con.sql(
            f'SELECT count(DISTINCT "{r.column_name}"), count(*) - count("{r.column_name}"), count(*) '
            f"FROM read_parquet('{folder}/{r.table_name}.parquet')").fetchall()[0]
        assert (r.row_count, r.null_count) == (n, nulls)
        assert abs(r.approx_distinct - exact) <= 0.05 * exact


def test_drift_against_brute_force(spark):
    folder = data_dir("sf0.01")
    got = snapshots.detect_drift_job(spark, folder).collect()
    db = read_tables(spark, folder, ["account_move_line", "account_move"])
    before = {r.id: tuple(r) for r in db["account_move_line"].collect()}
    after = {r.id: tuple(r) for r in ledger.ledger_repair(db["account_move_line"], db["account_move"]).collect()}
    expected = [(i, "removed") for i in before if i not in after]
    expected += [(i, "added") for i in after if i not in before]
    expected += [(i, "changed") for i in before if i in after and before[i] != after[i]]
    assert normal_rows(got) == normal_rows(expected)


def test_resumed_run_equals_uninterrupted(spark):
    folder = data_dir("sf0.001")
    whole, results = steps.apply_steps(spark, read_tables(spark, folder), tempfile.mkdtemp(prefix="run-"))
    assert [r.step_name for r in results] == [s.name for s in steps.UPGRADE_STEPS]
    root = tempfile.mkdtemp(prefix="run-")
    _, first = steps.apply_steps(spark, read_tables(spark, folder), root, last=3)
    resumed, second = steps.apply_steps(spark, read_tables(spark, folder), root)
    assert len(first) == 3 and [r.skipped for r in second] == [True] * 3 + [False] * 3
    for name in MIGRATION_TABLES:
        assert_same_rows(resumed[name].collect(), whole[name].collect())
    journals = {r.id for r in whole["account_journal"].collect()}
    assert len(journals) == 13
    moved = whole["account_move"].filter("sequence_prefix LIKE 'AMOR/%'").select("journal_id").distinct().collect()
    assert {r.journal_id for r in moved} - {None} <= journals


def test_failing_step_stops_the_run(spark):
    folder = data_dir("sf0.001")

    def broken(spark_, db):
        return {"account_account": db["account_account"].selectExpr(
            "id", "raise_error('made-up failure') AS code", "name", "root_id", "company_id", "account_type")}

    plan = (steps.UPGRADE_STEPS[0], steps.Step("broken", broken), steps.UPGRADE_STEPS[2])
    _, results = steps.apply_steps(spark, read_tables(spark, folder), tempfile.mkdtemp(prefix="run-"), plan)
    assert [r.step_name for r in results] == ["backfill_account_root"]


def test_kpi_rebuild_order_and_validation(spark):
    from ledgermend.plans import kpi
    from ledgermend.session import path_exists
    db = read_tables(spark, data_dir("sf0.001"))
    root = tempfile.mkdtemp(prefix="kpi-")
    kpis = [kpi.Kpi("kpi_small", "SELECT journal_id, n FROM kpi_big WHERE n > 1", weight=0),
            kpi.Kpi("kpi_big", "SELECT journal_id, count(*) AS n FROM account_move GROUP BY journal_id",
                    weight=3, cluster_by=("journal_id",))]
    report = {r.table_name: r for r in kpi.rebuild_kpi_tables(spark, db, kpis, root).collect()}
    assert report["kpi_big"].position == 1 and report["kpi_small"].position == 2
    expected = duckdb.sql(
        f"SELECT count(*) FROM (SELECT journal_id FROM read_parquet('{data_dir('sf0.001')}/account_move.parquet') "
        "GROUP BY journal_id HAVING count(*) > 1)").fetchall()[0][0]
    assert report["kpi_small"].row_count == expected
    bad_root = tempfile.mkdtemp(prefix="kpi-")
    with pytest.raises(Exception):
        kpi.rebuild_kpi_tables(spark, db, [kpi.Kpi("kpi_bad", "SELECT no_such_column FROM account_move")],
                               bad_root)
    assert not path_exists(spark, f"{bad_root}/kpi_bad")


def test_publish_refuses_existing_version(spark):
    from ledgermend.sources.tables import is_complete, publish_tables
    db = read_tables(spark, data_dir("sf0.001"), ["res_currency", "res_company"])
    target = tempfile.mkdtemp(prefix="publish-")
    folder, counts = publish_tables(spark, db, target, "v1")
    assert is_complete(spark, folder)
    assert {r.table_name: r.row_count for r in counts.collect()} == {"res_currency": 6, "res_company": 6}
    with pytest.raises(FileExistsError):
        publish_tables(spark, db, target, "v1")


def test_extract_validation_quarantines_and_fails(spark):
    from decimal import Decimal

    from ledgermend.sources.tables import TABLE_SCHEMAS

    def line(i, balance):
        return (i, 1, 1, 10, None, None, None, "x", "product", None, None, Decimal(balance),
                None, None, None, None, None)

    schema = TABLE_SCHEMAS["account_move_line"]
    copies = spark.createDataFrame([line(1, "5"), line(1, "5"), line(1, "5"), line(2, "7")], schema)
    target = tempfile.mkdtemp(prefix="extract-")
    clean = ledger.dedupe_lines(spark, copies, target)
    assert sorted(r.id for r in clean.collect()) == [1, 2]
    quarantine = spark.read.parquet(f"{target}/quarantine.parquet").collect()
    assert [(r.id, r.copies) for r in quarantine] == [(1, 3)]
    conflicting = spark.createDataFrame([line(1, "5"), line(1, "6")], schema)
    with pytest.raises(Exception):
        ledger.dedupe_lines(spark, conflicting, tempfile.mkdtemp(prefix="extract-")).collect()


def test_step_range_runs_only_the_chosen_steps(spark):
    db = read_tables(spark, data_dir("sf0.001"))
    _, results = steps.apply_steps(spark, db, tempfile.mkdtemp(prefix="run-"), first=2, last=3)
    assert [(r.step_no, r.step_name) for r in results] == [(2, "normalize_account_codes"),
                                                          (3, "rekey_external_ids")]


def test_kpi_figures(spark):
    """Sales count product lines with the sign turned; receivables stay apart by company."""
    from ledgermend.plans import kpi

    moves = [(1, 7, "posted", "out_invoice", dt.date(2024, 1, 5)), (2, 7, "posted", "out_refund", dt.date(2024, 1, 9))]
    items = [(1, 1, 10, 5, "product", -100, 0), (2, 1, 11, 5, "payment_term", 100, 60), (3, 2, 10, 5, "product", 30, 0),
             (4, 2, 12, 5, "payment_term", -30, 9), (5, 2, 13, 5, "payment_term", 0, 500), (2, 1, 11, 5, "payment_term", 100, 60)]
    accounts = [(10, 1, "income"), (11, 1, "asset_receivable"), (12, 2, "asset_receivable"), (13, 1, "liability_payable")]
    db = {"account_move": spark.createDataFrame(moves, "id int, journal_id int, state string, move_type string, date date"),
          "account_move_line": spark.createDataFrame(
              items, "id int, move_id int, account_id int, partner_id int, display_type string, balance int, amount_residual int"),
          "account_account": spark.createDataFrame(accounts, "id int, company_id int, account_type string")}
    chosen = [k for k in kpi.ACCOUNTING_KPIS if k.name != "kpi_payments_by_method"]
    kpi.rebuild_kpi_tables(spark, db, chosen, tempfile.mkdtemp(prefix="kpi-"))
    sales = {r.move_type: r.sales for r in spark.table("kpi_monthly_sales").collect()}
    assert sales == {"out_invoice": 100, "out_refund": -30}
    assert [tuple(r) for r in spark.table("kpi_top_debtors").collect()] == [(1, 5, 60), (2, 5, 9)]


def test_unfinished_resume_fails(spark, monkeypatch):
    def broken(spark, tables):
        raise ValueError("made to fail")

    plan = (*steps.UPGRADE_STEPS[:1], steps.Step("broken", broken))
    monkeypatch.setattr(steps, "UPGRADE_STEPS", plan)
    run = steps.apply_steps
    monkeypatch.setattr(steps, "apply_steps", lambda s, db, root, last=None: run(s, db, root, plan, last=last))
    with pytest.raises(RuntimeError, match="step 2"):
        steps.resume_migration_steps_job(spark, data_dir("sf0.001"), stop_after=1)
