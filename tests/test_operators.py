"""Operator edge cases on small hand-built tables, properties and plan checks."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgermend.functions.money import round_to_scale
from ledgermend.functions.ratings import classify_nps
from ledgermend.functions.text import rewrite_by_rules, sequence_number, sequence_prefix
from ledgermend.operators.joins import set_from_lookup, update_from
from ledgermend.operators.mutate import delete_where, reassign_key, remap_values, update_where
from ledgermend.operators.sequence import number_within_groups
from ledgermend.operators.sets import count_copies, detect_drift
from ledgermend.plans import accounts, assets, ledger, open_items, payments, sanitize, steps
from ledgermend.sources.tables import TABLE_SCHEMAS, declared_schema, materialize, read_table
from tests.conftest import data_dir

D = Decimal


def test_classify_nps(spark):
    df = spark.createDataFrame([(v,) for v in (10.0, 9.0, 8.0, 6.5, 6.0, 0.0, None)], "r double")
    got = [r.t for r in df.select(classify_nps(F.col("r")).alias("t")).collect()]
    assert got == ["promoter", "promoter", "neutral", "neutral", "detractor", "detractor", "neutral"]


def test_update_sees_old_row(spark):
    df = spark.createDataFrame([(1, "electronic", "x"), (2, "manual", "y")], "id long, code string, name string")
    out = update_where(df, F.col("code") == "electronic",
                       {"code": "payflux", "name": F.concat(F.col("code"), F.lit("!"))})
    assert sorted(map(tuple, out.collect())) == [(1, "payflux", "electronic!"), (2, "manual", "y")]


def test_delete_keeps_null_predicate(spark):
    df = spark.createDataFrame([(1, 5), (2, None), (3, 0)], "id long, v long")
    assert sorted(r.id for r in delete_where(df, F.col("v") > 1).collect()) == [2, 3]


def test_remap_maps_once(spark):
    df = spark.createDataFrame([(1,), (2,), (4,), (5,), (None,)], "a long")
    out = remap_values(df, "a", {1: 2, 2: 3, 4: None})
    assert sorted(map(lambda r: r.a if r.a is not None else -1, out.collect())) == [-1, -1, 2, 3, 5]


def test_reassign_key_clears_others(spark):
    df = spark.createDataFrame([(1, 2, True), (2, 9, True), (3, 9, False)], "id long, j long, s boolean")
    out = reassign_key(df, F.col("s"), "j", [2, 3], 13, otherwise="null")
    assert sorted(map(tuple, out.collect())) == [(1, 13, True), (2, None, True), (3, 9, False)]


def test_update_from_conflicts_and_order(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id long, name string")
    # Made-up translation rows: two different values for record 1.
    src = spark.createDataFrame([(1, "x", 5), (1, "y", 3), (2, None, 1)], "res_id long, value string, k long")
    with pytest.raises(Exception):
        update_from(df, src.drop("k"), {"id": "res_id"}, {"name": "value"}).collect()
    out = update_from(df, src, {"id": "res_id"}, {"name": "value"}, order_by=["k"])
    assert sorted(map(tuple, out.collect()), key=lambda r: r[0]) == [(1, "y"), (2, None)]


def test_scalar_lookup(spark):
    df = spark.createDataFrame([(1, None)], "id long, v long")
    none = spark.createDataFrame([], "x long")
    one = spark.createDataFrame([(7,)], "x long")
    two = spark.createDataFrame([(7,), (8,)], "x long")
    assert set_from_lookup(df, None, "v", none).first().v is None
    assert set_from_lookup(df, None, "v", one).first().v == 7
    with pytest.raises(Exception):
        set_from_lookup(df, None, "v", two).collect()


def test_rewrite_rules_are_literal_and_ordered(spark):
    df = spark.createDataFrame([("project.task", "[('user_ids', '=', 1)]"), ("crm.lead", "user_id")],
                               "m string, d string")
    rules = [("project.task", "user_id", "user_ids"), ("project.task", "ids", "IDS")]
    got = [r.d for r in df.select(rewrite_by_rules(F.col("d"), F.col("m"), rules).alias("d")).collect()]
    assert got == ["[('user_IDSs', '=', 1)]", "user_id"]


@pytest.mark.parametrize("name,prefix,number", [
    ("AMOR/2025/08/0012", "AMOR/2025/08/", 12), ("/", "/", None), (None, None, None),
    ("INV/2024/0001/A", "INV/2024/", 1), ("X1234567890123", "X1234", 567890123),
])
def test_sequence_split(spark, name, prefix, number):
    df = spark.createDataFrame([(name,)], "n string")
    row = df.select(sequence_prefix(F.col("n")).alias("p"), sequence_number(F.col("n")).alias("k")).first()
    assert (row.p, row.k) == (prefix, number)


def test_round_to_scale(spark):
    df = spark.createDataFrame([(D("-1.0050"), 2), (D("2.5000"), 0), (D("0.0040"), 2), (D("1.23456"), 4)],
                               "x decimal(18,4), p int")
    got = [r.y for r in df.select(round_to_scale(F.col("x"), F.col("p")).alias("y")).collect()]
    assert got == [D("-1.0100"), D("3.0000"), D("0.0000"), D("1.2346")]


LINE_SCHEMA = TABLE_SCHEMAS["account_move_line"]


def _line(i, move, display, product, subtotal, balance, maturity=None, name="item"):
    bal = None if balance is None else D(balance)
    return (i, move, 1, 10, None, None, product, name, display,
            None if subtotal is None else D(subtotal), bal, bal,
            None if bal is None else max(bal, D(0)), None if bal is None else max(-bal, D(0)),
            None, maturity, 900 + i)


@pytest.fixture
def worked_ledger(spark):
    due = dt.date(2025, 1, 31)
    lines = spark.createDataFrame([
        _line(1, 1, "product", 7, "100", "0"),
        _line(2, 1, "product", 7, None, "-100", due, "Sales (OLD GROUPED ITEM)"),
        _line(3, 1, "payment_term", None, None, "100"),
        _line(4, 2, "product", 8, "50", "40"),
        _line(5, 2, "payment_term", None, None, "-50"),
    ], LINE_SCHEMA)
    moves = spark.createDataFrame([(1, 1, "out_invoice"), (2, 1, "out_refund")],
                                  "id long, company_id long, move_type string")
    companies = spark.createDataFrame([(1, 1)], "id long, currency_id long")
    currencies = spark.createDataFrame([(1, 2)], "id long, decimal_places int")
    return lines, moves, companies, currencies


def test_worked_ledger_repair(spark, worked_ledger):
    lines, moves, companies, currencies = worked_ledger
    repaired = {r.id: r for r in ledger.ledger_repair(lines, moves).collect()}
    assert sorted(repaired) == [1, 3, 4, 5]
    one = repaired[1]
    assert (one.balance, one.credit, one.debit, one.date_maturity) == (
        D("-100"), D("100"), D("0"), dt.date(2025, 1, 31))
    assert repaired[4].balance == D("40")
    audit = ledger.unbalanced_moves(ledger.ledger_repair(lines, moves), moves, companies, currencies).collect()
    assert [(r.move_id, r.debit, r.credit) for r in audit] == [(2, D("40"), D("50"))]


def test_repair_is_idempotent_and_consistent(spark):
    folder = data_dir("sf0.01")
    lines = read_table(spark, folder, "account_move_line")
    moves = read_table(spark, folder, "account_move")
    once = ledger.ledger_repair(lines, moves)
    twice = ledger.ledger_repair(once, moves)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    changed = ledger.repaired_lines_with_flags(lines, moves).filter("__changed")
    bad = changed.filter((F.col("debit") - F.col("credit") != F.col("balance"))
                         | (F.col("balance") != F.col("amount_currency")))
    assert bad.count() == 0


def test_audit_rounding_threshold(spark):
    lines = spark.createDataFrame([_line(1, 1, "product", 1, "1", "0.004"), _line(2, 2, "product", 1, "1", "0.005")],
                                  LINE_SCHEMA)
    moves = spark.createDataFrame([(1, 1, "out_invoice"), (2, 1, "out_invoice")],
                                  "id long, company_id long, move_type string")
    companies = spark.createDataFrame([(1, 1)], "id long, currency_id long")
    currencies = spark.createDataFrame([(1, 2)], "id long, decimal_places int")
    got = ledger.unbalanced_moves(lines, moves, companies, currencies).collect()
    assert [r.move_id for r in got] == [2]


def test_renumber_example(spark):
    day = dt.date(2025, 3, 4)
    scope = spark.createDataFrame([(3, day, None), (1, day, "b"), (2, day, "a"), (4, dt.date(2025, 4, 1), "z")],
                                  "id long, date date, ref string")
    got = {r.move_id: (r.sequence_number, r.name) for r in assets.renumber_locked_moves(scope).collect()}
    assert got == {3: (1, "AMOR/2025/03/0001"), 2: (2, "AMOR/2025/03/0002"),
                   1: (3, "AMOR/2025/03/0003"), 4: (1, "AMOR/2025/04/0001")}


@pytest.mark.parametrize("partitions", [1, 7, 13])
def test_numbering_gapless_under_any_partitioning_and_skew(spark, partitions):
    # One group holds a third of all rows.
    rows = spark.range(0, 3000).select(
        F.col("id"), F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 17).alias("g"),
        (F.col("id") * 7919 % 1000).alias("o"))
    numbered = number_within_groups(rows.repartition(partitions), ["g"], ["o", "id"], "n")
    got = {r.id: r.n for r in numbered.collect()}
    expected = {}
    for g, members in _groups(rows.collect()).items():
        for n, r in enumerate(sorted(members, key=lambda r: (r.o, r.id)), start=1):
            expected[r.id] = n
    assert got == expected


def _groups(rows):
    out = {}
    for r in rows:
        out.setdefault(r.g, []).append(r)
    return out


def test_account_fixes_are_idempotent(spark):
    folder = data_dir("odd")
    accts = read_table(spark, folder, "account_account")
    lines = read_table(spark, folder, "account_move_line")
    once = accounts.backfill_account_root(lines, accts)
    assert sorted(map(tuple, accounts.backfill_account_root(once, accts).collect())) == \
        sorted(map(tuple, once.collect()))
    codes = accounts.normalize_account_codes(accts)
    assert codes.filter(F.col("code").contains("-")).count() == 0
    assert codes.count() == accts.count()


def test_prune_memberships(spark):
    # Made-up partners, users and memberships for the test.
    members = spark.createDataFrame([(1, 100, 1), (2, 100, 2), (3, 100, 3), (4, 200, 1)],
                                    "id long, channel_id long, partner_id long")
    followers = spark.createDataFrame([(1, "mail.channel", 100, 1), (2, "res.partner", 100, 1)],
                                      "id long, res_model string, res_id long, partner_id long")
    partners = spark.createDataFrame([(1, False), (2, True), (3, True)], "id long, active boolean")
    users = spark.createDataFrame([(50, 3)], "id long, partner_id long")
    groups = spark.createDataFrame([(50, 1)], "user_id long, group_id long")
    channels = spark.createDataFrame([(100,)], "id long")
    m, f = sanitize.prune_memberships(members, followers, partners, users, groups, channels, 1)
    assert sorted(r.id for r in m.collect()) == [2, 4]
    assert sorted(r.id for r in f.collect()) == [2]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [ledger.unbalanced_moves_job, ledger.rebalance_invoice_lines_job,
                                 ledger.propagate_maturity_job, accounts.backfill_account_root_job])
def test_plans_stay_in_the_jvm(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scan_prunes_columns_and_pushes_filters(spark):
    df = ledger.customer_moves_with_grouped_lines_job(spark, data_dir("sf0.001"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(name), StringContains(name,(OLD GROUPED ITEM))" in plan
    assert "ReadSchema: struct<move_id:bigint,name:string>" in plan


def _hinted(df) -> bool:
    return "ResolvedHint" in df._jdf.queryExecution().analyzed().toString()


def test_broadcast_only_below_the_bound(spark):
    from ledgermend.operators.sizing import bounded_broadcast
    assert _hinted(bounded_broadcast(spark.range(0, 50), max_rows=100))
    assert not _hinted(bounded_broadcast(spark.range(0, 5000, numPartitions=20), max_rows=100))


def test_selection_and_small_operators(spark):
    from ledgermend.operators.aggregate import distinct_parents, group_by_period
    from ledgermend.operators.joins import filter_by_related
    from ledgermend.operators.order import sort_records
    from ledgermend.operators.select import filter_records, scope_active
    from ledgermend.operators.sequence import create_records
    from ledgermend.operators.sets import union_records

    # Made-up partners for the test.
    people = spark.createDataFrame([(1, "a", True), (2, None, False), (3, "c", None), (4, "d", True)],
                                   "id long, ref string, active boolean")
    assert sorted(r.id for r in filter_records(people, [("ref", "=", None)]).collect()) == [2]
    assert sorted(r.id for r in filter_records(people, [("id", "in", [1, 2, 3])],
                                               [("ref", "=", "c"), ("id", "<=", 1)]).collect()) == [1, 3]
    assert sorted(r.id for r in filter_records(people, [("ref", "!=", "a")]).collect()) == [3, 4]
    assert sorted(r.id for r in scope_active(people).collect()) == [1, 4]
    assert sorted(r.id for r in scope_active(people, "archived").collect()) == [2, 3]

    users = spark.createDataFrame([(10, 1), (11, 3)], "id long, partner_id long")
    groups = spark.createDataFrame([(10, 7), (11, 8), (11, 7)], "user_id long, group_id long")
    members = spark.createDataFrame([(100, 10), (101, 11), (102, 12)], "id long, user_id long")
    hit = filter_by_related(members, [("user_id", users, "id"), ("id", groups, "user_id")],
                            F.col("group_id") == 7)
    assert sorted(r.id for r in hit.collect()) == [100, 101]

    moves = spark.createDataFrame([(1, dt.date(2025, 1, 3)), (2, dt.date(2025, 1, 31)), (3, dt.date(2025, 2, 1))],
                                  "id long, date date")
    months = {r.month_start: (r.rows, r.date_to) for r in group_by_period(moves, "date").collect()}
    assert months == {dt.date(2025, 1, 1): (2, dt.date(2025, 2, 1)), dt.date(2025, 2, 1): (1, dt.date(2025, 3, 1))}
    lines = spark.createDataFrame([(1, 5), (2, 5), (3, None), (4, 6)], "id long, move_id long")
    assert sorted(r.move_id for r in distinct_parents(lines, "move_id").collect()) == [5, 6]
    assert union_records(people.select("id"), people.select("id"), distinct=True).count() == 4
    ordered = [r.id for r in sort_records(people, ["ref", "-id"], {"ref": ""}).collect()]
    assert ordered == [2, 1, 3, 4]
    table, new = create_records(people, spark.createDataFrame([("y",), ("x",)], "ref string"), ["ref"])
    assert sorted((r.id, r.ref) for r in new.collect()) == [(5, "x"), (6, "y")]
    assert table.count() == 6


def test_repair_shuffles_lines_once_on_move_id(spark):
    import re
    folder = data_dir("sf0.001")
    lines = read_table(spark, folder, "account_move_line")
    moves = read_table(spark, folder, "account_move")
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(ledger.repaired_lines_with_flags(lines, moves))
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert not re.search(r"Exchange hashpartitioning\(move_id#\d+L, product_id#\d+L", plan)
    assert re.search(r"Exchange hashpartitioning\(move_id#\d+L, \d+\)", plan)


def test_all_methods_of_a_code_are_linked(spark):
    methods = spark.createDataFrame([(k, "card") for k in range(1, 151)] + [(900, "cash")], "id long, code string")
    journals = spark.createDataFrame([(7, "Card journal"), (8, "Bank")], "id long, name string")
    held = spark.createDataFrame([(1, 7, 3)], "id long, journal_id long, payment_method_id long")
    found = payments.link_provider_journals(held, journals, methods, "card", "Card").collect()
    assert sorted((r["journal_id"], r["payment_method_id"]) for r in found) == [(7, k) for k in range(1, 151)]


def _shuffled_plan(spark, make):
    """The plan of ``make()`` as for tables too large to broadcast, in a session with Spark's own settings."""
    wanted = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false",
              "spark.sql.requireAllClusterKeysForCoPartition": "true"}
    saved = {k: spark.conf.get(k) for k in wanted}
    try:
        for k, v in wanted.items():
            spark.conf.set(k, v)
        return _plan(make())
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)


def _one_line_and_move(spark):
    """Journal items and moves with one row each, made up for plan checks."""
    return tuple(spark.createDataFrame([{"id": 1}], TABLE_SCHEMAS[name]) for name in ("account_move_line", "account_move"))


def test_repair_reads_and_shuffles_lines_once(spark):
    lines, moves = _one_line_and_move(spark)
    plan = _shuffled_plan(spark, lambda: ledger.ledger_repair(lines, moves))
    assert plan.count("Exchange hashpartitioning(") == 2  # lines and moves
    assert plan.count("Scan ExistingRDD") == 2


def test_drift_joins_digests_not_whole_rows(spark):
    lines, _ = _one_line_and_move(spark)
    plan = _shuffled_plan(spark, lambda: detect_drift(lines, lines, ["id"]))
    assert "name#" not in plan.split("Exchange")[0]


def test_drift_sees_a_value_change_its_column_or_type(spark):
    before = spark.createDataFrame([(1, None, 5, 7), (2, 5, None, 7), (3, 1, 2, 7)], "id long, a long, b long, c int")
    after = spark.createDataFrame([(1, 5, None, 7), (2, 5, None, 7), (3, 1, 2, 8)], "id long, a long, b long, c long")
    assert sorted(map(tuple, detect_drift(after, before, ["id"]).collect())) == [(1, "changed"), (3, "changed")]


def _ahead_of_shuffle(plan: str) -> str:
    """What the tasks that read the journal items do before their first shuffle."""
    return next(part for part in plan.split("Exchange") if "Scan ExistingRDD" in part and "old_invoice_line_id#" in part)


def test_copies_are_counted_after_rows_are_spread(spark):
    lines, _ = _one_line_and_move(spark)
    plan = _shuffled_plan(spark, lambda: count_copies(lines, ["id"]))
    assert "Aggregate" not in _ahead_of_shuffle(plan)
    given = lines.union(lines).union(spark.createDataFrame([{"id": 2}], lines.schema))
    assert sorted((r["id"], r["copies"]) for r in count_copies(given, ["id"]).collect()) == [(1, 2), (2, 1)]


def test_roots_are_filled_after_rows_are_spread(spark):
    lines, _ = _one_line_and_move(spark)
    chart = spark.createDataFrame([{"id": 1}], TABLE_SCHEMAS["account_account"])
    plan = _shuffled_plan(spark, lambda: accounts.backfill_account_root(lines, chart))
    assert "Aggregate" not in _ahead_of_shuffle(plan)


def test_settling_reads_each_end_once(spark):
    items = spark.createDataFrame(
        [(1, 5, 9, dt.date(2025, 1, 1), D(10)), (2, 5, 9, dt.date(2025, 1, 2), D(-4)), (3, 5, 9, dt.date(2025, 1, 3), D(-9))],
        "id long, account_id long, partner_id long, due date, amount_residual decimal(18,4)")
    settled = open_items.settle_open_items(items)
    assert "unboundedfollowing" not in _plan(settled)  # such a window reads the rest of the group for every row
    assert sorted((r["debit_line_id"], r["credit_line_id"], r["amount"]) for r in settled.collect()) == [(1, 2, 4), (1, 3, 6)]


def test_marked_changes_are_counted_during_the_write(spark, tmp_path):
    table = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id long, v string")
    change = F.when(F.col("id") == 1, "removed").when(F.col("id") == 2, "changed")
    marked = steps.Step("marked", lambda _, db: {"t": db["t"].withColumn(steps.CHANGE, change)})
    for skipped in (False, True):  # the second run resumes from the first one's snapshot
        tables, results = steps.apply_steps(spark, {"t": table}, str(tmp_path), [marked])
        assert [(r.rows_changed, r.skipped) for r in results] == [(2, skipped)]
        assert sorted(map(tuple, tables["t"].collect())) == [(2, "b"), (3, "c")]


def test_steps_mark_the_lines_they_change(spark):
    # Made-up lines of one customer invoice: one without a root, one with, and a grouped leftover at zero.
    rows = [{"id": 1, "move_id": 1, "account_id": 5, "name": "a"},
            {"id": 2, "move_id": 1, "account_id": 5, "name": "b", "account_root_id": 3},
            {"id": 3, "move_id": 1, "account_id": 6, "name": "(OLD GROUPED ITEM)", "balance": D(0)}]
    db = {"account_move_line": spark.createDataFrame(rows, TABLE_SCHEMAS["account_move_line"]),
          "account_move": spark.createDataFrame([{"id": 1, "move_type": "out_invoice"}], TABLE_SCHEMAS["account_move"]),
          "account_account": spark.createDataFrame([{"id": 5, "root_id": 9}], TABLE_SCHEMAS["account_account"])}
    expected = {"backfill_account_root": {1: "changed", 2: None, 3: None}, "ledger_repair": {1: None, 2: None, 3: "removed"}}
    for step in steps.UPGRADE_STEPS:
        if step.name in expected:
            marked = step.run(spark, db)["account_move_line"]
            assert {r["id"]: r[steps.CHANGE] for r in marked.collect()} == expected[step.name]


def test_refresh_shuffles_each_table_once(spark):
    lines, moves = _one_line_and_move(spark)
    plan = _shuffled_plan(spark, lambda: ledger.refresh_repair(lines, lines, moves, dt.datetime(2025, 1, 1)))
    assert plan.count("Exchange hashpartitioning(") == 5  # both ledgers, and the moves for each of three joins


def test_repair_with_exclusions_shuffles_lines_once(spark):
    lines, moves = _one_line_and_move(spark)
    exclude = spark.createDataFrame([(7,)], "id long")
    plan = _shuffled_plan(spark, lambda: ledger.ledger_repair(lines, moves, exclude))
    assert plan.count("Exchange hashpartitioning(") == 3  # lines, moves and excluded ids
    assert plan.count("Scan ExistingRDD") == 3


def test_frozen_tables_are_compressed_well(spark, tmp_path):
    assert all(".zstd." in file for file in materialize(spark.range(9), f"{tmp_path}/t").inputFiles())


def test_step_tables_are_compressed_well(spark, tmp_path):
    for name, change in (("counted", "changed"), ("plain", None)):
        table = spark.range(9)
        steps.write_step_table(table.withColumn(steps.CHANGE, F.lit(change)) if change else table, f"{tmp_path}/{name}")
        assert all(".zstd." in file for file in spark.read.parquet(f"{tmp_path}/{name}").inputFiles())


def test_repaired_ledgers_are_compressed_well(spark, tmp_path):
    names = ("account_move_line", "account_move", "res_company", "res_currency")
    tables = [spark.createDataFrame([], declared_schema(name)) for name in names]
    repaired, _ = ledger.run_ledger_repair(spark, *tables, str(tmp_path))
    assert repaired.inputFiles() and all(".zstd." in file for file in repaired.inputFiles())
