"""Numbering breaks, sales figures, account totals and templates on small made-up tables."""

from __future__ import annotations

import datetime as dt
import json
import random
import tempfile
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgermend.functions import translations as tr
from ledgermend.functions.dates import fiscal_year
from ledgermend.operators.sequence import running_total
from ledgermend.plans import (kpi, ledger, ledger_export, numbering, open_items, payments, registry, sales_kpis,
                              templates, translations)
from ledgermend.sources.tables import TABLE_SCHEMAS


@pytest.mark.parametrize("block", [1, 3, 1_000_000])
def test_numbering_breaks(spark, block):
    rows = [(1, "A/", n, n == 9) for n in (2, 3, 9, 9, 4, 20)] + [(1, "A/", 3, False)]  # 3 twice, but no payment
    rows += [(None, None, 5, True), (None, None, 7, False), (None, None, 7, True), (2, "B/", 1, False),
             (2, "B/", 5, False), (3, "C/", None, True), (3, "C/", 1, False), (3, "C/", 4, False)]
    entries = spark.createDataFrame(rows, "journal_id long, sequence_prefix string, sequence_number long, checked boolean")
    got = numbering.numbering_breaks(entries, block).collect()
    assert sorted(map(tuple, got), key=repr) == sorted([
        (1, "A/", "missing", 5, 8, 0), (1, "A/", "missing", 10, 19, 0), (1, "A/", "repeated", 9, 9, 2),
        (None, None, "missing", 6, 6, 0), (None, None, "repeated", 7, 7, 2)], key=repr)


def test_fiscal_year_ends_in_august(spark):
    days = spark.createDataFrame([(dt.date(2025, 8, 31),), (dt.date(2025, 9, 1),), (None,)], "d date")
    assert [r[0] for r in days.select(fiscal_year(F.col("d"))).collect()] == [2025, 2026, None]
    assert [r[0] for r in days.select(fiscal_year(F.col("d"), 1)).collect()] == [2025, 2025, None]


def test_turnover_fills_empty_months_and_restarts_each_year(spark):
    moves = spark.createDataFrame(
        [(1, 7, "posted", dt.date(2024, 7, 5)), (2, 7, "posted", dt.date(2024, 10, 9)), (3, 7, "draft", dt.date(2024, 8, 1)),
         (4, None, "posted", dt.date(2024, 7, 30))], "id long, company_id long, state string, date date")
    lines = spark.createDataFrame(
        [(1, 1, 10, Decimal(-5)), (1, 1, 10, Decimal(-5)), (2, 1, 11, Decimal(5)), (3, 2, 10, Decimal(-2)),
         (4, 3, 10, Decimal(-9)), (5, 4, 10, None)], "id long, move_id long, account_id long, balance decimal(18,4)")
    accounts = spark.createDataFrame([(10, "income"), (11, "asset_receivable")], "id long, account_type string")
    got = sales_kpis.turnover_cumulated(lines, moves, accounts).collect()
    assert sorted(((r.company_id, r.month.month, int(r.turnover), int(r.cumulated)) for r in got), key=repr) == sorted([
        (7, 7, 5, 5), (7, 8, 0, 5), (7, 9, 0, 0), (7, 10, 2, 2), (None, 7, 0, 0)], key=repr)


def test_fidelity_counts_customers_once_a_month(spark):
    def invoice(partner, *day, kind="out_invoice", state="posted"):
        return partner, kind, state, dt.date(*day)

    moves = spark.createDataFrame(
        [invoice(1, 2024, 1, 31), invoice(1, 2024, 1, 2), invoice(1, 2024, 3, 1), invoice(2, 2024, 1, 9),
         invoice(3, 2024, 2, 2), invoice(3, 2023, 12, 2, state="draft"), invoice(2, 2024, 2, 1, kind="entry"),
         invoice(None, 2024, 1, 1)], "partner_id long, move_type string, state string, date date")
    got = sorted(map(tuple, sales_kpis.customer_fidelity(moves).collect()))
    assert got == [(dt.date(2024, 1, 1), 0, 2, 2, 1.0), (dt.date(2024, 1, 1), 2, 1, 2, 0.5), (dt.date(2024, 2, 1), 0, 1, 1, 1.0)]


def line(i, move, account, name, balance, subtotal=None):
    amount = None if balance is None else Decimal(balance)
    return (i, move, 1, account, None, None, 8, name, "product", subtotal and Decimal(subtotal), amount, amount,
            amount, Decimal(0), None, None, None)


@pytest.fixture
def ledger_tables(spark):
    grouped = "Rent (OLD GROUPED ITEM)"
    lines = spark.createDataFrame([
        line(1, 1, 70, "Rent", 0, 40), line(2, 1, 71, grouped, -40), line(3, 2, 70, "Rent", 0, 30),
        line(4, 2, 71, grouped, -30), line(5, 99, 70, "Lost", 3, 9), line(5, 99, 70, "Lost", 3, 9)],
        TABLE_SCHEMAS["account_move_line"])
    moves = spark.createDataFrame([(i, 6, 1, "out_invoice", "posted", dt.date(2025, 9, 1)) for i in (1, 2)],
                                  "id long, company_id long, journal_id long, move_type string, state string, date date")
    return lines, moves


def test_account_totals_shift(ledger_tables):
    got = sorted(tuple(map(int, r)) for r in ledger.account_totals_shift(*ledger_tables).collect())
    assert got == [(6, 2026, 70, 0, -70, -70), (6, 2026, 71, -70, 0, 70)]


def test_excluded_moves_keep_their_amounts(spark, ledger_tables):
    exclude = spark.createDataFrame([(2,), (2,), (12345,), (None,)], "id long")
    lines, moves = ledger_tables
    repaired = ledger.ledger_repair(lines, moves, exclude)
    assert {r.id: int(r.balance) for r in repaired.collect()} == {1: -40, 3: 0, 4: -30, 5: 3}
    again = ledger.ledger_repair(repaired, moves, exclude)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, repaired.collect()))


def template(i, name, body, to="all", active=True):
    return i, json.dumps(name), body if body is None or isinstance(body, str) else json.dumps(body), to, active


def test_templates_keep_all_other_text(spark):
    odd_spelling = '{ "fr_FR":"\\u00e9t\\u00e9",\n "en_US": "café object.user_idx"}'
    rows = [
        template(1, {"en_US": "Payment issue warning"}, {"en_US": "x"}),
        template(2, {"en_US": "Old [Rentaloop] NPS"}, {"en_US": "x", "fr_FR": "y"}),
        template(3, {"en_US": "Payment issue warning 2"}, odd_spelling),
        template(4, {"en_US": "[rentaloop] nps"}, None),
        template(5, {"en_US": "[Rentaloop] NPS"}, {"en_US": "$1 \\ object.user_id"}, None),
        template(7, {"en_US": "a"}, {"fr_FR": "object.user_id.name"}),
        template(12, {"en_US": "b"}, {"en_US": "kept"}),
        template(21, {"en_US": "c", "de_DE": "c"}, {"de_DE": "object.user_id, object.user_id"}),
    ]
    table = spark.createDataFrame(rows, TABLE_SCHEMAS["mail_template"])
    changed = templates.migrate_templates(table, templates.UPGRADE_CHANGES)
    found = {r.id: r for r in changed.collect()}
    new = "object.user_ids and object.user_ids[0]"
    assert sorted(found) == [2, 3, 4, 5, 7, 12, 21]
    assert json.loads(found[2].body_html) == {"en_US": f"$1 \\ {new}", "fr_FR": "y"} and found[2].partner_to is None
    assert found[3].body_html == odd_spelling and found[3].partner_to == "all"
    assert json.loads(found[7].body_html) == {"fr_FR": "object.user_id.name", "en_US": f"{new}.name"}
    assert json.loads(found[12].body_html) == {"en_US": "kept"}
    assert json.loads(found[21].body_html) == {"de_DE": f"{new}, {new}"} and not found[21].active
    texts = templates.template_texts(changed).filter("id IN (4, 21)").select("id", "lang", "name", "body").collect()
    assert sorted(map(tuple, texts)) == [(4, "en_US", "[rentaloop] nps", None), (21, "de_DE", "c", f"{new}, {new}"),
                                         (21, "en_US", "c", None)]


def test_templates_without_the_original_stay(spark):
    table = spark.createDataFrame([template(2, {"en_US": "[Rentaloop] NPS"}, {"en_US": "x"})], TABLE_SCHEMAS["mail_template"])
    assert templates.migrate_templates(table, templates.UPGRADE_CHANGES).collect() == table.collect()


def test_malformed_translations_fail(spark):
    broken = spark.createDataFrame([('{"en_US": ',)], "body string")
    with pytest.raises(Exception, match="MALFORMED|malformed"):
        broken.select(tr.parse_translations(F.col("body"))).collect()


def test_missing_saved_translation_fails(spark):
    records = spark.createDataFrame([(1, {"fr_FR": "un", "en_US": "one"})], "id long, body map<string,string>")
    saved = translations.export_translations(records, "id", "body", ["fr_FR", "en_US"])
    expected = saved.select("id", "lang")
    with pytest.raises(Exception, match="no saved translation for 1 fr_FR"):
        translations.restore_translations(records, saved.filter("lang != 'fr_FR'"), expected, "id", "body").collect()


def test_provider_is_attached_and_linked(spark, tmp_path):
    db = {
        "account_payment_method": spark.createDataFrame(
            [(3, "El", "electronic", "inbound"), (4, "Cash", "cash", "inbound")], TABLE_SCHEMAS["account_payment_method"]),
        "account_payment_method_line": spark.createDataFrame(
            [(30, "El", None, 3, 4), (31, "El", 7, 3, None), (40, "Cash", 8, 4, 2), (50, "?", 8, 99, None)],
            TABLE_SCHEMAS["account_payment_method_line"]),
        "account_journal": spark.createDataFrame([(7, "Bank"), (8, "Cash"), (9, "Receipts Payflux Pro"), (10, None)],
                                                 "id long, name string"),
    }
    done = payments.link_provider_methods(db, 11, str(tmp_path))
    assert {r.id: r.payment_provider_id for r in done["account_payment_method_line"].collect()} == {
        30: 11, 31: 11, 40: 2, 50: None}
    links = payments.describe_links(done["account_journal_method_line_rel"], done["account_payment_method_line"],
                                    done["account_payment_method"])
    assert sorted(map(tuple, links.collect())) == [
        (7, 31, "inbound", "Payflux (inbound)", 11), (8, 40, "inbound", "Cash", 2), (8, 50, None, None, None),
        (9, 30, "inbound", "Payflux (inbound)", 11), (9, 31, "inbound", "Payflux (inbound)", 11)]


def test_second_kpi_rebuild_replaces_the_first(spark):
    root = tempfile.mkdtemp(prefix="kpi-")
    count = [kpi.Kpi("kpi_moves", "SELECT count(*) AS n FROM account_move")]
    for rows in (3, 5):
        kpi.rebuild_kpi_tables(spark, {"account_move": spark.range(rows)}, count, root)
        assert kpi.read_kpi(spark, root, "kpi_moves").first().n == rows
    with pytest.raises(FileNotFoundError):
        kpi.read_kpi(spark, root, "no_such_kpi")


def plain_settlement(items):
    """Two queues per account and partner, settled one pair at a time."""
    found, groups = {}, {}
    for i, account, partner, amount, day in sorted(items, key=lambda r: (r[4], r[0])):
        groups.setdefault((account, partner), ([], []))[amount < 0].append([i, abs(amount)])
    for debits, credits in groups.values():
        while debits and credits:
            part = min(debits[0][1], credits[0][1])
            found[debits[0][0], credits[0][0]] = part
            for side in (debits, credits):
                side[0][1] -= part
                if not side[0][1]:
                    side.pop(0)
    return found


@pytest.mark.parametrize("block", [2, 7, 100_000])
def test_settlement_equals_plain_queues(spark, block):
    draw = random.Random(block)
    items = [(i, draw.choice([1, 1, 1, 2]), draw.choice([5, 5, 6]), Decimal(draw.choice([-1, 1]) * draw.choice([1, 5, 9999, 120_0000, 7])) / 10_000,
              dt.date(2025, 1, draw.randrange(1, 9))) for i in range(240)]
    df = spark.createDataFrame(items, "id long, account_id long, partner_id long, amount_residual decimal(18,4), due date")
    got = open_items.settle_open_items(df.unionByName(df.limit(1).withColumn("partner_id", F.lit(None).cast("long"))), block)
    assert {(r.debit_line_id, r.credit_line_id): r.amount for r in got.collect()} == plain_settlement(items)


def test_residuals_are_reduced_by_what_was_settled(spark):
    lines = spark.createDataFrame([(1, Decimal(9)), (1, Decimal(9)), (2, Decimal(-4)), (3, None)], "id long, amount_residual decimal(18,4)")
    settled = spark.createDataFrame([(1, 2, Decimal(4))], "debit_line_id long, credit_line_id long, amount decimal(18,4)")
    assert {r.id: r.amount_residual for r in open_items.reduce_residuals(lines, settled).collect()} == {1: 5, 2: 0, 3: None}


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_running_total(spark, block):
    rows = [(g, i, i * i % 7) for g in (None, 1, 2) for i in range(20)]
    df = spark.createDataFrame(rows, "g long, i long, v long")
    got = {(r.g, r.i): r.total for r in running_total(df, ["g"], ["i"], "v", "total", block).collect()}
    assert got == {(g, i): sum(k * k % 7 for k in range(i + 1)) for g, i, _ in rows}


def test_ledger_file_is_one_plain_table(spark, tmp_path):
    accounts = spark.createDataFrame([(10, "411", "Clients | all", "asset_receivable"), (20, "706", "Sales", "income")],
                                     "id long, code string, name string, account_type string")
    journals = spark.createDataFrame([(1, "INV", "Invoices")], "id long, code string, name string")
    moves = spark.createDataFrame([(1, 1, 1, "posted", dt.date(2024, 8, 31), "A/1", None), (2, 1, 1, "posted", dt.date(2025, 1, 2), "A/2", 'r"1')],
                                  "id long, company_id long, journal_id long, state string, date date, name string, ref string")
    lines = spark.createDataFrame(
        [(1, 1, 10, 7, "old", Decimal(5), Decimal(5), None), (2, 1, 20, 7, "old", Decimal(-5), None, Decimal(5)),
         (3, 2, 10, 7, "two\nlines|here", Decimal("1.5"), Decimal("1.5"), Decimal(0)), (4, 2, 20, 7, "nothing", Decimal(0), Decimal(0), None)],
        "id long, move_id long, account_id long, partner_id long, name string, balance decimal(18,4), debit decimal(18,4), credit decimal(18,4)")
    rows = ledger_export.ledger_rows(lines, moves, accounts, journals, 1)
    folder = str(tmp_path / "export")
    ledger_export.write_ledger_file(ledger_export.file_columns(rows, accounts, journals), folder)
    [file] = Path(folder).glob("*.csv")
    table = [line.split("|") for line in file.read_text().splitlines()]
    assert [len(row) for row in table] == [18] * 4
    assert [(r[0], r[4], r[5], r[11], r[12]) for r in table[1:3]] == [
        ("OUV", "12", "Results of earlier years", "0,00", "5,00"), ("OUV", "411", "Clients all", "5,00", "0,00")]
    assert table[3] == ["INV", "Invoices", "A/2", "20250102", "411", "Clients all", "7", "7", 'r"1', "20250102", "two lines here",
                        "1,50", "0,00", "", "", "20250102", "", ""]


def test_dangling_refs_go_with_all_their_names(spark):
    rows = [(1, "a", "x", "res.company", 1), (2, "b", "x", "res.company", 9), (3, "c", "y", "res.company", 9),
            (4, "a", "z", "other.model", 9), (5, "a", "w", "res.company", None), (6, "a", "v", "ir.filters", 1)]
    registry_table = spark.createDataFrame(rows, "id long, module string, name string, model string, res_id long")
    records = {"res.company": spark.createDataFrame([(1,)], "id long"), "ir.filters": spark.createDataFrame([(2,)], "id long")}
    once = registry.drop_dangling_refs(registry_table, records)
    assert sorted(r.id for r in once.collect()) == [1, 4, 5]
    assert sorted(r.id for r in registry.drop_dangling_refs(once, records).collect()) == [1, 4, 5]
