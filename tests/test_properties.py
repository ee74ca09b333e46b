"""Property tests: generated batches checked against plain-Python statements of the rules."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgermend.functions.money import credit_of, debit_of, round_to_scale
from ledgermend.functions.text import rewrite_by_rules, sequence_number, sequence_prefix
from ledgermend.operators.mutate import add_links, insert_ignore, update_where, upsert
from ledgermend.plans.accounts import backfill_account_root

FEW = settings(max_examples=12, deadline=None)

amounts = st.decimals(min_value=Decimal("-99999999.9999"), max_value=Decimal("99999999.9999"),
                      places=4, allow_nan=False, allow_infinity=False)


@FEW
@given(st.lists(st.tuples(amounts, st.sampled_from([0, 1, 2, 3, 4])), min_size=1, max_size=40))
def test_round_half_away_from_zero(spark, rows):
    df = spark.createDataFrame(rows, "x decimal(18,4), p int")
    got = [r.y for r in df.select(round_to_scale(F.col("x"), F.col("p")).alias("y")).collect()]
    expected = [x.quantize(Decimal(1).scaleb(-p), rounding=ROUND_HALF_UP) if p < 4 else x for x, p in rows]
    assert got == expected


@FEW
@given(st.lists(amounts, min_size=1, max_size=40))
def test_debit_minus_credit_is_the_amount(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x decimal(18,4)")
    rows = df.select("x", debit_of(F.col("x")).alias("d"), credit_of(F.col("x")).alias("c")).collect()
    assert all(r.d - r.c == r.x and r.d >= 0 and r.c >= 0 for r in rows)


names = st.text(alphabet="AB/-0123456789", max_size=24)


def python_split(name):
    match = re.match(r"(?s)^(.*?)([0-9]{1,9})[^0-9]*$", name)
    if not match:
        return name, None
    return match.group(1), int(match.group(2))


@FEW
@given(st.lists(names, min_size=1, max_size=40))
def test_sequence_split_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "n string")
    got = [(r.p, r.k) for r in df.select(sequence_prefix(F.col("n")).alias("p"),
                                         sequence_number(F.col("n")).alias("k")).collect()]
    assert got == [python_split(v) for v in values]


texts = st.text(alphabet="abu_ids' ", max_size=20)
rule_lists = st.lists(st.tuples(st.sampled_from(["m1", "m2"]), st.text(alphabet="abu_ids", min_size=1, max_size=4),
                                st.text(alphabet="abu_ids", max_size=5)), max_size=6)


@FEW
@given(st.lists(st.tuples(st.sampled_from(["m1", "m2", "m3"]), texts), min_size=1, max_size=20), rule_lists)
def test_rewrite_rules_match_sequential_replace(spark, rows, rules):
    df = spark.createDataFrame(rows, "m string, d string")
    got = [r.d for r in df.select(rewrite_by_rules(F.col("d"), F.col("m"), rules).alias("d")).collect()]
    expected = []
    for scope, text in rows:
        for rule_scope, old, new in rules:
            if rule_scope == scope:
                text = text.replace(old, new)
        expected.append(text)
    assert got == expected


keyed = st.lists(st.tuples(st.integers(0, 20), st.integers(0, 5)), max_size=30)


@FEW
@given(keyed, keyed)
def test_insert_ignore_and_upsert_are_idempotent(spark, base, rows):
    df = spark.createDataFrame(base, "k long, v long").dropDuplicates(["k"])
    new = spark.createDataFrame(rows, "k long, v long").dropDuplicates(["k"])
    once = insert_ignore(df, new, ["k"])
    assert sorted(map(tuple, insert_ignore(once, new, ["k"]).collect())) == sorted(map(tuple, once.collect()))
    up = upsert(df, new, ["k"])
    assert sorted(map(tuple, upsert(up, new, ["k"]).collect())) == sorted(map(tuple, up.collect()))
    assert up.count() == len({k for k, _ in base} | {k for k, _ in rows})


@FEW
@given(st.lists(st.tuples(st.integers(0, 9), st.integers(0, 9)), max_size=20),
       st.lists(st.integers(0, 9), max_size=6), st.lists(st.integers(0, 3), min_size=1, max_size=3))
def test_add_links_is_idempotent_set_union(spark, links, left, right):
    table = spark.createDataFrame(links, "a long, b long").distinct()
    ids = spark.createDataFrame([(i,) for i in left], "id long")
    once = add_links(table, ids, right, "a", "b")
    twice = add_links(once, ids, right, "a", "b")
    expected = set(links) | {(a, b) for a in left for b in right}
    assert set(map(tuple, once.collect())) == expected
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


@FEW
@given(st.lists(st.tuples(st.integers(0, 30), st.one_of(st.none(), st.integers(0, 5)),
                          st.booleans()), max_size=30))
def test_update_keeps_rows_and_schema(spark, rows):
    df = spark.createDataFrame(rows, "id long, v long, f boolean")
    out = update_where(df, F.col("f"), {"v": F.col("v") + 1, "f": F.lit(None)})
    assert out.schema == df.schema and out.count() == df.count()


@FEW
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(0, 9), st.one_of(st.none(), st.integers(0, 3))),
                max_size=30))
def test_backfill_is_idempotent(spark, rows):
    line_cols = ("id long, move_id long, journal_id long, account_id long, account_root_id long, "
                 "partner_id long, product_id long, name string, display_type string, "
                 "price_subtotal decimal(18,4), amount_currency decimal(18,4), balance decimal(18,4), "
                 "debit decimal(18,4), credit decimal(18,4), amount_residual decimal(18,4), "
                 "date_maturity date, old_invoice_line_id long")
    # Repeated ids are exact copies, as in an overlapping extract.
    first = {}
    for i, a, r in rows:
        first.setdefault(i, (a, r))
    copies = [(i,) + first[i] for i, _, _ in rows]
    lines = spark.createDataFrame([(i, 1, None, a, r) + (None,) * 12 for i, a, r in copies], line_cols)
    accounts = spark.createDataFrame([(a, a % 3 if a % 4 else None) for a in range(10)], "id long, root_id long")
    once = backfill_account_root(lines, accounts)
    twice = backfill_account_root(once, accounts)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert once.count() == len(first)
    roots = {r.id: r.account_root_id for r in once.collect()}
    for i, (a, r) in first.items():
        assert roots[i] == (r if r is not None else (a % 3 if a % 4 else None))
