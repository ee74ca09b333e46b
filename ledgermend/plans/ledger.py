"""Ledger repair of migrated customer invoices, and the balance audit.

Migrated customer invoices and refunds may carry a "grouped" leftover line
(its name holds ``(OLD GROUPED ITEM)``) that balanced product lines whose
amounts were zeroed by the old version.  The repair, in this order:

1. ``rebalance_invoice_lines`` resets product lines of those moves to their
   signed subtotal (the grouped line, a product line without subtotal, goes
   to zero);
2. ``propagate_maturity`` gives undated lines the due date of the grouped
   line with the same move and product;
3. ``drop_zero_grouped_lines`` deletes grouped lines left at zero.

``unbalanced_moves`` then lists moves whose balance, rounded to the company
currency, is still not zero.  Journal items may hold exact repeated rows
(overlapping extracts); every job reads them as one line.

Journal items are shuffled once, by ``move_id``, where all joins and windows
meet; aggregations are partial before their shuffle, and the small company and currency tables are broadcast after a size check.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from ledgermend.functions.dates import fiscal_year
from ledgermend.functions.money import (MONEY, credit_of, debit_of, round_to_scale,
                                        signed_amount)
from ledgermend.operators.mutate import update_where
from ledgermend.operators.select import contains_literal, pattern_test
from ledgermend.operators.sets import count_copies, fail_on_key_conflicts, unique_rows
from ledgermend.operators.sizing import bounded_broadcast
from ledgermend.session import new_run_dir
from ledgermend.sources.id_lists import parse_id_lists
from ledgermend.sources.tables import COMPRESSION, materialize, read_table

log = logging.getLogger(__name__)

# Name marker of the leftover lines that the old version grouped invoice lines into.
GROUPED_MARKER = "(OLD GROUPED ITEM)"
# Move types of customer invoices and refunds.
CUSTOMER_MOVE_TYPES = ("out_invoice", "out_refund")

LINE_COLUMNS = (
    "id", "move_id", "journal_id", "account_id", "account_root_id", "partner_id",
    "product_id", "name", "display_type", "price_subtotal", "amount_currency", "balance",
    "debit", "credit", "amount_residual", "date_maturity", "old_invoice_line_id",
)


def is_grouped_line(name: Column | None = None) -> Column:
    return contains_literal(F.col("name") if name is None else name, GROUPED_MARKER)


def customer_moves(moves: DataFrame) -> DataFrame:
    """``(move_id, move_type)`` of customer invoices and refunds."""
    return moves.filter(F.col("move_type").isin(*CUSTOMER_MOVE_TYPES)) \
        .select(F.col("id").alias("move_id"), "move_type")


def _excluded_keys(exclude: DataFrame | None) -> DataFrame | None:
    if exclude is None:
        return None
    return exclude.select(F.col(exclude.columns[0]).alias("move_id")).dropna().distinct()


def _spread_lines(lines: DataFrame) -> DataFrame:
    """Each line once, all lines of a move in one task."""
    return unique_rows(lines.select(*LINE_COLUMNS), ["move_id"])


def with_move_scope(lines: DataFrame, moves: DataFrame, exclude: DataFrame | None = None) -> DataFrame:
    """Add ``move_type`` of customer moves (else NULL) and ``in_scope``.

    A move is in the rebalancing scope when it has a grouped line and is not
    excluded.
    """
    info = customer_moves(moves).withColumn("__open", F.lit(True))
    excluded = _excluded_keys(exclude)
    if excluded is not None:
        info = info.drop("__open").join(excluded.withColumn("__excluded", F.lit(True)), "move_id", "left") \
            .select("move_id", "move_type", F.col("__excluded").isNull().alias("__open"))
    has_grouped = F.max(is_grouped_line()).over(Window.partitionBy("move_id"))
    return lines.join(info, "move_id", "left") \
        .withColumn("in_scope", F.coalesce(F.col("__open") & has_grouped, F.lit(False))).drop("__open")


def with_grouped_due(lines: DataFrame) -> DataFrame:
    """Add ``__due``, the earliest due date of grouped lines with the same move and product."""
    source = F.when(is_grouped_line() & F.col("product_id").isNotNull(), F.col("date_maturity"))
    return lines.withColumn("__due", F.min(source).over(Window.partitionBy("move_id", "product_id")))


def _rebalance_test(computed: Column) -> Column:
    return (F.coalesce(F.col("in_scope"), F.lit(False))
            & (F.col("display_type") == "product")
            & (F.coalesce(F.col("amount_currency"), F.lit(0).cast(MONEY)) != computed))


def _rebalanced(joined: DataFrame) -> tuple[DataFrame, Column]:
    computed = signed_amount(F.col("price_subtotal"), F.col("move_type"))
    hit = F.coalesce(_rebalance_test(computed), F.lit(False))
    out = update_where(joined.withColumn("__changed", hit), F.col("__changed"), {
        "amount_currency": computed, "balance": computed,
        "debit": debit_of(computed), "credit": credit_of(computed),
    })
    return out, F.col("__changed")


def rebalance_invoice_lines(lines: DataFrame, moves: DataFrame,
                            exclude: DataFrame | None = None) -> DataFrame:
    """Reset amount, balance, debit and credit of product lines in scope.

    For each product line of a customer move with a grouped line (and not
    in ``exclude``), the signed subtotal is ``coalesce(price_subtotal, 0)``
    times +1 for refunds and -1 for invoices.  Lines whose
    ``coalesce(amount_currency, 0)`` differs from it get it as amount and
    balance, and its debit/credit split.  No currency conversion; a stale
    balance beside a right amount stays.
    """
    out, _ = _rebalanced(with_move_scope(_spread_lines(lines), moves, exclude))
    return out.select(*LINE_COLUMNS)


def propagate_maturity(lines: DataFrame, moves: DataFrame) -> DataFrame:
    """Give undated lines of customer moves their grouped line's due date.

    The source is the earliest due date among grouped lines with the same
    move and product; lines without a product or a source stay undated.
    """
    customer = customer_moves(moves).select("move_id", F.lit(True).alias("__customer")).distinct()
    joined = with_grouped_due(_spread_lines(lines)).join(customer, "move_id", "left")
    due = F.when(F.col("__customer"), F.col("__due"))
    return joined.select(*[
        F.coalesce(F.col("date_maturity"), due).alias(c) if c == "date_maturity"
        else F.col(c) for c in LINE_COLUMNS])


def drop_zero_grouped_lines(lines: DataFrame, moves: DataFrame) -> DataFrame:
    """Delete grouped lines of customer moves whose balance is exactly zero.

    A NULL balance is kept, as are grouped lines of other moves and lines
    whose move is missing.
    """
    customer = customer_moves(moves).select("move_id", F.lit(True).alias("__customer"))
    joined = _spread_lines(lines).join(customer, "move_id", "left")
    doomed = is_grouped_line() & F.col("__customer").isNotNull() & (F.col("balance") == 0)
    return joined.filter(~F.coalesce(doomed, F.lit(False))).select(*LINE_COLUMNS)


def repaired_lines_with_flags(lines: DataFrame, moves: DataFrame,
                              exclude: DataFrame | None = None) -> DataFrame:
    """All three repair steps in one pass, with ``__changed``, ``__dated`` and ``__deleted``.

    ``__given_balance`` is the balance before the repair.  The steps compose exactly: rebalancing changes only amounts, so the
    due-date sources (name, product, due date) are those of the input, and
    the deletion test reads the rebalanced balance.
    """
    joined = with_move_scope(with_grouped_due(_spread_lines(lines)), moves, exclude) \
        .withColumn("__due", F.when(F.col("move_type").isNotNull(), F.col("__due"))) \
        .withColumn("__given_balance", F.col("balance"))
    step1, _ = _rebalanced(joined)
    dated = F.col("date_maturity").isNull() & F.col("__due").isNotNull()
    deleted = F.coalesce(is_grouped_line() & F.col("move_type").isNotNull()
                         & (F.col("balance") == 0), F.lit(False))
    return step1.select(
        *[F.coalesce(F.col("date_maturity"), F.col("__due")).alias(c) if c == "date_maturity"
          else F.col(c) for c in LINE_COLUMNS],
        F.col("__changed"), dated.alias("__dated"), deleted.alias("__deleted"), "__given_balance")


def ledger_repair(lines: DataFrame, moves: DataFrame, exclude: DataFrame | None = None) -> DataFrame:
    """The whole repair (rebalance, propagate due dates, drop zeroed grouped lines)."""
    flagged = repaired_lines_with_flags(lines, moves, exclude)
    return flagged.filter(~F.col("__deleted")).select(*LINE_COLUMNS)


def account_totals_shift(lines: DataFrame, moves: DataFrame) -> DataFrame:
    """Which account totals the repair changes, per company and fiscal year.

    Each line carries its balance before and after the repair (0 once
    deleted), so one aggregation gives both totals and no two ledgers are
    joined.  Lines are summed per move and account before they meet the moves.
    NULL companies, and the lines of missing moves, form groups of their own.
    """
    after = F.when(~F.col("__deleted"), F.col("balance"))
    per_move = repaired_lines_with_flags(lines, moves).groupBy("move_id", "account_id").agg(
        F.sum("__given_balance").alias("before"), F.sum(after).alias("after"))
    dated = moves.select(F.col("id").alias("move_id"), "company_id",
                         fiscal_year(F.col("date")).alias("fiscal_year"))
    totals = per_move.join(dated, "move_id", "left").groupBy("company_id", "fiscal_year", "account_id").agg(*[
        F.coalesce(F.sum(c), F.lit(0)).cast(MONEY).alias(c) for c in ("before", "after")])
    return totals.withColumn("difference", (F.col("after") - F.col("before")).cast(MONEY)) \
        .filter(F.col("difference") != 0)


def refresh_repair(rehearsed: DataFrame, lines: DataFrame, moves: DataFrame, since: dt.datetime) -> DataFrame:
    """Bring a rehearsed repair up to date with the moves edited ``since``.

    Only lines of edited moves are repaired again; all others are taken from
    ``rehearsed``.  Moves without an edit time, and missing ones, count as
    edited.  ``refreshed`` tells the lines of edited moves.
    """
    settled = moves.filter(F.col("write_date") < F.lit(since)).select(F.col("id").alias("move_id"))
    kept = rehearsed.join(settled, "move_id", "left_semi").select(*LINE_COLUMNS, F.lit(False).alias("refreshed"))
    edited = lines.join(settled, "move_id", "left_anti")
    return kept.unionByName(ledger_repair(edited, moves).withColumn("refreshed", F.lit(True)))


def unbalanced_moves(lines: DataFrame, moves: DataFrame, companies: DataFrame,
                     currencies: DataFrame, lines_are_unique: bool = False) -> DataFrame:
    """Migrated moves whose summed balance, rounded to the currency, is not zero.

    Scope: moves with a line carrying ``old_invoice_line_id``; all their lines
    are summed.  Moves without a company, or whose company's currency is
    missing, drop out.  Sums are rounded half away from zero to the
    currency's decimal places; an all-NULL balance is not reported.
    Returns ``(move_id, debit, credit)``.
    """
    cols = lines.select("id", "move_id", "balance", "debit", "credit", "old_invoice_line_id")
    if not lines_are_unique:
        cols = unique_rows(cols)
    per_move = cols.groupBy("move_id").agg(
        F.sum("balance").alias("balance"), F.sum("debit").alias("debit"),
        F.sum("credit").alias("credit"),
        F.max(F.col("old_invoice_line_id").isNotNull()).alias("migrated"),
    ).filter(F.col("migrated"))
    companies = bounded_broadcast(companies.select(F.col("id").alias("company_id"), "currency_id"))
    currencies = bounded_broadcast(currencies.select(F.col("id").alias("currency_id"), "decimal_places"))
    joined = (per_move
              .join(moves.select(F.col("id").alias("move_id"), "company_id"), "move_id")
              .join(companies, "company_id")
              .join(currencies, "currency_id"))
    places = F.col("decimal_places")
    balance = round_to_scale(F.col("balance"), places)
    return joined.filter(balance != 0).select(
        "move_id",
        round_to_scale(F.col("debit"), places).alias("debit"),
        round_to_scale(F.col("credit"), places).alias("credit"),
    )


def reconciled_flags(payments: DataFrame, lines: DataFrame, places: int = 2) -> DataFrame:
    """Recompute each payment's reconciled flag from its move's residuals.

    True when the move has lines with a residual and their residuals, each
    rounded half away from zero to ``places``, sum to zero.
    """
    residuals = unique_rows(lines.select("id", "move_id", "amount_residual")) \
        .filter(F.col("amount_residual").isNotNull())
    per_move = residuals.groupBy("move_id").agg(
        F.count(F.lit(1)).alias("__n"),
        F.sum(F.round(F.col("amount_residual"), places)).alias("__residual"))
    joined = payments.select("id", "move_id").join(per_move, "move_id", "left")
    flag = F.coalesce((F.col("__n") > 0) & (F.col("__residual") == 0), F.lit(False))
    return joined.select("id", "move_id", flag.alias("is_reconciled"))


def moves_with_grouped_lines(moves: DataFrame, lines: DataFrame) -> DataFrame:
    """Customer invoices and refunds that still carry a grouped leftover line."""
    grouped = lines.filter(is_grouped_line()).select("move_id")
    return moves.filter(F.col("move_type").isin(*CUSTOMER_MOVE_TYPES)) \
        .join(grouped, moves["id"] == grouped["move_id"], "left_semi") \
        .select("id", "move_type", "date")


def find_lines(lines: DataFrame, pattern: str, case_sensitive: bool = False) -> DataFrame:
    """Journal items whose name matches a substring pattern, as the application searches."""
    found = lines.filter(pattern_test("name", pattern, case_sensitive=case_sensitive))
    return unique_rows(found.select("id", "move_id", "name"))


# Jobs over a snapshot folder -------------------------------------------------

def _lines_and_moves(spark: SparkSession, source: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, source, "account_move_line"), read_table(spark, source, "account_move")


def unbalanced_moves_job(spark: SparkSession, source: str) -> DataFrame:
    """Balance audit of the migrated moves of a snapshot."""
    lines, moves = _lines_and_moves(spark, source)
    return unbalanced_moves(lines, moves, read_table(spark, source, "res_company"),
                            read_table(spark, source, "res_currency"))


def rebalance_invoice_lines_job(spark: SparkSession, source: str) -> DataFrame:
    return rebalance_invoice_lines(*_lines_and_moves(spark, source))


def propagate_maturity_job(spark: SparkSession, source: str) -> DataFrame:
    return propagate_maturity(*_lines_and_moves(spark, source))


def drop_zero_grouped_lines_job(spark: SparkSession, source: str) -> DataFrame:
    return drop_zero_grouped_lines(*_lines_and_moves(spark, source))


def run_ledger_repair(spark: SparkSession, lines: DataFrame, moves: DataFrame,
                      companies: DataFrame, currencies: DataFrame, target: str,
                      exclude: DataFrame | None = None) -> tuple[DataFrame, dict]:
    """Repair, write the repaired lines as a new snapshot, and audit them.

    Counts of changed, dated and deleted lines are observed during the write
    (no extra pass).  Moves still unbalanced are written beside it as a
    warning report.  Returns the re-read lines and the counts.
    """
    flagged = repaired_lines_with_flags(lines, moves, exclude)
    counts = Observation("ledger_repair")
    observed = flagged.observe(
        counts,
        F.sum(F.col("__changed").cast("long")).alias("changed"),
        F.sum(F.col("__dated").cast("long")).alias("dated"),
        F.sum(F.col("__deleted").cast("long")).alias("deleted"),
    )
    observed.filter(~F.col("__deleted")).select(*LINE_COLUMNS) \
        .write.mode("errorifexists").parquet(f"{target}/account_move_line.parquet", compression=COMPRESSION)
    repaired = spark.read.parquet(f"{target}/account_move_line.parquet")
    report = unbalanced_moves(repaired, moves, companies, currencies, lines_are_unique=True)
    audit = Observation("unbalanced_after_repair")
    report.observe(audit, F.count(F.lit(1)).alias("moves")) \
        .write.mode("errorifexists").parquet(f"{target}/unbalanced_moves_after_repair.parquet")
    stats = {k: int(v or 0) for k, v in counts.get.items()}
    stats["unbalanced_moves"] = int(audit.get.get("moves") or 0)
    log.info("ledger repair: %(changed)d lines rebalanced, %(dated)d dated, %(deleted)d deleted",
             stats)
    if stats["unbalanced_moves"]:
        log.warning("ledger repair: %d moves are still unbalanced (report at %s)",
                    stats["unbalanced_moves"], target)
    return repaired, stats


def ledger_repair_job(spark: SparkSession, source: str) -> DataFrame:
    """Repair the ledger of a snapshot into a new folder and return the repaired lines."""
    lines, moves = _lines_and_moves(spark, source)
    repaired, _ = run_ledger_repair(
        spark, lines, moves, read_table(spark, source, "res_company"),
        read_table(spark, source, "res_currency"), new_run_dir(spark, "ledger-repair"))
    return repaired


def ledger_repair_with_exclusions_job(spark: SparkSession, source: str) -> DataFrame:
    """Repair a snapshot's ledger, leaving the amounts of the moves in uploaded id lists alone."""
    lines, moves = _lines_and_moves(spark, source)
    exclude = parse_id_lists(read_table(spark, source, "move_exclusion_file")).select("id")
    repaired, _ = run_ledger_repair(
        spark, lines, moves, read_table(spark, source, "res_company"),
        read_table(spark, source, "res_currency"), new_run_dir(spark, "ledger-repair"), exclude)
    return repaired


def account_totals_shift_job(spark: SparkSession, source: str) -> DataFrame:
    """The account totals that the repair of a snapshot's ledger changes."""
    return account_totals_shift(*_lines_and_moves(spark, source))


def unbalanced_moves_after_repair_job(spark: SparkSession, source: str) -> DataFrame:
    """Balance audit over the repaired lines (computed in the same plan)."""
    lines, moves = _lines_and_moves(spark, source)
    return unbalanced_moves(ledger_repair(lines, moves), moves,
                            read_table(spark, source, "res_company"),
                            read_table(spark, source, "res_currency"), lines_are_unique=True)


def payment_reconciled_flags_job(spark: SparkSession, source: str) -> DataFrame:
    return reconciled_flags(read_table(spark, source, "account_payment"),
                            read_table(spark, source, "account_move_line"))


def customer_moves_with_grouped_lines_job(spark: SparkSession, source: str) -> DataFrame:
    lines, moves = _lines_and_moves(spark, source)
    return moves_with_grouped_lines(moves, lines)


# Search text of the grouped leftover lines in the application's spelling.
GROUPED_SEARCH = "old grouped item"


def find_grouped_lines_any_case_job(spark: SparkSession, source: str) -> DataFrame:
    return find_lines(read_table(spark, source, "account_move_line"), GROUPED_SEARCH)


def dedupe_lines(spark: SparkSession, lines: DataFrame, target: str) -> DataFrame:
    """Validate a journal item extract: quarantine repeats, fail on conflicting ids.

    Distinct rows are counted once and staged under ``target``; the
    quarantine (rows occurring more than once, with their count) and the
    clean lines are both read from that copy, so the extract is aggregated
    a single time.
    """
    staged = materialize(count_copies(lines.select(*LINE_COLUMNS), ["id"]),
                         f"{target}/distinct_rows.parquet")
    staged.filter(F.col("copies") > 1).write.mode("errorifexists").parquet(f"{target}/quarantine.parquet")
    return fail_on_key_conflicts(staged.drop("copies"), ["id"], "account_move_line")


def dedupe_extracted_lines_job(spark: SparkSession, source: str) -> DataFrame:
    return dedupe_lines(spark, read_table(spark, source, "account_move_line"),
                        new_run_dir(spark, "dedupe-lines"))
