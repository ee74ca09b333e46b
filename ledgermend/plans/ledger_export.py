"""The ledger of a fiscal year as French tax law asks for it.

Opening balances come first, then every posted line.  The file has the 18
columns that the law names, in its order, with ``|`` between them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermend.functions.money import MONEY, credit_of, debit_of
from ledgermend.operators.select import filter_records
from ledgermend.operators.sets import unique_rows
from ledgermend.operators.sizing import bounded_broadcast
from ledgermend.plans.assets import LOCK_DATE
from ledgermend.plans.open_items import PAYABLE, RECEIVABLE
from ledgermend.session import new_run_dir
from ledgermend.sources.tables import read_tables

OPENING_JOURNAL = "OUV"
OPENING_TEXT = "Opening balance"
# Code and name under which the file shows the results of earlier years.
EARLIER_RESULTS = ("12", "Results of earlier years")
EXPORT_COLUMNS = ("line_id", "journal_code", "entry_number", "entry_date", "account_id", "account_code", "aux_account",
                  "piece_ref", "label", "debit", "credit")


def ledger_rows(lines: DataFrame, moves: DataFrame, accounts: DataFrame, journals: DataFrame, company: int,
                year_end: dt.date = LOCK_DATE) -> DataFrame:
    """Opening balances and posted lines of one company's fiscal year.

    Lines without an amount are left out.  Earlier years are summed per
    account, but all income and expense accounts share one row without an
    account; balances of 0 give no row.
    """
    year_start = F.add_months(F.date_add(F.lit(year_end), 1), -12)
    posted = filter_records(moves, [("state", "=", "posted"), ("company_id", "=", company), ("date", "<=", year_end)]) \
        .select(F.col("id").alias("move_id"), F.col("journal_id").alias("__journal"), F.col("name").alias("entry_number"),
                F.col("date").alias("entry_date"), F.col("ref").alias("piece_ref"))
    items = unique_rows(lines.select("id", "move_id", "account_id", "partner_id", "name", "balance", "debit", "credit"))
    chart = bounded_broadcast(accounts.select(F.col("id").alias("account_id"), F.col("code").alias("account_code"), "account_type"))
    codes = bounded_broadcast(journals.select(F.col("id").alias("__journal"), F.col("code").alias("journal_code")))
    booked = items.join(posted, "move_id").join(chart, "account_id", "left")

    entries = booked.filter((F.col("entry_date") >= year_start) & ((F.col("debit") != 0) | (F.col("credit") != 0))) \
        .join(codes, "__journal", "left").withColumns({
            "line_id": F.col("id"), "label": F.col("name"),
            "aux_account": F.when(F.col("account_type").isin(RECEIVABLE, PAYABLE), F.col("partner_id")),
            **{side: F.coalesce(side, F.lit(0)).cast(MONEY) for side in ("debit", "credit")}})

    result = F.coalesce(F.col("account_type").rlike("^(income|expense)"), F.lit(False))
    own = [F.when(~result, F.col(c)).alias(c) for c in ("account_id", "account_code")]
    sums = booked.filter(F.col("entry_date") < year_start).groupBy(*own).agg(F.sum("balance").alias("balance"))
    opening = sums.filter(F.col("balance") != 0).withColumns({
        "journal_code": F.lit(OPENING_JOURNAL), "entry_date": year_start,
        "debit": debit_of(F.col("balance")), "credit": credit_of(F.col("balance"))})
    return opening.unionByName(entries, allowMissingColumns=True).select(*EXPORT_COLUMNS)


def _plain(text: Column) -> Column:
    """Text without the file's separators and line breaks."""
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r" *[|\t\r\n\x0B\f\x85\u2028\u2029]+ *", " "))


def file_columns(rows: DataFrame, accounts: DataFrame, journals: DataFrame) -> DataFrame:
    """The 18 columns of the file, all as text: dates as ``yyyyMMdd``, amounts with a decimal comma."""
    chart = bounded_broadcast(accounts.select(F.col("id").alias("account_id"), F.col("name").alias("__account")))
    names = bounded_broadcast(journals.groupBy(F.col("code").alias("journal_code")).agg(F.min("name").alias("__journal")))
    opening = F.col("line_id").isNull()
    results = opening & F.col("account_id").isNull()
    day = F.date_format("entry_date", "yyyyMMdd")
    amount = {side: F.replace(F.col(side).cast("decimal(18,2)").cast("string"), F.lit("."), F.lit(","))
              for side in ("debit", "credit")}
    none = F.lit("")
    columns = {
        "JournalCode": F.col("journal_code"),
        "JournalLib": F.when(opening, OPENING_TEXT).otherwise(F.col("__journal")),
        "EcritureNum": F.when(opening, OPENING_JOURNAL).otherwise(F.col("entry_number")),
        "EcritureDate": day,
        "CompteNum": F.when(results, EARLIER_RESULTS[0]).otherwise(F.col("account_code")),
        "CompteLib": F.when(results, EARLIER_RESULTS[1]).otherwise(F.col("__account")),
        "CompAuxNum": F.col("aux_account").cast("string"), "CompAuxLib": F.col("aux_account").cast("string"),
        "PieceRef": F.coalesce("piece_ref", "entry_number", F.lit(OPENING_JOURNAL)), "PieceDate": day,
        "EcritureLib": F.coalesce("label", F.when(opening, OPENING_TEXT), "entry_number"),
        "Debit": amount["debit"], "Credit": amount["credit"],
        "EcritureLet": none, "DateLet": none, "ValidDate": day, "Montantdevise": none, "Idevise": none,
    }
    return rows.join(chart, "account_id", "left").join(names, "journal_code", "left") \
        .orderBy(opening.desc(), "entry_date", "entry_number", "line_id", "account_id") \
        .select(*[_plain(text).alias(name) for name, text in columns.items()])


def write_ledger_file(table: DataFrame, folder: str) -> None:
    """Write one file into ``folder``; its task takes the sorted partitions one after the other."""
    table.coalesce(1).write.csv(folder, sep="|", header=True, quote="", emptyValue="", nullValue="")


def legal_ledger_export_job(spark: SparkSession, source: str, company: int = 1) -> DataFrame:
    """Export a company's locked fiscal year to a new folder and return its rows."""
    db = read_tables(spark, source, ["account_move_line", "account_move", "account_account", "account_journal"])
    rows = ledger_rows(*db.values(), company)
    write_ledger_file(file_columns(rows, db["account_account"], db["account_journal"]), new_run_dir(spark, "ledger-export"))
    return rows
