"""Rebuilding materialized KPI tables from caller-supplied SQL.

Each KPI is a named query over the table set (registered as temporary
views), rebuilt in descending weight order (default 0), so a heavier KPI
can feed a lighter one.  A query is analysed before anything is written;
a bad query fails the rebuild and leaves the previous version in place.
Each version goes to a new folder, optionally clustered on its indexed
columns, and the view name then points at it.  ``read_kpi`` gives any other
session the newest finished version, so a second rebuild replaces the first
without touching files that somebody may be reading.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermend.session import folder_names, new_run_dir, path_exists
from ledgermend.sources.tables import read_tables


@dataclass(frozen=True)
class Kpi:
    name: str
    sql: str
    weight: int = 0
    cluster_by: tuple[str, ...] = field(default_factory=tuple)


def register_views(db: Mapping[str, DataFrame]) -> None:
    for name, df in db.items():
        df.createOrReplaceTempView(name)


def new_version() -> str:
    """A folder name that sorts after every earlier version's."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def read_kpi(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The newest finished version of a KPI table under ``root``."""
    folder = f"{root.rstrip('/')}/{name}"
    finished = [v for v in folder_names(spark, folder) if path_exists(spark, f"{folder}/{v}/_SUCCESS")]
    if not finished:
        raise FileNotFoundError(f"no finished version of {name} under {root}")
    return spark.read.parquet(f"{folder}/{max(finished)}")


def rebuild_kpi_tables(spark: SparkSession, db: Mapping[str, DataFrame], kpis: Sequence[Kpi],
                       root: str) -> DataFrame:
    """Rebuild every KPI; returns ``(table_name, weight, position, row_count)``."""
    register_views(db)
    ordered = sorted(enumerate(kpis), key=lambda item: (-item[1].weight, item[0]))
    report = []
    for position, (_, kpi) in enumerate(ordered, start=1):
        query = spark.sql(kpi.sql)
        if not query.columns:  # analysis: an unknown table or column fails here, before writing
            raise ValueError(f"KPI {kpi.name} returns no columns")
        if kpi.cluster_by:
            query = query.repartitionByRange(*kpi.cluster_by).sortWithinPartitions(*kpi.cluster_by)
        path = f"{root.rstrip('/')}/{kpi.name}/{new_version()}"
        query.write.mode("errorifexists").parquet(path)
        spark.read.parquet(path).createOrReplaceTempView(kpi.name)
        report.append((kpi.name, kpi.weight, position, path))
    parts = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), F.lit(weight).alias("weight"),
        F.lit(position).alias("position"), "row_count") for name, weight, position, path in report]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Accounting KPIs kept beside the ledger: monthly posted sales per journal,
# receivables per partner, payments per method and month, and the largest
# debtors (a top-k report over the receivables KPI).
ACCOUNTING_KPIS: tuple[Kpi, ...] = (
    Kpi("kpi_monthly_sales", """
        SELECT m.journal_id, trunc(m.date, 'month') AS month, m.move_type,
               count(DISTINCT m.id) AS moves, -sum(l.balance) AS sales
        FROM account_move m JOIN (SELECT DISTINCT * FROM account_move_line) l ON l.move_id = m.id
        WHERE m.state = 'posted' AND m.move_type IN ('out_invoice', 'out_refund')
          AND l.display_type = 'product'
        GROUP BY m.journal_id, trunc(m.date, 'month'), m.move_type""", weight=5,
        cluster_by=("month",)),
    Kpi("kpi_partner_receivables", """
        SELECT a.company_id, l.partner_id, sum(l.amount_residual) AS residual, count(*) AS open_lines
        FROM (SELECT DISTINCT * FROM account_move_line) l JOIN account_account a ON a.id = l.account_id
        WHERE a.account_type = 'asset_receivable' AND l.amount_residual <> 0 AND l.partner_id IS NOT NULL
        GROUP BY a.company_id, l.partner_id""", weight=10, cluster_by=("partner_id",)),
    Kpi("kpi_payments_by_method", """
        SELECT p.payment_method_id, p.payment_type, trunc(m.date, 'month') AS month,
               count(*) AS payments, sum(p.amount) AS amount
        FROM account_payment p JOIN account_move m ON m.id = p.move_id
        GROUP BY p.payment_method_id, p.payment_type, trunc(m.date, 'month')""", weight=5),
    Kpi("kpi_top_debtors", """
        SELECT company_id, partner_id, residual FROM kpi_partner_receivables
        ORDER BY residual DESC, company_id, partner_id LIMIT 20""", weight=0),
)


def rebuild_kpi_tables_job(spark: SparkSession, source: str) -> DataFrame:
    """Rebuild the accounting KPIs of a snapshot into a new folder."""
    return rebuild_kpi_tables(spark, read_tables(spark, source), ACCOUNTING_KPIS,
                              new_run_dir(spark, "kpi"))
