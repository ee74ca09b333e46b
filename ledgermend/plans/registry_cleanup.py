"""Cleaning the external-id registry once other tables have lost records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgermend.plans.filters import repair_saved_filters
from ledgermend.plans.registry import drop_dangling_refs
from ledgermend.plans.templates import UPGRADE_CHANGES, migrate_templates
from ledgermend.sources.tables import read_tables

# Tables behind the models that external ids name, besides filters and templates.
CHECKED_TABLES = ("account_account", "account_asset", "account_journal", "account_move", "account_payment",
                  "res_company", "res_currency")


def drop_dangling_external_ids_job(spark: SparkSession, source: str) -> DataFrame:
    """Clean a snapshot's registry after its filters and templates were cleaned."""
    db = read_tables(spark, source, [*CHECKED_TABLES, "ir_model_data", "ir_filters", "import_file", "mail_template"])
    records = {name.replace("_", "."): db[name] for name in CHECKED_TABLES}
    records["ir.filters"] = repair_saved_filters(spark, db["ir_filters"], db["import_file"], db["ir_model_data"])
    records["mail.template"] = migrate_templates(db["mail_template"], UPGRADE_CHANGES)
    return drop_dangling_refs(db["ir_model_data"], records)
