"""Saved search filters after the upgrade: domain rewrites, action remaps, repair.

A filter's domain is stored text; it is rewritten literally, never
evaluated.  The upgrade disables filters it cannot read; the repair deletes
the outdated ones, rewrites renamed fields in the disabled ones, reactivates
them all and points outdated window actions at their successors.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgermend.functions.text import rewrite_by_rules
from ledgermend.operators.joins import exclude_ids
from ledgermend.operators.mutate import remap_values
from ledgermend.plans.registry import reference_table, resolve_refs
from ledgermend.sources.id_lists import uploaded_id_lists
from ledgermend.session import new_run_dir
from ledgermend.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

TODAY_EXPRESSION = 'context_today().strftime("%Y-%m-%d")'

# Renamed fields and values, as ordered (model, old text, new text) literal
# replacements of stored filter domains.
DOMAIN_RULES: tuple[tuple[str, str, str], ...] = (
    ("account.move", "dummy_account_id", "line_ids.account_id"),
    ("account.move", "reference", "payment_reference"),
    ("account.move", "tax_line_ids", "invoice_line_ids.tax_ids"),
    ("account.move", '("state", "=", "paid")', '("payment_state", "=", "paid")'),
    ("account.move", "'open'", '"posted"'),
    ("account.move", '"open"', '"posted"'),
    ("contract.contract", '"TODAY"', TODAY_EXPRESSION),
    ("contract.contract", "'TODAY'", TODAY_EXPRESSION),
    ("crm.lead", '"TODAY"', TODAY_EXPRESSION),
    ("project.task", "user_id", "user_ids"),
    ("res.partner", "customer", "customer_rank"),
    ("res.users", "customer", "customer_rank"),
)

# Outdated window action ids and the reference of their successor (None: no
# successor, the action is cleared).
ACTION_SUCCESSORS: dict[int, str | None] = {
    410: "account.act_window_3",
    415: "sale_extra.act_window_4",
    422: "helpdesk_lite.act_window_5",
    433: "account.act_window_6",
    452: "sale_extra.act_window_10",
    469: "account.act_window_9",
    431: None,
    447: None,
}

# Id list files of filters to delete, and of filters that were already inactive.
OUTDATED_LIST_SUFFIX = "/outdated_filter_ids.txt"
INACTIVE_LIST_SUFFIX = "/inactive_filter_ids.txt"


def rewrite_domains(filters: DataFrame, rules: Sequence[tuple[str, str, str]] = DOMAIN_RULES) -> DataFrame:
    """Apply the ordered rules to every filter's domain (one projection)."""
    return filters.withColumn("domain", rewrite_by_rules(F.col("domain"), F.col("model_id"), rules))


def action_mapping(spark: SparkSession, registry: DataFrame,
                   successors: Mapping[int, str | None] = ACTION_SUCCESSORS) -> DataFrame:
    """``(old, new)`` action ids, each successor reference resolved (an unknown one fails)."""
    olds = spark.createDataFrame(list(successors.items()), "old long, ref string")
    refs = sorted({ref for ref in successors.values() if ref})
    resolved = resolve_refs(reference_table(spark, refs), registry) \
        .select("ref", F.col("res_id").alias("new"))
    # Bounded by the literal list above.
    return F.broadcast(olds.join(resolved, "ref", "left").select("old", "new"))


def remap_actions(filters: DataFrame, mapping: DataFrame) -> DataFrame:
    """Map each filter's action once from its original value; others stay."""
    return remap_values(filters, "action_id", mapping)


def repair_filters(filters: DataFrame, outdated: DataFrame, already_inactive: DataFrame,
                   mapping: DataFrame, rules: Sequence[tuple[str, str, str]] = DOMAIN_RULES,
                   observation: Observation | None = None) -> DataFrame:
    """Delete outdated filters, rewrite and reactivate disabled ones, remap actions.

    Candidates are remaining inactive filters that were not already inactive;
    every candidate is reactivated, rewritten or not.  Non-candidates keep
    their domain and state; actions are remapped on all remaining filters.
    """
    kept = exclude_ids(filters, outdated)
    inactive = already_inactive.select(F.col(already_inactive.columns[0]).alias("__id")) \
        .dropna().distinct().withColumn("__was_inactive", F.lit(True))
    marked = kept.join(inactive, kept["id"] == inactive["__id"], "left")
    candidate = (~F.col("active")) & F.col("__was_inactive").isNull()
    rewritten = rewrite_by_rules(F.col("domain"), F.col("model_id"), rules)
    staged = marked.withColumns({"__candidate": candidate, "__new_domain": rewritten})
    repaired = staged.select(
        *[F.when(F.col("__candidate"), F.col("__new_domain")).otherwise(F.col("domain")).alias(c)
          if c == "domain"
          else F.when(F.col("__candidate"), F.lit(True)).otherwise(F.col("active")).alias(c)
          if c == "active" else F.col(c) for c in filters.columns],
        F.col("__candidate"),
        (F.col("__candidate") & (F.col("__new_domain") != F.col("domain"))).alias("__rewritten"))
    if observation is not None:
        repaired = repaired.observe(
            observation,
            F.sum(F.col("__candidate").cast("long")).alias("reactivated"),
            F.sum(F.col("__rewritten").cast("long")).alias("rewritten"),
            F.count(F.lit(1)).alias("remaining"))
    return remap_actions(repaired.select(*filters.columns), mapping)


def rewrite_filter_domains_job(spark: SparkSession, source: str) -> DataFrame:
    return rewrite_domains(read_table(spark, source, "ir_filters")).select("id", "model_id", "domain")


def remap_filter_actions_job(spark: SparkSession, source: str) -> DataFrame:
    registry = read_table(spark, source, "ir_model_data")
    return remap_actions(read_table(spark, source, "ir_filters"), action_mapping(spark, registry))


def filter_id_lists(import_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ids of outdated filters and of already-inactive filters, from their uploaded lists."""
    outdated = uploaded_id_lists(import_files, OUTDATED_LIST_SUFFIX).select("id").distinct()
    inactive = uploaded_id_lists(import_files, INACTIVE_LIST_SUFFIX).select("id").distinct()
    return outdated, inactive


def repair_saved_filters(spark: SparkSession, filters: DataFrame, import_files: DataFrame,
                         registry: DataFrame) -> DataFrame:
    """The whole filter repair; id lists are read and validated from the uploads."""
    outdated, inactive = filter_id_lists(import_files)
    return repair_filters(filters, outdated, inactive, action_mapping(spark, registry))


def repair_saved_filters_job(spark: SparkSession, source: str) -> DataFrame:
    """Repair the saved filters of a snapshot into a new folder and log the counts.

    Deleted, rewritten and reactivated counts are observed while the result
    is written; the filters are returned re-read from the new folder.
    """
    before = Observation("filters_before")
    counts = Observation("filters_repaired")
    filters = read_table(spark, source, "ir_filters")
    filters = filters.observe(before, F.count(F.lit(1)).alias("rows"))
    outdated, inactive = filter_id_lists(read_table(spark, source, "import_file"))
    out = repair_filters(filters, outdated, inactive,
                         action_mapping(spark, read_table(spark, source, "ir_model_data")),
                         observation=counts)
    target = table_path(new_run_dir(spark, "repair-filters"), "ir_filters")
    out.write.mode("errorifexists").parquet(target)
    stats = dict(counts.get)
    log.info("saved filters: %d deleted, %d rewritten, %d reactivated",
             before.get["rows"] - stats["remaining"], stats["rewritten"] or 0,
             stats["reactivated"] or 0)
    return spark.read.parquet(target)
