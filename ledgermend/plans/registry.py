"""External-id registry: resolving, renaming and deleting by ``module.name`` references.

The registry maps ``(module, name)`` to ``(model, res_id)``.  ``(module,
name)`` is unique; one record may have several names (aliases).  Reference
lists are short and literal, so they are broadcast; the registry itself is
never collected.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgermend.operators.sets import union_records
from ledgermend.operators.sizing import bounded_broadcast
from ledgermend.session import new_run_dir, path_exists
from ledgermend.sources.tables import read_table, table_path, write_tables


def ref_module(ref: Column) -> Column:
    """Text before the first dot of ``module.name``."""
    return F.when(F.instr(ref, ".") > 0, F.substring_index(ref, ".", 1))


def ref_name(ref: Column) -> Column:
    """Text after the first dot of ``module.name``."""
    return F.when(F.instr(ref, ".") > 0, F.regexp_extract(ref, r"(?s)^[^.]*\.(.*)$", 1))


def reference_table(spark: SparkSession, refs: Iterable[str | None]) -> DataFrame:
    """A broadcast one-column ``ref`` table from a literal list (NULL allowed)."""
    return F.broadcast(spark.createDataFrame([(r,) for r in refs], "ref string"))


def resolve_refs(refs: DataFrame, registry: DataFrame, on_missing: str = "error") -> DataFrame:
    """``ref, model, res_id`` for each reference (one row per input row).

    A NULL reference gives NULL; an unknown one fails the job
    (``on_missing="error"``) or gives NULL (``"null"``).
    """
    parts = refs.select(F.col(refs.columns[0]).alias("__ref")) \
        .select("__ref", ref_module(F.col("__ref")).alias("module"),
                ref_name(F.col("__ref")).alias("name"))
    wanted = bounded_broadcast(parts.select("module", "name").dropna().distinct())
    found = registry.select("module", "name", "model", "res_id") \
        .join(wanted, ["module", "name"], "inner").withColumn("__found", F.lit(True))
    joined = parts.join(found, ["module", "name"], "left")
    model, res_id = F.col("model"), F.col("res_id")
    if on_missing == "error":
        missing = F.col("__ref").isNotNull() & F.col("__found").isNull()
        fail = F.raise_error(F.concat(F.lit("unknown external reference "), F.col("__ref")))
        res_id = F.when(missing, fail.cast("long")).otherwise(res_id)
    return joined.select(F.col("__ref").alias("ref"), model.alias("model"), res_id.alias("res_id"))


@dataclass(frozen=True)
class RekeyRule:
    """Rename matching registry rows: exact module, one of ``names``, optionally a model."""

    module: str
    names: tuple[str, ...]
    new_module: str | None = None
    new_name: str | None = None
    model: str | None = None


# Renames of this upgrade, applied in order: an old payment provider's name,
# support stages and a template moved to the support module, a renamed SMS
# template alias, and a guarded rename that matches no row.
UPGRADE_REKEY_RULES: tuple[RekeyRule, ...] = (
    RekeyRule("payflux_legacy", ("provider_payflux_old",), new_name="provider_payflux"),
    RekeyRule("rental_legacy", ("stage_waiting", "stage_on_hold", "tmpl_issue_reminder"),
              new_module="rental_support"),
    RekeyRule("rental_legacy", ("sms_tmpl_doc_reminder_alias",),
              new_name="sms_tmpl_doc_reminder_old", model="mail.template"),
    RekeyRule("account", ("journal_3",), new_name="journal_3_", model="account.account"),
)


def rekey_refs(registry: DataFrame, rules: Sequence[RekeyRule] = UPGRADE_REKEY_RULES) -> DataFrame:
    """Apply ordered rename rules in one pass, then fail on a duplicate ``(module, name)``.

    Each rule sees the result of the ones before it; matching is exact
    (case-sensitive, no trimming).  Only ``module`` and ``name`` change.
    """
    renamed = registry
    for rule in rules:
        # One projection per rule: each rule reads the previous rule's result.
        hit = (F.col("module") == F.lit(rule.module)) & F.col("name").isin(*rule.names)
        if rule.model is not None:
            hit = hit & (F.col("model") == F.lit(rule.model))
        hit = F.coalesce(hit, F.lit(False))
        changes = {}
        if rule.new_module:
            changes["module"] = F.when(hit, F.lit(rule.new_module)).otherwise(F.col("module"))
        if rule.new_name:
            changes["name"] = F.when(hit, F.lit(rule.new_name)).otherwise(F.col("name"))
        renamed = renamed.withColumns(changes)
    dupes = F.count(F.lit(1)).over(Window.partitionBy("module", "name"))
    guard = F.when(dupes > 1, F.raise_error(F.concat(
        F.lit("duplicate external id after renaming: "), F.col("module"), F.lit("."), F.col("name"))))
    return renamed.withColumn("__guard", guard).filter(F.col("__guard").isNull()) \
        .select(*registry.columns)


def delete_by_ref(registry: DataFrame, refs: DataFrame, model: str,
                  target: DataFrame | None = None) -> tuple[DataFrame, DataFrame | None]:
    """Delete the records that references point to, then every registry row naming them.

    References are resolved first; an unknown one is a no-op.  Every
    registry row with a resolved ``(model, res_id)`` goes, aliases included.
    Returns ``(registry, target)`` with the rows removed.
    """
    resolved = resolve_refs(refs, registry, on_missing="null") \
        .filter((F.col("model") == F.lit(model)) & F.col("res_id").isNotNull()) \
        .select("model", "res_id").distinct()
    resolved = bounded_broadcast(resolved)
    kept = registry.join(resolved, ["model", "res_id"], "left_anti").select(*registry.columns)
    if target is not None:
        target = target.join(resolved.select(F.col("res_id").alias("id")), "id", "left_anti") \
            .select(*target.columns)
    return kept, target


# References of the two reminder templates removed by the upgrade (the third
# is known to be absent, so it must be a no-op).
OBSOLETE_TEMPLATE_REFS = (
    "rental_legacy.sms_tmpl_doc_reminder",
    "rental_legacy.tmpl_issue_reminder",
    "rental_core.no_such_record",
)
TEMPLATE_MODEL = "mail.template"


def model_table(model: str) -> str:
    """Table name of a model: dots become underscores."""
    return model.replace(".", "_")


def delete_by_external_ref_job(spark: SparkSession, source: str) -> DataFrame:
    """Delete the obsolete templates and their registry rows; return the registry.

    A template table in the snapshot is trimmed too and written as a new table set.
    """
    registry = read_table(spark, source, "ir_model_data")
    name = model_table(TEMPLATE_MODEL)
    target = (spark.read.parquet(table_path(source, name))
              if path_exists(spark, table_path(source, name)) else None)
    kept, trimmed = delete_by_ref(registry, reference_table(spark, OBSOLETE_TEMPLATE_REFS),
                                  TEMPLATE_MODEL, target)
    if trimmed is not None:
        write_tables({name: trimmed}, new_run_dir(spark, "external-refs"))
    return kept


# Window actions looked up by reference (NULL stands for "no reference").
ACTION_REFS = (
    "account.act_window_3", "sale_extra.act_window_4", "helpdesk_lite.act_window_5",
    "account.act_window_6", "sale_extra.act_window_10", "account.act_window_9", None,
)


def resolve_external_refs_job(spark: SparkSession, source: str) -> DataFrame:
    return resolve_refs(reference_table(spark, ACTION_REFS), read_table(spark, source, "ir_model_data"))


def rekey_external_ids_job(spark: SparkSession, source: str) -> DataFrame:
    return rekey_refs(read_table(spark, source, "ir_model_data"))


def drop_dangling_refs(registry: DataFrame, records: Mapping[str, DataFrame]) -> DataFrame:
    """Remove the external ids whose record is gone.

    ``records`` gives the table of each model that can be checked; names of
    other models, and those without a record id, stay.  All tables are
    looked up in one join on model and id.
    """
    present = union_records(*[table.select(F.lit(model).alias("__model"), F.col("id").cast("long").alias("__id"))
                              for model, table in records.items()])
    checked = F.col("model").isin(*records) & F.col("res_id").isNotNull()
    found = registry.filter(checked).join(
        present, (F.col("model") == F.col("__model")) & (F.col("res_id") == F.col("__id")), "left_semi")
    return union_records(registry.filter(~checked), found)
