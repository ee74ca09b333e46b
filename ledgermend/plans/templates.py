"""Carrying translated mail templates over an upgrade.

Names and bodies are stored as JSON text, one object from language to text.
They are read as maps, changed in one projection, and written back as JSON
text; a field that no change touches keeps its stored text to the letter.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermend.functions import translations as tr
from ledgermend.operators.mutate import delete_where, update_where
from ledgermend.operators.select import contains_literal
from ledgermend.session import new_run_dir
from ledgermend.sources.tables import materialize, read_table, table_path


@dataclass(frozen=True)
class TemplateChanges:
    """What an upgrade changes in the templates, applied in the order of the fields."""

    main_lang: str
    dropped_name: str  # templates of this name are replaced by new ones elsewhere
    copy_mark: str  # names holding it are copies ...
    original_id: int  # ... of this template, and are reset to it
    body_from: str  # language whose body replaces the main one ...
    body_from_ids: tuple[int, ...]  # ... on these templates
    old_field: str  # field renamed in bodies
    new_field: str
    renamed_langs: tuple[str, ...]
    archived_ids: tuple[int, ...]


# The templates of the accounting upgrade.
UPGRADE_CHANGES = TemplateChanges(
    main_lang="en_US", dropped_name="Payment issue warning",
    copy_mark="[Rentaloop] NPS", original_id=5,
    body_from="fr_FR", body_from_ids=(7, 12),
    old_field="object.user_id", new_field="object.user_ids and object.user_ids[0]",
    renamed_langs=("en_US", "de_DE"), archived_ids=(21, 33, 48),
)


def migrate_templates(templates: DataFrame, changes: TemplateChanges) -> DataFrame:
    """The template table after the upgrade, with both translated fields as JSON text.

    A NULL body is an empty object.  Copies take the original's recipients,
    NULL included, and its main body if it has one; without the original they
    stay.  A body missing in the language to copy from leaves the target's.
    """
    lang, body = changes.main_lang, F.col("__body")
    main_name = tr.get_translation(tr.parse_translations(F.col("name")), lang)
    kept = delete_where(templates, main_name == changes.dropped_name)
    original = kept.filter(F.col("id") == changes.original_id).select(F.struct(
        tr.get_translation(tr.parse_translations(F.col("body_html")), lang).alias("body"),
        "partner_to").alias("original")).scalar()
    is_copy = (F.coalesce(contains_literal(main_name, changes.copy_mark), F.lit(False))
               & (F.col("id") != changes.original_id) & F.col("__original").isNotNull())

    t = kept.withColumns({"__original": original, "__body": tr.as_map(tr.parse_translations(F.col("body_html")))})
    t = update_where(t, is_copy, {"partner_to": F.col("__original.partner_to")})
    t = t.withColumn("__body", tr.set_translation(
        body, lang, F.col("__original.body"), where=is_copy & F.col("__original.body").isNotNull()))
    t = t.withColumn("__body", tr.copy_translation(
        body, changes.body_from, lang, where=F.col("id").isin(*changes.body_from_ids)))
    t = t.withColumn("__body", tr.rename_in_translation(
        body, changes.renamed_langs, changes.old_field, changes.new_field))
    t = t.withColumn("body_html", tr.stored_translations(body, F.col("body_html")))
    return update_where(t, F.col("id").isin(*changes.archived_ids), {"active": False}).select(*templates.columns)


def template_texts(templates: DataFrame) -> DataFrame:
    """One row per template and language in which its name or body exists."""
    maps = templates.select("id", "partner_to", "active",
                            tr.as_map(tr.parse_translations(F.col("name"))).alias("names"),
                            tr.as_map(tr.parse_translations(F.col("body_html"))).alias("bodies"))
    langs = F.array_union(F.map_keys("names"), F.map_keys("bodies"))
    return maps.withColumn("lang", F.explode(langs)).select(
        "id", "lang", F.try_element_at("names", F.col("lang")).alias("name"),
        F.try_element_at("bodies", F.col("lang")).alias("body"), "partner_to", "active")


def migrate_mail_templates_job(spark: SparkSession, source: str) -> DataFrame:
    """Migrate a snapshot's templates into a new folder and list their texts."""
    changed = migrate_templates(read_table(spark, source, "mail_template"), UPGRADE_CHANGES)
    return template_texts(materialize(changed, table_path(new_run_dir(spark, "templates"), "mail_template")))
