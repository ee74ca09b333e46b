"""Translated text fields across an upgrade: export, restore, and per-language edits.

A translated field is a ``map<lang, text>`` column.  Before a step that
drops a field, its texts are exported to a side table of ``(key, lang,
text)`` rows (one table instead of one file per value); afterwards they are
written back.  Each record holds a handful of languages, so regrouping the
saved rows per record is bounded by the language count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermend.functions.translations import as_map, translation_rows


def export_translations(records: DataFrame, key: str, field: str, langs: Sequence[str]) -> DataFrame:
    """``(key, lang, text)`` for each record and listed language with a non-empty text."""
    rows = translation_rows(records, key, field)
    return rows.filter(F.col("lang").isin(*langs) & F.col("text").isNotNull() & (F.col("text") != ""))


def restore_translations(records: DataFrame, saved: DataFrame, expected: DataFrame,
                         key: str, field: str) -> DataFrame:
    """Write saved ``(key, lang, text)`` values back over ``field``.

    ``expected`` lists the ``(key, lang)`` pairs that were exported; one
    without a saved row fails the job, as a missing export file would.
    Other languages of each record are kept.
    """
    check = expected.select(key, "lang").join(
        saved.select(key, "lang", F.lit(True).alias("__saved")), [key, "lang"], "left")
    guarded = check.withColumn("__guard", F.when(F.col("__saved").isNull(), F.raise_error(
        F.concat(F.lit("no saved translation for "), F.col(key).cast("string"), F.lit(" "), F.col("lang")))))
    pairs = saved.join(guarded.filter(F.col("__guard").isNull()).select(key, "lang"), [key, "lang"], "right")
    restored = pairs.groupBy(key).agg(
        F.map_from_entries(F.collect_list(F.struct("lang", "text"))).alias("__restored"))
    joined = records.join(restored, key, "left")
    kept = F.map_filter(as_map(F.col(field)),
                        lambda k, v: ~F.coalesce(F.map_contains_key(F.col("__restored"), k), F.lit(False)))
    merged = F.when(F.col("__restored").isNull(), F.col(field)).otherwise(
        F.map_concat(kept, F.col("__restored")))
    return joined.select(*[merged.alias(c) if c == field else F.col(c) for c in records.columns])


def mark_translated(saved: DataFrame, key: str, field_name: str) -> DataFrame:
    """Translation-state rows of the restored texts: ``(name, res_id, lang, state)``."""
    return saved.select(F.lit(field_name).alias("name"), F.col(key).alias("res_id"), "lang",
                        F.lit("translated").alias("state"))
