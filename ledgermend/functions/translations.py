"""Translated fields held as ``map<lang, text>`` columns, or stored as JSON text.

A NULL map reads as empty.  Writing a language first removes its key, since
``map_concat`` refuses duplicate keys.  There is no fallback between
languages unless asked for.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_translations(stored: Column) -> Column:
    """The map behind a field stored as one JSON object; malformed text fails the job."""
    return F.from_json(stored, "map<string,string>", {"mode": "FAILFAST"})


def _entries(field: Column) -> Column:
    return F.array_sort(F.map_entries(as_map(field)))


def stored_translations(field: Column, stored: Column) -> Column:
    """``field`` as JSON text; where it still equals ``stored``, that text is kept as it is."""
    unchanged = _entries(field) == _entries(parse_translations(stored))
    return F.when(unchanged, stored).otherwise(F.to_json(as_map(field)))


def empty_map() -> Column:
    return F.create_map().cast("map<string,string>")


def as_map(field: Column) -> Column:
    return F.coalesce(field, empty_map())


def get_translation(field: Column, lang: str, fallback: str | None = None) -> Column:
    """The text of ``lang``; NULL when missing (or the ``fallback`` language's)."""
    text = F.try_element_at(field, F.lit(lang))
    if fallback is not None:
        text = F.coalesce(text, F.try_element_at(field, F.lit(fallback)))
    return text


def with_translation(field: Column, lang: str, value: Column) -> Column:
    """``field`` with ``lang`` set to ``value``, the other languages intact."""
    others = F.map_filter(as_map(field), lambda k, v: k != F.lit(lang))
    return F.map_concat(others, F.create_map(F.lit(lang), value.cast("string")))


def set_translation(field: Column, lang: str, value: Column | str, where: Column | None = None) -> Column:
    """Write one language on rows matching ``where`` (all rows when None)."""
    value = value if isinstance(value, Column) else F.lit(value)
    new = with_translation(field, lang, value)
    return new if where is None else F.when(F.coalesce(where, F.lit(False)), new).otherwise(field)


def copy_translation(field: Column, from_lang: str, to_lang: str, where: Column | None = None) -> Column:
    """Overwrite ``to_lang`` with ``from_lang``'s text where the source text exists."""
    source = get_translation(field, from_lang)
    test = source.isNotNull() if where is None else (F.coalesce(where, F.lit(False)) & source.isNotNull())
    return F.when(test, with_translation(field, to_lang, source)).otherwise(field)


def replace_in_translation(field: Column, lang: str, old: str, new: str,
                           where: Column | None = None) -> Column:
    """Literal replace-all inside one language; other languages untouched."""
    out = F.transform_values(field, lambda k, v: F.when(
        k == F.lit(lang), F.replace(v, F.lit(old), F.lit(new))).otherwise(v))
    return out if where is None else F.when(F.coalesce(where, F.lit(False)), out).otherwise(field)


def rename_in_translation(field: Column, langs: Sequence[str], old: str, new: str) -> Column:
    """Replace the name ``old`` in some languages where it ends: no ASCII letter, digit or ``_`` follows."""
    ended = f"{re.escape(old)}(?![A-Za-z0-9_])"
    literal = new.replace("\\", "\\\\").replace("$", "\\$")
    return F.transform_values(field, lambda k, v: F.when(
        k.isin(list(langs)), F.regexp_replace(v, ended, literal)).otherwise(v))


def append_to_translation(field: Column, lang: str, suffix: str, where: Column | None = None) -> Column:
    """Append ``suffix`` to one language's text when that text exists."""
    out = F.transform_values(field, lambda k, v: F.when(
        k == F.lit(lang), F.concat(v, F.lit(suffix))).otherwise(v))
    return out if where is None else F.when(F.coalesce(where, F.lit(False)), out).otherwise(field)


def translation_rows(df, key: str, field: str):
    """One ``(key, lang, text)`` row per language of each record's map."""
    return df.select(F.col(key), F.explode(as_map(F.col(field))).alias("lang", "text"))
