"""Text columns: literal replaces, ordered rewrite rules, labels, number splits."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def replace_text(column: Column, old: str, new: str) -> Column:
    """Literal replace-all (no pattern characters)."""
    return F.replace(column, F.lit(old), F.lit(new))


def rewrite_by_rules(column: Column, scope: Column, rules: Iterable[tuple[str, str, str]]) -> Column:
    """Apply ordered ``(scope value, old, new)`` literal replace-all rules.

    Each rule applies to rows whose ``scope`` equals its scope value and sees
    the result of the rules before it.  A row has one scope value, so the
    rules of each scope form one chain of replaces inside a single ``CASE``;
    the expression grows linearly with the rules.  Rewrites are not
    idempotent: a rule ``a -> ab`` turns an existing ``ab`` into ``abb``.
    """
    chains: dict[str, Column] = {}
    for scope_value, old, new in rules:
        chains[scope_value] = replace_text(chains.get(scope_value, column), old, new)
    out = None
    for scope_value, chain in chains.items():
        test = scope == F.lit(scope_value)
        out = F.when(test, chain) if out is None else out.when(test, chain)
    return column if out is None else out.otherwise(column)


def format_label(*parts: object) -> Column:
    """Concatenate literals and columns; any NULL part gives NULL."""
    return F.concat(*[p if isinstance(p, Column) else F.lit(p) for p in parts])


# Document numbers end in a counter: a run of at most 9 digits followed only
# by non-digits.  Digits beyond the last 9 stay in the prefix.
_SEQUENCE = r"(?s)^(.*?)([0-9]{1,9})[^0-9]*$"


def sequence_number(name: Column) -> Column:
    """The trailing counter of a document number, or NULL when it has none."""
    digits = F.regexp_extract(name, _SEQUENCE, 2)
    return F.when(digits != "", digits.cast("long"))


def sequence_prefix(name: Column) -> Column:
    """The part of a document number before its counter (the whole name without one)."""
    digits = F.regexp_extract(name, _SEQUENCE, 2)
    return F.when(digits != "", F.regexp_extract(name, _SEQUENCE, 1)).otherwise(name)


def month_prefix(code: str, date: Column) -> Column:
    """``CODE/yyyy/MM/`` for the month of ``date``."""
    return F.concat(F.lit(f"{code}/"), F.date_format(date, "yyyy/MM"), F.lit("/"))


def numbered_name(prefix: Column, number: Column, width: int = 4) -> Column:
    """``prefix`` then ``number`` zero-padded to ``width`` digits, never truncated."""
    return F.format_string(f"%s%0{width}d", prefix, number)
