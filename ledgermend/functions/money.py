"""Money columns: signed amounts, debit/credit split, rounding to a column scale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,4)"

# Currency decimal places a money value can be rounded to; money columns keep
# four places, so rounding to four or more changes nothing.
ROUNDABLE_PLACES = (0, 1, 2, 3)


def round_to_scale(amount: Column, places: Column, to: str = MONEY) -> Column:
    """Round half away from zero to the number of places held in a column.

    Spark's ``round`` needs a literal scale, so each allowed scale gets a
    branch; every branch is cast to ``to``.  NULL places give NULL.
    """
    expr = None
    for k in ROUNDABLE_PLACES:
        branch = F.round(amount, k).cast(to)
        expr = F.when(places == k, branch) if expr is None else expr.when(places == k, branch)
    return expr.when(places >= ROUNDABLE_PLACES[-1] + 1, amount.cast(to))


def signed_amount(subtotal: Column, move_type: Column, to: str = MONEY) -> Column:
    """``coalesce(subtotal, 0)`` times +1 for a customer refund, -1 otherwise."""
    sign = F.when(move_type == "out_refund", F.lit(1)).otherwise(F.lit(-1))
    return (F.coalesce(subtotal, F.lit(0).cast(to)) * sign).cast(to)


def debit_of(amount: Column, to: str = MONEY) -> Column:
    """A positive amount is a debit; otherwise the debit is 0."""
    return F.when(amount > 0, amount).otherwise(F.lit(0)).cast(to)


def credit_of(amount: Column, to: str = MONEY) -> Column:
    """A negative amount is a credit by its magnitude; otherwise 0."""
    return F.when(amount < 0, -amount).otherwise(F.lit(0)).cast(to)


def split_debit_credit(amount: Column, to: str = MONEY) -> tuple[Column, Column]:
    return debit_of(amount, to), credit_of(amount, to)
