"""Keeping customer companies subscribed to their message channels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermend.operators.select import scope_active
from ledgermend.operators.sizing import bounded_broadcast


def due_members(channels: DataFrame, partners: DataFrame, always: Sequence[int]) -> DataFrame:
    """``(channel_id, partner_id)`` of everyone who belongs in a company's channels.

    That is each active partner of the channel's company, and the ``always``
    partners (support staff) in every channel.  ``channels`` is ``(id,
    company_id)``, far shorter than ``partners (id, company_id, active)``.
    """
    own = bounded_broadcast(channels.select(F.col("id").alias("channel_id"), "company_id"))
    contacts = scope_active(partners).select(F.col("id").alias("partner_id"), "company_id")
    staff = channels.select(F.col("id").alias("channel_id"),
                            F.explode(F.array(*[F.lit(p).cast("long") for p in always])).alias("partner_id"))
    return contacts.join(own, "company_id").select("channel_id", "partner_id").unionByName(staff)


def sync_company_channels(members: DataFrame, channels: DataFrame, partners: DataFrame,
                          always: Sequence[int]) -> DataFrame:
    """Add the due members that are missing; nobody is removed.

    Returns the whole membership, one row per ``(channel_id, partner_id)``;
    ``added`` marks the new pairs.  Old and due pairs meet in one grouping on
    the pair, so a channel with very many members spreads over all tasks.
    """
    held = members.select("channel_id", "partner_id", F.lit(False).alias("added"))
    due = due_members(channels, partners, always).withColumn("added", F.lit(True))
    return held.unionByName(due).dropna().groupBy("channel_id", "partner_id").agg(F.min("added").alias("added"))
