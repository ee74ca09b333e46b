"""User rights: granting groups to roles in bulk, and resolving implied groups.

A group may imply others, which may imply others again, and the implications
may run in circles.  They are resolved between groups first: each pass joins
only the pairs that the pass before found, so nothing is followed twice and a
circle ends by itself.  The users, of whom there are far more than groups,
are joined once with the result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermend.operators.mutate import add_links
from ledgermend.operators.sizing import bounded_broadcast
from ledgermend.sources.tables import materialize, table_path


def grant_groups(implied: DataFrame, grants: Mapping[int, Sequence[int]]) -> DataFrame:
    """Let roles imply further groups: ``grants`` lists the roles of each granted group.

    ``implied`` holds ``(group_id, implied_id)``; links that exist stay once.
    """
    spark = implied.sparkSession
    for group, roles in grants.items():
        chosen = spark.createDataFrame([(role,) for role in roles], "id long")
        implied = add_links(implied, chosen, [group], "group_id", "implied_id")
    return implied


def reachable_groups(implied: DataFrame, root: str) -> DataFrame:
    """``(group_id, implied_id)`` for every group that another leads to in any number of steps.

    Each pass is written under ``root`` and read back, so the plan stays short
    and a lost executor costs one pass.  A group in a circle reaches itself.
    """
    spark = implied.sparkSession
    paths = [f"{root}/pass-0.parquet"]
    newest = materialize(implied.dropna().distinct(), paths[0])
    steps = newest.select(F.col("group_id").alias("implied_id"), F.col("implied_id").alias("__next"))
    while not newest.isEmpty():
        found = spark.read.parquet(*paths)
        further = newest.join(steps, "implied_id").select("group_id", F.col("__next").alias("implied_id"))
        paths.append(f"{root}/pass-{len(paths)}.parquet")
        newest = materialize(further.distinct().join(found, ["group_id", "implied_id"], "left_anti"), paths[-1])
    return spark.read.parquet(*paths)


def effective_groups(held: DataFrame, reachable: DataFrame) -> DataFrame:
    """Every group each user holds: ``(user_id, group_id, direct)``.

    ``held`` is ``(user_id, group_id)``.  ``direct`` tells a group given to
    the user from one that follows from another.  Rows without a user or
    group count for nothing.
    """
    held = held.select("user_id", "group_id").dropna()
    follows = bounded_broadcast(reachable.select("group_id", "implied_id"))
    implied = held.join(follows, "group_id").select("user_id", F.col("implied_id").alias("group_id"))
    return held.withColumn("direct", F.lit(True)).unionByName(implied.withColumn("direct", F.lit(False))) \
        .groupBy("user_id", "group_id").agg(F.max("direct").alias("direct"))


def grant_and_resolve(held: DataFrame, implied: DataFrame, grants: Mapping[int, Sequence[int]],
                      root: str) -> DataFrame:
    """Write the implied groups with the grants added, then list every user's groups."""
    granted = materialize(grant_groups(implied, grants), table_path(root, "res_groups_implied_rel"))
    return effective_groups(held, reachable_groups(granted, f"{root}/reachable"))
