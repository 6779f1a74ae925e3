"""Connected components of members that share groups, without listing pairs of members."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.plans.storage import checkpoint


def connected_members(membership: DataFrame, member: str, group: str) -> DataFrame:
    """``member, label``: the smallest member that can be reached through shared groups.

    ``membership`` has a distinct row for each member of each group. Each round
    lowers every member's label to the smallest one in its groups, then jumps each
    label to its own label's label, which halves the remaining distance along any
    chain; rounds stop when no label changes. Every round is a few aggregations or
    joins over the membership table and is checkpointed, so that the lineage stays
    short. Members that share no group are left out.
    """
    linking = membership.groupBy(group).agg(F.count(F.lit(1)).alias("__members")).where(F.col("__members") > 1)
    edges = checkpoint(membership.join(linking.select(group), group, "left_semi"))
    labels = checkpoint(edges.select(member).distinct().withColumn("label", F.col(member)))
    while True:
        group_label = edges.join(labels, member).groupBy(group).agg(F.min("label").alias("__least"))
        spread = edges.join(group_label, group).groupBy(member).agg(F.min("__least").alias("label"))
        hop = spread.select(F.col(member).alias("label"), F.col("label").alias("__hop"))
        jumped = spread.join(hop, "label", "left").select(member, F.least("label", F.coalesce("__hop", "label")).alias("label"))
        updated = checkpoint(
            labels.alias("o").join(jumped.alias("n"), member).select(
                member, F.least("o.label", "n.label").alias("label"), (F.col("n.label") < F.col("o.label")).alias("__changed")
            )
        )
        labels = updated.select(member, "label")
        if updated.where("__changed").isEmpty():
            return labels
