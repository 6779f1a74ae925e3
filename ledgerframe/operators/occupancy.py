"""Overlap groups of stays at one address.

At each address stays are taken in order of (from_date, to_date,
customer_id). A stay joins the current group when it starts on or before the
largest end seen so far in the group (closed days: starting on that day
joins, the next day does not); otherwise it opens a new group. A stay that
ends before it starts opens a group that nothing can join.

Whether a stay opens a group depends only on its start and on the largest end
among stays that start earlier, so the sweep is computed on a compact table
with one row per (address, start day): how many stays start there, how many
of those end before they start, and their largest end. Partial aggregation
builds that table before any shuffle, and the only window runs over it, so a
busy address is never sorted row by row in one task. Group numbers then go
back to the stays with an equi-join on (address, start day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.plans.components import connected_members
from ledgerframe.plans.intervals import overlapping_pairs
from ledgerframe.plans.numbering import running_offsets
from ledgerframe.plans.storage import checkpoint
from ledgerframe.plans.topk import global_top_k

STAY_COLUMNS = ["customer_id", "address_id", "from_date", "to_date"]


def counted_stays(stays: DataFrame) -> DataFrame:
    """Stays with a known end; repeats each count."""
    return stays.where(F.col("to_date").isNotNull()).select(*STAY_COLUMNS)


def _start_days(stays: DataFrame) -> DataFrame:
    """Per (address, start day): group openings there and the group count before it."""
    inverted = F.col("to_date") < F.col("from_date")
    per_start = stays.groupBy("address_id", "from_date").agg(
        F.max("to_date").alias("max_to"),
        F.count(F.when(inverted, F.lit(1))).alias("n_inverted"),
        F.count(F.when(~inverted, F.lit(1))).alias("n_valid"),
    )
    before = Window.partitionBy("address_id").orderBy("from_date").rowsBetween(Window.unboundedPreceding, -1)
    prev_end = F.max("max_to").over(before)
    with_end = per_start.withColumn("opens", prev_end.isNull() | (F.col("from_date") > prev_end))
    # At an opening start day every inverted stay opens its own group (it
    # ends before the day, so the next stay cannot join it), then the first
    # valid stay opens one that the other valid stays of that day join.
    opened = F.when(
        F.col("opens"), F.col("n_inverted") + F.when(F.col("n_valid") > 0, 1).otherwise(0)
    ).otherwise(0)
    return with_end.withColumn("opened", opened).withColumn(
        "groups_before", F.coalesce(F.sum("opened").over(before), F.lit(0))
    )


def assign_groups(stays: DataFrame) -> DataFrame:
    """Each counted stay with ``group_seq``, its 1-based group number within its address."""
    rows = counted_stays(stays)
    starts = _start_days(rows).select("address_id", "from_date", "opens", "n_inverted", "groups_before")
    joined = rows.join(starts, ["address_id", "from_date"])
    inverted = F.col("to_date") < F.col("from_date")
    # Inverted stays on an opening day each open a group, in (to_date,
    # customer_id) order; only they need a rank, and they are rare.
    lone = joined.where(F.col("opens") & inverted)
    rank_w = Window.partitionBy("address_id", "from_date").orderBy("to_date", "customer_id")
    lone = lone.withColumn("group_seq", F.col("groups_before") + F.row_number().over(rank_w))
    rest = joined.where(~(F.col("opens") & inverted)).withColumn(
        "group_seq",
        F.when(F.col("opens"), F.col("groups_before") + F.col("n_inverted") + 1).otherwise(F.col("groups_before")),
    )
    cols = [*STAY_COLUMNS, F.col("group_seq").cast("int").alias("group_seq")]
    return lone.select(*cols).unionByName(rest.select(*cols))


def merge_groups(assigned: DataFrame) -> DataFrame:
    """One row per (address, group): members latest-processed first, first start, largest end."""
    item = F.struct("from_date", "to_date", "customer_id")
    groups = assigned.groupBy("address_id", "group_seq").agg(
        F.sort_array(F.collect_list(item), asc=False).alias("__members"),
        F.min("from_date").alias("from_date"),
        F.max("to_date").alias("to_date"),
    )
    return groups.select(
        "address_id",
        "group_seq",
        F.transform("__members", lambda m: m["customer_id"]).alias("customer_ids"),
        "from_date",
        "to_date",
    )


def occupancy_groups(stays: DataFrame) -> DataFrame:
    """Per address, the overlap groups with members, first day and last day."""
    return merge_groups(assign_groups(stays)).drop("group_seq")


def number_groups(stays: DataFrame) -> DataFrame:
    """Groups numbered 1..N without gaps, by address (code-point order) then group order.

    Each address's group count comes from the compact start-day table; the
    running offsets over addresses are computed partition by partition (see
    :func:`ledgerframe.plans.numbering.running_offsets`).
    """
    assigned = checkpoint(assign_groups(stays))
    groups = merge_groups(assigned)
    per_address = assigned.groupBy("address_id").agg(F.max("group_seq").cast("long").alias("n_groups"))
    offsets = running_offsets(per_address, "address_id", "n_groups")
    return groups.join(offsets.select("address_id", "offset"), "address_id").select(
        (F.col("offset") + F.col("group_seq")).cast("long").alias("group_id"),
        "customer_ids",
        "address_id",
        "from_date",
        "to_date",
    )


def vacancy_gaps(stays: DataFrame) -> DataFrame:
    """Per address, each run of days between consecutive overlap groups when no stay is recorded.

    Groups of stays that end before they start hold no days and are ignored.
    A stay without an end day occupies the address from its start on, so no gap
    follows it.
    Valid groups at one address never overlap and follow each other in group
    order, so a gap is the days after one group's end and before the next
    group's start; adjacent groups leave no gap. Only group spans are built
    (no member lists), and the window runs over one row per group.
    """
    spans = assign_groups(stays).groupBy("address_id", "group_seq").agg(
        F.min("from_date").alias("from_date"), F.max("to_date").alias("to_date")
    ).where(F.col("to_date") >= F.col("from_date"))
    unended = stays.where("to_date IS NULL").groupBy("address_id").agg(F.min("from_date").alias("__unended"))
    earlier = spans.join(unended, "address_id", "left").where("__unended IS NULL OR from_date < __unended")
    spans = earlier.select("address_id", "from_date", "to_date").union(
        unended.select("address_id", "__unended", F.lit(None).cast("int"))
    )
    following = F.lead("from_date").over(Window.partitionBy("address_id").orderBy("from_date", F.col("to_date").asc_nulls_last()))
    return (
        spans.withColumn("__next", following)
        .where(F.col("__next") > F.col("to_date") + 1)
        .select(
            "address_id",
            (F.col("to_date") + 1).alias("gap_from"),
            (F.col("__next") - 1).alias("gap_to"),
            (F.col("__next") - F.col("to_date") - 1).alias("gap_days"),
        )
    )


def group_sizes(assigned: DataFrame) -> DataFrame:
    """Per (address, group): member stays, distinct residents, first start and largest end."""
    per_customer = assigned.groupBy("address_id", "group_seq", "customer_id").agg(
        F.count(F.lit(1)).alias("stays"), F.min("from_date").alias("from_date"), F.max("to_date").alias("to_date")
    )
    return per_customer.groupBy("address_id", "group_seq").agg(
        F.sum("stays").alias("members"),
        F.count(F.lit(1)).alias("residents"),
        F.min("from_date").alias("from_date"),
        F.max("to_date").alias("to_date"),
    )


def address_summary(stays: DataFrame) -> DataFrame:
    """Per address: stays, distinct residents, groups, largest group, first and last day."""
    assigned = assign_groups(stays)
    per_group = assigned.groupBy("address_id", "group_seq").agg(
        F.count(F.lit(1)).alias("members"), F.min("from_date").alias("first_day"), F.max("to_date").alias("last_day")
    )
    residents = assigned.groupBy("address_id", "customer_id").agg(F.count(F.lit(1)).alias("__n")).groupBy(
        "address_id"
    ).agg(F.count(F.lit(1)).alias("residents"))
    summary = per_group.groupBy("address_id").agg(
        F.sum("members").alias("stays"),
        F.count(F.lit(1)).alias("groups"),
        F.max("members").alias("largest_group"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )
    return summary.join(residents, "address_id").select(
        "address_id", "stays", "residents", "groups", "largest_group", "first_day", "last_day"
    )


def largest_groups(stays: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` largest groups over all addresses by member stays."""
    sizes = group_sizes(assign_groups(stays))
    order = [F.desc("members"), F.asc("address_id"), F.asc("from_date"), F.asc("to_date")]
    top = global_top_k(sizes, order, k)
    return top.select("rank", "address_id", "members", "residents", "from_date", "to_date")


def _proper_stays(stays: DataFrame) -> DataFrame:
    return (
        stays.where(F.col("to_date").isNotNull() & (F.col("to_date") >= F.col("from_date")))
        .select(*STAY_COLUMNS)
        .distinct()
    )


def co_resident_pairs(stays: DataFrame, bucket_days: int = 32) -> DataFrame:
    """Pairs of different customers whose stays at one address share at least one day.

    One row per (address, customer_1 < customer_2) with the first and last
    shared day over all their overlapping stays there. Stays are matched by a
    bucketed interval join, never by pairing all stays of an address.
    """
    s = _proper_stays(stays)
    pairs = overlapping_pairs(
        s, s, ["address_id"], "from_date", "to_date", bucket_days,
        condition=F.col("l_customer_id") < F.col("r_customer_id"),
    )
    return pairs.groupBy(
        F.col("l_address_id").alias("address_id"),
        F.col("l_customer_id").alias("customer_id_1"),
        F.col("r_customer_id").alias("customer_id_2"),
    ).agg(
        F.min(F.greatest("l_from_date", "r_from_date")).alias("first_shared_day"),
        F.max(F.least("l_to_date", "r_to_date")).alias("last_shared_day"),
    )


def customer_overlaps(stays: DataFrame, bucket_days: int = 32) -> DataFrame:
    """Pairs of one customer's stays at two different addresses that share days."""
    s = _proper_stays(stays)
    pairs = overlapping_pairs(
        s, s, ["customer_id"], "from_date", "to_date", bucket_days,
        condition=F.col("l_address_id") < F.col("r_address_id"),
    )
    return pairs.select(
        F.col("l_customer_id").alias("customer_id"),
        F.col("l_address_id").alias("address_a"),
        F.col("l_from_date").alias("from_a"),
        F.col("l_to_date").alias("to_a"),
        F.col("r_address_id").alias("address_b"),
        F.col("r_from_date").alias("from_b"),
        F.col("r_to_date").alias("to_b"),
        (F.least("l_to_date", "r_to_date") - F.greatest("l_from_date", "r_from_date") + 1)
        .cast("int")
        .alias("shared_days"),
    )


def customer_history(stays: DataFrame) -> DataFrame:
    """One document per resident: all stays in time order, counts and first/last day."""
    from ledgerframe.operators.documents import sorted_stays, stay_sort_item

    per_address = stays.groupBy("customer_id", "address_id").agg(
        F.collect_list(stay_sort_item()).alias("__items"),
        F.min("from_date").alias("first_day"),
        F.max("to_date").alias("last_day"),
    )
    docs = per_address.groupBy("customer_id").agg(
        F.flatten(F.collect_list("__items")).alias("__items"),
        F.count(F.lit(1)).cast("int").alias("addresses"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )
    return docs.select(
        "customer_id",
        sorted_stays(F.col("__items")).alias("stays"),
        F.size("__items").cast("int").alias("stay_count"),
        "addresses",
        "first_day",
        "last_day",
    )


def co_residence_components(stays: DataFrame) -> DataFrame:
    """Connected networks of customers linked by sharing an overlap group, across addresses."""
    assigned = assign_groups(stays)
    membership = checkpoint(
        assigned.select(
            "customer_id", F.concat_ws("\u0000", "address_id", F.col("group_seq").cast("string")).alias("grp")
        ).distinct()
    )
    labels = connected_members(membership, "customer_id", "grp")
    everyone = membership.select("customer_id").distinct()
    final = everyone.join(labels, "customer_id", "left").select(
        "customer_id", F.coalesce("label", "customer_id").alias("label")
    )
    sizes = final.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return final.join(sizes, "label").select(
        "customer_id", F.col("label").alias("component_id"), "component_size"
    )


def peak_residents(stays: DataFrame) -> DataFrame:
    """Per address, the largest number of different customers present on one day, when, and who on the first such day.

    Overlapping stays of one customer at an address are merged first, so that the
    customer counts once a day. Arrivals and departures are then summed per day
    and counted through in order, over one row for each day on which something changes.
    """
    by_start = Window.partitionBy("address_id", "customer_id").orderBy("from_date", "to_date")
    latest = F.max("to_date").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opened = _proper_stays(stays).withColumn("opens", (latest.isNull() | (F.col("from_date") > latest)).cast("int"))
    presence = checkpoint(
        opened.withColumn("part", F.sum("opens").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("address_id", "customer_id", "part")
        .agg(F.min("from_date").alias("from_date"), F.max("to_date").alias("to_date"))
    )
    changes = presence.select(
        "address_id",
        F.explode(
            F.array(
                F.struct(F.col("from_date").cast("long").alias("day"), F.lit(1).alias("change")),
                F.struct((F.col("to_date").cast("long") + 1).alias("day"), F.lit(-1).alias("change")),
            )
        ).alias("c"),
    )
    in_order = Window.partitionBy("address_id").orderBy("day")
    counted = changes.groupBy("address_id", "c.day").agg(F.sum("c.change").alias("change")).select(
        "address_id", "day", F.sum("change").over(in_order).alias("residents"), (F.lead("day").over(in_order) - F.col("day")).alias("days")
    )
    levels = counted.groupBy("address_id", "residents").agg(F.min("day").alias("day"), F.sum("days").alias("days"))
    peaks = levels.groupBy("address_id").agg(F.max(F.struct("residents", "day", "days")).alias("p")).select(
        "address_id", F.col("p.residents").alias("peak_residents"), F.col("p.day").cast("int").alias("first_peak_day"), F.col("p.days").alias("peak_days")
    )
    there = presence.join(peaks, "address_id").where(F.col("first_peak_day").between(F.col("from_date"), F.col("to_date")))
    return there.groupBy("address_id", "peak_residents", "first_peak_day", "peak_days").agg(
        F.sort_array(F.collect_list("customer_id")).alias("customer_ids")
    ).select("address_id", "peak_residents", "first_peak_day", "peak_days", "customer_ids")
