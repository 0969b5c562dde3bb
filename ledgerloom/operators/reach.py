"""Exact distinct member counts across a many-to-many relationship, avoiding join fan-out on hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ledgerloom.operators.grouping import max_row_by, union_all
from ledgerloom.operators.joins import lookup_join
from ledgerloom.plans.lineage import checkpoint


def count_reachable_members(
    groups: DataFrame, members: DataFrame, keys: Sequence[str], link: str, member: str
) -> DataFrame:
    """For each key in `groups`, count the distinct members that share a `link` value with it, as `reached`.

    `members` must contain distinct (link, member) pairs. A group's largest link contributes its member count and
    is never expanded. Only the other links are joined to their members, excluding those already in the largest.
    """
    members = checkpoint(members)
    link_sizes = lookup_join(
        groups.select(*keys, link), members.groupBy(link).count(), [link]
    )
    largest_links = checkpoint(
        max_row_by(link_sizes, keys, ["count", link]).withColumnRenamed(link, "largest")
    )
    other_links = lookup_join(groups.select(*keys, link), largest_links, keys).filter(
        col(link) != col("largest")
    )
    candidate_members = (
        other_links.join(members, link).select(*keys, "largest", member).distinct()
    )
    additional_members = candidate_members.join(
        members.withColumnRenamed(link, "largest"), ["largest", member], "left_anti"
    )
    counts = union_all([largest_links, additional_members.withColumn("count", lit(1))])
    return counts.groupBy(*keys).agg(F.sum("count").alias("reached"))
