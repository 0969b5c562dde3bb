"""Connected components over an edge table with `src` and `dst` columns.

No step collects a node's neighbours, so even a hub with a third of all edges does not cause skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    least,
    when,
)

from ledgerloom.functions.columns import alias_columns
from ledgerloom.operators.joins import lookup_join
from ledgerloom.plans.iteration import IterationTable


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to the minimum node ID in its `component`, omitting the minimum node itself.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The edge count never grows, and the iteration count is logarithmic in the longest path.
    """
    table = IterationTable(edges.sparkSession)
    oriented_edges = edges.filter("src != dst").select(
        *alias_columns(high=greatest("src", "dst"), low=least("src", "dst"))
    )
    links, metrics = table.replace(oriented_edges.distinct(), moved=count("*"))
    unchanged_steps = 0 if metrics["moved"] else 2
    step = _large_star
    while unchanged_steps < 2:
        deduplicated = (
            step(links).groupBy("high", "low").agg(bool_or("moved").alias("moved"))
        )
        links, metrics = table.replace(deduplicated, moved=count_if("moved"))
        unchanged_steps = 0 if metrics["moved"] else unchanged_steps + 1
        step = _small_star if step is _large_star else _large_star
    return links.select(*alias_columns(node="high", component="low"))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = links.groupBy(col("high").alias("low")).agg(
        F.min(links["low"]).alias("least")
    )
    return lookup_join(links, min_neighbours, ["low"], "left").select(
        "high", *alias_columns(low=coalesce("least", "low"), moved=isnotnull("least"))
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = links.groupBy("high").agg(F.min("low").alias("least"))
    is_rewired = col("low") != col("least")
    return lookup_join(links, min_neighbours, ["high"]).select(
        *alias_columns(
            high=when(is_rewired, col("low")).otherwise(col("high")),
            low="least",
            moved=is_rewired,
        )
    )
