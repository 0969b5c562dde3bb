"""PageRank over an edge table with `src`, `dst` and `weight` columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, isnull, lit

from ledgerloom.functions.columns import alias_columns, coalesce_zero, record
from ledgerloom.operators.joins import lookup_join
from ledgerloom.plans.broadcast import measure
from ledgerloom.plans.lineage import checkpoint, checkpoint_with_metrics


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the PageRank `score`, `in_degree` and `out_degree` of each `node` from distinct weighted edges.

    Scores start uniform and always sum to 1: rank not propagated along an edge is spread evenly over all nodes.
    That base score is the same for every node, so it is a scalar and only `inflow` needs a DataFrame.
    """
    edges = checkpoint(edges)
    endpoints = array(
        record(node="src", leaving="weight"), record(node="dst", leaving=lit(None))
    )
    nodes = measure(
        edges.select(inline(endpoints))
        .groupBy("node")
        .agg(
            *alias_columns(
                in_degree=count_if(isnull("leaving")),
                out_degree=count("leaving"),
                leaving=F.sum("leaving"),
            )
        )
    )
    out_weights = nodes.narrowed(nodes.rows.selectExpr("node AS src", "leaving"))
    normalized_edges = checkpoint(
        lookup_join(edges, out_weights, ["src"]).selectExpr(
            "src", "dst", "weight / leaving AS share"
        )
    )

    node_count = max(nodes.row_count, 1)
    base_score = 1 / node_count
    inflows = nodes.rows.select("node", lit(0.0).alias("inflow"))
    for _ in range(iterations):
        src_inflows = nodes.narrowed(inflows.toDF("src", "inflow"))
        contribution = (coalesce_zero("inflow") + base_score) * col("share") * damping
        edges_by_dst = lookup_join(
            normalized_edges, src_inflows, ["src"], "left"
        ).groupBy(col("dst").alias("node"))
        inflows, metrics = checkpoint_with_metrics(
            edges_by_dst.agg(F.sum(contribution).alias("inflow")),
            flowed=coalesce_zero(F.sum("inflow")),
        )
        base_score = (1 - metrics["flowed"]) / node_count
    with_inflows = nodes.rows.join(inflows, "node", "left")
    return with_inflows.select(
        "node",
        (coalesce_zero("inflow") + base_score).alias("score"),
        "in_degree",
        "out_degree",
    )
