"""Multi-source shortest paths over an edge table with `src` and `dst` columns.

Each pass writes only the distance labels it improves. Every few passes, settled nodes and their edges are
pruned and the remaining paths are compressed by pointer jumping, since funds often move along chains of
thousands of hops. A chain of n nodes then takes about log n passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from ledgerloom.functions.columns import alias_columns
from ledgerloom.operators.grouping import min_row_by, union_all
from ledgerloom.operators.joins import lookup_join
from ledgerloom.plans.broadcast import SizedDataFrame, measure
from ledgerloom.plans.iteration import IterationTable
from ledgerloom.plans.lineage import scratch_folder

# Pruning rewrites all edges while a pass only scans them, so it should rarely run on shallow graphs.
PASSES_PER_PRUNING = 4


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the nearest `source` (smallest on ties) and `hops` for each `node` reachable from the distinct `sources`."""
    spark = edges.sparkSession
    output_dir = scratch_folder(spark, "distances")
    label_table = IterationTable(spark)
    frontier = measure(
        sources.select("node", *alias_columns(hops=lit(0).cast("long"), source="node"))
    )
    graph = _ReducedGraph(edges, frontier)
    while True:
        recent_frontiers = [frontier.rows]
        while frontier.row_count and len(recent_frontiers) <= PASSES_PER_PRUNING:
            frontier = _relax_edges(graph.rows, frontier, union_all(recent_frontiers))
            recent_frontiers.append(frontier.rows)
        labels = label_table.replace_measured(
            min_row_by(union_all(recent_frontiers), ["node"], ["hops", "source"])
        )
        # All future candidates exceed the frontier's minimum distance, so labels below it are final.
        is_unsettled = (
            col("hops") >= lit(frontier.rows.agg(F.min("hops")).first()[0])
        ).eqNullSafe(True)
        settled = labels.narrowed(labels.rows.filter(~is_unsettled))
        settled.rows.write.parquet(output_dir, mode="append")
        if not frontier.row_count:
            return spark.read.schema(labels.rows.schema).parquet(output_dir)
        frontier = labels.narrowed(labels.rows.filter(is_unsettled))
        graph.prune(settled, frontier)


def _relax_edges(
    edges: DataFrame, frontier: SizedDataFrame, current_labels: DataFrame
) -> SizedDataFrame:
    """Relax the frontier's outgoing edges and return the labels that improve on `current_labels`."""
    src_labels = frontier.narrowed(frontier.rows.withColumnRenamed("node", "src"))
    candidates = lookup_join(edges, src_labels, ["src"]).selectExpr(
        "dst", "hops + length", "source", "true"
    )
    # Ties keep the existing label because False sorts first.
    best_labels = min_row_by(
        current_labels.withColumn("is_new", lit(False)).union(candidates),
        ["node"],
        ["hops", "source", "is_new"],
    )
    return measure(best_labels.filter("is_new").drop("is_new"))


def _drop_edges_at_nodes(
    edges: DataFrame, end: str, labels: SizedDataFrame
) -> DataFrame:
    return lookup_join(
        edges,
        labels.narrowed(labels.rows.select(col("node").alias(end))),
        [end],
        "left_anti",
    )


class _ReducedGraph:
    """A reduced edge table (`rows` of `src`, `dst` and `length`) that preserves distances to unsettled nodes."""

    def __init__(self, edges: DataFrame, sources: SizedDataFrame) -> None:
        initial_edges = _drop_edges_at_nodes(
            edges.filter("src != dst"), "dst", sources
        ).withColumn("length", lit(1).cast("long"))
        self._table = IterationTable(edges.sparkSession)
        self.rows, metrics = self._table.replace(
            initial_edges.distinct(), count=count("*")
        )
        self._longest_path = self._count = metrics["count"]
        self._may_shorten = True

    def prune(self, settled: SizedDataFrame, frontier: SizedDataFrame) -> None:
        """Drop the edges of settled nodes and compress the remaining paths while compression still has an effect."""
        remaining_edges = _drop_edges_at_nodes(
            _drop_edges_at_nodes(self.rows, "dst", settled), "src", settled
        ).withColumn("moved", lit(False))
        edges = (
            self._shortened(remaining_edges, frontier)
            if self._may_shorten
            else remaining_edges
        )
        self.rows, metrics = self._table.replace(
            edges, count=count("*"), moved=count_if("moved")
        )
        # Retry compression once many edges have been removed, as more nodes may now have in-degree 1.
        self._may_shorten = (
            metrics["moved"] > 0 or metrics["count"] <= self._count * 3 / 4
        )
        self._count = metrics["count"] if self._may_shorten else self._count

    def _shortened(self, edges: DataFrame, frontier: SizedDataFrame) -> DataFrame:
        """Bypass unlabelled nodes with in-degree 1, and drop edges from unlabelled nodes with in-degree 0."""
        in_edge_stats = edges.groupBy("dst").agg(
            *alias_columns(ways=count("*"), origin=F.min("src"), lead=F.min("length"))
        )
        label_flags = frontier.narrowed(
            frontier.rows.selectExpr("node AS src", "true AS has_label")
        )
        joined = lookup_join(
            lookup_join(
                edges, in_edge_stats.withColumnRenamed("dst", "src"), ["src"], "left"
            ),
            label_flags,
            ["src"],
            "left",
        )
        active_edges = joined.filter("has_label OR ways > 0").withColumn(
            "moved", expr("has_label IS NULL AND ways = 1")
        )
        rewired_edges = active_edges.selectExpr(
            "if(moved, origin, src) AS src",
            "dst",
            "length + if(moved, lead, 0) AS length",
            "moved",
        )
        # Only an unreachable cycle can produce edges longer than the longest possible path.
        valid_edges = rewired_edges.filter(
            (col("src") != col("dst")) & (col("length") <= self._longest_path)
        )
        return valid_edges.groupBy("src", "dst").agg(
            *alias_columns(length=F.min("length"), moved=F.max("moved"))
        )
