"""Tests comparing the distributed operators with pure Python reference implementations."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, spark_partition_id

from ledgerloom.operators import paths
from ledgerloom.operators.components import connected_components
from ledgerloom.operators.halving import select_leaf_segments, build_bisection_tree
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.page_rank import page_rank
from ledgerloom.operators.paths import find_nearest_sources
from ledgerloom.operators.quantiles import exact_percentiles
from ledgerloom.operators.ranking import rank_among
from ledgerloom.operators.reach import count_reachable_members
from ledgerloom.operators.running import (
    RunningAggregate,
    bucket_by_number,
    add_running_aggregates,
    add_global_running_aggregates,
)
from ledgerloom.plans.broadcast import measure
from ledgerloom.sources.tables import literal_dataframe
from tests.support import plain
from tests.support.settings import settings

pytestmark = pytest.mark.usefixtures("large_cluster")


def table(spark, schema, rows):
    columns = [column.split()[0] for column in schema.split(",")]
    return literal_dataframe(spark, schema, [dict(zip(columns, row)) for row in rows])


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_carry_across_buckets(spark, descending):
    rng = random.Random(1)
    positions = rng.sample(range(-50_000, 50_000), 300)
    rows = [
        (
            rng.choice(["hot", "hot", "cold", None]),
            position,
            rng.choice([None, -3, 1, 8]),
        )
        for position in positions
    ]

    result = add_running_aggregates(
        table(spark, "key STRING, place LONG, value LONG", rows),
        keys=["key"],
        order=["place"],
        bucket=bucket_by_number("place"),
        descending=descending,
        total=RunningAggregate(F.sum, "value"),
        earlier=RunningAggregate(F.min, "value", inclusive=False),
    ).collect()

    assert len(result) == len(rows)
    for key, position, value, total, preceding_min in result:
        preceding = [
            v
            for k, p, v in rows
            if k == key
            and v is not None
            and (p > position if descending else p < position)
        ]
        window_values = preceding if value is None else [*preceding, value]
        assert (total, preceding_min) == (
            sum(window_values) if window_values else None,
            min(preceding, default=None),
        )


def test_partitions_stay_balanced_with_skewed_values(spark):
    skewed_df = spark.range(3000).withColumn("value", greatest(col("id"), lit(2500)))

    numbered_df = add_global_running_aggregates(
        skewed_df, order=["value", "id"], number=RunningAggregate(F.sum, lit(1))
    )
    result = numbered_df.withColumn("task", spark_partition_id()).collect()

    assert all(row.number == row.id + 1 for row in result)
    assert max(Counter(row.task for row in result).values()) < 1300


def test_probe_rank_counts_rows_at_or_below_its_value(spark):
    values = [1, 5, 5, 5, 9]
    values_df = table(spark, "id INT, value INT", enumerate(values))
    probes_df = table(spark, "id INT, value INT", enumerate([0, 5, 5, 6, 99]))

    ranked = (
        rank_among(values_df, probes_df, ["value"], ties=["id"])
        .orderBy("is_probe", "id")
        .collect()
    )

    assert [row.rank for row in ranked] == [1, 2, 3, 4, 5, 0, 4, 4, 4, 5]


def test_reachable_members_are_counted_once_across_high_and_low_fanout_links(spark):
    rng = random.Random(8)
    members = {
        link: set(rng.sample(range(60), rng.choice([1, 3, 30, 40])))
        for link in range(14)
    }
    links = {group: rng.sample(range(14), rng.randint(1, 4)) for group in range(25)}

    result = count_reachable_members(
        table(
            spark,
            "id INT, link INT",
            [(group, link) for group in links for link in links[group]],
        ),
        table(
            spark,
            "link INT, member INT",
            [(link, member) for link in members for member in members[link]],
        ),
        ["id"],
        "link",
        "member",
    )

    assert sorted(result.collect()) == [
        (group, len(set().union(*map(members.get, links[group])))) for group in links
    ]


def test_percentiles_are_exact(spark):
    rng = random.Random(2)
    values = sorted(rng.choice([7, rng.randrange(-(10**6), 10**6)]) for _ in range(201))
    df = table(
        spark, "key INT, value LONG", [(1, value) for value in values] + [(2, -4)]
    )

    result = (
        exact_percentiles(df, ["key"], "value", low=1, median=50, high=95)
        .orderBy("key")
        .collect()
    )

    assert result == [
        (1, *(values[math.ceil(percent * 201 / 100) - 1] for percent in (1, 50, 95))),
        (2, -4, -4, -4),
    ]


@pytest.mark.parametrize(
    "weights", [[50], [0, 0, 0], [1, 2, 30, 4, 0, 0, 6, 7, 1, 1, 9], [11] * 16]
)
def test_bisection_matches_recursive_reference(spark, weights):
    def split_segment(start, end):
        if end - start == 1 or sum(weights[start:end]) <= 10:
            return [(start, end - start)]
        return split_segment(start, (start + end) // 2) + split_segment(
            (start + end) // 2, end
        )

    items = table(spark, "position LONG, weight LONG", enumerate(weights))
    tree = build_bisection_tree(
        items, len(weights), first=F.min("position"), weight=F.sum("weight")
    )

    assert sorted(
        select_leaf_segments(tree, "weight", lit(10))
        .select("first", "length")
        .collect()
    ) == split_segment(0, len(weights))


def test_lookup_join_splits_skewed_key_against_aggregated_table(spark):
    skewed_df = spark.range(60_000, numPartitions=6).selectExpr(
        "id", "if(id % 2 = 0, 0, id) AS key"
    )
    counts_df = skewed_df.groupBy("key").count()
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.shuffle.partitions": "64",
    }
    with settings(spark, skew_join_conf):
        joined_df = (
            lookup_join(skewed_df, counts_df, ["key"])
            .groupBy("key")
            .agg(F.sum("id"), F.max("count").alias("size"))
        )
        assert max(row.size for row in joined_df.collect()) == 30_000

    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((299, leaf) for leaf in range(200, 299)),
        (500, 500),
    ]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(70)]

    result = connected_components(table(spark, "src INT, dst INT", edges)).collect()

    assert sorted(result) == sorted(
        (node, min_node)
        for node, min_node in plain.components(edges).items()
        if node != min_node
    )


def test_nearest_sources_handles_chains_cycles_and_ties(spark):
    chain = [(node, node + 1) for node in range(1000, 3000)]
    unreachable_branches = [(-node, node) for node in range(1000, 3000)]
    unreachable_cycle = [(50, 51), (51, 52), (52, 50), (52, 2500)]
    cyclic_subgraph = [
        (1, 3),
        (2, 3),
        (3, 4),
        (4, 3),
        (4, 1),
        (4, 1000),
        (2, 5),
        (5, 6),
        (6, 2000),
        (7, 7),
        (3000, 1500),
    ]
    edges = chain + unreachable_branches + unreachable_cycle + cyclic_subgraph
    sources = [1, 2, 9]

    result = find_nearest_sources(
        table(spark, "src INT, dst INT", edges), table(spark, "node INT", zip(sources))
    )

    assert {
        node: (hops, source) for node, hops, source in result.collect()
    } == plain.nearest(edges, sources)


def test_each_iteration_over_converging_paths_materializes_only_its_frontier(
    spark, monkeypatch
):
    frontiers = []
    monkeypatch.setattr(
        paths, "measure", lambda df: frontiers.append(measure(df)) or frontiers[-1]
    )
    edges = [
        (2 * level + i, 2 * level + 2 + j)
        for level in range(9)
        for i in (0, 1)
        for j in (0, 1)
    ]
    edges.append((19, 2))

    result = find_nearest_sources(
        table(spark, "src INT, dst INT", edges), table(spark, "node INT", [(0,), (1,)])
    )

    assert sorted(result.collect()) == [
        (node, node // 2, int(node == 1)) for node in range(20)
    ]
    assert [frontier.row_count for frontier in frontiers] == [2] * 10 + [0]


def test_page_rank_redistributes_dangling_node_scores(spark):
    weights = {(1, 2): 3, (1, 3): 1, (2, 3): 1, (4, 1): 2}

    result = page_rank(
        table(
            spark,
            "src INT, dst INT, weight LONG",
            [(*e, w) for e, w in weights.items()],
        ),
        3,
        0.85,
    )

    assert dict(result.select("node", "score").collect()) == pytest.approx(
        plain.page_rank(weights, 3)
    )
