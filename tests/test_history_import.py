"""Test that history imports shuffle each wide row once and merges do not rewrite unchanged rows."""

from __future__ import annotations

import json

from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from ledgerloom.operators.sieve import build_bloom_filter
from ledgerloom.plans.broadcast import BROADCAST_LIMIT_KEY, measure
from ledgerloom.relational.store import HistoryStore
from ledgerloom.sources.history import History
from ledgerloom.sources.keyed_table import KeyedTable
from tests.support.plans import get_physical_plan, capture_write_plans, shuffles
from tests.support.rows import stored, text_id
from tests.support.settings import settings


def summed(rows):
    return rows.groupBy("id").agg(F.sum("total").alias("total"))


def test_import_shuffles_outputs_and_utxos_once(
    spark, folder_of, tmp_path, monkeypatch
):
    outputs = [
        stored(i << 15, tx_id=text_id(i), output_index=0, type="coin") for i in range(6)
    ]
    store = HistoryStore(spark, str(tmp_path))
    plans = capture_write_plans(monkeypatch)
    history = History.read(spark, folder_of(hist_outputs=outputs * 2))

    store.import_history(history, tables=["outputs"])

    (utxo_plan,) = (plan for folder, plan in plans.items() if "/utxos/" in folder)
    assert (shuffles(plans[f"{tmp_path}/outputs"]), shuffles(utxo_plan)) == (1, 1)
    store.import_history(history, tables=["outputs"])
    cursors = [
        row.cursor for row in store.read("outputs").orderBy("block_height").collect()
    ]
    assert (cursors, store.utxos.read().count()) == (
        [f"{i << 15}-0-0" for i in range(6)],
        6,
    )


def test_bloom_filter_keeps_all_keys_with_few_false_positives_and_no_shuffle(spark):
    df = spark.range(-20_000, 20_000)

    candidates_df = build_bloom_filter(measure(df.filter("id % 10 = 0")), ["id"])(df)

    candidate_ids = [row.id for row in candidates_df.collect()]
    assert set(range(-20_000, 20_000, 10)) <= set(candidate_ids)
    assert len(set(candidate_ids)) == len(candidate_ids) < 6500
    assert shuffles(get_physical_plan(candidates_df)) == 0


def test_merge_above_broadcast_limit_matches_keys_and_writes_only_changes(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), "id BIGINT, total BIGINT", ["id"])
    table.merge(spark.range(1000).withColumn("total", lit(1)), summed)

    with settings(
        spark, {BROADCAST_LIMIT_KEY: "2400", "spark.sql.shuffle.partitions": "3"}
    ):
        table.merge(spark.range(500, 1100).selectExpr("id", "id % 2 AS total"), summed)
        assert (
            table.matching(
                measure(spark.range(900, 1200).selectExpr("INT(id) AS id"))
            ).count()
            == 200
        )

    assert dict(table.read().collect()) == {
        key: (key < 1000) + (key >= 500) * (key % 2) for key in range(1100)
    }
    assert (
        sum(
            spark.read.parquet(str(update)).count()
            for update in tmp_path.glob("update-*")
        )
        == 1000 + 250 + 100
    )


def test_table_keeps_bucketing_when_manifest_has_no_hash_flag(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id BIGINT, total BIGINT", ["id"])
    table.upsert(spark.range(50).withColumn("total", lit(1)))
    manifest = json.loads((tmp_path / "_current.json").read_text())
    del manifest["shuffle_hashed"]
    (tmp_path / "_current.json").write_text(json.dumps(manifest))

    table.merge(spark.range(3).withColumn("total", lit(1)), summed)

    assert sorted(table.read().collect()) == [(key, 1 + (key < 3)) for key in range(50)]
