"""Shards, slots and growth."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from farelens.llm import sharding


def test_slots_have_no_gaps(spark):
    rows = spark.range(3000).select(F.when(F.col("id") % 50 > 0, F.col("id")).alias("doc_id"), F.lit("old").alias("slot"))
    slots = defaultdict(list)
    for r in sharding.shard_rows(rows, "doc_id", sharding.even_tree()).collect():
        slots[r["shard"]].append(r["slot"])
    assert sorted(slots) == list(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_a_new_shard_takes_rows_only_into_itself(spark):
    tree = sharding.even_tree()
    bigger = sharding.add_shard(tree, 8)
    key = F.col("id")
    rows = spark.range(20_000).select(sharding.shard_for(key, tree).alias("a"), sharding.shard_for(key, bigger).alias("b"),
                                      sharding.shard_for(key, sharding.add_shard(bigger, 9, 2.0)).alias("c")).collect()
    assert all(r["b"] in (r["a"], 8) and r["c"] in (r["b"], 9) for r in rows)
    assert all(2300 < n < 2700 for n in Counter(r["a"] for r in rows).values())
    assert 2000 < sum(r["b"] == 8 for r in rows) < 2450


def test_a_changed_weight_moves_rows_only_on_its_way(spark):
    tree = sharding.even_tree()
    tree["region0"]["rack0"][1] = 0.0
    moved = spark.range(8000).select(sharding.shard_for(F.col("id"), sharding.even_tree()).alias("a"),
                                     sharding.shard_for(F.col("id"), tree).alias("b")).where("a <> b").collect()
    # Region 0 lost weight, so rows leave it or move inside it; none moves inside region 1.
    assert moved and all(r["a"] < 4 and r["b"] != 1 for r in moved)
