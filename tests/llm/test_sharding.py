"""Virtual-slot sharding: balance, numbering and the slot map."""

import zlib
from collections import defaultdict

import pytest

from cuadra.llm.sharding import balanced_owners, shard_by_slots
from cuadra.sources.warehouse import Warehouse

# Invented texts: nulls, repeats, one common text and one very long text.
ROWS = [(i, None if i % 17 == 0 else "same" if i % 3 == 0 else f"é{i}" * (i % 50)) for i in range(2000)] + [(5000, "x" * 4000)]


def test_shards_are_near_equal_and_numbered_without_gaps(spark):
    table = spark.createDataFrame([(i, t, 0) for i, t in ROWS], "doc_id long, text string, shard int")
    assigned, versions = shard_by_slots(table, shards=4)
    rows, texts = assigned.collect(), dict(ROWS)
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    load, positions = defaultdict(int), defaultdict(list)
    for r in rows:
        text = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 1, zlib.crc32(text))
        load[r.shard] += r.size
        positions[r.shard].append(r.position)
    assert len(load) == 4 and max(load.values()) - min(load.values()) <= 0.01 * sum(load.values()) / 4
    assert all(sorted(p) == list(range(len(p))) for p in positions.values())
    owner = {r.virtual_slot: r.shard for r in versions.where("version = 1").collect()}
    assert all(owner[r.virtual_slot] == r.shard for r in rows)


def test_text_above_a_fair_share_is_spread(spark):
    table = spark.range(900).selectExpr("id as doc_id", "if(id % 3 < 2, 'common text', string(id)) as text")
    load = {r.shard: r.b for r in shard_by_slots(table, shards=4)[0].groupBy("shard").agg({"size": "sum"}).toDF("shard", "b").collect()}
    assert max(load.values()) <= 1.05 * min(load.values())


def test_empty_table_and_equal_slots(spark):
    assigned, versions = shard_by_slots(spark.createDataFrame([], "doc_id long, text string"), shards=3)
    assert assigned.count() == 0 and versions.count() == 2 * 4096
    assert balanced_owners([5, 5, 5, 5], [0, 0, 0, 0], 2).count(0) == 2


def test_stored_map_is_edited_not_dealt_anew(spark, tmp_path):
    maps = Warehouse(spark, str(tmp_path))

    def shard(rows, shards):
        table = spark.range(rows).selectExpr("id as doc_id", "repeat(string(id), 5) as text")
        assigned, versions = shard_by_slots(table, shards, virtual_slots=256, maps=maps)
        found = assigned.select("doc_id", "shard", "size").collect()
        load = defaultdict(int)
        for r in found:
            load[r.shard] += r.size
        assert len(load) == shards and max(load.values()) <= 1.02 * min(load.values())
        return {r.doc_id: r.shard for r in found}, versions.agg({"version": "max"}).first()[0]

    first, version = shard(4000, 4)
    assert version == 1
    grown, version = shard(5000, 4)
    assert version == 2 and sum(grown[i] != s for i, s in first.items()) < 0.2 * len(first)
    wider, version = shard(5000, 5)
    assert version == 3 and sum(wider[i] != s for i, s in grown.items()) < 0.4 * len(grown)
    fewer, version = shard(5000, 3)
    assert version == 4 and sum(fewer[i] != s for i, s in wider.items() if s < 3) < 0.4 * len(wider)
    with pytest.raises(ValueError):
        shard_by_slots(spark.range(3).selectExpr("id as doc_id", "'x' as text"), 4, virtual_slots=128, maps=maps)
