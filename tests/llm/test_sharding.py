import zlib

from callgrid.llm import sharding


def test_shards_are_even_and_places_gapless(spark, tmp_path):
    docs = [(i, "ü" * (i * 37 % 400), 1) for i in range(3000)] + [(None, None, 1), (None, "", 1), (5, "a", 1), (5, "a", 1)]
    spark.createDataFrame(docs, "doc_id long, text string, size int").write.parquet(f"{tmp_path}/documents.parquet")
    rows = sharding.sharded_documents(spark, str(tmp_path)).collect()
    own = lambda t: ((t or "").encode(), len((t or "").encode()) + 8)
    assert sorted((r.doc_id or -1, r.size, r.text_crc32) for r in rows) == sorted((i or -1, own(t)[1], zlib.crc32(own(t)[0])) for i, t, _ in docs)
    shards = [[r for r in rows if r.shard == s] for s in range(24)]
    loads = [sum(r.size for r in own) for own in shards]
    assert max(loads) < 1.01 * min(loads) and sum(map(len, shards)) == len(docs)
    assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in shards)


def test_new_shard_takes_slots_only_into_itself(spark, tmp_path):
    slots = spark.range(500).selectExpr("cast(id as int) virtual_slot", "100 + id % 7 as bytes", "id % 3 as records")
    sharding.store_map(sharding.assign_slots(slots, 4), str(tmp_path), 1)
    sharding.store_map(sharding.add_shard(sharding.load_map(spark, str(tmp_path), 1), 4), str(tmp_path), 2)
    old, new = ({r.virtual_slot: r for r in sharding.load_map(spark, str(tmp_path), v).collect()} for v in (1, 2))
    assert old.keys() == new.keys() and all(new[s].shard in (old[s].shard, 4) for s in old)
    loads = [sum(r.bytes for r in new.values() if r.shard == s) for s in range(5)]
    assert max(loads) < 1.1 * min(loads)


def test_empty_table(spark):
    records = sharding.size_records(spark.createDataFrame([], "doc_id long, text string"))
    assert sharding.place_records(records, sharding.assign_slots(sharding.weigh_slots(records))).count() == 0


def test_repeated_rows_and_long_texts_spread(spark, tmp_path):
    docs = [(7, "same") for _ in range(4000)] + [(i, "x" * 300_000) for i in range(24)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = sharding.sharded_documents(spark, str(tmp_path)).collect()
    copies = [sum(r.doc_id == 7 and r.size == 12 for r in rows if r.shard == s) for s in range(24)]
    assert len(rows) == len(docs) and max(sum(r.size for r in rows if r.shard == s) for s in range(24)) < 610_000
    assert len({r.virtual_slot for r in rows if r.size == 12}) > 2000 and sum(copies) == 4000
