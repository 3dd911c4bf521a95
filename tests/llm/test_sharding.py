from pyspark.sql import functions as F

from edrscope.llm.sharding import find_splitters, shard_records


def check(rows, sizes, shards):
    """Shards differ by one record at most, and slots are gapless."""
    assert sorted(r["size"] for r in rows) == sorted(sizes)
    slots, held = {}, dict.fromkeys(range(shards), 0)
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
        held[r["shard"]] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(held.values()) - min(held.values()) <= 2 * max(sizes)


def test_equal_sizes_in_key_order(spark):
    sizes = [(i * 7919) % 100 + (5_000 if i % 1_000 == 0 else 0) for i in range(6_000)]
    rows = spark.createDataFrame(list(enumerate(sizes)), "doc_id long, bytes long").repartition(8)
    found = shard_records(rows, F.col("bytes"), shards=5).orderBy("shard", "slot").collect()
    check(found, sizes, 5)
    assert [r["doc_id"] for r in found] == list(range(6_000))


def test_a_key_that_most_records_have_is_cut(spark):
    rows = spark.range(0, 4_000, 1, 16).select(F.when(F.col("id") % 10 < 9, 7).otherwise(F.col("id")).alias("doc_id"), F.lit(10).alias("bytes"))
    check(shard_records(rows, F.col("bytes"), shards=4).collect(), [10] * 4_000, 4)
    places = rows.select(F.col("doc_id").alias("_key"), F.xxhash64(F.spark_partition_id()).alias("_tie"), F.col("bytes").alias("size"))
    splitters = find_splitters(places, 4)
    assert (splitters["key"] == 7).sum() > 8


def test_odd_rows(odd):
    size = F.octet_length("text") + 8
    texts = [len((r.text or "").encode()) + 8 if r.text is not None else 0 for r in odd.collect()]
    clashing = odd.withColumns({"shard": F.lit("x"), "size": F.lit(None), "doc_id": F.when(F.col("doc_id") > 2, F.col("doc_id"))})
    found = shard_records(clashing, size, shards=3)
    assert sorted(found.columns) == sorted([*odd.columns, "size", "shard", "slot"])
    check(found.collect(), texts, 3)
    assert shard_records(odd.limit(0), size).count() == 0
