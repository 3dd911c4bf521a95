"""The sliced rank equals a plain window rank, whatever the slicing, ties and nulls."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from edrscope.operators.ranking import rank_in_group


@pytest.mark.parametrize("seed, slices", [(1, 3), (2, 7), (3, 16)])
def test_sliced_rank_matches_window_rank(spark, seed, slices):
    # Made-up totals for the test, heavy on ties and nulls.
    rnd = random.Random(seed)
    rows = []
    for i in range(3000):
        hour = rnd.choice([None, 0, 1, 1, 1, 1, 2])
        total = None if rnd.random() < 0.05 else rnd.choice([5, 5, 5, 7, 9, 100, rnd.randint(0, 50)])
        rows.append((hour, f"s{i % 400}", total))
    df = spark.createDataFrame(rows, "hour int, name string, total bigint")
    got = rank_in_group(df, ["hour"], "total", partitions=slices)
    want = df.withColumn(
        "rank", F.rank().over(Window.partitionBy("hour").orderBy(F.col("total").desc_nulls_last()))
    )
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_one_hot_group_is_spread_over_many_slices(spark):
    # Made-up data: every row in one group, the case a window partitioned by the key puts in
    # a single task.
    df = spark.range(20000).select(F.lit(7).alias("hour"), (F.col("id") % 997).alias("total"))
    order = [F.col("hour").asc_nulls_first(), F.col("total").desc_nulls_last()]
    slices = df.repartitionByRange(8, *order).select(F.spark_partition_id().alias("s")).distinct().count()
    assert slices >= 6
    ranked = rank_in_group(df, ["hour"], "total", partitions=8)
    top = ranked.where(F.col("rank") <= 21).select("total", "rank").distinct().orderBy("rank").collect()
    assert [(r["total"], r["rank"]) for r in top] == [(996, 1), (995, 21)]
