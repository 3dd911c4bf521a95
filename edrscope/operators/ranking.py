"""Ranking: rank within a group, top-k with ties, and multi-metric leaderboards.

Ranks follow SQL ``rank()``: 1 + the number of rows in the group with a strictly larger value,
nulls last and tied among themselves. Ties are never broken, so a top-k can hold more than k
rows. Filtering ``rank <= k`` directly above the window lets Spark insert a partial
``WindowGroupLimit`` before the shuffle, so each map task sends at most its own top-k (with
ties) per group instead of every row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edrscope.operators.joins import join_dimension
from edrscope.session import shared_dir


def _by_metric(keys: Sequence[str], metric: str) -> Window:
    return Window.partitionBy(*keys).orderBy(F.col(metric).desc_nulls_last())


def _window_rank(df: DataFrame, keys: Sequence[str], metric: str, name: str) -> DataFrame:
    return df.withColumn(name, F.rank().over(_by_metric(keys, metric)))


def rank_in_group(
    df: DataFrame,
    keys: Sequence[str],
    metric: str,
    name: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Add the rank of each row within its group of ``keys``, by ``metric`` descending.

    A window partitioned by the keys would sort each whole group in one task; with few groups
    (hours of the day) and many rows per group that caps the parallelism at the group count.
    Instead rows are range-partitioned on (keys, metric descending) into ``partitions`` slices,
    so a large group spreads over many tasks. Equal (keys, metric) pairs always fall in the same
    slice, so a row's rank is its rank within its slice plus the number of rows of its group in
    earlier slices; those counts form a small table (slices times groups) joined back. The
    sliced rows are checkpointed once, so the rank and the counts see the same slices.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key_list = list(keys)
    order = [*[F.col(k).asc_nulls_first() for k in key_list], F.col(metric).desc_nulls_last()]
    sliced = (
        df.repartitionByRange(n, *order)
        .withColumn("_slice", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local = _window_rank(sliced, ["_slice", *key_list], metric, "_local")
    counts = sliced.groupBy("_slice", *key_list).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*key_list).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_slice", *[F.col(k).alias(f"_o_{k}") for k in key_list],
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"),
    )
    cond = reduce(
        lambda a, b: a & b,
        [local["_slice"] == offsets["_slice"]] + [local[k].eqNullSafe(offsets[f"_o_{k}"]) for k in key_list],
    )
    # One row per slice and group; broadcast when its counted size allows.
    joined = join_dimension(local, offsets, cond, "inner")
    return joined.select(
        *[local[c] for c in df.columns],
        (F.col("_local") + F.col("_offset")).cast("int").alias(name),
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], metric: str, k: int, name: str = "rank"
) -> DataFrame:
    """Rows whose rank by ``metric`` within their group is at most ``k``, ties at the cut kept.

    The filter sits directly above a window rank, so Spark keeps only each map task's top-k
    (with ties) per group before the shuffle.
    """
    return _window_rank(df, keys, metric, name).where(F.col(name) <= k)


def leaderboard(
    df: DataFrame,
    keys: Sequence[str],
    item: str,
    metrics: Mapping[str, str],
    k: int,
) -> DataFrame:
    """One row per group of ``keys`` with a top-``k`` list of ``item`` for every metric.

    ``metrics`` maps each output column to the metric it ranks by. The metrics are unpivoted so
    a single rank over (keys, metric) serves all lists and the input is read once. Each list
    holds the non-null items with rank at most ``k``, ordered by rank then item; a null item
    uses up a rank but is left out. Rows with a null key are ignored.
    """
    key_list = list(keys)
    names = list(metrics)
    present = None
    for key in key_list:
        present = F.col(key).isNotNull() if present is None else present & F.col(key).isNotNull()
    base = df.where(present) if present is not None else df
    long = base.select(
        *key_list,
        item,
        *[F.col(metrics[n]).cast("bigint").alias(n) for n in names],
    ).unpivot(
        ids=[*key_list, item], values=names, variableColumnName="_metric", valueColumnName="_value"
    )
    ranked = top_k_per_group(long, [*key_list, "_metric"], "_value", k, name="_rank")
    lists = []
    for n in names:
        entry = F.when(
            (F.col("_metric") == n) & F.col(item).isNotNull(),
            F.struct(F.col("_rank").alias("r"), F.col(item).alias("i")),
        )
        lists.append(F.transform(F.sort_array(F.collect_list(entry)), lambda s: s["i"]).alias(n))
    return ranked.groupBy(*key_list).agg(*lists)
