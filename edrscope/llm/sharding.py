"""Dealing records into shards of near equal size, in key order, by sampled splitters.

Keys are sampled in proportion to the size of their records. Quantiles of the sample cut the keys
into ranges, of which every shard gets several; ranges that turn out to hold too much are sampled
and cut again. One task orders each range and adds up its sizes, and the totals of the ranges
before it tell to which shard each record belongs. Shards thus differ by one record at most.

Records with equal keys are ordered by the partition they are read from, so a key that a large
share of all records has is cut like any other. Null keys come first; null and negative sizes count
as 0. Repeated rows are kept, each in a place of its own. An empty table gives no rows. Columns
named ``size``, ``shard`` or ``slot`` are replaced.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edrscope.llm.staging import staged

RANGE_SIZE = 1 << 30  # largest aim for a range; a task sorts one range at a time
_RANGES = 8  # ranges for each shard, at least
_SAMPLES = 16  # keys drawn for each range
_PLACE = np.dtype([("key", "i8"), ("tie", "i8")])


def shard_records(records: DataFrame, size: Column, key: Column | str = "doc_id", shards: int = 24) -> DataFrame:
    """``records`` with ``size``, ``shard`` (from 0) and ``slot``, the gapless place in the shard.

    ``key`` is a number. The rows are written once to the shared folder and read from there.
    """
    key = F.col(key) if isinstance(key, str) else key
    rows = records.withColumns(
        {
            "size": F.greatest(F.coalesce(size, F.lit(0)), F.lit(0)).cast("long"),
            "_key": F.coalesce(key.cast("long"), F.lit(-(1 << 63))),
            "_tie": F.xxhash64(F.spark_partition_id()),
        }
    )
    number = _range_number(find_splitters(staged(rows.select("_key", "_tie", "size")), shards))
    order = Window.partitionBy("_range").orderBy("_key", "_tie")
    ranged = staged(
        rows.withColumn("_range", number("_key", "_tie"))
        .withColumns({"_bytes": F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)), "_row": F.row_number().over(order)})
        .drop("_key", "_tie")
    )
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row a range
    totals = ranged.groupBy("_range").agg(F.sum("size").alias("held"), F.count("*").alias("rows"))
    starts = totals.select(
        "_range",
        F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("_bytes_before"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("_rows_before"),
        F.greatest(F.sum("held").over(Window.partitionBy()), F.lit(1)).alias("_total"),
    )
    middle = F.col("_bytes_before") + F.col("_bytes") - F.col("size") / 2
    placed = ranged.join(F.broadcast(starts), "_range").withColumns(
        {
            "shard": F.least(F.floor(middle / F.col("_total") * shards), F.lit(shards - 1)).cast("int"),
            "_row": F.col("_rows_before") + F.col("_row"),
        }
    )
    firsts = placed.groupBy("shard").agg(F.min("_row").alias("_first"))
    kept = [c for c in records.columns if c not in ("size", "shard", "slot")]
    return placed.join(F.broadcast(firsts), "shard").select(*kept, "size", "shard", (F.col("_row") - F.col("_first")).alias("slot"))


def find_splitters(places: DataFrame, shards: int) -> np.ndarray:
    """Sorted first places of all ranges but the lowest, for rows (_key, _tie, size).

    Ranges of more than twice the size aimed at are cut again until only single places are left
    that hold as much. The sample in the driver has 16 keys for each range, 24 bytes each.
    """
    splitters = np.array([], _PLACE)
    held = {0: places.agg(F.sum("size")).first()[0] or 0}
    aim = max(min(RANGE_SIZE, held[0] / (_RANGES * shards)), 1)
    while overfull := {r: total for r, total in held.items() if total > 2 * aim}:
        share = F.col("size") * (_SAMPLES / aim)
        number = _range_number(splitters)("_key", "_tie") if len(splitters) else F.lit(0)
        weights = F.greatest(share, F.lit(1.0)).alias("weight")
        drawn = places.filter(F.rand() < share).select(number.alias("range"), "_key", "_tie", weights)
        sample = drawn.filter(F.col("range").isin(list(overfull))).toPandas()
        cuts = [splitters]
        for overfull_range, part in sample.sort_values(["_key", "_tie"]).groupby("range"):
            parts = int(np.ceil(overfull[overfull_range] / aim))
            reached = np.cumsum(part["weight"].to_numpy())
            chosen = part.iloc[np.searchsorted(reached, reached[-1] * np.arange(1, parts) / parts)]
            cuts.append(_places(chosen["_key"].to_numpy(), chosen["_tie"].to_numpy()))
        found = np.unique(np.concatenate(cuts))
        if len(found) == len(splitters):
            break
        splitters = found
        counted = places.groupBy(_range_number(splitters)("_key", "_tie").alias("range")).agg(F.sum("size").alias("held"))
        held = {r["range"]: r["held"] for r in counted.collect()}
    return splitters


def _places(keys: np.ndarray, ties: np.ndarray) -> np.ndarray:
    places = np.empty(len(keys), _PLACE)
    places["key"], places["tie"] = keys, ties
    return places


def _range_number(splitters: np.ndarray):
    """Function of key and tie columns: how many splitters are not above them."""

    @F.arrow_udf("int")
    def number(keys: pa.Array, ties: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(splitters, _places(keys.to_numpy(), ties.to_numpy()), "right").astype("i4"))

    return number
