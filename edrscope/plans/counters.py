"""The gateways' own byte counters: against the log, completed, and searched for lasting changes.

``counters`` has period_start, ggsn_ip, card, uplink_bytes and downlink_bytes, one row a reading.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edrscope.functions.measures import DOWN, UP
from edrscope.functions.time import hour_start, utc_date
from edrscope.operators.dedup import received_once

_COUNTED = ("uplink_bytes", "downlink_bytes")


def _bytes(*columns: str) -> Column:
    """Sum of byte columns; null and negative values count as 0."""
    up, down = (F.greatest(F.coalesce(c, F.lit(0)), F.lit(0)) for c in columns)
    return up + down


def counter_reconciliation(log: DataFrame, counters: DataFrame) -> DataFrame:
    """Bytes of the log and of the counters per gateway address and UTC hour.

    Readings and records are stacked and added up together, so neither multiplies the other and
    hours known to one side only stay. A record counts once, as first received.
    """
    none = F.lit(0).cast("long")
    read = counters.where("period_start is not null and ggsn_ip is not null").select(
        "ggsn_ip",
        hour_start("period_start").alias("hour_start"),
        F.lit(1).cast("long").alias("readings"),
        F.when(F.col("uplink_bytes").isNull() | F.col("downlink_bytes").isNull(), 1).otherwise(0).cast("long").alias("incomplete_readings"),
        _bytes(*_COUNTED).alias("counted_bytes"),
        none.alias("records"),
        none.alias("logged_bytes"),
    )
    logged = received_once(log, "event_time", "ggsn_ip", UP, DOWN).where("event_time is not null and ggsn_ip is not null").select(
        "ggsn_ip",
        hour_start("event_time").alias("hour_start"),
        none.alias("readings"),
        none.alias("incomplete_readings"),
        none.alias("counted_bytes"),
        F.lit(1).cast("long").alias("records"),
        _bytes(UP, DOWN).alias("logged_bytes"),
    )
    both = read.unionByName(logged)
    sums = both.groupBy("ggsn_ip", "hour_start").agg(*[F.sum(c).alias(c) for c in both.columns[2:]])
    return sums.withColumn("logged_pct", F.try_divide(F.col("logged_bytes") * F.lit(100.0), F.col("counted_bytes").cast("double")))


def counter_gap_filling(counters: DataFrame) -> DataFrame:
    """Every line's readings on the complete time grid, with estimates for those that are missing.

    A line is a card of a gateway address. A missing value lies between the line's nearest values
    before and after it, in proportion to time; before the first or after the last it equals that.
    A line that never reports a direction gets 0 for it.
    """
    line = ["ggsn_ip", "card"]
    read = counters.dropna(subset=["period_start", *line]).groupBy(*line, "period_start").agg(*[F.sum(c).alias(c) for c in _COUNTED])
    day = utc_date("period_start").alias("day")
    times = read.select(day, "period_start").distinct()
    spans = read.groupBy(*line).agg(F.min("period_start").alias("first"), F.max("period_start").alias("last"))
    days = spans.withColumn("day", F.explode(F.sequence(utc_date("first"), utc_date("last"))))
    grid = days.join(times, "day").where("period_start between first and last").select(*line, "period_start")
    rows = grid.join(read, [*line, "period_start"], "left").withColumn("at", F.unix_micros("period_start"))
    # Both directions as running values: a frame up to the end of a line is read anew for every row.
    before, after = (
        Window.partitionBy(*line).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
        for order in (F.asc("period_start"), F.desc("period_start"))
    )

    def filled(column: str) -> Column:
        known = F.when(F.col(column).isNotNull(), F.struct(F.col("at").alias("at"), F.col(column).cast("double").alias("value")))
        earlier, later = (F.last(known, ignorenulls=True).over(side) for side in (before, after))
        share = (F.col("at") - earlier["at"]) / (later["at"] - earlier["at"])
        between = F.when(later["at"] > earlier["at"], earlier["value"] + share * (later["value"] - earlier["value"]))
        estimate = F.coalesce(between, earlier["value"], later["value"], F.lit(0.0))
        return F.coalesce(column, F.greatest(F.round(estimate), F.lit(0.0)).cast("long"))

    return rows.select(
        *line,
        "period_start",
        *[filled(c).alias(c) for c in _COUNTED],
        *[F.col(c).isNull().alias(c.replace("bytes", "estimated")) for c in _COUNTED],
    )


def cheapest_periods(levels: np.ndarray, penalty: float) -> list[tuple[int, int]]:
    """Consecutive (start, end) with the least sum of squared distances from their means, plus ``penalty`` each."""
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (levels, levels**2))
    cost, start = np.zeros(len(levels) + 1), np.zeros(len(levels) + 1, int)
    for end in range(1, len(levels) + 1):
        begin = np.arange(end)
        spread = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (end - begin)
        total = cost[:end] + np.maximum(spread, 0) + penalty
        start[end], cost[end] = total.argmin(), total.min()
    periods, end = [], len(levels)
    while end:
        periods.append((int(start[end]), end))
        end = int(start[end])
    return periods[::-1]


def gateway_level_shifts(counters: DataFrame, penalty: float = 0.01) -> DataFrame:
    """Periods in which each gateway address's share of all traffic kept its level.

    The level of a day is the logarithm of the share. One task cuts the days of one address.
    """
    read = counters.where("period_start is not null and ggsn_ip is not null")
    daily = read.groupBy("ggsn_ip", utc_date("period_start").alias("date")).agg(F.sum(_bytes(*_COUNTED)).alias("bytes")).where("bytes > 0")
    totals = daily.groupBy("date").agg(F.sum("bytes").alias("all_bytes"))
    levels = daily.join(totals, "date").select("ggsn_ip", "date", F.log(F.col("bytes") / F.col("all_bytes")).alias("level"))

    def cut(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("date")
        level, date = days["level"].to_numpy(), days["date"].to_numpy()
        periods = cheapest_periods(level, penalty)
        mean = np.array([level[a:b].mean() for a, b in periods])
        return pd.DataFrame(
            {
                "ggsn_ip": days["ggsn_ip"].iloc[0],
                "first_date": [date[a] for a, _ in periods],
                "last_date": [date[b - 1] for _, b in periods],
                "days": [b - a for a, b in periods],
                "share_pct": 100 * np.exp(mean),
                "change_pct": [None, *(100 * np.expm1(np.diff(mean)))],
            }
        )

    schema = "ggsn_ip string, first_date date, last_date date, days long, share_pct double, change_pct double"
    return levels.groupBy("ggsn_ip").applyInPandas(cut, schema)
