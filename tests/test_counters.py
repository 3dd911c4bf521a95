"""Counter series: estimates against hidden readings, and cuts against all possible ones."""

from datetime import date, datetime, timedelta
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from edrscope.plans.counters import cheapest_periods, counter_gap_filling, gateway_level_shifts

SCHEMA = "period_start timestamp, ggsn_ip string, card int, uplink_bytes long, downlink_bytes long"


def test_hidden_readings_are_estimated_better_than_by_the_mean(spark, data_root):
    counters = spark.read.parquet(f"{data_root}/sf0.001/gateway_counters.parquet")
    hide = F.pmod(F.xxhash64("reading_id"), F.lit(100)) == 0
    line = ["ggsn_ip", "card"]
    hidden = counters.where(hide).dropna().select(*line, "period_start", F.col("uplink_bytes").alias("up"), F.col("downlink_bytes").alias("down"))
    filled = counter_gap_filling(counters.where(~hide))
    means = counters.where(~hide).groupBy(*line).agg(F.avg("uplink_bytes").alias("mean_up"), F.avg("downlink_bytes").alias("mean_down"))
    rows = filled.where("uplink_estimated and downlink_estimated").join(hidden, [*line, "period_start"]).join(means, line)
    error = {f"{e}{c}": F.sum(F.abs(F.col(v) - F.col(c))) for c, v in (("up", "uplink_bytes"), ("down", "downlink_bytes")) for e, v in (("own_", v), ("mean_", f"mean_{c}"))}
    found = rows.agg(F.count("*").alias("n"), *[e.alias(n) for n, e in error.items()]).first()
    assert found.n > 100
    assert found.own_up < 2 / 3 * found.mean_up and found.own_down < 2 / 3 * found.mean_down


def test_gaps_by_hand(spark):
    hours = [datetime(2026, 3, 1, h) for h in range(5)]
    rows = [(hours[0], "a", 1, 10, None), (hours[0], "a", 1, 5, None), (hours[3], "a", 1, 45, None), (hours[1], "b", 1, 1, 7), (hours[2], "b", 1, None, 9), (None, "a", 1, 9, 9), (hours[4], None, 1, 9, 9)]
    found = counter_gap_filling(spark.createDataFrame(rows, SCHEMA)).where("ggsn_ip = 'a'").orderBy("period_start").collect()
    assert [(r.uplink_bytes, r.uplink_estimated, r.downlink_bytes, r.downlink_estimated) for r in found] == [
        (15, False, 0, True), (25, True, 0, True), (35, True, 0, True), (45, False, 0, True)]


def test_long_lines_are_filled_by_running_values(spark):
    # A frame from a row to the end of its line costs the square of the line's length.
    plan = counter_gap_filling(spark.createDataFrame([], SCHEMA))._jdf.queryExecution().optimizedPlan().toString()
    assert "unboundedpreceding$()" in plan and "unboundedfollowing$()" not in plan


def test_cuts_are_the_cheapest():
    draw = np.random.default_rng(3)
    for n in (1, 2, 7, 10):
        levels = np.round(draw.normal(size=n), 1)

        def cost(cuts, levels=levels, n=n):
            edges = [0, *cuts, n]
            return sum(((levels[a:b] - levels[a:b].mean()) ** 2).sum() + 0.3 for a, b in zip(edges, edges[1:], strict=False))

        best = min(cost(c) for k in range(n) for c in combinations(range(1, n), k))
        assert np.isclose(cost([a for a, _ in cheapest_periods(levels, 0.3)][1:]), best)


def test_a_lasting_shift_is_found(spark):
    days = [datetime(2026, 3, 1) + timedelta(days=i) for i in range(10)]
    rows = [(d, ip, 0, 100 if ip == "a" or i < 6 else 300, 0) for i, d in enumerate(days) for ip in "ab"]
    found = gateway_level_shifts(spark.createDataFrame(rows, SCHEMA)).where("ggsn_ip = 'a'").orderBy("first_date").collect()
    assert [(r.first_date, r.days, round(r.share_pct, 6)) for r in found] == [(date(2026, 3, 1), 6, 50), (date(2026, 3, 7), 4, 25)]
    assert found[0].change_pct is None and round(found[1].change_pct, 6) == -50
