"""Officers with more arrests than chance explains, corrected for testing every officer."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopaudit.functions.stats import count_true
from stopaudit.sources.stops import distinct_stops

#: The least p-value told, and chances so small that leaving them out does not change it.
LEAST_P, NOTHING = 1e-9, 1e-30


def arrests_by_chance(stops: int, arrests: int, own: int) -> tuple[int, np.ndarray]:
    """Chances of each number of arrests among ``own`` of ``stops`` stops, ``arrests`` of which are dealt at random.

    Returns the first number whose chance is told, and the chances from there on. They are built outwards from the most
    likely number by the ratio of neighbours, as far as they matter.
    """
    low, high = max(0, own + arrests - stops), min(own, arrests)
    top = min(high, max(low, (own + 1) * (arrests + 1) // (stops + 2)))
    reach = int(20 * np.sqrt(own * (arrests / stops))) + 60
    low, high = max(low, top - reach), min(high, top + reach)
    k = np.arange(low, high, dtype=np.float64)
    ratio = (arrests - k) * (own - k) / ((k + 1) * (stops - arrests - own + k + 1))
    up, down = np.cumprod(ratio[top - low:]), np.cumprod(1 / ratio[:top - low][::-1])[::-1]
    chances = np.concatenate([down, [1.0], up])
    return low, chances / chances.sum()


def chance_of_as_many(kinds: list[dict], observed: int) -> float:
    """The chance of at least ``observed`` arrests over independent kinds of stops (n of ``own``, N ``stops``, K ``arrests``)."""
    if not observed:
        return 1.0
    first, total = 0, np.ones(1)
    for x in kinds:
        if x["arrests"]:
            start, chances = arrests_by_chance(x["stops"], x["arrests"], x["own"])
            total = np.convolve(total, chances)
            told = np.flatnonzero(total > NOTHING)
            first, total = first + start + int(told[0]), total[told[0]:told[-1] + 1]
    return float(min(1.0, total[max(0, observed - first):].sum()))


def adjusted_p_values(tests: DataFrame, steps: int = 200) -> DataFrame:
    """Add adjusted_p (Benjamini-Hochberg) to rows with a p_value above 0 and up to 1.

    Equal p-values are counted first. Ranks and minima are then found in ranges of p-values of equal width in their
    logarithm, and between these ranges, so that no task holds all rows.
    """
    values = tests.groupBy("p_value").agg(F.count(F.lit(1)).alias("n")).withColumn("part", F.floor(F.log("p_value") * steps))
    parts = values.groupBy("part").agg(F.sum("n").alias("n"))  # a few thousand rows
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"), F.sum("n").over(Window.partitionBy()).alias("all"))
    ranked = values.join(parts, "part").withColumn("rank", F.col("before") + F.sum("n").over(Window.partitionBy("part").orderBy("p_value")))
    ranked = ranked.withColumn("least", F.min(F.col("all") * F.col("p_value") / F.col("rank")).over(Window.partitionBy("part").orderBy(F.desc("p_value"))))
    above = ranked.groupBy("part").agg(F.min("least").alias("least"))
    above = above.select("part", F.min("least").over(Window.orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)).alias("above"))
    return tests.join(ranked.join(above, "part").select("p_value", F.least("least", "above").alias("adjusted_p")), "p_value")


def standout_officers(stops: DataFrame, level: float = 0.05) -> DataFrame:
    """Each officer's arrests, those expected on the same kinds of stops, and whether the excess is beyond chance.

    A kind of stop shares city, year and reason (null is a reason). By chance, a kind's arrests fall on any of its stops. The
    p-value is exact; ``stands_out`` keeps the share of officers named by chance alone below ``level``. Stops without officer or
    with an unknown arrest are left out. Only sums for each officer and kind are gathered, so busy officers and common kinds cost no more than others.
    """
    kind = ("city", "year", "reason_for_stop")
    known = stops.filter("officer_id is not null and arrested is not null").select("stop_id", "officer_id", "arrested", *kind)
    own = distinct_stops(known).groupBy("officer_id", *kind).agg(F.count(F.lit(1)).alias("own"), count_true(F.col("arrested")).cast("long").alias("own_arrests"))
    alike = Window.partitionBy(*kind)
    dealt = own.select("officer_id", "own", "own_arrests", F.sum("own").over(alike).alias("stops"), F.sum("own_arrests").over(alike).alias("arrests"))

    @F.arrow_udf("double")
    def p_value(kinds: pa.Array, observed: pa.Array) -> pa.Array:
        return pa.array((chance_of_as_many(x, y) for x, y in zip(kinds.to_pylist(), observed.to_pylist())), pa.float64())

    officers = dealt.groupBy("officer_id").agg(
        F.sum("own").alias("stops"), F.sum("own_arrests").alias("arrests"), F.sum(F.col("own") * F.col("arrests") / F.col("stops")).alias("expected_arrests"),
        F.sort_array(F.collect_list(F.struct("stops", "arrests", "own"))).alias("kinds"))
    tested = officers.withColumn("p_value", F.greatest(p_value("kinds", "arrests"), F.lit(LEAST_P))).drop("kinds")
    return adjusted_p_values(tested).select("officer_id", "stops", "arrests", "expected_arrests", "p_value", "adjusted_p", (F.col("adjusted_p") <= level).alias("stands_out"))
