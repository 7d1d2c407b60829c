"""Gaps in arrest rates between races, with intervals for stops that hang together by officer."""

from __future__ import annotations

from itertools import accumulate, combinations
from math import exp, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Chances that an officer is drawn at most 0, 1, 2, ... times.
POISSON = tuple(accumulate(exp(-1) / factorial(k) for k in range(10)))


def times_drawn(officer: Column, draw: Column, seed: int) -> Column:
    """How often a draw takes an officer: a Poisson number with mean 1, fixed by officer, draw and seed."""
    chance = F.pmod(F.xxhash64(officer, draw, F.lit(seed)), F.lit(1 << 52)) / F.lit(float(1 << 52))
    return sum((F.when(chance >= p, 1).otherwise(0) for p in POISSON), F.lit(0))


def race_gap_intervals(prepared: DataFrame, races: tuple[str, ...], draws: int = 2000, seed: int = 42) -> DataFrame:
    """The gap in arrest rates (percentage points) of each pair of races, per city and over all cities (city null).

    The 95% interval comes from drawing officers anew, each with all their stops, as one officer's stops are alike (Poisson
    bootstrap). Stops are first summed to a row for each officer and city; only these rows meet the draws, all in one
    aggregation. A draw counts the same for an officer in every city. Draws without stops of either race are ignored.
    """
    counts = [f"{kind}{i}" for i in range(len(races)) for kind in "na"]
    cells = [F.count_if((F.col("subject_race") == race) & (F.lit(True) if kind == "n" else F.col("arrested"))).alias(f"{kind}{i}") for i, race in enumerate(races) for kind in "na"]
    officers = prepared.filter("arrested is not null and officer_id is not null").groupBy("city", "officer_id").agg(*cells)
    drawn = officers.withColumn("draw", F.explode(F.sequence(F.lit(0), F.lit(draws))))
    times = F.when(F.col("draw") == 0, 1).otherwise(times_drawn(F.col("officer_id"), F.col("draw"), seed))  # draw 0: the stops as they are
    cities = drawn.withColumn("times", times).filter("times > 0").groupBy("city", "draw").agg(*[F.sum(F.col(c) * F.col("times")).alias(c) for c in counts])
    all_cities = cities.groupBy("draw").agg(*[F.sum(c).alias(c) for c in counts]).select(F.lit(None).cast("string").alias("city"), "draw", *counts)

    def rate(i: int) -> Column:
        return F.try_divide(F.lit(100.0) * F.col(f"a{i}"), F.col(f"n{i}"))

    pairs = F.array(*[F.struct(F.lit(races[i]).alias("race_a"), F.lit(races[j]).alias("race_b"), (rate(i) - rate(j)).alias("gap")) for i, j in combinations(range(len(races)), 2)])
    gaps = cities.unionByName(all_cities).select("city", "draw", F.explode(pairs).alias("pair")).select("city", "draw", "pair.*")
    redrawn = F.when(F.col("draw") > 0, F.col("gap"))
    found = gaps.groupBy("city", "race_a", "race_b").agg(F.max(F.when(F.col("draw") == 0, F.col("gap"))).alias("gap"), F.percentile(redrawn, F.array(F.lit(0.025), F.lit(0.975))).alias("ends"))
    return found.filter("gap is not null").select("city", "race_a", "race_b", "gap", F.col("ends")[0].alias("ci_lower"), F.col("ends")[1].alias("ci_upper"))
