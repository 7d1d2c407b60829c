"""Comparisons among stops of the same kind: officers with their colleagues, races with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopaudit.functions.stats import count_true
from stopaudit.sources.stops import distinct_stops

Z_95 = 1.96


def officer_peer_benchmark(stops: DataFrame) -> DataFrame:
    """Each officer's arrests beside those expected from other officers' stops of the same city, year and reason.

    Stops are summed to one row per officer and kind of stop first; the window then adds up at most one row
    per officer of a city. Stops without peers, or with an unknown officer or arrest, are left out.
    """
    known = stops.filter(F.col("officer_id").isNotNull() & F.col("arrested").isNotNull())
    kind = ("city", "year", "reason_for_stop")
    own = (distinct_stops(known.select("stop_id", "officer_id", "arrested", *kind)).groupBy("officer_id", *kind)
           .agg(F.count(F.lit(1)).alias("n"), count_true(F.col("arrested")).cast("long").alias("a")))
    alike = Window.partitionBy(*kind)
    peers = own.select("officer_id", "n", "a", (F.sum("n").over(alike) - F.col("n")).alias("others"), (F.sum("a").over(alike) - F.col("a")).alias("other_a"))
    p = F.col("other_a") / F.col("others")
    summed = peers.filter("others > 0").groupBy("officer_id").agg(
        F.sum("n").alias("stops"), F.sum("a").alias("arrests"), F.sum(F.col("n") * p).alias("expected_arrests"), F.sqrt(F.sum(F.col("n") * p * (1 - p))).alias("spread"))
    return summed.select("*", F.try_divide("arrests", "expected_arrests").alias("arrest_ratio"))


def adjusted_race_odds(prepared: DataFrame, races: tuple[str, ...]) -> DataFrame:
    """Odds ratio of arrest for every ordered pair of races, pooled over city, year and reason (Mantel-Haenszel).

    The 95% limits use the variance of the pooled log odds ratio. All three are null where a pair has no
    stratum that tells the races apart. One aggregation of the stops gives a row per stratum.
    """
    sums = [F.count_if((F.col("subject_race") == r) & (F.col("arrested") == y)).cast("double").alias(f"{int(y)}{i}") for i, r in enumerate(races) for y in (True, False)]
    strata = prepared.filter(F.col("arrested").isNotNull()).groupBy("city", "year", "reason_for_stop").agg(*sums)
    pairs = [(i, j) for i in range(len(races)) for j in range(len(races)) if i != j]
    cells = F.array(*[F.struct(F.lit(races[i]).alias("subject_race"), F.lit(races[j]).alias("baseline_race"), F.col(f"1{i}").alias("a"), F.col(f"0{i}").alias("b"),
                               F.col(f"1{j}").alias("c"), F.col(f"0{j}").alias("d")) for i, j in pairs])
    each = strata.select(F.explode(cells).alias("x")).select("x.*").withColumn("n", F.expr("a + b + c + d")).filter("n > 0")
    each = each.selectExpr("subject_race", "baseline_race", "a * d / n AS r", "b * c / n AS s", "(a + d) / n AS p", "(b + c) / n AS q")
    pooled = each.groupBy("subject_race", "baseline_race").agg(F.sum("r").alias("r"), F.sum("s").alias("s"), F.expr("sum(p * r)").alias("pr"), F.expr("sum(p * s + q * r)").alias("ps"), F.expr("sum(q * s)").alias("qs"))
    names = F.array(*[F.struct(F.lit(races[i]).alias("subject_race"), F.lit(races[j]).alias("baseline_race")) for i, j in pairs])
    every = prepared.sparkSession.range(1).select(F.explode(names).alias("x")).select("x.*")
    told = (F.col("r") > 0) & (F.col("s") > 0)
    wide = F.lit(Z_95) * F.expr("sqrt(pr / (2 * r * r) + ps / (2 * r * s) + qs / (2 * s * s))")
    odds = F.col("r") / F.col("s")
    return every.join(pooled, ["subject_race", "baseline_race"], "left").select(
        "subject_race", "baseline_race", F.when(told, odds).alias("odds_ratio"), F.when(told, odds * F.exp(-wide)).alias("or_ci_lower"), F.when(told, odds * F.exp(wide)).alias("or_ci_upper"))
