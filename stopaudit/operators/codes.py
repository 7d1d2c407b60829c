"""Statute codes that are cited together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopaudit.functions.stats import count_true
from stopaudit.functions.text import strip_outer_space
from stopaudit.operators.quality import STATUTE_CODE
from stopaudit.session import fresh_path, stored


def cited_codes(violation: Column) -> Column:
    """The different statute codes of a violation text, in binary order."""
    parts = F.transform(F.split(violation, ";"), strip_outer_space)
    return F.array_sort(F.array_distinct(F.filter(parts, lambda x: x.rlike(STATUTE_CODE))))


def codes_cited_together(stops: DataFrame, least: int = 10) -> DataFrame:
    """Rules of the form: stops that cite one or two given codes also cite another.

    At least ``least`` stops cite all codes of a rule. ``confidence`` is their share of the stops citing the given ones, ``lift`` how many times
    the code's share of all stops with a code that is.

    Stops are first counted by the set of codes that they cite. Sets are then built up from smaller ones: only codes
    cited often enough are paired, and only such pairs joined to sets of three.
    """
    spark = stops.sparkSession
    cited = stops.select("stop_id", "arrested", cited_codes(F.col("violation")).alias("codes")).filter("size(codes) > 0").distinct()
    sets = cited.groupBy("codes").agg(F.count(F.lit(1)).alias("stops"), count_true(F.col("arrested")).cast("long").alias("arrests"))
    sets = stored(sets.withColumn("id", F.monotonically_increasing_id()), fresh_path(spark, "cited_codes"))

    def frequent(rows: DataFrame, *codes: str) -> DataFrame:
        return rows.groupBy(*codes).agg(F.sum("stops").alias("stops"), F.sum("arrests").alias("arrests")).filter(F.col("stops") >= least)

    ones = sets.select("id", "stops", "arrests", F.explode("codes").alias("a"))
    single = frequent(ones, "a")
    ones = ones.join(single.select("a"), "a")
    twos = ones.join(ones.select("id", F.col("a").alias("b")), "id").filter("a < b")
    pairs = frequent(twos, "a", "b")
    twos = twos.join(pairs.select("a", "b"), ["a", "b"])
    threes = twos.join(twos.select("id", "a", F.col("b").alias("c")), ["id", "a"]).filter("b < c")

    def rules(*codes: str) -> Column:
        """Each code once as the one that follows from the others."""
        return F.explode(F.array(*[F.struct(F.concat_ws("; ", *[x for x in codes if x != c]).alias("given"), F.col(c).alias("code")) for c in codes])).alias("rule")

    found = pairs.select(rules("a", "b"), "stops", "arrests").union(frequent(threes, "a", "b", "c").select(rules("a", "b", "c"), "stops", "arrests")).select("rule.*", "stops", "arrests")
    given = single.select(F.col("a").alias("given"), F.col("stops").alias("given_stops")).union(pairs.select(F.concat_ws("; ", "a", "b"), "stops"))
    total = sets.agg(F.sum("stops").alias("total"))
    counted = found.join(given, "given").join(single.select(F.col("a").alias("code"), F.col("stops").alias("code_stops")), "code").join(F.broadcast(total))
    confidence = F.col("stops") / F.col("given_stops")
    return counted.select("given", "code", "stops", confidence.alias("confidence"), (confidence / (F.col("code_stops") / F.col("total"))).alias("lift"), "arrests")
