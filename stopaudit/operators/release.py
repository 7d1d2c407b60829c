"""A stop table for publication in which nobody can be singled out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PLACE = ("city", "year")
#: What a stop shares with others, in the reverse of the order in which it is given up.
TRAITS = ("subject_race", "subject_sex", "age_band")


def release_levels(stops: DataFrame, least: int) -> DataFrame:
    """For each combination of place and traits, its number of stops and how many traits they keep; null where they must be withheld.

    Stops that share all traits with fewer than ``least`` others give up the last one and are grouped anew among themselves, and so
    on. All of this takes only the counts of combinations.
    """
    cells = stops.groupBy(*PLACE, *TRAITS).agg(F.count(F.lit(1)).alias("stops")).withColumn("kept", F.lit(None).cast("int"))
    for kept in range(len(TRAITS), -1, -1):
        group = Window.partitionBy(*PLACE, *TRAITS[:kept])
        left = F.sum(F.when(F.col("kept").isNull(), F.col("stops"))).over(group)
        cells = cells.withColumn("left", left).withColumn("kept", F.coalesce("kept", F.when(F.col("left") >= least, kept))).drop("left")
    return cells


def public_release(stops: DataFrame, levels: DataFrame) -> DataFrame:
    """The released stops with the traits that they keep; the other traits are null."""
    named = levels.filter("kept is not null").select(*[F.col(c).alias(f"l_{c}") for c in (*PLACE, *TRAITS)], "kept")
    joined = stops.join(named, [F.col(c).eqNullSafe(F.col(f"l_{c}")) for c in (*PLACE, *TRAITS)])
    traits = [F.when(F.col("kept") > i, F.col(c)).alias(c) for i, c in enumerate(TRAITS)]
    return joined.select(*PLACE, *traits, "reason_cat", "search_conducted", "arrested")


def withheld_stops(levels: DataFrame) -> DataFrame:
    """Stops that cannot be released, per city and year."""
    return levels.filter("kept is null").groupBy(*PLACE).agg(F.sum("stops").alias("withheld"))
