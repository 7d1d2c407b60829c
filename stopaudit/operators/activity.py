"""Different officers active in any period, estimated from small summaries of each city and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Summaries have 2 to this power cells, for a standard error of 0.8 percent; below some 1,500 officers they are nearly exact.
CELLS = 14


def day_summaries(stops: DataFrame) -> DataFrame:
    """A sketch of the officers of each city and day. Copies of a stop change nothing, nor do stops without officer."""
    return stops.groupBy("city", "stop_date").agg(F.hll_sketch_agg("officer_id", F.lit(CELLS)).alias("officers"))


def with_late_stops(summaries: DataFrame, late: DataFrame) -> DataFrame:
    """Summaries with further stops added to those of their days; the stops counted before aren't needed."""
    return summaries.unionByName(day_summaries(late)).groupBy("city", "stop_date").agg(F.hll_union_agg("officers").alias("officers"))


def officers_between(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """Different officers of each city from day ``first`` to day ``last``, both included; cities without stops then have no row."""
    days = summaries.filter(F.col("stop_date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return days.groupBy("city").agg(F.hll_sketch_estimate(F.hll_union_agg("officers")).alias("officers"))


def officers_by_month(summaries: DataFrame, months: int = 12) -> DataFrame:
    """Different officers of each city in the ``months`` calendar months up to each month between its first and last stop.

    Days are merged to months first, and each month then goes to the periods that hold it.
    """
    month = F.trunc("stop_date", "month").alias("month")
    merged = summaries.groupBy("city", month).agg(F.hll_union_agg("officers").alias("officers"))
    spans = summaries.groupBy("city").agg(*[F.trunc(f("stop_date"), "month").alias(name) for f, name in ((F.min, "first"), (F.max, "last"))])
    series = spans.select("city", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month_start"))
    periods = merged.select("city", "officers", F.explode(F.sequence("month", F.add_months("month", months - 1), F.expr("interval 1 month"))).alias("month_start"))
    found = periods.groupBy("city", "month_start").agg(F.hll_sketch_estimate(F.hll_union_agg("officers")).alias("officers"))
    return series.join(found, ["city", "month_start"], "left").fillna(0, ["officers"])
