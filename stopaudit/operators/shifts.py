"""Officers' shifts, rebuilt from the times of their stops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopaudit.functions.stats import count_true
from stopaudit.sources.stops import distinct_stops

DAY, HOUR = 86_400, 3_600


def officer_shifts(stops: DataFrame, rest_hours: int = 8) -> DataFrame:
    """One row for each shift: a stop more than ``rest_hours`` after the officer's last one begins a new shift.

    A stop's time is its day at its hour, without daylight saving. Stops without officer or with an hour that is null or
    outside 0 to 23 are left out. Stops are first counted for each officer and hour, so a session window merges few rows even for an
    officer with very many stops.
    """
    known = stops.filter("officer_id is not null and hour between 0 and 23").select("stop_id", "officer_id", "stop_date", "hour", "search_conducted", "arrested")
    time = F.timestamp_seconds(F.unix_date("stop_date").cast("long") * DAY + F.floor("hour") * HOUR)
    hours = distinct_stops(known).groupBy("officer_id", time.alias("time")).agg(
        F.count(F.lit(1)).alias("stops"), count_true(F.col("search_conducted")).cast("long").alias("searches"), count_true(F.col("arrested")).cast("long").alias("arrests"))
    gap = rest_hours * HOUR + 1  # a window ends before its last second, and a rest of exactly rest_hours does not end a shift
    shifts = hours.groupBy("officer_id", F.session_window("time", f"{gap} seconds").alias("shift")).agg(*[F.sum(x).alias(x) for x in ("stops", "searches", "arrests")])
    start, end = F.unix_seconds("shift.start"), F.unix_seconds("shift.end") - gap
    return shifts.select("officer_id", F.date_from_unix_date(F.floor(start / DAY).cast("int")).alias("start_date"), (F.pmod(start, F.lit(DAY)) / HOUR).cast("int").alias("start_hour"),
                         ((end - start) / HOUR).cast("int").alias("hours"), "stops", "searches", "arrests")
