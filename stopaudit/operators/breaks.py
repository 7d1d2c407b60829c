"""Months in which a city's arrest rate changed level."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopaudit.functions.stats import count_true

#: Scores that differ by less are equal; the difference comes from rounding.
EQUAL = 1e-9


def cut_series(stops: np.ndarray, arrests: np.ndarray, penalty: float = 3.0) -> list[int]:
    """Where the runs of level arrest rate begin in a series of months.

    The best cut has the highest twice log likelihood, less ``penalty`` times the logarithm of the number of months for each break. Ties go to
    fewer runs, then to earlier breaks. It is found from the end: for each month, the best cut of the rest of the series.
    """
    m = len(stops)
    n, a = (np.concatenate([[0], np.cumsum(x)]).astype(np.float64) for x in (stops, arrests))
    score, runs, stop = np.zeros(m + 1), np.zeros(m + 1, np.int64), np.zeros(m + 1, np.int64)
    price = np.where(np.arange(m + 1) < m, penalty * np.log(max(m, 1)), 0)
    for i in range(m - 1, -1, -1):
        total, hit = n[i + 1:] - n[i], a[i + 1:] - a[i]
        fit = sum(x * np.log(np.where(x > 0, x, total) / total) for x in (hit, total - hit))
        scores = 2 * fit + score[i + 1:] - price[i + 1:]
        best = np.flatnonzero(scores >= scores.max() - EQUAL * max(1.0, abs(scores.max())))
        best = best[np.argmin(runs[i + 1:][best])]
        score[i], runs[i], stop[i] = scores[best], runs[i + 1 + best] + 1, i + 1 + best
    starts = [0]
    while stop[starts[-1]] < m:
        starts.append(int(stop[starts[-1]]))
    return starts


def arrest_rate_breaks(prepared: DataFrame) -> DataFrame:
    """Runs of successive months between which a city's arrest rate changed level; a city without breaks has one run.

    Months without stops of known arrest are left out. Stops are summed to a row for each city and month, so a series has
    at most one entry for each month of the calendar.
    """
    months = prepared.filter("arrested is not null").groupBy("city", F.trunc("stop_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("stops"), count_true(F.col("arrested")).cast("long").alias("arrests"))
    series = months.groupBy("city").agg(F.sort_array(F.collect_list(F.struct("month", "stops", "arrests"))).alias("series"))

    @F.arrow_udf("array<int>")
    def starts(series: pa.Array) -> pa.Array:
        return pa.array((cut_series(*(np.array([x[c] for x in months]) for c in ("stops", "arrests"))) for months in series.to_pylist()), pa.list_(pa.int32()))

    runs = series.withColumn("starts", starts("series")).select("city", "series", "starts", F.posexplode("starts").alias("k", "start"))
    size = F.coalesce(F.get("starts", F.col("k") + 1), F.size("series")) - F.col("start")
    run = runs.select("city", F.slice("series", F.col("start") + 1, size).alias("run"))

    def total(name: str):
        return F.aggregate(F.transform("run", lambda x: x[name]), F.lit(0).cast("long"), lambda a, b: a + b).alias(name)

    return run.select("city", F.col("run")[0]["month"].alias("start_month"), F.element_at("run", -1)["month"].alias("end_month"), total("stops"), total("arrests")).withColumn(
        "arrest_rate", 100.0 * F.col("arrests") / F.col("stops"))
