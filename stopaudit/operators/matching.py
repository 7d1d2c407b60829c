"""Pairs of stops that are alike but for the driver's race."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopaudit.functions.stats import count_true

ALIKE = ("city", "year", "reason_for_stop", "subject_sex")
#: Parts in which the stops of one race and age are numbered, so that very many of them do not meet in one task.
PARTS = 64


def nearest_ages(ages: list[dict], limit: float) -> list[dict]:
    """How many stops of each two ages pair up, given the stops ``a`` and ``b`` of both races at each ``age``.

    Nearest ages go first. A flow of n pairs takes the stops from number ``from_a`` on of race a's age, and from ``from_b`` on of race b's.
    """
    left = {x["age"]: [x["a"], x["b"]] for x in ages}
    used = {age: [0, 0] for age in left}
    order, first = sorted(left), 0
    near = []
    for age in order:
        while order[first] < age - limit:
            first += 1
        for k in range(first, len(order)):
            if order[k] > age + limit:
                break
            near.append((abs(order[k] - age), age, order[k]))
    flows = []
    for _, age_a, age_b in sorted(near):
        if n := min(left[age_a][0], left[age_b][1]):
            flows.append({"age_a": age_a, "age_b": age_b, "n": n, "from_a": used[age_a][0], "from_b": used[age_b][1]})
            for age, side in ((age_a, 0), (age_b, 1)):
                left[age][side] -= n
                used[age][side] += n
    return flows


def matched_pairs(stops: DataFrame, race_a: str, race_b: str, limit: float = 3.0) -> DataFrame:
    """Pair stops of two races that agree in city, year, reason and sex and differ by at most ``limit`` years of age.

    ``stops`` has one row for each stop, with stop_id, city, year, reason_for_stop, subject_sex, subject_age, subject_race and arrested; rows without
    sex, age or known arrest are left out. Null reasons agree. A stop is in one pair at most, and no two stops that could pair are
    nearer to each other than both are to their partners. Returns stop_id_a, stop_id_b, city, year, age_gap, arrested_a and arrested_b.

    Ages are matched by the numbers of their stops alone. The stops of each race and age are then numbered, in parts, and meet
    their partners by number: no task compares stops with each other, and a frequent kind of stop spreads over all tasks.
    """
    side = F.col("subject_race") == race_a
    known = stops.filter(F.col("subject_race").isin(race_a, race_b) & F.col("arrested").isNotNull() & F.col("subject_sex").isNotNull() & F.col("subject_age").isNotNull())
    rows = known.select("stop_id", *ALIKE, F.col("subject_age").cast("double").alias("age"), side.alias("is_a"), "arrested", F.pmod(F.xxhash64("stop_id"), F.lit(PARTS)).alias("part"))
    cell = (*ALIKE, "age", "is_a")
    parts = rows.groupBy(*cell, "part").agg(F.count(F.lit(1)).alias("n"))
    before = parts.select(*cell, "part", (F.sum("n").over(Window.partitionBy(*cell).orderBy("part")) - F.col("n")).alias("before"))
    ages = parts.groupBy(*ALIKE, "age").agg(*[F.sum(F.when(x, F.col("n")).otherwise(0)).alias(name) for x, name in ((F.col("is_a"), "a"), (~F.col("is_a"), "b"))])

    @F.arrow_udf("array<struct<age_a: double, age_b: double, n: bigint, from_a: bigint, from_b: bigint>>")
    def flows(groups: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("age_a", pa.float64()), ("age_b", pa.float64()), ("n", pa.int64()), ("from_a", pa.int64()), ("from_b", pa.int64())]))
        return pa.array((nearest_ages(x, limit) for x in groups.to_pylist()), kind)

    flow = ages.groupBy(*ALIKE).agg(F.sort_array(F.collect_list(F.struct("age", "a", "b"))).alias("ages")).select(*ALIKE, F.explode(flows("ages")).alias("flow")).select(*ALIKE, "flow.*")

    inside = Window.partitionBy(*cell, "part").orderBy("stop_id")
    offsets = before.select(*[F.col(c).alias(f"o_{c}") for c in (*cell, "part")], "before")
    at = [(F.col(c).eqNullSafe(F.col(f"o_{c}"))) for c in (*cell, "part")]
    numbered = rows.withColumn("rank", F.row_number().over(inside)).join(offsets, at).select(*cell, "stop_id", "arrested", (F.col("before") + F.col("rank") - 1).alias("number"))

    def taken(is_a: bool) -> DataFrame:
        """The stops of one race with the flow and the place in it that each takes."""
        x = "a" if is_a else "b"
        own = flow.select(*[F.col(c).alias(f"f_{c}") for c in ALIKE], "age_a", "age_b", "n", F.col(f"from_{x}").alias("start"))
        on = [F.col(c).eqNullSafe(F.col(f"f_{c}")) for c in ALIKE] + [F.col("age") == F.col(f"age_{x}"), F.col("number") >= F.col("start"), F.col("number") < F.col("start") + F.col("n")]
        return numbered.filter(F.col("is_a") == is_a).join(own, on).select(
            *ALIKE, "age_a", "age_b", (F.col("number") - F.col("start")).alias("place"), F.col("stop_id").alias(f"stop_id_{x}"), F.col("arrested").alias(f"arrested_{x}"))

    a, b = taken(True), taken(False)
    key = F.struct(*ALIKE, "age_a", "age_b", "place")
    b = b.select(F.xxhash64(key).alias("hash"), key.alias("b_key"), "stop_id_b", "arrested_b")
    joined = a.withColumns({"hash": F.xxhash64(key), "a_key": key}).join(b, "hash").filter("a_key <=> b_key")
    return joined.select("stop_id_a", "stop_id_b", "city", "year", F.abs(F.col("age_a") - F.col("age_b")).alias("age_gap"), "arrested_a", "arrested_b")


def pair_arrest_rates(pairs: DataFrame, race_a: str, race_b: str) -> DataFrame:
    """The arrest rate (percent) of each race over all pairs."""
    sides = F.array(*[F.struct(F.lit(race).alias("subject_race"), F.col(f"arrested_{x}").alias("arrested")) for race, x in ((race_a, "a"), (race_b, "b"))])
    return pairs.select(F.explode(sides).alias("stop")).select("stop.*").groupBy("subject_race").agg(
        F.count(F.lit(1)).alias("stops"), count_true(F.col("arrested")).cast("long").alias("arrests")).withColumn("arrest_rate", 100.0 * F.col("arrests") / F.col("stops"))
