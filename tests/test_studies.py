"""Studies of officers, races and changes over time against plain versions, on small made-up stops."""

import datetime
import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from stopaudit.operators import activity, breaks, gaps, maintained, matching, standouts
from stopaudit.sources.stops import STOP_SCHEMA

RACES = ("black", "white", "hispanic")


@pytest.fixture(scope="module")
def stops(spark):
    """Stops of 40 officers in two cities, some without officer, reason, sex or known arrest; every tenth record is there twice."""
    draw, rows = random.Random(11), []
    for i in range(4000):
        officer = draw.randrange(40)
        day = datetime.date(2015, 1, 1) + datetime.timedelta(draw.randrange(700))
        chance = 0.1 + 0.5 * (officer == 3) + 0.1 * (officer % 5 == 0)
        rows.append({"stop_id": i, "officer_id": draw.choice([officer] * 20 + [None]), "city": "AB"[officer % 2], "year": day.year, "month": day.month, "stop_date": day,
                     "subject_race": draw.choice(RACES), "subject_sex": draw.choice(["male", "female", None]), "subject_age": float(draw.randrange(16, 70)),
                     "reason_for_stop": draw.choice(["speed", "light", None]), "arrested": draw.choice([draw.random() < chance] * 30 + [None])})
    return spark.createDataFrame([{f.name: r.get(f.name) for f in STOP_SCHEMA} for r in rows + rows[::10]], STOP_SCHEMA).cache()


@pytest.fixture(scope="module")
def rows(stops):
    return stops.distinct().collect()


def test_gap_intervals_equal_plain_resampling(stops, rows):
    columns = ("stop_id", "city", "officer_id", "subject_race", "arrested")
    prepared = stops.select(*columns).distinct()
    found = gaps.race_gap_intervals(prepared, RACES, draws=2000)
    got = {(r["city"], r["race_a"], r["race_b"]): r for r in found.collect()}
    assert set(got) == {(c, *pair) for c in ("A", "B", None) for pair in combinations(RACES, 2)}
    assert sorted(map(str, got.values())) == sorted(map(str, gaps.race_gap_intervals(prepared.repartition(3), RACES, draws=2000).collect()))
    draw = np.random.default_rng(5)
    for city in ("A", "B", None):
        sums = defaultdict(lambda: np.zeros((3, 2)))
        for r in rows:
            if r.officer_id is not None and r.arrested is not None and city in (None, r.city):
                sums[r.officer_id][RACES.index(r.subject_race)] += (1, r.arrested)
        each = np.array(list(sums.values()))
        drawn = draw.multinomial(len(each), np.full(len(each), 1 / len(each)), 4000) @ each.reshape(len(each), -1)
        whole, drawn = (100 * x[..., 1] / x[..., 0] for x in (each.sum(0), drawn.reshape(-1, 3, 2)))
        for (i, a), (j, b) in combinations(enumerate(RACES), 2):
            r, (low, high) = got[(city, a, b)], np.percentile(drawn[:, i] - drawn[:, j], [2.5, 97.5])
            assert r["gap"] == pytest.approx(whole[i] - whole[j])
            assert abs(r["ci_lower"] - low) < 0.12 * (high - low) > abs(r["ci_upper"] - high)


def exact_chance(kinds, observed):
    """Fractions over all ways to deal each kind's arrests to its stops."""
    total = {0: Fraction(1)}
    for n, k, own in kinds:
        new = defaultdict(Fraction)
        for x in range(max(0, own + k - n), min(own, k) + 1):
            for y, p in total.items():
                new[x + y] += p * Fraction(math.comb(k, x) * math.comb(n - k, own - x), math.comb(n, own))
        total = new
    return float(sum(p for x, p in total.items() if x >= observed))


def test_standout_officers_equal_plain_version(stops, rows):
    kinds, own = defaultdict(Counter), defaultdict(Counter)
    for r in rows:
        if r.officer_id is not None and r.arrested is not None:
            kind = (r.city, r.year, r.reason_for_stop)
            for counts, key in ((kinds, kind), (own, (r.officer_id, kind))):
                counts[key].update(n=1, k=int(r.arrested))
    want = {}
    for officer in {o for o, _ in own}:
        mine = [(kinds[kind]["n"], kinds[kind]["k"], x["n"]) for (o, kind), x in own.items() if o == officer]
        arrests = sum(x["k"] for (o, _), x in own.items() if o == officer)
        want[officer] = (sum(x[2] for x in mine), arrests, sum(n * k / m for m, k, n in mine), max(1e-9, exact_chance(mine, arrests)))
    values = [x[3] for x in want.values()]
    got = standouts.standout_officers(stops).collect()
    assert {r["officer_id"] for r in got} == set(want) and {r["officer_id"] for r in got if r["stands_out"]} >= {3}
    for r in got:
        assert r[1:5] == pytest.approx(want[r["officer_id"]], rel=1e-9)
        adjusted = min(len(values) * q / sum(x <= q for x in values) for q in values if q >= want[r["officer_id"]][3])
        assert r["adjusted_p"] == pytest.approx(adjusted, rel=1e-9) and r["stands_out"] == (adjusted <= 0.05)


def test_adjusted_p_values_with_ties(spark):
    values = [1.0, 1.0, 0.02, 0.02, 1e-9, 0.03, 0.5, 0.011, 0.0111]
    got = standouts.adjusted_p_values(spark.createDataFrame([(x,) for x in values], "p_value double"), steps=3).collect()
    want = sorted((p, min(len(values) * q / sum(x <= q for x in values) for q in values if q >= p)) for p in values)
    assert [x for r in sorted(r[:] for r in got) for x in r] == pytest.approx([x for r in want for x in r])


def test_many_arrests_by_chance():
    low, chances = standouts.arrests_by_chance(10_000_000, 300_000, 1_000_000)
    numbers = low + np.arange(len(chances))
    assert (chances * numbers).sum() == pytest.approx(30_000, rel=1e-9) and (chances * (numbers - 30_000) ** 2).sum() == pytest.approx(30_000 * 0.97 * 0.9, rel=1e-3)


def best_cut(n, a):
    """All ways to cut a series, as (score, -runs, earlier breaks first)."""
    def level(i, j):
        x, y = sum(a[i:j]), sum(n[i:j])
        return sum(z * math.log(z / y) for z in (x, y - x) if z)
    found = []
    for k in range(len(n)):
        for cut in combinations(range(1, len(n)), k):
            ends = [0, *cut, len(n)]
            score = 2 * sum(level(i, j) for i, j in zip(ends, ends[1:])) - 3 * math.log(len(n)) * k
            found.append((round(score, 7), -k, [-x for x in cut], ends[:-1]))
    return max(found)[3]


def test_series_is_cut_like_the_best_of_all_cuts():
    draw = random.Random(2)
    for m in (1, 2, 5, 9):
        for _ in range(25):
            n = [draw.randrange(1, 200) for _ in range(m)]
            a = [sum(draw.random() < (0.1 if i < m // 2 else 0.4) for _ in range(x)) for i, x in enumerate(n)]
            assert breaks.cut_series(np.array(n), np.array(a)) == best_cut(n, a)
    for n, a in (([10] * 8, [3] * 8), ([50, 50, 50], [0, 25, 50]), ([5] * 6, [0] * 6), ([100, 100, 100, 100], [50, 0, 0, 50])):
        assert breaks.cut_series(np.array(n), np.array(a)) == best_cut(n, a)


def test_breaks_are_where_the_rate_was_changed(spark):
    """City P changes its rate in July 2014, city L never does; stops with unknown arrest do not count."""
    days = [(city, datetime.date(2014, month, day), k < (5 if city == "P" and month > 6 else 1) if k < 19 else None)
            for city in "PL" for month in range(1, 13) if month != 3 for day in range(1, 11) for k in range(20)]
    got = breaks.arrest_rate_breaks(spark.createDataFrame(days, "city string, stop_date date, arrested boolean")).collect()
    assert sorted((r["city"], r["start_month"].month, r["end_month"].month, r["stops"], r["arrests"]) for r in got) == [("L", 1, 12, 2090, 110), ("P", 1, 6, 950, 50), ("P", 7, 12, 1140, 300)]


@pytest.mark.parametrize("limit", [0.0, 3.0])
def test_pairs_are_nearest_and_use_no_stop_twice(stops, rows, limit):
    pairs = matching.matched_pairs(stops.select("stop_id", *matching.ALIKE, "subject_age", "subject_race", "arrested").distinct(), "black", "white", limit)
    got, by_id = pairs.collect(), {r.stop_id: r for r in rows}
    assert sorted(map(str, got)) == sorted(map(str, matching.matched_pairs(stops.distinct().repartition(5), "black", "white", limit).collect()))
    partner = {}
    for r in got:
        a, b = by_id[r["stop_id_a"]], by_id[r["stop_id_b"]]
        assert (a.subject_race, b.subject_race) == ("black", "white") and all(a[c] == b[c] for c in matching.ALIKE) and a.subject_sex
        assert r["age_gap"] == abs(a.subject_age - b.subject_age) <= limit and (r["arrested_a"], r["arrested_b"]) == (a.arrested, b.arrested)
        partner |= {a.stop_id: r["age_gap"], b.stop_id: r["age_gap"]}
    assert len(partner) == 2 * len(got) > 100
    kinds = defaultdict(lambda: ([], []))
    for r in rows:
        if r.subject_race in ("black", "white") and r.subject_sex and r.arrested is not None:
            kinds[tuple(r[c] for c in matching.ALIKE)][r.subject_race == "white"].append(r)
    for black, white in kinds.values():
        for a in black:
            for b in white:
                gap = abs(a.subject_age - b.subject_age)
                assert gap > limit or gap >= min(partner.get(x.stop_id, math.inf) for x in (a, b))
    rates = {r["subject_race"]: r["arrest_rate"] for r in matching.pair_arrest_rates(pairs, "black", "white").collect()}
    assert rates["black"] == pytest.approx(100 * sum(r["arrested_a"] for r in got) / len(got))


def test_counts_follow_changes(spark, stops, scratch):
    """Some stops are corrected, some withdrawn, some new; one group loses all its stops. Repeated deliveries change nothing."""
    old = stops.filter("stop_id % 7 > 0").withColumn("arrested", F.when(F.col("stop_id") % 5 == 0, ~F.col("arrested")).otherwise(F.col("arrested"))).withColumn(
        "subject_race", F.when(F.col("stop_id") == 1, "gone").otherwise(F.col("subject_race")))
    new = stops.filter("stop_id % 11 > 0")
    maintained.apply_changes(spark, scratch, maintained.stop_changes(old), "first")
    changes = maintained.stop_changes(new, old)
    for delivery in ("second", "second", "first"):
        counts = maintained.apply_changes(spark, scratch, changes, delivery)
    want = Counter()
    for r in new.distinct().collect():
        want.update({(r.city, r.year, r.subject_race, x): int(y) for x, y in (("stops", 1), ("known", r.arrested is not None), ("arrests", bool(r.arrested)))})
    got = {(r["city"], r["year"], r["subject_race"]): r for r in maintained.stored_arrest_rates(counts).collect()}
    assert {(*k, x): r[x] for k, r in got.items() for x in maintained.COUNTS} == dict(want)
    assert all(r["arrest_rate"] == pytest.approx(100 * r["arrests"] / r["known"]) for r in got.values())
    assert changes.count() < 2 * 4000


def test_active_officers(stops, rows):
    late = F.col("stop_id") % 9 == 0
    summaries = activity.with_late_stops(activity.day_summaries(stops.filter(~late)), stops.filter(late))
    sure = activity.officers_by_month(activity.day_summaries(stops), 3).collect()
    got = {(r["city"], r["month_start"]): r["officers"] for r in activity.officers_by_month(summaries, 3).collect()}
    assert got == {(r["city"], r["month_start"]): r["officers"] for r in sure} and len(got) == 2 * 23
    for (city, month), n in got.items():
        first = month.year * 12 + month.month - 3
        exact = {r.officer_id for r in rows if r.city == city and first < r.year * 12 + r.month <= first + 3} - {None}
        assert abs(n - len(exact)) <= max(1, 0.05 * len(exact))
    few = {r["city"]: r["officers"] for r in activity.officers_between(summaries, "2015-02-01", "2015-02-03").collect()}
    assert few == {c: len({r.officer_id for r in rows if r.city == c and str(r.stop_date) in ("2015-02-01", "2015-02-02", "2015-02-03")} - {None}) for c in few}


def test_months_without_officers_have_none(spark):
    days = [("A", datetime.date(2015, 1, 5), 1), ("A", datetime.date(2015, 6, 5), None)]
    got = activity.officers_by_month(activity.day_summaries(spark.createDataFrame(days, "city string, stop_date date, officer_id bigint")), 2).collect()
    assert [r["officers"] for r in sorted(got)] == [1, 1, 0, 0, 0, 0]
