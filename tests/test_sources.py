"""Spreadsheet ingest, crime CSV layouts, stop validation and merges on hand-built rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stopaudit.sources import sheets, stops as sources
from stopaudit.sources.crime import CRIME_SCHEMA, merge_crime, read_crime_csv, write_crime_csv
from stopaudit.sources.stops import STOP_SCHEMA, load_stop_records, merge_stops

CITIES = ("Marrowgate", "Quillport")


def cells(spark):
    hdr = ["City", "Population", "Violent\ncrime", "Larceny-\ntheft", "Rape\n(revised\ndefinition)1", "Arson1"]
    rows = [
        ("north-vale-2009.csv", 0, ["Table 8", None]),
        ("north-vale-2009.csv", 1, [None, None]),
        ("north-vale-2009.csv", 2, [" City ", "Population", "Violent crime", "Larceny-theft"]),
        ("north-vale-2009.csv", 3, ["Marrowgate-Ashby", "1,200", "15", "7"]),
        ("north-vale-2009.csv", 4, ["Quillport2 ", "900", None, "x"]),
        ("north-vale-2009.csv", 5, ["Quillport", "901", "3", "4"]),
        ("North-Vale-2016.csv", 0, ["Title"]),
        ("North-Vale-2016.csv", 1, hdr),
        ("North-Vale-2016.csv", 2, ["Marrowgate", "2,000", "20", "9", "5", "1"]),
        ("north-vale-2011.csv", 0, ["Marrowgate", "1", "2"]),
        ("US-2009.csv", 0, ["City", "Population"]),
        ("US-2009.csv", 1, ["Marrowgate", "5"]),
    ]
    return spark.createDataFrame(rows, "file_name string, row_no int, cells array<string>")


def test_headers_and_rejects(spark):
    h = {r["file_name"]: r for r in sheets.sheet_headers(cells(spark)).collect()}
    assert set(h) == {"north-vale-2009.csv", "North-Vale-2016.csv", "north-vale-2011.csv"}
    assert (h["north-vale-2009.csv"]["header_row_no"], h["north-vale-2009.csv"]["data_lines"]) == (2, 3)
    assert h["north-vale-2011.csv"]["rejected"] and h["north-vale-2011.csv"]["data_lines"] == 0
    assert h["North-Vale-2016.csv"]["year"] == 2016
    assert [r["file_name"] for r in sheets.rejected_files(cells(spark)).collect()] == ["north-vale-2011.csv"]


def test_column_names(spark):
    names = {(r["file_name"], r["position"]): r["column_name"] for r in sheets.sheet_column_names(cells(spark)).collect()}
    assert names[("North-Vale-2016.csv", 2)] == "violent_crime"
    assert names[("North-Vale-2016.csv", 3)] == "larceny_theft"
    assert names[("North-Vale-2016.csv", 4)] is None
    assert names[("North-Vale-2016.csv", 5)] == "arson"


def test_ingest_repairs_names_and_keeps_earlier_line(spark):
    out = {(r["city"], r["year"]): r for r in sheets.ingest_sheets(cells(spark), CITIES).collect()}
    assert set(out) == {("Marrowgate", 2009), ("Quillport", 2009), ("Marrowgate", 2016)}
    m = out[("Marrowgate", 2009)]
    assert (m["population"], m["violent_crime"], m["larceny_theft"], m["arson"]) == (1200, 15.0, 7.0, None)
    q = out[("Quillport", 2009)]
    assert (q["population"], q["violent_crime"], q["larceny_theft"]) == (900, None, None)
    assert out[("Marrowgate", 2016)]["forcible_rape"] is None and out[("Marrowgate", 2016)]["arson"] == 1.0


def test_crime_csv_roundtrip_and_index_column(spark, scratch):
    table = sheets.ingest_sheets(cells(spark), CITIES)
    write_crime_csv(table, f"{scratch}/a")
    write_crime_csv(table, f"{scratch}/a")
    back = read_crime_csv(spark, f"{scratch}/a")
    assert back.schema == CRIME_SCHEMA and back.exceptAll(table).count() == 0 and table.exceptAll(back).count() == 0
    indexed = table.select(F.lit(0).alias("_idx"), *table.columns)
    indexed.write.option("header", True).csv(f"{scratch}/b")
    raw = spark.read.text(f"{scratch}/b")
    assert raw.count() > 0
    with_blank = spark.read.option("header", True).csv(f"{scratch}/b").withColumnRenamed("_idx", "_c0")
    with_blank.write.option("header", True).csv(f"{scratch}/c")
    assert read_crime_csv(spark, f"{scratch}/c").exceptAll(table).count() == 0


def stop(i, **kw):
    base = dict(stop_id=i, stop_date=dt.date(2015, 1, 1), year=2015, month=1, day_of_week="Thursday", hour=3.0,
                city="Marrowgate", subject_race="black", subject_sex="male", subject_age=30.0,
                reason_for_stop="Speeding", search_conducted=False, outcome="warning", outcome_missing=False,
                arrested=False, officer_id=1, violation=None, recorded_at=dt.datetime(2015, 1, 2))
    base.update(kw)
    return tuple(base[f.name] for f in STOP_SCHEMA.fields)


def test_stop_validation_and_quarantine(spark, scratch):
    rows = [stop(1), stop(1), stop(2, subject_age=999.0, hour=40.0), stop(3, hour=24.0), stop(4, subject_age=None),
            stop(5, recorded_at=dt.datetime(2014, 12, 31, 23, 0)), stop(6, subject_age=10.0, hour=23.0)]
    df = spark.createDataFrame(rows, STOP_SCHEMA)
    clean, quarantine = load_stop_records(df, f"{scratch}/stops")
    assert sorted(r["stop_id"] for r in clean.collect()) == [1, 4, 6]
    assert {r["stop_id"]: r["invalid_reason"] for r in quarantine.collect()} == {
        2: "age", 3: "hour", 5: "recorded_before_stop"}
    clean, quarantine = load_stop_records(df.limit(0), f"{scratch}/none")
    assert clean.columns == df.columns and clean.count() == quarantine.count() == 0


@pytest.mark.parametrize("most", [sources.MAX_REPEATED_IDS, 0])
def test_load_shuffles_whole_rows_of_copies_alone(spark, scratch, monkeypatch, most):
    moved, distinct = [], sources.distinct_stops
    monkeypatch.setattr(sources, "distinct_stops", lambda df: moved.append(df.count()) or distinct(df))
    monkeypatch.setattr(sources, "MAX_REPEATED_IDS", most, raising=False)
    rows = [stop(i) for i in range(20)] + [stop(3), stop(3), stop(None), stop(None), stop(50, hour=40.0), stop(50, hour=40.0)]
    clean, quarantine = load_stop_records(spark.createDataFrame(rows, STOP_SCHEMA), f"{scratch}/stops")
    assert sorted(map(str, clean.collect())) == sorted(map(str, spark.createDataFrame([stop(i) for i in (None, *range(20))], STOP_SCHEMA).collect()))
    assert [r["stop_id"] for r in quarantine.collect()] == [50]
    assert moved == ([3 + 2, 2] if most else [24, 2])


def test_merges_are_idempotent(spark, scratch):
    sch = "stop_id bigint, outcome string, recorded_at timestamp_ntz"
    t0 = dt.datetime(2015, 1, 1)
    target = spark.createDataFrame([(1, "a", t0), (2, "b", t0)], sch)
    merge_stops(f"{scratch}/s", target)
    delivery = spark.createDataFrame([(2, "B", dt.datetime(2016, 1, 1)), (3, "c", t0), (3, "c", t0)], sch)
    first = sorted(tuple(r) for r in merge_stops(f"{scratch}/s", delivery).collect())
    second = sorted(tuple(r) for r in merge_stops(f"{scratch}/s", delivery).collect())
    assert first == second == [(1, "a", t0), (2, "B", dt.datetime(2016, 1, 1)), (3, "c", t0)]
    sch2 = "city string, year int, population bigint"
    merge_crime(f"{scratch}/c", spark.createDataFrame([("A", 2015, 10), ("A", 2014, 9)], sch2))
    out = merge_crime(f"{scratch}/c", spark.createDataFrame([("A", 2015, 11), ("A", 2016, 12)], sch2))
    assert sorted(tuple(r) for r in out.collect()) == [("A", 2014, 9), ("A", 2015, 11), ("A", 2016, 12)]


def test_lateness_does_not_depend_on_the_time_zone(spark):
    from stopaudit.operators.quality import delay_days
    row = spark.sql("SELECT DATE'2015-03-07' AS d, TIMESTAMP_NTZ'2015-03-08 23:30:00' AS r")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert row.select(delay_days(row.d, row.r)).first()[0] == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_rates_shuffle_only_their_columns(spark, data_root):
    from stopaudit.plans import queries
    plan = queries.arrest_rate_ci(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "subject_race" in plan and "hashpartitioning(stop_id" in plan and "violation" not in plan and "reason_for_stop" not in plan
