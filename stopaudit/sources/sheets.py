"""Yearly crime spreadsheets delivered as cell lines ``(file_name, row_no, cells)``.

Each file has title lines, a header line whose first cell is ``City``, data lines and footnotes.
Header names, column sets and city spellings vary by year. The steps below find each file's
header line, map header cells to unified column names and turn data lines into one city-year
table. All work is set-based: the per-file header maps are tiny and joined back by file name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopaudit.functions.text import strip_trailing_digits
from stopaudit.sources.crime import CRIME_SCHEMA

# Header text (normalised, lower case) -> unified crime column.
HEADER_NAMES = {
    "city": "city",
    "population": "population",
    "violent crime": "violent_crime",
    "murder and nonnegligent manslaughter": "murder",
    "forcible rape": "forcible_rape",
    "robbery": "robbery",
    "aggravated assault": "aggravated_assault",
    "property crime": "property_crime",
    "burglary": "burglary",
    "larceny-theft": "larceny_theft",
    "motor vehicle theft": "motor_vehicle_theft",
    "arson": "arson",
}

# Former city names -> current names.
CITY_RENAMES = {"Marrowgate-Ashby": "Marrowgate"}


def first_cell(cells: F.Column) -> F.Column:
    return F.try_element_at(cells, F.lit(1))


def state_lines(cells: DataFrame, name_part: str = "north") -> DataFrame:
    """Lines of the files whose name contains ``name_part`` in any letter case."""
    return cells.filter(F.lower(F.col("file_name")).contains(name_part.lower()))


def file_year(file_name: F.Column) -> F.Column:
    """The text between the last '-' and the following '.' of a file name, as int."""
    return F.regexp_extract(file_name, r".*-([^.]*)", 1).try_cast("int")


def sheet_headers(cells: DataFrame, name_part: str = "north") -> DataFrame:
    """One row per state file: year, header line number (null if none), rejected flag, data line count."""
    hdr = headers(cells, name_part)
    counts = (state_lines(cells, name_part).join(hdr, "file_name")
              .groupBy("file_name")
              .agg(F.count_if(F.col("row_no") > F.col("header_row_no")).alias("data_lines")))
    return hdr.join(counts, "file_name").select(
        "file_name", "year", "header_row_no",
        F.col("header_row_no").isNull().alias("rejected"),
        F.col("data_lines").cast("long").alias("data_lines"),
    )


def _header_counts(cells: DataFrame, name_part: str) -> DataFrame:
    lines = state_lines(cells, name_part)
    is_header = F.trim(first_cell(F.col("cells"))) == "City"
    return lines.groupBy("file_name").agg(F.min(F.when(is_header, F.col("row_no"))).alias("header_row_no"))


def headers(cells: DataFrame, name_part: str = "north") -> DataFrame:
    """file_name, year, header_row_no for every state file (header_row_no null when rejected)."""
    return _header_counts(cells, name_part).withColumn("year", file_year(F.col("file_name")))


def normalise_header(raw: F.Column) -> F.Column:
    """Join words split by a line break after '-', other breaks to blanks, collapse blanks, trim, drop digits."""
    s = F.regexp_replace(raw, r"-\r?\n", "-")
    s = F.regexp_replace(s, r"\r?\n", " ")
    s = F.trim(F.regexp_replace(s, r" +", " "))
    return strip_trailing_digits(s)


def header_column(raw: F.Column) -> F.Column:
    """Unified column name of a header cell, or null when it feeds no output column."""
    pairs = []
    for k, v in HEADER_NAMES.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), F.lower(normalise_header(raw)))


def sheet_column_names(cells: DataFrame, name_part: str = "north") -> DataFrame:
    """One row per non-null header cell of each accepted state file with its unified name."""
    hdr = headers(cells, name_part).filter(F.col("header_row_no").isNotNull())
    lines = state_lines(cells, name_part)
    header_lines = lines.join(hdr.select("file_name", F.col("header_row_no").alias("row_no")),
                              ["file_name", "row_no"])
    return (header_lines.select("file_name", F.posexplode("cells").alias("position", "raw_name"))
            .filter(F.col("raw_name").isNotNull())
            .select("file_name", F.col("position").cast("int").alias("position"), "raw_name",
                    header_column(F.col("raw_name")).alias("column_name")))


def repair_city(first: F.Column) -> F.Column:
    """Trim, drop footnote digits and map former names to current ones."""
    name = F.trim(strip_trailing_digits(F.trim(first)))
    pairs = []
    for k, v in CITY_RENAMES.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), name), name)


def data_lines(cells: DataFrame, name_part: str = "north") -> DataFrame:
    """Lines after the header line of each accepted state file, with year and repaired city."""
    hdr = headers(cells, name_part).filter(F.col("header_row_no").isNotNull())
    lines = state_lines(cells, name_part)
    return (lines.join(hdr, "file_name")
            .filter(F.col("row_no") > F.col("header_row_no"))
            .withColumn("city", repair_city(first_cell(F.col("cells")))))


def sheet_city_year_counts(cells: DataFrame, cities: tuple[str, ...], name_part: str = "north") -> DataFrame:
    """Number of data lines per kept city and year."""
    return (data_lines(cells, name_part).filter(F.col("city").isin(*cities))
            .groupBy("city", "year").agg(F.count(F.lit(1)).alias("lines")))


def _parse_count(cell: F.Column, dtype) -> F.Column:
    return F.trim(F.regexp_replace(cell, ",", "")).try_cast(dtype)


def ingest_sheets(cells: DataFrame, cities: tuple[str, ...], name_part: str = "north") -> DataFrame:
    """One clean city-year crime row per kept city and year; on repeats the earlier line wins."""
    names = (sheet_column_names(cells, name_part).filter(F.col("column_name").isNotNull())
             .groupBy("file_name", "column_name").agg(F.min("position").alias("position")))
    layout = names.groupBy("file_name").agg(
        F.map_from_entries(F.collect_list(F.struct("column_name", "position"))).alias("layout"))
    rows = (data_lines(cells, name_part).filter(F.col("city").isin(*cities))
            .join(layout, "file_name"))
    values = []
    for f in CRIME_SCHEMA.fields:
        if f.name in ("city", "year"):
            continue
        pos = F.try_element_at(F.col("layout"), F.lit(f.name))
        cell = F.when(pos.isNotNull(), F.try_element_at(F.col("cells"), pos + 1))
        values.append(_parse_count(cell, f.dataType).alias(f.name))
    parsed = rows.select("city", "year", "row_no", "file_name", *values)
    value_names = [f.name for f in CRIME_SCHEMA.fields if f.name not in ("city", "year")]
    earliest = F.min(F.struct("row_no", "file_name", *value_names)).alias("first")
    return (parsed.groupBy("city", "year").agg(earliest)
            .select("city", "year", *[F.col(f"first.{n}").alias(n) for n in value_names]))


def rejected_files(cells: DataFrame, name_part: str = "north") -> DataFrame:
    """State files without a header line."""
    return headers(cells, name_part).filter(F.col("header_row_no").isNull()).select("file_name", "year")
