"""Analysis parameters and reference lists shared by every job.

Everything that changes what a job computes lives in :class:`AuditConfig`, so a run is
described by one value that can be logged next to its outputs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Studied subject races, in report order.
RACE_ORDER = ("black", "white", "hispanic", "asian/pacific islander")

# Studied cities, in report order.
CITY_ORDER = ("Marrowgate", "Quillport", "Tansy Ridge", "Vellmoor", "Oxhollow", "Carrow-Bend")

# Display labels for column names; other names are title-cased.
COLUMN_LABELS = {
    "violent_crime_rate": "Violent Crime Rate (per 1,000)",
    "property_crime_rate": "Property Crime Rate (per 1,000)",
    "subject_age": "Age (years)",
    "subject_race": "Race",
    "subject_sex": "Sex",
    "city": "City",
    "arrest_rate": "Arrest Rate (%)",
    "search_rate": "Search Rate (%)",
    "outcome": "Outcome",
    "search_conducted": "Search Conducted",
    "arrested": "Arrested",
    "year": "Year",
    "month": "Month",
    "hour": "Hour",
    "day_of_week": "Day of Week",
    "reason_for_stop": "Reason for Stop",
}

# Display labels for stop outcomes, keyed by the lower-case outcome.
OUTCOME_LABELS = {"warning": "Warning", "citation": "Citation", "arrest": "Arrest"}

# Display labels for fixed model predictors; dummy columns are labelled by prefix.
PREDICTOR_LABELS = {
    "const": "Intercept",
    "subject_age": "Age (years)",
    "violent_crime_rate": "Violent Crime Rate (per 1,000)",
}

# Prefix of a dummy column -> label prefix, and whether the level is title-cased.
PREDICTOR_PREFIXES = (
    ("subject_race_", "Race: ", "race"),
    ("subject_sex_", "Sex: ", "title"),
    ("reason_cat_", "Stop reason: ", "keep"),
    ("city_", "City: ", "keep"),
)

# The six audit groupings; every grouping also includes city and year.
AUDIT_GROUPINGS = (
    ("race", ("subject_race",)),
    ("sex,race", ("subject_sex", "subject_race")),
    ("race,sex,season", ("subject_race", "subject_sex", "season")),
    ("sex,season", ("subject_sex", "season")),
    ("sex", ("subject_sex",)),
    ("race,season", ("subject_race", "season")),
)

# Features of the race-blind classifier, in vector order.
RACE_BLIND_FEATURES = (
    "subject_age", "reason_enc", "city_enc", "hour", "year", "month", "dow_enc", "violent_crime_rate",
)

# Features of the search-aware classifier variant, in vector order.
SEARCH_AWARE_FEATURES = (
    "subject_age", "reason_enc", "city_enc", "search_conducted", "hour", "year", "month", "dow_enc",
    "violent_crime_rate",
)


@dataclass(frozen=True)
class GbtParams:
    """Gradient-boosted tree settings of the arrest classifier."""

    rounds: int = 300
    max_depth: int = 3
    learning_rate: float = 0.1
    min_rows_per_leaf: int = 100
    max_bins: int = 255
    #: Training rows are dealt over a number of partitions that follows from theirs alone, so that the same stops and
    #: seed give the same trees on any cluster.
    partitions: int = 4
    #: More partitions than ``partitions`` are made when they would hold more rows than this.
    partition_rows: int = 170_000


@dataclass(frozen=True)
class AuditConfig:
    """Parameters of the stop audit."""

    race_order: tuple[str, ...] = RACE_ORDER
    city_order: tuple[str, ...] = CITY_ORDER
    seed: int = 42
    z: float = 1.96
    min_reason_group: int = 200
    top_reasons: int = 8
    excluded_reason: str = "Driving While Impaired"
    test_fraction: float = 0.2
    f1_grid_size: int = 998
    importance_rows: int = 20000
    importance_repeats: int = 5
    flag_std_multiplier: float = 0.5
    flag_min_arrests: int = 30
    late_days: int = 30
    gap_draws: int = 2000
    min_release_group: int = 10
    month_close_days: int = 60
    gbt: GbtParams = field(default_factory=GbtParams)
    search_gbt: GbtParams = field(default_factory=lambda: GbtParams(max_depth=6))


DEFAULT_CONFIG = AuditConfig()
