"""End-to-end jobs: each runs one stage of the audit and stores its tables.

Each job returns a manifest DataFrame (table, path, rows) of what it wrote, so a scheduler or a
person can see the outputs of a run at a glance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopaudit.config import DEFAULT_CONFIG, RACE_BLIND_FEATURES
from stopaudit.operators import encode, flagging, logit, metrics, rates
from stopaudit.operators.classifier import score
from stopaudit.operators.importance import permutation_importance
from stopaudit.operators.prepare import cities_without_crime, fold_reasons
from stopaudit.plans import inputs, queries
from stopaudit.session import stored, work_path

CFG = DEFAULT_CONFIG


def _manifest(spark: SparkSession, written: list[tuple[str, str]]) -> DataFrame:
    rows = [(name, path, spark.read.parquet(path).count()) for name, path in written]
    return spark.createDataFrame(rows, "table string, path string, rows bigint")


def _save(df: DataFrame, path: str) -> str:
    df.write.mode("overwrite").parquet(path)
    return path


def descriptive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare and enrich the stops once, then store every descriptive rate table and the crime context."""
    out = work_path(spark, "descriptive_report", data_dir)
    crime = inputs.crime(spark, data_dir)
    base = inputs.prepared(spark, data_dir, CFG)
    enriched_path = _save(queries.enrich_stops_full(spark, data_dir), f"{out}/enriched_stops")
    enriched = spark.read.parquet(enriched_path)
    written = [("enriched_stops", enriched_path)]
    tables = {
        "cities_without_crime": cities_without_crime(base, crime),
        "dataset_summary": rates.dataset_summary(enriched),
        "arrest_rate_ci": rates.arrest_rate_ci(enriched, CFG),
        "arrest_rate_ci_by_reason": rates.arrest_rate_ci_by_reason(enriched, CFG),
        "arrest_rate_matrix": rates.arrest_rate_matrix(enriched, CFG),
        "search_rate": rates.search_rate(enriched, CFG),
        "outcome_distribution": rates.outcome_distribution(enriched),
        "season_counts": rates.season_counts(enriched),
        "hour_weekday_counts": rates.hour_weekday_counts(enriched),
        "city_year_context": rates.city_year_context(enriched, crime),
        "crime_avg_by_city": rates.crime_avg_by_city(crime, CFG),
    }
    for name, df in tables.items():
        written.append((name, _save(df, f"{out}/{name}")))
    return _manifest(spark, written)


def arrest_odds_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare, fold reasons, dummy-code, fit the logistic arrest model and store its tables."""
    out = work_path(spark, "arrest_odds_model", data_dir)
    rows = logit.model_rows(fold_reasons(inputs.enriched(spark, data_dir, CFG), CFG))
    rows_path = _save(rows.select("stop_id", "y", *logit.NUMERIC, *logit.CATEGORICAL), f"{out}/model_rows")
    rows = stored(logit.counted_rows(spark.read.parquet(rows_path)), f"{out}/row_counts")
    dummies = logit.predictor_names(logit.design_levels(rows))
    wide = logit.design_wide(rows, dummies)
    names, cols = logit.predictor_list(dummies), logit.feature_columns(dummies)
    model = logit.fit_logit(wide, names, cols)
    coefs = logit.coefficient_table(model, names, spark)
    written = [("model_rows", rows_path),
               ("logit_coefficients", _save(coefs, f"{out}/logit_coefficients")),
               ("logit_fit", _save(logit.fit_summary(model, spark), f"{out}/logit_fit")),
               ("odds_ratios", _save(logit.odds_ratio_table(coefs), f"{out}/odds_ratios"))]
    return _manifest(spark, written)


def race_blind_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the race-blind classifier, evaluate it on held-out stops and store metrics and importances."""
    out = work_path(spark, "race_blind_classifier", data_dir)
    model = queries.race_blind_model(spark, data_dir)
    rows = inputs.stored_model_table(spark, data_dir, CFG)
    test = inputs.test_part(rows)
    scored_path = _save(score(model, test, RACE_BLIND_FEATURES).select("stop_id", "label", "score"),
                        f"{out}/test_scores")
    scored = spark.read.parquet(scored_path)
    sweep = metrics.f1_sweep(scored, "score", "label", CFG.f1_grid_size)
    best = metrics.best_threshold(sweep)
    written = [
        ("test_scores", scored_path),
        ("split_balance", _save(encode.split_balance(rows), f"{out}/split_balance")),
        ("roc_auc", _save(metrics.roc_auc(scored, "score", "label"), f"{out}/roc_auc")),
        ("average_precision", _save(metrics.average_precision(scored, "score", "label"), f"{out}/average_precision")),
        ("roc_curve", _save(metrics.roc_curve(scored, "score", "label"), f"{out}/roc_curve")),
        ("pr_curve", _save(metrics.pr_curve(scored, "score", "label"), f"{out}/pr_curve")),
        ("f1_sweep", _save(sweep, f"{out}/f1_sweep")),
        ("confusion_matrix", _save(metrics.confusion_matrix(best), f"{out}/confusion_matrix")),
        ("permutation_importance", _save(
            permutation_importance(model, encode.importance_sample(test, CFG), RACE_BLIND_FEATURES,
                                   CFG.importance_repeats, CFG.seed), f"{out}/permutation_importance")),
    ]
    return _manifest(spark, written)


def suspicion_flagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all stops with the race-blind model, build each city's lagged history and flag groups.

    The history uses the scores of every arrested stop (training rows included); the audit
    groups only the held-out arrested stops, so no group is judged on scores the model was fit to.
    """
    out = work_path(spark, "suspicion_flagging", data_dir)
    scored = queries.scored_stops(spark, data_dir)
    arrests = scored.filter(F.col("arrested"))
    history = flagging.suspicion_history(arrests, CFG)
    history_path = _save(history, f"{out}/suspicion_history")
    history = spark.read.parquet(history_path)
    audit = flagging.flag_audit(arrests.filter(F.col("part") == "test"), history, CFG)
    audit_path = _save(audit, f"{out}/flag_audit")
    audit = spark.read.parquet(audit_path)
    written = [("suspicion_history", history_path), ("flag_audit", audit_path),
               ("flag_summary", _save(flagging.flag_summary(audit), f"{out}/flag_summary")),
               ("flagged_by_race", _save(flagging.flagged_by_race(audit), f"{out}/flagged_by_race"))]
    return _manifest(spark, written)
