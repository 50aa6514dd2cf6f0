"""Early warnings that a deployed model fails, drifts or gets worse."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanwright.functions.columns import log
from loanwright.operators.drift import score_drift
from loanwright.operators.metrics import first_arrivals, week_start

FLAGS = {"broken": "failed_share", "drifted": "js_divergence", "degraded": "accuracy_drop"}


def health_report(
    scores: DataFrame, applicants: DataFrame, threshold: float = 0.05, key: str = "SK_ID_CURR", label: str = "TARGET"
) -> DataFrame:
    """Per model version and week: failed scores, score drift and accuracy against the first week.

    The first delivery of each event counts. failed_share: events without a score (NaN
    included). js_divergence: drift of the scores from the version's first week with any.
    accuracy: share of right predictions among events with a prediction and a labelled
    applicant; accuracy_drop: how much it fell since the version's first week that has one.
    broken, drifted and degraded tell which of the three is above the threshold.
    """
    events = first_arrivals(scores.select("score_id", "ingested_at", "scored_at", "model_version", "SCORE", "PREDICTION", key))
    people = applicants.select(key, F.col(label).alias("label")).dropDuplicates([key])
    weekly = events.join(people, key, "left").groupBy("model_version", week_start(F.col("scored_at")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("n"),
        F.expr("avg(if(SCORE IS NULL OR isnan(SCORE), 1D, 0D))").alias("failed_share"),
        F.expr("avg(CASE WHEN label IS NOT NULL AND PREDICTION IS NOT NULL THEN if(PREDICTION = label, 1D, 0D) END)").alias("accuracy"),
    )
    drift = score_drift(events, week_start(F.col("scored_at"))).select(
        "model_version", F.col("period").alias("week_start"), "js_divergence"
    )
    first = Window.partitionBy("model_version").orderBy("week_start").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    report = weekly.join(drift, ["model_version", "week_start"], "left").withColumn(
        "accuracy_drop", F.first("accuracy", ignorenulls=True).over(first) - F.col("accuracy")
    )
    flags = [F.coalesce(F.col(measure) > threshold, F.lit(False)).alias(name) for name, measure in FLAGS.items()]
    return report.select(
        "model_version", "week_start", "n", "failed_share", "js_divergence", "accuracy", "accuracy_drop", *flags
    )


def log_warnings(report: DataFrame) -> DataFrame:
    """Log a warning for each raised flag; return the report, held as rows (one per version and week)."""
    rows = report.orderBy("model_version", "week_start").collect()
    for row in rows:
        for name, measure in FLAGS.items():
            if row[name]:
                log.warning("model %s, week of %s: %s (%s %.3f)", row.model_version, row.week_start, name, measure, row[measure])
    return report.sparkSession.createDataFrame(rows, report.schema)
