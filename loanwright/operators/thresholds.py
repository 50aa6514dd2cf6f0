"""Score thresholds per group that even out a model's false-positive rates without retraining."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanwright.functions.columns import double_sql, require_columns


def fair_thresholds(scored: DataFrame, by: str = "model_version", group: str = "CODE_GENDER", buckets: int = 256) -> DataFrame:
    """Per model version and group: the lowest threshold whose false-positive rate is not above the version's.

    scored: events with SCORE, PREDICTION and TARGET, none missing. Returns the version, group,
    n, threshold (null if even the highest score gives too many false positives), and accuracy
    and false-positive rate of PREDICTION (before) and of SCORE >= threshold (after).

    Equal scores are counted together first. The running count of false positives from the
    highest score down is then taken within score ranges, whose sums are added up apart, so
    no task sorts all scores of a large group.
    """
    require_columns(scored, [by, group, "SCORE", "PREDICTION", "TARGET"], "scored table")
    cuts = sorted(set(scored.approxQuantile("SCORE", [i / buckets for i in range(1, buckets)], 0.25 / buckets)))
    below = f"size(filter(array({', '.join(map(double_sql, cuts))}), c -> c < SCORE))" if cuts else "0"
    counts = scored.groupBy(F.col(by).alias("version"), F.col(group).alias("group"), "SCORE").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.expr("TARGET = 0")).alias("negatives"),
        F.count_if(F.expr("TARGET = 0 AND PREDICTION = 1")).alias("false_positives"),
        F.count_if(F.expr("PREDICTION = TARGET")).alias("correct"),
    ).withColumn("bucket", F.expr(below))

    one, version = Window.partitionBy("version", "group"), Window.partitionBy("version")
    higher = one.orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.groupBy("version", "group", "bucket").agg(
        F.sum("negatives").alias("negatives"), F.sum("false_positives").alias("false_positives")
    ).select(
        *[F.col(c).alias(f"_{c}") for c in ("version", "group", "bucket")],
        F.coalesce(F.sum("negatives").over(higher), F.lit(0)).alias("higher"),
        F.sum("negatives").over(one).alias("of_group"),
        F.coalesce(F.try_divide(F.sum("false_positives").over(version), F.sum("negatives").over(version)), F.lit(0.0)).alias("target"),
    )
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ("version", "group", "bucket")]
    down = Window.partitionBy("version", "group", "bucket").orderBy(F.desc("SCORE"))
    reached = counts.withColumn("reached", F.sum("negatives").over(down)).join(ranges, same)
    # The rate only grows towards lower scores, so the scores that pass are those from the threshold up.
    passing = reached.withColumn("passes", F.expr("coalesce(try_divide(higher + reached, of_group), 0D) <= target"))
    return passing.groupBy(F.col("version").alias(by), "group").agg(
        F.sum("n").alias("n"),
        F.expr("min(CASE WHEN passes THEN SCORE END)").alias("threshold"),
        F.expr("sum(correct) / sum(n)").alias("accuracy_before"),
        F.expr("sum(if(passes, n - negatives, negatives)) / sum(n)").alias("accuracy_after"),
        F.expr("coalesce(try_divide(sum(false_positives), sum(negatives)), 0D)").alias("false_positive_rate_before"),
        F.expr("coalesce(try_divide(sum(if(passes, negatives, 0)), sum(negatives)), 0D)").alias("false_positive_rate_after"),
    )


def apply_thresholds(scored: DataFrame, thresholds: DataFrame, by: str = "model_version", group: str = "CODE_GENDER") -> DataFrame:
    """Add FAIR_PREDICTION: 1 from the threshold of the event's version and group up, else 0.

    `thresholds` has one row per version and group, few enough to send to every task."""
    limits = thresholds.select(F.col(by).alias("_version"), F.col("group").alias("_group"), F.col("threshold").alias("_threshold"))
    same = [F.col(by).eqNullSafe(F.col("_version")), F.col(group).eqNullSafe(F.col("_group"))]
    joined = scored.join(F.broadcast(limits), same, "left")
    new = F.expr("if(SCORE >= _threshold, 1, 0)").alias("FAIR_PREDICTION")
    return joined.select(*[F.col(c) for c in scored.columns], new)
