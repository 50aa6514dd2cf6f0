"""Sliced model evaluation: accuracy and false-positive rate, overall and per group.

Every metric here is a ratio of confusion counts, and counts add up. So one scan reduces the
scored rows to a few counts per group (partial aggregation before the shuffle), and all the
rest - rates, the overall row, gaps and flags - is arithmetic over that tiny table. Invalid
labels or predictions fail the query when it runs (`raise_error`), without an extra pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanwright.functions.columns import col, require_columns

AUDIT_COLUMNS = [
    "group",
    "is_overall",
    "n",
    "accuracy",
    "false_positive_rate",
    "accuracy_gap",
    "false_positive_rate_gap",
    "accuracy_flag",
    "false_positive_rate_flag",
]


def first_arrivals(events: DataFrame, event_id: str = "score_id", arrival: str = "ingested_at") -> DataFrame:
    """Keep each event's earliest-arriving copy; later re-deliveries are dropped.

    Ties on arrival time are exact copies, so the choice is deterministic.
    """
    require_columns(events, [event_id, arrival], "event table")
    rest = [c for c in events.columns if c not in (event_id, arrival)]
    picked = events.groupBy(col(event_id).alias(event_id)).agg(
        F.min(col(arrival)).alias(arrival), *[F.min_by(col(c), col(arrival)).alias(c) for c in rest]
    )
    return picked.select(*[col(c) for c in events.columns])


def scored_set(
    scores: DataFrame,
    applicants: DataFrame,
    key: str = "SK_ID_CURR",
    label: str = "TARGET",
    group: str = "CODE_GENDER",
    prediction: str = "PREDICTION",
) -> DataFrame:
    """Distinct score events with a prediction, each with its applicant's label and group.

    Repeated applicant rows are copies and match once. Applicants are reduced to one row
    per key before the join, so the join never multiplies events.
    """
    require_columns(applicants, [key, label, group], "applicant table")
    require_columns(scores, [key, prediction], "score table")
    events = first_arrivals(scores).where(col(prediction).isNotNull())
    people = applicants.select(col(key).alias(key), col(label).alias(label), col(group).alias(group)).dropDuplicates([key])
    return events.join(people, key, "inner")


def _check_binary(invalid: Column, value: Column, what: str) -> Column:
    return F.when(invalid > 0, F.raise_error(F.lit(f"{what}: labels and predictions must be 0 or 1"))).otherwise(value)


def confusion(
    scored: DataFrame,
    by: Sequence[str],
    label: str = "TARGET",
    prediction: str = "PREDICTION",
) -> DataFrame:
    """Per group: n, correct, negatives, false_positives (and invalid, the rows not 0/1)."""
    require_columns(scored, [label, prediction, *by], "scored table")
    y, p = col(label), col(prediction)
    bad = y.isNull() | p.isNull() | ~y.isin(0, 1) | ~p.isin(0, 1)
    return scored.groupBy(*[col(b).alias(b) for b in by]).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(y == p).alias("correct"),
        F.count_if(y == 0).alias("negatives"),
        F.count_if((y == 0) & (p == 1)).alias("false_positives"),
        F.count_if(bad).alias("invalid"),
    )


def rates(counts: DataFrame) -> DataFrame:
    """Add accuracy = correct / n (null without rows) and false_positive_rate = fp / negatives (0 without negatives)."""
    acc = F.try_divide(F.col("correct"), F.col("n")).cast("double")
    fpr = F.coalesce(F.try_divide(F.col("false_positives"), F.col("negatives")), F.lit(0.0)).cast("double")
    return counts.withColumn("accuracy", _check_binary(F.col("invalid"), acc, "accuracy")).withColumn(
        "false_positive_rate", _check_binary(F.col("invalid"), fpr, "false positive rate")
    )


def _with_overall(counts: DataFrame, by: Sequence[str], group: str) -> DataFrame:
    keys = [b for b in by if b != group]
    groups = counts.withColumnRenamed(group, "group").withColumn("is_overall", F.lit(False))
    total = counts.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in ("n", "correct", "negatives", "false_positives", "invalid")]
    )
    total = total.where(F.col("n").isNotNull())
    total = total.withColumn("group", F.lit(None).cast("string")).withColumn("is_overall", F.lit(True))
    return groups.unionByName(total)


def group_metrics(scored: DataFrame, group: str = "CODE_GENDER", label: str = "TARGET", prediction: str = "PREDICTION") -> DataFrame:
    """Per group value: n, correct, negatives, false_positives, accuracy, false_positive_rate."""
    out = rates(confusion(scored, [group], label, prediction)).withColumnRenamed(group, "group")
    return out.select("group", "n", "correct", "negatives", "false_positives", "accuracy", "false_positive_rate")


def overall_accuracy(scored: DataFrame, label: str = "TARGET", prediction: str = "PREDICTION") -> DataFrame:
    return rates(confusion(scored, [], label, prediction)).select("n", "accuracy")


def overall_false_positive_rate(scored: DataFrame, label: str = "TARGET", prediction: str = "PREDICTION") -> DataFrame:
    out = rates(confusion(scored, [], label, prediction))
    return out.select("negatives", "false_positives", "false_positive_rate")


def audit(
    scored: DataFrame,
    group: str = "CODE_GENDER",
    label: str = "TARGET",
    prediction: str = "PREDICTION",
    threshold: float = 0.05,
    min_group_size: int = 1,
    by: Sequence[str] = (),
) -> DataFrame:
    """Overall and per-group accuracy and false-positive rate, with gaps and flags.

    A gap is the largest minus the smallest group value (overall row, a missing group value
    and groups under min_group_size left out); a flag is gap > threshold, unrounded. With
    `by`, the audit runs separately per value of those columns.
    """
    require_columns(scored, [label, prediction, group, *by], "scored table")
    by = list(by)
    counts = confusion(scored, [*by, group], label, prediction)
    return audit_from_counts(counts, group, threshold, min_group_size, by)


def audit_from_counts(
    counts: DataFrame,
    group: str = "CODE_GENDER",
    threshold: float = 0.05,
    min_group_size: int = 1,
    by: Sequence[str] = (),
) -> DataFrame:
    """The audit table from confusion counts per group (see `confusion`), which add up."""
    by = list(by)
    table = rates(_with_overall(counts, [*by, group], group))
    eligible = (~F.col("is_overall")) & F.col("group").isNotNull() & (F.col("n") >= F.lit(min_group_size))
    w = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    for m in ("accuracy", "false_positive_rate"):
        v = F.when(eligible, F.col(m))
        table = table.withColumn(f"{m}_gap", (F.max(v).over(w) - F.min(v).over(w)).cast("double"))
        table = table.withColumn(f"{m}_flag", F.coalesce(F.col(f"{m}_gap") > F.lit(threshold), F.lit(False)))
    return table.select(*by, *AUDIT_COLUMNS)


def disparity(
    scored: DataFrame,
    group: str = "CODE_GENDER",
    label: str = "TARGET",
    prediction: str = "PREDICTION",
    threshold: float = 0.05,
    min_group_size: int = 1,
) -> DataFrame:
    """Per metric: largest and smallest group value, gap = max - min, flag = gap > threshold."""
    g = group_metrics(scored, group, label, prediction).where(
        F.col("group").isNotNull() & (F.col("n") >= F.lit(min_group_size))
    )
    long = g.select(
        F.inline(
            F.array(
                F.struct(F.lit("accuracy").alias("metric"), F.col("accuracy").alias("value")),
                F.struct(F.lit("false_positive_rate").alias("metric"), F.col("false_positive_rate").alias("value")),
            )
        )
    )
    out = long.groupBy("metric").agg(F.max("value").alias("max_value"), F.min("value").alias("min_value"))
    out = out.withColumn("gap", F.col("max_value") - F.col("min_value"))
    return out.withColumn("flag", F.col("gap") > F.lit(threshold)).select("metric", "max_value", "min_value", "gap", "flag")


def week_start(ts: Column) -> Column:
    """Monday 00:00 UTC of the timestamp's week, whatever the session time zone."""
    monday = 4 * 86400  # 1970-01-01 was a Thursday; the first Monday is four days later
    secs = F.unix_seconds(ts.cast("timestamp"))
    return F.timestamp_seconds(F.floor((secs - monday) / 604800) * 604800 + monday)


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts.cast("timestamp")) / 86400).cast("int"))


def metrics_by_period(
    scored: DataFrame,
    period: Column,
    period_name: str,
    group: str = "CODE_GENDER",
    label: str = "TARGET",
    prediction: str = "PREDICTION",
) -> DataFrame:
    """Per period with events: one row per group value and one overall row."""
    with_p = scored.withColumn(period_name, period)
    return period_metrics_from_counts(confusion(with_p, [period_name, group], label, prediction), period_name, group)


def period_metrics_from_counts(counts: DataFrame, period_name: str, group: str = "CODE_GENDER") -> DataFrame:
    """Per-period rows (per group and overall) from confusion counts per (period, group)."""
    table = rates(_with_overall(counts, [period_name, group], group))
    return table.select(period_name, "group", "is_overall", "n", "accuracy", "false_positive_rate")


def with_baseline_predictions(df: DataFrame, key: str = "SK_ID_CURR", seed: int = 42, prediction: str = "PREDICTION") -> DataFrame:
    """Add a reproducible 0/1 PREDICTION per key, unless the table already has one.

    The draw hashes '<seed>:<key>' with MD5, so equal keys always agree, whatever the row
    order or partitioning.
    """
    from loanwright.functions.hashing import seeded_coin

    if prediction in df.columns:
        return df
    require_columns(df, [key])
    return df.withColumn(prediction, seeded_coin(col(key), seed))


def calibration_by_week(
    scores: DataFrame, applicants: DataFrame, key: str = "SK_ID_CURR", label: str = "TARGET", bins: int = 10
) -> DataFrame:
    """Mean score and observed default rate per model version, Monday-started UTC week and bin.

    The first delivery of each event counts, if it has a score and its applicant a label row.
    Bin i of `bins` holds scores from (i - 1) / bins up to, but not including, i / bins; the
    last one also holds 1. Bins without events have no row.
    """
    require_columns(scores, ["score_id", "ingested_at", "scored_at", "model_version", "SCORE", key], "score table")
    events = first_arrivals(scores.select("score_id", "ingested_at", "scored_at", "model_version", "SCORE", key))
    people = applicants.select(key, label).dropDuplicates([key])
    known = events.where("SCORE IS NOT NULL AND NOT isnan(SCORE)").join(people, key)
    # Comparing with each edge avoids the rounding of SCORE * bins.
    edges = ", ".join(f"{i}D / {bins}D" for i in range(1, bins))
    placed = known.withColumn("bin", F.expr(f"1 + size(filter(array({edges}), e -> SCORE >= e))"))
    return placed.groupBy("model_version", week_start(F.col("scored_at")).alias("week_start"), "bin").agg(
        F.count(F.lit(1)).alias("n"), F.avg("SCORE").alias("mean_score"), F.avg(F.col(label).cast("double")).alias("default_rate")
    )


def compare_versions(scores: DataFrame, applicants: DataFrame, key: str = "SK_ID_CURR", label: str = "TARGET") -> DataFrame:
    """Each pair of model versions on the applicants that both have scored.

    The first delivery of each event counts, if it has a score and a prediction; per applicant
    and version the latest one. Returns version_a and version_b (in code-point order), n, the
    mean score of each, flipped_share (applicants whose prediction differs), and over the
    n_labelled applicants with a label the accuracy of each (null without any). An applicant's
    versions are gathered in one small list, so the table is not joined with itself.
    """
    events = first_arrivals(scores.select("score_id", "ingested_at", "scored_at", "model_version", "SCORE", "PREDICTION", key))
    whole = events.where("SCORE IS NOT NULL AND NOT isnan(SCORE) AND PREDICTION IS NOT NULL")
    latest = whole.groupBy(key, "model_version").agg(F.max(F.struct("scored_at", "score_id", "SCORE", "PREDICTION")).alias("e"))
    scored = F.struct(F.col("model_version").alias("version"), F.col("e.SCORE").alias("score"), F.col("e.PREDICTION").alias("prediction"))
    versions = latest.groupBy(key).agg(F.collect_list(scored).alias("v")).where("size(v) > 1")
    people = applicants.select(key, F.col(label).alias("label")).dropDuplicates([key])
    pairs = versions.join(people, key, "left").selectExpr(
        "label", "inline(flatten(transform(v, a -> transform(filter(v, b -> a.version < b.version), b -> struct(a, b)))))"
    )
    return pairs.groupBy(F.col("a.version").alias("version_a"), F.col("b.version").alias("version_b")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("a.score").alias("mean_score_a"),
        F.avg("b.score").alias("mean_score_b"),
        F.expr("avg(if(a.prediction <> b.prediction, 1D, 0D))").alias("flipped_share"),
        F.count("label").alias("n_labelled"),
        F.expr("avg(CASE WHEN label IS NOT NULL THEN if(a.prediction = label, 1D, 0D) END)").alias("accuracy_a"),
        F.expr("avg(CASE WHEN label IS NOT NULL THEN if(b.prediction = label, 1D, 0D) END)").alias("accuracy_b"),
    )
