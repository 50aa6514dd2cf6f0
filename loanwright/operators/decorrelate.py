"""Removing the linear dependence of features on a sensitive categorical column.

With the sensitive column encoded as one indicator per value, the least-squares fit of a
feature on the centred indicators is the per-value mean minus the overall mean. Subtracting
alpha times that fit leaves every group with the same mean (zero covariance with each
indicator at alpha = 1) and returns the input at alpha = 0. The fit is a grouped aggregate
with one row per sensitive value (its overall mean a window over those few rows), joined
back to the rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanwright.functions.columns import col, double_sql, present, quoted, require_columns
from loanwright.operators.quantiles import exact_medians


@dataclass(frozen=True)
class GroupShifts:
    """How far each group's mean of each feature lies from the overall mean, and the fill values."""

    sensitive: str
    features: list[str]
    fills: dict[str, float | None]
    shifts: DataFrame

    def _filled(self, df: DataFrame) -> list[Column]:
        return [F.coalesce(present(df, f).cast("double"), F.lit(self.fills.get(f)).cast("double")).alias(f) for f in self.features]

    def apply(self, df: DataFrame, alpha: float = 1.0, keep: Sequence[str] = ()) -> DataFrame:
        """`keep` columns and each feature without alpha times its group's shift.

        A group that the fitted table lacks is not shifted.
        """
        base = df.select(*[col(k).alias(k) for k in keep], col(self.sensitive).alias("_group"), *self._filled(df))
        # Spark cannot tell how small the shifts are; unasked, it would send each group's rows to one task.
        joined = base.join(F.broadcast(self.shifts), F.col("_group").eqNullSafe(F.col("_g")), "left")
        freed = [(col(f) - F.lit(alpha) * F.coalesce(f"_d_{i}", F.lit(0.0))).alias(f) for i, f in enumerate(self.features)]
        return joined.select(*[col(k) for k in keep], *freed)


def fit_group_shifts(df: DataFrame, sensitive: str, features: Sequence[str], impute: bool = True) -> GroupShifts:
    """Learn from df what removes the linear dependence of its features on a categorical column.

    Gaps count as the feature's exact median (when impute is set). A missing sensitive value is
    its own group.
    """
    features = list(features)
    require_columns(df, [sensitive, *features])
    fitted = GroupShifts(sensitive, features, exact_medians(df, features) if impute else {}, df)
    base = df.select(col(sensitive).alias("_group"), *fitted._filled(df))
    groups = base.groupBy("_group").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(f).alias(f"_s_{i}") for i, f in enumerate(features)]
    )
    every = Window.partitionBy(F.lit(0))
    shift = groups.select(
        F.col("_group").alias("_g"),
        *[
            (F.col(f"_s_{i}") / F.col("_n") - F.sum(f"_s_{i}").over(every) / F.sum("_n").over(every)).alias(f"_d_{i}")
            for i in range(len(features))
        ],
    )
    # Fetched once, so that applying the shifts does not repeat the aggregate.
    return replace(fitted, shifts=df.sparkSession.createDataFrame(shift.collect(), shift.schema))


def remove_correlation(
    df: DataFrame,
    sensitive: str,
    features: Sequence[str],
    alpha: float = 1.0,
    keep: Sequence[str] = (),
    impute: bool = True,
) -> DataFrame:
    """Return `keep` columns and each feature x as x - alpha * (group mean - overall mean).

    Gaps in a feature are first filled with its exact median (when impute is set); the
    sensitive column is dropped from the output. A missing sensitive value is its own group.
    """
    require_columns(df, [sensitive, *features, *keep])
    return fit_group_shifts(df, sensitive, features, impute).apply(df, alpha, keep)


def remove_linear_dependence(
    df: DataFrame,
    sensitive: Sequence[str],
    features: Sequence[str],
    alpha: float = 1.0,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Remove the least-squares fit of each feature on numeric sensitive columns.

    With centred sensitive columns S and a feature x, b = pinv(cov(S, S)) cov(S, x) and the
    output is x - alpha * (S - mean(S)) b; the sensitive columns are dropped. One aggregate
    gathers the means and the (k + m) x k covariances (k sensitive columns, m features),
    the small solve runs on the driver with a pseudo-inverse (so collinear or constant
    sensitive columns are fine), and one projection applies it. Rows with a missing value
    in a sensitive column or feature should be filled first; they pass through as NULL.
    """
    import numpy as np

    require_columns(df, [*sensitive, *features, *keep])
    s_cols, f_cols = list(sensitive), list(features)
    exprs = [f"avg(CAST({quoted(c)} AS DOUBLE))" for c in s_cols + f_cols]
    for a in s_cols:
        for b in s_cols + f_cols:
            exprs.append(f"covar_pop(CAST({quoted(a)} AS DOUBLE), CAST({quoted(b)} AS DOUBLE))")
    row = [0.0 if v is None else float(v) for v in df.selectExpr(*exprs).first()]
    k, m = len(s_cols), len(f_cols)
    means = row[: k + m]
    cov = np.array(row[k + m :]).reshape(k, k + m)
    coef = np.linalg.pinv(cov[:, :k]) @ cov[:, k:]
    out = [quoted(c) for c in keep]
    for j, f in enumerate(f_cols):
        fit = " + ".join(
            f"(CAST({quoted(s)} AS DOUBLE) - {double_sql(means[i])}) * {double_sql(float(coef[i, j]))}" for i, s in enumerate(s_cols)
        )
        out.append(f"CAST({quoted(f)} AS DOUBLE) - {double_sql(float(alpha))} * ({fit}) AS {quoted(f)}")
    return df.selectExpr(*out)
