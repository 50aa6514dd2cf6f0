"""A default-risk model on the wide feature table, trained and applied with Spark ML.

Gaps are filled with values learned on the training rows only (exact medians), features
are standardised, and a regularised logistic regression is fitted by distributed gradient
aggregation. Scores are the predicted probability of default. A fitted model is one Spark ML
pipeline, fill values included, so it can be saved and used again on its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from loanwright.functions.columns import col, double_sql, numeric_columns, quoted
from loanwright.operators.impute import fit_fills


def feature_columns(df: DataFrame, key: str, label: str, extra_exclude: Sequence[str] = ()) -> list[str]:
    skip = {key, label, "PREDICTION", *extra_exclude}
    return numeric_columns(df, exclude=skip)


def train_model(
    train: DataFrame, label: str = "TARGET", features: Sequence[str] = (), reg: float = 0.01, max_iter: int = 50
) -> PipelineModel:
    """Fit on the rows of `train` that have a label."""
    medians = {f.column: f.median for f in fit_fills(train, features)}
    # Columns with no value at all in training carry no information; they become 0.
    filled = [
        f"coalesce(nanvl(CAST({quoted(n)} AS double), NULL), {double_sql(medians.get(n, 0.0))}) AS _f_{i}" for i, n in enumerate(features)
    ]
    stages = [
        SQLTransformer(statement=f"SELECT *, {', '.join(filled)} FROM __THIS__"),
        VectorAssembler(inputCols=[f"_f_{i}" for i in range(len(features))], outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        LogisticRegression(
            featuresCol="_features", labelCol="_label", probabilityCol="_probability", regParam=reg, elasticNetParam=0.0, maxIter=max_iter
        ),
    ]
    labelled = train.where(col(label).isNotNull())
    return Pipeline(stages=stages).fit(labelled.select(col(label).cast("double").alias("_label"), *[col(n) for n in features]))


def score_with(model: PipelineModel, df: DataFrame, features: Sequence[str], key: str = "SK_ID_CURR") -> DataFrame:
    """(key, SCORE) for every row of df, which needs the model's features."""
    out = model.transform(df.select(col(key), *[col(n) for n in features]))
    return out.select(col(key).alias(key), vector_to_array("_probability")[1].cast("double").alias("SCORE"))


def train_and_score(
    train: DataFrame,
    score: DataFrame,
    key: str = "SK_ID_CURR",
    label: str = "TARGET",
    features: Sequence[str] | None = None,
    reg: float = 0.01,
    max_iter: int = 50,
) -> DataFrame:
    """Fit on `train` (label column required), return (key, SCORE) for every row of `score`."""
    names = list(features) if features is not None else feature_columns(train, key, label)
    names = [n for n in names if n in score.columns]
    return score_with(train_model(train, label, names, reg, max_iter), score, names, key)


def area_under_roc(scored: DataFrame, label: str = "TARGET", score: str = "SCORE") -> float | None:
    """Exact area under the ROC curve, equal scores counting half; None unless both labels occur.

    Rows without a label are left out."""
    rows = scored.select(col(label).cast("double").alias(label), col(score).alias(score)).where(f"{quoted(label)} IS NOT NULL")
    if rows.select(label).distinct().count() < 2:
        return None
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC", numBins=0)
    return ev.evaluate(rows)
