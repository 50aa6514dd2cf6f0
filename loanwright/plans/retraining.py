"""Retraining of the default-risk model, with promotion only of a better one."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanwright.functions.columns import log
from loanwright.operators.metrics import first_arrivals
from loanwright.operators.model import area_under_roc, feature_columns, score_with, train_model
from loanwright.plans.stages import StageStore


def latest_scores(scores: DataFrame, key: str = "SK_ID_CURR") -> DataFrame:
    """(key, deployed_score): what the deployed model last said of each applicant.

    The first delivery of each event counts, and only if it has a score (NaN is none)."""
    events = first_arrivals(scores.select("score_id", "ingested_at", "scored_at", "SCORE", key))
    valid = events.where("SCORE IS NOT NULL AND NOT isnan(SCORE)")
    return valid.groupBy(key).agg(F.max_by("SCORE", F.struct("scored_at", "score_id")).alias("deployed_score"))


def retrain_and_promote(
    train: DataFrame, holdout: DataFrame, waiting: DataFrame, scores: DataFrame, store: StageStore, key: str = "SK_ID_CURR", label: str = "TARGET"
) -> DataFrame:
    """Train a new model, compare it with the deployed one, and promote it if it ranks better.

    train, holdout: feature tables with a label and no applicant in common; holdout has one row
    per applicant. waiting: the same features of the applicants to score. scores: scoring events
    of the deployed model.

    The model is saved under the store's root. Stage `candidate_models` names the newest one
    with its result. Only a promoted model replaces stage `applicant_scores`, the scores of all
    waiting applicants. Returns the holdout applicants that the deployed model has scored, with
    both scores, the area under the ROC curve of each over these rows, and the decision.
    """
    usable = set(feature_columns(holdout, key, label)) & set(feature_columns(waiting, key, label))
    names = [n for n in feature_columns(train, key, label) if n in usable]
    model = train_model(train, label, names)
    path = f"{store.root}/models/{uuid.uuid4().hex}"
    model.save(path)

    judged = holdout.join(latest_scores(scores, key), key)
    new = score_with(model, judged, names, key).withColumnRenamed("SCORE", "new_score")
    compared = store.write(judged.select(key, label, "deployed_score").join(new, key), "compared_scores")
    deployed_auc, new_auc = (area_under_roc(compared, label, c) for c in ("deployed_score", "new_score"))
    promoted = deployed_auc is not None and new_auc > deployed_auc
    if promoted:
        store.write(score_with(model, waiting, names, key), "applicant_scores")
    log.info("new model %s: area under ROC %s, deployed %s; promoted: %s", path, new_auc, deployed_auc, promoted)
    decision = {"deployed_auc": deployed_auc, "new_auc": new_auc, "promoted": promoted}
    record = [(path, *decision.values())]
    schema = "path string, deployed_auc double, new_auc double, promoted boolean"
    store.write(compared.sparkSession.createDataFrame(record, schema), "candidate_models")
    kinds = {"deployed_auc": "double", "new_auc": "double", "promoted": "boolean"}
    return compared.select("*", *[F.lit(decision[name]).cast(kind).alias(name) for name, kind in kinds.items()])
