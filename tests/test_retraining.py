"""Retraining: which applicants are compared, which model wins, and what is stored."""

from __future__ import annotations

import math
from itertools import product

import pytest
from pyspark.ml import PipelineModel

from loanwright.functions.hashing import in_holdout
from loanwright.operators.model import area_under_roc
from loanwright.plans import catalog
from loanwright.plans.retraining import latest_scores, retrain_and_promote
from loanwright.plans.stages import StageStore

KEY = "SK_ID_CURR"


def pairwise_auc(rows):
    """Share of (defaulted, repaid) pairs that a score orders right; equal scores count half."""
    good, bad = ([s for label, s in rows if label == kind] for kind in (0, 1))
    return sum((b > g) + (b == g) / 2 for b, g in product(bad, good)) / (len(good) * len(bad)) if good and bad else None


def test_area_under_roc_counts_ties_half(spark):
    rows = [(i % 3 % 2, (i * 7 % 11) / 10) for i in range(60)]
    df = spark.createDataFrame([*rows, (None, 0.3)], "TARGET int, SCORE double")
    assert area_under_roc(df) == pytest.approx(pairwise_auc(rows))
    assert area_under_roc(df.where("TARGET = 1")) is None
    assert area_under_roc(df.limit(0)) is None


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_new_model_is_compared_on_scored_holdout(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    found = catalog.retrain_and_promote(spark, d).collect()
    first = {}
    for e in sorted(catalog.table(spark, d, "model_scores").collect(), key=lambda e: e.ingested_at):
        first.setdefault(e.score_id, e)
    last = {}
    for e in first.values():
        if e.SCORE is not None and not math.isnan(e.SCORE):
            last[e.SK_ID_CURR] = max(last.get(e.SK_ID_CURR, (e.scored_at, e.score_id, e.SCORE)), (e.scored_at, e.score_id, e.SCORE))
    held_out = catalog.table(spark, d, "application_train").where(in_holdout(catalog.col(KEY)))
    keys = {r[KEY] for r in held_out.select(KEY).collect()} & set(last)
    assert {r.SK_ID_CURR: r.deployed_score for r in found} == {k: last[k][2] for k in keys}
    assert len(found) == len(keys) and all(0 <= r.new_score <= 1 for r in found)
    ((deployed, new, promoted),) = {(r.deployed_auc, r.new_auc, r.promoted) for r in found}
    assert deployed == pytest.approx(pairwise_auc([(r.TARGET, r.deployed_score) for r in found]))
    assert new == pytest.approx(pairwise_auc([(r.TARGET, r.new_score) for r in found]))
    assert promoted == (new is not None and new > deployed)


def test_only_a_better_model_replaces_stored_scores(spark, scratch):
    people = [(i, int(i % 4 == 0), float(i % 4 == 0) * 3 + i % 5, None if i % 7 == 0 else float("nan") if i % 7 == 1 else 1.0) for i in range(200)]
    schema = f"{KEY} bigint, TARGET int, debt double, gaps double"
    train, holdout = (spark.createDataFrame(rows, schema) for rows in (people[:150], people[150:]))
    waiting = spark.createDataFrame([(1000, 7.0, None), (1001, 0.0, 1.0)], f"{KEY} bigint, debt double, gaps double")

    def events(score):
        rows = [(f"s{p[0]}", p[0], 1, 1, score(p[1])) for p in people]
        return spark.createDataFrame(rows, f"score_id string, {KEY} bigint, ingested_at int, scored_at int, SCORE double")

    store = StageStore(spark, f"{scratch}/models")
    first = retrain_and_promote(train, holdout, waiting, events(lambda y: 1.0 - y), store).first()
    assert first.promoted and first.deployed_auc == 0 and first.new_auc > 0.8
    stored = store.path("applicant_scores")
    scores = {r[KEY]: r.SCORE for r in store.read("applicant_scores").collect()}
    assert scores[1000] > scores[1001]

    second = retrain_and_promote(train, holdout, waiting, events(float), store).first()
    assert not second.promoted and second.deployed_auc == 1
    assert store.path("applicant_scores") == stored
    newest = store.read("candidate_models").first()
    assert not newest.promoted and len(PipelineModel.load(newest.path).stages) == 4


def test_latest_score_of_first_deliveries(spark):
    rows = [("a", 1, 1, 5, 0.1), ("a", 1, 2, 5, 0.9), ("b", 1, 1, 5, 0.2), ("c", 1, 1, 9, float("nan")), ("d", 2, 1, 1, None)]
    events = spark.createDataFrame(rows, f"score_id string, {KEY} bigint, ingested_at int, scored_at int, SCORE double")
    assert [tuple(r) for r in latest_scores(events).collect()] == [(1, 0.2)]
