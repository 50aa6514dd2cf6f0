"""Refreshing the training set, repeated drops and model monitoring, against plain Python."""

from __future__ import annotations

import csv
import io
import logging
import math
import re
import zipfile
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from loanwright.functions.hashing import in_holdout
from loanwright.operators.model import area_under_roc
from loanwright.plans import catalog
from loanwright.plans.stages import StageStore
from loanwright.sources.drops import NULL_TOKENS

KEY = "SK_ID_CURR"


def rows_of(spark, folder, name):
    return catalog.table(spark, folder, name).collect()


def all_drops(spark, folder):
    """All files as (modification_time, path, content), and the first of each content."""
    files = [(r.modification_time, r.path, bytes(r.content)) for t in ("landing_files", "partner_drops") for r in rows_of(spark, folder, t)]
    first = {}
    for f in sorted(files):
        first.setdefault(f[2], f)
    return files, first


def records_of(path, content):
    """(line number, record by header name) of a file, missing-value tokens left out."""
    if path.endswith(".zip"):
        with zipfile.ZipFile(io.BytesIO(content)) as z:
            content = z.read("application_train.csv") if "application_train.csv" in z.namelist() else b""
    lines = [line.removesuffix("\r") for line in content.decode().split("\n")]
    header = next(csv.reader([lines[0]]), [])
    fields = [(i, next(csv.reader([line]))) for i, line in enumerate(lines[1:]) if line]
    return [(i, {k: v for k, v in zip(header, f) if v not in NULL_TOKENS}) for i, f in fields]


def typed(text, kind):
    if text is None or kind == "string":
        return text
    if kind == "double":
        return float(text) if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text) else None
    return int(text) if re.fullmatch(r"[+-]?\d+", text) else None


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_training_set_and_repeated_drops(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    files, first = all_drops(spark, d)
    repeated = {(p, t, first[c][1], len(records_of(p, c))) for t, p, c in files if first[c][1] != p}
    found = catalog.landing_duplicate_drops(spark, d).collect()
    assert repeated and {(r.path, r.modification_time, r.original_path, r.records) for r in found} == repeated
    assert len(found) == len(repeated)

    base = catalog.table(spark, d, "application_train")
    expected, bad = {}, Counter()
    for _, path, content in sorted(first.values()):
        for _, record in records_of(path, content):
            row = {f.name: typed(record.get(f.name), f.dataType.simpleString()) for f in base.schema.fields}
            if row[KEY] is None or row["TARGET"] not in (0, 1):
                bad[path] += 1
            else:
                expected[row[KEY]] = row
    assert expected and bad
    expected |= {r[KEY]: r.asDict() for r in base.collect()}
    refreshed = catalog.training_set_refresh(spark, d)
    assert refreshed.schema.simpleString() == base.schema.simpleString()
    got = refreshed.collect()
    assert len(got) == len(expected)
    assert all(repr(r.asDict()) == repr(expected[r[KEY]]) for r in got)
    aside = StageStore(spark, catalog.work_dir(spark, d, "training_set_refresh")).read("quarantined_records")
    assert Counter(r.path for r in aside.collect()) == bad


def test_training_set_without_drops(spark, data_root, scratch):
    for name in ("application_train", "landing_files", "partner_drops"):
        rows = catalog.table(spark, f"{data_root}/sf0.001", name)
        (rows if name == "application_train" else rows.limit(0)).write.parquet(f"{scratch}/{name}.parquet")
    people = catalog.table(spark, scratch, "application_train").select(KEY).distinct().count()
    assert catalog.training_set_refresh(spark, scratch).count() == people
    assert catalog.landing_duplicate_drops(spark, scratch).collect() == []


def first_events(spark, d):
    events = {}
    for r in rows_of(spark, d, "model_scores"):
        if r.score_id not in events or r.ingested_at < events[r.score_id].ingested_at:
            events[r.score_id] = r
    return list(events.values())


def monday(t):
    day = t.replace(hour=0, minute=0, second=0, microsecond=0)
    return day - timedelta(days=day.weekday())


def missing(v):
    return v is None or v != v


def divergence(p, q):
    p, q = ({k: n / sum(c.values()) for k, n in c.items()} for c in (p, q))
    mean = {k: (p.get(k, 0) + q.get(k, 0)) / 2 for k in {*p, *q}}
    return sum(s * math.log2(s / mean[k]) for side in (p, q) for k, s in side.items()) / 2


def same(a, b):
    return a == b or (a is not None and b is not None and a == pytest.approx(b, abs=1e-9))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_feature_drift(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    train = {r[KEY]: r for r in rows_of(spark, d, "application_train")}
    known = {r[KEY]: r for r in rows_of(spark, d, "application_test")} | train
    names = [c for c in next(iter(train.values())).asDict() if c not in (KEY, "TARGET")]
    weeks = defaultdict(list)
    for e in first_events(spark, d):
        if e[KEY] in known:
            weeks[monday(e.scored_at)].append(known[e[KEY]])
    expected = {}
    for c in names:
        values = sorted(r[c] for r in train.values() if not missing(r[c]))
        number = bool(values) and not isinstance(values[0], str)
        cuts = [values[-(-i * len(values) // 10) - 1] for i in range(1, 10)] if number else []
        group = lambda v: None if missing(v) else sum(v > x for x in cuts) if number else v
        base = Counter(group(r[c]) for r in train.values())
        for week, rows in weeks.items():
            now = Counter(group(r[c]) for r in rows)
            expected[week, c] = len(rows), now[None] / len(rows), divergence(+now, base)
    found = catalog.feature_drift_by_week(spark, d).collect()
    assert len(found) == len(expected)
    for r in found:
        n, share, js = expected[r.week_start, r.column]
        assert r.n == n and same(r.missing_share, share) and same(r.js_divergence, js) and r.flag == (r.js_divergence > 0.05)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_health_report(spark, data_root, folder, caplog):
    d = f"{data_root}/{folder}"
    label = {r[KEY]: r.TARGET for r in rows_of(spark, d, "application_train")}
    weeks = defaultdict(list)
    for e in first_events(spark, d):
        weeks[e.model_version, monday(e.scored_at)].append(e)
    bins, right = {}, {}
    for at, events in weeks.items():
        scores = [e.SCORE for e in events if not missing(e.SCORE)]
        bins[at] = Counter(min(9, sum(s >= i / 10 for i in range(1, 10))) for s in scores)
        judged = [e.PREDICTION == label[e[KEY]] for e in events if e.PREDICTION is not None and e[KEY] in label]
        right[at] = sum(judged) / len(judged) if judged else None
    with caplog.at_level(logging.WARNING, "loanwright"):
        found = catalog.model_health_report(spark, d).collect()
    assert len(found) == len(weeks)
    for r in found:
        at = r.model_version, r.week_start
        own = sorted(k for k in weeks if k[0] == r.model_version)
        first = next((bins[k] for k in own if bins[k]), None)
        begin = next((right[k] for k in own if right[k] is not None), None)
        assert r.n == len(weeks[at]) and same(r.failed_share, sum(missing(e.SCORE) for e in weeks[at]) / r.n)
        assert same(r.js_divergence, divergence(bins[at], first) if bins[at] else None)
        assert same(r.accuracy, right[at]) and same(r.accuracy_drop, None if right[at] is None else begin - right[at])
        for flag, value in ((r.broken, r.failed_share), (r.drifted, r.js_divergence), (r.degraded, r.accuracy_drop)):
            assert flag == (value is not None and value > 0.05)
    assert len(caplog.records) == sum(r.broken + r.drifted + r.degraded for r in found)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_version_comparison(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    label = {r[KEY]: r.TARGET for r in rows_of(spark, d, "application_train")}
    last = {}
    for e in first_events(spark, d):
        at = e.model_version, e[KEY]
        if not missing(e.SCORE) and e.PREDICTION is not None:
            last[at] = max(last.get(at, e), e, key=lambda x: (x.scored_at, x.score_id))
    versions, expected = sorted({v for v, _ in last}), {}
    for i, a in enumerate(versions):
        for b in versions[i + 1 :]:
            pairs = [(last[a, k], last[b, k]) for v, k in last if v == a and (b, k) in last]
            judged = [(x.PREDICTION == label[x[KEY]], y.PREDICTION == label[x[KEY]]) for x, y in pairs if x[KEY] in label]
            n, m = len(pairs), len(judged)
            if n:
                means = [sum(p[j].SCORE for p in pairs) / n for j in (0, 1)]
                flipped = sum(x.PREDICTION != y.PREDICTION for x, y in pairs) / n
                expected[a, b] = [n, *means, flipped, m, *[sum(p[j] for p in judged) / m if m else None for j in (0, 1)]]
    found = {(r.version_a, r.version_b): list(r)[2:] for r in catalog.model_version_comparison(spark, d).collect()}
    assert expected and found.keys() == expected.keys()
    assert all(same(x, y) for k in found for x, y in zip(found[k], expected[k]))


def test_mitigated_model_ranks_well_without_following_gender(spark, data_root):
    d = f"{data_root}/sf0.1"
    people = catalog.table(spark, d, "application_train").dropDuplicates([KEY]).where(in_holdout(F.col(KEY)))
    scored = catalog.mitigated_default_model(spark, d).join(people.select(KEY, "TARGET", "CODE_GENDER"), KEY)
    scored = scored.withColumn("male", F.expr("if(CODE_GENDER = 'M', 1D, 0D)")).cache()
    assert scored.count() == people.count() == scored.select(KEY).distinct().count()
    assert area_under_roc(scored) >= 0.62
    assert abs(scored.corr("SCORE", "male")) <= 0.1
