"""Record history, fair thresholds, weak slices and information value, against plain Python."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.types import StructType

from loanwright.operators.arrears import arrears_features
from loanwright.operators.thresholds import fair_thresholds
from loanwright.plans import catalog
from loanwright.plans.stages import StageStore
from tests.test_deliveries_health import KEY, all_drops, first_events, missing, records_of, rows_of, same, typed


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_record_history(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    fields = [(f.name, f.dataType.simpleString()) for f in StructType.fromDDL(catalog.RECORD_SCHEMA)]
    last = defaultdict(dict)
    for time, path, _ in sorted(all_drops(spark, d)[1].values()):
        for _, record in records_of(path, _):
            row = [typed(record.get(name), kind) for name, kind in fields]
            if row[0] is not None and row[1] in (0, 1):
                last[row[0]][time] = row[1:]
    expected = {}
    for person, records in last.items():
        starts = [t for i, t in enumerate(records) if i == 0 or repr(records[t]) != repr(list(records.values())[i - 1])]
        for t, until in zip(starts, [*starts[1:], None]):
            expected[person, t] = [until, *records[t]]
    history = catalog.applicant_record_history(spark, d).collect()
    assert len(history) == len(expected) > len(last)
    assert all(repr(list(r)[2:]) == repr(expected[r[KEY], r.valid_from]) for r in history)
    assert Counter(catalog.applicant_record_history(spark, d).collect()) == Counter(history)


def scored_events(spark, d):
    people = {r[KEY]: r for r in rows_of(spark, d, "application_train")}
    return [(e, people[e[KEY]]) for e in first_events(spark, d) if e.PREDICTION is not None and e[KEY] in people]


def share(flags):
    flags = list(flags)
    return sum(flags) / len(flags) if flags else 0.0


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_fair_thresholds(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    events = [(e.model_version, p.CODE_GENDER, e.SCORE, e.PREDICTION, p.TARGET, e.score_id) for e, p in scored_events(spark, d) if not missing(e.SCORE)]
    expected, new = {}, {}
    for version, gender in {e[:2] for e in events}:
        target = share(e[3] == 1 for e in events if e[0] == version and e[4] == 0)
        own = [e for e in events if e[:2] == (version, gender)]
        wrong = lambda s: share(e[2] >= s for e in own if e[4] == 0)
        limit = min((e[2] for e in own if wrong(e[2]) <= target), default=None)
        after = {e[5]: int(limit is not None and e[2] >= limit) for e in own}
        new |= after
        rates = [share(e[3] == e[4] for e in own), share(after[e[5]] == e[4] for e in own)]
        rates += [share(e[3] == 1 for e in own if e[4] == 0), share(after[e[5]] == 1 for e in own if e[4] == 0)]
        assert rates[3] <= target
        expected[version, gender] = [len(own), limit, *rates]
    found = {(r.model_version, r.group): list(r)[2:] for r in catalog.fair_thresholds(spark, d).collect()}
    assert expected and found.keys() == expected.keys()
    assert all(same(x, y) for k in found for x, y in zip(found[k], expected[k]))
    stored = StageStore(spark, catalog.work_dir(spark, d, "fair_thresholds")).read("fair_predictions")
    assert Counter((r.score_id, r.FAIR_PREDICTION) for r in stored.collect()) == Counter(new.items())


def test_thresholds_of_odd_groups(spark):
    # Group a has one score for all, b no repaid loan, and the third no name.
    rows = [("v", "a", 0.5, 0, 0), ("v", "a", 0.5, 1, 1), ("v", "b", 0.1, 0, 1), ("v", None, 0.9, 0, 0), ("v", None, 0.95, 1, 1)]
    schema = "model_version string, CODE_GENDER string, SCORE double, PREDICTION int, TARGET int"
    found = {r.group: (r.threshold, r.accuracy_after, r.false_positive_rate_after) for r in fair_thresholds(spark.createDataFrame(rows, schema)).collect()}
    assert found == {"a": (None, 0.5, 0.0), "b": (0.1, 1.0, 0.0), None: (0.95, 1.0, 0.0)}
    assert fair_thresholds(spark.createDataFrame([], schema)).collect() == []


def groups_of(people, names):
    """Per column a function from a value to its group's name, by deciles for numbers."""
    def grouping(c):
        values = sorted(r[c] for r in people if not missing(r[c]))
        if values and not isinstance(values[0], str):
            cuts = [values[-(-i * len(values) // 10) - 1] for i in range(1, 10)]
            return lambda v: None if missing(v) else str(1 + sum(v > x for x in cuts))
        return lambda v: v
    return {c: grouping(c) for c in names}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_weak_slices(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    people = list({r[KEY]: r for r in rows_of(spark, d, "application_train")}.values())
    names = sorted(c for c in people[0].asDict() if c not in (KEY, "TARGET") and any(not missing(r[c]) for r in people))
    groups = groups_of(people, names)
    items = {r[KEY]: [(c, groups[c](r[c])) for c in names] for r in people}
    total, right = Counter(), Counter()
    for e, p in scored_events(spark, d):
        own = items[p[KEY]]
        for s in [(), *[(a,) for a in own], *combinations(own, 2)]:
            total[e.model_version, s] += 1
            right[e.model_version, s] += e.PREDICTION == p.TARGET
    expected = {}
    for (version, s), n in total.items():
        accuracy = right[version, s] / n
        drop = right[version, ()] / total[version, ()] - accuracy
        if s and n / total[version, ()] >= 0.05 and drop > 0.05:
            expected[(version, *s[0], *(s[1] if len(s) > 1 else (None, None)))] = n, accuracy, drop
    found = catalog.weak_slices(spark, d).collect()
    assert expected and len(found) == len(expected)
    assert all(same(x, y) for r in found for x, y in zip(r[5:], expected[tuple(r[:5])]))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_information_value(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    people = list({r[KEY]: r for r in catalog.merged_training(spark, d).collect()}.values())
    names = [c for c in people[0].asDict() if c not in (KEY, "TARGET")]
    groups = groups_of(people, names)
    found = {r.column: r for r in catalog.feature_information_value(spark, d).collect()}
    assert found.keys() == set(names)
    for c in names:
        counts = Counter((groups[c](r[c]), r.TARGET) for r in people)
        held = {g for g, _ in counts}
        zeros, ones = ({g: counts[g, y] + 0.5 for g in held} for y in (0, 1))
        shares = [(zeros[g] / sum(zeros.values()), ones[g] / sum(ones.values())) for g in held]
        assert same(found[c].missing_share, sum(missing(r[c]) for r in people) / len(people))
        assert same(found[c].information_value, sum((p - q) * math.log(p / q) for p, q in shares))


def test_arrears_add_up_partial_payments(spark):
    nan = float("nan")
    rows = [
        (1, 7, 1.0, 1, -30.0, 100.0, -25.0, 60.0),  # settled on day -10 by the second part
        (1, 7, 1.0, 1, -30.0, 100.0, -10.0, 40.0),
        (1, 7, 1.0, 1, -30.0, 100.0, -10.0, 40.0),  # delivered twice
        (1, 7, 1.0, 2, -5.0, 100.0, 3.0, 100.0),  # paid after the application day
        (1, 7, 1.0, 3, 5.0, 100.0, None, None),  # not yet due
        (2, 8, 1.0, 1, -4.0, 50.0, nan, nan),
        (2, 8, 1.0, 2, -9.0, 50.0, -12.0, 50.0),  # early
        (None, 9, 1.0, 1, -9.0, 50.0, None, None),
    ]
    columns = "SK_ID_CURR long, SK_ID_PREV long, NUM_INSTALMENT_VERSION double, NUM_INSTALMENT_NUMBER int"
    payments = spark.createDataFrame(rows, columns + ", DAYS_INSTALMENT double, AMT_INSTALMENT double, DAYS_ENTRY_PAYMENT double, AMT_PAYMENT double")
    assert sorted(map(tuple, arrears_features(payments).collect())) == [(1, 2, 1, 100.0, 20.0), (2, 2, 1, 50.0, 4.0)]


def test_arrears_need_one_sort_and_no_table_of_instalments(spark):
    columns = "SK_ID_CURR long, SK_ID_PREV long, NUM_INSTALMENT_VERSION double, NUM_INSTALMENT_NUMBER int"
    payments = spark.createDataFrame([], columns + ", DAYS_INSTALMENT double, AMT_INSTALMENT double, DAYS_ENTRY_PAYMENT double, AMT_PAYMENT double")
    plan = arrears_features(payments)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("HashAggregate(keys=[SK_ID_CURR#") == plan.count("HashAggregate(") == 2
    prepared = arrears_features(payments)._jdf.queryExecution().executedPlan().toString()
    assert prepared.count("Sort [") == 1 and "HashAggregate(keys=[SK_ID_CURR#" in prepared
