"""Bracketed exact quantiles equal sorting every value, whatever the bracket settings."""

from __future__ import annotations

import numpy as np
import pytest

from loanwright.operators.quantiles import exact_quantiles, quantile_summary

PROBS = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]


def brute(values, p):
    v = np.sort(np.array([x for x in values if x is not None and not np.isnan(x)], dtype=float))
    if len(v) == 0:
        return None
    h = (len(v) - 1) * p
    lo, hi = int(np.floor(h)), int(np.ceil(h))
    return float(v[lo] + (v[hi] - v[lo]) * (h - lo))


@pytest.mark.parametrize("accuracy,max_rows", [(10_000, 2_000_000), (20, 50), (5, 3)])
def test_matches_sorting(spark, accuracy, max_rows):
    rng = np.random.default_rng(7)
    a = rng.normal(size=3000).round(2)
    b = rng.integers(0, 5, size=3000).astype(float)
    rows = [(float(x), float(y) if i % 17 else None, float("nan") if i % 29 == 0 else float(x) * 3) for i, (x, y) in enumerate(zip(a, b))]
    df = spark.createDataFrame(rows, "a double, b double, c double").repartition(5)
    got = exact_quantiles(df, ["a", "b", "c"], PROBS, accuracy=accuracy, max_bracket_rows=max_rows)
    for i, name in enumerate(["a", "b", "c"]):
        col = [r[i] for r in rows]
        for j, p in enumerate(PROBS):
            want = brute(col, p)
            assert got[name][j] == pytest.approx(want, rel=1e-12, abs=1e-12), (name, p)


def test_even_count_median_is_mean_of_middle_pair(spark):
    df = spark.createDataFrame([(10,), (20,), (30,), (40,), (None,)], "v long")
    assert exact_quantiles(df, ["v"], [0.5])["v"] == [25.0]


def test_empty_and_constant_columns(spark):
    df = spark.createDataFrame([(None, 4.0), (None, 4.0)], "e double, k double")
    got = exact_quantiles(df, ["e", "k"], [0.3, 0.5])
    assert got == {"e": [None, None], "k": [4.0, 4.0]}


def test_no_task_merges_the_sketches_of_all_columns(spark):
    """Mean and deviation are merged from parts as well, without loss for large offsets."""
    values = [1e9 + x for x in range(1000)]
    df = spark.createDataFrame([(x, -x) for x in values], "a double, b double").repartition(16)
    found = quantile_summary(df, ["a", "b"], [0.5], extra=["count(1)", "count_if(a > b)"])
    assert found.extra == [1000, 1000] and found.values == {"a": [1e9 + 499.5], "b": [-1e9 - 499.5]}
    assert found.means["a"] == pytest.approx(np.mean(values), rel=1e-15)
    assert found.deviations["b"] == pytest.approx(np.std(values), rel=1e-9)
