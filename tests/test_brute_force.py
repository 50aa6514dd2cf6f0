"""Queries without a SQL statement, checked against plain Python over the same tables."""

from __future__ import annotations

import csv
import io
import math
import re
import zipfile

import numpy as np
import pytest

from loanwright.plans import catalog
from loanwright.sources.drops import NULL_TOKENS

FOLDERS = ["sf0.01", "odd", "sf0.1"]


def values_of(spark, d, table, column):
    pdf = catalog.table(spark, d, table).select(column).toPandas()
    return [v for v in pdf[column].tolist() if v is not None and not (isinstance(v, float) and math.isnan(v))]


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximate_distinct_counts_within_five_percent(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = {r.column: r.approx_distinct for r in catalog.approx_distinct_counts(spark, d).collect()}
    pdf = catalog.table(spark, d, "installments_payments").toPandas()
    for c in pdf.columns:
        exact = pdf[c].dropna().nunique()
        assert abs(got[c] - exact) <= 0.05 * exact, (c, got[c], exact)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximate_quantiles_within_rank_error(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    med = {r.column: r.median for r in catalog.approx_column_medians(spark, d).collect()}
    dec = {}
    for r in catalog.approx_quantile_histograms(spark, d).collect():
        dec.setdefault(r.column, {})[r.q] = r.value
    for c in med:
        v = np.array(values_of(spark, d, "installments_payments", c), dtype=float)
        n = len(v)
        if n == 0:
            assert med[c] is None
            continue
        checks = [(0.5, med[c])] + [(q / 10, dec[c][q]) for q in range(11)]
        for p, x in checks:
            assert x in set(v.tolist())
            assert (v <= x).sum() >= (p - 0.01) * n and (v >= x).sum() >= (1 - p - 0.01) * n, (c, p, x)
        assert dec[c][0] == v.min() and dec[c][10] == v.max()


def parse_drop(path: str, content: bytes):
    if path.endswith(".zip"):
        with zipfile.ZipFile(io.BytesIO(content)) as z:
            if "application_train.csv" not in z.namelist():
                return None, []
            content = z.read("application_train.csv")
    text = content.decode("utf-8")
    rows = list(csv.reader(io.StringIO(text, newline="")))
    rows = [r for r in rows if r]
    return rows[0], rows[1:]


def brute_force_ingest(spark, d, kinds):
    files = catalog.table(spark, d, "landing_files").toPandas()
    header, records = None, []
    for path, content in zip(files["path"], files["content"]):
        if not path.endswith(tuple(kinds)):
            continue
        h, rows = parse_drop(path, bytes(content))
        if h is None:
            continue
        header = header or h
        for r in rows:
            r = [None if x in NULL_TOKENS else x for x in r] + [None] * (len(h) - len(r))
            records.append([path] + r[: len(h)])
    return header, records


def decide(values):
    vals = [v for v in values if v is not None]
    if not vals:
        return "double"
    if all(re.fullmatch(r"[+-]?[0-9]+", v) for v in vals):
        return "bigint"
    if all(re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", v) for v in vals):
        return "double"
    return "string"


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("query,kinds", [("landing_ingest", (".csv", ".zip")), ("csv_scan", (".csv",)), ("archive_ingest", (".zip",))])
def test_drop_ingest_equals_python_csv(spark, data_root, folder, query, kinds):
    d = f"{data_root}/{folder}"
    header, records = brute_force_ingest(spark, d, kinds)
    got = getattr(catalog, query)(spark, d)
    if header is None:
        assert got.count() == 0
        return
    assert got.columns == ["path"] + header
    types = {name: decide([r[i + 1] for r in records]) for i, name in enumerate(header)}
    assert {f.name: f.dataType.simpleString() for f in got.schema.fields[1:]} == types
    cast = {"bigint": int, "double": float, "string": str}

    def typed(r):
        return tuple([r[0]] + [None if v is None else cast[types[h]](v) for h, v in zip(header, r[1:])])

    want = sorted((typed(r) for r in records), key=repr)
    have = sorted((tuple(x) for x in got.collect()), key=repr)
    assert have == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_histograms_match_numpy(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    rows = catalog.profile_histograms(spark, d).collect()
    by = {}
    for r in rows:
        by.setdefault(r.column, []).append(r)
    for c, rs in by.items():
        v = np.array(values_of(spark, d, "application_train", c), dtype=float)
        width = sorted((r for r in rs if r.kind == "width"), key=lambda r: r.bucket)
        quant = sorted((r for r in rs if r.kind == "quantile"), key=lambda r: r.bucket)
        assert sum(r["count"] for r in width) == len(v)
        if v.min() == v.max():
            assert len(width) == 1 and len(quant) == 1
            continue
        for r in width:
            inside = (v >= r.low) & ((v < r.high) if r.bucket < 10 else (v <= r.high))
            assert inside.sum() == r["count"], (c, r.bucket)
        for r in quant:
            assert r.low == pytest.approx(np.quantile(v, (r.bucket - 1) / 10), rel=1e-12, abs=1e-12)
            assert r.high == pytest.approx(np.quantile(v, r.bucket / 10), rel=1e-12, abs=1e-12)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_numeric_drift_matches_numpy(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = {r.column: r.js_divergence for r in catalog.numeric_drift(spark, d).collect()}
    a = catalog.table(spark, d, "application_train").toPandas()
    b = catalog.table(spark, d, "application_test").toPandas()
    for c, js in got.items():
        x, y = a[c].dropna().astype(float).to_numpy(), b[c].dropna().astype(float).to_numpy()
        lo, hi = min(x.min(), y.min()), max(x.max(), y.max())
        if lo == hi:
            assert js == 0.0
            continue
        edges = [lo + i * (hi - lo) / 10 for i in range(10)] + [hi]
        p = np.histogram(x, bins=edges)[0] / len(x)
        q = np.histogram(y, bins=edges)[0] / len(y)
        m = (p + q) / 2
        kl = lambda s: sum(si * math.log2(si / mi) for si, mi in zip(s, m) if si > 0)
        assert js == pytest.approx((kl(p) + kl(q)) / 2, abs=1e-9), c


def test_wide_table_has_every_training_row(spark, data_root):
    d = f"{data_root}/odd"
    shapes = {r.table: (r.rows, r.columns) for r in catalog.table_shapes(spark, d).collect()}
    assert shapes["merge_features"] == (catalog.table(spark, d, "application_train").count(), 172)
    audit = {(r.is_overall, r.group): r for r in catalog.feature_audit_job(spark, d).collect()}
    assert audit[(True, None)].n == shapes["merge_features"][0]
