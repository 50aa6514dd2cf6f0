"""Exact quantiles (medians included) without a per-column value map in one task.

Spark's exact `percentile` keeps a value-to-count map per group and merges it in a single
task, which does not survive billions of distinct values. Here each quantile is found by
bracketed selection:

1. one pass sketches every column and gives its count, min, max and a bracket around each
   wanted rank. Sketches are merged in two levels: first among the input partitions of one
   group, all columns together, then column by column, so no task merges all of them;
2. one pass groups the values inside each column's brackets (values below a bracket
   collapse into a single count before the shuffle), and a running count over those few
   distinct values picks the exact order statistics, which are interpolated linearly.

A bracket that could hold too many values for one task (a column of hundreds of millions of
values) is first narrowed with a sketch over its own values, and one that misses its ranks
is widened; both are proven with counts before the selection.

The result is the same as sorting every value: for an even count the median is the mean of
the two middle values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanwright.functions.columns import double_sql, present_sql

# A sketch places a value within one part in this many of its true rank, nearly always.
DEFAULT_ACCURACY = 1500
# Groups of input partitions whose sketches are merged first.
SKETCH_GROUPS = 64
# Largest number of values a bracket may hold before it is narrowed further.
MAX_BRACKET_ROWS = 2_000_000
# Passes over the data to find brackets that are proven to hold their ranks.
BRACKET_PASSES = 12


@dataclass
class _Target:
    column: int
    prob: float
    n: int
    lo: float | None = None
    hi: float | None = None
    below: int = 0
    within: int = 0
    margin: float = 0.0
    stuck: bool = False
    interpolate: bool = True

    @property
    def h(self) -> float:
        if self.interpolate:
            return (self.n - 1) * self.prob
        return max(0, math.ceil(Fraction(repr(self.prob)) * self.n) - 1)

    @property
    def k_lo(self) -> int:
        return int(math.floor(self.h))

    @property
    def k_hi(self) -> int:
        return int(math.ceil(self.h))

    def holds(self) -> bool:
        return self.below <= self.k_lo and self.below + self.within > self.k_hi


def _lerp(a: float, b: float, t: float) -> float:
    if t == 0.0 or a == b:
        return a
    if t == 0.5:
        return 0.5 * a + 0.5 * b
    return a + (b - a) * t


@dataclass
class QuantileSummary:
    """Quantiles per column, with each column's non-null count, min, max, mean and population
    standard deviation, and the values of any extra counts taken in the same first pass."""

    values: dict[str, list[float | None]]
    counts: dict[str, int]
    extra: list
    mins: dict[str, float | None] = None
    maxs: dict[str, float | None] = None
    means: dict[str, float | None] = None
    deviations: dict[str, float | None] = None


@dataclass
class _Sketched:
    """What one pass tells about one column."""

    n: int = 0
    low: float | None = None
    high: float | None = None
    quantiles: list[float] | None = None
    mean: float | None = None
    deviation: float | None = None


def sketch_size(accuracy: int) -> int:
    """Size parameter of a KLL sketch whose rank error is one part in `accuracy` (99% confidence)."""
    return min(65_535, max(8, math.ceil((2.296 * accuracy) ** (1 / 0.9723))))


def sketch_columns(
    df: DataFrame, values: Sequence[str], ranks: Sequence[Sequence[float]], accuracy: int, counts: Sequence[str] = ()
) -> tuple[list[_Sketched], list[int]]:
    """Count, extremes, moments and approximate quantiles of each value expression, in one pass.

    ranks: the wanted ranks (0 to 1) of each expression. counts: further aggregates that add up
    over parts of the data, such as counts. Returns one result per expression, and the counts.
    """
    k, aggs, cells = sketch_size(accuracy), [], []
    for i in range(len(values)):
        x = f"x{i}"
        aggs += [f"count({x}) AS n{i}", f"min({x}) AS lo{i}", f"max({x}) AS hi{i}", f"kll_sketch_agg_double({x}, {k}) AS s{i}"]
        aggs += [f"avg({x}) AS m{i}", f"var_pop({x}) AS q{i}"]
        cells.append(f"named_struct('id', {i}, 'n', n{i}, 'lo', lo{i}, 'hi', hi{i}, 's', s{i}, 'm', m{i}, 'q', q{i})")
    empty = "'lo', CAST(NULL AS double), 'hi', CAST(NULL AS double), 's', CAST(NULL AS binary), 'm', CAST(NULL AS double), 'q', CAST(NULL AS double)"
    for j, count in enumerate(counts):
        aggs.append(f"{count} AS c{j}")
        cells.append(f"named_struct('id', {-1 - j}, 'n', c{j}, {empty})")
    inputs = df.selectExpr("*", f"spark_partition_id() % {SKETCH_GROUPS} AS _part", *[f"{v} AS x{i}" for i, v in enumerate(values)])
    by_part = inputs.groupBy("_part").agg(*[F.expr(a) for a in aggs]).selectExpr(f"inline(array({', '.join(cells)}))")
    merged = by_part.groupBy("id").agg(
        F.sum("n").alias("n"), F.min("lo").alias("lo"), F.max("hi").alias("hi"),
        F.expr(f"kll_merge_agg_double(s, {k})").alias("s"), F.collect_list(F.struct("n", "m", "q")).alias("parts"),
    )
    # Spark takes constant ranks only, so columns with the same ranks share a branch.
    branches: dict[str, list[str]] = {}
    for i, of_one in enumerate(ranks):
        if of_one:
            branches.setdefault(", ".join(double_sql(r) for r in of_one), []).append(str(i))
    quantiles = " ".join(
        f"WHEN n > 0 AND id IN ({', '.join(ids)}) THEN kll_sketch_get_quantile_double(s, array({r}))" for r, ids in branches.items()
    )
    quantiles = f"CASE {quantiles} END" if branches else "CAST(NULL AS array<double>)"
    rows = merged.selectExpr("id", "n", "lo", "hi", "parts", f"{quantiles} AS quantiles").collect()
    found, extra = [_Sketched() for _ in values], [0] * len(counts)
    for r in rows:
        if r.id < 0:
            extra[-1 - r.id] = r.n
        elif r.n:
            mean = math.fsum(p.n * p.m for p in r.parts if p.n) / r.n
            spread = math.fsum(p.n * (p.q + (p.m - mean) ** 2) for p in r.parts if p.n)
            found[r.id] = _Sketched(r.n, r.lo, r.hi, r.quantiles, mean, math.sqrt(spread / r.n))
    return found, extra


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probs: Sequence[float],
    accuracy: int = DEFAULT_ACCURACY,
    max_bracket_rows: int = MAX_BRACKET_ROWS,
    interpolate: bool = True,
) -> dict[str, list[float | None]]:
    """Exact quantiles of each numeric column's non-null values.

    They are interpolated linearly, or else the smallest value with at least the wanted share
    of all values at or below it.

    NaN counts as missing; repeated rows count each time. A column without values gives
    None. Returns {column: [value per prob]} on the driver: the result is two numbers per
    column and probability, whatever the size of the data.
    """
    return quantile_summary(df, columns, probs, accuracy=accuracy, max_bracket_rows=max_bracket_rows, interpolate=interpolate).values


def quantile_summary(
    df: DataFrame,
    columns: Sequence[str],
    probs: Sequence[float],
    extra: Sequence = (),
    accuracy: int = DEFAULT_ACCURACY,
    max_bracket_rows: int = MAX_BRACKET_ROWS,
    wanted=None,
    interpolate: bool = True,
) -> QuantileSummary:
    """Exact quantiles plus `extra` counts over df, in two passes for most data.

    Pass one sketches the columns (see `sketch_columns`, also for what `extra` may hold); pass
    two counts the values below each bracket and picks the order statistics inside it. Only
    when a bracket could hold more than `max_bracket_rows` values (very large columns) is it
    narrowed first, one more pass per narrowing round.
    """
    columns = list(columns)
    probs = [float(p) for p in probs]
    eps = 1.0 / accuracy
    vals = [f"CAST({present_sql(df, c)} AS DOUBLE)" for c in columns]
    base = df.selectExpr(*[f"{e} AS v{i}" for i, e in enumerate(vals)])
    v = [f"v{i}" for i in range(len(columns))]

    inner = sorted({min(1.0, max(0.0, p + s * 3 * eps)) for p in probs if 0.0 < p < 1.0 for s in (-1, 1)})
    sketched, extra_vals = sketch_columns(df, vals, [inner] * len(vals), accuracy, extra)
    stats = [(s.n, s.low, s.high, dict(zip(inner, s.quantiles or ()))) for s in sketched]

    out: dict[str, list[float | None]] = {c: [None] * len(probs) for c in columns}
    pending: list[tuple[_Target, int]] = []
    for i, (n, mn, mx, approx) in enumerate(stats):
        if wanted is not None and not wanted(columns[i], int(n or 0), extra_vals):
            continue
        for j, p in enumerate(probs):
            if not n:
                continue
            if p <= 0.0 or mn == mx:
                out[columns[i]][j] = mn
                continue
            if p >= 1.0:
                out[columns[i]][j] = mx
                continue
            lo_p = min(1.0, max(0.0, p - 3 * eps))
            hi_p = min(1.0, max(0.0, p + 3 * eps))
            lo = mn if lo_p <= 0.0 else approx.get(lo_p, mn)
            hi = mx if hi_p >= 1.0 else approx.get(hi_p, mx)
            pending.append((_Target(i, p, int(n), lo, hi, margin=3 * eps, interpolate=interpolate), j))

    big = [(t, j) for t, j in pending if 2 * t.margin * t.n > max_bracket_rows]
    if big:
        _settle_brackets(base, v, big, stats, accuracy, max_bracket_rows)
    targets = [t for t, _ in pending]
    chosen = _select_counted(base, v, targets)
    missed = [(t, j) for (t, j), c in zip(pending, chosen) if c is None]
    if missed:
        _settle_brackets(base, v, missed, stats, accuracy, max_bracket_rows)
        again = _select(base, v, [t for t, _ in missed])
        fixed = {id(t): c for (t, _), c in zip(missed, again)}
        chosen = [fixed.get(id(t), c) for t, c in zip(targets, chosen)]
    for idx, (t, j) in enumerate(pending):
        a, b = chosen[idx]
        out[columns[t.column]][j] = _lerp(a, b, t.h - t.k_lo)
    counts = {c: int(stats[i][0] or 0) for i, c in enumerate(columns)}
    mins = {c: stats[i][1] for i, c in enumerate(columns)}
    maxs = {c: stats[i][2] for i, c in enumerate(columns)}
    means = {c: s.mean for c, s in zip(columns, sketched)}
    deviations = {c: s.deviation for c, s in zip(columns, sketched)}
    return QuantileSummary(out, counts, extra_vals, mins, maxs, means, deviations)


def _count_brackets(base: DataFrame, v, targets: list[_Target]) -> None:
    if not targets:
        return
    aggs = []
    for t in targets:
        x = v[t.column]
        lo, hi = double_sql(t.lo), double_sql(t.hi)
        aggs.append(f"count_if({x} < {lo})")
        aggs.append(f"count_if({x} >= {lo} AND {x} <= {hi})")
    row = base.selectExpr(*aggs).first()
    for k, t in enumerate(targets):
        t.below, t.within = int(row[2 * k]), int(row[2 * k + 1])


def _settle_brackets(base, v, pending, stats, accuracy, max_rows) -> None:
    """Prove every bracket holds its ranks, narrowing wide ones and widening misses."""
    targets = [t for t, _ in pending]
    todo = list(targets)
    for _ in range(BRACKET_PASSES):
        _count_brackets(base, v, todo)
        widen = [t for t in todo if not t.holds()]
        for t in widen:
            _, mn, mx, _ = stats[t.column]
            t.margin *= 10
            if t.margin >= 0.5:
                t.lo, t.hi = mn, mx
        narrow = [t for t in todo if t.holds() and t.within > max_rows and t.lo != t.hi and not t.stuck]
        if widen:
            _rebracket_from_sketch(base, v, [t for t in widen if t.lo is not None], accuracy, stats)
        if narrow:
            _narrow(base, v, narrow, accuracy)
        todo = widen + narrow
        if not todo:
            return
    unsettled = [t for t in todo if not t.holds()]
    if unsettled:
        raise RuntimeError(f"no proven bracket for {len(unsettled)} quantiles after {BRACKET_PASSES} passes")


def _rebracket_from_sketch(base, v, targets, accuracy, stats) -> None:
    """Recompute brackets for targets whose previous bracket missed, with a wider margin."""
    targets = [t for t in targets if t.margin < 0.5]
    if not targets:
        return
    ranks = [(max(0.0, t.prob - t.margin), min(1.0, t.prob + t.margin)) for t in targets]
    sketched, _ = sketch_columns(base, [v[t.column] for t in targets], ranks, accuracy)
    for s, t in zip(sketched, targets):
        _, mn, mx, _ = stats[t.column]
        lo, hi = s.quantiles
        t.lo = mn if t.prob - t.margin <= 0 else lo
        t.hi = mx if t.prob + t.margin >= 1 else hi


def _narrow(base, v, targets, accuracy) -> None:
    """Shrink a proven bracket with a sketch of the values inside it; ranks stay proven."""
    margin, inside, ranks = 3 / accuracy, [], []
    for t in targets:
        x = v[t.column]
        inside.append(f"CASE WHEN {x} >= {double_sql(t.lo)} AND {x} <= {double_sql(t.hi)} THEN {x} END")
        first, last = (t.k_lo - t.below) / t.within, (t.k_hi - t.below) / t.within
        ranks.append((max(0.0, first - margin), min(1.0, last + margin)))
    sketched, _ = sketch_columns(base, inside, ranks, accuracy)
    for s, t in zip(sketched, targets):
        if s.quantiles and tuple(s.quantiles) != (t.lo, t.hi):
            t.lo, t.hi = s.quantiles
        else:
            t.stuck = True


def _select(base: DataFrame, v, targets: list[_Target]) -> list[tuple[float, float]]:
    """Pick the order statistics k_lo and k_hi from the distinct values of each bracket."""
    if not targets:
        return []
    cells = []
    for pid, t in enumerate(targets):
        x = v[t.column]
        cells.append(
            f"CASE WHEN {x} >= {double_sql(t.lo)} AND {x} <= {double_sql(t.hi)} THEN named_struct('pid', {pid}, 'x', {x}) END"
        )
    counted = (
        base.selectExpr(f"inline(array({', '.join(cells)}))")
        .where(F.col("pid").isNotNull())
        .groupBy("pid", "x")
        .count()
    )
    w = Window.partitionBy("pid").orderBy("x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counted.withColumn("upto", F.sum("count").over(w)).withColumn("start", F.col("upto") - F.col("count"))
    offsets = base.sparkSession.createDataFrame(
        [(pid, t.k_lo - t.below, t.k_hi - t.below) for pid, t in enumerate(targets)],
        "pid int, r_lo long, r_hi long",
    )
    picked = (
        ranked.join(F.broadcast(offsets), "pid")
        .where(
            ((F.col("start") <= F.col("r_lo")) & (F.col("r_lo") < F.col("upto")))
            | ((F.col("start") <= F.col("r_hi")) & (F.col("r_hi") < F.col("upto")))
        )
        .select("pid", "x", "start", "upto", "r_lo", "r_hi")
        .collect()
    )
    res: dict[int, list[float | None]] = {pid: [None, None] for pid in range(len(targets))}
    for r in picked:
        if r["start"] <= r["r_lo"] < r["upto"]:
            res[r["pid"]][0] = r["x"]
        if r["start"] <= r["r_hi"] < r["upto"]:
            res[r["pid"]][1] = r["x"]
    return [(res[p][0], res[p][1]) for p in range(len(targets))]


def _merged_intervals(targets: list[_Target]) -> list[tuple[float, float]]:
    spans = sorted((t.lo, t.hi) for t in targets)
    out: list[list[float]] = []
    for lo, hi in spans:
        if out and lo <= out[-1][1]:
            out[-1][1] = max(out[-1][1], hi)
        else:
            out.append([lo, hi])
    return [(a, b) for a, b in out]


def _select_counted(base: DataFrame, v, targets: list[_Target]) -> list[tuple[float, float] | None]:
    """Count below each bracket and pick the order statistics inside it, in one pass.

    Each row gives at most one cell per column: a value inside one of the column's (merged)
    brackets keeps its value; a value below a bracket becomes a marker placed just before
    that bracket, so markers collapse into one count per gap before the shuffle; values
    above the last bracket are dropped. A running count per column then gives every value's
    rank. A target whose ranks fall outside its bracket gives None.
    """
    if not targets:
        return []
    by_col: dict[int, list[int]] = {}
    for pid, t in enumerate(targets):
        by_col.setdefault(t.column, []).append(pid)
    cells = []
    for cid, pids in by_col.items():
        x = v[cid]
        branches = []
        for lo, hi in _merged_intervals([targets[p] for p in pids]):
            branches.append(f"WHEN {x} < {double_sql(lo)} THEN named_struct('cid', {cid}, 'key', {double_sql(lo)}, 'kind', 0)")
            branches.append(f"WHEN {x} <= {double_sql(hi)} THEN named_struct('cid', {cid}, 'key', {x}, 'kind', 1)")
        cells.append(f"CASE {' '.join(branches)} END")
    counted = (
        base.selectExpr(f"inline(array({', '.join(cells)}))")
        .where(F.col("cid").isNotNull())
        .groupBy("cid", "key", "kind")
        .count()
    )
    w = Window.partitionBy("cid").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counted.withColumn("upto", F.sum("count").over(w)).withColumn("start", F.col("upto") - F.col("count"))
    offsets = base.sparkSession.createDataFrame(
        [(pid, t.column, t.k_lo, t.k_hi) for pid, t in enumerate(targets)], "pid int, cid int, r_lo long, r_hi long"
    )
    hit_lo = (F.col("start") <= F.col("r_lo")) & (F.col("r_lo") < F.col("upto"))
    hit_hi = (F.col("start") <= F.col("r_hi")) & (F.col("r_hi") < F.col("upto"))
    picked = (
        ranked.join(F.broadcast(offsets), "cid")
        .where(hit_lo | hit_hi)
        .select("pid", "key", "kind", "start", "upto", "r_lo", "r_hi")
        .collect()
    )
    res: dict[int, list[float | None]] = {pid: [None, None] for pid in range(len(targets))}
    for r in picked:
        if r["kind"] != 1:
            continue
        if r["start"] <= r["r_lo"] < r["upto"]:
            res[r["pid"]][0] = r["key"]
        if r["start"] <= r["r_hi"] < r["upto"]:
            res[r["pid"]][1] = r["key"]
    return [(a, b) if a is not None and b is not None else None for a, b in (res[p] for p in range(len(targets)))]


def exact_medians(df: DataFrame, columns: Sequence[str], **kw) -> dict[str, float | None]:
    """Exact median of each column's non-null values (mean of the middle two for even counts)."""
    q = exact_quantiles(df, columns, [0.5], **kw)
    return {c: q[c][0] for c in columns}
