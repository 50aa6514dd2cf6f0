"""Groups of applicants by the values of their attributes: what separates them, and where a model fails."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanwright.functions.columns import double_sql, field_type, is_numeric, present_sql, quoted, text_sql
from loanwright.operators.quantiles import exact_quantiles

DECILES = [i / 10 for i in range(1, 10)]


def value_groups(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Per column, SQL text that names the group of its value; null for a missing one.

    Text is a group by itself. Numbers fall into '1' to '10' by the table's deciles, a value
    equal to a decile below it.
    """
    cuts = exact_quantiles(df, [c for c in columns if is_numeric(field_type(df, c))], DECILES, interpolate=False)
    groups = {}
    for c in columns:
        v = present_sql(df, c)
        above = [f"if(CAST({v} AS double) > {double_sql(x)}, 1, 0)" for x in cuts.get(c, ()) if x is not None]
        groups[c] = f"CASE WHEN {v} IS NOT NULL THEN CAST({' + '.join(['1', *above])} AS string) END" if c in cuts else f"CAST({v} AS string)"
    return groups


def information_value(df: DataFrame, columns: Sequence[str], label: str = "TARGET") -> DataFrame:
    """Per column: missing_share, and how well its value groups separate label 1 from label 0.

    With p and q the shares of the 0s and of the 1s that a group holds, half a row added to
    each count, the information value is the sum of (p - q) * ln(p / q). The table is reduced
    to one row per column and group in a single pass.
    """
    cells = ", ".join(f"named_struct('column', {text_sql(c)}, 'value', {g})" for c, g in value_groups(df, columns).items())
    counts = df.selectExpr(f"{quoted(label)} AS label", f"inline(array({cells}))").groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("n"),
        (F.count_if(F.expr("label = 0")) + 0.5).alias("zeros"),
        (F.count_if(F.expr("label = 1")) + 0.5).alias("ones"),
    )
    # The logarithm of the totals' ratio drops out, since p and q both add up to 1.
    value = "sum(zeros * ln(zeros / ones)) / sum(zeros) - sum(ones * ln(zeros / ones)) / sum(ones)"
    return counts.groupBy("column").agg(
        F.expr("sum(if(value IS NULL, n, 0)) / sum(n)").alias("missing_share"), F.expr(value).alias("information_value")
    )


def with_value_groups(people: DataFrame, keep: Sequence[str]) -> DataFrame:
    """The `keep` columns as they are, and the value group of every other column that holds any value."""
    rest = [c for c in people.columns if c not in keep]
    held = people.selectExpr(*[f"count({present_sql(people, c)})" for c in rest]).first() if rest else []
    groups: Mapping[str, str] = value_groups(people, [c for c, n in zip(rest, held) if n])
    return people.selectExpr(*map(quoted, keep), *[f"{g} AS {quoted(c)}" for c, g in groups.items()])


def weak_slices(
    scored: DataFrame,
    attributes: Sequence[str],
    by: str = "model_version",
    label: str = "TARGET",
    prediction: str = "PREDICTION",
    min_share: float = 0.05,
    min_drop: float = 0.05,
) -> DataFrame:
    """Groups by one attribute, or by two together, where a model version is less accurate than overall.

    scored: events with prediction, label and the value group of each attribute. Returned are
    slices with at least min_share of their version's events and an accuracy more than min_drop
    below the version's. Two groups together are never larger than either, so only pairs of
    groups that are large enough by themselves are counted: at most 1 / min_share an attribute.
    """
    names = sorted(attributes)
    items = ", ".join(f"coalesce(concat('{i}=', {quoted(c)}), '{i}')" for i, c in enumerate(names))
    judged = scored.selectExpr(
        f"{quoted(by)} AS version", f"if({quoted(prediction)} = {quoted(label)}, 1, 0) AS correct", f"CAST(array({items}) AS array<string>) AS items"
    )
    overall = judged.groupBy("version").agg(F.count(F.lit(1)).alias("total"), F.avg("correct").alias("overall"))
    single = judged.select("version", F.explode("items").alias("item")).groupBy("version", "item").count()
    large = single.join(F.broadcast(overall), "version").where(F.col("count") / F.col("total") >= min_share)
    large = large.groupBy("version", "total", "overall").agg(F.collect_list("item").alias("large"))

    alone = "transform(held, a -> named_struct('a', a, 'b', ''))"
    pairs = "flatten(transform(held, (a, i) -> transform(slice(held, i + 2, size(held)), b -> named_struct('a', a, 'b', b))))"
    held = judged.join(F.broadcast(large), "version").select("version", "total", "overall", "correct", F.array_intersect("items", "large").alias("held"))
    counts = held.selectExpr("version", "total", "overall", "correct", f"inline(concat({alone}, {pairs}))").groupBy(
        "version", "total", "overall", "a", "b"
    ).agg(F.count(F.lit(1)).alias("n"), F.avg("correct").alias("accuracy"))
    weak = counts.withColumn("accuracy_drop", F.col("overall") - F.col("accuracy")).where(
        (F.col("n") / F.col("total") >= min_share) & (F.col("accuracy_drop") > min_drop)
    )
    name = f"CASE WHEN {{0}} <> '' THEN element_at(array({', '.join(map(text_sql, names))}), 1 + CAST(substring_index({{0}}, '=', 1) AS int)) END"
    value = "CASE WHEN instr({0}, '=') > 0 THEN substring({0}, instr({0}, '=') + 1) END"
    sides = [f"{sql.format(side)} AS {what}_{side}" for side in "ab" for what, sql in (("column", name), ("value", value))]
    return weak.selectExpr(f"version AS {quoted(by)}", *sides, "n", "accuracy", "accuracy_drop")
