"""URL filter: hand-written host rules first, then rules mined from the URLs they decide."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class HostRule:
    """A verdict for a host with its subdomains, below a path prefix."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TokenRule:
    """A verdict for URLs that hold all of these tokens."""

    tokens: frozenset[str]
    verdict: str
    confidence: float
    support: float


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def apply_host_rules(pages: DataFrame, rules: list[HostRule]) -> DataFrame:
    """Add host, path, rule and verdict (both null where no rule fits) to rows with a `url`.

    The host is what stands between the first "://" and the next "/", "?" or "#", A-Z in lower
    case; the path goes on from there to "?" or "#". A null url, or one without "://", has
    both empty. Of several fitting rules the longest wins.
    """
    parts = "coalesce(regexp_extract(url, '://([^/?#]*)([^?#]*)', {}), '')"
    lower = f"translate({parts.format(1)}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    split = pages.withColumns({"host": F.expr(lower), "path": F.expr(parts.format(2))})
    fits, verdicts = "", ""
    for r in sorted(rules, key=lambda r: (-len(r.host + r.path), r.host, r.path)):
        host, inside = _text(r.host), _text("." + r.host)
        fit = f" WHEN (host = {host} OR endswith(host, {inside})) AND startswith(path, {_text(r.path)})"
        fits += f"{fit} THEN {_text(r.host + r.path)}"
        verdicts += f"{fit} THEN {_text(r.verdict)}"
    nothing = "CAST(NULL AS string)"
    return split.withColumns(
        {
            "rule": F.expr(f"CASE{fits} ELSE {nothing} END" if fits else nothing),
            "verdict": F.expr(f"CASE{verdicts} ELSE {nothing} END" if verdicts else nothing),
        }
    )


# Distinct tokens of a URL: host labels from the top-level domain down, path segments, query keys.
TOKENS = r"""array_distinct(concat(
    transform(reverse(filter(split(host, '\\.'), x -> x <> '')), x -> concat('host:', x)),
    transform(filter(split(path, '/'), x -> x <> ''), x -> concat('path:', x)),
    transform(filter(split(regexp_extract(url, '\\?([^#]*)', 1), '&'), x -> x <> ''), x -> concat('query:', split(x, '=')[0]))))"""


def mine_rules(
    judged: DataFrame, min_support: float = 0.01, min_confidence: float = 0.8, min_decided: float = 0.5
) -> list[TokenRule]:
    """Token combinations that foretell a verdict, found by FP-growth over all judged URLs.

    judged: url, host, path, verdict; rules count rows with a verdict only. A token says nothing if
    fewer than min_decided of the URLs that hold it have one: where just the German pages of a
    domain are judged, their verdict is not the domain's. A rule is dropped
    when part of its tokens already gives the same verdict with the same confidence or more. So
    a token that only ever meets one verdict is a rule by itself and in no other, and
    combinations are sought only among the other tokens that min_support of the URLs hold.
    """
    urls = judged.selectExpr(f"{TOKENS} AS tokens", "verdict")
    items = urls.where("verdict IS NOT NULL")
    total = items.count()
    tokens = urls.selectExpr("explode(tokens) AS token", "verdict").groupBy("token").agg(
        F.count("verdict").alias("n"), F.count(F.lit(1)).alias("held"), F.min("verdict").alias("verdict"), F.expr("min(verdict) <> max(verdict)").alias("mixed")
    )
    enough = (F.col("n") >= max(1, math.ceil(min_support * total))) & (F.col("n") >= min_decided * F.col("held"))
    common = tokens.where(enough).collect()
    rules = [TokenRule(frozenset([r["token"]]), r["verdict"], 1.0, r["n"] / total) for r in common if not r["mixed"]]
    mixed = ", ".join(_text(r["token"]) for r in common if r["mixed"])
    if mixed:
        rules += _combinations(items.selectExpr(f"filter(tokens, t -> t IN ({mixed})) AS tokens", "verdict"), min_support, min_confidence)
    return sorted(rules, key=lambda r: (-r.confidence, -r.support, len(r.tokens), sorted(r.tokens), r.verdict))


def _combinations(urls: DataFrame, min_support: float, min_confidence: float) -> list[TokenRule]:
    """Rules on the tokens of URLs with a verdict, without those that a part of them covers."""
    items = urls.selectExpr("concat(tokens, array(concat('verdict:', verdict))) AS items")
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items)
    found = model.associationRules.where("startswith(consequent[0], 'verdict:')").collect()
    best: dict[frozenset[str], TokenRule] = {}
    for r in sorted(found, key=lambda r: (len(r["antecedent"]), sorted(r["antecedent"]))):
        rule = TokenRule(frozenset(r["antecedent"]), r["consequent"][0].split(":", 1)[1], r["confidence"], r["support"])
        shorter = (best.get(rule.tokens - {t}) for t in rule.tokens)
        covering = [s for s in shorter if s and s.verdict == rule.verdict and s.confidence >= rule.confidence]
        best[rule.tokens] = covering[0] if covering else rule
    return list(set(best.values()))


def index_rules(rules: list[TokenRule]) -> dict[str, list[tuple[int, TokenRule]]]:
    """File each rule, with its rank, under the token that the fewest rules hold."""
    common = Counter(t for r in rules for t in r.tokens)
    index = defaultdict(list)
    for rank, rule in enumerate(rules):
        index[min(rule.tokens, key=lambda t: (common[t], t))].append((rank, rule))
    return dict(index)


def match(tokens: Iterable[str], index: dict[str, list[tuple[int, TokenRule]]]) -> TokenRule | None:
    """The best rule whose tokens all occur, looking only at rules filed under these tokens."""
    held = set(tokens)
    hits = [(rank, rule) for t in held for rank, rule in index.get(t, ()) if rule.tokens <= held]
    return min(hits, key=lambda h: h[0])[1] if hits else None


def filter_urls(pages: DataFrame, rules: list[HostRule], default: str = "allow", **mining: float) -> DataFrame:
    """Judge every URL: by the host rules where one fits, else by rules mined from those.

    pages: page_id, url; other columns are ignored. Returns page_id, host, path, rule (null
    without a host rule), verdict and confidence (of the mined rule used, else null). Without a
    fitting rule of either kind the verdict is `default`; so it is for null URLs, and for all
    URLs when nothing could be learned.
    """
    judged = apply_host_rules(pages.select("page_id", "url"), rules)
    index = index_rules(mine_rules(judged, **mining))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            verdicts, confidence = batch.column("verdict").to_pylist(), [None] * len(batch)
            for i, verdict in enumerate(verdicts):
                if verdict is None:
                    rule = match(batch.column("tokens")[i].as_py() or (), index)
                    verdicts[i] = rule.verdict if rule else default
                    confidence[i] = rule.confidence if rule else None
            columns = [batch.column(c) for c in ("page_id", "host", "path", "rule")]
            columns += [pa.array(verdicts, pa.string()), pa.array(confidence, pa.float64())]
            yield pa.record_batch(columns, names=["page_id", "host", "path", "rule", "verdict", "confidence"])

    tokens = f"CASE WHEN verdict IS NULL THEN {TOKENS} END AS tokens"
    rows = judged.selectExpr("CAST(page_id AS bigint) AS page_id", "host", "path", "rule", "verdict", tokens)
    return rows.mapInArrow(run, "page_id bigint, host string, path string, rule string, verdict string, confidence double")
