"""Quality filter: simple rules vote, and their estimated accuracies weigh the votes.

Everything runs as built-in Spark SQL expressions. Only the counts of vote patterns, at most
3 ** len(RULES) rows whatever the corpus, are collected to fit the model.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from loanwright.llm.storage import stored

BLANKS = r"' \t\n\u000B\u000C\r'"
BLANK_RUN = r"'[ \\t-\\r]+'"

# Each rule: its value, the condition to vote "bad" and the condition to vote "good".
# A value without a denominator is null, and the rule then abstains.
RULES = {
    "symbols": ("try_divide(n_symbols, n_words)", "> 0.1", "< 0.02"),
    "capitals": ("try_divide(n_capitals, n_letters)", "> 0.3", "< 0.15"),
    "wordless": ("try_divide(n_wordless, n_words)", "> 0.15", "< 0.05"),
    "exclamations": ("try_divide(n_exclamations, n_words)", "> 0.1", "< 0.03"),
    "repeats": ("try_divide(n_repeat_words, n_words)", "> 0.15", "< 0.05"),
    "repeated_lines": ("try_divide(n_dup_lines, n_lines)", "> 0.3", "< 0.1"),
    "word_length": ("abs(try_divide(word_chars, n_words) - 6)", "> 3.5", "< 2.5"),
}
ROUNDS = 50
# Votes counted before any are seen, by (vote, 1 for a good text): good texts rarely get a
# bad vote. They steer small tables and vanish in large ones.
PRIOR_VOTES = {(-1, 1): 0.1, (1, 1): 300.0, (-1, 0): 2.0, (1, 0): 6.0}


def _let(value: str, name: str, body: str) -> str:
    """SQL for body with `name` bound to value, which is then evaluated once."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def _repeated_words(words: str, width: int = 5) -> str:
    """SQL for the number of words inside width-word windows that occur twice or more.

    Windows are compared by 64-bit hashes. Texts without a repeated window, nearly all, stop
    after one distinct count; otherwise windows are sorted by hash to find equal neighbours.
    """
    hashes = ", ".join(f"h[i + {k}]" for k in range(width))
    windows = f"transform(sequence(0, size(h) - {width}), i -> xxhash64({hashes}))"
    twice = "filter(s, (e, i) -> e.x <=> get(s, i - 1).x OR e.x <=> get(s, i + 1).x)"
    starts = _let("sort_array(transform(v, (x, i) -> struct(x, i AS at)))", "s", f"sort_array(transform({twice}, e -> e.at))")
    covered = (
        f"aggregate(p, struct(0L AS n, -{width} AS last), "
        f"(a, at) -> struct(a.n + least({width}, at - a.last) AS n, at AS last), a -> a.n)"
    )
    counted = _let(starts, "p", covered)
    some = f"CASE WHEN size(array_distinct(v)) = size(v) THEN 0L ELSE {counted} END"
    found = _let(windows, "v", some)
    return f"CASE WHEN size({words}) < {width} THEN 0L ELSE {_let(f'transform({words}, w -> xxhash64(w))', 'h', found)} END"


def measures(docs: DataFrame) -> DataFrame:
    """Counts per document that the rules use; null texts count as empty.

    n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words, besides letters,
    capitals, words without a letter, exclamation marks and lines with a word.
    """
    whole = docs.selectExpr("CAST(doc_id AS bigint) AS doc_id", "coalesce(text, '') AS text")
    words = f"CASE WHEN b = '' THEN CAST(array() AS array<string>) ELSE split(b, {BLANK_RUN}) END"
    counts = (
        "named_struct('n_words', CAST(size(w) AS bigint), "
        f"'n_repeat_words', {_repeated_words('w')}, "
        r"'n_wordless', CAST(size(filter(w, x -> NOT x RLIKE '\\p{L}')) AS bigint))"
    )
    lines = f"filter(split(text, '\\n'), l -> trim(BOTH {BLANKS} FROM l) <> '')"
    line_counts = "named_struct('n_lines', CAST(size(l) AS bigint), 'n_dup_lines', CAST(size(l) - size(array_distinct(l)) AS bigint))"

    def left(pattern: str) -> str:
        return f"CAST(char_length(regexp_replace(text, '{pattern}', '')) AS bigint)"

    counted = whole.selectExpr(
        "doc_id",
        _let(f"trim(BOTH {BLANKS} FROM text)", "b", _let(words, "w", counts)) + " AS by_word",
        _let(lines, "l", line_counts) + " AS by_line",
        left("[ \\\\t-\\\\r]+") + " AS word_chars",
        left("[^#*$%&|<>]+") + " AS n_symbols",
        left("[^\\\\p{L}]+") + " AS n_letters",
        left("[^\\\\p{Lu}]+") + " AS n_capitals",
        left("[^!]+") + " AS n_exclamations",
    )
    return counted.selectExpr("doc_id", "by_word.*", "by_line.*", "word_chars", "n_symbols", "n_letters", "n_capitals", "n_exclamations")


def _vote(value: str, bad: str, good: str) -> str:
    return f"CASE WHEN {value} {bad} THEN -1 WHEN {value} {good} THEN 1 ELSE 0 END"


def fit_votes(patterns: list[tuple[tuple[int, ...], int]], good_share: float = 0.8) -> tuple[float, list[dict]]:
    """Estimate, by expectation-maximisation, how each rule votes on good and on bad texts.

    patterns: (votes, number of documents). Starts from "one bad vote makes a text suspect".
    Returns the log odds of a good text and, per rule, the log odds that each vote adds.
    An abstaining rule adds nothing.
    """
    width = len(patterns[0][0]) if patterns else 0
    belief = [0.1 if -1 in votes else 0.95 for votes, _ in patterns]
    prior, tables = math.log(good_share / (1 - good_share)), [{-1: 0.0, 0: 0.0, 1: 0.0}] * width
    for _ in range(ROUNDS):
        good = 1 + sum(n * p for (_, n), p in zip(patterns, belief))
        bad = 1 + sum(n * (1 - p) for (_, n), p in zip(patterns, belief))
        prior, tables = math.log(good / bad), []
        for j in range(width):
            seen = dict(PRIOR_VOTES)
            for (votes, n), p in zip(patterns, belief):
                if votes[j]:
                    seen[votes[j], 1] += n * p
                    seen[votes[j], 0] += n * (1 - p)
            on_good, on_bad = seen[-1, 1] + seen[1, 1], seen[-1, 0] + seen[1, 0]
            tables.append({v: math.log(seen[v, 1] / on_good) - math.log(seen[v, 0] / on_bad) for v in (-1, 1)} | {0: 0.0})
        odds = [prior + sum(t[v] for t, v in zip(tables, votes)) for votes, _ in patterns]
        belief = [1 / (1 + math.exp(-max(-500.0, min(500.0, x)))) for x in odds]
    return prior, tables


def judge_quality(docs: DataFrame, min_probability: float = 0.5) -> DataFrame:
    """Measures of each document, its probability of good quality and whether it is kept.

    docs: doc_id, text; other columns are ignored. A document with fewer than 10 words, or
    with over a fifth of its words in repeated five-word windows, fails outright
    (base_failed) and has no part in fitting the votes. Null, empty and blank texts therefore
    fail; equal texts get equal verdicts; an empty table gives no rows.
    """
    found = stored(measures(docs), "quality-measures").selectExpr(
        "*",
        "n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed",
        f"array({', '.join(_vote(*rule) for rule in RULES.values())}) AS votes",
    )
    patterns = found.where("NOT base_failed").groupBy("votes").count().collect()
    prior, tables = fit_votes([(tuple(r["votes"]), r["count"]) for r in patterns])
    odds = " + ".join([repr(prior) + "D"] + [
        f"CASE votes[{j}] WHEN -1 THEN {t[-1]!r}D WHEN 1 THEN {t[1]!r}D ELSE 0D END" for j, t in enumerate(tables)
    ])
    judged = found.selectExpr("*", f"1 / (1 + exp(-({odds}))) AS probability")
    return judged.selectExpr("*", f"NOT base_failed AND probability >= {min_probability} AS kept")
