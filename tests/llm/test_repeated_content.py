"""Equal texts, repeated phrases and shared beginnings of conversations, against brute force.

All texts and conversations here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import defaultdict

import duckdb
import pytest

from loanwright.llm import lines, queries
from loanwright.llm.exact import equal_texts
from loanwright.llm.prefixes import shared_beginnings
from loanwright.llm.repeats import collapse_repeats

TEXTS = [None, "", " ", "a b", "a  b", "a\tb\r\n", "a b ", " a b", "A b", "a b", "a b", "b a " * 50_000, "b  a\n" * 50_000, "a\fb"]


@pytest.mark.parametrize("content_hash", ["unhex(md5(content))", "substr(unhex(md5(content)), 1, 0)", "X'00'"])
def test_equal_texts(spark, content_hash):
    """The result does not depend on the hash, even if it is the same for all texts."""
    rows = [(i * 3, t, "x", b"y") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, content string, hash binary").repartition(4)
    same = defaultdict(list)
    for i, t, *_ in rows:
        same[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    expected = {i: (min(ids), len(ids), i == min(ids), len(t)) for t, ids in same.items() for i in ids}
    found = equal_texts(docs, {"size": "length(content)"}, content_hash).collect()
    assert {r.doc_id: tuple(r[1:]) for r in found} == expected and len(found) == len(rows)


def test_equal_texts_with_repeated_and_missing_ids(spark):
    rows = [(1, "a"), (1, "a"), (2, "a"), (None, "a"), (None, "b")]
    found = equal_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = [(1, 1, 4, True)] * 2 + [(2, 1, 4, False), (None, 1, 4, False), (None, None, 1, True)]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))
    assert equal_texts(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_equal_documents_match_sql(spark, odd):
    tables = duckdb.connect()
    tables.execute(f"CREATE VIEW documents AS SELECT * FROM '{os.path.join(odd, 'documents.parquet')}'")
    expected = tables.execute(queries.EQUAL_DOCUMENTS_SQL).fetchall()
    assert sorted(map(tuple, queries.find_equal_documents(spark, odd).collect())) == sorted(expected)


def runs_of(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for q in range(1, len(words) // 3 + 1):
        at = 0
        while at < len(words) - q:
            stop = at
            while stop < len(words) - q and words[stop] == words[stop + q]:
                stop += 1
            if stop - at + q >= max(24, 3 * q):
                found.setdefault((at, stop + q - at), q)
            at = max(stop, at + 1)
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def test_repeated_phrases(spark):
    rng = random.Random(4)
    texts = [None, "", " \n ", "word", "a " * 23, "a " * 24, "a\t\n" * 5000, "x " + "a b c " * 8 + "a b d", "a b c d e f g h " * 3]
    for _ in range(150):
        letters, words = rng.choice(["a", "ab", "abc", "abcdefghijklmnop"]), []
        while len(words) < rng.choice([10, 60, 150]):
            phrase = [rng.choice(letters) for _ in range(rng.randint(1, 20))]
            words += (phrase * rng.randint(1, 10))[: rng.randint(1, 150)]
        texts.append(rng.choice([" ", "  ", "\n"]).join(words))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id int, text string, runs string, n int")
    found = collapse_repeats(docs.repartition(3)).collect()
    assert len(found) == len(texts) and sum(len(r.runs) for r in found) > 50
    for r in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")
        runs = [tuple(x) for x in r.runs]
        assert runs == runs_of(words)
        dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert r.text == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert collapse_repeats(docs.limit(0)).collect() == []


def tree_of(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children, found = defaultdict(list), defaultdict(list), {}
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        leaves = sum(found[c][5] for c in children[node]) or 1
        words = len(node[-1][1].split()) if node else 0
        saved = (len(members[node]) - 1) * words + sum(found[c][6] for c in children[node])
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        sizes = len(members[node]), len(children[node])
        found[node] = (min(members[node]), len(node), parent, *sizes, leaves, saved, hashlib.sha256(ends.encode()).hexdigest())
    return sorted(found.values(), key=lambda r: r[:2])


@pytest.mark.parametrize("size", [1, 40, 300])
def test_shared_beginnings(spark, size):
    rng, made = random.Random(size), {}
    for c in range(size):
        turns = [(rng.choice(["", "user"]), " ".join("x" * rng.randint(0, 2))) for _ in range(rng.choice([0, 1, 2, 5]))]
        if c and rng.random() < 0.5:
            turns = made[rng.choice(list(made))][: rng.randint(0, 200)] + turns[:1]
        made[c * 70_000 - 5] = turns * 30 if c % 50 == 7 else turns
    rows = [(c, i or None, r or None, t or None, "x", 1) for c, turns in made.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, key string, n int")
    every = spark.createDataFrame([(c,) for c in [*made, None]], "conv_id long")
    found = shared_beginnings(turns, every).collect()
    assert sorted(map(tuple, found), key=lambda r: r[:2]) == tree_of(made)


def test_shared_beginnings_of_few_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    assert shared_beginnings(spark.createDataFrame([], schema)).collect() == []
    twice = spark.createDataFrame([(4, 1, "user", "a b"), (4, 1, "user", "a b"), (None, 1, "user", "c")], schema)
    found = {(r.depth, r.n_convs, r.n_leaves, r.saved_words) for r in shared_beginnings(twice).collect()}
    assert found == {(0, 1, 1, 0), (1, 1, 1, 0), (2, 1, 1, 0)}


def test_line_variants_are_counted_before_their_lines_are_moved(spark, monkeypatch):
    columns, store = {}, lines.stored
    monkeypatch.setattr(lines, "stored", lambda df, name: columns.update({name: df.columns}) or store(df, name))
    texts = ["a a a a b b b b", "a a a b b b b b", "a a a a a b b b b", "c a a a b b b b", "one two three four five six seven eight"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    removed = lines.repeated_lines(docs).collect()
    assert sorted((r.doc_id, r.removed) for r in removed) == [(1, [0]), (2, [0]), (3, [0])]
    assert columns["shared-variants"] == ["variant"]
