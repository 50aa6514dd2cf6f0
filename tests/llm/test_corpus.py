"""Corpus operators on small made-up tables, against brute force, round trips and libraries."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loanwright.llm import byte_bpe, components, embeddings, lines, packing, passages, quality, simhash, suffixes, token_counts
from loanwright.llm import toxicity, urls
from loanwright.llm.pretokens import BYTE_LEVEL_PATTERN

WORDS = "the a river stone under light paper walks seven green idea north quiet of and to engine letter moves slow".split()


def prose(rng: random.Random, n: int) -> str:
    words = rng.choices(WORDS, k=n)
    return "".join(w + ("\n" if rng.random() < 0.06 else " ") for w in words).strip()


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Invented texts: null, empty and blank ones, repeats, near copies, symbols, one long text."""
    rng = random.Random(5)
    made: list[str | None] = [None, "", " \n\t ", "x", "word", "<|endoftext|> inside", "a" * 700, "é ü 中文 😀 ½\r\n  two  spaces "]
    made += [prose(rng, rng.randint(5, 120)) for _ in range(30)]
    made += [made[12], made[12], made[13] + " extra", made[14].replace("the", "thus", 1), prose(rng, 6000)]
    made += [made[15] + "\n" + made[16], (made[17] + "\n") * 3, "%%% ### $$$ *** &&& " * 12]
    made += ["f", "\f", "fa b c d e\nfa b c d e f", "\fa b c d e a b c d e\f"]
    return dict(enumerate(made))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names the operators also use inside."""
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "x", 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, spans string, n long").repartition(3)


@pytest.fixture(scope="module")
def folder() -> str:
    return os.environ["TOKENIZER_DIR"]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_encode_equals_library_and_decodes_back(docs, texts, folder):
    path = os.path.join(folder, "byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(docs, path), path).collect()
    assert len(rows) == len(texts)
    assert sorted(byte_bpe.encode(docs, path, decoded=True).collect()) == sorted(rows)
    for r in rows:
        assert r.ids == library.encode_ordinary(texts[r.doc_id] or "")
        assert bytes(r.decoded) == (texts[r.doc_id] or "").encode()


def test_token_counts_equal_library(docs, texts, folder):
    path = os.path.join(folder, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for r in token_counts.count_tokens(docs, path, limit=20).collect():
        text = texts[r.doc_id] or ""
        expected = len(library.encode(text, add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), expected, expected > 20)


def test_quality_measures(docs, texts):
    rows = quality.judge_quality(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text, words = texts[r.doc_id] or "", words_of(texts[r.doc_id])
        seen = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if seen[tuple(words[i : i + 5])] > 1 for k in range(5)}
        full = [line for line in text.split("\n") if words_of(line)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(full) - len(set(full)))
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (r.base_failed and r.kept)


def test_votes_separate_good_from_bad():
    good, symbols, capitals = (1, 1, 1), (-1, 1, 1), (1, -1, 0)
    prior, tables = quality.fit_votes([(good, 900), (symbols, 50), (capitals, 40)])
    odds = {v: prior + sum(t[x] for t, x in zip(tables, v)) for v in (good, symbols, capitals)}
    assert odds[good] > 0 > max(odds[symbols], odds[capitals])


def test_simhash_groups(docs, texts):
    def expected_print(text):
        words = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: expected_print(t) for i, t in texts.items()}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
    for r in simhash.near_duplicate_groups(docs).collect():
        assert (r.print % 2**64, r.component_id) == (prints[r.doc_id], group[r.doc_id])


def test_close_pairs_finds_every_pair_within_the_bound(spark):
    rng = random.Random(2)
    base = [rng.getrandbits(64) for _ in range(40)]
    near = [b ^ sum(1 << i for i in rng.sample(range(64), k)) for b in base for k in (1, 3, 4, 5)]
    prints = np.unique(np.array(base + near, np.uint64)).view(np.int64).tolist()
    found = {(r.a, r.b) for r in simhash.close_pairs(spark.createDataFrame([(p,) for p in prints], "print long")).collect()}
    assert found == {(a, b) for a in prints for b in prints if a < b and ((a ^ b) % 2**64).bit_count() <= 4}


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(50, 90)] + [(7, i) for i in range(200, 260)] + [(3, 3), (260, 1), (1, 259)]
    rows = {r.node: r.component for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert rows == {i: 50 for i in range(50, 91)} | {i: 1 for i in (1, 7, *range(200, 261))}


def test_line_dedup(spark):
    line = "one two three four five six seven eight nine"
    rows = [
        (1, f"{line}\nshort line\n\nkeep me"),
        (2, f"  {line}\t\nshort line\n\nnew"),
        (3, line.replace("four", "vier") + "\nshort lane"),
        (4, line.replace("four ", "") + "\n" + line + " ten\n" + line.replace("two", "2").replace("six", "6")),
        (5, None),
        (6, ""),
    ]
    docs = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, text string, removed string")
    got = {r.doc_id: (r.text, r.n_removed_lines, r.removed) for r in lines.drop_repeated_lines(docs).collect()}
    assert got == {
        1: (rows[0][1], 0, "kept"),
        2: ("\nnew", 2, "kept"),
        3: ("short lane", 1, "kept"),
        4: (line.replace("two", "2").replace("six", "6"), 2, "kept"),
        5: (None, 0, "kept"),
        6: ("", 0, "kept"),
    }


def test_line_dedup_trims_form_feeds_but_no_letters(spark):
    docs = spark.createDataFrame([(1, "all\nfall\nal\nalf\nf\n\f\n\fall\f")], "doc_id long, text string")
    assert lines.drop_repeated_lines(docs).first().text == "all\nfall\nal\nalf\nf\n\f"


def test_line_dedup_compares_with_earlier_lines_one_word_too_short(spark):
    line = "one two three four five six seven"
    first = [line, "a b c d e f g", "a b c d e f x"]
    later = ["zero " + line, line.replace("four", "four more"), line + " eight", line.replace("two", "2"), "a b c d e f g h i"]
    docs = spark.createDataFrame([(1, "\n".join(first)), (2, "\n".join(later))], "doc_id long, text string")
    for min_words, removed in ((8, {2: [0, 1, 2]}), (9, {})):
        assert {r.doc_id: r.removed for r in lines.repeated_lines(docs, min_words).collect()} == removed


def repeated_bytes(texts, length=100):
    seen, left = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - length + 1):
            if data[at : at + length] in seen:
                gone[at : at + length] = True
            seen.add(data[at : at + length])
        left[i] = np.frombuffer(data, np.uint8)[~gone].tobytes()
    return left


@pytest.mark.parametrize("large_group", [2, 1000])
def test_passage_dedup_equals_brute_force(docs, texts, monkeypatch, large_group):
    monkeypatch.setattr(passages, "LARGE_GROUP", large_group)
    expected = repeated_bytes(texts)
    rows = passages.cut_repeated_passages(docs).collect()
    assert {r.doc_id: bytes(r.kept) for r in rows} == expected
    whole = passages.drop_repeated_passages(docs)
    assert whole.columns == docs.columns
    assert {r.doc_id: r.text or "" for r in whole.collect()} == {i: b.decode(errors="ignore") for i, b in expected.items()}


def test_suffix_order():
    rng = random.Random(1)
    for _ in range(200):
        data = bytes(rng.choices(b"ab\x00", k=rng.randint(0, 40)))
        order = suffixes.suffix_order(data, 100)
        assert order.tolist() == sorted(range(len(data)), key=lambda i: data[i:])
        shared = suffixes.common_prefixes(data, order, 100).tolist()
        assert shared[1:] == [len(os.path.commonprefix([data[a:], data[b:]])) for a, b in zip(order, order[1:])]


def test_packing_loses_and_pads_nothing(docs, texts, folder):
    path = os.path.join(folder, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    ids = {i: library.encode(t or "", add_special_tokens=False).ids + [1] for i, t in texts.items()}
    pieces = packing.pack_documents(docs, path, length=64, window=512).collect()
    for i, expected in ids.items():
        mine = sorted((p.start, np.frombuffer(p.ids, "<u4").tolist()) for p in pieces if p.doc_id == i)
        assert [t for _, part in mine for t in part] == expected
    filled = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled[p.sequence_id] and p.length == len(p.ids) // 4
        filled[p.sequence_id] += p.length
    assert all(n == 64 or (n < 64 and n & (n - 1) == 0) for n in filled.values())


def test_packing_keeps_source_shares(spark):
    rows = [(i, "a" if i % 4 else "b", 10) for i in range(4000)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, n_tokens long")
    placed = packing.schedule(sizes, length=100, window=2000).join(sizes, "doc_id")
    shares = placed.groupBy(F.expr("sequence_id div 20")).agg(F.expr("sum(if(source = 'b', length, 0)) / sum(length) AS b")).collect()
    assert all(abs(r.b - 0.25) < 0.02 for r in shares)


def test_vector_groups(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(60, 16))
    near = np.concatenate([base[:10] + rng.normal(0, 0.03, (10, 16)) for _ in range(6)])
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(np.concatenate((base, near, base[:5] * 2, base[:5])))]
    n = len(rows)
    rows += [(n, None, 1), (n + 1, [0.0] * 16, 1), (n + 2, [float("nan")] + [1.0] * 15, 1), (n + 3, rows[0][1], None), (n + 4, [], 0)]
    x = np.array([v for _, v, _ in rows[:n]])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = (x @ x.T >= 0.93) & (np.arange(n)[:, None] % 2 == np.arange(n) % 2) & ~np.eye(n, dtype=bool)
    group = np.arange(n)
    for _ in range(n):
        group = np.minimum(group, np.where(linked, group, n).min(1))
    got = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert got == {i: (int(linked[i].sum()), int(group[i])) for i in range(n)} | {i: (0, i) for i in range(n, n + 5)}


def lone_pairs(rng, n, size=64, cosine=0.94):
    """n random unit vectors, then for each one more at this cosine to it."""
    a, b = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in rng.normal(size=(2, n, size)))
    b -= (a * b).sum(1, keepdims=True) * a
    return np.concatenate((a, cosine * a + (1 - cosine**2) ** 0.5 * b / np.linalg.norm(b, axis=1, keepdims=True)))


def test_vector_audit_does_not_trust_its_own_repairs(spark, monkeypatch):
    """With a search that finds nothing, only the audits' samples can find the links."""
    monkeypatch.setattr(embeddings, "nn_descent", lambda x, *_, **__: (np.arange(len(x))[:, None] + 1) % len(x))
    x = lone_pairs(np.random.default_rng(6), 300)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)]
    got = embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert {r.vec_id: (r.n_links, r.component_id) for r in got.collect()} == {i: (1, i % 300) for i in range(600)}


def test_links_between_two_tight_groups_are_found():
    """Every neighbour list fills up inside its own group; the groups meet at a lower cosine."""
    rng = np.random.default_rng(8)
    centres = lone_pairs(rng, 1, cosine=0.955)
    x = np.repeat(centres, 400, axis=0) + rng.normal(0, 0.0195, (800, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    cosines, graph = x @ x.T, embeddings.nn_descent(x, 0.93)
    assert cosines[:400, 400:].max() > 0.95 and (graph[:400] < 400).all() and (graph[400:] >= 400).all()
    assert (embeddings._roots(800, *embeddings._linked_rows(x, graph, 0.93)) == 0).all()


def test_small_groups_in_a_dense_region_share_blocks(spark, monkeypatch):
    """Pairs linked only to each other, among many vectors on the same side of most planes."""
    monkeypatch.setattr(embeddings, "BLOCK", 32)
    rng = np.random.default_rng(9)
    x = np.concatenate((lone_pairs(rng, 1000, cosine=0.999), np.tile(rng.normal(size=64), (200, 1)) * np.arange(1, 201)[:, None]))
    x[:2000] = 0.2 * x[:2000] + np.eye(64)[0]
    rows = [(i, "a", v.tolist(), len(x)) for i, v in enumerate(x)]
    vectors = spark.createDataFrame(rows, "id long, label string, vector array<double>, in_label long")
    blocks = embeddings._blocks(vectors, range(6)).select("id", "round", "block").toPandas()
    assert len(blocks) == 6 * len(x) and blocks.groupby(["round", "block"]).size().max() <= 64
    block = blocks.pivot(index="id", columns="round", values="block").to_numpy()
    assert (block[:1000] == block[1000:2000]).any(axis=1).mean() > 0.99


def test_toxicity_knows_unseen_spellings():
    """Invented insults with a common stem; the held-out texts use endings never seen before."""
    rng = random.Random(3)
    clean = [prose(rng, 60) for _ in range(300)]
    toxic = [prose(rng, 30) + " grumblo" + rng.choice("abcdef") * 2 + " " + prose(rng, 30) for _ in range(100)]
    model = toxicity.fit(clean + toxic, [0] * 300 + [1] * 100)

    def score(text: str) -> float:
        return model.probability(model.word_margins(text.split()))

    assert score(prose(rng, 50) + " grumbloxyz " + prose(rng, 50)) > 0.7 > score(prose(rng, 100))
    assert score("") == 0


def test_url_filter(spark):
    rules = [urls.HostRule("block", "net"), urls.HostRule("allow", "good.net", "/en/"), urls.HostRule("allow", "org")]
    rows = [(1, "http://A.Good.net/en/x?q=1"), (2, "https://good.net/de/spam/1"), (3, "x://other.com/spam/2"), (4, None), (5, "no host")]
    rows += [(6, "http://net/"), (7, "http://xnet/"), (8, "http://a.org/en/#://b.net/")]
    rows += [(100 + i, f"http://h{i}.net/spam/{i}") for i in range(20)] + [(200 + i, f"http://h{i}.org/en/{i}") for i in range(20)]
    got = {r.page_id: r for r in urls.filter_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    assert [(got[i].host, got[i].path, got[i].rule, got[i].verdict) for i in range(1, 9)] == [
        ("a.good.net", "/en/x", "good.net/en/", "allow"), ("good.net", "/de/spam/1", "net/", "block"),
        ("other.com", "/spam/2", None, "block"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("net", "/", "net/", "block"), ("xnet", "/", None, "allow"), ("a.org", "/en/", "org/", "allow"),
    ]


def test_url_rules_use_every_token(spark):
    """Late path segments and query keys count, also where URLs share more tokens than can be combined."""
    rules = [urls.HostRule("block", "net"), urls.HostRule("allow", "org")]
    long, keys = "/".join("abcdefghijklm"), "&".join(f"k{i}=1" for i in range(40))
    rows = [(i, f"http://h{i}.net/{long}/spam?{keys}") for i in range(20)] + [(20 + i, f"http://h{i}.org/{long}/fine?id={i}") for i in range(20)]
    rows += [(50, "http://x.com/spam"), (51, "http://x.com/fine"), (52, "http://x.com/?k39=2"), (53, "http://x.com/?id=2")]
    got = {r.page_id: (r.verdict, r.confidence) for r in urls.filter_urls(spark.createDataFrame(rows, "page_id long, url string"), rules, "none").collect()}
    assert [got[i] for i in range(50, 54)] == [("block", 1.0), ("allow", 1.0)] * 2


def test_verdict_on_part_of_a_domain_is_not_the_domains(spark):
    rules = [urls.HostRule("block", "shop.com", "/de/"), urls.HostRule("allow", "org")]
    paths = [f"{lang}/{i}" for lang in ("de", "en", "fr") for i in range(20)]
    rows = [(i, f"http://{host}/{p}") for i, (host, p) in enumerate((h, p) for h in ("www.shop.com", "a.org") for p in paths)]
    pages = spark.createDataFrame([(*r, "x", "y") for r in rows], "page_id long, url string, host string, tokens string")
    got = {r.page_id: (r.rule, r.verdict) for r in urls.filter_urls(pages, rules).collect()}
    assert {got[i] for i, u in rows if "shop.com/de" in u} == {("shop.com/de/", "block")}
    assert {got[i] for i, u in rows if "shop.com/en" in u or "shop.com/fr" in u} == {(None, "allow")}


def test_packing_takes_repeated_rows_as_documents_of_their_own(spark, folder):
    rows = [(1, "one two three " * 30, "a"), (1, "one two three " * 30, "a"), (1, "four", "b"), (2, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    pieces = packing.pack_documents(docs, os.path.join(folder, "word_bpe_49k.json"), length=64, window=128).collect()
    library = Tokenizer.from_file(os.path.join(folder, "word_bpe_49k.json"))
    sizes = [len(library.encode(t or "", add_special_tokens=False).ids) + 1 for _, t, _ in rows]
    assert sum(p.length for p in pieces) == sum(sizes) and sum(p.start == 0 for p in pieces) == len(rows)
    places = sorted((p.sequence_id, p.offset, p.length) for p in pieces)
    assert all(b[1] == (a[1] + a[2] if a[0] == b[0] else 0) for a, b in zip(places, places[1:]))


def test_empty_tables(spark, folder):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    word_file, byte_file = os.path.join(folder, "word_bpe_49k.json"), os.path.join(folder, "byte_bpe_50k.json")
    results = [
        quality.judge_quality(docs), simhash.near_duplicate_groups(docs), lines.drop_repeated_lines(docs),
        passages.cut_repeated_passages(docs), packing.pack_documents(docs, word_file), token_counts.count_tokens(docs, byte_file),
        embeddings.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")),
        urls.filter_urls(spark.createDataFrame([], "page_id long, url string"), [urls.HostRule("block", "net")]),
        toxicity.score(docs, toxicity.fit_on(docs, spark.createDataFrame([], "doc_id long, toxic int"))),
    ]
    assert all(not r.collect() for r in results)


def test_held_out_toxicity(spark, data_root):
    """Held-out ranking on generated documents: toxic ones score higher nearly always."""
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.expr("doc_id % 3 = 1")
    scores = toxicity.score(docs, toxicity.fit_on(docs, labels.where(~held_out))).join(labels.where(held_out), "doc_id").collect()
    toxic, clean = [r.score for r in scores if r.toxic == 1], [r.score for r in scores if r.toxic == 0]
    assert np.mean([t > c for t in toxic for c in clean]) > 0.95


def test_packed_ids_equal_library_for_marks_at_word_ends(spark, folder):
    path = os.path.join(folder, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = ["word, next. end!", "word., it's, its'. a_, É. ÿ; ǅ: x\u0301, 3. ½. ×, ,", "a,b a,", "end.\x1c end.\u00a0x", "\0 a.\0"]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, source string")
    for r in packing.tokenize(docs, path, end_id=1).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == [*library.encode(texts[r.doc_id], add_special_tokens=False).ids, 1]
