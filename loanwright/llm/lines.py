"""Removal of repeated lines across documents, exact or within one word edit.

Everything runs as built-in Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanwright.llm.storage import discard, stored

BLANKS = r"' \t\n\u000B\u000C\r'"
BLANK_RUN = r"'[ \\t-\\r]+'"
WORDS = f"transform(split(trim(BOTH {BLANKS} FROM line), {BLANK_RUN}), w -> xxhash64(w))"
BLOCK = 256


def _chain(words: str) -> str:
    """SQL for the hashes of all prefixes of a word array: of 0 words, 1 word, and so on.

    Built in blocks, so that a line of a million words does not copy a million arrays.
    """
    step = "concat(p, array(xxhash64(element_at(p, -1), w)))"
    block = f"slice({words}, k * {BLOCK} + 1, {BLOCK})"
    grown = f"aggregate({block}, array(s.last), (p, w) -> {step})"
    added = "struct(concat(s.parts, array(slice(g, 2, size(g) - 1))) AS parts, element_at(g, -1) AS last)"
    return (
        f"aggregate(sequence(0, (size({words}) - 1) div {BLOCK}), "
        f"struct(array(array(0L)) AS parts, 0L AS last), "
        f"(s, k) -> element_at(transform(array({grown}), g -> {added}), 1), s -> flatten(s.parts))"
    )


def _lines(docs: DataFrame, min_words: int) -> DataFrame:
    """One row per line with a word: where it is, its hash and the hashes of its halves.

    Lines within one word edit share their first or their second half. Lines of odd length
    have two of each, so that they meet lines with one word more or less. Lines one word short
    of min_words only have to meet longer ones, as the earlier line.
    """
    lines = docs.selectExpr("doc_id", "posexplode(split(text, '\\n')) AS (line_no, line)")
    lines = lines.where(f"trim(BOTH {BLANKS} FROM line) <> ''")
    halves = (
        f"flatten(transform(CASE WHEN size(w) % 2 = 0 OR size(w) < {min_words} THEN array((size(w) + 1) div 2) ELSE array(size(w) div 2, size(w) div 2 + 1) END, "
        "h -> array(xxhash64(1, slice(w, 1, h)), xxhash64(2, slice(w, -h, h)))))"
    )
    return lines.selectExpr("doc_id", "line_no", f"{WORDS} AS w").selectExpr(
        "struct(doc_id, line_no) AS at",
        "xxhash64(w) AS line_hash",
        f"CASE WHEN size(w) >= {min_words} - 1 THEN {halves} ELSE CAST(array() AS array<bigint>) END AS halves",
        f"size(w) >= {min_words} AS long",
    )


def _candidates(firsts: DataFrame) -> DataFrame:
    """First positions of the different lines that share a half with another one, one of them long."""
    halves = firsts.selectExpr("line_hash", "at", "long", "explode(halves) AS half")
    shared = halves.groupBy("half").agg(F.min("line_hash").alias("a"), F.max("line_hash").alias("b"), F.expr("bool_or(long) AS long"))
    shared = shared.where("a <> b AND long")
    return halves.join(shared, "half", "left_semi").select("line_hash", "at").distinct()


def _near_copies(docs: DataFrame, candidates: DataFrame, min_words: int) -> DataFrame:
    """Hashes of lines of min_words words or more that are one word edit away from an earlier line."""
    wanted = candidates.groupBy("at.doc_id").agg(F.collect_list(F.struct("at.line_no", "line_hash")).alias("wanted"))
    texts = docs.join(wanted, "doc_id").selectExpr(
        "doc_id", "inline(transform(wanted, x -> struct(x.line_no, x.line_hash, split(text, '\\n')[x.line_no] AS line)))"
    )
    texts = texts.selectExpr("struct(doc_id, line_no) AS at", "line_hash", f"split(trim(BOTH {BLANKS} FROM line), {BLANK_RUN}) AS words")
    texts = stored(texts, "line-candidates")
    hashed = texts.selectExpr("at", "line_hash", "transform(words, w -> xxhash64(w)) AS w")
    chained = hashed.selectExpr(
        "at", "line_hash", "size(w) AS n", f"{_chain('w')} AS head", f"element_at(transform(array(reverse(w)), r -> {_chain('r')}), 1) AS tail"
    )
    # A variant is a line with a hole: in place of a word (cut = 1) or between two (cut = 0).
    # Shorter lines only serve as the earlier line, to which a word is added.
    variants = (
        f"flatten(transform(CASE WHEN n < {min_words} THEN array(0) ELSE array(0, 1) END, cut -> transform(sequence(0, n - cut), "
        "i -> struct(i AS before, n - cut - i AS after, xxhash64(head[i], tail[n - cut - i]) AS variant))))"
    )
    variants = stored(chained.selectExpr("at", "line_hash", f"inline({variants})"), "line-variants")
    # No line has a variant twice, and most variants belong to one line only. So they are counted
    # first, which moves little, and only the few others are compared by position.
    counted = variants.groupBy("variant").count().where("count > 1").select("variant")
    shared = stored(variants.join(stored(counted, "shared-variants"), "variant", "left_semi"), "lines-of-variants")
    discard(variants)
    earliest = shared.groupBy("variant").agg(F.min(F.struct("at", "line_hash")).alias("first"))
    pairs = shared.join(earliest, "variant").where("first.at < at AND first.line_hash <> line_hash")
    pairs = pairs.groupBy("line_hash").agg(F.min(F.struct("first", "before", "after")).alias("hit"))
    pairs = stored(pairs.selectExpr("line_hash", "hit.first.line_hash AS first_hash", "hit.before", "hit.after"), "close-lines")
    discard(shared)
    mine = texts.select("line_hash", F.col("words").alias("a"))
    theirs = texts.select(F.col("line_hash").alias("first_hash"), F.col("words").alias("b"))
    same = (
        "slice(a, 1, before) = slice(b, 1, before) AND slice(reverse(a), 1, after) = slice(reverse(b), 1, after) "
        f"AND greatest(size(a), size(b)) - before - after <= 1 AND size(a) >= {min_words}"
    )
    return pairs.join(mine, "line_hash").join(theirs, "first_hash").where(same).select("line_hash")


def repeated_lines(docs: DataFrame, min_words: int = 8) -> DataFrame:
    """doc_id and the sorted line numbers (from 0) to remove, for documents that have any.

    See `drop_repeated_lines` for what counts as repeated.
    """
    whole = docs.selectExpr("CAST(doc_id AS bigint) AS doc_id", "text")
    lines = stored(_lines(whole, min_words), "lines")
    firsts = lines.groupBy("line_hash").agg(F.min("at").alias("at"), F.first("halves").alias("halves"), F.first("long").alias("long"))
    firsts = stored(firsts, "first-lines")
    near = _near_copies(whole, _candidates(firsts), min_words).withColumn("near", F.lit(True))
    verdicts = firsts.select("line_hash", F.col("at").alias("first_at")).join(near, "line_hash", "left")
    removed = lines.select("at", "line_hash").join(verdicts, "line_hash").where("near OR at <> first_at")
    return removed.groupBy("at.doc_id").agg(F.sort_array(F.collect_list("at.line_no")).alias("removed"))


def drop_repeated_lines(docs: DataFrame, min_words: int = 8) -> DataFrame:
    """Remove every line that an earlier line of the corpus repeats.

    docs: doc_id, text and any other columns, which stay as they are. "Earlier" means a
    smaller doc_id, or a smaller line number in the same document. Lines are compared by their
    words. A line of min_words words or more is also repeated if it becomes the earlier line by
    inserting, deleting or replacing one word. Lines are judged on the input, so a removed line
    still counts as an earlier one. Lines without a word stay; null texts stay null; a document
    whose every line goes has an empty text.

    Adds n_removed_lines (bigint).
    """
    removed = repeated_lines(docs, min_words).toDF("_line_doc_id", "_removed_lines")
    kept = "array_join(transform(array_except(sequence(0, size(ls) - 1), _removed_lines), i -> ls[i]), '\\n')"
    kept = f"CASE WHEN _removed_lines IS NULL THEN text ELSE element_at(transform(array(split(text, '\\n')), ls -> {kept}), 1) END"
    joined = docs.join(removed, docs["doc_id"].cast("bigint") == removed["_line_doc_id"], "left")
    return joined.select(
        *[F.expr(kept).alias("text") if c == "text" else docs[c] for c in docs.columns],
        F.coalesce(F.size("_removed_lines"), F.lit(0)).cast("bigint").alias("n_removed_lines"),
    )
