"""The corpus pipeline from documents to packed sequences."""

from __future__ import annotations

from collections import defaultdict

import corpus_pipeline


def test_every_kept_document_is_packed_whole(spark, odd):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in corpus_pipeline.run(spark, odd).collect():
        assert len(r.ids) == 4 * r.length
        pieces[r.doc_id].append((r.start, r.length, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    documents = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    assert pieces and pieces.keys() < documents.keys()
    for parts in [*pieces.values(), *sequences.values()]:
        at = 0
        for start, length, *_ in sorted(parts):
            assert start == at
            at += length
    assert all(sum(p[1] for p in parts) == parts[0][2] for parts in pieces.values())
    assert all(sum(p[1] for p in parts) <= 2048 for parts in sequences.values())
