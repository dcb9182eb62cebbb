"""The corpus jobs over whole folders of tables, and the pipeline of five stages on odd tables."""

from __future__ import annotations

import hashlib
import re
from itertools import groupby

import corpus_pipeline
import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from placekiln.llm import jobs
from placekiln.tables import load

BASE = [
    (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A, "assign"),
    (r"AKIA([A-Z0-9]{16,})", 0, "access"),
    (r"([0-9a-f]{24,})", 0, "hex"),
]


def test_base_secrets_of_all_documents(spark, tiny):
    texts = {r.doc_id: r.text or "" for r in load(spark, tiny, "documents").select("doc_id", "text").collect()}
    for row in jobs.scan_secrets(spark, tiny).collect():
        spans = []
        for order, (pattern, flags, kind) in enumerate(BASE):
            for m in re.finditer(pattern, texts[row.doc_id], flags):
                if kind != "assign" or len(m[2]) >= 6:
                    spans.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
        listed = [s for _, _, s in sorted(spans)]
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(s.startswith(k) for s in listed) for k in ("assign", "access", "hex"))
        assert row.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(row.spans.split(",")) | {""}


def test_held_out_rows_follow_the_id(spark, tiny):
    for job, divisor, left in ((jobs.identify_languages, 5, 0), (jobs.score_quality, 3, 1)):
        rows = job(spark, tiny)
        assert rows.where((F.crc32(F.col("doc_id").cast("string")) % divisor == left) != F.col("held_out")).count() == 0
        assert rows.count() == load(spark, tiny, "documents").count()


@pytest.fixture(scope="module")
def odd_documents(spark, odd):
    """The odd tables' documents, some of them repeated."""
    docs = load(spark, odd, "documents")
    return docs.union(docs.where("doc_id % 7 = 0"))


def test_stages_keep_the_columns_and_no_more_rows(spark, odd, odd_documents):
    docs = odd_documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd)
        assert kept.columns == docs.columns, name
        before, after = ({tuple(r): r["count"] for r in d.groupBy("doc_id").count().select("doc_id", "count").collect()} for d in (docs, kept))
        assert set(after) <= set(before), name
        docs = kept.checkpoint()
    assert docs.count() > 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_packed_sequences_hold_the_tokens_of_all_documents(spark, odd):
    # Made-up texts; one fills several sequences, one comes twice.
    texts = {1: "one two three", 2: None, 3: "long " * 5000, 4: "four"}
    docs = spark.createDataFrame([*texts.items(), (4, "four")], "doc_id long, text string")
    rows = corpus_pipeline.pack_sequences(spark, docs, odd).collect()
    library = Tokenizer.from_file(jobs.tokenizer_file("byte_bpe_50k.json"))
    for doc_id, text in texts.items():
        pieces = sorted((r.start, bytes(r.ids)) for r in rows if r.doc_id == doc_id)
        want = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        assert b"".join(ids for _, ids in pieces) == want * (2 if doc_id == 4 else 1)
    runs = [number for number, _ in groupby(rows, key=lambda r: r.sequence_id)]
    assert len(runs) == len(set(runs))
    for _, pieces in groupby(rows, key=lambda r: r.sequence_id):
        end = 0
        for r in pieces:
            assert (r.offset, len(r.ids)) == (end, 4 * r.length)
            end += r.length
        assert end <= 2048


def test_stages_on_an_empty_table(spark, odd, odd_documents):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd_documents.limit(0), odd).count() == 0, name
