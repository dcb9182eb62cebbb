"""Line deduplication, source divergence and importance resampling against plain versions of
their rules, on small invented texts with odd rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from placekiln.llm import divergence, importance, line_dedup


def invented_rows(count: int = 120) -> list[tuple]:
    """Made-up documents: repeated lines and words, odd spacing, nulls, repeated rows."""
    rng = random.Random(11)
    words = ["".join(rng.choice("abdeilmnoräßé") for _ in range(rng.randint(1, 6))) for _ in range(150)]
    lines = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 9))) for _ in range(90)]
    lines += ["", "  ", "short", "ten chars!", " Ten CHARS!\t", "\x0bÄRGER im Büro\r", "ärger im büro", "x" * 3000, "İıſK ẞ 12-34 Grüße"]
    rows = []
    for i in range(count):
        text = "\n".join(rng.choice(lines[: 30 + i]) for _ in range(rng.randint(1, 12)))
        rows.append((3 * i, text, rng.choice(["de", "en", None, ""]), rng.choice(["a", "b", "ü", None, "z"])))
    rows += [(1000, None, "de", "empty"), (1001, "", "xx", None), (1002, "\n\n", "xx", "b"), (1003, "12 34", "en", "a")]
    rows += [(1004, "common line here\n" * 500 + "end", "en", "a"), (1005, "common line here\n" * 300, "fr", "b")]
    return rows + [(1006, "common line here", "fr", "b"), (1006, "common line here", "fr", "b")]


@pytest.fixture(scope="module")
def rows():
    return invented_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The rows, with further columns whose names the operators use themselves."""
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return table.withColumns({"line": F.lit("x"), "rank": F.lit(1), "term": F.lit("y"), "n_words": F.lit(0)}).repartition(5)


def plain_key(line: str) -> str:
    return line.strip(" \t\n\x0b\x0c\r").encode().lower().decode()


def test_lines_of_earlier_documents_go(docs, rows):
    first: dict = {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        for line in (text or "").split("\n"):
            first.setdefault(plain_key(line), doc_id)
    want = Counter()
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(plain_key(line)) < 10 or first[plain_key(line)] == doc_id]
        want[doc_id, len(lines), len(lines) - len(kept), "\n".join(kept) if kept else ""] += 1
    marked = line_dedup.marked_lines(docs)
    text = line_dedup.kept_text(F.col("text"), F.col("keep")).alias("kept")
    assert Counter(map(tuple, marked.select("doc_id", "n_lines", "n_dropped", text).collect())) == want
    assert line_dedup.line_bitmaps(docs.limit(0)).count() == 0


def test_bitmaps_list_where_keeping_changes(spark):
    lines = ["the first line", "the second line", "the third line"]
    rows = [(1, "\n".join(lines)), (2, f"new text here\n{lines[0]}\n{lines[1]}\nmore text here\n{lines[2]}"), (None, lines[2])]
    found = {r["doc_id"]: r["keep"] for r in line_dedup.line_bitmaps(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {None: [], 1: [2, 3], 2: [1, 3, 4, 5]}


def plain_words(text: str | None, pattern: str) -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


def plain_divergence(rows: list[tuple]) -> set[tuple]:
    rows = [(text, lang or "", source or "") for _, text, lang, source in rows]
    held, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        terms = plain_words(text, r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
        held[lang].update(set(terms))
        counts[lang, source].update(terms)
        counts[lang, None].update(terms)
        groups[lang].add(source)
    found = set()
    for lang, sources in groups.items():
        kept = [t for t, n in held[lang].items() if n >= 3]
        share = {}
        for source in [*sources, None]:
            total = sum(counts[lang, source][t] for t in kept)
            share[source] = {t: 1 + 10**9 * (counts[lang, source][t] + 1) // (total + len(kept)) for t in kept}
        f = lambda p, q: (p - q) ** 2 // q
        for source in sources:
            p = share[source]
            pairs = [(-sum(f(p[t], share[o][t]) for t in kept), o) for o in sources - {source}]
            terms = [(-f(p[t], share[None][t]), t) for t in kept if counts[lang, source][t] and p[t] > share[None][t]]
            for part, items in (("pair", pairs), ("term", terms)):
                ranked = sorted(items, key=lambda x: (x[0], x[1].encode()))
                found |= {(lang, source, part, item, -value, i + 1) for i, (value, item) in enumerate(ranked) if part == "pair" or i < 200}
    return found


def test_source_divergence(docs, rows):
    found = [tuple(r) for r in divergence.source_divergence(docs).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_divergence(rows)
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_source_divergence_of_many_sources(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choice("abcdefghijklmnopqrstuvwxyz") * rng.randint(1, 4) for _ in range(6)), "en", f"s{i % 37}") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = divergence.source_divergence(docs, band=16, block=10)
    assert {tuple(r) for r in found.collect()} == plain_divergence(rows)


WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain_runs(text: str | None, longest: int) -> list[int]:
    words = plain_words(text, WORD)
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return [zlib.crc32(run.encode()) % 10_000 for run in runs]


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling(docs, rows, longest):
    target = [("grüße aus dem büro",), (rows[3][1],), (None,), (rows[3][1],)]
    corpus = Counter(b for _, text, *_ in rows for b in plain_runs(text, longest))
    wanted = Counter(b for (text,) in target for b in plain_runs(text, longest))
    all_corpus, all_wanted = corpus.total() + 10_000, wanted.total() + 10_000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * all_corpus / ((corpus[b] + 1) * all_wanted)))
    scored, long_enough = [], []
    for doc_id, text, *_ in rows:
        runs = plain_runs(text, longest)
        weight = sum(map(gain, runs)) // len(runs) if runs else 0
        draw = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32)))
        scored.append((doc_id, len(runs), weight, score))
        if len(plain_words(text, WORD)) >= 20:
            long_enough.append((-score, doc_id))
    drawn = {doc_id: i + 1 for i, (_, doc_id) in enumerate(sorted(long_enough)[: len(long_enough) // 10])}
    assert drawn
    found = importance.resample(docs, docs.sparkSession.createDataFrame(target, "text string"), longest=longest)
    assert Counter(map(tuple, found.collect())) == Counter((*row, drawn.get(row[0])) for row in scored)


def test_resampling_of_odd_tables(docs):
    target = docs.select("text")
    assert importance.resample(docs.limit(0), target).count() == 0
    assert importance.resample(docs, target.limit(0)).count() == docs.count()
    unnamed = docs.withColumn("doc_id", F.lit(None).cast("long"))
    assert importance.resample(unnamed, target, percent=100).where("rank is not null").count() > 0


def test_runs_do_not_depend_on_where_long_texts_are_cut(monkeypatch):
    text = "Some words, repeated: über 12 times.\n" * 40
    whole = importance.run_buckets(text, 3)
    monkeypatch.setattr(importance, "PIECE_CHARS", 17)
    count, runs = importance.run_buckets(text, 3)
    assert count == whole[0] and np.array_equal(np.sort(runs), np.sort(whole[1]))
