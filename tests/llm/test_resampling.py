"""Importance resampling against a plain computation of every score."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from ledgerline.llm import resampling
from ledgerline.llm.resampling import cutoff, resample_documents
from tests.llm.odd_texts import ODD, documents


def runs(text):
    words = re.findall(r"[0-9a-z\u0080-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [crc32(" ".join(f).encode()) % 10_000 for f in [*zip(words), *zip(words, words[1:])]]


def expected(texts, target, percent, least):
    found = [runs(t) for t in texts]
    source, wanted = Counter(), Counter()
    for _, buckets in found:
        source.update(buckets)
    for text in target:
        wanted.update(runs(text)[1])
    s, t = source.total() + 10_000, wanted.total() + 10_000
    rows = []
    for i, (words, buckets) in enumerate(found):
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * s / ((source[b] + 1) * t))) for b in buckets]
        weight = sum(gains) // len(gains) if gains else 0
        draw = (int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        rows.append([i, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log(draw))), None])
    able = sorted((r for r, (w, _) in zip(rows, found) if len(w) >= least), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[: percent * len(able) // 100], 1):
        row[4] = rank
    return {tuple(r) for r in rows}


@pytest.mark.parametrize("few", [1, 10_000])
def test_draw_equals_sorting_every_score(spark, monkeypatch, few):
    monkeypatch.setattr(resampling, "FEW", few)
    rng = random.Random(few)
    words = [f"w{i}" for i in range(50)]
    texts = ODD + [" ".join(rng.choices(words, k=rng.randrange(12))) for _ in range(300)]
    target = ["W1 w2, w3 w1 w2", None, "", "w4"]
    rows = resample_documents(documents(spark, texts), documents(spark, target), percent=40, least_words=3)
    assert {tuple(r) for r in rows.collect()} == expected(texts, target, 40, 3)


def test_cutoff_among_ties_and_repeated_keys(spark, monkeypatch):
    monkeypatch.setattr(resampling, "FEW", 2)
    rng = random.Random(0)
    keys = [(rng.randrange(4), rng.randrange(-3, 3)) for _ in range(200)] + [(9, 9)]
    table = spark.createDataFrame(keys, "score bigint, `order` bigint").repartition(7)
    for wanted in (1, 2, 50, 200, 201):
        assert cutoff(table, wanted) == sorted(keys, reverse=True)[wanted - 1]


def test_repeated_and_missing_ids_and_empty_tables(spark):
    text = "one two three four"
    docs = documents(spark, [text]).union(documents(spark, [text] * 3)).union(
        documents(spark, [text]).selectExpr("null", "text", "lang", "n", "word")
    )
    rows = resample_documents(docs, documents(spark, [text]), percent=50, least_words=1).collect()
    assert len(rows) == 5 and sorted(r.rank for r in rows if r.rank) == [1, 2]
    assert [r.rank for r in rows if r.doc_id is None] == [None]
    assert resample_documents(docs.limit(0), docs).collect() == []
    assert {r.rank for r in resample_documents(docs, docs.limit(0)).collect()} == {None}
