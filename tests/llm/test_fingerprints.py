"""Winnowing against a window-by-window search, and its match guarantee."""

import random

from pyspark.sql import functions as F

from ledgerline.llm import fingerprints
from ledgerline.llm.fingerprints import GUARANTEED, as_text, fingerprint_texts, likeness, rolling_hashes, winnow
from tests.llm.odd_texts import ODD, documents


def kept_positions(hashes, window):
    kept = set()
    for at in range(max(1, len(hashes) - window + 1)) if hashes else ():
        part = hashes[at : at + window]
        kept.add(at + max(i for i, h in enumerate(part) if h == min(part)))
    return sorted(kept)


def test_marks_are_the_rightmost_minima_of_all_windows(monkeypatch):
    rng = random.Random(1)
    for turn in range(300):
        monkeypatch.setattr(fingerprints, "BLOCK", rng.choice((7, 1 << 23)))
        text = "".join(rng.choices("ab", k=rng.randrange(60)))
        gram, window = rng.randint(1, 6), rng.randint(1, 9)
        hashes = rolling_hashes(text, gram).tolist()
        size = min(gram, len(text))
        runs = [text[i : i + size] for i in range(len(text) - size + 1)] if text else []
        assert len(hashes) == len(runs) and len(set(zip(hashes, runs))) == len(set(hashes)) == len(set(runs))
        found, positions = winnow(text, gram, window)
        assert positions.tolist() == kept_positions(hashes, window)
        assert found.tolist() == [hashes[p] for p in positions]


def test_a_shared_passage_leaves_a_mark_in_both_texts():
    rng = random.Random(2)

    def noise(n):
        return "".join(rng.choices("abcdefgh ", k=n))

    for _ in range(100):
        passage = noise(GUARANTEED)
        a, b = (winnow(before + passage + noise(50)) for before in (noise(rng.randrange(90)), noise(33)))
        assert set(a[0].tolist()) & set(b[0].tolist())


def test_fingerprints_and_likeness_of_odd_texts(spark):
    docs = documents(spark, ODD * 2).withColumn("copy", F.concat("text", F.lit("!")))
    marks = fingerprint_texts(docs, columns=("text", "copy"))
    alike = [likeness(F.col("text"), F.col(c)).alias(n) for c, n in (("text", "own"), ("copy", "near"))]
    rows = {r.doc_id: r for r in marks.select("doc_id", as_text(F.col("text")).alias("marks"), *alike).collect()}
    assert len(rows) == 2 * len(ODD)
    for i, text in enumerate(ODD):
        assert rows[i].marks == rows[i + len(ODD)].marks and (rows[i].marks == "") == (not text)
        assert rows[i].own == 1 and 0 <= rows[i].near <= 1
    assert rows[1].near == 0 and rows[10].near > 0.8
    assert fingerprint_texts(docs.limit(0)).collect() == []
