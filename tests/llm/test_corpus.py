"""Operators that look at the corpus as a whole, against brute force or held-out data."""

import os
import random
import re
import subprocess
import sys

import numpy as np
import pytest

from ledgerline.llm import packing
from ledgerline.llm.batches import ascii_lower_words, tokenizer_file
from ledgerline.llm.class_model import exchange, fit_class_model, score_texts
from ledgerline.llm.language import fit_language_model, identify_language
from ledgerline.llm.near_duplicates import CODES, STEP, across_groups, apart_links, group_near_duplicates, inverted_lists
from ledgerline.llm.packing import fullest, pack_documents
from ledgerline.llm.vector_search import build_index, search
from tests.llm.odd_texts import ODD, documents


def test_fullest_finds_the_best_sum():
    rng = random.Random(1)
    for _ in range(200):
        lengths = [rng.randint(1, 30) for _ in range(rng.randint(1, 9))]
        counts = {n: lengths.count(n) for n in lengths}
        used = fullest(counts, 40)
        assert all(used[n] <= counts[n] for n in used)
        sums = {0}
        rest = sorted(lengths)[:-1]
        for n in rest:
            sums |= {s + n for s in sums}
        best = max(s for s in sums if s + max(lengths) <= 40) + max(lengths)
        assert sum(n * times for n, times in used.items()) == best


def test_words_and_their_parts_share_one_memory(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED", 40)
    tokenizer = packing.WordTokenizer(tokenizer_file("word_bpe_49k.json"))
    for at in range(60):
        tokenizer.ids("Word" + chr(97 + at % 26) * (at // 26 + 1) + ",")
        held = len(tokenizer) + sum(len(v) for v in vars(tokenizer).values() if isinstance(v, dict))
        assert held <= 40


def test_packed_pieces_rebuild_every_document(spark):
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = ODD * 3 + ["some words to pack " * n for n in range(60)]
    rows = pack_documents(documents(spark, texts), path, window=64).collect()
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in pieces), dtype="<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 1], text
        assert [r.start for r in pieces] == [sum(r.length for r in pieces[:n]) for n in range(len(pieces))]
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert all(n <= 64 and n & (n - 1) == 0 for n in sequences.values())


def brute_groups(texts, width, percent):
    sets = []
    for t in texts:
        words = ascii_lower_words(t)
        size = min(width, len(words))
        sets.append({tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set())
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, x in enumerate(sets):
        for b in range(a):
            if x and 100 * len(x & sets[b]) >= percent * len(x | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return [(len(s), find(i)) for i, s in enumerate(sets)]


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicate_groups_equal_brute_force(spark, width):
    rng = random.Random(width)

    def word():
        return "".join(rng.choices("abcdefgh", k=4))

    base = [word() for _ in range(120)]
    crowd = []
    for _ in range(260):  # one long list: variants of a text, some too far from all others
        copy = list(base)
        for _ in range(rng.choice((1, 2, 3, 4, 6, 8, 12))):
            copy[rng.randrange(len(copy))] = word()
        crowd.append(" ".join(copy))
    chain = [" ".join(base[:40] + [f"c{i + j}" for j in range(200)]) for i in range(0, 60, 3)]
    texts = ODD + ["same words here"] * 5 + ["Same  WORDS here", "one"] + crowd + chain
    texts += [" ".join(word() for _ in range(30)) + " of the of the" for _ in range(100)]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in group_near_duplicates(documents(spark, texts), width).collect()}
    for i, (size, root) in enumerate(brute_groups(texts, width, 80)):
        assert got[i] == (size, root, root == i), texts[i]


def test_near_duplicates_of_empty_and_repeated_rows(spark):
    docs = documents(spark, ["a b c", "a b c", None])
    assert group_near_duplicates(docs.limit(0)).collect() == []
    repeated = docs.union(docs).union(docs.selectExpr("null", "text", "lang", "n", "word"))
    rows = group_near_duplicates(repeated).collect()
    assert len(rows) == 9
    assert {(r.doc_id, r.component_id) for r in rows} == {(0, 0), (1, 0), (2, 2), (None, None)}


@pytest.mark.parametrize("percent", [50, 79, 101])
def test_near_duplicates_reject_a_share_they_would_miss(spark, percent):
    with pytest.raises(ValueError, match="percent"):
        group_near_duplicates(documents(spark, ["a b c"]), percent=percent)


def test_exchange_separates_two_vocabularies():
    rng = np.random.default_rng(0)
    table = np.zeros((40, 40))
    table[:20, :20] = rng.integers(5, 50, (20, 20))
    table[20:, 20:] = rng.integers(5, 50, (20, 20))
    order = rng.permutation(40)
    member = exchange(table[np.ix_(order, order)], 2)
    assert len(set(member[order < 20])) == len(set(member[order >= 20])) == 1


def test_language_model_counts_and_probabilities(spark, monkeypatch):
    monkeypatch.setattr("ledgerline.llm.class_model.LEXICON", 12)
    monkeypatch.setattr("ledgerline.llm.class_model.FREQUENT", 5)
    monkeypatch.setattr("ledgerline.llm.class_model.ENDINGS", 3)
    rng = random.Random(3)
    texts = [" ".join(rng.choices([f"w{i}{i % 3}" for i in range(40)], range(1, 41), k=30)) for _ in range(60)]
    vocabulary = sorted({w for t in texts for w in t.split()})
    # Every continuation of an empty text: all seen words, an unseen one, and the end.
    docs = documents(spark, [*texts, *ODD, *vocabulary])
    rows = {r.doc_id: r for r in score_texts(docs, documents(spark, texts), classes=4).collect()}
    counts = {}
    for t in texts:
        for w in [*ascii_lower_words(t), None]:
            counts[w] = counts.get(w, 0) + 1
    total, distinct = sum(counts.values()), len(counts)
    for i, t in enumerate([*texts, *ODD]):
        words = [*ascii_lower_words(t), None]
        base = sum(np.log10((counts.get(w, 0) + 1) / (total + distinct + 1)) for w in words)
        assert rows[i].n_tokens == len(words) and rows[i].train_tokens == total
        assert rows[i].n_known == sum(w in counts for w in words)
        assert rows[i].base_score == pytest.approx(base)
    single = sum(10 ** rows[len(texts) + len(ODD) + i].score for i in range(len(vocabulary)))
    assert 0 < single < 1 and single + 10 ** rows[len(texts)].score < 1


def test_every_word_joins_the_class_of_its_contexts(spark, monkeypatch):
    monkeypatch.setattr("ledgerline.llm.class_model.LEXICON", 20)
    monkeypatch.setattr("ledgerline.llm.class_model.FREQUENT", 6)
    rng = random.Random(6)
    # Rare words with one ending: half of them follow "the", the others "we".
    texts = [f"the n{i}x we v{i}x" for i in range(40) for _ in range(3)]
    rng.shuffle(texts)
    model, words = fit_class_model(documents(spark, texts), classes=4)
    rows = {bytes(r["word"]).decode(): r for r in words.collect()}
    nouns, verbs = ({r["class"] for w, r in rows.items() if w[:1] == first and w[-1:] == "x"} for first in "nv")
    assert len(nouns) == len(verbs) == 1 and nouns != verbs
    assert {w: r["n"] for w, r in rows.items()} == {"": 120, "the": 120, "we": 120} | {
        f"{kind}{i}x": 3 for kind in "nv" for i in range(40)
    }
    for before, unseen in enumerate(model.unseen):  # all that can follow a class
        seen = sum((r["n"] + 1) * 10 ** (model.transitions[before] - model.totals)[r["class"]] for r in rows.values())
        assert seen + 10**unseen == pytest.approx(1)


def test_language_model_without_training_texts(spark):
    docs = documents(spark, ODD)
    rows = score_texts(docs, docs.limit(0)).collect()
    assert len(rows) == len(ODD) and {r.n_known for r in rows} == {0}


def test_languages_of_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    model = fit_language_model(docs.where("doc_id % 2 = 0"))
    found = identify_language(docs.where("doc_id % 2 = 1"), model).join(docs, "doc_id")
    right = found.selectExpr("avg(int(lang_pred = lang))").first()[0]
    assert right > 0.97


def test_languages_of_odd_texts_and_without_labels(spark):
    docs = documents(spark, ODD)
    nothing = identify_language(docs, fit_language_model(docs)).collect()
    assert {(r.lang_pred, r.score) for r in nothing} == {("und", 0.0)}
    labelled = docs.selectExpr("doc_id", "text", "if(doc_id % 2 = 0, 'aa', 'bb') as lang")
    rows = {r.doc_id: r for r in identify_language(docs, fit_language_model(labelled)).collect()}
    assert [rows[i].lang_pred for i in range(4)] == ["und"] * 4
    assert all(rows[i].lang_pred in ("aa", "bb") and 0 <= rows[i].score <= 1 for i in range(4, len(ODD)))


def vectors_of(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, leaf int")


def test_nearest_vectors_reach_their_recall(spark):
    rng = np.random.default_rng(5)
    points = (rng.normal(size=(20, 16))[rng.integers(0, 20, 3000)] + rng.normal(size=(3000, 16)) * 0.4).astype("f4")
    points[100:900] = points[100]  # a crowd of equal vectors
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [1.0, float("inf")] * 8, [1.0] * 3]
    rows = [(i, p.tolist(), 0) for i, p in enumerate(points)] + [(5000 + i, v, 0) for i, v in enumerate(odd)]
    vectors = vectors_of(spark, rows)
    asked = vectors.where("vec_id % 50 = 0")
    found = search(build_index(vectors), asked).collect()
    exact = points.astype(float)
    good = total = 0
    for q in range(0, 3000, 50):
        distance = np.sqrt(((exact - exact[q]) ** 2).sum(1))
        distance[q] = np.inf
        best = np.lexsort((np.arange(3000), distance))[:10]
        mine = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, 11))
        assert [(r.score, r.vec_id) for r in mine] == sorted((r.score, r.vec_id) for r in mine)
        assert all(r.score == pytest.approx(distance[r.vec_id]) for r in mine)
        good += len({r.vec_id for r in mine} & set(best.tolist()))
        total += 10
    assert good / total >= 0.9 and len(found) == total


def test_few_or_no_vectors(spark):
    few = vectors_of(spark, [(i, [1.0 + i, 2.0], 0) for i in range(4)])
    found = search(build_index(few), few.where("vec_id = 0")).collect()
    assert [(r["rank"], r.vec_id) for r in sorted(found, key=lambda r: r["rank"])] == [(1, 1), (2, 2), (3, 3)]
    assert search(build_index(few.limit(0)), few.limit(0)).collect() == []


def test_near_copies_far_from_their_centre_ask_rarely(spark):
    """Variants of one text, made up for the test, at all distances from it."""
    rng = random.Random(4)
    rows = []
    for doc_id in range(1, 60):
        far = rng.sample(range(300), doc_id)
        rows.append((0, doc_id, 300, 300, far))
    spokes = spark.createDataFrame(rows, "hub long, doc_id long, size int, hub_size int, far array<long>")
    roots = spark.createDataFrame([(0, 0)], "doc_id long, root long")
    plan = apart_links(spokes, roots, 80)
    steps = {int(np.log(len(far) + 1) / np.log(STEP)) for *_, far in rows}
    assert len(steps) <= 10
    pairs = {(r.a, r.b) for r in plan.collect()}
    sets = {d: set(far) for _, d, _, _, far in rows}
    want = set()
    for a in sets:
        for b in range(a + 1, 60):
            differing = len(sets[a] ^ sets[b])
            if (600 - differing) * 100 >= (600 + differing) * 80:
                want.add((a, b))
    assert pairs == want


def test_shingles_of_one_group_are_left_out(spark):
    rows = [(0, 1, 1, 7), (0, 2, 1, 7), (0, 3, 3, 8), (0, 1, 1, 8), (0, 3, 3, 9), (5, 3, 3, 7)]
    counted = across_groups(spark.createDataFrame(rows, "hub long, doc_id long, root long, shingle long"))
    assert sorted(map(tuple, counted.collect())) == [(0, 1, 8, 2), (0, 3, 8, 2)]
    assert "Join" not in counted._jdf.queryExecution().sparkPlan().toString()


def test_entries_carry_codes_that_lose_no_link(spark):
    """Sets made up for the test, whose shingles nearly all have the same code."""
    far = {1: range(0, 60), 2: range(3, 63), 3: range(40, 100), 4: range(200, 260)}
    rows = [(0, d, 200, 200, [i * CODES for i in f]) for d, f in far.items()]
    spokes = spark.createDataFrame(rows, "hub long, doc_id long, size int, hub_size int, far array<long>")
    links = apart_links(spokes, spark.createDataFrame([(0, 0)], "doc_id long, root long"), 80)
    assert [tuple(r) for r in links.collect()] == [(1, 2)]
    plan = links._jdf.queryExecution().sparkPlan().toString()
    carried = re.findall(r"Generate explode.*, \[([^\]]*)\], false, \[shingle", plan)
    assert len(carried) == 2
    assert not any("ranked" in columns for columns in carried)


def test_inverted_lists_shuffle_their_entries_once(spark):
    texts = spark.createDataFrame([(1, [1, 2, 3, 4]), (2, [1, 2, 3, 5]), (3, [7, 8, 9])], "doc_id long, sketch array<int>")
    lists = inverted_lists(texts)
    assert sorted((r.doc_id, r.n) for r in lists.collect()) == [(1, 2), (2, 2)]
    plan = lists._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Generate explode") == 1


@pytest.mark.skipif(not os.path.exists("/proc/self/statm"), reason="reads the memory of a process from Linux")
def test_forgotten_words_leave_the_process():
    script = """
from ledgerline.llm import batches

def pages():
    return int(open("/proc/self/statm").read().split()[1])

words = batches.remembered(lambda: [[bytes(2000) for _ in range(2)] for _ in range(50_000)])()
kept = [pair[1] for pair in words[::50]]  # small pieces in between keep the C library from shrinking
full = pages()
del words
batches.forget()
print(pages() / full)
"""
    done = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, check=True)
    assert float(done.stdout) < 0.5
