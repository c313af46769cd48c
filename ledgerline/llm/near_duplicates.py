"""Group documents whose word shingles are nearly the same.

One hash function orders the shingles of every text, and the smallest values are its
sketch.  Inverted lists of the retained values bring overlapping sketches together, the
sketch of the union estimates the similarity of each pair, and the full sets confirm it.

Texts with equal sets are collapsed first.  A list is kept for each run of ``RUN``
neighbouring sketch values, since a single word pair may stand in any number of unrelated
texts.  Two texts at the threshold have such a run in common but for about one pair in a
million.

A list that is long all the same holds variants of one text, or texts around one passage.
There, all are compared with a central text first.  Those that stay apart from it are
compared with others only where both differ from the central text in the same way, which
similar texts must."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.batches import ascii_lower_words, map_slices, remembered
from ledgerline.llm.stages import saved

SKETCH = 40
RUN = 3
MIN_SHARED = 0.45
LEAST_PERCENT = 80  # below this, RUN and MIN_SHARED would miss similar texts
LONG_LIST = 16
NO_SHINGLE = -1
CODES = 32_749  # a prime that fits in 16 bits
STEP = 1.6  # finer steps ask more often, coarser ones meet more texts in vain
REMEMBERED_WORDS = 150_000
BITMAP_BITS = 33_554_393  # a prime, so that regular ids spread over all bits


class _WordHashes(dict):
    """64-bit hashes of words, remembered up to a fixed number of words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


@remembered
def word_hashes() -> _WordHashes:
    return _WordHashes()


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Distinct hashes (63 bits, ascending) of all runs of ``width`` words.

    A shorter text is one run; a text without words has none."""
    words = ascii_lower_words(text)
    if not words:
        return np.empty(0, dtype=np.int64)
    codes = np.fromiter(map(word_hashes().__getitem__, words), dtype=np.uint64, count=len(words))
    width = min(width, len(words))
    runs = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for at in range(width):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + codes[at : at + len(runs)]
        runs ^= runs >> np.uint64(29)
    runs *= np.uint64(0xBF58476D1CE4E5B9)
    runs ^= runs >> np.uint64(32)
    return np.unique(runs >> np.uint64(1)).astype(np.int64)


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, a ``digest`` of the whole set, and the ``sketch``.

    The sketch holds the upper halves of the smallest hashes, which are in the same order.
    They only find pairs; the whole hashes confirm them."""

    def step(rows: Iterator[tuple[list, ...]]) -> Iterator[dict[str, list]]:
        for ids, texts in rows:
            sets = [shingle_set(t, width) for t in texts]
            yield {
                "doc_id": ids,
                "n_shingles": [len(s) for s in sets],
                "digest": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                "sketch": [(s[:SKETCH] >> 32).astype(np.int32) for s in sets],
            }

    ddl = "doc_id bigint, n_shingles bigint, digest binary, sketch array<int>"
    return map_slices(docs, ["doc_id", "text"], ddl, step)


def full_sets(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """``doc_id`` and all ``shingles`` of the documents named in ``ids``, a row per row of ``docs``.

    A bitmap of fixed size, one bit for each remainder of an id, tells which documents may be
    named.  The few others with the same remainder come along, which costs less than a shuffle
    of all sets to drop them."""
    bit = F.pmod("doc_id", F.lit(BITMAP_BITS))
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), (bit % 32).cast("int"))
    words = ids.groupBy(F.floor(bit / 32).alias("word")).agg(F.bit_or(mask).alias("bits"))
    found = words.toPandas()
    bitmap = np.zeros(BITMAP_BITS // 32 + 1, dtype=np.uint32)
    bitmap[found["word"].to_numpy(dtype=np.int64)] = found["bits"].to_numpy(dtype=np.int64)
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def step(rows: Iterator[tuple[list, ...]]) -> Iterator[dict[str, list]]:
        for own, texts in rows:
            bits = np.array(own, dtype=np.int64) % BITMAP_BITS
            likely = np.flatnonzero((shared.value[bits // 32] >> (bits % 32).astype(np.uint32)) & 1)
            yield {
                "doc_id": [own[i] for i in likely],
                "shingles": [shingle_set(texts[i], width) for i in likely],
            }

    known = docs.where("doc_id is not null")
    return map_slices(known, ["doc_id", "text"], "doc_id bigint, shingles array<bigint>", step)


def only(sets: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``sets`` of the documents in ``ids`` (one column), so that no others are shuffled."""
    return sets.join(ids.toDF("doc_id").distinct(), "doc_id", "left_semi")


def inverted_lists(texts: DataFrame) -> DataFrame:
    """``value``, ``doc_id``, ``n`` (texts with that value) for runs of sketch values.

    The runs go on from the last value to the first, so that tiny sets have as many."""
    ring = F.concat("sketch", F.slice("sketch", 1, RUN - 1))
    runs = F.transform(F.sequence(F.lit(1), F.size("sketch")), lambda at: F.xxhash64(F.slice(ring, at, RUN)))
    postings = texts.select(F.explode(F.array_distinct(runs)).alias("value"), "doc_id")
    return postings.withColumn("n", F.count("*").over(Window.partitionBy("value"))).where("n > 1")


def alike(a: Column, b: Column) -> Column:
    """Whether the sketch of the union allows for the similarity asked."""
    union = F.slice(F.array_sort(F.array_union(a, b)), 1, SKETCH)
    both = F.size(F.array_intersect(F.array_intersect(a, b), union))
    return both >= F.size(union) * MIN_SHARED


def paired(a: Column, b: Column) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def promising(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs that the sketch of their union allows for."""
    sketch = texts.select("doc_id", "sketch")
    both = pairs.join(sketch.toDF("a", "x"), "a").join(sketch.toDF("b", "y"), "b")
    return both.where(alike(F.col("x"), F.col("y"))).select("a", "b")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets have at least ``percent`` of their union in common."""
    left, right = only(sets, pairs.select("a")), only(sets, pairs.select("b"))
    both = pairs.join(left.toDF("a", "x"), "a").join(right.toDF("b", "y"), "b")
    common = F.size(F.array_intersect("x", "y"))
    union = F.size("x") + F.size("y") - common
    return both.where(common.cast("bigint") * 100 >= union.cast("bigint") * percent).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """``doc_id`` and the smallest id it can reach over ``links``, for every linked document.

    Alternates the large-star and small-star steps until the stars are stable."""
    stars = saved(links.select(*paired(F.col("a"), F.col("b"))).distinct(), "links")
    before = None
    while True:
        both = stars.union(stars.select(F.col("b"), F.col("a"))).toDF("node", "other")
        low = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("low"))
        large = both.join(low, "node").where("other > node").select(
            F.col("other").alias("node"), F.col("low").alias("other")
        )
        low = large.groupBy("node").agg(F.min("other").alias("low"))
        small = large.join(low, "node").select(F.col("other").alias("b"), F.col("low").alias("a"))
        stars = small.union(low.select(F.col("node").alias("b"), F.col("low").alias("a")))
        stars = saved(stars.where("a < b").select("a", "b").distinct(), "links")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    return stars.select(F.col("b").alias("doc_id"), F.col("a").alias("root")).union(
        stars.select("a", "a").distinct()
    )


def central_texts(long: DataFrame) -> DataFrame:
    """``hub``, ``doc_id``: each text of a long list with the list's most central one.

    The most central text is the one whose own lists are the longest, so that the lists
    of one crowd agree on it."""
    weights = long.groupBy("doc_id").agg(F.sum("n").alias("weight"))
    hubs = (
        long.join(weights, "doc_id")
        .groupBy("value")
        .agg(F.max(F.struct("weight", (-F.col("doc_id")).alias("minus_id"))).alias("top"))
        .select("value", (-F.col("top.minus_id")).alias("hub"))
    )
    return long.join(hubs, "value").where("doc_id != hub").select("hub", "doc_id").distinct()


def differences(spokes: DataFrame, sets: DataFrame) -> DataFrame:
    """``hub``, ``doc_id``, the ``size`` of the text's set, that of the hub's set, and
    ``far``: the shingles that only one of the two has."""
    hubs = only(sets, spokes.select("hub"))
    both = spokes.join(sets.toDF("doc_id", "y"), "doc_id").join(hubs.toDF("hub", "x"), "hub")
    far = F.concat(F.array_except("x", "y"), F.array_except("y", "x"))
    sizes = [F.size("y").alias("size"), F.size("x").alias("hub_size")]
    return both.select("hub", "doc_id", *sizes, far.alias("far")).dropDuplicates(["hub", "doc_id"])


def across_groups(each: DataFrame) -> DataFrame:
    """``hub``, ``doc_id``, ``shingle``, ``n`` (texts around the hub that have the shingle).

    ``each`` has a row per shingle of a text, with the ``root`` of its group.  Only shingles
    that texts of different groups have can lead to a new link, so the others are left out."""
    holders = Window.partitionBy("hub", "shingle")
    across = F.min("root").over(holders) < F.max("root").over(holders)
    counted = each.select("*", F.count("*").over(holders).alias("n"), across.alias("across"))
    return counted.where("across").select("hub", "doc_id", "shingle", "n")


def apart_links(spokes: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between texts around one hub that no links join yet.

    ``spokes`` are the rows of :func:`differences`.  The sets of a similar pair differ in
    at most ``slack`` * (sum of their sizes) shingles.  So if they differ from the hub in
    m and n shingles, they share at least half of m + n less that bound of these.  Any such
    pair then meets in the rarest of them, once the ones that are certain to remain are
    left out.  Texts are filed by how far they are from the hub, which tightens the bound.

    The shingles by which two texts differ from the hub also tell how far they are from each
    other.  Entries carry them as short codes, which overrate what a pair shares but never
    underrate it.  The few pairs left are confirmed with the shingles themselves."""
    slack = (100 - percent) / (100 + percent)
    root = roots.select("doc_id", "root")
    placed = (
        spokes.join(root, "doc_id", "left")
        .join(root.toDF("hub", "hub_root"), "hub", "left")
        .withColumn("root", F.coalesce("root", "doc_id"))
        .withColumn("apart", F.col("root") != F.coalesce("hub_root", "hub"))
        .withColumn("m", F.size("far"))
        .withColumn("step", F.floor(F.log(F.col("m") + 1.0) / F.log(F.lit(STEP))))
    )
    least = placed.where("apart").groupBy("hub").agg(F.min("m").alias("least"))
    steps = placed.groupBy("hub", "step").agg(
        F.min("m").alias("low"), F.max("m").alias("high"), F.max("size").alias("largest")
    )

    each = placed.select("hub", "doc_id", "root", F.explode("far").alias("shingle")).join(least, "hub", "left_semi")
    ordered = across_groups(each).groupBy("hub", "doc_id")
    ordered = ordered.agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("ranked"))
    texts = placed.drop("far", "hub_root", "hub_size").join(least, "hub")
    texts = texts.join(ordered, ["hub", "doc_id"], "left").withColumn(
        "ranked", F.coalesce(F.col("ranked.shingle"), F.array().cast("array<bigint>"))
    )
    codes = F.array_distinct(F.transform("ranked", lambda s: (s % CODES).cast("smallint")))
    texts = texts.withColumn("codes", codes).withColumn("lost", F.size("ranked") - F.size("codes"))
    texts = saved(texts, "apart")

    def entries(partner: Column, bound: Column) -> Column:
        """Shingles to meet in, if the partner is at least ``partner`` from the hub.

        Shingles that no other text has are the rarest, and need no entry."""
        m = F.col("m")
        share = F.ceil((m + F.greatest(partner, m - bound) - bound) / 2 - 1e-6)
        count = m - F.greatest(share, F.lit(1)) + 1 - (m - F.size("ranked"))
        some = F.slice("ranked", 1, F.greatest(count, F.lit(0)).cast("int"))
        none_shared = F.when(m + partner <= bound + 1e-6, F.array(F.lit(NO_SHINGLE).cast("bigint")))
        return F.explode(F.concat(some, F.coalesce(none_shared, F.array().cast("array<bigint>"))))

    largest_partner = F.col("size") * 100 / percent
    filed = texts.select(
        "hub", "step", "doc_id", "root", "size", "m", "codes", "lost",
        entries(F.col("least"), (F.col("size") + largest_partner) * slack).alias("shingle"),
    )
    bound = (F.col("size") + F.least(largest_partner, F.col("largest"))) * slack
    asked = (
        texts.where("apart")
        .drop("step")
        .join(steps, "hub")
        .where((F.col("low") <= F.col("m") + bound + 1e-6) & (F.col("high") >= F.col("m") - bound - 1e-6))
        .select(
            "hub", "step", "doc_id", "root", "size", "m", "codes", "lost",
            entries(F.col("low"), bound).alias("shingle"),
        )
    )
    near = F.abs(F.col("l.m") - F.col("r.m")) <= (F.col("l.size") + F.col("r.size")) * slack + 1e-6
    keys = [F.col(f"l.{k}") == F.col(f"r.{k}") for k in ("hub", "step", "shingle")]

    def similar(x: str, y: str, shared: Column) -> Column:
        """Shingles that both texts have, or both lack, beside the hub do not set them apart."""
        sizes = (F.col(f"{x}.size") + F.col(f"{y}.size")).cast("bigint")
        differing = F.col(f"{x}.m") + F.col(f"{y}.m") - 2 * shared
        return (sizes - differing) * 100 >= (sizes + differing) * percent

    at_most = F.size(F.array_intersect("l.codes", "r.codes")) + F.least("l.lost", "r.lost")
    likely = [F.col("l.root") != F.col("r.root"), near, similar("l", "r", at_most)]
    met = asked.alias("l").join(filed.alias("r"), [*keys, *likely])
    pairs = met.select("l.hub", *paired(F.col("l.doc_id"), F.col("r.doc_id"))).distinct()
    text = F.struct("size", "m", "ranked")
    both = pairs.join(texts.select("hub", F.col("doc_id").alias("a"), text.alias("x")), ["hub", "a"])
    both = both.join(texts.select("hub", F.col("doc_id").alias("b"), text.alias("y")), ["hub", "b"])
    return both.where(similar("x", "y", F.size(F.array_intersect("x.ranked", "y.ranked")))).select("a", "b").distinct()


def near_links(docs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that join every group of similar ``texts`` (one row per distinct set)."""
    lists = saved(inverted_lists(texts), "lists")
    short = lists.where(F.col("n") <= LONG_LIST)
    spokes = saved(central_texts(lists.where(F.col("n") > LONG_LIST)), "spokes")

    close = short.alias("l").join(short.alias("r"), "value").where("l.doc_id < r.doc_id")
    close = close.select(F.col("l.doc_id").alias("a"), F.col("r.doc_id").alias("b")).distinct()
    pairs = saved(promising(close, texts), "pairs")

    ids = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b"))
    ids = ids.union(spokes.select("doc_id")).union(spokes.select("hub"))
    sets = saved(full_sets(docs, saved(ids.distinct(), "ids"), width), "sets")
    spokes = saved(differences(spokes, sets), "differences")

    # Both sizes and the shingles in one set only add up to twice the union.
    twice = (F.col("size") + F.col("hub_size") + F.size("far")).cast("bigint")
    around = spokes.where(F.size("far").cast("bigint") * 200 <= twice * (100 - percent))
    links = saved(confirmed(pairs, sets, percent).union(around.select("hub", "doc_id")), "links")
    if spokes.isEmpty():
        return links
    return links.union(apart_links(spokes, components(links), percent))


def group_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per row of ``docs``.

    Two documents are linked if their sets of ``width``-word shingles have at least
    ``percent`` (80 at least) of their union in common.  ``component_id`` is the smallest id that
    links reach, and ``kept`` marks the document with that id.  Texts without words are
    linked with nothing.  Rows that repeat a document carry the same group; a row without
    ``doc_id`` is kept as it is, in no group."""
    if not LEAST_PERCENT <= percent <= 100:
        raise ValueError(f"percent must be from {LEAST_PERCENT} to 100, not {percent}")
    signed = saved(sketches(docs, width), "sketches")
    usable = signed.where("n_shingles > 0 and doc_id is not null")
    texts = usable.groupBy("digest").agg(F.min(F.struct("doc_id", "sketch")).alias("first"))
    texts = saved(texts.select("digest", "first.*"), "texts")
    roots = components(near_links(docs, texts, width, percent))
    groups = texts.join(roots, "doc_id", "left").select(
        "digest", F.coalesce("root", "doc_id").alias("component_id")
    )
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (
        signed.drop("sketch")
        .join(groups, "digest", "left")
        .withColumn("component_id", own)
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
        .select("doc_id", "n_shingles", "component_id", "kept")
    )
