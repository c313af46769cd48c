"""Draw documents that resemble a target collection.

Runs of words are counted in a fixed number of buckets, over the documents and over the
target.  A bucket's gain is how much more often the target has it, and a document's weight
is the mean gain of its runs.  With Gumbel noise added, the highest scores are a random
draw without replacement in proportion to the weights.

The lowest score drawn is found by weighted medians of medians: every task gives the median
of its remaining scores, the median of those (by the number of scores behind each) splits
all that remain, and the side without the cutoff is discarded, which is a fixed fraction at
least.  Only the winners are sorted."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.batches import map_slices
from ledgerline.llm.decontamination import normal_words
from ledgerline.llm.stages import saved
from ledgerline.operators.windows import POS, sequence

BUCKETS = 10_000
FEW = 10_000  # so many scores are sorted at once


def run_buckets(words: list[bytes], longest: int) -> np.ndarray:
    """Buckets of all runs of 1 to ``longest`` words joined by a space, repeats included."""
    sums = list(map(crc32, words))
    found = [sums]
    for length in range(1, min(longest, len(words))):
        # A checksum goes on from that of the run without its last word.
        sums = list(map(crc32, words[length:], map(crc32, repeat(b" "), sums)))
        found.append(sums)
    return np.concatenate([np.array(s, dtype=np.int64) for s in found]) % BUCKETS


def bucket_counts(texts: DataFrame, longest: int) -> np.ndarray:
    """How often each bucket occurs in all ``texts``; every task adds up its own."""

    def step(slices: Iterator[tuple[list, ...]]) -> Iterator[dict[str, list]]:
        counts = np.zeros(BUCKETS, dtype=np.int64)
        for (part,) in slices:
            for text in part:
                counts += np.bincount(run_buckets(normal_words(text), longest), minlength=BUCKETS)
        found = np.flatnonzero(counts)
        yield {"bucket": found, "n": counts[found]}

    counts = np.zeros(BUCKETS, dtype=np.int64)
    sums = map_slices(texts, ["text"], "bucket bigint, n bigint", step).groupBy("bucket").agg(F.sum("n"))
    for bucket, n in sums.collect():  # a row per bucket
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed shares in target and source, rounded down."""
    all_source, all_target = int(source.sum()), int(target.sum())
    ratios = (
        ((t + 1) * (all_source + BUCKETS)) / ((s + 1) * (all_target + BUCKETS))
        for s, t in zip(source.tolist(), target.tolist())
    )
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], dtype=np.int64)


def weigh_documents(docs: DataFrame, target: DataFrame, longest: int = 2) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` (runs of words) and the ``weight``, the mean gain."""
    gains = docs.sparkSession.sparkContext.broadcast(
        bucket_gains(bucket_counts(docs, longest), bucket_counts(target, longest))
    )

    def step(slices: Iterator[tuple[list, ...]]) -> Iterator[dict[str, list]]:
        for ids, texts in slices:
            words = [normal_words(t) for t in texts]
            found = [gains.value[run_buckets(w, longest)] for w in words]
            yield {
                "doc_id": ids,
                "n_words": list(map(len, words)),
                "n_features": list(map(len, found)),
                "weight": [int(g.sum()) // max(1, len(g)) for g in found],
            }

    return map_slices(docs, ["doc_id", "text"], "doc_id bigint, n_words bigint, n_features bigint, weight bigint", step)


def gumbel_noise(seed: int) -> Column:
    """Thousandths of a Gumbel draw fixed by ``seed`` and ``doc_id``, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.ln(-F.ln(uniform)))


def middle(keys: np.ndarray, sizes: np.ndarray) -> int:
    """Index of the weighted median of ``keys`` (rows of two numbers)."""
    order = np.lexsort((keys[:, 1], keys[:, 0]))
    return order[np.searchsorted(np.cumsum(sizes[order]), sizes.sum() / 2)]


def task_medians(keys: DataFrame) -> list[tuple[int, int, int]]:
    """One of the keys of each task, near the middle of them, and their number."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        medians, sizes = [], []
        for batch in batches:
            if batch.num_rows:
                rows = np.stack([column.to_numpy() for column in batch.columns], axis=1)
                medians.append(rows[middle(rows, np.ones(len(rows)))])
                sizes.append(len(rows))
        if sizes:
            chosen = medians[middle(np.array(medians), np.array(sizes))]
            row = [*chosen.tolist(), sum(sizes)]
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in row], names=["score", "order", "n"])

    found = keys.select("score", "order").mapInArrow(step, "score bigint, `order` bigint, n bigint")
    return [tuple(row) for row in found.collect()]


def cutoff(keys: DataFrame, wanted: int) -> tuple[int, int]:
    """The key (``score``, ``order``) with ``wanted`` - 1 higher ones; equal keys count each."""
    key, written = F.struct("score", "order"), None
    while True:
        medians = task_medians(keys)
        left = sum(n for _, _, n in medians)
        if left <= FEW:
            return tuple(sorted(map(tuple, keys.select("score", "order").collect()), reverse=True)[wanted - 1])
        if written is None or left < written / 8:
            keys, written = saved(keys, "scores"), left
        table = np.array(medians)
        pivot = medians[middle(table[:, :2], table[:, 2])][:2]
        at = F.struct(F.lit(pivot[0]).cast("bigint").alias("score"), F.lit(pivot[1]).cast("bigint").alias("order"))
        above, equal = keys.agg(F.count_if(key > at), F.count_if(key == at)).first()
        if above >= wanted:
            keys = keys.where(key > at)
        elif above + equal >= wanted:
            return pivot
        else:
            keys, wanted = keys.where(key < at), wanted - above - equal


def resample_documents(
    docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, longest: int = 2, seed: int = 7
) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every row of ``docs``.

    ``percent`` of the documents with at least ``least_words`` words are drawn, rounded down.
    ``rank`` is their order by score from 1, ties by the smaller id; the others have none.
    A missing text has no words.  Rows without ``doc_id`` have no score and are not drawn.
    Repeated rows are documents of their own."""
    scored = weigh_documents(docs, target, longest)
    scored = scored.withColumn("score", F.col("weight") + gumbel_noise(seed))
    scored = saved(scored.withColumn("order", F.bitwise_not("doc_id")), "scored")
    columns = ["doc_id", "n_features", "weight", "score"]
    able = (F.col("n_words") >= least_words) & F.col("doc_id").isNotNull()
    wanted = scored.where(able).count() * percent // 100
    unranked = scored.withColumn("rank", F.lit(None).cast("bigint")).select(*columns, "rank")
    if not wanted:
        return unranked
    score, order = cutoff(scored.where(able).select("score", "order"), wanted)
    drawn = able & ((F.col("score") > score) | ((F.col("score") == score) & (F.col("order") >= order)))
    ranked = sequence(scored.where(drawn).select(*columns), [F.desc("score"), F.col("doc_id")])
    place = F.col(POS) + 1
    # Rows that repeat the last one drawn may be one too many.
    ranked = ranked.select(*columns, F.when(place <= wanted, place).alias("rank"))
    return ranked.union(scored.where(~drawn | F.col("score").isNull()).select(*columns, F.lit(None).cast("bigint").alias("rank")))
