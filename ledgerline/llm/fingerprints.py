"""Fingerprint texts by winnowing.

Every run of ``GRAM`` characters has a rolling hash, and each window of ``WINDOW``
neighbouring hashes keeps its smallest one, the rightmost among equals.  So any passage of
``GUARANTEED`` characters that two texts share leaves at least one common mark in both, and
the positions of the marks say where it stands."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.batches import map_slices

GRAM = 12
WINDOW = 29
GUARANTEED = GRAM + WINDOW - 1

MARKS = "struct<hashes: array<bigint>, positions: array<bigint>>"

BASE = 0x9E3779B97F4A7C15  # odd, so that no character is lost in 64 bits
PLACE_BITS = 24
BLOCK = 1 << 23


def rolling_hashes(text: str, gram: int = GRAM) -> np.ndarray:
    """Hashes (40 bits) of all runs of ``gram`` characters; a shorter text is one run.

    Runs of 1, 2, 4, ... characters are built from two halves each, and ``gram`` from those."""
    half = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    gram = min(gram, len(half))
    half = (half + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
    count = len(half) - gram + 1 if gram else 0
    found, done, size = np.zeros(count, dtype=np.uint64), 0, 1
    while done < gram:
        shift = np.uint64(pow(BASE, size, 1 << 64))
        if gram & size:
            found = found * shift + half[done : done + count]
            done += size
        half = half[:-size] * shift + half[size:]
        size *= 2
    found ^= found >> np.uint64(31)
    found *= np.uint64(0x94D049BB133111EB)
    return found >> np.uint64(24)


def window_minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions of the smallest hash of each window, the rightmost among equals."""
    last = (1 << PLACE_BITS) - 1
    places = np.arange(len(hashes), dtype=np.uint64)
    low, size = (hashes << np.uint64(PLACE_BITS)) | (np.uint64(last) - places), 1
    window = min(window, len(hashes))
    while size < window:
        step = min(size, window - size)
        low = np.minimum(low[:-step], low[step:])
        size += step
    new = np.ones(len(low), dtype=bool)
    new[1:] = low[1:] != low[:-1]
    return last - (low[new] & np.uint64(last)).astype(np.int64)


def winnow(text: str | None, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """The kept hashes of a text and their positions, in order."""
    if not text:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    hashes = rolling_hashes(text, gram)
    # Long texts are taken in blocks that overlap by a window.
    starts = range(0, max(1, len(hashes) - window + 1), BLOCK)
    kept = [start + window_minima(hashes[start : start + BLOCK + window - 1], window) for start in starts]
    positions = np.unique(np.concatenate(kept)) if len(kept) > 1 else kept[0]
    return hashes[positions].astype(np.int64), positions


def fingerprint_texts(rows: DataFrame, key: str = "doc_id", columns: tuple[str, ...] = ("text",)) -> DataFrame:
    """``key`` and, for each text column of ``rows``, its ``hashes`` and their ``positions``.

    Positions count characters from 0.  Equal texts have equal fingerprints, and a missing
    or empty text has an empty one.  Every row of ``rows`` has one in the result."""

    def step(slices: Iterator[tuple[list, ...]]) -> Iterator[dict[str, list]]:
        for keys, *texts in slices:
            marks = [[dict(zip(("hashes", "positions"), winnow(t))) for t in column] for column in texts]
            yield {"key": keys, **{f"marks_{n}": column for n, column in enumerate(marks)}}

    kind = rows.schema[key].dataType.simpleString()
    ddl = ", ".join([f"key {kind}", *[f"marks_{n} {MARKS}" for n in range(len(columns))]])
    return map_slices(rows, [key, *columns], ddl, step).toDF(key, *columns)


def likeness(a: Column, b: Column) -> Column:
    """The share of two fingerprints' hashes that both have, from 0 to 1; 1 if both are empty."""
    a, b = F.array_distinct(a["hashes"]), F.array_distinct(b["hashes"])
    total = F.size(a) + F.size(b)
    return F.when(total == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(a, b)) / total)


def as_text(marks: Column) -> Column:
    """The hashes of a fingerprint as text, in the order of their positions."""
    return F.array_join(F.transform(marks["hashes"], lambda h: F.lower(F.hex(h))), " ")
