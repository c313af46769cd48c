"""Find passages of benchmark questions and answers in documents.

The windows of all benchmark items form one Aho-Corasick automaton over word numbers.
Each document is normalised to words and scanned once; hits are mapped back to offsets
in the original text.  The automaton holds a bounded part of the benchmark; a larger
benchmark is scanned in parts, each in the same tasks that read the documents."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.batches import map_slices

PART_BYTES = 2 << 20
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# Bytes of words, with A-Z in lower case; every other byte separates words.
NORMAL = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32
    for b in range(256)
)

PASSAGE = "struct<first_word: bigint, n_words: bigint, start: bigint, end: bigint>"


def normal_words(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(NORMAL).split() if text else []


class BenchmarkIndex:
    """Windows of benchmark items; the automaton is built once in each process that uses it."""

    def __init__(self, items: list[tuple[str, str | None]], window: int):
        self.items, self.window = items, window

    def __getstate__(self) -> dict:
        return {"items": self.items, "window": self.window}

    @cached_property
    def automaton(self) -> tuple[dict[bytes, int], ahocorasick.Automaton | None]:
        numbers: dict[bytes, int] = {}
        windows: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for item_id, text in self.items:
            words = [numbers.setdefault(w, len(numbers) + 1) for w in normal_words(text)]
            for at in range(max(1, len(words) - self.window + 1)) if words else ():
                windows[tuple(words[at : at + self.window])].add(item_id)
        if not windows:
            return numbers, None
        found = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for window, item_ids in windows.items():
            found.add_word(window, (len(window), item_ids))
        found.make_automaton()
        return numbers, found

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word ranges (end exclusive) inside windows, merged, and the items they belong to."""
        numbers, automaton = self.automaton
        if not automaton or not words:
            return [], set()
        ranges, items = [], set()
        for last, (length, item_ids) in automaton.iter(tuple([numbers.get(w, 0) for w in words])):
            ranges.append((last + 1 - length, last + 1))
            items |= item_ids
        return merged(ranges), items

    def scan_text(self, text: str | None) -> bool:
        """Whether ``text`` holds any window."""
        return bool(self.scan(normal_words(text))[0])


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Disjoint ranges, in order, that cover the same words."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def located(text: str, ranges: list[tuple[int, int]]) -> list[dict[str, int]]:
    """The word ranges with their offsets in ``text``."""
    if not ranges:
        return []
    words = [m.span() for m in WORD.finditer(text)]
    return [
        {"first_word": a, "n_words": b - a, "start": words[a][0], "end": words[b - 1][1]}
        for a, b in ranges
    ]


def benchmark_parts(benchmark: DataFrame, window: int = 10) -> Iterator[BenchmarkIndex]:
    """Indexes that cover all items together, each of at most about ``PART_BYTES`` of text."""
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id")
    items = benchmark.select(item_id, "text").where("text is not null")
    parts = max(1, math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / PART_BYTES))
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        yield BenchmarkIndex([tuple(r) for r in own.collect()], window)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``doc_id``, ``n_words``, ``passages`` and ``items`` (ids as strings) per row of ``docs``.

    A passage is a run of words covered by windows: ``window`` consecutive words of an
    item, or all words of a shorter one.  Null texts have no words; items without words
    match nothing; an item without an id goes by the empty one."""
    found = docs.select("doc_id", "text").withColumns(
        {"passages": F.array().cast(f"array<{PASSAGE}>"), "items": F.array().cast("array<string>")}
    )
    parts = list(benchmark_parts(benchmark, window))
    for n, index in enumerate(parts, 1):
        found = _scan_part(found, index, keep_text=n < len(parts))
    return found


def _scan_part(found: DataFrame, index: BenchmarkIndex, keep_text: bool) -> DataFrame:
    shared = found.sparkSession.sparkContext.broadcast(index)

    def step(rows: Iterator[tuple[list, ...]]) -> Iterator[dict[str, list]]:
        for ids, texts, earlier, known in rows:
            out = {"doc_id": ids, "n_words": [], "passages": [], "items": []}
            if keep_text:
                out["text"] = texts
            for text, before, items in zip(texts, earlier, known):
                words = normal_words(text)
                ranges, more = shared.value.scan(words)
                if before:
                    ranges += [(p["first_word"], p["first_word"] + p["n_words"]) for p in before]
                    ranges = merged(ranges)
                out["n_words"].append(len(words))
                out["passages"].append(located(text, ranges))
                out["items"].append(sorted(more.union(items)))
            yield out

    ddl = f"doc_id bigint, n_words bigint, passages array<{PASSAGE}>, items array<string>"
    columns = ["doc_id", "text", "passages", "items"]
    return map_slices(found, columns, ddl + ", text string" * keep_text, step)
