"""Find licence notices and texts in documents.

The templates' word n-grams are winnowed to fingerprints, kept in an inverted index.  A
document's own winnowed fingerprints point to candidate templates and positions, and a
banded alignment of the words there reports how much of the template the document holds,
and where.  In full licence texts, which may have gained or lost many words on the way, a
chain of shared fingerprints takes the place of the band.

Short notices ("released under the ...") must name a licence exactly, since a single word
tells one from another.  Identifier lines are read as they stand."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame

from ledgerline.llm.batches import map_slices
from ledgerline.llm.decontamination import WORD, normal_words
from ledgerline.llm.license_texts import TEMPLATES, full_texts, notice_names
from ledgerline.llm.near_duplicates import word_hashes

GRAM = 3
WINNOW = 3  # any run of GRAM + WINNOW - 1 shared words has a fingerprint in common
BAND = 12
LEAST_COVERAGE = 0.8
LONG_TEMPLATE = 300  # words
LEAST_HITS = 0.1  # of a long template's fingerprints, before its words are compared

IDENTIFIER_LINE = re.compile(r"SPDX-License-Identifier:[ \t]*([A-Za-z0-9.+() \t-]+)")
IDENTIFIER = re.compile(r"(?<![^\s(])(?!(?:AND|OR)\b)(?:WITH\s+\S+|([A-Za-z0-9][A-Za-z0-9.+-]*))")
VERBS = frozenset(b"licensed licenced released distributed available published provided covered shared".split())
BEFORE_NAME = frozenset(b"the a an terms conditions of and".split())
SUBJECT = frozenset(b"this work program software file code project library package document is are".split())


def winnowed(words: list[bytes]) -> dict[int, int]:
    """Position and hash of the smallest n-gram in every window of ``WINNOW``."""
    if len(words) < GRAM:
        return {}
    codes = np.fromiter(map(word_hashes().__getitem__, words), dtype=np.uint64, count=len(words))
    grams = np.zeros(len(words) - GRAM + 1, dtype=np.uint64)
    for at in range(GRAM):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + codes[at : at + len(grams)]
    grams ^= grams >> np.uint64(31)
    windows = np.lib.stride_tricks.sliding_window_view(grams, min(WINNOW, len(grams)))
    chosen = np.unique(windows.argmin(1) + np.arange(len(windows)))
    return dict(zip(chosen.tolist(), grams[chosen].tolist()))


class TemplateIndex:
    """Templates as words, with their fingerprints in an inverted index, and names of licences."""

    def __init__(self, templates: dict[str, str], names: dict[str, str]):
        self.words = {name: normal_words(text) for name, text in templates.items()}
        self.places: dict[int, list[tuple[str, int]]] = defaultdict(list)
        self.sizes: dict[str, int] = {}
        for name, words in self.words.items():
            prints = winnowed(words)
            if len(words) >= LONG_TEMPLATE:  # repeated phrases would link distant places
                times = Counter(prints.values())
                prints = {at: code for at, code in prints.items() if times[code] == 1}
            self.sizes[name] = len(prints)
            for at, code in prints.items():
                self.places[code].append((name, at))
        self.names = {tuple(normal_words(wording)): name for wording, name in names.items()}
        self.longest_name = max(map(len, self.names), default=0)

    def find(self, text: str | None) -> list[dict]:
        """Notices in ``text``; of overlapping ones, that with the most matched words."""
        words = normal_words(text)
        hits: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for at, code in winnowed(words).items():
            for name, place in self.places.get(code, ()):
                hits[name].append((place, at))
        found = self.named(words)
        for name, pairs in hits.items():
            template = self.words[name]
            if len(template) >= LONG_TEMPLATE:
                matches = [chained(template, words, copy) for copy in copies(pairs, len(template), self.sizes[name])]
            else:
                offsets = {(at - place) // BAND * BAND for place, at in pairs}
                matches = [aligned(template, words, offset) for offset in offsets]
            for matched, first, last in matches:
                if matched >= LEAST_COVERAGE * len(template):
                    found.append((matched, name, first, last, matched / len(template)))
        taken, best = [], []
        for matched, name, first, last, coverage in sorted(found, key=lambda f: (-f[0], f[3] - f[2], f[1])):
            if all(last < a or first > b for a, b in taken):
                taken.append((first, last))
                best.append((first, last, name, coverage))
        notices = identifiers(text) if text and "SPDX-License-Identifier:" in text else []
        if best:
            spans = [m.span() for m in WORD.finditer(text)]
            notices += [
                {"license": name, "coverage": coverage, "start": spans[first][0], "end": spans[last][1]}
                for first, last, name, coverage in best
            ]
        return sorted(notices, key=lambda n: (n["start"], n["end"], n["license"]))

    def named(self, words: list[bytes]) -> list[tuple[int, str, int, int, float]]:
        """Short notices: a verb, "under", and the longest name of a licence that follows."""
        found, under = [], -1
        for _ in range(words.count(b"under")):
            under = words.index(b"under", under + 1)
            first = under - 1
            if first < 0 or words[first] not in VERBS:
                continue
            start = under + 1
            while start < len(words) and words[start] in BEFORE_NAME:
                start += 1
            for size in range(min(self.longest_name, len(words) - start), 0, -1):
                if name := self.names.get(tuple(words[start : start + size])):
                    last = start + size - 1
                    while first and words[first - 1] in SUBJECT:
                        first -= 1
                    found.append((last - first + 1, f"{name} (notice)", first, last, 1.0))
                    break
        return found


def identifiers(text: str) -> list[dict]:
    """Every licence that an SPDX identifier line names."""
    return [
        {"license": m[1], "coverage": 1.0, "start": m.start(1), "end": m.end(1)}
        for line in IDENTIFIER_LINE.finditer(text)
        for m in IDENTIFIER.finditer(text, *line.span(1))
        if m[1]
    ]


def copies(hits: list[tuple[int, int]], size: int, prints: int) -> list[list[tuple[int, int]]]:
    """Shared fingerprints of a long template (place there, place in the document) by copy.

    Copies lie a template's length apart; those with few fingerprints are left out."""
    hits.sort(key=lambda h: h[1] - h[0])
    found: list[list[tuple[int, int]]] = [[]]
    for place, at in hits:
        if found[-1] and at - place > found[-1][-1][1] - found[-1][-1][0] + size // 4:
            found.append([])
        found[-1].append((place, at))
    return [copy for copy in found if len(copy) >= LEAST_HITS * prints]


def chained(template: list[bytes], words: list[bytes], hits: list[tuple[int, int]]) -> tuple[int, int, int]:
    """Like :func:`aligned`, along the longest chain of ``hits`` that ascends in both texts."""
    ends: list[int] = []
    tails: list[int] = []
    hits = sorted(hits, key=lambda h: (h[0], -h[1]))
    back = [-1] * len(hits)
    for i, (_, at) in enumerate(hits):
        slot = bisect_left(ends, at)
        back[i] = tails[slot - 1] if slot else -1
        ends[slot : slot + 1], tails[slot : slot + 1] = [at], [i]
    chain, i = [], tails[-1]
    while i >= 0:
        chain.append(hits[i])
        i = back[i]
    matched, place_done, done, first = 0, 0, 0, -1
    for place, at in reversed(chain):
        if place < place_done or at < done:
            continue
        while place > place_done and at > done and template[place - 1] == words[at - 1]:
            place, at = place - 1, at - 1
        first = at if first < 0 else first
        while place < len(template) and at < len(words) and template[place] == words[at]:
            place, at, matched = place + 1, at + 1, matched + 1
        place_done, done = place, at
    return matched, first, done - 1


def aligned(template: list[bytes], words: list[bytes], offset: int) -> tuple[int, int, int]:
    """Most template words matched in order near the diagonal at ``offset``.

    Returns their number and the first and last word of the document among them.  A
    template word may only match within ``BAND`` words of its place."""
    none = (0, 0, 0)  # matched words, minus the first word, minus the last word
    row: dict[int, tuple[int, int, int]] = {}
    for i, word in enumerate(template):
        low, high = max(0, offset + i - BAND), min(len(words), offset + i + 2 * BAND)
        new, left = {}, none
        for j in range(low, high):
            best = max(row.get(j, none), left)
            if words[j] == word:
                n, first, _ = row.get(j - 1, none)
                best = max(best, (n + 1, first if n else -j, -j))
            new[j] = left = best
        row = new
    n, first, last = max(row.values(), default=none)
    return n, -first, -last


@lru_cache(maxsize=1)
def template_index() -> TemplateIndex:
    return TemplateIndex(TEMPLATES | full_texts(), notice_names())


def find_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``notices`` (license, coverage, start, end in code points) per row.

    A null or empty text has no notices; repeated rows are scanned each."""

    def step(rows: Iterator[tuple[list, ...]]) -> Iterator[dict[str, list]]:
        for ids, texts in rows:
            yield {"doc_id": ids, "notices": [template_index().find(t) for t in texts]}

    notices = "array<struct<license: string, coverage: double, start: bigint, end: bigint>>"
    return map_slices(docs, ["doc_id", "text"], f"doc_id bigint, notices {notices}", step)
