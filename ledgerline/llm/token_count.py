"""Count the byte-pair tokens of texts without producing token identifiers.

A piece of text starts as one symbol per byte.  A heap holds every adjacent pair
that has a merge rank; the lowest rank is popped, its two symbols are joined in a
linked list, and the pairs it forms with its neighbours are pushed.  The count of a
piece is its number of bytes less the number of merges."""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache
from sys import intern

import regex
from pyspark.sql import DataFrame

from ledgerline.llm.batches import map_slices

# How byte-level vocabularies cut text before merging: contractions, then letters,
# numbers or other signs with one leading space, then white space.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+|"
    r" ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
REMEMBERED_WORDS = 1_500_000
REMEMBERED_LENGTH = 40


def byte_symbols() -> str:
    """The printable character that stands for each byte, at the byte's position.

    Visible Latin-1 characters stand for themselves; the others take the code
    points from 256 on, in order."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return "".join(chr(b if b in visible else next(hidden)) for b in range(256))


class TokenCounter:
    """Token counts of whole texts under one byte-level vocabulary file.

    Counts of short words are remembered up to a fixed number of words."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        merges = spec["model"]["merges"]
        pairs = [tuple(map(intern, m.split(" ") if isinstance(m, str) else m)) for m in merges]
        self.ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self.merged = [intern(left + right) for left, right in pairs]
        self.special = [t["content"] for t in spec.get("added_tokens", []) if t["content"]]
        self.special_split = regex.compile(
            "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)"
        )
        self.symbols = byte_symbols()
        self.words = _SpacedWords(self)
        self.pieces = _Pieces(self)

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if any(s in text for s in self.special):
            parts = self.special_split.split(text)
            return len(parts) - 1 + sum(self.count_plain(p) for p in parts if p)
        return self.count_plain(text)

    def count_plain(self, text: str) -> int:
        """A space before a visible character always starts a piece, so text can be
        cut there and each word counted alone; other white space needs the full cut."""
        first, *rest = text.split(" ")
        if not first or first[-1].isspace():
            return self.count_pieces(text)
        try:
            return self.count_pieces(first) + sum(map(self.words.__getitem__, rest))
        except _WhiteSpaceRun:
            return self.count_pieces(text)

    def count_pieces(self, text: str) -> int:
        return sum(map(self.pieces.__getitem__, PIECES.findall(text)))

    def count_piece(self, piece: str) -> int:
        raw = piece.encode("utf-8", "surrogatepass")
        return len(raw) - self.merges(raw.decode("latin-1").translate(self.symbols))

    def merges(self, symbols: str) -> int:
        """Number of merges that apply to ``symbols``, lowest rank first, then leftmost."""
        rank_of = self.ranks.get
        ranks = [rank_of(pair) for pair in zip(symbols, symbols[1:])]  # of the pair that starts there
        heap = [(rank, i) for i, rank in enumerate(ranks) if rank is not None]
        if not heap:
            return 0
        heapq.heapify(heap)
        size = len(symbols)
        ranks.append(None)
        parts = list(symbols)
        after = list(range(1, size + 1))
        before = list(range(-1, size - 1))
        done = 0
        while heap:
            rank, i = heapq.heappop(heap)
            if ranks[i] != rank:  # one of its symbols has been merged since
                continue
            done += 1
            part = parts[i] = self.merged[rank]
            j = after[i]
            ranks[j] = None
            after[i] = k = after[j]
            if k < size:
                before[k] = i
                ranks[i] = rank = rank_of((part, parts[k]))
                if rank is not None:
                    heapq.heappush(heap, (rank, i))
            else:
                ranks[i] = None
            h = before[i]
            if h >= 0:
                ranks[h] = rank = rank_of((parts[h], part))
                if rank is not None:
                    heapq.heappush(heap, (rank, h))
        return done


class _Pieces(dict):
    """Token counts by piece."""

    def __init__(self, counter: TokenCounter):
        super().__init__()
        self.counter = counter

    def __missing__(self, piece: str) -> int:
        count = self.counter.count_piece(piece)
        if len(piece) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[piece] = count
        return count


class _WhiteSpaceRun(Exception):
    """White space beside a space: the text cannot be cut at single spaces."""


class _SpacedWords(dict):
    """Token counts by word, each counted with the space before it."""

    def __init__(self, counter: TokenCounter):
        super().__init__()
        self.counter = counter

    def __missing__(self, word: str) -> int:
        if not word or word[0].isspace():
            raise _WhiteSpaceRun
        whole = " " + word  # one piece if there are only letters
        count = self.counter.pieces[whole] if word.isalpha() else self.counter.count_pieces(whole)
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = count
        return count


@lru_cache(maxsize=2)
def token_counter(path: str) -> TokenCounter:
    """One counter per worker process and vocabulary file."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text.

    Special tokens written out in a text count as one token each.  A null or empty
    text has no bytes and no tokens; repeated rows are counted each."""

    def step(rows: Iterator[tuple[list, ...]]) -> Iterator[dict[str, list]]:
        counter = token_counter(vocabulary)
        for ids, texts in rows:
            yield {
                "doc_id": ids,
                "n_bytes": [len((t or "").encode("utf-8", "surrogatepass")) for t in texts],
                "n_tokens": [counter.count(t) for t in texts],
            }

    return map_slices(docs, ["doc_id", "text"], "doc_id bigint, n_bytes bigint, n_tokens bigint", step)
