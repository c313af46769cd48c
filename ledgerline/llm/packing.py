"""Pack token sequences of documents into fixed windows by minimum bin slack.

Each task packs blocks of documents on its own, so nothing is shuffled.  Full
windows are cut from long documents first.  For the remaining lengths, a subset-sum
table held in the bits of integers finds the multiset that fills a window closest to
its capacity; backtracking through the table gives how often each length is used.
A window that no multiset fills is completed by cutting one more document.  What is
left at the end of a block goes into sequences whose lengths are powers of two, which
need no padding."""

from __future__ import annotations

import re
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ledgerline.llm.batches import map_slices, remembered
from ledgerline.llm.token_count import byte_symbols

BLOCK_TOKENS = 1_000_000
REMEMBERED = 500_000
REMEMBERED_LENGTH = 40
# Separators that some splitters take for white space and the vocabulary does not.
CONTROL_SEPARATORS = "\x1c\x1d\x1e\x1f"
# Words of ASCII signs and composed Latin letters, which need no normalisation but lower
# case, and the parts that the vocabulary cuts such words into.
PLAIN = re.compile("[!-~À-ÖØ-öø-\u012f\u0131-\u017f]+")
PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|[\W_]+")

PIECES = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint"
)


class WordTokenizer(dict):
    """Token ids (little-endian, unsigned 32-bit) of words under a vocabulary whose tokens
    never cross white space.

    Words are remembered, up to a fixed number.  The parts that they are cut into are words
    too, so that both share one memory."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.symbols = byte_symbols()

    def ids(self, text: str | None) -> bytes:
        if not text:
            return b""
        if any(c in text for c in CONTROL_SEPARATORS):
            return self.encode(text)
        return b"".join(map(self.__getitem__, text.split()))

    def __missing__(self, word: str) -> bytes:
        if PLAIN.fullmatch(word) and "<|" not in word:
            parts = PARTS.findall(word.lower())
            found = self.part(word) if parts == [word] else b"".join(map(self.__getitem__, parts))
        else:
            found = self.encode(word)
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = found
        return found

    def part(self, part: str) -> bytes:
        symbols = part if part.isascii() else part.encode().decode("latin-1").translate(self.symbols)
        return array("I", [t.id for t in self.tokenizer.model.tokenize(symbols)]).tobytes()

    def encode(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, dtype="<u4").tobytes()


@remembered
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per worker process and vocabulary file."""
    return WordTokenizer(path)


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The multiset of lengths, within ``counts``, whose sum is closest below or at ``capacity``.

    Bit s of ``reach`` is set if some multiset sums to s.  The largest length is
    always taken, so that long remainders do not pile up."""
    lengths = sorted((n for n, count in counts.items() if count and n <= capacity), reverse=True)
    seed = lengths[0]
    room = capacity - seed
    mask = (1 << (room + 1)) - 1
    reach, layers = 1, []
    for length in lengths:
        available = counts[length] - (length == seed)
        if reach >> room & 1:
            break
        if length > room or not available:
            continue
        layers.append((length, reach))
        for _ in range(min(available, room // length)):
            wider = (reach | reach << length) & mask
            if wider == reach:
                break
            reach = wider
    total = reach.bit_length() - 1
    used = defaultdict(int, {seed: 1})
    for length, before in reversed(layers):
        while not before >> total & 1:
            total -= length
            used[length] += 1
    return dict(used)


class Packer:
    """Gathers the pieces of one task and gives each a sequence and an offset."""

    def __init__(self, window: int, first_sequence: int):
        self.window = window
        self.sequence = first_sequence
        self.clear()

    def clear(self) -> None:
        self.rows: dict[str, list] = {n.split()[0]: [] for n in PIECES.split(", ")}
        self.waiting: dict[int, list[tuple]] = defaultdict(list)
        self.tokens = 0

    def place(self, pieces: list[tuple]) -> None:
        """Put ``pieces`` (doc_id, start, ids, doc_tokens) one after the other into a new sequence."""
        offset = 0
        for doc_id, start, ids, total in pieces:
            row = (doc_id, start, len(ids) // 4, ids, total, self.sequence, offset)
            for column, value in zip(self.rows.values(), row):
                column.append(value)
            offset += len(ids) // 4
        self.sequence += 1

    def add(self, doc_id: int | None, ids: bytes) -> None:
        total, width = len(ids) // 4, 4 * self.window
        self.tokens += total
        whole = len(ids) // width * width
        for at in range(0, whole, width):
            self.place([(doc_id, at // 4, ids[at : at + width], total)])
        if whole < len(ids):
            rest = ids[whole:]
            self.waiting[len(rest) // 4].append((doc_id, whole // 4, rest, total))

    def pack(self) -> dict[str, list]:
        """Pack everything that waits; return the rows of the block."""
        waiting = self.waiting
        left = sum(length * len(items) for length, items in waiting.items())
        while left >= self.window:
            counts = {length: len(items) for length, items in waiting.items() if items}
            used = fullest(counts, self.window)
            repeats = min(counts[length] // times for length, times in used.items())
            slack = self.window - sum(length * times for length, times in used.items())
            for _ in range(1 if slack else repeats):
                pieces = [waiting[n].pop() for n, times in used.items() for _ in range(times)]
                if slack:
                    pieces.append(self.cut(slack))
                self.place(pieces)
                left -= self.window
        self.place_rest([item for items in waiting.values() for item in items], left)
        rows = self.rows
        self.clear()
        return rows

    def cut(self, length: int) -> tuple:
        """Take the first ``length`` tokens of the longest waiting piece; the rest goes on waiting.

        No waiting piece is as short as the slack, or the window would have taken it."""
        longest = max(n for n, items in self.waiting.items() if items)
        doc_id, start, ids, total = self.waiting[longest].pop()
        self.waiting[longest - length].append((doc_id, start + length, ids[4 * length :], total))
        return doc_id, start, ids[: 4 * length], total

    def place_rest(self, pieces: list[tuple], left: int) -> None:
        """Deal less than a window of tokens to sequences whose lengths are powers of two."""
        pieces.reverse()
        while left:
            room = 1 << left.bit_length() - 1
            left -= room
            taken = []
            while room:
                doc_id, start, ids, total = pieces.pop()
                now = min(room, len(ids) // 4)
                taken.append((doc_id, start, ids[: 4 * now], total))
                if 4 * now < len(ids):
                    pieces.append((doc_id, start + now, ids[4 * now :], total))
                room -= now
            self.place(taken)


def pack_documents(
    docs: DataFrame, vocabulary: str, end_id: int = 1, window: int = 2048
) -> DataFrame:
    """One row per piece of a document: where it starts in the document's ids, its
    ``ids`` (little-endian unsigned 32-bit), and its place in a sequence.

    Every document ends with ``end_id``, so a null or empty text is one token.
    Repeated rows are packed each.  Sequence ids are unique: a task numbers its own
    from its partition's number times 2**32."""

    def step(rows: Iterator[tuple[list, ...]]) -> Iterator[dict[str, list]]:
        tokenizer = word_tokenizer(vocabulary)
        end = np.array([end_id], dtype="<u4").tobytes()
        packer = Packer(window, TaskContext.get().partitionId() << 32)
        for ids, texts in rows:
            for doc_id, text in zip(ids, texts):
                packer.add(doc_id, tokenizer.ids(text) + end)
            if packer.tokens >= BLOCK_TOKENS:
                yield packer.pack()
        yield packer.pack()

    return map_slices(docs, ["doc_id", "text"], PIECES, step)
