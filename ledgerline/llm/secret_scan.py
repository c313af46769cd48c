"""Find secrets in texts by reading assignments rather than words alone.

Source and configuration syntax is lexed into names and the literals given to them.
Literals joined with ``+`` are folded, and a name used as a value stands for the
literal that it was given earlier in the same text.  A literal counts as a secret if
the name it ends up under is sensitive and the literal looks machine-made.  Three
fixed patterns (assigned values, cloud access keys and long hex strings) always count."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from ledgerline.llm.batches import map_slices

KINDS = ("assign", "access", "hex", "literal")
BASE_KINDS = KINDS[:3]

ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
# A text without any of these, in lower case, has no assigned value to look for.
ASSIGN_STEMS = ("passw", "secret", "token", "apikey", "api_key")
MIN_ASSIGNED = 12
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")

SEPARATOR = re.compile(r":=|=>|[=:]")
# Name to the left of a separator, with an optional closing quote or bracket and a string type.
NAME = re.compile(
    r"""([A-Za-z_][A-Za-z0-9_.-]{0,79})["'\]]{0,2}[ \t]*(?::?[ \t]*(?:[Ss]tring|str|&str|bytes)[ \t]*)?$"""
)
QUOTED = re.compile(r"""[ \t]*(["'`])((?:(?!\1)[^\\\n]|\\[\s\S])*+)\1""")
# An element of a markup file that holds one word.
ELEMENT = re.compile(r"<([A-Za-z_][A-Za-z0-9_.:-]{0,79})(?:[ \t][^<>\n]*+)?>\s*+([^<>\s]++)\s*+</\1>")
BARE = re.compile(r"[ \t]*([A-Za-z0-9+/_.~-]++=*)")
# A plus sign at the start of a line joins only quoted literals: it also marks list items and added lines.
JOIN = re.compile(r"""(?:[ \t]*\+|\s*\+(?=\s*["'`]))(?:\s|\\\n)*""")
ESCAPE = re.compile(r"\\([\s\S])")
CONTROL = {"n": "\n", "r": "\r", "t": "\t", "\n": ""}
# Line breaks, and the lines around a key in PEM form.
ARMOR = re.compile(r"-----(?:BEGIN|END)[A-Z0-9 ]*-*|^[A-Za-z-]+: .*$|[\r\n]+", re.MULTILINE)
NAME_REACH = 110

# Where a name has a new word: at other signs than letters, and at capitals.
WORD_BREAK = re.compile(r"[^A-Za-z]+|(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])")
# How strongly words of a name, joined by underscores, suggest that its value is secret.
# The long ones also count at the end of a word, as in "dbpassword".
SENSITIVE = {
    re.compile(r"(?:pass_?(?:word|wd|phrase)|secret|(?:api|access|private)_?key)s?(?:_|$)"): 1.0,
    re.compile(r"(?:pwd|token|credential)s?(?:_|$)"): 0.9,
    re.compile(r"(?:^|_)pass(?:_|$)"): 0.9,
    re.compile(r"(?:^|_)auth(?:_|$)"): 0.6,
    re.compile(r"(?:^|_)(?:key|salt|signature)s?(?:_|$)"): 0.5,
}
SECRET_SCORE = 0.5


def sensitivity(name: str) -> float:
    """How strongly the most sensitive words of ``name`` suggest a secret."""
    words = WORD_BREAK.sub("_", name).lower()
    return max((weight for part, weight in SENSITIVE.items() if part.search(words)), default=0.0)


def randomness(signs: Counter[str]) -> float:
    """From 0 for words and placeholders to 1 for long literals of many different ``signs``."""
    size = signs.total()
    if size < 8 or " " in signs:
        return 0.0
    entropy = -sum(n / size * math.log2(n / size) for n in signs.values())
    present = "".join(signs)
    mixed = sum(bool(re.search(p, present)) for p in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    return min(1.0, entropy / 3.5) * (1.0 if mixed > 1 else 0.4)


@dataclass(eq=False)
class Literal:
    """How often each sign occurs in a folded literal, and its parts: spans of the text, or
    earlier literals."""

    signs: Counter[str] = field(default_factory=Counter)
    parts: list[tuple[int, int] | Literal] = field(default_factory=list)

    def add(self, signs: Counter[str] | str, part: tuple[int, int] | Literal) -> None:
        self.signs.update(signs)
        self.parts.append(part)


def assignments(text: str) -> Iterator[tuple[str, Literal]]:
    """Names with the literal that each is given."""
    for element in ELEMENT.finditer(text) if "</" in text else ():
        literal = Literal()
        literal.add(element[2], element.span(2))
        yield element[1], literal
    constants: dict[str, Literal] = {}
    for separator in SEPARATOR.finditer(text):
        at = separator.start()
        name = NAME.search(text[max(0, at - NAME_REACH) : at])
        if not name:
            continue
        literal, position = Literal(), separator.end()
        while True:
            if quoted := QUOTED.match(text, position):
                value = quoted[2]
                if "\\" in value:
                    value = ESCAPE.sub(lambda m: CONTROL.get(m[1], m[1]), value)
                literal.add(ARMOR.sub("", value), quoted.span(2))
                position = quoted.end()
            elif bare := BARE.match(text, position):
                known = constants.get(bare[1])
                literal.add(known.signs if known else bare[1], known or bare.span(1))
                position = bare.end()
            else:
                break
            if not (plus := JOIN.match(text, position)):
                break
            position = plus.end()
        if literal.signs:
            constants[name[1]] = literal
            yield name[1], literal


def literal_spans(text: str) -> set[tuple[int, int]]:
    """Where the literals stand that end up under a sensitive name and look machine-made."""
    spans, seen = set(), set()
    for name, literal in assignments(text):
        weight = sensitivity(name)
        if weight < SECRET_SCORE or weight * randomness(literal.signs) < SECRET_SCORE:
            continue
        parts: list[tuple[int, int] | Literal] = [literal]
        while parts:
            part = parts.pop()
            if not isinstance(part, Literal):
                spans.add(part)
            elif part not in seen:
                seen.add(part)
                parts += part.parts
    return {(start, end) for start, end in spans if start < end}


def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all secrets, by start, then in the order of ``KINDS``."""
    if not text:
        return []
    found = [("hex", *m.span()) for m in HEX.finditer(text)]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    lower = text.lower()
    if any(stem in lower for stem in ASSIGN_STEMS):
        found += [
            ("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= MIN_ASSIGNED
        ]
    if "=" in text or ":" in text or "</" in text:
        found += [("literal", *span) for span in literal_spans(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``, an array of (kind, start, end) in code points, per row.

    A null or empty text has no spans; repeated rows are scanned each."""

    def step(rows: Iterator[tuple[list, ...]]) -> Iterator[dict[str, list]]:
        for ids, texts in rows:
            yield {
                "doc_id": ids,
                "spans": [
                    [{"kind": k, "start": s, "end": e} for k, s, e in secret_spans(t)]
                    for t in texts
                ],
            }

    spans = "array<struct<kind: string, start: bigint, end: bigint>>"
    return map_slices(docs, ["doc_id", "text"], f"doc_id bigint, spans {spans}", step)
