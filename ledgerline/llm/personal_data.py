"""Find personal data by weak supervision.

Cheap labelers (the shape of a span, lists of known words, and words nearby) each vote
on every candidate span or abstain.  How often each combination of votes occurs over
all documents is enough for expectation-maximisation to estimate how reliable each
labeler is, without labelled data.  The resulting probabilities train a logistic
classifier, which decides on the candidates.  Spans that pass the strict rules for
addresses, card and phone numbers always count; phone numbers without a country code and
cards of 13 to 15 digits are candidates of their own kinds."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.batches import map_slices

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "identity", "iban", "person", "national_phone", "short_card")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin at the start of a run of digits: if it fails there, it fails
# at each later digit of the run too.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
IDENTITY = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
# A number without a country code.  One with it is passed over as a whole, in the first branch.
# The patterns from here on begin with a set of characters, which lets the search skip all others.
NATIONAL_PHONE = re.compile(
    r"[+(0-9](?:(?<=\+)[0-9][\x20().0-9-]+[0-9]"
    r"|(?<![\w.,/(-][(0-9])((?<=\()[0-9]{2,6}\)[\x20-]?[0-9]{2,8}(?:[\x20.-]?[0-9]{2,6}){0,3}"
    r"|(?<=[0-9])[0-9]{1,4}[\x20./-][0-9]{2,8}(?:[\x20.-][0-9]{2,6}){0,3}"
    r"|(?<=0)[1-9][0-9]{7,10})(?![\w/-]|[.,][0-9]))"
)
# How national numbers are written in North America, France, Spain, and Germany or Britain.
PHONE_FORMS = re.compile(
    r"(?:\([2-9][0-9]{2}\)[\x20-]?|[2-9][0-9]{2}[\x20.-])[2-9][0-9]{2}[\x20.-][0-9]{4}"
    r"|0[1-9](?:[\x20.-]?[0-9]{2}){4}"
    r"|[6-9][0-9]{2}(?:(?:[\x20.-][0-9]{3}){2}|(?:[\x20.-][0-9]{2}){3})"
    r"|(?:\(0[1-9][0-9]{1,4}\)[\x20-]?|0[1-9][0-9]{1,4}[\x20/-])[0-9]{3,8}(?:[\x20-][0-9]{2,5}){0,2}"
)
AMOUNT = re.compile(r"[0-9]{1,3}(?:[\x20.][0-9]{3})+")
# Issuers of cards with 15, 14 and 13 digits.
SHORT_CARD_FORMS = re.compile(r"3[47][0-9]{13}|3(?:0[0-5]|[689][0-9])[0-9]{11}|4[0-9]{12}")

LETTERS = [c for c in map(chr, [*range(0x530), *range(0x1E00, 0x2000)]) if c.isalpha()]
UPPER = "".join(c for c in LETTERS if c.isupper())
LOWER = "".join(c for c in LETTERS if c.islower()) + "\u0300-\u036f"  # and accents that stand alone
NAME_REST = f"[\u0300-\u036f]*[{LOWER}]{{1,20}}"
NAME_MORE = f"(?:-[{UPPER}]{NAME_REST})?"
NO_NAMES = (
    "Dear Hello Hi From To Call Signed Mr Mrs Ms Dr Liebe Lieber Hallo Herr Frau Von An Cher Chère Bonjour "
    "Monsieur Madame De Hola Querido Querida Estimado Estimada Señor Señora Para"
).split()
PERSON = re.compile(
    rf"[{UPPER}](?<![^\W_].)(?!(?:{'|'.join(f'(?<={n[0]}){n[1:]}' for n in NO_NAMES)}) )"
    f"{NAME_REST}{NAME_MORE} [{UPPER}]{NAME_REST}{NAME_MORE}(?![^\\W_])"
)

CARD_CUES = ("card", "visa", "credit", "payment", "amex", "karte", "carte", "tarjeta")
PHONE_CUES = (
    "phone", "call", "tel", "mobile", "fax", "telefon", "telephone", "anruf", "mobil", "handy",
    "téléphone", "appelez", "portable", "teléfono", "llame", "móvil",
)
# Words before a span that announce personal data of its kind.
CUES = {
    "email": ("email", "e-mail", "mail", "contact", "write to"),
    "ip": ("ip", "address", "host", "login from"),
    "card": CARD_CUES,
    "phone": PHONE_CUES,
    "identity": ("ssn", "social security", "insurance number"),
    "iban": ("iban", "account", "bank"),
    "person": (
        "mr", "mrs", "ms", "dr", "name", "dear", "signed", "regards", "herr", "frau", "liebe", "lieber",
        "monsieur", "madame", "cher", "chère", "nom", "señor", "señora", "estimado", "estimada", "nombre",
    ),
    "national_phone": PHONE_CUES,
    "short_card": CARD_CUES,
}
FIRST_NAMES = frozenset(  # without accents
    "Alice Andre Andres Angel Anna Bjorn Carlos Charles Daniel David Elena Elizabeth Emma Francois "
    "George Gunter Hans Helene Isabel James Jean Jennifer Jesus John Jorg Jose Julia Jurgen Karl "
    "Laura Linda Lucia Maria Marie Mark Mary Michael Monica Paul Peter Pierre Rene Robert Sarah "
    "Sofia Susan Thomas William".split()
)
COUNTRIES_WITH_IBAN = frozenset("AT BE CH CZ DE DK ES FI FR GB IE IT LU NL NO PL PT SE".split())
CUE_REACH = 24

LABELERS = ("shape", "listed", "context")
FOR, ABSTAIN, AGAINST = 1, 0, -1


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost, non-overlapping addresses, found from their ``@`` outwards."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the strict rules, by kind, then start."""
    found = [("email", *span) for span in emails(text)] if "@" in text else []
    for m in IP.finditer(text):
        if all(int(part[-4:]) <= 255 and not part[:-4].strip("0") for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 8 <= sum(map(str.isdigit, m[0])) <= 15:
                found.append(("phone", *m.span()))
    return found


def candidates(text: str) -> list[tuple[str, int, int]]:
    """Strict spans and looser ones of the further kinds, by kind, then start."""
    found = base_spans(text)
    for kind, pattern in (("identity", IDENTITY), ("iban", IBAN), ("person", PERSON)):
        found += [(kind, *m.span()) for m in pattern.finditer(text)]
    for m in NATIONAL_PHONE.finditer(text):
        if m[1] and 8 <= sum(map(str.isdigit, m[0])) <= 12:
            found.append(("national_phone", *m.span()))
    for m in CARD.finditer(text):
        if 13 <= m.end() - m.start() and 13 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append(("short_card", *m.span()))
    return found


def votes(text: str, kind: str, start: int, end: int) -> tuple[int, int, int]:
    """What each of ``LABELERS`` says about a candidate."""
    span = text[start:end]
    before = text[max(0, start - CUE_REACH) : start].lower()
    context = FOR if any(re.search(rf"\b{cue}\b", before) for cue in CUES[kind]) else ABSTAIN
    if kind == "person":
        first = unicodedata.normalize("NFD", re.split("[ -]", span)[0])
        known = "".join(c for c in first if not unicodedata.combining(c)) in FIRST_NAMES
        return ABSTAIN, FOR if known else AGAINST, context or AGAINST
    if kind == "national_phone":
        if AMOUNT.fullmatch(span):  # only the words nearby can tell
            return ABSTAIN, AGAINST, context
        return FOR if PHONE_FORMS.fullmatch(span) else AGAINST, FOR if span[0] in "(0" else ABSTAIN, context
    if kind == "short_card":
        digits = re.sub("[ -]", "", span)
        return FOR if luhn(digits) else AGAINST, FOR if SHORT_CARD_FORMS.fullmatch(digits) else AGAINST, context
    if kind == "iban":
        return _iban_check(span), FOR if span[:2] in COUNTRIES_WITH_IBAN else AGAINST, context
    if kind == "identity":
        area, group, serial = span.split("-")
        real = area not in ("000", "666") and area < "900" and group != "00" and serial != "0000"
        return FOR if real else AGAINST, ABSTAIN, context
    if kind == "ip":
        local = span.startswith(("0.", "127.", "255."))
        return FOR, AGAINST if local else ABSTAIN, context
    return FOR, ABSTAIN, context


def supported(text: str) -> Iterator[tuple[str, int, int, tuple[int, int, int]]]:
    """Candidates that a labeler votes for, with all votes.

    The others would only make the rarer kinds look impossible."""
    for kind, start, end in candidates(text):
        vote = votes(text, kind, start, end)
        if FOR in vote:
            yield kind, start, end, vote


def _iban_check(span: str) -> int:
    flat = span.replace(" ", "")
    number = int("".join(str(int(c, 36)) for c in flat[4:] + flat[:4]))
    return FOR if number % 97 == 1 else AGAINST


def features(kind: str, vote: tuple[int, ...]) -> list[float]:
    """Constant, kind, and each labeler's vote for and against."""
    return [
        1.0,
        *(float(kind == k) for k in KINDS),
        *(float(v == side) for v in vote for side in (FOR, AGAINST)),
    ]


@dataclass(frozen=True)
class SpanModel:
    """Labeler reliabilities and the classifier's probability for every combination of votes."""

    reliability: dict[str, float]
    weights: tuple[float, ...]

    def probability(self, kind: str, vote: tuple[int, ...]) -> float:
        return float(1 / (1 + np.exp(-np.dot(self.weights, features(kind, vote)))))


def estimate(counts: dict[tuple[str, tuple[int, ...]], int], rounds: int = 50) -> SpanModel:
    """Fit a model to how often each (kind, votes) occurs.

    Each labeler that votes is right with a probability of its own, and each kind has
    its own share of personal data; both start from a mild trust in the labelers."""
    keys = list(counts)
    if not keys:
        return SpanModel({name: 0.5 for name in LABELERS}, (0.0,) * len(features("", (0, 0, 0))))
    weight = np.array([counts[k] for k in keys], dtype=float)
    vote = np.array([k[1] for k in keys])
    kind = np.array([KINDS.index(k[0]) for k in keys])
    right, share = np.full(len(LABELERS), 0.8), np.full(len(KINDS), 0.5)
    for _ in range(rounds):
        odds = np.log(share[kind] / (1 - share[kind])) + vote @ np.log(right / (1 - right))
        positive = 1 / (1 + np.exp(-odds))
        agrees = np.where(vote == FOR, positive[:, None], 1 - positive[:, None]) * (vote != 0)
        right = ((weight @ agrees) + 8) / (weight @ (vote != 0) + 10)
        right = np.clip(right, 0.55, 0.99)
        total = np.bincount(kind, weight, len(KINDS))
        share = (np.bincount(kind, weight * positive, len(KINDS)) + 1) / (total + 2)
    x = np.array([features(*k) for k in keys])
    w, scale = np.zeros(x.shape[1]), weight / weight.sum()
    ridge = 1e-4 * np.eye(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (scale * (positive - p)) - ridge @ w
        w = w + np.linalg.solve(x.T * (scale * np.maximum(p * (1 - p), 1e-3)) @ x + ridge, slope)
    return SpanModel(dict(zip(LABELERS, map(float, right))), tuple(map(float, w)))


def fit_span_model(docs: DataFrame) -> SpanModel:
    """Estimate the model from the votes on every supported candidate in all documents.

    Only the counts by kind and votes reach the driver: at most 27 for each kind."""

    def step(rows: Iterator[tuple[list, ...]]) -> Iterator[dict[str, list]]:
        seen: Counter = Counter()
        for (texts,) in rows:
            for text in filter(None, texts):
                seen.update((kind, *vote) for kind, _, _, vote in supported(text))
        kind, *vote = zip(*seen) if seen else [()] * (1 + len(LABELERS))
        yield {"kind": list(kind), **dict(zip(LABELERS, map(list, vote))), "n": list(seen.values())}

    ddl = "kind string, shape int, listed int, context int, n bigint"
    counts = map_slices(docs, ["text"], ddl, step).groupBy("kind", *LABELERS).agg(F.sum("n").alias("n"))
    return estimate({(r.kind, tuple(r[name] for name in LABELERS)): r.n for r in counts.collect()})


def personal_spans(text: str | None, model: SpanModel, cut: float = 0.5) -> list[tuple[str, int, int]]:
    """(kind, start, end) by kind in the order of ``KINDS``, then start."""
    return [
        (kind, start, end)
        for kind, start, end, vote in (supported(text) if text else ())
        if kind in BASE_KINDS or model.probability(kind, vote) >= cut
    ]


def find_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """``doc_id`` and ``spans``, an array of (kind, start, end) in code points, per row.

    Without a ``model``, one is fitted to ``docs`` first.  A null or empty text has no
    spans; repeated rows are scanned each."""
    model = model or fit_span_model(docs)

    def step(rows: Iterator[tuple[list, ...]]) -> Iterator[dict[str, list]]:
        for ids, texts in rows:
            yield {
                "doc_id": ids,
                "spans": [
                    [{"kind": k, "start": s, "end": e} for k, s, e in personal_spans(t, model)]
                    for t in texts
                ],
            }

    spans = "array<struct<kind: string, start: bigint, end: bigint>>"
    return map_slices(docs, ["doc_id", "text"], f"doc_id bigint, spans {spans}", step)


def masked(text: str | None, spans: list[tuple[str, int, int]]) -> str | None:
    """``text`` with each span, or run of overlapping spans, replaced by ``[KIND]``."""
    if not spans:
        return text
    out, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += text[done:start], f"[{kind.upper()}]"
        done = max(done, end)
    return "".join([*out, text[done:]])
