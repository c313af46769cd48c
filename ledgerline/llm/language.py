"""Identify the language of texts with a string kernel.

Two texts are as similar as the share of character n-grams (one to three letters) that
occur in both.  A bounded, labelled sample is compared with landmark texts (the Nyström
method), and kernel ridge regression learns one score per language.  Since a score is a
sum over shared n-grams, landmarks and weights fold into one matrix, and texts are
scored in batches by a matrix product."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.batches import SLICE_ROWS, map_slices

UNDETERMINED = "und"
GRAMS = 1 << 16
LONGEST_GRAM = 3
SAMPLE_PER_LANGUAGE = 400
LANDMARKS = 256
RIDGE = 1e-3


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """The lower-case letter for each code point, and a space for all that is no letter."""
    return np.array(
        [ord(c.lower()[0]) if c.isalpha() else 32 for c in map(chr, range(0x110000))], dtype=np.uint32
    )


def gram_presence(text: str | None) -> np.ndarray | None:
    """Which (hashed) n-grams occur in ``text``; None if it has no letter."""
    codes = letters()[np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), dtype="<u4")]
    if not (codes != 32).any():
        return None
    codes = np.concatenate([[32], codes, [32]]).astype(np.uint32)
    seen = np.zeros(GRAMS, dtype=bool)
    gram = np.zeros(len(codes), dtype=np.uint32)
    for length in range(1, min(LONGEST_GRAM, len(codes)) + 1):
        gram = gram[: len(codes) - length + 1] * np.uint32(2654435761) + codes[length - 1 :]
        seen[(gram * np.uint32(2246822519)) >> np.uint32(16)] = True
    return seen


@dataclass
class LanguageModel:
    """Weight of each n-gram for each language, for texts scaled to unit length."""

    languages: list[str]
    grams: np.ndarray
    weights: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The best language of each text and a score from 0 to 1."""
        names, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        for start in range(0, len(texts) if self.languages else 0, SLICE_ROWS):
            found = {}
            for i, text in enumerate(texts[start : start + SLICE_ROWS], start):
                if (seen := gram_presence(text)) is not None:
                    found[i] = seen[self.grams] / np.sqrt(seen.sum(), dtype=np.float32)
            values = np.array([*found.values()]).reshape(len(found), -1) @ self.weights if found else ()
            for i, value in zip(found, values):
                names[i] = self.languages[value.argmax()]
                scores[i] = float(np.clip((value.max() + 1) / 2, 0, 1))
        return names, scores


def train(languages: list[str], packed: np.ndarray) -> LanguageModel:
    """One-versus-rest kernel ridge regression on labelled rows of n-gram presence, as bits.

    Rows are unpacked and compared with the landmarks a slice at a time."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.empty(0, dtype=np.int64), np.empty((0, 0), dtype=np.float32))
    chosen = np.random.default_rng(0).permutation(len(packed))[:LANDMARKS]
    grams = np.flatnonzero(np.unpackbits(np.bitwise_or.reduce(packed[chosen])))

    def scaled(rows: np.ndarray) -> np.ndarray:
        presence = np.unpackbits(rows, axis=1)
        return presence[:, grams] / np.sqrt(presence.sum(1, keepdims=True, dtype=np.float32))

    marks = scaled(packed[chosen])
    starts = range(0, len(packed), SLICE_ROWS)
    to_marks = np.concatenate([scaled(packed[at : at + SLICE_ROWS]) @ marks.T for at in starts])
    target = np.where(np.array(languages)[:, None] == names, 1.0, -1.0)
    system = to_marks.T @ to_marks + RIDGE * len(packed) * (marks @ marks.T) + 1e-8 * np.eye(len(chosen))
    return LanguageModel(names, grams, (marks.T @ np.linalg.solve(system, to_marks.T @ target)).astype(np.float32))


def fit_language_model(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from about ``per_language`` whole texts of each value of ``lang``.

    Rows without a label or a letter teach nothing.  The driver receives 8 KB per sampled text."""
    labelled = labelled.where("lang is not null and text is not null").select("lang", "text")
    sizes = labelled.groupBy("lang").count().collect()
    sample = labelled.sampleBy("lang", {r["lang"]: min(1.0, per_language / r["count"]) for r in sizes}, seed=7)

    def step(rows: Iterator[tuple[list, ...]]) -> Iterator[dict[str, list]]:
        for names, texts in rows:
            found = [(n, s) for n, t in zip(names, texts) if (s := gram_presence(t)) is not None]
            yield {"lang": [n for n, _ in found], "grams": [np.packbits(s).tobytes() for _, s in found]}

    rows = map_slices(sample, ["lang", "text"], "lang string, grams binary", step).collect()
    rows.sort(key=lambda r: (r.lang, bytes(r.grams)))
    packed = np.frombuffer(b"".join(r.grams for r in rows), dtype=np.uint8).reshape(-1, GRAMS // 8)
    return train([r.lang for r in rows], packed)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` per row; texts without a letter are ``und``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def step(rows: Iterator[tuple[list, ...]]) -> Iterator[dict[str, list]]:
        for ids, texts in rows:
            names, scores = shared.value.predict(texts)
            yield {"doc_id": ids, "lang_pred": names, "score": scores}

    return map_slices(docs, ["doc_id", "text"], "doc_id bigint, lang_pred string, score double", step)
