"""Score texts with a class-based bigram model.

Exchange clustering puts words into classes: a word moves to the class that raises the
likelihood of the class bigrams most, until few move.  It starts on the frequent words,
one at a time, and on the others by their last two bytes.  Those classes say what came
before a word.  Every word of the training texts then moves by its own counts after each
of them, all words at once in each sweep.  A text's probability is the product of its
class transitions and of each word's share of its class.

Words and their classes are a table, and only counts by class reach the driver.  The most
frequent words are broadcast for scoring, the rest meet their class in a join."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.batches import ascii_lower_words, map_slices
from ledgerline.llm.stages import saved

LEXICON = 200_000
FREQUENT = 768
ENDINGS = 255
CLASSES = 32
SWEEPS = 12
LEAST_GAIN = 1e-4  # of the likelihood, for another sweep over all words
BUFFERED_WORDS = 400_000
END = b""  # the token after the last word of a text; no word is empty


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` (UTF-8, A-Z in lower case) and ``n``, over all texts, with one end for each."""

    def step(rows: Iterator[tuple[list, ...]]) -> Iterator[dict[str, list]]:
        seen: Counter = Counter()
        for (batch,) in rows:
            for text in batch:
                seen.update(ascii_lower_words(text))
            seen[END] += len(batch)
            if len(seen) > BUFFERED_WORDS:
                yield {"word": list(seen), "n": list(seen.values())}
                seen.clear()
        yield {"word": list(seen), "n": list(seen.values())}

    return map_slices(texts, ["text"], "word binary, n bigint", step).groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Lexicon:
    """The most frequent words with their counts, and a symbol for every word.

    Symbols stand for the first ``n_frequent`` words, then for frequent endings of the
    others, then for all that is left."""

    words: list[bytes]
    counts: np.ndarray
    endings: list[bytes]
    n_frequent: int

    @property
    def n_symbols(self) -> int:
        return self.n_frequent + len(self.endings) + 1

    @cached_property
    def by_ending(self) -> dict[bytes, int]:
        return {e: self.n_frequent + i for i, e in enumerate(self.endings)}

    @cached_property
    def symbols(self) -> np.ndarray:
        """The symbol of each position that :meth:`look_up` gives."""
        other = (self.ending_symbol(w) for w in self.words[self.n_frequent :])
        return np.array([*range(self.n_frequent), *other, *range(self.n_symbols)], dtype=np.int32)

    @cached_property
    def entries(self) -> _Entries:
        return _Entries(self)

    def ending_symbol(self, word: bytes) -> int:
        return self.by_ending.get(word[-2:], self.n_symbols - 1)

    def look_up(self, words: list[bytes]) -> np.ndarray:
        """Positions of words; a word outside the lexicon gets that of its symbol, after the last word."""
        return np.array(list(map(self.entries.__getitem__, words)), dtype=np.int64)


class _Entries(dict):
    def __init__(self, lexicon: Lexicon):
        super().__init__(zip(lexicon.words, range(len(lexicon.words))))
        self.lexicon = lexicon

    def __missing__(self, word: bytes) -> int:
        return len(self.lexicon.words) + self.lexicon.ending_symbol(word)


def xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange(bigrams: np.ndarray, classes: int, sweeps: int = SWEEPS) -> np.ndarray:
    """The class of each symbol, given how often each symbol follows another."""
    size = len(bigrams)
    order = np.argsort(-bigrams.sum(0), kind="stable")
    member = np.empty(size, dtype=np.int64)
    member[order] = np.arange(size) % classes
    one_hot = np.eye(classes)[member]
    table = one_hot.T @ bigrams @ one_hot
    for _ in range(sweeps):
        moved = 0
        for w in order:
            old = member[w]
            after = np.bincount(member, bigrams[w], classes)
            before = np.bincount(member, bigrams[:, w], classes)
            own = bigrams[w, w]
            after[old] -= own
            before[old] -= own
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= own
            base, corner = xlogx(table), np.diag(table)
            gain = (xlogx(table + after) - base).sum(1) + (xlogx(table + before[:, None]) - base).sum(0)
            gain += xlogx(corner + after + before + own) + xlogx(corner)
            gain -= xlogx(corner + after) + xlogx(corner + before)
            for total, more in ((table.sum(1), after.sum() + own), (table.sum(0), before.sum() + own)):
                gain -= xlogx(total + more) - xlogx(total)
            new = int(np.argmax(gain)) if gain.max() > gain[old] + 1e-9 else old
            table[new] += after
            table[:, new] += before
            table[new, new] += own
            member[w] = new
            moved += new != old
        if moved <= size // 200:
            break
    return member


@dataclass
class ClassModel:
    """Log10 probabilities, and what the plain word counts add up to.

    ``earlier`` is the class of each symbol as the token before, ``member`` that of each
    word of the lexicon as the token that follows."""

    lexicon: Lexicon
    earlier: np.ndarray
    member: np.ndarray
    transitions: np.ndarray
    totals: np.ndarray  # of each class: its tokens, its words, and one for all unseen words
    unseen: np.ndarray  # an unseen word after each class
    train_tokens: int
    distinct_tokens: int


def symbol_bigrams(texts: DataFrame, lexicon: Lexicon) -> np.ndarray:
    """How often each symbol follows another, with an end before and after each text."""
    size = lexicon.n_symbols
    shared = texts.sparkSession.sparkContext.broadcast(lexicon)

    def step(rows: Iterator[tuple[list, ...]]) -> Iterator[dict[str, list]]:
        known = shared.value
        table = np.zeros(size * size, dtype=np.int64)
        for (batch,) in rows:
            words = [END]
            for text in batch:
                words += ascii_lower_words(text)
                words.append(END)
            symbols = known.symbols[known.look_up(words)].astype(np.int64)
            table += np.bincount(symbols[:-1] * size + symbols[1:], minlength=size * size)
        pair = np.flatnonzero(table)
        yield {"pair": pair, "n": table[pair]}

    pairs = map_slices(texts, ["text"], "pair int, n bigint", step).groupBy("pair").agg(F.sum("n").alias("n"))
    table = np.zeros(size * size)
    found = pairs.toArrow()
    table[found["pair"].to_numpy()] = found["n"].to_numpy()
    return table.reshape(size, size)


def word_contexts(texts: DataFrame, lexicon: Lexicon, earlier: np.ndarray) -> DataFrame:
    """``word``, ``n`` and ``contexts``: how often each word follows each class."""
    shared = texts.sparkSession.sparkContext.broadcast((lexicon, earlier))

    def step(rows: Iterator[tuple[list, ...]]) -> Iterator[dict[str, list]]:
        known, earlier = shared.value
        size, classes = len(known.words), int(earlier.max()) + 1
        marks = [bytes([c]) for c in range(classes)]
        table = np.zeros(size * classes, dtype=np.int64)  # words of the lexicon by the class before
        seen: Counter = Counter()  # other words, each with the class before it as a last byte

        def others() -> dict[str, list]:
            return {"word": [k[:-1] for k in seen], "before": [k[-1] for k in seen], "n": list(seen.values())}

        for (batch,) in rows:
            words = [END]
            for text in batch:
                words += ascii_lower_words(text)
                words.append(END)
            entries = known.look_up(words)
            before, entries = earlier[known.symbols[entries[:-1]]], entries[1:]
            inside = entries < size
            np.add.at(table, entries[inside] * classes + before[inside], 1)
            rare = np.flatnonzero(~inside)
            seen.update(map(add, [words[i + 1] for i in rare], map(marks.__getitem__, before[rare])))
            if len(seen) > BUFFERED_WORDS:
                yield others()
                seen.clear()
        yield others()
        found = np.flatnonzero(table)
        for at in range(0, len(found), BUFFERED_WORDS):
            part = found[at : at + BUFFERED_WORDS]
            yield {"word": [known.words[i] for i in part // classes], "before": part % classes, "n": table[part]}

    pairs = map_slices(texts, ["text"], "word binary, before int, n bigint", step)
    # One shuffle serves both groupings.
    pairs = pairs.repartition("word").groupBy("word", "before").agg(F.sum("n").alias("n"))
    contexts = F.sort_array(F.collect_list(F.struct("before", "n"))).alias("contexts")
    return pairs.groupBy("word").agg(F.sum("n").alias("n"), contexts)


def likeliest(contexts: pa.ListArray, profile: np.ndarray) -> tuple[np.ndarray, ...]:
    """The class of each word whose ``profile`` fits its contexts best.

    Also returns the contexts of all words in a row, and how many each word has."""
    before, n = (part.to_numpy() for part in contexts.flatten().flatten())
    sizes = contexts.value_lengths().to_numpy()
    fit = np.add.reduceat(profile[before] * n[:, None], np.cumsum(sizes) - sizes)
    return fit.argmax(1), before, n, sizes


def class_counts(words: DataFrame, profile: np.ndarray) -> np.ndarray:
    """How often each class follows each, once all words have moved to their likeliest class."""
    size = len(profile)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(size * size, dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                member, before, n, sizes = likeliest(batch["contexts"], profile)
                np.add.at(table, before * size + np.repeat(member, sizes), n)
        yield pa.RecordBatch.from_pydict({"pair": np.arange(size * size, dtype=np.int32), "n": table})

    table = np.zeros(size * size)
    for row in words.select("contexts").mapInArrow(step, "pair int, n bigint").groupBy("pair").agg(F.sum("n")).collect():
        table[row[0]] = row[1]
    return table.reshape(size, size)


def move_words(words: DataFrame, table: np.ndarray) -> tuple[DataFrame, np.ndarray]:
    """Sweep over all words until the likelihood hardly rises, from the class bigrams in ``table``.

    Returns ``word``, ``n`` and ``class``, and the class bigrams that result."""
    reached = -np.inf
    for _ in range(SWEEPS):
        share = (table.sum(1, keepdims=True) + 1) / (table.sum() + len(table))
        profile = np.log((table + share) / (table.sum(0) + 1))
        table = class_counts(words, profile)
        likelihood = xlogx(table).sum() - xlogx(table.sum(0)).sum() - xlogx(table.sum(1)).sum()
        if likelihood - reached <= LEAST_GAIN * abs(likelihood):
            break
        reached = likelihood

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                member = pa.array(likeliest(batch["contexts"], profile)[0], pa.int32())
                yield pa.RecordBatch.from_arrays([batch["word"], batch["n"], member], ["word", "n", "class"])

    return words.mapInArrow(step, "word binary, n bigint, class int"), table


def fit_class_model(texts: DataFrame, classes: int = CLASSES) -> tuple[ClassModel, DataFrame]:
    """Cluster the words of ``texts`` into at most 256 ``classes`` and estimate all probabilities.

    Returns the model, and ``word``, ``n`` and ``class`` of every word.  The driver receives
    at most ``LEXICON`` words, 65,793 endings and square tables of symbols and classes."""
    counts = saved(word_counts(texts), "word-counts")
    total = counts.agg(F.sum("n").alias("n"), F.count("*").alias("v")).first()
    # Whole steps of frequency, from the top, as long as their words fit.
    level = F.floor(F.log2("n") * 16)
    held, lowest = 0, None
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        held += row["count"]
        if held > LEXICON:
            break
        lowest = row["level"]
    top = counts.where(level >= lowest).toPandas()
    top = top.assign(end=top["word"] != END).sort_values(["end", "n", "word"], ascending=[True, False, True])
    words, numbers = list(map(bytes, top["word"])), top["n"].to_numpy(dtype=np.int64)

    ending = F.expr("substring(word, greatest(octet_length(word) - 1, 1), 2)")
    sizes = {
        bytes(r.ending): np.array([r.n, r.v])
        for r in counts.groupBy(ending.alias("ending")).agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect()
    }
    for word, n in zip(words[:FREQUENT], numbers):
        sizes[word[-2:]] = sizes[word[-2:]] - (n, 1)
    endings = sorted((e for e in sizes if sizes[e][0]), key=lambda e: (-sizes[e][0], e))
    lexicon = Lexicon(words, numbers, endings[:ENDINGS], min(FREQUENT, len(words)))

    bigrams = symbol_bigrams(texts, lexicon)
    earlier = exchange(bigrams, min(classes, lexicon.n_symbols))
    one_hot = np.eye(earlier.max() + 1)[earlier]
    contexts = saved(word_contexts(texts, lexicon, earlier), "word-contexts")
    moved, follows = move_words(contexts, one_hot.T @ bigrams @ one_hot)
    moved = saved(moved, "word-classes")

    per_class = follows.sum(0)
    share = (per_class + 1) / (per_class + 1).sum()
    transitions = (follows + share) / (follows.sum(1, keepdims=True) + 1)
    totals = per_class + 1
    for row in moved.groupBy("class").count().collect():
        totals[row["class"]] += row["count"]
    top = moved.where(level >= lowest).select("word", "class").toArrow()
    class_of = dict(zip(top["word"].to_pylist(), top["class"].to_pylist()))
    member = np.array([class_of[w] for w in words], dtype=np.int64)
    unseen = np.log10(transitions @ (1 / totals))
    model = ClassModel(
        lexicon, earlier, member, np.log10(transitions), np.log10(totals), unseen, int(total.n or 0), total.v
    )
    return model, moved


def score_texts(docs: DataFrame, training: DataFrame, classes: int = CLASSES) -> DataFrame:
    """Scores per row of ``docs``, learned from the texts of ``training``.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (seen in training),
    ``train_tokens``, ``base_score`` (log10 probability by word counts alone, with one
    added to each) and ``score`` (by the class model).  A null or empty text is one end."""
    model, words_seen = fit_class_model(training, classes)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def step(rows: Iterator[tuple[list, ...]]) -> Iterator[dict[str, list]]:
        model = shared.value
        lexicon, size = model.lexicon, len(model.lexicon.words)
        logs = np.log10(lexicon.counts + 1)
        emissions = logs - model.totals[model.member]
        for ids, texts in rows:
            out: dict[str, list] = {k: [] for k in ("n_tokens", "n_known", "logs", "score", "rare")}
            for text in texts:
                words = [END, *ascii_lower_words(text), END]
                entries = lexicon.look_up(words)
                before, entries = model.earlier[lexicon.symbols[entries[:-1]]], entries[1:]
                known = entries < size
                found, others = entries[known], np.flatnonzero(~known)
                score = model.transitions[before[known], model.member[found]].sum() + emissions[found].sum()
                rare = Counter(zip([words[i + 1] for i in others], before[others].tolist()))
                out["n_tokens"].append(len(entries))
                out["n_known"].append(len(found))
                out["logs"].append(float(logs[found].sum()))
                out["score"].append(float(score + model.unseen[before[others]].sum()))
                out["rare"].append([{"word": w, "before": b, "times": n} for (w, b), n in rare.items()])
            yield {"doc_id": ids, **out}

    ddl = (
        "doc_id bigint, n_tokens bigint, n_known bigint, logs double, score double, "
        "rare array<struct<word: binary, before: int, times: bigint>>"
    )
    scored = saved(
        map_slices(docs, ["doc_id", "text"], ddl, step).withColumn("row", F.monotonically_increasing_id()), "scores"
    )
    # What a word outside the lexicon gains over an unseen one, but for its own count.
    gains = (model.transitions - model.totals - model.unseen[:, None]).ravel()
    gain = F.get(F.lit(gains), F.col("before") * len(model.totals) + F.col("class"))
    count_log = F.log10(F.col("n") + 1)
    rare = (
        scored.select("row", F.explode("rare").alias("r"))
        .select("row", "r.*")
        .join(words_seen, "word")
        .groupBy("row")
        .agg(
            F.sum("times").alias("more"),
            F.sum(F.col("times") * count_log).alias("more_logs"),
            F.sum(F.col("times") * (count_log + gain)).alias("more_score"),
        )
    )
    smoothing = float(np.log10(model.train_tokens + model.distinct_tokens + 1))
    none = F.lit(0.0)
    return (
        scored.drop("rare")
        .join(rare, "row", "left")
        .select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
            F.lit(model.train_tokens).cast("bigint").alias("train_tokens"),
            (F.col("logs") + F.coalesce("more_logs", none) - F.col("n_tokens") * smoothing).alias("base_score"),
            (F.col("score") + F.coalesce("more_score", none)).alias("score"),
        )
    )
