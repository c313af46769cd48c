"""Repair the structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system message followed by user and
assistant in turn.  Rows are kept, given another role or deleted, and empty messages are
inserted.  The cheapest way on from every row and speaker is found from the end backwards.

Long conversations are split into chunks that are solved side by side.  Each starts from a
guess of the costs after it.  Where the next chunk found other costs, it is run again, until
both runs differ by a constant only: from there on, the earlier results hold.  Runs over the
same chunk soon agree, so one pass of such repairs is usually enough; further passes take
ever longer stretches at once.  The stitched costs then lead from the start to the edits,
chunk by chunk in the same way."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.batches import map_slices, slices
from ledgerline.llm.stages import saved
from ledgerline.operators.windows import POS, RUN_START, sequence

CHUNK_ROWS = 1024
WIDER = 16

# Who spoke last, numbered, and who must speak next when a message is inserted or reroled.
NOBODY, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
FOLLOWS = {
    (NOBODY, "s"): SYSTEM,
    (NOBODY, "u"): USER,
    (SYSTEM, "u"): USER,
    (USER, "a"): ASSISTANT,
    (ASSISTANT, "u"): USER,
}
ROLES = (None, "system", "user", "assistant")

DELETE, REROLE, INSERT, TRUNCATED = 3, 2, 2, 1

# Rows are coded by one letter: the role's initial (o: any other role), a capital for a
# truncated text, or one of these two, which must be deleted.
BLANK, REPEATED = "b", "d"

# Costs after a row are one digit for each speaker, relative to the lowest.
END = "0420"
WHITE = r"\x20\x09-\x0D"


def choices(row: str, speaker: int, after: str) -> list[tuple[int, str, int]]:
    """Cost to the end, edit and next speaker of everything that can be done with a row."""
    found = [(DELETE + int(after[speaker]), "D", speaker)]
    if row not in (BLANK, REPEATED):
        cut = TRUNCATED if row.isupper() else 0
        new = NEXT[speaker]
        found.append((REROLE + cut + int(after[new]), "R", new))
        if (speaker, row.lower()) in FOLLOWS:
            new = FOLLOWS[speaker, row.lower()]
            found.append((cut + int(after[new]), "K", new))
    return found


@lru_cache(maxsize=None)
def costs(row: str, after: str) -> tuple[int, ...]:
    """The lowest cost to the end for each speaker before the row; messages may be inserted first."""
    own = [min(choices(row, speaker, after))[0] for speaker in range(4)]
    return tuple(
        min(own[s], INSERT + own[NEXT[s]], 2 * INSERT + own[NEXT[NEXT[s]]]) for s in range(4)
    )


@lru_cache(maxsize=None)
def before(row: str, after: str) -> str:
    found = costs(row, after)
    return "".join(str(c - min(found)) for c in found)


@lru_cache(maxsize=None)
def cheapest(row: str, after: str, speaker: int) -> tuple[tuple[tuple[str, int], ...], int]:
    """The cheapest edits up to and with the row, the first in the alphabet among equals."""
    steps = []
    while not steps or steps[-1][0] == "I":
        insert = (INSERT + costs(row, after)[NEXT[speaker]], "I", NEXT[speaker])
        _, edit, speaker = min([*choices(row, speaker, after), insert])
        steps.append((edit, speaker))
    return tuple(steps), speaker


def costs_before(rows: str, after: str, guess: str | None = None, found: str | None = None) -> str:
    """Costs before a chunk.  ``found`` is the earlier result for ``guess``, which holds as
    soon as both runs agree."""
    for row in reversed(rows):
        if after == guess:
            return found
        after = before(row, after)
        guess = guess and before(row, guess)
    return after


def edits(rows: str, after: str, speaker: int) -> Iterator[tuple[tuple[tuple[str, int], ...], int]]:
    """The edits for each row of a chunk and who speaks last then."""
    behind = [after]
    for row in rows[:0:-1]:
        behind.append(before(row, behind[-1]))
    for row, costs_after in zip(rows, reversed(behind)):
        steps, speaker = cheapest(row, costs_after, speaker)
        yield steps, speaker


def last_speaker(rows: str, after: str, speaker: int) -> int:
    for _, speaker in edits(rows, after, speaker):
        pass
    return speaker


def coded(rows: DataFrame) -> DataFrame:
    """``first``, ``place`` and the ``code`` of every row."""
    text, initial = F.coalesce("text", F.lit("")), F.substring("role", 1, 1)
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    ended = text.rlike(rf"[.!?][{WHITE}]*\z")
    found = F.when(~text.rlike(f"[^{WHITE}]"), BLANK).when(ended, letter).otherwise(F.upper(letter))
    new = rows.groupBy("first", "role", F.md5("text")).agg(F.min("place").alias("place"))
    new = new.select("first", "place", F.lit(True).alias("new"))
    return rows.select("first", "place", found.alias("code")).join(new, ["first", "place"], "left").select(
        "first", "place", F.when((F.col("code") == BLANK) | F.col("new"), F.col("code")).otherwise(REPEATED).alias("code")
    )


def chunks_of(codes: DataFrame) -> DataFrame:
    """``first``, ``chunk``, whether it is the ``last``, and its ``rows`` as one text of codes."""
    sizes = codes.groupBy("first").agg(F.count("*").alias("n"))
    chunk = F.floor(F.col("place") / CHUNK_ROWS).alias("chunk")
    rows = F.array_sort(F.collect_list(F.struct("place", "code")))
    found = codes.groupBy("first", chunk).agg(F.array_join(rows["code"], "").alias("rows"))
    last = (F.col("chunk") + 1) * CHUNK_ROWS >= F.col("n")
    return found.join(sizes, "first").select("first", "chunk", last.alias("last"), "rows")


def stitched(
    chunks: DataFrame, given: str, found: str, ahead: int, run: Callable[[object, object], object]
) -> DataFrame:
    """Run chunks again until each is ``given`` what the chunk ``ahead`` has ``found``.

    ``run`` takes a chunk and its new ``given`` value.  A pass takes ``WIDER`` times as many
    neighbouring chunks together as the pass before, so that their number stays small even
    where the results never agree."""
    schema, width = chunks.schema, 1

    def again(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("chunk", ascending=ahead < 0).reset_index(drop=True)
        value = part["told"][0]
        for at, chunk in enumerate(part.itertuples()):
            if not pd.isna(value) and value != getattr(chunk, given):
                part.loc[at, [given, found]] = value, run(chunk, value)
            value = part.loc[at, found]
        return part[schema.names]

    while True:
        neighbour = chunks.select("first", (F.col("chunk") - ahead).alias("chunk"), F.col(found).alias("told"))
        told = chunks.join(neighbour, ["first", "chunk"], "left")
        if told.where(F.col("told") != F.col(given)).isEmpty():
            return chunks
        width *= WIDER
        parts = told.groupBy("first", F.floor(F.col("chunk") / width))
        chunks = saved(parts.applyInPandas(again, schema), "chunks")


def solved(chunks: DataFrame) -> DataFrame:
    """``chunks`` with the costs ``after`` each of them and the ``speaker`` before it."""

    def guess(slices: Iterator[tuple[list, ...]]) -> Iterator[dict[str, list]]:
        for first, chunk, last, rows in slices:
            found = [costs_before(r, END) for r in rows]
            speakers = [NOBODY if n == 0 else ASSISTANT for n in chunk]
            yield {
                "first": first, "chunk": chunk, "last": last, "rows": rows,
                "after": [END] * len(rows), "before": found, "speaker": speakers, "speaks_last": speakers,
            }

    ddl = "first bigint, chunk bigint, last boolean, rows string, after string, before string"
    ddl += ", speaker bigint, speaks_last bigint"
    chunks = saved(map_slices(chunks, ["first", "chunk", "last", "rows"], ddl, guess), "chunks")
    split = (F.col("chunk") > 0) | ~F.col("last")
    long = chunks.where(split)
    if long.isEmpty():
        return chunks
    long = stitched(
        long, "after", "before", 1, lambda c, after: costs_before(c.rows, after, c.after, c.before)
    )
    speaks_last = F.udf(last_speaker, "bigint")("rows", "after", "speaker")
    long = saved(long.withColumn("speaks_last", speaks_last), "chunks")
    long = stitched(
        long, "speaker", "speaks_last", -1, lambda c, speaker: last_speaker(c.rows, c.after, int(speaker))
    )
    return chunks.where(~split).union(long)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every row of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) with what becomes of it.

    Rows are taken by ``turn``, missing ones first; rows of the same turn by role and text.
    Columns: ``conversation`` (a number for each ``conv_id``), ``position`` and ``step`` (the
    order of the result), ``conv_id``, ``turn``, ``old_role``, ``edit``, ``fault``, ``role``,
    ``text``.  ``edit`` is Keep, Rerole, Delete or Insert by its initial; inserted messages
    have empty texts and neither turn nor old role.  ``fault`` is the first of ``blank``,
    ``duplicate`` (role and text seen earlier in the conversation) and ``truncated`` (the text
    does not end with a full stop, exclamation or question mark) that applies.

    Blank and duplicate rows are deleted.  Deleting costs 3, another role or an insertion 2,
    a truncated text that stays 1.  A row without text is blank, and one whose role is
    missing or unknown cannot be kept as it is.  Rows without ``conv_id`` are one conversation."""
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    rows = sequence(turns.select("conv_id", "turn", "role", "text"), order, run_key=["conv_id"])
    rows = rows.withColumnsRenamed({RUN_START: "first", POS: "position"})
    rows = rows.withColumn("place", F.col("position") - F.col("first"))
    chunks = solved(chunks_of(coded(rows)))

    def traced(slices: Iterator[tuple[list, ...]]) -> Iterator[dict[str, list]]:
        faults = {BLANK: "blank", REPEATED: "duplicate"}
        for part in slices:
            out = []
            for first, chunk, last, codes, after, speaker in zip(*part):
                start = first + chunk * CHUNK_ROWS
                for at, (steps, speaker) in enumerate(edits(codes, after, speaker)):
                    if last and at == len(codes) - 1:
                        while speaker in (SYSTEM, USER):
                            speaker = NEXT[speaker]
                            steps += (("I", speaker),)
                    fault = faults.get(codes[at], "truncated" if codes[at].isupper() else None)
                    out += [
                        (start + at, n, edit, None if edit == "I" else fault, ROLES[new])
                        for n, (edit, new) in enumerate(steps)
                    ]
            yield dict(zip(("position", "step", "edit", "fault", "new_role"), map(list, zip(*out))))

    ddl = "position bigint, step int, edit string, fault string, new_role string"
    steps = map_slices(chunks, ["first", "chunk", "last", "rows", "after", "speaker"], ddl, traced)
    own = F.col("edit") != "I"
    return steps.join(rows, "position").select(
        F.col("first").alias("conversation"),
        "position",
        "step",
        "conv_id",
        F.when(own, F.col("turn")).alias("turn"),
        F.when(own, F.col("role")).alias("old_role"),
        "edit",
        "fault",
        F.when(F.col("edit").isin("I", "R"), F.col("new_role")).otherwise(F.col("role")).alias("role"),
        F.when(own, F.col("text")).otherwise("").alias("text"),
    )


class _Report:
    """Running figures of one conversation."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.turns: list[int] = []  # first, last and the number of different ones
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.cost = 0
        self.before: str | None = None
        self.audit: list[str] = []
        self.digest, self.empty = hashlib.sha256(), True

    def add(self, turn, old_role, edit, fault, role, text) -> None:
        self.audit.append(edit)
        self.cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit]
        if edit != "I":
            initial = (old_role or "")[:1]
            self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
            self.before = initial
            if fault:
                self.faults[fault] += 1
                self.cost += TRUNCATED * (fault == "truncated" and edit != "D")
            if turn is not None and not self.turns:
                self.turns = [turn, turn, 1]
            elif turn is not None and turn != self.turns[1]:
                self.turns[1:] = turn, self.turns[2] + 1
        if edit != "D":
            line = "" if self.empty else "\n"
            self.digest.update(f"{line}{role}:{text}".encode("utf-8", "surrogatepass"))
            self.empty = False

    def row(self) -> dict:
        gaps = self.turns[1] - self.turns[0] + 1 - self.turns[2] if self.turns else 0
        figures = {"illegal": self.illegal, "cost": self.cost, "audit": "".join(self.audit)}
        return {"conv_id": self.conv_id, "gaps": gaps, **self.faults, **figures, "sha256": self.digest.hexdigest()}


def repair_report(repaired: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair_conversations`.

    ``gaps`` counts the turns missing between the first and the last, ``illegal`` the
    neighbouring rows whose roles may not follow each other.  ``audit`` lists the edits in
    order, ``cost`` is their cost, and ``sha256`` identifies the repaired ``role:text`` lines.
    A running checksum needs the rows of a conversation in order, so they pass one task as a
    stream; none but the current slice is held."""
    ddl = "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint"
    ddl += ", illegal bigint, cost bigint, audit string, sha256 string"
    names = [column.split()[0] for column in ddl.split(", ")]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, number = None, None
        for part in slices(batches):
            done = []
            for conversation, conv_id, *row in zip(*part):
                if conversation != number:
                    done += [current.row()] if current else []
                    current, number = _Report(conv_id), conversation
                current.add(*row)
            yield batch(done)
        yield batch([current.row()] if current else [])

    def batch(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({n: [r[n] for r in rows] for n in names}, schema=arrow)

    arrow = pa.schema([(n, pa.string() if n in ("audit", "sha256") else pa.int64()) for n in names])
    ordered = repaired.repartition("conversation").sortWithinPartitions("conversation", "position", "step")
    columns = ["conversation", "conv_id", "turn", "old_role", "edit", "fault", "role", "text"]
    return ordered.select(*columns).mapInArrow(report, ddl)
