"""Conversation repair against a search over all edits."""

import hashlib
import heapq
import random

import pytest

from ledgerline.llm import conversation_repair
from ledgerline.llm.conversation_repair import repair_conversations, repair_report

FOLLOWS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def faults(rows):
    seen = set()
    for role, text in rows:
        words = (text or "").strip(" \t\n\v\f\r")
        if not words:
            yield "blank"
        elif (role, text) in seen:
            yield "duplicate"
        else:
            yield None if words[-1] in ".!?" else "truncated"
        seen.add((role, text))


def cheapest(rows):
    """Cost, edits and result of the best repair, found by searching all of them."""
    found = list(faults(rows))
    waiting, done = [(0, "", 0, "", ())], set()
    while waiting:
        cost, audit, at, last, lines = heapq.heappop(waiting)
        if at == len(rows) and last in ("", "a"):
            return cost, audit, "\n".join(lines)
        if (at, last) in done:
            continue
        done.add((at, last))
        moves = [(2, "I", at, r, "") for r in ("user", "assistant")]
        if at < len(rows):
            role, text = rows[at]
            moves.append((3, "D", at + 1, None, None))
            if found[at] not in ("blank", "duplicate"):
                cut = found[at] == "truncated"
                moves += [(2 + cut, "R", at + 1, r, text) for r in ("user", "assistant")]
                moves.append((cut, "K", at + 1, role or "?", text))
        for price, edit, then, role, text in moves:
            if role is None:
                heapq.heappush(waiting, (cost + price, audit + edit, then, last, lines))
            elif (last, role[:1]) in FOLLOWS:
                new = FOLLOWS[last, role[:1]]
                heapq.heappush(waiting, (cost + price, audit + edit, then, new, (*lines, f"{role}:{text}")))


def table(spark, conversations):
    """Invented chat turns; ``edit`` and ``first`` are columns whose names may clash."""
    rows = [(c, t, role, text, "x", 1) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, edit string, first int")


@pytest.mark.parametrize("chunk_rows", [2, 5, 1024])
def test_repairs_equal_the_best_of_all_edits(spark, monkeypatch, chunk_rows):
    monkeypatch.setattr(conversation_repair, "CHUNK_ROWS", chunk_rows)
    monkeypatch.setattr(conversation_repair, "WIDER", 2)
    rng = random.Random(chunk_rows)
    roles = ["system", "user", "user", "assistant", "assistant", None, "tool"]
    texts = ["One.", "Two!", "Three?\n", "cut off", "", " \t", None, "ends.  ", "Ünï."]
    talks = {
        n: [(rng.choice(roles), rng.choice([*texts, f"Text {i}."])) for i in range(rng.choice([1, 2, 3, 9, 30]))]
        for n in range(50)
    }
    # Costs that never agree between chunks: every row may be given either role.
    talks[50] = [(None, f"Text {i}.") for i in range(41)]
    talks[51] = [("user", " ")] * 23 + [("assistant", "Late.")]
    talks[52] = [(("user", "assistant")[i % 2], f"Text {i}.") for i in range(40)]
    repaired = repair_conversations(table(spark, talks))
    report = {r.conv_id: r for r in repair_report(repaired).collect()}
    assert set(report) == set(talks)
    for n, rows in talks.items():
        cost, audit, text = cheapest(rows)
        found = list(faults(rows))
        initials = [(r or "")[:1] for r, _ in rows]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        counts = [found.count(f) for f in ("blank", "duplicate", "truncated")]
        digest = hashlib.sha256(text.encode()).hexdigest()
        assert tuple(report[n]) == (n, 0, *counts, illegal, cost, audit, digest), rows


def test_result_rows_hold_the_repaired_conversation(spark):
    talk = {7: [("assistant", "Hello."), ("assistant", "Hello."), ("user", "Hi."), ("assistant", "Well")]}  # made up for the test
    rows = sorted(repair_conversations(table(spark, talk)).collect(), key=lambda r: (r.position, r.step))
    assert [(r.edit, r.turn, r.old_role, r.role, r.text, r.fault) for r in rows] == [
        ("I", None, None, "user", "", None),
        ("K", 0, "assistant", "assistant", "Hello.", None),
        ("D", 1, "assistant", "assistant", "Hello.", "duplicate"),
        ("K", 2, "user", "user", "Hi.", None),
        ("K", 3, "assistant", "assistant", "Well", "truncated"),
    ]


def test_missing_turns_ids_and_an_empty_table(spark):
    rows = [(1, 9, "assistant", "B."), (1, None, "user", "A."), (1, 5, None, None), (None, 1, "user", "C.")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    report = {r.conv_id: r for r in repair_report(repair_conversations(turns)).collect()}
    assert (report[1].gaps, report[1].blank, report[1].audit) == (3, 1, "KDK")
    assert (report[None].gaps, report[None].audit) == (0, "KI")
    assert repair_conversations(turns.limit(0)).collect() == []
    assert repair_report(repair_conversations(turns.limit(0))).collect() == []
