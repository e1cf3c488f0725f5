"""Repaired conversations against a search for the cheapest edits; all turns are made up for the tests."""

from __future__ import annotations

import heapq
import random
from collections import defaultdict

import pytest

from wayline.llm.conversations import repair_conversations

SCHEMA = "conv_id long, turn int, role string, text string, audit string, cost string"


def cheapest_edits(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and audit of (role's initial, fault) turns; the queue holds equally cheap audits in order."""
    queue, seen = [(0, "", 0, "")], set()
    while True:
        cost, audit, at, last = heapq.heappop(queue)
        if at == len(turns) and last in ("", "a"):
            return cost, audit
        if (at, last) in seen:
            continue
        seen.add((at, last))
        following = "a" if last == "u" else "u"
        heapq.heappush(queue, (cost + 5, audit + "I", at, following))
        if at < len(turns):
            initial, fault = turns[at]
            heapq.heappush(queue, (cost + 2, audit + "D", at + 1, last))
            if fault in ("", "truncated"):
                stays = cost + 5 * bool(fault)
                heapq.heappush(queue, (stays + 1, audit + "R", at + 1, following))
                if initial == following or (initial, last) == ("s", ""):
                    heapq.heappush(queue, (stays, audit + "K", at + 1, initial))


def repaired(turns: list[tuple]) -> tuple:
    """What is to be known of one conversation's turns (turn, role, text), given in order."""
    faults, seen = [], set()
    for _, role, text in turns:
        said = text.strip(" \t\n\x0b\f\r")
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "" if said[-1] in ".!?" else "truncated"
        faults.append(fault)
        seen.add((role, text))
    cost, audit = cheapest_edits([(role[:1], fault) for (_, role, _), fault in zip(turns, faults)])
    lines, at = [], 0
    for edit in audit:
        if edit != "D":
            role = "assistant" if lines and lines[-1][0] == "u" else "user"
            role = turns[at][1] if edit == "K" else role
            lines.append(f"{role}:{turns[at][2] if edit != 'I' else ''}")
        at += edit != "I"
    numbers = [turn for turn, _, _ in turns if turn is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    counts = [faults.count(fault) for fault in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, illegal, cost, audit, "\n".join(lines))


def made_up(rng: random.Random) -> list[tuple]:
    """Conversations of 1 to 40 turns without two different turns of one number."""
    rows = []
    for conversation in [None, *range(60)]:
        for turn in range(rng.choice([1, 2, 5, 40])):
            turn = None if turn == 0 and rng.random() < 0.2 else turn * rng.choice([1, 1, 3])
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""])
            text = rng.choice(["", " \n", "Well.", "Is it?", "It is"]) if rng.random() < 0.4 else f"Line {rng.random()}."
            if all(row[:2] != (conversation, turn) for row in rows):
                rows += [(conversation, turn, role, text, "x", "y")] * rng.choice([1, 1, 1, 2])
    return rows


@pytest.mark.parametrize("piece_turns", [10_000, 7, 1])
def test_repairs_are_the_cheapest(spark, piece_turns):
    rows = made_up(random.Random(11))
    conversations = defaultdict(list)
    for key, *turn, _, _ in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0)):
        conversations[key].append(tuple(turn))
    found = repair_conversations(spark.createDataFrame(rows, SCHEMA), piece_turns=piece_turns).collect()
    assert {row[0]: tuple(row)[1:] for row in found} == {key: repaired(turns) for key, turns in conversations.items()}
    assert len(found) == len(conversations)


def test_nulls_count_as_empty(spark):
    rows = [(1, None, None, None, "", ""), (1, None, "user", None, "", ""), (2, 3, None, "Yes.", "", "")]
    found = {row.conv_id: row for row in repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (found[1].blank, found[1].audit, found[1].repaired, found[1].gaps) == (2, "DD", "", 0)
    assert (found[2].audit, found[2].cost) == ("D", 2)


def test_empty_table(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
