"""Conversations repaired by the cheapest edits, with an audit of every edit.

A sound conversation is empty, or has an optional system turn and then user and
assistant turns in alternation.  Each turn is kept, given another role, or deleted,
and empty turns can be inserted; every edit has a cost.

The costs of all stretches of turns come from products of small matrices over
stretches that double in length.  Of each (turn, state, end state) the first edit of
the cheapest ways on is then known, least initial first.  These nodes are ranked by
their next 1, 2, 4, ... edits while their pointers double; the ranks tell which of
several equally cheap ends has the least audit, and the pointers give its edits.

Conversations are sorted over all tasks and worked on in pieces of bounded size.  One
that lies in a single piece is settled there.  Of the others, only costs and ranks come
together to choose how each piece is passed, so a conversation of any length is
repaired in parallel.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from wayline.llm.text import SPACES
from wayline.session import materialise

REROLE, DELETE, INSERT, UNFINISHED = 1, 2, 5, 5
FAR = 2**40

# What the repaired turns so far end with: nothing, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
# The role that a changed or inserted turn gets in each state.
NEXT = np.array([USER, USER, ASSISTANT, USER])
ROLES = {USER: "user", ASSISTANT: "assistant"}
# Turns still to insert at the end of the conversation.
MISSING = np.array([0, 2, 1, 0])

EDITS = b"\0DIKR"
# Initials of neighbouring turns in a sound conversation.
LEGAL = frozenset(["su", "ua", "au"])
FAULTS = {"blank": 1, "duplicate": 2, "truncated": 3}

# Columns of a settled conversation, and of a part of one that may go on outside its piece.
_SETTLED = (
    "blank long, duplicate long, truncated long, illegal long, n_turns long, first_turn long, last_turn long, "
    "cost long, audit string, repaired string, piece long, first_role string, last_role string, "
    "costs array<long>, ranks array<long>, audits array<string>, roles array<string>, texts array<string>"
)
COUNTS = "gaps blank duplicate truncated illegal cost".split()


def _turn_costs() -> np.ndarray:
    """By kind of turn: the cost of getting from each state to each other over it, without insertions."""
    costs = np.full((9, 4, 4), FAR)
    costs[:, range(4), range(4)] = DELETE
    for initial in range(4):
        for unfinished in (0, 1):
            kind = costs[2 * initial + unfinished]
            for state in range(4):
                kind[state, NEXT[state]] = min(kind[state, NEXT[state]], REROLE + UNFINISHED * unfinished)
                if _may_follow(state, initial):
                    kind[state, initial] = min(kind[state, initial], UNFINISHED * unfinished)
    return costs


def _may_follow(state: int, role: int) -> bool:
    return role == SYSTEM and state == NOTHING or role == NEXT[state]


# Kinds: twice the role's number plus 1 if the turn is cut off; the last is for turns that must go.
DOOMED = 8
_COSTS = _turn_costs()
_WITH_INSERTS = np.minimum(_COSTS, np.minimum(INSERT + _COSTS[:, NEXT], 2 * INSERT + _COSTS[:, NEXT[NEXT]]))


def _then(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The cheapest way over one stretch and then the next."""
    return np.minimum((first[:, :, :, None] + second[:, None, :, :]).min(axis=2), FAR)


class Audits:
    """The cheapest edits from every turn and state to each state at the end of its stretch of turns.

    ``kinds`` are the turns' kinds, ``ends`` where each turn's stretch ends.  A node is
    a turn, a state before it and a state at the end.
    """

    def __init__(self, kinds: np.ndarray, ends: np.ndarray):
        size, index = len(kinds), np.arange(len(kinds))
        costs = _WITH_INSERTS[kinds]
        step = 1
        while len(on := np.flatnonzero(index + step < ends)):
            costs[on] = _then(costs[on], costs[on + step])
            step *= 2
        self.costs = costs
        self.end = 16 * size

        after = np.full((size, 4, 4), FAR)
        after[:, range(4), range(4)] = 0
        inner = index + 1 < ends
        after[inner] = costs[1:][inner[:-1]]
        node = 16 * index[:, None, None] + 4 * np.arange(4)[:, None] + np.arange(4)
        edit = np.zeros((size, 4, 4), np.int64)
        pointer = np.full((size, 4, 4), self.end)
        role = np.where(kinds == DOOMED, -1, kinds // 2)
        cut_off = UNFINISHED * (kinds % 2)
        # In descending order of initials, so that the least stays.
        for state in range(4):
            following = NEXT[state]
            keeps = role == following
            if state == NOTHING:
                keeps |= role == SYSTEM
            kept = np.where(keeps, role, 0)
            ways = [
                (4, np.where(role < 0, FAR, REROLE + cut_off), np.full(size, following)),
                (3, np.where(keeps, cut_off, FAR), kept),
                (2, None, None),
                (1, np.full(size, DELETE), np.full(size, state)),
            ]
            for number, price, target in ways:
                if number == 2:
                    cost, goal = INSERT + costs[:, following], node[:, following]
                else:
                    cost = price[:, None] + after[index, target]
                    goal = np.where(inner[:, None], node[index, target] + 16, self.end)
                best = (cost == costs[:, state]) & (cost < FAR)
                edit[:, state][best] = number
                pointer[:, state][best] = goal[best]
        self.edit = np.r_[edit.reshape(-1), 0]
        self._rank(np.r_[pointer.reshape(-1), self.end])

    def _rank(self, pointer: np.ndarray) -> None:
        self.pointers, self.rank = [], self.edit
        while True:
            pair = self.rank * (self.rank.max() + 1) + self.rank[pointer]
            self.rank = np.unique(pair, return_inverse=True)[1]
            self.pointers.append(pointer)
            if (pointer == self.end).all():
                return
            pointer = pointer[pointer]

    def written(self, nodes: np.ndarray) -> list[str]:
        """The edits' initials from each node on."""
        path, step, at = np.arange(len(nodes)), np.zeros(len(nodes), np.int64), nodes
        for level in range(len(self.pointers) - 1, -1, -1):
            further = self.pointers[level][at]
            on = further != self.end
            path, step = np.r_[path, path[on]], np.r_[step, step[on] + 2**level]
            at = np.r_[at, further[on]]
        order = np.lexsort((step, path))
        letters = np.frombuffer(EDITS, np.uint8)[self.edit[at[order]]].tobytes().decode()
        bounds = np.searchsorted(path[order], np.arange(len(nodes) + 1))
        return [letters[a:b].strip("\0") for a, b in zip(bounds, bounds[1:])]


def apply_audit(audit: str, state: int, roles: list[str], texts: list[str]) -> list[str]:
    """The repaired turns as ``role:text``, after turns that end with ``state``."""
    repaired, at = [], 0
    for edit in audit:
        if edit == "K":
            state = INITIALS[roles[at][0]]
            repaired.append(f"{roles[at]}:{texts[at]}")
        elif edit != "D":
            state = int(NEXT[state])
            repaired.append(f"{ROLES[state]}:{texts[at] if edit == 'R' else ''}")
        at += edit != "I"
    return repaired


def _settle(rows: pa.RecordBatch, number: int) -> list[dict]:
    """Per conversation in a piece of sorted turns: its repair, or what to know of this part if it may go on outside.

    Only the first and the last conversation can go on outside the piece.
    """
    conv = rows["conv"]
    a, b = conv[1:], conv[:-1]
    changes = pc.coalesce(pc.not_equal(a, b), pc.xor(pc.is_null(a), pc.is_null(b)))
    starts = np.r_[0, np.flatnonzero(changes.to_numpy(zero_copy_only=False)) + 1]
    ends = np.r_[starts[1:], rows.num_rows]
    of_row = np.repeat(np.arange(len(starts)), ends - starts)
    inner = np.r_[False, of_row[1:] == of_row[:-1]]

    roles, texts = rows["role"].to_pylist(), rows["text"].to_pylist()
    initials = [role[:1] for role in roles]
    fault = rows["fault"].to_numpy()
    doomed = (fault == FAULTS["blank"]) | (fault == FAULTS["duplicate"])
    kinds = 2 * np.array([INITIALS.get(x, 0) for x in initials]) + (fault == FAULTS["truncated"])
    audits = Audits(np.where(doomed, DOOMED, kinds), ends[of_row])

    has_turn = pc.is_valid(rows["turn"]).to_numpy(zero_copy_only=False)
    turn = rows["turn"].fill_null(0).to_numpy()
    same_turn = inner & np.r_[False, has_turn[:-1] & (turn[1:] == turn[:-1])]
    illegal = inner & np.array([False, *(a + b not in LEGAL for a, b in zip(initials, initials[1:]))])

    def count(which: np.ndarray) -> list[int]:
        return np.add.reduceat(which.astype(np.int64), starts).tolist()

    counts = {name: count(fault == number) for name, number in FAULTS.items()} | {"illegal": count(illegal)}
    counts["n_turns"] = count(has_turn & ~same_turn)
    total = audits.costs[starts, NOTHING] + INSERT * MISSING
    nodes = 16 * starts[:, None] + np.arange(4)
    # The cheapest end; of several the one with the least audit.
    exits = np.lexsort((audits.rank[nodes], total))[:, 0]
    written = audits.written(nodes[np.arange(len(starts)), exits])

    out = []
    for i, (start, end, last) in enumerate(zip(starts.tolist(), ends.tolist(), exits.tolist())):
        row = {"conv": conv[start].as_py()} | {name: values[i] for name, values in counts.items()}
        turns = turn[start:end][has_turn[start:end]]
        if len(turns):
            row |= {"first_turn": int(turns[0]), "last_turn": int(turns[-1])}
        if 0 < i < len(starts) - 1:
            audit = written[i] + "I" * int(MISSING[last])
            lines = apply_audit(audit, NOTHING, roles[start:end], texts[start:end])
            row |= {"cost": int(total[i, last]), "audit": audit, "repaired": "\n".join(lines)}
        else:
            ways = 16 * start + np.arange(16)
            row |= {
                "piece": number + i,
                "first_role": initials[start],
                "last_role": initials[end - 1],
                "costs": audits.costs[start].reshape(-1).tolist(),
                "ranks": audits.rank[ways].tolist(),
                "audits": audits.written(ways),
                "roles": roles[start:end],
                "texts": texts[start:end],
            }
        out.append(row)
    return out


def _join_pieces(pieces: pd.DataFrame) -> pd.DataFrame:
    """How to pass each piece of one conversation: the state before it, the way over it and the turns to add at its end.

    What the conversation has as a whole stands in its first piece's row.
    """
    pieces = pieces.sort_values("piece")
    costs = np.stack(pieces["costs"]).reshape(-1, 4, 4)
    ranks = np.stack(pieces["ranks"]).reshape(-1, 4, 4)
    ahead, exits = INSERT * MISSING, []
    for cost, rank in zip(costs[::-1], ranks[::-1]):
        whole = np.minimum(cost + ahead, FAR)
        exits.append(np.lexsort((rank, whole))[:, 0])
        ahead = whole.min(axis=1)
    states = [NOTHING]
    for chosen in reversed(exits):
        states.append(int(chosen[states[-1]]))
    out = pieces[["piece"]].assign(state=states[:-1], way=[4 * a + b for a, b in zip(states, states[1:])], missing=0)
    out.loc[out.index[-1], "missing"] = MISSING[states[-1]]

    out[COUNTS] = 0
    first = out.index[0]
    for name in ("blank", "duplicate", "truncated"):
        out.loc[first, name] = pieces[name].sum()
    joints = zip(pieces["last_role"], pieces["first_role"][1:])
    out.loc[first, "illegal"] = pieces["illegal"].sum() + sum(a + b not in LEGAL for a, b in joints)
    turns = pieces.dropna(subset=["first_turn"])
    if len(turns):
        distinct = turns["n_turns"].sum() - (turns["first_turn"].iloc[1:].values == turns["last_turn"].iloc[:-1].values).sum()
        out.loc[first, "gaps"] = turns["last_turn"].iloc[-1] - turns["first_turn"].iloc[0] + 1 - distinct
    out.loc[first, "cost"] = ahead[NOTHING]
    return out


def _repaired(audit: pa.Array, state: pa.Array, roles: pa.Array, texts: pa.Array) -> pa.Array:
    rows = zip(*(column.to_pylist() for column in (audit, state, roles, texts)))
    return pa.array(["\n".join(apply_audit(*row)) for row in rows], pa.string())


def repair_conversations(
    turns: DataFrame,
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    piece_turns: int = 10_000,
) -> DataFrame:
    """Repair every conversation at the least cost.

    A conversation's turns are taken by number, nulls first, then by role and a hash
    of the text.  A turn's first fault counts: blank (no character but ASCII white
    space), duplicate (role and text seen earlier) or truncated (the last such
    character is none of ``.!?``).  Keeping a turn costs 0, making it a user's or
    assistant's 1, deleting it 2, inserting an empty one 5; blank and duplicate turns
    must go, and a truncated one that stays costs 5 more.  What is left has at most
    one system turn, first, then pairs of a user's and an assistant's turn, or nothing.

    Returns one row per key: ``gaps`` (turn numbers missing between the first and the
    last), ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbours before the
    repair whose roles' initials aren't su, ua or au), ``cost``, ``audit`` (K, R, D
    and I for each edit; of equally cheap ones the least) and ``repaired``
    (``role:text`` joined by line feeds).

    Null roles and texts count as empty.  Rows that repeat are duplicates.  Rows
    without a key are one conversation.  Other columns are ignored.  Up to
    ``piece_turns`` turns are held in memory at once.
    """
    said = turns.select(
        F.col(key).alias("conv"),
        F.col(turn).cast("long").alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"),
    )
    copy = F.row_number().over(Window.partitionBy("conv", "role", "text").orderBy("turn"))
    end = F.right(F.btrim("text", F.lit(SPACES)), F.lit(1))
    said = said.withColumn("copy", copy).withColumn(
        "fault",
        F.when(end == "", FAULTS["blank"])
        .when(F.col("copy") > 1, FAULTS["duplicate"])
        .when(~end.isin(".", "!", "?"), FAULTS["truncated"])
        .otherwise(0),
    )
    order = ["conv", "turn", "role", "hash", "copy"]
    said = said.withColumn("hash", F.xxhash64("text")).repartitionByRange(*order).sortWithinPartitions(*order)

    results = T.StructType([T.StructField("conv", said.schema["conv"].dataType), *T.StructType.fromDDL(_SETTLED)])
    arrow = to_arrow_schema(results)

    def settle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first in range(0, batch.num_rows, piece_turns):
                rows = batch.slice(first, piece_turns)
                yield pa.RecordBatch.from_pylist(_settle(rows, number), arrow)
                number += rows.num_rows

    settled = materialise(said.select("conv", "turn", "role", "text", "fault").mapInArrow(settle, results), "conversations")

    whole = settled.where("piece is null")
    gaps = F.coalesce(F.col("last_turn") - F.col("first_turn") + 1 - F.col("n_turns"), F.lit(0))
    pieces = settled.where("piece is not null")
    joined = pieces.drop("audits", "roles", "texts").groupBy("conv").applyInPandas(
        _join_pieces, ", ".join(f"{name} long" for name in ("piece", "state", "way", "missing", *COUNTS))
    )
    passed = pieces.select("conv", "piece", "audits", "roles", "texts").join(joined, "piece")
    audit = F.concat(F.element_at("audits", F.col("way").cast("int") + 1), F.repeat(F.lit("I"), F.col("missing").cast("int")))
    passed = passed.withColumn("audit", audit)
    passed = passed.withColumn("repaired", F.arrow_udf(_repaired, "string")("audit", "state", "roles", "texts"))
    parts = F.array_sort(F.collect_list(F.struct("piece", "audit", "repaired")))
    passed = passed.groupBy("conv").agg(*(F.sum(name).alias(name) for name in COUNTS), parts.alias("parts"))
    passed = passed.withColumns(
        {
            "audit": F.array_join("parts.audit", ""),
            "repaired": F.array_join(F.array_remove("parts.repaired", ""), "\n"),
        }
    )
    columns = [F.col("conv").alias(key), *COUNTS, "audit", "repaired"]
    return whole.withColumn("gaps", gaps).select(columns).unionByName(passed.select(columns))
