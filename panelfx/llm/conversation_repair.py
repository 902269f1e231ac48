"""Repair the structure of conversations with the cheapest edits.

A well-formed conversation is empty, or an optional system turn and then user and
assistant in turn, ending with the assistant.  Rows can be kept, deleted or given
another role, and empty turns can be inserted.  Which edits are cheapest follows from
the least cost of everything after a row, for each role that can come before it.

These costs are worked out backwards, but only those at every square-root-th row are
stored; the walk forward works out one block at a time again and takes, of equally
cheap edits, the one whose initial comes first.  A conversation is held as one byte per
row.  Its texts pass by once more in order, to be written or hashed, and are never held
together, so one very long conversation needs little memory.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelfx.llm.common import stored

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
# What can come before a row: nothing, a system, user or assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = (USER, USER, ASSISTANT, USER)
ROLES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
NEVER = math.inf
# A row as a byte: its role's initial (0 if it is none of the three), plus these.
MUST_GO, CUT_OFF = 4, 8
FINISHED = (0, INSERT + INSERT, INSERT, 0)
BLANKS = "\t\n\x0b\x0c\r "

SUMMARY = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def _moves(state: int, row: int) -> list[tuple[str, int, int]]:
    """Edits of a row that comes after ``state``, by their initials: initial, cost and the state that follows."""
    cut, role, follows = TRUNCATED * bool(row & CUT_OFF), row & 3, FOLLOWS[state]
    moves = [("D", DELETE, state)]
    if not row & MUST_GO:
        if role == follows or (role == SYSTEM and state == START):
            moves.append(("K", KEEP + cut, role))
        moves.append(("R", REROLE + cut, follows))
    return moves


def _before(after: tuple, row: int) -> tuple:
    """Costs from before a row, given those from behind it.  Turns may be inserted before it."""
    own = [min(cost + after[state] for _, cost, state in _moves(s, row)) for s in range(4)]
    own[USER], own[ASSISTANT] = min(own[USER], INSERT + own[ASSISTANT]), min(own[ASSISTANT], INSERT + own[USER])
    return min(own[START], INSERT + own[USER]), min(own[SYSTEM], INSERT + own[USER]), own[USER], own[ASSISTANT]


def cheapest_edits(rows: bytes) -> tuple[int, str]:
    """Total cost and the initials of the edits, in order; the first in ASCII of those that cost the least.

    Each row is a byte (see ``row_code``).
    """
    n = len(rows)
    step = max(1, math.isqrt(n))
    at, stored = FINISHED, {}
    for i in range(n, -1, -1):
        if i < n:
            at = _before(at, rows[i])
        if i % step == 0 or i == n:
            stored[i] = at
    total, edits, state = at[START], [], START
    for first in range(0, n, step):
        last = min(first + step, n)
        costs = [stored[last]]
        for i in range(last - 1, first - 1, -1):
            costs.append(_before(costs[-1], rows[i]))
        for i in range(first, last):
            here, after = costs[last - i], costs[last - i - 1]
            while True:
                options = [*_moves(state, rows[i]), ("I", INSERT, None)]
                initial, _, follows = min(o for o in options if here[state] == o[1] + (here[FOLLOWS[state]] if o[2] is None else after[o[2]]))
                edits.append(initial)
                state = FOLLOWS[state] if follows is None else follows
                if follows is not None:
                    break
    while FINISHED[state]:
        edits.append("I")
        state = FOLLOWS[state]
    return total, "".join(edits)


def repaired_turns(edits: str, rows: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """Roles and texts after the edits; ``rows`` gives those before."""
    state = START
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(rows)
        if edit == "D":
            continue
        state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]] if edit == "K" else FOLLOWS[state]
        yield (role if edit == "K" else ROLES[state]), text


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[tuple]]]:
    """Rows of a sorted task by their first column, one conversation after the other, without holding them."""
    rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
    row = next(rows, None)
    while row is not None:
        key = row[0]

        def own():
            nonlocal row
            while row is not None and row[0] == key:
                yield row[1:]
                row = next(rows, None)

        group = own()
        yield key, group
        for _ in group:
            pass


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its sorted rows: turn, role's initial, digest of role and text, last character."""
    out = []
    for conv_id, rows in _grouped(batches):
        codes, seen, faults, illegal = bytearray(), set(), [0, 0, 0], 0
        low = high = before = None
        turns = 0
        for turn, initial, digest, last in rows:
            if turn is not None:
                turns += turn != high
                low, high = turn if low is None else low, turn
            illegal += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            fault = 0 if last == "" else 1 if digest in seen else 2 if last not in ".!?" else None
            seen.add(digest)
            code = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(initial, 0)
            if fault is not None:
                faults[fault] += 1
                code |= CUT_OFF if fault == 2 else MUST_GO
            codes.append(code)
        cost, audit = cheapest_edits(bytes(codes))
        out.append((conv_id, 0 if high is None else high - low + 1 - turns, *faults, illegal, cost, audit))
        if len(out) == 1000:
            yield _batch(out)
            out = []
    yield _batch(out)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [c.split()[0] for c in SUMMARY.split(", ")]
    types = [pa.int64()] * 7 + [pa.string()]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)


def _clean(conversations: DataFrame) -> DataFrame:
    """The columns used, without nulls in roles and texts, and what orders the rows of one turn."""
    filled = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return filled.withColumn("digest", F.unhex(F.md5(F.concat_ws("\x00", "role", "text").cast("binary"))))


def repair_plans(conversations: DataFrame) -> DataFrame:
    """Per ``conv_id``: faults, cost and ``audit`` of the cheapest repair.

    Rows are taken in order of ``turn``, nulls first; rows of one turn in order of role
    and digest.  ``gaps`` counts the turns missing between the first and the last.
    Each row's first fault counts: ``blank``, ``duplicate`` (role and text seen before)
    or ``truncated`` (the text does not end in ``.``, ``!`` or ``?``).  ``illegal``
    counts neighbours out of order.  A null role or text counts as empty.
    """
    rows = _clean(conversations)
    last = F.substring(F.rtrim(F.col("text"), F.lit(BLANKS)), -1, 1)
    parts = rows.select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), "digest", last.alias("last"), "role")
    ordered = parts.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "digest").drop("role")
    return ordered.mapInArrow(_summaries, SUMMARY)


def _with_plans(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """Every conversation's plan (in ``text``) followed by its rows in order, in one task."""
    rows = _clean(conversations).select("conv_id", F.lit(1).alias("kind"), "turn", "role", "text", "digest")
    heads = plans.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"),
                         F.lit(None).cast("binary").alias("digest"))
    ordered = heads.union(rows.select(heads.columns)).repartition("conv_id")
    return ordered.sortWithinPartitions("conv_id", "kind", F.asc_nulls_first("turn"), "role", "digest").select("conv_id", "role", "text")


def repaired_conversations(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired rows: ``conv_id``, ``turn`` (from 0), ``role`` and ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size = [], 0
        for conv_id, rows in _grouped(batches):
            for turn, (role, text) in enumerate(repaired_turns(next(rows)[1], rows)):
                out.append({"conv_id": conv_id, "turn": turn, "role": role, "text": text})
                size += len(text)
                if size > 4_000_000:
                    yield pa.RecordBatch.from_pylist(out)
                    out, size = [], 0
        if out:
            yield pa.RecordBatch.from_pylist(out)

    return _with_plans(conversations, plans).mapInArrow(run, "conv_id long, turn long, role string, text string")


def repaired_digests(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id`` and ``repaired_sha256``: a digest of the repaired conversation, one ``role:text`` a line."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for conv_id, rows in _grouped(batches):
            digest = hashlib.sha256()
            for i, (role, text) in enumerate(repaired_turns(next(rows)[1], rows)):
                digest.update(f"{'\n' if i else ''}{role}:{text}".encode())
            out.append((conv_id, digest.hexdigest()))
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in out], pa.int64()), pa.array([r[1] for r in out], pa.string())],
                                         ["conv_id", "repaired_sha256"])

    return _with_plans(conversations, plans).mapInArrow(run, "conv_id long, repaired_sha256 string")


def repair_report(conversations: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Faults, cost, edits and digest of the repaired text of every conversation.

    ``conv_ids`` (column ``conv_id``) can name conversations that have lost all their
    rows: they cost nothing and stay empty.
    """
    plans = stored(repair_plans(conversations), "repair-plans")
    report = plans.join(repaired_digests(conversations, plans), "conv_id")
    if conv_ids is None:
        return report
    whole = conv_ids.select("conv_id").distinct().join(report, "conv_id", "left")
    empty = {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit("").cast("binary"), 256)}
    return whole.select("conv_id", *[_or(c, empty.get(c, F.lit(0).cast("long"))) for c in report.columns[1:]])


def _or(name: str, value: Column) -> Column:
    return F.coalesce(name, value).alias(name)
