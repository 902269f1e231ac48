"""Conversation repair and shared beginnings against plain versions.  All conversations here are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import pytest

from panelfx.llm.conversation_prefixes import prefix_nodes
from panelfx.llm.conversation_repair import CUT_OFF, MUST_GO, cheapest_edits, repair_plans, repair_report, repaired_conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def _every_repair(rows: bytes, most_inserts: int):
    """Cost and edits of every way to edit a few rows, with up to ``most_inserts`` new turns in each gap."""
    gaps = [list(product("ua", repeat=k)) for k in range(most_inserts + 1)]
    gaps = [g for group in gaps for g in group]
    edits = []
    for row in rows:
        initial, cut = " sua"[row & 3], 3 * bool(row & CUT_OFF)
        own = [("D", 4, "")]
        if not row & MUST_GO:
            own += [("K", cut, initial), ("R", 3 + cut, "u"), ("R", 3 + cut, "a")]
        edits.append(own)
    for chosen in product(*edits):
        for inserts in product(gaps, repeat=len(rows) + 1):
            text = "I" * len(inserts[0]) + "".join(e + "I" * len(g) for (e, _, _), g in zip(chosen, inserts[1:]))
            roles = "".join(inserts[0]) + "".join(r + "".join(g) for (_, _, r), g in zip(chosen, inserts[1:]))
            if re.fullmatch("(s?(ua)+)?", roles):
                yield sum(c for _, c, _ in chosen) + 3 * sum(map(len, inserts)), text


def test_edits_equal_a_search_of_all_repairs():
    rng = random.Random(1)
    codes = [r | f for r in range(4) for f in (0, MUST_GO, CUT_OFF)]
    for n in (0, 1, 1, 2, 2, 2, 3, 3, 3, 3, 3, 3):
        rows = bytes(rng.choice(codes) for _ in range(n))
        assert cheapest_edits(rows) == min(_every_repair(rows, 2 if n < 3 else 1)), rows


def _sorted_rows(rows):
    return sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0))


def test_report_and_repaired_rows(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"), (1, 4, "user", "More?"), (1, 4, "user", "More?"), (1, 5, "assistant", "cut off in"),
            (2, None, None, None), (3, 0, "system", "Be kind."), (3, 1, "assistant", "Sure."), (4, 0, "tool", "x.")]
    frame = spark.createDataFrame(rows, SCHEMA)
    got = {r.conv_id: r for r in repair_report(frame, spark.createDataFrame([(i,) for i in range(1, 6)], "conv_id long")).collect()}
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(got[1])[1:8] == (2, 0, 1, 1, 1, 7, "KKKDK")
    assert tuple(got[2])[1:] == (0, 1, 0, 0, 0, 4, "D", empty)
    assert tuple(got[3])[1:8] == (0, 0, 0, 0, 1, 3, "KIK")
    assert got[3].repaired_sha256 == hashlib.sha256(b"system:Be kind.\nuser:\nassistant:Sure.").hexdigest()
    assert tuple(got[4])[1:] == (0, 0, 0, 0, 0, 4, "D", empty) and tuple(got[5])[1:] == (0, 0, 0, 0, 0, 0, "", empty)
    turns = [tuple(r) for r in repaired_conversations(frame, repair_plans(frame)).orderBy("conv_id", "turn").collect()]
    assert turns[4:] == [(3, 0, "system", "Be kind."), (3, 1, "user", ""), (3, 2, "assistant", "Sure.")] and len(turns) == 7
    assert repair_report(frame.limit(0)).count() == 0


def _plain_nodes(conversations):
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    rows = []
    for node, own in members.items():
        below = [k for k in members if k[:len(node)] == node]
        ends = sorted(c for c in own if len(conversations[c]) == len(node))
        rows.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), sum(len(k) == len(node) + 1 for k in below),
                     sum(not any(len(o) > len(k) and o[:len(k)] == k for o in below) for k in below),
                     sum((len(members[k]) - 1) * len(k[-1][1].encode()) for k in below if k), hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("shard_turns", [3, 16_384])
def test_prefixes_equal_a_plain_tree(spark, shard_turns):
    rng = random.Random(shard_turns)
    conversations = {c: [(rng.choice("ua"), rng.choice(["", "é", "yes"])) for _ in range(rng.choice([0, 1, 2, 3, 5]))] for c in range(-3, 60)}
    rows = [(c, None if i == 0 else i, r, t or None) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(4)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert sorted(map(tuple, prefix_nodes(frame, ids, shard_turns).collect()), key=str) == sorted(_plain_nodes(conversations), key=str)
    assert prefix_nodes(frame.limit(0)).count() == 0
