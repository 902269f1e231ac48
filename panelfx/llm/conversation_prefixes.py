"""All beginnings that conversations share, as a tree.

A node is a distinct sequence of first turns; its members are the conversations that
begin with it.  Storing or encoding a shared beginning once saves the tokens of all
members but one.

Conversations are cut into shards of neighbouring ids.  In a shard, every turn at every
position has a bitmap of the conversations that hold it.  Walking down from the root,
the bitmap of a node intersected with the bitmaps of turns at the next position gives
its children and, by counting bits, their members; what is left over ends there.

Shards are merged exactly by a digest of each beginning.  Sums over subtrees need every
node once, though several shards may hold it: it counts in the shard of its smallest
member, which also holds everything above it.  So each shard adds up its own tree, and
the totals of a node are plain sums over the shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfx.llm.common import stored

# Turns after which a shard ends, with the conversation that they lie in.
SHARD_TURNS = 16_384

LOCAL = "shard long, node int, parent int, key binary, depth int, conv_id long, n_convs long, bytes long, inner int, ends string"
PARTIAL = "key binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"


def shard_nodes(conversations: list[tuple[int, list[tuple[bytes, int]]]]) -> Iterator[tuple]:
    """Nodes of one shard from the root down, as rows of ``LOCAL``.

    ``conversations`` lists ids in ascending order, each with its turns: a digest and the
    length of the text.
    """
    holders: dict[tuple[int, bytes], int] = {}
    for i, (_, turns) in enumerate(conversations):
        for place, (turn, _) in enumerate(turns):
            holders[place, turn] = holders.get((place, turn), 0) | 1 << i
    shard, node = conversations[0][0], 0
    open_nodes = [((1 << len(conversations)) - 1, -1, b"", 0, 0)]
    while open_nodes:
        members, parent, key, depth, size = open_nodes.pop()
        left, ends, inner = members, [], 0
        while left:
            i = (left & -left).bit_length() - 1
            conv_id, turns = conversations[i]
            if len(turns) == depth:
                ends.append(str(conv_id))
                left ^= 1 << i
            else:
                turn, length = turns[depth]
                child = members & holders[depth, turn]
                open_nodes.append((child, node, hashlib.md5(key + turn).digest(), depth + 1, length))
                left &= ~child
                inner = 1
        first = conversations[(members & -members).bit_length() - 1][0]
        yield shard, node, parent, key, depth, first, members.bit_count(), size, inner, ",".join(ends)
        node += 1


def _batches(rows: Iterator[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "string": pa.string()}
    fields = [c.split() for c in schema.split(", ")]
    out: list[tuple] = []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], kinds[t]) for i, (_, t) in enumerate(fields)], [n for n, _ in fields])

    for row in rows:
        out.append(row)
        if len(out) == 10_000:
            yield batch()
            out.clear()
    yield batch()


def _local_nodes(batches: Iterator[pa.RecordBatch], shard_turns: int) -> Iterator[pa.RecordBatch]:
    """Cuts a task's sorted turns into shards of whole conversations and lists their nodes."""

    def nodes() -> Iterator[tuple]:
        shard: list[tuple[int, list]] = []
        size = 0
        for batch in batches:
            for conv_id, turn, length in zip(*[c.to_pylist() for c in batch.columns]):
                if not shard or shard[-1][0] != conv_id:
                    if size >= shard_turns:
                        yield from shard_nodes(shard)
                        shard, size = [], 0
                    shard.append((conv_id, []))
                size += 1
                if turn is not None:
                    shard[-1][1].append((turn, length))
        if shard:
            yield from shard_nodes(shard)

    return _batches(nodes(), LOCAL)


def _partial_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up each shard's tree from the leaves; a task gets whole shards, their nodes in order."""

    def totals(rows: list[tuple]) -> Iterator[tuple]:
        children, leaves, saved = ([0] * len(rows) for _ in range(3))
        for i in range(len(rows) - 1, -1, -1):
            _, _, parent, key, depth, conv_id, n_convs, size, first, continued = rows[i]
            owned = conv_id == first
            leaves[i] += owned and not continued
            saved[i] += (n_convs - owned) * size
            if parent >= 0:
                children[parent] += owned
                leaves[parent] += leaves[i]
                saved[parent] += saved[i]
            yield key, depth, first, rows[parent][8] if parent >= 0 else None, n_convs, children[i], leaves[i], saved[i]

    def shards() -> Iterator[tuple]:
        rows: list[tuple] = []
        for batch in batches:
            for row in zip(*[c.to_pylist() for c in batch.columns]):
                if rows and rows[0][0] != row[0]:
                    yield from totals(rows)
                    rows = []
                rows.append(row)
        if rows:
            yield from totals(rows)

    return _batches(shards(), PARTIAL)


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes the ends of each node, which come in order of their shards, without holding them."""

    def digests() -> Iterator[tuple]:
        key, digest = None, None
        for batch in batches:
            for k, ends in zip(*[c.to_pylist() for c in batch.columns]):
                if k != key:
                    if digest:
                        yield key, digest.hexdigest()
                    key, digest = k, hashlib.sha256(ends.encode())
                else:
                    digest.update(f",{ends}".encode())
        if digest:
            yield key, digest.hexdigest()

    return _batches(digests(), "key binary, ends_sha256 string")


def prefix_nodes(conversations: DataFrame, conv_ids: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct beginning, from the empty one (``depth`` 0) down.

    ``conv_id`` is the smallest member and ``parent_conv_id`` that of the beginning one
    turn shorter; ``n_convs`` counts members, ``n_children`` beginnings one turn longer,
    ``n_leaves`` those in the subtree that nothing continues.  ``saved_tokens`` adds up,
    over the subtree, the bytes of each last text for all members but one.
    ``ends_sha256`` is a digest of the ids that end there, in ascending order.

    Turns are ordered by ``turn``, nulls first, then role and text; null roles and texts
    count as empty.  ``conv_ids`` (column ``conv_id``) can name conversations without turns.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    turns = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), digest.alias("digest"), F.octet_length(text).cast("long").alias("length"))
    if conv_ids is not None:
        marks = [F.lit(None).cast(turns.schema[c].dataType).alias(c) for c in ("turn", "digest", "length")]
        turns = turns.union(conv_ids.select("conv_id").distinct().select("conv_id", *marks))
    order = turns.repartitionByRange("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "digest")
    local = stored(order.select("conv_id", "digest", "length").mapInArrow(lambda b: _local_nodes(b, shard_turns), LOCAL), "prefix-shards")
    merged = local.groupBy("key").agg(F.min("conv_id").alias("first"), F.max("inner").alias("continued"))
    shards = local.join(merged, "key").select("shard", "node", "parent", "key", "depth", "conv_id", "n_convs", "bytes", "first", "continued")
    partial = shards.repartition("shard").sortWithinPartitions("shard", "node").mapInArrow(_partial_totals, PARTIAL)
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    nodes = partial.groupBy("key").agg(F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent_conv_id").alias("parent_conv_id"), *sums)
    ends = local.where("ends <> ''").select("key", "shard", "ends").repartition("key").sortWithinPartitions("key", "shard").select("key", "ends") \
        .mapInArrow(_end_digests, "key binary, ends_sha256 string")
    return nodes.join(ends, "key", "left").select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                                                  F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
