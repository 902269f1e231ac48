"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A fingerprint is the bitwise majority of the hashes of a text's word shingles.
Two fingerprints link when at most ``max_bits`` of their 64 bits differ.

Finding the links:

1. Fingerprints are made distinct first, so exact copies cost one row.
2. The 64 bits are cut into ``blocks`` equal blocks.  Fingerprints that differ in
   ``max_bits`` bits agree on all blocks but ``max_bits``, so sorting by every
   choice of agreeing blocks brings each linked pair together at least once.  With
   eight blocks and two bits only 16 bits vary within a group, which bounds it.
3. Within a group, a table of distances to fixed reference fingerprints (pivots)
   discards pairs: distances to any pivot differ by no more than the distance of
   the pair.  Survivors are verified on the fingerprints themselves.
4. Links become components; a component is named by its smallest document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfx.llm.common import stored
from panelfx.llm.components import connected_components
from panelfx.sources.tables import read_table

HASH_SEED = 42
PIVOTS = np.random.default_rng(7).integers(0, 2**64, 12, dtype=np.uint64)
_CHUNK = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """64-bit majority fingerprint of the lower-cased (A-Z) words' shingles, as a signed long.

    Fewer words than a shingle count as one shingle; no word gives zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = zip(*(words[i:] for i in range(width)))
    pattern = b" ".join([b"%b"] * width)
    total = len(words) - width + 1
    ones = np.zeros(64, np.int64)
    for start in range(0, total, _CHUNK):
        n = min(_CHUNK, total - start)
        hashes = np.fromiter((xxhash.xxh64_intdigest(pattern % next(shingles), HASH_SEED) for _ in range(n)), "<u8", n)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, shingle_words: int, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with a long column ``name``; a null text counts as empty."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.withColumn(name, fingerprints(F.col(text).cast("binary")))


def _components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest reachable index of each of ``n`` items linked by ``a[i]``-``b[i]``."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def linked_in_groups(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (as a spanning forest) between fingerprints of equal key; rows are sorted by key.

    Pairs are compared one offset at a time, so memory stays linear in the rows.
    """
    n = len(keys)
    ends = np.searchsorted(keys, keys, side="right")
    rows = np.flatnonzero(ends - np.arange(n) > 1)
    table = np.stack([np.bitwise_count(prints ^ p) for p in PIVOTS]).astype(np.int8)
    left, right, offset = [], [], 1
    while len(rows):
        near, other = rows, rows + offset
        for distances in table:
            keep = np.abs(distances[near] - distances[other]) <= max_bits
            near, other = near[keep], other[keep]
        keep = np.bitwise_count(prints[near] ^ prints[other]) <= max_bits
        left.append(near[keep])
        right.append(other[keep])
        offset += 1
        rows = rows[ends[rows] - rows > offset]
    if not left:
        return prints[:0], prints[:0]
    root = _components(n, np.concatenate(left), np.concatenate(right))
    moved = np.flatnonzero(root != np.arange(n))
    return prints[moved], prints[root[moved]]


def fingerprint_links(prints: DataFrame, max_bits: int, blocks: int = 8) -> DataFrame:
    """Links ``a``-``b`` that connect all fingerprints at most ``max_bits`` bits apart.

    ``prints`` has one long column of distinct fingerprints.
    """
    width = 64 // blocks
    masks = []
    for free in combinations(range(blocks), max_bits):
        mask = (1 << 64) - 1
        for block in free:
            mask &= ~(((1 << width) - 1) << (block * width))
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    fp = F.col(prints.columns[0])
    keyed = prints.select(fp.alias("fp"), F.posexplode(F.array(*[fp.bitwiseAND(F.lit(m)) for m in masks])).alias("choice", "key"))
    keyed = keyed.select(F.xxhash64("choice", "key").alias("key"), "fp")
    grouped = keyed.repartition("key").sortWithinPartitions("key")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            prints = np.concatenate([prints, batch.column(1).to_numpy().view(np.uint64)])
            cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if cut:
                yield emit(keys[:cut], prints[:cut])
                keys, prints = keys[cut:], prints[cut:]
        if len(keys):
            yield emit(keys, prints)

    def emit(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        a, b = linked_in_groups(keys, prints, max_bits)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return grouped.mapInArrow(link, "a long, b long")


def near_duplicate_groups(docs: DataFrame, *, shingle_words: int = 3, max_bits: int = 2, key: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``fingerprint`` (long) and ``component_id``.

    ``component_id`` is the smallest ``key`` reachable over links.  Texts that are
    null, empty or blank share fingerprint zero and link like any other.
    """
    prints = stored(with_fingerprint(docs.select(key, text), shingle_words, text).select(key, "fingerprint"), "fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min(key).alias("first"))
    links = stored(fingerprint_links(classes.select("fingerprint"), max_bits).distinct(), "links")
    roots = connected_components(links)
    rooted = classes.join(roots, classes.fingerprint == roots.node, "left").select(
        F.col("fingerprint"), "first", F.coalesce("root", "fingerprint").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(named, "root").select(F.col("fingerprint").alias("_class"), "component_id")
    return prints.join(named, prints.fingerprint == named._class).select(key, "fingerprint", "component_id")


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, two bits."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
