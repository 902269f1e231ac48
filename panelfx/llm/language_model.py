"""Score documents by cross-entropy difference between two n-gram models.

A target model and a background model are both word-pair models with the same
vocabulary, counting and smoothing.  A document's score is the mean, over its
words, of the target model's loss minus the background model's: the lower, the
more it resembles the target texts.

The vocabulary is every word of the documents, and both models count every
document.  Texts are read once and kept in blocks, as places in a block's own list
of words.  A block sends each of its different pairs once to the group that counts
it, and gets back the pair's count over all blocks in the same order, so no pair
travels with every document that has it.  Words and pairs are told apart by 64-bit
hashes.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfx.llm.common import stored
from panelfx.session import workspace
from panelfx.sources.sinks import save_bucketed
from panelfx.sources.tables import read_table

DISCOUNT = 0.75
MAX_CACHED_WORDS = 400_000
BLOCK_WORDS = 500_000
GROUP_HASHES = 1_000_000
OTHER, START = 0, 1
_EDGE = re.compile(r"^[\W_]+|[\W_]+$")
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _bare(chunk: str) -> str:
    # Most words are bare, or end in one mark.
    return (chunk if chunk.isalnum() else chunk[:-1] if chunk[:-1].isalnum() else _EDGE.sub("", chunk)).lower()


def most_frequent_words(docs: DataFrame, size: int, text: str = "text") -> list[str]:
    """The ``size`` most frequent words of all ``docs``; equal counts are ordered by the word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def bare() -> pa.RecordBatch:
            words: Counter = Counter()
            for chunk, n in found.items():
                words[_bare(chunk)] += n
            return pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())], ["word", "n"])

        found: Counter = Counter()
        for batch in batches:
            for value in batch.column(0):
                found.update(value.as_py().split())
                if len(found) > MAX_CACHED_WORDS:
                    yield bare()
                    found.clear()
        yield bare()

    counts = docs.where(F.col(text).isNotNull()).select(text).mapInArrow(count, "word string, n long")
    top = counts.where("word <> ''").groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(size)
    return [r.word for r in top.collect()]


def _word_id(word: str) -> int:
    return int.from_bytes(blake2b(word.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


class _Encoder:
    """Turns texts into word ids; with ``words``, every other word is ``OTHER``."""

    def __init__(self, words: frozenset[str] | None):
        self.words = words
        self.known: dict[str, int | None] = {}

    def _id(self, chunk: str) -> int | None:
        word = _bare(chunk)
        if not word:
            return None
        return _word_id(word) if self.words is None or word in self.words else OTHER

    def ids(self, text: str | None) -> np.ndarray:
        chunks = (text or "").split()
        if len(self.known) > MAX_CACHED_WORDS:
            self.known.clear()
        for chunk in set(chunks).difference(self.known):
            self.known[chunk] = self._id(chunk)
        return np.array([i for i in map(self.known.__getitem__, chunks) if i is not None], np.int64).view(np.uint64)


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers in few bytes: small ones compress well once the bytes of equal weight stand together."""
    data = values.reshape(-1, 1).view(np.uint8).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _unpacked(packed: bytes, kind: type) -> np.ndarray:
    data = np.frombuffer(pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd"), np.uint8)
    return np.ascontiguousarray(data.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _packed_hashes(ordered: np.ndarray) -> bytes:
    return _packed(np.diff(ordered, prepend=np.uint64(0)))


def _unpacked_hashes(packed: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(packed, np.uint64), dtype=np.uint64)


def text_blocks(docs: DataFrame, key: str = "doc_id", text: str = "text", words: frozenset[str] | None = None) -> DataFrame:
    """Store all ``docs`` in blocks of about ``BLOCK_WORDS`` words.

    A block has its documents' ``keys`` and numbers of words (``sizes``), its different
    ``words`` in order, with ``START``, and every text's words as ``places`` in that list.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block() -> pa.RecordBatch:
            own, places = np.unique(np.concatenate([np.array([START], np.uint64), *texts]), return_inverse=True)
            sizes = np.array([len(t) for t in texts], np.int32)
            return pa.RecordBatch.from_pylist([{"block": first, "keys": keys, "n_words": len(places) - 1, "sizes": _packed(sizes),
                                                "words": _packed_hashes(own), "places": _packed(places[1:].astype(np.int32))}], schema)

        schema = pa.schema({"block": pa.int64(), "keys": pa.list_(pa.int64()), "n_words": pa.int64(), "sizes": pa.binary(), "words": pa.binary(),
                            "places": pa.binary()})
        encoder, first, keys, texts, size = _Encoder(words), None, [], [], 0
        for batch in batches:
            for row, own_key, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                first = row if first is None else first
                keys.append(own_key)
                texts.append(encoder.ids(value.as_py()))
                size += len(texts[-1]) + 1
                if size > BLOCK_WORDS:
                    yield block()
                    first, keys, texts, size = None, [], [], 0
        if texts:
            yield block()

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return _by_block(rows.mapInArrow(encode, "block long, keys array<long>, n_words long, sizes binary, words binary, places binary"), "text-blocks")


def _by_block(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` so that joins on ``block`` need no shuffle."""
    spark = df.sparkSession
    return save_bucketed(df, workspace(spark, name), "block", int(spark.conf.get("spark.sql.shuffle.partitions")))


class _Pairs:
    """The pairs of neighbouring words in a block's texts; the first word of a text follows ``START``."""

    def __init__(self, block: pa.Table):
        self.id = block["block"][0].as_py()
        self.words = _unpacked_hashes(block["words"][0].as_py())
        self.sizes, self.word = (_unpacked(block[c][0].as_py(), np.int32) for c in ("sizes", "places"))
        self.before = np.roll(self.word, 1)
        self.before[(np.cumsum(self.sizes) - self.sizes)[self.sizes > 0]] = np.searchsorted(self.words, np.uint64(START))
        mixed = self.words * _MIX
        mixed = (mixed ^ (mixed >> np.uint64(32))) * _MIX
        # Different pairs in the order of their hashes, where each is first, and which of them stands at each word.
        self.different, self.first, self.pair = np.unique(mixed[self.before] + self.words[self.word], return_index=True, return_inverse=True)
        is_target = np.zeros(len(self.sizes), bool)
        is_target[block["targets"][0].as_py() or []] = True
        self.in_target = np.repeat(is_target, self.sizes)

    def counts(self, places: np.ndarray, size: int) -> list[np.ndarray]:
        """How many words of the target texts, and of all texts, have each of ``size`` places."""
        return [np.bincount(places[self.in_target], minlength=size), np.bincount(places, minlength=size)]


def _summed(blocks: DataFrame, counted: Callable[[pa.Table], tuple[int, np.ndarray, list[np.ndarray]]], n_words: int, name: str) -> DataFrame:
    """Add up counts of the same hashes over all blocks.

    ``counted`` gives a block's id, its different hashes in order, and some counts for each.
    They are dealt by ranges of hashes.  The sums return to every block in the order
    of its hashes, as ``name``; read them with ``_sums``.  After the sums comes a row that is
    1 for one of the blocks that share a hash.
    """
    parts = n_words // GROUP_HASHES + 1
    edges = np.array([i * 2**64 // parts for i in range(1, parts)], np.uint64)

    def send(block: pa.Table) -> pa.Table:
        own, hashes, counts = counted(block)
        ends = [0, *np.searchsorted(hashes, edges).tolist(), len(hashes)]
        table = np.array(counts, np.int32)
        rows = [(part, own, _packed_hashes(hashes[a:b]), _packed(table[:, a:b])) for part, (a, b) in enumerate(pairwise(ends)) if a < b]
        return pa.Table.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(sent_types)], ["part", "block", "hashes", "counts"])

    def add(sent: pa.Table) -> pa.Table:
        hashes = [_unpacked_hashes(x) for x in sent["hashes"].to_pylist()]
        counts = np.concatenate([_unpacked(x, np.int32).reshape(-1, len(h)) for x, h in zip(sent["counts"].to_pylist(), hashes)], axis=1)
        _, first, place = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
        sums = np.zeros((len(counts) + 1, len(place)), np.int64)
        for total, count in zip(sums, counts):
            total[:] = np.bincount(place, count).astype(np.int64)[place]
        sums[-1, first] = 1
        ends = np.cumsum([0, *map(len, hashes)]).tolist()
        return pa.table([sent["block"], sent["part"], pa.array([_packed(sums[:, a:b]) for a, b in pairwise(ends)], pa.binary())], ["block", "part", "sums"])

    sent_types = [pa.int32(), pa.int64(), pa.binary(), pa.binary()]
    sent = blocks.groupBy("block").applyInArrow(send, "part int, block long, hashes binary, counts binary")
    added = _by_block(sent.groupBy("part").applyInArrow(add, "block long, part int, sums binary"), name)
    return added.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("part", "sums")))["sums"].alias(name))


def _sums(block: pa.Table, name: str, rows: int) -> np.ndarray:
    parts = block[name][0].as_py() or []
    return np.concatenate([np.zeros((rows, 0), np.int64), *[_unpacked(x, np.int64).reshape(rows, -1) for x in parts]], axis=1)


def pair_counts(blocks: DataFrame, n_words: int) -> DataFrame:
    """How often each pair of a block occurs in the target texts and in all texts of all blocks."""

    def count(block: pa.Table) -> tuple[int, np.ndarray, list[np.ndarray]]:
        own = _Pairs(block)
        return own.id, own.different, own.counts(own.pair, len(own.different))

    return _summed(blocks, count, n_words, "pair_counts")


def word_counts(blocks: DataFrame, n_words: int) -> DataFrame:
    """Counts over all blocks for each word of a block, first in the target texts and then in all.

    They are how often the word occurs, how many words follow it, and how many
    different ones.  ``blocks`` have their pair counts.
    """

    def count(block: pa.Table) -> tuple[int, np.ndarray, list[np.ndarray]]:
        own = _Pairs(block)
        size = len(own.words)
        target, _, new = _sums(block, "pair_counts", 3)
        before = own.before[own.first]
        kinds = [np.bincount(before[(new > 0) & (n > 0)], minlength=size) for n in (target, new)]
        return own.id, own.words, [*own.counts(own.word, size), *own.counts(own.before, size), *kinds]

    return _summed(blocks, count, n_words, "word_counts")


def cross_entropy_difference(docs: DataFrame, target_keys: DataFrame, *, size: int | None = None, key: str = "doc_id",
                             text: str = "text") -> DataFrame:
    """``key``, ``n_words`` and ``score`` of every document; the score is null without a word.

    ``target_keys`` names the target documents (one column).  They count in the
    background too, like every document.  With ``size``, only the ``size - 1`` most
    frequent words are told apart.

    Discounted pair counts are backed by single-word frequencies, which are
    smoothed over ``size`` words, or over all that occur.
    """
    words = None if size is None else frozenset(most_frequent_words(docs, size - 1, text))
    blocks = text_blocks(docs, key, text, words)
    target = target_keys.select(F.col(target_keys.columns[0]).cast("long").alias("key"))
    found = blocks.select("block", F.posexplode("keys").alias("place", "key")).join(target, "key", "left_semi")
    blocks = blocks.join(stored(found.groupBy("block").agg(F.collect_list("place").alias("targets")), "target-texts"), "block", "left")

    n_words = blocks.agg(F.sum("n_words")).first()[0] or 0
    counted = blocks.join(pair_counts(blocks, n_words), "block", "left")
    counted = counted.join(word_counts(counted, n_words), "block")

    def own_totals(block: pa.Table) -> pa.Table:
        of_words = _sums(block, "word_counts", 7)
        first = of_words[:, (of_words[-1] > 0) & (of_words[1] > 0)]
        return pa.table({"target": [first[0].sum()], "background": [first[1].sum()], "words": [first.shape[1]]})

    totals = counted.select("block", "word_counts").groupBy("block").applyInArrow(own_totals, "target long, background long, words long")
    of_target, of_all, different = (n or 0 for n in totals.agg(F.sum("target"), F.sum("background"), F.sum("words")).first())

    def score(block: pa.Table) -> pa.Table:
        own = _Pairs(block)
        before, word = own.before[own.first], own.word[own.first]
        pairs, of_words = _sums(block, "pair_counts", 3), _sums(block, "word_counts", 7)

        def log_probability(kind: int, total: int) -> np.ndarray:
            single, after, kinds = of_words[kind:6:2]
            share = (single[word] + 1) / (total + (size or different))
            backed = np.maximum(pairs[kind] - DISCOUNT, 0) + DISCOUNT * kinds[before] * share
            return np.log(np.where(after[before] > 0, backed / np.maximum(after[before], 1), share))

        difference = (log_probability(1, of_all) - log_probability(0, of_target)).astype(np.float32)
        document = np.repeat(np.arange(len(own.sizes)), own.sizes)
        sums = np.bincount(document, difference[own.pair], len(own.sizes))
        scores = pa.array(sums / np.maximum(own.sizes, 1), mask=own.sizes == 0)
        return pa.table([pa.array(block["keys"][0].as_py(), pa.int64()), pa.array(own.sizes.astype(np.int64)), scores], ["key", "n_words", "score"])

    scored = counted.groupBy("block").applyInArrow(score, "key long, n_words long, score double")
    return scored.select(F.col("key").alias(key), "n_words", "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every document against those labelled as good quality."""
    good = read_table(spark, data_dir, "labels").where("quality = 1").select("doc_id")
    return cross_entropy_difference(read_table(spark, data_dir, "documents"), good)
