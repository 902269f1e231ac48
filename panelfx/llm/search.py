"""Exact top-k search by BM25 with block-max WAND.

Documents are indexed in shards: for each term, its postings, cut into blocks of
neighbouring documents with the largest term weight of each block.  A query's rare terms come
first, by what they can add at most for each posting read.  The pivot is the list from
which on all that is left cannot reach the k-th best score so far: a document that
occurs only there is never looked at.  Frequent terms are added last, and only where
the block maxima still let a document reach that score.  The bar stays with the query
from shard to shard.  A shard is searched for many queries at once.  Weights use
document frequencies and lengths of the whole collection, so results of shards merge exactly.

Terms are 64-bit hashes of lower-cased words.  Queries are taken in blocks of
bounded size, each against all shards.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelfx.llm.common import stored
from panelfx.sources.tables import read_table

K1, B = 1.2, 0.75
SHARD_DOCUMENTS, SHARD_POSTINGS = 8192, 2_000_000
BLOCK, BLOCKS_AT_ONCE = 64, 16
# Terms in more than one of this many documents are frequent.
FREQUENT = 16
QUERIES_AT_ONCE, POSTINGS_AT_ONCE = 128, 2_000_000
DECIMALS = 6
TIE = 10.0 ** -DECIMALS
QUERY_BLOCK_TERMS = 400_000
MAX_CACHED_WORDS = 300_000
_EDGE = re.compile(r"^[\W_]+|[\W_]+$")
_INDEX = "keys binary, lengths binary, terms binary, ends binary, documents binary, counts binary"

Best = list[tuple[float, int]]


class _Terms:
    """Distinct terms of a text with their counts."""

    def __init__(self) -> None:
        self.known: dict[str, int] = {}

    def of(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        chunks = Counter((text or "").split())
        if len(self.known) > MAX_CACHED_WORDS:
            self.known.clear()
        for chunk in set(chunks).difference(self.known):
            # Most words are bare, or end in one mark.
            word = (chunk if chunk.isalnum() else chunk[:-1] if chunk[:-1].isalnum() else _EDGE.sub("", chunk)).lower()
            self.known[chunk] = xxhash.xxh3_64_intdigest(word) | 1 if word else 0
        terms = np.fromiter(map(self.known.__getitem__, chunks), np.uint64, len(chunks))
        counts = np.fromiter(chunks.values(), np.int64, len(chunks))
        own, at = np.unique(terms[terms > 0], return_inverse=True)
        return own, np.bincount(at, counts[terms > 0], len(own)).astype(np.int32)


def build_shards(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Inverted index of ``docs``, one row per shard, built where the texts are read."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, found, keys = _Terms(), [], []

        def shard() -> pa.RecordBatch:
            """Documents are ordered by their most frequent term and length, which keeps block maxima low."""
            top = [int(t[c.argmax()]) if len(t) else 0 for t, c in found]
            order = sorted(range(len(found)), key=lambda i: (top[i], len(found[i][0])))
            found[:], keys[:] = [found[i] for i in order], [keys[i] for i in order]
            names = np.concatenate([t for t, _ in found])
            counts = np.concatenate([c for _, c in found])
            where = np.repeat(np.arange(len(found), dtype=np.int32), [len(t) for t, _ in found])
            order = np.argsort(names, kind="stable")
            own, sizes = np.unique(names[order], return_counts=True)
            lengths = np.array([c.sum() for _, c in found], np.int64)
            columns = [np.array(keys, np.int64), lengths, own, np.cumsum(sizes, dtype=np.int64),
                       where[order].astype(np.uint16), counts[order].astype(np.min_scalar_type(counts.max(initial=0)))]
            return pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in columns],
                                              ["keys", "lengths", "terms", "ends", "documents", "counts"])

        size = 0
        for batch in batches:
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                keys.append(name)
                found.append(terms.of(value.as_py()))
                size += len(found[-1][0])
                if len(keys) == SHARD_DOCUMENTS or size > SHARD_POSTINGS:
                    yield shard()
                    found, keys, size = [], [], 0
        if keys:
            yield shard()

    return docs.select(F.col(key).cast("long"), text).where(F.col(key).isNotNull()).mapInArrow(index, _INDEX)


def document_frequencies(shards: DataFrame) -> DataFrame:
    """Number of documents per ``term`` over all shards."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for terms, ends in zip(batch.column(0), batch.column(1)):
                n = np.diff(np.frombuffer(ends.as_py(), np.int64), prepend=0)
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(terms.as_py(), np.int64)), pa.array(n)], ["term", "n"])

    return shards.select("terms", "ends").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))


def query_terms(queries: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows ``query_id, term, count`` for each query text."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = _Terms()
        for batch in batches:
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                own, counts = terms.of(value.as_py())
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(own), pa.int64()), pa.array(own.view(np.int64)),
                                                  pa.array(counts)], ["query_id", "term", "count"])

    return queries.select(F.col(key).cast("long"), text).where(F.col(key).isNotNull()).mapInArrow(split, "query_id long, term long, count int")


def _ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions of the given ranges, and the range each belongs to."""
    sizes = ends - starts
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(owner)) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes), owner


class Shard:
    """One shard ready for search.

    A rare term has postings and one maximum.  A frequent one has a row with its weight in
    every document, so that many queries can add it at once, and a maximum per block.
    """

    def __init__(self, row: list[bytes], mean_length: float):
        self.keys, lengths = np.frombuffer(row[0], np.int64), np.frombuffer(row[1], np.int64)
        self.terms, ends = np.frombuffer(row[2], np.uint64), np.frombuffer(row[3], np.int64)
        self.documents = np.frombuffer(row[4], np.uint16)
        counts = np.frombuffer(row[5], f"u{len(row[5]) // len(self.documents)}")
        self.weights = (K1 * (1 - B + B * lengths / mean_length))[self.documents]
        self.weights += counts
        np.divide(counts * (K1 + 1), self.weights, out=self.weights)
        self.first = np.concatenate([[0], ends])
        self.sizes = np.diff(self.first)
        self.list_max = np.maximum.reduceat(self.weights, self.first[:-1])
        frequent = np.flatnonzero(self.sizes * FREQUENT > len(self.keys))
        self.row = np.full(len(self.terms), -1, np.int32)
        self.row[frequent] = np.arange(len(frequent))
        self.blocks = -(-len(self.keys) // BLOCK)
        self.rows = np.zeros((len(frequent), self.blocks * BLOCK))
        for i, term in enumerate(frequent.tolist()):
            own = slice(self.first[term], self.first[term + 1])
            self.rows[i, self.documents[own]] = self.weights[own]
        self.block_max = self.rows.reshape(len(frequent), self.blocks, BLOCK).max(axis=2)

    def _sums(self, query: np.ndarray, at: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
        """What the postings of rare terms add to the score of each of ``n`` queries and each document."""
        width = self.blocks * BLOCK
        places, owner = _ranges(self.first[at], self.first[at + 1])
        cells = (query * width)[owner]
        cells += self.documents[places]
        return np.bincount(cells, weights[owner] * self.weights[places], n * width).reshape(n, width)

    def search(self, query: np.ndarray, at: np.ndarray, weights: np.ndarray, k: int, best: list[Best]) -> list[Best]:
        """The ``k`` best (-score, key) of each query among its ``best`` and this shard.

        ``query``, ``at`` and ``weights`` tell each query term's query, place in this shard and weight.
        """
        n = len(best)
        bar = np.array([-b[-1][0] - 2 * TIE if len(b) == k else 0.0 for b in best])
        row = self.row[at]
        frequent = row >= 0
        factors = np.zeros((n, len(self.rows)))
        factors[query[frequent], row[frequent]] = weights[frequent]
        bound = factors @ self.block_max
        most = bound.max(axis=1)

        query, at, weights = query[~frequent], at[~frequent], weights[~frequent]
        gain = weights * self.list_max[at]
        order = np.lexsort((-gain / self.sizes[at], query))
        query, at, weights, gain = query[order], at[order], weights[order], gain[order]
        left = np.append(np.cumsum(gain[::-1])[::-1], 0.0)
        left = left[:-1] - left[np.searchsorted(query, query, "right")]
        # The pivot: documents that occur only in later lists cannot reach the bar.
        later = left + most[query] < bar[query]
        scores = self._sums(query[~later], at[~later], weights[~later], n)
        if later.any():
            reach = scores.max(axis=1) + np.bincount(query[later], gain[later], n) + most
            later &= (reach >= bar)[query]
            scores += self._sums(query[later], at[later], weights[later], n)

        open_blocks = scores.reshape(n, self.blocks, BLOCK).max(axis=2) + bound >= bar[:, None]
        for start in range(0, self.blocks, BLOCKS_AT_ONCE):
            some = np.flatnonzero(open_blocks[:, start:start + BLOCKS_AT_ONCE].any(axis=1))
            if len(some):
                documents = slice(start * BLOCK, (start + BLOCKS_AT_ONCE) * BLOCK)
                scores[some, documents] += factors[some] @ self.rows[:, documents]

        found = scores >= np.maximum(bar, TIE * TIE)[:, None]
        for q in np.flatnonzero(found.any(axis=1)).tolist():
            own = np.flatnonzero(found[q])
            total = scores[q, own]
            if len(own) > k:
                enough = total >= np.partition(total, -k)[-k] - 2 * TIE
                own, total = own[enough], total[enough]
            best[q] = sorted(best[q] + list(zip((-np.round(total, DECIMALS)).tolist(), self.keys[own].tolist())))[:k]
        return best


class QueryBlock:
    """Queries of one block: their terms and weights, one after the other."""

    def __init__(self, names: np.ndarray, terms: np.ndarray, weights: np.ndarray):
        order = np.lexsort((terms, names))
        self.names, self.query = np.unique(names[order], return_inverse=True)
        self.terms, self.term = np.unique(terms[order], return_inverse=True)
        self.weights = weights[order]

    def search(self, shard: Shard, k: int, best: list[Best]) -> None:
        """Update the ``k`` best documents of every query with those of ``shard``."""
        place = np.minimum(np.searchsorted(shard.terms, self.terms), len(shard.terms) - 1)
        place[shard.terms[place] != self.terms] = -1
        at = place[self.term]
        here = at >= 0
        query, at, weights = self.query[here], at[here], self.weights[here]
        # Queries are taken together as far as their postings allow.
        load = np.cumsum(np.bincount(query, np.where(shard.row[at] < 0, shard.sizes[at], 0), len(best)))
        start = 0
        while start < len(best):
            fits = int(np.searchsorted(load, (load[start - 1] if start else 0) + POSTINGS_AT_ONCE, "right"))
            end = min(max(fits, start + 1), start + QUERIES_AT_ONCE)
            own = slice(*np.searchsorted(query, [start, end]))
            best[start:end] = shard.search(query[own] - start, at[own], weights[own], k, best[start:end])
            start = end


def top_k(docs: DataFrame, queries: DataFrame, k: int = 10, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The ``k`` documents that match each query best: ``query_id, rank, doc_id, score``.

    Scores equal to six decimals are ordered by key.  Documents without a common word never
    match, so a query may have fewer rows; an empty or null one has none.
    """
    spark = docs.sparkSession
    shards = stored(build_shards(docs, key, text), "shards")
    lengths = shards.select((F.length("keys") / 8).alias("n"), "lengths").mapInArrow(_total_length, "n long, words long")
    n, words = lengths.agg(F.sum("n"), F.sum("words")).first()
    found = stored(query_terms(queries, key, text), "query-terms")
    df = document_frequencies(shards).join(found.select("term").distinct(), "term", "left_semi")
    idf = F.log1p((F.lit(n or 0) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    weighted = found.join(df, "term").select("query_id", "term", (F.col("count") * idf).alias("weight"))
    blocks = 1 + found.count() // QUERY_BLOCK_TERMS
    weighted = stored(weighted.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks))), "query-weights")
    parts = []
    for block in range(blocks):
        table = weighted.where(F.col("block") == block).select("query_id", "term", "weight").toPandas()
        parts.append(stored(_search_block(spark, shards, table, (words or 0) / (n or 1), k), "matches"))
    matches = parts[0]
    for part in parts[1:]:
        matches = matches.union(part)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    return matches.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")


def _total_length(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [int(np.frombuffer(v.as_py(), np.int64).sum()) for v in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(words, pa.int64())], ["n", "words"])


def _search_block(spark: SparkSession, shards: DataFrame, table: pd.DataFrame, mean_length: float, k: int) -> DataFrame:
    """Each task's ``k`` best documents for every query of one block."""
    shared = spark.sparkContext.broadcast(QueryBlock(
        table["query_id"].to_numpy(np.int64), table["term"].to_numpy(np.int64).view(np.uint64), table["weight"].to_numpy(float)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        best: list[Best] = [[] for _ in queries.names]
        for batch in batches:
            for i in range(batch.num_rows):
                queries.search(Shard([c[i].as_py() for c in batch.columns], mean_length), k, best)
        columns = [[n for n, b in zip(queries.names.tolist(), best) for _ in b], [d for b in best for _, d in b], [-s for b in best for s, _ in b]]
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                                          pa.array(columns[2], pa.float64())], ["query_id", "doc_id", "score"])

    return shards.where("length(terms) > 0").mapInArrow(search, "query_id long, doc_id long, score double")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches among all documents for every document whose id is divisible by 100."""
    docs = read_table(spark, data_dir, "documents")
    return top_k(docs, docs.where(F.col("doc_id") % 100 == 0))
