"""Toxicity by classifier chains.

Categories are predicted one after the other.  Each link of the chain is a
logistic regression on the text's words and on the probabilities of the
categories before it.  For training, those earlier probabilities come from
models that did not see the row (out-of-fold), so a link learns how far it can
trust them.

Words are chosen and models fitted on a bounded sample of labelled documents;
every document is scored, whole, in one pass without a shuffle.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfx.llm.common import stored
from panelfx.sources.tables import read_table

WORD = re.compile(r"[^\W\d_]+")
FOLDS = 3
MAX_LABELLED_ROWS = 16_000
MAX_WORDS = 2_000
MIN_DOCUMENTS = 4

# Seed words that split the labelled toxic documents into kinds of toxicity.
INSULT_WORDS = ["clown", "idiot", "loser", "moron", "scum", "stupid"]
CONTEMPT_WORDS = ["disgusting", "pathetic", "trash", "worthless"]


@dataclass(frozen=True)
class ToxicityChain:
    """Fitted chain: word index, and per category its weights (words, earlier categories, constant).

    ``cuts`` are the probabilities from which a category counts as present; they
    make the fewest errors on held-out rows.
    """

    words: dict[str, int]
    categories: tuple[str, ...]
    weights: tuple[np.ndarray, ...]
    cuts: tuple[float, ...]


@dataclass(frozen=True)
class Sparse:
    """Word features of some documents as (row, column, value) triples."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_rows: int

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)

    def transposed_dot(self, residual: np.ndarray, n_columns: int) -> np.ndarray:
        return np.bincount(self.columns, self.values * residual[self.rows], n_columns)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -35, 35)))


def _predict(x: Sparse, earlier: np.ndarray, weights: np.ndarray) -> np.ndarray:
    k = earlier.shape[1]
    n = len(weights) - k - 1
    return _sigmoid(x.dot(weights[:n]) + earlier @ weights[n:n + k] + weights[-1])


def _fit(x: Sparse, earlier: np.ndarray, y: np.ndarray, use: np.ndarray, n_words: int, penalty: float = 0.3,
         steps: int = 400) -> np.ndarray:
    """Penalised logistic regression on the rows marked in ``use``, by accelerated gradient steps."""
    k = earlier.shape[1]
    dense = np.column_stack([earlier, np.ones(len(y))])

    def back(r: np.ndarray) -> np.ndarray:
        return np.concatenate([x.transposed_dot(r, n_words), r @ dense])

    def forward(w: np.ndarray) -> np.ndarray:
        return x.dot(w[:n_words]) + dense @ w[n_words:]

    probe = np.ones(n_words + k + 1)
    for _ in range(20):
        probe = back(forward(probe) * use)
        size = np.linalg.norm(probe) or 1.0
        probe = probe / size
    rate = 1 / (0.3 * size + penalty)
    shrink = np.append(np.full(n_words + k, penalty), 0.0)
    w = ahead = np.zeros(n_words + k + 1)
    for t in range(steps):
        step = ahead - rate * (back((_sigmoid(forward(ahead)) - y) * use) + shrink * ahead)
        ahead = step + t / (t + 3) * (step - w)
        w = step
    return w


def _best_cut(p: np.ndarray, y: np.ndarray) -> float:
    """The probability that separates the classes with the fewest errors, in the middle of the best range."""
    order = np.argsort(p)
    p, y = np.concatenate([[0.0], p[order], [1.0]]), y[order]
    errors = np.concatenate([[0], np.cumsum(y)]) + np.concatenate([np.cumsum((1 - y)[::-1])[::-1], [0]])
    errors = np.where(np.diff(p) > 0, errors, np.inf)
    best = np.flatnonzero(errors == errors.min())
    widest = best[np.argmax(p[best + 1] - p[best])]
    return float(p[widest] + p[widest + 1]) / 2


def fit_chain(x: Sparse, labels: np.ndarray, folds: np.ndarray, words: Sequence[str], categories: Sequence[str]) -> ToxicityChain:
    """Fit one link per category (column of ``labels``), feeding it the out-of-fold probabilities of those before."""
    earlier, weights, cuts = np.zeros((len(labels), 0)), [], []
    for c in range(len(categories)):
        y = labels[:, c].astype(float)
        weights.append(_fit(x, earlier, y, np.ones(len(y)), len(words)))
        held_out = np.zeros(len(y))
        for fold in range(FOLDS):
            out = folds == fold
            held_out[out] = _predict(x, earlier, _fit(x, earlier, y, (~out).astype(float), len(words)))[out]
        cuts.append(_best_cut(held_out, y))
        earlier = np.column_stack([earlier, held_out])
    return ToxicityChain({w: i for i, w in enumerate(words)}, tuple(categories), tuple(weights), tuple(cuts))


def _features(texts: Sequence[str | None], words: dict[str, int]) -> Sparse:
    rows, columns, values = [], [], []
    for i, text in enumerate(texts):
        found = Counter(filter(words.__contains__, WORD.findall((text or "").lower())))
        rows += [i] * len(found)
        columns += map(words.__getitem__, found)
        values += found.values()
    return Sparse(np.array(rows, int), np.array(columns, int), np.log1p(np.array(values, float)), len(texts))


def train_toxicity_chain(examples: DataFrame, categories: Sequence[str], *, key: str = "doc_id", text: str = "text") -> ToxicityChain:
    """Fit a chain on ``examples``: a bounded set of labelled documents, one 0/1 column per category.

    The words used are those whose document frequency differs most between the
    rows with and without any of the categories.  Without examples, the chain
    gives every text the probability 0.
    """
    flags = [F.col(c).cast("int").alias(f"c{i}") for i, c in enumerate(categories)]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start:start + 500]
                found = [Counter(WORD.findall((t or "").lower())) for t in part["text"]]
                sizes = [len(c) for c in found]
                yield pd.DataFrame({"key": np.repeat(part["key"].to_numpy(), sizes), "word": [w for c in found for w in c],
                                    "n": [n for c in found for n in c.values()], "hit": np.repeat(part["hit"].to_numpy(), sizes)})

    labelled = stored(examples.select(F.col(key).cast("long").alias("key"), *flags), "toxicity-labels").toPandas()
    total, hits = len(labelled), int((labelled.iloc[:, 1:].max(axis=1) > 0).sum()) if len(labelled) else 0
    if not hits or hits == total:
        constant = np.array([35.0 if hits else -35.0])
        weights = tuple(np.append(np.zeros(i), constant) for i in range(len(categories)))
        return ToxicityChain({}, tuple(categories), weights, (0.5,) * len(categories))
    any_flag = F.greatest(*flags, F.lit(0)).alias("hit")
    counts = stored(examples.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"), any_flag)
                    .mapInPandas(count, "key long, word string, n int, hit int"), "toxicity-words")
    rate = F.lit(hits / total)
    chosen = (counts.groupBy("word").agg(F.count("key").alias("df"), F.sum("hit").alias("hits"))
              .where(F.col("df") >= MIN_DOCUMENTS)
              .withColumn("weight", F.abs(F.col("hits") - F.col("df") * rate) / F.sqrt(F.col("df") * rate * (1 - rate)))
              .orderBy(F.desc("weight"), "word").limit(MAX_WORDS).select("word"))
    words = [r.word for r in chosen.collect()]
    known = counts.join(F.broadcast(examples.sparkSession.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, id int")), "word")
    cells = known.select("key", "id", "n").toPandas() if words else pd.DataFrame({"key": [], "id": [], "n": []}, dtype="int64")
    labelled = labelled.drop_duplicates("key").sort_values("key", ignore_index=True)
    x = Sparse(labelled["key"].searchsorted(cells["key"]), cells["id"].to_numpy(), np.log1p(cells["n"].to_numpy(float)), len(labelled))
    folds = pd.util.hash_array(labelled["key"].to_numpy()) % FOLDS
    return fit_chain(x, labelled.iloc[:, 1:].to_numpy(), folds, words, categories)


def toxicity_scores(chain: ToxicityChain, text: Column) -> Column:
    """Struct of one probability per category; it is 0 for a text without any word of the chain, or null."""

    @F.pandas_udf(", ".join(f"`{c}` double" for c in chain.categories))
    def score(texts: pd.Series) -> pd.DataFrame:
        x = _features(texts, chain.words)
        earlier = np.zeros((len(texts), 0))
        for weights in chain.weights:
            earlier = np.column_stack([earlier, _predict(x, earlier, weights)])
        seen = np.bincount(x.rows, minlength=len(texts)) > 0
        return pd.DataFrame(earlier * seen[:, None], columns=list(chain.categories))

    return score(text)


def labelled_examples(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELLED_ROWS) -> DataFrame:
    """At most ``max_rows`` labelled documents with the categories ``insult``, ``contempt`` and ``toxic``.

    The sample is the same on every run.  The first two categories are toxic
    documents with a word of that kind.
    """
    sample = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))

    def has(words: list[str]) -> Column:
        return F.lower("text").rlike(r"\b(" + "|".join(words) + r")\b") & (F.col("toxic") == 1)

    joined = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(sample), "doc_id")
    return joined.select("doc_id", "text", has(INSULT_WORDS).cast("int").alias("insult"),
                         has(CONTEMPT_WORDS).cast("int").alias("contempt"), "toxic")


def train_on_labels(docs: DataFrame, labels: DataFrame) -> ToxicityChain:
    """The chain fitted on those of ``docs`` that ``labels`` covers."""
    return train_toxicity_chain(labelled_examples(docs, labels), ["insult", "contempt", "toxic"])


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its probability of each category and the decision ``toxic``."""
    docs = read_table(spark, data_dir, "documents")
    chain = train_on_labels(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", toxicity_scores(chain, F.col("text")).alias("p"))
    return scored.select("doc_id", (F.col("p.toxic") >= chain.cuts[-1]).alias("toxic"), F.col("p.toxic").alias("p_toxic"),
                         F.col("p.insult").alias("p_insult"), F.col("p.contempt").alias("p_contempt"))
