"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  Three letters in a row are bound
into one vector by rotating each by its place and multiplying.  The sum of a
text's bound vectors is its profile.  A language's prototype is the mean profile
of its texts, and a text belongs to the language with the closest prototype by
cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfx.sources.tables import read_table

DIMENSIONS = 1024
UNKNOWN = "und"
MAX_CACHED_VECTORS = 40_000
TEXTS_AT_ONCE = 256


class Profiles:
    """Turns texts into profiles; keeps the vectors of letters and of bound letters seen before."""

    def __init__(self) -> None:
        self.letters: dict[int, np.ndarray] = {0: self._random(0)}
        self.known: dict[int, int] = {}
        self.vectors = np.empty((0, DIMENSIONS), np.int8)
        self.is_letter = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)

    @staticmethod
    def _random(letter: int) -> np.ndarray:
        return np.random.default_rng(letter).integers(0, 2, DIMENSIONS, dtype=np.int8) * 2 - 1

    def _bind(self, codes: np.ndarray) -> np.ndarray:
        places = [codes >> 42, codes >> 21 & 0x1FFFFF, codes & 0x1FFFFF]
        bound = np.ones((len(codes), DIMENSIONS), np.int8)
        for turn, letters in enumerate(places):
            own, at = np.unique(letters, return_inverse=True)
            for letter in own.tolist():
                if letter not in self.letters:
                    self.letters[letter] = self._random(letter)
            bound *= np.roll(np.stack([self.letters[x] for x in own.tolist()]), turn, axis=1)[at]
        return bound

    def _rows(self, codes: np.ndarray) -> np.ndarray:
        if len(self.known) > MAX_CACHED_VECTORS:
            self.known, self.vectors = {}, self.vectors[:0]
        new = [c for c in codes.tolist() if c not in self.known]
        if new:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.vectors = np.concatenate([self.vectors, self._bind(np.array(new))])
        return np.array([self.known[c] for c in codes.tolist()], int)

    def grams(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Distinct letter triples of a text and their counts; everything between words is one blank."""
        points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
        letters = np.concatenate([[0], np.where(self.is_letter[points], points, 0), [0]])
        letters = letters[np.append(True, (letters[1:] != 0) | (letters[:-1] != 0))]
        if len(letters) < 3:
            return letters[:0], letters[:0]
        return np.unique(letters[:-2] << 42 | letters[1:-1] << 21 | letters[2:], return_counts=True)

    def weigh(self, found: list[tuple[np.ndarray, np.ndarray]], groups: np.ndarray, n_groups: int, mean: bool) -> np.ndarray:
        """Sum of the texts' profiles in each group; ``mean`` gives every text the same weight."""
        codes, at = np.unique(np.concatenate([c for c, _ in found]), return_inverse=True)
        weights = np.concatenate([n / n.sum() if mean else n for _, n in found]).astype(np.float32)
        cells = np.repeat(groups, [len(c) for c, _ in found]) * len(codes) + at
        table = np.bincount(cells, weights, n_groups * len(codes)).astype(np.float32).reshape(n_groups, -1)
        rows = self._rows(codes)
        return table @ self.vectors[rows].astype(np.float32)


def learn_prototypes(examples: DataFrame, *, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """Prototype per language of all ``examples``; rows with a null language or no letter teach nothing.

    Tasks add up profiles per language, so only sums travel.  What reaches the
    driver is one vector for each language.
    """

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        profiles, sums = Profiles(), {}
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.iloc[start:start + TEXTS_AT_ONCE]
                found = [profiles.grams(t) for t in part["text"]]
                full = np.array([len(c) > 0 for c, _ in found], bool)
                if full.any():
                    groups, names = pd.factorize(part["lang"][full])
                    vectors = profiles.weigh([f for f in found if len(f[0])], groups, len(names), mean=True)
                    for name, vector in zip(names, vectors):
                        sums[name] = sums.get(name, 0) + vector
        for name, vector in sums.items():
            yield pd.DataFrame({"lang": name, "place": range(DIMENSIONS), "value": vector.astype(float)})

    rows = examples.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    sums = rows.mapInPandas(add, "lang string, place int, value double").groupBy("lang", "place").agg(F.sum("value").alias("value"))
    table = sums.toPandas().sort_values(["lang", "place"])
    return {name: part["value"].to_numpy() for name, part in table.groupby("lang")}


def predict_language(prototypes: dict[str, np.ndarray], text: Column) -> Column:
    """Struct ``lang`` and ``score`` (cosine, 0 to 1); ``und`` and 0 for a null text or one without letters."""
    names = np.array([*sorted(prototypes), UNKNOWN], object)
    matrix = np.stack([prototypes[n] / (np.linalg.norm(prototypes[n]) or 1) for n in names[:-1]] or [np.zeros(DIMENSIONS)]).astype(np.float32)
    holder: list[Profiles] = []

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        if not holder:
            holder.append(Profiles())
        best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            found = [holder[0].grams(t) for t in texts.iloc[start:start + TEXTS_AT_ONCE]]
            full = np.flatnonzero([len(c) > 0 for c, _ in found])
            if len(full) and len(names) > 1:
                profiles = holder[0].weigh([found[i] for i in full], np.arange(len(full)), len(full), mean=False)
                cosine = profiles @ matrix.T / np.maximum(np.linalg.norm(profiles, axis=1, keepdims=True), 1e-9)
                best[start + full], score[start + full] = cosine.argmax(axis=1), cosine.max(axis=1).clip(0, 1)
        return pd.DataFrame({"lang": names[best], "score": score})

    return predict(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third of them, chosen by a checksum of the id, teaches nothing."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    prototypes = learn_prototypes(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), predict_language(prototypes, F.col("text")).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))
