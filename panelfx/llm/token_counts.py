"""Token counts of a unigram tokenizer without building the tokens.

An Aho-Corasick automaton finds every vocabulary piece that ends at a place of a
word.  Dynamic programming keeps, for each place, the best score of a split up
to there and the number of its pieces.  Where scores are equal, the piece that
starts first wins, as in the tokenizer itself.  Characters outside the
vocabulary count one token for each of their bytes.

The vocabulary is bounded, and texts are scored where they are read.
"""

from __future__ import annotations

import os

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfx.sources.tables import read_table

BLANK = "▁"
UNKNOWN_PENALTY = 10.0
MAX_CACHED_WORDS = 400_000


def read_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """Pieces and scores of a sentencepiece model, by id."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]


class TokenCounter:
    """Counts tokens of whole texts; words seen before are looked up."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self.words: dict[str, tuple[float, int]] = {}

    def _word(self, word: str) -> tuple[float, int]:
        best = [(0.0, 0)] + [None] * len(word)
        place = single = 0

        def close(end: int) -> None:
            """Add the unknown character that ends at ``end`` where no piece is that character."""
            score = best[end - 1][0] + self.unknown
            if best[end] is None or score > best[end][0]:
                best[end] = (score, best[end - 1][1] + len(word[end - 1].encode()))

        for last, (length, score) in self.automaton.iter(word):
            end = last + 1
            while place < end:
                if place and not single:
                    close(place)
                place, single = place + 1, 0
            single |= length == 1
            before = best[end - length]
            score += before[0]
            if best[end] is None or score > best[end][0]:
                best[end] = (score, before[1] + 1)
        while place <= len(word):
            if place and not single:
                close(place)
            place, single = place + 1, 0
        return best[-1]

    def count(self, text: str | None) -> tuple[float, int]:
        """Best score and number of pieces of a text; blanks start words, and so does the text."""
        text = (text or "").replace(" ", BLANK)
        if not text:
            return 0.0, 0
        words = text.removeprefix(BLANK).split(BLANK)
        if len(self.words) > MAX_CACHED_WORDS:
            self.words.clear()
        for word in set(words).difference(self.words):
            self.words[word] = self._word(BLANK + word)
        found = list(map(self.words.__getitem__, words))
        return sum(s for s, _ in found), sum(n for _, n in found)


def token_counts(vocabulary: list[tuple[str, float]], text: Column) -> Column:
    """Struct ``score`` and ``tokens`` of a text; a null text has no token."""
    holder: list[TokenCounter] = []

    @F.pandas_udf("score double, tokens long")
    def count(texts: pd.Series) -> pd.DataFrame:
        if not holder:
            holder.append(TokenCounter(vocabulary))
        return pd.DataFrame([holder[0].count(t) for t in texts], columns=["score", "tokens"])

    return count(text)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of tokens of every document and the score of its best split."""
    model_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = token_counts(read_vocabulary(model_file), F.col("text"))
    return read_table(spark, data_dir, "documents").select("doc_id", counted.alias("c")).select("doc_id", "c.tokens", "c.score")
