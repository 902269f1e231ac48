"""Pack tokenized documents into training sequences of a fixed length.

Hierarchical residual packing: every task packs its own documents best-fit,
sequences that are nearly full are final, and the others travel on as items.
Each further round deals these items to fewer tasks and packs them again, until
one task holds them all or a round no longer merges anything.  Only (sequence,
length) pairs travel between rounds, never tokens.
"""

from __future__ import annotations

import math
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfx.llm.common import stored
from panelfx.sources.tables import read_table

END_OF_TEXT = 1
SEPARATOR = "\x01"
# Latin letters that lower-casing and normalization change in no other way, and the ASCII punctuation behind them.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")
MAX_CACHED_WORDS, LONGEST_CACHED_WORD = 900_000, 64
ITEMS_PER_TASK = 50_000


def _ids(tokenizer, lines: list[str]) -> np.ndarray:
    return np.concatenate([np.array(e.ids, "<u4") for e in tokenizer.encode_batch_fast(lines, add_special_tokens=False)])


class WordTokenizer:
    """Token ids of whole texts, encoding each distinct white-space-free chunk once.

    Right for byte-level tokenizers that ignore case but not accents, split letters
    from punctuation, mark the end of words and never merge across a blank or a line feed.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        # The same model for lower-case plain words, which need no normalization and are only split at blanks.
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(self.tokenizer.model.end_of_word_suffix)]] = True
        self.cut = self.tokenizer.encode(SEPARATOR, add_special_tokens=False).ids
        # Words met lately and before; the older half is dropped when the newer one is full.
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        # Words to forget after their texts: a text without blanks is one long word, not worth keeping.
        self.long: set[str] = set()

    def _learn(self, chunks: set[str]) -> None:
        """Encode unknown chunks.

        Punctuation after a letter has tokens of its own, and letters are lower-cased
        by the tokenizer, so such variants share one encoding.  Outside plain words, this
        is used for a comma or full stop and for ASCII letters only.  What counts there is
        the letter after the tokenizer's normalization, which may end in a mark.  Special
        tokens are only recognised as written.
        """
        variants, plain, words = [], set(), set()
        for c in chunks:
            match = PLAIN_WORD.fullmatch(c)
            if match:
                word, tail = match.groups()
                word = word.lower()
                plain.add(word)
            else:
                word, tail = c, ""
                if c.endswith((",", ".")) and normalize("NFC", c[-2:-1]).lower().isalpha():
                    word, tail = c[:-1], c[-1]
                if word.isascii() and "<|" not in word:
                    word = word.lower()
                words.add(word)
            if tail or word != c:
                variants.append((c, word, tail))
        words.update({tail for _, _, tail in variants})
        plain, words = self._unknown(plain), self._unknown(words)
        self._encode_plain([*plain])
        self._encode_words([w for w in words if SEPARATOR not in w])
        for w in words.difference(self.known):
            self.known[w] = np.array(self.tokenizer.encode(w, add_special_tokens=False).ids, "<u4").tobytes()
        known = self.known
        known.update([(c, known[word] + known[tail]) for c, word, tail in variants])
        self.long.update(w for w in plain | words if len(w) > LONGEST_CACHED_WORD)
        self.long.update(c for c, _, _ in variants if len(c) > LONGEST_CACHED_WORD)

    def _unknown(self, words: set[str]) -> set[str]:
        """The words that are new; those among the older ones become known again."""
        words = words.difference(self.known)
        again = words & self.older.keys()
        self.known.update((w, self.older[w]) for w in again)
        return words - again

    def _encode_plain(self, words: list[str]) -> None:
        """Encode many lower-case plain words to a call, and split the ids behind each token that ends a word."""
        if words:
            ids = _ids(self.plain, [" ".join(words[i:i + 64]) for i in range(0, len(words), 64)])
            ends = np.flatnonzero(self.ends_word[ids]) * 4 + 4
            self._keep(words, ids, np.concatenate([[0], ends[:-1]]), ends)

    def _encode_words(self, words: list[str]) -> None:
        """Encode many words to a call, and split the ids at a separator of one token."""
        if len(self.cut) != 1 or not words:
            return
        glue = f" {SEPARATOR} "
        ids = _ids(self.tokenizer, [glue.join(words[i:i + 64]) + glue for i in range(0, len(words), 64)])
        ends = np.flatnonzero(ids == self.cut[0]) * 4
        self._keep(words, ids, np.concatenate([[0], ends[:-1] + 4]), ends)

    def _keep(self, words: list[str], ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        raw = ids.tobytes()
        self.known.update(zip(words, [raw[i:j] for i, j in zip(starts.tolist(), ends.tolist(), strict=True)], strict=True))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Little-endian 32-bit ids of each text."""
        chunks = [t.replace("\n", " ").split(" ") for t in texts]
        if len(self.known) > MAX_CACHED_WORDS // 2:
            self.older, self.known = self.known, {}
        new = set().union(*chunks).difference(self.known)
        again = new & self.older.keys()
        self.known.update((w, self.older[w]) for w in again)
        self._learn(new - again)
        for c in chunks:
            yield b"".join(map(self.known.__getitem__, c))
        for w in self.long:
            del self.known[w]
        self.long.clear()


@lru_cache(1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, kept with its known words for the next task of the same worker."""
    return WordTokenizer(path)


def best_fit(sizes: list[int], capacity: int) -> tuple[list[int], list[int], list[int]]:
    """Pack ``sizes`` best-fit, largest first; returns bin and offset per item, and the bins' fill."""
    where, offset, fill = [0] * len(sizes), [0] * len(sizes), []
    free: list[list[int]] = [[] for _ in range(capacity + 1)]
    mask = 0
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        fits = mask >> sizes[i]
        if fits:
            room = sizes[i] + (fits & -fits).bit_length() - 1
            b = free[room].pop()
            if not free[room]:
                mask ^= 1 << room
        else:
            b, room = len(fill), capacity
            fill.append(0)
        where[i], offset[i] = b, fill[b]
        fill[b] += sizes[i]
        room -= sizes[i]
        if room:
            free[room].append(b)
            mask |= 1 << room
    return where, offset, fill


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, key: str, text: str) -> DataFrame:
    """Cut tokenized documents into pieces and pack those of each task best-fit.

    Columns: ``key, piece, start, length, ids_crc32, bin, offset, filled``.
    """
    schema = f"`{key}` long, piece int, start long, length long, ids_crc32 long, bin long, offset long, filled long"
    names = [key, "piece", "start", "length", "ids_crc32", "bin", "offset", "filled"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer_file)
        end = np.array([END_OF_TEXT], "<u4").tobytes()
        base, rows = TaskContext.get().partitionId() << 32, []

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal base, rows
            where, offset, fill = best_fit([r[3] for r in rows], capacity)
            columns = [*zip(*rows), [base + b for b in where], offset, [fill[b] for b in where]]
            types = [pa.int64(), pa.int32(), *[pa.int64()] * 6]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)
            base, rows = base + len(fill), []

        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [t or "" for t in part.column(1).to_pylist()]
                for doc, ids in zip(part.column(0).to_pylist(), words.encode(texts)):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[start:start + 4 * capacity]
                        rows.append((doc, piece, start // 4, len(own) // 4, zlib.crc32(own)))
                if len(rows) >= ITEMS_PER_TASK:
                    yield from flush()
        if rows:
            yield from flush()

    return docs.select(F.col(key).cast("long"), text).mapInArrow(pack, schema)


def merge_round(bins: DataFrame, capacity: int, tasks: int) -> DataFrame:
    """Pack underfull sequences (``bin``, ``filled``) as items once more: ``bin, host, shift, filled``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, sizes = [], []

        def flush() -> pa.RecordBatch:
            where, offset, fill = best_fit(sizes, capacity)
            host: dict[int, int] = {}
            for i in sorted(range(len(sizes)), key=lambda i: offset[i]):
                host.setdefault(where[i], names[i])
            columns = [names, [host[b] for b in where], offset, [fill[b] for b in where]]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["bin", "host", "shift", "filled"])

        for batch in batches:
            names += batch.column(0).to_pylist()
            sizes += batch.column(1).to_pylist()
            if len(sizes) >= 2 * ITEMS_PER_TASK:
                yield flush()
                names, sizes = [], []
        if sizes:
            yield flush()

    dealt = bins.repartition(tasks, F.xxhash64("bin", F.lit(tasks))).sortWithinPartitions("bin")
    return dealt.mapInArrow(pack, "bin long, host long, shift long, filled long")


def pack_documents(docs: DataFrame, tokenizer_file: str, *, capacity: int = 4096, nearly_full: float = 0.995,
                   fan_in: int = 8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack ``docs`` into sequences of at most ``capacity`` tokens.

    Returns per piece: ``key, piece, start, length, ids_crc32, sequence_id, offset``.
    Only documents longer than a sequence are cut.  A null text is an empty one
    and still carries its end-of-text token.
    """
    pieces = stored(tokenized_pieces(docs, tokenizer_file, capacity, key, text), "pieces")
    underfull = F.col("filled") < nearly_full * capacity
    bins = stored(pieces.where(underfull).groupBy("bin").agg(F.max("filled").alias("filled")), "underfull")
    moved = bins.select("bin", F.col("bin").alias("host"), F.lit(0).cast("long").alias("shift"))
    count, tasks = bins.agg(F.count("bin"), F.count_distinct(F.shiftright("bin", 32))).first()
    while count > 1:
        dealt_to = max(math.ceil(tasks / fan_in), math.ceil(count / ITEMS_PER_TASK))
        merged = stored(merge_round(bins, capacity, dealt_to), "merged")
        step = merged.select(F.col("bin").alias("_bin"), F.col("host").alias("_host"), F.col("shift").alias("_shift"))
        moved = stored(moved.join(step, moved.host == step._bin, "left").select(
            "bin", F.coalesce("_host", "host").alias("host"),
            (F.col("shift") + F.coalesce("_shift", F.lit(0))).alias("shift")), "moved")
        bins = merged.where("bin = host").where(underfull).select("bin", "filled")
        left = bins.count()
        if dealt_to == 1 or (dealt_to >= tasks and left > 0.99 * count):
            break
        count, tasks = left, dealt_to
    moved = moved.where("bin <> host").withColumnRenamed("bin", "_bin")
    return pieces.join(moved, pieces.bin == moved._bin, "left").select(
        key, "piece", "start", "length", "ids_crc32", F.coalesce("host", "bin").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into 4,096-token sequences of the lower-case word tokenizer."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_table(spark, data_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))
