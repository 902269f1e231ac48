"""Find benchmark items in documents, also when their numbers, names or units were changed.

Both sides are reduced to templates: numbers, names and units become typed
placeholders, other words are lower-cased and stripped of punctuation.  Windows
of template words are joined by hash with those of the benchmark.  The words
behind the placeholders are then checked: within one occurrence, each value of an
item must always stand for the same value of the document.  An item counts as
found when the windows that pass cover enough of it.  Items with too few common
words for a template are found by exact copies instead; items of one or two words say
nothing about a document and are not searched (``items_too_short`` lists them).

The benchmark is taken in blocks of bounded size, one after the other, so that neither
the driver nor a worker holds more than one; documents are read whole and never shuffled.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfx.llm.common import stored
from panelfx.sources.tables import read_table

WINDOW = 8
MIN_LITERALS = 4
# Least words of an item that is found by an exact copy.
MIN_EXACT_WORDS = 3
BLOCK_CHARS = 16_000_000
ITEMS = "array<struct<item_id: long, coverage: double, changed_values: int>>"
MAX_CACHED_WORDS, LONGEST_CACHED_WORD = 400_000, 64

# Units of measure that a reworded question may exchange.
UNITS = frozenset("""mm cm m km inch inches ft feet yd yards mile miles g kg mg t oz lb lbs pounds l ml litre litres liter
liters gallon gallons s sec second seconds min minute minutes h hour hours day days week weeks month months year years
dollar dollars euro euros cent cents usd eur percent mph kph hz khz mhz ghz kb mb gb tb w kw v a c f k""".split())

NUMBER, UNIT, NAME, FIRST_WORD = 1, 2, 3, 4
# Flags of a chunk's code, below its template word.
_SKIP, _TITLE, _END, _LETTER_UNIT = 1, 2, 4, 8
_FLAG_BITS = 4
_EDGE = re.compile(r"^[\W_]+|[\W_]+$")
_NUMERIC = re.compile(r"\d[\d.,:/-]*[a-z%]{0,3}")
_BLANK = 1  # among exact words, which count from 2; 0 is not in the benchmark
_QUOTES = ".,;:!?\"'()[]*_“”‘’"
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _bare(chunk: str) -> str:
    return _EDGE.sub("", chunk)


def _chunks(text: str) -> list[str]:
    return text.replace("\t", " ").replace("\r", " ").replace("\n", " \n ").split(" ")


def _exact(chunk: str) -> str:
    """A chunk in lower case without the punctuation around it; signs such as "+" stay."""
    return chunk.strip().strip(_QUOTES).lower()


def _titled(bare: str) -> bool:
    return bare[0].isupper() and bare[1:].islower()


def _ends_sentence(chunk: str) -> bool:
    return chunk == "\n" or chunk.endswith((".", "!", "?", ":"))


def _names(texts: list[str]) -> set[str]:
    """Words that are titled wherever they occur, and not only where a sentence starts."""
    inside, other = set(), set()
    for text in texts:
        first = True
        for chunk in _chunks(text):
            bare = _bare(chunk)
            if bare and not _titled(bare):
                other.add(bare.lower())
            elif bare and not first:
                inside.add(bare.lower())
            first = _ends_sentence(chunk) or (first and not bare)
    return inside - other


@dataclass
class TemplateIndex:
    """Template windows of one block of benchmark texts, which are numbered; ``ids`` holds their item ids."""

    ids: list[int] = field(default_factory=list)
    names: set[str] = field(default_factory=set)
    words: dict[str, int] = field(default_factory=dict)
    places: dict[int, list[tuple[int, int, int]]] = field(default_factory=lambda: defaultdict(list))
    slots: dict[int, dict[int, str]] = field(default_factory=dict)
    windows: dict[int, int] = field(default_factory=Counter)
    hashes: dict[int, np.ndarray] = field(default_factory=dict)
    exact_words: dict[str, int] = field(default_factory=dict)
    exact_places: dict[int, list[tuple[int, int, int]]] = field(default_factory=lambda: defaultdict(list))
    exact_windows: dict[int, int] = field(default_factory=dict)
    exact_hashes: dict[int, np.ndarray] = field(default_factory=dict)

    def code(self, chunk: str, learn: bool = False) -> int:
        """Template word of a chunk (0: not in the benchmark), with flags for skipped, titled and sentence-ending ones."""
        bare = _bare(chunk)
        end = _END * _ends_sentence(chunk)
        if not bare:
            return _SKIP | end
        low = bare.lower()
        if _NUMERIC.fullmatch(low):
            word = NUMBER
        elif low in UNITS and len(low) > 1:
            word = UNIT
        elif learn and low not in self.names:
            word = self.words.setdefault(low, len(self.words) + FIRST_WORD)
        else:
            word = self.words.get(low, 0)
        return word << _FLAG_BITS | end | _TITLE * (word not in (NUMBER, UNIT) and _titled(bare)) | _LETTER_UNIT * (low in UNITS and len(low) == 1)

    def codes(self, chunk: str) -> int:
        """Exact word (upper 32 bits) and template word of a chunk."""
        exact = _exact(chunk)
        return (self.exact_words.get(exact, 0) if exact else _BLANK) << 32 | self.code(chunk)

    def add_exact(self, item: int, chunks: list[str]) -> None:
        """Index an item by all its words and signs as they are."""
        words = np.array([self.exact_words.setdefault(e, len(self.exact_words) + _BLANK + 1) for e in map(_exact, chunks) if e], np.int64)
        width = min(WINDOW, len(words))
        if width >= MIN_EXACT_WORDS:
            found = _window_hashes(words, width).tolist()
            self.exact_windows[item] = len(found)
            for start, value in enumerate(found):
                self.exact_places[value].append((item, start, width))


def _template(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the kept chunks and their template words.

    Titled words are names, but for a sentence's first word if the benchmark has it as a common word.
    Single letters are units only after a number.
    """
    sentence = np.cumsum(codes & _END > 0) - (codes & _END > 0)
    kept = np.flatnonzero(codes & _SKIP == 0)
    first = np.diff(sentence[kept], prepend=-1) != 0
    words = codes[kept] >> _FLAG_BITS
    words[(codes[kept] & _LETTER_UNIT > 0) & (np.concatenate([[0], words[:-1]])[:len(words)] == NUMBER)] = UNIT
    words[(codes[kept] & _TITLE > 0) & (~first | (words == 0))] = NAME
    return kept, words


def _window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each window of ``width`` words; 0 where a word is not in the benchmark."""
    n = len(words) - width + 1
    if n < 1:
        return np.empty(0, np.uint64)
    unknown = np.concatenate([[0], np.cumsum(words == 0)])
    sums, values = np.full(n, width, np.uint64), words.astype(np.uint64)
    for j in range(width):
        sums = (sums ^ (sums >> np.uint64(29))) * _BASE + values[j:j + n]
    return np.where(unknown[width:] == unknown[:-width], sums | np.uint64(1), np.uint64(0))


def build_index(items: list[tuple[int, str]]) -> TemplateIndex:
    """Index ``(item_id, text)`` pairs.  An item shorter than a window is one window.

    An item without a window of enough common words is indexed by its exact words.
    """
    index = TemplateIndex([item for item, _ in items], _names([text or "" for _, text in items]))
    for item, (_, text) in enumerate(items):
        chunks = _chunks(text or "")
        kept, words = _template(np.array([index.code(c, learn=True) for c in chunks]))
        width = min(WINDOW, len(words))
        index.slots[item] = {i: _bare(chunks[kept[i]]).lower() for i in np.flatnonzero(words < FIRST_WORD).tolist()}
        for start, value in enumerate(_window_hashes(words, width).tolist() if width else []):
            if (words[start:start + width] >= FIRST_WORD).sum() >= MIN_LITERALS:
                index.places[value].append((item, start, width))
                index.windows[item] += 1
        if item not in index.windows:
            index.add_exact(item, chunks)
    index.hashes, index.exact_hashes = _by_width(index.places), _by_width(index.exact_places)
    index.places, index.exact_places = dict(index.places), dict(index.exact_places)
    return index


def _by_width(places: dict[int, list[tuple[int, int, int]]]) -> dict[int, np.ndarray]:
    """Sorted hashes of the windows of each width."""
    hashes = defaultdict(set)
    for value, found in places.items():
        for _, _, width in found:
            hashes[width].add(value)
    return {width: np.array(sorted(values), np.uint64) for width, values in hashes.items()}


def _matches(words: np.ndarray, hashes: dict[int, np.ndarray], places: dict[int, list[tuple[int, int, int]]]) -> dict[int, list[tuple[int, int, int]]]:
    """Windows of each item among ``words``: start in the item, start here and width."""
    found = defaultdict(list)
    for width, known in hashes.items():
        values = _window_hashes(words, width)
        possible = np.flatnonzero(values)
        at = np.searchsorted(known, values[possible])
        hit = possible[known[np.minimum(at, len(known) - 1)] == values[possible]]
        for place in hit.tolist():
            for item, start, w in places[int(values[place])]:
                if w == width:
                    found[item].append((start, place, width))
    return found


def _exact_copies(index: TemplateIndex, words: np.ndarray) -> set[int]:
    """Items all of whose windows follow each other among the exact ``words``."""
    copies = set()
    for item, windows in _matches(words[words != _BLANK], index.exact_hashes, index.exact_places).items():
        if max(Counter(at - start for start, at, _ in windows).values()) == index.exact_windows[item]:
            copies.add(item)
    return copies


def _consistent(index: TemplateIndex, item: int, found: list[tuple[int, int, int]], chunks: list[str], kept: np.ndarray) -> tuple[set, int]:
    """Windows of ``item`` whose values all agree with the usual replacement among ``found``, and the changed values."""
    slots, votes = index.slots[item], defaultdict(Counter)
    pairs = []
    for start, at, width in found:
        own = [(slots[start + j], _bare(chunks[kept[at + j]]).lower()) for j in range(width) if start + j in slots]
        pairs.append(own)
        for value, here in own:
            votes[value][here] += 1
    usual = {value: max(c, key=lambda here: (c[here], here)) for value, c in votes.items()}
    good = {start for (start, _, _), own in zip(found, pairs) if all(usual[v] == here for v, here in own)}
    return good, sum(value != here for value, here in usual.items())


def _best_occurrence(index: TemplateIndex, item: int, found: list[tuple[int, int, int]], chunks: list[str], kept: np.ndarray) -> tuple[float, int]:
    """Coverage and changed values of the occurrence of ``item`` that covers most of it.

    Windows belong to one occurrence if they are shifted alike: exactly, or with up
    to a window of words between them.  A copy scattered over the text is tried too.
    """
    found = sorted(found, key=lambda w: (w[1] - w[0], w[0]))
    shifts = np.array([at - start for start, at, _ in found])
    best = 0.0, -len(kept)
    for slack in (len(kept), WINDOW, 0):
        cuts = [0, *(np.flatnonzero(np.diff(shifts) > slack) + 1).tolist(), len(found)]
        for a, b in zip(cuts, cuts[1:]):
            if (b - a) / index.windows[item] >= best[0]:
                good, changed = _consistent(index, item, found[a:b], chunks, kept)
                best = max(best, (len(good) / index.windows[item], -changed))
        if best == (1.0, 0):
            break
    return best[0], -best[1]


def find_items(index: TemplateIndex, texts: list[str | None], codes: dict[str, int], min_coverage: float) -> list[list[dict]]:
    """Benchmark items found in each text.  ``codes`` caches template words of chunks between calls."""
    if len(codes) > MAX_CACHED_WORDS:
        codes.clear()
    results = []
    for text in texts:
        chunks = _chunks(text or "")
        try:
            own = np.array(list(map(codes.__getitem__, chunks)))
        except KeyError:
            new = {c: index.codes(c) for c in set(chunks).difference(codes)}
            codes.update(new)
            own = np.array(list(map(codes.__getitem__, chunks)))
            for c in new:
                if len(c) > LONGEST_CACHED_WORD:
                    del codes[c]
        kept, words = _template(own & 0xFFFFFFFF)
        found = _matches(words, index.hashes, index.places)
        # Several texts may stand under one item id; the one that is covered best counts.
        best: dict[int, tuple[float, int]] = {}
        matches = [(item, *_best_occurrence(index, item, windows, chunks, kept)) for item, windows in found.items()]
        matches += [(item, 1.0, 0) for item in (_exact_copies(index, own >> 32) if index.exact_hashes else ())]
        for item, coverage, changed in matches:
            if coverage >= min_coverage:
                best[index.ids[item]] = max(best.get(index.ids[item], (0.0, 0)), (coverage, -changed))
        results.append([{"item_id": i, "coverage": coverage, "changed_values": -changed} for i, (coverage, changed) in sorted(best.items())])
    return results


def _items_in(index: TemplateIndex, text: Column, min_coverage: float) -> Column:
    codes: dict[str, int] = {}

    @F.pandas_udf(ITEMS)
    def items(texts: pd.Series) -> pd.Series:
        return pd.Series(find_items(index, texts.tolist(), codes, min_coverage))

    return items(text)


def items_too_short(benchmark: DataFrame) -> DataFrame:
    """Benchmark rows with fewer words than a search needs."""
    words = F.filter(F.split("text", r"[ \t\r\n]+"), lambda w: F.regexp_replace(w, r"[.,;:!?\"'()\[\]*_“”‘’]", "") != "")
    return benchmark.where(F.size(words) < MIN_EXACT_WORDS)


def with_benchmark_items(docs: DataFrame, benchmark: DataFrame, min_coverage: float = 0.5, name: str = "benchmark_items",
                         block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` with an array of the benchmark items found in ``text``: ``item_id``, ``coverage`` and ``changed_values``.

    ``benchmark`` has ``item_id`` (long) and ``text``; an id may have several texts.  Its
    rows with a null id or text are ignored; a null document text holds no item.  Each
    further block of the benchmark takes another pass over the documents.
    """
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text").distinct()
    chars = items.agg(F.sum(F.length("text") + 50)).first()[0] or 0
    blocks = 1 + chars // block_chars
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        found = _items_in(build_index([tuple(r) for r in part.orderBy("item_id", "text").collect()]), F.col("text"), min_coverage)
        docs = docs.withColumn(name, found) if block == 0 else stored(docs, "benchmark-blocks").withColumn(name, F.concat(name, found))
    return docs


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document and benchmark item found in it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_benchmark_items(docs, read_table(spark, data_dir, "benchmark")).select("doc_id", F.inline("benchmark_items"))
