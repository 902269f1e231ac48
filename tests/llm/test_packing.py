"""Packed sequences hold every token of every document once, in order."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from panelfx.llm.packing import END_OF_TEXT, WordTokenizer, best_fit, pack_documents

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_best_fit_takes_the_fullest_bin_with_room():
    where, offset, fill = best_fit([6, 5, 4, 3, 2], 10)
    assert (where, offset, fill) == ([0, 1, 0, 1, 1], [0, 0, 6, 5, 8], [10, 10])
    assert best_fit([], 10) == ([], [], [])


def test_words_with_any_punctuation_share_one_encoding():
    words, tokenizer = WordTokenizer(TOKENIZER), Tokenizer.from_file(TOKENIZER)
    texts = ["Wörd!? wörd*** WÖRD", "don't' Don'T, rock'n'roll <|endoftext|>! a<| x|>", ""]
    texts += [text for c in map(chr, range(1, 0x250)) for text in (c, f"x{c} {c}X", f"É{c}'s {c}?!", f"{c}{c}., <|{c}|>")]
    got = [np.frombuffer(ids, "<u4").tolist() for ids in words.encode(texts)]
    assert got == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert {"wörd", "!?", "***"} <= words.known.keys()


def test_round_trip(spark):
    rng = random.Random(2)
    texts = [None, "", "a\x01b \x01", "Don't  STOP\tnow ok \x1c é é ΟΔΟΣ <|endoftext|>", "word " * 900]
    texts += ["İ, Σ. \u0958, É.", "<|ENDOFTEXT|> <|endoftext|>, A<|EndOfText|>."]
    texts += [" ".join("".join(rng.choices("abcdeé1,.", k=rng.randint(1, 9))) for _ in range(rng.randint(0, 80))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, bin string").repartition(7)
    rows = pack_documents(docs, TOKENIZER, capacity=256).collect()
    tokenizer, pieces, sequences = Tokenizer.from_file(TOKENIZER), defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    total = 0
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, END_OF_TEXT], "<u4")
        want = [(n, s, len(ids[s:s + 256]), zlib.crc32(ids[s:s + 256].tobytes())) for n, s in enumerate(range(0, len(ids), 256))]
        assert [(r.piece, r.start, r.length, r.ids_crc32) for r in sorted(pieces[i], key=lambda r: r.piece)] == want
        total += len(ids)
    for members in sequences.values():
        end = 0
        for r in sorted(members, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 256
    at_once = best_fit([r.length for r in rows], 256)[2]
    assert total / 256 <= len(sequences) <= 1.05 * len(at_once)
    assert pack_documents(docs.limit(0), TOKENIZER).count() == 0
