"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from panelfx.llm.components import connected_components
from panelfx.llm.simhash import fingerprint, fingerprint_links, near_duplicate_groups


def slow_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots_by_pairs(prints: dict[int, int], max_bits: int) -> dict[int, int]:
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= max_bits and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


def test_fingerprint_is_the_bitwise_majority():
    for text in ["One two THREE four", "a", "a b", " \t\n", "", None, "É é É é a", "x " * 70_000]:
        assert fingerprint(text.encode() if text is not None else None, 3) % 2**64 == slow_fingerprint(text)


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    base = [" ".join(rng.choice("abcdefghij") * 3 for _ in range(60)) for _ in range(12)]
    texts = [None, "", "  ", *base, *base[:4]]
    for text in base:
        words = text.split()
        for _ in range(3):
            words[rng.randrange(len(words))] = rng.choice("klmn")
            texts.append(" ".join(words))
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, fingerprint int")
    prints = {i: slow_fingerprint(t) for i, t in enumerate(texts)}
    want = roots_by_pairs(prints, 2)
    got = near_duplicate_groups(docs, shingle_words=3, max_bits=2).collect()
    assert {r.doc_id: r.component_id for r in got} == want
    assert {r.doc_id: r.fingerprint % 2**64 for r in got} == prints
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_links_connect_a_dense_cluster_and_only_near_prints(spark):
    rng = random.Random(3)
    centre = rng.getrandbits(64)
    prints = {centre}
    while len(prints) < 150:
        x = rng.choice(sorted(prints))
        for _ in range(rng.choice([1, 2, 3, 5])):
            x ^= 1 << rng.randrange(64)
        prints.add(x)
    numbered = dict(enumerate(sorted(prints)))
    frame = spark.createDataFrame([(int(np.uint64(p).view(np.int64)),) for p in numbered.values()], "fp long")
    links = [(r.a % 2**64, r.b % 2**64) for r in fingerprint_links(frame, 2).collect()]
    place = {p: i for i, p in numbered.items()}
    want = roots_by_pairs(numbered, 2)
    assert all(want[place[a]] == want[place[b]] for a, b in links)
    root = dict(zip(numbered, numbered))
    for _ in numbered:
        for a, b in links:
            low = min(root[place[a]], root[place[b]])
            root[place[a]] = root[place[b]] = low
    assert root == want


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 30)] + [(1, 1)]
    random.Random(1).shuffle(links)
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 5 for i in range(5, 30)}}
