"""Find licence notices in texts by conditional compression.

A block of text that holds a notice compresses well when the compressor already knows
the notice's wording.  So every block that speaks of a licence is compressed alone and
with each template as a raw dictionary, and the templates are ranked by the bytes they
save.  In this order their words are compared with the block's: a template is confirmed
if all its words follow each other closely.  Line breaks, comment marks and punctuation
play no part.

Sentences are compared with short wordings, whole texts with standard headers and full
licence texts, which run over many sentences.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from pathlib import Path

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfx.sources.tables import read_table

# Usual wordings of licence notices, by SPDX identifier.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "MIT": ["Released under the MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "BSD-3-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3"],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["This work is licensed under the GNU Affero General Public License, version 3"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "CC0-1.0": ["Dedicated to the public domain under CC0 1.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0"],
    "CC-BY-NC-SA-4.0": ["Licensed under CC BY-NC-SA 4.0"],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0"],
}
# Names of licences, as they follow "licensed under" and the like.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0", "Apache-2.0"],
    "MIT": ["MIT License", "MIT"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "BSD-2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "BSD-3-Clause"],
    "ISC": ["ISC License", "ISC"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License 2.0", "Mozilla Public License, version 2.0", "MPL 2.0", "MPL-2.0"],
    "CC0-1.0": ["CC0 1.0", "CC0-1.0"],
    **{f"CC-{kind}-4.0": [f"CC {kind} 4.0", f"CC-{kind}-4.0", f"Creative Commons {long} 4.0"] for kind, long in [
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives")]},
    **{f"{short}-{v}": [name.format(v=w) for w in {v, v.removesuffix(".0")} for name in (
        f"GNU {long} Public License, version {{v}}", f"GNU {long} Public License v{{v}}", f"GNU {short} v{{v}}", f"{short}v{{v}}", f"{short}-{{v}}",
        f"{short}-{{v}}-only", f"{short}-{{v}}-or-later")]
       for short, long, v in [("GPL", "General", "2.0"), ("GPL", "General", "3.0"), ("LGPL", "Lesser General", "2.1"), ("LGPL", "Lesser General", "3.0"),
                              ("AGPL", "Affero General", "3.0")]},
}
PHRASES = ["licensed under", "released under", "distributed under", "available under", "under the terms of the", "SPDX-License-Identifier:"]
# Before a further licence of the same sentence; short names such as "MIT" would be ambiguous there.
JOINED = ["or", "and"]
_GRANT = ("you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation, "
          "either version {} of the License, or (at your option) any later version")
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
        "documentation and/or other materials provided with the distribution.")
HEADERS = {
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "
            "\"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, "
            "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"],
    "BSD-2-Clause": [_BSD],
    "BSD-3-Clause": [_BSD + " Neither the name of", "Use of this source code is governed by a BSD-style license"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "GPL-2.0": [_GRANT.format("General", "2")],
    "GPL-3.0": [_GRANT.format("General", "3")],
    "LGPL-2.1": [_GRANT.format("Lesser General", "2.1")],
    "LGPL-3.0": [_GRANT.format("Lesser General", "3")],
    "AGPL-3.0": [_GRANT.format("Affero General", "3")],
}
CUE = r"(?i)licen[sc]e|permission\W+is\W+hereby|permission\W+to\W+use|redistribution\W+and\W+use|public\W+domain|\bunder\W+(?:the\W+)?(?:MIT|ISC|BSD|[AL]?GPL|MPL|CC)"
# Sentences end before a capital or a sign, so that "v. 2.0" and wrapped lines stay whole, and at empty lines.
BREAK = re.compile(r"[.!?;](?=\s+[^\sa-z\d])|\n[^\w\n]*(?=\n)")
WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")
# Templates of more words are compared with whole texts.
LONG_TEMPLATE = 24
# Words that may stand between those of a template: so many at least, or a share of its length; and in one place.
EXTRA_WORDS, EXTRA_SHARE, MAX_GAP = 2, 0.2, 12
MAX_CACHED_BLOCKS = 20_000


def all_wordings() -> dict[str, list[str]]:
    """Short wordings, names after the usual phrases, standard headers and full texts of licences."""
    found = defaultdict(list)
    for source in (NOTICES, HEADERS):
        for license_id, wordings in source.items():
            found[license_id] += wordings
    for license_id, names in NAMES.items():
        found[license_id] += [f"{phrase} {name}" for name in names for phrase in PHRASES + JOINED * bool(re.search(r"[ \d]", name))]
    for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt")):
        found[path.stem].append(path.read_text(encoding="utf-8").split("END OF TERMS AND CONDITIONS")[0])
    return dict(found)


def _compressor(window: int, wording: str | None = None) -> zstandard.ZstdCompressor:
    """A compressor of small memory that looks back up to 2 ** ``window`` bytes and may know a wording."""
    settings = zstandard.ZstdCompressionParameters(window_log=window, hash_log=window - 1, chain_log=window - 1, min_match=3, search_log=4,
                                                   strategy=zstandard.STRATEGY_BTULTRA if window < 15 else zstandard.STRATEGY_GREEDY, write_content_size=0)
    known = wording and zstandard.ZstdCompressionDict(wording.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(compression_params=settings, **({"dict_data": known} if known else {}))


class Templates:
    """Wordings of about one size, each with a compressor that knows it."""

    def __init__(self, wordings: list[tuple[str, tuple[str, ...]]], window: int):
        self.plain = _compressor(window)
        self.known = [(name, words, _compressor(window, " ".join(words))) for name, words in wordings]

    def ranked(self, words: list[str]) -> list[tuple[float, str, tuple[str, ...]]]:
        """Templates that save bytes on a block: share saved, licence and words, best first."""
        block = " ".join(words).encode()
        alone = len(self.plain.compress(block))
        saved = [(1 - len(c.compress(block)) / alone, name, want) for name, want, c in self.known]
        return sorted((s for s in saved if s[0] > 0), key=lambda s: (-s[0], s[1], s[2]))


def places_of(want: tuple[str, ...], words: list[str]) -> list[list[int]]:
    """Positions of a template's words, for every place in ``words`` where they follow each other closely."""
    found = []
    for start in (i for i, w in enumerate(words) if w == want[0]):
        places, spare = [start], max(EXTRA_WORDS, int(EXTRA_SHARE * len(want)))
        for w in want[1:]:
            at = places[-1] + 1
            here = next((i for i in range(at, min(at + min(spare, MAX_GAP) + 1, len(words))) if words[i] == w), None)
            if here is None:
                break
            spare -= here - at
            places.append(here)
        else:
            found.append(places)
    return found


def without_parts(found: list[tuple[str, list[int], float]]) -> list[tuple[str, list[int], float]]:
    """Finds that are no part of another, and of one licence only those that do not overlap; the longest come first."""
    kept: list[tuple[str, list[int], float]] = []
    for name, places, saved in sorted(found, key=lambda f: (-len(f[1]), f[1][-1] - f[1][0], f[1][0], f[0])):
        own = set(places)
        if not any(own <= set(p) or (n == name and own & set(p)) for n, p, _ in kept):
            kept.append((name, places, saved))
    return sorted(kept, key=lambda f: (f[1][0], f[0]))


class NoticeFinder:
    """Finds the notices of ``wordings``, which map licences to their templates, in texts."""

    def __init__(self, wordings: dict[str, list[str]]):
        known = sorted({(name, tuple(WORD.findall(w.lower()))) for name, ws in wordings.items() for w in ws})
        self.short = Templates([k for k in known if len(k[1]) <= LONG_TEMPLATE], 12)
        self.long = Templates([k for k in known if len(k[1]) > LONG_TEMPLATE], 18)
        self.judged: dict[tuple[bool, tuple[str, ...]], tuple[list, list]] = {}

    def in_block(self, words: list[str], templates: Templates) -> tuple[list, list]:
        """Confirmed finds in a block (licence, positions and share saved), and the ranking."""
        key = templates is self.long, tuple(words)
        if key not in self.judged:
            if len(self.judged) >= MAX_CACHED_BLOCKS:
                self.judged.clear()
            ranking = templates.ranked(words)
            result = [(name, places, saved) for saved, name, want in ranking for places in places_of(want, words)], ranking[:1]
            if len(words) > 200:
                return result
            self.judged[key] = result
        return self.judged[key]

    def find(self, text: str | None) -> list[dict]:
        """Notices of ``text``, and without a licence every other sentence that speaks of one."""
        text, cue = text or "", re.compile(CUE)
        if not cue.search(text):
            return []
        spans = [m.span() for m in WORD.finditer(text)]
        words, starts = [text[a:b].lower() for a, b in spans], [a for a, _ in spans]
        found, open_blocks, start = self.in_block(words, self.long)[0] if words else [], [], 0
        for end in [*(m.end() for m in BREAK.finditer(text)), len(text)]:
            if cue.search(text, start, end):
                a, b = bisect_left(starts, start), bisect_left(starts, end)
                own, ranking = self.in_block(words[a:b], self.short)
                found = found + [(name, [a + i for i in places], saved) for name, places, saved in own]
                open_blocks.append((start, end, a, b, ranking))
            start = end
        notices, sure = [], []
        for name, places, saved in without_parts(found):
            a, b = spans[places[0]][0], spans[places[-1]][1]
            extra = [words[i] for i in sorted(set(range(places[0], places[-1])).difference(places))]
            notices.append({"start": a, "length": b - a, "license": name, "saved": saved, "missing": [], "extra": extra, "confirmed": True})
            sure.append((a, b))
        for start, end, a, b, ranking in open_blocks:
            if not any(x < end and start < y for x, y in sure):
                saved, _, want = ranking[0] if ranking else (0.0, None, ())
                notices.append({"start": start, "length": end - start, "license": None, "saved": saved, "missing": [w for w in want if w not in words[a:b]],
                                "extra": [], "confirmed": False})
        return sorted(notices, key=lambda n: n["start"])


def license_notices(text: Column, wordings: dict[str, list[str]] | None = None) -> Column:
    """Array of the licence notices of a text; empty for a null text.

    Sentences that speak of a licence without the words of any template are listed
    with ``confirmed`` false and a null ``license``; ``missing`` then holds what the
    nearest template has besides.
    """
    wordings = wordings or all_wordings()
    holder: list[NoticeFinder] = []

    @F.pandas_udf("array<struct<start: int, length: int, license: string, saved: double, missing: array<string>, "
                  "extra: array<string>, confirmed: boolean>>")
    def find(texts: pd.Series) -> pd.Series:
        if not holder:
            holder.append(NoticeFinder(wordings))
        return pd.Series([holder[0].find(t) for t in texts])

    return find(text)


def documents_with_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per confirmed licence notice in a document."""
    docs = read_table(spark, data_dir, "documents").where(F.col("text").rlike(CUE))
    return docs.select("doc_id", F.inline(license_notices(F.col("text")))).where("confirmed")
