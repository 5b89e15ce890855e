"""Find licence notices by comparing normalised text with templates.

Lines, sentences, whole texts and stretches of words across line breaks are compared with each
template by the Dice coefficient over word bigrams.  The coefficient of two texts with ``a`` and ``b`` bigrams is at most ``2 min(a, b) / (a + b)``,
so a template is only tried on text of fitting size.  Texts that hold too few bigrams of every
template, which are nearly all, are passed over without being cut up.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tessera.llm.arrow_text import slices, split_words

SIMILAR = 0.8

#: Usual wordings of licence notices, by SPDX identifier.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-or-later", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
option) any later version."""),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]
_SENTENCE = re.compile(r"[^\s].*?(?:[.!?][\"')\]]*(?=\s|$)|$)", re.S)


def _normal(word: str) -> str:
    return "".join(c for c in word.lower() if c.isalnum())


def bigrams(text: str) -> Counter:
    """Pairs of neighbouring words without case and signs; a single word is a pair of its own."""
    words = [w for w in map(_normal, text.split()) if w]
    return Counter(zip(words, words[1:] if len(words) > 1 else words))


def dice(a: Counter, b: Counter) -> float:
    size = a.total() + b.total()
    return 2 * (a & b).total() / size if size else 0.0


_KNOWN = [(name, bigrams(text)) for name, text in TEMPLATES]
_HOLDERS = defaultdict(list)
for _place, (_, _template) in enumerate(_KNOWN):
    for _pair in _template:
        _HOLDERS[_pair].append(_place)


def _spans(text: str) -> Iterator[tuple[int, int]]:
    """Places of the whole text, its lines and their sentences, each place once."""
    seen = {(0, len(text))}
    at = 0
    for line in text.split("\n"):
        seen.add((at, at + len(line)))
        seen.update((at + m.start(), at + m.end()) for m in _SENTENCE.finditer(line))
        at += len(line) + 1
    return iter(sorted(seen))


def _stretches(text: str, similar: float) -> Iterator[tuple[float, int, int, str]]:
    """(similarity, start, end, licence) of the best stretch from each bigram of a template on.

    Line breaks do not matter.  A best stretch starts and ends with bigrams of the template, since
    others at its ends would only lower the coefficient.
    """
    words = [(w, m.start(), m.end()) for m in re.finditer(r"\S+", text) if (w := _normal(m.group()))]
    pairs = [(a[0], b[0]) for a, b in zip(words, words[1:])]
    places = defaultdict(list)
    for i, pair in enumerate(pairs):
        for known in _HOLDERS.get(pair, ()):
            places[known].append(i)
    for known, at in places.items():
        name, template = _KNOWN[known]
        size = template.total()
        for k, first in enumerate(at):
            last = bisect_left(at, first + size * (2 - similar) / similar + 1e-9)
            if last - k < similar * size / (2 - similar) - 1e-9:
                continue
            left, shared, best = dict(template), 0, (0.0, 0)
            for i in at[k:last]:
                if left[pairs[i]]:
                    left[pairs[i]] -= 1
                    shared += 1
                    best = max(best, (2 * shared / (size + i - first + 1), i))
            if best[0] >= similar:
                yield best[0], words[first][1], words[best[1] + 1][2], name


def notices(text: str, similar: float = SIMILAR) -> list[tuple[str, int, int, float]]:
    """(licence, start, end, similarity) of the best matches that do not overlap, in text order."""
    found = [(-score, start, end, name) for score, start, end, name in _stretches(text, similar)]
    for start, end in _spans(text):
        own = bigrams(text[start:end])
        size = own.total()
        for name, template in _KNOWN:
            other = template.total()
            if 2 * min(size, other) >= similar * (size + other) and (score := dice(own, template)) >= similar:
                found.append((-score, start, end, name))
    kept: list[tuple[str, int, int, float]] = []
    for score, start, end, name in sorted(found):
        if all(end <= a or b <= start for _, a, b, _ in kept):
            kept.append((name, start, end, -score))
    return sorted(kept, key=lambda k: k[1])


def _promising(texts: pa.Array, similar: float) -> np.ndarray:
    """Texts that hold enough of a template's bigrams to reach the similarity anywhere."""
    words = split_words(texts)
    names = sorted({w for _, t in _KNOWN for pair in t for w in pair})
    plain = pc.replace_substring_regex(pc.utf8_lower(words.vocab), r"[^\pL\pN]", "")
    place = pc.fill_null(pc.index_in(plain, value_set=pa.array(names)), -1).to_numpy(zero_copy_only=False)
    place = np.where(pc.equal(plain, "").to_numpy(zero_copy_only=False), -2, place)  # signs alone are no word
    code, owner = place[words.codes], words.owner()
    code, owner = code[code > -2], owner[code > -2]
    near = np.flatnonzero((code[:-1] >= 0) & (code[1:] >= 0) & (owner[:-1] == owner[1:]))
    seen = np.unique(owner[near] * len(names) ** 2 + code[near] * len(names) + code[near + 1])
    doc, pair = seen // len(names) ** 2, seen % len(names) ** 2
    out = np.zeros(len(texts), dtype=bool)
    for _, template in _KNOWN:
        own = [names.index(a) * len(names) + names.index(b) for a, b in template]
        # Of b bigrams at least s * b / (2 - s) must be shared; repeated ones are seen once here.
        least = similar * template.total() / (2 - similar) - (template.total() - len(own))
        out |= np.bincount(doc[np.isin(pair, own)], minlength=len(texts)) >= max(least - 1e-9, 1)
    return np.flatnonzero(out)


def license_table(docs: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """One row per notice: doc_id, license, start, end (code points), similarity.

    Texts without a notice, empty and null ones among them, give no row.
    """
    fields = [("license", T.StringType()), ("start", T.LongType()), ("end", T.LongType()), ("similarity", T.DoubleType())]
    schema = T.StructType([docs.schema["doc_id"]] + [T.StructField(n, t) for n, t in fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = pc.fill_null(batch.column("text"), "")
            rows = [(int(d), *n) for d in _promising(texts, similar) for n in notices(texts[int(d)].as_py(), similar)]
            doc, name, start, end, score = zip(*rows) if rows else ([],) * 5
            cols = [batch.column("doc_id").take(pa.array(doc, pa.int64())), pa.array(name, pa.string())]
            yield pa.RecordBatch.from_arrays(cols + [pa.array(start, pa.int64()), pa.array(end, pa.int64()), pa.array(score, pa.float64())], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)
