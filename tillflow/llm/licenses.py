"""Licence notices in texts, by Dice coefficient over word bigrams."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_GNU = ("{} is free software: you can redistribute it and/or modify it under the terms of the GNU {} License as "
        "published by the Free Software Foundation")
_GNU_END = ", either version 3 of the License, or (at your option) any later version."
_CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
                     "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                     "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}


def _gnu(name: str, *subjects: str) -> list[str]:
    return [_GNU.format(s, name) + end for s in subjects for end in ("", _GNU_END)]


#: Notices by which works name their licence: whole sentences, and openings that also
#: stand alone. Numbers of versions don't count.
TEMPLATES = {
    "Apache": ["Licensed under the Apache License, Version 2.0",
               "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
               "in compliance with the License.",
               "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
               "in compliance with the License. You may obtain a copy of the License at"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
            "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
            "subject to the following conditions:"],
    "GPL": ["This work is licensed under the GNU General Public License, version 3",
            *_gnu("General Public", "This program")],
    "LGPL": ["This library is licensed under the GNU Lesser General Public License, version 3",
             *_gnu("Lesser General Public", "This library", "This program")],
    "AGPL": ["This program is licensed under the GNU Affero General Public License, version 3",
             *_gnu("Affero General Public", "This program")],
    "BSD": ["Released under the BSD License", "Licensed under the BSD License",
            "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met:"],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted, provided that the above copyright notice and this permission notice appear in all "
            "copies."],
    **{f"CC {code}": [f"Licensed under CC {code} 4.0",
                      f"This work is licensed under a Creative Commons {name} License",
                      f"This work is licensed under a Creative Commons {name} 4.0 International License."]
       for code, name in _CREATIVE_COMMONS.items()},
    "CC0": ["Licensed under CC0 1.0", "To the extent possible under law, the author has waived all copyright",
            "To the extent possible under law, the author has waived all copyright and related or neighboring "
            "rights to this work."],
}
WORD = re.compile(r"[^\W\d_]+[0]?")
#: What still belongs to a notice after its last word: the number of a version, and a full stop.
TAIL = re.compile(r"(?:[ \t]*\d+(?:\.\d+)*)?[.;:!?]?")


def words_of(text: str) -> list[str]:
    """The words in lower case, without punctuation and numbers; as many as ``WORD`` finds."""
    return " ".join(WORD.findall(text)).lower().split()


class Template:
    """A notice's word bigrams, with one for its first word and one for its last."""

    def __init__(self, name: str, text: str, least: float):
        words = words_of(text)
        if len(words) < 2:
            raise ValueError(f"a notice has two words or more: {text!r}")
        self.name, self.least = name, least
        self.first, self.last = words[0], words[-1]
        self.inner = frozenset(zip(words, words[1:]))
        self.size = len(self.inner) + 2
        #: Of two sets, the smaller is at least this part of the larger one.
        ratio = least / (2 - least)
        self.longest = int(self.size / ratio) - 1
        self.needed = max(1, ceil(self.size * ratio - 1e-9) - 2)

    def windows(self, words: list[str], places: list[int]) -> list[tuple[int, float, int, int]]:
        """Windows like the template that don't overlap: shared bigrams, coefficient, first and last word.

        ``places`` are those of the template's bigrams among the words. Only where they are
        too few for the coefficient are windows left out.
        """
        reach, k = self.longest - 1, self.needed - 1
        dense = [(max(0, b - reach), a) for a, b in zip(places, places[k:]) if b - a < reach]
        found, done = [], 0
        for low, high in dense:
            for start in range(max(low, done), high + 1):
                if words[start] == self.first or (*words[start:start + 2],) in self.inner:
                    found.append(self._best(words, start))
            done = max(done, high + 1)
        return apart(sorted((w for w in found if w[1] >= self.least), key=lambda w: (-w[1], w[2])))

    def _best(self, words: list[str], start: int) -> tuple[int, float, int, int]:
        """The most similar window from a word on."""
        opening = words[start] == self.first
        seen, shared, best = set(), 0, (0, 0.0, start, start)
        for end in range(start + 1, min(start + self.longest, len(words))):
            gram = words[end - 1], words[end]
            if gram not in seen:
                seen.add(gram)
                shared += gram in self.inner
            common = shared + opening + (words[end] == self.last)
            dice = 2 * common / (len(seen) + 2 + self.size)
            if dice > best[1]:
                best = common, dice, start, end
        return best


def apart(windows: list[tuple]) -> list[tuple]:
    """Windows, given best first, without those that overlap a better one."""
    kept: list[tuple] = []
    for w in windows:
        if all(w[3] < k[2] or k[3] < w[2] for k in kept):
            kept.append(w)
    return kept


class LicenseIndex:
    """Templates by their bigrams."""

    def __init__(self, templates: dict[str, list[str]], least: float):
        self.templates = [Template(name, t, least) for name, texts in templates.items() for t in texts]
        self.having = defaultdict(list)
        for i, template in enumerate(self.templates):
            for gram in template.inner:
                self.having[gram].append(i)
        self.having = dict(self.having)

    def find(self, text: str) -> list[dict]:
        """The notices of a text in order, each under the template it shares most bigrams with."""
        words = words_of(text)
        places = defaultdict(list)
        for at, gram in enumerate(zip(words, words[1:])):
            if gram in self.having:
                for i in self.having[gram]:
                    places[i].append(at)
        found = [(*w, self.templates[i].name) for i, p in places.items() if len(p) >= self.templates[i].needed
                 for w in self.templates[i].windows(words, p)]
        if not found:
            return []
        spots = [m.span() for m in WORD.finditer(text)]
        notices = apart(sorted(found, key=lambda w: (-w[0], -w[1], w[2], w[4])))
        return [{"license": name, "similarity": dice, "start": spots[a][0],
                 "length": TAIL.match(text, spots[b][1]).end() - spots[a][0]}
                for _, dice, a, b, name in sorted(notices, key=lambda w: w[2])]


def scan_licenses(docs: DataFrame, templates: dict[str, list[str]] | None = None, least: float = 0.8,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licences named in each text: ``doc_id, licenses``, an array of structs in text order.

    Each entry has ``license, similarity, start, length``: a window of words like one of
    the templates, and its place in the text. Windows run over the words of the whole
    text, so a notice may be wrapped over lines, stand behind comment marks or within a
    sentence. Every document has a row; the array is empty for null and empty texts and
    those that name no licence. Repeated rows are returned as often as they come.
    """
    chosen = templates or TEMPLATES
    entry = pa.struct([("license", pa.string()), ("similarity", pa.float64()),
                       ("start", pa.int64()), ("length", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = LicenseIndex(chosen, least)
        for batch in batches:
            found = [index.find(text.as_py() or "") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(entry))],
                                             ["doc_id", "licenses"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, licenses array<struct<license:string,similarity:double,"
                                "start:bigint,length:bigint>>")
