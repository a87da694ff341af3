"""Licence notices in documents, told apart by how well they compress each other.

A notice compresses to almost nothing when a compressor already knows its
wording.  Every block of text that may be a notice is compressed with each
known wording as dictionary; the wordings that save most are then compared
word by word, and only an exact enough one counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Licences by SPDX identifier, with the names that notices use.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPL version 2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPL version 3"],
    "ISC": ["ISC License"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPL version 3"],
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
}
PHRASES = ["Licensed under the {}.", "Licensed under {}.", "Released under the {}.",
           "This work is licensed under the {}.", "This work is licensed under a {}.",
           "This software is distributed under the terms of the {}."]
_GNU = ("is free software: you can redistribute it and/or modify it under the terms of the GNU {} License as "
        "published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
#: Longer notices.
TEXTS = {
    "GPL-2.0": "This program " + _GNU.format("General Public", 2),
    "GPL-3.0": "This program " + _GNU.format("General Public", 3),
    "LGPL-3.0": "This library " + _GNU.format("Lesser General Public", 3),
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted "
           "provided that the following conditions are met:",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
           "software and associated documentation files (the \"Software\"), to deal in the Software "
           "without restriction, including without limitation the rights to use, copy, modify, merge, "
           "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons "
           "to whom the Software is furnished to do so, subject to the following conditions:",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
           "without fee is hereby granted, provided that the above copyright notice and this "
           "permission notice appear in all copies.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use "
                  "this file except in compliance with the License. You may obtain a copy of the License at",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
               "copy of the MPL was not distributed with this file, You can obtain one at",
}
#: Every wording has one of these words; a text without any has no notice.
CUES = ("released", "distributed", "licence", "license", "licenced", "licensed", "permission", "redistribution", "redistribute",
        "spdx-license-identifier", "source")
CUE = r"(?i)(?:released|distributed) under|licen[sc]e|permission|redistribut|source code form"
#: What a wording must save of a block's size, and words in which a notice may differ, as shares.
LEAST_SAVED, MAX_DIFFERENT = 0.3, 0.05
_MARKS = ".,;:()\"'#/*<>!-%{}|"


def known_wordings() -> list[tuple[str, str]]:
    """``(licence, wording)`` of every known notice."""
    short = [(licence, phrase.format(name)) for licence, names in NAMES.items()
             for name in names for phrase in PHRASES]
    tags = [(licence, f"SPDX-License-Identifier: {licence}") for licence in NAMES]
    return short + tags + list(TEXTS.items())


def _plain(text: str) -> list[str]:
    """The words in lower case, without punctuation and the marks of comments."""
    return [word for word in (w.strip(_MARKS).lower() for w in text.split()) if word]


class NoticeFinder:
    """Finds the notices of one text; keeps a compressor per known wording."""

    def __init__(self, wordings: list[tuple[str, str]]):
        self.bare = zstandard.ZstdCompressor(level=3)
        self.known = []
        for licence, wording in wordings:
            words = _plain(wording)
            cue = next((i for i, word in enumerate(words) if word in CUES), 0)
            known = zstandard.ZstdCompressionDict(" ".join(words).encode(),
                                                  dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            self.known.append((licence, words, cue, zstandard.ZstdCompressor(level=3, dict_data=known)))

    def find(self, text: str | None) -> Iterator[tuple[int, str, float, int]]:
        """``(line, licence, saved, different)``: where a notice begins, the
        share of its size that the wording saves, and how many words differ."""
        words, lines = [], []
        for number, line in enumerate((text or "").split("\n")):
            plain = _plain(line)
            words += plain
            lines += [number] * len(plain)
        free = 0
        for at, word in enumerate(words):
            # A cue inside the notice found before begins no other one.
            if at >= free and word in CUES:
                found = self._best(words, at, free)
                if found:
                    licence, saved, different, start, free = found
                    yield lines[start], licence, saved, different

    def _best(self, words: list[str], at: int, free: int) -> tuple[str, float, int, int, int] | None:
        """The notice whose first cue stands at ``at``, and where it begins and ends."""
        ranked = []
        for licence, wording, cue, compressor in self.known:
            start = at - cue
            if start < free or words[at] != wording[cue]:
                continue
            block = words[start:start + len(wording)]
            data = " ".join(block).encode()
            saved = 1 - len(compressor.compress(data)) / len(self.bare.compress(data))
            if saved < LEAST_SAVED:
                continue
            same = sum(m.size for m in SequenceMatcher(None, wording, block, False).get_matching_blocks())
            different = len(wording) - same
            if different <= MAX_DIFFERENT * len(wording):
                # Of wordings that save as much, the longer one says more.
                ranked.append((-round(saved, 1), -len(wording), different, licence, saved, start))
        if not ranked:
            return None
        _, length, different, licence, saved, start = min(ranked)
        return licence, saved, different, start, start - length


def licence_notices(docs: DataFrame, wordings: list[tuple[str, str]] | None = None) -> DataFrame:
    """``(doc_id, line, licence, saved, different)`` for every licence notice in
    ``docs`` (``doc_id``, ``text``); other columns are ignored.

    ``line`` counts from 0.  Null texts have no notice; equal rows give equal
    notices.  Only texts with a cue word leave the JVM.
    """
    wordings = wordings or known_wordings()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NoticeFinder(wordings)
        for batch in batches:
            found = [(doc_id, *notice) for doc_id, text in
                     zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
                     for notice in finder.find(text)]
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.float64(), pa.int64()]
            columns = list(zip(*found)) or [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["doc_id", "line", "licence", "saved", "different"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .filter(F.col("text").rlike(CUE))
            .mapInArrow(find, "doc_id long, line long, licence string, saved double, different long"))
