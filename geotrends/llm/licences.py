"""Licence notices in texts, found by Dice coefficient over word bigrams.

Whole licence texts are looked for as runs of lines. Outside them each line, each paragraph of
several lines and each sentence is normalised and compared with the templates of short notices. Two sets of ``a`` and ``b`` bigrams reach a Dice coefficient of ``t`` only if the
smaller one has at least ``t / (2 - t)`` of the larger one's size, so most templates are left
out by size alone; of the rest, only those that share a bigram are compared.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrends.llm.columns import whole_text

# Usual notices of common licences, by SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are "
                     "permitted provided that the following conditions are met:"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the "
                "GNU General Public License as published by the Free Software Foundation; either version 2 of the "
                "License, or (at your option) any later version."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the "
                 "GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 "
                 "of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This library is free software: you can redistribute it and/or modify it under the terms of the "
                 "GNU Lesser General Public License as published by the Free Software Foundation, either version 3 "
                 "of the License, or (at your option) any later version."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the "
                 "GNU Affero General Public License as published by the Free Software Foundation, either version 3 "
                 "of the License, or (at your option) any later version."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the "
                "GNU General Public License as published by the Free Software Foundation, either version 3 of the "
                "License, or (at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
]

WORDS = re.compile(r"\w+")
# A full stop inside a notice, as in "v. 2.0", has no capital letter after it.
SENTENCE_END = re.compile(r"""(?<=[.!?])["')\]]*\s+(?=["'(\[]*[A-Z])""")


def licence_texts() -> list[tuple[str, str]]:
    """The unabridged licence texts that come with the package, by SPDX identifier."""
    folder = files("geotrends.llm") / "licence_texts"
    return sorted((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in folder.iterdir() if f.name.endswith(".txt"))


def bigrams(text: str) -> set[tuple[str, str]]:
    """Pairs of neighbouring words, lower-cased and without punctuation."""
    words = WORDS.findall(text.lower())
    return set(zip(words, words[1:]))


class Templates:
    """Licence templates, indexed by their bigrams; those of several paragraphs are whole texts."""

    def __init__(self, templates: list[tuple[str, str]], threshold: float):
        self.threshold = threshold
        self.templates = [(name, bigrams(text)) for name, text in templates if "\n\n" not in text.strip()]
        self.texts = [(name, bigrams(text)) for name, text in templates if "\n\n" in text.strip()]
        self.text_bigrams = set().union(*(grams for _, grams in self.texts))
        self.by_bigram = defaultdict(list)
        for i, (_, grams) in enumerate(self.templates):
            for gram in grams:
                self.by_bigram[gram].append(i)
        sizes = [len(grams) for _, grams in self.templates] or [0]
        self.ratio = threshold / (2 - threshold)
        self.least, self.most = min(sizes) * self.ratio, max(sizes) / self.ratio

    def best(self, text: str) -> tuple[str, float] | None:
        """The most similar template at or above the threshold; the first of equals."""
        grams = bigrams(text)
        if not self.least <= len(grams) <= self.most:
            return None
        shared = defaultdict(int)
        for gram in grams & self.by_bigram.keys():
            for i in self.by_bigram[gram]:
                shared[i] += 1
        scores = [(2 * n / (len(grams) + len(self.templates[i][1])), -i) for i, n in shared.items()]
        score, i = max(scores, default=(0.0, 0))
        return (self.templates[-i][0], score) if score >= self.threshold else None


    def whole_texts(self, lines: list[str]) -> list[tuple[int, int, str, float]]:
        """``(first line, lines, licence, dice)`` of the runs of lines most similar to a whole text, without overlaps."""
        words, ends = [], []
        for line in lines:
            words += WORDS.findall(line.lower())
            ends.append(len(words))
        grams = list(zip(words, words[1:]))
        known = self.text_bigrams.intersection(grams)
        runs = [run for name, text in self.texts if len(known) >= self.ratio * len(text)
                for run in self._runs(name, text, grams, ends)]
        chosen, taken = [], set()
        for at, n, name, score in sorted(runs, key=lambda run: (-run[3], run[0], run[1])):
            if taken.isdisjoint(range(at, at + n)):
                taken.update(range(at, at + n))
                chosen.append((at, n, name, score))
        return sorted(chosen)

    def _runs(self, name: str, text: set, grams: list, ends: list[int]) -> Iterator[tuple[int, int, str, float]]:
        """The best run of lines from each line on, if it reaches the threshold."""
        # A run has to hold this many of the text's bigrams, so it can't start after ``latest``.
        needed = math.ceil(self.ratio * len(text))
        last_places = sorted({gram: i for i, gram in enumerate(grams) if gram in text}.values())
        if len(last_places) < needed:
            return
        latest = last_places[-needed]
        for first, begin in enumerate([0, *ends[:-1]]):
            if begin > latest:
                return
            if text.isdisjoint(grams[begin:ends[first]]):
                continue
            seen, shared, at, best, length = set(), 0, begin, 0.0, 0
            for last in range(first, len(ends)):
                new = set(grams[at:max(at, ends[last] - 1)]) - seen
                at = max(at, ends[last] - 1)
                seen |= new
                shared += len(new & text)
                if len(seen) * self.ratio > len(text):
                    break
                if (score := 2 * shared / (len(seen) + len(text))) > best:
                    best, length = score, last - first + 1
            if best >= self.threshold:
                yield first, length, name, best


def notices(text: str, templates: Templates) -> Iterator[tuple[int, int, str, float]]:
    """``(first line, lines, licence, dice)`` of every whole text, line, paragraph and sentence that matches.

    Parts of a match are not listed again, except for lines of a paragraph. A sentence that
    is only a part of its line has 0 lines.
    """
    lines = text.split("\n")
    taken = set()
    for at, n, *found in templates.whole_texts(lines):
        taken.update(range(at, at + n))
        yield (at, n, *found)
    in_texts = frozenset(taken)
    for at, line in enumerate(lines):
        if at not in in_texts and (found := templates.best(line)):
            taken.add(at)
            yield (at, 1, *found)
    start = 0
    for at, line in enumerate([*lines, ""]):
        if not line.strip() or at in in_texts:
            paragraph = "\n".join(lines[start:at])
            if at - start > 1 and (found := templates.best(paragraph)):
                yield (start, at - start, *found)
            elif at > start:
                yield from _sentences(paragraph, start, taken, templates)
            start = at + 1


def _sentences(paragraph: str, line: int, taken: set[int], templates: Templates) -> Iterator[tuple[int, int, str, float]]:
    """Matching sentences of a paragraph that starts at ``line``, outside the lines ``taken``."""
    begin = 0
    for end in [*(m.end() for m in SENTENCE_END.finditer(paragraph)), len(paragraph)]:
        part = paragraph[begin:end]
        more = part.rstrip().count("\n")
        if len(part) < len(paragraph) and taken.isdisjoint(range(line, line + more + 1)) and (found := templates.best(part)):
            yield (line, more + 1 if more else 0, *found)
        begin, line = end, line + part.count("\n")


def scan_licences(docs: DataFrame, templates: list[tuple[str, str]] | None = None, threshold: float = 0.8,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per licence notice: the id, ``line`` (from 0), ``n_lines``, ``licence``, ``dice``.

    ``n_lines`` is 0 for a sentence within a longer line.
    Documents without a notice, null and empty texts give no rows. Repeated rows give
    repeated results. ``templates`` are pairs of a name and a text; by default the usual
    notices and the whole texts of common licences.
    """
    index = Templates([*TEMPLATES, *licence_texts()] if templates is None else templates, threshold)

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(row, *notice) for row, text in enumerate(batch.column(1))
                     for notice in notices(text.as_py(), index)]
            row, line, n_lines, licence, dice = zip(*found) if found else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())), pa.array(line, pa.int64()), pa.array(n_lines, pa.int64()),
                 pa.array(licence, pa.string()), pa.array(dice, pa.float64())],
                names=["id", "line", "n_lines", "licence", "dice"])

    rows = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(scanned, f"id {kind}, line long, n_lines long, licence string, dice double")
            .withColumnRenamed("id", id_col))
