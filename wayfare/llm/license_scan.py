"""License notices and full license texts in documents.

Templates are indexed by winnowed fingerprints: hashes of short runs of words, of which the
smallest in every few neighbours are kept. Fingerprints that a text shares with a template
and that agree on where the template would begin make a candidate. A banded alignment then
finds the template's words in the text, in order, and with them the coverage and the span.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm.words import Words, find_words, mix, small_slices, spread

# Notices as their licenses recommend them or as they are commonly written.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "MIT": "Released under the MIT License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "MIT-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 "associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "BSD-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                 "provided that the following conditions are met",
    "GPL-notice": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                  "General Public License as published by the Free Software Foundation",
    "LGPL-notice": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
                   "Lesser General Public License as published by the Free Software Foundation",
    "AGPL-notice": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                   "Affero General Public License as published by the Free Software Foundation",
    "MPL-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "MPL-2.0": "Licensed under the Mozilla Public License, Version 2.0",
    "ISC": "Released under the ISC License",
    "ISC-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
                 "is hereby granted, provided that the above copyright notice and this permission notice appear in all "
                 "copies",
    "BSD": "Released under the BSD License",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC-BY-long": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-SA-long": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "CC-BY-NC-long": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
}
LEAST_WORDS, MOST_WORDS = 3, 1_000_000
LEAST_COVERAGE = 0.8
SHORT_TEMPLATE = 40
MOST_REPEATS = 8
ALIGNED_AT_ONCE = 1 << 20
SCHEMA = "doc_id long, license string, coverage double, start_byte long, end_byte long, passage string"


@cache
def full_texts() -> dict[str, str]:
    """The whole texts of common licenses, without their copyright lines."""
    return {f"{path.stem}-text": path.read_text("utf-8") for path in sorted((Path(__file__).parent / "licenses").glob("*.txt"))}


def run_hashes(hashes: np.ndarray, run: int) -> np.ndarray:
    """A hash of every ``run`` consecutive words."""
    out = np.zeros(max(len(hashes) - run + 1, 0), np.uint64)
    for k in range(run):
        out = mix(out + hashes[k:k + len(out)])
    return out


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Places of the smallest hash in each ``window`` neighbours, each place once."""
    if window == 1 or len(hashes) < window:
        return np.arange(len(hashes))
    smallest = np.lib.stride_tricks.sliding_window_view(hashes, window).argmin(axis=1)
    return np.unique(smallest + np.arange(len(smallest)))


@dataclass
class Template:
    """A template's words as numbers; ``slack`` words may be added or missing before it is lost.

    A passage with ``least`` of the words, broken in one place more than words are missing,
    shares at least ``shared`` fingerprints with the template.
    """

    words: np.ndarray
    least: int
    slack: int
    shared: int = 1


class FingerprintIndex:
    """From the fingerprints of runs of ``run`` words to the templates and places that have them."""

    def __init__(self, run: int, window: int, templates: dict[int, Template], hashes: dict[int, np.ndarray]):
        self.run, self.window = run, window
        keys, owners, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for number, template in templates.items():
            own = run_hashes(hashes[number], run)
            at = winnow(own, window)
            _, of, repeats = np.unique(own[at], return_inverse=True, return_counts=True)
            telling = at[repeats[of] <= MOST_REPEATS]  # phrases that a long license repeats all over say little
            breaks = len(template.words) - template.least + 2
            surely = math.ceil((template.least - breaks * (run + window - 2)) / window)
            template.shared = max(1, surely - (len(at) - len(telling)))
            keys.append(own[telling])
            owners.append(np.full(len(telling), number))
            places.append(telling)
        keys, owners, places = map(np.concatenate, (keys, owners, places))
        order = np.argsort(keys, kind="stable")
        self.owners, self.places = owners[order], places[order]
        self.keys, self.first, self.size = np.unique(keys[order], return_index=True, return_counts=True)

    def hits(self, text: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Template, place in it and place in the text of every shared fingerprint."""
        own = run_hashes(text.hashes, self.run)
        at = winnow(own, self.window)
        if not len(self.keys) or not len(at):
            return (np.zeros(0, np.int64),) * 3
        key = np.minimum(np.searchsorted(self.keys, own[at]), len(self.keys) - 1)
        found = self.keys[key] == own[at]
        at, key = at[found], key[found]
        postings = spread(self.first[key], self.size[key])
        return self.owners[postings], self.places[postings], np.repeat(at, self.size[key])


def candidate_starts(begins: np.ndarray, template: Template) -> np.ndarray:
    """Places near which the template may begin: those that enough of the sorted ``begins``
    agree on, one for each stretch of ``slack`` words."""
    enough = np.searchsorted(begins, begins + template.slack, side="right") - np.arange(len(begins)) >= template.shared
    begins, out = np.unique(begins[enough]), []
    k = 0
    while k < len(begins):
        out.append(begins[k])
        k = int(np.searchsorted(begins, begins[k] + template.slack, side="right"))
    return np.array(out, np.int64)


def align(template: Template, codes: np.ndarray, starts: np.ndarray, first: np.ndarray,
          last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Matched words, start and end of the template's best alignment near each of ``starts``.

    The alignment keeps the most words in order, then begins latest and ends earliest. It
    stays in a band three times as wide as the slack, within the text ``first`` to ``last``.
    A cell holds matched words, start and end in one number, so that the larger is better.
    """
    size, width = len(template.words), 3 * template.slack + 1
    base = starts - template.slack
    at = base[:, None] + np.arange(size + width)
    inside = (at >= first[:, None]) & (at < last[:, None])
    text = np.where(inside, codes[np.clip(at, 0, len(codes) - 1)], -1)
    one, field = 1 << 42, (1 << 21) - 1
    best = np.zeros((len(starts), width + 1), np.int64)  # the last column is the band's edge
    for row, word in enumerate(template.words.tolist()):
        place = row + np.arange(width)
        before = best[:, :-1]
        grown = np.where(before > 0, (before | field) + one, one + (place << 21) + field) - place
        kept = np.where(text[:, row:row + width] == word, grown, 0)
        best[:, :-1] = np.maximum.accumulate(np.maximum(kept, best[:, 1:]), axis=1)
    best = best[:, -2]
    return best >> 42, base + (best >> 21 & field), base + field - (best & field) + 1


def without_overlaps(found: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Of (start, end, matched words) that overlap, the one with the most matched words."""
    out: list[tuple[int, int, int]] = []
    for one in sorted(found):
        if not out or one[0] >= out[-1][1]:
            out.append(one)
        elif one[2] > out[-1][2]:
            out[-1] = one
    return out


def most_specific(found: list[tuple[int, int, int, int]], known: list[Template]) -> list[tuple[int, int, int, int]]:
    """``found`` (start, end, matched words, template) without those that another template of
    similar length fits better: a CC BY-NC notice also has all words of a CC BY notice."""
    def beaten(one: tuple[int, int, int, int], others: list[tuple[int, int, int, int]]) -> bool:
        return any(two[0] < one[1] and one[0] < two[1] and two[2] < 2 * one[2]
                   and (one[2], -len(known[one[3]].words)) < (two[2], -len(known[two[3]].words)) for two in others)

    out, group, end = [], [], 0
    for one in [*sorted(found), None]:
        if group and (one is None or one[0] >= end):  # nothing reaches past here
            out += [own for own in group if not beaten(own, group)]
            group = []
        if one is not None:
            group.append(one)
            end = max(end, one[1]) if len(group) > 1 else one[1]
    return out


def scan_licenses(docs: DataFrame, templates: dict[str, str] | None = None, id_col: str = "doc_id",
                  text_col: str = "text", least_coverage: float = LEAST_COVERAGE) -> DataFrame:
    """Passages that match a template, one row per passage and template.

    ``coverage`` is the share of the template's words found in order; ``start_byte`` and
    ``end_byte`` delimit the ``passage`` in the UTF-8 text. Case and punctuation don't
    count. A passage is surely found if at most a fifth of the words is changed, missing or
    added; one with more words added may be. Where templates of similar length match the same
    words, the one with the most matched words stays, or the shorter one. A null or empty text
    has no match; null ids stay null; a repeated row gives its matches again. Templates of fewer
    than three words or more than a million are an error. They travel with the query, so they
    should be a license list, not a corpus.
    """
    templates = TEMPLATES | full_texts() if templates is None else templates
    names = list(templates)
    found = find_words(pa.array(list(templates.values()), pa.string()), letters_only=True)
    sizes = np.diff(found.bounds)
    if len(names) and not LEAST_WORDS <= sizes.min() <= sizes.max() <= MOST_WORDS:
        raise ValueError(f"a template needs {LEAST_WORDS} to {MOST_WORDS} words")
    keys, numbers = np.unique(found.hashes, return_inverse=True)
    known = [Template(numbers[a:b], math.ceil(least_coverage * (b - a) - 1e-9), max(1, int(b - a) // 5))
             for a, b in zip(found.bounds, found.bounds[1:])]
    hashes = {k: found.hashes[a:b] for k, (a, b) in enumerate(zip(found.bounds, found.bounds[1:]))}
    # Few words leave only short runs whole, so each of them counts; longer templates need fewer.
    indexes = [FingerprintIndex(2, 1, {k: t for k, t in enumerate(known) if len(t.words) <= SHORT_TEMPLATE}, hashes),
               FingerprintIndex(3, 2, {k: t for k, t in enumerate(known) if len(t.words) > SHORT_TEMPLATE}, hashes)]
    apart = 4 * int(sizes.max(initial=0))

    def matches(text: Words) -> dict[int, list[tuple[int, int, int, int]]]:
        """By row: start, end, matched words and template."""
        out: dict[int, list[tuple[int, int, int, int]]] = {}
        codes = np.minimum(np.searchsorted(keys, text.hashes), len(keys) - 1)
        codes[keys[codes] != text.hashes] = -2
        for index in indexes:
            owner, place, at = index.hits(text)
            row = np.searchsorted(text.bounds, at, side="right") - 1
            begins = at - place + row * apart  # rows lie too far apart to meet
            order = np.lexsort((begins, owner))
            owner, begins, row = owner[order], begins[order], row[order]
            for number in np.unique(owner):
                template, own = known[number], slice(*np.searchsorted(owner, [number, number + 1]))
                starts = candidate_starts(begins[own], template)
                rows = row[own][np.searchsorted(begins[own], starts)]
                starts = starts - rows * apart
                spans: dict[int, list[tuple[int, int, int]]] = {}
                step = max(1, ALIGNED_AT_ONCE // (len(template.words) + 3 * template.slack))
                for k in range(0, len(starts), step):
                    of = rows[k:k + step]
                    matched, start, end = align(template, codes, starts[k:k + step], text.bounds[of], text.bounds[of + 1])
                    for i in np.flatnonzero(matched >= template.least):
                        spans.setdefault(int(of[i]), []).append((int(start[i]), int(end[i]), int(matched[i])))
                for one, passages in spans.items():
                    out.setdefault(one, []).extend((*span, int(number)) for span in without_overlaps(passages))
        return out

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_slices(batch, "text"):
                text = find_words(part.column("text"), letters_only=True)
                origins, rows = row_starts(part.column("text")), []
                for row, passages in sorted(matches(text).items() if names else ()):
                    origin = origins[row]
                    raw = part.column("text")[row].as_py().encode()
                    for start, end, matched, number in most_specific(passages, known):
                        a, b = int(text.starts[start] - origin), int(text.ends[end - 1] - origin)
                        rows.append((part.column("doc_id")[row].as_py(), names[number], matched / len(known[number].words),
                                     a, b, raw[a:b].decode("utf-8", "replace")))
                columns = list(zip(*rows)) or [[]] * 6
                kinds = [pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64(), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                 names=[f.split()[0] for f in SCHEMA.split(", ")])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(scan, SCHEMA))


def row_starts(texts: pa.Array) -> np.ndarray:
    """The byte at which each text begins when all are written in a row; nulls take none."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0)).astype(np.int64)
    return np.cumsum(sizes) - sizes


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in all documents."""
    return scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
