"""Exact, near and passage deduplication against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from wayfare.llm.exact_dedup import document_names, exact_duplicates, without_exact_duplicates
from wayfare.llm.near_dedup import near_duplicates, without_near_duplicates
from wayfare.llm.passage_dedup import compact_windows, repeated_passages

ODD = [(1, None), (2, ""), (3, " \n"), (4, "one"), (5, "one"), (6, "ONE"), (7, "é" * 9000), (8, "é" * 9000),
       (9, "é" * 8999 + "e"), (4, "one"), (None, "no id")]


def made_up_text(rng, words):
    return " ".join(f"w{rng.randrange(5000)}x" for _ in range(words))


def test_exact_duplicates_keep_the_largest_id(make_docs):
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_duplicates(make_docs(ODD)).collect()}
    groups = defaultdict(set)
    for i, text in ODD:
        groups[text or ""].add(i)
    want = {i: (max(g, key=lambda x: -1 if x is None else x), len(g),
                i == max(g, key=lambda x: -1 if x is None else x), hashlib.sha256(t.encode()).hexdigest())
            for t, g in groups.items() for i in g}
    assert got == want


def test_block_names_survive_colliding_fingerprints(make_docs):
    def weak_at_first(block, seed):
        return (F.length(block).cast("long"), F.lit(0)) if seed == 0 else (F.xxhash64(block), F.lit(0))

    rows = [(1, "abcd" * 5), (2, "abce" * 5), (3, "abcd" * 5)]
    named = {r.doc_id: (r.level, r.name) for r in
             document_names(make_docs(rows), block_chars=4, fingerprint=weak_at_first).collect()}
    assert named[1] == named[3] != named[2]


def test_stages_return_the_columns_they_got(make_docs):
    docs = make_docs(ODD)
    for step in (without_exact_duplicates, without_near_duplicates):
        assert step(docs).schema == docs.schema
        assert step(docs.limit(0)).count() == 0
    assert sorted(r.text or "" for r in without_exact_duplicates(docs).collect()) == sorted({t or "" for _, t in ODD})


def linked(rows, size, percent):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            group[high] = low
    return {i: (len(s), root(i)) for i, s in sets.items()}


def test_near_duplicates_match_all_pairs(make_docs):
    rng = random.Random(5)
    base = made_up_text(rng, 120).split()
    rows = [(i, " ".join(made_up_text(rng, 1) if rng.random() < rng.choice([0.01, 0.04, 0.08]) else w for w in base))
            for i in range(10, 70)]
    rows += [(i, made_up_text(rng, 60)) for i in range(70, 90)] + [(1, None), (2, ""), (3, "a b"), (4, "A b"), (5, "b a")]
    want = linked(rows, 5, 80)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(make_docs(rows)).collect()}
    assert got == want
    assert near_duplicates(make_docs([])).count() == 0


def test_windows_cover_each_long_passage_once():
    rng = np.random.default_rng(3)
    values = rng.integers(0, 2**63, 60, dtype=np.uint64)
    windows = list(zip(*compact_windows(values, np.array([0, 25, 25]), np.array([25, 25, 60]), 6)))
    for low, high in ((0, 25), (25, 60)):
        for i in range(low, high):
            for j in range(i + 6, high + 1):
                inside = [c for a, c, b in windows if a <= i <= c < j <= b]
                assert inside == [i + int(values[i:j].argmin())]


def test_repeated_passages_are_found_and_measured(make_docs):
    rng = random.Random(8)
    passage = made_up_text(rng, 60)
    rows = [(i, f"{made_up_text(rng, 20 + i)} {passage} {made_up_text(rng, 30)}") for i in range(1, 6)]
    rows += [(i, made_up_text(rng, 150)) for i in range(6, 12)] + [(20, None), (21, ""), (None, passage)]
    found = repeated_passages(make_docs(rows)).collect()
    assert {r.doc_id for r in found} == {2, 3, 4, 5} and {r.same_as_id for r in found} == {1}
    for r in found:
        assert r.start_word <= 20 + r.doc_id and r.end_word >= 80 + r.doc_id and r.equal_words >= 60
    assert repeated_passages(make_docs([])).count() == 0


def test_repeated_passages_may_have_added_and_missing_words(make_docs):
    rng = random.Random(5)
    short, long = made_up_text(rng, 60).split(), made_up_text(rng, 400).split()
    added = short[:30] + ["added"] + short[30:]
    uneven = [w for i, word in enumerate(long) for w in ([word, "more"] if i % 90 == 44 else [] if i % 90 == 89 else [word])]
    rows = [(i, f"{made_up_text(rng, 40)} {' '.join(words)} {made_up_text(rng, 40)}")
            for i, words in enumerate((short, added, long, uneven), 1)]
    found = {(r.doc_id, r.same_as_id): r for r in repeated_passages(make_docs(rows)).collect()}
    assert set(found) == {(2, 1), (4, 3)}
    one, many = found[2, 1], found[4, 3]
    assert (one.start_word, one.end_word, one.same_as_start, one.same_as_end, one.equal_words) == (40, 101, 40, 100, 60)
    assert (many.start_word, many.end_word, many.same_as_start, many.same_as_end) == (40, 40 + len(uneven), 40, 440)


def test_passages_are_found_around_phrases_of_earlier_documents(make_docs):
    rng = random.Random(11)
    rows, want = [], set()
    for group in range(0, 400, 10):
        phrase, others = made_up_text(rng, 40), made_up_text(rng, 20)
        rows += [(group + i, f"{made_up_text(rng, 30)} {phrase} {made_up_text(rng, 30)}") for i in (1, 2)]
        rows += [(group + i, f"{made_up_text(rng, 30)} {phrase} {others} {made_up_text(rng, 30)}") for i in (5, 9)]
        want.add((group + 9, group + 5))
    assert {(r.doc_id, r.same_as_id) for r in repeated_passages(make_docs(rows)).collect()} == want


def test_passages_with_a_changed_word_are_found_around_phrases_of_earlier_documents(make_docs):
    rng = random.Random(12)
    rows, want = [], set()
    for group in range(0, 400, 10):
        phrase, others = made_up_text(rng, 36), made_up_text(rng, 40).split()
        changed = others[:6] + ["changed"] + others[7:]
        rows += [(group + i, f"{made_up_text(rng, 30)} {phrase} {made_up_text(rng, 30)}") for i in (1, 2, 3)]
        rows += [(group + i, f"{made_up_text(rng, 30)} {phrase} {' '.join(words[:22])} {made_up_text(rng, 30)}")
                 for i, words in ((5, others), (9, changed))]
        want.add((group + 9, group + 5))
    assert {(r.doc_id, r.same_as_id) for r in repeated_passages(make_docs(rows)).collect()} == want
