"""Vector search, hard negatives and importance resampling against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from wayfare.llm import importance_resampling, neighbours
from wayfare.llm.hard_negatives import Columns, hard_negatives
from wayfare.llm.importance_resampling import WordDictionary, resample
from wayfare.llm.neighbours import nearest_neighbours

NAN, INF = float("nan"), float("inf")
VECTORS = "id long, vector array<float>, label int, distance int, query string"


def made_up_vectors(count, size=24, seed=3):
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((8, size))
    rows = [(i, [float(np.float32(x)) for x in centres[i % 8] + rng.standard_normal(size) / 2], i % 4) for i in range(count)]
    return rows + [(count + i, rows[7][1], i % 4) for i in range(40)]  # copies


def odd_vectors(size=24):
    return [(9001, None, 1), (9002, [0.0] * size, 1), (9003, [1.0] * (size - 1) + [None], 1), (9004, [NAN] * size, 1),
            (9005, [INF] + [1.0] * (size - 1), 2), (9006, [1.0], 2), (9007, [], 2), (None, [1.0] * size, 2)]


def table(spark, rows):
    return spark.createDataFrame([(i, v, label, 0, "x") for i, v, label in rows], VECTORS).repartition(3)


def test_neighbours_equal_brute_force_when_all_lists_are_read(spark):
    rows = made_up_vectors(600)
    vectors = table(spark, rows + odd_vectors())
    got = {}
    for r in nearest_neighbours(vectors, vectors.where("id % 10 = 7 or id > 9000"), k=5, recall=1).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.id, r.distance))
    x, ids = np.array([v for _, v, _ in rows]), np.array([i for i, _, _ in rows])
    for i in ids[ids % 10 == 7]:
        apart = np.sqrt(((x - x[i]) ** 2).sum(1))
        order = [j for j in np.lexsort((ids, apart)) if j != i][:5]
        assert [(rank, j) for rank, j, _ in sorted(got.pop(i))] == [(rank + 1, ids[j]) for rank, j in enumerate(order)]
    assert not got


def test_neighbours_found_in_few_lists(spark, monkeypatch):
    rows = made_up_vectors(3000)
    vectors = table(spark, rows)
    asked = []
    monkeypatch.setattr(neighbours, "lists_needed", lambda *a, needed=neighbours.lists_needed: asked.append(needed(*a)) or asked[-1])
    got = {(r.query_id, r.id) for r in nearest_neighbours(vectors, vectors.where("id % 20 = 1")).collect()}
    x = np.array([v for _, v, _ in rows])
    want = {(i, int(j)) for i in range(1, len(rows), 20)
            for j in [j for j in np.argsort(((x - x[i]) ** 2).sum(1), kind="stable") if j != i][:10]}
    assert len(got & want) >= 0.95 * len(want)
    assert asked[0] < 54  # of 55 lists


def test_few_and_no_vectors(spark):
    two = table(spark, made_up_vectors(8)[:2] + odd_vectors())
    assert [(r.query_id, r.rank, r.id) for r in nearest_neighbours(two, two, recall=1).orderBy("query_id").collect()] == [(0, 1, 1), (1, 1, 0)]
    assert nearest_neighbours(two.limit(0), two.limit(0)).count() == 0
    assert nearest_neighbours(two, two.limit(0)).count() == 0
    numbers = two.select("id", "label", F.lit(None).cast("array<long>").alias("vector"))
    assert hard_negatives(numbers, F.lit(True)).count() == 0


@pytest.mark.parametrize("spread", [3, 200])
def test_hard_negatives_equal_brute_force(spark, spread):
    rng = random.Random(spread)
    rows = [(i, [rng.randint(-spread, spread) for _ in range(20)], rng.choice([1, 2, 2, 3])) for i in range(400)]
    rows += [(400 + i, rows[5][1], i % 3 + 1) for i in range(30)]
    odd = [(900, None, 1), (901, rows[0][1], None), (None, rows[0][1], 1), (902, [1, None] * 10, 1), (903, [1], 2), (904, rows[3][1], 7)]
    df = spark.createDataFrame([(*r, 0) for r in rows + odd], "id long, vector array<int>, label int, window int").repartition(4)
    got = {tuple(r) for r in hard_negatives(df, F.col("id") % 9 == 5, positives=3, negatives=4).collect()}
    rows.append(odd[-1])
    want = set()
    for anchor, vector, label in (r for r in rows if r[0] % 9 == 5):
        scored = sorted((-int(np.dot(vector, v)), i, other) for i, v, other in rows if i != anchor)
        for score, positive, _ in [r for r in scored if r[2] == label][:3]:
            inside = [r for r in scored if r[2] != label and 80 * -score <= 100 * -r[0] <= 100 * -score][:4]
            want |= {(anchor, positive, rank + 1, i, -score, -s) for rank, (s, i, _) in enumerate(inside)}
    assert got == want and want


def test_vertical_scan_keeps_exactly_the_scores_in_the_windows():
    rng = np.random.default_rng(1)
    vectors, anchor = rng.integers(-50, 50, (500, 33)), rng.integers(-50, 50, 33)
    scores = vectors @ anchor
    low, high = np.array([2000, 5000]), np.array([2500, 9000])
    left, score = Columns(vectors).scan(anchor, np.arange(500) % 3 > 0, low, high)
    inside = ((scores >= 2000) & (scores <= 2500)) | ((scores >= 5000) & (scores <= 9000))
    assert left.tolist() == np.flatnonzero(inside & (np.arange(500) % 3 > 0)).tolist()
    assert score.tolist() == scores[left].tolist()


WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def brute_features(text):
    words = WORD.findall(re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    return len(words), [crc32(b" ".join(words[i:i + n])) % 10000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def brute_resample(docs, target):
    found = {i: brute_features(text) for i, text in docs}
    corpus, wanted = Counter(), Counter()
    for _, features in found.values():
        corpus.update(features)
    for text in target:
        wanted.update(brute_features(text)[1])
    s, t = corpus.total() + 10000, wanted.total() + 10000
    out = {}
    for i, (_, features) in found.items():
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t))) for b in features)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None]
    able = sorted((i for i in out if found[i][0] >= 20), key=lambda i: (-out[i][2], i))
    for place, i in enumerate(able[:5 * len(able) // 100]):
        out[i][3] = place + 1
    return out


def test_resampling_equals_brute_force(make_docs, monkeypatch):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcXYZé9ßж") for _ in range(rng.randint(1, 12))) for _ in range(300)]
    rows = [(i, " ".join(rng.choice(vocabulary) for _ in range(rng.randint(0, 60)))) for i in range(300)]
    rows += [(1000, None), (1001, ""), (1002, " \n\x7f"), (1003, "one"), (1004, "x" * 5000 + "-" + "y" * 100),
             (1005, "\x00a\x00b`c{d~e  f" * 4000)]
    target = [rows[4][1], None, "", rows[9][1]]
    want = brute_resample(rows, target)
    docs = make_docs(rows)
    wanted = make_docs(list(enumerate(target)))
    assert {r[0]: list(r)[1:] for r in resample(docs, wanted).collect()} == want
    assert resample(docs.limit(0), wanted).count() == 0


def test_features_do_not_depend_on_pieces_or_on_the_dictionary(monkeypatch):
    rng = random.Random(8)
    text = " ".join("".join(rng.choice("ab") for _ in range(rng.randint(1, 6))) for _ in range(3000))
    want = Counter(brute_features(text)[1])
    for piece, letters in ((100, 1 << 20), (1 << 20, 1 << 20), (700, 60)):
        monkeypatch.setattr(importance_resampling, "_PIECE_BYTES", piece)
        monkeypatch.setattr(importance_resampling, "_MOST_LETTERS", letters)
        monkeypatch.setattr(importance_resampling, "_dictionary", WordDictionary())
        for _ in range(2):
            got, rows = Counter(), set()
            for row, buckets, _ in importance_resampling.text_features([b"", text.encode(), b"a"]):
                got.update(buckets[row == 1].tolist())
                rows |= set(row.tolist())
            assert got == want and rows == {1, 2}
