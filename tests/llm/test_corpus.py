"""Packing, mixing, language, scoring, licenses, search and urls on small made-up rows."""

from __future__ import annotations

import base64
import math
import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

import corpus_pipeline
from wayfare.llm.hamming_search import binary_codes, nearest_codes
from wayfare.llm.language_id import (
    _sample,
    expected_counts,
    fit_languages,
    identify_languages,
    in_known_language,
    piece_key,
    read_pieces,
    word_scores,
)
from wayfare.llm.license_scan import full_texts, scan_licenses
from wayfare.llm.packing import pack_documents
from wayfare.llm.ppm_scoring import byte_probabilities, score_texts
from wayfare.llm.source_mixing import mix_sources
from wayfare.llm.url_templates import filter_urls
from wayfare.llm.words import find_words

# Made-up texts with accents, digits, special-token strings and odd white space.
TEXTS = [(1, "Don't stop: it's 42 days!"), (2, None), (3, ""), (4, "É un test <|endoftext|> ΟΔΟΣ\tx"),
         (5, "longer words " * 3000), (5, "again"), (None, "no id")]


def test_pieces_rebuild_every_document(make_docs, tokenizer_dir):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    pieces = pack_documents(make_docs(TEXTS), path, tiers=(64, 128, 256)).collect()
    docs, windows = defaultdict(list), defaultdict(list)
    for p in pieces:
        docs[p.doc_id, p.doc_tokens].append((p.start, np.frombuffer(p.token_ids, "<u4").tolist()))
        windows[p.sequence_id].append((p.offset, p.length, p.tier))
    tokenizer = Tokenizer.from_file(path)
    want = sorted((repr(i), [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]) for i, t in TEXTS)
    assert sorted((repr(i), sum((ids for _, ids in sorted(found)), [])) for (i, _), found in docs.items()) == want
    for parts in windows.values():
        parts.sort()
        assert [o for o, _, _ in parts] == [sum(n for _, n, _ in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n, _ in parts) <= parts[0][2]
    assert pack_documents(make_docs([]), path).count() == 0


def test_mixing_uses_everything_and_lifts_rare_sources(spark):
    rows = [(i, "one two three four", "big" if i % 10 else None, i) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, weight int")
    used = mix_sources(docs, max_repeats=2.0).select("doc.*", "epoch")
    counts = {r.source: (r.n, r.ids) for r in used.groupBy("source").agg(
        F.count("*").alias("n"), F.countDistinct("doc_id").alias("ids")).collect()}
    assert counts["big"] == (1800, 1800) and counts[None][1] == 200 and counts[None][0] == pytest.approx(400, abs=6)
    assert mix_sources(docs.limit(0)).count() == 0


def test_languages_of_unseen_texts(make_docs, spark, tokenizer_dir):
    # Two made-up languages with their own syllables.
    rng = random.Random(2)
    words = {"aa": ["bado", "kilu", "mora", "tesu"], "bb": ["schtra", "pfonk", "grelz", "vrast"]}
    rows = [(i, " ".join(rng.choice(words[k]) for _ in range(20)), k) for i in range(40) for k in ("aa", "bb")]
    labelled = spark.createDataFrame([(n, t, k) for n, (_, t, k) in enumerate(rows)] + [(99, None, "aa"), (98, "x", None)],
                                     "doc_id long, text string, lang string")
    model = fit_languages(labelled, os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken"), rounds=2)
    tests = make_docs([(1, "mora bado lukiba"), (2, "grelz pfonkra"), (3, None), (4, " 12 $"), (5, "é" * 500)])
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(tests, model).collect()}
    assert (got[1][0], got[2][0], got[3], got[4]) == ("aa", "bb", ("und", 0.0), ("und", 0.0))
    assert all(0 <= s <= 1 for _, s in got.values()) and got[5][0] in ("aa", "bb")
    empty = fit_languages(labelled.limit(0), os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken"))
    assert {r.lang_pred for r in identify_languages(tests, empty).collect()} == {"und"}


def test_language_sample_is_picked_by_id_and_moves_no_text(spark):
    # Made-up rows; ids 0 to 9 come twice, with other texts.
    rows = [(i, f"text {i}", "aa" if i % 5 else "bb", 0) for i in range(60)] + [(i, "again", "aa" if i % 5 else "bb", 0) for i in range(10)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string, _last int")
    hashes = {r.doc_id: r.h for r in labelled.select("doc_id", F.xxhash64("doc_id").alias("h")).collect()}
    want = []
    for lang in ("aa", "bb"):
        own = sorted((r for r in rows if r[2] == lang), key=lambda r: hashes[r[0]])
        chosen = {r[0] for r in own[:7]}
        want += [r[:3] for r in own if r[0] in chosen]
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = _sample(labelled, 7).select("doc_id", "text", "lang")
        assert sorted(map(tuple, found.collect())) == sorted(want)
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_words_sum_over_all_segmentations(tmp_path):
    vocabulary = [b" a", b"ab", b"bc", b"abcabcabca", b" abcabcabcabc", b"cab", b"in side", b"bcabcabcabcab"]
    (tmp_path / "ranks").write_bytes(b"".join(base64.b64encode(p) + b" %d\n" % i for i, p in enumerate(vocabulary)))
    pieces = read_pieces(str(tmp_path / "ranks"))
    probs = np.random.default_rng(1).dirichlet(np.ones(pieces.size), 2).T
    long_run = "".join(random.Random(3).choices(["abc", "ab", "x", "cabcabcabcabc"], k=700))
    texts = ["a", "abcabcabcabc", "xbcabcabcabcaby", "é" * 30, "abc" * 40, long_run]
    words = find_words(pa.array(texts))

    def number(piece):
        length = len(piece)
        return pieces.numbers[length][np.searchsorted(pieces.keys[length], np.uint64(piece_key(piece)))]

    known = {p: probs[number(p)] for p in [*vocabulary, *(bytes([b]) for b in range(256))] if p != b"in side"}

    def plain(word):
        """Log probabilities by the book; every step is scaled so that nothing vanishes."""
        data, reach, scale = b" " + word.encode(), [np.ones(2)], np.zeros(2)
        for end in range(1, len(data) + 1):
            total = sum(reach[-n] * known[data[end - n:end]] for n in range(1, min(end, 13) + 1) if data[end - n:end] in known)
            reach = [r / total for r in [*reach[-13:], total]]
            scale += np.log(total)
        return scale

    got = word_scores(words, np.arange(len(texts)), pieces, probs)
    assert np.allclose(got, [plain(t) for t in texts], rtol=1e-9)
    # The expected pieces of a word cover each of its bytes once.
    sizes = np.zeros(pieces.size)
    for length, numbers in pieces.numbers.items():
        sizes[numbers] = length
    for i, text in enumerate(texts):
        weights = (np.arange(len(texts)) == i).astype(float)
        covered = expected_counts(words, weights, pieces, probs[:, 0]) @ sizes
        assert covered == pytest.approx(len(text.encode()) + 1, rel=0.01 if i == 5 else 1e-9)


def test_only_learned_languages_stay(spark, tokenizer_dir):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")).select("doc_id", "text", "lang")
    model = fit_languages(docs, os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken"))
    rng = random.Random(1)
    # Letter noise made up for the test, and Finnish, Hungarian and Russian, which no label teaches.
    noise = " ".join("".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(6)) for _ in range(60))
    others = [noise, "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan.",
              "Minden emberi lény szabadon születik és egyenlő méltósága és joga van.",
              "Все люди рождаются свободными и равными в своем достоинстве и правах.", "12 $"]
    rows = docs.union(spark.createDataFrame([(-i, text, None) for i, text in enumerate(others, 1)], docs.schema))
    rows = rows.withColumns({"_fit": F.lit(1), "_found": F.lit("x")})
    found = in_known_language(rows, docs, model)
    assert found.schema == rows.schema
    kept = {r.doc_id for r in found.select("doc_id").collect()}
    assert not {i for i in kept if i < 0}
    assert {r.doc_id for r in docs.select("doc_id").collect()} == kept


def test_languages_are_learned_from_all_documents(spark):
    # Made-up texts: those of the last tenth, by hash of the id, have words of their own.
    docs = spark.range(2200).withColumn("place", F.row_number().over(Window.orderBy(F.xxhash64("id"), "id"))).select(
        F.col("id").alias("doc_id"), F.when(F.col("place") <= 2000, "mora bado kilu tesu mora bado kilu tesu")
        .otherwise("qxzvk wqjzx vvkqz xjqwz qxzvk wqjzx vvkqz xjqwz").alias("text"), F.lit("aa").alias("lang"))
    assert corpus_pipeline.keep_known_languages(spark, docs, "").count() == 2200


def test_scores_are_probabilities_and_need_no_frequent_entries(make_docs, spark):
    rows = [(i, text) for i, text in enumerate(["the cat sat", "the dog sat on the mat", None, "", "A zebra ran", "The cat ran"])]
    docs = make_docs(rows)
    some, none = (score_texts(docs, F.col("doc_id") < 4, frequent=n).orderBy("doc_id").collect()
                  for n in (1000, 0))
    for a, b in zip(some, none):
        assert a.score == pytest.approx(b.score) and a.base_score == pytest.approx(b.base_score) and a.score < 0
    assert [r.n_tokens for r in some] == [4, 7, 1, 1, 4, 4] and some[0].train_tokens == 13 and some[4].n_known == 1
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0
    # After every context of the known words, all 256 bytes together have probability 1.
    every = [(i, bytes([b]), int(b in b"abc"), 1) for i, b in enumerate(range(256)) if b != 32]
    words = spark.createDataFrame(every + [(300, b"", 0, 1)], "key long, word binary, trained long, seen long")
    first = byte_probabilities(words).where(F.shiftright("key", 8) == 32)
    assert first.agg(F.sum(F.pow(F.lit(10.0), "v0"))).collect()[0][0] == pytest.approx(1.0)


def test_scores_follow_the_running_text(make_docs):
    def plain(texts, scored):
        """The same model by the book, one byte at a time."""
        follows = defaultdict(lambda: defaultdict(int))
        for text in texts:
            data = b"\0\0\0 " + text.encode() + b"\xff"
            for at in range(4, len(data)):
                for order in range(5):
                    follows[data[at - order:at]][data[at]] += 1
        total, data = 0.0, b"\0\0\0 " + scored.encode() + b"\xff"
        for at in range(4, len(data)):
            chance, gone = 1.0, set()
            for order in range(4, -1, -1):
                offered = {b: n for b, n in follows[data[at - order:at]].items() if b not in gone}
                if not offered:
                    continue
                weight = sum(offered.values()) + len(follows[data[at - order:at]].keys() - gone)
                if data[at] in offered:
                    chance *= offered[data[at]] / weight
                    break
                chance *= len(offered) / weight
                gone |= offered.keys()
            else:
                chance /= 256 - len(gone)
            total += math.log10(chance)
        return total

    known = ["red fox, red fox, red hen", "a red fox ran"]
    scored = ["red fox", "fox red", "Red  zebra"]
    docs = make_docs(list(enumerate(known + scored)))
    got = {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") < 2).collect()}
    assert got[2] > got[3] + 0.5
    for i, text in enumerate(scored, 2):
        assert got[i] == pytest.approx(plain(known, text))


def test_licenses_are_found_despite_changes(make_docs):
    rows = [(1, "é intro.\nReleased under the MIT License. Code"), (2, "Licensed under the new Apache License Version 2.0"),
            (3, "released a license under the sea"), (4, None), (5, "")]
    got = {(r.doc_id, r.license): r.passage for r in scan_licenses(make_docs(rows)).collect()}
    assert got == {(1, "MIT"): "Released under the MIT License",
                   (2, "Apache-2.0"): "Licensed under the new Apache License Version 2.0"}


def test_usual_notices_and_full_texts_are_licenses(make_docs):
    mpl = full_texts()["MPL-2.0-text"]
    rows = [(1, "x Released under MIT License."), (2, "Licensed under CC BY-SA 4.0"), (3, "Licensed under CC BY-NC 4.0"),
            (4, "Licensed under CC BY 4.0"), (5, f"Intro. {mpl} More."), (6, "Released under the ISC License"),
            (7, "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "Affero General Public License as published by the Free Software Foundation")]
    got = defaultdict(dict)
    for r in scan_licenses(make_docs(rows)).collect():
        got[r.doc_id][r.license] = r.coverage
    assert got.pop(5)["MPL-2.0-text"] == 1
    assert got == {1: {"MIT": 0.8}, 2: {"CC-BY-SA-4.0": 1}, 3: {"CC-BY-NC-4.0": 1}, 4: {"CC-BY-4.0": 1}, 6: {"ISC": 1},
                   7: {"AGPL-notice": 1}}


def test_license_spans_equal_a_full_alignment(make_docs):
    template = "a b c d e f g h i j"
    rng = random.Random(5)
    rows = []
    for i in range(300):
        # Copies of the template with words changed, dropped or added, among other words.
        middle = []
        for word in template.split():
            kind = rng.random()
            middle += [] if kind < 0.08 else ["x"] if kind < 0.12 else [word, "y"] if kind < 0.16 else [word]
        rows.append((i, " ".join([*rng.choices("pqrst", k=rng.randrange(6)), *middle, *rng.choices("pqrst", k=4)])))

    def most_in_order(text):
        row = [0] * (len(text) + 1)
        for word in template.split():
            new = [0]
            for k, other in enumerate(text):
                new.append(max(row[k + 1], new[k], row[k] + (word == other)))
            row = new
        return row[-1]

    want = {i: most_in_order(t.split()) / 10 for i, t in rows}
    got = {r.doc_id: r for r in scan_licenses(make_docs(rows), {"made-up": template}).collect()}
    assert {i: r.coverage for i, r in got.items()} == {i: c for i, c in want.items() if c >= 0.8}
    for i, r in got.items():
        text = dict(rows)[i]
        words = r.passage.split()
        assert text[r.start_byte:r.end_byte] == r.passage and most_in_order(words) == r.coverage * 10
        assert most_in_order(words[1:]) < r.coverage * 10 > most_in_order(words[:-1])


def test_license_scan_of_odd_texts(make_docs):
    gpl = full_texts()["GPL-3.0-text"]
    # A near miss made up for the test: two words added after every second one.
    near_miss = " ".join(word + " the of" * (i % 2) for i, word in enumerate(gpl.split()))
    notice = "Released under the MIT License"
    rows = [(1, near_miss), (2, f"{notice} {notice}"), (2, notice), (None, notice), (3, "the of " * 50_000), (4, "under the")]
    got = sorted((str(r.doc_id), r.license, r.start_byte) for r in scan_licenses(make_docs(rows)).collect())
    assert got == [("2", "MIT", 0), ("2", "MIT", 0), ("2", "MIT", 31), ("None", "MIT", 0)]
    assert scan_licenses(make_docs([])).count() == 0 and scan_licenses(make_docs(rows), {}).count() == 0


def test_nearest_codes_match_a_full_scan(spark):
    rng = random.Random(1)
    codes = {i: 7 if i % 3 == 0 else rng.getrandbits(63) & rng.getrandbits(63) for i in range(120)}
    table = spark.createDataFrame(list(codes.items()), "id long, code long")
    got = defaultdict(list)
    for r in nearest_codes(table, table.where("id % 20 = 0"), 5).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.distance, r.neighbour_id))
    for q in range(0, 120, 20):
        assert got[q] == sorted(((codes[q] ^ c).bit_count(), i) for i, c in codes.items() if i != q)[:5]
    vectors = spark.createDataFrame([(1, [1.0, -1.0]), (2, None), (3, [])], "vec_id long, embedding array<float>")
    assert {r.id for r in binary_codes(vectors).collect()} == {1, 3}


def test_urls_by_rule_and_by_template(spark):
    # Made-up hosts; one rule labels most of a template that also holds unlabelled pages.
    rules = (("block", "x.org", "/spam/a"), ("allow", "x.org", "/spam/a-good"))
    urls = [f"https://X.org/spam/a{i}" for i in range(60)] + [f"https://x.org/spam/b{i}" for i in range(30)]
    urls += ["https://x.org/news/1", None, "no url", "http://h?q=://x.org/spam/a", "http://x.org/spam/a-good?z"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in filter_urls(pages, rules).collect()}
    assert {got[i].verdict for i in range(90)} == {"block"} and {got[i].rule for i in range(60, 90)} == {None}
    assert [(got[i].host, got[i].path, got[i].verdict) for i in range(90, 95)] == [
        ("x.org", "/news/1", "allow"), ("", "", "allow"), ("", "", "allow"), ("h", "", "allow"),
        ("x.org", "/spam/a-good", "allow")]
    assert math.isclose(got[91].block_share, 0.25) and filter_urls(pages.limit(0)).count() == 0


def test_urls_differ_beyond_their_sixth_segment(spark):
    # Made-up hosts: the eighth segment tells blocked pages from others.
    rules = (("block", "x.org", "/a/b/c/d/e/f/g/ads/x"), ("allow", "x.org", "/a/b/c/d/e/f/g/news/x"))
    urls = [f"http://x.org/a/b/c/d/e/f/g/{kind}/{name}{i}" for kind in ("ads", "news") for name in "xy" for i in range(30)]
    pages = spark.createDataFrame(list(enumerate([*urls, "http://x.org/" + "q/" * 300])), "page_id long, url string")
    got = {r.page_id: (r.rule is None, r.verdict) for r in filter_urls(pages, rules).collect()}
    assert {got[i] for i in range(30, 60)} == {(True, "block")} and {got[i] for i in range(90, 121)} == {(True, "allow")}
