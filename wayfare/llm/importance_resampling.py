"""Drawing documents that resemble a target set, by importance weights over hashed n-grams.

Every run of one to three words is a feature, counted in the bucket of its CRC-32. Words
repeat, so each one is hashed once: a dictionary holds the words met so far, bounded by
delimiters, in an Aho-Corasick automaton whose payload is a word's CRC and length. Scanning
a text emits the payloads of its words in order, and the CRC of a run of words follows from
the payloads of its neighbours, without touching its letters again.

The dictionary belongs to a worker process and only saves work: words that it lacks are
hashed one by one. It takes up such words while they are many, those that occur once left
out, and past a fixed size it starts afresh.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from zlib import crc32

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm.tables import numbered, stored
from wayfare.llm.words import small_slices

BUCKETS = 10_000
LONGEST_RUN = 3
LEAST_WORDS = 20
DRAWN_PERCENT = 5
SEED = 42
_PIECE_BYTES = 4 << 20
#: Letters of all words in the dictionary, and the longest word it takes.
_MOST_LETTERS, _LONGEST_WORD = 2 << 20, 64
#: New words are taken up when they are over one in so many.
_NEW_SHARE = 6

_SPACE = np.uint32(crc32(b" "))
#: Lower-case letters for capitals, and a space for every ASCII character but letters and digits.
_PLAIN = np.array([ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)] + list(range(128, 256)),
                  dtype=np.uint8)


@lru_cache(maxsize=64)
def _zeros_table(power: int) -> np.ndarray:
    """What ``2 ** power`` zero bytes make of a CRC, for each value of each of its four bytes."""
    if power == 0:
        bits = np.arange(256, dtype=np.uint32)
        low = np.array([crc32(bytes([b])) ^ crc32(b"\0") for b in range(256)], dtype=np.uint32)
        return np.stack([low, *[bits << np.uint32(8 * k) for k in range(3)]])
    half = _zeros_table(power - 1)
    return _after_zeros(half, half)


def _after_zeros(crcs: np.ndarray, table: np.ndarray) -> np.ndarray:
    out = table[0][crcs & np.uint32(255)]
    for k in range(1, 4):
        out = out ^ table[k][(crcs >> np.uint32(8 * k)) & np.uint32(255)]
    return out


def joined_crc(first: np.ndarray, second: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of two joined byte strings, from the CRC of each and the second's length."""
    out = first.copy()
    for power in range(int(lengths.max(initial=0)).bit_length()):
        moved = np.flatnonzero(lengths >> power & 1)
        out[moved] = _after_zeros(out[moved], _zeros_table(power))
    return out ^ second


class WordDictionary:
    """Payloads of known words, found by one pass of an automaton over a text."""

    def __init__(self):
        self._clear()

    def _clear(self) -> None:
        self._automaton, self._letters = ahocorasick.Automaton(ahocorasick.STORE_INTS), 0

    def payloads(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each word of ``text`` ends, its CRC and its length; ``text`` begins and ends with a space."""
        inside = np.frombuffer(text, np.uint8) != 32
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        starts, ends = edges[::2], edges[1::2]
        crcs, new = np.zeros(len(ends), np.uint32), np.ones(len(ends), bool)
        if self._letters:
            # One character a byte, so that places in the string are places in the bytes.
            hits = np.fromiter(chain.from_iterable(self._automaton.iter(text.decode("latin-1"))), np.int64).reshape(-1, 2)
            at = np.searchsorted(ends, hits[:, 0])
            crcs[at], new[at] = hits[:, 1], False
        new = np.flatnonzero(new)
        words = [text[start:end] for start, end in zip(starts[new].tolist(), ends[new].tolist())]
        crcs[new] = np.fromiter(map(crc32, words), np.uint32, len(words))
        if _NEW_SHARE * len(new) > len(ends):
            self._learn(words)
        return ends, crcs, ends - starts

    def _learn(self, words: list[bytes]) -> None:
        """Take up the ``words`` that occur again."""
        again = [word for word, count in Counter(words).items() if count > 1 and len(word) <= _LONGEST_WORD]
        letters = sum(map(len, again))
        if self._letters + letters > _MOST_LETTERS:
            self._clear()
        for word in again:
            self._automaton.add_word(f" {word.decode('latin-1')} ", crc32(word))
        if again:
            self._automaton.make_automaton()
            self._letters += letters


_dictionary = WordDictionary()


def _words(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """CRC, length and row of the words of ``texts``, in pieces of bounded size.

    A piece begins with the last words of the one before, so that runs across the cut are
    whole; the last number says how many those are.
    """
    joined = _PLAIN[np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)].tobytes()
    limits = np.cumsum([len(text) + 1 for text in texts])
    start, before = 0, (np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64))
    while start < len(joined) - 1:
        end = joined.find(b" ", start + _PIECE_BYTES)
        end = len(joined) - 1 if end < 0 else end
        ends, crcs, lengths = _dictionary.payloads(joined[start:end + 1])
        piece = tuple(map(np.concatenate, zip(before, (crcs, lengths, np.searchsorted(limits, ends + start)))))
        yield *piece, len(before[0])
        before = tuple(column[-(LONGEST_RUN - 1):] for column in piece)
        start = end


def text_features(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Row and bucket of every run of words of the ``texts``, and the length of these runs."""
    for crcs, lengths, row, known in _words(texts):
        runs = crcs
        for more in range(LONGEST_RUN):
            if more:
                spaced = joined_crc(runs[:-1], np.full(max(len(runs) - 1, 0), _SPACE), np.ones(max(len(runs) - 1, 0), np.int64))
                runs = joined_crc(spaced, crcs[more:], lengths[more:])
            new = np.arange(len(runs)) + more >= known
            whole = np.flatnonzero(new & (row[more:] == row[:len(runs)]))
            yield row[whole], (runs[whole] % BUCKETS).astype(np.int64), more + 1


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features all rows of ``text`` have in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in small_slices(batch, "text"):
                for _, buckets, _ in text_features(_as_bytes(part.column("text"))):
                    counts += np.bincount(buckets, minlength=BUCKETS)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n  # one row per bucket
    return counts


def _as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much more frequent each bucket is in the target, rounded down."""
    s_all, t_all = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all)))
                     for s, t in zip(corpus.tolist(), target.tolist())])


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, least_words: int = LEAST_WORDS,
             seed: int = SEED) -> DataFrame:
    """Documents with the importance of each for the ``target`` and the rank of those drawn.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``. One row per row of ``docs``:
    ``doc_id``, ``n_features``, ``weight`` (the sum of the gains of its features' buckets),
    ``score`` (the weight and a random term that depends on id and ``seed`` only) and
    ``rank``. Of the documents with ``least_words`` words or more, the ``percent`` percent
    with the highest scores are drawn and ranked from 1, ties by the smaller id; the random
    terms make this a draw without replacement in proportion to the weights.

    A null or empty text has no features and weight 0; a null id draws its random term like
    an empty one. Repeated rows are scored and ranked one by one. An empty target makes rare
    buckets weigh more; an empty table gives no rows.
    """
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    gains = bucket_gains(bucket_counts(rows.select("text")), bucket_counts(target.select("text")))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_slices(batch, "text"):
                features, words, weight = np.zeros((3, len(part)), np.int64)
                for row, buckets, length in text_features(_as_bytes(part.column("text"))):
                    found = np.bincount(row, minlength=len(part))
                    features += found
                    words += found if length == 1 else 0
                    weight += np.bincount(row, gains[buckets], minlength=len(part)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, (features, words, weight))],
                                                 names=["doc_id", "n_features", "n_words", "weight"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0 ** 32
    scored = stored(rows.mapInArrow(weigh, f"doc_id {kind}, n_features long, n_words long, weight long")
                    .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))), "importance")
    able = F.col("n_words") >= least_words
    drawn = scored.where(able).count() * percent // 100
    place = F.col("number")
    return (numbered(scored, F.desc(able), F.desc("score"), F.asc("doc_id"))
            .select("doc_id", "n_features", "weight", "score", F.when(place < drawn, place + 1).alias("rank")))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twentieth of ``documents`` that most resembles the ``benchmark`` texts, drawn by importance."""
    return resample(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                    spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
