"""Text scoring by prediction by partial matching over byte contexts.

The model is pretrained on a set of documents: a trie counts which bytes follow every
context of up to four bytes in their running text, across word limits. Each byte of a text
is predicted from the longest context that was seen. Reaching a shorter context costs an
escape, estimated from how many different bytes followed the longer one, and bytes that
the longer context already offered are excluded from the shorter one. In every context the
probabilities add up to 1. A text begins after a space and is closed by an end mark.

The trie and the vocabulary of the base model grow with the corpus and stay distributed.
Only the most frequent entries, up to a fixed number, go to every worker; the others are
joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wayfare.llm.tables import stored
from wayfare.llm.words import Words, find_words, small_slices, spread
from wayfare.session import cut_lineage

ORDER = 4
FREQUENT_ENTRIES = 300_000
_PIECE_BYTES = 1 << 20
_SPACE, _END = 32, 255
_END_KEY = -1


def _count_words(docs: DataFrame) -> DataFrame:
    """``key``, ``seen`` (occurrences in all texts) and ``trained`` (in those to learn from) of
    every word, the end mark included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_slices(batch, "text"):
                keys, bounds = _word_keys(part.column("text"))
                keys, back = np.unique(keys, return_inverse=True)
                trained = np.repeat(np.asarray(part.column("trained")), np.diff(bounds))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), pa.array(np.bincount(back, minlength=len(keys))),
                     pa.array(np.bincount(back, trained, minlength=len(keys)).astype(np.int64))],
                    names=["key", "seen", "trained"])

    return (docs.select("text", "trained").mapInArrow(count, "key long, seen long, trained long")
            .groupBy("key").agg(F.sum("seen").alias("seen"), F.sum("trained").alias("trained")))


def _transitions(words: pa.Array, end: int = _END) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For every byte of every row and the ``end`` that closes it, the four bytes before it and itself as one integer.

    They come in pieces of bounded size, also within one row: the first row of each, the
    integers, and where in them each row begins and ends.
    """
    words = words.cast(pa.large_binary())
    ends = np.frombuffer(words.buffers()[1], np.int64)[words.offset:words.offset + len(words) + 1]
    before, raw = bytes([0] * 6 + [_SPACE]), memoryview(words.buffers()[2] or b"")
    data = b"".join(part for a, b in zip(ends, ends[1:]) for part in (before, raw[a:b], bytes([end])))
    # Eight bytes that end at each place, the last one lowest.
    eights = np.ndarray((max(0, len(data) - 7),), ">u8", buffer=data, strides=(1,))
    limits = ends - ends[0] + np.arange(len(ends))
    for start in range(0, int(limits[-1]), _PIECE_BYTES):
        stop = min(start + _PIECE_BYTES, int(limits[-1]))
        first, last = int(np.searchsorted(limits, start, side="right")) - 1, int(np.searchsorted(limits, stop))
        bounds = np.clip(limits[first:last + 1], start, stop) - start
        places = np.arange(start, stop) + np.repeat(7 * np.arange(first, last), np.diff(bounds))
        yield first, (eights[places].astype(np.uint64) & np.uint64((1 << (8 * ORDER + 8)) - 1)).view(np.int64), bounds


def _context(order: int) -> Column:
    """The last ``order`` bytes of the longer context in ``context``."""
    return F.col("context").bitwiseAND(F.lit((1 << (8 * order)) - 1))


def byte_probabilities(words: DataFrame, end: int = _SPACE) -> DataFrame:
    """``key`` (a context and the byte that follows), ``seen`` and ``v0``, the log10 probability.

    ``word`` holds the bytes of a word or a whole text, which the byte ``end`` closes, and
    ``trained`` how often it counts; those that count 0 times only have their keys listed.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_slices(batch, "word"):
                for first, codes, bounds in _transitions(part.column("word"), end):
                    keys, back = np.unique(codes, return_inverse=True)
                    trained = np.repeat(np.asarray(part.column("trained"))[first:first + len(bounds) - 1], np.diff(bounds))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys), pa.array(np.bincount(back, trained, minlength=len(keys)).astype(np.int64)),
                         pa.array(np.bincount(back, minlength=len(keys)))], names=["key", "n", "seen"])

    top = (words.select("word", "trained").mapInArrow(count, "key long, n long, seen long").groupBy("key")
           .agg(F.sum("n").alias("n"), F.sum("seen").alias("seen"))
           .select("key", F.shiftright("key", 8).alias("context"), F.col("key").bitwiseAND(F.lit(255)).alias("byte"),
                   "n", "seen"))
    levels = [cut_lineage(top)]
    for order in reversed(range(ORDER)):
        levels.append(cut_lineage(levels[-1].groupBy(_context(order).alias("context"), "byte").agg(F.sum("n").alias("n"))))

    same = Window.partitionBy("context")
    total, kinds = F.sum("n").over(same), F.count_if(F.col("n") > 0).over(same)
    root = levels.pop().withColumns({"all": total, "kinds": kinds})
    known = root.withColumn("escaped", 1.0 / F.greatest(256 - F.col("kinds"), F.lit(1)))
    for order in range(1, ORDER + 1):
        shorter = known.select(F.col("context").alias("short"), "byte", F.col("n").alias("n_s"), F.col("all").alias("all_s"),
                               F.col("kinds").alias("kinds_s"), F.col("escaped").alias("escaped_s"))
        joined = (levels.pop().withColumn("short", _context(order - 1)).join(shorter, ["short", "byte"])
                  .withColumns({"all": total, "kinds": kinds,
                                "taken": F.sum(F.when(F.col("n") > 0, F.col("n_s")).otherwise(0)).over(same)}))
        others, left = F.col("kinds_s") - F.col("kinds"), F.col("all_s") - F.col("taken")
        escaped = (F.when(others + left == 0, F.col("escaped_s")).when(F.col("n_s") > 0, F.col("n_s") / (others + left))
                   .otherwise(others / (others + left) * F.col("escaped_s")))
        known = cut_lineage(joined.withColumn("escaped", escaped)
                            .drop("short", "n_s", "all_s", "kinds_s", "escaped_s", "taken"))
    weight = F.col("all") + F.col("kinds")
    chance = (F.when(weight == 0, F.col("escaped")).when(F.col("n") > 0, F.col("n") / weight)
              .otherwise(F.col("kinds") / weight * F.col("escaped")))
    return known.select("key", "seen", F.log10(chance).alias("v0"))


def _frequent(values: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and values of the most seen entries, at most ``limit`` of them."""
    size = F.floor(F.log2("seen")).cast("int")
    chosen, least = 0, None
    for row in sorted(values.groupBy(size.alias("size")).count().collect(), reverse=True):
        chosen += row["count"]
        if chosen > limit:
            break
        least = row["size"]
    names = [c for c in values.columns if c.startswith("v")]
    if least is None:
        return np.zeros(0, np.int64), np.zeros((0, len(names)))
    rows = values.where(size >= least).select("key", *names).toArrow()
    keys = np.asarray(rows.column("key"))
    order = np.argsort(keys)
    return keys[order], np.stack([np.asarray(rows.column(name))[order] for name in names], axis=1)


def sum_values(rows: DataFrame, values: DataFrame, column: str, items: Callable, frequent: int) -> DataFrame:
    """For each of ``rows (row, column)``, the sums ``v0, v1, ...`` of the values of its items.

    ``items`` turns an Arrow column into pieces: the first row of each, the keys of all items,
    row by row, and where each row's begin. ``values`` has ``key``, ``seen`` and the values, all keys included.
    """
    names = [c for c in values.columns if c.startswith("v")]
    shared = rows.sparkSession.sparkContext.broadcast(_frequent(values, frequent))  # at most ``frequent`` entries

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, table = shared.value
        for batch in batches:
            for part in small_slices(batch, column):
                for first, keys, bounds in items(part.column(column)):
                    at = np.searchsorted(own, keys)
                    at[at == len(own)] = 0
                    found = own[at] == keys if len(own) else np.zeros(len(keys), bool)
                    sums = []
                    for column_values in table.T:  # one column at a time, to bound memory
                        picked = np.where(found, column_values[at], 0.0) if len(own) else np.zeros(len(keys))
                        total = np.concatenate([[0.0], np.cumsum(picked)])
                        sums.append(pa.array(total[bounds[1:]] - total[bounds[:-1]]))
                    missing = np.concatenate([[0], np.cumsum(~found)])[bounds].astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("row").slice(first, len(bounds) - 1), pa.array(np.diff(bounds)), *sums,
                         pa.ListArray.from_arrays(missing, pa.array(keys[~found]))],
                        names=["row", "items", *names, "others"])

    schema = ", ".join(["row long, items long", *[f"{n} double" for n in names], "others array<long>"])
    partial = stored(rows.select("row", column).mapInArrow(add, schema), "partial-sums")
    others = (partial.select("row", F.explode("others").alias("key")).groupBy("row", "key").agg(F.count("*").alias("n"))
              .join(values, "key").select("row", F.lit(0).cast("long").alias("items"),
                                          *[(F.col("n") * F.col(n)).alias(n) for n in names]))
    return partial.drop("others").union(others).groupBy("row").agg(*[F.sum(n).alias(n) for n in ("items", *names)])


def _word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words: Words = find_words(texts)
    bounds = words.bounds + np.arange(len(words.bounds))
    keys = np.full(bounds[-1], _END_KEY, np.int64)
    keys[spread(bounds[:-1], np.diff(words.bounds))] = words.hashes.view(np.int64)
    return keys, bounds


def score_texts(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text",
                frequent: int = FREQUENT_ENTRIES) -> DataFrame:
    """The log10 probability of every whole text, learned from the rows where ``train`` holds.

    One row per row of ``docs``: ``doc_id``, ``trained_on``, ``n_tokens`` (words and the end
    mark), ``n_known`` (those seen in training), ``train_tokens``, ``base_score`` (single
    words with one added to every count) and ``score`` (this model, over all bytes of the
    text and the end mark).

    For words, ASCII capitals count as small letters; bytes are taken as they are. A null
    text is an empty one, a null ``train`` means no; repeated rows are scored separately. An
    empty table gives no rows. Words are told apart by 64-bit hashes.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
                              F.when(train, 1).otherwise(0).alias("trained"), F.col(text_col).alias("text")), "texts")
    words = stored(_count_words(rows), "words")
    tokens, distinct = words.agg(F.coalesce(F.sum("trained"), F.lit(0)), F.count_if(F.col("trained") > 0)).collect()[0]
    values = words.select("key", "seen", (F.col("trained") > 0).cast("double").alias("v0"),
                          F.log10((F.col("trained") + 1) / F.lit(float(tokens + distinct + 1))).alias("v1"))
    base = sum_values(rows, values, "text", lambda texts: [(0, *_word_keys(texts))], frequent)

    texts = rows.select("row", "trained", F.coalesce("text", F.lit("")).cast("binary").alias("word"))
    chances = stored(byte_probabilities(texts, _END), "byte-scores")
    score = sum_values(texts, chances, "word", _transitions, frequent).select("row", F.col("v0").alias("score"))
    return (rows.select("row", "doc_id", "trained").join(base, "row").join(score, "row")
            .select("doc_id", (F.col("trained") > 0).alias("trained_on"), F.col("items").alias("n_tokens"),
                    F.round("v0").cast("long").alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
                    F.col("v1").alias("base_score"), "score"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents by a model of six sevenths of them; the others are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scores = score_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
