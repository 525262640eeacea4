"""Passages that repeat across documents, by compact windows over min-hashes.

A text is a row of overlapping runs of five words. Under one hash function, all of its
passages of at least 50 words fall into few groups that share their smallest run: the
nodes of a Cartesian tree over the hashes, each a compact window with the run at its
centre. The passages of just 50 words in a window begin in one interval. Joining the
intervals of two hash functions gives the stretches of beginnings that share both smallest
runs, and these two runs are a stretch's key. A phrase rarely holds both, a repeated
passage always does.

Stretches with equal keys are tied to the first document that has the key, so a passage in
a million documents costs a million comparisons, not their square. The words around each tie
are compared, which measures the repeated passage.

The first document may still share no more than a phrase. Stretches that no passage found
covers are therefore compared with each other, key by key, until an earlier one repeats
enough of the words around it, place by place. That grows with the square of such stretches
of one key; large keys are dealt in blocks to many tasks. A repeat with an added or missing
word near the shared runs may be left out here.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm.near_dedup import shingles
from wayfare.llm.tables import stored
from wayfare.llm.words import find_words, mix, small_slices, spread

RUN_WORDS = 5
LEAST_WORDS = 50
#: A passage is missed only if each pair of hash functions finds other runs in its copy.
PAIRS = 2
PERCENT = 80
_PLACE_BITS = np.uint64(24)
_PIECE_RUNS = 1 << 22
_SEED = 7
_LOOK_AHEAD = 64
#: Stretches of one key that a task compares with as many others at once.
_BLOCK = 4096
_AT_ONCE = 256
WINDOWS = "doc_id long, key long, place int, first int, last int"
PASSAGES = ("doc_id long, start_word int, end_word int, same_as_id long, same_as_start int, same_as_end int, "
            "equal_words int")


def compact_windows(values: np.ndarray, start: np.ndarray, end: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First place, centre and end of every window of at least ``least`` places.

    Each stretch of ``values`` from ``start[i]`` to ``end[i]``, at most 16 million long, is split
    at its smallest value, then both sides are, level by level for all stretches at once.
    """
    low = (np.uint64(1) << _PLACE_BITS) - np.uint64(1)
    marked = np.append((values & ~low) | (np.arange(len(values), dtype=np.uint64) & low), ~np.uint64(0))
    out = []
    while True:
        long = end - start >= least
        start, end = start[long], end[long]
        if not len(start):
            break
        smallest = np.minimum.reduceat(marked, np.stack([start, end], axis=1).ravel())[::2]
        centre = start + ((smallest - start.astype(np.uint64)) & low).astype(np.int64)
        out.append((start, centre, end))
        start, end = np.stack([start, centre + 1], axis=1).ravel(), np.stack([centre, end], axis=1).ravel()
    if not out:
        return (np.zeros(0, np.int64),) * 3
    return tuple(np.concatenate(part) for part in zip(*out))


def _beginnings(values: np.ndarray, start: np.ndarray, end: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each compact window the places where its passages of ``least`` runs begin, first to last, and its centre."""
    left, centre, right = compact_windows(values, start, end, least)
    first, last = np.maximum(left, centre - least + 1), np.minimum(centre, right - least)
    order = np.argsort(first[first <= last])
    return tuple(part[first <= last][order] for part in (first, last, centre))


def _pieces(bounds: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the texts begin and end, very long ones in pieces; every passage of ``least`` runs lies whole in one."""
    start, end = bounds[:-1], bounds[1:]
    step = _PIECE_RUNS - least + 1
    counts = np.maximum(1, -(-(end - start - least + 1) // step))
    start = spread(np.zeros(len(counts), np.int64), counts) * step + np.repeat(start, counts)
    return start, np.minimum(start + _PIECE_RUNS, np.repeat(end, counts))


def _windows(docs: DataFrame, least: int) -> DataFrame:
    """Stretches of passages that share the smallest runs under two hash functions.

    ``key`` stands for the two runs, ``place`` is the first word of one of them, and the
    passages begin from ``first`` to ``last``.
    """
    factors = np.random.default_rng(_SEED).integers(1, 2**63, (PAIRS, 2), dtype=np.uint64) | np.uint64(1)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_slices(batch, "text"):
                runs, bounds = shingles(part.column("text"), RUN_WORDS)
                ids, (start, end) = np.asarray(part.column("doc_id")), _pieces(bounds, least)
                for one, two in factors:
                    a_first, a_last, a_run = _beginnings(mix(runs ^ one), start, end, least)
                    b_first, b_last, b_run = _beginnings(mix(runs ^ two), start, end, least)
                    first = np.union1d(a_first, b_first)
                    a = np.searchsorted(a_first, first, side="right") - 1
                    b = np.searchsorted(b_first, first, side="right") - 1
                    place = a_run[a]
                    row = np.searchsorted(bounds, place, side="right") - 1
                    key = mix(mix(runs[place] ^ one) + mix(runs[b_run[b]] ^ two))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[row]), pa.array(key.view(np.int64)),
                         *[pa.array((at - bounds[row]).astype(np.int32)) for at in (place, first, np.minimum(a_last[a], b_last[b]))]],
                        names=["doc_id", "key", "place", "first", "last"])

    return docs.mapInArrow(find, WINDOWS)


def _ties(windows: DataFrame) -> DataFrame:
    """The windows whose key an earlier document has too, with its id ``same_as_id`` and place ``other``.

    The windows are sorted over all tasks by ranges of key and document, so a key that very
    many documents share is dealt to several tasks. Each task ties the windows of a key to its
    first one; only for its first key, that one may lie in a task before. The first windows of
    the tasks' first and last keys, two a task, settle these.
    """
    names = [field.split()[0] for field in WINDOWS.split(", ")]

    def tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leading = before = None  # the task's first key; the last key so far with its first window
        for batch in batches:
            if not len(batch):
                continue
            key, doc, place = (np.asarray(batch.column(c)) for c in ("key", "doc_id", "place"))
            new = np.append(True, key[1:] != key[:-1])
            first = np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))
            same_as, other = doc[first], place[first]
            if leading is None:
                leading, before = key[0], (key[0], doc[0], place[0])
                yield head(*before)
            going_on = key == before[0]
            same_as[going_on], other[going_on] = before[1], before[2]
            before = key[-1], same_as[-1], other[-1]
            tied = np.flatnonzero((doc != same_as) | (key == leading))
            sure = key[tied] != leading
            yield pa.RecordBatch.from_arrays(
                [*batch.take(pa.array(tied)).select(names).columns, pa.array(same_as[tied], mask=~sure), pa.array(other[tied]),
                 pa.array(np.zeros(len(tied), bool))], names=[*names, "same_as_id", "other", "is_first"])
        if before is not None:
            yield head(*before)

    def head(key: int, doc: int, place: int) -> pa.RecordBatch:
        columns = {"doc_id": doc, "key": key, "place": place, "first": 0, "last": 0, "same_as_id": None, "other": 0, "is_first": True}
        return pa.RecordBatch.from_pylist([{name: None if x is None else x if x is True else int(x) for name, x in columns.items()}],
                                          schema=pa.schema([("doc_id", pa.int64()), ("key", pa.int64()), ("place", pa.int32()),
                                                            ("first", pa.int32()), ("last", pa.int32()), ("same_as_id", pa.int64()),
                                                            ("other", pa.int32()), ("is_first", pa.bool_())]))

    order = ["key", "doc_id", "place"]
    tied = stored(windows.repartitionByRange(*order).sortWithinPartitions(*order)
                  .mapInArrow(tie, f"{WINDOWS}, same_as_id long, other int, is_first boolean"), "ties")
    # At most two keys a task, each with its first window over all tasks.
    heads = (tied.where("is_first").groupBy("key").agg(F.min(F.struct("doc_id", "place")).alias("head"))
             .select("key", "head.*").orderBy("key").toArrow())
    shared = windows.sparkSession.sparkContext.broadcast(tuple(np.asarray(heads.column(c)) for c in range(3)))

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, docs, places = shared.value
        for batch in batches:
            same_as, other = np.asarray(batch.column("same_as_id").fill_null(0)), np.asarray(batch.column("other")).copy()
            open_ties = np.flatnonzero(np.asarray(batch.column("same_as_id").is_null()))
            at = np.searchsorted(keys, np.asarray(batch.column("key"))[open_ties])
            same_as = same_as.copy()
            same_as[open_ties], other[open_ties] = docs[at], places[at]
            tied = pa.RecordBatch.from_arrays([*batch.select(names).columns, pa.array(same_as), pa.array(other)],
                                              names=[*names, "same_as_id", "other"])
            yield tied.filter(pa.array(np.asarray(batch.column("doc_id")) != same_as))

    return tied.where("not is_first").drop("is_first").mapInArrow(settle, f"{WINDOWS}, same_as_id long, other int")


def _next_run(first: np.ndarray, second: np.ndarray) -> tuple[int, int] | None:
    """Where the next run of equal words begins in both, with the fewest words passed over."""
    same = first[:_LOOK_AHEAD, None] == second[None, :_LOOK_AHEAD]
    if min(same.shape) < RUN_WORDS:
        return None
    high, wide = same.shape[0] - RUN_WORDS + 1, same.shape[1] - RUN_WORDS + 1
    run = same[:high, :wide].copy()
    for j in range(1, RUN_WORDS):
        run &= same[j:j + high, j:j + wide]
    i, j = np.nonzero(run)
    if not len(i):
        return None
    least = np.argmin(np.maximum(i, j))
    return int(i[least]), int(j[least])


def common_stretch(one: np.ndarray, two: np.ndarray, at: int, other: int,
                   percent: int) -> tuple[tuple[int, int], tuple[int, int], int]:
    """How far the words from ``at`` and ``other`` on agree, and how many are equal.

    The first pair is the number of words backwards and forwards in ``one``, the second in
    ``two``. A stretch may hold differing, added and missing words, but ends where the share
    of equal ones stays below ``percent`` for 64 words or more; it begins and ends with
    equal words.
    """
    def reach(first: np.ndarray, second: np.ndarray) -> tuple[int, int]:
        length = same = tried = equal_so_far = 0
        most = min(len(first), len(second))
        while tried < most:
            step = min(max(_LOOK_AHEAD, tried), most - tried)
            equal = first[tried:tried + step] == second[tried:tried + step]
            total = equal_so_far + np.cumsum(equal)
            good = np.flatnonzero(equal & (100 * total >= percent * np.arange(tried + 1, tried + step + 1)))
            if not len(good):
                break
            length, same = tried + int(good[-1]) + 1, int(total[good[-1]])
            tried, equal_so_far = tried + step, int(total[-1])
        return length, same

    def follow(first: np.ndarray, second: np.ndarray) -> tuple[int, int, int]:
        a, equal = reach(first, second)
        b = a
        while (skip := _next_run(first[a:], second[b:])) is not None:
            i, j = a + skip[0], b + skip[1]
            length, same = reach(first[i:], second[j:])
            if 100 * (equal + same) < percent * (max(i, j) + length):
                break
            a, b, equal = i + length, j + length, equal + same
        return a, b, equal

    ahead, other_ahead, right = follow(one[at:], two[other:])
    back, other_back, left = follow(one[:at][::-1], two[:other][::-1])
    return (back, ahead), (other_back, other_ahead), left + right


def _measured(ties: DataFrame, texts: DataFrame, least_words: int, percent: int) -> DataFrame:
    """The passages around the places that tie ``doc_id`` to ``same_as_id``."""
    seeds = (ties.groupBy("doc_id", "same_as_id", F.col("place") - F.col("other")).agg(F.min(F.struct("place", "other")).alias("at"))
             .groupBy("doc_id", "same_as_id").agg(F.collect_list("at").alias("places")))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in small_slices(whole, "text", "other_text")):
            found = []
            ones, twos = find_words(batch.column("text")), find_words(batch.column("other_text"))
            for i, (doc_id, other_id, places) in enumerate(zip(*(batch.column(c).to_pylist()
                                                                 for c in ("doc_id", "same_as_id", "places")))):
                one = ones.hashes[ones.bounds[i]:ones.bounds[i + 1]]
                two = twos.hashes[twos.bounds[i]:twos.bounds[i + 1]]
                done: list[tuple[int, int, int, int]] = []
                for at, other in sorted((p["place"], p["other"]) for p in places):
                    if any(a <= at < b and c <= other < d and abs((at - a) - (other - c)) < _LOOK_AHEAD
                           for a, b, c, d in done):
                        continue
                    (back, ahead), (other_back, other_ahead), equal = common_stretch(one, two, at, other, percent)
                    done.append((at - back, at + ahead, other - other_back, other + other_ahead))
                    if min(back + ahead, other_back + other_ahead) >= least_words:
                        found.append((doc_id, at - back, at + ahead, other_id, other - other_back,
                                      other + other_ahead, equal))
            columns = list(zip(*found)) or [[]] * 7
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=[f.split()[0] for f in PASSAGES.split(", ")])

    others = texts.select(F.col("doc_id").alias("same_as_id"), F.col("text").alias("other_text"))
    return (seeds.join(texts, "doc_id").join(others, "same_as_id")
            .select("doc_id", "same_as_id", "places", "text", "other_text").mapInArrow(measure, PASSAGES))


def _surroundings(windows: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """The windows with short hashes of up to ``width`` words before and from each one's place, which is word ``at`` of them."""
    lists = windows.groupBy("doc_id").agg(F.collect_list(F.struct("key", "place")).alias("windows"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_slices(batch, "text"):
                words, lists = find_words(part.column("text")), part.column("windows")
                row = np.repeat(np.arange(len(part)), np.diff(np.asarray(lists.offsets)))
                key, place = lists.flatten().flatten()
                centre = np.asarray(place).astype(np.int64) + words.bounds[row]
                for some in np.array_split(np.arange(len(row)), len(row) // _BLOCK + 1):
                    start = np.maximum(words.bounds[row[some]], centre[some] - width)
                    length = np.minimum(words.bounds[row[some] + 1], centre[some] + width) - start
                    around = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(length)), pa.int32()),
                                                      pa.array(words.hashes[spread(start, length)].astype(np.uint32).view(np.int32)))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.asarray(part.column("doc_id"))[row[some]]), *[c.take(pa.array(some)) for c in (key, place)],
                         pa.array((centre[some] - start).astype(np.int32)), around],
                        names=["doc_id", "key", "place", "at", "words"])

    return (lists.join(texts, "doc_id").select("doc_id", "text", "windows")
            .mapInArrow(cut, "doc_id long, key long, place int, at int, words array<int>"))


def _aligned(rows: pa.Table, width: int, filler: int) -> np.ndarray:
    """The words around each row's place, all places in one column, with ``filler`` beyond the texts' ends."""
    words = rows.column("words").combine_chunks()
    lengths = np.diff(np.asarray(words.offsets))
    out = np.full((len(rows), 2 * width), filler, np.int32)
    out[np.repeat(np.arange(len(rows)), lengths),
        spread(width - np.asarray(rows.column("at")).astype(np.int64), lengths)] = np.asarray(words.flatten())
    return out


def _repeats(equal: np.ndarray, least_words: int, percent: int) -> np.ndarray:
    """Whether the words that agree place by place make a passage around the middle."""
    width = equal.shape[1] // 2
    reached = 0
    for side in (equal[:, width:], equal[:, :width][:, ::-1]):
        balance = np.cumsum(np.where(side, np.int32(100 - percent), np.int32(-percent)), axis=1, dtype=np.int32)
        good = side & (balance >= 0)
        reached = reached + np.where(good.any(axis=1), width - np.argmax(good[:, ::-1], axis=1), 0)
    return reached >= least_words


def _later_ties(open_ties: DataFrame, texts: DataFrame, least_words: int, percent: int) -> DataFrame:
    """The open ties again, each with the first other one of its key whose document repeats a passage around its place.

    Those that no earlier document repeats are left out.
    """
    width = max(least_words, _LOOK_AHEAD)
    asking = stored(_surroundings(open_ties, texts, width), "surroundings")
    # Of equal surroundings the first document stands for all.
    known = stored(asking.groupBy("key", "at", "words").agg(F.min(F.struct("doc_id", "place")).alias("first"))
                   .select("key", "at", "words", "first.*"), "known-surroundings")

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("key").agg(F.ceil(F.count("*") / _BLOCK).alias(name), F.count("*").alias(f"{name}_rows"))

    counts = (blocks(known, "known_blocks").join(blocks(asking, "asking_blocks"), "key").where("asking_blocks_rows > 1")
              .select("key", "known_blocks", "asking_blocks"))

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        return (rows.join(counts, "key").withColumn(own, F.pmod(F.xxhash64("doc_id", "place"), own))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)))
                .groupBy("key", "known_blocks", "asking_blocks"))

    def compare(known: pa.Table, asking: pa.Table) -> pa.Table:
        known = known.sort_by([("doc_id", "ascending"), ("place", "ascending")])
        ids, places = (np.asarray(known.column(c)) for c in ("doc_id", "place"))
        one, two = _aligned(asking, width, 0), _aligned(known, width, 1)
        found = []
        for words, doc_id, place in zip(one, asking.column("doc_id").to_pylist(), asking.column("place").to_pylist()):
            earlier = int(np.searchsorted(ids, doc_id))
            for start in range(0, earlier, _AT_ONCE):
                good = np.flatnonzero(_repeats(two[start:min(start + _AT_ONCE, earlier)] == words, least_words, percent))
                if len(good):
                    found.append((doc_id, place, int(ids[start + good[0]]), int(places[start + good[0]])))
                    break
        columns = list(zip(*found)) or [[]] * 4
        return pa.table([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int32()))],
                        names=["doc_id", "place", "same_as_id", "other"])

    return (dealt(known, "known_blocks", "asking_blocks").cogroup(dealt(asking, "asking_blocks", "known_blocks"))
            .applyInArrow(compare, "doc_id long, place int, same_as_id long, other int"))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      least_words: int = LEAST_WORDS, percent: int = PERCENT) -> DataFrame:
    """Passages that an earlier document has too, one row each.

    ``start_word`` to ``end_word`` of ``doc_id`` repeats ``same_as_start`` to ``same_as_end``
    of ``same_as_id``, the smallest id with that passage; ``equal_words`` of its words are
    the same, at least ``percent`` percent. Case is ignored for ASCII letters.

    Passages are searched between documents, not within one. Null ids and null texts are
    left out, as are texts shorter than a passage; ids are integers, one per document. An
    empty table gives no rows.
    """
    rows = (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
            .where("doc_id is not null and text is not null"))
    least = least_words - RUN_WORDS + 1
    ties = _ties(stored(_windows(rows, least), "windows"))
    needed = ties.select(F.explode(F.array("doc_id", "same_as_id")).alias("doc_id")).distinct()
    texts = stored(rows.join(needed, "doc_id", "left_semi"), "passage-texts")
    passages = stored(_measured(ties, texts, least_words, percent), "passages")
    spans = passages.groupBy("doc_id").agg(F.collect_list(F.struct("start_word", "end_word")).alias("spans"))
    left = stored(ties.join(spans, "doc_id", "left")
                  .where("spans is null or not exists(spans, s -> s.start_word <= place and place < s.end_word)")
                  .select("key", "doc_id", "place").distinct(), "open-ties")
    later = _later_ties(left, texts, least_words, percent)
    return _earliest(passages.union(_measured(later, texts, least_words, percent)))


def _earliest(found: DataFrame) -> DataFrame:
    """``found`` without passages that lie inside one that a smaller id has too."""
    columns = found.columns
    inside = ("filter(all, p -> not exists(all, q -> q.same_as_id < p.same_as_id "
              "and q.start_word <= p.start_word and q.end_word >= p.end_word))")
    return (found.distinct().groupBy("doc_id").agg(F.collect_list(F.struct(*columns)).alias("all"))
            .select(F.explode(F.expr(inside)).alias("one")).select("one.*"))


def passages_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that repeat across the whole ``documents`` table."""
    return repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
