"""Near-duplicate documents by MinHash with tensored banding, confirmed on full shingle sets.

Each text gets two small collections of band hashes. A table key combines one band of
the left collection with one of the right, so m + m bands give m * m tables: two sets
meet in some table if they agree in any left and any right band. That takes about the
square root of the min-hashes that as many separate tables would need.

Within a table key only links that matter for the groups are confirmed. Every member is
first compared with the key's most central member, the one that shares most keys with
others; as a rule that joins all real copies. Where a key still holds several groups,
members outside its largest group are compared with the rest, each pair once however many
keys it shares. Finer sketches of these few documents, of 1024 bits, first set aside pairs
that are clearly not similar enough; a true link is lost there with a chance of about one
in 100,000, less than in the banding itself. No key is capped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm.tables import stored
from wayfare.llm.words import find_words, mix, small_slices
from wayfare.operators.graph import connected_components
from wayfare.session import cut_lineage

SHINGLE_WORDS = 5
PERCENT = 80
BANDS = 10
BAND_ROWS = 2
_WORDS_OF_BITS = 16
_SEED = 20_240_229
_NONE = np.uint64(0x5851F42D4C957F2D)


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, text by text, and where each text begins.

    A text of fewer words has one shingle, its whole word sequence; one without words has none.
    """
    words = find_words(texts)
    counts = np.diff(words.bounds)
    row_of = np.repeat(np.arange(len(counts)), counts)
    at, stop = np.arange(len(words.hashes)), words.bounds[1:][row_of]
    first = at == words.bounds[:-1][row_of]
    at = at[first | (at + size <= stop)]
    stop = words.bounds[1:][np.searchsorted(words.bounds, at, side="right") - 1]
    out = np.full(len(at), _NONE)
    for j in reversed(range(size)):
        inside = at + j < stop
        out = mix(out + np.where(inside, words.hashes[np.where(inside, at + j, 0)], _NONE)) if len(at) else out
    return out, np.searchsorted(at, words.bounds)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The distinct shingle hashes of each text, sorted."""
    found, bounds = shingles(texts, size)
    return [np.unique(found[a:b]) for a, b in zip(bounds, bounds[1:])]


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.astype(np.uint64).view(np.int64))


def sketch_documents(docs: DataFrame, shingle_words: int, bands: int = BANDS, band_rows: int = BAND_ROWS) -> DataFrame:
    """``doc_id``, ``n_shingles``, two hashes of the whole set, and the ``left`` and ``right`` bands."""
    rng = np.random.default_rng(_SEED)
    factors = rng.integers(1, 2**63, (2 * bands, band_rows), dtype=np.uint64) | np.uint64(1)
    masks = rng.integers(1, 2**63, (2 * bands, band_rows), dtype=np.uint64)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_slices(batch, "text"):
                found, bounds = shingles(part.column("text"), shingle_words)
                sets = [np.unique(found[a:b]) for a, b in zip(bounds, bounds[1:])]
                full = np.flatnonzero(np.diff(bounds))
                keys = np.zeros((2 * bands, len(part)), dtype=np.uint64)
                for band in range(2 * bands) if len(full) else ():
                    value = np.full(len(full), np.uint64(band))
                    for factor, mask in zip(factors[band], masks[band]):
                        value = mix(value + np.minimum.reduceat((found ^ mask) * factor, bounds[:-1][full]))
                    keys[band, full] = value
                whole = np.array([[mix(s).sum(), mix(s ^ _NONE).sum()] for s in sets], np.uint64).reshape(-1, 2)
                sides = [pa.ListArray.from_arrays(np.arange(len(part) + 1) * bands, _signed(side.T.ravel()))
                         for side in (keys[:bands], keys[bands:])]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), _signed(whole[:, 0]),
                     _signed(whole[:, 1]), *sides],
                    names=["doc_id", "n_shingles", "set_1", "set_2", "left", "right"])

    return docs.mapInArrow(sketch, "doc_id long, n_shingles long, set_1 long, set_2 long, "
                                   "left array<long>, right array<long>")


def _confirmed(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs ``(src, dst)`` whose full shingle sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_slices(batch, "text_1", "text_2"):
                keep = []
                for i, (one, two) in enumerate(zip(*(shingle_sets(part.column(c), shingle_words)
                                                     for c in ("text_1", "text_2")))):
                    shared = len(np.intersect1d(one, two, assume_unique=True))
                    if 100 * shared >= percent * (len(one) + len(two) - shared):
                        keep.append(i)
                yield part.select(["src", "dst"]).take(pa.array(keep, pa.int64()))

    return (pairs.join(texts.select(F.col("doc_id").alias("src"), F.col("text").alias("text_1")), "src")
            .join(texts.select(F.col("doc_id").alias("dst"), F.col("text").alias("text_2")), "dst")
            .select("src", "dst", "text_1", "text_2").mapInArrow(compare, "src long, dst long"))


def _ordered(one: str, two: str) -> list:
    return [F.least(one, two).alias("src"), F.greatest(one, two).alias("dst")]


def _fine_sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Per document, 1024 lowest bits of as many min-hashes, in the columns ``bits_0`` to ``bits_15``."""
    rng = np.random.default_rng(_SEED + 1)
    factors = rng.integers(1, 2**63, (_WORDS_OF_BITS, 64), dtype=np.uint64) | np.uint64(1)
    names = [f"bits_{i}" for i in range(_WORDS_OF_BITS)]

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_slices(batch, "text"):
                found, bounds = shingles(part.column("text"), shingle_words)
                columns = []
                for own in factors:
                    word = np.zeros(len(part), np.uint64)
                    for place, factor in enumerate(own):
                        lowest = mix(np.minimum.reduceat((found ^ factor) * factor, bounds[:-1]))
                        word |= (lowest & np.uint64(1)) << np.uint64(place)
                    columns.append(_signed(word))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], names=["doc_id", *names])

    return texts.select("doc_id", "text").mapInArrow(sketch, ", ".join(["doc_id long", *[f"{n} long" for n in names]]))


def _least_equal_bits(percent: int) -> int:
    """Bits that two sketches share at ``percent`` similarity, less 4.5 standard deviations."""
    bits, equal = 64 * _WORDS_OF_BITS, (1 + percent / 100) / 2
    return int(bits * equal - 4.5 * (bits * equal * (1 - equal)) ** 0.5)


def _links(tables: DataFrame, sets: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Confirmed links that join all documents that share a key in ``tables (key, i, j, doc_id, members)``."""
    central = tables.groupBy("doc_id").agg(F.sum("members").alias("weight"))
    centres = (tables.join(central, "doc_id").groupBy("key")
               .agg(F.max(F.struct("weight", (-F.col("doc_id")).alias("rank"))).alias("best"))
               .select("key", (-F.col("best.rank")).alias("centre")))
    stars = tables.join(centres, "key").where("doc_id <> centre").select(*_ordered("doc_id", "centre")).distinct()
    links = cut_lineage(_confirmed(stars, texts, shingle_words, percent))

    groups = connected_components(links)
    placed = (tables.where("members > 2").join(groups, tables["doc_id"] == groups["node"], "left")
              .select("key", "i", "j", "doc_id", F.coalesce("component", "doc_id").alias("part")))
    parts = placed.groupBy("key", "part").agg(F.count("*").alias("n"))
    main = (parts.groupBy("key").agg(F.max(F.struct("n", "part")).alias("largest"), F.count("*").alias("groups"))
            .where("groups > 1").select("key", F.col("largest.part").alias("main")))
    still_open = cut_lineage(placed.join(main, "key"))
    if still_open.isEmpty():
        return links
    inside = still_open.select("doc_id").distinct()
    fine = _fine_sketches(texts.join(inside, "doc_id", "left_semi"), shingle_words)
    members = still_open.join(cut_lineage(fine.join(sets.select("doc_id", "left", "right"), "doc_id")), "doc_id")
    others = members.select("key", *[F.col(c).alias(f"{c}_2") for c in members.columns if c not in ("key", "i", "j", "main")])
    differing = sum((F.bit_count(F.col(f"bits_{k}").bitwiseXOR(F.col(f"bits_{k}_2"))) for k in range(_WORDS_OF_BITS)),
                    F.lit(0))

    def first_equal(side: str):
        return F.array_position(F.zip_with(side, f"{side}_2", lambda a, b: a == b), F.lit(True)) - 1

    rest = (members.where("part <> main").join(
        others, (members["key"] == others["key"]) & (F.col("part") != F.col("part_2"))
        & ((F.col("part_2") == F.col("main")) | (F.col("doc_id") < F.col("doc_id_2")))
        & (differing <= 64 * _WORDS_OF_BITS - _least_equal_bits(percent))
        & (first_equal("left") == F.col("i")) & (first_equal("right") == F.col("j")))
        .select(*_ordered("doc_id", "doc_id_2")).distinct().join(stars, ["src", "dst"], "left_anti"))
    return links.union(cut_lineage(_confirmed(rest, texts, shingle_words, percent)))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Groups of documents linked by similar shingle sets.

    Two documents are linked if their distinct word shingles share at least ``percent``
    percent of their union; ASCII capitals count as small letters. One row per distinct
    (id, shingle set): ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    reachable over links, the document's own included) and ``kept`` (whether that is its own).

    A text with fewer words than a shingle has one shingle, all its words. A null text,
    and one without words, has none and is linked with nothing. Ids are integers, one per
    document; a row without an id is kept and linked with nothing. An empty table gives no rows.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    sketches = stored(sketch_documents(rows, shingle_words), "sketches")
    same = ["n_shingles", "set_1", "set_2"]
    sets = stored(sketches.where("n_shingles > 0 and doc_id is not null").groupBy(*same)
                  .agg(F.min(F.struct("doc_id", "left", "right")).alias("first"))
                  .select(*same, "first.*"), "distinct-sets")
    # A document gives a hundred keys; a stated number of partitions keeps the tasks that write them small.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = (sets.select("doc_id", "left", "right").repartition(tasks, "doc_id")
            .select("doc_id", "right", F.posexplode("left").alias("i", "a"))
            .select("doc_id", "i", "a", F.posexplode("right").alias("j", "b"))
            .select(F.xxhash64("i", "j", "a", "b").alias("key"), "i", "j", "doc_id"))
    crowded = keys.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    tables = stored(keys.join(crowded, "key"), "table-keys")
    texts = stored(rows.join(tables.select("doc_id").distinct(), "doc_id", "left_semi"), "candidate-texts")
    groups = connected_components(_links(tables, sets, texts, shingle_words, percent))
    placed = (sets.join(groups, sets["doc_id"] == groups["node"], "left")
              .select(*same, F.coalesce("component", "doc_id").alias("component")))
    linked = F.coalesce("component", "doc_id")
    return (sketches.select("doc_id", *same).distinct().join(placed, same, "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), linked).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate group, all columns as they were."""
    kept = near_duplicates(docs, id_col, text_col).where("kept").select(F.col("doc_id").alias("_kept_id"))
    return docs.join(kept, docs[id_col].eqNullSafe(kept["_kept_id"]), "left_semi")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table, on shingles of four words."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), shingle_words=4)
