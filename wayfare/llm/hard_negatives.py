"""Hard negatives for contrastive training, by a vertical scan over the dimensions.

A hard negative of an anchor and one of its positives is a row with another label that
scores nearly as high as the positive, but not higher. Scores are inner products of integer
vectors. A block of rows is laid out by columns, and each anchor reads the columns in the
order of its own greatest magnitudes. What the columns not yet read can add lies between
bounds known from their least and greatest values, so candidates that can no longer enter
the best rows, or the window below a positive, leave the candidate bitmap early. The scores
of those that stay are exact when the last column is read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wayfare.llm.tables import stored
from wayfare.llm.vectors import matrix, query_blocks, usable_vectors

POSITIVES, NEGATIVES = 5, 5
LEAST_PERCENT = 80
STEP = 8
_LEAST = np.iinfo(np.int64).min


class Columns:
    """A block of integer vectors by columns, with the least and greatest value of each."""

    def __init__(self, vectors: np.ndarray):
        self.values = np.ascontiguousarray(vectors.T)
        self.least, self.greatest = self.values.min(axis=1), self.values.max(axis=1)

    def scan(self, anchor: np.ndarray, bitmap: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Candidates of ``bitmap`` whose score lies in one of the windows ``low`` to ``high``, and their scores."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.stack([anchor * self.least, anchor * self.greatest])[:, order]
        # What the columns from each place on can add, at least and at most.
        floor, ceiling = (np.append(np.cumsum(end[::-1])[::-1], 0) for end in (ends.min(axis=0), ends.max(axis=0)))
        left = np.flatnonzero(bitmap)
        score = np.zeros(len(left), np.int64)
        for read in range(0, len(order), STEP):
            columns = order[read:read + STEP]
            for column in columns:
                score += anchor[column] * self.values[column, left]
            done = min(read + STEP, len(order))
            possible = np.zeros(len(left), dtype=bool)
            for least, greatest in zip(low, high):
                possible |= (score + ceiling[done] >= least) & (score + floor[done] <= greatest)
            if not possible.all():
                left, score = left[possible], score[possible]
            if not len(left):
                break
        return left, score


def _best_in_windows(rows: DataFrame, anchors: dict[str, np.ndarray], k: int, same_label: bool) -> DataFrame:
    """For every window of ``anchors``, the ``k`` rows with the highest scores in it, ties by smaller ids.

    ``anchors``: ``vector``, ``id`` and ``label`` of each anchor; ``owner``, ``low`` and ``high``
    of each window, sorted by ``owner``, the anchor's place.
    """
    shared = rows.sparkSession.sparkContext.broadcast(anchors)  # one block of anchors

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        low, high = own["low"].copy(), own["high"]
        bounds = np.searchsorted(own["owner"], np.arange(len(own["id"]) + 1))
        best: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(low)
        for batch in batches:
            columns = Columns(matrix(batch.column("vector"), np.int64))
            ids, labels = np.asarray(batch.column("id")), np.asarray(batch.column("label"))
            for place in range(len(own["id"])):
                windows = range(bounds[place], bounds[place + 1])
                if not windows:
                    continue
                span = slice(windows.start, windows.stop)
                bitmap = ((labels == own["label"][place]) == same_label) & (ids != own["id"][place])
                left, score = columns.scan(own["vector"][place], bitmap, low[span], high[span])
                for window in windows:
                    inside = np.flatnonzero((score >= low[window]) & (score <= high[window]))
                    if not len(inside):
                        continue
                    scores = np.concatenate([best[window][0], score[inside]])
                    found = np.concatenate([best[window][1], ids[left[inside]]])
                    kept = np.lexsort((found, -scores))[:k]
                    best[window] = scores[kept], found[kept]
                    if len(kept) == k:
                        low[window] = scores[kept[-1]]
        kept = [(window, row, score) for window, (scores, found) in enumerate(best) for row, score in zip(found, scores)]
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in list(zip(*kept)) or [[]] * 3],
                                         names=["window", "found", "score"])

    return stored(rows.mapInArrow(search, "window long, found long, score long"), "best-rows")


def _merged(found: DataFrame, k: int) -> DataFrame:
    """``found`` with the ``rank`` of each row in its window, up to ``k``."""
    best = Window.partitionBy("window").orderBy(F.desc("score"), "found")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least_percent: int = LEAST_PERCENT) -> DataFrame:
    """For each anchor and each of its positives, the negatives that score just below the positive.

    ``rows`` has ``id`` (an integer), ``label`` and ``vector`` (integers); ``is_anchor`` picks
    the anchors. An anchor's positives are the ``positives`` other rows of its label with the
    highest inner products; negatives are rows of other labels with a score from
    ``least_percent`` percent of the positive's to all of it. The ``negatives`` highest are
    returned: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Ties go to the smaller id.

    Rows with a null id, label or vector, or with a null component, take no part, nor do
    vectors that differ in length from most. A repeated row counts as often as it occurs. A
    positive with a negative score has no negatives. An empty table gives no rows. Scores
    must fit 64 bits.
    """
    numbers = rows.select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<long>"))
    usable = stored(usable_vectors(numbers.where("label is not null")), "labelled-vectors")
    found = None
    for block in query_blocks(usable.where(is_anchor)):
        ids = np.asarray(block.column("id"))
        anchors = {"id": ids, "label": np.asarray(block.column("label")), "vector": matrix(block.column("vector"), np.int64)}
        whole = {"owner": np.arange(len(ids)), "low": np.full(len(ids), _LEAST // 2), "high": np.full(len(ids), -(_LEAST // 2))}
        # At most ``positives`` rows for each anchor of the block.
        near = _merged(_best_in_windows(usable, anchors | whole, positives, True), positives).orderBy("window", "rank").toArrow()
        owner, positive, score = (np.asarray(near.column(c)) for c in ("window", "found", "score"))
        windows = {"owner": owner, "low": -(-least_percent * score // 100), "high": score}
        names = rows.sparkSession.createDataFrame(pa.table({"window": np.arange(len(owner)), "anchor_id": ids[owner],
                                                            "positive_id": positive, "positive_score": score}))
        below = _merged(_best_in_windows(usable, anchors | windows, negatives, False), negatives)
        block_found = below.join(F.broadcast(names), "window").select(
            "anchor_id", "positive_id", "rank", F.col("found").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score"))
        found = block_found if found is None else found.union(block_found)
    if found is None:
        return rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                                     "positive_score long, negative_score long")
    return found


def vector_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector of ``embeddings``.

    Components become the integers ``floor(256 x)``. Every seventh row takes the next of the
    ten labels first, so that labels and neighbourhoods differ for some rows.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = (spark.read.parquet(f"{tables_dir}/embeddings.parquet").where(usable)
            .select(F.col("vec_id").alias("id"), label.alias("label"),
                    F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("vector")))
    return hard_negatives(rows, F.col("id") % 100 == 0)
