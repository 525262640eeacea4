"""Language identification by unigram word pieces, summed over all segmentations.

Each language is a distribution over the pieces of one fixed public vocabulary. The
probability of a word is the sum, over every way to split it into pieces, of the product
of the pieces' probabilities; a forward pass computes it without listing the splits. The
piece probabilities are fitted by expectation maximisation, whose expected piece counts
come from the same forward pass and its mirror image.

A word begins with a space, and pieces never cross words, so a text's score is a sum over
its words and each distinct word is worked out once per worker. Runs of more than 512
bytes without white space are worked out in overlapping windows. How likely a stretch is
after what comes before no longer depends on where a window began 128 bytes earlier, so
their parts add up to the sum over all segmentations of the run.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from wayfare.llm.words import WordMemo, Words, find_words, mix, small_slices
from wayfare.session import cut_lineage

SHORT_PIECE = 8
SHORT_WORD = 40
WINDOW_BYTES, LEAD_BYTES = 512, 128
CELLS = 1 << 19
ROWS_PER_LANGUAGE = 2000
ROUNDS = 3
BATCH_WORDS = 1 << 17
SMOOTHING = 0.05
UNKNOWN = "und"
MARGIN, SHORT_TEXT = 0.5, 20
_SPACE = 32
_FACTOR = 0x9E3779B97F4A7C15


@dataclass
class Pieces:
    """The vocabulary: per length the sorted keys of its pieces and their numbers.

    A piece of up to eight bytes is its own key, as an integer; a longer one has a 64-bit
    hash, and ``tails`` holds the last eight bytes of all of those.
    """

    keys: dict[int, np.ndarray]
    numbers: dict[int, np.ndarray]
    tails: np.ndarray
    size: int


def piece_key(piece: bytes) -> int:
    """The piece's last eight bytes as an integer, hashed with the bytes before them if there are any."""
    key = int.from_bytes(piece[-SHORT_PIECE:], "little")
    for byte in reversed(piece[:-SHORT_PIECE]):
        key = (key * _FACTOR + byte) % (1 << 64)
    return key


def read_pieces(rank_file: str) -> Pieces:
    """Pieces of a byte-level vocabulary file (a base64 piece and a rank per line); every
    single byte is a piece, so every text has a segmentation. Pieces with white space after
    their first byte are in no word and only take up their numbers."""
    with open(rank_file, "rb") as lines:
        pieces = {base64.b64decode(line.split()[0]) for line in lines if line.strip()}
    pieces |= {bytes([b]) for b in range(256)}
    by_length: dict[int, list[int]] = {}
    for piece in pieces:
        if len(piece) == 1 or len(piece[1:].split()) == 1 and not piece[1:2].isspace() and not piece[-1:].isspace():
            by_length.setdefault(len(piece), []).append(piece_key(piece))
    keys, numbers, size = {}, {}, 0
    for length, own in sorted(by_length.items()):
        keys[length] = np.array(sorted(own), np.uint64)
        numbers[length] = np.arange(size, size + len(own))
        size += len(own)
    tails = {piece_key(piece[-SHORT_PIECE:]) for piece in pieces if len(piece) > SHORT_PIECE}
    return Pieces(keys, numbers, np.array(sorted(tails), np.uint64), len(pieces))


@dataclass
class Windows:
    """Byte rows of one width: the word each belongs to, the columns between which it counts,
    and the column where its bytes end."""

    grid: np.ndarray
    of: np.ndarray
    first: np.ndarray
    last: np.ndarray
    end: np.ndarray

    def zeros(self, *more: int) -> np.ndarray:
        """Room for one number per column border and row. Products over many bytes need a wider exponent."""
        n, width = self.grid.shape
        return np.zeros((width + 1, n, *more), float if width <= SHORT_WORD else np.longdouble)


def _windows(words: Words, chosen: np.ndarray) -> Iterator[Windows]:
    """The chosen words, each after a space. Long ones are dealt over windows that overlap."""
    starts, lengths = words.starts[chosen] - 1, (words.ends - words.starts)[chosen] + 1
    core = WINDOW_BYTES - 2 * LEAD_BYTES
    parts = np.where(lengths <= WINDOW_BYTES, 1, -(-lengths // core))
    of = np.repeat(np.arange(len(chosen)), parts)
    first = (np.arange(len(of)) - np.repeat(np.cumsum(parts) - parts, parts)) * core
    last = np.where(parts[of] == 1, lengths[of], np.minimum(first + core, lengths[of]))
    begin, end = np.maximum(first - LEAD_BYTES, 0), np.minimum(last + LEAD_BYTES, lengths[of])
    width = np.where(end - begin <= SHORT_WORD, end - begin, -(-(end - begin) // 32) * 32)
    for w in np.unique(width):
        same = np.flatnonzero(width == w)
        for k in range(0, len(same), max(1, CELLS // int(w))):
            rows = same[k:k + max(1, CELLS // int(w))]
            at = (starts[of[rows]] + begin[rows])[:, None] + np.arange(w)
            grid = words.data[np.clip(at, 0, len(words.data) - 1)] if len(words.data) else np.zeros(at.shape, np.uint8)
            grid[begin[rows] == 0, 0] = _SPACE
            yield Windows(grid, of[rows], (first - begin)[rows], (last - begin)[rows], (end - begin)[rows])


def _find(sorted_keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values are among the keys, and where."""
    if not len(sorted_keys):
        return (np.zeros(0, np.int64),) * 2
    at = np.searchsorted(sorted_keys, values)
    at[at == len(sorted_keys)] = 0
    found = np.flatnonzero(sorted_keys[at] == values)
    return found, at[found]


def _spans(grid: np.ndarray, pieces: Pieces) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each end and length, the rows with a vocabulary piece there and its number."""
    n, width = grid.shape
    columns = np.ascontiguousarray(grid.T).astype(np.uint64)
    longest = max(pieces.keys)
    for end in range(1, width + 1):
        value, alive = np.zeros(n, np.uint64), None
        for length in range(1, min(end, longest) + 1):
            if length <= SHORT_PIECE:
                value = (value << np.uint64(8)) | columns[end - length]
            else:
                if alive is None:  # few rows end like a long piece
                    alive, _ = _find(pieces.tails, value)
                    value = value[alive]
                if not len(alive):
                    break
                value = value * np.uint64(_FACTOR) + columns[end - length][alive]
            if length in pieces.keys:
                rows, at = _find(pieces.keys[length], value)
                if len(rows):
                    yield end, length, rows if alive is None else alive[rows], pieces.numbers[length][at]


def word_scores(words: Words, chosen: np.ndarray, pieces: Pieces, probs: np.ndarray) -> np.ndarray:
    """Natural log probability of each chosen word (rows) in each language (columns)."""
    out = np.zeros((len(chosen), probs.shape[1]))
    for part in _windows(words, chosen):
        forward = part.zeros(probs.shape[1])
        forward[0] = 1.0
        for end, length, rows, piece in _spans(part.grid, pieces):
            forward[end, rows] += forward[end - length, rows] * probs[piece]
        row = np.arange(len(part.of))
        np.add.at(out, part.of, (np.log(forward[part.last, row]) - np.log(forward[part.first, row])).astype(float))
    return out


def expected_counts(words: Words, weights: np.ndarray, pieces: Pieces, probs: np.ndarray) -> np.ndarray:
    """Expected number of uses of each piece, over all segmentations of the weighted words."""
    counts = np.zeros(pieces.size)
    for part in _windows(words, np.arange(len(words.starts))):
        spans, row = list(_spans(part.grid, pieces)), np.arange(len(part.of))
        forward, backward = part.zeros(), part.zeros()
        forward[0] = backward[part.end, row] = 1.0
        for end, length, rows, piece in spans:
            forward[end, rows] += forward[end - length, rows] * probs[piece]
        for end, length, rows, piece in reversed(spans):
            backward[end - length, rows] += backward[end, rows] * probs[piece]
        share = weights[part.of] / forward[part.end, row]
        for end, length, rows, piece in spans:
            uses = forward[end - length, rows] * probs[piece] * backward[end, rows] * share[rows]
            uses[(end <= part.first[rows]) | (end > part.last[rows])] = 0
            counts += np.bincount(piece, uses.astype(float), minlength=pieces.size)
    return counts


@dataclass
class LanguageModel:
    """Languages, their shares among labelled rows, and piece probabilities (piece, language)."""

    languages: list[str]
    priors: np.ndarray
    pieces: Pieces
    probs: np.ndarray

    def __post_init__(self):
        self.memo, self.generation = WordMemo(), 0
        self.scores = np.zeros((0, len(self.languages)))

    def score_texts(self, words: Words) -> np.ndarray:
        """Log probability of each text in each language. The model remembers the words it
        has scored, and a worker keeps the model from task to task."""
        hashes, first, of = np.unique(words.hashes, return_index=True, return_inverse=True)
        slots, new = self.memo.slots(hashes)
        if self.generation != self.memo.generation:
            self.generation, self.scores = self.memo.generation, self.scores[:0]
        self.scores = np.concatenate([self.scores, word_scores(words, first[new], self.pieces, self.probs)])
        sums = np.concatenate([np.zeros((1, len(self.languages))), np.cumsum(self.scores[slots[of]], axis=0)])
        return sums[words.bounds[1:]] - sums[words.bounds[:-1]] + np.log(self.priors)


def _sample(labelled: DataFrame, rows_per_language: int) -> DataFrame:
    """For each language, the labelled rows whose id hashes are smallest.

    Only ids are sorted. The texts stay where they are read and meet one row per language:
    the last place that is still in the sample.
    """
    place = F.struct(F.xxhash64("doc_id").alias("hash"), F.col("doc_id").alias("id"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    last = (labelled.select("doc_id", "lang").withColumn("_place", F.row_number().over(order))
            .where(F.col("_place") <= rows_per_language).groupBy("lang").agg(F.max(place).alias("_last")))
    return (labelled.select("doc_id", "text", "lang").join(F.broadcast(last), "lang")
            .where(place <= F.col("_last")).drop("_last"))


def _large_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The same rows in tables of some ``BATCH_WORDS``; most of the work on a few words does not depend on their number."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= BATCH_WORDS:
            yield pa.Table.from_batches(held).combine_chunks()
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def fit_languages(labelled: DataFrame, rank_file: str, rows_per_language: int | None = ROWS_PER_LANGUAGE,
                  rounds: int = ROUNDS) -> LanguageModel:
    """Fit piece probabilities to rows ``doc_id``, ``text``, ``lang``.

    Rows without text or language are left out. Of each language at most
    ``rows_per_language`` documents are read, whole, or all with None; what comes back to
    this process is one number per vocabulary piece and language.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull())
    shares = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(shares)
    pieces = read_pieces(rank_file)
    probs = np.full((pieces.size, len(languages)), 1.0 / pieces.size)
    priors = np.array([shares[k] for k in languages], dtype=float)
    if not languages:
        return LanguageModel([], priors, pieces, probs)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_slices(batch, "text"):
                words = find_words(part.column("text"), lower=False)
                of = np.searchsorted(words.bounds, np.arange(len(words.starts)), side="right") - 1
                lang = np.asarray(part.column("number"))[of]
                key = words.hashes ^ mix(np.arange(len(languages), dtype=np.uint64))[lang]
                _, first, n = np.unique(key, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(lang[first], pa.int32()), pa.array([words.text(i) for i in first], pa.binary()),
                     pa.array(n, pa.int64())], names=["number", "word", "n"])

    numbers = F.create_map(*[x for i, k in enumerate(languages) for x in (F.lit(k), F.lit(i))])
    read = labelled if rows_per_language is None else _sample(labelled, rows_per_language)
    words = (read.select("text", numbers[F.col("lang")].alias("number"))
             .mapInArrow(count_words, "number int, word binary, n long")
             .groupBy("number", "word").agg(F.sum("n").alias("n")))
    words = cut_lineage(words)
    # Few words cost a task almost as much as many.
    words = words.coalesce(max(labelled.sparkSession.sparkContext.defaultParallelism, words.count() // BATCH_WORDS))

    for _ in range(rounds):
        current = probs

        def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(current)
            for batch in _large_batches(batches):
                number = np.asarray(batch.column("number"))
                for k in np.unique(number):
                    own = batch.filter(pa.array(number == k)).combine_chunks()
                    found = _as_words(own.column("word").chunk(0))
                    total[:, k] += expected_counts(found, np.asarray(own.column("n")).astype(float), pieces,
                                                   current[:, k])
            piece, number = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(piece, pa.int32()), pa.array(number, pa.int32()),
                                              pa.array(total[piece, number])], names=["piece", "number", "n"])

        rows = (words.mapInArrow(count_pieces, "piece int, number int, n double")
                .groupBy("piece", "number").agg(F.sum("n").alias("n")).toPandas())
        counts = np.zeros_like(probs)
        counts[rows["piece"], rows["number"]] = rows["n"]
        shared = counts.sum(axis=1, keepdims=True) + 1.0
        counts += SMOOTHING * shared / shared.sum() * pieces.size
        probs = counts / counts.sum(axis=0)
    return LanguageModel(languages, priors / priors.sum(), pieces, probs)


def _as_words(column: pa.Array) -> Words:
    """An Arrow binary column whose values are one word each."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8)
    return Words(data, offsets[:-1], offsets[1:], np.zeros(0, np.uint64), offsets)


def _has_letter(words: Words, texts: pa.Array) -> np.ndarray:
    """Whether each text has a letter of any script."""
    plain = words.data | 32
    letters = np.concatenate([[0], np.cumsum((plain >= 97) & (plain <= 122))])
    bounds = np.append(words.starts, len(words.data))[words.bounds]
    found = letters[bounds[1:]] > letters[bounds[:-1]]
    for i in np.flatnonzero(~found):
        found[i] = any(c.isalpha() for c in texts[i].as_py() or "")
    return found


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                       label: str = "lang_pred", score: str = "score", fit: str | None = None) -> DataFrame:
    """``docs`` with the most likely language of each whole text and its posterior probability.

    A null text and a text without any letter get ``und`` and a score of 0, as does every
    text when the model knows no language; ties go to the language first in the alphabet.
    Other columns, of any names but the two new ones, pass through; columns that have
    those names are replaced. ``fit`` names one more column for the natural log probability
    per byte in that language.
    """
    added = [score] if fit is None else [score, fit]
    kept = docs.drop(label, *added)
    schema = T.StructType([*kept.schema.fields, T.StructField(label, T.StringType()),
                           *(T.StructField(name, T.DoubleType()) for name in added)])
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one number per piece and language

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            for part in small_slices(batch, text_col):
                texts = part.column(text_col)
                words = find_words(texts, lower=False)
                known = _has_letter(words, texts)
                best, sure, fits = np.zeros(len(part), np.int64), np.zeros(len(part)), np.zeros(len(part))
                if own.languages:
                    total = own.score_texts(words)
                    best = total.argmax(axis=1)
                    sure = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
                    size = np.concatenate([[0], np.cumsum(words.ends - words.starts + 1)])[words.bounds]
                    fits = (total.max(axis=1) - np.log(own.priors)[best]) / np.maximum(np.diff(size), 1)
                else:
                    known[:] = False
                names = np.array([*own.languages, UNKNOWN], dtype=object)
                labels = names[np.where(known, best, len(own.languages))]
                numbers = [pa.array(np.where(known, values, 0.0)) for values in (sure, fits)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(labels, pa.string()), *numbers[:len(added)]],
                                                 names=[*part.schema.names, label, *added])

    return kept.mapInArrow(predict, schema)


def in_known_language(docs: DataFrame, labelled: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` whose ``text`` is in a language that ``model`` has learned.

    A text goes if it has no letter, or if its log probability per character lies by more
    than ``MARGIN`` below that of 99 % of all ``labelled`` texts of the most likely language.
    The margin is wider for texts of a few words, where one rare name weighs much.
    """
    examples = labelled.where("lang is not null and text is not null and doc_id is not null")
    mark = "_found"
    while any(name.lower().startswith(mark) for name in docs.columns + labelled.columns):
        mark += "_"
    names = {"label": f"{mark}language", "score": f"{mark}certainty", "fit": f"{mark}fit"}
    language, size = F.col(names["label"]), F.greatest(F.length("text"), F.lit(1))
    fit = F.col(names["fit"]) * F.octet_length("text") / size
    usual = (identify_languages(examples, model, **names).where(language == F.col("lang"))
             .groupBy("lang").agg(F.percentile_approx(fit, 0.01, 10000).alias("low")).collect())
    least = F.lit(float("-inf"))
    for row in usual:
        least = F.when(language == row["lang"], F.lit(row["low"]) - MARGIN * (1 + SHORT_TEXT / size)).otherwise(least)
    return identify_languages(docs, model, **names).where((language != UNKNOWN) & (fit >= least)).drop(*names.values())


def default_pieces() -> str:
    """The many-language byte-level vocabulary in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def held_out(id_col: Column) -> Column:
    """The third of all documents whose language labels are never learned from."""
    return F.crc32(id_col.cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the labels of two thirds of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))).select("doc_id", "text", "lang"), default_pieces())
    return (identify_languages(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"))
