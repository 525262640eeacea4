"""Hierarchical packing of tokenized documents into training windows of several lengths.

Windows come in tiers of doubling length. A document that fills the longest window is
cut into whole windows first; what is left is routed to the shortest tier that holds it.
Each tier's windows are built around its own pieces, and the gap behind a piece is
filled from shorter tiers, the last of the gap by cutting a piece. Every window is
therefore full, but for one at the end of each task. Windows of one length are dealt
into step groups that hold the same number of tokens, so a training step never mixes
lengths or waits for a longer sequence.

Each task packs the rows of its own partition as they stream by and holds only a bounded
pool of pieces, so nothing is shuffled and a lost task can be repeated alone.
"""

from __future__ import annotations

import bisect
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm.words import WordMemo, find_words, small_slices, spread

TIERS = (512, 1024, 2048, 4096)
STEP_TOKENS = 1 << 19
END_ID = 2
_POOL = 512
_WORDS_AT_ONCE = 1000

PIECE_SCHEMA = ("doc_id long, start long, length long, token_ids binary, doc_tokens long, sequence_id long, "
                "offset long, sequence_tokens long, tier int, step_group long")


class WordTokenizer:
    """Token ids of whole texts, each distinct word tokenized once per worker.

    Only for tokenizers that drop white space and never join two words, where a text's
    ids are those of its words in a row.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.memo = WordMemo()
        self._forget()

    def _forget(self) -> None:
        self.generation = self.memo.generation
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, words: list[str]) -> None:
        groups = [words[i:i + _WORDS_AT_ONCE] for i in range(0, len(words), _WORDS_AT_ONCE)]
        ids, lengths = [], []
        for group, coded in zip(groups, self.tokenizer.encode_batch(groups, is_pretokenized=True,
                                                                    add_special_tokens=False)):
            ids.append(np.array(coded.ids, dtype=np.uint32))
            lengths.append(np.bincount(np.array(coded.word_ids, dtype=np.int64), minlength=len(group)))
        more = np.concatenate(lengths)
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(more) - more])
        self.lengths = np.concatenate([self.lengths, more])
        self.ids = np.concatenate([self.ids, *ids])

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, each text followed by ``end_id``; and where each text begins."""
        words = find_words(texts, lower=False)
        hashes, first, of = np.unique(words.hashes, return_index=True, return_inverse=True)
        slots, new = self.memo.slots(hashes)
        if self.memo.generation != self.generation:
            self._forget()
        if len(new):
            self._learn([words.text(i).decode("utf-8", "replace") for i in first[new]])
        slot = slots[of]
        lengths = self.lengths[slot]
        before = np.concatenate([[0], np.cumsum(lengths)])[words.bounds]
        begins = before + np.arange(len(before))
        out = np.full(int(begins[-1]), end_id, dtype=np.uint32)
        row = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
        at = np.cumsum(lengths) - lengths + row
        out[spread(at, lengths)] = self.ids[spread(self.starts[slot], lengths)]
        return out, begins


class Packer:
    """Pieces of documents in, full windows out; ``finish`` empties the pools."""

    def __init__(self, tiers: tuple[int, ...], step_tokens: int, first_id: int):
        self.tiers, self.step_tokens = tiers, step_tokens
        self.pools: list[list] = [[] for _ in tiers]
        self.order = count()
        self.sequence = count(first_id)
        self.first_id = first_id
        self.made = [0] * len(tiers)
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        longest, total = self.tiers[-1], len(ids)
        start = 0
        while total - start >= longest:
            self._emit(len(self.tiers) - 1, [(doc_id, start, ids[start:start + longest], total)])
            start += longest
        if start < total:
            self._pool((doc_id, start, ids[start:], total))

    def _pool(self, piece: tuple) -> None:
        tier = bisect.bisect_left(self.tiers, len(piece[2]))
        bisect.insort(self.pools[tier], (len(piece[2]), next(self.order), piece))
        if len(self.pools[tier]) >= _POOL:
            self._build(tier)

    def _take(self, tier: int, room: int) -> tuple | None:
        """The longest piece of at most ``room`` tokens; else a longer one, from ``tier`` down."""
        for pool in reversed(self.pools[:tier + 1]):
            at = bisect.bisect_right(pool, (room, float("inf")))
            if at:
                return pool.pop(at - 1)[2]
        for pool in self.pools[:tier + 1]:
            if pool:
                return pool.pop(0)[2]
        return None

    def _build(self, tier: int) -> bool:
        """One window of ``tier``; without enough pieces they go back and the answer is False."""
        room, parts = self.tiers[tier], []
        while room:
            piece = self._take(tier, room)
            if piece is None:
                for part in parts:
                    bisect.insort(self.pools[0], (len(part[2]), next(self.order), part))
                return False
            doc_id, start, ids, total = piece
            parts.append((doc_id, start, ids[:room], total))
            if len(ids) > room:
                rest = (doc_id, start + room, ids[room:], total)
                at = bisect.bisect_left(self.tiers, len(rest[2]))
                bisect.insort(self.pools[at], (len(rest[2]), next(self.order), rest))
            room -= len(parts[-1][2])
        self._emit(tier, parts)
        return True

    def _emit(self, tier: int, parts: list[tuple]) -> None:
        sequence, offset = next(self.sequence), 0
        tokens = sum(len(part[2]) for part in parts)
        per_step = max(1, self.step_tokens // self.tiers[tier])
        step = self.first_id + len(self.tiers) * (self.made[tier] // per_step) + tier
        self.made[tier] += 1
        for doc_id, start, ids, total in parts:
            self.rows.append((doc_id, start, len(ids), ids.astype("<u4").tobytes(), total, sequence, offset,
                              tokens, self.tiers[tier], step))
            offset += len(ids)

    def finish(self) -> None:
        for tier in reversed(range(len(self.tiers))):
            while self._build(tier):
                pass
        rest = [piece for pool in self.pools for _, _, piece in pool]
        self.pools = [[] for _ in self.tiers]
        if rest:
            self._emit(0, rest)

    def flush(self) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64(),
                 pa.int32(), pa.int64()]
        names = [field.split()[0] for field in PIECE_SCHEMA.split(", ")]
        columns = list(zip(*self.rows)) if self.rows else [[] for _ in names]
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


@lru_cache(maxsize=1)
def worker_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per worker process, which keeps the words it has seen from task to task."""
    return WordTokenizer(path)


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                   tiers: tuple[int, ...] = TIERS, end_id: int = END_ID, step_tokens: int = STEP_TOKENS) -> DataFrame:
    """Token pieces of all documents, placed in training windows.

    One row per piece: ``doc_id``, ``start`` and ``length`` (which of the document's
    tokens), ``token_ids`` (little-endian unsigned 32-bit integers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (where it lies), ``sequence_tokens`` and ``tier`` (the
    window's filled and full length) and ``step_group``. Every token of every document,
    the end token included, lies in exactly one piece.

    A null or empty text is a document of the end token alone. Rows with the same id are
    packed as separate documents; null ids stay null. An empty table gives no rows.
    ``tokenizer_file`` must be readable by every worker and treat words independently.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_tokenizer(tokenizer_file)
        packer = Packer(tiers, step_tokens, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for part in small_slices(batch, "text"):
                ids, begins = tokenizer.encode(part.column("text"), end_id)
                for i, doc_id in enumerate(part.column("doc_id").to_pylist()):
                    packer.add(doc_id, ids[begins[i]:begins[i + 1]])
                yield packer.flush()
        packer.finish()
        yield packer.flush()

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(pack, PIECE_SCHEMA)


def default_tokenizer() -> str:
    """The word-level vocabulary in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ``documents`` table in windows of up to 4096 tokens, with a checksum per piece."""
    pieces = pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "tier", "step_group")
