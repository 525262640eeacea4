"""From raw documents to packed training windows, one stage after another.

Each stage takes ``(spark, docs, tables_dir)``, works on everything that its predecessor
kept and returns documents with the columns they came with; the last returns the pieces
of the training windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfare.llm.exact_dedup import without_exact_duplicates
from wayfare.llm.language_id import default_pieces, fit_languages, in_known_language
from wayfare.llm.near_dedup import without_near_duplicates
from wayfare.llm.packing import default_tokenizer, pack_documents
from wayfare.llm.source_mixing import mix_sources
from wayfare.llm.tables import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text is in a language that the labelled ones teach; other languages, noise
    and text without letters go."""
    labelled = docs.select("doc_id", "text", "lang")
    return in_known_language(docs, labelled, fit_languages(labelled, default_pieces(), rows_per_language=None))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each distinct text."""
    return without_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return without_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document at least once, those of rare sources up to twice."""
    return mix_sources(docs).select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training windows of up to 4096 tokens."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each one's result stored before the next."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
