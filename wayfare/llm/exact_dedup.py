"""Exact deduplication by deterministic block naming, in DataFrame operations only.

Every text is cut into blocks of a fixed number of characters. Equal blocks get one
integer name, by sorting the distinct blocks; then neighbouring names are paired and
the distinct pairs named the same way, until one name is left per document. Two
documents have the same name exactly if their texts are identical: whole blocks are
compared, never only their hashes.

Block text crosses the network once, after equal blocks have been merged inside each
input task, so a text with a million copies costs no more than its distinct blocks.
Names find their way back to the documents through a pair of 64-bit fingerprints, which
is first checked to tell all distinct blocks apart; if it doesn't, other seeds are taken.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.session import cut_lineage

BLOCK_CHARS = 4096
_NO_PARTNER = -1


def block_fingerprint(block: Column, seed: int) -> tuple[Column, Column]:
    """Two 64-bit hashes of a block, others for every seed."""
    return F.xxhash64(F.lit(2 * seed), block), F.xxhash64(block, F.lit(2 * seed + 1))


def _blocks(docs: DataFrame, id_col: str, text_col: str, block_chars: int) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    cut = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    return (docs.select(F.col(id_col).alias("doc_id"), F.sha2(text, 256).alias("text_sha256"), cut.alias("cut"))
            .select("doc_id", "text_sha256", F.greatest(F.size("cut"), F.lit(1)).alias("left"),
                    F.posexplode_outer("cut").alias("pos", "block"))
            .withColumns({"pos": F.coalesce("pos", F.lit(0)), "block": F.coalesce("block", F.lit(""))}))


def _named(distinct: DataFrame, *order: str) -> DataFrame:
    """Distinct rows with an integer ``name`` each: their place in sorted partitions."""
    return distinct.sortWithinPartitions(*order).withColumn("name", F.monotonically_increasing_id())


def _name_blocks(blocks: DataFrame, fingerprint: Callable) -> DataFrame:
    """Each block row with the name of its block in place of the text."""
    seed = 0
    while True:
        h1, h2 = fingerprint(F.col("block"), seed)
        marked = blocks.withColumns({"h1": h1, "h2": h2})
        names = cut_lineage(_named(marked.select("h1", "h2", "block").distinct(), "block").drop("block"))
        if names.groupBy("h1", "h2").count().where("count > 1").isEmpty():
            return marked.drop("block").join(names, ["h1", "h2"]).drop("h1", "h2")
        seed += 1


def document_names(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   block_chars: int = BLOCK_CHARS, fingerprint: Callable = block_fingerprint) -> DataFrame:
    """One row per distinct (id, text): ``doc_id``, ``text_sha256``, ``level``, ``name``.

    ``(level, name)`` is equal for two rows exactly if their texts are. A null text
    counts as the empty text; a row repeated with the same id and text is one document;
    a null id is an id like any other. Other columns of ``docs`` are not read.
    """
    parts = cut_lineage(_name_blocks(_blocks(docs, id_col, text_col, block_chars), fingerprint))
    level = 0
    done = parts.where("left = 1").select("doc_id", "text_sha256", F.lit(0).alias("level"), "name")
    rest = parts.where("left > 1")
    while not rest.isEmpty():
        level += 1
        pairs = (rest.groupBy("doc_id", "text_sha256", F.ceil(F.col("left") / 2).cast("int").alias("left"),
                              F.floor(F.col("pos") / 2).cast("int").alias("pos"))
                 .agg(F.max(F.when(F.col("pos") % 2 == 0, F.col("name"))).alias("first"),
                      F.coalesce(F.max(F.when(F.col("pos") % 2 == 1, F.col("name"))),
                                 F.lit(_NO_PARTNER)).alias("second")))
        pairs = cut_lineage(pairs)
        names = cut_lineage(_named(pairs.select("first", "second").distinct(), "first", "second"))
        parts = cut_lineage(pairs.join(names, ["first", "second"]).drop("first", "second"))
        done = done.unionByName(parts.where("left = 1")
                                .select("doc_id", "text_sha256", F.lit(level).alias("level"), "name"))
        rest = parts.where("left > 1")
    return done.distinct()


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Groups of identical texts: of each group the document with the largest id stays.

    One row per document: ``doc_id``, ``keep_id`` (the id that stays), ``group_size``,
    ``kept`` and ``text_sha256``. A null text counts as empty; null ids are never kept
    before others. An empty table gives no rows.
    """
    named = document_names(docs, id_col, text_col, block_chars)
    groups = named.groupBy("level", "name").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return (named.join(groups, ["level", "name"])
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))


def without_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text, all columns as they were."""
    kept = exact_duplicates(docs, id_col, text_col).where("kept").select(F.col("doc_id").alias("_kept_id"))
    chosen = docs.join(kept, docs[id_col].eqNullSafe(kept["_kept_id"]), "left_semi")
    return chosen.dropDuplicates([id_col, text_col])


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy groups over the whole ``documents`` table."""
    return exact_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))


EXACT_DUPLICATE_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
