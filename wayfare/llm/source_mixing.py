"""Mixing sources towards target weights by temperature, in DataFrame operations only.

A source's weight is its share of all tokens raised to an exponent, made to sum to 1.
Exponent 1 keeps the corpus as it is; smaller ones lift rare sources. The exponent is
found by bisection: the flattest mix in which no source has to be repeated more often
than a limit, or the mix whose entropy reaches a target.

The weights are then realised in passes over each source. A source's documents are dealt
into blocks by a hash, every pass takes the blocks in an order of its own, and the last
pass stops at the block that completes the source's token budget. Only totals per source
and per block are ever sorted or summed in order, so one source may hold any share of
the rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wayfare.session import cut_lineage, stored

MAX_REPEATS = 2.0
BLOCK_TOKENS = 1_000_000
LEAST_BLOCKS = 256
_STEPS = 30


def word_count(text: Column) -> Column:
    """Words of a text, a cheap stand-in for its tokens; null counts as 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def _measure(totals: DataFrame, exponent: float) -> dict[str, float]:
    """For one exponent: the sum of the powered shares, the mix's entropy, and the least
    and most that a source's weight exceeds its share."""
    power = F.pow("share", F.lit(exponent))
    lift = power / F.col("share")
    row = totals.where("tokens > 0").agg(F.sum(power), F.sum(power * F.log(power)), F.min(lift), F.max(lift)).collect()[0]
    whole, logs, least, most = (x or 0.0 for x in row)
    return {"whole": whole, "entropy": math.log(whole) - logs / whole if whole else 0.0, "least": least, "most": most}


def mixing_weights(totals: DataFrame, max_repeats: float = MAX_REPEATS, target_entropy: float | None = None) -> DataFrame:
    """Rows ``source``, ``tokens`` with ``share``, ``weight`` and ``passes``.

    ``passes`` is how often the mix reads the source: at least once for every source, so
    that no document is lost. With ``target_entropy`` (in nats) the exponent is the largest
    from 0 to 1 that reaches it, or 0 if none does; otherwise the smallest that keeps
    ``passes`` within ``max_repeats``. A source without tokens has weight 0 and one pass.
    """
    tokens = totals.agg(F.sum("tokens")).collect()[0][0] or 1
    totals = stored(totals.withColumn("share", F.col("tokens") / tokens), "source-shares")

    def flat_enough(exponent: float) -> bool:
        found = _measure(totals, exponent)
        if target_entropy is not None:
            return found["entropy"] >= target_entropy - 1e-12
        return found["most"] > max_repeats * found["least"]

    low, high = 0.0, 1.0
    if not flat_enough(0.0):
        high = low
    elif flat_enough(1.0):
        low = high
    else:
        for _ in range(_STEPS):
            middle = (low + high) / 2
            low, high = (middle, high) if flat_enough(middle) else (low, middle)
    exponent = low if target_entropy is not None else high
    found = _measure(totals, exponent)
    power = F.pow("share", F.lit(exponent))
    return totals.withColumns({
        "weight": F.when(F.col("tokens") > 0, power / (found["whole"] or 1.0)).otherwise(0.0),
        "passes": F.when(F.col("tokens") > 0, F.greatest(power / F.col("share") / (found["least"] or 1.0), F.lit(1.0)))
        .otherwise(1.0)})


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                max_repeats: float = MAX_REPEATS, target_entropy: float | None = None,
                block_tokens: int = BLOCK_TOKENS, seed: int = 0) -> DataFrame:
    """The mixed corpus: a row ``doc`` (all columns of ``docs``), ``weight``, ``epoch`` and ``block_rank`` per use.

    Every document is used at least once; documents of lifted sources are used in further
    epochs. Reading by ``epoch`` and ``block_rank`` gives each pass in its own order. A
    source's tokens meet its budget to within one of its blocks (at least 256 a source,
    each of at most about ``block_tokens``). A null source is a source of its own; null ids
    and texts are used like any others; repeated rows are used separately. An empty table
    gives no rows.
    """
    source = F.struct(F.col(source_col).isNull().alias("none"), F.coalesce(F.col(source_col).cast("string"), F.lit(""))
                      .alias("name"))
    spot = F.xxhash64(F.lit(seed), F.col(id_col), F.length(text_col))
    rows = docs.select(F.struct("*").alias("doc"), source.alias("source"), spot.alias("spot"),
                       word_count(F.col(text_col)).alias("tokens"))
    fine = cut_lineage(rows.groupBy("source", F.pmod("spot", F.lit(1 << 20)).alias("cell"))
                       .agg(F.sum("tokens").alias("tokens")))
    weights = mixing_weights(fine.groupBy("source").agg(F.sum("tokens").alias("tokens")), max_repeats, target_entropy)
    blocks_of = F.greatest(F.lit(LEAST_BLOCKS), F.ceil(F.col("tokens") / block_tokens)).cast("long")
    plan = cut_lineage(weights.withColumn("blocks", F.least(blocks_of, F.lit(1 << 20))))

    block = F.pmod(F.col("cell"), F.col("blocks"))
    per_block = (fine.join(plan.select("source", "blocks", "weight", "passes"), "source")
                 .groupBy("source", block.alias("block"), "weight", "passes").agg(F.sum("tokens").alias("tokens")))
    epochs = per_block.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.ceil("passes").cast("int") - 1)))
    turn = Window.partitionBy("source", "epoch").orderBy(F.xxhash64(F.lit(seed), "epoch", "block"), "block")
    everything = Window.partitionBy("source", "epoch")
    uses = (epochs.withColumns({
        "block_rank": F.row_number().over(turn),
        "before": F.sum("tokens").over(turn) - F.col("tokens"),
        "budget": (F.col("passes") - F.col("epoch")) * F.sum("tokens").over(everything)})
        .where((F.col("epoch") == 0) | (F.col("before") + F.col("tokens") / 2 <= F.col("budget")))
        .groupBy("source", "block", "weight").agg(F.collect_list(F.struct("epoch", "block_rank")).alias("uses")))
    return (rows.join(plan.select("source", "blocks"), "source")
            .withColumn("block", F.pmod(F.pmod("spot", F.lit(1 << 20)), F.col("blocks")))
            .join(uses, ["source", "block"])
            .select("doc", "weight", F.explode("uses").alias("use"))
            .select("doc", "weight", "use.epoch", "use.block_rank"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents of the whole table a training run reads, how often and in which order."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc.doc_id", "doc.source", "weight", "epoch", "block_rank")

