"""The whole corpus pipeline over a small table with odd rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_every_stage_keeps_columns_and_clean_documents(spark, tmp_path):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    docs = docs.withColumns({"_found": F.lit(1), "component_id": F.lit("x"), "tier": F.col("doc_id")})
    clean = docs.where("length(text) > 400").orderBy("doc_id").first()
    near = clean.text + " indeed"
    # Made-up rows: a null, an empty text, noise, an exact copy and a near copy of a document.
    odd = [(9_000_001, None), (9_000_002, ""), (9_000_003, "12 $ --"), (9_000_004, clean.text), (9_000_005, near), (None, "")]
    rows = [tuple({**clean.asDict(), "doc_id": i, "text": t, "source": None}.values()) for i, t in odd]
    docs.union(spark.createDataFrame(rows, docs.schema)).write.parquet(str(tmp_path / "documents.parquet"))

    left = spark.read.parquet(str(tmp_path / "documents.parquet"))
    seen = {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        found = stage(spark, left, str(tmp_path))
        assert found.columns == docs.columns, name
        found.write.parquet(str(tmp_path / f"stage-{number}"))
        left = spark.read.parquet(str(tmp_path / f"stage-{number}"))
        seen[name] = [r.doc_id for r in left.select("doc_id").collect()]
    copies = {clean.doc_id, 9_000_004, 9_000_005}
    assert not {None, 9_000_001, 9_000_002, 9_000_003} & set(seen["language"]) and copies <= set(seen["language"])
    assert len({clean.doc_id, 9_000_004} & set(seen["exact copies"])) == 1
    assert len(copies & set(seen["near copies"])) == 1
    assert set(seen["mixing"]) == set(seen["near copies"])
    # Every kept document is in the windows, whole.
    pieces = corpus_pipeline.STAGES[-1][1](spark, left, str(tmp_path))
    whole = pieces.groupBy("doc_id", "doc_tokens").agg((F.sum("length") % F.col("doc_tokens")).alias("rest"))
    assert {r.doc_id for r in whole.where("rest = 0").collect()} == set(seen["mixing"])
    assert whole.where("rest <> 0").isEmpty()
