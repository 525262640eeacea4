"""Spark session set-up and the shared folder used for lineage cuts and stream state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every wayfare session wants: adaptive execution re-plans joins and
# coalesces small shuffle partitions at run time, and splits skewed join keys.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "wayfare", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder named by ``spark.checkpoint.dir``.

    A local session without the setting (tests, a laptop) gets a fresh temporary
    folder; a cluster session without it is an error, because a machine-local
    folder would be lost with its executor.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="wayfare-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back, with its lineage cut.

    The rows are kept in memory while the checkpoint is written, so the plan runs
    once; a bare eager checkpoint runs it once to count and again to write.
    """
    shared_dir(df.sparkSession)
    kept = df.persist()
    cut = kept.checkpoint(eager=True)
    kept.unpersist()
    return cut


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/wayfare/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet under the shared folder and read back.

    For results that are read several times or are costly to repeat after an executor
    is lost. Small results are read by few tasks, however many wrote them, which suits
    tables that many rounds go over. The files stay until the shared folder is cleared.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
