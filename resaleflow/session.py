"""Session settings and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: adaptive execution re-plans joins and
# partition counts from runtime sizes, splits skewed join partitions, and
# ANSI mode makes bad casts fail loudly instead of silently.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "resaleflow", conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or an earlier ``setCheckpointDir``).
    When neither is set, a local-mode session gets a fresh folder of its
    own; a cluster session must configure one, because a machine-local
    folder is not visible to other executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            # setCheckpointDir adds a per-application folder; use its parent.
            return current.rsplit("/", 1)[0]
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="resaleflow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared root for one run's outputs."""
    return f"{checkpoint_root(spark)}/runs/{label}-{uuid.uuid4().hex[:12]}"


def stored(spark: SparkSession, names: set[str] | None = None):
    """A ``keep(name, df)`` hook that writes shared frames (all, or those named)
    as parquet under the shared checkpoint folder and reads them back, so that
    a frame with several readers is computed once and a lost executor costs
    only what follows the last stored frame. Zstandard keeps them small."""
    folder = run_folder(spark, "shared")

    def keep(name: str, df):
        if names is not None and name not in names:
            return df
        path = f"{folder}/{name}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(path, compression="zstd")
        return spark.read.parquet(path)

    return keep
