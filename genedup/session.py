"""Spark session settings and shared storage locations.

The jobs lean on adaptive query execution: joins against lookups (the registry, the ontology) are
broadcast only when the runtime size of the shuffled side is under the threshold, and hot keys
(the hub gene, the hot ontology term) are split by the skew-join rule instead of landing in one task.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. Values are per session and can be overridden by the caller.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a hot join partition even when that costs one more shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    # Partitions are measured compressed; in memory their rows take some 20 times as much, and a task holds one partition.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Broadcast only sides measured below this size at runtime.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    # Before a join side is measured, its size is guessed from its files. Ids and repeated values take many times their
    # compressed size in memory, and a broadcast passes through the driver.
    "spark.sql.sources.fileCompressionFactor": "20",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "genedup", master: str | None = None,
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    settings["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session, keeping values the caller set."""
    chosen = spark.conf.getAll
    for key, value in DEFAULT_CONF.items():
        if key == "spark.sql.streaming.stateStore.providerClass":
            continue
        if key not in chosen:
            spark.conf.set(key, value)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster the setting must exist. In local mode, where it is often unset (tests, a laptop),
    a fresh folder is created and registered for this session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            root = os.path.dirname(current.rstrip("/"))
    if not root:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="genedup-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Where jobs write their tables: ``spark.genedup.output.dir`` if set, else under the checkpoint folder."""
    root = spark.conf.get("spark.genedup.output.dir", None)
    if root:
        return root.rstrip("/")
    return checkpoint_root(spark) + "/genedup-output"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/genedup-scratch/{name}-{uuid.uuid4().hex[:12]}"


def materialize_path(df, label: str):
    """``materialize`` that also returns the folder written, for callers that remove it when done."""
    path = scratch_path(df.sparkSession, label)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path), path


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Delete a folder this process wrote with ``materialize_path`` once nothing reads it any more."""
    if "/genedup-scratch/" not in path:
        raise ValueError(f"not a scratch folder: {path}")
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def materialize(df, label: str):
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()`` but yields a plain file scan, which joins cleanly with
    other reads of the same data (iterative jobs join each round's result with earlier ones).
    """
    path = scratch_path(df.sparkSession, label)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


_SIZE_UNITS = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30,
               "t": 1 << 40, "tb": 1 << 40}


def broadcast_limit(spark: SparkSession) -> int:
    """The session's broadcast limit in bytes (``spark.sql.autoBroadcastJoinThreshold``; -1 when disabled)."""
    text = str(spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10m")).strip().lower()
    number = text.rstrip("kmgtb")
    return int(float(number) * _SIZE_UNITS.get(text[len(number):] or "b", 1))
