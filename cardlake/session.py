"""Session helpers: where jobs write, and the settings the jobs are planned for.

Jobs that write tables need a folder that every executor can reach. That is the
folder the cluster names in ``spark.checkpoint.dir``; ``checkpoint()`` uses the
same folder to cut long lineages. Only a local-mode session without that
setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are planned for: adaptive execution re-plans joins by their
# measured sizes (broadcasting only sides proven small at run time), coalesces
# small shuffle partitions and splits skewed join partitions such as the
# transactions of one hot card.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)


def scale_conf(
    input_bytes: int, partition_bytes: int = 256 << 20, max_partitions: int = 100_000
) -> dict[str, str]:
    """Shuffle and scan sizing for an input of ``input_bytes``.

    Starts with enough shuffle partitions for ``partition_bytes`` each (at
    least 200, at most ``max_partitions`` so the map-by-reduce block count
    stays manageable), lets adaptive execution coalesce them toward that
    size, and splits scans at the same size, so each task's share fits in
    executor memory and spills only on skew. Shuffles carry pruned columns,
    so they are smaller than the input they come from.
    """
    partitions = min(max_partitions, max(200, -(-input_bytes // partition_bytes)))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes * 4),
    }


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). A
    local-mode session without one gets a new temporary folder, which is also
    set as its checkpoint folder; a cluster session without one is an error,
    because a machine-local folder is not visible to other executors.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if sc is None:
        # A Spark Connect session: the server owns the checkpoint folder.
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        return configured
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current:
        return current
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    path = tempfile.mkdtemp(prefix="cardlake-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder."""
    base = shared_dir(spark)
    return _join(base, "runs", job, uuid.uuid4().hex)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh folder of ``job`` and read again.

    Spark then knows its size before it plans a join with it, so a small table is sent to
    the rows of a large one, which need no shuffle, and a large table is shuffled."""
    path = _join(run_dir(df.sparkSession, job), "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _join(base: str, *parts: str) -> str:
    if "://" in base:
        return "/".join([base.rstrip("/"), *parts])
    return os.path.join(base, *parts)


def join_path(base: str, *parts: str) -> str:
    return _join(base, *parts)
