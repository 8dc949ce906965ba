"""Where jobs keep intermediate results and their stores.

Intermediate results that must survive executor loss are written as Parquet
under the shared folder the session names in ``spark.checkpoint.dir``.
Stores (report tables, the profile store, the area cache, the published
dictionary) live under ``bidlens.store.dir`` when the session sets it, and
otherwise next to the checkpoints.  Each input data folder gets its own store
folder so that runs over different inputs never mix.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession

STORE_SETTING = "bidlens.store.dir"
CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Folders written by materialize() in this process, by the id of the DataFrame that reads them.
_made: dict[int, tuple[str, ...]] = {}


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder; an error when the session names none."""
    configured = spark.conf.get(CHECKPOINT_SETTING, None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "no checkpoint folder: set spark.checkpoint.dir to a folder shared by all executors"
    )


def dataset_name(data_dir: str) -> str:
    clean = data_dir.rstrip("/")
    digest = hashlib.sha1(clean.encode("utf-8")).hexdigest()[:8]
    return f"{posixpath.basename(clean) or 'data'}-{digest}"


def store_dir(spark: SparkSession, data_dir: str) -> str:
    """Root of the stores written by jobs over ``data_dir``."""
    root = spark.conf.get(STORE_SETTING, None) or f"{checkpoint_dir(spark)}/bidlens-store"
    return f"{root.rstrip('/')}/{dataset_name(data_dir)}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint folder for one intermediate result."""
    return f"{checkpoint_dir(spark)}/bidlens-work/{name}-{uuid.uuid4().hex}"


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once, write it to the checkpoint folder and read it back.

    This cuts the lineage (a lost executor re-reads the files instead of
    recomputing the whole plan) and lets a result feed both a sink and the
    caller without being computed twice.
    """
    path = scratch_path(spark, name)
    df.write.parquet(path)
    stored = spark.read.parquet(path)
    _made[id(stored)] = (path,)
    weakref.finalize(stored, _made.pop, id(stored), None)
    return stored


def discard(spark: SparkSession, df: DataFrame) -> None:
    """Delete the files behind a result of :func:`materialize` that nothing reads any more.

    Only folders that this process made through :func:`materialize` are
    deleted; any other DataFrame is left alone.
    """
    for path in _made.pop(id(df), ()):
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def spread(df: DataFrame) -> DataFrame:
    """Fan a narrow input out over the cluster before heavy per-row work.

    When ``df`` has fewer partitions than the session's default parallelism
    (a small file stored as one row group), it is round-robin repartitioned
    to that parallelism; otherwise it is returned unchanged, so large inputs
    keep their scan partitioning and pay no shuffle.  Streams pass unchanged.
    """
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 <= target:
        return df.repartition(target)
    return df
