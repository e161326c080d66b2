"""Where jobs write new table states.

Parquet files cannot be changed in place, and overwriting a path that the same query reads
deletes its input first. Every job that changes a table therefore writes the new state to
a fresh folder and returns a DataFrame read back from it. Reading back also cuts the
lineage, so a lost executor recomputes from the written files, not from the whole chain
of joins that produced them.

The folder lives under the session's checkpoint folder (``spark.checkpoint.dir``), which a
cluster points at shared storage. Only a local session that names none (a test run) gets a
fresh local folder as its checkpoint folder; on a cluster a missing setting is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def state_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a new local folder if the session has none."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on storage shared by the cluster")
        root = tempfile.mkdtemp(prefix="tagspark-state-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def new_state_path(spark: SparkSession, name: str) -> str:
    """A path under the state root that no other run uses."""
    return f"{state_root(spark)}/{name}-{uuid.uuid4().hex}"


def write_state(df: DataFrame, name: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to a new state folder and return the table read back from it."""
    spark = df.sparkSession
    path = new_state_path(spark, name)
    df.write.mode("errorifexists").format(fmt).save(path)
    return spark.read.format(fmt).load(path)


# Per-batch outputs of streaming jobs.
#
# A micro-batch may run twice: once before a failure and again on restart, with the same
# batch id and the same input. Each attempt writes to its own folder
# ``<root>/batch=<id>/attempt=<uuid>``; Spark's ``_SUCCESS`` marker commits it. A batch
# with a committed attempt is never written again, and readers take one committed attempt
# per batch, so nothing is lost, doubled or deleted.


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().toString() for s in fs.listStatus(p) if s.isDirectory()]


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_fs(spark, path)
    return bool(fs.exists(p))


def committed_attempt(spark: SparkSession, root: str, batch_id: int) -> str | None:
    """The committed attempt folder of ``batch_id`` under ``root``, if any."""
    for d in sorted(_list_dirs(spark, f"{root.rstrip('/')}/batch={batch_id}")):
        if _exists(spark, f"{d}/_SUCCESS"):
            return d
    return None


def write_batch_once(df: DataFrame, root: str, batch_id: int) -> str:
    """Write a micro-batch's output unless that batch is already committed; return the
    committed folder."""
    done = committed_attempt(df.sparkSession, root, batch_id)
    if done is not None:
        return done
    path = f"{root.rstrip('/')}/batch={batch_id}/attempt={uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return path


def committed_batches(spark: SparkSession, root: str) -> dict[int, str]:
    """Batch id to committed attempt folder, for every committed batch under ``root``."""
    out: dict[int, str] = {}
    for d in _list_dirs(spark, root):
        name = d.rstrip("/").rsplit("/", 1)[-1]
        if name.startswith("batch="):
            bid = int(name.split("=", 1)[1])
            done = committed_attempt(spark, root, bid)
            if done is not None:
                out[bid] = done
    return out


def read_committed(spark: SparkSession, root: str, schema: str, before: int | None = None, after: int = -1) -> DataFrame:
    """All committed batch outputs under ``root`` as one table (empty if none); with ``before`` or
    ``after``, only those of earlier or later batches."""
    paths = [p for n, p in committed_batches(spark, root).items() if n > after and (before is None or n < before)]
    empty = spark.createDataFrame([], schema)
    if not paths:
        return empty
    return spark.read.schema(schema).option("basePath", root).parquet(*paths).select(empty.columns)
