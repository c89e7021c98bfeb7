"""Helpers for shared storage, intermediate tables and small-file I/O on any Hadoop file system."""

from __future__ import annotations

import hashlib
import json
import tempfile
import uuid
from typing import Any
from urllib.parse import quote, urlsplit

from pyarrow import fs
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def arrow_location(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a local, mounted, HDFS, S3 or GCS path to a PyArrow file system and path for use in Python tasks."""
    if urlsplit(path).scheme:
        return fs.FileSystem.from_uri(
            quote(path.replace("s3a://", "s3://", 1), safe="/:@")
        )
    return fs.LocalFileSystem(), path


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="opinionflow-"))
    return sc.getCheckpointDir()


def output_folder(
    spark: SparkSession, job_name: str, output_dir: str | None = None
) -> str:
    """Return `output_dir` if given, otherwise a unique path for the job under the shared folder."""
    return (
        str(output_dir)
        if output_dir
        else f"{shared_folder(spark)}/{job_name}-{uuid.uuid4().hex[:12]}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the shared folder and read it back.

    This truncates the lineage in a way that survives executor loss, enables column pruning on later reads,
    and gives Spark accurate size statistics. Each call uses a new folder that is deleted on application exit.
    """
    spark = df.sparkSession
    path = output_folder(spark, "scratch")
    df.write.parquet(path)
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """Checkpoint `df`. Like `materialize`, but preserves the partitions and the row order within them."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


class CachedCheckpoint:
    """A cached copy of an RDD reused across jobs, checkpointed to the shared folder after the first job.

    Later tasks no longer carry the lineage, and partitions from a lost executor are reloaded instead of recomputed.
    Pass `cached=False` for an RDD too large to cache: it is checkpointed eagerly and read only from those files.
    """

    def __init__(self, spark: SparkSession, rdd: RDD, cached: bool = True):
        shared_folder(spark)
        self._spark = spark
        self.rdd = rdd.map(lambda x: x)
        self.rdd.checkpoint()
        if cached:
            self.rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        else:
            # Any job triggers the checkpoint. Running one on zero partitions avoids computing the RDD twice.
            spark.sparkContext.runJob(self.rdd, list, [])

    def remove(self) -> None:
        self.rdd.unpersist()
        if checkpoint_path := self.rdd.getCheckpointFile():
            file_system, hadoop_path = _resolve_hadoop_path(
                self._spark, checkpoint_path
            )
            file_system.delete(hadoop_path, True)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


class OwnedPaths:
    """Tracks the paths created by this process, which are the only ones it may delete."""

    def __init__(self):
        self._made: set[str] = set()

    def new(self, spark: SparkSession, path: str) -> str:
        """Return `path`, registering it as owned only if it does not already exist."""
        if not exists(spark, path):
            self._made.add(path)
        return path

    def remove(self, spark: SparkSession, path: str) -> None:
        """Delete `path` if this process owns it; otherwise do nothing."""
        if path in self._made:
            file_system, hadoop_path = _resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)
            self._made.remove(path)


def claim_output_path(spark: SparkSession, path: str) -> str:
    """Flag `path` as safe to overwrite by writing a marker file next to it, and return the path.

    An existing path without a marker was not written by this library, so it raises FileExistsError.
    """
    parent, separator, name = str(path).rstrip("/").rpartition("/")
    marker_path = f"{parent}{separator}.{name}.opinionflow"
    if not exists(spark, marker_path):
        if exists(spark, path):
            raise FileExistsError(
                f"{path} is not an earlier output of this library; choose another output folder"
            )
        write_bytes(spark, marker_path, b"")
    return str(path)


def matching_paths(
    spark: SparkSession, pattern: str, last: int | None = None
) -> list[str]:
    """List the paths matching a glob, sorted by name. If `last` is set, return only that many from the end."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    statuses = file_system.globStatus(hadoop_path) or []
    start = 0 if last is None else max(len(statuses) - last, 0)
    return [
        statuses[index].getPath().toString() for index in range(start, len(statuses))
    ]


def fingerprint(*parts: Any) -> str:
    """Return a short, deterministic hash of JSON-like values."""
    return hashlib.sha256(
        json.dumps(parts, sort_keys=True, default=str).encode()
    ).hexdigest()[:20]


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting it if it exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    write_bytes(spark, path, json.dumps(value, indent=2, default=str).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_bytes(spark, path))


def read_json_or_none(spark: SparkSession, path: str) -> Any:
    """Read a JSON completion marker. Return None if it is missing or was truncated by an interrupted write."""
    try:
        return read_json(spark, path) if exists(spark, path) else None
    except json.JSONDecodeError:
        return None
