"""Sorted, sharded output written directly by tasks and committed with a manifest.

A task writes each file under a temporary name and renames it on completion. File names and contents depend only on
the data, so task retries are idempotent. The manifest is written last, and readers load only the files it lists.
Output folders can be on any file system that Arrow supports (local or mounted, HDFS, S3, GCS).
"""

from __future__ import annotations

import hashlib
import json
import math
import os
import uuid
from collections.abc import Mapping
from typing import Any
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, lit, pmod, xxhash64

from opinionflow.sources.local import from_records
from opinionflow.sources.storage import arrow_location

MANIFEST = "manifest.json"
MIN_RANGES, MAX_RANGES = 12, 100_000
SAMPLES_PER_RANGE = 24


def compute_range_bounds(sizes: DataFrame, range_bytes: int) -> list[float]:
    """Return the boundary keys that split a table of (key, bytes) into ranges of about `range_bytes`.

    Boundaries come from a size-weighted sample selected by key hash. Unlike those of `repartitionByRange`,
    they are deterministic across runs, clusters and input partitionings.
    """
    sizes = sizes.toDF("key", "bytes")
    total_bytes = sizes.agg(F.sum("bytes")).first()[0] or 1
    num_ranges = min(max(math.ceil(total_bytes / range_bytes), MIN_RANGES), MAX_RANGES)
    hash_fraction = pmod(xxhash64("key"), lit(1 << 52)) / (1 << 52)
    sample = sizes.where(
        hash_fraction < col("bytes") * (SAMPLES_PER_RANGE * num_ranges / total_bytes)
    )
    keys = (
        sample.select(col("key").cast("double"))
        .dropna()
        .distinct()
        .toArrow()["key"]
        .sort()
    )
    return keys.to_numpy()[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE].tolist()


def range_partition_and_sort(
    df: DataFrame, key: str, bounds: list[float], *secondary_keys: str
) -> DataFrame:
    """Range-partition by `key` and sort within partitions, null keys last. Adds the partition ID as `key_range`."""
    splits = [-math.inf, *(bounds or [0.0]), math.inf]
    with_numeric_key = df.withColumn(
        "key_place", coalesce(col(key).cast("double"), lit(math.inf))
    )
    bucketed = Bucketizer(
        splits=splits, inputCol="key_place", outputCol="key_range"
    ).transform(with_numeric_key)
    bucketed = bucketed.select(
        *df.columns, col("key_range").cast("int").alias("key_range", metadata={})
    )
    return bucketed.repartitionById(len(splits) - 1, "key_range").sortWithinPartitions(
        asc_nulls_last(key), *secondary_keys
    )


def _absolute_path(folder: str) -> str:
    return (
        str(folder).rstrip("/")
        if urlsplit(str(folder)).scheme
        else os.path.abspath(folder)
    )


def create_output_folder(folder: str) -> str:
    """Create an output folder and return its absolute path for tasks. Fail if it is not empty, to avoid overwrites."""
    file_system, path = arrow_location(_absolute_path(folder))
    if file_system.get_file_info(fs.FileSelector(path, allow_not_found=True)):
        raise FileExistsError(f"{folder} is not empty; choose another output folder")
    file_system.create_dir(path)
    return _absolute_path(folder)


def open_file(path: str) -> pa.NativeFile:
    file_system, location = arrow_location(path)
    return file_system.open_input_file(location)


class PendingFile:
    """An output file written under a hidden temporary name until `commit` is called."""

    def __init__(self, folder: str, name: str):
        self.name = name
        self.size = 0
        self._digest = hashlib.sha256()
        self._file_system, self._folder = arrow_location(folder)
        self._temporary = f"{self._folder}/.{name}.{uuid.uuid4().hex}.open"
        self._stream = self._file_system.open_output_stream(
            self._temporary, compression=None, buffer_size=1 << 20
        )

    def write(self, data: bytes) -> None:
        self._stream.write(data)
        self._digest.update(data)
        self.size += len(data)

    def commit(self) -> dict[str, Any]:
        """Close the file, move it to its final name and return its manifest entry."""
        self._stream.close()
        self._file_system.move(self._temporary, f"{self._folder}/{self.name}")
        return {
            "name": self.name,
            "bytes": self.size,
            "sha256": self._digest.hexdigest(),
        }


def write_manifest(folder: str, manifest: Mapping[str, Any]) -> None:
    file = PendingFile(folder, MANIFEST)
    file.write(json.dumps(manifest, indent=1).encode())
    file.commit()


def read_manifest_files(spark: SparkSession, folder: str, fields_ddl: str) -> DataFrame:
    """Return the `path` and the requested manifest fields of every committed file, one file per partition."""
    folder = _absolute_path(folder)
    with open_file(f"{folder}/{MANIFEST}") as stream:
        files = json.loads(stream.read())["files"]
    entries = [
        {**entry, "number": file_idx, "path": f"{folder}/{entry['name']}"}
        for file_idx, entry in enumerate(files)
    ]
    files_df = from_records(spark, entries, f"number int, path string, {fields_ddl}")
    return files_df.repartitionById(min(max(len(files), 1), MAX_RANGES), "number")
