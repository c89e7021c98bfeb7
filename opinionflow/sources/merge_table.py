"""A keyed Parquet table with upserts and deletes whose cost scales with the change size, not the table size."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, pmod, struct, xxhash64
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from opinionflow.operators.sizing import estimated_bytes
from opinionflow.sources.local import from_records
from opinionflow.sources.storage import (
    OwnedPaths,
    matching_paths,
    read_json_or_none,
    write_json,
)

MAX_CHANGE_FOLDERS = 16
# Compaction rewrites the base once the changes reach this fraction of its size.
COMPACTION_RATIO = 0.25
# A version stays readable until this many newer versions have been committed.
RETAINED_VERSIONS = 4
CHANGE_FIELDS = [
    StructField("_version", LongType()),
    StructField("_deleted", BooleanType()),
]
PARTITION = "partition"
EMPTY_COMMIT = {
    "version": 0,
    "stream_id": None,
    "batch_id": -1,
    "base": None,
    "changes": [],
    "notes": {},
}

_owned_paths = OwnedPaths()


def hash_bucket(key: str, num_buckets: int) -> Column:
    """Return a partition expression that hashes the `key` column into `num_buckets` buckets."""
    return pmod(xxhash64(key), lit(num_buckets))


def _commit_folders(commit: dict[str, Any]) -> set[str]:
    return {commit["base"], *commit["changes"]} - {None}


class MergeTable:
    """A merge-on-read table of one base folder plus change folders, for a single writer and concurrent readers.

    A merge writes its changes to a new folder, then writes a commit file listing the active folders and the
    batch ID. A failure before the commit leaves the table unchanged, and replayed batches are detected by
    their ID. Data files are immutable, so readers always see a consistent snapshot.

    `partition` is a low-cardinality integer expression that must be stable for each key, and is used for partition
    pruning. Files that no retained version references are deleted if this process wrote them; see `unused_folders`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        partition: Column | None = None,
    ):
        self.spark = spark
        self.path = str(path)
        self.keys = list(keys)
        self.schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        self._partition = lit(0) if partition is None else partition

    def read(self, partition_filter: Column | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned by a filter on the PARTITION column."""
        commit = self._last_commit()
        if partition_filter is not None:
            self._require_same_partitioning(commit)
        return self._rows(commit, partition_filter)

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read the current snapshot, pruned to the partitions that the rows of `df` map to."""
        if self._last_commit()["base"] is None:
            return self.read()
        return self.read(
            col(PARTITION).isin(
                [row[0] for row in df.select(self._partition).distinct().collect()]
            )
        )

    def notes(self) -> dict[str, Any]:
        """Return the metadata committed with the data, such as a high-water mark."""
        return self._last_commit()["notes"]

    def merge(
        self,
        batch_id: int | None,
        upserts: DataFrame | None,
        deletes: DataFrame | None = None,
        **notes,
    ) -> None:
        """Upsert the rows in `upserts` and delete the keys in `deletes`. Keys must be unique across both inputs.

        `batch_id` is the micro-batch ID, or None for a change that is not tied to a micro-batch.
        """
        previous = self._last_commit()
        self._require_same_partitioning(previous)
        stream_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if batch_id is not None and previous["stream_id"] not in (None, stream_id):
            raise RuntimeError(
                f"{self.path} was filled from another checkpoint, whose batch numbers mean other rows"
            )
        if batch_id is not None and batch_id <= previous["batch_id"]:
            # Consume the replayed batch anyway, or upstream stateful operators will not commit their state.
            upserts.write.format("noop").mode("overwrite").save()
            return
        commit = {
            **previous,
            "version": previous["version"] + 1,
            "notes": {**previous["notes"], **notes},
        }
        if batch_id is not None:
            commit.update(stream_id=stream_id, batch_id=batch_id)
        upserts_df = (
            self._rows(EMPTY_COMMIT) if upserts is None else upserts.to(self.schema)
        )
        upserts_df = upserts_df.withColumn(PARTITION, self._partition)
        if previous["base"] is None:
            commit.update(
                base=self._write(upserts_df), partitioning=str(self._partition)
            )
        else:
            changes = upserts_df.withColumn("_deleted", lit(False))
            if deletes is not None:
                tombstones = deletes.select(
                    *self.keys,
                    self._partition.alias(PARTITION),
                    lit(True).alias("_deleted"),
                )
                changes = changes.unionByName(tombstones, allowMissingColumns=True)
            version = lit(commit["version"]).cast("bigint")
            commit["changes"] = [
                *previous["changes"],
                self._write(changes.withColumn("_version", version)),
            ]
        compacted = self._compacted(commit)
        self._commit(compacted, RETAINED_VERSIONS)
        self._remove(
            _commit_folders(commit)
            - _commit_folders(compacted)
            - _commit_folders(previous)
        )

    def erase(self, condition: Column) -> None:
        """Rewrite the table without the rows matching `condition`, and expire all earlier versions."""
        previous = self._last_commit()
        remaining_df = (
            self._rows(previous)
            .where(~condition.eqNullSafe(True))
            .withColumn(PARTITION, self._partition)
        )
        rewritten = {
            "base": self._write(remaining_df),
            "changes": [],
            "partitioning": str(self._partition),
        }
        self._commit({**previous, **rewritten, "version": previous["version"] + 1}, 1)

    def unused_folders(self) -> list[str]:
        """List data folders not referenced by the current version. Those from earlier processes need manual cleanup."""
        active = _commit_folders(self._last_commit())
        return [
            path
            for path in matching_paths(self.spark, f"{self.path}/data/*")
            if path.split("/")[-1] not in active
        ]

    def _require_same_partitioning(self, commit: dict[str, Any]) -> None:
        if commit.get("partitioning", str(self._partition)) != str(self._partition):
            raise ValueError(
                f"{self.path} is partitioned by {commit['partitioning']}, not by {self._partition}"
            )

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/commits/{version:012d}.json"

    def _last_commit(self) -> dict[str, Any]:
        """Return the latest commit. `latest.json` avoids a full listing, but a crash can leave it stale or truncated."""
        commit = read_json_or_none(self.spark, f"{self.path}/latest.json")
        if commit is None:
            fallback_paths = matching_paths(
                self.spark, f"{self.path}/commits/*.json", last=2
            )[:1]
            commit = (
                fallback_paths and read_json_or_none(self.spark, fallback_paths[0])
            ) or EMPTY_COMMIT
        while next_commit := read_json_or_none(
            self.spark, self._commit_path(commit["version"] + 1)
        ):
            commit = next_commit
        return commit

    def _commit(self, commit: dict[str, Any], retained_versions: int) -> None:
        write_json(
            self.spark,
            _owned_paths.new(self.spark, self._commit_path(commit["version"])),
            commit,
        )
        write_json(self.spark, f"{self.path}/latest.json", commit)
        min_version = commit["version"] - retained_versions + 1
        in_use = _commit_folders(
            read_json_or_none(self.spark, self._commit_path(min_version)) or commit
        )
        for version in range(
            max(commit["version"] - RETAINED_VERSIONS, 1), min_version
        ):
            self._remove(
                _commit_folders(
                    read_json_or_none(self.spark, self._commit_path(version))
                    or EMPTY_COMMIT
                )
                - in_use
            )
            _owned_paths.remove(self.spark, self._commit_path(version))

    def _remove(self, names: set[str]) -> None:
        for name in names:
            _owned_paths.remove(self.spark, f"{self.path}/data/{name}")

    def _write(self, df: DataFrame) -> str:
        name = uuid.uuid4().hex
        folder = _owned_paths.new(self.spark, f"{self.path}/data/{name}")
        df.hint("rebalance", PARTITION).write.parquet(folder, partitionBy=PARTITION)
        return name

    def _read(
        self, names: Sequence[str], extra_fields: Sequence[StructField] = ()
    ) -> DataFrame:
        reader = self.spark.read.schema(
            StructType(
                [*self.schema, *extra_fields, StructField(PARTITION, LongType())]
            )
        )
        return reduce(
            DataFrame.union,
            (reader.parquet(f"{self.path}/data/{name}") for name in names),
        )

    def _latest(self, changes: DataFrame) -> DataFrame:
        latest = max_by(struct(*changes.drop(*self.keys).columns), "_version")
        return (
            changes.groupBy(*self.keys)
            .agg(latest.alias("_latest"))
            .select(*self.keys, "_latest.*")
        )

    def _rows(
        self, commit: dict[str, Any], partition_filter: Column | None = None
    ) -> DataFrame:
        if commit["base"] is None:
            return from_records(self.spark, [], self.schema)
        predicate = lit(True) if partition_filter is None else partition_filter
        base = self._read([commit["base"]]).where(predicate).drop(PARTITION)
        if not commit["changes"]:
            return base
        changes = self._read(commit["changes"], CHANGE_FIELDS).where(predicate)
        unchanged = base.join(changes, self.keys, "left_anti")
        changed = self._latest(changes).where(~col("_deleted"))
        return unchanged.select(*self.schema.names).union(
            changed.select(*self.schema.names)
        )

    def _compacted(self, commit: dict[str, Any]) -> dict[str, Any]:
        if len(commit["changes"]) <= MAX_CHANGE_FOLDERS:
            return commit
        changes = self._read(commit["changes"], CHANGE_FIELDS)
        if estimated_bytes(changes) < COMPACTION_RATIO * estimated_bytes(
            self._read([commit["base"]])
        ):
            return {**commit, "changes": [self._write(self._latest(changes))]}
        return {
            **commit,
            "base": self._write(
                self._rows(commit).withColumn(PARTITION, self._partition)
            ),
            "changes": [],
        }
