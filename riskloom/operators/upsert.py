"""Atomic upserts into a versioned Parquet table."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.operators.joins import can_broadcast, join_without_shuffle
from riskloom.operators.layout import get_shuffle_partitions
from riskloom.sources import files
from riskloom.sources.tables import create_small_dataframe

# Session config for the bucket count of a new table. Defaults to the number of shuffle partitions.
NUM_BUCKETS_CONF = "spark.riskloom.tableBuckets"

# A bucket with this many pending deltas is compacted into a new snapshot to limit read amplification.
_MAX_PENDING_CHANGES = 16


@dataclass(frozen=True)
class _Manifest:
    """Metadata for one table version, with the write IDs of each bucket's snapshot and subsequent deltas."""

    n_buckets: int
    schema: dict
    snapshots: dict[str, str]
    pending: dict[str, list[str]]
    own_changes: list[str] | None
    notes: dict[str, Any]

    def folders(
        self, buckets: Iterable[str] | None = None
    ) -> tuple[list[str], list[str]]:
        """Return the snapshot and delta directories of the given buckets, or of all buckets by default."""
        buckets = sorted(
            self.snapshots.keys() | self.pending.keys() if buckets is None else buckets
        )
        snapshot_dirs = [
            f"{self.snapshots[bucket]}/{bucket}"
            for bucket in buckets
            if bucket in self.snapshots
        ]
        return snapshot_dirs, [
            f"{write_id}/{bucket}"
            for bucket in buckets
            for write_id in self.pending.get(bucket, [])
        ]


def _filter_by_keys(
    df: DataFrame, columns: Sequence[str], keys_df: DataFrame, on: Column, how: str
) -> DataFrame:
    """Semi- or anti-join stored rows to ``keys_df`` using ``columns``, shuffling the rows only as a last resort."""
    if can_broadcast(keys_df):
        return df.join(F.broadcast(keys_df), on, how)
    filtered_df = join_without_shuffle(
        df, columns, lambda narrow_df: narrow_df.join(keys_df.hint("merge"), on, how)
    )
    return (
        df.join(keys_df.hint("merge"), on, how) if filtered_df is None else filtered_df
    )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, stored as hash buckets of a Parquet snapshot plus deltas.

    Lookups and upserts touch only the buckets of the affected keys. Each write goes to its own directory and commits
    by writing a manifest, so an interrupted write leaves the previous version readable and is safe to retry.
    Concurrent writers are not supported. Files are never deleted: :meth:`superseded_folders` lists the directories
    that can be cleaned up.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]

    def version(self) -> int:
        """Return the latest committed version, starting at 0, or -1 if nothing has been committed."""
        return max(self._versions(), default=-1)

    def notes(self) -> dict[str, Any]:
        """Return the metadata stored with the latest commit."""
        return self._manifest().notes

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version, or the latest by default. Later writes do not affect the result."""
        return self._rows(self._manifest(version))

    def read_keys(self, keys_df: DataFrame, version: int | None = None) -> DataFrame:
        """Read the rows for the given keys, scanning only their buckets. ``keys_df`` should be cheap to recompute."""
        manifest = self._manifest(version)
        keys_df = keys_df.to(self._key_schema(manifest)).distinct()
        bucket_ids = (
            keys_df.select(self._bucket(manifest.n_buckets)).distinct().collect()
        )
        buckets = [f"_bucket={bucket_id}" for (bucket_id,) in bucket_ids]
        keys_df = keys_df.select(F.struct(*self.keys).alias("_key"))
        join_condition = F.struct(*self.keys) == F.col("_key")
        return _filter_by_keys(
            self._rows(manifest, buckets),
            self.keys,
            keys_df,
            join_condition,
            "left_semi",
        )

    def keys_changed(self, after: int, until: int) -> DataFrame:
        """Return the keys upserted or deleted in versions ``(after, until]``. Raises if any was an overwrite."""
        dirs_per_version = [
            self._manifest(version).own_changes
            for version in self._versions()
            if after < version <= until
        ]
        if None in dirs_per_version:
            raise ValueError(
                f"{self.path} was replaced as a whole after version {after}"
            )
        delta_dirs = [
            data_dir for version_dirs in dirs_per_version for data_dir in version_dirs
        ]
        return (
            self._scan(self._manifest(until), delta_dirs).select(*self.keys).distinct()
        )

    def by_bucket(self, df: DataFrame) -> DataFrame:
        """Repartition by key into one partition per bucket, so derived rows can be written with ``placed=True``."""
        n_buckets = (
            self._manifest().n_buckets
            if self.version() >= 0
            else self._new_bucket_count()
        )
        return df.repartitionById(n_buckets, self._bucket(n_buckets).cast("int"))

    def overwrite(
        self,
        df: DataFrame,
        *,
        version: int | None = None,
        notes: Mapping[str, Any] | None = None,
        placed: bool = False,
    ) -> None:
        """Replace all rows and commit ``notes`` with them. ``placed`` skips the shuffle for pre-bucketed input."""
        version = self.version() + 1 if version is None else version
        n_buckets = self._new_bucket_count()
        empty_manifest = _Manifest(
            n_buckets,
            df.schema.toNullable().jsonValue(),
            {},
            {},
            None,
            dict(notes or {}),
        )
        self._commit(
            version,
            replace(
                empty_manifest,
                snapshots=self._write(empty_manifest, version, df, placed),
            ),
        )

    def upsert(
        self,
        df: DataFrame,
        *,
        delete: DataFrame | None = None,
        version: int | None = None,
        notes: Mapping[str, Any] | None = None,
        placed: bool = False,
    ) -> None:
        """Delete the keys in ``delete``, then insert or replace the rows in ``df``, which must have unique keys.

        Streaming callers pass their batch ID as ``version``, which makes batch replays idempotent.
        """
        current_version = self.version()
        version = current_version + 1 if version is None else version
        if version <= current_version:
            return
        if current_version < 0:
            self.overwrite(df, version=version, notes=notes, placed=placed)
            return

        base_manifest = self._manifest(current_version)
        changes = df.to(StructType.fromJson(base_manifest.schema))
        if delete is not None:
            tombstones = delete.to(self._key_schema(base_manifest)).withColumn(
                "_deleted", F.lit(True)
            )
            changes = changes.unionByName(
                self.by_bucket(tombstones) if placed else tombstones,
                allowMissingColumns=True,
            )
        write_ids = self._write(base_manifest, version, changes, placed)
        updated_pending = {
            bucket: [*base_manifest.pending.get(bucket, []), write_id]
            for bucket, write_id in write_ids.items()
        }
        delta_dirs = [f"{write_id}/{bucket}" for bucket, write_id in write_ids.items()]
        manifest = replace(
            base_manifest,
            pending=base_manifest.pending | updated_pending,
            own_changes=delta_dirs,
            notes=dict(notes or {}),
        )
        self._commit(version, self._fold_crowded_buckets(manifest, version))

    def superseded_folders(self, oldest_needed: int | None = None) -> list[str]:
        """List the directories referenced only by versions before ``oldest_needed`` (default: the current version)."""
        oldest_needed = self.version() if oldest_needed is None else oldest_needed
        last_version_by_dir = {}
        for version in self._versions():
            manifest = self._manifest(version)
            for data_dirs in (*manifest.folders(), manifest.own_changes or []):
                last_version_by_dir |= dict.fromkeys(data_dirs, version)
        return [
            f"{self.path}/data/{data_dir}"
            for data_dir, version in last_version_by_dir.items()
            if version < oldest_needed
        ]

    def _fold_crowded_buckets(self, manifest: _Manifest, version: int) -> _Manifest:
        to_compact = {
            bucket
            for bucket, write_ids in manifest.pending.items()
            if len(write_ids) >= _MAX_PENDING_CHANGES
        }
        if not to_compact:
            return manifest
        new_snapshots = self._write(manifest, version, self._rows(manifest, to_compact))
        return replace(
            manifest,
            snapshots={
                bucket: write_id
                for bucket, write_id in manifest.snapshots.items()
                if bucket not in to_compact
            }
            | new_snapshots,
            pending={
                bucket: write_ids
                for bucket, write_ids in manifest.pending.items()
                if bucket not in to_compact
            },
        )

    def _rows(
        self, manifest: _Manifest, buckets: Iterable[str] | None = None
    ) -> DataFrame:
        snapshot_dirs, delta_dirs = manifest.folders(buckets)
        df = self._scan(manifest, snapshot_dirs + delta_dirs)
        if delta_dirs:
            deltas_by_key = self._scan(manifest, delta_dirs).groupBy(
                F.struct(*self.keys).alias("_changed")
            )
            latest_versions = deltas_by_key.agg(F.max("_version").alias("_newest"))
            is_superseded = (F.struct(*self.keys) == F.col("_changed")) & (
                F.col("_version") < F.col("_newest")
            )
            df = _filter_by_keys(
                df.where("_deleted IS NULL"),
                [*self.keys, "_version"],
                latest_versions,
                is_superseded,
                "left_anti",
            )
        return df.drop("_version", "_deleted")

    def _scan(self, manifest: _Manifest, data_dirs: Sequence[str]) -> DataFrame:
        schema = (
            StructType.fromJson(manifest.schema)
            .add("_version", "long")
            .add("_deleted", "boolean")
        )
        if not data_dirs:
            return create_small_dataframe(self.spark, [], schema)
        paths = (f"{self.path}/data/{data_dir}" for data_dir in data_dirs)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _write(
        self, manifest: _Manifest, version: int, df: DataFrame, placed: bool = False
    ) -> dict[str, str]:
        """Write rows to a new directory and return its name (the write ID) for each bucket that received rows."""
        write_id = f"{version}-{uuid.uuid4().hex[:12]}"
        df = df.withColumns(
            {
                "_version": F.lit(version).cast("long"),
                "_bucket": self._bucket(manifest.n_buckets),
            }
        )
        df = df if placed else df.hint("rebalance", "_bucket")
        df.write.parquet(
            f"{self.path}/data/{write_id}", partitionBy="_bucket", compression="zstd"
        )
        names = files.list_names(self.spark, f"{self.path}/data/{write_id}")
        return {name: write_id for name in names if name.startswith("_bucket=")}

    def _bucket(self, n_buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(n_buckets))

    def _new_bucket_count(self) -> int:
        return int(
            self.spark.conf.get(
                NUM_BUCKETS_CONF, str(get_shuffle_partitions(self.spark))
            )
        )

    def _key_schema(self, manifest: _Manifest) -> StructType:
        return StructType(
            [StructType.fromJson(manifest.schema)[key] for key in self.keys]
        )

    def _versions(self) -> list[int]:
        names = files.list_names(self.spark, f"{self.path}/_versions")
        return sorted(
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        )

    def _manifest(self, version: int | None = None) -> _Manifest:
        version = self.version() if version is None else version
        if version < 0:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return _Manifest(
            **files.read_json(self.spark, f"{self.path}/_versions/{version}.json")
        )

    def _commit(self, version: int, manifest: _Manifest) -> None:
        files.write_json(
            self.spark, f"{self.path}/_versions/{version}.json", asdict(manifest)
        )
