"""Versioned Parquet tables with atomic writes, for clusters without a transactional table format."""

from __future__ import annotations

import itertools
import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelgauge.operators.joins import (
    broadcast_if_small,
    null_safe_join,
    build_key_filter,
)
from reelgauge.session import create_small_dataframe
from reelgauge.sources import buckets, files
from reelgauge.workspace import checkpoint

# A write is a full snapshot, a single delta, or a compaction (FOLDED) of all deltas since the last snapshot.
FULL, DELTA, FOLDED = KINDS = ("full", "delta", "folded")

# Compaction rewrites the full table only once the changes reach this fraction of the snapshot's size.
REWRITE_SHARE = 0.25

_VERSION_DIGITS = 10
_FOLDER_NAME_PATTERN = re.compile(rf"(?P<version>\d+)-\d+-(?P<kind>{'|'.join(KINDS)})")


class _Write(NamedTuple):
    version: int
    kind: str
    folder: str


class VersionedTable:
    """A table stored as a folder of versioned Parquet writes, each either a full snapshot or a set of changes.

    Every write goes to a new folder and becomes visible only once Spark has committed it, so an interrupted write
    leaves either the old table or the new one, never a mix. Rewriting the latest version supersedes the earlier write,
    which makes batch replays idempotent. Assumes a single writer.

    With ``keys``, a delta is an upsert that replaces earlier rows with the same keys; without, it is an append. Deltas
    are compacted into one write after every ``max_deltas``; ``None`` disables compaction. Superseded folders are
    deleted only if this instance wrote them, and are retained for one extra generation so active readers can finish.

    With ``bucket_by``, which must be one of the keys if there are any, snapshots and compacted writes are bucketed by
    :mod:`reelgauge.sources.buckets`. Key lookups then read only the matching buckets and the recent deltas.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str] = (),
        max_deltas: int | None = 16,
        bucket_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.max_deltas = max_deltas
        self.bucket_by = bucket_by
        self._own_folders = files.ManagedFolders(spark)

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if there is none."""
        latest = next(self._writes(), None)
        return latest.version + 1 if latest else 0

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to version ``before``, which must be recent."""
        writes = list(self._writes(before))
        if not self.keys or len(writes) < 2:
            return self._scan(writes)
        *deltas, snapshot = writes
        unchanged_df = null_safe_join(
            self._scan([snapshot]), self._scan(deltas), self.keys, "left_anti"
        )
        return unchanged_df.unionByName(self._newest(deltas))

    def lookup(
        self, keys_df: DataFrame, key: str, before: int | None = None
    ) -> DataFrame:
        """Return the rows whose ``key`` value occurs in the materialized DataFrame ``keys_df``.

        If the table has keys, ``key`` must be one of them.
        """
        writes = list(self._writes(before))
        bucket_keys_df = keys_df if key == self.bucket_by else None
        return (
            self._newest(writes, build_key_filter(keys_df, key), bucket_keys_df)
            if writes
            else self._scan([])
        )

    def read_buckets(self, keys_df: DataFrame) -> DataFrame:
        """Read all rows of the buckets that the materialized ``keys_df`` maps to, adding a ``bucket`` column."""
        bucket = buckets.bucket_of(self.bucket_by)
        condition = bucket == F.col("wanted_bucket")
        buckets_df = F.broadcast(
            keys_df.select(bucket.alias("wanted_bucket")).distinct()
        )
        rows_df = self._newest(
            list(self._writes()),
            lambda df: df.join(buckets_df, condition, "left_semi"),
            keys_df,
        )
        return rows_df.withColumn("bucket", bucket)

    def read_written(self, version: int) -> DataFrame:
        """Read only the rows written in ``version``."""
        latest = next(self._writes(version + 1), None)
        return self._scan([latest] if latest and latest.version == version else [])

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self._supersede(df, self.next_version(), FULL)

    def add(self, df: DataFrame, version: int | None = None) -> None:
        """Upsert ``df``, or append it if the table has no keys. The amortized cost is independent of table size."""
        version = self.next_version() if version is None else version
        if self.max_deltas is not None:
            self._fold(version)
        # An append-only log needs no initial snapshot, which avoids listing its ever-growing folder on every batch.
        is_log = not self.keys and self.max_deltas is None
        self._write(
            df, version, DELTA if is_log or any(self._writes(version)) else FULL
        )

    def accumulate(
        self, df: DataFrame, *aggregates: Column, version: int | None = None
    ) -> None:
        """Merge ``df`` into the stored rows with the same keys using ``aggregates``. Other keys are not rewritten."""
        aggregated_df = df.groupBy(*self.keys).agg(*aggregates)
        if writes := list(self._writes(version)):
            updates_df = checkpoint(aggregated_df)
            keys_df = broadcast_if_small(updates_df)
            existing_df = self._newest(
                writes,
                lambda scan_df: null_safe_join(
                    scan_df, keys_df, self.keys, "left_semi"
                ),
                updates_df,
            )
            aggregated_df = (
                existing_df.unionByName(updates_df).groupBy(*self.keys).agg(*aggregates)
            )
        self.add(aggregated_df, version)

    def _writes(self, before: int | None = None) -> Iterator[_Write]:
        """Yield the committed writes that make up the table, newest first, ending at the latest snapshot."""
        allowed_kinds = KINDS
        for name in reversed(files.list_names(self.spark, self.path)):
            match = _FOLDER_NAME_PATTERN.fullmatch(name)
            if (
                not match
                or match["kind"] not in allowed_kinds
                or (before is not None and int(match["version"]) >= before)
            ):
                continue
            write = _Write(
                int(match["version"]), match["kind"], files.join_path(self.path, name)
            )
            if files.exists(self.spark, files.join_path(write.folder, "_SUCCESS")):
                yield write
                if write.kind == FULL:
                    return
                before = write.version
                allowed_kinds = (FULL,) if write.kind == FOLDED else KINDS

    def _scan(self, writes: Sequence[_Write]) -> DataFrame:
        return self._read_folders([write.folder for write in writes])

    def _read_folders(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_small_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def _newest(
        self,
        writes: Sequence[_Write],
        row_filter: Callable[[DataFrame], DataFrame] | None = None,
        bucket_keys_df: DataFrame | None = None,
    ) -> DataFrame:
        """Return each key's rows from the latest write that contains the key.

        ``row_filter`` is applied before the shuffle. Buckets that no row of ``bucket_keys_df`` maps to are pruned.
        """
        folders = [write.folder for write in writes]
        if self.bucket_by and bucket_keys_df is not None:
            folders = buckets.find_bucket_folders(
                bucket_keys_df, self.bucket_by, folders
            )
        if not folders:
            return self._scan([])
        df = self._read_folders(folders).withColumn(
            "_file", F.col("_metadata.file_path")
        )
        df = row_filter(df) if row_filter else df
        if self.keys and len(writes) > 1:
            version = F.regexp_extract("_file", rf".*/(\d{{{_VERSION_DIGITS}}})-", 1)
            version_rank = F.rank().over(
                Window.partitionBy(*self.keys).orderBy(version.desc())
            )
            df = df.withColumn("_age", version_rank).filter(F.col("_age") == 1)
        return df.drop("_file", "_age")

    def _fold(self, before: int) -> None:
        writes = list(self._writes(before))
        if sum(write.kind == DELTA for write in writes) < self.max_deltas:
            return
        *deltas, snapshot = writes
        delta_bytes = sum(files.size(self.spark, write.folder) for write in deltas)
        if delta_bytes >= REWRITE_SHARE * files.size(self.spark, snapshot.folder):
            self._supersede(self.read(before), deltas[0].version, FULL)
        else:
            self._supersede(self._newest(deltas), deltas[0].version, FOLDED)

    def _supersede(self, df: DataFrame, version: int, kind: str) -> None:
        previous_folders = [write.folder for write in self._writes()]
        self._own_folders.remove_all_but(
            [self._write(df, version, kind), *previous_folders]
        )

    def _write(self, df: DataFrame, version: int, kind: str) -> str:
        df, partition_by = df.to(self.schema), None
        if self.bucket_by and kind != DELTA:
            df, partition_by = buckets.apply_bucket_layout(
                df, self.bucket_by, order=self.keys or [self.bucket_by]
            )
        for attempt in itertools.count():
            prefix = files.join_path(
                self.path, f"{version:0{_VERSION_DIGITS}d}-{attempt:04d}"
            )
            if not any(
                files.exists(self.spark, f"{prefix}-{suffix}") for suffix in KINDS
            ):
                self._own_folders.write_parquet(df, f"{prefix}-{kind}", partition_by)
                return f"{prefix}-{kind}"
