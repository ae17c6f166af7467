"""Idempotent incremental loads of incoming rows into stored tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from reelgauge.functions.columns import select_columns
from reelgauge.operators.quality import first_failed_rule, find_insert_violations
from reelgauge.operators.readings import (
    as_readings,
    latest_readings,
    select_newer_readings,
    build_full_counter_history,
)
from reelgauge.schema import BIGINT, TEXT, VIDEOS, TableSpec
from reelgauge.session import run_concurrently
from reelgauge.sources import files
from reelgauge.sources.versioned import VersionedTable
from reelgauge.workspace import checkpoint


def _with_offer_id(table: TableSpec) -> StructType:
    return table.schema.add("offer_id", BIGINT)


def _open_rejects_table(
    spark: SparkSession, folder: str, table: TableSpec
) -> VersionedTable:
    schema = _with_offer_id(table).add("reason", TEXT)
    return VersionedTable(
        spark, files.join_path(folder, "rejected"), schema, keys=["offer_id"]
    )


class InsertOnlyTable:
    """An append-only table that enforces its constraints on insert.

    ``rows`` holds the declared columns and each row's source ``offer_id``; ``rejected`` holds the rejected rows with
    their ``reason``.
    """

    def __init__(self, spark: SparkSession, folder: str, table: TableSpec) -> None:
        self.table = table
        self.rows = VersionedTable(
            spark,
            files.join_path(folder, "rows"),
            _with_offer_id(table),
            max_deltas=None,
        )
        self.rejected = _open_rejects_table(spark, folder, table)

    def seed(self, stored: DataFrame) -> None:
        """Initialize the table from ``stored`` without validation, unless it is already initialized."""
        if self.rows.next_version() == 0:
            self.rows.replace(as_readings(stored))

    def insert(self, incoming: DataFrame) -> None:
        """Append valid rows whose keys conflict with neither a stored row nor a valid row with a lower ``offer_id``.

        Conflicts are detected on the key columns alone; full rows are shuffled only once, for deduplication.
        """
        id_columns = ["offer_id", *self.table.key_columns]
        candidates = checkpoint(
            incoming.select(
                *id_columns, first_failed_rule(self.table).alias("reason")
            ).distinct()
        )
        existing_keys = checkpoint(self._rivals(candidates).select(*id_columns))
        violations = find_insert_violations(
            candidates, self.table, ["offer_id"], stored=existing_keys
        )

        # A row loaded by an earlier run conflicts only with itself, so skip it instead of rejecting it.
        already_loaded = existing_keys.select(
            "offer_id", F.lit(True).alias("was_loaded")
        )
        flagged_violations = violations.join(already_loaded, "offer_id", "left")
        deduplicated = select_columns(incoming, self.rows.schema.names).dropDuplicates(
            ["offer_id"]
        )
        validated = checkpoint(
            deduplicated.join(flagged_violations, "offer_id", "left").filter(
                F.col("was_loaded").isNull()
            )
        )

        accepted = validated.filter(F.col("reason").isNull())
        rejected = validated.filter(F.col("reason").isNotNull())
        run_concurrently(
            incoming.sparkSession,
            [partial(self.rows.add, accepted), partial(self.rejected.add, rejected)],
        )

    def _rivals(self, candidates: DataFrame) -> DataFrame:
        """Return stored rows that may conflict with the candidates, using a lookup if the only key is one BIGINT column."""
        match self.table.keys:
            case ((name,),) if self.table.column(name).data_type == BIGINT:
                return self.rows.lookup(candidates, name)
        return self.rows.read()


class LatestReadings:
    """The latest reading of each video, maintained incrementally by writing only changed videos.

    Each row has ``aid``, ``insert_time``, ``offer_id``, the requested ``fields``, the version that wrote it
    (``merged_in``), and a ``replaced`` struct with the previous reading's ``carried_columns`` (null for a new video).
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fields: Sequence[StructField],
        carried_columns: Sequence[str],
    ) -> None:
        source_schema = _with_offer_id(VIDEOS)
        fields_by_name = {
            name: source_schema[name] for name in ("aid", "insert_time", "offer_id")
        } | {f.name: f for f in fields}
        replaced_type = StructType([fields_by_name[name] for name in carried_columns])
        schema = (
            StructType(list(fields_by_name.values()))
            .add("replaced", replaced_type)
            .add("merged_in", BIGINT)
        )
        self.table = VersionedTable(spark, path, schema, keys=["aid"], bucket_by="aid")
        self._columns = list(fields_by_name)
        self._carried = carried_columns

    def seed(self, stored: DataFrame) -> None:
        """Initialize the table from ``stored``, unless it is already initialized."""
        if self.table.next_version() == 0:
            self.table.replace(as_readings(stored))

    def merge(self, readings: DataFrame) -> None:
        """Upsert each video's latest reading if it is new or newer than the stored one, writing a single version."""
        version = self.table.next_version()
        latest = checkpoint(latest_readings(select_columns(readings, self._columns)))
        upserts = select_newer_readings(
            latest, self.table.lookup(latest, "aid"), self._carried
        )
        self.table.add(upserts.withColumn("merged_in", F.lit(version)), version)


class VideoStore:
    """The video table, maintained by upserts: the latest valid reading per ``aid`` supplies every column.

    Rows are never deleted, and each update to the table is atomic. Invalid rows are stored in ``rejected``.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._readings = LatestReadings(
            spark,
            files.join_path(folder, "videos"),
            VIDEOS.schema.fields,
            ["insert_time"],
        )
        self.rejected = _open_rejects_table(spark, folder, VIDEOS)

    def seed(self, stored: DataFrame) -> None:
        """Initialize the store from ``stored`` without validation, unless it is already initialized."""
        self._readings.seed(stored)

    def upsert(self, incoming: DataFrame) -> None:
        """Merge valid rows as one new table version and store invalid rows with their rejection reason."""
        validated = incoming.withColumn("reason", first_failed_rule(VIDEOS))
        invalid = validated.filter(F.col("reason").isNotNull()).dropDuplicates(
            ["offer_id"]
        )
        valid = validated.filter(F.col("reason").isNull())
        run_concurrently(
            incoming.sparkSession,
            [partial(self.rejected.add, invalid), partial(self._readings.merge, valid)],
        )

    def read(self) -> DataFrame:
        """Return the videos with their source ``offer_id`` and the last upsert's ``outcome``: inserted, updated or kept."""
        table = self._readings.table
        outcome = (
            F.when(~F.col("merged_in").eqNullSafe(table.next_version() - 1), "kept")
            .when(F.col("replaced").isNull(), "inserted")
            .otherwise("updated")
        )
        return select_columns(
            table.read().withColumn("outcome", outcome),
            [*VIDEOS.names, "offer_id", "outcome"],
        )


def write_counter_history(
    stored: DataFrame, incoming: DataFrame, folder: str
) -> DataFrame:
    """Write the counter history of the stored videos and all incoming rows to ``folder`` and return the saved table.

    A late-arriving reading can split any existing version, so the history is rebuilt from all readings and overwritten
    atomically. A rerun therefore adds no history rows.
    """
    history = build_full_counter_history(stored, incoming)
    table = VersionedTable(stored.sparkSession, folder, history.schema)
    table.replace(history)
    return table.read()
