"""Parquet tables with atomic multi-table commits.

Plain Parquet has no transactions, and readers must never see facts without their dimensions. Each batch of rows is
therefore written to a new folder, which becomes part of its table only once the next manifest references it.
Nothing is overwritten in place.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime
from functools import reduce
from pathlib import PurePosixPath
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.files import NO_SUCCESS_FILE, HadoopFolder, StagingArea
from tillhouse.functions.dates import (
    EPOCH,
    MICROSECOND,
    epoch_micros,
    timestamp_ntz_literal,
    utc_now,
)
from tillhouse.operators.constraints import (
    has_any_null,
    require,
    require_counts_reconcile,
)
from tillhouse.schema import CORE_TABLES, Table
from tillhouse.scratch import CountedFrame
from tillhouse.sources.manifest import (
    CommitConflict,
    Manifest,
    ManifestFolder,
    Segment,
    StoredTable,
)

# Optional scan column holding each row's source folder: a segment or one of its partitions.
FOLDER_COLUMN = "_folder"


class Snapshot:
    """All tables as of one version. A table that was never written reads as empty."""

    def __init__(self, spark: SparkSession, manifest: Manifest):
        self.spark = spark
        self.version = manifest.version
        # Tables and folders read so far, recorded as lineage in the run log.
        self.origins: set[str] = set()
        self._manifest = manifest

    @property
    def tables(self) -> dict[str, Table]:
        """The definitions of the stored tables, keyed by name."""
        return {name: stored.table for name, stored in self._manifest.tables.items()}

    def read(
        self, table: Table, after: int = 0, until: float = float("inf")
    ) -> DataFrame:
        """Read the table, optionally limited to rows written in the range ``after < revision <= until``."""
        return self.scan(table, self.segments(table, after, until))

    def count(self, table: Table, after: int = 0, until: float = float("inf")) -> int:
        """Return the row count of ``read`` using manifest statistics."""
        return sum(
            self._measured(table, segment).rows
            for segment in self.segments(table, after, until)
        )

    def counted(
        self, table: Table, after: int = 0, until: float = float("inf")
    ) -> CountedFrame:
        """Return the results of ``read`` and ``count`` as a ``CountedFrame``."""
        return CountedFrame(
            self.read(table, after, until), self.count(table, after, until)
        )

    def read_above(self, table: Table, watermark: int) -> DataFrame:
        """Read rows whose counter exceeds ``watermark``, a value from ``highest``. Older segments are pruned."""
        new_segments = [
            segment
            for segment in self.segments(table)
            if (self._measured(table, segment).highest or 0) > watermark
        ]
        return self.scan(table, new_segments).filter(
            F.col(table.counter) > counter_literal(table, watermark)
        )

    def highest(self, table: Table) -> int:
        """Return the maximum of the counter column (epoch microseconds for timestamps), or 0 for an empty table."""
        max_values = (
            self._measured(table, segment).highest for segment in self.segments(table)
        )
        return max((value for value in max_values if value is not None), default=0)

    def mark(self, name: str) -> int:
        """Return the value of a bookmark, or 0 if it was never set."""
        return self._manifest.marks.get(name, 0)

    def receipt(self, load_id: str, delivery: str) -> dict[str, int] | None:
        """Return the delivery's row counts if this version's commit ingested it under ``load_id``, otherwise None."""
        return (
            self._manifest.receipts.get(delivery)
            if self._manifest.load_id == load_id
            else None
        )

    def revision(self, table: Table) -> int:
        """Return the number of times the table has changed."""
        return self._stored(table).revision

    def edition(self, table: Table) -> int:
        """Return the number of changes that updated or deleted existing rows. Appends do not count."""
        return self._stored(table).edition

    def segments(
        self, table: Table, after: int = 0, until: float = float("inf")
    ) -> list[Segment]:
        """Return the segments that ``read`` scans for the given revision range."""
        return [
            segment
            for segment in self._stored(table).segments
            if after < segment.revision <= until
        ]

    def scan(
        self, table: Table, segments: Sequence[Segment], with_folder: bool = False
    ) -> DataFrame:
        """Read the given segments of a table, optionally adding ``FOLDER_COLUMN``."""
        if not segments:
            columns = (
                {**table.columns, FOLDER_COLUMN: "string"}
                if with_folder
                else table.columns
            )
            null_exprs = (
                f"CAST(NULL AS {data_type}) AS `{name}`"
                for name, data_type in columns.items()
            )
            return self.spark.range(0).selectExpr(*null_exprs).limit(0)
        self.origins.add(table.name)
        # Spark's partition discovery only works when reading a single root path.
        groups = (
            [[segment] for segment in segments] if table.partition_by else [segments]
        )
        return reduce(
            DataFrame.union,
            (self._scan_together(table, group, with_folder) for group in groups),
        )

    def create_views(self) -> None:
        """Register each table as a temporary view of the same name for ``spark.sql``."""
        for name, table in self.tables.items():
            self.read(table).createOrReplaceTempView(name)

    def _stored(self, table: Table) -> StoredTable:
        return self._manifest.tables.get(table.name) or StoredTable(table, [])

    def _scan_together(
        self, table: Table, segments: Sequence[Segment], with_folder: bool
    ) -> DataFrame:
        # Compaction may have added partition folders that do not correspond to any table column.
        recursive = not table.partition_by and any(
            segment.partitioned for segment in segments
        )
        reader = self.spark.read.schema(table.schema)
        df = reader.parquet(
            *(segment.path for segment in segments), recursiveFileLookup=recursive
        )
        retired_folders = [folder for segment in segments for folder in segment.retired]
        if with_folder or retired_folders:
            # An external (borrowed) segment may be a single file, in which case the file path is used as its folder.
            folder = F.regexp_replace(
                "_metadata.file_path", rf"/(?!{table.name}\.parquet$)[^/]*$", ""
            )
            df = df.select(*table.columns, folder.alias(FOLDER_COLUMN)).filter(
                ~in_folders(retired_folders)
            )
            return df if with_folder else df.drop(FOLDER_COLUMN)
        return df if df.columns == list(table.columns) else df.select(*table.columns)

    def _measured(self, table: Table, segment: Segment) -> Segment:
        if segment.rows is None:
            stats = (
                self.scan(table, [segment]).agg(*_build_stats_aggregates(table)).first()
            )
            segment.highest, segment.rows = stats["highest"], stats["rows"]
        return segment


class Transaction(Snapshot):
    """A writable snapshot. It reads its own writes, which are invisible to other readers until commit."""

    def __init__(self, spark: SparkSession, manifest: Manifest, staging: StagingArea):
        super().__init__(spark, manifest)
        self.load_id = manifest.load_id
        self.destinations: set[str] = set()
        self._staging = staging

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        if not self.revision(table):
            self.set_segments(table, [])

    def clear(self, table: Table) -> None:
        """Truncate the table. Its files are retained for readers of earlier versions."""
        self.set_segments(table, [], new_edition=True)

    def append(
        self, table: Table, rows: DataFrame, rows_per_file: int | None = None
    ) -> CountedFrame:
        """Append rows to the table, creating it if needed, and return them as stored."""
        segment = self.write(table, rows, rows_per_file)
        self.set_segments(table, [*self.segments(table), segment])
        return CountedFrame(
            self.scan(table, [segment] if segment.rows else []), segment.rows
        )

    def replace(self, table: Table, rows: DataFrame) -> CountedFrame:
        """Overwrite the table with the given rows and return them as stored."""
        self.clear(table)
        return self.append(table, rows)

    def borrow(self, table: Table, source: Snapshot) -> None:
        """Add the table's segments from another warehouse or folder as read-only references, without copying data."""
        revision = self.revision(table) + 1
        external_segments = (
            replace(segment, revision=revision, borrowed=True)
            for segment in source.segments(table)
        )
        self.set_segments(table, [*self.segments(table), *external_segments])

    def next_time(self, table: Table) -> datetime:
        """Return the timestamp for new rows: now, but later than all stored rows even if the clock moved backwards."""
        return max(utc_now(), EPOCH + (self.highest(table) + 1) * MICROSECOND)

    def set_mark(self, name: str, value: int) -> None:
        """Set the value of a bookmark."""
        self._manifest.marks[name] = value

    def set_receipt(self, delivery: str, counts: dict[str, int]) -> None:
        """Record the row counts of a delivery ingested by this commit."""
        self._manifest.receipts[delivery] = counts

    def write(
        self, table: Table, rows: DataFrame, rows_per_file: int | None = None
    ) -> Segment:
        """Write a segment without adding it to the table, checking required columns for nulls in the same pass."""
        path = self._staging.new_folder(f"{table.layer}/{table.name}")
        observation = Observation()
        bloom_filter_options = {
            f"parquet.bloom.filter.enabled#{name}": "true"
            for name in table.bloom_filters
        }
        file_size_options = (
            {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
        )
        (
            rows.select(*table.columns)
            .observe(
                observation,
                *_build_stats_aggregates(table),
                F.count_if(has_any_null(table.required)).alias("incomplete"),
            )
            .write.options(
                **NO_SUCCESS_FILE, **bloom_filter_options, **file_size_options
            )
            .option("parquet.bloom.filter.adaptive.enabled", "true")
            .partitionBy(*table.partition_by)
            .parquet(path)
        )
        stats = observation.get
        require(
            not stats["incomplete"],
            f"{table.name}: {stats['incomplete']} rows lack a required value",
        )
        return Segment(
            path,
            self.revision(table) + 1,
            stats["rows"],
            stats["highest"],
            bool(table.partition_by),
        )

    def set_segments(
        self, table: Table, segments: Sequence[Segment], new_edition: bool = False
    ) -> None:
        """Replace the table's segment list and increment its revision."""
        previous = self._stored(table)
        non_empty_segments = [segment for segment in segments if segment.rows != 0]
        edition = previous.edition + 1 if new_edition else previous.edition
        self._manifest.tables[table.name] = StoredTable(
            table, non_empty_segments, previous.revision + 1, edition
        )
        self.destinations.add(table.name)

    def retire_folders(
        self, table: Table, folder_row_counts: Mapping[str, int]
    ) -> None:
        """Logically delete whole segments or partitions, identified by their ``FOLDER_COLUMN`` values."""
        folders_by_prefix = defaultdict(list)
        for folder in folder_row_counts:
            path = PurePosixPath(unquote(folder))
            for prefix in (path, *path.parents):
                folders_by_prefix[prefix].append(folder)

        def retire_from_segment(segment: Segment) -> Segment:
            folders = folders_by_prefix[PurePosixPath(segment.path)]
            remaining_count = self._measured(table, segment).rows - sum(
                folder_row_counts[folder] for folder in folders
            )
            return replace(
                segment, rows=remaining_count, retired=[*segment.retired, *folders]
            )

        count_before = self.count(table)
        self.set_segments(
            table,
            [retire_from_segment(segment) for segment in self.segments(table)],
            new_edition=True,
        )
        require_counts_reconcile(
            f"rows of {table.name}",
            count_before,
            kept=self.count(table),
            retired=sum(folder_row_counts.values()),
        )


class Warehouse:
    """The Bronze, Silver and Gold tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = HadoopFolder(spark, root).path
        self._manifests = ManifestFolder(HadoopFolder(spark, f"{self.root}/_manifests"))

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._manifests.latest_version()

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of the tables as of ``version``, defaulting to the latest."""
        return Snapshot(self.spark, self._manifests.load(version))

    def read(self, table: Table | str) -> DataFrame:
        """Read the latest version of a table, given its definition or stored name."""
        snapshot = self.snapshot()
        return snapshot.read(
            snapshot.tables[table] if isinstance(table, str) else table
        )

    def folders_unused_since(self, version: int) -> list[str]:
        """List the warehouse-owned data folders referenced only by earlier versions, for a retention job to expire."""
        # A folder dropped from the manifest is never referenced again, so later versions need not be checked.
        active_folders = self._manifests.load(version).own_folders
        earlier_folders = {
            path
            for old_version in range(version)
            for path in self._manifests.load(old_version).own_folders
        }
        return sorted(earlier_folders - active_folders)

    @contextmanager
    def transaction(self, load_id: str | None = None) -> Iterator[Transaction]:
        """Atomically commit all changes made in the block. On error, discard the staged files and re-raise."""
        base_manifest = self._manifests.load()
        staging = StagingArea(self.spark, self.root)
        new_manifest = Manifest(
            base_manifest.version,
            load_id or str(uuid.uuid4()),
            dict(base_manifest.tables),
            dict(base_manifest.marks),
        )
        try:
            yield Transaction(self.spark, new_manifest, staging)
        except BaseException:
            staging.discard()
            raise
        # After any error other than a conflict, the manifest may have been written, so its files must be kept.
        try:
            self._manifests.commit(base_manifest, new_manifest)
        except CommitConflict:
            staging.discard()
            raise
        staging.discard(keep=new_manifest.own_folders)


class ParquetFolder(Snapshot):
    """A snapshot backed by a plain folder with one ``<table>.parquet`` per table."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, Manifest())
        self._path = path

    @property
    def tables(self) -> dict[str, Table]:
        """The definitions of the core tables present in the folder, keyed by name."""
        folder = HadoopFolder(self.spark, self._path)
        return {
            table.name: table
            for table in CORE_TABLES
            if folder.has(f"{table.name}.parquet")
        }

    def _stored(self, table: Table) -> StoredTable:
        segment = Segment(f"{self._path}/{table.name}.parquet", revision=1)
        return self._manifest.tables.setdefault(
            table.name, StoredTable(table, [segment], revision=1)
        )


def open_tables(spark: SparkSession, path: str) -> Snapshot:
    """Open the tables at ``path``, which is either a warehouse root or a plain folder of Parquet tables."""
    warehouse = Warehouse(spark, path)
    return (
        warehouse.snapshot()
        if warehouse.version
        else ParquetFolder(spark, warehouse.root)
    )


def in_folders(folders: Iterable[str]) -> Column:
    """Match rows whose ``FOLDER_COLUMN`` is in ``folders``. Spark prunes all other folders from its file listing."""
    return F.col(FOLDER_COLUMN).isin(list(folders))


def counter_literal(table: Table, value: int) -> Column:
    """Convert a value from ``highest`` to a literal of the counter column's type."""
    is_timestamp = table.columns[table.counter] == "timestamp_ntz"
    return (
        timestamp_ntz_literal(EPOCH + value * MICROSECOND)
        if is_timestamp
        else F.lit(value)
    )


def _build_stats_aggregates(table: Table) -> list[Column]:
    if table.counter is None:
        max_counter = F.lit(None).cast("bigint")
    elif table.columns[table.counter] == "timestamp_ntz":
        max_counter = epoch_micros(F.max(table.counter))
    else:
        max_counter = F.max(table.counter)
    return [F.count("*").alias("rows"), max_counter.alias("highest")]
