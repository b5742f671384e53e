"""Versioned keyed tables: dimensions, facts, marts and streaming state.

Overwriting Parquet in place loses data if a job fails midway, and deletes files that readers are
still using. Instead, each write goes to a new directory and commits a numbered manifest listing the
table's data directories. Partitions unaffected by a write are neither read nor copied.
"""

import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import date, datetime
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.operators.upsert import Surrogate, stored, upsert, assign_surrogate_ids
from quotemill.session import materialize_with_aggregate
from quotemill.storage import followers
from quotemill.storage.location import Location
from quotemill.storage.records import RecordStore
from quotemill.storage.spec import UNPARTITIONED, TableSpec

CommitMetadata = Mapping[str, Any]

LAST_ID_KEY = "last_id"
MAX_APPENDS = 30


@dataclass(frozen=True)
class Version:
    """The manifest of one committed table version.

    `folders` lists each partition's data directories. `marks` is metadata committed atomically with
    the data, such as the last micro-batch applied. The table's initial rows stay visible until
    version `replaced_at` overwrites the whole table, except in the `rewritten` partitions.
    `rewritten_at` is the version of the most recent partition overwrite.
    """

    number: int = 0
    folders: Mapping[str, list[str]] = field(default_factory=dict)
    marks: CommitMetadata = field(default_factory=dict)
    rewritten: Collection[str] = ()
    replaced_at: int = 0
    rewritten_at: int = 0

    @classmethod
    def latest(cls, location: Location) -> "Version":
        """Load the latest version of the table at `location`."""
        return cls(**RecordStore(location / "versions").latest(default={}).value)


class Table:
    """A snapshot of a table taken when it was opened, plus the writes made through this object.

    `initial_df` holds its rows before the first write. Writes use optimistic concurrency control:
    if two jobs write concurrently, the second to commit fails and leaves the table unchanged.
    """

    def __init__(
        self, spec: TableSpec, location: Location, initial_df: DataFrame | None = None
    ):
        self.spec = spec
        self.version = Version.latest(location)
        self._location = location
        self._versions = RecordStore(location / "versions")
        self._data = location / "data"
        self._opening = initial_df

    @property
    def marks(self) -> CommitMetadata:
        """The commit metadata of the current version."""
        return self.version.marks

    def exists(self) -> bool:
        """Return whether the table has initial rows or has ever been written."""
        return self.version.number > 0 or self._opening is not None

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table or the given partitions. Later writes don't affect the result."""
        if partitions is None or UNPARTITIONED in partitions:
            return self._read(self.version.folders)
        if not partitions:
            return self.spec.empty(self._data.spark)
        return self._read(partitions, self.spec.partitioning.holds(partitions))

    def read_since(self, start: date | datetime) -> DataFrame:
        """Read a time-partitioned table from the partition containing `start` onward."""
        return self._read(
            self.partitions_since(start), self.spec.partitioning.since(start)
        )

    def read_between(self, first_key: int, last_key: int) -> DataFrame:
        """Read an inclusive `date_sk` range from a table partitioned by that key."""
        partitioning = self.spec.partitioning
        in_range = F.col("date_sk").between(first_key, last_key)
        first = first_key // partitioning.width
        last = last_key // partitioning.width
        partitions = [part for part in self.partitions() if first <= int(part) <= last]
        partition_filter = F.col(partitioning.column).between(first, last)
        return self._read(partitions, periods=partition_filter).filter(in_range)

    def read_written_since(self, version_number: int) -> DataFrame:
        """Read the current data files that were written after `version_number`."""
        data_dirs = [name for names in self.version.folders.values() for name in names]
        newer_dirs = [
            name for name in data_dirs if name >= _folder_prefix(version_number + 1)
        ]
        return (
            self._scan(newer_dirs) if newer_dirs else self.spec.empty(self._data.spark)
        )

    def partitions(self) -> list[str]:
        """List the partitions that have written data."""
        return [
            partition
            for partition, data_dirs in self.version.folders.items()
            if data_dirs
        ]

    def partitions_since(self, start: date | datetime) -> list[str]:
        """List a time-partitioned table's written partitions from the one containing `start` on."""
        partitioning = self.spec.partitioning
        first = partitioning.number_at(start)
        return [
            part for part in self.partitions() if partitioning.number(part) >= first
        ]

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values in `df`. Time partitions have low cardinality."""
        return df.agg(self._partition_list()).first()[0].split()

    def pin(self, df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Materialize `df` and collect its distinct partition values in the same pass."""
        materialized, partitions = materialize_with_aggregate(
            df, self._partition_list()
        )
        return materialized, partitions.split()

    def changed_since(self, version_number: int) -> list[str] | None:
        """Return the partitions written after `version_number`, or None if all may have changed."""
        if self.version.replaced_at > version_number:
            return None
        return [
            partition
            for partition, data_dirs in self.version.folders.items()
            if not data_dirs or max(data_dirs) >= _folder_prefix(version_number + 1)
        ]

    def only_appended_since(self, version_number: int) -> bool:
        """Return whether all writes after `version_number` were appends that rewrote no data."""
        return (
            max(self.version.replaced_at, self.version.rewritten_at) <= version_number
        )

    def last_id(self) -> int:
        """Return the high-water mark of the stored surrogate ids.

        The next write commits it, so later calls scan only the partitions written since.
        """
        cached_max, cached_version = self.marks.get(LAST_ID_KEY, (0, -1))
        scanned_max = (
            self.read(self.changed_since(cached_version))
            .agg(F.max(self.spec.id_column))
            .first()[0]
        )
        high_water_mark = max(cached_max, scanned_max or 0), self.version.number
        self.version = replace(
            self.version, marks={**self.marks, LAST_ID_KEY: high_water_mark}
        )
        return high_water_mark[0]

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        *,
        marks: CommitMetadata | None = None,
        check: Callable[[DataFrame], None] | None = None,
        in_ranges: bool = False,
    ) -> None:
        """Overwrite the whole table, or the given partitions, with `df`.

        `check` validates the written rows before the commit and can raise to abort it. Set
        `in_ranges` to skip the shuffle if `df` is already range-partitioned by `spec.file_order`.
        """
        if partitions is None:
            base = replace(
                self.version,
                folders={},
                rewritten=(),
                replaced_at=self.version.number + 1,
            )
        elif not partitions:
            base = self.version
        else:
            base = replace(
                self.version,
                folders={
                    **self.version.folders,
                    **{partition: [] for partition in partitions},
                },
                rewritten=sorted({*self.version.rewritten, *partitions}),
                rewritten_at=self.version.number + 1,
            )
        self._publish(base, self.spec.arrange(df, in_ranges), marks or {}, check)

    def append(self, df: DataFrame, *, marks: CommitMetadata | None = None) -> None:
        """Append rows. Their keys must not already exist in the table.

        Existing data is rewritten only to compact partitions that reach `MAX_APPENDS` directories.
        """
        data_dirs = self.version.folders
        to_compact = [
            partition
            for partition in data_dirs
            if len(data_dirs[partition]) >= MAX_APPENDS
        ]
        df = self.spec.conform(df)
        self.replace(
            df.union(self.read(to_compact)) if to_compact else df,
            to_compact,
            marks=marks,
        )

    def upsert(
        self,
        changes: DataFrame,
        affected_partitions: list[str] | None = None,
        *,
        on_match: Mapping[str, Column] | None = None,
        marks: CommitMetadata | None = None,
    ) -> list[str]:
        """Insert or update one row per key. A key never moves to another partition.

        Rewrites only the partitions that contain changes, and returns them. Pass
        `affected_partitions` if they are already known, to avoid materializing `changes`.
        """
        spec, on_match = self.spec, dict(on_match or {})
        if spec.id_column:
            # The merge reads the changes twice, so assign ids before materializing them.
            changes = assign_surrogate_ids(
                changes, spec.key, Surrogate(spec.id_column, self.last_id())
            )
            on_match[spec.id_column] = stored(spec.id_column)
        if affected_partitions is None:
            changes, affected_partitions = self.pin(changes)
        if affected_partitions:
            target = self.read(affected_partitions).withColumns(spec.folder_columns)
            changes = changes.withColumns(spec.folder_columns)
            merged = upsert(target, changes, spec.file_order, on_match)
            self.replace(merged, affected_partitions, marks=marks, in_ranges=True)
        return affected_partitions

    def _partition_list(self) -> Column:
        partition_values = F.sort_array(F.collect_set(self.spec.partition()))
        return F.concat_ws(" ", partition_values.cast("array<string>"))

    def _read(
        self,
        partitions: Collection[str],
        initial_filter: Column | None = None,
        periods: Column | None = None,
    ) -> DataFrame:
        """Read the partitions, filtered by `periods`, and initial rows matching `initial_filter`."""
        data_dirs = [
            name
            for part in set(partitions)
            for name in self.version.folders.get(part, [])
        ]
        dfs = [self._scan(data_dirs, periods)] if data_dirs else []
        rewritten = self.version.rewritten
        if (
            self._opening is not None
            and not self.version.replaced_at
            and UNPARTITIONED not in rewritten
        ):
            initial_df = (
                self._opening
                if initial_filter is None
                else self._opening.filter(initial_filter)
            )
            if rewritten:
                initial_df = initial_df.filter(~self.spec.partitioning.holds(rewritten))
            dfs.append(initial_df)
        return (
            reduce(DataFrame.union, dfs) if dfs else self.spec.empty(self._data.spark)
        )

    def _scan(
        self, data_dirs: Collection[str], periods: Column | None = None
    ) -> DataFrame:
        reader = self._data.spark.read.schema(self.spec.ddl).option(
            "basePath", self._data.path
        )
        df = reader.parquet(*[(self._data / name).path for name in sorted(data_dirs)])
        return (df if periods is None else df.filter(periods)).select(*self.spec.fields)

    def _publish(
        self,
        base: Version,
        df: DataFrame,
        marks: CommitMetadata,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Write `df`, then commit it on top of the `base` manifest as the next version."""
        version_number = self.version.number + 1
        new_dirs = self._write(df, _folder_prefix(version_number) + uuid.uuid4().hex)
        if check and new_dirs:
            check(self._scan(new_dirs.values()))
        updated = {
            part: [*base.folders.get(part, []), name] for part, name in new_dirs.items()
        }
        version = replace(
            base,
            number=version_number,
            folders={**base.folders, **updated},
            marks={**self.marks, **marks},
        )
        self._versions.publish(version_number, asdict(version))
        self.version = version
        followers.notify(self._location)

    def _write(self, df: DataFrame, write_dir: str) -> dict[str, str]:
        """Write `df` as Parquet and return the directory of each written partition."""
        target = self._data / write_dir
        partitioning = self.spec.partitioning
        writer = df.write
        if not partitioning:
            writer.parquet(target.path)
            return {UNPARTITIONED: write_dir}
        writer.partitionBy(partitioning.column).parquet(target.path)
        return {
            name.partition("=")[2]: f"{write_dir}/{name}" for name in target.names()
        }


def get_table_versions(tables: Collection[Table]) -> dict[str, int]:
    """Return source versions by table name, for use as a derived table's commit metadata."""
    return {table.spec.name: table.version.number for table in tables}


def superseded_paths(location: Location) -> list[str]:
    """List the manifests and data directories that a table's latest version no longer needs."""
    version = Version.latest(location)
    data_root = location / "data"
    live_dirs = {name for data_dirs in version.folders.values() for name in data_dirs}
    paths = RecordStore(location / "versions").superseded_paths()
    for write_dir in data_root.names():
        if write_dir in live_dirs or write_dir >= _folder_prefix(version.number + 1):
            continue
        partition_dirs = {
            f"{write_dir}/{name}" for name in (data_root / write_dir).names()
        }
        unused = (
            sorted(partition_dirs - live_dirs)
            if partition_dirs & live_dirs
            else [write_dir]
        )
        paths += [(data_root / name).path for name in unused]
    return paths


def _folder_prefix(version_number: int) -> str:
    """Return a zero-padded prefix, so that data directories sort by version."""
    return f"write=v{version_number:012d}-"
