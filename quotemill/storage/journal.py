"""Append-only tables: staging, file-backed topics, logs and side outputs."""

import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.sources.files import stream_table
from quotemill.storage.location import Location
from quotemill.storage.records import RecordStore
from quotemill.storage.spec import TableSpec

INITIAL_DELIVERY = "opening"
RECEIPTS_DIR = "consumed"


class PendingBatch(NamedTuple):
    """Unconsumed rows and the names of the `deliveries` that contain them."""

    rows: DataFrame
    deliveries: list[str]

    @property
    def name(self) -> str:
        """A deterministic batch id derived from the delivery names."""
        return uuid.uuid5(uuid.NAMESPACE_URL, "/".join(self.deliveries)).hex


class Journal:
    """An append-only table that supports concurrent writers. Each atomic append is a delivery.

    Loaders record the deliveries they have consumed, so rows that arrive during a load stay pending
    for the next one. `initial_paths` are treated as the first delivery. A named `reader` tracks its
    progress independently, so the deliveries it consumes stay pending for the loaders.
    """

    def __init__(
        self,
        spec: TableSpec,
        location: Location,
        initial_paths: Collection[str] = (),
        reader: str | None = None,
    ):
        self.spec = spec
        self._spark = location.spark
        self._deliveries = location / "deliveries"
        self._receipts = RecordStore(
            location / (f"{RECEIPTS_DIR}_by_{reader}" if reader else RECEIPTS_DIR)
        )
        self._opening = list(initial_paths)

    def exists(self) -> bool:
        """Return whether the journal has ever had a delivery."""
        return bool(self._names() or self._receipts.latest().number)

    def append(self, df: DataFrame, name: str | None = None) -> DataFrame:
        """Append `df` as a delivery and return the stored rows. Empty input writes nothing.

        The write is skipped if `name` already exists, which makes retries idempotent.
        """
        target = self._deliveries / (name or uuid.uuid4().hex)
        if not target.exists():
            if df.isEmpty():
                return self.spec.empty(self._spark)
            temp_location = target.draft()
            self.spec.conform(df).write.parquet(temp_location.path)
            target.publish(temp_location)
        return self._scan([target.path])

    def read(self) -> DataFrame:
        """Read the unconsumed rows."""
        return self._scan(self.waiting_paths())

    def history(self) -> DataFrame:
        """Read all rows, including consumed ones."""
        return self._scan(self._paths(self._names()))

    def waiting_paths(self) -> list[str]:
        """Return the paths of the pending deliveries."""
        return self._paths(self._waiting())

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream existing and new rows, with a `delivery` column of all their delivery's paths."""
        dir_name = F.substring_index(
            F.substring_index("_metadata.file_path", "/", -2), "/", 1
        )
        delivery_dir = F.concat_ws("/", F.lit(self._deliveries.path), dir_name)
        sources = [(path, F.lit(self._opening)) for path in self._opening]
        sources.append(((self._deliveries / "[^_]*").path, F.array(delivery_dir)))
        streams = [
            stream_table(self._spark, self.spec, source, files_per_batch).withColumn(
                "delivery", paths
            )
            for source, paths in sources
        ]
        return reduce(DataFrame.union, streams)

    def name_of(self, path: str) -> str:
        """Return the delivery name for a path from the stream's `delivery` column."""
        return INITIAL_DELIVERY if path in self._opening else path.rpartition("/")[2]

    def claim(self, among: Collection[str] | None = None) -> PendingBatch:
        """Return pending deliveries, optionally limited to `among`, without consuming them."""
        names = self._waiting(among)
        return PendingBatch(self._scan(self._paths(names)), names)

    @contextmanager
    def consuming(self, among: Collection[str] | None = None) -> Iterator[PendingBatch]:
        """Yield the pending batch and mark only its deliveries consumed if the block succeeds."""
        batch = self.claim(among)
        yield batch
        self.mark_consumed(batch.deliveries)

    def mark_consumed(self, names: Collection[str]) -> None:
        """Record these deliveries as consumed, pruning the entries of expired ones."""
        if not names:
            return
        version, consumed = self._receipts.latest(default=[])
        if set(names) - set(consumed):
            self._receipts.publish(
                version + 1, sorted({*consumed} & {*self._names()} | {*names})
            )

    def _names(self) -> list[str]:
        return ([INITIAL_DELIVERY] if self._opening else []) + self._deliveries.names()

    def _waiting(self, among: Collection[str] | None = None) -> list[str]:
        consumed = set(self._receipts.latest(default=[]).value)
        names = self._names() if among is None else sorted(set(among))
        return [name for name in names if name not in consumed]

    def _paths(self, names: Collection[str]) -> list[str]:
        appended_paths = [
            (self._deliveries / name).path for name in names if name != INITIAL_DELIVERY
        ]
        return (
            self._opening + appended_paths
            if INITIAL_DELIVERY in names
            else appended_paths
        )

    def _scan(self, paths: Collection[str]) -> DataFrame:
        if not paths:
            return self.spec.empty(self._spark)
        return self._spark.read.schema(self.spec.ddl).parquet(*paths)


def list_consumed_paths(location: Location) -> list[str]:
    """List the paths of a journal's loaded deliveries and superseded receipt files."""
    receipts = RecordStore(location / RECEIPTS_DIR)
    deliveries = location / "deliveries"
    consumed = set(receipts.latest(default=[]).value) & set(deliveries.names())
    stores = [
        RecordStore(location / name)
        for name in location.names()
        if name.startswith(RECEIPTS_DIR)
    ]
    superseded = [path for store in stores for path in store.superseded_paths()]
    return [(deliveries / name).path for name in sorted(consumed)] + superseded
