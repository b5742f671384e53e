"""Access to the tables under a warehouse root directory."""

from copy import copy

from pyspark.sql import DataFrame, SparkSession

from quotemill.sources.files import read_table, table_path
from quotemill.storage.journal import Journal, list_consumed_paths
from quotemill.storage.location import Location, create_scratch_folder
from quotemill.storage.spec import TableSpec
from quotemill.storage.table import Table, superseded_paths


class Warehouse:
    """The tables under `root`, each in a directory named after it. An unwritten table is empty.

    Plain Parquet at `<root>/<name>.parquet` provides a table's initial data and is never modified,
    so an export from another system can be queried and loaded into without conversion.
    """

    def __init__(self, spark: SparkSession, root: str, *, create: bool = False):
        self.spark = spark
        self.root = Location(spark, root)
        self._held: dict[str, Table] = {}
        if create:
            self.root.make_folder()
        elif not self.root.exists():
            raise FileNotFoundError(f"There is no warehouse at {root}.")

    def table(self, spec: TableSpec) -> Table:
        """Open a keyed table at its latest version, or at the one pinned by `snapshot`."""
        if spec.name in self._held:
            return self._held[spec.name]
        return Table(spec, self.root / spec.name, self._opening_rows(spec))

    def journal(self, spec: TableSpec, reader: str | None = None) -> Journal:
        """Open an append-only table, tracking progress for the loaders or a named `reader`."""
        return Journal(spec, self.root / spec.name, self._opening_paths(spec), reader)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a keyed table's current rows or an append-only table's unconsumed rows."""
        return self.table(spec).read() if spec.key else self.journal(spec).read()

    def has(self, spec: TableSpec) -> bool:
        """Return whether a table has initial data or has ever been written."""
        return self.table(spec).exists() if spec.key else self.journal(spec).exists()

    def fork(self, *specs: TableSpec) -> "Warehouse":
        """Create a temporary warehouse with zero-copy clones of the given tables.

        Writes to the fork don't affect this warehouse. The fork is deleted on application exit.
        """
        return _ForkedWarehouse(self, specs)

    def snapshot(self, *specs: TableSpec) -> "Warehouse":
        """Return a view for reading, with the given keyed tables pinned at their current versions.

        List facts before dimensions, so the dimensions contain every member the facts reference.
        """
        view = copy(self)
        view._held = {spec.name: self.table(spec) for spec in specs}
        return view

    def expendable_paths(self) -> list[str]:
        """List the superseded versions and consumed deliveries a retention policy can expire."""
        tables = [
            self.root / name
            for name in self.root.names()
            if not name.endswith(".parquet")
        ]
        return [
            path
            for table in tables
            for path in superseded_paths(table) + list_consumed_paths(table)
        ]

    def _opening_paths(self, spec: TableSpec) -> list[str]:
        path = table_path(self.root.path, spec)
        return [path] if Location(self.spark, path).exists() else []

    def _opening_rows(self, spec: TableSpec) -> DataFrame | None:
        paths = self._opening_paths(spec)
        return read_table(self.spark, spec, paths[0]) if paths else None


class _ForkedWarehouse(Warehouse):
    """A warehouse in a shared temporary directory that reads its initial data from another."""

    def __init__(self, source: Warehouse, specs: tuple[TableSpec, ...]):
        super().__init__(source.spark, create_scratch_folder(source.spark, "fork").path)
        self._rows = {spec.name: source.read(spec) for spec in specs if spec.key}
        self._paths = {
            spec.name: source.journal(spec).waiting_paths()
            for spec in specs
            if not spec.key
        }

    def _opening_paths(self, spec: TableSpec) -> list[str]:
        return self._paths.get(spec.name, [])

    def _opening_rows(self, spec: TableSpec) -> DataFrame | None:
        return self._rows.get(spec.name)
