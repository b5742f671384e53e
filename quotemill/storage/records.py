"""Small versioned values stored as numbered JSON files, where the highest version is current."""

import json
from contextlib import suppress
from typing import Any, NamedTuple

from py4j.protocol import Py4JJavaError

from quotemill.storage.location import Location


class Record(NamedTuple):
    """A value and its version number, which is 0 if nothing has been published."""

    number: int
    value: Any


class RecordStore:
    """A directory of versioned records.

    A hint file points to a recent version so that readers can avoid listing the directory.
    """

    def __init__(self, location: Location):
        self._folder = location
        self._hint = location / "_latest"

    def latest(self, default: Any = None) -> Record:
        """Return the latest record, or version 0 with the `default` value if there is none."""
        version = self._hinted() or self._listed()
        while version and self._file(version + 1).exists():
            version += 1
        return Record(
            version, json.loads(self._file(version).read_text()) if version else default
        )

    def publish(self, version: int, value: Any) -> None:
        """Commit a record. If two jobs commit the same version, the second fails."""
        self._file(version).publish_text(json.dumps(value, indent=1))
        with suppress(Py4JJavaError):
            self._hint.write_text(f"{version:012d}")

    def superseded_paths(self) -> list[str]:
        """List the file paths of all records except the latest."""
        return [(self._folder / name).path for name in self._folder.names()[:-1]]

    def _file(self, version: int) -> Location:
        return self._folder / f"{version:012d}.json"

    def _hinted(self) -> int:
        """Return the hinted version, or 0 if it has expired or the hint is missing or mid-write."""
        with suppress(Py4JJavaError, ValueError):
            if (
                self._hint.exists()
                and self._file(version := int(self._hint.read_text())).exists()
            ):
                return version
        return 0

    def _listed(self) -> int:
        return max(
            (int(name.removesuffix(".json")) for name in self._folder.names()),
            default=0,
        )
