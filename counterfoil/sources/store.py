"""Parquet storage with atomic multi-table commits.

Spark writes each change to a new directory that is invisible to readers. A small JSON manifest
lists the directories of each table, and changes become visible only when the next manifest is
published. Nothing is overwritten or deleted, so a job can be safely interrupted at any point.
"""

import json
import re
import uuid
from collections.abc import Callable, Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from counterfoil.sources.files import Folder
from counterfoil.sources.tables import Table

# Maps a table's partition labels, such as batch ids, to directories. Labels let a job read or
# replace one partition without affecting the others.
Parts = dict[str, str]

# Label for an unpartitioned directory, which may contain any of the table's rows.
UNPARTITIONED = "*"

_VERSIONS_DIR = "_versions"
_MANIFEST_FILE = "manifest.json"

# Maps each listener name to its store root and the callback to invoke on publish or reload.
_listeners: dict[str, tuple[str, Callable[["Store"], None]]] = {}


class ConcurrentModificationError(RuntimeError):
    """Raised when another job has already modified the same table or metadata entry."""


class Store:
    """The tables under a root directory, as of the latest manifest loaded by this instance."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, root)
        self.root = self._folder.path
        self._version = 0
        self._entries: dict[str, Any] = {}
        self.reload()

    def reload(self) -> None:
        """Load the latest manifest to pick up changes published by other jobs."""
        self._advance(*self._newest())

    def follow(self, name: str, listener: Callable[["Store"], None]) -> None:
        """Call `listener` now and whenever this process publishes to or reloads this store root.

        Replaces any listener registered under the same name, even for a different store.
        """
        _listeners[name] = (self.root, listener)
        listener(self)

    def parts(self, table: Table) -> Parts:
        """Return a table's partition directories, keyed by label."""
        return dict(self._entries.get(table.name, {}))

    def note(self, name: str) -> Any:
        """Return a published metadata value, such as a job's progress, or None if it is unset."""
        return self._entries.get(name)

    def location(self, path: str) -> str:
        """Resolve a directory's full path. Internal paths are relative so the store can move."""
        return path if ":/" in path else f"{self.root}/{path}"

    def read(self, table: Table, labels: Iterable[str] | None = None) -> DataFrame:
        """Read a published table, optionally limited to the partitions with the given labels."""
        partitions = self.parts(table)
        if labels is not None:
            partitions = {
                label: partitions[label] for label in labels if label in partitions
            }
        return self.read_parts(table, partitions)

    def read_parts(self, table: Table, partitions: Parts) -> DataFrame:
        """Read the given partitions, whether or not they have been published."""
        if not partitions:
            return table.empty(self.spark)
        return self.spark.read.schema(table.schema).parquet(
            *map(self.location, partitions.values())
        )

    def write(self, table: Table, df: DataFrame, label: str = UNPARTITIONED) -> Parts:
        """Write a DataFrame to a new directory, which is invisible to readers until published."""
        output_dir = f"{table.name}/{uuid.uuid4().hex}"
        table.conform(df).write.parquet(self.location(output_dir))
        return {label: output_dir}

    def write_split(self, table: Table, df: DataFrame, label: str) -> Parts:
        """Like `write`, but partition the output by the SQL expression `label`."""
        output_dir = f"{table.name}/{uuid.uuid4().hex}"
        labelled_df = table.conform(df).selectExpr("*", f"{label} AS part")
        labelled_df.write.partitionBy("part").parquet(self.location(output_dir))
        return {
            name.removeprefix("part="): f"{output_dir}/{name}"
            for name in self._folder.names(output_dir)
            if name.startswith("part=")
        }

    def link(self, path: str) -> Parts:
        """Reference existing Parquet data in place. The data is never copied or modified."""
        return {UNPARTITIONED: Folder(self.spark, path).path}

    def publish(self, tables: Mapping[Table, Parts], **metadata: Any) -> None:
        """Atomically replace the partitions of the given tables and set the metadata entries.

        Raises `ConcurrentModificationError` if another job has changed any of them in the meantime.
        Concurrent changes to other tables and entries do not conflict and are preserved.
        """
        changes = {
            table.name: partitions for table, partitions in tables.items()
        } | metadata
        while True:
            version, entries = self._newest()
            conflicts = [
                name for name in changes if entries.get(name) != self._entries.get(name)
            ]
            if conflicts:
                raise ConcurrentModificationError(
                    f"another job changed {', '.join(conflicts)} in {self.root}"
                )
            manifest = json.dumps(entries | changes, indent=1, default=str)
            if self._folder.claim(
                f"{_VERSIONS_DIR}/{version + 1}", _MANIFEST_FILE, manifest
            ):
                self._advance(version + 1, json.loads(manifest))
                return

    def unused_folders(self) -> list[str]:
        """List the store's orphaned data directories, which the manifest does not reference.

        Delete them only while no job is running, since a running job may still need them.
        """
        manifest = json.dumps(self._entries)
        return [
            self.location(f"{table}/{name}")
            for table in sorted(self._folder.names("."))
            if not table.startswith("_")
            for name in self._folder.names(table)
            if re.fullmatch("[0-9a-f]{32}", name) and name not in manifest
        ]

    def _advance(self, version: int, entries: dict[str, Any]) -> None:
        self._version, self._entries = version, entries
        for root, listener in list(_listeners.values()):
            if root == self.root:
                listener(self)

    def _newest(self) -> tuple[int, dict[str, Any]]:
        version = self._version
        if version == 0:
            names = self._folder.names(_VERSIONS_DIR)
            version = max((int(name) for name in names if name.isdigit()), default=0)
        while self._folder.has(f"{_VERSIONS_DIR}/{version + 1}"):
            version += 1
        if version == self._version:
            return version, self._entries
        return version, json.loads(
            self._folder.read_text(f"{_VERSIONS_DIR}/{version}/{_MANIFEST_FILE}")
        )
