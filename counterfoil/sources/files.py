"""Helpers for small files and temporary tables on the cluster's file system."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from counterfoil.session import work_folder

_current_owner: ContextVar[ExitStack | None] = ContextVar("owner", default=None)


class Folder:
    """A directory accessed through the Hadoop FileSystem API with the session's configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._path_of = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_of(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._files.makeQualified(hadoop_path).toString()

    def has(self, subpath: str) -> bool:
        """Return whether a file or subdirectory exists."""
        return self._files.exists(self._child(subpath))

    def names(self, subpath: str) -> list[str]:
        """List the entry names in a subdirectory, or return an empty list if it doesn't exist."""
        statuses = (
            self._files.listStatus(self._child(subpath)) if self.has(subpath) else []
        )
        return [status.getPath().getName() for status in statuses]

    def read_text(self, subpath: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._child(subpath))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def claim(self, subpath: str, file_name: str, text: str) -> bool:
        """Atomically create a subdirectory with a file. Return False if another writer did first.

        The files are written to a unique staging directory, which is then renamed. Renaming onto
        an existing directory never overwrites its files, but may nest the staging directory inside
        it. A token file detects that case.
        """
        token = uuid.uuid4().hex
        staging_dir = f"{subpath}.{token}"
        for name, content in ((file_name, text), (token, "")):
            stream = self._files.create(self._child(f"{staging_dir}/{name}"), False)
            try:
                stream.write(content.encode())
            finally:
                stream.close()
        self._files.rename(self._child(staging_dir), self._child(subpath))
        if not self.has(f"{subpath}/{file_name}"):
            raise OSError(f"could not create {self.path}/{subpath}")
        return self.has(f"{subpath}/{token}")

    def _remove(self) -> None:
        self._files.delete(self._path_of(self.path), True)

    def _child(self, subpath: str) -> JavaObject:
        return self._path_of(f"{self.path}/{subpath}")


class TableOwner(ExitStack):
    """Context manager that tracks the tables a step materializes and deletes them on close."""

    def call(self, step: Callable[..., DataFrame], *args: object) -> DataFrame:
        """Run a step in the current thread. Its result is readable until the owner is closed."""
        token = _current_owner.set(self)
        try:
            return step(*args)
        finally:
            _current_owner.reset(token)


def materialize(
    rows: DataFrame, purpose: str, compression: str | None = None
) -> DataFrame:
    """Write a DataFrame to the shared work directory and read it back.

    This truncates lineage, survives executor loss and gives Spark accurate size statistics. The
    output directory is cleaned up only if the calling step runs under a `TableOwner`.
    """
    path = work_folder(rows.sparkSession, purpose)
    if owner := _current_owner.get():
        owner.callback(Folder(rows.sparkSession, path)._remove)
    return _write_and_reload(rows, path, compression)


@contextmanager
def scratch_table(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like `materialize`, but as a context manager that deletes the output directory on exit."""
    temp_dir = Folder(rows.sparkSession, work_folder(rows.sparkSession, purpose))
    try:
        yield _write_and_reload(rows, temp_dir.path)
    finally:
        temp_dir._remove()


def _write_and_reload(
    rows: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
