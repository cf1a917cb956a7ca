"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A folder on local, HDFS or object storage. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def qualified(self, name: str) -> str:
        """Return the fully qualified path of `name`, which is independent of the working directory."""
        return self._system.makeQualified(self._locate(name)).toString()

    def uri(self, name: str) -> str:
        """Return the fully qualified path of `name` as a percent-encoded URI."""
        return self._system.makeQualified(self._locate(name)).toUri().toString()

    def exists(self, name: str) -> bool:
        """Return whether the file or folder exists."""
        return self._system.exists(self._locate(name))

    def subfolders(self, name: str) -> list[str]:
        """List the immediate subfolders of `name` as sorted paths relative to this folder."""
        entries = (
            self._system.listStatus(self._locate(name)) if self.exists(name) else []
        )
        return sorted(
            f"{name}/{entry.getPath().getName()}"
            for entry in entries
            if entry.isDirectory()
        )

    def data_files(self, name: str) -> list[str]:
        """Recursively list the files under `name`, relative to it, excluding Spark's marker and checksum files."""
        files = []
        for entry in (
            self._system.listStatus(self._locate(name)) if self.exists(name) else []
        ):
            if (basename := entry.getPath().getName()).startswith(("_", ".")):
                continue
            files += (
                [f"{basename}/{file}" for file in self.data_files(f"{name}/{basename}")]
                if entry.isDirectory()
                else [basename]
            )
        return files

    def make_folder(self, name: str) -> str:
        """Create a folder if it does not exist, and return its path."""
        self._system.mkdirs(self._locate(name))
        return self / name

    def make_folder_until_exit(self, prefix: str) -> str:
        """Create a uniquely named folder that is deleted on application exit, and return its path."""
        name = unique_name(prefix)
        self.make_folder(name)
        self._system.deleteOnExit(self._locate(name))
        return self / name

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named folder, yield its path, and delete it when the context exits."""
        name = unique_name(prefix)
        try:
            yield self.make_folder(name)
        finally:
            self._system.delete(self._locate(name), True)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or folder. Fail if the destination exists."""
        if self.exists(new_name):
            raise FileExistsError(self / new_name)
        if not self._system.rename(self._locate(name), self._locate(new_name)):
            raise OSError(f"cannot move {self / name} to {self / new_name}")

    def move_remaining(self, moves: Mapping[str, str]) -> None:
        """Rename files idempotently, ignoring those already moved by an earlier or concurrent attempt."""
        for name, new_name in moves.items():
            source = self._locate(name)
            target = self._locate(new_name)
            self._system.mkdirs(target.getParent())
            with suppress(Py4JJavaError):
                self._system.rename(source, target)
            if not self._system.exists(target):
                raise OSError(f"cannot move {self / name} to {self / new_name}")

    def claim(self, name: str, file_name: str, text: str) -> bool:
        """Atomically create the folder `name` containing one file. Return False if another process created it first.

        Renames a folder because some file systems overwrite files on rename, but none overwrites a non-empty folder.
        """
        temp_folder = f"{unique_name(name)}.draft"
        self.create_text(f"{temp_folder}/{file_name}", text)
        self._system.rename(self._locate(temp_folder), self._locate(name))
        return self.read_text(f"{name}/{file_name}") == text

    def remove_if_hollow(self, name: str) -> None:
        """Delete a folder if no data files remain. Use only on Spark output that the caller has just written."""
        if not self.data_files(name):
            self._system.delete(self._locate(name), True)

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Fail if it exists."""
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a small binary file. Fail if it exists."""
        temp_file = f"{unique_name(name)}.draft"
        stream = self._system.create(self._locate(temp_file), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_file, name)

    def _locate(self, name: str):
        return self._hadoop_path(self / name)


def unique_name(prefix: str) -> str:
    """Generate a unique file name that starts with `prefix`."""
    return f"{prefix}-{uuid.uuid4().hex}"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in `path`, since Spark readers treat paths as glob patterns."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
