"""Utilities for small metadata files on any file system Spark supports: local, HDFS or an object store."""

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession


class FileSystemClient:
    """Hadoop FileSystem wrapper for `root`. Lists and moves directories and stores JSON metadata; never deletes."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def glob(self, directory: str, pattern: str) -> list[str]:
        """Return the sorted paths that match `pattern`, relative to `directory`."""
        depth = pattern.count("/") + 1
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in self._matches(directory, pattern)
        ]

    def last_name(self, directory: str, pattern: str) -> str | None:
        """Return the last matching name in sort order, or None. Stays cheap even with thousands of matches."""
        matches = self._matches(directory, pattern)
        return matches[-1].getPath().getName() if matches else None

    def read_note(self, path: str) -> dict:
        stream = self._system.open(self._path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_note(self, path: str, payload: dict) -> None:
        """Create a JSON file atomically by writing and renaming a hidden temporary file. `path` must not exist."""
        temp_path = self._path(f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(json.dumps(payload, ensure_ascii=False, default=str).encode())
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise FileExistsError(f"{path} has been written by another run")

    def move(self, source_dir: str, target_dir: str) -> None:
        """Move a directory if it exists. Object stores move file by file; retrying completes an interrupted move."""
        if not self.exists(source_dir):
            return
        self._system.mkdirs(self._path(target_dir).getParent())
        for suffix in (
            [f"/{name}" for name in self.glob(source_dir, "*")]
            if self.exists(target_dir)
            else [""]
        ):
            source_path = self._path(source_dir + suffix)
            target_path = self._path(target_dir + suffix)
            if not self._system.exists(target_path) and not self._system.rename(
                source_path, target_path
            ):
                raise OSError(
                    f"{source_dir}{suffix} could not be moved to {target_dir}"
                )

    def _matches(self, directory: str, pattern: str) -> Sequence:
        escaped_dir = "".join(
            f"\\{char}" if char in "\\*?[]{}" else char for char in directory
        )
        return self._system.globStatus(self._path(f"{escaped_dir}/{pattern}")) or []


class Journal:
    """An append-only log of immutable, numbered JSON files. The entry with the highest sequence number is current."""

    def __init__(self, fs: FileSystemClient, directory: str):
        self._files = fs
        self._folder = directory

    def last_number(self) -> int:
        filename = self._files.last_name(self._folder, "[0-9]*.json")
        return int(filename.removesuffix(".json")) if filename else 0

    def read(self, sequence_number: int | None = None) -> dict:
        """Return the given entry (default: the latest), or an empty dict if the journal is empty."""
        sequence_number = (
            self.last_number() if sequence_number is None else sequence_number
        )
        return (
            self._files.read_note(self._entry(sequence_number))
            if sequence_number
            else {}
        )

    def append(self, entry: dict, after: int | None = None) -> None:
        """Append an entry. If `after` is given, fail if another writer has appended since that sequence number."""
        after = self.last_number() if after is None else after
        self._files.create_note(self._entry(after + 1), entry)

    def _entry(self, sequence_number: int) -> str:
        return f"{self._folder}/{sequence_number:010d}.json"
