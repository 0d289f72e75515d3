"""File operations not provided by Spark's writers, for any Hadoop-compatible file system."""

import json
import threading
import uuid
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import SparkSession

# Retention limit for a CommitLog instance. Applies only to entries written by that instance.
MAX_RETAINED_ENTRIES = 20


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has already published to the same path."""


class WriteFence:
    """Prevents an abandoned run from publishing output, no matter how late it resumes."""

    def __init__(self):
        self._lock = threading.Lock()
        self._is_closed = False

    @contextmanager
    def enclosing(self) -> Iterator[None]:
        token = _current_fence.set(self)
        try:
            yield
        finally:
            _current_fence.reset(token)

    def close(self) -> None:
        """Reject further publishes and wait up to one second for an in-flight rename to finish."""
        self._is_closed = True
        if self._lock.acquire(timeout=1):
            self._lock.release()

    @contextmanager
    def passage(self) -> Iterator[None]:
        with self._lock:
            if self._is_closed:
                raise ConcurrentWriteError(
                    "this run was abandoned, and a successor may have taken over"
                )
            yield


_current_fence: ContextVar[WriteFence] = ContextVar("fence")


class Folder:
    """A directory on HDFS, an object store or local disk. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _at(self, name: str):
        return self._hadoop_path(self / name)

    def qualified(self, name: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._at(name)).toString()

    def create(self) -> None:
        self._files.mkdirs(self._at(""))

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted names of files and directories matching a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._files.globStatus(self._at(pattern))
        ]

    def find_last(self, pattern: str) -> str | None:
        matches = self._files.globStatus(self._at(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def size(self, name: str) -> int:
        return self._files.getContentSummary(self._at(name)).getLength()

    def read_json(self, name: str) -> Any:
        stream = self._files.open(self._at(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        """Atomically create a new JSON file."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        self.publish(temp_name, name)

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a fully written file or directory to its final name, which must not already exist."""
        with _current_fence.get(WriteFence()).passage():
            if self.exists(name) or not self._files.rename(
                self._at(temp_name), self._at(name)
            ):
                raise ConcurrentWriteError(f"could not publish {self / name}")

    def discard(self, name: str) -> None:
        """Recursively delete a path. Use only for output that the caller wrote during this run."""
        self._files.delete(self._at(name), True)


class CommitLog:
    """A log of small JSON entries with versions starting at 1. The latest entry holds the current state."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._own_names: deque[str] = deque()
        self._latest: tuple[int, dict] = (0, {})

    def latest(self) -> tuple[int, dict]:
        """Return the latest `(version, entry)`, or `(0, {})` if the log is empty."""
        name = self._folder.find_last("*.json")
        if name and name != self._name(self._latest[0]):
            self._latest = int(name.removesuffix(".json")), self._folder.read_json(name)
        return self._latest

    def current(self) -> dict:
        return self.latest()[1]

    def update(self, update_fn: Callable[[dict], dict]) -> dict:
        """Apply `update_fn` to the current entry and append the result. Fails if another writer commits first."""
        version, entry = self.latest()
        entry = update_fn(entry)
        name = self._name(version + 1)
        self._folder.create_json(name, entry)
        self._latest = version + 1, entry
        self._own_names.append(name)
        if len(self._own_names) > MAX_RETAINED_ENTRIES:
            self._folder.discard(self._own_names.popleft())
        return entry

    def add(self, entry: dict) -> dict:
        return self.update(lambda _: entry)

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:012d}.json"
