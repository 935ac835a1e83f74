"""A log of numbered commit files that records which data in a folder is committed.

Data is staged in a new subfolder that readers cannot see, then published atomically by renaming
a small commit file into place. Nothing is overwritten, so a job can safely fail at any point.
"""

import json
import uuid
from typing import Any, NamedTuple

from pyspark.sql import SparkSession


class Commit(NamedTuple):
    """A folder's state. Before the first commit, ``number`` is 0 and ``content`` is empty."""

    number: int
    content: dict[str, Any]


class Folder:
    """A folder on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._last_seen = Commit(0, {})
        self._made: set[str] = set()

    def find(self, pattern: str) -> list[str]:
        """List the paths that match a glob, relative to the folder."""
        depth = pattern.count("/") + 1
        return [
            "/".join(file_status.getPath().toString().split("/")[-depth:])
            for file_status in self._files.globStatus(self._at(pattern)) or []
        ]

    def size(self, name: str) -> int:
        """Return the total size of a file or subfolder in bytes."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, failing if ``target`` already exists."""
        target_path = self._at(target)
        self._files.mkdirs(target_path.getParent())
        if self._files.exists(target_path):
            raise FileExistsError(f"another writer has created {self.path}/{target}")
        if not self._files.rename(self._at(source), target_path):
            raise OSError(f"could not rename {source} to {target} in {self.path}")

    def new_subfolder(self, prefix: str) -> str:
        """Generate a unique subfolder name and record it as owned by this instance."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._made.add(name)
        return name

    def remove_if_own(self, name: str) -> None:
        """Delete a path only if it is at or under a :meth:`new_subfolder` of this instance."""
        if name.partition("/")[0] in self._made:
            self._files.delete(self._at(name), True)
            self._made.discard(name)

    def read_json(self, name: str) -> Any:
        """Read a small JSON file."""
        stream = self._files.open(self._at(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def read_commit(self, number: int) -> Commit:
        """Read one commit by its number."""
        return Commit(number, self.read_json(_commit_name(number)))

    def last_commit(self) -> Commit:
        """Read the latest commit. Numbers are contiguous, so galloping search avoids a listing."""
        number, step = self._last_seen.number, 1
        while step:
            if self._files.exists(self._at(_commit_name(number + step))):
                number, step = number + step, 2 * step
            else:
                step //= 2
        if number > self._last_seen.number:
            self._last_seen = self.read_commit(number)
        return self._last_seen

    def commit(self, parent: Commit, content: dict[str, Any]) -> None:
        """Write the commit that follows ``parent``, failing if it already exists."""
        temp_file = f"_commits/{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._at(temp_file), False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        self.move(temp_file, _commit_name(parent.number + 1))

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


def _commit_name(number: int) -> str:
    return f"_commits/{number:012d}.json"
