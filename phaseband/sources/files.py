"""Directory operations and small JSON documents on any Hadoop-compatible file system."""

import json
import uuid

from pyspark.sql import SparkSession

# Directory for replaced output. Parquet readers skip it because of the leading underscore.
REPLACED = "_replaced"


class Location:
    """A file or directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._to_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def is_file(self) -> bool:
        """Return whether the path is a regular file."""
        return self._system.isFile(self._path)

    def names(self) -> list[str]:
        """List the directory's entry names, or return an empty list if it is not a directory."""
        if not self._system.isDirectory(self._path):
            return []
        return [
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        ]

    def make(self) -> str:
        """Create the directory if needed and return its fully qualified URI."""
        self._system.mkdirs(self._path)
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def has(self, name: str) -> bool:
        """Return whether ``name`` exists in the directory."""
        return self._system.exists(self._to_path(self._path, name))

    def read(self, name: str) -> bytes:
        """Read the contents of a file in the directory."""
        stream = self._system.open(self._to_path(self._path, name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def move(self, name: str, destination: "Location") -> None:
        """Move an entry to the same relative path under ``destination``."""
        target_path = self._to_path(destination._path, name)
        self._system.mkdirs(target_path.getParent())
        if destination.has(name) or not self._system.rename(
            self._to_path(self._path, name), target_path
        ):
            raise OSError(f"Could not move {name} to {destination._path.toString()}.")

    def remove(self, name: str) -> None:
        """Delete an entry recursively. Use only on data the library wrote during this run."""
        self._system.delete(self._to_path(self._path, name), True)

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically, failing if it already exists."""
        temp_path = self._to_path(self._path, f".draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._system.rename(
            temp_path, self._to_path(self._path, name)
        ):
            raise FileExistsError(
                f"Another job wrote {name} in {self._path.toString()} first."
            )


class Document:
    """A JSON document stored as numbered versions in a directory; the highest is current."""

    def __init__(self, spark: SparkSession, path: str):
        self._address = path
        self._folder = Location(spark, path)
        self.edition = self._newest_edition()

    def load(self) -> dict:
        """Load the version that was current when the document was opened or last saved."""
        if not self.edition:
            raise FileNotFoundError(f"Nothing has been saved in {self._address}.")
        return json.loads(self._folder.read(_file_name(self.edition)))

    def save(self, content: dict) -> None:
        """Write the next version. Fails if a concurrent job has already written it."""
        self._folder.create(_file_name(self.edition + 1), json.dumps(content).encode())
        self.edition += 1

    def _newest_edition(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so no directory listing is needed.
        """
        low, high = 0, 1
        while self._folder.has(_file_name(high)):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            if self._folder.has(_file_name(mid)):
                low = mid
            else:
                high = mid
        return low


def _file_name(version: int) -> str:
    return f"{version:010d}.json"
