"""Small-file I/O and directory listings on any file system that Spark is configured for."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession

# Maximum files per micro-batch, so that an interruption while processing a backlog loses at most one batch of work.
FILES_PER_BATCH = 2000
# By default a file stream silently skips files over a week older than the newest, such as copied or late exports.
ANY_FILE_AGE = "36500d"


class Files:
    """A Hadoop FileSystem wrapper for a single folder, which need not exist yet."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._folder = self._path(folder)
        self._system = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The folder's fully qualified URI."""
        return self._system.makeQualified(self._folder).toString()

    def is_file(self) -> bool:
        """Return whether the path is a regular file."""
        return self._system.isFile(self._folder)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def paths(self, pattern: str) -> list[str]:
        """Return the relative paths of the files that match a multi-level glob pattern."""
        full_paths = (
            status.getPath().toString()
            for status in self._matches(pattern)
            if status.isFile()
        )
        return [
            "/".join(path.split("/")[-1 - pattern.count("/") :]) for path in full_paths
        ]

    def has(self, pattern: str) -> bool:
        """Return whether any entry matches. A literal name is looked up without listing the folder."""
        return len(self._matches(pattern)) > 0

    def size(self) -> int:
        """Return the total size in bytes of all files in the folder."""
        return self._system.getContentSummary(self._folder).getLength()

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, if any, without fetching the others from the JVM."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._path(self._folder, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, content: str) -> None:
        self.create_bytes(name, content.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._path(self._folder, f"_{uuid4().hex}")
        final_path = self._path(self._folder, name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._system.exists(final_path) or not self._system.rename(
            temp_path, final_path
        ):
            raise FileExistsError(final_path.toString())

    def _matches(self, pattern: str):
        return self._system.globStatus(self._path(self._folder, pattern)) or []


class ScratchFolder(Files):
    """A uniquely named temporary folder, deleted on application exit unless removed earlier.

    These are the only paths that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent}/stage-{uuid4().hex}"
        super().__init__(spark, self.path)
        self._system.mkdirs(self._folder)
        self._system.deleteOnExit(self._folder)

    def remove(self) -> None:
        self._system.delete(self._folder, True)
        self._system.cancelDeleteOnExit(self._folder)
