"""Small-file I/O and directory listings on any file system that Spark can access."""

import uuid

from pyspark.sql import SparkSession

# Archive subdirectory for files from previous runs that are no longer in use.
RETIRED = "_retired"

_THIS_RUN = uuid.uuid4().hex[:16]


def generate_unique_name() -> str:
    """Return a unique name, prefixed with the run ID so this process can identify its own files."""
    return _THIS_RUN + uuid.uuid4().hex[:16]


class Folder:
    """A directory accessed using the session's Hadoop configuration.

    Names passed to its methods are relative to the directory.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._paths_of = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        self._as_list = getattr(
            spark._jvm, "scala.collection.immutable.ArraySeq"
        ).unsafeWrapArray
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @classmethod
    def temporary(cls, spark: SparkSession, parent: str) -> "Folder":
        """Create a uniquely named directory that is deleted when the application exits."""
        folder = cls(spark, f"{parent.rstrip('/')}/farehouse-{uuid.uuid4().hex}")
        temp_path = folder._hadoop_path(folder.path)
        folder._files.mkdirs(temp_path)
        folder._files.deleteOnExit(temp_path)
        return folder

    def child(self, name: str) -> str:
        """Resolve ``name`` against this directory. A full URI is returned unchanged."""
        return name if ":/" in name else f"{self.path}/{name}"

    def uri(self, name: str) -> str:
        return self._files.makeQualified(self._at(name)).toString()

    def encoded_uri(self) -> str:
        """Return the directory's percent-encoded URI, as required by non-Hadoop tools."""
        return (
            self._files.makeQualified(self._hadoop_path(self.path))
            .toUri()
            .toASCIIString()
        )

    def create(self) -> None:
        self._files.mkdirs(self._hadoop_path(self.path))

    def exists(self) -> bool:
        """Return whether the path exists or, for a glob, has any matches."""
        return bool(self._files.globStatus(self._hadoop_path(self.path)))

    def size(self, name: str) -> int:
        """Return the total size of a file or directory in bytes."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def names(self) -> list[str]:
        """List entry names. Returns ``[]`` for a missing path and the file name for a file."""
        dir_path = self._hadoop_path(self.path)
        return self._names(self._files.listStatus(dir_path), 1) if self.exists() else []

    def find(self, pattern: str) -> list[str]:
        """Return the relative paths matching a glob, in ascending order."""
        matches = self._files.globStatus(self._at(pattern))
        return sorted(self._names(matches, pattern.count("/") + 1))

    def sizes(self, pattern: str) -> list[int]:
        """Return the size in bytes of each file matching a glob."""
        return [
            status.getLen()
            for status in self._files.globStatus(self._at(pattern)) or []
        ]

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        self.add_bytes(name, text.encode())

    def add_bytes(self, name: str, content: bytes) -> None:
        """Write a new file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.draft")
        target_path = self._at(name)
        stream = self._files.create(temp_path)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(self.child(name))

    def move(self, name: str, target_name: str) -> None:
        """Move a file or directory. The target must not already exist."""
        target_path = self._at(target_name)
        self._files.mkdirs(target_path.getParent())
        if self._files.exists(target_path) or not self._files.rename(
            self._at(name), target_path
        ):
            raise OSError(
                f"could not move {self.child(name)} to {self.child(target_name)}"
            )

    def retire(self, name: str, generated_name: str | None = None) -> None:
        """Delete a file or directory created by this process, or else archive it in ``RETIRED``.

        Ownership is determined by looking for this run's :func:`generate_unique_name` prefix in
        ``generated_name``, which defaults to ``name``.
        """
        if _THIS_RUN in (name if generated_name is None else generated_name):
            self._files.delete(self._at(name), True)
        else:
            self.move(name, f"{RETIRED}/{name}.{uuid.uuid4().hex[:8]}")

    def _at(self, name: str):
        return self._hadoop_path(self.child(name))

    def _names(self, statuses, depth: int) -> list[str]:
        """Return the last ``depth`` segments of each path, fetched from the JVM as one string."""
        if not statuses:
            return []
        paths = self._as_list(self._paths_of(statuses)).mkString("\0").split("\0")
        return ["/".join(path.split("/")[-depth:]) for path in paths]
