"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder given as a local path or a Hadoop URI. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        sc = spark.sparkContext
        self._hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def absolute_path(self) -> str:
        """Return the fully qualified URI, which resolves the same way for every client."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toString()

    def has(self, name: str) -> bool:
        """Return whether the entry exists. An empty name checks the folder itself."""
        return self._fs.exists(self._at(name))

    def size(self) -> int:
        """Return the folder's recursive size in bytes, or 0 if it does not exist."""
        return (
            self._fs.getContentSummary(self._at("")).getLength() if self.has("") else 0
        )

    def names(self, pattern: str) -> list[str]:
        """Return the sorted base names of the entries that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last result of :meth:`names` without fetching the others."""
        statuses = self._matches(pattern)
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def _matches(self, pattern: str):
        return self._fs.globStatus(self._at(pattern)) or []

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        target_path = self._at(name)
        temp_path = self._at(f"{name}.{uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name}")

    def move(self, name: str, target: str) -> None:
        """Rename an entry. If the target is an existing folder, merge the contents into it."""
        source = self._at(name)
        destination = self._at(target)
        if self._fs.isDirectory(destination):
            for child in self.names(f"{name}/*"):
                self.move(f"{name}/{child}", f"{target}/{child}")
            return
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(source, destination):
            raise OSError(f"Could not move {name} to {target} in {self.path}")


class TemporaryFolder(Folder):
    """A new, uniquely named folder under ``parent`` that is deleted when the application exits.

    These are the only folders that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}")
        self._made = self._hadoop_path(self.path)
        self._fs.mkdirs(self._made)
        self._fs.deleteOnExit(self._made)

    def discard(self) -> None:
        """Delete the folder immediately."""
        self._fs.delete(self._made, True)
        self._fs.cancelDeleteOnExit(self._made)
