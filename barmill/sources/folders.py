"""Minimal wrapper around the Hadoop FileSystem API for the file operations that jobs need."""

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. Methods never delete or overwrite files."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._entry().getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return True if a file or directory exists at the path."""
        return self._system.exists(self._entry())

    def absolute_path(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._entry()).toString()

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._system.mkdirs(self._entry())

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._entry())
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._system.create(self._entry(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move(self, name: str, target: str) -> None:
        """Move an entry to the path `target`, which must not already exist."""
        destination = self._hadoop_path(target)
        if self._system.exists(destination):
            raise FileExistsError(target)
        if not self._system.rename(self._entry(name), destination):
            raise OSError(f"could not move {self.path}/{name} to {target}")

    def _entry(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")
