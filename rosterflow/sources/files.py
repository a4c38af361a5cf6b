"""File operations that the DataFrame API lacks, for any file system that Spark can read."""

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """A wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def is_mounted(self) -> bool:
        """Return whether this is a local or OS-mounted file system, such as NFS."""
        return self._system.getUri().getScheme() == "file"

    def absolute(self, path: str) -> str:
        """Fully qualify ``path`` so that a catalog does not resolve it against its warehouse."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def make_folder(self, path: str) -> None:
        if not self.exists(path):
            self._system.mkdirs(self._path(path))

    def children(self, path: str) -> list[str]:
        """List the names of the entries in a directory."""
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._path(path))
        ]

    def count_children(self, path: str) -> int:
        return len(self._system.listStatus(self._path(path)))

    def rename(self, source: str, target: str) -> None:
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def remove(self, path: str) -> None:
        self._system.delete(self._path(path), True)

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file. Fails if it already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        """Read a small text file."""
        stream = self._system.open(self._path(path))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()
