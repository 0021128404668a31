"""File system operations that Spark's readers and writers do not provide."""

from contextlib import closing

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem for a path, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def scheme(self) -> str:
        """The file system's URI scheme, such as `file` or `hdfs`."""
        return self._system.getUri().getScheme()

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of a path, as required by non-Hadoop libraries."""
        return self._system.makeQualified(self._path(path)).toUri().toASCIIString()

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the total size of a file or folder tree in bytes, or 0 if it does not exist."""
        return (
            self._system.getContentSummary(self._path(path)).getLength()
            if self.exists(path)
            else 0
        )

    def read_text(self, path: str) -> str:
        """Return the contents of a small file, or an empty string if it does not exist."""
        if not self.exists(path):
            return ""
        with closing(self._without_checksums().open(self._path(path))) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, path: str, text: str) -> None:
        with closing(
            self._without_checksums().create(self._path(path), True)
        ) as stream:
            stream.write(text.encode())

    def rename(self, src: str, dst: str) -> None:
        if not self._system.rename(self._path(src), self._path(dst)):
            raise OSError(f"could not rename {src} to {dst}")

    def names(self, folder: str) -> list[str]:
        """Return the names of a folder's entries, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        statuses = self._system.listStatus(self._path(folder))
        # Join the paths in the JVM, since fetching them individually takes three Py4J calls each.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        )
        return [path.rpartition("/")[2] for path in listing.splitlines()]

    def _without_checksums(self):
        """Use the raw file system for local paths, where a crash could leave a checksum sidecar out of sync."""
        return (
            self._system.getRawFileSystem() if self.scheme == "file" else self._system
        )
