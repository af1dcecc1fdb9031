"""Directory operations on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class Folder:
    """A directory on storage shared by all cluster nodes. Entry names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        return self._system.exists(self._locate(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the direct children that match a glob pattern."""
        return sorted(
            status.getPath().getName()
            for status in self._system.globStatus(self._locate(pattern)) or []
        )

    def depth(self) -> int:
        """Return the number of path components from the file system root to this directory."""
        return self._system.makeQualified(self._locate("")).depth()

    def is_file(self) -> bool:
        """Return whether the path points to a single file."""
        return (
            self._system.getFileStatus(self._locate("")).isFile()
            if self.has("")
            else False
        )

    def fingerprint(self) -> list[tuple[int, int, int]]:
        """Return the modification time, file count and total size for each match of the path or glob."""
        statuses = self._system.globStatus(self._locate("")) or []
        summaries = (
            (status, self._system.getContentSummary(status.getPath()))
            for status in statuses
        )
        return [
            (status.getModificationTime(), stats.getFileCount(), stats.getLength())
            for status, stats in summaries
        ]

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file. Fails if the file already exists."""
        stream = self._system.create(self._locate(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish(self, staging_name: str, name: str) -> None:
        """Atomically rename a staged file or directory to its final name. Never overwrites."""
        if self.has(name) or not self._system.rename(
            self._locate(staging_name), self._locate(name)
        ):
            raise FileExistsError(
                f"cannot publish {self.child(name)}: is another run writing there?"
            )

    def _locate(self, name: str):
        return self._hadoop_path(self.child(name))


class ManagedFolder(Folder):
    """A directory created and owned by this process. The library only deletes from these directories."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.has(""):
            raise FileExistsError(self.path)
        self._system.mkdirs(self._locate(""))

    def publish_in(self, parent: Folder, name: str) -> None:
        """Rename this staging directory to its final name within `parent`. This process retains ownership."""
        parent.publish(self.path.rpartition("/")[2], name)
        self.path = parent.child(name)

    def remove(self, name: str = "") -> None:
        self._system.delete(self._locate(name), True)
