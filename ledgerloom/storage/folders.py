"""Basic file operations on any file system that Spark supports."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class SharedPath:
    """A path on the cluster's storage, such as HDFS or an object store. Join path segments with `/`."""

    spark: SparkSession
    path: str

    def __truediv__(self, segment: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self.path.rstrip('/')}/{segment}")

    def _open(self):
        hadoop_path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )

    def absolute(self) -> "SharedPath":
        """Return the fully qualified path, including its scheme, so that all readers resolve it the same way."""
        fs, hadoop_path = self._open()
        return SharedPath(self.spark, fs.makeQualified(hadoop_path).toString())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        fs, hadoop_path = self._open()
        return fs.exists(hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names of a small directory, or an empty list if it does not exist."""
        fs, hadoop_path = self._open()
        entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
        return sorted(entry.getPath().getName() for entry in entries)

    def make_folder(self) -> None:
        """Create the directory and any missing parents."""
        fs, hadoop_path = self._open()
        fs.mkdirs(hadoop_path)

    def touch(self) -> None:
        """Create an empty marker file. It has no content, so it cannot be partially written."""
        fs, hadoop_path = self._open()
        fs.create(hadoop_path).close()

    def move_to(self, target: "SharedPath") -> None:
        """Rename this path to `target`. The destination directory must already exist."""
        fs, hadoop_path = self._open()
        if not fs.rename(hadoop_path, target._open()[1]):
            raise OSError(f"could not move {self.path} to {target.path}")
