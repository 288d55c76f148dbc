"""File and directory operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import re
from collections.abc import Iterator

from pyspark.sql import SparkSession


class Location:
    """A file or directory identified by a path or URI."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def beside(self, sibling_dir: str) -> "Location":
        """Return the location with the same name under a sibling directory: ``<parent>/<sibling_dir>/<name>``."""
        return Location(
            self.spark, f"{self.path.removesuffix(self.name)}{sibling_dir}/{self.name}"
        )

    def is_file(self) -> bool:
        return self._files.isFile(self._hadoop_path)

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path)

    def size(self) -> int:
        """Return the total size in bytes of the file or directory tree, or 0 if the path does not exist."""
        return (
            self._files.getContentSummary(self._hadoop_path).getLength()
            if self.exists()
            else 0
        )

    def entries(self) -> Iterator[str]:
        """Yield the directory's entry names, skipping those Spark treats as hidden. For a file, yield its name."""
        if not self.exists():
            return
        statuses = self._files.listStatusIterator(self._hadoop_path)
        while statuses.hasNext():
            name = statuses.next().getPath().getName()
            if not name.startswith(("_", ".")):
                yield name

    def glob(self, pattern: str) -> list[str]:
        """Return the entry names that match a glob pattern, in descending order."""
        escaped_path = re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", self.path)
        statuses = self._files.globStatus(
            Location(self.spark, f"{escaped_path}/{pattern}")._hadoop_path
        )
        if not statuses:
            return []
        # Fetch all names from the JVM in a single call to avoid a Py4J round trip per entry.
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        joined_paths = getattr(
            self.spark._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        return sorted(
            f",{joined_paths[1:-1]}".split(f",{paths[0].getParent().toString()}/")[1:],
            reverse=True,
        )

    def make_folder(self) -> None:
        self._files.mkdirs(self._hadoop_path)

    def touch(self) -> None:
        """Create an empty file if it does not already exist."""
        self._files.createNewFile(self._hadoop_path)

    def move_to(self, destination: "Location") -> None:
        self._files.mkdirs(destination._hadoop_path.getParent())
        if destination.exists() or not self._files.rename(
            self._hadoop_path, destination._hadoop_path
        ):
            raise OSError(f"Could not move {self.path} to {destination.path}")
