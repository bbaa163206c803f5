"""Hadoop FileSystem operations that PySpark does not expose."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on cluster storage, which may not exist yet. No operation deletes its contents."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        hadoop_fs = spark._jvm.org.apache.hadoop.fs
        self._path_type = hadoop_fs.Path
        self._paths_of = hadoop_fs.FileUtil.stat2Paths
        self._as_sequence = spark._jvm.scala.Predef.genericWrapArray
        self._storage = self._path_type(self.path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _entry(self, name: str):
        return self._path_type(f"{self.path}/{name}")

    def create(self, name: str = "") -> None:
        """Create the directory, or the subdirectory ``name``."""
        self._storage.mkdirs(self._entry(name))

    def has(self, name: str = "") -> bool:
        """Return whether the directory, or the entry ``name`` inside it, exists."""
        return self._storage.exists(self._entry(name))

    def names(self, subdir: str = "") -> list[str]:
        """List entry names in sorted order, skipping those Spark treats as hidden (``_`` or ``.`` prefix)."""
        if not self.has(subdir):
            return []
        # Fetch the listing from the JVM as one string to avoid several Py4J calls per entry.
        paths = self._paths_of(self._storage.listStatus(self._entry(subdir)))
        entries = (
            path.rpartition("/")[2]
            for path in self._as_sequence(paths).mkString("\0").split("\0")
            if path
        )
        return sorted(name for name in entries if not name.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        input_stream = self._storage.open(self._entry(name))
        try:
            return bytes(input_stream.readAllBytes()).decode(errors="replace")
        finally:
            input_stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid4().hex}"
        output_stream = self._storage.create(self._entry(temp_name), False)
        try:
            output_stream.write(text.encode())
        finally:
            output_stream.close()
        self.move(temp_name, name)

    def move(self, source: str, target: str) -> None:
        """Rename an entry, raising :class:`OSError` if ``target`` exists or the rename fails."""
        if self.has(target) or not self._storage.rename(
            self._entry(source), self._entry(target)
        ):
            raise OSError(f"Cannot move {source} to {target} in {self.path}.")
