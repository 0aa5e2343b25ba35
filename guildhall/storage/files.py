"""Hadoop FileSystem helpers for operations that Spark's readers and writers don't provide."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(str(path))
        self._files = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri: str = self._files.makeQualified(hadoop_path).toString()

    def _child(self, name: str):
        return self._path_class(f"{self.uri}/{name}")

    def has(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return self._files.exists(self._child(name))

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted names of the non-hidden entries in this directory or in ``subdir``."""
        if not self.has(subdir):
            return []
        entries = self._files.listStatus(self._child(subdir))
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith("."))

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically write a small text file, raising ``FileExistsError`` if it already exists."""
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Atomically write a small file, raising ``FileExistsError`` if it already exists."""
        parent, _, _ = name.rpartition("/")
        temp_path = self._child(f"{parent}/.draft-{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.uri}/{name}")


class OwnedFolder(Folder):
    """A uniquely named directory that this process owns and can safely delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._files.delete(self._child(""), True)
