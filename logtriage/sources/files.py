"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A Hadoop ``FileSystem`` wrapper that resolves names relative to ``path``. Deletion is deliberately omitted."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def qualified(self, name: str) -> str:
        """Return the fully qualified path. A catalog would resolve a relative path against its warehouse directory."""
        return self._files.makeQualified(self._inside(name)).toString()

    def exists(self, name: str) -> bool:
        return self._files.exists(self._inside(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted names matching ``pattern``, fetched as one string to avoid a JVM call per path."""
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.globStatus(self._inside(pattern))
        )
        if not paths:
            return []
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return sorted(
            "/".join(path.split("/")[-pattern.count("/") - 1 :])
            for path in listing.split("\n")
        )

    def make_folder(self, name: str) -> None:
        self._files.mkdirs(self._inside(name))

    def read_text(self, name: str) -> str:
        """Read a UTF-8 file. Raises ``ValueError`` on a checksum mismatch, which an interrupted write can cause."""
        stream = self._files.open(self._inside(name))
        try:
            return stream.readAllBytes().decode()
        except Py4JJavaError as error:
            if error.java_exception.getClass().getSimpleName() == "ChecksumException":
                raise ValueError(f"{self / name} is damaged.") from error
            raise
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        stream = self._files.create(self._inside(name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, src: str, dst: str) -> None:
        """Rename ``src`` to ``dst``. Unlike Hadoop, raise on failure and never move ``src`` into an existing ``dst``."""
        self._files.mkdirs(self._inside(dst).getParent())
        if self.exists(dst) or not self._files.rename(
            self._inside(src), self._inside(dst)
        ):
            raise OSError(f"Could not rename {self / src} to {self / dst}.")

    def _inside(self, name: str):
        return self._hadoop_path(self / name)
