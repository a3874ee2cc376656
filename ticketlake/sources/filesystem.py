"""File operations missing from the DataFrame API, for any file system that Spark supports."""

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A folder on a Hadoop file system. File names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_class = self._hadoop_class("Path")
        hadoop_path = self._path_class(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._fs.makeQualified(hadoop_path)

    def _hadoop_class(self, name: str) -> Callable:
        return getattr(self._jvm, f"org.apache.hadoop.fs.{name}")

    def _child(self, name: str):
        return self._path_class(self._root, name)

    def uri(self) -> str:
        """Return the folder's fully qualified path, including its scheme."""
        return self._root.toString().rstrip("/")

    def glob(self, pattern: str) -> str:
        """Build a glob path for ``pattern`` for Spark's readers, escaping metacharacters in the folder path."""
        return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", self.uri()) + f"/{pattern}"

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def has_match(self, pattern: str) -> bool:
        return (
            len(
                self._fs.listStatus(
                    self._root, self._hadoop_class("GlobFilter")(pattern)
                )
            )
            > 0
        )

    def names(self, subfolder: str) -> list[str]:
        """Return the sorted entry names in ``subfolder``, or an empty list if it doesn't exist."""
        entries = (
            self._fs.listStatus(self._child(subfolder))
            if self.exists(subfolder)
            else []
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def hidden_files(self, pattern: str) -> dict[str, int]:
        """Map matching file names that start with ``_`` or ``.`` to their modification times in milliseconds."""
        entries = self._fs.globStatus(
            self._path_class(self.glob("[_.]*")),
            self._hadoop_class("GlobFilter")(pattern),
        )
        return {
            entry.getPath().getName(): entry.getModificationTime()
            for entry in entries
            if entry.isFile()
        }

    def size(self, name: str) -> int:
        return self._fs.getFileStatus(self._child(name)).getLen()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Atomically rename a file or folder without overwriting an existing target."""
        target = self._child(new_name)
        if self._fs.exists(target):
            raise FileExistsError(f"another writer has created {self.uri()}/{new_name}")
        if not (
            self._fs.mkdirs(target.getParent())
            and self._fs.rename(self._child(name), target)
        ):
            raise OSError(f"cannot move {name} to {new_name} in {self.uri()}")

    def copy(self, name: str, destination: "Folder", new_name: str) -> None:
        self._hadoop_class("FileUtil").copy(
            self._fs,
            self._child(name),
            destination._fs,
            destination._child(new_name),
            False,
            self._fs.getConf(),
        )


class TemporaryFolder(Folder):
    """A temporary folder created under ``parent`` and deleted when the JVM exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)
        if self._fs.exists(self._root) or not self._fs.mkdirs(self._root):
            raise OSError(f"cannot create a new folder {self.path}")
        self._fs.deleteOnExit(self._root)

    def remove_early(self) -> None:
        self._fs.delete(self._root, True)
        self._fs.cancelDeleteOnExit(self._root)


def listed_files(scan: DataFrame) -> DataFrame:
    """Return the URL-encoded ``path`` of each input file of ``scan``, keeping the list in the JVM."""
    spark = scan.sparkSession
    paths = getattr(spark._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(paths, string_encoder).toDF(), spark
    ).toDF("path")
