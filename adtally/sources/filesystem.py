"""Read and write small metadata files through the same Hadoop file systems that Spark uses."""

import re
import sys
import uuid
from urllib.parse import quote

from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Pickle this module's functions by value, so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def to_arrow_uri(path: str) -> str:
    """Convert a Hadoop path to a PyArrow file system URI, for tasks that process whole files in Python."""
    return quote(re.sub(r"\As3[an]:", "s3:", path), safe="/:@")


class Folder:
    """A folder on any file system accessible to the session. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._new_path = self._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(path)
        self._system = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._system.makeQualified(hadoop_path)

    @property
    def path(self) -> str:
        """The fully qualified path, including its scheme, for use with Spark readers and writers."""
        return self._path.toString()

    def create(self) -> "Folder":
        self._system.mkdirs(self._path)
        return self

    def has(self, name: str) -> bool:
        return self._system.exists(self._new_path(self._path, name))

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._system.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries."""
        if not self._system.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._new_path(self._path, f".{name}.{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._system.rename(
            temp_path, self._new_path(self._path, name)
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another run")
