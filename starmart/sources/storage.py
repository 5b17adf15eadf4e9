"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import fnmatch
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import SparkSession


def total_size(spark: SparkSession, urls: Iterable[str]) -> int:
    """Return the total size in bytes of the files listed by ``DataFrame.inputFiles``."""
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    as_path = spark._jvm.org.apache.hadoop.fs.Path
    as_uri = spark._jvm.java.net.URI
    paths = (as_path(as_uri(url)) for url in urls)
    return sum(
        path.getFileSystem(hadoop_conf).getFileStatus(path).getLen() for path in paths
    )


class Location:
    """A path on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return this folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def matches(self, pattern: str) -> list[str]:
        """Return sorted paths, relative to this folder, that match a glob such as ``*/a=*``."""
        first, _, rest = pattern.partition("/")
        names = fnmatch.filter(self.names(), first)
        if not rest:
            return names
        folders = {
            name: Location(self._spark, f"{self._path}/{name}") for name in names
        }
        return [
            f"{name}/{path}" for name in names for path in folders[name].matches(rest)
        ]

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a file atomically, so that readers never see a partial write.

        Raises:
            FileExistsError: The file already exists. It is left unchanged.
        """
        temp_file = Location(
            self._spark, f"{self._path.getParent()}/.{uuid.uuid4().hex}"
        )
        temp_file.write_text(text)
        if self.exists() or not self._fs.rename(temp_file._path, self._path):
            raise FileExistsError(str(self._path))

    def write_text(self, text: str) -> None:
        """Write ``text`` to this file, overwriting any existing content."""
        stream = self._fs.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_folder(self) -> str:
        """Create this folder if it does not exist and return its fully qualified path."""
        self._fs.mkdirs(self._path)
        return self._fs.makeQualified(self._path).toString()

    def create_temporary_folder(self) -> Callable[[], None]:
        """Create a new folder that is deleted on application exit.

        Returns a callback that deletes it early. This class exposes no other delete operation.
        """
        if self.exists():
            raise FileExistsError(str(self._path))
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

        def delete_folder() -> None:
            self._fs.cancelDeleteOnExit(self._path)
            self._fs.delete(self._path, True)

        return delete_folder
