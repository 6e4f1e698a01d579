"""File operations missing from the DataFrame API, for any file system that Spark supports."""

import uuid
from bisect import bisect_right

from pyspark.sql import SparkSession


class Storage:
    """Lists, reads and commits files through the Hadoop FileSystem API. Never deletes anything."""

    def __init__(self, spark: SparkSession):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsc.hadoopConfiguration()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def names(self, pattern: str, after: str = "") -> list[str]:
        """List the file and folder names that match a glob pattern, in ascending order.

        Names up to and including ``after`` are skipped without fetching each from the JVM.
        """
        matches = self._matches(pattern)
        start = bisect_right(matches, after, key=_file_name) if after else 0
        return [_file_name(matches[i]) for i in range(start, len(matches))]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of :meth:`names` without fetching the others."""
        matches = self._matches(pattern)
        return _file_name(matches[len(matches) - 1]) if matches else None

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files under ``path``."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def modified_at(self, path: str) -> int:
        fs, hadoop_path = self._locate(path)
        return fs.getFileStatus(hadoop_path).getModificationTime()

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a small file atomically, so readers never see a partial write."""
        staging_path = new_staging_path(path)
        fs, hadoop_path = self._locate(staging_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(staging_path, path)

    def publish(self, staging_path: str, path: str) -> None:
        """Commit a staged write by renaming it to ``path``, which must not already exist."""
        fs, target = self._locate(path)
        if fs.exists(target) or not fs.rename(self._hadoop_path(staging_path), target):
            raise FileExistsError(f"{path} was published by another writer")

    def _matches(self, pattern: str):
        fs, hadoop_path = self._locate(pattern)
        return fs.globStatus(hadoop_path) or []

    def _locate(self, path: str):
        hadoop_path = self._hadoop_path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path


def new_staging_path(path: str) -> str:
    """Return a unique sibling of ``path``. The leading underscore hides it from Spark's readers."""
    return f"{path.rsplit('/', 1)[0]}/_draft-{uuid.uuid4().hex}"


def _file_name(status) -> str:
    return status.getPath().getName()
