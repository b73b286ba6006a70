"""Folder operations that the DataFrame API lacks, implemented with the Hadoop FileSystem API."""

from bisect import bisect_left
from collections.abc import Iterator

from pyspark.sql import SparkSession

_NUMBER_WIDTH = 10


class Folder:
    """A folder on any file system that the session is configured for."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)
        self._temporary = False

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._path.toString()

    def has(self, name: str) -> bool:
        """Return whether an entry exists at this relative path."""
        return self._files.exists(self._new_path(self._path, name))

    def next_number(self) -> str:
        """Return the next zero-padded entry name, after all committed and uncommitted entries."""
        return _zero_pad(self._last_number() + 1)

    def numbers_newest_first(self) -> Iterator[str]:
        """Return the names of the numbered entries in descending order."""
        return map(_zero_pad, range(self._last_number(), 0, -1))

    def _last_number(self) -> int:
        """Find the last entry by exponential search, since numbers run from 1 without gaps."""
        upper_bound = 1
        while self.has(_zero_pad(upper_bound)):
            upper_bound *= 2
        numbers = range(1, upper_bound)
        return bisect_left(
            numbers, True, upper_bound // 2, key=lambda n: not self.has(_zero_pad(n))
        )

    def read_note(self, name: str) -> str:
        """Read a small text file."""
        source = self._files.open(self._new_path(self._path, name))
        try:
            return source.readAllBytes().decode()
        finally:
            source.close()

    def write_note(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        temp_path = self._new_path(self._path, f"{name}.pending")
        sink = self._files.create(temp_path)
        try:
            sink.write(text.encode())
        finally:
            sink.close()
        if not self._files.rename(temp_path, self._new_path(self._path, name)):
            raise OSError(f"cannot write {self.uri}/{name}")

    def create_temporary(self) -> None:
        """Create the folder, which must not exist, and mark it for deletion on application exit."""
        if self._files.exists(self._path):
            raise FileExistsError(self.uri)
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)
        self._temporary = True

    def remove_temporary(self) -> None:
        """Delete the folder immediately. Only the instance that created it may do so."""
        if not self._temporary:
            raise PermissionError(f"{self.uri} was not created as a temporary folder")
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
        self._temporary = False


def _zero_pad(number: int) -> str:
    return str(number).zfill(_NUMBER_WIDTH)
