"""Write, list and read individually named files on the executors.

Spark's writers choose their own file names, and its file index lists a deep, narrow tree from a
single machine and skips empty files. Neither suits image trees or per-batch lists, so tasks use
Arrow's file systems directly. The root must be on storage that all executors share.
"""

import hashlib
import posixpath
import uuid
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shutterkeep.functions.urls import base_name
from shutterkeep.scratch import materialize
from shutterkeep.session import default_settings
from shutterkeep.shipping import map_rows, register_pickle_by_value
from shutterkeep.sources.folders import Folder

register_pickle_by_value(__name__)

# Staging directory under the root. Files are written here and then moved into place.
INCOMING_DIR = "/_incoming"
# Maximum listings per input directory. A task returns unvisited directories for the next pass.
LISTINGS_PER_DIRECTORY = 500
FILES_PER_TASK = 5_000
_CHUNK_BYTES = 1 << 20
_FILES_PER_BATCH = 200
# Rows that contain whole files fill Spark's 64 MB Arrow batches, and a Python worker holds two at
# once. Files are written one at a time, so large batches have no benefit.
_SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


class FileTree:
    """Per-task access to the files under a root. Paths are root-relative, with a leading slash."""

    def __init__(self, root_uri: str):
        scheme, _, location = root_uri.partition(":")
        if scheme == "file":
            self._files, root = fs.LocalFileSystem(), location
        else:
            scheme = "s3" if scheme == "s3a" else scheme
            self._files, root = fs.FileSystem.from_uri(
                f"{scheme}:{quote(location, safe='/:@')}"
            )
        self._root = root.rstrip("/")

    def write(self, path: str, content: bytes) -> None:
        """Write a file atomically. An identical existing file is skipped, preserving its mtime."""
        existing = self._files.get_file_info(self._target(path))
        if existing.size == len(content) and b"".join(self.chunks(path)) == content:
            return
        with self.create(path) as sink:
            sink.write(content)

    @contextmanager
    def create(self, path: str) -> Iterator[pa.NativeFile]:
        """Open an output stream. The file is committed only if the block exits without an error."""
        target = self._target(path)
        self._files.create_dir(posixpath.dirname(target))
        with self._files.open_output_stream(self._pending, compression=None) as sink:
            yield sink
        self._files.move(self._pending, target)

    def open(self, path: str) -> pa.NativeFile:
        """Open a file as a binary input stream."""
        return self._files.open_input_stream(self._root + path, compression=None)

    def _target(self, path: str) -> str:
        if not path.startswith("/") or {"", ".", ".."} & set(path[1:].split("/")):
            raise ValueError(f"not a plain path: {path!r}")
        return self._root + path

    @cached_property
    def _pending(self) -> str:
        """This task's staging file path. A separate directory per task avoids lock contention."""
        staging_dir = f"{self._root}{INCOMING_DIR}/{uuid.uuid4().hex}"
        self._files.create_dir(staging_dir)
        return f"{staging_dir}/file"

    def chunks(self, path: str) -> Iterator[bytes]:
        """Yield a file's content in chunks."""
        with self.open(path) as source:
            while chunk := source.read(_CHUNK_BYTES):
                yield chunk

    def walk(self, top: str, remaining_listings: int) -> Iterator[dict]:
        """Yield files up to the listing limit, then the unvisited directories without a size."""
        queue = deque([top])
        while queue and remaining_listings > 0:
            directory = queue.popleft()
            remaining_listings -= 1
            selector = fs.FileSelector(self._root + directory, allow_not_found=True)
            for entry in self._files.get_file_info(selector):
                path = f"{directory}/{entry.base_name}"
                if entry.is_file:
                    yield {
                        "path": path,
                        "size": entry.size,
                        "mtime": entry.mtime_ns // 10**9,
                    }
                elif entry.type == fs.FileType.Directory and path != INCOMING_DIR:
                    queue.append(path)
        yield from ({"path": directory} for directory in queue)


def write_files(files: DataFrame, root: str) -> DataFrame:
    """Eagerly write each row's binary ``content`` to its ``path`` under ``root``.

    Paths must be unique. Returns all columns except ``content``, plus ``error``, which is null on
    success. Writes are idempotent, so tasks may be retried or run twice. A task receives a few MB
    of files at a time, or one larger file, unless the session sets its own Arrow batch size.
    """
    root_uri = Folder(files.sparkSession, root).uri

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = FileTree(root_uri)
        for batch in batches:
            errors = [
                _try_write(tree, path.as_py(), content.as_py())
                for path, content in zip(batch["path"], batch["content"])
            ]
            results = batch.drop_columns(["content"])
            yield results.append_column("error", pa.array(errors, pa.string()))

    schema = (
        files.drop("content").withColumn("error", F.lit(None).cast("string")).schema
    )
    with default_settings(files.sparkSession, _SMALL_BATCH_SETTINGS):
        return materialize(files.mapInArrow(write_batches, schema))


def _try_write(tree: FileTree, path: str | None, content: bytes | None) -> str | None:
    if path is None or content is None:
        return "no path or no content"
    try:
        tree.write(path, content)
    except (OSError, ValueError) as error:
        return str(error)
    return None


def write_text_files(files: DataFrame, root: str) -> DataFrame:
    """Write each row's ``lines`` array to its ``path``, raising ``OSError`` if any write fails."""
    text = F.array_join(F.array_append("lines", ""), "\n").cast("binary")
    results = write_files(files.withColumn("content", text).drop("lines"), root)
    error_message = results.agg(F.min("error")).first()[0]
    if error_message is not None:
        raise OSError(error_message)
    return results.drop("error")


def explode_files(folder: Column, contents: dict[str, Column]) -> Column:
    """Generate a row with ``path`` and ``lines`` for each file name in ``contents``."""
    files = (
        F.struct(
            F.concat(folder, F.lit(f"/{name}")).alias("path"), lines.alias("lines")
        )
        for name, lines in contents.items()
    )
    return F.inline(F.array(*files))


def collect_ordered_lines(order_by: str, line: Column) -> Column:
    """Collect lines sorted by ``order_by``. Use only on groups of bounded size, such as a batch."""
    keyed_lines = F.collect_list(F.struct(order_by, line.alias("line")))
    return F.sort_array(keyed_lines)["line"]


def scan_files(spark: SparkSession, root: str, under: str = "") -> DataFrame:
    """Eagerly list the ``path``, ``filename``, ``size`` and ``mtime`` of every file in a tree.

    ``under`` restricts the listing to one subtree. Paths are relative to ``root``.
    """
    root_uri = Folder(spark, root).uri

    def list_directories(directories: Iterator[dict]) -> Iterator[dict]:
        tree = FileTree(root_uri)
        for directory in directories:
            yield from tree.walk(directory["path"], LISTINGS_PER_DIRECTORY)

    is_directory = F.col("size").isNull()
    directories = spark.range(1, numPartitions=1).select(
        F.lit(under.rstrip("/")).alias("path")
    )
    files = None
    while True:
        entries = materialize(
            map_rows(
                directories, list_directories, "path string, size long, mtime long"
            )
        )
        files = entries if files is None else files.unionByName(entries)
        directories = entries.filter(is_directory).select("path")
        if directories.isEmpty():
            break
        directories = directories.repartition(
            spark.sparkContext.defaultParallelism, "path"
        )
    return files.filter(~is_directory).select(
        "path", base_name("path").alias("filename"), "size", "mtime"
    )


def with_md5(files: DataFrame, root: str) -> DataFrame:
    """Add the ``md5`` checksum computed from each listed file's content."""
    return _with_file_column(files, root, "md5", _compute_md5)


def with_text(files: DataFrame, root: str) -> DataFrame:
    """Add the ``content`` of each listed UTF-8 file."""
    return _with_file_column(files, root, "content", _decode_text)


def _with_file_column(
    files: DataFrame, root: str, name: str, read: Callable[[Iterator[bytes]], str]
) -> DataFrame:
    root_uri = Folder(files.sparkSession, root).uri

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = FileTree(root_uri)
        for batch in batches:
            for offset in range(0, len(batch), _FILES_PER_BATCH):
                sub_batch = batch.slice(offset, _FILES_PER_BATCH)
                values = [
                    read(tree.chunks(path)) for path in sub_batch["path"].to_pylist()
                ]
                yield sub_batch.append_column(name, pa.array(values, pa.string()))

    # Repartition by file count: the listing's size does not reflect the cost of reading the files.
    num_partitions = max(
        files.sparkSession.sparkContext.defaultParallelism,
        files.count() // FILES_PER_TASK,
    )
    schema = files.withColumn(name, F.lit(None).cast("string")).schema
    return files.repartition(num_partitions, "path").mapInArrow(read_batches, schema)


def _decode_text(chunks: Iterator[bytes]) -> str:
    return b"".join(chunks).decode(errors="replace")


def _compute_md5(chunks: Iterator[bytes]) -> str:
    digest = hashlib.md5(usedforsecurity=False)
    for chunk in chunks:
        digest.update(chunk)
    return digest.hexdigest()
