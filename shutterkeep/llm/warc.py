"""Convert legacy ARC collections to deduplicated WARC, and read WARC files as a DataFrame.

Payloads are never shuffled. The first pass indexes the records, and Spark selects the original for
each digest from that metadata. The second pass streams each ARC file into its WARC file, given only
which records become revisits. Each task holds one record in memory at a time. Output names and
contents are deterministic and files are written atomically, so task retries and reruns are
idempotent.
"""

import gzip
import math
import zlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shutterkeep.llm.arrays import SLICE_BYTES
from shutterkeep.llm.web_records import (
    iter_arc_records,
    to_warc_record,
    sha1_digest,
    split_http,
    open_decompressed,
    iter_warc_records,
)
from shutterkeep.operators.skew import lookup_join
from shutterkeep.scratch import materialize, scratch_scope
from shutterkeep.shipping import map_rows, register_pickle_by_value
from shutterkeep.sources.files import FileTree, scan_files
from shutterkeep.sources.folders import Folder

register_pickle_by_value(__name__)

BYTES_PER_TASK = 128 << 20
COMPRESSION_LEVEL = 4

_RECORD_SCHEMA = (
    "path string, record_id string, record_type string, target_uri string, date string, "
    "http_head string, payload_bytes long, payload_digest string, problem string"
)


def index_arc_files(spark: SparkSession, arc_dir: str) -> DataFrame:
    """Return WARC metadata for each record in the ``.arc`` and ``.arc.gz`` files under a directory.

    Rows have the record metadata columns shared with ``read_warc``, plus ``arc_version`` and the
    ``offset`` in the decompressed file. An unreadable byte range produces a row with a ``problem``
    and a null ``record_id``.
    """
    root = Folder(spark, arc_dir).uri

    def index_files(files: Iterator[dict]) -> Iterator[dict]:
        tree = FileTree(root)
        for path in (file["path"] for file in files):
            with tree.open(path) as source:
                for record in iter_arc_records(open_decompressed(source)):
                    row = {
                        "path": path,
                        "offset": record.offset,
                        "arc_version": record.version,
                    }
                    if record.header is not None:
                        row |= _describe_payload(*split_http(record.block)) | {
                            "record_id": record.record_id(path),
                            "record_type": record.record_type,
                            "target_uri": record.target_uri,
                            "date": record.header["date"],
                        }
                    yield row | {"problem": record.problem}

    files = scan_files(spark, arc_dir).where(F.col("filename").rlike(r"\.arc(\.gz)?$"))
    return map_rows(
        _partition_by_size(files),
        index_files,
        f"{_RECORD_SCHEMA}, arc_version int, offset long",
    )


def convert_arc_to_warc(
    spark: SparkSession,
    arc_dir: str,
    warc_dir: str,
    *,
    min_revisit_bytes: int | None = 0,
    order: Sequence[Column | str] = ("date",),
) -> DataFrame:
    """Eagerly convert each ARC file ``NAME`` to ``NAME.warc.gz``, with one gzip member per record.

    File headers become ``warcinfo``, HTTP and DNS responses ``response``, and all other records
    ``resource``. HTTP responses with identical payloads of at least ``min_revisit_bytes`` are
    deduplicated (None disables this): the first by ``order`` is kept, and the others become
    ``revisit`` records referring to it. ``order`` uses the columns of ``index_arc_files``; nulls
    sort first, and ties are broken by file and offset.

    Returns the index with the final ``record_type`` and ``refers_to``. Empty payloads, very large
    payloads and duplicate records are all converted. An incomplete record is written as truncated,
    and an unreadable byte range is reported but not written. An empty directory or file produces
    no rows and no output file.
    """
    source_root = Folder(spark, arc_dir).uri
    target_root = Folder(spark, warc_dir).uri

    def convert_files(files: Iterator[dict]) -> Iterator[dict]:
        source_tree = FileTree(source_root)
        target_tree = FileTree(target_root)
        for file in files:
            path = file["path"]
            originals_by_offset = dict(file["revisits"])
            with source_tree.open(path) as source, target_tree.create(
                f"{path}.warc.gz"
            ) as sink:
                for record in iter_arc_records(open_decompressed(source)):
                    if record.header is not None:
                        warc_record = to_warc_record(
                            record, path, originals_by_offset.get(record.offset)
                        )
                        sink.write(
                            gzip.compress(warc_record, COMPRESSION_LEVEL, mtime=0)
                        )
            yield file

    with scratch_scope() as materialize_output:
        index = materialize(index_arc_files(spark, arc_dir))
        dedup_plan = materialize_output(
            _with_originals(index, min_revisit_bytes, order)
        )
        revisit_entry = F.when(
            F.col("original").isNotNull(), F.struct("offset", "original")
        )
        revisit_map = F.map_from_entries(F.collect_list(revisit_entry)).alias(
            "revisits"
        )
        files = dedup_plan.groupBy("path").agg(
            revisit_map, F.max("offset").alias("size")
        )
        map_rows(
            _partition_by_size(files), convert_files, "path string", batch_rows=1
        ).count()
    record_type = F.when(F.col("original").isNotNull(), "revisit").otherwise(
        F.col("record_type")
    )
    output_columns = {
        "record_type": record_type,
        "refers_to": F.col("original.record_id"),
    }
    return dedup_plan.withColumns(output_columns).drop("original")


def read_warc(
    spark: SparkSession, warc_dir: str, *, payloads: bool = True
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under a directory, one row per record.

    ``payload_bytes`` and ``payload_digest`` are computed from the stored payload, which is empty
    for a revisit; see ``resolve_revisits``. ``fields`` holds all headers, keyed by lowercase name.
    If ``payloads`` is false, the ``payload`` column is null. A SHA-1 block digest mismatch is
    reported in the record's ``problem``. Any other corruption stops reading the file and produces
    a final row with only ``path`` and ``problem`` set.
    """
    root = Folder(spark, warc_dir).uri
    schema = f"{_RECORD_SCHEMA}, refers_to string, fields map<string, string>, payload binary"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, rows, buffered_bytes = FileTree(root), [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            for row in _read_warc_rows(tree, path):
                rows.append(row if payloads else row | {"payload": None})
                buffered_bytes += 1000 + row.get("payload_bytes", 0)
                if buffered_bytes > SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    files = scan_files(spark, warc_dir).where(
        F.col("filename").rlike(r"\.warc(\.gz)?$")
    )
    return _partition_by_size(files).mapInArrow(read_files, schema)


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill in each revisit's payload size and digest from the record it refers to.

    Also adds an ``original`` struct with that record's ``columns``. All three are null if the
    referenced record is missing. ``records`` is scanned multiple times.
    """
    payload_columns = ("payload_bytes", "payload_digest")
    is_revisit = F.col("record_type") == "revisit"
    originals = records.where(~is_revisit).groupBy(
        F.col("record_id").alias("refers_to")
    )
    originals = originals.agg(
        F.min(F.struct(*payload_columns, *columns)).alias("original")
    )
    revisits = lookup_join(
        records.where(is_revisit).drop("original"), originals, ["refers_to"]
    )
    resolved = revisits.withColumns(
        {name: F.col("original")[name] for name in payload_columns}
    )
    non_revisits = records.where(~is_revisit.eqNullSafe(True)).drop("original")
    return non_revisits.unionByName(resolved, allowMissingColumns=True)


def _with_originals(
    index: DataFrame, min_bytes: int | None, order: Sequence[Column | str]
) -> DataFrame:
    """Add the ``original`` that each revisit refers to. Hot digests are aggregated map-side."""
    can_deduplicate = (
        (F.col("record_type") == "response")
        & F.col("http_head").isNotNull()
        & F.col("problem").isNull()
        & (F.col("payload_bytes") >= F.lit(min_bytes))
    ).eqNullSafe(True)
    record_ref = F.struct("record_id", "target_uri", "date")
    first_record = F.min_by(record_ref, F.struct(*order, "path", "offset")).alias(
        "original"
    )
    originals = (
        index.where(can_deduplicate)
        .groupBy("payload_digest")
        .agg(first_record, F.count("*").alias("n"))
    )
    joined = lookup_join(index, originals.where("n > 1").drop("n"), ["payload_digest"])
    is_revisit = can_deduplicate & (F.col("record_id") != F.col("original.record_id"))
    return joined.select(
        *index.columns, F.when(is_revisit, F.col("original")).alias("original")
    )


def _partition_by_size(files: DataFrame) -> DataFrame:
    """Repartition a file listing by path, choosing the partition count from the total ``size``.

    The size of the listing itself does not reflect how much data each task will read.
    """
    n_files, n_bytes = files.agg(F.count("*"), F.zeroifnull(F.sum("size"))).first()
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(
        max(n_files, 1), max(2 * parallelism, math.ceil(n_bytes / BYTES_PER_TASK))
    )
    return files.repartition(n_partitions, "path")


def _describe_payload(http_head: bytes, payload: bytes) -> dict:
    return {
        "http_head": http_head.decode("latin-1") or None,
        "payload_bytes": len(payload),
        "payload_digest": sha1_digest(payload),
    }


def _read_warc_rows(tree: FileTree, path: str) -> Iterator[dict]:
    try:
        with tree.open(path) as source:
            for fields, block in iter_warc_records(open_decompressed(source)):
                is_http = fields.get("content-type", "").startswith("application/http")
                http_head, payload = split_http(block) if is_http else (b"", block)
                algorithm, _, expected_digest = fields.get(
                    "warc-block-digest", ""
                ).partition(":")
                digest_mismatch = (
                    algorithm == "sha1"
                    and len(expected_digest) == 32
                    and expected_digest != sha1_digest(block)
                )
                yield _describe_payload(http_head, payload) | {
                    "path": path,
                    "record_id": fields.get("warc-record-id"),
                    "record_type": fields.get("warc-type"),
                    "target_uri": fields.get("warc-target-uri"),
                    "date": fields.get("warc-date"),
                    "problem": "wrong block digest" if digest_mismatch else None,
                    "refers_to": fields.get("warc-refers-to"),
                    "fields": fields,
                    "payload": payload,
                }
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield {"path": path, "problem": str(error)}
