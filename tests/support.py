"""Test helpers for building input tables and comparing results."""

import json
import os
from collections import Counter
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from shutterkeep.operators.skew import MIN_HOT_ROWS_SETTING
from shutterkeep.sources.stored import StoredTable
from shutterkeep.sources.tables import SCHEMAS

JPEG = b"\xff\xd8\xff pixels \xff\xd9"
_FILE_STRUCT = pa.struct(
    {"filename": pa.string(), "size": pa.int64(), "stored_at": pa.int64()}
)
_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array": pa.list_(_FILE_STRUCT),
}


def skew_test_session(spark):
    """Create a session that treats every repeated key as a hot key.

    Automatic broadcast joins and partition coalescing are disabled, and the time zone is not UTC.
    """
    session = spark.newSession()
    session.conf.set(MIN_HOT_ROWS_SETTING, "2")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    return session


def write_tables(folder, **tables):
    """Write a Parquet file for every input table, empty for tables that are not provided."""
    for name in SCHEMAS:
        append_table_file(folder, name, tables.get(name, []))
    return str(folder)


def append_table_file(folder, name, rows):
    """Append a Parquet file to a table. Rows are tuples, or dicts that may omit columns."""
    columns = (
        column.split(" ") for column in SCHEMAS[name].partition("<")[0].split(", ")
    )
    schema = pa.schema(
        {column: _ARROW_TYPES[type_name] for column, type_name in columns}
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    table_dir = Path(folder) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    file = table_dir / f"{file_index}.parquet"
    pq.write_table(pa.Table.from_pylist(records, schema), file)
    os.utime(file, (1_700_000_000 + file_index,) * 2)


def run_duckdb_query(data_dir, sql):
    """Run a query in DuckDB, with the input tables as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table):
    """Assert that two tables have the same schema and rows, ignoring row order."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.schema == expected.schema
    assert _count_rows(actual) == _count_rows(expected)


def _normalize_table(table):
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def _count_rows(table):
    return Counter(zip(*(column.to_pylist() for column in table.columns)))


def collect_sorted_rows(df, *columns):
    """Collect the rows of a DataFrame as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def read_report_rows(out_dir, name, *columns):
    """Return the sorted rows from the latest run of a report."""
    latest_run_dir = max((Path(out_dir) / "reports" / name).iterdir())
    return sorted(
        zip(*pq.read_table(latest_run_dir, columns=list(columns)).to_pydict().values())
    )


def snapshot_files(folder):
    """Return the contents of every file under a folder, keyed by relative path."""
    paths = (path for path in Path(folder).rglob("*") if path.is_file())
    return {str(path.relative_to(folder)): path.read_bytes() for path in paths}


def corrupt_file(file):
    """Overwrite a file while preserving its size and mtime, and return the new bytes."""
    original_stat = file.stat()
    file.write_bytes(b"?" * original_stat.st_size)
    os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    return file.read_bytes()


class Stop(Exception):
    """Raised to simulate the application being killed."""


def inject_failure_before_write(patch, table_name):
    """Patch ``StoredTable`` to raise ``Stop`` just before writing to the given table."""
    original_write = StoredTable._write

    def failing_write(table, rows, kind):
        if table.uri.endswith(f"/tables/{table_name}"):
            raise Stop(table_name)
        return original_write(table, rows, kind)

    patch.setattr(StoredTable, "_write", failing_write)


def make_timestamp(seconds=0.0):
    """Return a timestamp offset from a base time shortly before UTC midnight and a DST change."""
    return datetime(2016, 3, 12, 23, 50, tzinfo=timezone.utc) + timedelta(
        seconds=seconds
    )


def make_photo_url(photo_id):
    return f"https://img.example.com/{photo_id}_a_o.jpg"


def make_mirror_location(photo_id):
    """Return the mirror path of the file referenced by ``make_photo_url``."""
    return "/".join(["/mirror", *f"{photo_id:011d}", f"{photo_id}_a_o.jpg"])


def make_catalog_row(queue_id, photo_id=None, **overrides):
    """Build a valid catalog row."""
    photo_id = 1000 + queue_id if photo_id is None else photo_id
    row = {
        "id": queue_id,
        "photo_id": photo_id,
        "license": 4,
        "original_url": make_photo_url(photo_id),
    }
    return (
        row
        | {
            "owner": "1@Z",
            "owner_name": "Ann",
            "title": "Sea",
            "accessed": make_timestamp(),
        }
        | overrides
    )


def make_harvest_row(row_id, source, photo_id, **overrides):
    """Build a valid harvest table row."""
    return (
        make_catalog_row(0, photo_id) | {"row_id": row_id, "source": source} | overrides
    )


def make_task(task_id, kind="term", **overrides):
    """Build an unclaimed search task row."""
    return {
        "task_id": task_id,
        "kind": kind,
        "page_total": 0,
        "page_current": 1,
    } | overrides


def entry(photo_id, **overrides):
    """Build a valid search result entry."""
    details = {
        "license": "4",
        "url_o": make_photo_url(photo_id),
        "owner": "1@Z",
        "ownername": "Ann",
    }
    return {"id": str(photo_id), "title": "Sea"} | details | overrides


def make_search_page(seq, task_id, entries=(), number=1, total=1, **overrides):
    """Build a search page row with a well-formed JSON body."""
    body = json.dumps(
        {"photos": {"page": number, "pages": total, "photo": list(entries)}}
    )
    row = {
        "seq": seq,
        "task_id": task_id,
        "worker": "w",
        "fetched_at": make_timestamp(seq),
        "body": body,
    }
    return row | overrides


def make_fetch_attempt(seq, photo_id, content=JPEG, **overrides):
    """Build a row for an image fetch attempt."""
    row = {
        "seq": seq,
        "photo_id": photo_id,
        "original_url": make_photo_url(photo_id),
        "downloader": "d",
    }
    return row | {"fetched_at": make_timestamp(seq), "content": content} | overrides


def make_dump_line(photo_id, url, extra_fields=None):
    """Build a tab-separated dump line. ``extra_fields`` maps 1-based field numbers to values."""
    fields = {1: photo_id, 15: url} | (extra_fields or {})
    return "\t".join(str(fields.get(number, "")) for number in range(1, 24))


def error_line(time_of_day, host="h", stage="fetch", day="Mar 13", zone="UTC"):
    return (
        f"Sun {day} {time_of_day} {zone} 2016 - {host}: EXIT DUE TO ERROR:  - {stage}"
    )
