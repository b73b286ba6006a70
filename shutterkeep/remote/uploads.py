"""Upload planned files and metadata to the archive."""

import json
import math
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import replace
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from shutterkeep.operators.uploads import DERIVE_HEADER, UploadOptions
from shutterkeep.plans.archive.uploads import get_journal_table, store_upload_plan
from shutterkeep.remote.client import Client, Request
from shutterkeep.shipping import map_rows, register_pickle_by_value
from shutterkeep.sources.files import FileTree
from shutterkeep.sources.folders import Folder
from shutterkeep.sources.journal import append_journal
from shutterkeep.warehouse import Warehouse

register_pickle_by_value(__name__)

UPLOAD_CLIENT = Client(attempts=5, retry_pause=120)
# With the default retry pause, 503 responses are retried for about a week.
MAX_BUSY_WAITS = 5_000
_RECEIPTS_FOLDER = "upload_receipts"
_JOURNALLED_MARKER = "_JOURNALLED"
_RECEIPT_FIELDS = {
    "folder": "string",
    "row_no": "int",
    "file": "string",
    "mtime": "bigint",
    "item": "string",
    "filename": "string",
}
_RESULT_SCHEMA = (
    "folder string, item string, request_no int, target string, content_length bigint, "
    "outcome string, http_status int"
)


def send_archive_uploads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    endpoint: str,
    authorization: str,
    files_root: str,
    client: Client = UPLOAD_CLIENT,
    busy_waits: int = MAX_BUSY_WAITS,
    requests_per_task: int = 200,
    uploads_per_receipt: int = 20,
    **options,
) -> DataFrame:
    """Build a plan like ``upload_plan``, execute it, and journal every uploaded file.

    Listed paths are resolved under ``files_root``. Items are uploaded in parallel, with each item's
    requests ordered by folder and row. Item creation headers are carried forward until a request
    succeeds, and a 503 response counts as a failed attempt only after ``busy_waits`` of them.

    Tasks checkpoint their progress in receipt files. An interrupted run's receipts are journalled
    before the next run builds its plan, so fewer than ``uploads_per_receipt`` uploads are repeated
    per running task.

    Returns each request's ``outcome``: ``sent`` or ``failed``.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    _journal_receipts(warehouse)
    plan = store_upload_plan(warehouse, UploadOptions(**options))
    retrying_client = replace(client, busy_waits=busy_waits)
    send = partial(
        _send_items,
        endpoint,
        authorization,
        Folder(spark, files_root).uri,
        retrying_client,
    )
    write_receipts = partial(
        _with_receipts, warehouse.new_folder(_RECEIPTS_FOLDER), uploads_per_receipt
    )

    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(plan.count() / requests_per_task),
    )
    sorted_plan = plan.repartition(num_partitions, "item").sortWithinPartitions(
        "item", "folder", "request_no"
    )
    outcomes = map_rows(
        sorted_plan, lambda rows: write_receipts(send(rows)), _RESULT_SCHEMA
    )
    results = warehouse.report("upload_results", outcomes)
    _journal_receipts(warehouse)
    return results


def _journal_receipts(warehouse: Warehouse) -> None:
    """Append the latest run's receipts to the journal, unless they are already journalled."""
    runs = Folder(warehouse.spark, f"{warehouse.root}/{_RECEIPTS_FOLDER}")
    latest_run = next(runs.numbers_newest_first(), None)
    if latest_run is not None and not runs.has(f"{latest_run}/{_JOURNALLED_MARKER}"):
        schema = ", ".join(map(" ".join, _RECEIPT_FIELDS.items()))
        receipts = warehouse.spark.read.schema(schema).json(f"{runs.uri}/{latest_run}")
        append_journal(get_journal_table(warehouse), receipts.distinct())
        runs.write_note(f"{latest_run}/{_JOURNALLED_MARKER}", "")


def _with_receipts(
    root_uri: str, per_receipt: int, outcomes: Iterable[dict]
) -> Iterator[dict]:
    receipts, lines = FileTree(root_uri), []

    def flush_receipt() -> None:
        receipts.write(f"/{uuid.uuid4().hex}.json", "\n".join(lines).encode())
        lines.clear()

    try:
        for row in outcomes:
            if row["outcome"] == "sent":
                lines.append(json.dumps({name: row[name] for name in _RECEIPT_FIELDS}))
            if len(lines) >= per_receipt:
                flush_receipt()
            yield row
    finally:
        if lines:
            flush_receipt()


def _send_items(
    endpoint: str,
    authorization: str,
    root_uri: str,
    client: Client,
    rows: Iterator[dict],
) -> Iterator[dict]:
    files = FileTree(root_uri)
    for _, requests in groupby(rows, itemgetter("item", "folder")):
        creation_headers = {}
        for row in requests:
            headers = {header["header"]: header["value"] for header in row["headers"]}
            if row["carries_metadata"]:
                creation_headers = {
                    name: headers[name] for name in headers.keys() - {DERIVE_HEADER}
                }
            headers |= creation_headers
            headers |= {
                "authorization": authorization,
                "content-length": str(row["content_length"]),
            }
            body = None if row["path"] is None else partial(files.chunks, row["path"])
            response = client.call(
                Request("PUT", endpoint + quote(row["target"]), headers, body)
            )
            if response.ok:
                creation_headers = {}
            outcome = "sent" if response.ok else "failed"
            yield {**row, "outcome": outcome, "http_status": response.status}
