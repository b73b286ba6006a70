"""Jobs that serve the download queue to clients in batches and audit the offset log."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shutterkeep.functions.columns import ceil_divide, floor_divide
from shutterkeep.functions.layout import numbered_path
from shutterkeep.operators.attribution import MANIFEST_COLUMNS, build_manifest
from shutterkeep.operators.batches import (
    BATCH_SIZE,
    FIRST_OFFSET,
    assign_batches,
    id_range_batch,
    latest_offset,
)
from shutterkeep.operators.intervals import (
    count_ids_in_ranges,
    join_intervals,
    missing_ids,
)
from shutterkeep.operators.keyed import get_max_value
from shutterkeep.operators.mirror import build_fetch_plan
from shutterkeep.operators.ordering import (
    assign_ids,
    limit_offset,
    lag_value,
    with_row_number,
    with_window_measures,
)
from shutterkeep.operators.skew import lookup_join
from shutterkeep.plans.loading import get_queue_table
from shutterkeep.scratch import materialize
from shutterkeep.sources.batch_files import batch_folder, write_batch_files
from shutterkeep.sources.files import collect_ordered_lines, write_text_files
from shutterkeep.sources.manifests import METADATA_FILE, URLS_FILE
from shutterkeep.sources.stored import StoredTable
from shutterkeep.sources.tables import SCHEMAS
from shutterkeep.sources.text_files import format_tsv_line
from shutterkeep.warehouse import Warehouse

FETCH_ROOT = "/fetch"
FETCH_PAGE_ROWS = 10_000
_FETCH_COLUMNS = ["original_url", "directory", "target"]
_MARK_SCHEMA = "log_id bigint, id bigint, start_offset bigint, end_offset bigint, position int, list_no int"


def vend_url_batches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    size: int = BATCH_SIZE,
    hold_open_batch: bool = False,
    dump_queue: bool = False,
) -> DataFrame:
    """Write one URL list per id range of the queue, starting at the download cursor.

    Given an offset, ``get_batch_folder_path`` locates its list and ``serve_batch`` reads its rows.
    The cursor advances only after all lists are written, so an interrupted run is safe to rerun.

    Late rows that fall in the last batch after it was served are written by the next run, as batch
    -1 in an additional list: list 2 is ``2/urls.txt`` in the batch's folder. With
    ``hold_open_batch``, the last range is deferred until all its ids exist. With ``dump_queue``,
    the queue created by ``dump_import`` is served instead of the catalog, using a separate cursor.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    if dump_queue:
        queue = get_queue_table(warehouse).read()
        root = f"{warehouse.root}/dump_queue"
        offsets = warehouse.table("queue_offsets", SCHEMAS["vend_offsets"])
        cursor = _OffsetCursor(
            offsets, warehouse.table("queue_marks", _MARK_SCHEMA), size
        )
    else:
        queue = warehouse.read("photos")
        root = warehouse.root
        cursor = _get_catalog_cursor(warehouse, size)
    batches = cursor.waiting(queue, hold_open_batch)
    cursor.move(batches, write_batch_files(batches, root, [URLS_FILE], _list_folder()))
    return batches.select(
        "id", "batch_id", "start_offset", "end_offset", "position", "original_url"
    )


def vend_manifest_batches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    size: int = BATCH_SIZE,
    hold_open_batch: bool = False,
) -> DataFrame:
    """Write batches like ``vend_url_batches``, with a CSV manifest next to each URL list.

    The manifest has attribution for every photo, so a client can upload directly to the archive.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    cursor = _get_catalog_cursor(warehouse, size)
    # Manifest rows are several times wider than catalog rows, so build them after the shuffle.
    batches = build_manifest(cursor.waiting(warehouse.read("photos"), hold_open_batch))
    filenames = [METADATA_FILE, URLS_FILE]
    cursor.move(
        batches, write_batch_files(batches, warehouse.root, filenames, _list_folder())
    )
    return batches.select("id", "batch_id", *MANIFEST_COLUMNS, "original_url")


class _OffsetCursor:
    """A cursor backed by the offset log and high-water marks of the last row served per offset.

    Each mark references its log row and is written before it. A mark is therefore ignored if a run
    is interrupted between the two writes or the cursor is moved manually.
    """

    def __init__(self, offsets: StoredTable, marks: StoredTable, size: int):
        self._offsets = offsets
        self._marks = marks
        self._size = size
        self._log_id, self._start = latest_offset(offsets.read())
        is_current = (F.col("log_id") == self._log_id) & (
            F.col("end_offset") == self._start
        )
        self._mark = marks.read().filter(is_current).orderBy(F.desc("id")).first()

    def waiting(self, queue: DataFrame, hold_open_batch: bool) -> DataFrame:
        """Return the rows not yet served, with their batch, ``position`` and ``list_no``."""
        start = self._start
        size = self._size
        mark = self._mark
        pending = queue.filter(F.col("id") >= start)
        if hold_open_batch:
            num_closed_batches = (get_max_value(pending, "id") + 1 - start) // size
            pending = pending.filter(F.col("id") < start + num_closed_batches * size)
        batches = assign_batches(pending, size, start).withColumn("list_no", F.lit(1))
        if mark is None:
            return batches
        late_rows = queue.filter((F.col("id") > mark["id"]) & (F.col("id") < start))
        position = F.col("position") + mark["position"]
        list_no = F.lit(mark["list_no"] + 1)
        late_batch = assign_batches(late_rows, start - mark["start_offset"], start)
        return late_batch.withColumns(
            {"position": position, "list_no": list_no}
        ).unionByName(batches)

    def move(self, batches: DataFrame, written: DataFrame) -> None:
        """Record the high-water mark, then log the end offset of every new batch in order."""
        last_batch_id = written.agg(F.max("batch_id")).first()[0]
        if last_batch_id is None:
            return
        last_row = (
            batches.filter(F.col("batch_id") == last_batch_id)
            .orderBy(F.desc("id"))
            .limit(1)
        )
        self._marks.append(
            last_row.withColumn("log_id", F.lit(self._log_id + last_batch_id + 1))
        )
        steps = (
            written.select((F.col("batch_id") + 1).alias("step"))
            .filter("step > 0")
            .distinct()
        )
        self._offsets.append(
            steps.select(
                (F.col("step") + self._log_id).alias("id"),
                (F.col("step") * self._size + self._start).alias("ids_offset"),
            )
        )


def _get_catalog_cursor(warehouse: Warehouse, size: int) -> _OffsetCursor:
    return _OffsetCursor(
        warehouse.maintained("vend_offsets"),
        warehouse.table("vend_marks", _MARK_SCHEMA),
        size,
    )


def _list_folder() -> Column:
    return F.concat_ws("/", batch_folder(), F.nullif(F.col("list_no"), F.lit(1)))


def serve_batch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    offset: int | None = None,
    size: int = BATCH_SIZE,
) -> DataFrame:
    """Read the batch that starts at ``offset`` (default: the cursor) without advancing the cursor.

    Only that id range of the queue is scanned. An empty range returns an empty DataFrame.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    if offset is None:
        _, offset = latest_offset(warehouse.read("vend_offsets"))
    batch = assign_batches(
        id_range_batch(warehouse.read("photos"), offset, size), size, offset
    )
    return batch.select("id", "start_offset", "position", "photo_id", "original_url")


def replay_vended_batches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    size: int = BATCH_SIZE,
) -> DataFrame:
    """Replay the batch at every logged offset, for clients that lost their URL lists.

    The lists are written to a new folder under ``replays``, named by ``log_id``; use
    ``serve_batch`` to read a single batch. ``delivery_no`` counts how often an id has been served.
    Requests for an empty range go to the ``empty_requests`` report. The offset log is not modified.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    requests = warehouse.read("vend_offsets").toDF("log_id", "start_offset")
    # An offset may be logged many times, so deduplicate the ranges and build each batch once.
    last_id = F.coalesce(F.try_add("start_offset", F.lit(size - 1)), F.lit(2**63 - 1))
    ranges = requests.select("start_offset", last_id.alias("last_id")).distinct()
    photos = warehouse.read("photos").select("id", "photo_id", "original_url")
    position = F.row_number().over(Window.partitionBy("start_offset").orderBy("id"))
    batches = join_intervals(photos, "id", ranges, "start_offset", "last_id")
    batches = materialize(batches.withColumn("position", position))
    served = materialize(lookup_join(requests, batches, ["start_offset"], "inner"))

    folder = F.concat(F.lit("/"), numbered_path("log_id"))
    url_lists = served.withColumn("batch_id", F.col("log_id"))
    write_batch_files(url_lists, warehouse.new_folder("replays"), [URLS_FILE], folder)
    warehouse.report(
        "empty_requests", lookup_join(requests, batches, ["start_offset"], "left_anti")
    )
    return with_row_number(served, ["id"], ["log_id"], "delivery_no").select(
        "log_id",
        "id",
        "start_offset",
        "position",
        "photo_id",
        "original_url",
        "delivery_no",
    )


def fetch_plan_page(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    offset: int = 0,
    root: str = FETCH_ROOT,
    page_rows: int = FETCH_PAGE_ROWS,
) -> DataFrame:
    """Build and write only the page of ``fetch_script_plan`` that starts at row ``offset``."""
    return fetch_script_plan(
        spark, data_dir, out_dir, root=root, page_rows=page_rows, only_offset=offset
    )


def fetch_script_plan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    root: str = FETCH_ROOT,
    page_rows: int = FETCH_PAGE_ROWS,
    only_offset: int | None = None,
) -> DataFrame:
    """Plan each photo's download path, in fixed-size pages for clients that don't use a ledger.

    Every page, or only the one at ``only_offset``, is written under ``fetch_plan`` as a TSV file
    named after its offset.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    photos = warehouse.read("photos").select("id", "photo_id", "original_url")
    if only_offset is None:
        ranked = assign_ids(photos, ["id"], "rank", start=0)
        paged = ranked.withColumn(
            "page_offset", F.col("rank") - F.col("rank") % page_rows
        )
    else:
        page = limit_offset(photos, ["id"], only_offset, page_rows)
        paged = page.withColumn("page_offset", F.lit(only_offset).cast("bigint"))
    plan = build_fetch_plan(paged, root).select("id", "page_offset", *_FETCH_COLUMNS)

    pages = plan.groupBy("page_offset").agg(
        collect_ordered_lines("id", format_tsv_line(_FETCH_COLUMNS)).alias("lines")
    )
    path = F.concat(F.lit("/fetch_plan/"), numbered_path("page_offset"), F.lit(".tsv"))
    write_text_files(pages.withColumn("path", path), warehouse.root)
    return plan


def offset_log_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    size: int = BATCH_SIZE,
) -> DataFrame:
    """Find offset log entries where the download cursor did not advance by exactly one batch.

    Each ``repeat``, ``rewind``, ``skip`` or ``overlap`` event includes the id range that was served
    twice or skipped, and the number of ``queue_rows`` in that range.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    transitions = with_window_measures(
        warehouse.read("vend_offsets"),
        [],
        ["id"],
        previous_offset=lag_value("ids_offset"),
    )
    current = F.col("ids_offset")
    previous = F.col("previous_offset")
    event = (
        F.when(current == previous, "repeat")
        .when(current < previous, "rewind")
        .when(current - size > previous, "skip")
        .otherwise("overlap")
    )
    anomalies = transitions.filter(current - size != previous).withColumns(
        {
            "event": event,
            "range_start": F.when(current < previous, current).otherwise(
                F.least(previous, current - size)
            ),
            "range_end": F.greatest(previous, current - size),
        }
    )
    return count_ids_in_ranges(
        anomalies,
        "range_start",
        "range_end",
        warehouse.read("photos"),
        "id",
        "queue_rows",
    )


def queue_id_gaps(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    size: int = BATCH_SIZE,
) -> DataFrame:
    """Find gaps in the queue's ids and count the ``empty_batches`` each one causes.

    A client that receives an empty batch assumes it has reached the end of the queue.
    """
    gaps = missing_ids(Warehouse(spark, data_dir, out_dir).read("photos"), "id")
    start = F.col("gap_start")
    stop = F.col("gap_end") + 1
    first_batch = ceil_divide(start - FIRST_OFFSET, size)
    num_empty_batches = floor_divide(stop - FIRST_OFFSET, size) - first_batch
    return gaps.withColumns(
        {
            "missing_ids": stop - start,
            "empty_batches": F.greatest(num_empty_batches, F.lit(0)),
        }
    )
