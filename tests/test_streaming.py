"""Test that streams match the batch result regardless of micro-batching, failures and replays."""

from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.errors import StreamingQueryException

from shutterkeep import streaming
from shutterkeep.operators.tasks import HARVEST_START
from shutterkeep.scratch import get_shared_folder
from shutterkeep.sources.batch_files import get_batch_folder_path
from shutterkeep.sources.stored import StoredTable
from shutterkeep.specs import load_sql_specs
from shutterkeep.warehouse import Warehouse
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    Stop,
    append_table_file,
    assert_same_rows,
    make_timestamp,
    make_fetch_attempt,
    entry,
    error_line,
    make_search_page,
    make_catalog_row,
    collect_sorted_rows,
    run_duckdb_query,
    inject_failure_before_write,
)

EDGE_CASE_TABLES = generate_edge_case_tables(seed=2)
# Job name -> (table whose write is followed by an injected failure, source tables). Each source
# table maps to the index of the column that determines its arrival order, or None if unsorted.
STREAMS = {
    "stream_ingest_pages": ("ingested_photos", {"search_pages": 0}),
    "stream_task_cursors": ("task_cursors", {"search_pages": None}),
    "stream_slice_counts": ("slice_counts", {"photos": None}),
    "stream_ledger_upsert": ("live_ledger", {"fetched_images": None}),
    "stream_stalled_downloads": (
        "download_verdicts",
        {"downloads": 3, "fetched_images": 4},
    ),
    "stream_error_alerts": ("error_alerts", {"log_lines": None}),
    "stream_upload_progress": ("seen_journal_lines", {"log_lines": None}),
    "stream_enqueue_pages": ("photos", {"search_pages": 0}),
}


def append_input_batches(data_dir, sources, quarters):
    for table, sort_index in sources.items():
        rows = (
            EDGE_CASE_TABLES[table]
            if sort_index is None
            else sorted(EDGE_CASE_TABLES[table], key=lambda row: row[sort_index])
        )
        for quarter in quarters:
            append_table_file(
                data_dir,
                table,
                rows[quarter * len(rows) // 4 : (quarter + 1) * len(rows) // 4],
            )


def inject_failure_after_write(patch, table_name):
    original_write = StoredTable._write

    def failing_write(table, rows, kind):
        result = original_write(table, rows, kind)
        if table.uri.endswith(f"/{table_name}"):
            raise Stop(table_name)
        return result

    patch.setattr(StoredTable, "_write", failing_write)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_sql_spec_after_replay(stressed, tables, out_dir, name):
    fail_after_table, sources = STREAMS[name]
    job = getattr(streaming, name)
    data_dir = tables(
        **{
            table: rows
            for table, rows in EDGE_CASE_TABLES.items()
            if table not in sources
        }
    )
    final_job_name = name.replace("stream_stalled", "settle_stalled")

    append_input_batches(data_dir, sources, [0])
    job(stressed, data_dir, out_dir)
    append_input_batches(data_dir, sources, [1])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        inject_failure_after_write(patch, fail_after_table)
        job(stressed, data_dir, out_dir)
    append_input_batches(data_dir, sources, [2, 3])
    result_df = getattr(streaming, final_job_name)(
        stressed, data_dir, out_dir, files_per_batch=1
    )

    assert_same_rows(
        result_df.toArrow(),
        run_duckdb_query(data_dir, load_sql_specs()[final_job_name]),
    )


def test_late_batch_rows_are_written_to_additional_url_list(spark, tables, out_dir):
    def enqueue_photos(*ids):
        return tables(
            photos=[
                make_catalog_row(n, original_url="video" if n == 2 else f"u{n}")
                for n in ids
            ]
        )

    streaming.stream_vend_batches(spark, enqueue_photos(1, 2, 3), out_dir)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_failure_before_write(patch, "handed_out")
        streaming.stream_vend_batches(spark, enqueue_photos(200, 201), out_dir)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_failure_after_write(patch, "handed_out")
        streaming.stream_vend_batches(spark, enqueue_photos(), out_dir)
    dispatched_df = streaming.stream_vend_batches(spark, enqueue_photos(400), out_dir)

    assert collect_sorted_rows(
        dispatched_df, "id", "batch_id", "position", "list_no"
    ) == [
        (1, 0, 1, 1),
        (3, 0, 2, 1),
        (200, 0, 3, 2),
        (201, 1, 1, 1),
        (400, 1, 2, 2),
    ]
    url_files = sorted(Path(get_batch_folder_path(out_dir, 1)).glob("*/urls.txt"))
    assert [file.read_text() for file in url_files] == ["u1\nu3\n", "u200\n"]


def test_download_is_marked_stalled_only_after_deadline(spark, tables, out_dir):
    def ingest_and_collect_statuses(**new_rows):
        result_df = streaming.stream_stalled_downloads(
            spark, tables(**new_rows), out_dir
        )
        return collect_sorted_rows(result_df, "photo_id", "stalled")

    running_downloads = [(1, "d", -1, make_timestamp()), (2, "d", -1, make_timestamp())]
    assert ingest_and_collect_statuses(
        downloads=running_downloads, fetched_images=[make_fetch_attempt(600, 1)]
    ) == [(1, False)]
    statuses = ingest_and_collect_statuses(
        downloads=[(3, "d", -1, make_timestamp(5000))],
        fetched_images=[make_fetch_attempt(5000, 2)],
    )
    assert statuses == [(1, False), (2, True)]


def test_fetches_between_runs_are_matched_and_late_fetches_are_stored_separately(
    spark, tables, out_dir
):
    def ingest_and_collect_statuses(**new_rows):
        result_df = streaming.stream_stalled_downloads(
            spark, tables(**new_rows), out_dir
        )
        return collect_sorted_rows(result_df, "photo_id", "stalled")

    assert (
        ingest_and_collect_statuses(
            downloads=[(1, "d", -1, make_timestamp()), (2, "d", -1, make_timestamp())]
        )
        == []
    )
    fetch_attempts = [
        make_fetch_attempt(5, 1),
        make_fetch_attempt(6, 3),
        make_fetch_attempt(9000, 9),
    ]
    assert ingest_and_collect_statuses(fetched_images=fetch_attempts) == [
        (1, False),
        (2, True),
    ]
    statuses = ingest_and_collect_statuses(
        downloads=[(3, "d", -1, make_timestamp())],
        fetched_images=[make_fetch_attempt(7, 2)],
    )
    assert statuses == [(1, False), (2, True), (3, False)]
    assert collect_sorted_rows(
        Warehouse(spark, "", out_dir).stored("late_answers"), "photo_id"
    ) == [(2,)]


def test_micro_batches_are_compacted_and_leave_no_scratch_files(
    spark, tables, out_dir, monkeypatch
):
    monkeypatch.setattr("shutterkeep.sources.stored.LOADS_PER_MERGE", 3)
    for seq in range(9):
        data_dir = tables(
            search_pages=[make_search_page(seq, 1, [entry(seq), entry(0)])]
        )
    scratch_dir = Path(urlsplit(get_shared_folder(spark)).path)
    paths_before = set(scratch_dir.iterdir())
    ingested_df = streaming.stream_ingest_pages(
        spark, data_dir, out_dir, files_per_batch=1
    )
    assert collect_sorted_rows(ingested_df, "photo_id", "queue_id") == [
        (n, n + 1) for n in range(9)
    ]
    assert len({Path(file).parent for file in ingested_df.inputFiles()}) == 2
    assert set(scratch_dir.iterdir()) == paths_before


def test_state_store_uses_requested_partition_count(spark, tables, out_dir):
    data_dir = tables(photos=[make_catalog_row(1, uploaded_at=HARVEST_START)])
    streaming.stream_slice_counts(spark, data_dir, out_dir, state_partitions=3)
    assert len(list(Path(out_dir, "streams/slice_counts/state/0").glob("[0-9]*"))) == 3


def test_watermark_closes_old_slices(spark, tables, out_dir):
    for queue_id, days in enumerate([0, 9, 0]):
        data_dir = tables(
            photos=[
                make_catalog_row(queue_id, uploaded_at=HARVEST_START + days * 86_400)
            ]
        )
        counts_df = streaming.stream_slice_counts(
            spark, data_dir, out_dir, lateness="1 day"
        )
    assert collect_sorted_rows(counts_df, "photos") == [(1,), (1,)]


def test_watermark_closes_old_alert_windows(spark, tables, out_dir):
    for seq, day in enumerate(["Mar 13", "Mar 20", "Mar 13"]):
        data_dir = tables(
            log_lines=[(seq, "error", "/", error_line("10:00:00", day=day))]
        )
        alerts_df = streaming.stream_error_alerts(
            spark, data_dir, out_dir, min_failures=1, lateness="1 day"
        )
    assert collect_sorted_rows(alerts_df, "failures") == [(1,)] * 4


def test_streams_leave_session_config_unchanged(spark, empty_dir):
    conf_before = spark.conf.getAll
    streaming.stream_error_alerts(spark, empty_dir)
    assert spark.conf.getAll == conf_before
