import csv
from pathlib import Path

import pytest

from shutterkeep.operators.attribution import MANIFEST_COLUMNS
from shutterkeep.plans import catalog, mirror
from shutterkeep.sources.batch_files import get_batch_folder_path
from shutterkeep.warehouse import Warehouse
from tests.support import (
    JPEG,
    Stop,
    make_timestamp,
    make_fetch_attempt,
    make_dump_line,
    error_line,
    snapshot_files,
    make_catalog_row,
    read_report_rows,
    collect_sorted_rows,
    inject_failure_before_write,
    make_photo_url,
)


def read_batch_urls(out_dir, offset):
    return (
        Path(get_batch_folder_path(out_dir, offset), "urls.txt")
        .read_text()
        .splitlines()
    )


def test_hold_open_batch_defers_partial_batch_until_full(spark, tables, out_dir):
    def enqueue_and_export(*ids):
        data_dir = tables(photos=[make_catalog_row(n) for n in ids])
        batches_df = mirror.vend_url_batches(
            spark, data_dir, out_dir, size=2, hold_open_batch=True
        )
        return collect_sorted_rows(batches_df, "id")

    assert enqueue_and_export(1, 2, 3) == [(1,), (2,)]
    assert enqueue_and_export(4) == [(3,), (4,)]


def test_manifests_round_trip_through_stdlib_csv_reader(spark, tables, out_dir):
    photos = [
        make_catalog_row(1, title=' a "b",\r\n<c> '),
        make_catalog_row(2, license=9, original_url="a\nb"),
    ]
    batches_df = mirror.vend_manifest_batches(spark, tables(photos=photos), out_dir)
    with Path(get_batch_folder_path(out_dir, 1), "metadata.csv").open(
        newline=""
    ) as manifest:
        header, *records = map(tuple, csv.reader(manifest))
    assert header == MANIFEST_COLUMNS
    assert records == collect_sorted_rows(batches_df.fillna(""), *MANIFEST_COLUMNS)
    assert read_batch_urls(out_dir, 1) == [make_photo_url(1001), "a%0Ab"]


def test_single_fetch_page_matches_same_page_of_full_plan(spark, tables, tmp_path):
    data_dir = tables(photos=[make_catalog_row(n * n) for n in range(5)])
    full_plan_df = mirror.fetch_script_plan(
        spark, data_dir, str(tmp_path / "whole"), page_rows=2
    )
    single_page_df = mirror.fetch_script_plan(
        spark, data_dir, str(tmp_path / "one"), page_rows=2, only_offset=2
    )
    assert collect_sorted_rows(single_page_df) == collect_sorted_rows(
        full_plan_df.filter("id IN (4, 9)")
    )
    [page_file] = snapshot_files(tmp_path / "one").items()
    assert page_file in snapshot_files(tmp_path / "whole").items()


def test_mirror_stores_latest_payloads_idempotently(spark, tables, out_dir):
    data_dir = tables(
        fetched_images=[
            make_fetch_attempt(1, 42, b"old"),
            make_fetch_attempt(2, 7, original_url=make_photo_url(42)),
            make_fetch_attempt(3, 42, None),
            make_fetch_attempt(4, 43, original_url="https://h/video/43_a.mp4"),
            make_fetch_attempt(5, 44, original_url="https://h/x.jpg"),
            make_fetch_attempt(6, 45, original_url="https://h/45_" + "a" * 253),
        ]
    )
    for _ in range(2):
        assert mirror.mirror_store_images(spark, data_dir, out_dir).count() == 1
        assert snapshot_files(f"{out_dir}/mirror") == {
            "0/0/0/0/0/0/0/0/0/4/2/42_a_o.jpg": JPEG
        }
    skipped_attempts = read_report_rows(out_dir, "skipped_attempts", "seq", "reason")
    assert skipped_attempts == [
        (3, "no_payload"),
        (4, "video"),
        (5, "no_photo_id"),
        (6, "name_too_long"),
    ]


@pytest.mark.parametrize("stop_at", ["photos", "downloads"])
def test_downloads_complete_exactly_once_despite_interruptions_and_failures(
    spark, tables, out_dir, stop_at
):
    data_dir = tables(
        photos=[make_catalog_row(n, n) for n in (1, 2, 3, 4)],
        downloads=[
            (1, "earlier", -1, make_timestamp()),
            (4, "earlier", 1, make_timestamp()),
        ],
        fetched_images=[
            make_fetch_attempt(1, 1),
            make_fetch_attempt(2, 2, b""),
            make_fetch_attempt(3, 3),
            make_fetch_attempt(4, 4),
        ],
    )
    store_dir = Path(out_dir, "store", *"000000000")
    store_dir.mkdir(parents=True)
    (store_dir / "3").write_bytes(b"in the way")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stop):
        inject_failure_before_write(patch, stop_at)
        mirror.ledger_download_run(spark, data_dir, out_dir)

    image_path = "/store/0/0/0/0/0/0/0/0/0/1/1_a_o.jpg"
    failed_rows = [(2, "d", 1, None), (3, "d", 2, None), (4, "earlier", 1, None)]
    for expected_path in (image_path, None):
        ledger_df = mirror.ledger_download_run(spark, data_dir, out_dir)
        assert collect_sorted_rows(ledger_df.drop("started")) == [
            (1, "earlier", 0, expected_path),
            *failed_rows,
        ]
    assert snapshot_files(store_dir) == {"1/1_a_o.jpg": JPEG, "3": b"in the way"}
    catalog_df = Warehouse(spark, data_dir, out_dir).read("photos")
    assert collect_sorted_rows(catalog_df, "id", "filepath") == [
        (1, image_path),
        (2, None),
        (3, None),
        (4, None),
    ]


def test_summarizes_error_logs_from_multiple_hosts(spark, tmp_path, out_dir):
    for host in ("a", "b"):
        (tmp_path / "logs" / host).mkdir(parents=True)
        lines = [
            error_line("10:00:09", host),
            error_line("10:00:01", host),
            f"{host} is full",
        ]
        (tmp_path / "logs" / host / "errors.log").write_text("\n".join(lines))
    summary_df = mirror.error_log_summary(spark, str(tmp_path / "logs"), out_dir)
    actual_df = summary_df.selectExpr(
        "host", "stage", "failures", "second(first_at)", "second(last_at)"
    )
    assert collect_sorted_rows(actual_df) == [
        ("a", "fetch", 2, 1, 9),
        ("b", "fetch", 2, 1, 9),
    ]
    assert read_report_rows(out_dir, "unparsed_error_lines", "line") == [
        ("a is full",),
        ("b is full",),
    ]


def test_gap_over_300_seconds_ends_crash_loop(spark, tables):
    failures = [
        ("10:10:00", "b"),
        ("10:00:00", "b"),
        ("10:05:00", "a"),
        ("10:15:01", "a"),
    ]
    lines = [
        (seq, "error", "/", error_line(time_of_day, stage=stage))
        for seq, (time_of_day, stage) in enumerate(failures)
    ]
    crash_loops_df = mirror.crash_loops(spark, tables(log_lines=lines))
    assert collect_sorted_rows(crash_loops_df, "failures", "main_stage") == [(3, "b")]


def test_imported_dump_is_exported_as_url_batches(spark, tmp_path, out_dir):
    dump_path = tmp_path / "dump.txt"
    dump_path.write_text(f"{make_dump_line(9, 'first')}\n{make_dump_line(3, 'second')}")
    catalog.dump_import(spark, str(dump_path), out_dir)
    mirror.vend_url_batches(spark, str(tmp_path), out_dir, dump_queue=True)
    assert read_batch_urls(f"{out_dir}/dump_queue", 1) == ["first", "second"]
    assert mirror.vend_url_batches(
        spark, str(tmp_path), out_dir, dump_queue=True
    ).isEmpty()
