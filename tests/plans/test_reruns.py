"""Tests for jobs that are rerun or chained against the same output directory."""

import csv
import json
import re
from pathlib import Path

import pytest

from shutterkeep import remote, streaming
from shutterkeep.operators import payloads
from shutterkeep.plans import archive, catalog, harvest, mirror
from shutterkeep.remote.client import Client, Response
from shutterkeep.sources.batch_files import get_batch_folder_path
from shutterkeep.warehouse import Warehouse
from tests.support import (
    JPEG,
    Stop,
    append_table_file,
    make_fetch_attempt,
    make_dump_line,
    entry,
    snapshot_files,
    make_harvest_row,
    make_mirror_location,
    make_search_page,
    make_catalog_row,
    read_report_rows,
    collect_sorted_rows,
    inject_failure_before_write,
    corrupt_file,
    make_task,
)

CC_BY_URL = "https://licenses.example.org/by/2.0/"


@pytest.mark.parametrize(
    "vend", [mirror.vend_url_batches, mirror.vend_manifest_batches]
)
def test_late_arrivals_to_exported_batch_are_exported_exactly_once(
    spark, tables, out_dir, vend
):
    def harvest_and_export(photo_ids, inject_failure=False):
        search_page = make_search_page(
            photo_ids[0], 1, [entry(n, url_o=f"u{n}") for n in photo_ids]
        )
        harvest.harvest_term_pages(spark, tables(search_pages=[search_page]), out_dir)
        if inject_failure:
            with pytest.MonkeyPatch.context() as patch, pytest.raises(Stop):
                inject_failure_before_write(patch, "vend_offsets")
                vend(spark, data_dir, out_dir)
        return [n for (n,) in collect_sorted_rows(vend(spark, data_dir, out_dir), "id")]

    data_dir = tables(
        photos=[make_catalog_row(1, 1, original_url="u1")], search_tasks=[make_task(1)]
    )
    assert collect_sorted_rows(vend(spark, data_dir, out_dir), "id") == [(1,)]
    assert harvest_and_export(range(2, 4)) == [2, 3]
    assert harvest_and_export(range(4, 206), inject_failure=True) == list(range(4, 206))
    assert vend(spark, data_dir, out_dir).isEmpty()
    url_files = Path(out_dir, "batches").rglob("urls.txt")
    assert sorted(
        url for file in url_files for url in file.read_text().split()
    ) == sorted(f"u{n}" for n in range(1, 206))
    assert (
        Path(get_batch_folder_path(out_dir, 1), "2", "urls.txt").read_text()
        == "u2\nu3\n"
    )


def test_new_dump_lines_are_enqueued_incrementally(spark, tables, out_dir):
    for line_no in (1, 2):
        data_dir = tables(
            dump_lines=[(line_no, "part", make_dump_line(line_no * 10, "u"))]
        )
        queue_df = catalog.queue_merge_catalog(spark, data_dir, out_dir)
    assert collect_sorted_rows(queue_df, "id", "photo_id") == [(1, 10), (2, 20)]


def test_all_sources_are_enqueued_once_and_new_rows_are_appended(
    spark, tables, out_dir
):
    data_dir = tables(
        photos=[make_catalog_row(7, 1)],
        search_pages=[make_search_page(1, 1, [entry(2)])],
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stop):
        inject_failure_before_write(patch, "photos")
        catalog.enqueue_all_sources(spark, data_dir, out_dir)
    for row_id in (3, 4):
        tables(source_photos=[make_harvest_row(row_id, "by_date", str(row_id))])
        queue_df = catalog.enqueue_all_sources(spark, data_dir, out_dir)
    assert collect_sorted_rows(queue_df, "id", "photo_id", "origin") == [
        (7, 1, "catalog"),
        (8, 3, "by_date"),
        (9, 2, "search"),
        (10, 4, "by_date"),
    ]
    assert mirror.pending_downloads(spark, data_dir, out_dir).count() == 4


def test_manifest_includes_dump_and_streamed_photos(spark, tmp_path, out_dir):
    data_dir = str(tmp_path / "data")
    dump_path = tmp_path / "dump.txt"
    dump_path.write_text(
        make_dump_line(5, "https://h/5_a.jpg", {7: "From+the+dump", 17: CC_BY_URL})
        + "\nnoise"
    )
    append_table_file(
        data_dir, "search_pages", [make_search_page(1, 1, [entry(5), entry(6)])]
    )
    append_table_file(data_dir, "fetched_images", [])

    queued_df = streaming.sources_to_manifests(
        spark, data_dir, out_dir, dump_dir=str(dump_path)
    )
    assert collect_sorted_rows(queued_df, "id", "origin", "status") == [
        (1, "dump", None),
        (2, "search", None),
    ]
    stub_client = Client(lambda _: Response(200, JPEG))
    remote.fetch_remote_images(
        spark, data_dir, f"{out_dir}/cold_start", client=stub_client
    )
    stored_df = streaming.sources_to_manifests(
        spark, data_dir, out_dir, dump_dir=str(dump_path)
    )
    assert collect_sorted_rows(stored_df, "id", "status") == [(1, 0), (2, 0)]
    with Path(
        get_batch_folder_path(f"{out_dir}/manifests", 1), "metadata.csv"
    ).open() as manifest:
        rows = list(csv.DictReader(manifest))
    assert [row["title"] for row in rows] == ["From the dump", "Sea"]
    assert all(Path(out_dir + row["file"]).read_bytes() == JPEG for row in rows)


def test_folder_names_are_preserved_through_export_collect_and_split(
    spark, tables, tmp_path, out_dir
):
    folders = ["/../up", "/stage/run.1 é"]
    lines = [(n, "journal", name, "U a 1 x a") for n, name in enumerate(folders)]
    archive.export_journals(spark, tables(log_lines=lines), out_dir)
    exported_dir = f"{out_dir}/journals/0000000001"
    collected_dir = str(tmp_path / "collected")
    archive.collect_work_folders(spark, exported_dir, collected_dir)
    entries_df = archive.journal_latest(spark, exported_dir, collected_dir)
    assert collect_sorted_rows(entries_df, "folder") == [(name,) for name in folders]

    Path(exported_dir, "stage/run.1 é/tasks.csv").write_text(
        "item,file\nx,a,https://h/a\n"
    )
    archive.split_task_files(spark, exported_dir, collected_dir)
    assert (
        snapshot_files(f"{collected_dir}/split")["stage/run.1 é/urls.txt"]
        == b"https://h/a\n"
    )


def test_reseeding_returns_current_cursors_with_unique_ids(spark, tables, out_dir):
    harvest.seed_slice_tasks(spark, tables(), out_dir, start=10, stop=20, stride=10)
    running_task = make_task(
        1, "slice", start_date=10, end_date=19, worker="w", page_total=3, page_current=2
    )
    data_dir = tables(search_tasks=[running_task])
    seeded_df = harvest.seed_slice_tasks(
        spark, data_dir, out_dir, start=0, stop=20, stride=10
    )
    assert collect_sorted_rows(seeded_df) == [
        (1, 10, 19, "w", 3, 2, False),
        (2, 0, 9, None, 0, 1, True),
    ]


@pytest.mark.parametrize(
    "job",
    [
        mirror.mirror_store_images,
        mirror.ledger_download_run,
        archive.archive_client_run,
    ],
)
def test_payloads_are_never_sorted_shuffled_or_reread(
    stressed, tables, out_dir, monkeypatch, job
):
    plans = []
    original_write_files = payloads.write_files

    def recording_write(files_df, root):
        plans.append(files_df._jdf.queryExecution().executedPlan().toString())
        return original_write_files(files_df, root)

    monkeypatch.setattr(payloads, "write_files", recording_write)
    monkeypatch.setattr(payloads, "MAX_BROADCAST_KEYS", 2)
    data_dir = tables(
        photos=[make_catalog_row(n, n) for n in (1, 2, 3)],
        fetched_images=[
            make_fetch_attempt(0, 1, b"old"),
            *(make_fetch_attempt(n, n) for n in (1, 2, 3, 3)),
        ],
    )
    first_run_rows = collect_sorted_rows(job(stressed, data_dir, out_dir))
    assert len(plans) == 2
    assert not any(re.search(r"Sort|Aggregate|\bExchange", plan) for plan in plans)
    images = list(Path(out_dir).rglob("*.jpg"))
    assert [image.read_bytes() for image in images] == [JPEG] * 3

    corrupted_contents = list(map(corrupt_file, images))
    rerun_rows = collect_sorted_rows(job(stressed, data_dir, out_dir))
    assert [image.read_bytes() for image in images] == corrupted_contents
    if job is mirror.mirror_store_images:
        assert rerun_rows == first_run_rows
        images[0].write_bytes(b"cut")
        assert collect_sorted_rows(job(stressed, data_dir, out_dir)) == first_run_rows
        assert images[0].read_bytes() == JPEG


def test_backfill_requests_use_configured_manifest_name(spark, tables, out_dir):
    data_dir = tables(
        photos=[make_catalog_row(1, 1)],
        file_listing=[(make_mirror_location(1), 9, 5), (make_mirror_location(2), 9, 5)],
        archive_items=[("open-0001-1", '{"note": "kept"}', None)],
    )
    archive.archive_from_mirror(spark, data_dir, out_dir, manifest_name="old.csv")
    assert list(snapshot_files(f"{out_dir}/backfill")) == [
        "0000000001/0/000/000/000/old.csv"
    ]
    [request] = (
        Warehouse(spark, data_dir, out_dir).stored("backfill_requests").collect()
    )
    assert (request["path"], request["target"]) == (
        make_mirror_location(1),
        "/open-0001-1/1_a_o.jpg",
    )
    assert {("x-archive-meta-note", "kept"), ("x-archive-meta-creator", "Ann")} < {
        *map(tuple, request["headers"])
    }
    assert read_report_rows(out_dir, "mirror_files_left_out", "reason") == [
        ("not_catalogued",)
    ]


def test_credit_correction_preserves_other_metadata(spark, tables, out_dir):
    current_metadata = {"title": "Sea", "creator": "Ann", "licenseurl": CC_BY_URL}
    stale_metadata = current_metadata | {
        "creator": "Old",
        "subject": ["a", "", "a"],
        "identifier": "x",
    }
    data_dir = tables(
        photos=[
            make_catalog_row(1, 1, title=""),
            make_catalog_row(2, 2),
            make_catalog_row(3, 3, license=0),
            make_catalog_row(4, 4),
        ],
        archive_items=[
            (f"open-0001-{n}", json.dumps(metadata), None)
            for n, metadata in enumerate(
                [stale_metadata, current_metadata, stale_metadata, None], 1
            )
        ],
    )
    corrected_df = archive.correct_archive_credits(spark, data_dir, out_dir)
    assert collect_sorted_rows(
        corrected_df.filter("name != 'description'"), "name", "position", "value"
    ) == [
        ("creator", 1, "Ann"),
        ("licenseurl", 1, CC_BY_URL),
        *(("subject", n, value) for n, value in enumerate(["a", "", "a"], 1)),
        ("title", 1, "Sea"),
    ]
    [request] = Warehouse(spark, data_dir, out_dir).stored("credit_requests").collect()
    headers = dict(request["headers"])
    assert (request["target"], request["content_length"]) == ("/open-0001-1", 0)
    assert headers["x-archive-ignore-preexisting-bucket"] == "1"
    assert headers["x-archive-queue-derive"] == "0"
    assert read_report_rows(out_dir, "credits_left_alone", "reason") == [
        ("lookup_failed",),
        ("unlicensed",),
    ]
