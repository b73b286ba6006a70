"""End-to-end cold start tests: output for malformed input and the number of input scans."""

import csv
import json
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameWriter

from shutterkeep import streaming
from shutterkeep.sources import stored
from shutterkeep.sources.batch_files import get_batch_folder_path
from shutterkeep.warehouse import Warehouse
from tests.support import (
    Stop,
    make_fetch_attempt,
    make_dump_line,
    entry,
    snapshot_files,
    make_search_page,
    read_report_rows,
    collect_sorted_rows,
    inject_failure_before_write,
    make_photo_url,
    write_tables,
)

CC_BY_URL = "https://licenses.example.org/by/2.0/"
# The malformed lines, pages and fetch attempts are synthetic test data.
LINES = [
    make_dump_line(9, make_photo_url(9), {7: "First", 17: CC_BY_URL}),
    "",
    make_dump_line("009", make_photo_url(9), {7: "Repeat", 17: CC_BY_URL}),
    make_dump_line("", make_photo_url(0), {17: CC_BY_URL}),
    make_dump_line(4, make_photo_url(4)),
    make_dump_line(2, "", {17: CC_BY_URL}),
]
RESULTS = make_search_page(
    1, 1, [entry(9), entry(4), entry(0, id=None), entry(7, title=None), entry(4)]
)
PAGES = [
    RESULTS,
    RESULTS,
    make_search_page(2, 1, body=None),
    make_search_page(3, 1),
    make_search_page(4, 1, [entry(5), entry(6)]),
]
ATTEMPTS = [
    make_fetch_attempt(1, 9, None),
    make_fetch_attempt(2, 9),
    make_fetch_attempt(2, 9),
    make_fetch_attempt(3, 2),
    make_fetch_attempt(4, 4),
    make_fetch_attempt(5, 5, b""),
    make_fetch_attempt(6, None),
]


@pytest.fixture(scope="module")
def harvest(stressed, tmp_path_factory):
    """Run the pipeline once from a cold start and capture every DataFrame written as a table."""
    base_dir = tmp_path_factory.mktemp("harvest")
    data_dir = write_tables(
        base_dir / "data", search_pages=PAGES, fetched_images=ATTEMPTS
    )
    dump_path = base_dir / "dump.txt"
    out_dir = str(base_dir / "out")
    dump_path.write_text("\n".join(LINES))
    written_dfs = []
    original_write = DataFrameWriter.parquet
    key_ranges_spy = Mock(wraps=stored.key_ranges)

    def run_pipeline():
        return streaming.sources_to_manifests(
            stressed, data_dir, out_dir, dump_dir=str(dump_path)
        )

    def recording_write(writer, path):
        written_dfs.append(writer._df)
        original_write(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", recording_write)
        patch.setattr(stored, "key_ranges", key_ranges_spy)
        photos_df = run_pipeline()
    return SimpleNamespace(
        photos=photos_df,
        out_dir=out_dir,
        written=written_dfs,
        key_ranges=key_ranges_spy,
        run_again=run_pipeline,
    )


def test_dump_is_read_once(harvest):
    input_files = [file for df in harvest.written for file in df.inputFiles()]
    assert sum(file.endswith("/dump.txt") for file in input_files) == 1


def test_candidates_are_not_materialized_before_numbering(harvest):
    candidate_dfs = [
        df for df in harvest.written if {"origin", "place"} <= set(df.columns)
    ]
    assert ["_slot" in df.columns for df in candidate_dfs] == [True, True]


def test_key_ranges_are_computed_only_for_non_empty_catalog(harvest):
    assert harvest.key_ranges.call_count == 1


def test_table_writes_do_not_scan_photo_origins(harvest):
    input_files = [file for df in harvest.written for file in df.inputFiles()]
    assert not any("/photo_origins/" in file for file in input_files)


def test_result_scans_only_catalog_origins_and_ledger(harvest):
    table_names = {Path(file).parents[1].name for file in harvest.photos.inputFiles()}
    assert table_names == {"photos", "photo_origins", "downloads"}


def test_uninterrupted_run_reads_origins_without_aggregation(harvest, capsys):
    harvest.photos.explain()
    assert "Aggregate" not in capsys.readouterr().out


def test_stale_origins_from_interrupted_run_are_replaced(
    spark, tables, tmp_path, out_dir
):
    data_dir = tables(search_pages=[make_search_page(1, 1, [entry(5)])])
    dump_path = tmp_path / "dump.txt"
    lines = [make_dump_line(n, make_photo_url(n), {17: CC_BY_URL}) for n in (1, 2, 3)]
    dump_path.write_text("\n".join(lines))
    warehouse = Warehouse(spark, data_dir, f"{out_dir}/cold_start")
    warehouse.publish("photos", warehouse.given("photos"))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stop):
        inject_failure_before_write(patch, "photos")
        streaming.sources_to_manifests(
            spark, data_dir, out_dir, dump_dir=str(dump_path)
        )
    dump_path.write_text(lines[0])
    photos_df = streaming.sources_to_manifests(
        spark, data_dir, out_dir, dump_dir=str(dump_path)
    )
    assert collect_sorted_rows(photos_df, "id", "photo_id", "origin") == [
        (1, 1, "dump"),
        (2, 5, "search"),
    ]


def test_enqueues_first_valid_row_per_photo(harvest):
    assert collect_sorted_rows(
        harvest.photos, "id", "photo_id", "origin", "title", "status", "item"
    ) == [
        (1, 9, "dump", "First", 0, "open-0002-9"),
        (2, 2, "dump", "", 2, None),
        (3, 4, "search", "Sea", 0, "open-0002-4"),
        (4, 5, "search", "Sea", 1, None),
        (5, 6, "search", "Sea", None, None),
    ]


def test_reports_rejected_lines_pages_and_entries(harvest):
    rejected_lines = read_report_rows(
        f"{harvest.out_dir}/cold_start", "unusable_lines", "reason", "place"
    )
    locations = [
        (reason, json.loads(location)["line_no"]) for reason, location in rejected_lines
    ]
    assert [
        (reason, Path(location["file"]).name, location["at"])
        for reason, location in locations
    ] == [
        ("malformed_line", "dump.txt", 1),
        ("malformed_line", "dump.txt", 3),
        ("unlicensed_line", "dump.txt", 4),
    ]
    assert read_report_rows(
        f"{harvest.out_dir}/cold_start", "unusable_results", "reason", "place"
    ) == [
        ("incomplete_entry", '{"seq":1,"position":3}'),
        ("incomplete_entry", '{"seq":1,"position":4}'),
        ("unreadable_page", '{"seq":2}'),
    ]


def test_manifest_lists_only_stored_photos(harvest):
    with Path(
        get_batch_folder_path(f"{harvest.out_dir}/manifests", 1), "metadata.csv"
    ).open() as file:
        manifest_rows = [(row["item"], row["file"]) for row in csv.DictReader(file)]
    assert manifest_rows == [
        ("open-0002-9", "/store/0/0/0/0/0/0/0/0/0/9/9_a_o.jpg"),
        ("open-0002-4", "/store/0/0/0/0/0/0/0/0/0/4/4_a_o.jpg"),
    ]


def test_rerun_is_idempotent(harvest):
    manifests_before = snapshot_files(f"{harvest.out_dir}/manifests")
    assert collect_sorted_rows(harvest.run_again()) == collect_sorted_rows(
        harvest.photos
    )
    assert snapshot_files(f"{harvest.out_dir}/manifests") == manifests_before
