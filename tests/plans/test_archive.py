from pathlib import Path

import pytest

from shutterkeep.operators.uploads import UploadOptions
from shutterkeep.plans import archive
from shutterkeep.plans.archive.folders import COLLECTED_SEQ
from shutterkeep.plans.archive.uploads import get_journal_table, store_upload_plan
from shutterkeep.warehouse import Warehouse
from tests.support import (
    JPEG,
    Stop,
    make_timestamp,
    make_fetch_attempt,
    snapshot_files,
    make_harvest_row,
    make_catalog_row,
    read_report_rows,
    collect_sorted_rows,
    inject_failure_before_write,
)


def test_backlog_preserves_ids_and_includes_owner_attribution(spark, tables):
    data_dir = tables(
        source_photos=[
            make_harvest_row(1, "by_date", "5"),
            make_harvest_row(2, "by_date", "6", license=0),
            make_harvest_row(
                3, "queries", "6", title="A <b>", owner_name='"Bo" & Co', license=5
            ),
        ],
        downloads=[(5, "d", 1, make_timestamp())],
    )
    [row] = archive.archive_backlog(spark, data_dir).collect()
    assert (row.id, row.item, row.file, row.date) == (
        2,
        "open-0002-6",
        "img/6_a_o.jpg",
        "2016-03-12 23:50:00",
    )
    assert row.description == (
        '<span property="dct:title" rel="dct:type">A &lt;b&gt;</span> by '
        '<a href="https://photos.example.com/photos/1@Z/6" property="cc:attributionName" '
        'rel="cc:attributionURL">&quot;Bo&quot; &amp; Co</a> is licensed under a '
        '<a rel="license" href="https://licenses.example.org/by-sa/2.0/">'
        "Attribution-ShareAlike 2.0 Generic License</a>."
    )


@pytest.fixture
def work_dir(tmp_path):
    folder = tmp_path / "work" / "run1"
    folder.mkdir(parents=True)
    (folder / "tasks.csv").write_text(
        "item,file\nb,2,http://h/2\n\nvideo,3,http://h/3\na,1,https://h/1"
    )
    (folder / "metadata.csv").write_text("item,\na,lost")
    return str(folder.parent)


def test_split_task_files_preserves_line_order(spark, work_dir, out_dir):
    split_df = archive.split_task_files(spark, work_dir, out_dir)
    assert collect_sorted_rows(split_df, "folder", "line_no") == [
        ("/run1", 1),
        ("/run1", 2),
        ("/run1", 5),
    ]
    assert snapshot_files(f"{out_dir}/split") == {
        "run1/metadata.csv": b"item,file\nb,2\na,1\n",
        "run1/urls.txt": b"http://h/2\nhttps://h/1\n",
    }


def test_parses_manifests_and_reports_unnamed_values(spark, work_dir, out_dir):
    assert collect_sorted_rows(archive.manifest_cells(spark, work_dir, out_dir)) == [
        ("/run1", 1, 1, "item", "a")
    ]
    assert read_report_rows(out_dir, "unnamed_values", "col_no", "value") == [
        (2, "lost")
    ]


MANIFEST = """item,file,mediatype,collection,my_note[0],my_note[1]
album,a,image,c,x,y
,b,,,,
,c c,,,,
,gone,,,,
idle,,image,,,
untyped,a2,,,,
unknown,a2,image,,,
"""


@pytest.fixture
def upload_dir(tables):
    return tables(
        manifests=[
            ("/s", "metadata", MANIFEST),
            ("/t", "metadata", "file,mediatype\n/s/a,image"),
        ],
        file_listing=[
            ("/s/a", 1, 5),
            ("/s/b", 20, 5),
            ("/s/c c", 300, 5),
            ("/s/a2", 1, 5),
        ],
        log_lines=[
            (1, "journal", "/s", "U a 5 album a"),
            (2, "journal", "/s", "U b 4 album b"),
        ],
        archive_items=[
            (
                "album",
                '{"identifier": "album", "title": "Old"}',
                [{"filename": "b", "stored_at": 5}],
            ),
            ("unknown", None, None),
        ],
    )


@pytest.fixture
def planned(spark, upload_dir, out_dir):
    def plan_uploads(**options):
        requests_df = store_upload_plan(
            Warehouse(spark, upload_dir, out_dir), UploadOptions(**options)
        )
        return {row.target: dict(row.headers) for row in requests_df.collect()}

    return plan_uploads


def test_first_request_sends_metadata_and_last_triggers_derive(planned, out_dir):
    headers_by_target = planned()
    assert sorted(headers_by_target) == ["/album/b", "/album/c c", "/idle"]
    assert headers_by_target["/album/b"] == {
        "x-amz-auto-make-bucket": "1",
        "x-archive-ignore-preexisting-bucket": "1",
        "x-archive-size-hint": "321",
        "x-archive-queue-derive": "0",
        "x-archive-meta-mediatype": "image",
        "x-archive-meta-collection": "c",
        "x-archive-meta-title": "Old",
        "x-archive-meta01-my--note": "x",
        "x-archive-meta02-my--note": "y",
    }
    assert headers_by_target["/album/c c"] == {}
    assert headers_by_target["/idle"]["x-archive-meta-title"] == "idle"
    assert read_report_rows(
        out_dir, "upload_problems", "problem", "folder", "item"
    ) == [
        ("lookup_failed", "/s", "unknown"),
        ("missing_file", "/s", "album"),
        ("missing_metadata", "/s", "untyped"),
        ("unusable_header", "/t", None),
    ]


def test_force_overrides_journal_but_not_store_check(planned):
    headers_by_target = planned(
        force=True, check_store=True, skip_fileless=True, no_derive=True
    )
    assert sorted(headers_by_target) == ["/album/a", "/album/c c"]
    assert headers_by_target["/album/c c"] == {"x-archive-queue-derive": "0"}


def test_replace_action_skips_lookup_and_applies_defaults(planned):
    headers_by_target = planned(
        metadata_action="replace", default_item="loose", default_collections="p, q"
    )
    assert headers_by_target["/album/b"]["x-archive-meta-title"] == "album"
    assert headers_by_target["/loose/a"]["x-archive-meta02-collection"] == "q"
    assert "/unknown/a2" in headers_by_target


def test_keep_action_never_overwrites_existing_item(planned):
    headers_by_target = planned(metadata_action="keep")
    assert headers_by_target["/album/b"]["x-archive-meta-title"] == "Old"
    assert not any(
        "x-archive-ignore-preexisting-bucket" in headers
        for headers in headers_by_target.values()
    )


def test_journaled_files_are_skipped_on_rerun(spark, upload_dir, out_dir, planned):
    archive.upload_journal_append(spark, upload_dir, out_dir)
    assert (
        archive.upload_journal_append(spark, upload_dir, out_dir)
        .filter("row_no < 6")
        .isEmpty()
    )
    assert sorted(planned()) == ["/album", "/idle"]
    journal_rows = collect_sorted_rows(
        get_journal_table(Warehouse(spark, upload_dir, out_dir)).read(), "seq", "line"
    )
    assert [line for _, line in journal_rows[:4]] == [
        "U a 5 album a",
        "U b 4 album b",
        "U b 5 album b",
        "U c%20c 5 album c%20c",
    ]


def test_client_stages_duplicate_filenames_separately_and_uploads_each_once(
    spark, tables, out_dir
):
    data_dir = tables(
        photos=[
            make_catalog_row(1, 5, original_url="https://a/x.jpg"),
            make_catalog_row(2, 6, original_url="https://b/x.jpg"),
            make_catalog_row(3, 7, title="a video"),
            make_catalog_row(4, 8),
        ],
        fetched_images=[
            make_fetch_attempt(1, 5, original_url="https://a/x.jpg"),
            make_fetch_attempt(2, 6, b"other", original_url="https://b/x.jpg"),
        ],
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stop):
        inject_failure_before_write(patch, "client_journal")
        archive.archive_client_run(spark, data_dir, out_dir)

    uploads = collect_sorted_rows(
        archive.archive_client_run(spark, data_dir, out_dir), "target", "content_length"
    )
    assert uploads == [("/open-0002-5/x.jpg", len(JPEG)), ("/open-0002-6/x.jpg", 5)]
    assert read_report_rows(out_dir, "photos_left_out", "id", "reason") == [
        (3, "video"),
        (4, "not_fetched"),
    ]
    staged_files = snapshot_files(Path(out_dir, "stage/0/000/000/000"))
    assert sorted(staged_files) == ["img/1/x.jpg", "img/2/x.jpg", "metadata.csv"]
    assert archive.archive_client_run(spark, data_dir, out_dir).isEmpty()


def test_journals_round_trip_through_export_and_collection(
    spark, tables, tmp_path, out_dir
):
    lines = ["U a 1 old a", "U b%20c 2 x b%20c", "noise", "U a 3 x a", "U d 4 x d"]
    data_dir = tables(
        log_lines=[(seq, "journal", "/s", line) for seq, line in enumerate(lines)]
    )
    archive.export_journals(spark, data_dir, out_dir, lines_per_file=2)
    export_dir = f"{out_dir}/journals/0000000001"
    collected_dir = str(tmp_path / "collected")
    assert snapshot_files(export_dir) == {
        "s/000000001.jnl": b"U b%20c 2 x b%20c\nU a 3 x a\n",
        "s/000000002.jnl": b"U d 4 x d\n",
    }

    archive.collect_work_folders(spark, export_dir, collected_dir)
    entries_df = archive.journal_latest(spark, export_dir, collected_dir)
    assert collect_sorted_rows(
        entries_df, entries_df["seq"] - COLLECTED_SEQ, "folder", "file"
    ) == [(1, "/s", "b c"), (2, "/s", "a"), (3, "/s", "d")]


def test_upload_plan_includes_all_rows_of_large_item(spark, tables):
    csv_rows = "".join(f"\n,{number},,,subject {number}" for number in range(30_000))
    data_dir = tables(
        manifests=[
            (
                "/s",
                "metadata",
                f"item,file,mediatype,collection,subject\nbig,,image,c{csv_rows}",
            )
        ],
        file_listing=[(f"/s/{number}", 2, 5) for number in range(30_000)],
    )
    plan_df = store_upload_plan(Warehouse(spark, data_dir), UploadOptions())
    totals_df = plan_df.selectExpr(
        "max(request_no)", "sum(size_hint)", "max(size(headers))"
    )
    assert collect_sorted_rows(totals_df) == [(30_000, 60_000, 30_007)]
