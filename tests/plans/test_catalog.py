import pytest

from shutterkeep.plans import catalog
from shutterkeep.plans.loading import get_queue_table
from shutterkeep.warehouse import Warehouse
from tests.support import (
    Stop,
    make_timestamp,
    make_fetch_attempt,
    make_dump_line,
    snapshot_files,
    make_harvest_row,
    make_catalog_row,
    read_report_rows,
    collect_sorted_rows,
    inject_failure_before_write,
)


def test_dump_import_assigns_ids_to_first_occurrences_and_loads_incrementally(
    spark, tmp_path, out_dir
):
    dump_dir = tmp_path / "dump"
    dump_dir.mkdir()
    (dump_dir / "part-9").write_text(
        f"{make_dump_line(30, 'c')}\nheader\n{make_dump_line('010', 'a')}\n"
    )
    (dump_dir / "part-10").write_text(
        f"{make_dump_line(10, 'again')}\n{make_dump_line(20, '')}"
    )
    expected = [(1, 30, "c"), (2, 10, "a")]

    assert (
        collect_sorted_rows(catalog.dump_import(spark, str(dump_dir), out_dir))
        == expected
    )
    assert read_report_rows(out_dir, "rejected_dump_lines", "line") == [
        (make_dump_line(20, ""),),
        ("header",),
    ]
    exported_files = sorted(snapshot_files(f"{out_dir}/exports/dump").items())
    assert (
        b"".join(content for name, content in exported_files if name.endswith(".txt"))
        == b"30\tc\n10\ta\n10\tagain\n"
    )

    (dump_dir / "part-11").write_text(make_dump_line(5, "e"))
    assert collect_sorted_rows(catalog.dump_import(spark, str(dump_dir), out_dir)) == [
        *expected,
        (3, 5, "e"),
    ]


def test_interrupted_merge_leaves_queue_intact_and_completes_on_retry(
    spark, tables, out_dir
):
    data_dir = tables(dump_lines=[(1, "a", make_dump_line(7, "dumped"))])
    catalog.queue_merge_catalog(spark, data_dir, out_dir)
    tables(
        photos=[
            make_catalog_row(9, 5, original_url="late"),
            make_catalog_row(2, 7),
            make_catalog_row(4, 5, original_url="early"),
        ]
    )

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stop):
        inject_failure_before_write(patch, "queue")
        catalog.queue_merge_catalog(spark, data_dir, out_dir)
    assert get_queue_table(Warehouse(spark, data_dir, out_dir)).read().count() == 1
    ignored_keys = read_report_rows(
        out_dir, "ignored_queue_keys", "photo_id", "ignored_rows"
    )
    assert ignored_keys == [(5, 1), (7, 1)]

    for _ in range(2):
        merged_df = catalog.queue_merge_catalog(spark, data_dir, out_dir)
        assert collect_sorted_rows(merged_df) == [
            (1, 7, "dumped", "dump"),
            (2, 5, "early", "catalog"),
        ]


@pytest.fixture
def overlapping(tables):
    return tables(
        source_photos=[
            make_harvest_row(1, "queries", "5", title="late source"),
            make_harvest_row(2, "date_slice", "005", title="winner"),
            make_harvest_row(3, "by_date", "5", title=None, owner_name="First"),
            make_harvest_row(4, "by_date", "6", license=0),
            make_harvest_row(5, "by_date", "x"),
        ],
        photos=[make_catalog_row(1, 5, uploaded_at=0)],
        dump_lines=[(8, "a", "short")],
    )


def test_unify_sources_prefers_first_complete_source_with_stable_ids(
    spark, overlapping, out_dir
):
    for _ in range(2):
        unified_df = catalog.unify_sources(spark, overlapping, out_dir)
        assert collect_sorted_rows(unified_df, "id", "photo_id", "title") == [
            (1, 6, "Sea"),
            (2, 5, "winner"),
        ]
    assert read_report_rows(out_dir, "incomplete_photos", "row_id") == [(3,), (5,)]


def test_reconcile_catalog_coalesces_fields_by_source_priority(
    spark, overlapping, out_dir
):
    reconciled_df = catalog.reconcile_catalog(spark, overlapping, out_dir).filter(
        "photo_id = 5"
    )
    rows = collect_sorted_rows(
        reconciled_df,
        "owner_name",
        "title",
        "uploaded_at",
        "candidates",
        "first_source",
    )
    assert rows == [("First", "winner", 0, 4, "by_date")]
    assert read_report_rows(out_dir, "unidentified_rows", "source", "row_id") == [
        ("by_date", 5),
        ("dump", 8),
    ]


def test_invalid_rows_are_reported_with_rejection_reason(spark, overlapping, out_dir):
    catalog.conform_source_photos(spark, overlapping, out_dir)
    rejected_rows = read_report_rows(out_dir, "unusable_photos", "row_id", "verdict")
    assert rejected_rows == [(3, "missing_value"), (4, "unlicensed"), (5, "bad_id")]


def test_reverting_to_previous_license_starts_new_version(spark, tables):
    observations = [(0, 4), (1, 4), (2, 0), (3, 0), (3, 4)]
    photos = [
        make_catalog_row(n, 5, accessed=make_timestamp(time), license=license_code)
        for n, (time, license_code) in enumerate(observations)
    ]
    history_df = catalog.license_history(spark, tables(photos=photos))
    versions = collect_sorted_rows(
        history_df, "version", "license", "sightings", "withdrawn"
    )
    assert versions == [(1, 4, 2, False), (2, 0, 1, True), (3, 4, 1, False)]


def test_duplicates_are_grouped_transitively_by_url_and_content_excluding_placeholders(
    spark, tables
):
    data_dir = tables(
        photos=[
            make_catalog_row(n, n, original_url="same" if n < 9 else "stand-in")
            for n in range(19)
        ],
        fetched_images=[
            make_fetch_attempt(1, 8),
            make_fetch_attempt(2, 50),
            make_fetch_attempt(3, 50, b""),
            make_fetch_attempt(4, 60, b""),
        ],
    )
    groups_df = catalog.duplicate_photo_groups(spark, data_dir)
    assert collect_sorted_rows(groups_df) == [
        (photo_id, 0, 10) for photo_id in [*range(9), 50]
    ]
