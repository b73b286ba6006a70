import pytest

from shutterkeep.operators import search
from shutterkeep.plans import catalog, harvest
from shutterkeep.warehouse import Warehouse
from tests.support import (
    Stop,
    append_table_file,
    make_timestamp,
    entry,
    make_harvest_row,
    make_search_page,
    make_catalog_row,
    read_report_rows,
    collect_sorted_rows,
    inject_failure_before_write,
    make_task,
)


def test_reseeding_preserves_progress_and_adds_only_new_slices(
    spark, tables, empty_dir, out_dir
):
    started_task = make_task(
        1,
        "slice",
        start_date=100,
        end_date=109,
        worker="w",
        page_total=3,
        page_current=2,
    )
    harvest.seed_slice_tasks(
        spark,
        tables(search_tasks=[started_task]),
        out_dir,
        start=100,
        stop=110,
        stride=10,
    )
    seeded_df = harvest.seed_slice_tasks(
        spark, empty_dir, out_dir, start=100, stop=111, stride=10
    )
    assert collect_sorted_rows(seeded_df) == [
        (1, 100, 109, "w", 3, 2, False),
        (2, 110, 119, None, 0, 1, True),
    ]


def test_prefix_seeding_is_idempotent(spark, empty_dir, out_dir):
    harvest.seed_prefix_tasks(spark, empty_dir, out_dir)
    prefix_tasks = collect_sorted_rows(
        harvest.seed_prefix_tasks(spark, empty_dir, out_dir),
        "shard_id",
        "characters",
        "license",
    )
    assert (len(prefix_tasks), prefix_tasks[0], prefix_tasks[8], prefix_tasks[-1]) == (
        5408,
        (1, "aa", 1),
        (9, "ab", 1),
        (5408, "zz", 8),
    )


def test_term_seeding_cleans_and_deduplicates_terms(spark, tmp_path, out_dir):
    log_path = tmp_path / "searches.log"
    log_path.write_text("sea\nsea\nSky\n sky\nsky\t\n -x\n-y\nhttp://z\n{a}\n \n")

    def seed_terms(**options):
        return collect_sorted_rows(
            harvest.seed_term_tasks(spark, str(log_path), out_dir, **options),
            "query_id",
            "query",
        )

    initial_terms = seed_terms(ignore_case=True)
    assert sorted(query.lower() for _, query in initial_terms) == ["-x", "sky"]
    assert seed_terms(ignore_case=True, seed=7) == initial_terms
    distinct_terms = seed_terms(keep="distinct")
    assert distinct_terms[:2] == initial_terms
    assert [query_id for query_id, _ in distinct_terms] == [1, 2, 3, 4]
    assert sorted(query for _, query in distinct_terms) == ["-x", "Sky", "sea", "sky"]


def test_top_up_orders_terms_by_frequency_and_is_idempotent(spark, tables, out_dir):
    lines = [
        (seq, "query", "/", line)
        for seq, line in enumerate(["rare", "Sky", "SEA", " sky"])
    ]
    data_dir = tables(search_tasks=[make_task(7, query="sea")], log_lines=lines)
    assert collect_sorted_rows(harvest.top_up_term_tasks(spark, data_dir, out_dir)) == [
        (8, "Sky", 2),
        (9, "rare", 1),
    ]
    assert (
        collect_sorted_rows(harvest.top_up_term_tasks(spark, data_dir, out_dir)) == []
    )
    statuses = collect_sorted_rows(
        harvest.task_status(spark, data_dir, out_dir), "task_id", "kind", "status"
    )
    assert statuses == [(task_id, "term", "unclaimed") for task_id in (7, 8, 9)]


def make_recorded_harvest(tables, kind):
    return tables(
        search_tasks=[make_task(1, kind, worker="w")],
        search_pages=[
            make_search_page(
                1, 1, [entry(30), entry(10), entry(40, url_o=None)], total=3
            ),
            make_search_page(
                2, 1, [entry(20), entry(30, title="again")], number=2, total=2
            ),
            make_search_page(3, 1, body="<html>"),
        ],
        photos=[make_catalog_row(5, 10)],
        source_photos=[
            make_harvest_row(1, "queries", "020"),
            make_harvest_row(2, "by_date", "10"),
        ],
    )


@pytest.mark.parametrize("stop_at", ["source_photos", "photos", "search_tasks"])
def test_harvest_recovers_from_any_failed_write_without_loss_or_duplicates(
    spark, tables, out_dir, stop_at
):
    data_dir = make_recorded_harvest(tables, "term")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stop):
        inject_failure_before_write(patch, stop_at)
        harvest.harvest_term_pages(spark, data_dir, out_dir)
    harvest.harvest_term_pages(spark, data_dir, out_dir)

    warehouse = Warehouse(spark, data_dir, out_dir)
    assert collect_sorted_rows(warehouse.read("photos"), "id", "photo_id", "title") == [
        (5, 10, "Sea"),
        (6, 30, "Sea"),
        (7, 20, "Sea"),
    ]
    term_photos_df = warehouse.read("source_photos").filter("source = 'queries'")
    assert collect_sorted_rows(term_photos_df, "row_id", "photo_id") == [
        (1, "020"),
        (3, "30"),
        (4, "10"),
    ]
    assert collect_sorted_rows(
        warehouse.read("search_tasks"), "page_total", "page_current"
    ) == [(2, 3)]


def test_slice_results_are_counted_and_merged_into_unified_catalog(
    spark, tables, out_dir
):
    data_dir = make_recorded_harvest(tables, "slice")
    assert collect_sorted_rows(
        harvest.harvest_slice_pages(spark, data_dir, out_dir)
    ) == [(1, 2, 3, 2, 5, 1, 2, 2)]
    assert collect_sorted_rows(
        harvest.harvest_slice_pages(spark, data_dir, out_dir)
    ) == [(1, 2, 3, 2, 5, 1, 0, 4)]
    assert read_report_rows(out_dir, "unreadable_slice_pages", "seq", "body") == [
        (3, "<html>")
    ]
    assert read_report_rows(out_dir, "unstorable_slice_entries", "photo_id") == [(40,)]
    unified_df = catalog.unify_sources(spark, data_dir, out_dir)
    assert collect_sorted_rows(unified_df, "id", "photo_id") == [
        (1, 10),
        (2, 30),
        (3, 20),
    ]


def test_replaying_prefix_pages_is_idempotent(spark, tables, out_dir):
    data_dir = make_recorded_harvest(tables, "prefix")
    for is_new in (True, False):
        photos_df = harvest.harvest_prefix_pages(spark, data_dir, out_dir)
        assert collect_sorted_rows(photos_df, "id", "photo_id", "is_new") == [
            (5, 10, False),
            (6, 30, is_new),
            (7, 20, is_new),
        ]


def test_task_status_is_derived_from_page_cursor(spark, tables):
    cursors = [(0, 1), (3, 3), (3, 4), (0, 2), (3, 5), (0, 101)]
    tasks = [
        make_task(task_id, worker="", page_total=total, page_current=current)
        for task_id, (total, current) in enumerate(cursors)
    ]
    status_df = harvest.task_status(
        spark, tables(search_tasks=[*tasks, make_task(9)]), worker=""
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(status_df, "task_id", "status", "resume_page")
    ] == [
        ("claimed", 1),
        ("unfinished", 3),
        *[("done", None)] * 2,
        *[("abandoned", None)] * 2,
    ]


def test_missing_page_ranges_use_latest_total_even_when_very_large(spark, tables):
    pages = [
        make_search_page(1, 1, number=2, total=3),
        make_search_page(2, 1, number=5, total=10**9 - 1),
        make_search_page(3, 2, total=0),
    ]
    missing_df = harvest.missing_page_ranges(spark, tables(search_pages=pages))
    assert collect_sorted_rows(missing_df, "first_page", "last_page") == [
        (1, 1),
        (3, 4),
        (6, 10**9 - 1),
    ]


def test_license_search_paginates_after_500_photos(spark, tables):
    photos = [make_catalog_row(n, n) for n in range(501)] + [
        make_catalog_row(1000 + n, n, license=5) for n in range(500)
    ]
    oldest_df = harvest.search_by_license(spark, tables(photos=photos)).filter(
        "photo_id = 0"
    )
    assert collect_sorted_rows(oldest_df) == [(4, 0, 501, 2, 2), (5, 0, 500, 1, 1)]


def test_hourly_quota_window_spans_midnight(spark, tables):
    api_calls = [
        make_search_page(n, 1, fetched_at=make_timestamp(n)) for n in range(3601)
    ] + [make_search_page(5000, 1, fetched_at=make_timestamp(3600))]
    assert collect_sorted_rows(
        harvest.api_quota_usage(spark, tables(search_pages=api_calls))
    ) == [
        ("w", "2016-03-12", 600, 599, 600, False),
        ("w", "2016-03-13", 3002, 3002, 3601, True),
    ]


def test_tasks_with_missing_pages_are_reopened_once(spark, tables, out_dir):
    closed_tasks = [
        make_task(n, worker="w", page_total=2, page_current=3 + n // 3)
        for n in (1, 2, 3)
    ]
    pages = [
        make_search_page(1, 1, total=2),
        make_search_page(2, 2, total=2),
        make_search_page(3, 2, number=2, total=2),
    ]
    data_dir = tables(search_tasks=closed_tasks, search_pages=pages)
    reopened_df = harvest.reopen_incomplete_tasks(spark, data_dir, out_dir)
    assert collect_sorted_rows(reopened_df) == [
        (1, "done", 2, 2),
        (3, "abandoned", 0, 1),
    ]
    assert harvest.reopen_incomplete_tasks(spark, data_dir, out_dir).isEmpty()


def test_seeded_tasks_are_activated_once(spark, tables, out_dir):
    data_dir = tables(search_tasks=[make_task(7, "slice", start_date=10, end_date=19)])
    with pytest.raises(FileNotFoundError, match="slice_tasks"):
        harvest.activate_seeded_tasks(spark, data_dir, out_dir, kind="slice")
    harvest.seed_slice_tasks(spark, data_dir, out_dir, start=0, stop=30, stride=10)
    activated_df = harvest.activate_seeded_tasks(spark, data_dir, out_dir, kind="slice")
    assert collect_sorted_rows(
        activated_df, "task_id", "start_date", "page_current"
    ) == [(8, 0, 1), (9, 20, 1)]
    assert harvest.activate_seeded_tasks(
        spark, data_dir, out_dir, kind="slice"
    ).isEmpty()


def test_saved_prefilter_is_reused_without_catalog(spark, tables, tmp_path, out_dir):
    harvest.known_photo_prefilter(
        spark, tables(photos=[make_catalog_row(1, 10)]), out_dir
    )
    append_table_file(
        tmp_path / "later",
        "search_pages",
        [make_search_page(1, 1, [entry(10), entry(11)])],
    )
    result_df = harvest.known_photo_prefilter(
        spark, str(tmp_path / "later"), out_dir, rebuild=False
    )
    assert collect_sorted_rows(result_df, "photo_id", "maybe_known") == [
        (10, True),
        (11, False),
    ]


@pytest.mark.parametrize("ids_per_run", [2, 1000])
def test_photos_with_same_token_set_match_same_terms(
    stressed, tables, monkeypatch, ids_per_run
):
    monkeypatch.setattr(search, "IDS_PER_RUN", ids_per_run)
    titles = ["red sea", "Sea  RED", "sea", "red sea sea", "red", ""]
    photos = [make_catalog_row(n, n, title=title) for n, title in enumerate(titles, 1)]
    photos += [
        make_catalog_row(7, 1, title="red sea"),
        make_catalog_row(8, 3, title="red"),
    ]
    data_dir = tables(
        photos=photos,
        search_tasks=[make_task(1, query="sea"), make_task(2, query="sea red")],
    )
    assert collect_sorted_rows(
        harvest.search_by_term(stressed, data_dir), "task_id", "photo_id"
    ) == [(1, 1), (1, 2), (1, 3), (1, 4), (2, 1), (2, 2), (2, 4)]
