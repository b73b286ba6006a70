"""Test the remote jobs against in-process fake transports. All keys and hosts are fictitious."""

import json
import uuid
from contextlib import nullcontext
from functools import partial
from itertools import pairwise
from pathlib import Path
from time import monotonic
from types import SimpleNamespace
from unittest.mock import Mock
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit

import pytest
from pyspark.errors import PySparkException

from shutterkeep import remote
from shutterkeep.plans import archive, harvest, mirror
from shutterkeep.remote import images, searches
from shutterkeep.remote.client import (
    NO_RESPONSE_STATUS,
    Client,
    Request,
    Response,
    send_over_http,
)
from shutterkeep.shipping import register_pickle_by_value
from shutterkeep.warehouse import Warehouse
from tests.support import (
    JPEG,
    Stop,
    append_table_file,
    make_timestamp,
    snapshot_files,
    make_catalog_row,
    read_report_rows,
    collect_sorted_rows,
    make_task,
    make_photo_url,
)

register_pickle_by_value(__name__)


def record_request(log, answer, request):
    body = b"".join(request.body()).decode() if request.body else None
    call = {
        "url": request.url,
        "headers": request.headers,
        "body": body,
        "time": monotonic(),
    }
    (log / uuid.uuid4().hex).write_text(json.dumps(call))
    return answer(request)


class FakeService:
    """Fake HTTP service that handles requests from any Spark task and records them on disk."""

    def __init__(self, folder, answer):
        self.log = folder / uuid.uuid4().hex
        self.log.mkdir()
        self.client = Client(
            partial(record_request, self.log, answer), 2, retry_pause=0
        )

    @property
    def calls(self):
        calls = (json.loads(file.read_text()) for file in self.log.iterdir())
        return sorted(calls, key=lambda call: call["time"])


@pytest.mark.parametrize(
    ("statuses", "unused"),
    [
        ([NO_RESPONSE_STATUS, 503, 200], []),
        ([404, 200], [200]),
        ([429, 500, 500, 200], [200]),
    ],
)
def test_retries_only_transient_errors(statuses, unused):
    status_iter = iter(statuses)
    Client(lambda _: Response(next(status_iter)), attempts=3, retry_pause=0).call(
        Request("GET", "")
    )
    assert list(status_iter) == unused


def test_rejects_local_file_urls():
    assert not send_over_http(Request("GET", Path(__file__).as_uri())).ok


def test_http_requests_send_utf8_headers_and_stream_body(monkeypatch):
    def fake_urlopen(prepared_request, timeout):
        body = prepared_request.get_header("Title") + b"".join(prepared_request.data)
        return nullcontext(SimpleNamespace(status=201, read=lambda: body))

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    request = Request("PUT", "https://up/a", {"title": "海"}, lambda: [b"1", b"2"])
    assert send_over_http(request) == Response(201, "海12".encode())


@pytest.mark.parametrize(
    ("trouble", "status"),
    [(HTTPError("", 503, "", {}, None), 503), (TimeoutError(), NO_RESPONSE_STATUS)],
)
def test_http_exceptions_map_to_status_codes(monkeypatch, trouble, status):
    monkeypatch.setattr("urllib.request.urlopen", Mock(side_effect=trouble))
    assert send_over_http(Request("GET", "https://h/a")).status == status


def parse_query_params(url):
    return dict(parse_qsl(urlsplit(url).query))


def fake_search_response(request):
    params = parse_query_params(request.url)
    if params.get("text") == "broken":
        return Response(200, b'{"stat": "fail"}')
    photo = dict.fromkeys(
        ["id", "license", "url_o", "owner", "ownername", "title"], params["page"]
    )
    result = {
        "page": params["page"],
        "pages": 4 if "text" in params else 2,
        "photo": [photo],
    }
    return Response(200, json.dumps({"photos": result}).encode())


def test_searches_are_rate_limited_resumed_and_harvested(spark, tmp_path, out_dir):
    data_dir = str(tmp_path / "data")
    append_table_file(
        data_dir,
        "search_tasks",
        [
            make_task(1, query="sea & sky"),
            make_task(
                2,
                "slice",
                start_date=5,
                end_date=9,
                worker="old",
                page_total=2,
                page_current=2,
            ),
            make_task(3, query="broken"),
            make_task(4, query="finished", worker="old", page_current=2),
            make_task(5),
            make_task(6, "slice", start_date=5),
        ],
    )
    service = FakeService(tmp_path, fake_search_response)
    run_searches = partial(
        remote.run_remote_searches,
        endpoint="https://api.example.com/",
        api_keys={"a": "key-a", "b": "key-b"},
        client=service.client,
        interval=0.05,
        calls_per_save=2,
    )
    run_searches(spark, data_dir, out_dir)
    run_searches(spark, data_dir, out_dir)

    statuses = collect_sorted_rows(
        harvest.task_status(spark, data_dir, out_dir), "task_id", "status"
    )
    assert statuses[:4] == [(1, "done"), (2, "done"), (3, "abandoned"), (4, "done")]
    assert read_report_rows(out_dir, "unsearchable_tasks", "task_id") == [(5,), (6,)]
    request_params = [parse_query_params(call["url"]) for call in service.calls]
    assert sorted(
        (params.get("text", ""), params["page"]) for params in request_params
    ) == [
        ("", "2"),
        *[("broken", "1")] * 2,
        *(("sea & sky", page) for page in "1234"),
    ]
    for key in ("key-a", "key-b"):
        times = [call["time"] for call in service.calls if key in call["url"]]
        assert times and all(
            later - earlier >= 0.045 for earlier, later in pairwise(times)
        )
    harvested_df = harvest.harvest_term_pages(spark, data_dir, out_dir)
    assert collect_sorted_rows(harvested_df, "photo_id") == [(1,), (2,), (3,), (4,)]


def fake_fetch_response(request):
    return Response(404) if "gone" in request.url else Response(200, JPEG)


def test_fetch_rerun_retries_only_failures_and_populates_ledger(
    spark, tables, tmp_path, out_dir
):
    urls = [
        "https://h/1 é.jpg",
        "https://h/gone",
        "https://h/video",
        "https://h/started",
    ]
    data_dir = tables(
        photos=[
            make_catalog_row(n, n, original_url=url) for n, url in enumerate(urls, 1)
        ],
        downloads=[(4, "d", 0, make_timestamp())],
    )
    service = FakeService(tmp_path, fake_fetch_response)
    for _ in range(2):
        result_df = remote.fetch_remote_images(
            spark, data_dir, out_dir, client=service.client, photos_per_save=1
        )
    assert collect_sorted_rows(result_df, "photo_id", "outcome", "http_status") == [
        (1, "fetched", 200),
        (2, "failed", 404),
        (3, "video", None),
    ]
    assert [call["url"] for call in service.calls] == [
        "https://h/1%20%C3%A9.jpg",
        urls[1],
        urls[1],
    ]

    ledger_df = mirror.ledger_download_run(spark, data_dir, out_dir)
    assert collect_sorted_rows(ledger_df, "photo_id", "status") == [
        (1, 0),
        (2, 1),
        (4, 0),
    ]
    assert list(snapshot_files(f"{out_dir}/store").values()) == [JPEG]


def test_fetches_from_fast_host_are_batched_into_one_write(spark, tables, out_dir):
    ids = range(1, 1_000 * spark.sparkContext.defaultParallelism)
    data_dir = tables(photos=[make_catalog_row(n, n) for n in ids])
    echo_client = Client(lambda request: Response(200, request.url.encode()))
    remote.fetch_remote_images(spark, data_dir, out_dir, client=echo_client)
    assert len(list(Path(out_dir, "tables/fetched_images").iterdir())) == 1
    fetched_df = Warehouse(spark, data_dir, out_dir).read("fetched_images")
    assert collect_sorted_rows(fetched_df, "seq", "photo_id", "content") == [
        (n, n, make_photo_url(n).encode()) for n in ids
    ]


def test_timed_out_tasks_save_partial_results_without_data_loss(
    spark, tables, tmp_path, out_dir, monkeypatch
):
    monkeypatch.setattr(images, "SECONDS_PER_TASK", 0)
    num_tasks = images.TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    ids = range(1, 2 * num_tasks + 2)
    data_dir = tables(photos=[make_catalog_row(n, n) for n in ids])
    service = FakeService(tmp_path, fake_fetch_response)
    fetch = partial(remote.fetch_remote_images, client=service.client, connections=1)
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(
            images, "sizes_table", lambda _: Mock(**{"append.side_effect": Stop})
        )
        fetch(spark, data_dir, out_dir)
    saved_count = Warehouse(spark, data_dir, out_dir).read("fetched_images").count()
    assert 0 < saved_count == len(service.calls) <= num_tasks

    result_df = fetch(spark, data_dir, out_dir)
    assert collect_sorted_rows(result_df, "photo_id", "outcome") == [
        (n, "fetched") for n in ids
    ]
    assert sorted(call["url"] for call in service.calls) == sorted(
        map(make_photo_url, ids)
    )


def test_connections_flush_payloads_at_byte_limit_and_continue(
    spark, tables, out_dir, monkeypatch
):
    monkeypatch.setattr(images, "BYTES_PER_CONNECTION", 1)
    monkeypatch.setattr(images, "_QUEUED_PHOTOS", 3)
    ids = range(1, 50 * spark.sparkContext.defaultParallelism)
    data_dir = tables(photos=[make_catalog_row(n, n) for n in ids])
    client = Client(fake_fetch_response)
    result_df = remote.fetch_remote_images(
        spark, data_dir, out_dir, client=client, connections=2
    )
    assert collect_sorted_rows(result_df, "photo_id", "size") == [
        (n, len(JPEG)) for n in ids
    ]
    assert len(list(Path(out_dir, "tables/fetched_images").iterdir())) == 1


def fake_lookup_response(request):
    existing_item = {
        "metadata": {"title": "Kept"},
        "files": [{"name": "old", "size": 1, "mtime": "5"}],
    }
    return Response(
        200, json.dumps(existing_item if request.url.endswith("/fine") else {}).encode()
    )


def test_uploads_work_folder_in_order_and_journals_only_successes(
    spark, tmp_path, out_dir
):
    folder = tmp_path / "work" / "s"
    folder.mkdir(parents=True)
    for name in "abcd":
        (folder / name).write_text(name * 2)
    manifest = "item,file,mediatype,collection\nfine,b,image,x\nbusy,c,image,\nfine,a,,\nbusy,d,,"
    (folder / "metadata.csv").write_text(manifest)
    data_dir = str(folder.parent)
    archive.collect_work_folders(spark, data_dir, out_dir)
    items_df = remote.fetch_archive_items(
        spark,
        data_dir,
        out_dir,
        endpoint="https://meta",
        client=Client(fake_lookup_response),
    )
    assert collect_sorted_rows(items_df) == [
        ("busy", False, False),
        ("fine", True, False),
    ]

    def run_uploads(answer):
        service = FakeService(tmp_path, answer)
        result_df = remote.send_archive_uploads(
            spark,
            data_dir,
            out_dir,
            endpoint="https://up",
            authorization="made-up",
            files_root=data_dir,
            client=service.client,
            skip_fileless=True,
        )
        return dict(collect_sorted_rows(result_df, "target", "outcome")), service.calls

    outcomes, calls = run_uploads(
        lambda request: Response(500 if "busy" in request.url else 200)
    )
    assert outcomes == {
        "/fine/b": "sent",
        "/fine/a": "sent",
        "/busy/c": "failed",
        "/busy/d": "failed",
    }
    first, second = (call for call in calls if "fine" in call["url"])
    assert (first["body"], second["body"]) == ("bb", "aa")
    assert first["headers"]["x-archive-meta-title"] == "Kept"
    assert all(call["headers"]["authorization"] == "made-up" for call in calls)
    assert not any(
        b"made-up" in content for content in snapshot_files(out_dir).values()
    )

    outcomes, _ = run_uploads(lambda _: Response(200))
    assert outcomes == {"/busy/c": "sent", "/busy/d": "sent"}


def test_search_call_ids_are_assigned_once_across_multiple_saves(
    spark, tables, out_dir, monkeypatch
):
    assign_ids_spy = Mock(wraps=searches.assign_ids)
    monkeypatch.setattr(searches, "assign_ids", assign_ids_spy)
    single_page_response = Response(
        200, b'{"photos": {"page": 1, "pages": 1, "photo": []}}'
    )
    tasks_df = remote.run_remote_searches(
        spark,
        tables(search_tasks=[make_task(n, query=str(n)) for n in range(3)]),
        out_dir,
        endpoint="https://api.example.com/",
        api_keys={"a": "key-a"},
        client=Client(lambda _: single_page_response),
        interval=0,
        calls_per_save=1,
    )
    assert collect_sorted_rows(tasks_df, "page_current") == [(2,)] * 3
    assert assign_ids_spy.call_count == 1


def test_refetches_interrupted_downloads_from_cold_start(spark, tmp_path, out_dir):
    data_dir = str(tmp_path / "data")
    append_table_file(
        data_dir,
        "photos",
        [make_catalog_row(1, 1), make_catalog_row(2, 2, original_url="https://h/gone")],
    )
    append_table_file(
        data_dir,
        "downloads",
        [
            (1, "d", -1, make_timestamp()),
            (2, "d", -1, make_timestamp()),
            (3, "d", 7, make_timestamp()),
        ],
    )
    partial_file = Path(out_dir, "store", *"0000000001", "1_a_o.jpg")
    partial_file.parent.mkdir(parents=True)
    partial_file.write_bytes(JPEG[:3])
    service = FakeService(tmp_path, fake_fetch_response)
    for expected in ([(1, 0), (2, 1)], []):
        result_df = remote.refetch_interrupted_downloads(
            spark, data_dir, out_dir, client=service.client
        )
        assert collect_sorted_rows(result_df, "photo_id", "status") == expected
    assert len(service.calls) == 2 and partial_file.read_bytes() == JPEG
    ledger_df = Warehouse(spark, data_dir, out_dir).read("downloads")
    assert collect_sorted_rows(ledger_df, "photo_id", "status") == [
        (1, 0),
        (2, 1),
        (3, 7),
    ]


def test_lookups_preserve_existing_items_and_failed_lookups_block_uploads(
    spark, tables, out_dir
):
    existing_items = [
        ("fine", '{"title": "Old"}', None),
        ("unasked", '{"title": "Other"}', None),
    ]
    manifest = ("/s", "metadata", "item,file,mediatype,collection\nfine,,image,x")
    data_dir = tables(archive_items=existing_items, manifests=[manifest])
    fetch_items = partial(
        remote.fetch_archive_items, spark, data_dir, out_dir, endpoint="https://meta"
    )
    warehouse = Warehouse(spark, data_dir, out_dir)

    fetch_items(client=Client(lambda _: Response(500), attempts=1))
    assert collect_sorted_rows(warehouse.read("archive_items")) == existing_items
    assert archive.upload_plan(spark, data_dir, out_dir).isEmpty()
    fetch_items(client=Client(fake_lookup_response))
    titles_df = warehouse.read("archive_items").selectExpr(
        "get_json_object(metadata, '$.title')"
    )
    assert collect_sorted_rows(titles_df) == [("Kept",), ("Other",)]
    assert archive.upload_plan(spark, data_dir, out_dir).count() == 1


@pytest.fixture
def upload(spark, tables, tmp_path, out_dir):
    """Return a callable that uploads files a-c (folder /1) and d (folder /2) to a single item."""
    header = "item,file,mediatype,collection"
    data_dir = tables(
        manifests=[
            ("/1", "metadata", f"{header}\nx,/a,image,p\n,/b\n,/c"),
            ("/2", "metadata", f"{header}\nx,/d,image,p"),
        ],
        file_listing=[(f"/{name}", 1, 5) for name in "abcd"],
    )
    for name in "abcd":
        (tmp_path / name).write_text(name)
    settings = {
        "endpoint": "https://up",
        "authorization": "made-up",
        "files_root": str(tmp_path),
    }
    return partial(remote.send_archive_uploads, spark, data_dir, out_dir, **settings)


def test_upload_moves_rejected_file_headers_to_next_file_and_retries_on_503(
    upload, tmp_path
):
    busy_statuses = iter([503] * 30)
    service = FakeService(
        tmp_path,
        lambda request: Response(
            400 if "/a" in request.url else next(busy_statuses, 200)
        ),
    )
    outcomes = collect_sorted_rows(upload(client=service.client), "target", "outcome")
    assert [outcome for _, outcome in outcomes] == ["failed", "sent", "sent", "sent"]
    assert "".join(call["body"] for call in service.calls) == "a" + "b" * 31 + "cd"
    create_bucket_calls = (
        call for call in service.calls if "x-amz-auto-make-bucket" in call["headers"]
    )
    assert {call["body"] for call in create_bucket_calls} == {"a", "b", "d"}


def fail_on_request_c(request):
    if request.url.endswith("c"):
        raise SystemError("Stop")
    return Response(200)


def test_resumed_upload_skips_files_with_receipts(upload):
    with pytest.raises(PySparkException, match="Stop"):
        upload(client=Client(fail_on_request_c))
    resumed_df = upload(client=Client(lambda _: Response(200)))
    assert collect_sorted_rows(resumed_df, "target") == [("/x/c",), ("/x/d",)]
